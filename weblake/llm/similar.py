"""Exact groups of texts with similar sets of word runs (Jaccard similarity).

Two sets that are similar enough share a signature. Signatures come from the
head of each set in a common order, rarest first: rare shingles stand alone,
frequent ones only in combination with their neighbour in the order, for which
the head is extended. Most texts that share a signature have little else in
common; counts of their shingles by hash show that, and only texts that may
still be similar are put into one group and compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weblake.llm.blocks import buckets, finish, make_blocks, reply, send, split_by_bucket, written
from weblake.llm.components import connected_components
from weblake.llm.text import SPACED, Words, buffers, gram_hashes, mix, release_memory

PERCENT = 85  # least similarity
FREQUENT = 6  # a shingle in 2**6 texts or more is frequent
COMPARED = 512  # texts of a half group that are compared in one task
PART = 256  # shingles of a part, about
CELLS = 32  # counts that describe a part
CROWD = 256  # texts with the same signature that are told apart by their counts
_CODE_BITS = 40  # of a shingle's hash, to count it


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text's ``size``-word runs, and where each text's begin.

    A text with fewer words has one run of all its words.
    """
    words = Words(texts, SPACED)
    runs, at = words.grams(size)
    found, owners = [runs], [words.doc[at]]
    for n in range(1, size):
        short = np.flatnonzero(words.counts == n)
        found.append(gram_hashes(words.hashes, words.first[short], n))
        owners.append(short)
    runs, owner = np.concatenate(found), np.concatenate(owners)
    order = np.lexsort((runs, owner))
    runs, owner = runs[order], owner[order]
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])
    return runs[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def _codes(sets: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray, list[tuple[int, np.ndarray]], np.ndarray]:
    """Each shingle's code number, and the codes' counts, places by bucket and values."""
    codes, place, times = np.unique(sets >> np.uint64(64 - _CODE_BITS), return_inverse=True, return_counts=True)
    return place, times, list(split_by_bucket((codes % np.uint64(number)).astype(np.int64), number)), codes


def signatures(sets: np.ndarray, first: np.ndarray, level: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of each text, and the text of each.

    A similar set differs from one of n shingles in at most d = n * (100 -
    percent) / percent of them. Each difference breaks up two neighbours at
    most, so of the first 2d + 2 shingles of both sets, either a rare one or
    two neighbouring frequent ones agree. ``level`` is 0 for shingles of a
    single text, which agree with nothing.
    """
    counts = np.diff(first)
    owner = np.repeat(np.arange(len(counts)), counts)
    order = np.lexsort((sets, level, owner))
    sets, level = sets[order], level[order]
    head = 2 * (counts * (100 - percent) // percent) + 2
    inside = np.arange(len(sets)) - first[:-1][owner] < head[owner]
    rare = inside & (level > 0) & (level < FREQUENT)
    pair = np.zeros(len(sets), dtype=bool)
    pair[1:] = inside[1:] & (level[:-1] >= FREQUENT) & (owner[1:] == owner[:-1])
    at = np.flatnonzero(pair)
    keys = np.concatenate([mix(sets[rare]), mix(sets[at - 1] * np.uint64(3) + sets[at])])
    owners = np.concatenate([owner[rare], owner[at]])
    order = np.argsort(owners, kind="stable")
    return keys[order], owners[order]


def _cut(sets: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut each set by the first bits of its hashes into parts of about ``PART`` shingles.

    If two sets are similar, then so are their parts of at least one hash
    range, as long as both are cut alike. A set that can be similar to one cut
    into fewer parts is therefore also cut as that one is. Returns the places
    of all parts' shingles, where each part begins, its text and its bits.
    """
    counts = np.diff(first)
    owner = np.repeat(np.arange(len(counts)), counts)
    bits, least = (np.ceil(np.log2(np.maximum(x / PART, 1))).astype(np.int64) for x in (counts, counts * percent // 100))
    found, done = [], 0
    for less in range(int((bits - least).max(initial=0)) + 1):
        place = np.flatnonzero((bits - less >= least)[owner])
        text = owner[place]
        own = bits[text] - less
        group = sets[place] >> np.uint64(1) >> (63 - own).astype(np.uint64)
        new = np.ones(len(place), dtype=bool)
        new[1:] = (text[1:] != text[:-1]) | (group[1:] != group[:-1])
        begins = np.flatnonzero(new)
        found.append((place, begins + done, text[begins], own[begins]))
        done += len(place)
    place, begins, text, own = (np.concatenate(x) for x in zip(*found, strict=True))
    return place, np.append(begins, done), text, own


def signed_parts(sets: np.ndarray, first: np.ndarray, level: np.ndarray, percent: int) -> pa.ListArray:
    """Each text's parts that have signatures: their size, counts by hash, and signatures."""
    place, begins, text, bits = _cut(sets, first, percent)
    sizes, sets = np.diff(begins), sets[place]
    keys, part = signatures(sets, begins, level[place], percent)
    alone = np.flatnonzero((sizes == 1) & (bits > 0))  # without a neighbour, however frequent
    keys, part = np.concatenate([keys, mix(sets[begins[alone]])]), np.concatenate([part, alone])
    keys = mix(keys + bits[part].astype(np.uint64))
    cell = np.repeat(np.arange(len(sizes)), sizes) * CELLS + (sets % np.uint64(CELLS)).astype(np.int64)
    cells = np.minimum(np.bincount(cell, minlength=len(sizes) * CELLS), 255).astype(np.uint8).reshape(-1, CELLS)
    signed = np.unique(part)
    signed = signed[np.argsort(text[signed], kind="stable")]
    rank = np.zeros(len(sizes), np.int64)
    rank[signed] = np.arange(len(signed))
    order = np.argsort(rank[part], kind="stable")
    ends = np.searchsorted(rank[part][order], np.arange(len(signed) + 1)).astype(np.int32)
    offsets = pa.py_buffer(np.arange(len(signed) + 1, dtype=np.int32) * np.int32(CELLS))
    columns = [
        pa.array(sizes[signed]), pa.Array.from_buffers(pa.binary(), len(signed), [None, offsets, pa.py_buffer(cells[signed].tobytes())]),
        pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[order].astype(np.int64))),
    ]
    owned = np.searchsorted(text[signed], np.arange(len(first))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(owned), pa.StructArray.from_arrays(columns, names=["size", "cells", "signatures"]))


def possible_links(signature: np.ndarray, ids: np.ndarray, sizes: np.ndarray, cells: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all texts with a common signature whose parts may be similar.

    Rows are sorted by signature. Sets differ in as many shingles as their
    counts do, or more, so no similar pair is missed.
    """
    cells, pairs = cells.astype(np.int16), [np.zeros((2, 0), np.int64)]
    for step in range(1, len(ids)):
        at = np.flatnonzero(signature[step:] == signature[:-step])
        if not len(at):
            break
        differ = np.abs(cells[at] - cells[at + step]).sum(axis=1, dtype=np.int64)
        at = at[(100 + percent) * differ <= (100 - percent) * (sizes[at] + sizes[at + step])]
        pairs.append(np.stack([ids[at], ids[at + step]]))
    nodes, ends = np.unique(np.concatenate(pairs, axis=1), return_inverse=True)
    a, b = ends.reshape(2, -1)
    least, before = np.arange(len(nodes)), None
    while before is None or (least != before).any():
        before = least.copy()
        low = np.minimum(before[a], before[b])
        for side in (a, b, before[a], before[b]):
            np.minimum.at(least, side, low)
        least = least[least]
    linked = np.flatnonzero(least != np.arange(len(nodes)))
    return nodes[linked], nodes[least[linked]]


def compare(sets: list[np.ndarray], weights: np.ndarray, percent: int, side: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """One text of each text's component, and the weight of all texts that it is similar to.

    With ``side`` only texts of different sides are compared.
    """
    order = np.argsort([len(x) for x in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    tokens, places = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    component, links, marked = np.arange(len(sets)), np.zeros(len(sets), np.int64), np.zeros(len(tokens), np.int32)
    # Of two similar sets the smaller one has ``percent`` of the larger one's size at least.
    lowest = np.searchsorted(100 * sizes, percent * sizes)
    for one in np.flatnonzero(lowest < np.arange(len(sets))):
        low, own = lowest[one], places[starts[one]:starts[one] + sizes[one]]
        marked[own] = 1
        shared = np.add.reduceat(marked[places[starts[low]:starts[one]]], starts[low:one] - starts[low])
        marked[own] = 0
        similar = 100 * shared >= percent * (sizes[low:one] + sizes[one] - shared)
        if side is not None:
            similar &= side[order[low:one]] != side[order[one]]
        others = low + np.flatnonzero(similar)
        if len(others):
            links[one] += weights[order[others]].sum()
            links[others] += weights[order[one]]
            component[np.isin(component, component[others])] = component[one]
    place = np.argsort(order)
    return order[component[place]], links[place]


def similar_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 4, percent: int = PERCENT, compared: int = COMPARED
) -> DataFrame:
    """Group texts that similar texts connect.

    Returns ``key``, ``n_shingles`` (distinct ``size``-word runs),
    ``component_id``, the smallest key of the group, and ``n_links``, the number
    of other texts that the text is linked with; all rows are kept. Two
    texts are linked if they share ``percent`` of all their distinct runs or
    more. Texts without words are linked with nothing. Rows with the same key
    are separate texts; a null key is no group's smallest unless it is alone.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    blocks = make_blocks(rows, "text", "sets", lambda part: {"docs": part}, ["docs"])
    number = buckets(docs)

    def ask(part: pa.RecordBatch, number: int) -> Iterator[tuple[int, pa.RecordBatch]]:
        _, times, order, codes = _codes(shingle_sets(part["text"], size)[0], number)
        for bucket, at in order:
            # The bucket is the code's remainder, so the quotient is enough.
            gaps = np.diff(codes[at] // np.uint64(number), prepend=np.uint64(0))
            gaps = gaps.astype(np.uint32 if gaps.max() < 1 << 32 else np.uint64)
            yield bucket, pa.RecordBatch.from_arrays([pa.array(gaps), pa.array(times[at].astype(np.int32))], names=["gap", "n"])

    def answer(parts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        codes = np.concatenate([np.cumsum(x["gap"].to_numpy(), dtype=np.uint64) for x in parts])
        known, place = np.unique(codes, return_inverse=True)
        times = np.bincount(place, weights=np.concatenate([x["n"].to_numpy() for x in parts]), minlength=len(known))
        level = np.floor(np.log2(times)).astype(np.uint8)
        level[(times > 1) & (level == 0)] = 1
        ends = np.cumsum([0, *map(len, parts)])
        return [pa.RecordBatch.from_arrays([pa.array(level[place[a:b]])], names=["level"]) for a, b in zip(ends, ends[1:], strict=False)]

    def sign(block: int, part: pa.RecordBatch, replies: list[tuple[int, pa.RecordBatch]]) -> pa.Table:
        sets, first = shingle_sets(part["text"], size)
        place, times, order, _ = _codes(sets, number)
        level = np.zeros(len(times), np.uint8)
        for (_, at), (_, found) in zip(order, replies, strict=True):
            level[at] = found["level"].to_numpy()
        parts = signed_parts(sets, first, level[place], percent)
        counts = np.diff(first)
        sums = [np.append(np.uint64(0), np.cumsum(x))[first] for x in (sets, mix(sets))]
        same = [np.diff(x).astype(np.int64) for x in sums]
        signed = np.diff(parts.offsets.to_numpy()) > 0
        # Small sets are similar only to equal ones, which their sums find.
        keep = np.repeat(signed, counts)
        ends = np.concatenate([[0], np.cumsum(counts * signed)]).astype(np.int32)
        return pa.table({
            "id": pa.array((block << 20) + np.arange(len(part))), "key": part["key"], "n_shingles": pa.array(counts),
            "sum_a": pa.array(same[0]), "sum_b": pa.array(same[1]),
            "parts": parts,
            "shingles": pa.ListArray.from_arrays(pa.array(ends), pa.array(sets[keep].astype(np.int64))),
        })

    schema = T.StructType([
        T.StructField("id", T.LongType()), rows.schema["key"], T.StructField("n_shingles", T.LongType()),
        T.StructField("sum_a", T.LongType()), T.StructField("sum_b", T.LongType()),
        T.StructField("parts", T.ArrayType(T.StructType([
            T.StructField("size", T.LongType()), T.StructField("cells", T.BinaryType()),
            T.StructField("signatures", T.ArrayType(T.LongType())),
        ]))),
        T.StructField("shingles", T.ArrayType(T.LongType())),
    ])
    signed = written(finish(blocks, "docs", reply(send(blocks, "docs", ask), answer), sign, schema), "signatures")
    # Equal sets first: from here on one text stands for all with its set.
    light = signed.where("n_shingles > 0").select("id", "sum_a", "sum_b", "n_shingles")
    equal = light.groupBy("sum_a", "sum_b", "n_shingles").agg(F.min("id").alias("b"), F.count("*").alias("n"))
    copies = light.join(equal.where("n > 1"), ["sum_a", "sum_b", "n_shingles"]).select("id", "b", "n")
    copies = written(copies, "copies")
    others = copies.where("id != b")
    single = signed.where(F.size("parts") > 0).join(others.select("id"), "id", "left_anti")
    near = connected_components(_candidates(single, percent))
    near = near.join(copies.where("id = b").select(F.col("id").alias("node"), "n"), "node", "left").fillna(1, "n")
    links = written(_verify(single.select("id", "shingles"), near, percent, compared), "similar")
    groups = connected_components(links.select("a", "b").union(others.select("id", "b")))
    members = signed.select("id", "key", "n_shingles").join(groups.withColumnRenamed("node", "id"), "id", "left")
    # Copies have the links of the text that stands for them, and one to each other copy.
    linked = links.groupBy(F.col("a").alias("b")).agg(F.sum("weight").alias("weight"))
    members = members.join(copies, "id", "left").withColumn("b", F.coalesce("b", "id")).join(linked, "b", "left")
    smallest = members.where("component is not null").groupBy("component").agg(F.min("key").alias("component_id"))
    return members.join(smallest, "component", "left").select(
        F.col("key").alias(key), "n_shingles", F.coalesce("component_id", "key").alias("component_id"),
        (F.coalesce("weight", F.lit(0)) + F.coalesce("n", F.lit(1)) - 1).alias("n_links"),
    )


def _candidates(sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all texts which may be similar by their signatures and counts.

    All texts of a signature with more than ``CROWD`` texts are linked to the first one.
    """
    parts = sets.select("id", F.explode("parts").alias("part"))
    found = parts.select("id", "part.size", "part.cells", F.explode("part.signatures").alias("signature"))
    shared = found.groupBy("signature").agg(F.min("id").alias("b"), F.count("*").alias("n")).where("n > 1")
    crowded = F.col("n") > CROWD
    rows = found.join(shared, "signature").select(
        "signature", "id", "size", F.when(~crowded, F.col("cells")).alias("cells"), F.when(crowded, F.col("b")).alias("b"),
        F.when(crowded, F.col("id")).alias("spread"),
    )
    rows = rows.repartition(buckets(sets), "signature", "spread").sortWithinPartitions("signature").drop("spread")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(a: np.ndarray | pa.Array, b: np.ndarray | pa.Array) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        def compared(rows: pa.RecordBatch) -> pa.RecordBatch:
            signature, ids, sizes = (rows[x].to_numpy() for x in ("signature", "id", "size"))
            return links(*possible_links(signature, ids, sizes, buffers(rows["cells"])[0].reshape(-1, CELLS), percent))

        waiting = None  # rows of a signature that may go on in the next batch
        for batch in batches:
            crowd = batch.filter(batch["b"].is_valid())
            yield links(crowd["id"], crowd["b"])
            few = batch.filter(batch["b"].is_null())
            if len(few):
                few = pa.concat_batches([waiting, few]) if waiting else few
                last = int(np.searchsorted(few["signature"].to_numpy(), few["signature"][-1].as_py()))
                yield compared(few.slice(0, last))
                waiting = few.slice(last)
        if waiting:
            yield compared(waiting)
        release_memory()

    return rows.mapInArrow(run, "a long, b long")


def _verify(sets: DataFrame, near: DataFrame, percent: int, compared: int) -> DataFrame:
    """Compare all sets of each candidate group; those of a large one in parts, two at a time.

    ``near`` has each text's group and number of copies ``n``. The result links
    each text ``a`` that is similar to others of a part with one text ``b`` of
    their component; ``weight`` counts those others with their copies.
    """
    sizes = near.groupBy("component").agg(F.ceil(F.count("*") / F.lit(compared)).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    near = near.join(sizes, "component").withColumn("part", part)
    near = near.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    near = near.select(
        F.col("node").alias("id"), "component", "n", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
        (F.col("part") > F.col("other")).alias("side"),
    )
    task = F.pmod(F.xxhash64("component", "low", "high"), F.lit(4 * buckets(sets)))

    def run(rows: pa.Table) -> pa.Table:
        release_memory()  # of the task before
        rows = rows.sort_by([(x, "ascending") for x in ("component", "low", "high", "id")]).combine_chunks()
        groups = np.stack([rows[x].to_numpy() for x in ("component", "low", "high")])
        cuts = np.flatnonzero((groups[:, 1:] != groups[:, :-1]).any(axis=0)) + 1
        ids, side = rows["id"].to_numpy(), rows["side"].to_numpy().astype(int)
        ends = rows["shingles"].combine_chunks().offsets.to_numpy()
        values = rows["shingles"].combine_chunks().values.to_numpy()
        weights, found = rows["n"].to_numpy(), [np.zeros((3, 0), np.int64)]
        for a, b in zip([0, *cuts], [*cuts, len(ids)], strict=True):
            if b - a > 1:
                across = side[a:b] if groups[1, a] != groups[2, a] else None
                component, links = compare([values[ends[i]:ends[i + 1]] for i in range(a, b)], weights[a:b], percent, across)
                found.append(np.stack([ids[a:b], ids[a:b][component], links])[:, links > 0])
        return pa.table(list(np.concatenate(found, axis=1)), names=["a", "b", "weight"])

    return sets.join(near, "id").withColumn("task", task).groupBy("task").applyInArrow(run, "a long, b long, weight long")
