"""Removal of long byte strings that occur earlier in the corpus.

Every window of ``LENGTH`` bytes is named by the smallest hash of its shorter
runs, so equal windows always have equal names. Names that occur once in the
corpus can't belong to a repeat; only stretches with the other names are sent
to shards by name. A shard sorts the suffixes of its stretches and reads equal
windows off their common prefixes. Stretches of very frequent names are spread
over many shards, whose sorted windows are then merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weblake.llm.blocks import buckets, finish, make_blocks, pack, reply, send, split_by_bucket, unpack, written
from weblake.llm.suffixes import common_prefixes, suffix_array
from weblake.llm.text import RangeHash, buffers, covered, sliding_min, release_memory

LENGTH = 100
RUN = 32
SHARD_STRETCHES = 4000  # stretches of one name in a shard; more are spread
_PLACE_BITS = 24  # low bits of a run's hash that give way to its place

_STRETCH = ["block", "spread", "order", "row", "start", "data"]


def named_stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Maximal stretches of windows with one name.

    Gives the name, the text, the first and last window, and whether the named
    run stands at several places of the stretch, as in periodic text.
    """
    if len(data) < LENGTH:
        none = np.zeros(0, np.int64)
        return none, none, none, none, none.astype(bool)
    place = np.uint64((1 << _PLACE_BITS) - 1)
    runs = RangeHash(data).every(RUN)
    runs &= ~place
    runs |= np.arange(len(runs), dtype=np.uint64) & place
    least = sliding_min(runs, LENGTH - RUN + 1)
    del runs
    names, places = (least >> np.uint64(_PLACE_BITS)).astype(np.int64), least & place
    text = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    use = text[:len(names)] == text[LENGTH - 1:]
    change = np.ones(len(names), dtype=bool)
    change[1:] = (names[1:] != names[:-1]) | (text[1:len(names)] != text[:len(names) - 1]) | ~use[:-1]
    first = np.flatnonzero(change & use)
    stop = np.flatnonzero(use & np.append(change[1:] | ~use[1:], True))
    several = (places[first] != places[stop]) | (len(data) > place)
    return names[first], text[first].astype(np.int64), first, stop, several


def _ask_names(rows: pa.RecordBatch, number: int) -> Iterator[tuple[int, pa.RecordBatch]]:
    names, *_, several = named_stretches(*buffers(rows["text"]))
    names, times = np.unique(np.concatenate([names, names[several]]), return_counts=True)
    for bucket, at in split_by_bucket(names % number, number):
        yield bucket, pa.RecordBatch.from_arrays([pa.array(names[at]), pa.array(times[at].astype(np.int32))], names=["name", "n"])


def _frequent_names(size: int):
    """Of each request the names that occur more than once, and over how many shards they go."""

    def answer(parts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        every = np.concatenate([x["name"].to_numpy() for x in parts])
        names, place = np.unique(every, return_inverse=True)
        times = np.bincount(place, weights=np.concatenate([x["n"].to_numpy() for x in parts]), minlength=len(names))
        spread = (times[place] // size + 1).astype(np.int32)
        many, ends = times[place] > 1, np.cumsum([0, *map(len, parts)])
        return [
            pa.RecordBatch.from_arrays([pa.array(every[a:b][many[a:b]]), pa.array(spread[a:b][many[a:b]])], names=["name", "spread"])
            for a, b in zip(ends, ends[1:], strict=False)
        ]

    return answer


def _cut(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The byte ranges as an array of strings, and their offsets in it."""
    lengths = ends - starts
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    own = data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(own)]), offsets


def _earliest(groups: np.ndarray, places: list[np.ndarray]) -> np.ndarray:
    """For each row whether it is the first of its group by ``places``."""
    if not len(groups):
        return np.zeros(0, dtype=bool)
    order = np.lexsort((*places[::-1], groups))
    first = np.zeros(len(order), dtype=bool)
    sorted_groups = groups[order]
    first[order[np.append(True, sorted_groups[1:] != sorted_groups[:-1])]] = True
    return first


def _removed(block: np.ndarray, row: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Table:
    """Byte ranges to remove, packed for each block."""
    order = np.argsort(block, kind="stable")
    block = block[order]
    first = np.flatnonzero(np.append(True, block[1:] != block[:-1])) if len(block) else order
    packed = [
        pack(pa.RecordBatch.from_arrays([pa.array(x[at]) for x in (row, start, end)], names=["row", "start", "end"]))
        for at in np.split(order, first[1:]) if len(at)
    ]
    return pa.table({"block": pa.array(block[first], pa.int64()), "data": pa.array(packed, pa.binary())})


def repeated_windows(rows: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Ranges of a shard that repeat earlier ones, and first windows of spread names.

    ``rows`` are the stretches with their ``block``.
    """
    place = [rows[x].to_numpy() for x in ("order", "block", "row", "start")]
    data, offsets = buffers(rows["data"].combine_chunks())
    same = RangeHash(data)(offsets[:-1], offsets[1:])
    first = _earliest(same, place)
    lengths = np.diff(offsets)
    _, block, row, start = place
    found = [(block[~first], row[~first], start[~first], (start + lengths)[~first])]
    # Sort the suffixes of all different stretches; only whole windows count.
    kept = np.flatnonzero(first)
    stretches, offsets = _cut(data, offsets[kept], offsets[kept + 1])
    data, offsets = buffers(stretches)
    lengths = np.diff(offsets)
    suffixes = suffix_array(data)
    equal = common_prefixes(data, suffixes, LENGTH) >= LENGTH
    group = np.cumsum(~equal)
    owner = np.repeat(np.arange(len(kept), dtype=np.int32), lengths)[suffixes]
    inside = suffixes - offsets[owner]
    whole = inside <= lengths[owner] - LENGTH
    owner, inside, group = owner[whole], inside[whole], group[whole]
    stretch = kept[owner]
    shared = np.zeros(len(group), dtype=bool)
    shared[1:] = group[1:] == group[:-1]
    shared[:-1] |= shared[1:]
    first = np.ones(len(group), dtype=bool)
    at = np.flatnonzero(shared)
    first[at] = _earliest(group[at], [x[stretch[at]] for x in place[:3]] + [start[stretch[at]] + inside[at]])
    again = ~first
    # Neighbouring windows of a stretch become one range.
    flags = np.zeros(len(data) + 1, dtype=bool)
    flags[offsets[owner[again]] + inside[again]] = True
    begins = np.flatnonzero(flags[:-1] & ~np.append(False, flags[:-2]))
    ends = np.flatnonzero(flags[:-1] & ~flags[1:])
    which = np.searchsorted(offsets, begins, side="right") - 1
    lead = start[kept[which]] - offsets[which]
    found.append((block[kept[which]], row[kept[which]], begins + lead, ends + lead + LENGTH))
    spread = first & (rows["spread"].to_numpy()[stretch] > 1)
    stretch, inside, text_at = stretch[spread], inside[spread], offsets[owner[spread]] + inside[spread]
    windows = pa.table({
        "window": RangeHash(data)(text_at, text_at + LENGTH).astype(np.int64), "order": place[0][stretch],
        "block": block[stretch], "row": row[stretch], "start": start[stretch] + inside,
    })
    return _removed(*(np.concatenate(x) for x in zip(*found, strict=True))), windows.sort_by("window")


def remove_repeats(
    docs: DataFrame, text: str = "text", order: str = "doc_id", as_text: bool = False, shard_stretches: int = SHARD_STRETCHES
) -> DataFrame:
    """Remove each byte that a repeated string of ``LENGTH`` bytes covers.

    A string is repeated if it also starts earlier: in a document with a
    smaller ``order`` (an integer; null comes first), or earlier in the same
    one. Documents with equal ``order`` are taken as they lie in the table. All
    strings are judged on the input. The text column gets the remaining bytes;
    with ``as_text`` they stay text, without the rest of characters that were
    cut. ``n_bytes``, ``n_removed`` and ``n_spans`` are added; a null text is
    empty. All other columns stay.
    """
    counts = ("n_bytes", "n_removed", "n_spans")
    kept = [f for f in docs.schema.fields if f.name.lower() not in counts and f.name != text]
    place = F.coalesce(F.col(order).cast("long"), F.lit(-(2**63)))
    names = [f"c{i}" for i in range(len(kept))]
    rows = docs.select(
        F.coalesce(F.col(text), F.lit("")).alias("text"), place.alias("order"), *(F.col(f"`{f.name}`").alias(x) for f, x in zip(kept, names, strict=True))
    )
    blocks = make_blocks(rows, "text", "texts", lambda part: {"docs": part}, ["docs"])
    frequent = reply(send(blocks, "docs", _ask_names), _frequent_names(shard_stretches))
    number = 4 * buckets(docs)

    def stretches(block: int, part: pa.RecordBatch, replies: list[tuple[int, pa.RecordBatch]]) -> pa.Table:
        data, offsets = buffers(part["text"])
        name, row, first, stop, _ = named_stretches(data, offsets)
        known = np.concatenate([x["name"].to_numpy() for _, x in replies] or [name[:0]])
        spread = np.concatenate([x["spread"].to_numpy() for _, x in replies] or [name[:0]])
        by = np.argsort(known)
        known, spread = known[by], spread[by]
        at = np.minimum(np.searchsorted(known, name), max(len(known) - 1, 0))
        use = np.flatnonzero(known[at] == name) if len(known) else at[:0]
        name, row, first, stop, spread = name[use], row[use], first[use], stop[use], spread[at[use]] if len(known) else use
        own = (first * 31 + row) % np.maximum(spread, 1)
        shard = (name + own * 7919) % number
        place = part["order"].to_numpy()
        packed = []
        for bucket, at in split_by_bucket(shard, number):
            strings, _ = _cut(data, first[at], stop[at] + LENGTH)
            columns = [np.full(len(at), block), spread[at], place[row[at]], row[at], first[at] - offsets[row[at]]]
            packed.append((bucket, pack(pa.RecordBatch.from_arrays([*map(pa.array, columns), strings], names=_STRETCH))))
        return pa.table({"shard": pa.array([x for x, _ in packed], pa.int64()), "data": pa.array([x for _, x in packed], pa.binary())})

    sent = finish(blocks, "docs", frequent, stretches, T.StructType([T.StructField("shard", T.LongType()), T.StructField("data", T.BinaryType())]))
    found = written(sent.groupBy("shard").applyInArrow(lambda shard: _search(shard, number), _FOUND), "repeats")
    merged = found.where("kind = 'windows'").groupBy("place").applyInArrow(_merge, _FOUND)
    removed = found.where("kind = 'removed'").unionByName(merged)
    answers = removed.select(F.col("place").alias("block"), F.lit(0).cast("long").alias("bucket"), "data")

    def build(_: int, part: pa.RecordBatch, replies: list[tuple[int, pa.RecordBatch]]) -> pa.Table:
        data, offsets = buffers(part["text"])
        ranges = [np.concatenate([x[name].to_numpy() for _, x in replies] or [offsets[:0]]) for name in ("row", "start", "end")]
        gone = covered(len(data), offsets[ranges[0]] + ranges[1], offsets[ranges[0]] + ranges[2])
        begins = gone & ~np.append(False, gone[:-1])
        starts = offsets[:-1][np.diff(offsets) > 0]
        begins[starts] = gone[starts]
        sums = [np.append(0, np.cumsum(x, dtype=np.int64))[offsets] for x in (gone, begins)]
        if as_text and len(data):
            character = np.cumsum(data & 0xC0 != 0x80) - 1
            gone = (np.bincount(character, weights=gone) > 0)[character]
        ends = np.append(0, np.cumsum(~gone, dtype=np.int64))[offsets]
        left = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(part), [None, pa.py_buffer(ends), pa.py_buffer(data[~gone])])
        left = left.cast(pa.binary())
        columns = [part[x] for x in names] + [left.cast(pa.string()) if as_text else left]
        columns += [pa.array(x) for x in (np.diff(offsets), *map(np.diff, sums))]
        return pa.table(columns, names=[*(f.name for f in kept), text, *counts])

    kind = T.StringType() if as_text else T.BinaryType()
    schema = T.StructType([*kept, T.StructField(text, kind), *(T.StructField(x, T.LongType()) for x in counts)])
    return finish(blocks, "docs", answers, build, schema)


_FOUND = "kind string, place long, data binary"


def _search(shard: pa.Table, number: int) -> pa.Table:
    """Search one shard: ranges to remove by block, and windows to merge by range of their hashes."""
    release_memory()  # of the shard before
    parts = [unpack(x) for x in shard["data"].combine_chunks()]
    removed, windows = repeated_windows(pa.Table.from_batches(parts))
    bounds = np.linspace(-(2**63), 2**63, number, endpoint=False)[1:].astype(np.int64)
    cuts = np.concatenate([[0], np.searchsorted(windows["window"].to_numpy(), bounds), [len(windows)]])
    slices = [(i, windows.slice(a, b - a)) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a]
    packed = [(i, pack(x.combine_chunks().to_batches()[0])) for i, x in slices]
    return pa.table({
        "kind": pa.array(["removed"] * len(removed) + ["windows"] * len(packed), pa.string()),
        "place": pa.array(removed["block"].to_pylist() + [i for i, _ in packed], pa.int64()),
        "data": pa.array(removed["data"].to_pylist() + [x for _, x in packed], pa.binary()),
    })


def _merge(rows: pa.Table) -> pa.Table:
    """Merge the sorted windows of several shards; all but the earliest of equal ones go."""
    names = ("window", "order", "block", "row", "start")
    runs = [[x[name].to_numpy().copy() for name in names] for x in map(unpack, rows["data"].combine_chunks())]
    known, lost = runs[0], []
    for run in runs[1:]:
        at = np.searchsorted(known[0], run[0])
        same = np.flatnonzero(known[0][np.minimum(at, len(known[0]) - 1)] == run[0])
        old, new = [x[at[same]] for x in known], [x[same] for x in run]
        sooner = np.zeros(len(same), dtype=bool)
        for a, b in zip(new[:0:-1], old[:0:-1], strict=True):
            sooner = (a < b) | (a == b) & sooner
        lost.append([np.where(sooner, a, b) for a, b in zip(old, new, strict=True)])
        for column, values in zip(known, new, strict=True):
            column[at[same][sooner]] = values[sooner]
        fresh = np.delete(np.arange(len(run[0])), same)
        known = [np.insert(a, at[fresh], b[fresh]) for a, b in zip(known, run, strict=True)]
    _, _, block, row, start = (np.concatenate(x) for x in zip([x[:0] for x in known], *lost, strict=True))
    removed = _removed(block, row, start, start + LENGTH)
    return pa.table([pa.array(["removed"] * len(removed), pa.string()), removed["block"], removed["data"]], names=["kind", "place", "data"])
