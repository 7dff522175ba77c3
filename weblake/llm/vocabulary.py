"""Documents as numbers of distinct words, and corpus-wide answers for each word.

A block holds its documents as sequences of word numbers and its distinct
words once. Only the distinct words travel to their buckets, where each word of
the corpus is looked at once; the answers come back to the block and are put
in the words' places.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from weblake.llm.blocks import finish, make_blocks, pack, reply, send, split_by_bucket, unpack, written
from weblake.llm.text import RangeHash, buffers

# The three bytes of a word's number within its block.
PLANES = ("word number, byte 0", "word number, byte 1", "word number, byte 2")


def word_blocks(
    docs: DataFrame, text: str, purpose: str, split: Callable[[pa.Array], tuple[pa.Array, np.ndarray]], counted: str | None = None
) -> DataFrame:
    """Blocks of ``docs``; all columns but the text are kept as they are.

    ``split`` gives the words of all texts together (as binary) and their
    number in each text. ``n`` of a distinct word counts it in the rows where
    the column ``counted`` is true, or in all rows.
    """

    def build(part: pa.RecordBatch) -> dict[str, pa.RecordBatch]:
        words, counts = split(part[text])
        coded = words.dictionary_encode()
        numbers = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        size = len(coded.dictionary)
        order = np.argsort(-np.bincount(numbers, minlength=size), kind="stable")  # frequent words get small numbers
        rank = np.empty(size, np.int64)
        rank[order] = np.arange(size)
        numbers = rank[numbers]
        if counted:
            flags = pc.fill_null(part[counted], False).to_numpy(zero_copy_only=False)
            times = np.bincount(numbers, weights=np.repeat(flags, counts), minlength=size).astype(np.int64)
        else:
            times = np.bincount(numbers, minlength=size)
        ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
        planes = [
            pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(counts), [None, pa.py_buffer(ends), pa.py_buffer((numbers >> (8 * i)).astype(np.uint8))]
            )
            for i in range(3)
        ]
        kept = [c for c in part.schema.names if c != text]
        return {
            "docs": pa.RecordBatch.from_arrays([*(part[c] for c in kept), *planes], names=[*kept, *PLANES]),
            "words": pa.RecordBatch.from_arrays([coded.dictionary.take(pa.array(order)), pa.array(times)], names=["word", "n"]),
        }

    return make_blocks(docs, text, purpose, build, ["docs", "words"])


def _request(words: pa.RecordBatch, number: int) -> Iterator[tuple[int, pa.RecordBatch]]:
    data, offsets = buffers(words["word"])
    hashes = RangeHash(data)(offsets[:-1], offsets[1:])
    for bucket, at in split_by_bucket((hashes % np.uint64(number)).astype(np.int64), number):
        rows, gaps = words.take(pa.array(at)), np.diff(at, prepend=0)  # gaps pack better than places
        gaps = gaps.astype(np.uint16 if gaps.max() < 1 << 16 else np.uint32)
        yield bucket, pa.RecordBatch.from_arrays([pa.array(gaps), *rows.columns], names=["gap", "word", "n"])


def _distinct(parts: list[pa.RecordBatch]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words of several batches, their counts, and the number of each row's word."""
    coded = pa.concat_arrays([x["word"] for x in parts]).dictionary_encode()
    numbers = coded.indices.to_numpy(zero_copy_only=False)
    times = np.bincount(numbers, weights=np.concatenate([x["n"].to_numpy() for x in parts]), minlength=len(coded.dictionary))
    return coded.dictionary, times.astype(np.int64), numbers


def ask_words(blocks: DataFrame, answer: Callable[[pa.Array, np.ndarray], dict[str, pa.Array]]) -> DataFrame:
    """Ask about every distinct word of the corpus once.

    ``answer`` gets distinct words and their counts in the corpus and returns
    columns with a value for each.
    """

    def run(parts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        words, times, numbers = _distinct(parts)
        found = answer(words, times)
        ends = np.cumsum([0, *map(len, parts)])
        own = [pa.array(numbers[a:b]) for a, b in zip(ends, ends[1:], strict=False)]
        return [
            pa.RecordBatch.from_arrays([part["gap"], *(x.take(at) for x in found.values())], names=["gap", *found])
            for part, at in zip(parts, own, strict=True)
        ]

    return reply(send(blocks, "words", _request), run)


def counted_words(blocks: DataFrame, purpose: str) -> DataFrame:
    """Write all distinct words that were counted: a row for each bucket.

    ``data`` packs the words and their counts ``n``; ``words`` and ``tokens``
    are the number of words and the sum of their counts.
    """

    def run(rows: pa.Table) -> pa.Table:
        words, times, _ = _distinct([unpack(x) for x in rows["data"].combine_chunks()])
        seen = times > 0
        table = pa.RecordBatch.from_arrays([words.filter(pa.array(seen)), pa.array(times[seen])], names=["word", "n"])
        return pa.table({
            "words": pa.array([len(table)], pa.int64()), "tokens": pa.array([int(times.sum())], pa.int64()),
            "data": pa.array([pack(table)], pa.binary()),
        })

    requests = send(blocks, "words", _request)
    return written(requests.groupBy("bucket").applyInArrow(run, "words long, tokens long, data binary"), purpose)


def finish_words(
    blocks: DataFrame, answers: DataFrame, build: Callable[[pa.RecordBatch, np.ndarray, np.ndarray, pa.RecordBatch], pa.Table], schema: T.StructType
) -> DataFrame:
    """Rows that ``build`` makes of a block's documents.

    It gets the other columns, the word numbers of all documents together,
    where each document's begin, and the answers in the order of the numbers.
    """

    def assemble(_: int, docs: pa.RecordBatch, replies: list[tuple[int, pa.RecordBatch]]) -> pa.Table:
        numbers, offsets = None, None
        for i, name in enumerate(PLANES):
            data, offsets = buffers(docs[name])
            part = data.astype(np.int32) << (8 * i)
            numbers = part if numbers is None else numbers | part
        if replies:
            places = np.concatenate([np.cumsum(x["gap"].to_numpy(), dtype=np.int64) for _, x in replies])
            found = pa.concat_batches([x.drop_columns(["gap"]) for _, x in replies]).take(pa.array(np.argsort(places)))
        else:  # no word at all
            found = None
        return build(docs, numbers, offsets, found)

    return finish(blocks, "docs", answers, assemble, schema)
