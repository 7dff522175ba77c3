"""Questions and answers between blocks of documents and a corpus-wide table.

Whole documents are packed into blocks of a few megabytes and written once.
What a block has to know about the rest of the corpus (the ids of its distinct
words, or which of its hashes occur elsewhere) it asks for in packed requests,
one for each bucket of words or hashes. A bucket sees at most one request from
each block, however often a word occurs, so no key can become hot; its answers
return to the block, which finishes its documents.

The number of buckets is ``spark.sql.shuffle.partitions``: raise it with the
corpus, so that one bucket's distinct words or hashes fit in a task.
"""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from weblake.jobs.common import fresh_folder
from weblake.llm.text import buffers, release_memory, slices

BLOCK_BYTES = 4 << 20
BLOCK_ROWS = 1 << 19  # of very short texts
_ANSWER = pa.schema([("block", pa.int64()), ("bucket", pa.int64()), ("data", pa.binary())])
_REQUEST = "block long, bucket long, data binary"


def pack(rows: pa.RecordBatch) -> bytes:
    """Compressed rows. Lengths and the bytes of numbers are kept apart, which compresses them best."""
    columns = [_taken_apart(pa.concat_arrays([x])) for x in rows.columns]
    return zstandard.ZstdCompressor(level=3).compress(pickle.dumps((rows.schema, len(rows), columns)))


def unpack(data: pa.Scalar) -> pa.RecordBatch:
    schema, n, columns = pickle.loads(zstandard.ZstdDecompressor().decompress(data.as_buffer()))
    return pa.RecordBatch.from_arrays([_joined_up(x, f.type, n) for x, f in zip(columns, schema, strict=True)], schema=schema)


def _planes(values: np.ndarray) -> tuple[str, bytes]:
    """First bytes of all numbers, then their second bytes, and so on."""
    return values.dtype.str, values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _numbers(planes: tuple[str, bytes]) -> np.ndarray:
    kind = np.dtype(planes[0])
    return np.frombuffer(planes[1], np.uint8).reshape(kind.itemsize, -1).T.copy().view(kind).ravel()


def _lengths(offsets: np.ndarray) -> tuple[str, bytes]:
    lengths = np.diff(offsets)
    return _planes(lengths.astype(np.min_scalar_type(int(lengths.max(initial=0)))))


def _offsets(planes: tuple[str, bytes]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(_numbers(planes), dtype=np.int64)])


def _is_text(kind: pa.DataType) -> bool:
    return pa.types.is_binary(kind) or pa.types.is_large_binary(kind) or pa.types.is_string(kind) or pa.types.is_large_string(kind)


def _is_number(kind: pa.DataType) -> bool:
    return pa.types.is_integer(kind) or pa.types.is_floating(kind)


def _taken_apart(column: pa.Array):
    """Plain buffers of a column without nulls; any other column stays as it is."""
    if column.null_count:
        return column
    if _is_text(column.type):
        data, offsets = buffers(column)
        return _lengths(offsets), data.tobytes()
    if pa.types.is_list(column.type) and _is_number(column.type.value_type):
        return _lengths(column.offsets.to_numpy()), _planes(column.flatten().to_numpy())
    return _planes(column.to_numpy()) if _is_number(column.type) else column


def _joined_up(parts, kind: pa.DataType, n: int) -> pa.Array:
    if isinstance(parts, pa.Array):
        return parts
    if _is_text(kind):
        offsets = _offsets(parts[0]).astype(np.int64 if kind in (pa.large_binary(), pa.large_string()) else np.int32)
        return pa.Array.from_buffers(kind, n, [None, pa.py_buffer(offsets), pa.py_buffer(parts[1])])
    if pa.types.is_list(kind):
        return pa.ListArray.from_arrays(pa.array(_offsets(parts[0]).astype(np.int32)), pa.array(_numbers(parts[1]), kind.value_type))
    return pa.array(_numbers(parts), kind)


def written(rows: DataFrame, purpose: str) -> DataFrame:
    """The rows as a table in the shared folder; what follows doesn't recompute them."""
    folder = fresh_folder(rows.sparkSession, purpose)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def buckets(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def make_blocks(
    docs: DataFrame, text: str, purpose: str, build: Callable[[pa.RecordBatch], dict[str, pa.RecordBatch]], names: list[str]
) -> DataFrame:
    """Write a row for each block: its number and the packed batches named ``names``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 22
        for part in _joined(batches, text):
            made = build(part)
            columns = [pa.array([block], pa.int64()), *(pa.array([pack(made[x])], pa.binary()) for x in names)]
            yield pa.RecordBatch.from_arrays(columns, names=["block", *names])
            block += 1
            del part, made, columns
        release_memory()

    rows = docs.mapInArrow(run, ", ".join(["block long", *(f"{x} binary" for x in names)]))
    # Bucketed by block, so that ``finish`` needn't move the documents again.
    spark, table = docs.sparkSession, f"blocks_{uuid.uuid4().hex}"
    path = fresh_folder(spark, purpose)
    rows.write.bucketBy(buckets(docs), "block").option("path", path).option("compression", "none").saveAsTable(table)
    made = spark.table(table)
    made.schema  # resolved: it reads the files, and the name can go
    spark.sql(f"DROP TABLE {table}")
    return made


def _joined(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """Blocks of about equal size, whatever the batches' sizes."""
    waiting, size, rows = [], 0, 0
    for batch in batches:
        for part in slices(batch, text, BLOCK_BYTES // 2):
            waiting.append(part)
            size += pc.sum(pc.binary_length(part[text])).as_py() or 0
            rows += len(part)
            if size > BLOCK_BYTES // 2 or rows > BLOCK_ROWS:
                yield pa.concat_batches(waiting)
                waiting, size, rows = [], 0, 0
    if waiting:
        yield pa.concat_batches(waiting)


def send(blocks: DataFrame, name: str, request: Callable[[pa.RecordBatch, int], Iterator[tuple[int, pa.RecordBatch]]]) -> DataFrame:
    """Every block's requests, as rows of ``block``, ``bucket`` and packed ``data``.

    ``request`` turns the batch ``name`` of a block into (bucket, batch) pairs,
    below the given number of buckets.
    """
    number = buckets(blocks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, data in zip(batch["block"], batch[name], strict=True):
                asked = [(block.as_py(), bucket, pack(rows)) for bucket, rows in request(unpack(data), number)]
                if asked:
                    columns = [pa.array(x, f.type) for x, f in zip(zip(*asked, strict=True), _ANSWER, strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, schema=_ANSWER)
        release_memory()

    return blocks.select("block", name).mapInArrow(run, _REQUEST)


def reply(requests: DataFrame, answer: Callable[[list[pa.RecordBatch]], list[pa.RecordBatch]]) -> DataFrame:
    """Answers to requests, in the same form.

    ``answer`` sees all requests of a bucket together and returns a batch for each.
    """

    def run(rows: pa.Table) -> pa.Table:
        release_memory()  # of the bucket before
        rows = rows.combine_chunks()
        replies = answer([unpack(x) for x in rows["data"]])
        return pa.table([rows["block"], rows["bucket"], pa.array([pack(x) for x in replies], pa.binary())], schema=_ANSWER)

    return requests.groupBy("bucket").applyInArrow(run, _REQUEST)


def finish(
    blocks: DataFrame, name: str, answers: DataFrame,
    build: Callable[[int, pa.RecordBatch, list[tuple[int, pa.RecordBatch]]], pa.Table], schema: T.StructType,
) -> DataFrame:
    """Rows that ``build`` makes of a block's number, batch and answers by rising bucket."""
    arrow = to_arrow_schema(schema)

    def run(block: pa.Table, replies: pa.Table) -> pa.Table:
        if not block.num_rows:
            return arrow.empty_table()
        replies = replies.sort_by("bucket")
        found = [(b.as_py(), unpack(x)) for b, x in zip(replies["bucket"], replies["data"], strict=True)]
        made = build(block["block"][0].as_py(), unpack(block[name][0]), found).cast(arrow)
        release_memory()
        return made

    left = blocks.select("block", F.col(name))
    return left.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(run, schema)


def split_by_bucket(bucket: np.ndarray, number: int) -> Iterator[tuple[int, np.ndarray]]:
    """Positions of each bucket that has any."""
    order = np.argsort(bucket, kind="stable")
    bounds = np.searchsorted(bucket[order], np.arange(number + 1))
    for i in range(number):
        if bounds[i + 1] > bounds[i]:
            yield i, order[bounds[i]:bounds[i + 1]]
