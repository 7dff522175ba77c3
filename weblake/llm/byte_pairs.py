"""Byte-level BPE encoding and decoding of whole corpora.

Texts are cut by the split pattern, each distinct piece of the corpus is
encoded once, and its ids return to every place where the piece stood.
"""

from __future__ import annotations

import base64
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from weblake.llm.text import add_columns, buffers, numbered, quoted
from weblake.llm.vocabulary import ask_words, finish_words, word_blocks

# The split pattern that the rank files are made for.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: base64 and a number on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def split_pieces(texts: pa.Array, pattern: str = PATTERN) -> tuple[pa.Array, np.ndarray]:
    """Pieces of all texts together, and their number in each text."""
    find = regex.compile(pattern).findall
    pieces = [find(x) if x else [] for x in texts.to_pylist()]
    return pa.array(chain.from_iterable(pieces), pa.string()).cast(pa.binary()), np.array([len(x) for x in pieces], np.int64)


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", pattern: str = PATTERN) -> DataFrame:
    """Replace the text by ``ids``, its token ids; all other columns stay.

    Each match of ``pattern`` is encoded separately and without special tokens.
    A null or empty text has no ids. A column named ``ids`` is replaced.
    """
    others = [f for f in docs.schema.fields if f.name != text and f.name.lower() != "ids"]
    kept = [T.StructField(f"c{i}", f.dataType) for i, f in enumerate(others)]
    docs = numbered(docs, [f.name for f in others], text=quoted(text))
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    kind = pa.uint16() if max(ranks.values(), default=0) < 1 << 16 else pa.int32()
    blocks = word_blocks(docs, "text", "pieces", lambda texts: split_pieces(texts, pattern))

    def answer(pieces: pa.Array, _: np.ndarray) -> dict[str, pa.Array]:
        encoder = tiktoken.Encoding("pieces", pat_str=r"(?s:.+)", mergeable_ranks=shared.value, special_tokens={})
        ids = encoder.encode_ordinary_batch(pieces.cast(pa.string()).to_pylist(), num_threads=1)
        return {"ids": pa.array(ids, pa.list_(kind))}

    def build(rows: pa.RecordBatch, numbers: np.ndarray, offsets: np.ndarray, found: pa.RecordBatch | None) -> pa.Table:
        others = [rows[f.name] for f in kept]
        if found is None:
            lists = pa.array([[]] * len(rows), pa.list_(pa.int32()))
        else:
            values = found["ids"].flatten().to_numpy().astype(np.int32)
            lengths = pc.list_value_length(found["ids"]).to_numpy()
            begins = np.cumsum(lengths) - lengths
            own = lengths[numbers]
            ends = np.concatenate([[0], np.cumsum(own)])
            ids = values[np.arange(ends[-1]) + np.repeat(begins[numbers] - ends[:-1], own)]
            lists = pa.ListArray.from_arrays(pa.array(ends[offsets].astype(np.int32)), pa.array(ids))
        return pa.table([*others, lists], names=[*(f.name for f in kept), "ids"])

    schema = T.StructType([*kept, T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return finish_words(blocks, ask_words(blocks, answer), build, schema).toDF(*[f.name for f in others], "ids")


def decode(tokens: DataFrame, ranks: dict[bytes, int], ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes of each row's tokens, looked up in the token table.

    Null ids decode to no bytes; an id that the table lacks is an error.
    """
    table = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    shared = tokens.sparkSession.sparkContext.broadcast(table)

    def compute(part: pa.RecordBatch) -> list[pa.Array]:
        lists = pc.fill_null(part[ids], [])
        data, offsets = buffers(pa.array(shared.value, pa.binary()).take(lists.flatten()))
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])
        joined = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(part), [None, pa.py_buffer(offsets[ends]), pa.py_buffer(data)])
        return [joined.cast(pa.binary())]

    return add_columns(tokens, ids, [T.StructField("decoded", T.BinaryType())], compute)
