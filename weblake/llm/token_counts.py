"""Token counts of texts, kept in a cache by content and tokenizer version.

A count is stored under the digest of the normalised text and the digest of
the tokenizer, so a later run encodes only texts that no earlier one has seen.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weblake.llm.byte_pairs import PATTERN
from weblake.llm.text import add_columns, quoted

KEPT_PIECES = 500_000  # piece lengths that a task remembers before it starts afresh
CACHE = T.StructType([
    T.StructField("content", T.StringType()), T.StructField("tokenizer", T.StringType()), T.StructField("n_tokens", T.LongType()),
])


def text_counter(name: str, data: bytes) -> Callable[[list[str]], list[int]]:
    """A function that counts the tokens of texts as the tokenizer's library does.

    ``name`` tells the library by its ending: ``.json`` for tokenizers,
    ``.model`` for sentencepiece. No special tokens are added.
    """
    if name.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=data)
        return lambda texts: [len(x) for x in model.encode(texts, num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(data.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def whole(texts: list[str]) -> list[int]:
        return [len(x) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    return _by_pieces(whole, json.loads(data)) or whole


def _by_pieces(whole: Callable[[list[str]], list[int]], settings: dict) -> Callable[[list[str]], list[int]] | None:
    """Count by pieces where the tokenizer encodes each piece on its own.

    That holds for byte-level BPE with the usual split pattern. Each distinct
    piece is encoded once; texts with an added token's string go in whole.
    """
    cut = settings.get("pre_tokenizer") or {}
    plain = cut.get("type") == "ByteLevel" and not cut.get("add_prefix_space") and cut.get("use_regex", True)
    if not plain or settings.get("normalizer") or settings["model"].get("type") != "BPE" or settings["model"].get("dropout"):
        return None
    added = [x["content"] for x in settings.get("added_tokens", [])]
    find, known = regex.compile(PATTERN).findall, {}

    def count(texts: list[str]) -> list[int]:
        if len(known) > KEPT_PIECES:
            known.clear()
        special = [i for i, text in enumerate(texts) if any(x in text for x in added)]
        pieces = [find(text) for text in texts]
        new = list(set().union(*pieces).difference(known))
        known.update(zip(new, whole(new), strict=True))
        counts = [sum(map(known.__getitem__, x)) for x in pieces]
        for i, n in zip(special, whole([texts[i] for i in special]), strict=True):
            counts[i] = n
        return counts

    return count


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, text: str = "text") -> DataFrame:
    """Replace the text by ``n_bytes`` (UTF-8) and ``n_tokens``; other columns stay.

    ``cache`` is a folder of counts that this call reads and adds to. Null and
    empty texts have no tokens. Rows with equal texts are encoded once.
    """
    spark = docs.sparkSession
    with open(tokenizer, "rb") as file:
        data = file.read()
    version = hashlib.sha256(data).hexdigest()
    normal = F.coalesce(F.col(text), F.lit(""))
    digest = F.sha2(normal.cast("binary"), 256)
    new = docs.select(digest.alias("content"), normal.alias("text")).groupBy("content").agg(F.first("text").alias("text"))
    try:
        known = spark.read.schema(CACHE).parquet(cache).where(F.col("tokenizer") == version)
        new = new.join(known, "content", "left_anti")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    shared = spark.sparkContext.broadcast(data)
    counters: list[Callable] = []

    def compute(part: pa.RecordBatch) -> list[pa.Array]:
        if not counters:
            counters.append(text_counter(tokenizer, shared.value))
        return [pa.array(np.array(counters[0](part["text"].to_pylist()), np.int64))]

    counted = add_columns(new, "text", [T.StructField("n_tokens", T.LongType())], compute)
    counted.select("content", F.lit(version).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache)
    known = spark.read.schema(CACHE).parquet(cache).where(F.col("tokenizer") == version)
    known = known.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))  # two runs may add a text
    others = [c for c in docs.columns if c != text and c.lower() not in ("n_bytes", "n_tokens")]
    # Numbered names on the way, so that no name of the input clashes.
    rows = docs.select(*[quoted(c).alias(f"c{i}") for i, c in enumerate(others)], F.octet_length(normal).cast("long").alias("n_bytes"), digest.alias("content"))
    return rows.join(known, "content").drop("content").toDF(*others, "n_bytes", "n_tokens")
