"""Table-level jobs: each reads tables below ``root`` and returns one row per input row."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblake.jobs.common import fresh_folder, load
from weblake.llm.byte_pairs import decode, encode, read_ranks
from weblake.llm.contamination import find_contamination
from weblake.llm.language import fit_languages, fold, predict_language
from weblake.llm.licences import scan_licences
from weblake.llm.likelihood import read_pieces, score_texts
from weblake.llm.quality import apply_quality_rules, fit_quality
from weblake.llm.repeats import remove_repeats
from weblake.llm.similar import similar_groups
from weblake.llm.token_counts import count_tokens
from weblake.llm.toxicity import find_toxicity, fit_toxicity
from weblake.llm.warc import read_warc, write_warc


def _texts(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "documents").select("doc_id", "text")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ranks = read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    tokens = decode(encode(_texts(spark, root), ranks), ranks)
    return tokens.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three of four folds."""
    docs = load(spark, root, "documents").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(fold("doc_id", 4) != 2))
    found = predict_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words and items of the benchmark found in every document."""
    found = find_contamination(_texts(spark, root), load(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated",
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text counts and the quality verdict of every document."""
    docs = _texts(spark, root)
    found = apply_quality_rules(docs, fit_quality(docs, load(spark, root, "labels")))
    return found.drop("text")


def licence_statements(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases, labels and template coverage of every document."""
    return scan_licences(_texts(spark, root)).drop("text")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What repeated strings of 100 bytes take from every document."""
    left = remove_repeats(_texts(spark, root))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document, learned from six of seven folds."""
    docs = _texts(spark, root).withColumn("held_out", F.coalesce(fold("doc_id", 7) == 2, F.lit(False)))
    docs = docs.withColumn("training", ~F.col("held_out"))
    return score_texts(docs, read_pieces(tokenizer_file("piece_bpe_32k.model")), "training").drop("training")


def document_lengths(spark: SparkSession, root: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over a model's limit."""
    counts = count_tokens(_texts(spark, root), tokenizer_file("byte_bpe_50k.json"), fresh_folder(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives and list the records read back from them."""
    folder = fresh_folder(spark, "archive")
    write_warc(load(spark, root, "pages"), folder)
    records = read_warc(spark, folder, payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word runs."""
    return similar_groups(_texts(spark, root))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four of five folds."""
    docs = _texts(spark, root)
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    found = find_toxicity(docs, fit_toxicity(docs.where(~held_out), load(spark, root, "labels")))
    return found.select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), F.size("passages").cast("long").alias("n_passages"),
    )
