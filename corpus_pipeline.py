"""From raw documents to clean training tokens, stage by stage.

Each stage takes the rows that its predecessor left, applies one operator to
all of them and returns what is left. ``run`` writes every stage's rows to the
shared folder and reads them back, so a lost machine costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblake.jobs.common import load
from weblake.llm.blocks import written
from weblake.llm.byte_pairs import decode, encode, read_ranks
from weblake.llm.contamination import find_contamination
from weblake.llm.quality import apply_quality_rules, fit_quality
from weblake.llm.queries import tokenizer_file
from weblake.llm.repeats import remove_repeats
from weblake.llm.similar import similar_groups


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    model = fit_quality(docs, load(spark, root, "labels"))
    return apply_quality_rules(docs, model).where("kept").select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest id.

    Near duplicates share 80 % of their five-word runs. Rows without an id come
    after all others; of rows with the same id, or none, one is kept.
    """
    # Written, so that a row has the same number whenever it is read.
    rows = written(docs.withColumn("row", F.monotonically_increasing_id()), "numbered")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    groups = similar_groups(rows.select(place.alias("place"), "text"), "place", size=5, percent=80)
    chosen = groups.where("place.row = component_id.row").select("place.row")
    return rows.join(chosen, "row", "left_semi").select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut strings of 100 bytes or more that stand earlier; drop documents of which nothing is left."""
    left = remove_repeats(docs, as_text=True).where("text != ''")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents of which benchmark items make up a twentieth or more."""
    return find_contamination(docs, load(spark, root, "benchmark")).where("not contaminated").select(docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every text, with the text that they decode to."""
    ranks = read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    tokens = decode(encode(docs, ranks), ranks)
    return tokens.withColumn("n_tokens", F.size("ids")).withColumn("text", F.col("decoded").cast("string")).drop("decoded")


STAGES = [
    ("quality rules", keep_good),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("suffix-array dedup", remove_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE encoding and decoding", to_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``."""
    docs = load(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.lower().replace(" ", "-"))
    return docs
