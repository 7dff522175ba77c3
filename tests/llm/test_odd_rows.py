"""Every text operator on nulls, empty, long and repeated texts, empty tables and clashing column names."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest

from weblake.llm.byte_pairs import encode, read_ranks
from weblake.llm.contamination import find_contamination
from weblake.llm.language import fit_languages, predict_language
from weblake.llm.licences import scan_licences
from weblake.llm.likelihood import make_pieces, score_texts
from weblake.llm.periodic import collapse_runs
from weblake.llm.quality import apply_quality_rules, fit_quality
from weblake.llm.repeats import remove_repeats
from weblake.llm.similar import similar_groups
from weblake.llm.token_counts import count_tokens
from weblake.llm.toxicity import find_toxicity, fit_toxicity

# Names that operators use inside, or that need quoting.
EXTRA = ["_content", "content", "hit_before", "items_before", "hit_words", "a.b", "c0", "block", "data", "place", "row"]
TEXTS = [None, "", " \n\t", "one", "one two three four five six", "one two three four five six", "é" * 3_000, "the cat sat on mats " * 8_000]


NAMES = [
    "byte pairs", "contamination", "contamination in parts", "language", "licences", "likelihood", "periodic", "quality", "repeats",
    "token counts", "toxicity",
]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def operators(spark, scratch):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([("b1", "two three four five")], "item_id string, text string")
    return {
        "byte pairs": lambda d: encode(d, read_ranks(tokenizer("byte_bpe_50k.tiktoken"))),
        "contamination": lambda d: find_contamination(d, items),
        "contamination in parts": lambda d: find_contamination(d, items, index_bytes=8),
        "language": lambda d: predict_language(d, fit_languages(d.selectExpr("doc_id", "text", "'en' lang"))),
        "licences": scan_licences,
        "likelihood": lambda d: score_texts(d.selectExpr("*", "doc_id < 5 as training"), make_pieces([b" one", b"e"], np.log([0.5, 0.5])), "training"),
        "periodic": collapse_runs,
        "quality": lambda d: apply_quality_rules(d, fit_quality(d, labels)),
        "repeats": remove_repeats,
        "token counts": lambda d: count_tokens(d, tokenizer("byte_bpe_50k.json"), os.path.join(scratch, "cache")),
        "toxicity": lambda d: find_toxicity(d, fit_toxicity(d, labels)),
    }


@pytest.mark.parametrize("name", NAMES)
def test_operators_keep_rows_and_other_columns(spark, scratch, name):
    rows = [(i % 7, text, *(f"{x}{i}" for x in EXTRA)) for i, text in enumerate(TEXTS)]
    columns = ", ".join(f"`{x}` string" for x in EXTRA)
    docs = spark.createDataFrame(rows, f"doc_id long, text string, {columns}")
    operator = operators(spark, scratch)[name]
    found = operator(docs)
    assert set(EXTRA) <= set(found.columns)
    kept = found.select("doc_id", *[f"`{x}`" for x in EXTRA]).collect()
    assert Counter(map(tuple, kept)) == Counter((x[0], *x[2:]) for x in rows)
    assert operator(docs.limit(0)).isEmpty()


def test_groups_of_similar_texts_accept_odd_rows(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = {x["doc_id"]: x["component_id"] for x in similar_groups(docs).collect()}
    assert found == {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 5: 4, 6: 6, 7: 7}
    assert similar_groups(docs.limit(0)).isEmpty()
