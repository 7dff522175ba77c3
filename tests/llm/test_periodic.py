"""Periodic runs of made-up texts against a search over all periods."""

from __future__ import annotations

import random

from weblake.llm.periodic import collapse_runs


def runs_of(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period), period)
            start = max(end, start) + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def left(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(x for i, x in enumerate(words) if i not in dropped)


def test_runs_equal_a_search_over_all_periods(spark):
    pick = random.Random(8)
    texts = [None, "", " \n", "a", "a " * 7, "é é\né  é é é", " ".join("ab" * 3000), "no run here at all " * 3]
    for _ in range(400):
        words = []
        for _ in range(pick.randint(0, 5)):
            unit = pick.choices("abcd"[:pick.randint(1, 4)], k=pick.randint(1, 9))
            words += unit * pick.randint(1, 8) + pick.choices("abc", k=pick.randint(0, 3))
        texts.append("  ".join(words))
    texts.append(" ".join(f"w{i % 900}" for i in range(4_000)))  # a long text with a long period
    docs = spark.createDataFrame([(i, x, "mine") for i, x in enumerate(texts)], "doc_id long, text string, Runs string")
    found = collapse_runs(docs.repartition(3))
    assert found.columns == ["doc_id", "text", "n_words", "runs", "collapsed"]
    for row in found.collect():
        words = (texts[row["doc_id"]] or "").split()
        expected = runs_of(words)
        assert row["n_words"] == len(words)
        assert [tuple(x) for x in row["runs"]] == expected
        assert row["collapsed"] == left(words, [tuple(x) for x in row["runs"]])
    assert collapse_runs(docs.limit(0)).isEmpty()
