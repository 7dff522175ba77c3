"""Toxicity of made-up texts, and segments against a search over all of them."""

from __future__ import annotations

import random

from weblake.llm.toxicity import best_segments, find_toxicity, fit_toxicity


def search(scores, low, high):
    """The best segment (the first and shortest), then those left and right of it."""
    best = None
    for start in range(low, high):
        for end in range(start + 1, high + 1):
            total = sum(scores[start:end])
            if total > 0 and (best is None or (total, start - end) > (best[0], best[1] - best[2])):
                best = total, start, end
    if best is None:
        return []
    return search(scores, low, best[1]) + [best[1:]] + search(scores, best[2], high)


def test_segments_equal_a_search_over_all():
    pick = random.Random(3)
    for _ in range(2000):
        size = pick.randint(1, 12)
        places = sorted(pick.sample(range(size), pick.randint(1, size)))
        # Powers of two are added without rounding; odd multiples leave no ties.
        gains = [pick.randint(1, 400) * 2 + 2 ** -(i + 3) for i in range(len(places))]
        scores = [-128.0] * size
        for place, gain in zip(places, gains):
            scores[place] = gain
        assert [x[:2] for x in best_segments(places, gains, 128.0)] == search(scores, 0, size)


def test_toxic_texts_are_told_from_clean_ones(spark):
    pick = random.Random(6)
    plain = [a + b for a in ("ka", "mi", "to", "re", "sul") for b in ("nor", "lom", "sen", "var")]
    rows = []
    for i in range(1200):
        words = pick.choices(plain, k=pick.randint(20, 80))
        toxic = i % 5 == 0
        if toxic:  # made-up insults: one stem with many endings
            for _ in range(2):
                words.insert(pick.randint(0, len(words)), "grobz" + pick.choice(plain))
        rows.append((i, " ".join(words), toxic))
    docs = spark.createDataFrame([x[:2] for x in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(x)) for i, _, x in rows if i % 3], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    odd = [(-1, None), (-2, ""), (-3, "?!"), (-4, "karnor " * 200_000 + "grobzlom grobzsen")]
    found = {x["doc_id"]: x for x in find_toxicity(docs.union(spark.createDataFrame(odd, docs.schema)), model).collect()}
    held_out = [(found[i]["toxicity"] >= 0.5, x) for i, _, x in rows if i % 3 == 0]
    assert sum(a == b for a, b in held_out) >= 0.97 * len(held_out)
    assert all(found[-i]["toxicity"] < 0.5 and found[-i]["passages"] == [] for i in (1, 2, 3))
    assert [x["start"] for x in found[-4]["passages"]] == [200_000]
    for i, text, toxic in rows[:50]:
        for passage in found[i]["passages"]:
            assert text.split()[passage["start"]].startswith("grobz")


def test_without_labels_all_texts_score_alike(spark):
    docs = spark.createDataFrame([(1, "a b", 3), (2, None, 4)], "doc_id long, text string, TOXICITY int")
    found = find_toxicity(docs, fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int")))
    assert found.columns == ["doc_id", "text", "passages", "toxicity"]
    assert len({x["toxicity"] for x in found.collect()}) == 1
    assert find_toxicity(docs.limit(0), fit_toxicity(docs.limit(0), spark.createDataFrame([(1, 1)], "doc_id long, toxic int"))).isEmpty()
