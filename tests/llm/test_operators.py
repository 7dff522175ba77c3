"""Operators against brute force on small rows, and on empty tables."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa

from corpus_pipeline import keep_one_of_similar
from weblake.llm import similar
from weblake.llm.byte_pairs import PATTERN, decode, encode, read_ranks
from weblake.llm.contamination import find_contamination
from weblake.llm.language import fit_languages, predict_language
from weblake.llm.licences import scan_licences
from weblake.llm.likelihood import make_pieces, score_texts
from weblake.llm.quality import apply_quality_rules, fit_quality
from weblake.llm.repeats import LENGTH, remove_repeats
from weblake.llm.similar import similar_groups
from weblake.llm.suffixes import common_prefixes, suffix_array
from weblake.llm.token_counts import count_tokens
from weblake.llm.warc import read_warc, write_warc

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(re.sub(rb"[A-Z]", lambda x: x[0].lower(), (text or "").encode()))


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_byte_pairs_equal_the_library_and_decode_to_the_text(docs, rows, empty):
    import tiktoken

    ranks = read_ranks(tokenizer("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = {x["doc_id"]: x for x in decode(encode(docs, ranks), ranks).collect()}
    assert len(found) == len(rows)
    for key, text, _ in rows:
        assert found[key]["ids"] == library.encode_ordinary(text or "")
        assert bytes(found[key]["decoded"]) == (text or "").encode()
    assert encode(empty, ranks).count() == 0


def test_token_counts_equal_the_library_and_are_cached(spark, docs, rows, scratch):
    from tokenizers import Tokenizer

    path, cache = tokenizer("byte_bpe_50k.json"), os.path.join(scratch, "cache")
    library = Tokenizer.from_file(path)
    expected = {k: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False))) for k, t, _ in rows}
    for _ in range(2):
        found = count_tokens(docs, path, cache).collect()
        assert {x["doc_id"]: (x["n_bytes"], x["n_tokens"]) for x in found} == expected
    assert spark.read.parquet(cache).count() == len({t or "" for _, t, _ in rows})


def expected_repeats(rows):
    seen, left = set(), {}
    for key, text, _ in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for i in range(len(data) - LENGTH + 1):
            if data[i:i + LENGTH] in seen:
                gone[i:i + LENGTH] = True
            seen.add(data[i:i + LENGTH])
        left[key] = bytes(np.frombuffer(data, np.uint8)[~gone])
    return left


def test_repeats_are_removed_exactly_also_over_many_shards(docs, rows, empty):
    expected = expected_repeats(rows)
    for size in (4000, 1):
        found = remove_repeats(docs, shard_stretches=size).collect()
        assert {x["doc_id"]: bytes(x["text"]) for x in found} == expected
    assert remove_repeats(empty).count() == 0


def test_suffix_array_and_common_prefixes():
    data = np.frombuffer(b"banana bandana " * 9 + b"ban", np.uint8)
    text, order = data.tobytes(), suffix_array(data)
    assert [text[i:] for i in order] == sorted(text[i:] for i in range(len(text)))
    shared = [0] + [len(os.path.commonprefix([text[a:], text[b:]])) for a, b in zip(order, order[1:], strict=False)]
    assert common_prefixes(data, order, 20).tolist() == [min(x, 20) for x in shared]


def test_similar_texts_are_grouped_exactly_also_in_parts(docs, rows, empty):
    sets = []
    for _, text, _ in rows:
        own = words(text)
        sets.append({tuple(own[i:i + 4]) for i in range(len(own) - 3)} if len(own) > 3 else {tuple(own)} - {()})
    group, links = list(range(len(rows))), [0] * len(rows)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                links[i], links[j] = links[i] + 1, links[j] + 1
                low, high = sorted((group[i], group[j]))
                group = [low if x == high else x for x in group]
    expected = {key: (len(s), g, n) for (key, _, _), s, g, n in zip(rows, sets, group, links, strict=True)}
    for compared in (512, 1):
        found = similar_groups(docs, compared=compared).collect()
        assert {x["doc_id"]: (x["n_shingles"], x["component_id"], x["n_links"]) for x in found} == expected
    assert similar_groups(empty).count() == 0


def test_every_link_between_different_similar_texts_counts(spark):
    base = [f"w{i}" for i in range(100)]
    texts = [" ".join([*base, *(f"end{i}x{k}" for k in range(4 * (i % 4)))]) for i in range(12)] + ["quite another text of its own"]
    sets = [{tuple(t.split()[i:i + 4]) for i in range(len(t.split()) - 3)} for t in texts]
    expected = {i: sum(100 * len(a & b) >= 85 * len(a | b) for b in sets) - 1 for i, a in enumerate(sets)}
    assert len(set(expected.values())) > 2
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for compared in (512, 3, 1):
        found = {x["doc_id"]: x for x in similar_groups(table, compared=compared).collect()}
        assert {k: x["n_links"] for k, x in found.items()} == expected
        assert {k for k, x in found.items() if x["component_id"] == 0} == set(range(12))


def test_long_texts_are_linked_across_every_number_of_parts(spark, monkeypatch):
    pick = random.Random(3)
    texts = []
    for n in (230, 256, 290, 520, 600, 1030, 1200):  # either side of where sets are cut into more parts
        base = [f"w{pick.randrange(10**6)}" for _ in range(n)]
        for changes in (0, n // 90, n // 60, n // 50, n // 45, n // 20):
            own = list(base)
            for i in pick.sample(range(n), changes):
                own[i] = f"new{pick.randrange(10**6)}"
            texts.append(" ".join(own[:n - pick.choice((0, n // 30, n // 12))]))
    sets = [{tuple(t.split()[i:i + 4]) for i in range(len(t.split()) - 3)} for t in texts]
    expected = {i: sum(100 * len(a & b) >= 85 * len(a | b) for b in sets) - 1 for i, a in enumerate(sets)}
    assert 0 in expected.values() and max(expected.values()) > 1
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    for crowd in (similar.CROWD, 2):
        monkeypatch.setattr(similar, "CROWD", crowd)
        assert {x["doc_id"]: x["n_links"] for x in similar_groups(table).collect()} == expected


def test_texts_that_share_only_phrases_are_not_compared():
    """Ordinary text, made up for the test: few words, each with few followers."""
    pick = random.Random(4)
    after = {w: [pick.randrange(800) for _ in range(6)] for w in range(800)}
    texts = []
    for _ in range(1500):
        own = [pick.randrange(800)]
        while len(own) < 200:
            own.append(pick.choice(after[own[-1]]))
        texts.append(" ".join(map(str, own)))
    sets, first = similar.shingle_sets(pa.array(texts), 4)
    _, place, times = np.unique(sets, return_inverse=True, return_counts=True)
    level = np.floor(np.log2(times)).astype(np.uint8) + (times > 1)
    parts = similar.signed_parts(sets, first, np.minimum(level, 6)[place], 85)
    rows = parts.flatten()
    size, cells, keys = (rows.field(i) for i in range(3))
    text = np.repeat(np.arange(len(texts)), np.diff(parts.offsets.to_numpy()))
    own = np.repeat(np.arange(len(rows)), np.diff(keys.offsets.to_numpy()))
    keys = keys.flatten().to_numpy()
    order = np.argsort(keys, kind="stable")
    assert (np.diff(keys[order]) == 0).sum() > len(texts)  # many share a signature
    counts = np.stack([np.frombuffer(x, np.uint8) for x in cells.to_pylist()])
    own = own[order]
    assert len(similar.possible_links(keys[order], text[own], size.to_numpy()[own], counts[own], 85)[0]) == 0


def test_one_row_of_similar_texts_stays_also_without_ids(spark):
    one, two, three = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")
    lines = [(None, one), (7, one + " end"), (3, one), (3, one), (None, two), (None, two), (5, three), (5, "another text"), (None, None)]
    found = keep_one_of_similar(spark, spark.createDataFrame(lines, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, found), key=str) == sorted([(3, one), (None, two), (5, three), (5, "another text"), (None, None)], key=str)


def test_contamination_finds_every_window(spark, docs, rows, empty):
    long = next(t for _, t, _ in rows if t and len(t.split()) > 40)
    items = spark.createDataFrame([(1, " ".join(long.split()[5:25])), (2, "1 2"), (3, None), (4, "not there at all")], "item_id long, text string")
    found = {x["doc_id"]: x for x in find_contamination(docs, items).collect()}
    assert all(("1" in found[k]["items"]) == bool(t and " ".join(long.split()[5:25]) in t) for k, t, _ in rows)
    assert [k for k, t, _ in rows if "2" in found[k]["items"]] == [k for k, t, _ in rows if t == "1 2"]
    assert find_contamination(empty, items).count() == 0
    assert not find_contamination(docs, items.where("false")).where("contaminated").count()


def test_a_benchmark_in_many_parts_finds_the_same(spark, docs, rows):
    texts = [" ".join(t.split()[:20]) for _, t, _ in rows if t and len(t.split()) > 30]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    size = sum(len(t.encode()) for t in texts)
    whole, parts = (sorted(find_contamination(docs, items, index_bytes=n).collect()) for n in (size + 1, size // 4))
    assert parts == whole and sum(x["contaminated"] for x in whole) >= len(texts)


def test_language_of_held_out_texts(spark, empty):
    lines = [(i, ("the other thing with words " if i % 2 else "der andere ding mit wörtern ") * (1 + i % 5), "en" if i % 2 else "de") for i in range(40)]
    known = spark.createDataFrame(lines, "doc_id long, text string, lang string")
    model = fit_languages(known.where("doc_id < 30"))
    assert predict_language(known.where("doc_id >= 30"), model).where("lang_pred != lang").count() == 0
    odd = spark.createDataFrame([(1, None), (2, "12 !"), (3, "")], "doc_id long, text string")
    assert {tuple(x) for x in predict_language(odd, model).select("lang_pred", "score").collect()} == {("und", 0.0)}
    assert predict_language(empty, fit_languages(known.where("false"))).count() == 0


def test_quality_model_separates_and_counts(spark, docs, empty):
    lines = [(i, " ".join(f"word{(i * 7 + k) % 97}" for k in range(60)) + (" rubbish!! junk!!" * 5 if i % 2 else "")) for i in range(80)]
    known = spark.createDataFrame(lines, "doc_id long, text string")
    labels = known.selectExpr("doc_id", "cast(1 - doc_id % 2 as int) quality", "cast(null as int) toxic")
    model = fit_quality(known, labels)
    found = apply_quality_rules(known, model)
    assert found.where("kept != (doc_id % 2 = 0)").count() == 0
    counts = {x["doc_id"]: x for x in apply_quality_rules(docs, model).collect()}
    repeated = next(x for x in counts.values() if x["text"] == "a\n\na\n \nb\na")
    assert (repeated["n_words"], repeated["n_dup_lines"], repeated["n_repeat_words"]) == (4, 2, 0)
    assert apply_quality_rules(empty, model).count() == 0


def test_few_telling_words_make_a_long_text_toxic(spark):
    # Made-up labels: every fourth text has two telling words among 300 neutral ones.
    def text(i):
        own = [f"w{(i * 31 + k * k * 7) % 499}" for k in range(300)]
        return " ".join([*own[:150], *(["nasty", "vile"] if i % 4 == 0 else []), *own[150:]])

    known = spark.createDataFrame([(i, text(i)) for i in range(400)], "doc_id long, text string")
    labels = known.selectExpr("doc_id", "1 quality", "cast(doc_id % 4 = 0 as int) toxic")
    repeated = known.union(known.where("doc_id = 1")).union(known.where("doc_id = 1"))
    found = apply_quality_rules(known.where("doc_id >= 300"), fit_quality(repeated, labels.where("doc_id < 300")))
    assert found.where("kept != (doc_id % 4 != 0)").count() == 0


def test_licences(docs, empty):
    found = {x["doc_id"]: x for x in scan_licences(docs).collect()}
    named = [x for x in found.values() if x["labels"]]
    assert [(x["n_base"], x["first_word"], x["labels"], x["score"]) for x in named] == [(1, 3, "mit", 1.0)]
    assert scan_licences(empty).count() == 0


def test_every_place_of_a_licence_notice_has_a_span(spark):
    notice = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
    changed = notice.replace("binary", "other")
    text = " ".join([notice, notice, "and then " * 20, changed, "the end"])
    found = scan_licences(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    n = len(notice.split())
    assert [tuple(x) for x in found["spans"]] == [("bsd", 0, n), ("bsd", n, 2 * n), ("bsd", 2 * n + 40, 3 * n + 40)]
    assert (found["labels"], found["score"]) == ("bsd", 1.0)


def test_likelihood_sums_over_segmentations(docs, rows, empty):
    pieces = make_pieces([b" ka", b" k", b"an", b"n"], np.log([0.4, 0.2, 0.2, 0.2]))
    found = {x["doc_id"]: x for x in score_texts(docs.selectExpr("doc_id", "text", "doc_id % 2 = 0 as training"), pieces, "training").collect()}
    seen = [w for k, t, _ in rows if k % 2 == 0 for w in [*words(t), None]]
    for key, text, _ in rows:
        own = [*words(text), None]
        base = sum(np.log10((seen.count(w) + 1) / (len(seen) + len(set(seen)) + 1)) for w in own)
        assert (found[key]["n_tokens"], found[key]["n_known"]) == (len(own), sum(w in seen for w in own))
        assert abs(found[key]["base_score"] - base) < 1e-6 * (1 - base) and found[key]["score"] < 0
    assert score_texts(empty.selectExpr("*", "true as training"), pieces, "training").count() == 0


def test_archives_round_trip(spark, scratch):
    pages = [(i, f"http://a/{i} %", f"<p>{i % 7}</p>" * 50) for i in range(60)] + [(60, None, None), (61, "u", ""), (5, "again", "<p>5</p>" * 50)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = os.path.join(scratch, "archive")
    assert write_warc(table, folder, shard_bytes=4000, file_bytes=1500).count() > 2
    found = read_warc(spark, folder).collect()
    assert sorted((x["page_id"], x["uri"] or "") for x in found) == sorted((a, b or "") for a, b, _ in pages)
    firsts = {}
    for page, _, html in sorted(pages, key=lambda x: x[0]):
        firsts.setdefault(html or "", page)
    responses = {x["page_id"]: bytes(x["payload"]).decode() for x in found if x["record_type"] == "response"}
    assert responses == {page: html for html, page in firsts.items()}
    assert all(x["refers_to"] in responses for x in found if x["record_type"] == "revisit")
