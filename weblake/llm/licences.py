"""Licence texts and statements in documents, by matching statistics.

All templates share one suffix automaton over words. A document streams
through it word by word; the automaton's state tells the longest run of words
that ends here and stands in some template. Long runs that follow each other in
one template are chained into a covered span.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass, field
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weblake.llm.text import ALPHANUMERIC, Words, add_columns, gram_hashes

# Words that name a licence wherever they stand together.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Label and opening or usual notice of common public licences, in lower case.
TEMPLATES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software"),
    ("mit", "released under the mit license"),
    ("apache", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("apache", "licensed under the apache license version 2 0"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("cc-by", "licensed under cc by 4 0"),
    ("cc-by-sa", "this work is licensed under a creative commons attribution sharealike 4 0 international license"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("cc-by-nc", "this work is licensed under a creative commons attribution noncommercial 4 0 international license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
]
SHORTEST_RUN = 3  # words of a run that counts towards a span
LONGEST_GAP = 8  # words between two runs of one span
LEAST_COVERED = 0.8  # share of a template that gives its label


@dataclass
class SuffixAutomaton:
    """Automaton of all word runs of the templates.

    ``ends[state]`` maps each template that holds the state's run to the
    position behind the run's first occurrence there.
    """

    steps: list[dict[int, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    ends: list[dict[int, int]] = field(default_factory=lambda: [{}])
    paths: list[tuple[int, list[int]]] = field(default_factory=list)

    def _state(self, steps: dict[int, int], link: int, length: int) -> int:
        self.steps.append(steps)
        self.link.append(link)
        self.length.append(length)
        self.ends.append({})
        return len(self.link) - 1

    def _split(self, source: int, word: int) -> int:
        """The state of the run source + word alone, cut off a longer one if needed."""
        target = self.steps[source][word]
        if self.length[target] == self.length[source] + 1:
            return target
        copy = self._state(dict(self.steps[target]), self.link[target], self.length[source] + 1)
        self.link[target] = copy
        while source >= 0 and self.steps[source].get(word) == target:
            self.steps[source][word] = copy
            source = self.link[source]
        return copy

    def add(self, template: int, words: list[int]) -> None:
        last, path = 0, []
        for word in words:
            if word in self.steps[last]:
                last = self._split(last, word)
            else:
                new, source = self._state({}, 0, self.length[last] + 1), last
                while source >= 0 and word not in self.steps[source]:
                    self.steps[source][word] = new
                    source = self.link[source]
                self.link[new] = self._split(source, word) if source >= 0 else 0
                last = new
            path.append(last)
        self.paths.append((template, path))

    def finish(self) -> SuffixAutomaton:
        """Note for each state where its run first ends in each template."""
        for template, path in self.paths:
            for position, state in enumerate(path, 1):
                while state > 0 and template not in self.ends[state]:
                    self.ends[state][template] = position
                    state = self.link[state]
        return self


@dataclass
class LicenceIndex:
    labels: list[str]
    sizes: list[int]
    automaton: SuffixAutomaton
    pairs: np.ndarray  # hashes of all neighbouring template words
    phrases: list[tuple[str, np.ndarray]]


def _words(text: str) -> np.ndarray:
    return Words(pa.array([text]), ALPHANUMERIC).hashes


def build_index(templates: list[tuple[str, str]] = TEMPLATES, phrases: dict[str, str] = PHRASES) -> LicenceIndex:
    automaton, pairs, sizes = SuffixAutomaton(), [np.zeros(0, np.uint64)], []
    for number, (_, text) in enumerate(templates):
        words = _words(text)
        automaton.add(number, words.tolist())
        pairs.append(gram_hashes(words, np.arange(len(words) - 1), 2))
        sizes.append(len(words))
    named = [(label, _words(phrase)) for phrase, label in phrases.items()]
    return LicenceIndex([x for x, _ in templates], sizes, automaton.finish(), np.unique(np.concatenate(pairs)), named)


def matching_runs(words: list[int], automaton: SuffixAutomaton) -> list[tuple[int, int, dict[int, int]]]:
    """Longest runs that can't be extended: end, length and their ends in templates."""
    runs, state, length = [], 0, 0
    for position, word in enumerate(words):
        following = automaton.steps[state].get(word)
        if following is None:
            if length >= SHORTEST_RUN:
                runs.append((position, length, automaton.ends[state]))
            while state > 0 and following is None:
                state = automaton.link[state]
                length = automaton.length[state]
                following = automaton.steps[state].get(word)
        if following is not None:
            state, length = following, length + 1
    if length >= SHORTEST_RUN:
        runs.append((len(words), length, automaton.ends[state]))
    return runs


def chain(
    runs: list[tuple[int, int, dict[int, int]]], sizes: list[int]
) -> tuple[dict[int, int], dict[int, list[tuple[int, int]]]]:
    """Most words that a chain covers of each template, and the first word and end of its notices.

    Runs of a chain follow each other in the document, with ``LONGEST_GAP``
    words between them at most, and in the template. A notice is a chain that
    covers ``LEAST_COVERED`` of the template; of overlapping ones those are
    taken that cover the most words together.
    """
    best: dict[int, int] = {}
    open_chains: dict[int, list[tuple[int, int, int, int]]] = {}
    # By template: end, words covered up to there, first word, and how many entries come before it.
    notices: dict[int, list[tuple[int, int, int, int]]] = {}
    for end, length, places in runs:
        for template, place in places.items():
            start, covered = end - length, length
            found = [(start, covered)]
            near = [x for x in open_chains.get(template, []) if end - length - x[1] <= LONGEST_GAP]
            for first, stop, template_stop, words in near:
                new = min(length, end - stop, place - template_stop)  # what both have counts once
                if new > 0:
                    found.append((first, words + new))
                    if words + new > covered:
                        start, covered = first, words + new
            open_chains[template] = [*near, (start, end, place, covered)]
            best[template] = max(best.get(template, 0), min(covered, sizes[template]))
            taken = notices.setdefault(template, [])
            for first, words in found:
                words = min(words, sizes[template])
                if words / sizes[template] >= LEAST_COVERED:
                    before = bisect_right(taken, first, key=itemgetter(0))
                    total = words + (taken[before - 1][1] if before else 0)
                    if not taken or total > taken[-1][1]:
                        taken.append((end, total, first, before))
    spans = {}
    for template, taken in notices.items():
        at, spans[template] = len(taken), []
        while at:
            end, _, first, at = taken[at - 1]
            spans[template].append((first, end))
        spans[template].reverse()
    return best, spans


def scan_licences(docs: DataFrame, index: LicenceIndex | None = None, text: str = "text") -> DataFrame:
    """Add word count, phrase places, licence spans, labels and a score to documents.

    ``score`` is the largest share of a template that the text covers; shares
    of ``LEAST_COVERED`` or more give the template's label, and a span for each place. Phrases
    give their labels wherever they stand. Null texts have no words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index or build_index())

    def compute(part: pa.RecordBatch) -> list[pa.Array]:
        known, words = shared.value, Words(part[text], ALPHANUMERIC)
        n = len(part)
        starts, named = [np.zeros(0, np.int64)], [set() for _ in range(n)]
        for label, phrase in known.phrases:
            at = words.gram_starts(len(phrase))
            for i, word in enumerate(phrase):
                at = at[words.hashes[at + i] == word]
            starts.append(at)
            for doc in np.unique(words.doc[at]):
                named[doc].add(label)
        places = np.sort(np.concatenate(starts))
        bounds = np.searchsorted(places, words.first)
        count = np.diff(bounds)
        firsts = [int(places[a] - w) if b > a else None for a, b, w in zip(bounds, bounds[1:], words.first)]
        lasts = [int(places[b - 1] - w) if b > a else None for a, b, w in zip(bounds, bounds[1:], words.first)]
        score, labels = np.zeros(n), [set(x) for x in named]
        spans = [[] for _ in range(n)]
        for doc, runs in _runs(words, known).items():
            best, notices = chain(runs, known.sizes)
            for template, covered in best.items():
                score[doc] = max(score[doc], covered / known.sizes[template])
                for start, end in notices[template]:
                    labels[doc].add(known.labels[template])
                    spans[doc].append({"label": known.labels[template], "start": start, "end": end})
        return [
            pa.array(words.counts), pa.array(count), pa.array(firsts, pa.int64()), pa.array(lasts, pa.int64()),
            _listed(named), _listed(labels), pa.array(score), pa.array(spans, span_type),
        ]

    span_type = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    fields = [T.StructField(x, T.LongType()) for x in ("n_words", "n_base", "first_word", "last_word")]
    fields += [T.StructField("base_labels", T.StringType()), T.StructField("labels", T.StringType())]
    fields += [T.StructField("score", T.DoubleType()), T.StructField("spans", T.ArrayType(T.StructType([
        T.StructField("label", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
    ])))]
    return add_columns(docs, text, fields, compute)


def _listed(sets: list[set[str]]) -> pa.Array:
    return pa.array([",".join(sorted(x)) for x in sets], pa.string())


def _runs(words: Words, index: LicenceIndex) -> dict[int, list[tuple[int, int, dict[int, int]]]]:
    """Runs of each text that has any, by its own word numbers.

    Only stretches whose neighbouring words also neighbour in a template are
    streamed; every run of ``SHORTEST_RUN`` words lies in such a stretch.
    """
    pairs, at = words.grams(2)
    place = np.minimum(np.searchsorted(index.pairs, pairs), len(index.pairs) - 1)
    at = at[index.pairs[place] == pairs] if len(index.pairs) else at[:0]
    found: dict[int, list] = {}
    if not len(at):
        return found
    cuts = np.flatnonzero((np.diff(at) != 1) | (np.diff(words.doc[at]) != 0)) + 1
    for stretch in np.split(at, cuts):
        if len(stretch) + 1 >= SHORTEST_RUN:
            doc, first = int(words.doc[stretch[0]]), int(stretch[0])
            lead = first - int(words.first[doc])
            for end, length, ends in matching_runs(words.hashes[first:stretch[-1] + 2].tolist(), index.automaton):
                found.setdefault(doc, []).append((end + lead, length, ends))
    return found
