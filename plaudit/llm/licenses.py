"""License scan: find license statements in documents with a generalised suffix automaton.

The automaton holds every run of words of all license templates. Reading a text through it
gives matching statistics: at each word, the longest run ending there that some template
contains. Runs are then chained, in order, into spans of a template; a template that is
covered well enough labels the document.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from plaudit.llm.words import NON_ALPHANUMERIC, Words, chunks

#: Short phrases that label a document wherever they stand.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Opening statements of common licenses and usual one-line notices, with their labels.
TEMPLATES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files, to deal in the Software without restriction": "mit",
    "released under the MIT license": "mit",
    "licensed under the MIT license": "mit",
    "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License": "apache-2.0",
    "licensed under the Apache License, Version 2.0": "apache-2.0",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
    "License as published by the Free Software Foundation": "gpl",
    "under the terms of the GNU Lesser General Public License": "lgpl",
    "under the terms of the GNU Affero General Public License": "agpl",
    "licensed under a Creative Commons Attribution": "cc-by",
    "This is free and unencumbered software released into the public domain": "unlicense",
}

_FIELDS = [
    *(T.StructField(n, T.LongType()) for n in ("n_words", "n_base", "first_word", "last_word")),
    *(T.StructField(n, T.ArrayType(T.StringType())) for n in ("base_labels", "labels")),
    T.StructField(
        "spans",
        T.ArrayType(T.StructType([T.StructField("label", T.StringType()), T.StructField("first", T.LongType()), T.StructField("end", T.LongType()), T.StructField("coverage", T.DoubleType())])),
    ),
    T.StructField("score", T.DoubleType()),
]


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Mapping[str, str] = TEMPLATES,
    min_run: int = 3,
    min_coverage: float = 0.8,
) -> DataFrame:
    """`docs` with n_words, n_base, first_word, last_word, base_labels, labels, spans and score.

    Words of `text` are runs of ASCII letters and digits and of all other non-ASCII
    characters, without regard to ASCII case. n_base counts the places where a phrase's
    words stand one after another, first_word and last_word are the smallest and largest
    start of such a place (null if there is none), base_labels their labels. spans are word
    ranges [first, end) that chain runs of at least `min_run` words of one template and
    cover `min_coverage` of it; labels adds theirs. score is the best coverage, 1 for a
    phrase. Label lists are sorted and distinct. A null or empty text has no words and
    empty lists. Input columns with the names of the new ones are replaced.
    """
    docs = docs.drop(*(f.name for f in _FIELDS))
    automaton = SuffixAutomaton(list(phrases.items()), list(templates.items()))
    shared = docs.sparkSession.sparkContext.broadcast(automaton)
    return docs.mapInArrow(_scan(shared, min_run, min_coverage), T.StructType([*docs.schema.fields, *_FIELDS]))


class SuffixAutomaton:
    """All runs of words of the phrases and templates, as states with transitions on word hashes."""

    def __init__(self, phrases: list[tuple[str, str]], templates: list[tuple[str, str]]) -> None:
        self.step: list[dict[int, int]] = [{}]
        self.link, self.size = [-1], [0]
        self.ends: list[list[tuple[int, int]]] = [[]]
        self.labels = [label for _, label in templates]
        self.phrase_labels = [label for _, label in phrases]
        both = [text for text, _ in [*templates, *phrases]]
        words = Words(pa.array(both, pa.string()), NON_ALPHANUMERIC, lower=True)
        hashes, bounds = words.hashes().tolist(), words.first.tolist()
        each = [hashes[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        self.lengths = [len(x) for x in each[: len(templates)]]
        for k, text in enumerate(each):
            last = 0
            for i, word in enumerate(text):
                last = self._add(last, word)
                if k < len(templates):
                    self.ends[last].append((k, i + 1))
        self.phrases: list[list[tuple[int, int]]] = [[] for _ in self.step]
        for k, text in enumerate(each[len(templates) :]):
            state = 0
            for word in text:
                state = self.step[state][word]
            if text:
                self.phrases[state].append((len(text), k))
        by_size = sorted(range(1, len(self.step)), key=self.size.__getitem__)
        for state in by_size:  # a state's words end with those of its link
            self.phrases[state] = self.phrases[state] + self.phrases[self.link[state]]
        for state in reversed(by_size):
            self.ends[self.link[state]] = sorted({*self.ends[self.link[state]], *self.ends[state]}) if self.link[state] else []
        self.vocabulary = np.unique(np.array(hashes, np.uint64))

    def _new(self, step: dict[int, int], link: int, size: int) -> int:
        self.step.append(step)
        self.link.append(link)
        self.size.append(size)
        self.ends.append([])
        return len(self.step) - 1

    def _add(self, last: int, word: int) -> int:
        """Lengthen the run that ends in state `last` by a word; the new run's state."""
        if word in self.step[last]:
            return self._of_size(last, word)
        new = self._new({}, 0, self.size[last] + 1)
        while last >= 0 and word not in self.step[last]:
            self.step[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._of_size(last, word)
        return new

    def _of_size(self, state: int, word: int) -> int:
        """The state of exactly the longest run of `state` plus `word`, split off from a longer one if need be."""
        target = self.step[state][word]
        if self.size[target] == self.size[state] + 1:
            return target
        split = self._new(dict(self.step[target]), self.link[target], self.size[state] + 1)
        self.link[target] = split
        while state >= 0 and self.step[state].get(word) == target:
            self.step[state][word] = split
            state = self.link[state]
        return split

    def runs(self, words: list[int], offset: int) -> tuple[list[tuple[int, int]], list[tuple[int, int, int]]]:
        """Phrases as (start, phrase) and longest runs as (start, length, state) in words known to the automaton."""
        places, runs, state, size = [], [], 0, 0
        for i, word in enumerate(words, offset):
            if size and word not in self.step[state]:
                runs.append((i - size, size, state))
            while state and word not in self.step[state]:
                state = self.link[state]
                size = self.size[state]
            if word in self.step[state]:
                state, size = self.step[state][word], size + 1
                places += [(i - n + 1, k) for n, k in self.phrases[state] if n <= size]
        if size:
            runs.append((offset + len(words) - size, size, state))
        return places, runs

    def chains(self, runs: list[tuple[int, int, int]], min_run: int) -> list[tuple[int, int, int, float]]:
        """(template, first word, end, share of the template covered) of runs that follow each other in a template."""
        open_: dict[int, list[int]] = {}
        done = []
        for start, size, state in runs:
            if size < min_run:
                continue
            for template, end in self.ends[state]:
                begin = end - size
                chain = open_.get(template)
                if chain and begin >= chain[1] - 1 and start - chain[2] <= self.lengths[template]:
                    chain[3] += end - max(begin, chain[1])
                    chain[1], chain[2] = end, start + size
                    continue
                if chain:
                    done.append((template, chain))
                open_[template] = [start, end, start + size, size]
        done += open_.items()
        return [(k, c[0], c[2], c[3] / self.lengths[k]) for k, c in done]


def _scan(shared, min_run: int, min_coverage: float):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        for batch in chunks(batches):
            words = Words(batch.column("text"), NON_ALPHANUMERIC, lower=True)
            rows = [[int(n), 0, None, None, set(), set(), [], 0.0] for n in words.counts]
            for k, places, runs in _matches(words, automaton):
                row, zero = rows[k], int(words.first[k])
                if places:
                    starts = [i - zero for i, _ in places]
                    row[1] += len(starts)
                    row[2] = min(starts) if row[2] is None else min(row[2], *starts)
                    row[3] = max(starts) if row[3] is None else max(row[3], *starts)
                    row[4] |= {automaton.phrase_labels[p] for _, p in places}
                    row[7] = 1.0
                for template, first, end, share in automaton.chains(runs, min_run):
                    row[7] = max(row[7], share)
                    if share >= min_coverage:
                        row[5].add(automaton.labels[template])
                        row[6].append({"label": automaton.labels[template], "first": first - zero, "end": end - zero, "coverage": share})
            for row in rows:
                row[4], row[5] = sorted(row[4]), sorted(row[4] | row[5])
            columns = [pa.array(list(x), t) for x, t in zip(zip(*rows, strict=True), _ARROW, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *(f.name for f in _FIELDS)])

    return scan


_ARROW = [
    *[pa.int64()] * 4,
    *[pa.list_(pa.string())] * 2,
    pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("end", pa.int64()), ("coverage", pa.float64())])),
    pa.float64(),
]


def _matches(words: Words, automaton: SuffixAutomaton) -> Iterator[tuple[int, list, list]]:
    """Per text, phrases and runs in its stretches of at least two words that occur in some template."""
    hashes, vocabulary = words.hashes(), automaton.vocabulary
    if not len(hashes) or not len(vocabulary):
        return
    known = vocabulary[np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)] == hashes
    starts = known.copy()
    starts[1:] &= ~known[:-1]
    edges = words.first[:-1][words.counts > 0]
    starts[edges] = known[edges]
    ends = known.copy()
    ends[:-1] &= ~known[1:] | starts[1:]
    begin, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    long = end - begin > 1
    begin, end = begin[long], end[long]
    owner = np.searchsorted(words.first, begin, "right") - 1
    k, places, runs = -1, [], []
    for text, a, b in zip(owner.tolist(), begin.tolist(), end.tolist(), strict=True):
        if text != k:
            if places or runs:
                yield k, places, runs
            k, places, runs = text, [], []
        more = automaton.runs(hashes[a:b].tolist(), a)
        places += more[0]
        runs += [r for r in more[1] if r[1] > 1]
    if places or runs:
        yield k, places, runs
