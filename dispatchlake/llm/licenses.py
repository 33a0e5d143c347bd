"""Licence scan with a generalised suffix automaton of licence templates.

The automaton holds every run of words of every template. A text streams through it word by
word; at each word it knows the longest run that ends there and is part of some template.
Long runs of one template are chained in order into a span, and a template is reported when
its span covers enough of it. Short phrases that name a licence count wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlake.llm.words import plain_words

# Phrases that name a licence, and its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Notices that a file carries for a licence; the texts are fixed by the licences.
TEMPLATES = {
    "agpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "apache-2": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
    "apache-2 terms": "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "cc0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "epl-2": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    "gpl": "This work is licensed under the GNU General Public License",
    "gpl notice": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "lgpl": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction",
    "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "all-rights-reserved": "All rights reserved",
}
# Matches of fewer words are not chained unless they are the whole template, and so much of a
# template must be covered.
CHAIN_WORDS, COVERED = 4, 0.7


class SuffixAutomaton:
    """All word runs of several templates. State 0 is the empty run; a state's ``length`` is its
    longest run, ``link`` leads to the longest shorter run that occurs in more places."""

    def __init__(self, templates: list[list[str]]):
        self.next: list[dict[str, int]] = [{}]
        self.link, self.length = [-1], [0]
        # The places (template, last word) where the runs of a state end.
        self.ends: list[set[tuple[int, int]]] = [set()]
        for t, words in enumerate(templates):
            last = 0
            for at, word in enumerate(words):
                last = self._extend(last, word)
                self.ends[last].add((t, at))
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            self.ends[self.link[state]] |= self.ends[state]

    def _add(self, length: int, link: int, transitions: dict[str, int]) -> int:
        self.next.append(transitions)
        self.link.append(link)
        self.length.append(length)
        self.ends.append(set())
        return len(self.next) - 1

    def _split(self, state: int, word: str) -> int:
        """The state reached from ``state`` by ``word``, made exactly one word longer than it."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        short = self._add(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = short
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = short
            state = self.link[state]
        return short

    def _extend(self, last: int, word: str) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new, state = self._add(self.length[last] + 1, 0, {}), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def matches(self, words: list[str]) -> Iterator[tuple[int, int, int]]:
        """(last word, length, state) of each longest run that the next word does not extend."""
        state, length = 0, 0
        for at, word in enumerate(words):
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
                continue
            if length:
                yield at - 1, length, state
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
        if length:
            yield len(words) - 1, length, state


Span = tuple[int, int, str, float]


def best_spans(spans: list[Span]) -> list[Span]:
    """The spans (first word, last word, label, covered share) in order. Notices of related
    licences share most of their words, so of overlapping spans only the one that covers most of
    its template stays."""
    best, together, end = [], [], -1
    for span in [*sorted(spans), None]:
        if span is None or span[0] > end:
            taken: list[Span] = []
            for s in sorted(together, key=lambda s: (-s[3], s[0] - s[1], s)):
                if all(s[0] > t[1] or t[0] > s[1] for t in taken):
                    taken.append(s)
            best += sorted(taken)
            together = []
        if span is not None:
            together.append(span)
            end = max(end, span[1])
    return best


class LicenceScanner:
    """Phrases and templates in one automaton; ``scan`` reads one text."""

    def __init__(self, phrases: Mapping[str, str] = PHRASES, templates: Mapping[str, str] = TEMPLATES):
        named = [(plain_words(p), label, True) for p, label in phrases.items()]
        named += [(plain_words(text), label.split(" ")[0], False) for label, text in templates.items()]
        self.words, self.labels, self.exact = (list(x) for x in zip(*named))
        self.shortest = min(map(len, self.words))
        self.automaton = SuffixAutomaton(self.words)

    def scan(self, text: str | None) -> dict:
        """Number of words; phrase places (start, label); chained template spans (start, end, label, covered share)."""
        words = plain_words(text)
        places: set[tuple[int, str]] = set()
        chains: dict[int, list[list[int]]] = {}
        for last, length, state in self.automaton.matches(words):
            if length < self.shortest:
                continue
            # Phrases lie anywhere inside a maximal run, so look at each shorter run's places too.
            start = last - length + 1
            for t, end in self.automaton.ends[state]:
                first = end - length + 1
                if not self.exact[t]:
                    if length >= CHAIN_WORDS or length == len(self.words[t]):
                        self._chain(chains.setdefault(t, []), first, end, start, last)
            places.update(self._phrases_in(words, start, last))
        spans = []
        for t, found in chains.items():
            for _, begin, stop, covered in found:
                share = covered / len(self.words[t])
                if share >= COVERED:
                    spans.append((begin, stop, self.labels[t], min(1.0, share)))
        return {"n_words": len(words), "places": sorted(places), "spans": best_spans(spans)}

    def _phrases_in(self, words: list[str], start: int, last: int) -> Iterator[tuple[int, str]]:
        run = words[start : last + 1]
        for phrase, label, exact in zip(self.words, self.labels, self.exact):
            if exact:
                yield from ((start + i, label) for i in range(len(run) - len(phrase) + 1) if run[i : i + len(phrase)] == phrase)

    @staticmethod
    def _chain(found: list[list[int]], first: int, end: int, start: int, last: int) -> None:
        """Append a match to the template's latest chain if it goes on in both template and text;
        else begin a new one. A chain is [last template word, first and last text word, words covered]."""
        if found and found[-1][0] < end and found[-1][2] < last and start - found[-1][2] <= 2 * CHAIN_WORDS:
            found[-1][3] += end - max(first - 1, found[-1][0])
            found[-1][0], found[-1][2] = end, last
        else:
            found.append([end, start, last, end - first + 1])


SCAN_SCHEMA = "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double, spans array<struct<start:bigint,end:bigint,label:string,covered:double>>"


def scan_licences(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, templates: Mapping[str, str] = TEMPLATES) -> DataFrame:
    """One row per document: doc_id, n_words, n_base (places of phrases), first_word and
    last_word (the smallest and largest of their starts, or null), base_labels, labels (those
    of the templates too), score and the template spans.

    ``score`` is 1 with a phrase, else the largest covered share of a reported template, else
    0. A null text is empty; repeated rows are scanned each.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = LicenceScanner(phrases, templates)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = scanner.scan(text)
                starts, base = [p[0] for p in found["places"]], {p[1] for p in found["places"]}
                both = base | {s[2] for s in found["spans"]}
                score = 1.0 if base else max((s[3] for s in found["spans"]), default=0.0)
                spans = [dict(zip(("start", "end", "label", "covered"), s)) for s in found["spans"]]
                rows.append((doc_id, found["n_words"], len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)), ",".join(sorted(both)), score, spans))
            columns = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans"]
            yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64", "first_word": "Int64", "last_word": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(scan, SCAN_SCHEMA)
