"""Licence notices in documents.

All notices and phrases form one suffix automaton over words.  A text is
streamed through it: at every word the automaton knows the longest run of words
ending there that some notice holds.  Runs that follow each other both in the
text and in a notice are chained, so a notice is found although words were
changed, added or left out in between.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from filmlens.llm.batches import text_slices
from filmlens.llm.words import PUNCTUATION, word_hashes

#: Short phrases that count wherever their words stand one after another.
PHRASES = {
    "cc-by": ["cc by"],
    "gpl": ["general public license"],
    "reserved": ["all rights reserved"],
}
#: Public licence notices and headers, found if SHARE of their words are there.
NOTICES = {
    "apache-2.0": [
        "licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "unless required by applicable law or agreed to in writing, software distributed under the License is distributed"
        " on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied",
    ],
    "bsd": [
        "redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
        " following conditions are met",
    ],
    "cc-by-nc": ["licensed under CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "cc-by-sa": ["licensed under CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "gpl": [
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the"
        " Free Software Foundation",
    ],
    "mit": [
        "released under the MIT License",
        "licensed under the MIT License",
        "permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files",
    ],
    "mpl-2.0": ["subject to the terms of the Mozilla Public License, v. 2.0"],
}
#: Share of a notice's words that a chain must cover.
SHARE = 0.75
#: Words that a run must have to take part in a chain.
MIN_RUN = 3
#: Words that may differ between two runs of a chain, in the text and in the notice.
MAX_GAP = 6

_SPANS = "array<struct<start: bigint, stop: bigint, label: string>>"
MATCHES = f"struct<n_words: bigint, phrases: {_SPANS}, notices: {_SPANS}, score: double>"
_SPAN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("label", pa.string())]))


class LicenseAutomaton:
    """The suffix automaton of all phrases and notices, joined by separators
    that no text holds.  State 0 is the empty run."""

    def __init__(self, phrases: Mapping[str, Sequence[str]], notices: Mapping[str, Sequence[str]]):
        listed = [(label, text, is_phrase) for group, is_phrase in ((phrases, True), (notices, False)) for label in group for text in group[label]]
        hashes, at = word_hashes(pa.array([text for _, text, _ in listed], pa.string()), PUNCTUATION)
        self.vocabulary = np.unique(hashes)
        self.labels = [label for label, _, _ in listed]
        self.sizes = np.diff(at).tolist()
        self.step: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.longest = [0]
        #: Where each notice begins in the joined sequence.
        self.begins: list[int] = []
        ends: list[list[int]] = [[]]
        last = place = 0
        for k, (a, b) in enumerate(zip(at[:-1], at[1:])):
            self.begins.append(place)
            for number in [*self.numbers(hashes[a:b]).tolist(), -1 - k]:
                last = self._extend(last, number)
                ends += [[] for _ in range(len(self.step) - len(ends))]
                ends[last].append(place)
                place += 1
        #: Phrases that end wherever a run of this state does: (number, words).
        self.phrases: list[tuple[tuple[int, int], ...]] = [()] * len(self.step)
        own: dict[int, list[tuple[int, int]]] = {}
        for k, (_, _, is_phrase) in enumerate(listed):
            if is_phrase and self.sizes[k]:
                state = 0
                for number in self.numbers(hashes[at[k] : at[k + 1]]).tolist():
                    state = self.step[state][number]
                own.setdefault(state, []).append((k, self.sizes[k]))
        by_length = sorted(range(1, len(self.step)), key=self.longest.__getitem__)
        for state in by_length:
            self.phrases[state] = (*own.get(state, ()), *self.phrases[self.link[state]])
        for state in reversed(by_length):
            if self.longest[self.link[state]] >= MIN_RUN:
                ends[self.link[state]] += ends[state]
        is_notice = [not is_phrase for _, _, is_phrase in listed]
        #: For each state the notices that hold its runs: (number, place of the last word).
        self.places = [[(k, end - self.begins[k]) for end in found for k in (bisect_right(self.begins, end) - 1,) if is_notice[k]] for found in ends]

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, or 0 for a word of no notice."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.int64)
        place = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[place] == hashes, place + 1, 0)

    def _add(self, step: dict[int, int], link: int, longest: int) -> int:
        self.step.append(step)
        self.link.append(link)
        self.longest.append(longest)
        return len(self.step) - 1

    def _extend(self, last: int, number: int) -> int:
        """Append a word to the sequence whose state is ``last``."""
        new, state = self._add({}, 0, self.longest[last] + 1), last
        while state >= 0 and number not in self.step[state]:
            self.step[state][number] = new
            state = self.link[state]
        if state >= 0:
            after = self.step[state][number]
            if self.longest[after] > self.longest[state] + 1:
                # Shorter runs also end elsewhere from now on, so they need a state of their own.
                copy = self._add(dict(self.step[after]), self.link[after], self.longest[state] + 1)
                while state >= 0 and self.step[state].get(number) == after:
                    self.step[state][number] = copy
                    state = self.link[state]
                self.link[after] = after = copy
            self.link[new] = after
        return new

    def stream(self, words: Sequence[int], phrases: list[tuple[int, int]]) -> Iterator[tuple[int, int, int]]:
        """Runs of ``words`` (numbers above 0) that some notice holds and that
        end where no longer one goes on, as (end, words, state).  Adds the
        places of phrases as (start, number)."""
        step, link, longest, ends = self.step, self.link, self.longest, self.phrases
        state = length = 0
        for i, word in enumerate(words):
            after = step[state].get(word)
            if after is None:
                if length >= MIN_RUN:
                    yield i, length, state
                while after is None:
                    state = link[state]
                    after = step[state].get(word)
                length = longest[state]
            state, length = after, length + 1
            for number, size in ends[state]:
                if length >= size:
                    phrases.append((i + 1 - size, number))
        if length >= MIN_RUN:
            yield len(words), length, state


class _Chains:
    """Runs of one text chained along the notices that hold them."""

    def __init__(self, automaton: LicenseAutomaton):
        self.automaton = automaton
        #: For each notice its chains: [start, stop, words of the notice passed, words covered].
        self.open: dict[int, list[list[int]]] = {}
        #: (start, notice) of each chain that covers enough of its notice, with its stop.
        self.found: dict[tuple[int, int], int] = {}
        self.best = 0.0

    def add(self, stop: int, length: int, state: int) -> None:
        for notice, end in self.automaton.places[state]:
            begin = end + 1 - length
            chains = [c for c in self.open.get(notice, ()) if stop - length - c[1] <= MAX_GAP]
            # A run may share its first words with the run before it.
            fitting = [c for c in chains if c[1] < stop and c[2] <= end and begin - c[2] <= MAX_GAP]
            if fitting:
                chain = max(fitting, key=lambda c: c[3])
                new = min(length, stop - chain[1], end + 1 - chain[2])
                chains.append([chain[0], stop, end + 1, chain[3] + new])
            else:
                chains.append([stop - length, stop, end + 1, length])
            self.open[notice] = chains
            share = chains[-1][3] / self.automaton.sizes[notice]
            self.best = max(self.best, share)
            if share >= SHARE:
                self.found[chains[-1][0], notice] = stop


def find_licenses(texts: pa.Array, automaton: LicenseAutomaton) -> list[dict]:
    """The MATCHES of each text."""
    hashes, at = word_hashes(texts, PUNCTUATION)
    numbers = automaton.numbers(hashes)
    out = [{"n_words": int(n), "phrases": [], "notices": [], "score": 0.0} for n in np.diff(at)]
    # Other words end every run, so only stretches of words that notices hold are streamed.
    known = np.flatnonzero(numbers)
    docs = np.searchsorted(at, known, "right") - 1
    cuts = np.flatnonzero((np.diff(known) > 1) | (np.diff(docs) > 0)) + 1
    firsts, stops = np.concatenate(([0], cuts)), np.concatenate((cuts, [len(known)]))
    chains: dict[int, _Chains] = {}
    for a in np.flatnonzero(stops - firsts >= 2):
        a, b = int(firsts[a]), int(stops[a])
        doc = int(docs[a])
        offset = int(known[a] - at[doc])
        phrases: list[tuple[int, int]] = []
        for stop, length, state in automaton.stream(numbers[known[a] : known[a] + b - a].tolist(), phrases):
            chains.setdefault(doc, _Chains(automaton)).add(offset + stop, length, state)
        for start, k in phrases:
            place = {"start": offset + start, "stop": offset + start + automaton.sizes[k], "label": automaton.labels[k]}
            out[doc]["phrases"].append(place)
            out[doc]["score"] = 1.0
    for doc, found in chains.items():
        spans = sorted({(start, stop, automaton.labels[k]) for (start, k), stop in found.found.items()})
        out[doc]["notices"] = [{"start": s, "stop": e, "label": label} for s, e, label in spans]
        out[doc]["score"] = max(out[doc]["score"], min(found.best, 1.0))
    return out


def license_matches(
    text: Column, phrases: Mapping[str, Sequence[str]] = PHRASES, notices: Mapping[str, Sequence[str]] = NOTICES
) -> Column:
    """A struct for each text: n_words, phrases and notices (the places of each
    as start, stop and label; words count from 0, stops are exclusive) and score
    (1 with a phrase, else the largest share of a notice that is there).

    Words are runs of ASCII letters, digits and other characters beyond ASCII;
    A-Z count as a-z.  Null and empty texts have no words and score 0.  Phrases
    may overlap, and every place of each counts."""
    automaton = LicenseAutomaton(phrases, notices)
    kind = pa.struct([("n_words", pa.int64()), ("phrases", _SPAN_TYPE), ("notices", _SPAN_TYPE), ("score", pa.float64())])

    @arrow_udf(MATCHES)
    def matches(texts: pa.Array) -> pa.Array:
        return pa.array([row for part in text_slices(texts) for row in find_licenses(part, automaton)], kind)

    return matches(text)
