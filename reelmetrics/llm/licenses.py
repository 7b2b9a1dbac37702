"""Licence scan: which licence texts a document quotes, and where.

All templates go into one suffix automaton over words. Reading a document word by word, the automaton gives at
each word the passages ending there and all places where templates hold them. Long passages of a template, chained
in their order, cover a span of it; a template counts as found once enough of its words are covered. Licences share
much of their wording, so where several are found in one place, only the one that fits best counts: the words it
covers, less those that are missing, added or changed between them. If the words there fit two licences equally well,
they don't tell which it is, and neither counts.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from importlib.resources import files
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from reelmetrics.llm.rows import map_columns

# Words are runs of digits, lower-case Latin letters and anything beyond ASCII.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_CAPITALS = re.compile("[A-Z]+")
_BLOCK = 1 << 20  # characters of a text that are split into words at a time

# Short phrases that name a licence by themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

_CREATIVE_COMMONS = {
    "cc-by": ("",), "cc-by-nc": ("-NonCommercial", "-Non-Commercial"), "cc-by-sa": ("-ShareAlike", "-Share Alike"),
    "cc-by-nd": ("-NoDerivatives", "-NoDerivs", "-No Derivatives"),
    "cc-by-nc-sa": ("-NonCommercial-ShareAlike", "-Non-Commercial-Share Alike"),
    "cc-by-nc-nd": ("-NonCommercial-NoDerivatives", "-NonCommercial-NoDerivs", "-Non-Commercial-No Derivatives"),
}

_GNU = {"gpl-1": ("General", "1"), "gpl-2": ("General", "2"), "gpl-3": ("General", "3"), "agpl-3": ("Affero General", "3"),
        "lgpl-2": ("Library General", "2"), "lgpl-2.1": ("Lesser General", "2.1"), "lgpl-3": ("Lesser General", "3")}
_GNU_NOTICES = (
    "under the terms of the GNU {0} Public License version {1}",
    "version {1} of the GNU {0} Public License",
    "This work is licensed under the GNU {0} Public License, version {1}",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} Public License as "
    "published by the Free Software Foundation, either version {1} of the License, or (at your option) any later version.",
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {0} Public License "
    "version {1} as published by the Free Software Foundation.",
    "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty "
    "of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} Public License for more details.",
    "You should have received a copy of the GNU {0} Public License along with this program. If not, see <https://www.gnu.org/licenses/>.",
)

# Labels and notices that licences ask to be quoted, of which a part may be missing.
NOTICES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("apache-2", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                 "compliance with the License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("agpl-3", "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works, "
               "specifically designed to ensure cooperation with the community in the case of network server software."),
    ("agpl-3", "if you modify the Program, your modified version must prominently offer all users interacting with it remotely "
               "through a computer network an opportunity to receive the Corresponding Source of your version"),
    *((label, notice.format(*names)) for label, names in _GNU.items() for notice in _GNU_NOTICES),
    *((label, f"{opening} Creative Commons Attribution{terms} {version} License")
      for label, spellings in _CREATIVE_COMMONS.items()
      for terms, (opening, version) in product(spellings, (
          *(("This work is licensed under a", v) for v in ("4.0 International", "3.0 Unported", "2.5 Generic", "2.0 Generic")),
          ("You accept and agree to be bound by the terms and conditions of this", "4.0 International Public")))),
)
_LEAST_PARAGRAPH = 8  # words; shorter ones are headings that say little


@cache
def standard_notices() -> tuple[tuple[str, str], ...]:
    """NOTICES and each paragraph of the licence texts, so that a part of a text is enough.

    Each file is named for the labels of all licences that hold its text. Wording that licences share is cut into the same
    paragraphs in all files, so that no licence covers more of it than another.
    """
    found = list(NOTICES)
    for file in sorted((files(__package__) / "license_texts").iterdir(), key=lambda f: f.name):
        for paragraph in re.split(r"\n\s*\n", file.read_text("utf-8")):
            if sum(map(len, word_blocks(paragraph))) >= _LEAST_PARAGRAPH:
                found += [(label, paragraph) for label in file.name.removesuffix(".txt").split("+")]
    return tuple(found)


MATCHES = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("n_phrases", T.LongType()),
    T.StructField("first_word", T.LongType()), T.StructField("last_word", T.LongType()),
    T.StructField("phrase_labels", T.ArrayType(T.StringType())), T.StructField("labels", T.ArrayType(T.StringType())),
    T.StructField("score", T.DoubleType()),
    T.StructField("spans", T.ArrayType(T.StructType([
        T.StructField("label", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
])


def lower_latin(text: str) -> str:
    """Lower-cases A to Z alone."""
    return text.lower() if text.isascii() else _CAPITALS.sub(lambda m: m[0].lower(), text)


def word_blocks(text: str | None) -> Iterator[list[str]]:
    """The words of a text in lists that are short enough for memory; no word is cut."""
    text, start = text or "", 0
    while start < len(text):
        end = start + _BLOCK
        while end < len(text) and _WORD.fullmatch(lower_latin(text[end - 1:end + 1])):
            end += 1
        yield _WORD.findall(lower_latin(text[start:end]))
        start = end


@dataclass
class _State:
    length: int = 0
    link: int = -1
    next: dict[int, int] = field(default_factory=dict)
    ends: list[tuple[int, int]] = field(default_factory=list)  # notices with the passage, and the positions after it


class LicenseAutomaton:
    """Generalised suffix automaton of the templates' words, with the phrases marked in it."""

    def __init__(self, phrases: dict[str, str], notices: tuple[tuple[str, str], ...], least_words: int = 4, least_share: float = 0.6):
        self.least_words, self.least_share = least_words, least_share
        self.codes: dict[str, int] = {}
        self.states = [_State()]
        split = lambda text: [self.codes.setdefault(w, len(self.codes)) for block in word_blocks(text) for w in block]
        self.phrases = [(label, split(text)) for text, label in phrases.items()]
        self.notices = [(label, split(text)) for label, text in notices]
        for number, (_, words) in enumerate([*self.notices, *self.phrases]):
            last = 0
            for at, code in enumerate(words):
                last = self._extend(last, code)
                if number < len(self.notices):
                    self.states[last].ends.append((number, at + 1))
        for state in sorted(self.states, key=lambda s: -s.length):
            if state.link >= 0 and self.states[state.link].length >= least_words:
                self.states[state.link].ends += state.ends
        self.marks = self._phrase_marks()
        self.window = min([3, least_words, *(len(words) for _, words in self.phrases)])
        self.seen = np.zeros(1 << 20, bool)
        for _, words in [*self.notices, *self.phrases]:
            self.seen[self._window_keys(np.array(words, np.int64))] = True

    def _window_keys(self, codes: np.ndarray) -> np.ndarray:
        """A number below the size of ``seen`` for each run of ``window`` words."""
        n = max(0, len(codes) - self.window + 1)
        keys = np.zeros(n, np.uint64)
        for k in range(self.window):
            keys = (keys + codes[k:k + n].astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        return (keys >> np.uint64(44)).astype(np.int64)

    def _extend(self, last: int, code: int) -> int:
        states = self.states
        if code in states[last].next:
            known = states[last].next[code]
            return known if states[known].length == states[last].length + 1 else self._split(last, code, known)
        new = len(states)
        states.append(_State(states[last].length + 1, 0))
        while last != -1 and code not in states[last].next:
            states[last].next[code] = new
            last = states[last].link
        if last != -1:
            known = states[last].next[code]
            states[new].link = known if states[known].length == states[last].length + 1 else self._split(last, code, known)
        return new

    def _split(self, last: int, code: int, known: int) -> int:
        """A state of its own for the passages of ``known`` that are no longer than one word after ``last``."""
        states, old = self.states, self.states[known]
        copy = len(states)
        states.append(_State(states[last].length + 1, old.link, dict(old.next)))
        old.link = copy
        while last != -1 and states[last].next.get(code) == known:
            states[last].next[code] = copy
            last = states[last].link
        return copy

    def _phrase_marks(self) -> list[list[int]]:
        """For each state the phrases that may end there, given that the matched passage is long enough."""
        own: dict[int, list[int]] = {}
        for number, (_, words) in enumerate(self.phrases):
            state = 0
            for code in words:
                state = self.states[state].next[code]
            own.setdefault(state, []).append(number)
        marks: list[list[int]] = [[] for _ in self.states]
        for state in sorted(range(1, len(self.states)), key=lambda s: self.states[s].length):
            marks[state] = own.get(state, []) + marks[self.states[state].link]
        return marks

    def scan(self, text: str | None) -> tuple:
        """The values of MATCHES for one text; null is an empty text."""
        places, labels = [], set()
        passages: dict[int, list[tuple[int, int, int]]] = {}  # of a notice: end in the text, end in the notice, length
        codes = np.concatenate([np.empty(0, np.int32), *(
            np.fromiter((self.codes.get(w, -1) for w in words), np.int32, len(words)) for words in word_blocks(text))])
        # Only runs of words that templates have in the same order, at least by threes, can hold a match.
        fits = self.seen[self._window_keys(codes)].view(np.int8)
        for start, end in np.flatnonzero(np.diff(fits, prepend=0, append=0)).reshape(-1, 2).tolist():
            run = codes[start:end + self.window - 1].tolist()
            state = length = 0
            for at, code in enumerate(run, start + 1):
                while state and code not in self.states[state].next:
                    state = self.states[state].link
                    length = self.states[state].length
                if code in self.states[state].next:
                    state, length = self.states[state].next[code], length + 1
                for number in self.marks[state]:
                    label, phrase = self.phrases[number]
                    if length >= len(phrase):
                        places.append(at - len(phrase))
                        labels.add(label)
                if length >= self.least_words:
                    self._keep(passages, state, length, at, run[at - start] if at - start < len(run) else -1)
        spans, score = self._find(passages)
        return (len(codes), len(places), min(places, default=None), max(places, default=None), sorted(labels),
                sorted(labels | {s[0] for s in spans}), 1.0 if places else score, spans)

    def _keep(self, passages: dict, state: int, length: int, end: int, following: int) -> None:
        """Notes the long passages that end here, for each place in a notice that goes on otherwise than the text."""
        known: set[tuple[int, int]] = set()
        while length >= self.least_words:
            for place in self.states[state].ends:
                if place not in known:
                    known.add(place)
                    number, at = place
                    words = self.notices[number][1]
                    if at == len(words) or words[at] != following:
                        passages.setdefault(number, []).append((end, at, length))
            state = self.states[state].link
            length = self.states[state].length

    def _find(self, passages: dict) -> tuple[list[tuple[str, int, int]], float]:
        """Spans (label, start, end) of the notices found, and the best covered share of any notice."""
        found, best = [], 0.0
        for number, own in passages.items():
            label, words = self.notices[number]
            chains = self._chains(own, len(words))
            best = max(best, chains[0][0] / len(words))
            taken: list[tuple[int, int]] = []
            for covered, lost, start, end in chains:
                if covered < self.least_share * len(words):
                    break
                at = bisect_left(taken, (start, end))
                if (at == len(taken) or taken[at][0] >= end) and (at == 0 or taken[at - 1][1] <= start):
                    taken.insert(at, (start, end))
                    found.append((start, end, covered + lost, label))
        return self._most_telling(sorted(found)), min(1.0, best)

    @staticmethod
    def _chains(passages: list[tuple[int, int, int]], size: int) -> list[tuple[int, int, int, int]]:
        """For each passage the best chain that ends with it: (covered words, minus unlike words, start, end), the best first.

        Passages of a chain follow each other in the text and in the notice, with gaps of at most ``size`` words.
        """
        passages = sorted(passages)
        chains: list[tuple[int, int, int, int]] = []
        for end, at, length in passages:
            best = (length, 0, end - length)
            for k in range(bisect_left(passages, (end - length - size,)), len(chains)):
                before, before_at, _ = passages[k]
                new = min(length, at - before_at, end - before)
                if new > 0:
                    unlike = max(end - before, at - before_at) - new
                    best = max(best, (chains[k][0] + new, chains[k][1] - unlike, chains[k][2]))
            chains.append((*best, end))
        return sorted(chains, key=lambda c: (-c[0], -c[1], c[2]))

    @staticmethod
    def _most_telling(found: list[tuple[int, int, int, str]]) -> list[tuple[str, int, int]]:
        """Leaves out spans that mostly lie where another one fits better, or another licence as well."""
        beaten, active = set(), []
        for one, (start, end, fit, label) in enumerate(found):
            active = [k for k in active if found[k][1] > start]
            for other in active:
                other_start, other_end, other_fit, other_label = found[other]
                if 2 * (min(end, other_end) - start) >= min(end - start, other_end - other_start):
                    if fit <= other_fit:
                        beaten.add(one)
                    if other_fit < fit or other_fit == fit and other_label != label:
                        beaten.add(other)
            active.append(one)
        return sorted((label, start, end) for k, (start, end, _, label) in enumerate(found) if k not in beaten)


@cache
def _automaton(phrases: tuple[tuple[str, str], ...], notices: tuple[tuple[str, str], ...]) -> LicenseAutomaton:
    """Each process builds an automaton once, which is quicker than sending it with each task."""
    return LicenseAutomaton(dict(phrases), notices)


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  phrases: dict[str, str] = PHRASES, notices: tuple[tuple[str, str], ...] | None = None) -> DataFrame:
    """One row of licence findings for each document: its id and the columns of MATCHES. Standard notices are the default.

    Positions count words from 0. ``n_phrases``, ``first_word``, ``last_word`` and ``phrase_labels`` are about the
    phrases alone; ``labels`` and ``spans`` also have notices of which at least three fifths are quoted, with the words
    that tell them from other licences. A null or empty text has no words and no findings; repeated rows come back repeated; other columns are not read.
    """
    templates = tuple(phrases.items()), standard_notices() if notices is None else tuple(notices)

    def scan(rows):
        automaton = _automaton(*templates)
        for key, text in rows:
            yield key, *automaton.scan(text)

    schema = T.StructType([T.StructField(id_column, docs.schema[id_column].dataType), *MATCHES])
    return map_columns(docs, [id_column, text_column], schema, scan)
