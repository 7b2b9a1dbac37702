"""Benchmark decontamination: documents that hold a benchmark item's text.

A document is compared through windows as long as the item. Each window and item has a SimHash fingerprint of its
five-word shingles, and an index over blocks of its bits fetches the items for each window: of two fingerprints that differ
in at most 27 of 128 bits, at least one of seven blocks differs in three at most. Items are filed under all values up to two
bits away, and windows ask for those a single bit away, so every such pair meets; of unrelated pairs, about one in 35 does.
Pairs found are then compared shingle by shingle.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelmetrics.llm.rows import WordHashes, map_columns, mix, runs, word_codes
from reelmetrics.session import stored

SHINGLE = 5  # words
BITS, RADIUS = 128, 27
_BLOCKS = np.array_split(np.arange(BITS), RADIUS // 4 + 1)  # of which one differs in three bits at most
_FILTER_BITS = 22
_STEP = 50_000  # windows of a text whose fingerprints are held at a time
MOST_ITEM_CHARS = 2_000_000  # of benchmark text that a pass over the documents holds in memory
_SECOND_HALF = np.uint64(0x9E3779B97F4A7C15)


def _signs(codes: np.ndarray) -> np.ndarray:
    """+1 or -1 for each bit of each shingle's hash."""
    halves = np.stack([mix(codes), mix(codes ^ _SECOND_HALF)], axis=1)
    return np.unpackbits(halves.view(np.uint8), axis=1).astype(np.int32) * 2 - 1


def _fingerprints(votes: np.ndarray) -> np.ndarray:
    return (votes > 0).astype(np.uint8)


def _flips(length: int, most: int) -> np.ndarray:
    """All values of ``length`` bits with at most ``most`` ones."""
    return np.array([sum(1 << k for k in ones) for n in range(most + 1) for ones in combinations(range(length), n)])


_NEAR = {most: [_flips(len(bits), most) for bits in _BLOCKS] for most in (1, 2)}


def _filed(prints: np.ndarray, most: int) -> np.ndarray:
    """For each fingerprint the values of its blocks, and all values that differ from them in up to ``most`` (1 or 2) bits."""
    out = []
    for number, bits in enumerate(_BLOCKS):
        values = prints[:, bits].astype(np.int64) @ (1 << np.arange(len(bits)))
        out.append((values[:, None] ^ _NEAR[most][number]) | number << 32)
    return np.hstack(out)


def _similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity; a shingle weighs as often as it occurs."""
    (x, n), (y, m) = (np.unique(s, return_counts=True) for s in (a, b))
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    both = int(np.minimum(n[i], m[j]).sum())
    return both / (len(a) + len(b) - both)


class BenchmarkIndex:
    def __init__(self, items: list[tuple[object, str | None]], least: float):
        hashes = WordHashes()
        coded = [(key, word_codes(text, hashes)) for key, text in items]
        self.least = least
        # An item of fewer than five words is a single run of its own length.
        self.short: dict[int, dict[int, list]] = {}
        for key, words in coded:
            if 0 < len(words) < SHINGLE:
                self.short.setdefault(len(words), {}).setdefault(int(runs(words, len(words))[0]), []).append(key)
        self.items = [(key, runs(words, SHINGLE)) for key, words in coded if len(words) >= SHINGLE]
        self.known = np.unique(np.concatenate([codes for _, codes in self.items] or [np.empty(0, np.uint64)]))
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.known & np.uint64(len(self.filter) - 1)] = True
        self.sizes = {}
        for size in sorted({len(codes) for _, codes in self.items}):
            members = np.array([k for k, (_, codes) in enumerate(self.items) if len(codes) == size])
            prints = _fingerprints(np.stack([_signs(self.items[k][1]).sum(axis=0) for k in members]))
            filed = _filed(prints, 2)
            order = np.argsort(filed, axis=None)
            self.sizes[size] = members, prints, filed.ravel()[order], (order // filed.shape[1]).astype(np.int32)

    def _is_known(self, codes: np.ndarray) -> np.ndarray:
        return self.known[np.minimum(np.searchsorted(self.known, codes), len(self.known) - 1)] == codes

    def candidates(self, size: int, windows: np.ndarray) -> np.ndarray:
        """Pairs of a window and an item of ``size`` shingles that the index brings together."""
        _, prints, values, owners = self.sizes[size]
        asked = _filed(windows, 1)
        first = np.searchsorted(values, asked.ravel())
        hits = np.flatnonzero(values[np.minimum(first, len(values) - 1)] == asked.ravel())
        counts = np.searchsorted(values, asked.ravel()[hits], "right") - first[hits]
        places = np.repeat(first[hits] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        pairs = np.unique(np.repeat(hits // asked.shape[1], counts) * len(prints) + owners[places])
        return np.stack(np.divmod(pairs, len(prints)), axis=1)

    def _near(self, codes: np.ndarray) -> list[tuple[int, int, int, int]]:
        """Differing bits, item, start and length of the windows whose fingerprint is near an item's."""
        maybe = np.flatnonzero(self.filter[codes & np.uint64(len(self.filter) - 1)])
        places = maybe[self._is_known(codes[maybe])] if len(maybe) else maybe
        if not len(places):
            return []
        known = np.zeros(len(codes) + 1, np.int64)
        known[places + 1] = 1
        known = np.cumsum(known)
        near = []
        for begin in range(0, len(codes), _STEP):
            votes = None
            for size, (members, prints, _, _) in self.sizes.items():
                span = min(size, len(codes))
                # Two texts of these sizes can't reach the similarity with fewer shingles in common.
                needed = self.least * (size + span) / (1 + self.least)
                end = min(begin + _STEP, len(codes) - span + 1)
                starts = begin + np.flatnonzero(known[begin + span:end + span] - known[begin:end] >= needed - 1e-9) if end > begin else []
                if not len(starts):
                    continue
                if votes is None:
                    piece = codes[begin:begin + _STEP + max(self.sizes)]
                    votes = np.concatenate((np.zeros((1, BITS), np.int32), np.cumsum(_signs(piece), axis=0, dtype=np.int32)))
                windows = _fingerprints(votes[starts - begin + span] - votes[starts - begin])
                pairs = self.candidates(size, windows)
                apart = np.count_nonzero(windows[pairs[:, 0]] != prints[pairs[:, 1]], axis=1)
                near += [(int(d), int(members[m]), int(starts[w]), span) for d, (w, m) in zip(apart, pairs, strict=True) if d <= RADIUS]
        return near

    def find(self, words: np.ndarray) -> list[tuple[object, float, int, int]]:
        """The items that some window of a text holds: key, similarity, first word and number of words.

        An item's windows are compared from the closest fingerprint on, up to the first that is similar enough.
        """
        out, best = [], {}
        for size, keys in self.short.items():
            found = runs(words, size) if len(words) >= size else words[:0]
            for place in np.flatnonzero(np.isin(found, np.fromiter(keys, np.uint64, len(keys)))):
                for key in keys[int(found[place])]:
                    best.setdefault((size, key), (key, 1.0, int(place), size))
        out += best.values()
        codes, best = runs(words, SHINGLE), set()
        for _, item, start, span in sorted(self._near(codes)) if self.items else ():
            if item not in best:
                score = _similarity(codes[start:start + span], self.items[item][1])
                if score >= self.least:
                    best.add(item)
                    out.append((self.items[item][0], score, start, min(span + SHINGLE - 1, len(words) - start)))
        return out


def find_contaminated(docs: DataFrame, benchmark: DataFrame, least_similarity: float = 0.8, id_column: str = "doc_id",
                      text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """One row for each document and benchmark item it holds: both ids, similarity, first_word and n_words of the passage.

    Case and punctuation don't count. The benchmark is held in memory in parts of bounded size, one after the other, each of
    which takes a pass over the documents. Null and empty texts match nothing. Items of fewer than five words match where
    these words follow each other. Repeated documents or items give repeated rows.
    """
    chars = benchmark.agg(F.sum(F.length(item_text_column))).first()[0] or 0
    passes = max(1, math.ceil(chars / MOST_ITEM_CHARS))
    schema = T.StructType([
        T.StructField(id_column, docs.schema[id_column].dataType), T.StructField(item_column, benchmark.schema[item_column].dataType),
        T.StructField("similarity", T.DoubleType()), T.StructField("first_word", T.LongType()), T.StructField("n_words", T.LongType())])

    def compare(part: int) -> DataFrame:
        rows = benchmark.where(F.pmod(F.xxhash64(item_text_column), F.lit(passes)) == part).select(item_column, item_text_column)
        index = docs.sparkSession.sparkContext.broadcast(BenchmarkIndex([tuple(r) for r in rows.collect()], least_similarity))

        def find(values):
            hashes = WordHashes()
            for key, text in values:
                for found in index.value.find(word_codes(text, hashes)):
                    yield key, *found

        found = map_columns(docs, [id_column, text_column], schema, find)
        if passes > 1:  # finish this part before the next one takes its place in memory
            found = stored(found)
            index.destroy()
        return found

    found = compare(0)
    for part in range(1, passes):
        found = found.unionByName(compare(part))
    return found
