"""Sparse features of texts for the trained classifiers, and their form for the learners of Spark ML."""

from __future__ import annotations

import re

import numpy as np
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmetrics.llm.rows import WORD, WordHashes

_SYMBOL = re.compile(r"[#*$%&|<>!]")
_CAPITAL = re.compile(r"[A-ZÀ-ÖØ-Þ]")
_DIGIT = re.compile(r"[0-9]")
STRUCTURE_STEPS = 12


def word_slots(text: str | None, hashes: WordHashes, slots: int, stems: tuple[int, ...] = ()) -> np.ndarray:
    """The distinct slots of a text's lower-cased words; ``slots`` is a power of two.

    ``stems`` adds the words' beginnings of these lengths, which inflected and compound words share.
    """
    words = set(WORD.findall((text or "").lower()))
    for length in stems:
        words |= {word[:length] + "*" for word in words if len(word) > length and word[-1] != "*"}
    found = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    return np.unique((found & np.uint64(slots - 1)).astype(np.int64))


def _step(share: float) -> int:
    """Finer steps for small shares: each is half of the one above."""
    return STRUCTURE_STEPS - 1 if share >= 1 else 0 if share <= 0 else max(1, STRUCTURE_STEPS - 1 + int(np.floor(np.log2(share))))


def structure(text: str | None) -> list[int]:
    """Steps on which a text's structure stands: symbols, capitals, digits, different words and lines, length."""
    text = text or ""
    size = max(1, len(text))
    words, lines = text.split(), text.split("\n")
    shares = [len(_SYMBOL.findall(text)) / size, len(_CAPITAL.findall(text)) / size, len(_DIGIT.findall(text)) / size,
              1 - len(set(words)) / max(1, len(words)), 1 - len(set(lines)) / len(lines)]
    return [*map(_step, shares), min(STRUCTURE_STEPS - 1, len(words).bit_length())]


def vector(size: int, slots: str, values: str) -> Column:
    """A vector of ``size`` slots from two array columns; slots must ascend."""
    return F.udf(lambda at, value: SparseVector(size, at, value), VectorUDT())(slots, values)
