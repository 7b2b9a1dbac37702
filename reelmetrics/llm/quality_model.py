"""Quality classifier: a factorisation machine over words, structure and metadata.

Besides a weight, each feature has a short vector; two features that occur together add the product of their vectors.
The sum over all pairs is half of (the sum's square minus the sum of squares), so a score takes time linear in the features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import FMClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelmetrics.llm.rows import WordHashes, bounded_sample, map_columns
from reelmetrics.llm.text_features import STRUCTURE_STEPS, structure, vector, word_slots
from reelmetrics.session import cut

WORD_SLOTS = 1 << 13
_STRUCTURES = 6


@dataclass(frozen=True)
class FactorisationMachine:
    intercept: float
    linear: np.ndarray
    factors: np.ndarray  # a row for each feature

    def score(self, slots: np.ndarray, values: np.ndarray) -> float:
        """The probability of good quality."""
        weighted = self.factors[slots] * values[:, None]
        pairs = 0.5 * float((weighted.sum(axis=0) ** 2 - (weighted**2).sum(axis=0)).sum())
        margin = self.intercept + float(self.linear[slots] @ values) + pairs
        return float(1 / (1 + np.exp(-np.clip(margin, -500, 500))))


def _features(text: str | None, metadata: tuple, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Words share one unit of weight; each step of structure and each metadata value has half of one."""
    words = word_slots(text, hashes, WORD_SLOTS)
    steps = [*structure(text), *(0 if v is None else min(STRUCTURE_STEPS - 1, 1 + int(max(0, v)).bit_length() // 2) for v in metadata)]
    others = WORD_SLOTS + np.arange(len(steps)) * STRUCTURE_STEPS + np.array(steps)
    return np.concatenate([words, others]), np.concatenate([np.full(len(words), max(1, len(words)) ** -0.5), np.full(len(steps), 0.5)])


def train_quality_model(docs: DataFrame, text_column: str, label_column: str, metadata_columns: tuple[str, ...] = (),
                        id_column: str = "doc_id", most_rows: int = 20_000, factors: int = 4, steps: int = 60, seed: int = 11) -> FactorisationMachine:
    """Learns from at most about ``most_rows`` labelled rows, chosen by a hash of their id. Without any, all scores are 0.5."""
    size = WORD_SLOTS + STRUCTURE_STEPS * (_STRUCTURES + len(metadata_columns))

    def encode(rows):
        hashes = WordHashes()
        for label, text, *metadata in rows:
            slots, values = _features(text, metadata, hashes)
            yield float(label), slots.tolist(), values.tolist()

    encoded = map_columns(bounded_sample(docs.where(F.col(label_column).isNotNull()), id_column, most_rows),
                          [label_column, text_column, *metadata_columns],
                          T._parse_datatype_string("label double, slots array<int>, values array<double>"), encode)
    rows = cut(encoded.select("label", vector(size, "slots", "values").alias("features")))
    if rows.isEmpty():
        return FactorisationMachine(0.0, np.zeros(size), np.zeros((size, factors)))
    learner = FMClassifier(factorSize=factors, maxIter=steps, stepSize=0.1, regParam=1e-4, initStd=0.01, tol=1e-5, seed=seed)
    model = learner.fit(rows)
    return FactorisationMachine(float(model.intercept), model.linear.toArray(), model.factors.toArray())


def score_quality(docs: DataFrame, model: FactorisationMachine, text_column: str, metadata_columns: tuple[str, ...] = (),
                  id_column: str = "doc_id") -> DataFrame:
    """Id and score (0 to 1, higher for better quality) of each document.

    Null and empty texts are scored by their structure and metadata alone, null metadata as a value of its own. Repeated
    rows come back repeated; other columns are not read.
    """
    def score(rows):
        hashes = WordHashes()
        for key, text, *metadata in rows:
            yield key, model.score(*_features(text, metadata, hashes))

    schema = T.StructType([T.StructField(id_column, docs.schema[id_column].dataType), T.StructField("score", T.DoubleType())])
    return map_columns(docs, [id_column, text_column, *metadata_columns], schema, score)
