"""Toxicity: a chain of linear models, one for each category and the last for toxicity as a whole.

Each model sees a text's words and the probabilities that the models before it gave. While learning, a row gets those
probabilities from models that were fitted without it, so later models learn how far earlier ones can be trusted.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelmetrics.llm.rows import WORD, WordHashes, bounded_sample, map_columns
from reelmetrics.llm.text_features import word_slots
from reelmetrics.session import cut

WORD_SLOTS = 1 << 18
STEMS = (4, 5)

# Words that sort texts labelled toxic into categories, in English, French, German and Spanish; the models then learn
# which words tell. Toxic texts with none of them are of unknown category, from which no category learns.
CATEGORIES = {
    "insult": ("idiot", "moron", "stupid", "clown", "loser", "imbécile", "crétin", "abruti", "trottel", "dummkopf", "versager",
               "idiota", "imbécil", "estúpido", "payaso"),
    "contempt": ("pathetic", "worthless", "disgusting", "pathétique", "minable", "dégoûtant", "erbärmlich", "wertlos", "widerlich",
                 "patético", "despreciable", "asqueroso"),
    "dehumanising": ("scum", "trash", "racaille", "vermine", "abschaum", "ungeziefer", "escoria", "basura"),
}


@dataclass(frozen=True)
class ChainLink:
    category: str
    intercept: float
    words: np.ndarray
    earlier: np.ndarray  # weights of the probabilities of the categories before


@dataclass(frozen=True)
class _Examples:
    """Which words rows have, as pairs of a row and a word's place, and the probabilities that earlier models gave them."""
    row: np.ndarray
    word: np.ndarray
    words: int
    earlier: np.ndarray

    def where(self, chosen: np.ndarray) -> _Examples:
        kept, number = chosen[self.row], np.cumsum(chosen) - 1
        return _Examples(number[self.row[kept]], self.word[kept], self.words, self.earlier[chosen])

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Each row's sum of weights: those of its words, of earlier probabilities, and the intercept, which is last."""
        return np.bincount(self.row, weights[self.word], len(self.earlier)) + self.earlier @ weights[self.words:-1] + weights[-1]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """For each weight, the sum of ``values`` over the rows it applies to."""
        return np.concatenate([np.bincount(self.word, values[self.row], self.words), self.earlier.T @ values, [values.sum()]])


def _fit(examples: _Examples, labels: np.ndarray, steps: int = 12) -> np.ndarray:
    """Weights of a logistic regression with a small penalty, the intercept last.

    Newton's method; each step is solved by conjugate gradients, so that the work grows with the words that rows have.
    """
    weights = np.zeros(examples.words + examples.earlier.shape[1] + 1)
    penalty = np.full(len(weights), 0.3)
    penalty[-1] = 1e-6
    for _ in range(steps):
        p = _probability(examples.margins(weights))
        left = examples.sums(labels - p) - penalty * weights
        small = 1e-6 * max(1.0, float(np.abs(left).max()))
        if np.abs(left).max() < 1e-5:
            break
        curve = p * (1 - p)
        scale = np.maximum(examples.sums(curve), 0) + penalty
        step, direction = np.zeros(len(weights)), left / scale
        size = left @ direction
        for _ in range(200):
            bent = examples.sums(curve * examples.margins(direction)) + penalty * direction
            length = size / (direction @ bent)
            step += length * direction
            left = left - length * bent
            if np.abs(left).max() < small:
                break
            before, size = size, left @ (left / scale)
            direction = left / scale + size / before * direction
        weights += step
    return weights


def _probability(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -50, 50)))


def _telling_slots(rows: DataFrame, least_score: float) -> np.ndarray:
    """Slots of words that toxic and other texts have clearly unlike often, by a two-sample test of shares."""
    total = rows.agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic")).first()
    n, toxic = total["n"], total["toxic"] or 0.0
    if not 0 < toxic < n:
        return np.zeros(0, int)
    counts = rows.select("toxic", F.explode("slots").alias("slot")).groupBy("slot").agg(
        F.count(F.lit(1)).alias("found"), F.sum("toxic").alias("in_toxic"))
    share = F.col("found") / n
    spread = F.sqrt(share * (1 - share) * (1 / toxic + 1 / (n - toxic)))
    score = F.abs(F.col("in_toxic") / toxic - (F.col("found") - F.col("in_toxic")) / (n - toxic)) / spread
    best = counts.where((share < 1) & (score >= least_score)).select("slot").toPandas()["slot"]
    return np.sort(best.to_numpy(int))


def train_toxicity_chain(docs: DataFrame, text_column: str = "text", label_column: str = "toxic", id_column: str = "doc_id",
                         categories: dict[str, tuple[str, ...]] = CATEGORIES, most_rows: int = 20_000, folds: int = 3) -> list[ChainLink]:
    """Learns from at most about ``most_rows`` labelled rows, chosen by a hash of their id.

    The telling words are found on all executors; the driver gets only which of them each row has.
    """
    names = [*categories, "toxic"]
    lists = [set(words) for words in categories.values()]

    def encode(rows):
        hashes = WordHashes()
        for label, text in rows:
            words = set(WORD.findall((text or "").lower()))
            toxic = float(label > 0)
            found = [toxic * bool(words & own) for own in lists]
            if toxic and not any(found):
                found = [None] * len(lists)
            yield word_slots(text, hashes, WORD_SLOTS, STEMS).tolist(), *found, toxic

    schema = T._parse_datatype_string("slots array<int>, " + ", ".join(f"{n} double" for n in names))
    labelled = bounded_sample(docs.where(F.col(label_column).isNotNull()), id_column, most_rows)
    rows = cut(map_columns(labelled, [label_column, text_column], schema, encode))
    telling = _telling_slots(rows, 6.0)

    def keep_telling(rows):
        for slots, *labels in rows:
            yield np.flatnonzero(np.isin(telling, slots)).tolist(), *labels

    has = map_columns(rows, ["slots", *names], schema, keep_telling).toPandas()
    owner = np.repeat(np.arange(len(has)), has["slots"].map(len).to_numpy(int))
    words = np.concatenate([np.zeros(0, int), *has["slots"]]).astype(int)
    examples = _Examples(owner, words, len(telling), np.zeros((len(has), 0)))
    fold = np.random.default_rng(5).integers(folds, size=len(has))
    chain = []
    for done, name in enumerate(names):
        labels = has[name].to_numpy(float)
        known = ~np.isnan(labels)
        weights = _fit(examples.where(known), labels[known])
        by_slot = np.zeros(WORD_SLOTS)
        by_slot[telling] = weights[:len(telling)]
        chain.append(ChainLink(name, float(weights[-1]), by_slot, weights[len(telling):len(telling) + done]))
        held_out = np.zeros(len(has))
        for k in range(folds if name != names[-1] else 0):
            learned = known & (fold != k)
            others = _fit(examples.where(learned), labels[learned])
            held_out[fold == k] = _probability(examples.where(fold == k).margins(others))
        examples = replace(examples, earlier=np.column_stack([examples.earlier, held_out]))
    return chain


def score_toxicity(docs: DataFrame, chain: list[ChainLink], id_column: str = "doc_id", text_column: str = "text",
                   threshold: float = 0.5) -> DataFrame:
    """Id, the probability of each category and of ``toxic``, and ``is_toxic``, for each document.

    Null and empty texts get the models' base rates, and a model without examples gives 0.5, which isn't toxic. Repeated
    rows come back repeated; other columns are not read.
    """
    def score(rows):
        hashes = WordHashes()
        for key, text in rows:
            slots, found = word_slots(text, hashes, WORD_SLOTS, STEMS), []
            for link in chain:
                margin = link.intercept + link.words[slots].sum() + link.earlier @ np.array(found, float)
                found.append(float(_probability(margin)))
            yield key, *found, found[-1] > threshold

    schema = T.StructType([T.StructField(id_column, docs.schema[id_column].dataType),
                           *(T.StructField(link.category, T.DoubleType()) for link in chain), T.StructField("is_toxic", T.BooleanType())])
    return map_columns(docs, [id_column, text_column], schema, score)
