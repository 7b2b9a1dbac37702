"""Quality rules with cutoffs that labelled documents vouch for.

Each rule rejects a document when one of its measures is above a cutoff. A cutoff is used in a stratum (a language) only
if the good documents labelled there show, by an exact binomial bound, that it rejects few good ones. The bounds allow
for all cutoffs tried in all strata, so that they hold together with the stated confidence.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmetrics.llm.rows import broadcast_if_small
from reelmetrics.session import cut

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW = 5  # words of a passage that counts as repeated

# Rules: a share that each document has, and the cutoffs to choose from.
RULES = ("symbol_share", "capital_share", "repeat_share", "same_line_share")
CUTOFFS = (0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5)


@dataclass(frozen=True)
class Risk:
    """At most ``share`` of a stratum's good documents are rejected, all rules together, with ``confidence``."""
    share: float = 0.02
    confidence: float = 0.95


def _let(value: Column, use) -> Column:
    """``use`` of a value that is computed once, however often it is named there."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of five found twice or more; equal windows are found by sorting their hashes."""
    window = lambda w, at: F.xxhash64(*(F.get(w, at + k) for k in range(WINDOW)))
    hashes = lambda w: F.when(F.size(w) >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(w) - WINDOW), lambda at: window(w, at))).otherwise(F.array().cast("array<bigint>"))
    new_words = lambda state, at: F.struct(
        at.alias("last"), (state["total"] + F.least(F.lit(WINDOW), at - state["last"])).alias("total"))

    def covered(codes: Column) -> Column:
        placed = F.sort_array(F.transform(codes, lambda code, at: F.struct(code.alias("code"), at.alias("at"))))
        same = lambda pairs, one, at: F.get(pairs, at)["code"] == one["code"]
        twice = _let(placed, lambda pairs: F.filter(
            pairs, lambda one, at: same(pairs, one, at + 1) | same(pairs, one, at - 1)))
        places = F.sort_array(F.transform(twice, lambda one: one["at"]))
        return F.aggregate(places, F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("total")), new_words)["total"]

    counted = lambda codes: F.when(F.size(F.array_distinct(codes)) < F.size(codes), covered(codes)).otherwise(0)
    return _let(_let(words, hashes), counted)


def measure(text: Column) -> Column:
    """Counts over a whole text as one struct; a null text is an empty one."""
    text = F.coalesce(text, F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    in_words = lambda w: F.struct(F.size(w).alias("n_words"), _repeated_words(w).alias("n_repeat_words"))
    in_lines = lambda ls: F.struct(F.size(ls).alias("n_lines"), (F.size(ls) - F.size(F.array_distinct(ls))).alias("n_dup_lines"))
    return _let(F.struct(_let(words, in_words).alias("w"), _let(lines, in_lines).alias("l")), lambda m: F.struct(
        m["w"]["n_words"].cast("long").alias("n_words"),
        (F.length(text) - F.regexp_count(text, F.lit(r"[\x20\x09-\x0D]"))).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        m["l"]["n_dup_lines"].cast("long").alias("n_dup_lines"),
        m["w"]["n_repeat_words"].cast("long").alias("n_repeat_words"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        m["l"]["n_lines"].cast("long").alias("n_lines")))


def _share(rule: str, m: Column) -> Column:
    part, whole = {"symbol_share": ("n_symbols", "word_chars"), "capital_share": ("n_capitals", "word_chars"),
                   "repeat_share": ("n_repeat_words", "n_words"), "same_line_share": ("n_dup_lines", "n_lines")}[rule]
    return F.coalesce(F.try_divide(m[part], m[whole]), F.lit(0.0))


def base_failed(m: Column) -> Column:
    """Too few words, or over a fifth of them in repeated passages."""
    return (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])


def _log_factorial(n: Column) -> Column:
    x = F.greatest(n, F.lit(1)).cast("double")
    series = (x + 0.5) * F.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x * x * x)
    return F.when(n <= 20, F.log(F.factorial(F.least(n, F.lit(20)).cast("int")).cast("double"))).otherwise(series)


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """The probability of at most ``k`` hits in ``n`` draws, for ``k`` below ``n * p``; else 1.

    Terms are summed from k downwards, where they only shrink, as far as they can matter in double precision.
    """
    top = F.exp(_log_factorial(n) - _log_factorial(k) - _log_factorial(n - k) + k * math.log(p) + (n - k) * math.log1p(-p))
    steps = F.least(k, (50 + 10 * F.sqrt(n * p)).cast("long"))
    down = lambda s, i: F.struct(
        (s["term"] * (k - i + 1) * (1 - p) / ((n - k + i) * p)).alias("term"),
        (s["sum"] + s["term"] * (k - i + 1) * (1 - p) / ((n - k + i) * p)).alias("sum"))
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))
    rest = F.when(steps >= 1, F.aggregate(F.sequence(F.lit(1).cast("long"), F.greatest(steps, F.lit(1))), start, down)["sum"]).otherwise(1.0)
    return F.when(k < n * p, top * rest).otherwise(1.0)


def learn_cutoffs(measured: DataFrame, labels: DataFrame, id_column: str, risk: Risk) -> DataFrame:
    """For each stratum the lowest cutoff of each rule that is proven to reject few good documents, else null.

    ``labels`` has the id and ``quality``; 1 marks good documents. Those of all strata are counted, none is sampled.
    """
    good = labels.where("quality = 1").select(F.col(id_column).alias("id")).distinct()
    above = lambda rule: F.array(*(F.struct(F.lit(c).alias("cutoff"), F.count_if(_share(rule, F.col("measures")) > c).alias("k")) for c in CUTOFFS))
    counts = cut(measured.join(good, "id").groupBy("stratum").agg(F.count(F.lit(1)).alias("n"), *(above(r).alias(r) for r in RULES)))
    tried = max(1, counts.count()) * len(RULES) * len(CUTOFFS)
    proven = lambda one: binomial_tail(one["k"], F.col("n"), risk.share / len(RULES)) <= (1 - risk.confidence) / tried
    return cut(counts.select(F.col("stratum").alias("in_stratum"), *(F.array_min(F.filter(r, proven))["cutoff"].alias(r) for r in RULES)))


def broken_rules(m: Column) -> Column:
    """The rules whose cutoffs, in the column ``cutoffs``, a document exceeds."""
    return F.filter(F.array(*(F.when(_share(r, m) > F.col(f"cutoffs.{r}"), F.lit(r)) for r in RULES)), lambda r: r.isNotNull())


def _with_cutoffs(docs: DataFrame, cutoffs: DataFrame) -> DataFrame:
    limits = cutoffs.select("in_stratum", F.struct(*RULES).alias("cutoffs"))
    return docs.join(broadcast_if_small(limits), F.col("stratum").eqNullSafe(F.col("in_stratum")), "left")


def apply_quality_rules(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        stratum_column: str = "lang", risk: Risk = Risk()) -> DataFrame:
    """Measures and verdict of each document: its id, the measures, base_failed, broken_rules and kept.

    Null and empty texts have no words and fail. A null stratum is one of its own. Where a stratum has too few labels to
    prove anything, only the base rules decide. Repeated rows come back repeated; other columns are not read.
    """
    measured = cut(docs.select(F.col(id_column).alias("id"), F.col(stratum_column).alias("stratum"), measure(F.col(text_column)).alias("measures")))
    m, judged = F.col("measures"), _with_cutoffs(measured, learn_cutoffs(measured, labels, id_column, risk))
    return judged.select(F.col("id").alias(id_column), "measures.*", base_failed(m).alias("base_failed"), broken_rules(m).alias("broken_rules"),
                         (~base_failed(m) & (F.size(broken_rules(m)) == 0)).alias("kept"))


def keep_good(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
              stratum_column: str = "lang", risk: Risk = Risk()) -> DataFrame:
    """The documents that the rules keep, with all their columns as they were."""
    rows = docs.select(F.struct("*").alias("row"), F.col(stratum_column).alias("stratum"))
    text = F.col(f"row.{text_column}")
    measured = rows.select(F.col(f"row.{id_column}").alias("id"), "stratum", measure(text).alias("measures"))
    judged = _with_cutoffs(rows, learn_cutoffs(measured, labels, id_column, risk))
    return judged.where(_let(measure(text), lambda m: ~base_failed(m) & (F.size(broken_rules(m)) == 0))).select("row.*")
