"""Score-derived labels: churn risk tiers, health scores and the digit-based stand-in score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOW_TIER_MAX = 0.33
MEDIUM_TIER_MAX = 0.66


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def risk_tier(p: Column | str) -> Column:
    """Right-closed tiers: p <= 0.33 low, p <= 0.66 medium, else high."""
    p = _c(p).cast("double")
    return (F.when(p.isNull(), F.lit(None).cast("string"))
            .when(p <= LOW_TIER_MAX, "low").when(p <= MEDIUM_TIER_MAX, "medium").otherwise("high"))


def health_score(p: Column | str) -> Column:
    """round(100 * (1 - p)) half to even, as an integer; null without a score."""
    return F.bround(F.lit(100) * (F.lit(1) - _c(p).cast("decimal(10,5)")), 0).cast("int")


def health_label(score: Column | str) -> Column:
    s = _c(score)
    return (F.when(s.isNull(), F.lit(None).cast("string"))
            .when(s >= 67, "healthy").when(s >= 34, "at_risk").otherwise("critical"))


def digit_score(user_id: Column | str) -> Column:
    """Deterministic stand-in churn score (N * 37 mod 101) / 100 from the id's digits.

    N is the integer formed by all digits of the id, 0 when it has none.  Used
    where reports and alert rules must be checked against a known score.
    """
    digits = F.regexp_extract_all(_c(user_id), F.lit("[0-9]"), F.lit(0))
    # The remainder is carried from digit to digit, so an id may have any number of them.
    n = F.aggregate(digits, F.lit(0), lambda rest, digit: (rest * 10 + digit.cast("int")) % 101)
    return ((n * 37 % 101).cast("decimal(5,0)") / F.lit(100)).cast("double")
