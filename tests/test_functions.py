from decimal import Decimal

from pyspark.sql import functions as F

from reelmetrics.functions.numeric import mean_half_up, ratio_half_up
from reelmetrics.functions.parse import parse_date, parse_number, parse_time
from reelmetrics.functions.scores import digit_score, health_label, health_score, risk_tier
from reelmetrics.functions.text import canonical, is_blank, strip


def test_strip_and_blank(spark):
    rows = [(" a\t",), ("　b ",), ("NA",), (" null ",), ("",), (None,), ("nan",), ("Na",)]
    df = spark.createDataFrame(rows, "s string")
    out = df.select(strip("s").alias("t"), is_blank("s").alias("b")).collect()
    assert [r.t for r in out[:2]] == ["a", "b"]
    assert [r.b for r in out] == [False, False, True, True, True, True, True, False]


def test_numbers_times_dates(spark):
    rows = [("1e3", "2026-01-31 08:15:00", "2026-02-28"), ("90 min", "2026-02-30 10:00:00", "2026-02-30"),
            (" -0.5 ", "2026-01-31T08:15:00Z", "03/15/2026"), ("NaN", "31/01/2026 08:15", "TBD"),
            ("45.15", "1700000000", " 2026-03-01 ")]
    df = spark.createDataFrame(rows, "n string, t string, d string")
    out = df.select(parse_number("n").alias("n"), parse_time("t").cast("string").alias("t"),
                    parse_date("d").cast("string").alias("d")).collect()
    assert [r.n for r in out] == [Decimal("1000"), None, Decimal("-0.5"), None, Decimal("45.15")]
    assert [r.t for r in out] == ["2026-01-31 08:15:00", None, "2026-01-31 08:15:00", None, None]
    assert [r.d for r in out] == ["2026-02-28", None, None, None, "2026-03-01"]


def test_canonical_spelling(spark):
    df = spark.createDataFrame([(" nORTH ",), ("Mars",), (None,), ("smart tv",), ("Unknown",)], "s string")
    out = [r.c for r in df.select(canonical("s", ["North", "Smart TV"], "Unknown").alias("c")).collect()]
    assert out == ["North", "Mars", "Unknown", "Smart TV", "Unknown"]


def test_exact_half_up_rounding(spark):
    df = spark.createDataFrame([(1, 8), (5, 10000000), (2, 3), (0, 5), (1, 0)], "a long, b long")
    out = [r.r for r in df.select(ratio_half_up("a", "b", 4).alias("r")).collect()]
    assert out == [Decimal("0.1250"), Decimal("0.0000"), Decimal("0.6667"), Decimal("0.0000"), None]
    m = spark.createDataFrame([(Decimal("10.05"),)], "s decimal(20,2)").select(
        mean_half_up("s", F.lit(2), 2, 2).alias("m")).first().m
    assert m == Decimal("5.03")


def test_tiers_and_health(spark):
    df = spark.createDataFrame([(0.33,), (0.66,), (0.661,), (None,)], "p double")
    out = df.select(risk_tier("p").alias("t"), health_score("p").alias("h")).collect()
    assert [r.t for r in out] == ["low", "medium", "high", None]
    assert [r.h for r in out][:3] == [67, 34, 34]
    labels = spark.createDataFrame([(67,), (66,), (34,), (33,)], "s int").select(health_label("s").alias("l"))
    assert [r.l for r in labels.collect()] == ["healthy", "at_risk", "at_risk", "critical"]


def test_digit_score(spark):
    df = spark.createDataFrame([("U00000000029",), ("guest-12-x",), ("none",)], "u string")
    out = [r.p for r in df.select(digit_score("u").alias("p")).collect()]
    assert out == [(29 * 37 % 101) / 100, (12 * 37 % 101) / 100, 0.0]
