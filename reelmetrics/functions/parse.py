"""Strict parsers for numbers, times, dates and flag tokens in exported text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmetrics.functions.text import is_blank, strip

# Optional sign, digits, optional fraction, optional exponent.  Anything else
# ("90 min", "1h30", "NaN", "abc") is not a number.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
SPACE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
ZULU_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# ISO-8601 date-time as events carry it: T separator, optional fraction and offset.
ISO_TIME_PATTERN = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}"
                    r"(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:?[0-9]{2})?$")


def parse_number(c: Column | str) -> Column:
    """The decimal value of a Number cell to 18 places, else null; a number too large for that is +/- 10^19."""
    s = strip(c)
    huge = F.lit("10000000000000000000").cast("decimal(38,18)")
    value = F.coalesce(s.try_cast("decimal(38,18)"), F.when(s.startswith("-"), -huge).otherwise(huge))
    return F.when(s.rlike(NUMBER_PATTERN), value)


def parse_time(c: Column | str) -> Column:
    """A UTC timestamp from 'YYYY-MM-DD HH:MM:SS' or 'YYYY-MM-DDTHH:MM:SSZ', else null.

    Impossible calendar times such as 2026-02-30 are rejected by the parser.
    """
    s = strip(c)
    return (F.when(s.rlike(SPACE_TIME_PATTERN), F.try_to_timestamp(s, F.lit("yyyy-MM-dd HH:mm:ss")))
            .when(s.rlike(ZULU_TIME_PATTERN), F.try_to_timestamp(s, F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'"))))


def parse_date(c: Column | str) -> Column:
    """A calendar date from 'YYYY-MM-DD', else null."""
    s = strip(c)
    return F.when(s.rlike(DATE_PATTERN), F.try_to_date(s, "yyyy-MM-dd"))


def parse_iso_time(c: Column | str) -> Column:
    """An ISO-8601 date-time with an optional offset (none means UTC), else null."""
    s = F.regexp_replace(strip(c), " ", "T")
    with_zone = F.when(s.rlike(r"(Z|[+-][0-9]{2}:?[0-9]{2})$"), s).otherwise(F.concat(s, F.lit("Z")))
    z = F.regexp_replace(with_zone, r"([+-][0-9]{2})([0-9]{2})$", "$1:$2")
    return F.when(
        s.rlike(ISO_TIME_PATTERN),
        F.coalesce(F.try_to_timestamp(z, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
                   F.try_to_timestamp(z, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")),
                   F.try_to_timestamp(z, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX")),
                   F.try_to_timestamp(z, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSSSSXXX"))))


def parse_flag(c: Column | str, true_tokens: list[str], false_tokens: list[str]) -> Column:
    """1 or 0 from case-blind tokens after stripping; anything else is null."""
    s = F.lower(strip(c))
    return (F.when(is_blank(c), F.lit(None).cast("int"))
            .when(s.isin(true_tokens), F.lit(1))
            .when(s.isin(false_tokens), F.lit(0)))


def flag_from_double(c: Column | str) -> Column:
    """An event flag sent as a JSON number: 1.0 is 1, 0.0 is 0, anything else is null."""
    d = c if isinstance(c, Column) else F.col(c)
    return F.when(d == 1.0, F.lit(1)).when(d == 0.0, F.lit(0))
