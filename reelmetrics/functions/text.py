"""Text normalisation of exported feed cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cells that mean "no value" after stripping, exactly as the exports write them.
BLANK_TOKENS = ["NA", "N/A", "n/a", "null", "NULL", "None", "NaN", "nan"]

# Every Unicode white-space character: ASCII controls tab to carriage return,
# the information separators 0x1c-0x1f, space, next line, no-break space,
# ogham space, the en quad to hair space range, line and paragraph separators,
# narrow no-break space, medium mathematical space and ideographic space.
WHITE_SPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
               + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (a character-set trim, no regex)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def is_blank(c: Column | str) -> Column:
    """True for null, empty after stripping, or one of the NA-like tokens."""
    s = strip(c)
    return F.coalesce((s == "") | s.isin(BLANK_TOKENS), F.lit(True))


def stripped_or_null(c: Column | str) -> Column:
    """The stripped text, or null when the cell is blank."""
    return F.when(~is_blank(c), strip(c))


def canonical(c: Column | str, names: list[str], default: str) -> Column:
    """Strip, then give the canonical spelling when the upper case matches one.

    Unmatched values keep their stripped text and blanks become ``default``.
    """
    s = stripped_or_null(c)
    up = F.upper(s)
    expr = None
    for name in names:
        cond = up == F.lit(name.upper())
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.coalesce(expr.otherwise(s), F.lit(default))


def mapped(c: Column | str, mapping: dict[str, str], default: str, keep_unmapped: bool) -> Column:
    """Strip and look up the upper-cased value in ``mapping``.

    ``keep_unmapped`` keeps unmatched values as stripped text (an open
    vocabulary); otherwise they become ``default`` like blanks (a closed one).
    """
    s = stripped_or_null(c)
    up = F.upper(s)
    expr = None
    for key, value in mapping.items():
        cond = up == F.lit(key)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    fallback = s if keep_unmapped else F.lit(None).cast("string")
    return F.coalesce(expr.otherwise(fallback), F.lit(default))


def stripped_or_default(c: Column | str, default: str) -> Column:
    """Open vocabulary: stripped text with its case kept; blank becomes ``default``."""
    return F.coalesce(stripped_or_null(c), F.lit(default))


def lower_or_default(c: Column | str, default: str) -> Column:
    """Open vocabulary, lower-cased; blank becomes ``default``."""
    return F.coalesce(F.lower(stripped_or_null(c)), F.lit(default))


def blank_key(c: Column | str) -> Column:
    """A business key compared exactly as given; every blank key becomes null."""
    return F.when(~is_blank(c), _col(c))
