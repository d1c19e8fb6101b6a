"""Text cleaning expressions: count text, sentinels, labels and header names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White-space characters removed around text: space, tab, line feed,
# vertical tab, form feed and carriage return.
_SPACE_CHARS = " \t\n\u000b\f\r"


def strip_space(col: Column | str) -> Column:
    """Remove surrounding white space (not only blanks) from text."""
    return F.trim(_col(col), F.lit(_SPACE_CHARS))


def whole_number(col: Column | str) -> Column:
    """Count text to a whole number (bigint).

    Thousands commas are removed and surrounding spaces ignored; a decimal
    keeps its whole part, truncated toward zero ('12.7' is 12). A blank,
    'N/A' or any other non-numeric text gives NULL. Numeric input is
    truncated the same way. Independent of ANSI mode: only ``try_cast``.
    """
    text = strip_space(F.replace(_col(col).cast("string"), F.lit(","), F.lit("")))
    return text.try_cast("decimal(38,10)").try_cast("bigint")


def number(col: Column | str) -> Column:
    """Text used as a number (double); other text, also ``NaN`` or ``12d``, gives NULL."""
    text = strip_space(_col(col).cast("string"))
    return F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), text.try_cast("double"))


def null_sentinel(col: Column | str, token: str = "null") -> Column:
    """The exact text ``token`` becomes NULL; every other value is kept."""
    return F.nullif(_col(col), F.lit(token))


def identifier_label(col: Column | str) -> Column:
    """Label to an identifier-safe name: each space becomes '_', then commas go.

    Case and every other character are kept, so a trailing space becomes a
    trailing underscore.
    """
    return F.regexp_replace(F.regexp_replace(_col(col), " ", "_"), ",", "")


def canonical_label(col: Column | str, names: list[str]) -> Column:
    """Match text to one of ``names`` ignoring case and surrounding space.

    Returns the canonical spelling from ``names``, or NULL for other labels.
    """
    key = F.upper(strip_space(_col(col)))
    out = F.lit(None).cast("string")
    for name in reversed(names):
        out = F.when(key == F.lit(name.upper()), F.lit(name)).otherwise(out)
    return out


def normalized_name(name: str) -> str:
    """Header name with surrounding white space removed and each space or
    hyphen turned into an underscore; case and other characters are kept."""
    return name.strip().replace(" ", "_").replace("-", "_")


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
