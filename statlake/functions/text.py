"""Text clean-up expressions shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_ws(c) -> Column:
    """Remove leading and trailing white space of any kind."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"^\s+|\s+\z", "")


def normalize_code(c) -> Column:
    """Trimmed, upper-cased code such as a nationality; null stays null."""
    return F.upper(strip_ws(c))


def normalize_name(c) -> Column:
    """Trimmed, lower-cased name such as an account or a sales rep."""
    return F.lower(strip_ws(c))


def to_number(text: Column, kind: str = "double") -> Column:
    """``text`` as a number, null if it is none.  Type suffixes (``2d``, ``1.5f``)
    and hexadecimal forms, which a plain cast accepts, are no numbers."""
    return F.when(~text.rlike(r"(?i)^\s*[+-]?(0x|.*[0-9.][dfl]\s*\z)"), text.try_cast(kind))


def missing(c) -> Column:
    """True where a value is null or NaN (NaN only for floating columns)."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | F.isnan(c)


def present(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~F.isnan(c)


def nan_to_null(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)
