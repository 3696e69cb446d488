"""Column expressions shared by the operators (all built-in, codegen-friendly)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOME = "UK"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_of(date_col: Column | str) -> Column:
    """Month number 1..12 of a date, null for a null date."""
    return F.month(col(date_col)).cast("int")


def year_of(date_col: Column | str) -> Column:
    return F.year(col(date_col)).cast("int")


def home_flag(country: Column | str, home: str = HOME) -> Column:
    """1 when the country equals ``home`` exactly (case and spaces matter), else 0.

    A null country is not home.
    """
    return F.when(col(country) == F.lit(home), F.lit(1)).otherwise(F.lit(0))


def normalized_text(text: Column | str) -> Column:
    """Trim white space and upper-case with Unicode rules; accents and inner characters stay."""
    return F.upper(F.regexp_replace(col(text), r"(?U)\A\s+|\s+\z", ""))


def normalized_country(country: Column | str) -> Column:
    """A country's normalized text (full names stay names)."""
    return normalized_text(country)


def is_country_code(normalized: Column | str) -> Column:
    """True when the text is exactly two letters A to Z."""
    return col(normalized).rlike(r"\A[A-Z]{2}\z")


def iso_text(d) -> Column:
    """A Python date rendered as ``yyyy-MM-dd`` text."""
    return F.lit(d.isoformat())
