"""Money rendering and reading, exact to the penny."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gavel.sources.schemas import MONEY_2DP


def round_money(value: Column) -> Column:
    """Round to two places, halves away from zero (decimal HALF_UP)."""
    return F.round(value, 2)


def format_money(value: Column) -> Column:
    """Money as text with thousands commas and two decimals: 1,234.50.

    Rounding happens first, so 0.125 gives 0.13 and -0.001 gives 0.00
    (never -0.00). NULL stays NULL.
    """
    return F.format_number(round_money(value), 2)


def plain_money(value: Column) -> Column:
    """Money as text with two decimals and no separators: 1068.00, -50.00."""
    return round_money(value).cast(MONEY_2DP).cast("string")


def parse_money(text: Column, strict: bool = True) -> Column:
    """Rendered money text back to an exact two-place decimal.

    Commas are removed; NULL and blank text give NULL. Any other text that is
    not a number fails the job when ``strict`` (whatever the session's ANSI
    setting), else gives NULL.
    """
    blank = text.isNull() | (F.trim(text) == F.lit(""))
    number = F.regexp_replace(text, ",", "").try_cast(MONEY_2DP)
    if strict:
        bad = F.raise_error(F.concat(F.lit("not a money amount: "), text))
        number = F.when(number.isNull(), bad.cast(MONEY_2DP)).otherwise(number)
    return F.when(blank, F.lit(None).cast(MONEY_2DP)).otherwise(number)
