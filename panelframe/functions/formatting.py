"""Text formats of money and percentages used by the question reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelframe.schemas import TOTAL


def _two_places(value: Column) -> Column:
    # Rounding a decimal is half away from zero; the cast keeps exactly two places.
    return F.round(value.cast(TOTAL), 2).cast(TOTAL).cast("string")


def money(value: Column) -> Column:
    """``$`` then the value to two places with no thousands separator.

    ``1432.1`` gives ``$1432.10``; null gives a bare ``$``.  Values are cast to
    ``decimal(38,2)`` first, so no value overflows.
    """
    return F.concat(F.lit("$"), F.coalesce(_two_places(value), F.lit("")))


def percent(value: Column) -> Column:
    """The value to two places then ``%``: ``58.3`` gives ``58.30%``; null gives ``%``.

    Values are not clamped to plus or minus 100.
    """
    return F.concat(F.coalesce(_two_places(value), F.lit("")), F.lit("%"))


def parse_money(text: Column) -> Column:
    """Read money text such as ``$28,900.70`` back as a ``decimal(38,2)``; other text gives null."""
    return F.regexp_replace(text, r"[$,]", "").try_cast(TOTAL)
