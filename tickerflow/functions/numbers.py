"""Lenient number reading for text fields sent by the price board.

The board sends every number as text. A value counts as a number when it is an
optionally signed decimal or scientific literal; anything else (``'1,200'``,
``'N/A'``, ``'NaN'``, ``'ATO'``, ``''``) is unreadable. All expressions work
with ANSI mode on, because they only use ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed decimal or scientific number, e.g. 23450, -1.5, .5, 2.345E4.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def is_number(text: Column) -> Column:
    """True when ``text`` reads as a decimal or scientific number (null stays null)."""
    return text.rlike(NUMBER_PATTERN)


def read_double(text: Column) -> Column:
    """The number written in ``text`` as a double, or null when unreadable."""
    return F.when(is_number(text), text.try_cast("double"))


def read_long(text: Column) -> Column:
    """The number in ``text`` truncated toward zero as a bigint, or null when unreadable.

    Integers are read exactly; decimals and scientific values go through a
    double, so ``'12.7'`` gives 12, ``'-12.7'`` gives -12 and ``'1e3'`` 1000.
    """
    exact = text.try_cast("bigint")
    via_double = text.try_cast("double").try_cast("bigint")
    return F.when(is_number(text), F.coalesce(exact, via_double))


def double_or_zero(text: Column) -> Column:
    """``read_double`` with unreadable or null values replaced by 0.0.

    Text matching the number pattern never reads as NaN, so no NaN test is needed.
    """
    return F.coalesce(read_double(text), F.lit(0.0))


def long_or_zero(text: Column) -> Column:
    """``read_long`` with unreadable or null values replaced by 0."""
    return F.coalesce(read_long(text), F.lit(0).cast("bigint"))
