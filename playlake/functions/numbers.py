"""Numeric conventions shared by the stored tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, when


def to_tenths(value: Column) -> Column:
    """Round to one decimal place by scaling first and then rounding half to even.

    `bround` rounds the decimal representation instead, giving 0.9 rather than 0.8 for 17 of 2,000.
    """
    return rint(value * 10) / 10


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values in the column with null."""
    return when(F.abs(column) < float("inf"), col(column))
