"""Missing-value tests: NULL anywhere, and NaN for floating columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def is_missing(column: str, data_type) -> Column:
    c = F.col(column)
    if isinstance(data_type, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def is_missing_in(df: DataFrame, column: str) -> Column:
    return is_missing(column, df.schema[column].dataType)


def any_missing(df: DataFrame, columns=None) -> Column:
    """True when any of ``columns`` (default: all) is NULL or NaN."""
    columns = list(columns or df.columns)
    return reduce(lambda a, b: a | b, [is_missing_in(df, c) for c in columns])


def all_present(df: DataFrame, columns=None) -> Column:
    return ~any_missing(df, columns)
