"""Category indicators: one 0/1 column per fixed level, never NULL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocast.schemas import CATEGORY_LEVELS


def category_indicator(value, level: int) -> Column:
    """1 when ``value`` equals ``level``, else 0; a NULL value gives 0, not NULL."""
    v = F.col(value) if isinstance(value, str) else value
    return v.eqNullSafe(F.lit(level)).cast("int")


def indicator_columns(column: str, levels=CATEGORY_LEVELS) -> dict[str, Column]:
    """``{column_level: indicator}`` for every level, in level order."""
    return {f"{column}_{level}": category_indicator(column, level) for level in levels}


def one_hot_columns(df: DataFrame, column: str, levels=CATEGORY_LEVELS,
                    drop: bool = True) -> DataFrame:
    """Replace ``column`` by one indicator per level in a single projection.

    Unknown codes (0, 7, NULL) give all zeros, so rows are scored, not lost.
    """
    out = df.withColumns(indicator_columns(column, levels))
    return out.drop(column) if drop else out
