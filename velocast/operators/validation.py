"""Validation of labelled reports and keeping the latest report per station-hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocast.functions.datetimes import strict_hour
from velocast.schemas import CATEGORY_LEVELS, READING_COLUMNS

# Validation rules, in the order they are tested; a row gets the first it breaks.
RULES = ("datetime", "season", "weather", "flags", "reading", "counts", "total")


def _not_in(c: Column, values) -> Column:
    return c.isNull() | ~c.isin(*values)


def rental_reject_reason(hour: Column | None = None) -> Column:
    """The first validation rule a labelled report breaks, or NULL when it is good."""
    hour = strict_hour("datetime") if hour is None else hour
    levels = list(CATEGORY_LEVELS)
    reading_bad = None
    for c in READING_COLUMNS:
        bad = F.col(c).isNull() | F.isnan(F.col(c))
        reading_bad = bad if reading_bad is None else reading_bad | bad
    counts_bad = None
    for c in ("casual", "registered", "count"):
        bad = F.col(c).isNull() | (F.col(c) < 0)
        counts_bad = bad if counts_bad is None else counts_bad | bad
    total_bad = (F.col("count").cast("bigint")
                 != F.col("casual").cast("bigint") + F.col("registered").cast("bigint"))
    return (F.when(hour.isNull(), F.lit("datetime"))
            .when(_not_in(F.col("season"), levels), F.lit("season"))
            .when(_not_in(F.col("weather"), levels), F.lit("weather"))
            .when(_not_in(F.col("holiday"), [0, 1]) | _not_in(F.col("workingday"), [0, 1]),
                  F.lit("flags"))
            .when(reading_bad, F.lit("reading"))
            .when(counts_bad, F.lit("counts"))
            .when(total_bad, F.lit("total")))


def with_validation(df: DataFrame) -> DataFrame:
    """Add ``hour`` (strictly parsed) and ``reason`` (NULL for a good row)."""
    df = df.withColumn("hour", strict_hour("datetime"))
    return df.withColumn("reason", rental_reject_reason(F.col("hour")))


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the greatest by ``order``, remaining columns breaking ties.

    Written as a max over a struct, so it is an aggregate with a map-side
    partial step: a key holding a third of all rows still shrinks to one row
    per input partition before the shuffle, unlike a window sort.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + rest])
