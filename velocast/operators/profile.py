"""Profiling: counts, missing values, numeric summaries, distinct values, previews.

Each profile is one aggregation pass over the table (partial aggregates on
the executors, a single small final row), reshaped to one row per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ByteType, DoubleType, FloatType, IntegerType, LongType,
                               ShortType, TimestampNTZType)

from velocast.functions.missing import all_present, is_missing

NUMERIC_TYPES = (ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType)


def type_name(data_type) -> str:
    """Spark SQL type name in lower case; both timestamp kinds read as 'timestamp'."""
    if isinstance(data_type, TimestampNTZType):
        return "timestamp"
    return data_type.simpleString().lower()


def _present_value(df: DataFrame, column: str):
    """The column with NaN turned into NULL, so aggregates skip it."""
    dt = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dt, (DoubleType, FloatType)):
        return F.when(~F.isnan(c), c)
    return c


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def missing_audit(df: DataFrame) -> DataFrame:
    """Rows in total against rows with no NULL (or NaN in a double) in any column."""
    return (df.agg(F.count(F.lit(1)).alias("n_rows"),
                   F.count_if(all_present(df)).alias("n_complete"))
            .withColumn("n_incomplete", F.col("n_rows") - F.col("n_complete")))


def _unpivot_structs(row_df: DataFrame, structs) -> DataFrame:
    return row_df.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def describe_columns(df: DataFrame, columns) -> DataFrame:
    """count, mean, sample stddev, min and max per column over non-missing values."""
    aggs = []
    for i, c in enumerate(columns):
        v = _present_value(df, c).cast("double")
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"a{i}"),
                 F.stddev_samp(v).alias(f"s{i}"), F.min(v).alias(f"lo{i}"),
                 F.max(v).alias(f"hi{i}")]
    row = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n_values"),
                        F.col(f"a{i}").alias("mean"), F.col(f"s{i}").alias("stddev"),
                        F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))
               for i, c in enumerate(columns)]
    return _unpivot_structs(row, structs)


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, type name and missing count."""
    fields = df.schema.fields
    row = df.agg(*[F.count_if(is_missing(f.name, f.dataType)).alias(f"m{i}")
                   for i, f in enumerate(fields)])
    structs = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                        F.lit(type_name(f.dataType)).alias("data_type"),
                        F.col(f"m{i}").alias("n_missing"))
               for i, f in enumerate(fields)]
    return _unpivot_structs(row, structs)


def distinct_counts(df: DataFrame) -> DataFrame:
    """Distinct non-missing values per column as (position, n_distinct).

    Values are stacked as (position, text) pairs and de-duplicated in one
    aggregation, whose map-side step already drops repeats within each task;
    this avoids the row expansion of many exact distinct aggregates side by
    side. Doubles are normalised so -0.0 and 0.0 count once.
    """
    pairs = []
    for i, f in enumerate(df.schema.fields):
        v = _present_value(df, f.name)
        if isinstance(f.dataType, (DoubleType, FloatType)):
            v = v + F.lit(0.0)
        pairs.append(F.struct(F.lit(i + 1).alias("position"), v.cast("string").alias("value")))
    stacked = df.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")
    return (stacked.where(F.col("value").isNotNull()).distinct()
            .groupBy("position").agg(F.count(F.lit(1)).alias("n_distinct")))


def explore_profile(df: DataFrame) -> DataFrame:
    """Per column: type, rows, missing, distinct non-missing values and, for numeric
    columns, mean, sample stddev, min and max.

    Two passes: one aggregate row of the plain statistics, and the stacked
    distinct count; their 1-row-per-column results are joined by position.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, f in enumerate(fields):
        aggs.append(F.count_if(is_missing(f.name, f.dataType)).alias(f"m{i}"))
        if isinstance(f.dataType, NUMERIC_TYPES):
            d = _present_value(df, f.name).cast("double")
            aggs += [F.avg(d).alias(f"a{i}"), F.stddev_samp(d).alias(f"s{i}"),
                     F.min(d).alias(f"lo{i}"), F.max(d).alias(f"hi{i}")]
    row = df.agg(*aggs)
    null = F.lit(None).cast("double")
    structs = []
    for i, f in enumerate(fields):
        numeric = isinstance(f.dataType, NUMERIC_TYPES)
        structs.append(F.struct(
            F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
            F.lit(type_name(f.dataType)).alias("data_type"), F.col("n_rows"),
            F.col(f"m{i}").alias("n_missing"),
            (F.col(f"a{i}") if numeric else null).alias("mean"),
            (F.col(f"s{i}") if numeric else null).alias("stddev"),
            (F.col(f"lo{i}") if numeric else null).alias("min"),
            (F.col(f"hi{i}") if numeric else null).alias("max")))
    stats = _unpivot_structs(row, structs)
    out = stats.join(distinct_counts(df), "position", "left")
    return out.select("position", "column_name", "data_type", "n_rows", "n_missing",
                      F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
                      "mean", "stddev", "min", "max")


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Values of a column (NULL as its own value) with the rows holding each."""
    return (df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(column).alias("column_name"), "value", "n_rows"))


def preview_rows(df: DataFrame, n: int = 20, order_by=None) -> DataFrame:
    """The first ``n`` rows in a repeatable order, ranked 1..n.

    The default order is every column ascending, NULLs first, NaN after numbers.
    The sort is a top-k (each partition keeps its best n), never a full sort.
    """
    order = [F.col(c).asc_nulls_first() for c in (order_by or df.columns)]
    top = df.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", *df.columns)
