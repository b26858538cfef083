"""Profiles of the input tables: counts, missing values, summaries, previews."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.operators import prepare, profile
from velocast.schemas import CATEGORY_COLUMNS, NUMERIC_OBSERVATIONS
from velocast.sources import tables


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows held by each input table, repeats included."""
    parts = [profile.row_count(tables.read_table(spark, data_dir, name))
             .select(F.lit(name).alias("table_name"), "n_rows")
             for name in tables.TABLES]
    return reduce(DataFrame.unionByName, parts)


ROW_COUNTS_SQL = """
SELECT 'systems' AS table_name, count(*) AS n_rows FROM systems
UNION ALL SELECT 'stations', count(*) FROM stations
UNION ALL SELECT 'rental_hours', count(*) FROM rental_hours
UNION ALL SELECT 'forecast_hours', count(*) FROM forecast_hours
UNION ALL SELECT 'feed_lines', count(*) FROM feed_lines
"""


def missing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows against rows with no NULL, or NaN in a double, in any column."""
    return profile.missing_audit(tables.rentals(spark, data_dir))


def not_nan_sql(column: str) -> str:
    """DuckDB test that a non-NULL double is not NaN (finite or infinite)."""
    return f"(isfinite({column}) OR isinf({column}))"


_COMPLETE_RENTAL = f"""
station_id IS NOT NULL AND system_id IS NOT NULL AND datetime IS NOT NULL
AND season IS NOT NULL AND holiday IS NOT NULL AND workingday IS NOT NULL
AND weather IS NOT NULL AND casual IS NOT NULL AND registered IS NOT NULL
AND "count" IS NOT NULL AND loaded_at IS NOT NULL
AND temp IS NOT NULL AND {not_nan_sql('temp')} AND atemp IS NOT NULL AND {not_nan_sql('atemp')}
AND humidity IS NOT NULL AND {not_nan_sql('humidity')}
AND windspeed IS NOT NULL AND {not_nan_sql('windspeed')}
"""

MISSING_AUDIT_SQL = f"""
SELECT count(*) AS n_rows, count_if({_COMPLETE_RENTAL}) AS n_complete,
       count(*) - count_if({_COMPLETE_RENTAL}) AS n_incomplete
FROM rental_hours
"""


def drop_missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows with no NULL and no NaN in any column; repeats kept."""
    return prepare.drop_missing(tables.rentals(spark, data_dir))


DROP_MISSING_ROWS_SQL = f"SELECT * FROM rental_hours WHERE {_COMPLETE_RENTAL}"


def describe_forecast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample stddev, min and max of each numeric observation column."""
    return profile.describe_columns(tables.forecasts(spark, data_dir), NUMERIC_OBSERVATIONS)


def _describe_sql() -> str:
    parts = []
    for c in NUMERIC_OBSERVATIONS:
        v = f"CASE WHEN {not_nan_sql(f'CAST({c} AS DOUBLE)')} THEN CAST({c} AS DOUBLE) END"
        parts.append(f"SELECT '{c}' AS column_name, count({v}) AS n_values, avg({v}) AS mean, "
                     f"stddev_samp({v}) AS stddev, min({v}) AS min, max({v}) AS max "
                     f"FROM forecast_hours")
    return "\nUNION ALL ".join(parts)


DESCRIBE_FORECAST_COLUMNS_SQL = _describe_sql()


def distinct_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values season and weather take in the labelled table, with their row counts."""
    df = tables.rentals(spark, data_dir)
    return reduce(DataFrame.unionByName,
                  [profile.distinct_values(df, c) for c in CATEGORY_COLUMNS])


DISTINCT_CATEGORY_VALUES_SQL = """
SELECT 'season' AS column_name, season AS value, count(*) AS n_rows FROM rental_hours GROUP BY season
UNION ALL
SELECT 'weather', weather, count(*) FROM rental_hours GROUP BY weather
"""


def forecast_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per column of the scoring input: position, type and missing count."""
    return profile.column_profile(tables.forecasts(spark, data_dir))


FORECAST_COLUMN_PROFILE_SQL = """
SELECT 1 AS position, 'station_id' AS column_name, 'bigint' AS data_type,
       count_if(station_id IS NULL) AS n_missing FROM forecast_hours
UNION ALL SELECT 2, 'datetime', 'string', count_if(datetime IS NULL) FROM forecast_hours
UNION ALL SELECT 3, 'season', 'int', count_if(season IS NULL) FROM forecast_hours
UNION ALL SELECT 4, 'holiday', 'int', count_if(holiday IS NULL) FROM forecast_hours
UNION ALL SELECT 5, 'workingday', 'int', count_if(workingday IS NULL) FROM forecast_hours
UNION ALL SELECT 6, 'weather', 'int', count_if(weather IS NULL) FROM forecast_hours
UNION ALL SELECT 7, 'temp', 'double', count_if(temp IS NULL OR NOT (isfinite(temp) OR isinf(temp))) FROM forecast_hours
UNION ALL SELECT 8, 'atemp', 'double', count_if(atemp IS NULL OR NOT (isfinite(atemp) OR isinf(atemp))) FROM forecast_hours
UNION ALL SELECT 9, 'humidity', 'double', count_if(humidity IS NULL OR NOT (isfinite(humidity) OR isinf(humidity))) FROM forecast_hours
UNION ALL SELECT 10, 'windspeed', 'double', count_if(windspeed IS NULL OR NOT (isfinite(windspeed) OR isinf(windspeed))) FROM forecast_hours
"""


def preview_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` labelled rows ordered by every column, ranked 1..n."""
    return profile.preview_rows(tables.rentals(spark, data_dir), n)


_RENTAL_ORDER = ", ".join(
    f'"{c}" ASC NULLS FIRST' if c == "count" else f"{c} ASC NULLS FIRST"
    for c in ("station_id", "system_id", "datetime", "season", "holiday", "workingday",
              "weather", "temp", "atemp", "humidity", "windspeed", "casual", "registered",
              "count", "loaded_at"))

PREVIEW_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_RENTAL_ORDER}) AS INTEGER) AS rank, *
FROM rental_hours ORDER BY {_RENTAL_ORDER} LIMIT 20
"""


def explore_rentals_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the labelled table: type, rows, missing, distinct and numeric summary."""
    return profile.explore_profile(tables.rentals(spark, data_dir))


def sql_table_scan(spark: SparkSession, data_dir: str, name: str = "rental_hours") -> DataFrame:
    """The labelled table registered in the catalog and read with ``SELECT *``."""
    tables.rentals(spark, data_dir).createOrReplaceTempView(name)
    return spark.sql(f"SELECT * FROM {name}")


SQL_TABLE_SCAN_SQL = "SELECT * FROM rental_hours"
