"""Demand reports over curated station-hours, stations and systems, and cheap
approximate profiles for large inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velocast.functions.datetimes import strict_hour
from velocast.plans.curation import CURATED_SQL, curated_hours
from velocast.plans.preparation import strict_hour_sql
from velocast.schemas import READING_COLUMNS
from velocast.sources import tables

# Relative rank error of the approximate percentiles is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def _curated(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return curated_hours(tables.rentals(spark, data_dir), *columns)


def hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average rentals by hour of day on working and non-working days."""
    df = _curated(spark, data_dir, "workingday", "casual")
    return (df.groupBy(F.hour("datetime").alias("hour"), "workingday")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.avg("count").alias("mean_count"), F.avg("casual").alias("mean_casual"),
                 F.avg("registered").alias("mean_registered"),
                 F.sum(F.col("count").cast("bigint")).alias("total_count")))


def demand_by_season_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rentals and temperature by season and weather category, with the share of rows."""
    df = _curated(spark, data_dir, "season", "weather", "temp")
    cells = (df.groupBy("season", "weather")
             .agg(F.count(F.lit(1)).alias("n_rows"),
                  F.sum(F.col("count").cast("bigint")).alias("total_count"),
                  F.avg("count").alias("mean_count"), F.avg("temp").alias("mean_temp")))
    # At most 16 cells: the share needs only a window over the tiny result.
    return cells.withColumn(
        "share_of_rows", F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy()))


def system_demand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rentals per bike-share system with its city; systems without rows show zeros."""
    df = _curated(spark, data_dir, "system_id")
    # Two-level aggregation: per station first, so a hot system is already
    # reduced to one row per station before the per-system step.
    per_station = (df.groupBy("system_id", "station_id")
                   .agg(F.count(F.lit(1)).alias("n"),
                        F.sum(F.col("count").cast("bigint")).alias("total")))
    per_system = (per_station.groupBy("system_id")
                  .agg(F.count(F.lit(1)).alias("n_stations"),
                       F.sum("n").alias("n_station_hours"), F.sum("total").alias("total_count")))
    systems = tables.systems(spark, data_dir).select("system_id", "city")
    out = systems.join(per_system, "system_id", "left").select(
        "system_id", "city",
        F.coalesce("n_stations", F.lit(0)).cast("bigint").alias("n_stations"),
        F.coalesce("n_station_hours", F.lit(0)).cast("bigint").alias("n_station_hours"),
        F.coalesce("total_count", F.lit(0)).cast("bigint").alias("total_count"),
        F.try_divide("total_count", "n_station_hours").alias("mean_count"))
    grand = F.sum("total_count").over(Window.partitionBy())
    return out.withColumn("share_of_count", F.try_divide("total_count", grand))


def monthly_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rentals by calendar month, with the share made by registered users."""
    df = _curated(spark, data_dir, "count")
    total = F.sum(F.col("count").cast("bigint"))
    return (df.groupBy(F.year("datetime").alias("year"), F.month("datetime").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_rows"), total.alias("total_count"),
                 F.avg("count").alias("mean_count"),
                 F.sum(F.col("registered").cast("bigint")).alias("_registered"))
            .withColumn("registered_share",
                        F.when(F.col("total_count") != 0,
                               F.col("_registered") / F.col("total_count")))
            .drop("_registered"))


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known station: span of readable hours, distinct hours reported, missing hours."""
    hours = (tables.rentals(spark, data_dir)
             .select("station_id", strict_hour("datetime").alias("hour"))
             .where(F.col("hour").isNotNull()).distinct())
    spans = (hours.groupBy("station_id")
             .agg(F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour"),
                  F.count(F.lit(1)).alias("reported")))
    stations = tables.stations(spark, data_dir).select("station_id")
    out = stations.join(spans, "station_id", "left")
    expected = (F.timestamp_diff("HOUR", F.col("first_hour"), F.col("last_hour")) + 1)
    return out.select(
        "station_id", "first_hour", "last_hour",
        F.coalesce("reported", F.lit(0)).cast("bigint").alias("reported"),
        F.coalesce(expected, F.lit(0)).cast("bigint").alias("expected"),
    ).withColumn("missing", F.col("expected") - F.col("reported"))


STATION_COVERAGE_SQL = f"""
WITH h AS (SELECT DISTINCT station_id, {strict_hour_sql('datetime')} AS hour FROM rental_hours),
s AS (SELECT station_id, min(hour) AS first_hour, max(hour) AS last_hour, count(hour) AS reported
      FROM h WHERE hour IS NOT NULL GROUP BY station_id)
SELECT st.station_id, s.first_hour, s.last_hour, coalesce(s.reported, 0) AS reported,
       coalesce(CAST(date_diff('hour', s.first_hour, s.last_hour) + 1 AS BIGINT), 0) AS expected,
       coalesce(CAST(date_diff('hour', s.first_hour, s.last_hour) + 1 AS BIGINT), 0)
         - coalesce(s.reported, 0) AS missing
FROM stations st LEFT JOIN s ON st.station_id = s.station_id
"""


def tidy_name(name) -> F.Column:
    """Trim blanks at both ends and make inner runs of blanks single; case and accents kept."""
    return F.regexp_replace(F.trim(name), " {2,}", " ")


def station_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations with their system's city, a tidied name and a same-system name clash flag."""
    st = tables.stations(spark, data_dir).withColumn("name", tidy_name(F.col("station_name")))
    systems = tables.systems(spark, data_dir).select("system_id", "city")
    same_name = Window.partitionBy("system_id", F.lower("name"))
    return (st.join(systems, "system_id", "left")
            .withColumn("name_clash", F.count(F.lit(1)).over(same_name) > 1)
            .select("station_id", "system_id", "city", "name", "name_clash", "docks"))


def approx_count_quantiles_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of the count per hour of day (curated rows).

    percentile_approx keeps a bounded sketch per group, so a busy hour costs the
    same memory as a quiet one; its rank error is at most n / QUANTILE_ACCURACY.
    """
    df = _curated(spark, data_dir, "count")
    q = F.percentile_approx("count", [0.5, 0.9], QUANTILE_ACCURACY)
    return (df.groupBy(F.hour("datetime").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
            .select("hour", "n_rows", F.col("_q")[0].alias("p50_count"),
                    F.col("_q")[1].alias("p90_count")))


def approx_distinct_station_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per system and an HyperLogLog estimate of its distinct station-hours."""
    df = tables.rentals(spark, data_dir)
    key = F.concat(F.col("station_id").cast("string"), F.lit("|"), F.trim(F.col("datetime")))
    return (df.groupBy("system_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.approx_count_distinct(key, DISTINCT_RSD).cast("double").alias("station_hours")))


def approx_forecast_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of each weather reading of the scoring input, one pass."""
    df = tables.forecasts(spark, data_dir)
    aggs = []
    for i, c in enumerate(READING_COLUMNS):
        v = F.when(~F.isnan(F.col(c)), F.col(c))
        aggs += [F.count(v).alias(f"n{i}"),
                 F.percentile_approx(v, [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias(f"q{i}")]
    row = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n_values"),
                        F.col(f"q{i}")[0].alias("q25"), F.col(f"q{i}")[1].alias("q50"),
                        F.col(f"q{i}")[2].alias("q75"))
               for i, c in enumerate(READING_COLUMNS)]
    return row.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


HOURLY_DEMAND_PROFILE_SQL = f"""
SELECT CAST(hour(datetime) AS INTEGER) AS hour, workingday, count(*) AS n_rows,
       avg("count") AS mean_count, avg(casual) AS mean_casual, avg(registered) AS mean_registered,
       CAST(sum("count") AS BIGINT) AS total_count
FROM ({CURATED_SQL}) GROUP BY 1, 2
"""

DEMAND_BY_SEASON_WEATHER_SQL = f"""
WITH c AS ({CURATED_SQL})
SELECT season, weather, count(*) AS n_rows, CAST(sum("count") AS BIGINT) AS total_count,
       avg("count") AS mean_count, avg(temp) AS mean_temp,
       count(*) / (SELECT count(*) FROM c) AS share_of_rows
FROM c GROUP BY season, weather
"""

MONTHLY_DEMAND_TREND_SQL = f"""
SELECT CAST(year(datetime) AS INTEGER) AS year, CAST(month(datetime) AS INTEGER) AS month,
       count(*) AS n_rows, CAST(sum("count") AS BIGINT) AS total_count, avg("count") AS mean_count,
       CASE WHEN sum("count") <> 0 THEN sum(registered) / sum("count") END AS registered_share
FROM ({CURATED_SQL}) GROUP BY 1, 2
"""

SYSTEM_DEMAND_SUMMARY_SQL = f"""
WITH c AS ({CURATED_SQL}),
per AS (SELECT system_id, count(DISTINCT station_id) AS n_stations, count(*) AS n_station_hours,
               CAST(sum("count") AS BIGINT) AS total_count FROM c GROUP BY system_id),
j AS (SELECT s.system_id, s.city, coalesce(per.n_stations, 0) AS n_stations,
             coalesce(per.n_station_hours, 0) AS n_station_hours,
             coalesce(per.total_count, 0) AS total_count,
             per.total_count / per.n_station_hours AS mean_count
      FROM systems s LEFT JOIN per ON s.system_id = per.system_id)
SELECT *, total_count / sum(total_count) OVER () AS share_of_count FROM j
"""

STATION_DIRECTORY_SQL = """
WITH s AS (SELECT station_id, system_id, docks,
                  regexp_replace(trim(station_name, ' '), ' {2,}', ' ', 'g') AS name FROM stations)
SELECT s.station_id, s.system_id, y.city, s.name,
       count(*) OVER (PARTITION BY s.system_id, lower(s.name)) > 1 AS name_clash, s.docks
FROM s LEFT JOIN systems y ON s.system_id = y.system_id
"""
