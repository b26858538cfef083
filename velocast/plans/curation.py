"""Curation of labelled reports: duplicates, lateness, validation and the clean table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from velocast.functions.datetimes import strict_hour
from velocast.operators.merge import merge_reports, read_if_stored
from velocast.operators.validation import latest_per_key, with_validation
from velocast.plans.preparation import strict_hour_sql
from velocast.schemas import RENTAL_COLUMNS
from velocast.session import scratch_path
from velocast.sources import tables

MICROS_PER_HOUR = 3_600_000_000
log = logging.getLogger(__name__)


def exact_duplicates(df: DataFrame) -> DataFrame:
    """Groups of two or more rows identical in every column, with their size.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN; strings
    compare exactly. Copies collapse in the map-side partial aggregate, so a
    group of copies holding a large share of the rows is cheap to count.
    """
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n_copies"))
    return groups.where(F.col("n_copies") >= 2)


def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows delivered more than once, identical in every column."""
    groups = exact_duplicates(tables.rentals(spark, data_dir).select(*RENTAL_COLUMNS))
    return groups.select("station_id", "datetime", "loaded_at", "n_copies")


def late_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per system: readable reports, those that arrived over a day after their hour
    ended, their share, and the worst delay in hours."""
    df = tables.rentals(spark, data_dir).select(
        "system_id", "loaded_at", strict_hour("datetime").alias("hour"))
    delay = F.timestamp_diff("MICROSECOND", F.col("hour") + F.expr("INTERVAL 1 HOUR"),
                             F.col("loaded_at"))
    return (df.where(F.col("hour").isNotNull()).withColumn("delay", delay)
            .groupBy("system_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("delay") > 24 * MICROS_PER_HOUR).alias("n_late"),
                 (F.max("delay") / F.lit(float(MICROS_PER_HOUR))).alias("max_delay_hours"))
            .withColumn("late_share", F.col("n_late") / F.col("n_rows"))
            .select("system_id", "n_rows", "n_late", "late_share", "max_delay_hours"))


LATE_REPORT_AUDIT_SQL = f"""
SELECT system_id, count(*) AS n_rows, count_if(delay > 24 * 3600000000) AS n_late,
       count_if(delay > 24 * 3600000000) / count(*) AS late_share,
       max(delay) / 3600000000.0 AS max_delay_hours
FROM (SELECT system_id, epoch_us(loaded_at) - epoch_us(hour + INTERVAL 1 HOUR) AS delay
      FROM (SELECT system_id, loaded_at, {strict_hour_sql('datetime')} AS hour FROM rental_hours)
      WHERE hour IS NOT NULL)
GROUP BY system_id
"""


def quarantine_rental_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled report that fails validation, with the first rule it breaks."""
    checked = with_validation(tables.rentals(spark, data_dir))
    return checked.where(F.col("reason").isNotNull()).select(*RENTAL_COLUMNS, "reason")


CURATED_COLUMNS = ["station_id", "system_id", "datetime", "season", "holiday", "workingday",
                   "weather", "temp", "atemp", "humidity", "windspeed", "casual", "registered",
                   "count", "loaded_at"]


CURATED_ORDER = ["loaded_at", "count", "registered"]


def curated_hours(rentals: DataFrame, *columns: str) -> DataFrame:
    """Good reports only, one per station-hour: greatest loaded_at, then count, then
    registered; ``datetime`` becomes the hour as a timestamp.

    With ``columns`` only those are kept beside station_id, datetime and the three that
    decide, so that nothing else is shuffled.
    """
    checked = with_validation(rentals)
    keep = [c for c in CURATED_COLUMNS if not columns or c in ("station_id", "datetime", *CURATED_ORDER, *columns)]
    good = checked.where(F.col("reason").isNull()).select("hour", *[c for c in keep if c != "datetime"])
    latest = latest_per_key(good, ["station_id", "hour"], CURATED_ORDER)
    return latest.withColumnRenamed("hour", "datetime").select(*keep)


def curate_job(rentals: DataFrame, clean_path: str, quarantine_path: str,
               view_name: str | None = None) -> dict:
    """Write the clean table partitioned by year and month, and the quarantined rows.

    ``clean_path`` should be a fresh folder for each run; with ``view_name`` the
    catalog view of that name is then switched to it in one step, which replaces
    the published clean table atomically. Returns counts read, quarantined,
    superseded and written.
    """
    checked = with_validation(rentals)
    # Rows are counted while they are written, so no pass or copy is made just to count.
    seen, kept = Observation("checked"), Observation("clean")
    (checked.observe(seen, F.count(F.lit(1)).alias("read"),
                     F.count_if(F.col("reason").isNotNull()).alias("quarantined"))
     .where(F.col("reason").isNotNull()).select(*RENTAL_COLUMNS, "reason")
     .write.mode("overwrite").parquet(quarantine_path))
    clean = curated_hours(rentals).withColumns({"year": F.year("datetime"), "month": F.month("datetime")})
    # Range partitioning on (year, month, station) gives each task a
    # contiguous slice of one or two months: few files per month, and a
    # large month still spreads over many tasks.
    (clean.repartitionByRange("year", "month", "station_id")
     .observe(kept, F.count(F.lit(1)).alias("written")).write.mode("overwrite")
     .partitionBy("year", "month").parquet(clean_path))
    counts, written = seen.get, kept.get["written"]
    spark = rentals.sparkSession
    if not written:  # a partitioned write of no rows leaves no file that holds the columns
        clean.limit(0).write.mode("overwrite").parquet(clean_path)
    if view_name:
        tables.publish_view(spark, view_name, clean_path)
    good_rows = counts["read"] - counts["quarantined"]
    report = {"read": counts["read"], "quarantined": counts["quarantined"],
              "superseded": good_rows - written, "written": written}
    log.info("curated rental hours: %s", report)
    return report


def curate_rental_hours(spark: SparkSession, data_dir: str,
                        view_name: str = "curated_rental_hours") -> DataFrame:
    """Run the curation job into fresh folders, publish the clean table under
    ``view_name`` and return it."""
    curate_job(tables.rentals(spark, data_dir), scratch_path(spark, "curated_rental_hours"),
               scratch_path(spark, "quarantined_rental_hours"), view_name=view_name)
    return spark.table(view_name).select(*CURATED_COLUMNS)


MERGED_COLUMNS = ["station_id", "datetime", "system_id", "casual", "registered", "count",
                  "loaded_at"]


def _timed_reports(rentals: DataFrame) -> DataFrame:
    return (rentals.withColumn("datetime", strict_hour("datetime"))
            .where(F.col("datetime").isNotNull()).select(*MERGED_COLUMNS))


def merge_job(rentals: DataFrame, table_path: str) -> None:
    """Upsert a delivery of labelled reports into the station-hour table.

    Rows without a readable hour are skipped.
    """
    merge_reports(_timed_reports(rentals), table_path)


def merge_rental_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station-hour table after a first load of reports and a merge of the later ones.

    Reports loaded in the first half of the time span make the table; the rest, with most
    of the corrections, are merged into it.
    """
    path = scratch_path(spark, "merged_rental_hours")
    rentals = tables.rentals(spark, data_dir)
    loaded = F.col("loaded_at").cast("timestamp").cast("double")
    middle = rentals.agg((F.min(loaded) + F.max(loaded)) / 2).first()[0] or 0.0
    merge_job(rentals.where(loaded <= middle), path)
    merge_job(rentals.where(loaded > middle), path)
    merged = read_if_stored(spark, path)
    return _timed_reports(rentals).limit(0) if merged is None else merged.select(*MERGED_COLUMNS)


def _reading_bad_sql(c: str) -> str:
    return f"({c} IS NULL OR NOT (isfinite({c}) OR isinf({c})))"


REJECT_REASON_SQL = f"""CASE
  WHEN hour IS NULL THEN 'datetime'
  WHEN season IS NULL OR season NOT IN (1, 2, 3, 4) THEN 'season'
  WHEN weather IS NULL OR weather NOT IN (1, 2, 3, 4) THEN 'weather'
  WHEN holiday IS NULL OR holiday NOT IN (0, 1) OR workingday IS NULL OR workingday NOT IN (0, 1)
    THEN 'flags'
  WHEN {_reading_bad_sql('temp')} OR {_reading_bad_sql('atemp')}
       OR {_reading_bad_sql('humidity')} OR {_reading_bad_sql('windspeed')} THEN 'reading'
  WHEN casual IS NULL OR casual < 0 OR registered IS NULL OR registered < 0
       OR "count" IS NULL OR "count" < 0 THEN 'counts'
  WHEN CAST("count" AS BIGINT) <> CAST(casual AS BIGINT) + CAST(registered AS BIGINT) THEN 'total'
END"""

_RENTAL_LIST = ", ".join(f'"{c}"' if c == "count" else c for c in RENTAL_COLUMNS)

CHECKED_RENTALS_SQL = f"""
SELECT *, {REJECT_REASON_SQL} AS reason
FROM (SELECT *, {strict_hour_sql('datetime')} AS hour FROM rental_hours)
"""

QUARANTINE_RENTAL_ROWS_SQL = f"""
SELECT {_RENTAL_LIST}, reason FROM ({CHECKED_RENTALS_SQL}) WHERE reason IS NOT NULL
"""

EXACT_DUPLICATE_ROWS_SQL = f"""
SELECT station_id, datetime, loaded_at, count(*) AS n_copies
FROM rental_hours GROUP BY {_RENTAL_LIST} HAVING count(*) >= 2
"""

# Curated station-hours: good rows, latest loaded_at, then count, then registered.
CURATED_SQL = f"""
SELECT station_id, system_id, hour AS datetime, season, holiday, workingday, weather, temp,
       atemp, humidity, windspeed, casual, registered, "count", loaded_at
FROM (SELECT *, row_number() OVER (
        PARTITION BY station_id, hour
        ORDER BY loaded_at DESC, "count" DESC, registered DESC, system_id DESC, season DESC,
                 holiday DESC, workingday DESC, weather DESC, temp DESC, atemp DESC,
                 humidity DESC, windspeed DESC, casual DESC) AS rn
      FROM ({CHECKED_RENTALS_SQL}) WHERE reason IS NULL)
WHERE rn = 1
"""

CURATE_RENTAL_HOURS_SQL = CURATED_SQL

MERGE_RENTAL_CORRECTIONS_SQL = f"""
SELECT station_id, hour AS datetime, system_id, casual, registered, "count", loaded_at
FROM (SELECT *, row_number() OVER (
        PARTITION BY station_id, hour
        ORDER BY loaded_at DESC, "count" DESC, system_id DESC, casual DESC, registered DESC) AS rn
      FROM (SELECT *, {strict_hour_sql('datetime')} AS hour FROM rental_hours)
      WHERE hour IS NOT NULL)
WHERE rn = 1
"""
