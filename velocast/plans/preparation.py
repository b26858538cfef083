"""Preparation reports: hour text parsing, indicators, splits and feature vectors."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.functions import datetimes
from velocast.functions.categories import indicator_columns
from velocast.operators import prepare
from velocast.operators.features import feature_stages, vector_as_array
from velocast.operators.models import usable_rows
from velocast.schemas import CATEGORY_COLUMNS, CATEGORY_LEVELS
from velocast.sources import tables

_STRICT_HOUR_SQL = (
    "CASE WHEN regexp_full_match(trim({c}, ' '), "
    "'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
    "THEN try_strptime(trim({c}, ' '), '%Y-%m-%d %H:%M:%S') END")


def strict_hour_sql(column: str) -> str:
    """DuckDB expression reading a column strictly as yyyy-MM-dd HH:mm:ss."""
    return _STRICT_HOUR_SQL.format(c=column)


def _distinct_datetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.rentals(spark, data_dir).select("datetime").distinct()


def datetime_text_parts(spark: SparkSession, data_dir: str, order: str = "ymd") -> DataFrame:
    """Year, month, day and hour of each distinct datetime text, by position."""
    d = _distinct_datetimes(spark, data_dir)
    parts = datetimes.text_parts(F.col("datetime"), order)
    return d.select("datetime", *[parts[k].alias(k) for k in ("year", "month", "day", "hour")])


_PIECE = ("CASE WHEN regexp_full_match({p}, '[0-9]+') THEN TRY_CAST({p} AS INTEGER) END")


def _piece_sql(text: str, sep: str, i: int) -> str:
    # split_part is 1-based and gives '' for a missing piece; '' is not an integer.
    return _PIECE.format(p=f"split_part({text}, '{sep}', {i + 1})")


DATETIME_TEXT_PARTS_SQL = f"""
SELECT datetime,
  {_piece_sql("split_part(datetime, ' ', 1)", '-', 0)} AS year,
  {_piece_sql("split_part(datetime, ' ', 1)", '-', 1)} AS month,
  {_piece_sql("split_part(datetime, ' ', 1)", '-', 2)} AS day,
  {_piece_sql("split_part(datetime, ' ', 2)", ':', 0)} AS hour
FROM (SELECT DISTINCT datetime FROM rental_hours)
"""


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct datetime text read strictly as a UTC hour, with its date parts."""
    d = _distinct_datetimes(spark, data_dir).withColumn("ts", datetimes.strict_hour("datetime"))
    parts = datetimes.calendar_parts(F.col("ts"))
    return d.select("datetime", "ts", *[parts[k].alias(k) for k in ("year", "month", "day", "hour")])


CALENDAR_PARTS_SQL = f"""
SELECT datetime, ts, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       CAST(day(ts) AS INTEGER) AS day, CAST(hour(ts) AS INTEGER) AS hour
FROM (SELECT datetime, {strict_hour_sql('datetime')} AS ts
      FROM (SELECT DISTINCT datetime FROM rental_hours))
"""


def datetime_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct datetime text rebuilt from its positional parts without padding."""
    parts = datetimes.text_parts(F.col("datetime"), "ymd")
    return _distinct_datetimes(spark, data_dir).select(
        "datetime", datetimes.rebuild_hour_text(parts["year"], parts["month"], parts["day"],
                                                parts["hour"]).alias("rebuilt"))


DATETIME_REBUILD_SQL = """
SELECT datetime, CAST(year AS VARCHAR) || '-' || CAST(month AS VARCHAR) || '-' ||
       CAST(day AS VARCHAR) || ' ' || CAST(hour AS VARCHAR) || ':00:00' AS rebuilt
FROM ({parts})
""".format(parts=DATETIME_TEXT_PARTS_SQL)


def datetime_layout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows by datetime layout (standard, padded, other) with the smallest example."""
    df = tables.rentals(spark, data_dir).select("datetime")
    return (df.groupBy(datetimes.layout(F.col("datetime")).alias("layout"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.min("datetime").alias("example")))


DATETIME_LAYOUT_AUDIT_SQL = f"""
SELECT layout, count(*) AS n_rows, min(datetime) AS example FROM (
  SELECT datetime, CASE
    WHEN regexp_full_match(datetime, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
         AND try_strptime(datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN 'standard'
    WHEN {strict_hour_sql('datetime')} IS NOT NULL THEN 'padded'
    ELSE 'other' END AS layout
  FROM rental_hours) GROUP BY layout
"""


def one_hot_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators of each distinct (season, weather) pair, with its row count."""
    pairs = (tables.rentals(spark, data_dir).groupBy("season", "weather")
             .agg(F.count(F.lit(1)).alias("n_rows")))
    cols = {}
    for c in CATEGORY_COLUMNS:
        cols.update(indicator_columns(c))
    return pairs.withColumns(cols).select("season", "weather", *cols.keys(), "n_rows")


ONE_HOT_COLUMNS_SQL = """
SELECT season, weather,
  CAST(coalesce(season = 1, false) AS INTEGER) AS season_1, CAST(coalesce(season = 2, false) AS INTEGER) AS season_2,
  CAST(coalesce(season = 3, false) AS INTEGER) AS season_3, CAST(coalesce(season = 4, false) AS INTEGER) AS season_4,
  CAST(coalesce(weather = 1, false) AS INTEGER) AS weather_1, CAST(coalesce(weather = 2, false) AS INTEGER) AS weather_2,
  CAST(coalesce(weather = 3, false) AS INTEGER) AS weather_3, CAST(coalesce(weather = 4, false) AS INTEGER) AS weather_4,
  count(*) AS n_rows
FROM rental_hours GROUP BY season, weather
"""


def category_indicator_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of each season and weather indicator over the scoring input, plus the rows
    whose category encodes as all zeros (level 0). One aggregation pass."""
    df = tables.forecasts(spark, data_dir)
    aggs = []
    for c in CATEGORY_COLUMNS:
        known = F.col(c).isin(*CATEGORY_LEVELS)
        for level in CATEGORY_LEVELS:
            aggs.append(F.count_if(F.col(c).eqNullSafe(level)).alias(f"{c}_{level}"))
        aggs.append(F.count_if(~F.coalesce(known, F.lit(False))).alias(f"{c}_0"))
    row = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column_name"), F.lit(level).alias("level"),
                        F.col(f"{c}_{level}").alias("n_ones"))
               for c in CATEGORY_COLUMNS for level in (0, *CATEGORY_LEVELS)]
    return row.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


CATEGORY_INDICATOR_TOTALS_SQL = "\nUNION ALL ".join(
    [f"SELECT '{c}' AS column_name, {lv} AS level, count_if(coalesce({c} = {lv}, false)) AS n_ones "
     f"FROM forecast_hours"
     for c in CATEGORY_COLUMNS for lv in CATEGORY_LEVELS]
    + [f"SELECT '{c}', 0, count_if({c} IS NULL OR {c} NOT IN (1, 2, 3, 4)) FROM forecast_hours"
       for c in CATEGORY_COLUMNS])


def keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct station and trimmed datetime text, with its seeded hash bucket and side."""
    d = (tables.rentals(spark, data_dir)
         .select("station_id", F.trim(F.col("datetime")).alias("datetime")).distinct())
    bucket = prepare.keyed_bucket(prepare.station_hour_key(F.col("station_id"), F.col("datetime")))
    return (d.withColumn("bucket", bucket)
            .withColumn("split", F.when(prepare.is_holdout(F.col("bucket")), F.lit("holdout"))
                        .otherwise(F.lit("train"))))


KEYED_SPLIT_SQL = """
SELECT station_id, datetime, bucket, CASE WHEN bucket >= 9000 THEN 'holdout' ELSE 'train' END AS split
FROM (SELECT station_id, datetime,
        CAST((('0x' || substr(md5('12345:' || CAST(station_id AS VARCHAR) || '|' || datetime), 1, 8))::BIGINT
              % 10000) AS INTEGER) AS bucket
      FROM (SELECT DISTINCT station_id, trim(datetime, ' ') AS datetime FROM rental_hours))
"""


def random_split(spark: SparkSession, data_dir: str, holdout_share: float = 0.1,
                 seed: int = 12345) -> DataFrame:
    """Sizes of a seeded 90/10 random split of all labelled rows, counted in one scan."""
    side = tables.rentals(spark, data_dir).select((F.rand(seed) < holdout_share).alias("held_out"))
    return (side.agg(F.count(F.lit(1)).alias("n_rows"),
                     F.count_if(~F.col("held_out")).alias("n_train"),
                     F.count_if("held_out").alias("n_holdout"))
            .withColumn("holdout_fraction", F.try_divide("n_holdout", "n_rows")))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 18-slot feature vector of each usable labelled row, repeats kept.

    Built by the same feature stages the saved pipeline uses, then shown as an
    array of doubles.
    """
    usable = usable_rows(tables.rentals(spark, data_dir))
    rows = usable.select("station_id", "datetime", "loaded_at",
                         F.col("count").cast("double").alias("label"),
                         F.col("hour").alias("_hour"), *[c for c in
                         ("season", "holiday", "workingday", "weather", "temp", "atemp",
                          "humidity", "windspeed")])
    # The feature stages read the hour from `datetime`; give them the parsed hour.
    staged = rows.withColumnRenamed("datetime", "_text").withColumnRenamed("_hour", "datetime")
    out = staged
    for stage in feature_stages():
        out = stage.transform(out)
    out = vector_as_array(out)
    return out.select("station_id", F.col("_text").alias("datetime"), "loaded_at", "label",
                      "features")
