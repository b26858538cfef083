"""What the past says about each station: its kind of use, its level, changes, faults and a simple forecast.

All jobs start from the curated station-hours, so a station has at most one row an hour and any
group within a station is bounded by the length of its history.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velocast.functions.datetimes import strict_hour
from velocast.plans.curation import CURATED_SQL, curated_hours
from velocast.plans.preparation import strict_hour_sql
from velocast.schemas import SEED
from velocast.session import scratch_path
from velocast.sources import tables

#: Weight of the newest count in a station's level.
NEW_WEIGHT = 0.1
#: Rentals to be expected in a silent period before it counts as a fault.
FAULT_RENTALS = 10
#: Least number of days before and after a shift of level.
SHIFT_DAYS = 14
EARTH_RADIUS_KM = 6371.0
NEAR_KM, NEAREST = 5.0, 5
USAGE_TYPES = 4


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the work folder and read back, so that several steps can use it but it is made once."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def station_forecast(hours: DataFrame, wanted: DataFrame) -> DataFrame:
    """Forecast ``wanted`` (station_id, datetime, workingday) from the counts in ``hours`` alone.

    For each station, hour of day and kind of day, the level follows the counts in order of time, each new
    one changing it by a tenth; the last level is the forecast. Written as one weighted sum, in which
    a count weighs less by a tenth for every later one.
    """
    key = ["station_id", "hour", "workingday"]
    past = hours.select("station_id", F.hour("datetime").alias("hour"), "workingday", "datetime", "count")
    newest = Window.partitionBy(*key).orderBy(F.desc("datetime"))
    later = past.withColumn("later", F.row_number().over(newest) - 1)
    first = F.col("later") == F.max("later").over(Window.partitionBy(*key))
    weight = F.pow(F.lit(1 - NEW_WEIGHT), "later") * F.when(first, 1.0).otherwise(NEW_WEIGHT)
    levels = later.withColumn("part", weight * F.col("count")).groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_history"), F.sum("part").alias("forecast"))
    return wanted.withColumn("hour", F.hour("datetime")).join(levels, key, "left").select(
        "station_id", "datetime", "workingday", F.coalesce("n_history", F.lit(0)).cast("bigint").alias("n_history"), "forecast")


def seasonal_station_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """A forecast from each station's own past, for hours without readings and to hold models against."""
    wanted = tables.forecasts(spark, data_dir).select("station_id", strict_hour("datetime").alias("datetime"), "workingday")
    return station_forecast(curated_hours(tables.rentals(spark, data_dir), "workingday"),
                            wanted.where("datetime is not null").distinct())


SEASONAL_STATION_FORECAST_SQL = f"""
WITH RECURSIVE past AS (
  SELECT station_id, hour(datetime) AS h, workingday, "count" AS c,
         row_number() OVER (PARTITION BY station_id, hour(datetime), workingday ORDER BY datetime) AS k,
         count(*) OVER (PARTITION BY station_id, hour(datetime), workingday) AS n
  FROM ({CURATED_SQL})),
level AS (
  SELECT station_id, h, workingday, k, n, c::DOUBLE AS v FROM past WHERE k = 1
  UNION ALL
  SELECT p.station_id, p.h, p.workingday, p.k, p.n, 0.1::DOUBLE * p.c + 0.9::DOUBLE * l.v
  FROM level l JOIN past p ON p.station_id = l.station_id AND p.h = l.h AND p.workingday = l.workingday AND p.k = l.k + 1)
SELECT f.station_id, f.datetime, f.workingday, coalesce(n, 0) AS n_history, v AS forecast
FROM (SELECT DISTINCT station_id, {strict_hour_sql('datetime')} AS datetime, workingday FROM forecast_hours) f
LEFT JOIN level l ON l.station_id = f.station_id AND l.h = hour(f.datetime) AND l.workingday = f.workingday AND l.k = l.n
WHERE f.datetime IS NOT NULL
"""


def silent_periods(hours: DataFrame, rentals: float = FAULT_RENTALS) -> DataFrame:
    """Periods in which a station of ``hours`` rented nothing though ``rentals`` or more were to be expected.

    A row's expected count is the mean at its station, hour of day and kind of day. Missing hours neither
    end a period nor add to it. A station's rows are shuffled once, for all steps.
    """
    in_time = Window.partitionBy("station_id").orderBy("datetime").rowsBetween(Window.unboundedPreceding, 0)
    rows = hours.withColumn("busy_before", F.count_if(F.col("count") > 0).over(in_time))
    usual = Window.partitionBy("station_id", F.hour("datetime"), "workingday")
    rows = rows.withColumn("expected", F.avg("count").over(usual))
    periods = rows.where("count = 0").groupBy("station_id", "busy_before").agg(
        F.min("datetime").alias("silent_from"), F.max("datetime").alias("silent_until"), F.count(F.lit(1)).alias("n_hours"),
        F.sum("expected").alias("expected_total"), F.count_if(F.col("weather").isin(3, 4)).alias("n_bad_weather"))
    return periods.where(F.col("expected_total") >= rentals).drop("busy_before")


def suspected_station_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silent periods at stations where ten or more rentals were to be expected."""
    return silent_periods(curated_hours(tables.rentals(spark, data_dir), "workingday", "weather"))


SUSPECTED_STATION_FAULTS_SQL = f"""
SELECT station_id, min(datetime) AS silent_from, max(datetime) AS silent_until, count(*) AS n_hours,
       sum(expected) AS expected_total, count_if(weather IN (3, 4)) AS n_bad_weather
FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY datetime)
                - row_number() OVER (PARTITION BY station_id, "count" > 0 ORDER BY datetime) AS run
      FROM (SELECT *, avg("count") OVER (PARTITION BY station_id, hour(datetime), workingday) AS expected FROM ({CURATED_SQL})))
WHERE "count" = 0
GROUP BY station_id, run
HAVING sum(expected) >= {FAULT_RENTALS}
"""


def level_shifts(hours: DataFrame, days: int = SHIFT_DAYS) -> DataFrame:
    """Where each station's demand, against that of all stations at the time, splits best into two levels.

    Every split of a station's dates is judged from running sums: a split explains n1 n2 / n times the squared
    difference of both parts' means, of the squares around the common mean. The expected counts are stored
    first: they are known to be few then, and ``hours`` needn't be shuffled to meet them.
    """
    cell = ["year", "month", "hour", "workingday"]
    rows = hours.select("station_id", F.to_date("datetime").alias("date"), F.year("datetime").alias("year"),
                        F.month("datetime").alias("month"), F.hour("datetime").alias("hour"), "workingday", "count")
    expected = _stored(rows.groupBy(*cell).agg(F.avg("count").alias("expected")), "expected_counts")
    daily = rows.join(expected, cell).groupBy("station_id", "date").agg(
        F.sum("count").alias("counts"), F.sum("expected").alias("expected")).where("expected > 0")
    station = Window.partitionBy("station_id")
    before = station.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    index = F.col("counts") / F.col("expected")
    splits = daily.select("station_id", "date", index.alias("index")).withColumns({
        "n1": F.count("index").over(before), "sum1": F.sum("index").over(before),
        "n": F.count("index").over(station), "total": F.sum("index").over(station), "spread": F.var_pop("index").over(station),
        "constant": F.min("index").over(station) == F.max("index").over(station)})
    n2 = F.col("n") - F.col("n1")
    splits = splits.where((F.col("n1") >= days) & (n2 >= days)).withColumns({
        "level_before": F.col("sum1") / F.col("n1"), "level_after": (F.col("total") - F.col("sum1")) / n2})
    gain = F.col("n1") * n2 / F.col("n") * F.pow(F.col("level_after") - F.col("level_before"), 2)
    gain = F.when(F.col("constant"), 0.0).otherwise(gain)
    best = F.max(F.struct(gain.alias("gain"), (-F.datediff("date", F.lit("1970-01-01"))).alias("early"), "date", "level_before",
                          "level_after", "spread", "n", "constant")).alias("b")
    explained = F.when(~F.col("b.constant"), F.col("b.gain") / (F.col("b.spread") * F.col("b.n")))
    return splits.groupBy("station_id").agg(best).select(
        "station_id", F.col("b.date").alias("shift_date"), "b.level_before", "b.level_after", explained.alias("explained"))


def station_demand_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date on which each station's level of demand changed most, and how much of its ups and downs that explains."""
    hours = curated_hours(tables.rentals(spark, data_dir), "workingday")
    return level_shifts(_stored(hours.select("station_id", "datetime", "workingday", "count"), "station_hours"))


STATION_DEMAND_SHIFTS_SQL = f"""
WITH hours AS (SELECT * FROM ({CURATED_SQL})),
expected AS (SELECT year(datetime) AS y, month(datetime) AS m, hour(datetime) AS h, workingday AS w, avg("count") AS e
             FROM hours GROUP BY ALL),
daily AS (SELECT station_id, datetime::DATE AS date, sum("count") / sum(e) AS v
          FROM hours JOIN expected ON y = year(datetime) AND m = month(datetime) AND h = hour(datetime) AND w = workingday
          GROUP BY ALL HAVING sum(e) > 0),
splits AS (SELECT b.station_id, b.date, var_pop(a.v) FILTER (a.date < b.date) * count(*) FILTER (a.date < b.date)
                  + var_pop(a.v) FILTER (a.date >= b.date) * count(*) FILTER (a.date >= b.date) AS squares,
                  avg(a.v) FILTER (a.date < b.date) AS level_before, avg(a.v) FILTER (a.date >= b.date) AS level_after,
                  var_pop(a.v) * count(*) AS total
           FROM daily b JOIN daily a USING (station_id) GROUP BY ALL
           HAVING count(*) FILTER (a.date < b.date) >= {SHIFT_DAYS} AND count(*) FILTER (a.date >= b.date) >= {SHIFT_DAYS})
SELECT station_id, date AS shift_date, level_before, level_after, CASE WHEN total > 0 THEN 1 - squares / total END AS explained
FROM splits QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY squares, date) = 1
"""


def neighbour_levels(stations: DataFrame, levels: DataFrame) -> DataFrame:
    """The mean level of the stations near each of ``stations``, from ``levels`` (station_id, level).

    Positions become points in space, and space is cut into cubes as wide as the greatest distance, so a
    station's neighbours lie in its own cube or one that touches it, at any longitude and latitude. A cube
    holds no more stations than fit into a circle of a few kilometres.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    points = stations.where("latitude is not null and longitude is not null").select(
        "station_id", lat.alias("lat"), lon.alias("lon"),
        *((axis * EARTH_RADIUS_KM / NEAR_KM).alias(name) for name, axis in
          (("x", F.cos(lat) * F.cos(lon)), ("y", F.cos(lat) * F.sin(lon)), ("z", F.sin(lat)))))
    cube = [F.floor(c).alias("c" + c) for c in "xyz"]
    others = points.join(levels, "station_id").select(
        F.col("station_id").alias("near_id"), F.col("lat").alias("near_lat"), F.col("lon").alias("near_lon"), "level", *cube)
    around = points.select("station_id", "lat", "lon", *cube)
    for axis in ("cx", "cy", "cz"):
        around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    half = (F.pow(F.sin((F.col("near_lat") - F.col("lat")) / 2), 2)
            + F.cos("lat") * F.cos("near_lat") * F.pow(F.sin((F.col("near_lon") - F.col("lon")) / 2), 2))
    pairs = around.join(others, ["cx", "cy", "cz"]).withColumn("km", 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(half))).where(
        (F.col("near_id") != F.col("station_id")) & (F.col("km") <= NEAR_KM))
    nearest = Window.partitionBy("station_id").orderBy("km", "near_id")
    near = pairs.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= NEAREST).groupBy("station_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_near"), F.avg("level").alias("expected_level"))
    return points.select("station_id").join(near, "station_id", "left").join(levels, "station_id", "left").select(
        "station_id", F.coalesce("n_near", F.lit(0)).alias("n_near"), "expected_level", F.col("level").alias("own_level"))


def new_station_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """The demand to expect at each place from the stations around, beside the station's own."""
    hours = curated_hours(tables.rentals(spark, data_dir), "count")
    return neighbour_levels(tables.stations(spark, data_dir), hours.groupBy("station_id").agg(F.avg("count").alias("level")))


NEW_STATION_LEVEL_SQL = f"""
WITH levels AS (SELECT station_id, avg("count") AS level FROM ({CURATED_SQL}) GROUP BY station_id),
placed AS (SELECT station_id, radians(latitude) AS a, radians(longitude) AS o, level FROM stations LEFT JOIN levels USING (station_id)
           WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
pairs AS (SELECT s.station_id, n.level, row_number() OVER (PARTITION BY s.station_id ORDER BY km, n.station_id) AS place
          FROM placed s, placed n, LATERAL (SELECT 2 * {EARTH_RADIUS_KM} * asin(sqrt(sin((n.a - s.a) / 2) ** 2
               + cos(s.a) * cos(n.a) * sin((n.o - s.o) / 2) ** 2)) AS km)
          WHERE s.station_id <> n.station_id AND n.level IS NOT NULL AND km <= {NEAR_KM})
SELECT p.station_id, count(place)::INT AS n_near, avg(pairs.level) AS expected_level, any_value(p.level) AS own_level
FROM placed p LEFT JOIN pairs ON pairs.station_id = p.station_id AND place <= {NEAREST} GROUP BY p.station_id
"""


def usage_profiles(hours: DataFrame) -> DataFrame:
    """station_id and profile: its mean counts by hour of day on working days, then on others, as shares of their sum."""
    place = F.hour("datetime") + F.when(F.col("workingday") == 1, 0).otherwise(24)
    means = hours.groupBy("station_id", place.alias("place")).agg(F.avg("count").alias("mean"))
    by_place = F.map_from_entries(F.collect_list(F.struct("place", "mean"))).alias("means")
    profile = F.transform(F.sequence(F.lit(0), F.lit(47)), lambda k: F.coalesce(F.col("means")[k], F.lit(0.0)))
    total = F.aggregate("profile", F.lit(0.0), lambda a, b: a + b)
    return (means.groupBy("station_id").agg(by_place).select("station_id", profile.alias("profile"))
            .withColumn("total", total).where("total > 0")
            .select("station_id", F.transform("profile", lambda v: v / F.col("total")).alias("profile")))


def usage_types(profiles: DataFrame, types: int = USAGE_TYPES, seed: int = SEED) -> DataFrame:
    """Group ``profiles`` (station_id, profile) with k-means, the largest group first.

    There are ``types`` groups, or one for each different profile if there are fewer. A start that leaves a group
    empty is tried again with the next seed.
    """
    points = profiles.withColumn("features", array_to_vector("profile")).persist()
    try:
        wanted = points.select("profile").distinct().limit(types).count()
        for k in range(20):
            grouped = points.withColumn("type", F.lit(0))
            if wanted > 1:
                model = KMeans(k=wanted, seed=seed + k, maxIter=300, tol=0.0, initSteps=5, predictionCol="type").fit(points)
                grouped = model.transform(points)
            centres = grouped.select("type", F.posexplode("profile").alias("place", "share")).groupBy("type", "place").agg(
                F.avg("share").alias("mean"))
            centres = centres.groupBy("type").agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "mean"))), lambda c: c["mean"]).alias("centre"))
            # A row for each of the few groups.
            groups = grouped.groupBy("type").agg(F.count(F.lit(1)).alias("n")).join(centres, "type").orderBy(F.desc("n"), "type").collect()
            if len(groups) >= wanted:
                break
        if not groups:
            return profiles.sparkSession.createDataFrame([], "station_id bigint, usage_type int, working_share double, distance double")
        named = profiles.sparkSession.createDataFrame([(g["type"], i + 1, g["centre"]) for i, g in enumerate(groups)],
                                                      "type int, usage_type int, centre array<double>")
        squares = F.aggregate(F.zip_with("profile", "centre", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda a, b: a + b)
        working = F.aggregate(F.slice("profile", 1, 24), F.lit(0.0), lambda a, b: a + b)
        result = grouped.join(named, "type").select(
            "station_id", "usage_type", working.alias("working_share"), F.sqrt(squares).alias("distance"))
        # Written while the profiles are still kept; a few rows need few files.
        return _stored(result.hint("rebalance"), "usage_types")
    finally:
        points.unpersist()


def station_usage_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations grouped by the hours at which they are used."""
    return usage_types(usage_profiles(curated_hours(tables.rentals(spark, data_dir), "workingday")))
