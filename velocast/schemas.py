"""Column layouts, feature slots and fixed settings shared by every job."""

from __future__ import annotations

# The nine observation columns, in the order the stream lines carry them.
OBSERVATION_COLUMNS = [
    "datetime", "season", "holiday", "workingday", "weather",
    "temp", "atemp", "humidity", "windspeed",
]
# The eight numeric observation columns: four integer codes, four readings.
CODE_COLUMNS = ["season", "holiday", "workingday", "weather"]
READING_COLUMNS = ["temp", "atemp", "humidity", "windspeed"]
NUMERIC_OBSERVATIONS = CODE_COLUMNS + READING_COLUMNS

# Labelled hourly reports, in table order.
RENTAL_COLUMNS = [
    "station_id", "system_id", "datetime", "season", "holiday", "workingday", "weather",
    "temp", "atemp", "humidity", "windspeed", "casual", "registered", "count", "loaded_at",
]
RENTAL_DDL = (
    "station_id BIGINT, system_id BIGINT, datetime STRING, season INT, holiday INT, "
    "workingday INT, weather INT, temp DOUBLE, atemp DOUBLE, humidity DOUBLE, "
    "windspeed DOUBLE, casual INT, registered INT, `count` INT, loaded_at TIMESTAMP_NTZ"
)
FORECAST_COLUMNS = ["station_id"] + OBSERVATION_COLUMNS
FORECAST_DDL = (
    "station_id BIGINT, datetime STRING, season INT, holiday INT, workingday INT, weather INT, "
    "temp DOUBLE, atemp DOUBLE, humidity DOUBLE, windspeed DOUBLE"
)
OBSERVED_DDL = ("station_id BIGINT, datetime STRING, casual INT, registered INT, `count` INT, "
                "loaded_at TIMESTAMP_NTZ")
FEED_DDL = ("file_name STRING, line_no INT, station_id BIGINT, "
            "landed_at TIMESTAMP_NTZ, line STRING")

# Category levels are fixed by the feature layout, never taken from the data.
CATEGORY_LEVELS = (1, 2, 3, 4)
CATEGORY_COLUMNS = ("season", "weather")

# The 18 feature slots, in vector order; count, casual and registered are never features.
FEATURE_SLOTS = [
    "holiday", "workingday", "temp", "atemp", "humidity", "windspeed",
    "season_1", "season_2", "season_3", "season_4",
    "weather_1", "weather_2", "weather_3", "weather_4",
    "hour", "year", "month", "day",
]
LABEL_SOURCES = ("count", "casual", "registered", "label")

# The one strict layout of an hour of observation.
HOUR_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Header line the landing agent may put at the top of a file.
FEED_HEADER = "datetime,season,holiday,workingday,weather,temp,atemp,humidity,windspeed"
# Roll size of a landed file.
RECORDS_PER_FILE = 100

# One explicit seed for every random choice (splits, forests, tuning).
SEED = 12345
# Keyed holdout: buckets 9000..9999 of 10000 are held out (10%).
SPLIT_BUCKETS = 10000
HOLDOUT_FROM_BUCKET = 9000
