"""Row and column preparation: projections, renames, casts, missing rows and splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocast.functions.missing import all_present
from velocast.schemas import HOLDOUT_FROM_BUCKET, SEED, SPLIT_BUCKETS


def drop_missing(df: DataFrame, subset=None) -> DataFrame:
    """Remove rows with a NULL, or a NaN in a floating column, among ``subset`` (default all)."""
    return df.where(all_present(df, subset))


def random_split(df: DataFrame, weights=(0.9, 0.1), seed: int = SEED) -> list[DataFrame]:
    """Seeded random samples; disjoint and together complete, but which rows land
    where depends on partitioning. Use ``keyed_bucket`` for a repeatable split."""
    return df.randomSplit(list(weights), seed)


def keyed_bucket(key_text: Column, seed: int = SEED, buckets: int = SPLIT_BUCKETS) -> Column:
    """Bucket of a key: the first 8 hex digits of md5('<seed>:' + key), mod ``buckets``.

    The same key always lands in the same bucket, on any partitioning or engine.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key_text))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(buckets)).cast("int")


def station_hour_key(station_id: Column, hour_text: Column) -> Column:
    """Text key of a station-hour: '<station_id>|<hour text>'."""
    return F.concat(station_id.cast("string"), F.lit("|"), hour_text)


def is_holdout(bucket: Column, holdout_from: int = HOLDOUT_FROM_BUCKET) -> Column:
    return bucket >= F.lit(holdout_from)


def train_test_split(df: DataFrame, weights=(0.9, 0.1), seed: int = SEED,
                     key: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Split rows into a training and a test sample of about ``weights``.

    Without ``key`` this is Spark's seeded random split. With ``key`` (a text
    column such as ``station_hour_key``) each row goes by the seeded hash bucket
    of its key, so every row of a key lands on the same side and the split is
    the same on any partitioning.
    """
    if key is None:
        train, test = random_split(df, weights, seed)
        return train, test
    cut = round(SPLIT_BUCKETS * weights[0] / sum(weights))
    bucket = keyed_bucket(key, seed)
    return df.where(bucket < F.lit(cut)), df.where(bucket >= F.lit(cut))
