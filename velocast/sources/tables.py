"""Input tables: one Parquet file (or folder) per table under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velocast.session import ensure_utc

TABLES = ("systems", "stations", "rental_hours", "forecast_hours", "feed_lines")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table. Column pruning and filters reach the Parquet scan."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))


def rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rental_hours")


def forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_hours")


def observed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observed_hours")


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines")


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stations")


def systems(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "systems")


def publish_view(spark: SparkSession, view_name: str, path: str, fmt: str = "parquet") -> None:
    """Point the catalog view ``view_name`` at the table folder ``path``.

    Writers put each new version of a table in a fresh folder and publish it
    here; replacing a view is a single catalog operation, so readers of the view
    switch from the old complete version to the new one and never see a partly
    written table. Partition filters on the view still prune the folder.
    """
    spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS SELECT * FROM {fmt}.`{path}`")
