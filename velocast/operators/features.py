"""The feature layout: one specification that yields the SQL, the slot list and
the vector, so training, batch scoring and stream scoring cannot drift apart."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from velocast.schemas import CATEGORY_COLUMNS, CATEGORY_LEVELS, FEATURE_SLOTS, LABEL_SOURCES


def feature_sql(levels=CATEGORY_LEVELS) -> str:
    """SQL of the feature step: indicators for season and weather, calendar parts of
    ``datetime`` (text or timestamp). Input columns are kept."""
    parts = []
    for col in CATEGORY_COLUMNS:
        for level in levels:
            parts.append(f"CAST(({col} <=> {level}) AS INT) AS {col}_{level}")
    hour_of = "try_cast(datetime AS TIMESTAMP_NTZ)"
    parts += [f"hour({hour_of}) AS hour", f"year({hour_of}) AS year",
              f"month({hour_of}) AS month", f"dayofmonth({hour_of}) AS day"]
    return "SELECT *, " + ", ".join(parts) + " FROM __THIS__"


def check_slots(slots) -> None:
    """The label and its parts are never features."""
    leaked = [s for s in slots if s in LABEL_SOURCES]
    if leaked:
        raise ValueError(f"label columns listed as features: {leaked}")


def feature_stages(slots=FEATURE_SLOTS, output: str = "features"):
    """The stock stages that turn nine observation columns into the feature vector.

    ``handleInvalid='error'`` makes a NULL or NaN reaching the assembler fail
    loudly: incomplete rows must be dropped, and counted, before scoring.
    """
    check_slots(slots)
    return [SQLTransformer(statement=feature_sql()),
            VectorAssembler(inputCols=list(slots), outputCol=output, handleInvalid="error")]


@contextmanager
def assembled(rows: DataFrame, *columns: str) -> Iterator[DataFrame]:
    """The feature vectors of ``rows`` with ``columns``, kept for all fits that go over them meanwhile.

    They are kept on disk: a fit of trees reads its rows a few times only, and needs the memory for its own copy.
    """
    points = PipelineModel(feature_stages()).transform(rows).select("features", *columns).persist(StorageLevel.DISK_ONLY)
    try:
        yield points
    finally:
        points.unpersist()


def vector_as_array(df: DataFrame, column: str = "features") -> DataFrame:
    return df.withColumn(column, vector_to_array(F.col(column)))
