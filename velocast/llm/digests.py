"""Digests of long lists of texts, worked out as a stream."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def digest_by_group(rows: DataFrame, key: str, separator: str) -> DataFrame:
    """``key`` (long) and sha256 (hexadecimal) of each group's texts, joined by ``separator``.

    ``rows`` (``key``, text) must hold each group in one partition, in order; memory holds one batch
    of rows, however large a group is. A null text counts as empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        for batch in batches:
            done = []
            for group, text in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist()):
                if digest is None or group != now:
                    if digest is not None:
                        done.append((now, digest.hexdigest()))
                    now, digest = group, sha256()
                else:
                    digest.update(separator.encode())
                digest.update((text or "").encode("utf-8", "surrogatepass"))
            yield _digests(done)
        if digest is not None:
            yield _digests([(now, digest.hexdigest())])

    return rows.select(F.col(key).cast("long").alias("key"), "text").mapInArrow(run, f"`{key}` long, sha256 string")


def _digests(done: list[tuple[int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.int64()), pa.array([d for _, d in done], pa.string())],
                                      ["key", "sha256"])
