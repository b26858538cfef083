"""Upkeep of the forecast against direct computations over the same rows."""

from __future__ import annotations

import math
import re
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from velocast.operators.models import training_rows
from velocast.plans import  training
from velocast.schemas import READING_COLUMNS


def _read_hour(text):
    text = (text or "").strip(" ")
    found = re.fullmatch(r"(\d+)([-/])(\d+)\2(\d+)[ T](\d\d?):(\d\d?)(?::(\d\d?))?", text, re.ASCII)
    if not found:
        return None
    a, sep, b, c, *time = found.groups()
    year, month, day = (a, b, c) if len(a) == 4 and sep == "-" else (c, a, b)
    if len(year) != 4 or max(len(month), len(day)) > 2:
        return None
    try:
        return datetime(int(year), int(month), int(day), *[int(t or 0) for t in time])
    except ValueError:
        return None


def _repaired(rows):
    """Each row as it should come out, or None."""
    rows = list(dict.fromkeys(tuple("NaN" if v != v else v for v in r) for r in rows))
    known = {}
    for r in rows:
        hour = _read_hour(r[1])
        for c, v in zip(READING_COLUMNS, r[6:]):
            if hour and v is not None and v != "NaN" and math.isfinite(v):
                known.setdefault((r[0], hour.date(), c), []).append(v)
    for r in rows:
        hour, filled = _read_hour(r[1]), 0
        if hour is None:
            yield None
            continue
        season = r[2] if r[2] is not None else (hour.month + 2) // 3
        readings = []
        for c, v in zip(READING_COLUMNS, r[6:]):
            if v is None or v == "NaN":
                filled += 1
                v = known.get((r[0], hour.date(), c))
                v = v and sum(v) / len(v)
            readings.append(v)
        yield None if None in readings else (r[0], hour, season, *r[3:6], *(round(v, 6) for v in readings),
                                             filled + (r[2] is None))


HOURS = ["2013-01-02 05:00:00", " 2013-1-2 6:00 ", "01-02-2013 7:00", "1/2/2013 8:00:00", "2013-01-02T09:00:00",
         "2013-01-02", "2013-02-30 05:00:00", "2013/01/02 05:00:00", "1-2/2013 05:00", "2013-01-02 24:00:00", "", None,
         "2013-01-02  05:00:00", "2013-01-02 05:00:00\n"]


def test_rmse_by_system_matches_pandas(spark, tiny):
    scored = training._holdout_predictions(spark, tiny).select("system_id", "label", "prediction").toPandas()
    want = ((scored.label - scored.prediction) ** 2).groupby(scored.system_id).agg(["size", "mean"])
    got = training.holdout_rmse_by_system(spark, tiny).collect()
    assert {r["system_id"] for r in got} == set(want.index)
    for r in got:
        assert (r["n_holdout"], r["rmse"]) == (want["size"][r["system_id"]], pytest.approx(math.sqrt(want["mean"][r["system_id"]])))
