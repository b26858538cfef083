"""Station reports and planning jobs against direct computations."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tests.conftest import assert_same_rows
from velocast.plans import  reports, stations, training
from velocast.session import scratch_path
from velocast.sources import tables

SQL = [
    (stations.seasonal_station_forecast, stations.SEASONAL_STATION_FORECAST_SQL),
    (stations.suspected_station_faults, stations.SUSPECTED_STATION_FAULTS_SQL),
    (stations.station_demand_shifts, stations.STATION_DEMAND_SHIFTS_SQL),
    (stations.new_station_level, stations.NEW_STATION_LEVEL_SQL),
]


@pytest.mark.parametrize("query,sql", SQL, ids=[q.__name__ for q, _ in SQL])
@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_against_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, data_dir), sql, data_dir, digits=7)


def test_silent_periods_skip_missing_hours(spark):
    start = datetime(2012, 5, 7)
    # Hours 30 to 33 are missing; the station is silent from 26 to 37 and in hour 60.
    rows = [(1, start + timedelta(hours=h), 1, 3 if h == 28 else 1, 0 if 26 <= h < 38 or h == 60 else 20) for h in range(90) if not 30 <= h < 34]
    df = spark.createDataFrame(rows, "station_id long, datetime timestamp_ntz, workingday int, weather int, count int")
    got = stations.silent_periods(df).collect()
    assert [(r.silent_from, r.silent_until, r.n_hours, r.n_bad_weather) for r in sorted(got, key=lambda r: r.silent_from)] == [
        (start + timedelta(hours=26), start + timedelta(hours=37), 8, 1), (start + timedelta(hours=60),) * 2 + (1, 0)]


def test_neighbours_across_the_date_line_and_near_the_pole(spark):
    places = [(1, 0.0, 179.99), (2, 0.0, -179.99), (3, 0.02, 180.0), (4, 89.99, 10.0), (5, 89.99, -170.0), (6, 0.0, 0.0), (7, None, 1.0)]
    df = spark.createDataFrame(places, "station_id long, latitude double, longitude double")
    levels = spark.createDataFrame([(i, float(10 * i)) for i in range(1, 8) if i != 3], "station_id long, level double")
    got = {r.station_id: tuple(r)[1:] for r in stations.neighbour_levels(df, levels).collect()}
    assert got == {1: (1, 20.0, 10.0), 2: (1, 10.0, 20.0), 3: (2, 15.0, None), 4: (1, 50.0, 40.0), 5: (1, 40.0, 50.0), 6: (0, None, 60.0)}


def test_usage_types_are_means_of_their_groups(spark, odd):
    hours = stations.curated_hours(tables.rentals(spark, odd), "workingday")
    profiles = {r.station_id: np.array(r.profile) for r in stations.usage_profiles(hours).collect()}
    got = {r.station_id: r for r in stations.station_usage_types(spark, odd).collect()}
    assert set(got) == set(profiles)
    groups = defaultdict(list)
    for i, r in got.items():
        groups[r.usage_type].append(profiles[i])
        assert r.working_share == pytest.approx(profiles[i][:24].sum())
    assert sorted(groups) == [1, 2, 3, 4]
    assert sorted(map(len, groups.values()), reverse=True) == [len(groups[k]) for k in (1, 2, 3, 4)]
    means = {k: np.mean(v, axis=0) for k, v in groups.items()}
    for i, r in got.items():
        away = {k: np.linalg.norm(profiles[i] - m) for k, m in means.items()}
        assert r.distance == pytest.approx(away[r.usage_type]) and away[r.usage_type] <= 1.01 * min(away.values()) + 1e-12


@pytest.mark.parametrize("different", [0, 1, 2])
def test_usage_types_of_few_profiles(spark, different):
    rows = [(10 * k + i, [float(j == k) for j in range(48)]) for k in range(different) for i in range(3 - k)]
    got = stations.usage_types(spark.createDataFrame(rows, "station_id long, profile array<double>")).collect()
    assert {(r.usage_type, r.station_id // 10) for r in got} == {(k + 1, k) for k in range(different)}
    assert all(r.distance == 0 for r in got) and len(got) == len(rows)


def _placed(stations_of_day):
    """Bikes by bisection on the common factor."""
    fleet = sum(d for _, d, _ in stations_of_day) // 2
    if sum(d for _, d, w in stations_of_day if w > 0) < fleet:
        return {i: d if w > 0 else 0 for i, d, w in stations_of_day}
    low, high = 0.0, 1e9
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (low, middle) if sum(min(d, middle * w) for _, d, w in stations_of_day) >= fleet else (middle, high)
    share = {i: round(min(d, high * w), 7) for i, d, w in stations_of_day}
    bikes = {i: int(s) for i, s in share.items()}
    for i in sorted(share, key=lambda i: (bikes[i] - share[i], i))[:fleet - sum(bikes.values())]:
        bikes[i] += 1
    return bikes


def test_demand_profile_shuffles_only_what_it_needs(spark, tiny):
    plan = reports.hourly_demand_profile(spark, tiny)._jdf.queryExecution().optimizedPlan().toString()
    aggregate = next(line for line in plan.splitlines() if "max(" in line)
    assert "casual" in aggregate and not any(c in aggregate for c in ("temp", "humidity", "windspeed", "season"))


def test_training_reads_the_table_once(spark, tiny):
    rentals = tables.rentals(spark, tiny)
    report = training.train_job(rentals, scratch_path(spark, "model"))
    usable = training.models.usable_rows(rentals)
    assert report["n_read"] == rentals.count() and report["n_dropped"] == rentals.count() - usable.count()
    rows = training.training_rows(rentals)
    assert report["n_train"] + report["n_holdout"] == rows.count()
    counted = training.counted_training_rows(rentals).where("label is not null").select(rows.columns)
    assert counted.exceptAll(rows).count() == rows.exceptAll(counted).count() == 0


@pytest.mark.parametrize("query", [stations.station_demand_shifts, stations.station_usage_types])
def test_reports_are_curated_once(spark, odd, query):
    result = query(spark, odd)
    assert not any("rental_hours" in f for f in result.inputFiles())  # all that is left reads stored hours or profiles
