"""CSV and JDBC round trips, and the catalog scan."""

from __future__ import annotations

import os
import tempfile

from velocast.plans import profiles
from velocast.sources import tables


def _multiset(df):
    from tests.conftest import rows_of
    return rows_of([tuple(r) for r in df.collect()])


def test_sql_table_scan(spark, odd):
    got = profiles.sql_table_scan(spark, odd)
    assert got.columns == tables.rentals(spark, odd).columns
    assert _multiset(got) == _multiset(tables.rentals(spark, odd))


def test_command_line_resolves_queries():
    import pytest
    from velocast.__main__ import resolve
    from velocast.plans import reports
    assert resolve("reports.hourly_demand_profile") is reports.hourly_demand_profile
    with pytest.raises(SystemExit):
        resolve("reports._curated")
    with pytest.raises(SystemExit):
        resolve("no_module_dot")
