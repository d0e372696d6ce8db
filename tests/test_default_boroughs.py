"""Questions and reports that name boroughs, on trips that start in those boroughs.

All trips are made up for the tests.
"""

from __future__ import annotations

import tempfile
from decimal import Decimal

import pytest
from rows import text_rows, trip

from fareway.plans import queries, reports
from fareway.plans.warehouse import build_warehouse
from fareway.sources.store import WarehouseStore


def started(day: int, hour: int, borough: str, total: str) -> dict:
    at = f"2026-03-{day:02}T{hour:02}".replace("T", " ")
    return trip(f"{at}:00:00", f"{at}:09:00", pu_borough=borough, total_amount=total)


@pytest.fixture(scope="module")
def wh(spark):
    trips = text_rows(
        spark,
        started(2, 9, "Manhattan", "10.00"), started(3, 9, "Manhattan", "20.00"), started(20, 7, "Manhattan", "45.00"),
        started(4, 9, "Brooklyn", "10.00"), started(21, 9, "Brooklyn", "5.00"),
        started(5, 9, "Queens", "30.00"),
        started(5, 9, "Harborside", "1.00"), started(22, 9, "Harborside", "9.00"))
    store = WarehouseStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    return build_warehouse(spark, trips, store, run_checks=False)


def test_busiest_hours_of_one_borough(wh):
    expected = [(9, 2, Decimal(15)), (7, 1, Decimal(45))]
    assert [tuple(r) for r in queries.busiest_hours(wh).collect()] == expected
    assert [tuple(r) for r in queries.busiest_hours(wh, borough="MANHATTAN").collect()] == expected


def test_hour_reports_are_in_clock_order(wh):
    hours = queries.busiest_hours(wh)
    assert [tuple(r) for r in reports.trips_by_hour(hours).collect()] == [(7, 1), (9, 2)]
    assert [tuple(r) for r in reports.avg_total_by_hour(hours).collect()] == [(7, 45.0), (9, 15.0)]


def test_borough_change_lists_known_boroughs_with_two_halves(wh):
    change = reports.borough_change(queries.half_month_change(wh))
    assert [tuple(r) for r in change.collect()] == [("Manhattan", Decimal(50)), ("Brooklyn", Decimal(-50))]


def test_saved_questions_and_own_sql(wh):
    saved = queries.run_saved_query(wh, "busiest_hours", borough="brooklyn")
    assert [tuple(r) for r in saved.collect()] == [(9, 2, Decimal("7.5"))]
    own = queries.run_saved_query(wh, "SELECT count(*) FROM fact_trip WHERE TotalAmount > :least", least=9)
    assert own.first()[0] == 5
