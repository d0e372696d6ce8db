"""Shareable rides against an exhaustive pairing, and the edges of travel times and anonymous groups.

All trips and zones of these tests are made up.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from fareway import jobs
from fareway.plans import trip_patterns
from fareway.sources import tables

NOON = dt.datetime(2026, 3, 4, 12)
TRIPS = ("vendor_id int, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, passenger_count double, "
         "pu_location_id int, do_location_id int")
ZONES = "location_id int, borough string, zone string"


def trip(second: int, length: int = 600, riders: float | None = 1.0, start: int = 1, end: int = 2, vendor: int = 1):
    pickup = NOON + dt.timedelta(seconds=second)
    return vendor, pickup, pickup + dt.timedelta(seconds=length), riders, start, end


def most_pairs(times: tuple[int, ...], gap: int) -> int:
    """The largest number of pairs at most ``gap`` apart, by trying every partner."""
    @cache
    def best(left: tuple[int, ...]) -> int:
        if not left:
            return 0
        first, rest = left[0], left[1:]
        return max([best(rest)] + [1 + best(rest[:i] + rest[i + 1:]) for i, t in enumerate(rest) if t - first <= gap])
    return best(tuple(sorted(times)))


@pytest.fixture(scope="module")
def zones(spark):
    return spark.createDataFrame([(1, "A", "a"), (2, "B", "b"), (2, "B", "b"), (3, "B", "c"), (264, "A", "x"), (None, "A", "y")], ZONES)


def test_shared_rides_are_the_most_possible(spark, zones):
    times = [0, 300, 600, 901, 1000, 1000, 1400, 1701, 1702, 1703]
    rows = [trip(t, vendor=i) for i, t in enumerate(times)] + [trip(0, vendor=0), trip(1, riders=3.0), trip(2, riders=None), trip(3, length=0)]
    rows += [trip(0, start=2, end=1), trip(0, end=264), trip(-30 * 86400), trip(5, end=9)]
    table = spark.createDataFrame(rows, TRIPS)
    for gap in (0, 100, 300, 301, 5000):
        found = {(r.pu_location_id, r.do_location_id): (r.trips, r.shared_rides)
                 for r in trip_patterns.find_shareable_rides(table, zones, max_gap_seconds=gap).collect()}
        assert found == {(1, 2): (10, most_pairs(tuple(times), gap)), (2, 1): (1, 0)}


def test_shared_rides_of_the_given_trips(spark, sf0001):
    found = {(r.pu_location_id, r.do_location_id): (r.trips, r.shared_rides) for r in jobs.find_shareable_rides(spark, sf0001).collect()}
    records = tables.read_trips(spark, jobs.trips_path(sf0001)).where(
        "passenger_count IN (1, 2) AND dropoff_datetime > pickup_datetime AND date_trunc('month', pickup_datetime) = '2026-03-01'"
        " AND pu_location_id BETWEEN 1 AND 263 AND do_location_id BETWEEN 1 AND 263").select(*trip_patterns.TRIP_KEY).distinct().collect()
    routes = defaultdict(list)
    for r in records:
        routes[r.pu_location_id, r.do_location_id].append(r.pickup_datetime)
    assert {route: n for route, (n, _) in found.items()} == {route: len(times) for route, times in routes.items()}
    for route, times in routes.items():
        pairs, free = 0, None
        for time in sorted(times):  # an earlier trip left free takes the next one, if near enough
            if free is not None and time - free <= dt.timedelta(minutes=5):
                pairs, free = pairs + 1, None
            else:
                free = time
        assert found[route][1] == pairs


def test_travel_times_borrow_from_boroughs_and_city(spark, zones):
    rows = [trip(i, length=60 * (i + 1)) for i in range(10)] + [trip(0, end=3), trip(0, length=-5)]
    table = spark.createDataFrame(rows, TRIPS)
    found = {(r.pu_location_id, r.do_location_id, r.time_bucket): tuple(r)[3:] for r in trip_patterns.zone_travel_times(table, zones).collect()}
    assert len(found) == 4 * 4 * 5
    assert found[1, 2, "Afternoon"] == ("zones", 10, 300, 540)
    assert found[1, 3, "Afternoon"] == ("boroughs", 11, 360, 600)
    assert found[3, 1, "Afternoon"][:2] == ("city", 11)
    assert found[1, 2, "Night"] == ("city", 0, None, None)
    assert trip_patterns.zone_travel_times(table.limit(0), zones).where("trips > 0").count() == 0


def test_no_published_group_is_small(spark, sf001):
    found = jobs.release_anonymous_trips(spark, sf001)
    assert found.agg(F.min("trips")).first()[0] >= 10
    assert found.groupBy(*found.columns[:6]).count().where("count > 1").count() == 0
