"""Shifts against a queue simulated trip by trip, and usual fares against a plain guess and made-up prices.

All trips built in these tests are made up.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict, deque
from statistics import median

import pytest
from pyspark.sql import functions as F

from fareway import jobs, schemas
from fareway.plans import fares, shifts
from fareway.plans.trip_patterns import TRIP_KEY
from fareway.sources import tables

NOON = dt.datetime(2026, 3, 4, 12)
TRIPS = "vendor_id int, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, pu_location_id int, do_location_id int"


def simulated(trips: list[tuple], max_wait: int) -> dict[tuple, tuple]:
    """Each trip's previous trip and wait, by serving one pickup after the other."""
    stops = []
    for trip in set(trips):
        vendor, pickup, dropoff, start, end = trip
        stops += [(dropoff, 0, pickup, start, trip, (vendor, end)), (pickup, 1, dropoff, end, trip, (vendor, start))]
    waiting, found = defaultdict(deque), {}
    for at, is_pickup, _, _, trip, queue in sorted(stops, key=lambda s: s[:4]):
        taxis = waiting[queue]
        if not is_pickup:
            taxis.append((at, trip))
            continue
        while taxis and (at - taxis[0][0]).total_seconds() > max_wait:
            taxis.popleft()
        since, previous = taxis.popleft() if taxis else (None, None)
        found[trip] = previous, since and int((at - since).total_seconds())
    return found


def check_shifts(rows, trips: list[tuple], max_wait: int) -> None:
    expected = simulated(trips, max_wait)
    found = {tuple(r[:5]): r for r in rows}
    assert len(rows) == len(found) == len(expected)
    for trip, (previous, waited) in expected.items():
        row = found[trip]
        assert row.waited_seconds == waited
        if previous is None:
            assert row.leg == 1
        else:
            assert (row.shift_id, row.leg) == (found[previous].shift_id, found[previous].leg + 1)
    assert len({r.shift_id for r in rows}) == sum(previous is None for previous, _ in expected.values())


@pytest.mark.parametrize("max_wait", [0, 5, 40])
def test_shifts_of_crowded_seconds(spark, max_wait):
    rng = random.Random(max_wait)
    trips = []
    for _ in range(600):
        pickup = NOON + dt.timedelta(seconds=rng.randrange(200))
        trips.append((rng.choice([1, 2]), pickup, pickup + dt.timedelta(seconds=rng.randint(1, 9)), rng.choice([1, 1, 1, 2]), rng.choice([1, 1, 2, 3])))
    ignored = [(1, NOON, NOON, 1, 1), (1, NOON - dt.timedelta(days=9), NOON, 1, 1)]
    table = spark.createDataFrame(trips + ignored, TRIPS)
    check_shifts(shifts.rebuild_taxi_shifts(table, max_wait_seconds=max_wait).collect(), trips, max_wait)


def test_shifts_of_the_given_trips(spark, sf0001):
    records = tables.read_trips(spark, jobs.trips_path(sf0001)).where(
        "dropoff_datetime > pickup_datetime AND date_trunc('month', pickup_datetime) = '2026-03-01'").select(*TRIP_KEY)
    check_shifts(jobs.rebuild_taxi_shifts(spark, sf0001).collect(), [tuple(r) for r in records.collect()], 7200)


def test_unknown_places_link_nothing(spark):
    later = NOON + dt.timedelta(minutes=5)
    rows = [(1, NOON, later, 1, None), (1, later, later + dt.timedelta(minutes=1), None, 2), (None, later, later + dt.timedelta(minutes=1), 2, 2)]
    table = spark.createDataFrame(rows, TRIPS)
    assert sorted(r.leg for r in shifts.rebuild_taxi_shifts(table).collect()) == [1, 1, 1]
    assert shifts.rebuild_taxi_shifts(table.limit(0)).collect() == []


def test_shifts_of_many_slices(spark, monkeypatch):
    monkeypatch.setattr(shifts, "SLICE_TRIPS", 40)
    rng = random.Random(8)
    pickups = [NOON + dt.timedelta(seconds=rng.randrange(900)) for _ in range(500)]
    trips = [(1, at, at + dt.timedelta(seconds=rng.randint(1, 30)), rng.choice([1, 2]), rng.choice([1, 2])) for at in pickups]
    check_shifts(shifts.rebuild_taxi_shifts(spark.createDataFrame(trips + trips[:50], TRIPS)).collect(), trips, 7200)


def test_shifts_go_on_from_slice_to_slice(spark):
    rng = random.Random(5)
    numbers = sorted({(rng.randrange(6) << shifts.SLICE_BITS) + rng.randrange(1000) for _ in range(400)})
    taxis = [numbers[i::7] for i in range(7)]
    links = [(trip, previous, 60) for taxi in taxis for previous, trip in zip(taxi, taxi[1:])]
    found = shifts.first_trips(spark.createDataFrame(links, "trip long, previous long, waited_seconds long"))
    expected = {(trip, 60, taxi[0], i) for taxi in taxis for i, trip in enumerate(taxi) if i}
    assert {tuple(r) for r in found.collect()} == expected and found.count() == len(expected)


def test_only_jumps_between_slices_are_joined_repeatedly(spark, monkeypatch):
    written = {}

    def counted(df, label):
        table = tables.stored(df, label)
        written.setdefault(label, []).append(table.count())
        return table

    monkeypatch.setattr(shifts, "stored", counted)
    links = [(i, i - 1, 60) for i in range(1, 500)] + [(1 << shifts.SLICE_BITS, 499, 60)]
    assert shifts.first_trips(spark.createDataFrame(links, "trip long, previous long, waited_seconds long")).count() == 500
    assert written["shift-jumps"] == [1]


@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd"])
def test_usual_fares_beat_the_median(spark, request, folder):
    source = request.getfixturevalue(folder)
    found = jobs.audit_fares(spark, source).collect()
    rides = tables.read_trips(spark, jobs.trips_path(source)).where("fare_amount > 0 AND dropoff_datetime > pickup_datetime")
    assert len(found) == rides.where("to_date(pickup_datetime) BETWEEN '2026-03-25' AND '2026-03-31'").count()
    earlier = defaultdict(list)
    for code, fare in rides.where("pickup_datetime < '2026-03-25'").select("ratecode_id", "fare_amount").collect():
        earlier[code].append(fare)
    overall = median([fare for paid in earlier.values() for fare in paid])
    guesses = {code: median(paid) for code, paid in earlier.items()}
    guess_error = sum(min(abs(guesses.get(r.ratecode_id, overall) - r.fare_amount), 50) for r in found)
    assert sum(min(abs(r.expected_fare - r.fare_amount), 50) for r in found) <= 0.25 * guess_error


def ride(day: int, miles: float | None, minutes: int, fare: float, code: int | None = 1) -> dict:
    pickup = dt.datetime(2026, 3, day, 9)
    return {"vendor_id": 1, "pickup_datetime": pickup, "dropoff_datetime": pickup + dt.timedelta(minutes=minutes), "trip_distance": miles,
            "ratecode_id": code, "pu_location_id": 1, "do_location_id": 2, "fare_amount": fare}


def test_prices_are_learned_despite_wrong_fares(spark):
    rng = random.Random(3)
    earlier = [(rng.randint(1, 90) / 10, rng.randint(3, 40)) for _ in range(300)]
    rows = [ride(1 + i % 9, d, m, (4 + 2 * d + 0.5 * m) * (10 if i % 10 == 0 else 1)) for i, (d, m) in enumerate(earlier)]
    rows += [ride(2, 3.0, 10, 52.0, None)] * 30
    asked = [ride(10, 5.0, 20, 99.0), ride(10, 5.0, 20, 99.0), ride(11, 5.0, 20, 1.0, 7), ride(11, 8.0, 30, 52.0, None), ride(12, None, 20, 20.0),
             ride(12, float("nan"), 20, 20.0), ride(12, 9e6, 20, 20.0), ride(17, 5.0, 20, 24.0), ride(12, 5.0, 20, -24.0)]
    table = spark.createDataFrame([tuple(r.get(c) for c in schemas.RAW_TRIP_COLUMNS) for r in rows + asked], schemas.RAW_TRIP_SCHEMA)
    found = fares.audit_fares(table, dt.date(2026, 3, 10)).orderBy("pickup_datetime").collect()
    assert len(found) == 7
    assert [r.expected_fare for r in found[:2]] == pytest.approx([24, 24], abs=0.2)
    assert all(10 < r.expected_fare < 60 for r in found[2:])
    # What the audited week charged changes no expectation.
    other = table.withColumn("fare_amount", F.when(F.col("pickup_datetime") >= "2026-03-10", F.abs("fare_amount") + 1000).otherwise(F.col("fare_amount")))
    assert {r.expected_fare for r in fares.audit_fares(other, dt.date(2026, 3, 10)).collect()} == {r.expected_fare for r in found}
    alone = fares.audit_fares(table.where("pickup_datetime >= '2026-03-10'"), dt.date(2026, 3, 10)).collect()
    assert {r.expected_fare for r in alone} == {0.0}
