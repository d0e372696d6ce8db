"""The demand forecast: complete, learned from earlier trips only, and better than last week's counts.

The trips of single tests are made up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fareway import jobs
from fareway.plans.forecast import forecast_zone_demand
from fareway.sources import tables

FIRST = dt.date(2026, 3, 25)


def made_up_trips(spark, counts: dict[tuple[int, dt.datetime], int]):
    """Trips with a zone and a pickup time, as often as ``counts`` says."""
    rows = [(zone, at + dt.timedelta(seconds=i)) for (zone, at), n in counts.items() for i in range(n)]
    return spark.createDataFrame(rows, "pu_location_id int, pickup_datetime timestamp_ntz")


def test_forecast_beats_the_week_before(spark, sf001):
    trips, zones = tables.read_trips(spark, jobs.trips_path(sf001)), tables.read_zones(spark, jobs.zones_path(sf001))
    found = jobs.forecast_zone_demand(spark, sf001)
    assert found.dtypes == [("location_id", "int"), ("hour_start", "timestamp_ntz"), ("forecast", "double"), ("actual", "bigint")]
    assert found.count() == found.select("location_id", "hour_start").distinct().count() == 168 * zones.count()
    at = F.date_trunc("hour", "pickup_datetime")
    week_before = trips.groupBy(F.col("pu_location_id").alias("location_id"),
                                (at + F.expr("interval 7 days")).cast("timestamp_ntz").alias("hour_start")).agg(F.count("*").alias("guess"))
    errors = found.join(week_before, ["location_id", "hour_start"], "left").fillna(0, ["guess"]).agg(
        F.sum((F.col("forecast") - F.col("actual")) ** 2).alias("own"), F.sum((F.col("guess") - F.col("actual")) ** 2).alias("plain"),
        F.count_if(F.col("forecast").isNull() | (F.col("forecast") < 0)).alias("bad"), F.sum("actual").alias("actual")).first()
    assert errors.bad == 0 and errors.own <= 0.7 * errors.plain
    known = trips.join(zones, F.col("pu_location_id") == F.col("location_id"), "left_semi")
    assert errors.actual == known.where("pickup_datetime >= '2026-03-25' and pickup_datetime < '2026-04-01'").count()


def test_later_trips_change_actuals_only(spark):
    zones = spark.createDataFrame([(1,), (2,), (2,), (3,), (None,)], "location_id int")
    before = {(zone, dt.datetime(2026, 3, day, hour)): 1 + zone * (hour == 8) for zone in (1, 2, 9) for day in range(1, 25) for hour in (7, 8)}
    after = {(1, dt.datetime(2026, 3, 26, 8)): 40, (9, dt.datetime(2026, 3, 26, 8)): 5}
    first, second = ({(r.location_id, r.hour_start): (r.forecast, r.actual) for r in forecast_zone_demand(
        made_up_trips(spark, counts), zones, FIRST).collect()} for counts in (before, before | after))
    assert first.keys() == second.keys() and len(first) == 3 * 168
    assert all(first[k][0] == second[k][0] for k in first)
    assert [k for k in first if first[k][1] != second[k][1]] == [(1, dt.datetime(2026, 3, 26, 8))]
    # Every day is alike, so each zone's own rhythm is expected again.
    assert abs(first[2, dt.datetime(2026, 3, 27, 8)][0] - 3) < 0.3 and first[3, dt.datetime(2026, 3, 27, 8)][0] == 0


def test_short_or_missing_history(spark):
    zones = spark.createDataFrame([(1,), (2,)], "location_id int")
    none = forecast_zone_demand(made_up_trips(spark, {(1, dt.datetime(2026, 3, 25, 8)): 2}), zones, FIRST, n_days=1)
    assert none.agg(F.count("*"), F.sum("forecast"), F.sum("actual")).first() == (48, 0.0, 2)
    # One Monday only: other weekdays are expected to be like it.
    short = forecast_zone_demand(made_up_trips(spark, {(1, dt.datetime(2026, 3, 23, 8)): 4}), zones, FIRST, n_days=1)
    busiest = short.orderBy(F.col("forecast").desc()).first()
    assert busiest.location_id == 1 and busiest.hour_start.hour == 8 and busiest.forecast > 1
    assert short.where("forecast is null or forecast < 0").isEmpty()
