"""Hourly demand per zone for coming days, learned from the trips before them.

A zone's rate in an hour of the week lies between two estimates. Its own mean in that hour
is unbiased but rests on a few weeks; its mean over all hours, scaled by the city's profile
of that hour of the week, is steady but ignores the zone's own rhythm. The forecast is their
weighted mean. How many days the profile counts as is learned too: it is the weight that would
have predicted the last week of the history best from what lay before it.

Trips are reduced to counts per zone, day and hour in one pass. All that follows works on
tables with a row per zone and hour of the week, whatever the number of trips.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from statistics import median

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareway.functions import codes

# Weights of the city's profile, in days, that are tried on the last week of the history.
PROFILE_DAYS = (0.3, 1.0, 3.0, 10.0, 30.0, 100.0, 300.0)
# Used where the history is too short to try them.
DEFAULT_PROFILE_DAYS = 30.0
# A day with less than this share of a usual day's trips is one that the records don't cover.
COVERED_SHARE = 0.1


def hourly_pickups(trips: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Trips per location_id, day and hour of pickup within [start, end)."""
    pickup = F.col("pickup_datetime")
    return (trips.where((pickup >= F.lit(str(start)).cast("timestamp_ntz")) & (pickup < F.lit(str(end)).cast("timestamp_ntz")))
            .groupBy(F.col("pu_location_id").cast("int").alias("location_id"), F.to_date(pickup).alias("day"), F.hour(pickup).alias("hour"))
            .agg(F.count("*").alias("pickups")))


def covered_days(hourly: DataFrame) -> list[dt.date]:
    """The days of the history that the records cover, in order; stray records don't make a day."""
    totals = hourly.groupBy("day").agg(F.sum("pickups").alias("n")).collect()
    usual = median([r.n for r in totals]) if totals else 0
    return sorted(r.day for r in totals if r.n >= COVERED_SHARE * usual)


def weekly_rates(hourly: DataFrame, zones: DataFrame, days: list[dt.date]) -> DataFrame:
    """One row per zone, weekday (Monday is 0) and hour: n_days, pickups and usual.

    pickups is the zone's sum over the n_days covered days of that weekday; usual is what the
    zone's mean and the city's profile of the week let expect of one such day.
    """
    weekdays = Counter(day.weekday() for day in days)
    grid = zones.select("location_id", F.explode(F.sequence(F.lit(0), F.lit(7 * 24 - 1))).alias("slot")).select(
        "location_id", F.floor(F.col("slot") / 24).cast("int").alias("weekday"), (F.col("slot") % 24).alias("hour"))
    sums = hourly.where(F.col("day").isin(days)).groupBy("location_id", F.weekday("day").alias("weekday"), "hour").agg(
        F.sum("pickups").alias("pickups"))
    n_days = F.coalesce(codes.lookup({d: weekdays[d] for d in range(7)}, F.col("weekday")), F.lit(0))

    def over(*keys: str) -> Column:
        return F.sum("pickups").over(Window.partitionBy(*keys))

    # A weekday seen once or never leans on the mean of the hour over all weekdays.
    profile = (over("weekday", "hour") + over("hour") / len(days)) / (F.col("n_days") + 1)
    return (grid.join(sums, ["location_id", "weekday", "hour"], "left").fillna(0, ["pickups"]).withColumn("n_days", n_days)
            .withColumn("usual", F.coalesce(F.try_divide(over("location_id") * profile, over()), F.lit(0.0))))


def blended(profile_days: float) -> Column:
    """A zone's rate from its own days and ``profile_days`` days of the city's profile."""
    return (F.col("pickups") + F.lit(profile_days) * F.col("usual")) / (F.col("n_days") + F.lit(profile_days))


def best_profile_days(hourly: DataFrame, zones: DataFrame, days: list[dt.date]) -> float:
    """The weight of the profile with the least squared error on the last seven covered days."""
    known, last = days[:-7], days[-7:]
    if len(known) < 7:
        return DEFAULT_PROFILE_DAYS
    asked = zones.select("location_id", F.explode(F.lit(last)).alias("day")).select(
        "*", F.weekday("day").alias("weekday"), F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    seen = hourly.withColumnRenamed("pickups", "actual")
    tried = (asked.join(seen, ["location_id", "day", "hour"], "left").fillna(0, ["actual"])
             .join(weekly_rates(hourly, zones, known), ["location_id", "weekday", "hour"]))
    errors = tried.agg(*[F.sum(F.pow(blended(w) - F.col("actual"), F.lit(2))) for w in PROFILE_DAYS]).first()
    return min(zip(errors, PROFILE_DAYS))[1] if errors[0] is not None else DEFAULT_PROFILE_DAYS


def forecast_zone_demand(trips: DataFrame, zones: DataFrame, first_day: dt.date, n_days: int = 7, history_weeks: int = 8) -> DataFrame:
    """Expected and actual pickups of every zone in every hour of ``n_days`` days from ``first_day``.

    One row per location_id of ``zones`` and clock hour: location_id, hour_start, forecast and
    actual. Only trips picked up in the ``history_weeks`` before ``first_day`` are learned from;
    without any, every forecast is 0. Repeated records count each time, pickups at ids that
    ``zones`` lacks don't count.
    """
    zones = zones.where("location_id is not null").select(F.col("location_id").cast("int").alias("location_id")).distinct()
    end = first_day + dt.timedelta(days=n_days)
    # Written once: a row per zone and hour, which the steps below read several times.
    hourly = hourly_pickups(trips, first_day - dt.timedelta(weeks=history_weeks), first_day).join(
        zones, "location_id", "left_semi").checkpoint()
    days = covered_days(hourly)
    if days:
        rates = weekly_rates(hourly, zones, days).select(
            "location_id", "weekday", "hour", blended(best_profile_days(hourly, zones, days)).alias("forecast"))
    else:
        rates = zones.select("location_id", F.lit(0).alias("weekday"), F.lit(0).alias("hour"), F.lit(0.0).alias("forecast"))
    day = F.date_add(F.lit(first_day), F.floor(F.col("at") / 24).cast("int"))
    asked = zones.select("location_id", F.explode(F.sequence(F.lit(0), F.lit(24 * n_days - 1))).alias("at")).select(
        "location_id", day.alias("day"), F.weekday(day).alias("weekday"), (F.col("at") % 24).alias("hour"))
    actual = hourly_pickups(trips, first_day, end).withColumnRenamed("pickups", "actual")
    return (asked.join(rates, ["location_id", "weekday", "hour"], "left").join(actual, ["location_id", "day", "hour"], "left")
            .select("location_id", (F.col("day").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("hour"))).alias("hour_start"),
                    F.coalesce("forecast", F.lit(0.0)).alias("forecast"), F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual")))
