"""What the trip records tell between pairs of zones: travel times, shareable rides, and figures safe to publish.

Every job reduces the records to counts first, by an aggregation that combines before it
shuffles. What follows works on a table bounded by zones, days and distinct seconds, so that a
busy pair of zones costs its task no more than a month has seconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareway.functions import codes
from fareway.functions.calendar import DEFAULT_PERIOD, as_date, elapsed_seconds
from fareway.operators.keys import counted_broadcast

# Values that tell a trip from others; records that share them report the same trip.
TRIP_KEY = ["vendor_id", "pickup_datetime", "dropoff_datetime", "pu_location_id", "do_location_id"]


def part_of_day(hour: Column) -> Column:
    """The label of the time bucket that holds an hour of the day."""
    return F.coalesce(*[F.when(hour >= first, F.lit(label)) for label, first in reversed(codes.TIME_BUCKETS)])


def picked_up_within(period) -> Column:
    """Whether a record's pickup date lies in the half-open ``period``."""
    start, end = (F.lit(str(as_date(day))).cast("timestamp_ntz") for day in period)
    return (F.col("pickup_datetime") >= start) & (F.col("pickup_datetime") < end)


def zone_boroughs(zones: DataFrame) -> DataFrame:
    """One row per location_id with its borough."""
    return zones.where("location_id IS NOT NULL").groupBy("location_id").agg(F.min("borough").alias("borough"))


def with_boroughs(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Rows whose two ids are both in ``zones``, with pu_borough and do_borough."""
    boroughs = zone_boroughs(zones)
    for role in ("pu", "do"):
        named = boroughs.select(F.col("location_id").alias(f"{role}_location_id"), F.col("borough").alias(f"{role}_borough"))
        trips = trips.join(counted_broadcast(named), f"{role}_location_id")
    return trips


def zone_travel_times(trips: DataFrame, zones: DataFrame, min_trips: int = 10) -> DataFrame:
    """Usual (median) and bad (90th percentile) travel time for every pair of zones and part of the day.

    A pair with fewer than ``min_trips`` trips in a part of the day borrows those between the
    two boroughs, and if they are too few as well, those of the whole city; ``basis`` says
    which. Both times are durations that occurred, found exactly from counts per second.
    """
    seconds = elapsed_seconds("pickup_datetime", "dropoff_datetime")
    counted = trips.where("dropoff_datetime > pickup_datetime").groupBy(
        "pu_location_id", "do_location_id", part_of_day(F.hour("pickup_datetime")).alias("time_bucket"),
        seconds.alias("seconds")).agg(F.count("*").alias("n"))

    groups = F.explode(F.array(*[
        F.struct(F.lit(order).alias("order"), F.lit(basis).alias("basis"), start.cast("string").alias("start"), end.cast("string").alias("end"))
        for order, (basis, start, end) in enumerate([
            ("zones", F.col("pu_location_id"), F.col("do_location_id")),
            ("boroughs", F.col("pu_borough"), F.col("do_borough")),
            ("city", F.lit(""), F.lit(""))])])).alias("group")
    key = ["group", "time_bucket"]
    spread = with_boroughs(counted, zones).select(groups, "time_bucket", "seconds", "n").groupBy(*key, "seconds").agg(F.sum("n").alias("n"))
    up_to = F.sum("n").over(Window.partitionBy(*key).orderBy("seconds"))
    ranked = spread.withColumns({"up_to": up_to, "trips": F.sum("n").over(Window.partitionBy(*key))})
    times = ranked.groupBy(*key).agg(
        F.max("trips").alias("trips"),
        F.min(F.when(F.col("up_to") * 2 >= F.col("trips"), F.col("seconds"))).alias("median_seconds"),
        F.min(F.when(F.col("up_to") * 10 >= F.col("trips") * 9, F.col("seconds"))).alias("p90_seconds"))

    # The result has a row for every pair, so the pairs of the small zone table are written out.
    ends = zone_boroughs(zones)
    pairs = ends.select(F.col("location_id").alias("pu_location_id"), F.col("borough").alias("pu_borough")).crossJoin(
        counted_broadcast(ends.select(F.col("location_id").alias("do_location_id"), F.col("borough").alias("do_borough"))))
    buckets = F.explode(F.array(*[F.lit(label) for label, _ in codes.TIME_BUCKETS])).alias("time_bucket")
    choices = pairs.select("*", buckets).select("pu_location_id", "do_location_id", "time_bucket", groups)
    usable = (F.col("trips") >= min_trips) | (F.col("group.basis") == "city")
    best = F.min(F.struct("group.order", "group.basis", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"),
                          "median_seconds", "p90_seconds")).alias("best")
    return (choices.join(times, key, "left").where(usable).groupBy("pu_location_id", "do_location_id", "time_bucket").agg(best)
            .select("pu_location_id", "do_location_id", "time_bucket", "best.basis", "best.trips", "best.median_seconds", "best.p90_seconds"))


def find_shareable_rides(trips: DataFrame, zones: DataFrame, period=DEFAULT_PERIOD, max_gap_seconds: int = 300,
                         placeholders: tuple[int, ...] = (264, 265)) -> DataFrame:
    """Per direction between two zones: the trips of one or two riders, and how many pairs of them could share a taxi.

    Two trips can share if their pickups are at most ``max_gap_seconds`` apart, and each shares
    with one other at most. In order of pickup, trips whose neighbours are that close form a
    run, and pairing neighbours matches all of a run but the odd one out, which is the most possible.
    """
    small = trips.where(picked_up_within(period) & F.col("passenger_count").isin(1, 2) & F.expr("dropoff_datetime > pickup_datetime"))
    real = zones.where(~F.col("location_id").isin(*placeholders))
    route = ["pu_location_id", "do_location_id"]
    starts = with_boroughs(small.select(*TRIP_KEY).distinct(), real).groupBy(*route, "pickup_datetime").agg(F.count("*").alias("n"))
    in_order = Window.partitionBy(*route).orderBy("pickup_datetime")
    gap = elapsed_seconds(F.lag("pickup_datetime").over(in_order), "pickup_datetime")
    runs = starts.withColumn("breaks", (gap > max_gap_seconds).cast("int")).withColumn("run", F.coalesce(F.sum("breaks").over(in_order), F.lit(0)))
    sizes = runs.groupBy(*route, "run").agg(F.sum("n").alias("n"))
    return sizes.groupBy(*route).agg(F.sum("n").alias("trips"), F.sum(F.floor(F.col("n") / 2)).alias("shared_rides"))


def release_anonymous_trips(trips: DataFrame, zones: DataFrame, period=DEFAULT_PERIOD, k: int = 10) -> DataFrame:
    """Trip counts and mean durations in as much detail as leaves at least ``k`` trips in every group.

    Level 1 groups by day and both zones, level 2 by day, pickup zone and dropoff borough,
    level 3 by day and both boroughs, level 4 by both boroughs. Each level publishes its large
    groups and hands the rest on; what is too small on level 4 is withheld. ``zones`` is the
    repaired lookup.
    """
    valid = trips.where(picked_up_within(period) & F.expr("dropoff_datetime > pickup_datetime")).select(*TRIP_KEY).distinct()
    cells = with_boroughs(valid.groupBy(F.to_date("pickup_datetime").alias("pickup_date"), "pu_location_id", "do_location_id").agg(
        F.count("*").alias("n"), F.sum(elapsed_seconds("pickup_datetime", "dropoff_datetime")).alias("seconds")), zones)
    boroughs = ["pu_borough", "do_borough"]
    levels = [["pickup_date", "pu_location_id", "do_location_id"], ["pickup_date", "pu_location_id", "do_borough"],
              ["pickup_date", *boroughs], boroughs]
    cells = cells.withColumn("level", F.lit(None).cast("int"))
    for level, keys in enumerate(levels, 1):
        left = F.sum(F.when(F.col("level").isNull(), F.col("n"))).over(Window.partitionBy(*keys))
        cells = cells.withColumn("level", F.coalesce("level", F.when(left >= k, F.lit(level))))
    shown = [F.when(F.col("level") <= last, F.col(c)).alias(c)
             for c, last in (("pickup_date", 3), ("pu_location_id", 2), ("do_location_id", 1))]
    return cells.where("level IS NOT NULL").groupBy("level", *shown, *boroughs).agg(
        F.sum("n").alias("trips"), (F.sum("seconds") / 60 / F.sum("n")).alias("mean_minutes"))
