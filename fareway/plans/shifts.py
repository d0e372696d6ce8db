"""The shifts of single taxis, rebuilt from trip records that don't name the taxi.

After a trip a taxi waits where it let its riders out, and the taxi of a vendor that has waited
longest at a place takes the vendor's next trip there. So the n-th taxi of such a queue has a
number, and the trip it takes gets the same one. The numbers follow from how many taxis came and
went in each second alone: a queue costs its task at most a row per second of the period, however
many trips a place has. Trips are then matched by their numbers in one aggregation.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareway.functions.calendar import DEFAULT_PERIOD, as_date, elapsed_seconds
from fareway.plans.trip_patterns import TRIP_KEY, picked_up_within
from fareway.sources.tables import stored

QUEUE = ["vendor_id", "place"]

# Records per slice of time, on average: few enough for a task's memory, enough to hold many trips of each taxi.
SLICE_TRIPS = 2_000_000

# Trips whose stops one task counts per second, on average.
TASK_TRIPS = 500_000

# A trip's number holds its slice of time above these bits, as monotonically_increasing_id builds it.
SLICE_BITS = 33


def stops(trips: DataFrame, origin: Column) -> DataFrame:
    """Two rows per trip, one for each end: vendor_id, trip, place, at (seconds since ``origin``), is_pickup, other_at, other_place.

    Stops of a kind in the same second take turns by the last two columns and then by trip:
    riders by their trip's earlier dropoff and its location. Trips are numbered by pickup and
    its location, which is the order of the taxis, so those columns stay null for them.
    """
    def stop(role: str, time: str, is_pickup: bool, other_at: Column, other_place: Column) -> Column:
        return F.struct(F.col(f"{role}_location_id").alias("place"), elapsed_seconds(origin, time).alias("at"), F.lit(is_pickup).alias("is_pickup"),
                        other_at.alias("other_at"), other_place.alias("other_place"))

    ends = trips.select("vendor_id", "trip", F.inline(F.array(
        stop("pu", "pickup_datetime", True, F.col("dropoff_datetime"), F.col("do_location_id")),
        stop("do", "dropoff_datetime", False, F.lit(None).cast("timestamp_ntz"), F.lit(None).cast("int")))))
    return ends.where("vendor_id IS NOT NULL AND place IS NOT NULL")


def taxi_numbers(ends: DataFrame, max_wait_seconds: int, n_tasks: int) -> DataFrame:
    """Per queue and second: the number of the first taxi that came, the first that left, and how many left.

    The queues are dealt out to ``n_tasks`` tasks.
    """
    def numbered(second: pd.DataFrame) -> pd.DataFrame:
        second = second.sort_values("at")
        at, taxis, pickups = (second[c].to_numpy() for c in ("at", "taxis", "pickups"))
        came = np.concatenate([[0], np.cumsum(taxis)])
        gone_home = came[np.searchsorted(at, at - max_wait_seconds)]
        first, left, next_taxi = np.zeros(len(at), "i8"), np.zeros(len(at), "i8"), 0
        for i, (expired, asked, here) in enumerate(zip(gone_home.tolist(), pickups.tolist(), came[1:].tolist())):
            first[i] = max(next_taxi, expired)
            next_taxi = min(first[i] + asked, here)
            left[i] = next_taxi - first[i]
        return second[[*QUEUE, "at"]].assign(first_came=came[:-1], first_left=first, n_left=left)

    # Moved once, by queue: both groupings then find their rows in place.
    seconds = (ends.select(*QUEUE, "at", "is_pickup").repartition(n_tasks, *QUEUE).groupBy(*QUEUE, "at")
               .agg(F.count_if("is_pickup").alias("pickups"), F.count_if(~F.col("is_pickup")).alias("taxis")))
    return seconds.groupBy(*QUEUE).applyInPandas(
        numbered, "vendor_id int, place int, at long, first_came long, first_left long, n_left long")


def previous_trips(trips: DataFrame, origin: Column, max_wait_seconds: int) -> DataFrame:
    """Each trip that a waiting taxi took: trip, previous (the taxi's trip before it) and waited_seconds."""
    ends = stops(trips, origin)
    same_second = Window.partitionBy(*QUEUE, "at", "is_pickup").orderBy("other_at", "other_place", "trip")
    turns = ends.repartition(*QUEUE, "at").withColumn("turn", F.row_number().over(same_second) - 1)
    number = F.when(~F.col("is_pickup"), F.col("first_came") + F.col("turn")).when(
        F.col("turn") < F.col("n_left"), F.col("first_left") + F.col("turn"))
    numbered = turns.join(taxi_numbers(ends, max_wait_seconds, trips.count() // TASK_TRIPS + 1), [*QUEUE, "at"]).select(
        *QUEUE, number.alias("number"), "is_pickup", "trip", "at").where("number IS NOT NULL")

    def of(is_pickup: bool, column: str) -> Column:
        return F.max(F.when(F.col("is_pickup") == is_pickup, F.col(column)))

    return (numbered.repartition(*QUEUE, "number").groupBy(*QUEUE, "number")
            .agg(of(True, "trip").alias("trip"), of(False, "trip").alias("previous"), (of(True, "at") - of(False, "at")).alias("waited_seconds"))
            .where("trip IS NOT NULL AND previous IS NOT NULL").select("trip", "previous", "waited_seconds"))


def first_trips(links: DataFrame) -> DataFrame:
    """Per linked trip: waited_seconds, head (the first trip of the shift) and steps, the number of trips before this one.

    Links are followed inside each slice of time first. Only the jumps between slices, a few per
    taxi, are then joined with themselves: every step doubles how far back each one sees, so
    the number of steps grows with the logarithm of the number of slices.
    """
    def within_slice(links: pd.DataFrame) -> pd.DataFrame:
        """Follows the links of one slice back as far as they stay in it.

        Gives each of its trips the earliest trip reached and the steps to it. A trip of another slice
        whose previous trip lies here gets the same for that one, as a jump.
        """
        here = links["slice"].iloc[0]
        trip, previous = links["trip"].to_numpy(), links["previous"].to_numpy()
        own, linked = trip >> SLICE_BITS == here, previous >> SLICE_BITS == here
        trips = np.unique(np.concatenate([trip[own], previous[linked]]))
        head, steps = np.arange(len(trips)), np.zeros(len(trips), "i8")
        inside = own & linked
        at = np.searchsorted(trips, trip[inside])
        head[at], steps[at] = np.searchsorted(trips, previous[inside]), 1
        while (head[head] != head).any():
            steps, head = steps + steps[head], head[head]
        reached = np.searchsorted(trips, np.where(own, trip, previous))
        return links[["trip", "waited_seconds"]].assign(head=trips[head[reached]], steps=steps[reached] + ~own, jump=~own)

    slices = F.array_distinct(F.array(F.shiftright("trip", SLICE_BITS), F.shiftright("previous", SLICE_BITS)))
    local = stored(links.select("*", F.explode(slices).alias("slice")).groupBy("slice").applyInPandas(
        within_slice, "trip long, waited_seconds long, head long, steps long, jump boolean"), "shift-slices")
    reach = local.where("jump").select("trip", "head", "steps")
    while True:
        further = reach.select(F.col("trip").alias("head"), F.col("head").alias("_head"), F.col("steps").alias("_steps"))
        reach = stored(reach.join(further, "head", "left").select(
            "trip", F.coalesce("_head", "head").alias("head"),
            (F.col("steps") + F.coalesce("_steps", F.lit(0))).alias("steps"), F.col("_head").isNotNull().alias("moved")), "shift-jumps")
        if reach.where("moved").isEmpty():
            break
    jumps = reach.select(F.col("trip").alias("head"), F.col("head").alias("_head"), F.col("steps").alias("_steps"))
    return local.where("NOT jump").join(jumps, "head", "left").select(
        "trip", "waited_seconds", F.coalesce("_head", "head").alias("head"), (F.col("steps") + F.coalesce("_steps", F.lit(0))).alias("steps"))


def rebuild_taxi_shifts(trips: DataFrame, period=DEFAULT_PERIOD, max_wait_seconds: int = 7200) -> DataFrame:
    """One row per trip picked up in ``period``: its key, shift_id, leg (from 1) and waited_seconds.

    Records that share the trip key are one trip; those whose dropoff isn't after the pickup
    don't count. A taxi waits up to ``max_wait_seconds`` where its last trip ended; a trip that
    finds none of its vendor begins a shift, and no other linking within the same limits
    needs fewer of them. Trips without a vendor or location are linked only at the end that is
    known. waited_seconds is null on the first leg. Times count in whole seconds.
    """
    valid = trips.where(picked_up_within(period) & F.expr("dropoff_datetime > pickup_datetime")).select(*TRIP_KEY)
    # Numbered by pickup, a slice of time after the other, and written once, so that every later step sees the same numbers.
    valid = valid.repartitionByRange(trips.count() // SLICE_TRIPS + 1, "pickup_datetime").distinct().sortWithinPartitions("pickup_datetime", "pu_location_id")
    valid = stored(valid.withColumn("trip", F.monotonically_increasing_id()), "shift-trips")
    origin = F.lit(str(as_date(period[0]))).cast("timestamp_ntz")
    shifts = first_trips(previous_trips(valid, origin, max_wait_seconds))
    return valid.join(shifts, "trip", "left").select(
        *TRIP_KEY, F.coalesce("head", "trip").alias("shift_id"), (F.coalesce("steps", F.lit(0)) + 1).cast("int").alias("leg"), "waited_seconds")
