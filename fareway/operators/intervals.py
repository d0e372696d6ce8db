"""Interval measures over trips seen as [pickup minute, dropoff minute] spans of a day.

The measures are per cell (any grouping keys) and per day:

* ``checkpoint_counts``: trips open at given minutes, same-day trips only, closed
  interval on both ends;
* ``minute_net``/``open_by_minute``: the running count of open trips, where a trip
  counts from its pickup minute and stops counting at its dropoff minute when it ends
  the same day (so a trip ending in the minute another starts does not overlap it, and a
  trip ending on a later day stays open to the end of its pickup day);
* ``peak_open``: the largest running count.

The sweep first nets the +1/-1 events per cell and minute with a partially aggregated
group-by, so a cell never carries more than 1,440 rows into the ordered window, however
many trips a hot zone holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Minutes of the day at which open trips are counted: 09:00 and 18:00.
CHECKPOINTS = {"OpenTripsAtPeakHourMorning": 540, "OpenTripsAtPeakHourNight": 1080}


def _same_day(start_day: str, end_day: str) -> Column:
    return F.coalesce(F.col(start_day) == F.col(end_day), F.lit(False))


def open_at_terms(minutes: dict = CHECKPOINTS, start_day="DateKey", end_day="DropoffDateKey",
                  start_minute="PickupTimeKey", end_minute="DropoffTimeKey") -> list[Column]:
    """Aggregate expressions counting same-day trips with start <= minute <= end."""
    same_day = _same_day(start_day, end_day)
    return [
        F.count_if(same_day & (F.col(start_minute) <= m) & (F.col(end_minute) >= m)).alias(name)
        for name, m in minutes.items()
    ]


def checkpoint_counts(trips: DataFrame, keys: list[str], minutes: dict = CHECKPOINTS, **cols) -> DataFrame:
    """Per cell: number of same-day trips open at each checkpoint minute."""
    return trips.groupBy(*keys).agg(*open_at_terms(minutes, **cols))


def minute_net(trips: DataFrame, keys: list[str], start_day="DateKey", end_day="DropoffDateKey",
               start_minute="PickupTimeKey", end_minute="DropoffTimeKey", minute="TimeKey") -> DataFrame:
    """Per cell and event minute: pickups minus same-day dropoffs in that minute.

    Only minutes with an event appear (a minute whose events cancel out has net 0).
    """
    events = trips.select(
        *keys,
        F.inline(F.array(
            F.struct(F.col(start_minute).alias(minute), F.lit(1).alias("delta")),
            F.struct(F.when(_same_day(start_day, end_day), F.col(end_minute)).alias(minute),
                     F.lit(-1).alias("delta")),
        )),
    )
    return (events.filter(F.col(minute).isNotNull())
            .groupBy(*keys, minute)
            .agg(F.sum("delta").cast("bigint").alias("net")))


def open_by_minute(net: DataFrame, keys: list[str], minute="TimeKey", out="OpenTrips") -> DataFrame:
    """Running count of open trips at each event minute, from per-minute nets."""
    w = Window.partitionBy(*keys).orderBy(minute).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return net.select(*keys, minute, F.sum("net").over(w).cast("bigint").alias(out))


def peak_open(net: DataFrame, keys: list[str], minute="TimeKey", out="MaxSimultaneousTrips") -> DataFrame:
    """Per cell: the largest running count of open trips (0 when nothing overlaps)."""
    running = open_by_minute(net, keys, minute, "_open")
    return running.groupBy(*keys).agg(F.greatest(F.max("_open"), F.lit(0)).cast("bigint").alias(out))
