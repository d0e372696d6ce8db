"""The trip fact and the daily zone-vendor snapshot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareway import schemas
from fareway.operators import intervals
from fareway.operators.keys import broadcast_if_small


def _role(dim_location: DataFrame, key: str, names: list[str]) -> DataFrame:
    return dim_location.select(
        F.col("LocationKey").alias(key),
        *[F.col(src).alias(dst) for src, dst in zip(schemas.LOCATION_NAMES, names)],
    )


def fact_trip(stg: DataFrame, dims: dict[str, DataFrame], sizes: dict[str, int] | None = None) -> DataFrame:
    """One fact row per staged trip, natural labels swapped for dimension keys.

    Every join is an inner equi-join against a dimension built from the same staging
    rows, so no trip is lost. Dimensions of known small size are broadcast, which keeps
    the whole fact build map-side: no shuffle of the trips at all. Date and time keys
    pass through; ``FactTripKey`` is the staging id.
    """
    sizes = sizes or {}

    def small(name: str, df: DataFrame) -> DataFrame:
        return broadcast_if_small(df, sizes.get(name))

    loc = dims["dim_location"]
    joined = (
        stg.join(small("dim_vendor", dims["dim_vendor"].select("VendorKey", "VendorName")), "VendorName")
        .join(small("dim_location", _role(loc, "PickupLocationKey", schemas.PU_NAMES)), schemas.PU_NAMES)
        .join(small("dim_location", _role(loc, "DropoffLocationKey", schemas.DO_NAMES)), schemas.DO_NAMES)
        .join(small("dim_rate_code", dims["dim_rate_code"]), "RateCodeDesc")
        .join(small("dim_payment_type", dims["dim_payment_type"]), "PaymentTypeDesc")
        .join(small("dim_passenger_group",
                    dims["dim_passenger_group"].select("PassengerGroupKey", "PassengerGroupCode")),
              "PassengerGroupCode")
        .join(small("dim_trip_characteristics", dims["dim_trip_characteristics"]), schemas.TRIP_FLAGS)
    )
    return joined.select(F.col("StgTripId").alias("FactTripKey"), *schemas.FACT_KEYS, *schemas.TRIP_MEASURES)


def trip_cells(fact: DataFrame) -> DataFrame:
    """Fact rows with the pickup date key named ``DateKey``, the cell's day."""
    return fact.withColumnRenamed("PickupDateKey", "DateKey")


def total(column: str, dtype: str) -> Column:
    """The sum of a measure; 0 where no row has a value."""
    return F.coalesce(F.sum(column), F.lit(0)).cast(dtype)


def total_terms() -> list:
    """Additive measures of a cell: trip count and exact decimal sums."""
    return [
        F.count(F.lit(1)).alias("TripsCount"),
        total("TripDistance", "decimal(14,3)").alias("TotalTripDistance"),
        total("FareAmount", "decimal(14,2)").alias("TotalFareAmount"),
        total("TotalAmount", "decimal(14,2)").alias("TotalTotalAmount"),
        total("TipAmount", "decimal(14,2)").alias("TotalTipAmount"),
        total("TollsAmount", "decimal(14,2)").alias("TotalTollsAmount"),
        total("TripDurationMinutes", "decimal(14,2)").alias("TotalDurationMinutes"),
    ]


def daily_zone_vendor_totals(fact: DataFrame, keys: list[str] = schemas.CELL_KEYS) -> DataFrame:
    """Per pickup day, vendor and pickup location: trips and sums of six measures."""
    return trip_cells(fact).groupBy(*keys).agg(*total_terms())


def open_trips_at_checkpoints(fact: DataFrame, keys: list[str] = schemas.CELL_KEYS) -> DataFrame:
    """Per cell: same-day trips open at 09:00 and at 18:00 (closed interval)."""
    return intervals.checkpoint_counts(trip_cells(fact), keys)


def open_trips_by_minute(fact: DataFrame, keys: list[str] = schemas.CELL_KEYS) -> DataFrame:
    """Per cell and event minute: the running count of open trips."""
    return intervals.open_by_minute(intervals.minute_net(trip_cells(fact), keys), keys)


def peak_concurrency(fact: DataFrame, keys: list[str] = schemas.CELL_KEYS) -> DataFrame:
    """Per cell: the largest number of the cell's trips open in the same minute."""
    return intervals.peak_open(intervals.minute_net(trip_cells(fact), keys), keys)


_SUMMED = [("TotalTripDistance", "TripDistance", "decimal(14,3)"), ("TotalFareAmount", "FareAmount", "decimal(14,2)"),
           ("TotalTotalAmount", "TotalAmount", "decimal(14,2)"), ("TotalTipAmount", "TipAmount", "decimal(14,2)"),
           ("TotalTollsAmount", "TollsAmount", "decimal(14,2)"),
           ("TotalDurationMinutes", "TripDurationMinutes", "decimal(14,2)")]


def snapshot_from_trips(trips: DataFrame, keys: list[str]) -> DataFrame:
    """Daily snapshot rows from trip rows that carry ``DateKey`` and the cell ``keys``.

    One scan of the trips: each trip becomes a pickup event (carrying its measures and
    checkpoint flags) and, when it ends the same day, a dropoff event. Events are
    aggregated per cell and minute (partially, before the shuffle), the running count
    of open trips is taken over at most 1,440 minute rows per cell, and a final
    aggregate over the same partitioning adds up the cell, so there is no join and no
    second pass over the trips.
    """
    same_day = F.coalesce(F.col("DateKey") == F.col("DropoffDateKey"), F.lit(False))
    checkpoint_flags = [
        (same_day & (F.col("PickupTimeKey") <= m) & (F.col("DropoffTimeKey") >= m)).cast("int").alias(name)
        for name, m in intervals.CHECKPOINTS.items()
    ]
    pickup = F.struct(F.col("PickupTimeKey").alias("TimeKey"), F.lit(1).alias("delta"), F.lit(1).alias("trip"),
                      *[F.col(src).alias(src) for _, src, _ in _SUMMED], *checkpoint_flags)
    dropoff = F.struct(F.when(same_day, F.col("DropoffTimeKey")).alias("TimeKey"), F.lit(-1).alias("delta"),
                       F.lit(0).alias("trip"), *[F.lit(None).cast(trips.schema[src].dataType).alias(src)
                                                 for _, src, _ in _SUMMED],
                       *[F.lit(0).alias(name) for name in intervals.CHECKPOINTS])
    events = trips.select(*keys, F.inline(F.array(pickup, dropoff))).filter(F.col("TimeKey").isNotNull())
    per_minute = events.groupBy(*keys, "TimeKey").agg(
        F.sum("delta").alias("net"), F.sum("trip").alias("trips"),
        *[F.sum(src).alias(src) for _, src, _ in _SUMMED],
        *[F.sum(name).alias(name) for name in intervals.CHECKPOINTS],
    )
    w = Window.partitionBy(*keys).orderBy("TimeKey").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per_minute.withColumn("_open", F.sum("net").over(w))
    return running.groupBy(*keys).agg(
        F.sum("trips").cast("bigint").alias("TripsCount"),
        *[total(src, dtype).alias(name) for name, src, dtype in _SUMMED],
        F.greatest(F.max("_open"), F.lit(0)).cast("bigint").alias("MaxSimultaneousTrips"),
        *[F.sum(name).cast("bigint").alias(name) for name in intervals.CHECKPOINTS],
    )


def fact_daily_zone_vendor(fact: DataFrame) -> DataFrame:
    """Periodic snapshot per pickup day, vendor and pickup location.

    Only cells with a trip appear; a missing measure is 0. ``MaxSimultaneousTrips``
    must never be summed across cells.
    """
    return snapshot_from_trips(trip_cells(fact), schemas.CELL_KEYS)


def natural_trip_cells(stg: DataFrame) -> DataFrame:
    """Staged trips keyed by the natural cell: pickup day, vendor name, pickup names."""
    return stg.select(
        F.col("PickupDateKey").alias("DateKey"),
        "VendorName",
        *[F.col(src).alias(dst) for src, dst in zip(schemas.PU_NAMES, schemas.LOCATION_NAMES)],
        "DropoffDateKey", "PickupTimeKey", "DropoffTimeKey",
        "TripDistance", "FareAmount", "TotalAmount", "TipAmount", "TollsAmount", "TripDurationMinutes",
    )


def natural_daily_snapshot(stg: DataFrame) -> DataFrame:
    """The daily snapshot keyed by natural values instead of surrogate keys."""
    return snapshot_from_trips(natural_trip_cells(stg), schemas.NATURAL_CELL)
