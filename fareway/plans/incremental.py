"""Loads that continue a published warehouse: add a batch of trips, or replace a period's.

Both publish a new build that lists every stored day that they leave alone, and add or
replace only the days that they touch:

* staging and fact rows are written as further folders of their pickup days;
* dimensions are rewritten (they are small): existing members keep their keys and
  values, except that ``IsAirport``/``IsCBD`` may turn from 0 to 1; new members get new
  keys after the largest existing one; the calendar grows to cover the new range;
* the daily snapshot is written anew for the touched days. A batch's cell totals are added
  to the stored ones and its per-minute nets to the stored nets (kept as
  ``daily_minute_net``; a day's first batch derives them from its trips once), from which
  the peaks are recomputed. A replaced day is computed from its new trips alone.

Loaded batch ids are kept in the manifest, so loading the same batch again adds nothing.
An interrupted load publishes nothing, and neither does one that another load has overtaken.
Tables derived from the earlier build, such as checks and the trip cube, are left out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway import schemas
from fareway.functions import calendar as cal
from fareway.operators import dimensions, facts, intervals
from fareway.operators.keys import number_rows
from fareway.operators.staging import SOURCE_ROW_ID, stage_trips
from fareway.plans.snapshot import merged_nets, merged_totals, snapshot_rows
from fareway.plans.warehouse import DAILY_LAYOUT, FACT_LAYOUT
from fareway.sources.store import Warehouse, WarehouseStore, day_of, open_parts

# Per cell and minute: pickups minus same-day dropoffs, from which peaks are recomputed.
NETS = "daily_minute_net"


def _extend(existing: DataFrame, new_members: DataFrame, natural: list[str], key: str) -> DataFrame:
    """Existing rows plus members of ``new_members`` not yet present, keyed after them."""
    top = existing.agg(F.max(key)).first()[0] or 0
    fresh = new_members.join(existing.select(*natural), natural, "left_anti")
    numbered = number_rows(fresh, natural, key, offset=top)
    return existing.unionByName(numbered.select(*existing.columns))


def extend_dimensions(wh: Warehouse, stg_new: DataFrame) -> dict[str, DataFrame]:
    """The dimensions of ``wh`` extended by the members seen in ``stg_new``."""
    old = {n: wh.table(n) for n in schemas.WAREHOUSE_TABLES if n.startswith("dim_")}
    out = {"dim_time_of_day": old["dim_time_of_day"], "dim_passenger_group": old["dim_passenger_group"]}

    new_vendor = dimensions.dim_vendor(stg_new).drop("VendorKey")
    out["dim_vendor"] = _extend(old["dim_vendor"], new_vendor, ["VendorName"], "VendorKey")
    out["dim_rate_code"] = _extend(old["dim_rate_code"], stg_new.select("RateCodeDesc").distinct(),
                                   ["RateCodeDesc"], "RateCodeKey")
    out["dim_payment_type"] = _extend(old["dim_payment_type"], stg_new.select("PaymentTypeDesc").distinct(),
                                      ["PaymentTypeDesc"], "PaymentTypeKey")
    out["dim_trip_characteristics"] = _extend(old["dim_trip_characteristics"],
                                              stg_new.select(*schemas.TRIP_FLAGS).distinct(),
                                              schemas.TRIP_FLAGS, "TripCharacteristicsKey")

    names = schemas.LOCATION_NAMES
    evidence = dimensions.finish_locations(dimensions.location_members(stg_new))
    merged_flags = (old["dim_location"].select(*names, "IsAirport", "IsCBD")
                    .unionByName(evidence.select(*names, "IsAirport", "IsCBD"))
                    .groupBy(*names).agg(F.max("IsAirport").alias("IsAirport"), F.max("IsCBD").alias("IsCBD")))
    extended = _extend(old["dim_location"], evidence, names, "LocationKey")
    out["dim_location"] = extended.drop("IsAirport", "IsCBD").join(merged_flags, names).select(
        *old["dim_location"].columns)

    bounds = (old["dim_date"].select(F.col("FullDate").alias("lo"), F.col("FullDate").alias("hi"))
              .unionByName(stg_new.select(F.to_date("PickupDT").alias("lo"), F.to_date("DropoffDT").alias("hi")))
              .agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")))
    days = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("FullDate"))
    out["dim_date"] = dimensions.calendar_rows(days)
    return {n: out[n] for n in old}


class _Continuation:
    """A new build that starts with the tables of ``wh`` and replaces or adds parts of them."""

    def __init__(self, store: WarehouseStore, wh: Warehouse):
        kept = [*schemas.WAREHOUSE_TABLES, "quarantine_trip", NETS]
        self.store, self.wh, self.build_id = store, wh, store.new_build_id()
        self.paths = {name: list(parts) for name, parts in wh.paths.items() if name in kept}
        self.rows = {name: wh.rows[name] for name in self.paths}

    def put(self, name: str, df: DataFrame, replaced: list[str], **layout) -> list[str]:
        """Writes ``df`` into table ``name`` in place of the folders ``replaced``; returns the new ones."""
        found, _ = self.store.write(self.build_id, name, df, **layout)
        self.paths[name] = [p for p in self.paths.get(name, []) if p not in replaced] + found
        self.rows[name] = open_parts(self.store.spark, self.paths[name], name).count()
        return found

    def load_trips(self, processed: DataFrame, replaced_days: set[int] | None = None, period: tuple[int, int] | None = None) -> DataFrame:
        """Stages trips and adds them to the fact, extending the dimensions; returns the new fact rows.

        With a ``period`` of day keys only its trips are loaded, in place of all of ``replaced_days``.
        """
        top = self.wh.table("stg_trip").agg(F.max("StgTripId")).first()[0]
        if SOURCE_ROW_ID not in processed.columns:
            processed = processed.withColumn(SOURCE_ROW_ID, F.monotonically_increasing_id())
        staged = stage_trips(processed.withColumn(SOURCE_ROW_ID, F.col(SOURCE_ROW_ID) + F.lit(0 if top is None else top + 1)))
        if period:
            staged = staged.where((F.col("PickupDateKey") >= period[0]) & (F.col("PickupDateKey") < period[1]))

        def old(name: str) -> list[str]:
            return self.wh.split_days(name, replaced_days or set())[0]

        staged = open_parts(self.store.spark, self.put("stg_trip", staged, old("stg_trip"), day_column="PickupDateKey"), "stg_trip")
        dims = {}
        for name, df in extend_dimensions(self.wh, staged).items():
            dims[name] = open_parts(self.store.spark, self.put(name, df.coalesce(1), self.paths[name]))
        fact = facts.fact_trip(staged, dims, self.rows)
        return open_parts(self.store.spark, self.put("fact_trip", fact, old("fact_trip"), **FACT_LAYOUT), "fact_trip")

    def publish(self, kind: str, batches: list[str]) -> Warehouse:
        return self.store.publish(self.build_id, self.paths, self.rows, kind=kind, batches=batches, parent=self.wh)


def _stored_nets(wh: Warehouse, days: set[int]) -> DataFrame | None:
    """The per-minute nets of these days, from the days' trips where none are stored yet."""
    stored = wh.split_days(NETS, days)[0]
    trips = [p for p in wh.split_days("fact_trip", days)[0] if day_of(p) not in set(map(day_of, stored))]
    columns = [*schemas.CELL_KEYS, "TimeKey", "net"]
    frames = [open_parts(wh.spark, stored).select(*columns)] if stored else []
    if trips:
        cells = facts.trip_cells(open_parts(wh.spark, trips, "fact_trip"))
        frames.append(intervals.minute_net(cells, schemas.CELL_KEYS).select(*columns))
    return reduce(DataFrame.unionByName, frames) if frames else None


def incremental_warehouse_load(spark: SparkSession, store: WarehouseStore, wh: Warehouse,
                               processed_batch: DataFrame, batch_id: str) -> Warehouse:
    """Adds ``processed_batch`` (24 text columns) to ``wh``; returns the new build."""
    if batch_id in wh.batches:
        return wh
    build, keys = _Continuation(store, wh), schemas.CELL_KEYS
    batch = facts.trip_cells(build.load_trips(processed_batch))
    days = {r.DateKey for r in batch.select("DateKey").distinct().collect()}
    nets = build.put(NETS, merged_nets(batch, _stored_nets(wh, days), keys), wh.split_days(NETS, days)[0], day_column="DateKey")
    old = wh.split_days("fact_daily_zone_vendor", days)[0]
    totals = merged_totals(batch, open_parts(spark, old, "fact_daily_zone_vendor") if old else None, keys)
    build.put("fact_daily_zone_vendor", snapshot_rows(totals, open_parts(spark, nets), keys), old, **DAILY_LAYOUT)
    return build.publish("incremental", wh.batches + [batch_id])


def reload_warehouse_period(store: WarehouseStore, wh: Warehouse, corrected: DataFrame, period=cal.DEFAULT_PERIOD) -> Warehouse:
    """Replaces all trips picked up in the half-open ``period`` by those of a corrected export.

    ``corrected`` holds prepared text trips; its trips outside the period are ignored, and so are
    invalid ones. Readers see the period as it was or as it is now, never a mix, and the stored
    files of other days stay as they are. Loading the same export again changes no trip.
    """
    lo, hi = cal.period_keys(period)
    build = _Continuation(store, wh)
    days = {day for name in ("stg_trip", "fact_trip", "fact_daily_zone_vendor", NETS)
            for day in map(day_of, wh.paths.get(name, [])) if day is not None and lo <= day < hi}
    fact = build.load_trips(corrected, days, (lo, hi))
    build.put("fact_daily_zone_vendor", facts.fact_daily_zone_vendor(fact),
              wh.split_days("fact_daily_zone_vendor", days)[0], **DAILY_LAYOUT)
    if NETS in build.paths:
        build.put(NETS, intervals.minute_net(facts.trip_cells(fact), schemas.CELL_KEYS), wh.split_days(NETS, days)[0], day_column="DateKey")
    return build.publish("reload", wh.batches)


def period_changes(before: Warehouse, after: Warehouse, period=cal.DEFAULT_PERIOD) -> DataFrame:
    """Trips and revenue per pickup date in two builds, and whether the date lies in the ``period``."""
    lo, hi = cal.period_keys(period)

    def days(wh: Warehouse, name: str) -> DataFrame:
        return wh.table("fact_trip").groupBy("PickupDateKey").agg(
            F.count("*").alias(f"Trips{name}"), facts.total("TotalAmount", "decimal(20,2)").alias(f"Revenue{name}"))

    both = days(before, "Before").join(days(after, "After"), "PickupDateKey", "full_outer")
    return both.select(
        F.to_date(F.col("PickupDateKey").cast("string"), "yyyyMMdd").alias("PickupDate"),
        ((F.col("PickupDateKey") >= lo) & (F.col("PickupDateKey") < hi)).alias("Reloaded"),
        *[F.coalesce(c, F.lit(0)).cast(kind).alias(c) for c, kind in (
            ("TripsBefore", "bigint"), ("TripsAfter", "bigint"), ("RevenueBefore", "decimal(20,2)"), ("RevenueAfter", "decimal(20,2)"))],
    ).orderBy("PickupDate")
