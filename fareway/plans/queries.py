"""Analytical questions over a stored warehouse.

Every query reads ``fact_trip`` with its period filter on the partition column
``PickupDateKey``, so only the period's folders are scanned, and joins dimensions with
broadcast hints backed by their recorded sizes, so no trip row is shuffled for a join.
Aggregates are partially computed before their shuffle. Ties in every ordering and
top-k are broken by natural keys, so results do not depend on surrogate key values.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareway import schemas
from fareway.functions import calendar as cal
from fareway.functions import text as tx
from fareway.operators.facts import total
from fareway.sources.store import Warehouse


def trips_in_period(wh: Warehouse, period=cal.DEFAULT_PERIOD) -> DataFrame:
    """Fact rows whose pickup date lies in the half-open ``period``."""
    lo, hi = cal.period_keys(period)
    fact = wh.table("fact_trip")
    return fact.filter((F.col("PickupDateKey") >= lo) & (F.col("PickupDateKey") < hi))


def pickup_location(wh: Warehouse, cols=("Borough", "Zone", "ServiceZone")) -> DataFrame:
    """The location dimension in its pickup role."""
    return wh.lookup("dim_location").select(F.col("LocationKey").alias("PickupLocationKey"), *cols)


def daily_revenue(wh: Warehouse, period=cal.DEFAULT_PERIOD) -> DataFrame:
    """Trips and revenue per pickup day, with a grand total row (null date) first."""
    days = wh.lookup("dim_date").select(F.col("DateKey").alias("PickupDateKey"), "FullDate")
    joined = trips_in_period(wh, period).join(days, "PickupDateKey")
    return (joined.rollup("FullDate")
            .agg(F.count(F.lit(1)).alias("Trips"), F.sum("TotalAmount").cast("decimal(20,2)").alias("Revenue"))
            .orderBy(F.col("FullDate").asc_nulls_first()))


def busiest_hours(wh: Warehouse, period=cal.DEFAULT_PERIOD, borough: str = "Manhattan") -> DataFrame:
    """Pickups and mean total per pickup hour for one pickup borough, busiest first.

    The borough is matched ignoring case, without trimming.
    """
    places = pickup_location(wh, ["Borough"]).filter(tx.equals_ci("Borough", borough))
    hours = wh.lookup("dim_time_of_day").select(F.col("TimeKey").alias("PickupTimeKey"), "Hour")
    joined = trips_in_period(wh, period).join(places, "PickupLocationKey").join(hours, "PickupTimeKey")
    return (joined.groupBy("Hour")
            .agg(F.count(F.lit(1)).alias("Trips"), F.avg("TotalAmount").cast("decimal(14,6)").alias("AvgTotal"))
            .orderBy(F.col("Trips").desc(), F.col("Hour").asc()))


def airport_weekend_profile(wh: Warehouse, period=cal.DEFAULT_PERIOD, hours=(20, 23)) -> DataFrame:
    """Weekend airport trips picked up in an hour range, by weekday name and hour.

    Airport trips are those whose trip characteristic says so (the pickup end decides).
    """
    first, last = hours
    flags = wh.lookup("dim_trip_characteristics").filter(F.col("IsAirportTrip") == 1).select(
        "TripCharacteristicsKey")
    days = wh.lookup("dim_date").filter(F.col("IsWeekend") == 1).select(
        F.col("DateKey").alias("PickupDateKey"), "DayOfWeekName")
    times = wh.lookup("dim_time_of_day").filter(F.col("Hour").between(first, last)).select(
        F.col("TimeKey").alias("PickupTimeKey"), "Hour")
    joined = (trips_in_period(wh, period).join(flags, "TripCharacteristicsKey")
              .join(days, "PickupDateKey").join(times, "PickupTimeKey"))
    return (joined.groupBy("DayOfWeekName", "Hour")
            .agg(F.count(F.lit(1)).alias("Trips"),
                 F.avg("TripDistance").cast("decimal(14,7)").alias("AvgMiles"),
                 F.avg("TotalAmount").cast("decimal(14,6)").alias("AvgTotal"))
            .orderBy("DayOfWeekName", "Hour"))


def payment_mix(wh: Warehouse, period=cal.DEFAULT_PERIOD) -> DataFrame:
    """Cash, card and all trips per pickup borough, most trips first."""
    pays = wh.lookup("dim_payment_type")
    joined = trips_in_period(wh, period).join(pickup_location(wh, ["Borough"]), "PickupLocationKey").join(
        pays, "PaymentTypeKey")
    return (joined.groupBy("Borough")
            .agg(F.count_if(tx.equals_ci("PaymentTypeDesc", "Cash")).alias("Trips_Cash"),
                 F.count_if(tx.equals_ci("PaymentTypeDesc", "Credit card")).alias("Trips_Card"),
                 F.count(F.lit(1)).alias("Trips_Total"))
            .orderBy(F.col("Trips_Total").desc(), F.col("Borough").asc()))


def zone_revenue(wh: Warehouse, period=cal.DEFAULT_PERIOD) -> DataFrame:
    """Revenue per pickup zone name (equal names of different boroughs merge)."""
    joined = trips_in_period(wh, period).join(pickup_location(wh, ["Zone"]), "PickupLocationKey")
    return joined.groupBy("Zone").agg(F.sum("TotalAmount").cast("decimal(20,2)").alias("Revenue"))


def _percent_of_total(c: str):
    return F.round(F.col(c) * 100 / F.col("_total"), 2).cast("decimal(10,2)")


def revenue_pareto(wh: Warehouse, period=cal.DEFAULT_PERIOD, cutoff: float = 0.70) -> DataFrame:
    """Zones whose cumulative revenue share, in rank order, stays within ``cutoff``.

    Ranked by revenue descending, ties by zone name. The zone that crosses the cutoff is
    left out; the comparison is exact (running revenue <= cutoff x total). Shares are
    percentages rounded half up to 2 places. A total of 0 or less gives no rows. The
    windows run over the per-zone aggregate, whose size is the number of zone names.
    """
    zones = zone_revenue(wh, period)
    rank = Window.orderBy(F.col("Revenue").desc(), F.col("Zone").asc())
    running = zones.withColumns({
        "_total": F.sum("Revenue").over(Window.partitionBy()),
        "_running": F.sum("Revenue").over(rank.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    })
    limit = F.lit(Decimal(str(cutoff))).cast("decimal(10,4)")
    kept = running.filter((F.col("_total") > 0) & (F.col("_running") <= limit * F.col("_total")))
    return kept.select(
        "Zone", "Revenue", _percent_of_total("Revenue").alias("SharePct"),
        _percent_of_total("_running").alias("CumSharePct"),
    ).orderBy(F.col("Revenue").desc(), F.col("Zone").asc())


def top_cells(wh: Warehouse, period=cal.DEFAULT_PERIOD, k: int = 10) -> DataFrame:
    """The ``k`` (pickup day, pickup location) cells with the most revenue.

    Ties go to the earlier day, then to the location names in order. Planned as a
    per-partition top-k whose partial results merge, so no full sort happens.
    """
    cells = trips_in_period(wh, period).groupBy("PickupDateKey", "PickupLocationKey").agg(
        F.count(F.lit(1)).alias("Trips"), F.sum("TotalAmount").cast("decimal(20,2)").alias("Revenue"))
    days = wh.lookup("dim_date").select(F.col("DateKey").alias("PickupDateKey"), "FullDate")
    named = cells.join(days, "PickupDateKey").join(pickup_location(wh), "PickupLocationKey")
    ordered = named.orderBy(F.col("Revenue").desc(), F.col("PickupDateKey").asc(),
                            F.col("Borough").asc(), F.col("Zone").asc(), F.col("ServiceZone").asc())
    return ordered.limit(k).select("PickupDateKey", "FullDate", "PickupLocationKey", "Zone", "Trips", "Revenue")


def drill_through(wh: Warehouse, date_key: int, location_key: int, k: int = 50) -> DataFrame:
    """The ``k`` most expensive trips of one pickup day and pickup location.

    The day selects one partition folder; the location filter is pushed into the scan
    and skips row groups, since each day is stored sorted by pickup location.
    """
    fact = wh.table("fact_trip").filter(
        (F.col("PickupDateKey") == int(date_key)) & (F.col("PickupLocationKey") == int(location_key)))
    return fact.orderBy(F.col("TotalAmount").desc(), F.col("FactTripKey").asc()).limit(k).select(
        "FactTripKey", "TripDistance", "TripDurationMinutes", "AverageSpeedMph", "TotalAmount", "TipAmount",
        "VendorKey", "PaymentTypeKey")


def _reconcile_sides(wh: Warehouse, period) -> DataFrame:
    lo, hi = cal.period_keys(period)
    from_trips = (trips_in_period(wh, period).withColumnRenamed("PickupDateKey", "DateKey")
                  .groupBy(*schemas.CELL_KEYS)
                  .agg(F.count(F.lit(1)).alias("Trips_FromFactTrip"),
                       F.sum("TotalAmount").cast("decimal(20,2)").alias("Total_FromFactTrip"),
                       F.lit(True).alias("_in_trips")))
    daily = (wh.table("fact_daily_zone_vendor").filter((F.col("DateKey") >= lo) & (F.col("DateKey") < hi))
             .select(*schemas.CELL_KEYS, F.col("TripsCount").alias("Trips_DailyFact"),
                     F.col("TotalTotalAmount").alias("Total_DailyFact"), F.lit(True).alias("_in_daily")))
    both = from_trips.join(daily, schemas.CELL_KEYS, "full")
    zero = F.lit(0)
    return both.withColumns({
        "_missing_daily": F.col("_in_daily").isNull(),
        "_missing_trips": F.col("_in_trips").isNull(),
        "_trip_diff": F.coalesce(F.col("Trips_FromFactTrip"), zero) != F.coalesce(F.col("Trips_DailyFact"), zero),
        "_total_diff": F.round(F.coalesce(F.col("Total_FromFactTrip"), zero), 2)
        != F.round(F.coalesce(F.col("Total_DailyFact"), zero), 2),
    }).withColumn("_any", F.col("_missing_daily") | F.col("_missing_trips") | F.col("_trip_diff")
                  | F.col("_total_diff"))


def reconcile_facts(wh: Warehouse, period=cal.DEFAULT_PERIOD) -> DataFrame:
    """Compares the trip fact with the daily fact per cell; one row of counters.

    The full outer join is on cell aggregates, whose number is bounded by days x
    vendors x locations, not by trips.
    """
    return _reconcile_sides(wh, period).agg(
        F.count(F.lit(1)).alias("ComparedCells"),
        F.count_if("_missing_daily").alias("MissingInDailyFact"),
        F.count_if("_missing_trips").alias("MissingInFactTrip"),
        F.count_if("_trip_diff").alias("CellsWithTripDifference"),
        F.count_if("_total_diff").alias("CellsWithTotalDifference"),
        F.count_if("_any").alias("CellsWithAnyDifference"),
    )


def reconcile_cells_detail(wh: Warehouse, period=cal.DEFAULT_PERIOD) -> DataFrame:
    """The cells where the two facts disagree, with both sides' counts and totals."""
    return _reconcile_sides(wh, period).filter("_any").select(
        *schemas.CELL_KEYS, "Trips_FromFactTrip", "Total_FromFactTrip", "Trips_DailyFact", "Total_DailyFact",
    ).orderBy(*schemas.CELL_KEYS)


def half_month_change(wh: Warehouse, period=cal.DEFAULT_PERIOD, split_day: int = 15) -> DataFrame:
    """Revenue per pickup borough in days <= split_day against later days.

    One scan with two conditional sums. A half without trips is null, and so are the
    difference and the change that depend on it; a first half of 0 gives a null change.
    """
    days = wh.lookup("dim_date").select(F.col("DateKey").alias("PickupDateKey"), "Day")
    joined = trips_in_period(wh, period).join(days, "PickupDateKey").join(
        pickup_location(wh, ["Borough"]), "PickupLocationKey")
    halves = joined.groupBy("Borough").agg(
        F.sum(F.when(F.col("Day") <= split_day, F.col("TotalAmount"))).cast("decimal(20,2)").alias("Rev_H1"),
        F.sum(F.when(F.col("Day") > split_day, F.col("TotalAmount"))).cast("decimal(20,2)").alias("Rev_H2"),
    )
    diff = (F.col("Rev_H2") - F.col("Rev_H1")).cast("decimal(21,2)")
    pct = F.round(F.try_divide(diff * 100, F.nullif(F.col("Rev_H1"), F.lit(0))), 2).try_cast("decimal(10,2)")
    return (halves.select("Borough", "Rev_H1", "Rev_H2", diff.alias("Diff_Rev"), pct.alias("PctChange_H2_vs_H1"))
            .orderBy(F.col("PctChange_H2_vs_H1").desc_nulls_last(), F.col("Borough").asc()))


def borough_flows(wh: Warehouse, period=cal.DEFAULT_PERIOD) -> DataFrame:
    """Trips and revenue from each pickup borough to each dropoff borough.

    The location dimension plays both roles as two broadcast lookups; the aggregate
    has at most boroughs x boroughs groups.
    """
    loc = wh.lookup("dim_location")
    pu = loc.select(F.col("LocationKey").alias("PickupLocationKey"), F.col("Borough").alias("PickupBorough"))
    do = loc.select(F.col("LocationKey").alias("DropoffLocationKey"), F.col("Borough").alias("DropoffBorough"))
    joined = trips_in_period(wh, period).join(pu, "PickupLocationKey").join(do, "DropoffLocationKey")
    return (joined.groupBy("PickupBorough", "DropoffBorough")
            .agg(F.count(F.lit(1)).alias("Trips"), F.sum("TotalAmount").cast("decimal(20,2)").alias("Revenue"))
            .orderBy(F.col("Trips").desc(), "PickupBorough", "DropoffBorough"))


def vendor_day_share(wh: Warehouse, period=cal.DEFAULT_PERIOD) -> DataFrame:
    """Each vendor's trips and revenue per pickup day, with its share of the day's.

    The day totals are a window partitioned by day over the (day, vendor) aggregate,
    so no step gathers more than one day's few vendor rows.
    """
    vendors = wh.lookup("dim_vendor").select("VendorKey", "VendorName")
    days = wh.lookup("dim_date").select(F.col("DateKey").alias("PickupDateKey"), "FullDate")
    cells = (trips_in_period(wh, period).groupBy("PickupDateKey", "VendorKey")
             .agg(F.count(F.lit(1)).alias("Trips"), F.sum("TotalAmount").cast("decimal(20,2)").alias("Revenue")))
    day = Window.partitionBy("PickupDateKey")
    shares = cells.withColumns({"_day_trips": F.sum("Trips").over(day), "_day_revenue": F.sum("Revenue").over(day)})
    trip_share = F.round(F.col("Trips").cast("decimal(20,0)") * 100 / F.col("_day_trips"), 2)
    revenue_share = F.round(F.try_divide(F.col("Revenue") * 100, F.nullif(F.col("_day_revenue"), F.lit(0))), 2)
    return (shares.join(days, "PickupDateKey").join(vendors, "VendorKey")
            .select("FullDate", "VendorName", "Trips", "Revenue", trip_share.try_cast("decimal(10,2)").alias("TripSharePct"),
                    revenue_share.try_cast("decimal(10,2)").alias("RevenueSharePct"))
            .orderBy("FullDate", "VendorName"))


def zone_flow_balance(wh: Warehouse, period=cal.DEFAULT_PERIOD) -> DataFrame:
    """Taxis that leave and reach each location per clock hour, with the running balance.

    A trip departs in the hour of its pickup and arrives in that of its dropoff, each
    counted if its own date lies in the period. Hours are added up before the running
    sum, which so sees at most 24 rows per location and day.
    """
    lo, hi = cal.period_keys(period)
    days = wh.lookup("dim_date").select("DateKey", "FullDate")

    def end(role: str, departures: int) -> Column:
        return F.struct(F.col(f"{role}LocationKey").alias("LocationKey"), F.col(f"{role}DateKey").alias("DateKey"),
                        (F.col(f"{role}TimeKey") / 60).cast("int").alias("Hour"), F.lit(departures).alias("departures"))

    # No trip ends before it starts, so the pickup date still prunes the fact's folders.
    trips = wh.table("fact_trip").filter((F.col("PickupDateKey") < hi) & (F.col("DropoffDateKey") >= lo))
    ends = trips.select(F.inline(F.array(end("Pickup", 1), end("Dropoff", 0)))).filter(
        (F.col("DateKey") >= lo) & (F.col("DateKey") < hi))
    hours = ends.groupBy("LocationKey", "DateKey", "Hour").agg(
        F.sum("departures").alias("Departures"), F.sum(1 - F.col("departures")).alias("Arrivals"))
    so_far = Window.partitionBy("LocationKey").orderBy("DateKey", "Hour").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    start = F.col("FullDate").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("Hour"))
    return (hours.withColumn("Balance", F.sum(F.col("Arrivals") - F.col("Departures")).over(so_far))
            .join(days, "DateKey").join(wh.lookup("dim_location"), "LocationKey")
            .select(*schemas.LOCATION_NAMES, start.alias("HourStart"), "Departures", "Arrivals", "Balance")
            .orderBy(*schemas.LOCATION_NAMES, "HourStart"))


def taxi_zone_hourly_profile(wh: Warehouse, period=cal.DEFAULT_PERIOD) -> DataFrame:
    """Trips, revenue and speed per pickup location and hour of day, against the location's mean.

    The speed is all miles over all hours driven, so long trips weigh more.
    """
    cells = (trips_in_period(wh, period)
             .groupBy("PickupLocationKey", (F.col("PickupTimeKey") / 60).cast("int").alias("Hour"))
             .agg(F.count(F.lit(1)).alias("Trips"), total("TotalAmount", "decimal(20,2)").alias("Revenue"),
                  total("TripDistance", "double").alias("miles"), total("TripDurationMinutes", "double").alias("minutes")))
    place = Window.partitionBy("PickupLocationKey")
    per_trip = F.col("Revenue").cast("double") / F.col("Trips")
    mean = F.sum("Revenue").over(place).cast("double") / F.sum("Trips").over(place)
    return (cells.withColumns({"RevenuePerTrip": per_trip, "mean": mean})
            .join(pickup_location(wh), "PickupLocationKey")
            .select(*schemas.LOCATION_NAMES, "Hour", "Trips", "Revenue", "RevenuePerTrip",
                    F.try_divide(100 * F.col("RevenuePerTrip"), "mean").alias("PctOfZoneMean"),
                    F.try_divide(F.col("miles") * 60, "minutes").alias("MeanSpeedMph"))
            .orderBy(*schemas.LOCATION_NAMES, "Hour"))


CUBE_ATTRIBUTES = ["FullDate", "TimeBucket", "Borough", "VendorName", "PaymentTypeDesc"]


def trip_cube(wh: Warehouse, period=cal.DEFAULT_PERIOD) -> DataFrame:
    """Trips, revenue and miles per day, part of day, pickup borough, vendor and payment type.

    Every subset of the attributes has its rows; a null attribute means all its values.
    Trips are added up to the finest cells first, so only cells are multiplied by the 32
    subsets, never trips.
    """
    cells = (trips_in_period(wh, period)
             .join(wh.lookup("dim_date").select(F.col("DateKey").alias("PickupDateKey"), "FullDate"), "PickupDateKey")
             .join(wh.lookup("dim_time_of_day").select(F.col("TimeKey").alias("PickupTimeKey"), "TimeBucket"), "PickupTimeKey")
             .join(pickup_location(wh, ["Borough"]), "PickupLocationKey")
             .join(wh.lookup("dim_vendor").select("VendorKey", "VendorName"), "VendorKey")
             .join(wh.lookup("dim_payment_type"), "PaymentTypeKey")
             .groupBy(*CUBE_ATTRIBUTES)
             .agg(F.count(F.lit(1)).alias("Trips"), total("TotalAmount", "decimal(20,2)").alias("Revenue"),
                  total("TripDistance", "decimal(20,3)").alias("Miles")))
    return cells.cube(*CUBE_ATTRIBUTES).agg(
        F.sum("Trips").alias("Trips"), F.sum("Revenue").cast("decimal(20,2)").alias("Revenue"),
        F.sum("Miles").cast("decimal(20,3)").alias("Miles"))


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    """Rejected prepared trips per rejection reason, to watch the feed's quality."""
    return quarantine.groupBy("reason").agg(F.count(F.lit(1)).alias("rows")).orderBy("reason")


def run_sql(wh: Warehouse, text: str, **params) -> DataFrame:
    """Runs a user's own SQL over the warehouse tables, with named ``:parameters``."""
    wh.register_views()
    return wh.spark.sql(text, args=params or None)


# Saved questions that ``run_saved_query`` accepts by name.
SAVED_QUERIES = {
    "daily_revenue": daily_revenue,
    "busiest_hours": busiest_hours,
    "airport_weekend_profile": airport_weekend_profile,
    "payment_mix": payment_mix,
    "revenue_pareto": revenue_pareto,
    "top_cells": top_cells,
    "drill_through": drill_through,
    "reconcile_facts": reconcile_facts,
    "half_month_change": half_month_change,
}


def run_saved_query(wh: Warehouse, name_or_sql: str, **params) -> DataFrame:
    """Runs a saved question by name with keyword arguments, or else SQL text."""
    if name_or_sql in SAVED_QUERIES:
        return SAVED_QUERIES[name_or_sql](wh, **params)
    return run_sql(wh, name_or_sql, **params)
