"""Runnable jobs over a folder of source tables.

Each job takes a SparkSession and the folder holding ``trip_records.parquet``,
``zone_lookup.parquet`` and ``processed_trips.parquet``, and returns the job's result
as a DataFrame. Jobs that answer questions over the warehouse open the newest stored
build of that folder's prepared trips, building and publishing one first when none
matches the current files (see ``sources.store``).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway import schemas
from fareway.functions import calendar as cal
from fareway.operators import audit, dimensions, facts, prepare, quality, sampling
from fareway.plans import fares, forecast, queries, reports, shifts, trip_patterns, views
from fareway.plans import warehouse as wh_plan
from fareway.session import shared_root
from fareway.sources import export, tables
from fareway.sources.store import LOGIC_VERSION, Warehouse, WarehouseStore, source_fingerprint
from fareway.plans.snapshot import natural_snapshot_store
from fareway.streaming import streams

LOG = logging.getLogger(__name__)


def trips_path(source_dir: str) -> str:
    return f"{source_dir.rstrip('/')}/trip_records.parquet"


def zones_path(source_dir: str) -> str:
    return f"{source_dir.rstrip('/')}/zone_lookup.parquet"


def processed_path(source_dir: str) -> str:
    return f"{source_dir.rstrip('/')}/processed_trips.parquet"


def warehouse_for(spark: SparkSession, source_dir: str, rebuild: bool = False) -> Warehouse:
    """The published warehouse built from the folder's prepared trips.

    Reuses the newest build whose input fingerprint matches the current files, so a
    series of questions over unchanged data pays for one build only. Files whose build breaks
    a key constraint are refused; questions are then answered from the folder's last valid
    build, if there is one.
    """
    store = WarehouseStore.shared(spark)
    path = processed_path(source_dir)
    fingerprint = source_fingerprint(spark, [path])
    found = None if rebuild else store.latest(fingerprint)
    if found is not None:
        return found
    if rebuild or not store.has_refused(fingerprint):
        built = _guarded_build(spark, path, store, fingerprint)
        if built.published:
            return built
    last = None if rebuild else store.latest(source=path)
    if last is None:
        raise RuntimeError(f"the warehouse of {path} breaks key constraints and is not published")
    LOG.warning("%s breaks key constraints; build %s answers instead", path, last.build_id)
    return last


def _guarded_build(spark: SparkSession, path: str, store: WarehouseStore, fingerprint: str) -> Warehouse:
    # Staging is written once before anything reads it, so generated row ids do.
    processed = tables.read_processed(spark, path, with_ids=False)
    return wh_plan.build_warehouse(spark, processed, store, fingerprint=fingerprint, require_valid=True, source=path)


# Warehouse build and its tables.

def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full reload from prepared trips; one row per stored table with its row count."""
    return wh_plan.build_summary(warehouse_for(spark, source_dir, rebuild=True))


def stage_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored staging table of the current build."""
    return warehouse_for(spark, source_dir).table("stg_trip")


def quarantine_invalid_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rejected prepared trips with their reasons, stored next to staging."""
    return warehouse_for(spark, source_dir).table("quarantine_trip")


def _stg(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse_for(spark, source_dir).table("stg_trip")


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar of every day from the earliest staged pickup to the latest staged dropoff."""
    return dimensions.dim_date(_stg(spark, source_dir))


def dim_vendor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vendor names seen in staging, with surrogate keys and warehouse vendor codes."""
    return dimensions.dim_vendor(_stg(spark, source_dir))


def dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Locations named by borough, zone and service zone over both trip roles, with flags."""
    return dimensions.dim_location(_stg(spark, source_dir))


def dim_rate_code(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rate labels seen in staging, with surrogate keys."""
    return dimensions.dim_rate_code(_stg(spark, source_dir))


def dim_payment_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment labels seen in staging, with surrogate keys."""
    return dimensions.dim_payment_type(_stg(spark, source_dir))


def dim_trip_characteristics(spark: SparkSession, source_dir: str) -> DataFrame:
    """The combinations of the four trip flags that occur, with surrogate keys."""
    return dimensions.dim_trip_characteristics(_stg(spark, source_dir))


def fact_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """The trip fact joined afresh from the stored staging rows and dimensions."""
    wh = warehouse_for(spark, source_dir)
    dims = {n: wh.table(n) for n in schemas.WAREHOUSE_TABLES if n.startswith("dim_")}
    return facts.fact_trip(wh.table("stg_trip"), dims, wh.rows)


def _fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse_for(spark, source_dir).table("fact_trip")


def daily_zone_vendor_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per pickup day, vendor and pickup location: trips and six summed measures."""
    return facts.daily_zone_vendor_totals(_fact(spark, source_dir))


def open_trips_at_checkpoints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per cell: same-day trips open at 09:00 and at 18:00."""
    return facts.open_trips_at_checkpoints(_fact(spark, source_dir))


def peak_concurrency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per cell: the largest number of the cell's trips open in the same minute."""
    return facts.peak_concurrency(_fact(spark, source_dir))


def open_trips_by_minute(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per cell and event minute: the running count of open trips behind the peak."""
    return facts.open_trips_by_minute(_fact(spark, source_dir))


def fact_daily_zone_vendor(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily zone-vendor snapshot recomputed from the stored trip fact."""
    return facts.fact_daily_zone_vendor(_fact(spark, source_dir))


def _tables(spark: SparkSession, source_dir: str) -> tuple[Warehouse, dict]:
    wh = warehouse_for(spark, source_dir)
    return wh, wh_plan.warehouse_tables(wh)


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphan references of the fourteen fact foreign keys."""
    wh, tabs = _tables(spark, source_dir)
    return quality.check_foreign_keys(tabs, wh.rows)


def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duplicate values of every primary and unique key of the warehouse."""
    return quality.check_unique_keys(_tables(spark, source_dir)[1])


def check_column_limits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values breaking the not-null, width and decimal-range rules of the warehouse."""
    return quality.check_column_limits(_tables(spark, source_dir)[1])


# Analytical questions, with the defaults of the monthly report.

def daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and revenue per pickup day of the month, with the total row first."""
    return queries.daily_revenue(warehouse_for(spark, source_dir))


def busiest_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pickups and mean total per hour for the default pickup borough, busiest first."""
    return queries.busiest_hours(warehouse_for(spark, source_dir))


def airport_weekend_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekend airport trips from 20:00 to 23:59 by weekday name and hour."""
    return queries.airport_weekend_profile(warehouse_for(spark, source_dir))


def payment_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cash, card and all trips per pickup borough of the month."""
    return queries.payment_mix(warehouse_for(spark, source_dir))


def revenue_pareto(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pickup zones making up the first 70% of the month's revenue."""
    return queries.revenue_pareto(warehouse_for(spark, source_dir))


def top_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten (pickup day, pickup location) cells with the most revenue."""
    return queries.top_cells(warehouse_for(spark, source_dir))


def drill_through(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drill-through into the period's top revenue cell (the first row of top_cells)."""
    wh = warehouse_for(spark, source_dir)
    top = queries.top_cells(wh, k=1).select("PickupDateKey", "PickupLocationKey").first()
    if top is None:
        return queries.drill_through(wh, 0, 0).limit(0)
    return queries.drill_through(wh, top.PickupDateKey, top.PickupLocationKey)


def reconcile_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of cells where the trip fact and the daily snapshot disagree."""
    return queries.reconcile_facts(warehouse_for(spark, source_dir))


def reconcile_cells_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cells where the trip fact and the daily snapshot disagree."""
    return queries.reconcile_cells_detail(warehouse_for(spark, source_dir))


def half_month_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per pickup borough in days 1-15 against later days, and the change."""
    return queries.half_month_change(warehouse_for(spark, source_dir))


def borough_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and revenue from each pickup borough to each dropoff borough."""
    return queries.borough_flows(warehouse_for(spark, source_dir))


def vendor_day_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each vendor's trips and revenue per pickup day with its share of the day."""
    return queries.vendor_day_share(warehouse_for(spark, source_dir))


def zone_flow_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many taxis each location gains or loses, hour by hour through the month."""
    return queries.zone_flow_balance(warehouse_for(spark, source_dir))


def taxi_zone_hourly_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, revenue per trip and mean speed of each pickup location by hour of day."""
    return queries.taxi_zone_hourly_profile(warehouse_for(spark, source_dir))


def trip_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """The month's trips with all subtotals, stored with the warehouse on first use."""
    wh = warehouse_for(spark, source_dir)
    if "trip_cube" not in wh.paths:
        wh = WarehouseStore.shared(spark).attach(wh, "trip_cube", queries.trip_cube(wh))
    return wh.table("trip_cube")


def quarantine_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected prepared trips counted per rejection reason."""
    return queries.quarantine_summary(warehouse_for(spark, source_dir).table("quarantine_trip"))


# The SQL a user might save: revenue per vendor and payment label in a key range.
VENDOR_PAYMENT_SQL = """
SELECT v.VendorName, p.PaymentTypeDesc, count(*) AS Trips, sum(f.TotalAmount) AS Revenue
FROM fact_trip f
JOIN dim_vendor v ON f.VendorKey = v.VendorKey
JOIN dim_payment_type p ON f.PaymentTypeKey = p.PaymentTypeKey
WHERE f.PickupDateKey >= :start_key AND f.PickupDateKey < :end_key
GROUP BY v.VendorName, p.PaymentTypeDesc
ORDER BY Revenue DESC, v.VendorName, p.PaymentTypeDesc
"""


def run_saved_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """A user's parameterised SQL over the stored warehouse, for the default month."""
    lo, hi = cal.period_keys(cal.DEFAULT_PERIOD)
    return queries.run_saved_query(warehouse_for(spark, source_dir), VENDOR_PAYMENT_SQL,
                                   start_key=lo, end_key=hi)


# Report datasets.

def report_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline trips, revenue and revenue per trip of the month."""
    return reports.kpis(daily_revenue(spark, source_dir))


def report_revenue_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """The month's daily revenue series for a line chart."""
    return reports.revenue_by_day(daily_revenue(spark, source_dir))


def report_trips_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip counts per pickup hour for the default borough, in clock order."""
    return reports.trips_by_hour(busiest_hours(spark, source_dir))


def report_avg_total_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean trip total per pickup hour for the default borough, in clock order."""
    return reports.avg_total_by_hour(busiest_hours(spark, source_dir))


def report_payment_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cash and card shares of the default borough, else of the busiest borough."""
    return reports.payment_split(payment_mix(spark, source_dir))


def report_concentration_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank, revenue and cumulative share of the Pareto zones."""
    return reports.concentration_curve(revenue_pareto(spark, source_dir))


def report_airport_value_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hour by weekend-day matrix of the mean airport-trip total."""
    return reports.airport_value_matrix(airport_weekend_profile(spark, source_dir))


def report_borough_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Half-month change for the default list of boroughs, largest first."""
    return reports.borough_change(half_month_change(spark, source_dir))


def trip_star_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each trip fact row with the labels of every dimension role it points to."""
    return views.trip_star_view(warehouse_for(spark, source_dir))


# Preparation of raw trip records.

# Trial-load sample size and seed.
SAMPLE_SIZE = 15000
SAMPLE_SEED = 42


def _trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.read_trips(spark, trips_path(source_dir))


def _zones(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.read_zones(spark, zones_path(source_dir))


def repair_zone_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The zone lookup with its two placeholder rows made consistent."""
    return prepare.repair_zone_lookup(_zones(spark, source_dir))


def sample_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """An exact-size seeded sample of the raw trips for a trial load."""
    return sampling.sample_trips(_trips(spark, source_dir), SAMPLE_SIZE, SAMPLE_SEED)


def drop_missing_passengers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw trips that have a passenger count (zero kept)."""
    return prepare.drop_missing_passengers(_trips(spark, source_dir))


def decode_trip_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw trips with code labels and a defaulted store-and-forward flag."""
    return prepare.decode_trip_codes(_trips(spark, source_dir))


def enrich_trip_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw trips with pickup and dropoff names from the repaired lookup."""
    zones = prepare.repair_zone_lookup(_zones(spark, source_dir))
    return prepare.enrich_trip_zones(_trips(spark, source_dir), zones)


def distinct_trip_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw trips without exact repeats."""
    return prepare.distinct_trip_records(_trips(spark, source_dir))


def prepare_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prepared trips from the raw records and the repaired zone lookup (no sample).

    Also writes them as a CSV export in a new folder and logs its path and the rows read,
    sampled, dropped and kept.
    """
    trips, zones = _trips(spark, source_dir), _zones(spark, source_dir)
    watched, counts = audit.observed_preparation(trips)
    path = export.write_prepared_csv(prepare.prepared_trips(watched, zones), _exports(spark))
    LOG.info("prepared trips in %s: %s", path, ", ".join(f"{stage} {n}" for stage, n in counts.get.items()))
    return prepare.prepared_trips(trips, zones)


def _exports(spark: SparkSession) -> str:
    return f"{shared_root(spark)}/fareway/exports"


def export_prepared_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the prepared trips as a CSV export in a new folder and reads it back."""
    prepared = prepare.prepared_trips(_trips(spark, source_dir), _zones(spark, source_dir))
    path, rows = export.export_prepared_csv(prepared, _exports(spark))
    LOG.info("prepared trips in %s", path)
    return rows


def validate_trip_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw trip table's columns and types against the expected twenty."""
    return tables.validate_trip_schema(_trips(spark, source_dir))


def unmatched_location_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per role and location id that the zone lookup does not know."""
    return prepare.unmatched_location_ids(_trips(spark, source_dir), _zones(spark, source_dir))


def location_name_merges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lookup ids whose names coincide and so become one warehouse location."""
    return prepare.location_name_merges(prepare.repair_zone_lookup(_zones(spark, source_dir)))


def load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts read, sampled, dropped, prepared, staged and rejected."""
    processed = tables.read_processed(spark, processed_path(source_dir), with_ids=False)
    return audit.load_audit(_trips(spark, source_dir), processed)


# First day that taxis are planned for.
FORECAST_DAY = dt.date(2026, 3, 25)


def forecast_zone_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected pickups per zone and hour of the coming week, beside the actual ones."""
    return forecast.forecast_zone_demand(_trips(spark, source_dir), _zones(spark, source_dir), FORECAST_DAY)


def zone_travel_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Usual and bad travel time for every pair of zones and part of the day."""
    return trip_patterns.zone_travel_times(_trips(spark, source_dir), _zones(spark, source_dir))


def find_shareable_rides(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per direction between two zones: how many small parties could have shared a taxi."""
    return trip_patterns.find_shareable_rides(_trips(spark, source_dir), _zones(spark, source_dir))


def release_anonymous_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip figures in the finest detail that leaves no group of fewer than ten trips."""
    return trip_patterns.release_anonymous_trips(_trips(spark, source_dir), prepare.repair_zone_lookup(_zones(spark, source_dir)))


def rebuild_taxi_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The month's trips linked into the shifts of single taxis, with the time waited before each."""
    return shifts.rebuild_taxi_shifts(_trips(spark, source_dir))


# First day whose fares are compared with those of earlier trips.
AUDIT_DAY = dt.date(2026, 3, 25)


def audit_fares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each fare of the week from the audit day beside what such a ride used to cost."""
    return fares.audit_fares(_trips(spark, source_dir), AUDIT_DAY)


# Streams over the folder's files.

def _stream_root(spark: SparkSession, kind: str, files: str) -> str:
    """The lasting folder of a kind of stream over these files, below the shared folder."""
    tag = hashlib.sha256(f"{LOGIC_VERSION}|{files}".encode("utf-8")).hexdigest()[:16]
    return f"{shared_root(spark)}/fareway/streams/{kind}-{tag}"


def stream_prepare_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prepares the folder's trip files as a stream, then returns the stored table."""
    glob = f"{source_dir.rstrip('/')}/trip_records*.parquet"
    root = _stream_root(spark, "prepare", glob)
    streams.start_prepare_stream(spark, glob, _zones(spark, source_dir), root).awaitTermination()
    return streams.read_stream_table(spark, root, "prepared").select(*schemas.PREPARED_COLUMNS)


def stream_stage_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stages the folder's prepared text files as a stream; returns the staged rows."""
    glob = f"{source_dir.rstrip('/')}/processed_trips*.parquet"
    root = _stream_root(spark, "stage", glob)
    streams.start_stage_stream(spark, glob, root).awaitTermination()
    return streams.read_stream_table(spark, root, "stg_trip").select(*schemas.STAGE_COLUMNS)


def stream_daily_zone_vendor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keeps the natural-key daily snapshot current from streamed prepared trips."""
    glob = f"{source_dir.rstrip('/')}/processed_trips*.parquet"
    root = _stream_root(spark, "daily", glob)
    store = natural_snapshot_store(spark, f"{root}/snapshot_store")
    streams.start_daily_snapshot_stream(spark, glob, store, root).awaitTermination()
    return store.snapshot()


def guarded_warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads a new build and publishes it only if it keeps every key constraint.

    One row per constraint: constraint_name, violations and whether the build was published.
    """
    path = processed_path(source_dir)
    wh = _guarded_build(spark, path, WarehouseStore.shared(spark), source_fingerprint(spark, [path]))
    checks = {name: wh.table(name) for name in ("check_foreign_keys", "check_unique_keys")}
    return wh_plan.constraint_violations(checks).withColumn("published", F.lit(wh.published))


def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly run end to end, from raw trip records.

    Prepares the raw trips, writes the CSV export in a new folder, rebuilds the
    warehouse from that export, runs the integrity checks, stores every saved question
    and report dataset with the build and publishes it. Returns every stored table of
    the published build with its row count, followed by the load audit.
    """
    raw = _trips(spark, source_dir)
    prepared = prepare.prepared_trips(raw, _zones(spark, source_dir))
    export_path = export.write_prepared_csv(prepared, _exports(spark))
    text = tables.read_processed(spark, export_path, fmt="csv")
    store = WarehouseStore.shared(spark, "monthly")
    wh = wh_plan.build_warehouse(spark, text, store, require_valid=True,
                                 extra=[reports.monthly_questions, reports.monthly_reports])
    if not wh.published:
        raise RuntimeError(f"build {wh.build_id} breaks key constraints and is not published; see its check tables")
    counts = audit.load_audit(raw, text).select(
        F.concat(F.lit("audit:"), F.col("stage")).alias("table_name"), F.col("rows").alias("row_count"))
    return wh_plan.build_summary(wh, all_tables=True).unionByName(counts)
