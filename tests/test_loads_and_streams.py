"""CSV export round trip, file streams, snapshot merges and incremental loads."""

from __future__ import annotations

from pyspark.sql import functions as F
from rows import text_rows, trip

from fareway import jobs, schemas
from fareway.operators import facts, quality
from fareway.operators.staging import stage_trips
from fareway.plans import snapshot
from fareway.plans import warehouse as wh_plan
from fareway.plans.incremental import incremental_warehouse_load
from fareway.sources import tables
from fareway.sources.store import WarehouseStore
from fareway.streaming import streams

NO_ID = [c for c in schemas.STAGE_COLUMNS if c != "StgTripId"]


def test_stage_stream_equals_batch_staging(spark, sf001):
    streamed = jobs.stream_stage_trips(spark, sf001)
    batch = jobs.stage_trips(spark, sf001)
    assert streamed.select(*NO_ID).exceptAll(batch.select(*NO_ID)).count() == 0
    assert streamed.count() == batch.count() == streamed.select("StgTripId").distinct().count()
    again = jobs.stream_stage_trips(spark, sf001)
    assert again.count() == batch.count()


def test_snapshot_merge_equals_full_build_and_is_idempotent(spark, sf0001, scratch_dir):
    rows = tables.read_processed(spark, jobs.processed_path(sf0001))
    index = F.col("source_row_id").bitwiseAND(F.lit((1 << tables.ROW_INDEX_BITS) - 1))
    first, second = rows.filter(index < 150), rows.filter(index >= 150)
    store = snapshot.natural_snapshot_store(spark, f"{scratch_dir}/snap")
    snapshot.merge_daily_zone_vendor(store, stage_trips(first), "a")
    merged = snapshot.merge_daily_zone_vendor(store, stage_trips(second), "b")
    again = snapshot.merge_daily_zone_vendor(store, stage_trips(second), "b")
    full = facts.natural_daily_snapshot(stage_trips(rows))
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0
    assert again.count() == full.count()


def test_incremental_load_matches_a_full_build(spark, sf0001, scratch_dir):
    rows = tables.read_processed(spark, jobs.processed_path(sf0001))
    index = F.col("source_row_id").bitwiseAND(F.lit((1 << tables.ROW_INDEX_BITS) - 1))
    store = WarehouseStore(spark, f"{scratch_dir}/wh")
    base = wh_plan.build_warehouse(spark, rows.filter(index < 200), store, run_checks=False)
    vendors_before = {r.VendorName: r.VendorKey for r in base.table("dim_vendor").collect()}
    grown = incremental_warehouse_load(spark, store, base, rows.filter(index >= 200), "b")
    same = incremental_warehouse_load(spark, store, grown, rows.filter(index >= 200), "b")
    full = wh_plan.build_warehouse(spark, rows, WarehouseStore(spark, f"{scratch_dir}/full"), run_checks=False)
    for name in schemas.WAREHOUSE_TABLES:
        assert grown.rows[name] == full.rows[name], name
        assert grown.table(name).count() == full.rows[name], name
    assert same.build_id == grown.build_id
    vendors_after = {r.VendorName: r.VendorKey for r in grown.table("dim_vendor").collect()}
    assert all(vendors_after[k] == v for k, v in vendors_before.items())
    natural = grown.table("fact_daily_zone_vendor").join(
        grown.table("dim_vendor"), "VendorKey").select("DateKey", "VendorName", "TripsCount", "MaxSimultaneousTrips")
    expected = full.table("fact_daily_zone_vendor").join(
        full.table("dim_vendor"), "VendorKey").select("DateKey", "VendorName", "TripsCount", "MaxSimultaneousTrips")
    assert natural.exceptAll(expected).count() == 0
    tabs = wh_plan.warehouse_tables(grown)

    assert {r.orphans for r in quality.check_foreign_keys(tabs).collect()} == {0}
    assert {r.duplicates for r in quality.check_unique_keys(tabs).collect()} == {0}


def test_prepare_stream_rejects_other_schemas_and_resumes(spark, sf0001, scratch_dir):
    trips = tables.read_trips(spark, jobs.trips_path(sf0001))
    inbox = f"{scratch_dir}/inbox"
    trips.coalesce(1).write.parquet(f"{inbox}/good")
    trips.withColumn("vendor_id", F.col("vendor_id").cast("bigint")).coalesce(1).write.parquet(f"{inbox}/bad")
    zones = tables.read_zones(spark, jobs.zones_path(sf0001))
    root = f"{scratch_dir}/stream"

    streams.start_prepare_stream(spark, f"{inbox}/*/*.parquet", zones, root).awaitTermination()
    prepared = streams.read_stream_table(spark, root, "prepared")
    assert prepared.count() == jobs.prepare_trips(spark, sf0001).count()
    bad = streams.read_stream_table(spark, root, "rejected_files").collect()
    assert len(bad) == 1 and "/bad/" in bad[0].path and "vendor_id:bigint" in bad[0].found_schema
    streams.start_prepare_stream(spark, f"{inbox}/*/*.parquet", zones, root).awaitTermination()
    assert streams.read_stream_table(spark, root, "prepared").count() == prepared.count()


def test_streams_read_new_files_only_and_replace_old_rows(spark, scratch_dir):
    glob, root = f"{scratch_dir}/processed_trips*.parquet", f"{scratch_dir}/stream"
    store = snapshot.natural_snapshot_store(spark, f"{scratch_dir}/snapshot")
    morning, late = trip("2026-03-02 08:00:00", "2026-03-02 08:30:00"), trip("2026-03-05 08:10:00", "2026-03-05 08:20:00")

    n_read = [0]

    def run() -> tuple[list, int]:
        """Trips and peak per day after a run, and how many files it read."""
        streams.start_daily_snapshot_stream(spark, glob, store, root).awaitTermination()
        n_read.append(spark.read.parquet(f"{root}/files").count())
        cells = [(r.DateKey, r.TripsCount, r.MaxSimultaneousTrips) for r in store.snapshot().orderBy("DateKey").collect()]
        return cells, n_read[-1] - n_read[-2]

    def put_file(name: str, *rows: dict) -> None:
        """A single file of its own name, written over the earlier one."""
        text_rows(spark, *rows).toPandas().to_parquet(f"{scratch_dir}/{name}", index=False)

    put_file("processed_trips_1.parquet", morning, morning, late)
    assert run() == ([(20260302, 2, 2), (20260305, 1, 1)], 1)
    assert run() == ([(20260302, 2, 2), (20260305, 1, 1)], 0)
    put_file("processed_trips_2.parquet", morning, {"pickup_datetime": "junk"})
    assert run() == ([(20260302, 3, 3), (20260305, 1, 1)], 1)
    put_file("processed_trips_1.parquet", morning)
    assert run() == ([(20260302, 2, 2)], 1)
    assert streams.read_stream_table(spark, root, "stg_trip").count() == 2
    assert streams.read_stream_table(spark, root, "quarantine_trip").count() == 1
    put_file("processed_trips_2.parquet", {"pickup_datetime": "junk"})
    assert run() == ([(20260302, 1, 1)], 1)


def test_incremental_load_keeps_keys_and_raises_flags(spark, scratch_dir):
    store = WarehouseStore(spark, f"{scratch_dir}/flags")
    base = wh_plan.build_warehouse(spark, text_rows(spark, trip("2026-03-02 08:00:00", "2026-03-02 08:10:00",
                                                                 pu_zone="Oriel Ridge")), store, run_checks=False)
    before = {r.Zone: r for r in base.table("dim_location").collect()}
    assert before["Oriel Ridge"].IsAirport == 0
    batch = text_rows(spark, trip("2026-03-05 08:00:00", "2026-03-05 08:10:00", pu_zone="Oriel Ridge",
                                  airport_fee="1.75", vendor_id="Helix"))
    grown = incremental_warehouse_load(spark, store, base, batch, "b1")
    after = {r.Zone: r for r in grown.table("dim_location").collect()}
    assert after["Oriel Ridge"].LocationKey == before["Oriel Ridge"].LocationKey
    assert after["Oriel Ridge"].IsAirport == 1
    vendors = {r.VendorName: r.VendorKey for r in grown.table("dim_vendor").collect()}
    assert vendors["Helix"] > vendors["Curb Mobility, LLC"]
    days = [r.DateKey for r in grown.table("dim_date").orderBy("DateKey").collect()]
    assert days == [20260302, 20260303, 20260304, 20260305]
    assert grown.table("fact_trip").select("FactTripKey").distinct().count() == 2
    assert grown.table("fact_daily_zone_vendor").count() == 2


def test_monthly_refresh_publishes_checks_and_reports(spark, sf0001):
    summary = {r.table_name: r.row_count for r in jobs.refresh_warehouse(spark, sf0001).collect()}
    prepared = jobs.prepare_trips(spark, sf0001).count()
    assert summary["audit:prepared"] == summary["audit:text_rows"] == prepared
    assert summary["stg_trip"] + summary["quarantine_trip"] == prepared
    assert summary["audit:staged"] == summary["stg_trip"] == summary["fact_trip"]
    for name in ["check_foreign_keys", "check_unique_keys", "q_daily_revenue", "q_reconcile_facts",
                 "report_kpis", "report_payment_split", "report_concentration_curve"]:
        assert name in summary, name
    assert summary["check_foreign_keys"] == 14 and summary["report_kpis"] == 1
