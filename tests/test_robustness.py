"""Inputs and interruptions that once lost rows: odd paths, half-written merges, wide numbers, bad builds."""

from __future__ import annotations

from pyspark.sql import functions as F
from rows import text_rows

from fareway import jobs, schemas
from fareway.operators import dimensions, quality
from fareway.operators.staging import stage_trips
from fareway.plans import queries, snapshot
from fareway.plans import warehouse as wh_plan
from fareway.plans.incremental import incremental_warehouse_load
from fareway.sources import tables
from fareway.sources.store import WarehouseStore


def test_paths_that_need_encoding_keep_all_rows(spark, scratch_dir):
    path = f"{scratch_dir}/données de mars/processed_trips.parquet"
    text_rows(spark, {}, {"total_amount": "9.00"}).repartition(2).write.parquet(path)
    assert tables.read_processed(spark, path).select("source_row_id").distinct().count() == 2


def test_half_written_merge_is_computed_again(spark, scratch_dir):
    store = snapshot.natural_snapshot_store(spark, scratch_dir)
    staged = stage_trips(text_rows(spark, {}, {"pu_zone": "Mill Row"}), id_col=None)
    whole = snapshot.merge_daily_zone_vendor(snapshot.natural_snapshot_store(spark, f"{scratch_dir}/other"), staged, "a")
    # What a merge leaves behind that was stopped while it wrote its pending tables.
    for part in ("snapshot", "minutes"):
        spark.read.parquet(f"{scratch_dir}/other/_pending/batch_id=a/{part}").limit(1).write.parquet(
            f"{scratch_dir}/_pending/batch_id=a/{part}")
    assert snapshot.merge_daily_zone_vendor(store, staged, "a").count() == whole.count() == 2


def test_load_after_a_build_whose_only_id_is_zero(spark, scratch_dir):
    store = WarehouseStore(spark, scratch_dir)
    first = text_rows(spark, {}).withColumn("source_row_id", F.lit(0).cast("bigint"))
    wh = wh_plan.build_warehouse(spark, first, store, run_checks=False)
    wh = incremental_warehouse_load(spark, store, wh, first, "again")
    assert sorted(r.FactTripKey for r in wh.table("fact_trip").collect()) == [0, 1]


def test_numbers_too_wide_for_their_column(spark, scratch_dir):
    rows = text_rows(spark, {"fare_amount": "123456789.00"},
                     {"pickup_datetime": "2026-03-03 08:00:00", "dropoff_datetime": "2026-03-03 08:09:00", "total_amount": "0.01"},
                     {"pickup_datetime": "2026-03-20 08:00:00", "dropoff_datetime": "2026-03-20 08:09:00", "total_amount": "99999.00"},
                     {"pickup_datetime": "2026-03-20 08:00:00", "dropoff_datetime": "2026-03-20 08:09:00", "total_amount": "99999.00"})
    wh = wh_plan.build_warehouse(spark, rows.where("fare_amount like '123%' or total_amount != '12.50'"), WarehouseStore(spark, scratch_dir))
    daily = wh.table("fact_daily_zone_vendor").where("DateKey = 20260302").first()
    assert daily.TotalFareAmount == 0
    found = {(r.table_name, r.column_name, r.rule) for r in quality.check_column_limits(wh_plan.warehouse_tables(wh)).collect()}
    assert ("fact_trip", "FareAmount", "range") in found
    assert queries.half_month_change(wh).count() == 1


def test_build_with_a_duplicate_key_is_not_published(spark, scratch_dir, monkeypatch):
    store = WarehouseStore(spark, scratch_dir)
    good = wh_plan.build_warehouse(spark, text_rows(spark, {}), store, require_valid=True)
    assert good.published
    build = dimensions.build_dimensions

    def doubled(stg):
        dims = build(stg)
        return {**dims, "dim_vendor": dims["dim_vendor"].union(dims["dim_vendor"])}

    monkeypatch.setattr(dimensions, "build_dimensions", doubled)
    assert not wh_plan.build_warehouse(spark, text_rows(spark, {}, {}), store, require_valid=True).published
    assert store.latest().build_id == good.build_id


def test_schema_check_reads_every_file(spark, sf0001, scratch_dir):
    trips = tables.read_trips(spark, jobs.trips_path(sf0001)).limit(5)
    trips.coalesce(1).write.parquet(f"{scratch_dir}/t")
    trips.withColumn("vendor_id", F.lit("x")).withColumn("note", F.lit(1)).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/t")
    status = {r.column_name: r.status for r in tables.validate_trip_schema(spark.read.parquet(f"{scratch_dir}/t")).collect()}
    assert status.pop("vendor_id") == "type_differs" and status.pop("note") == "unexpected"
    assert set(status.values()) == {"ok"} and len(status) == len(schemas.RAW_TRIP_FIELDS) - 1
