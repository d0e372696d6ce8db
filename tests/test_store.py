"""What readers see of the warehouse while builds are refused, continued, overtaken or replaced.

All trips are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from rows import text_rows, trip

from fareway import jobs, schemas
from fareway.operators import dimensions, quality
from fareway.plans import warehouse as wh_plan
from fareway.plans.incremental import incremental_warehouse_load, period_changes, reload_warehouse_period
from fareway.sources import store as store_module
from fareway.sources.store import StaleBuildError, WarehouseStore, day_of, open_warehouse

MARCH = ("2026-03-01", "2026-04-01")


def day(d: str, hour: int = 8, **fields) -> dict:
    return trip(f"2026-{d} {hour:02}:00:00", f"2026-{d} {hour:02}:30:00", **fields)


def natural_facts(wh) -> list[list]:
    """The rows of both facts with names instead of surrogate keys."""
    out = []
    for name, roles in (("fact_trip", ["Pickup", "Dropoff"]), ("fact_daily_zone_vendor", ["Pickup"])):
        fact = wh.table(name).drop("FactTripKey", "RateCodeKey", "PaymentTypeKey", "TripCharacteristicsKey", "PassengerGroupKey")
        for role in roles:
            zones = wh.table("dim_location").select(F.col("LocationKey").alias(f"{role}LocationKey"), F.col("Zone").alias(role))
            fact = fact.join(zones, f"{role}LocationKey").drop(f"{role}LocationKey")
        fact = fact.join(wh.table("dim_vendor").select("VendorKey", "VendorName"), "VendorKey").drop("VendorKey")
        out.append(sorted(map(str, fact.select(*sorted(fact.columns)).collect())))
    return out


def test_period_is_replaced_and_other_days_keep_their_files(spark, scratch_dir):
    rows = [day("02-27"), day("03-02"), day("03-02"), day("03-02", 9, pu_zone="Mill Row"), day("03-05", vendor_id="Helix"), day("04-01")]
    corrected = [day("03-02"), day("03-02", 8, pu_zone="New Quay"), day("03-09"), day("04-01", 11), {"pickup_datetime": "junk"}]
    store = WarehouseStore(spark, f"{scratch_dir}/wh")
    before = wh_plan.build_warehouse(spark, text_rows(spark, *rows), store, run_checks=False)
    before = incremental_warehouse_load(spark, store, before, text_rows(spark, day("03-05", 8), day("02-27", 8)), "late")
    after = reload_warehouse_period(store, before, text_rows(spark, *corrected), MARCH)
    held = [day("02-27"), day("02-27", 8), *corrected[:3], day("04-01")]
    fresh = wh_plan.build_warehouse(spark, text_rows(spark, *held), WarehouseStore(spark, f"{scratch_dir}/fresh"), run_checks=False)
    assert natural_facts(after) == natural_facts(fresh)
    for name in ("stg_trip", "fact_trip", "fact_daily_zone_vendor"):
        outside = [p for p in before.paths[name] if not 20260301 <= day_of(p) < 20260401]
        assert set(outside) == {p for p in after.paths[name] if not 20260301 <= day_of(p) < 20260401}
        assert after.rows[name] == after.table(name).count() == fresh.rows[name]
    keys = {r.Zone: r.LocationKey for r in before.table("dim_location").collect()}
    assert keys.items() <= {r.Zone: r.LocationKey for r in after.table("dim_location").collect()}.items()
    tables = wh_plan.warehouse_tables(after)
    assert {r.orphans for r in quality.check_foreign_keys(tables).collect()} == {0}
    assert {r.duplicates for r in quality.check_unique_keys(tables).collect()} == {0}
    changes = {str(r.PickupDate)[5:]: (r.Reloaded, r.TripsBefore, r.TripsAfter) for r in period_changes(before, after, MARCH).collect()}
    assert changes == {"02-27": (False, 2, 2), "03-02": (True, 3, 2), "03-05": (True, 2, 0), "03-09": (True, 0, 1), "04-01": (False, 1, 1)}
    again = reload_warehouse_period(store, after, text_rows(spark, *corrected), MARCH)
    assert natural_facts(again) == natural_facts(after)
    # A later batch still finds the right peaks for days that were reloaded.
    grown = incremental_warehouse_load(spark, store, again, text_rows(spark, day("03-02")), "later")
    fresh = wh_plan.build_warehouse(spark, text_rows(spark, *held, day("03-02")), WarehouseStore(spark, f"{scratch_dir}/more"), run_checks=False)
    assert natural_facts(grown) == natural_facts(fresh)
    emptied = reload_warehouse_period(store, grown, text_rows(spark, day("04-01")), MARCH)
    assert {r.PickupDateKey for r in emptied.table("fact_trip").collect()} == {20260227, 20260401}


def test_overtaken_load_is_not_published(spark, scratch_dir):
    store = WarehouseStore(spark, scratch_dir)
    base = wh_plan.build_warehouse(spark, text_rows(spark, day("03-02")), store, run_checks=False)
    grown = incremental_warehouse_load(spark, store, base, text_rows(spark, day("03-03")), "a")
    with pytest.raises(StaleBuildError):
        incremental_warehouse_load(spark, store, base, text_rows(spark, day("03-04")), "b")
    assert store.latest().build_id == grown.build_id


def test_open_warehouse_after_a_restart(spark, scratch_dir, monkeypatch):
    assert open_warehouse(spark, scratch_dir) is None
    store = WarehouseStore(spark, scratch_dir)
    base = wh_plan.build_warehouse(spark, text_rows(spark, day("03-02")), store, run_checks=False)
    grown = incremental_warehouse_load(spark, store, base, text_rows(spark, day("03-03")), "a")
    # A table derived from the older build must not bring that one back.
    store.attach(base, "cube", spark.range(3))
    store.attach(grown, "cube", spark.range(5))
    monkeypatch.setattr(store_module, "_LATEST", {})
    opened = open_warehouse(spark.newSession(), scratch_dir)
    assert opened.build_id == grown.build_id and opened.rows["cube"] == opened.table("cube").count() == 5
    assert opened.spark.sql("SELECT count(*) FROM fact_trip").first()[0] == 2


def test_refused_files_never_answer(spark, scratch_dir, monkeypatch):
    path = jobs.processed_path(scratch_dir)
    text_rows(spark, day("03-02")).write.parquet(path)
    assert jobs.fact_trip(spark, scratch_dir).count() == 1
    build = dimensions.build_dimensions

    def doubled(stg):
        dims = build(stg)
        return {**dims, "dim_vendor": dims["dim_vendor"].union(dims["dim_vendor"])}

    monkeypatch.setattr(dimensions, "build_dimensions", doubled)
    text_rows(spark, day("03-02"), day("03-03")).write.mode("overwrite").parquet(path)
    found = jobs.guarded_warehouse_load(spark, scratch_dir)
    assert found.count() == 33 and {r.published for r in found.collect()} == {False}
    assert {r.constraint_name: r.violations for r in found.where("violations > 0").collect()} == {
        "dim_vendor(VendorKey)": 1, "dim_vendor(VendorName)": 1, "dim_vendor(VendorCode)": 1,
        "fact_trip(FactTripKey)": 2} | {r.constraint_name: r.violations for r in found.where("constraint_name like 'fact_daily%'").collect() if r.violations}
    monkeypatch.undo()
    assert jobs.daily_revenue(spark, scratch_dir).count() == 2  # one day and the total, of the earlier build
    other = f"{scratch_dir}/other"
    text_rows(spark, day("03-02")).write.parquet(jobs.processed_path(other))
    monkeypatch.setattr(dimensions, "build_dimensions", doubled)
    with pytest.raises(RuntimeError):
        jobs.daily_revenue(spark, other)


def test_cube_stays_with_its_build(spark, scratch_dir):
    text_rows(spark, day("03-02"), day("03-03")).write.parquet(jobs.processed_path(scratch_dir))
    wh = jobs.warehouse_for(spark, scratch_dir)
    cube = jobs.trip_cube(spark, scratch_dir)
    assert cube.where("FullDate is null and TimeBucket is null and Borough is null and VendorName is null and PaymentTypeDesc is null").first().Trips == 2
    assert jobs.warehouse_for(spark, scratch_dir).build_id == wh.build_id
    assert wh.table("stg_trip").columns == schemas.STAGE_COLUMNS
