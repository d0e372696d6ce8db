"""Warehouse build, queries, reports and checks: edge cases, invariants and plans."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from rows import text_rows, trip

from fareway import jobs, schemas
from fareway.operators import quality
from fareway.plans import queries, reports
from fareway.plans import warehouse as wh_plan
from fareway.sources import tables as src
from fareway.sources.store import Warehouse, WarehouseStore

MARCH = ("2026-03-01", "2026-04-01")
APRIL = ("2026-04-01", "2026-05-01")
MAY = ("2026-05-01", "2026-06-01")
JUNE = ("2026-06-01", "2026-07-01")


def _money(total: str) -> dict:
    return {"total_amount": total, "fare_amount": total, "tip_amount": "0.00", "mta_tax": "0.00",
            "improvement_surcharge": "0.00"}


@pytest.fixture(scope="module")
def small_wh(spark, tmp_path_factory):
    """A warehouse over hand-made trips (made up for the tests), one case per month."""
    rows = []
    for i, (zone, total) in enumerate([("Z1", "50.00"), ("Z2", "20.00"), ("Z3", "20.00"), ("Z4", "10.00")]):
        rows.append(trip(f"2026-03-0{i + 1} 10:00:00", f"2026-03-0{i + 1} 10:20:00", pu_zone=zone, **_money(total)))
    for zone, total in [("Z5", "80.00"), ("Z6", "20.00")]:
        rows.append(trip("2026-04-03 10:00:00", "2026-04-03 10:20:00", pu_zone=zone, **_money(total)))
    rows.append(trip("2026-05-20 10:00:00", "2026-05-20 10:20:00", pu_borough="B1", **_money("30.00")))
    rows.append(trip("2026-05-02 10:00:00", "2026-05-02 10:20:00", pu_borough="B2", **_money("10.00")))
    rows.append(trip("2026-05-03 10:00:00", "2026-05-03 10:20:00", pu_borough="B2", **_money("-10.00")))
    rows.append(trip("2026-05-25 10:00:00", "2026-05-25 10:20:00", pu_borough="B2", **_money("5.00")))
    rows.append(trip("2026-06-05 10:00:00", "2026-06-05 10:20:00", pu_zone="Z7", **_money("40.00")))
    rows.append(trip("2026-06-04 10:00:00", "2026-06-04 10:20:00", pu_zone="Z8", **_money("40.00")))
    rows.append(trip("2026-06-04 11:00:00", "2026-06-04 11:20:00", pu_zone="Z9", **_money("40.00")))
    store = WarehouseStore(spark, str(tmp_path_factory.mktemp("wh")))
    return wh_plan.build_warehouse(spark, text_rows(spark, *rows), store)


def test_pareto_excludes_the_crossing_zone(small_wh):
    got = queries.revenue_pareto(small_wh, MARCH).collect()
    assert [(r.Zone, r.CumSharePct) for r in got] == [("Z1", Decimal("50.00")), ("Z2", Decimal("70.00"))]
    assert queries.revenue_pareto(small_wh, APRIL).count() == 0
    curve = reports.concentration_curve(queries.revenue_pareto(small_wh, MARCH)).collect()
    assert [(r.Position, r.Zone) for r in curve] == [(1, "Z1"), (2, "Z2")]


def test_half_month_nulls(small_wh):
    got = {r.Borough: r for r in queries.half_month_change(small_wh, MAY).collect()}
    assert got["B1"].Rev_H1 is None and got["B1"].Diff_Rev is None and got["B1"].PctChange_H2_vs_H1 is None
    assert got["B2"].Rev_H1 == Decimal("0.00") and got["B2"].Diff_Rev == Decimal("5.00")
    assert got["B2"].PctChange_H2_vs_H1 is None


def test_top_cells_ties_go_to_the_earlier_day_then_names(small_wh):
    got = queries.top_cells(small_wh, JUNE, k=2).collect()
    assert [(r.PickupDateKey, r.Zone) for r in got] == [(20260604, "Z8"), (20260604, "Z9")]
    assert queries.top_cells(small_wh, JUNE, k=10).count() == 3


def test_drill_through_and_daily_revenue_total_row(small_wh):
    top = queries.top_cells(small_wh, MARCH, k=1).first()
    trips = queries.drill_through(small_wh, top.PickupDateKey, top.PickupLocationKey).collect()
    assert [t.TotalAmount for t in trips] == [Decimal("50.00")]
    daily = queries.daily_revenue(small_wh, MARCH).collect()
    assert daily[0].FullDate is None and daily[0].Trips == 4 and daily[0].Revenue == Decimal("100.00")
    assert sum(r.Revenue for r in daily[1:]) == daily[0].Revenue
    assert queries.daily_revenue(small_wh, ("2030-01-01", "2030-02-01")).count() == 0
    kpis = reports.kpis(queries.daily_revenue(small_wh, ("2030-01-01", "2030-02-01"))).first()
    assert (kpis.Trips, kpis.Revenue, kpis.RevenuePerTrip) == (0, Decimal("0.00"), None)


def test_payment_split_falls_back_to_the_busiest_borough(small_wh):
    got = reports.payment_split(queries.payment_mix(small_wh, MARCH), "Nowhere").collect()
    assert [(r.Borough, r.Payment, r.Trips, r.SharePct) for r in got] == [
        ("Harborside", "Cash", 0, Decimal("0.0")), ("Harborside", "Card", 4, Decimal("100.0"))]


def test_clean_build_passes_every_check(small_wh):
    tables = wh_plan.warehouse_tables(small_wh)
    assert {r.orphans for r in quality.check_foreign_keys(tables, small_wh.rows).collect()} == {0}
    keys = quality.check_unique_keys(tables).collect()
    assert len(keys) == 19 and {r.duplicates for r in keys} == {0}
    assert quality.check_column_limits(tables).count() == 0
    summary = {r.table_name: r.row_count for r in wh_plan.build_summary(small_wh).collect()}
    assert summary["stg_trip"] == summary["fact_trip"] == 13
    assert summary["dim_time_of_day"] == 1440 and summary["dim_passenger_group"] == 5
    rec = queries.reconcile_facts(small_wh, MARCH).first()
    assert rec.ComparedCells == 4 and rec.CellsWithAnyDifference == 0


def test_corruption_is_reported(spark, small_wh, scratch_dir):
    tables = wh_plan.warehouse_tables(small_wh)
    first_key = tables["fact_trip"].agg(F.min("FactTripKey")).first()[0]
    bad_fact = tables["fact_trip"].withColumn(
        "VendorKey", F.when(F.col("FactTripKey") == F.lit(first_key), F.lit(999)).otherwise(F.col("VendorKey")))
    bad_vendor = tables["dim_vendor"].unionByName(tables["dim_vendor"].withColumn("VendorName", F.lit("x" * 101)))
    broken = {**tables, "fact_trip": bad_fact, "dim_vendor": bad_vendor}
    orphans = {r.constraint_name: r.orphans for r in quality.check_foreign_keys(broken).collect()}
    assert orphans["fact_trip.VendorKey"] == 1 and sum(orphans.values()) == 1
    dups = {r.key_name: r.duplicates for r in quality.check_unique_keys(broken).collect()}
    assert dups["dim_vendor(VendorKey)"] == 1 and dups["dim_vendor(VendorName)"] == 0
    limits = {(r.table_name, r.column_name, r.rule): r.violations
              for r in quality.check_column_limits(broken).collect()}
    assert limits == {("dim_vendor", "VendorName", "width"): 1}


def test_reconcile_counts_each_kind_of_difference(spark, small_wh, scratch_dir):
    daily = small_wh.table("fact_daily_zone_vendor").filter(F.col("DateKey") < 20260400).orderBy("DateKey").collect()
    assert len(daily) == 4
    removed, count_changed, total_changed = daily[0].DateKey, daily[1].DateKey, daily[2].DateKey
    d = small_wh.table("fact_daily_zone_vendor")
    changed = (d.filter(F.col("DateKey") != removed)
               .withColumn("TripsCount", F.when(F.col("DateKey") == count_changed, F.col("TripsCount") + 1)
                           .otherwise(F.col("TripsCount")))
               .withColumn("TotalTotalAmount",
                           F.when(F.col("DateKey") == total_changed, F.col("TotalTotalAmount") + 1)
                           .otherwise(F.col("TotalTotalAmount")).cast("decimal(14,2)")))
    added = d.filter(F.col("DateKey") == daily[3].DateKey).withColumn("DateKey", F.lit(20260331))
    path = f"{scratch_dir}/daily"
    changed.unionByName(added.select(*changed.columns)).write.parquet(path)
    broken = Warehouse(spark, "broken", {**small_wh.paths, "fact_daily_zone_vendor": [path]}, small_wh.rows)
    rec = queries.reconcile_facts(broken, MARCH).first()
    assert (rec.MissingInDailyFact, rec.MissingInFactTrip) == (1, 1)
    assert (rec.CellsWithTripDifference, rec.CellsWithTotalDifference, rec.CellsWithAnyDifference) == (3, 3, 4)
    assert queries.reconcile_cells_detail(broken, MARCH).count() == 4


def test_invariants_over_the_tables(spark, sf001):
    wh = jobs.warehouse_for(spark, sf001)
    assert wh.rows["fact_trip"] == wh.rows["stg_trip"] == wh.table("fact_trip").count()
    daily = queries.daily_revenue(wh).collect()
    total = daily[0]
    assert total.FullDate is None and total.Revenue == sum(r.Revenue for r in daily[1:])
    assert total.Trips == sum(r.Trips_Total for r in queries.payment_mix(wh).collect())
    halves = queries.half_month_change(wh).collect()
    assert sum((r.Rev_H1 or 0) + (r.Rev_H2 or 0) for r in halves) == total.Revenue
    snap = wh.table("fact_daily_zone_vendor").agg(F.sum("TripsCount")).first()[0]
    assert snap == wh.rows["fact_trip"]
    star = jobs.trip_star_view(spark, sf001)
    assert star.count() == wh.rows["fact_trip"]
    stg = wh.table("stg_trip").select(F.col("StgTripId").alias("FactTripKey"), *schemas.PU_NAMES, "VendorName")
    assert star.select("FactTripKey", *schemas.PU_NAMES, "VendorName").exceptAll(stg).count() == 0
    assert wh_plan.build_summary(jobs.warehouse_for(spark, sf001)).count() == 11


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_broadcast_prune_and_stay_in_the_jvm(spark, sf001):
    wh = jobs.warehouse_for(spark, sf001)
    fact_plan = _plan(jobs.fact_trip(spark, sf001))
    assert "BroadcastHashJoin" in fact_plan and "SortMergeJoin" not in fact_plan
    q1 = _plan(queries.daily_revenue(wh))
    assert "PartitionFilters: [isnotnull(PickupDateKey" in q1 and "BroadcastHashJoin" in q1
    q7 = _plan(queries.drill_through(wh, 20260315, 1))
    assert "PartitionFilters" in q7 and "PickupLocationKey" in q7
    for df in [jobs.prepare_trips(spark, sf001), jobs.stage_trips(spark, sf001), queries.revenue_pareto(wh),
               jobs.fact_daily_zone_vendor(spark, sf001)]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_rebuild_gives_the_same_tables(spark, sf0001, scratch_dir):
    processed = src.read_processed(spark, jobs.processed_path(sf0001))
    a = wh_plan.build_warehouse(spark, processed, WarehouseStore(spark, f"{scratch_dir}/a"), run_checks=False)
    b = wh_plan.build_warehouse(spark, processed.repartition(3), WarehouseStore(spark, f"{scratch_dir}/b"),
                                run_checks=False)
    for name in schemas.WAREHOUSE_TABLES:
        ta, tb = a.table(name), b.table(name).select(*a.table(name).columns)
        assert ta.exceptAll(tb).count() == 0 and tb.exceptAll(ta).count() == 0, name


def test_zone_lookup_from_quoted_csv(spark, scratch_dir):
    path = f"{scratch_dir}/zones.csv"
    # A made-up lookup with a quoted name holding a comma.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('"LocationID","Borough","Zone","service_zone"\n1,"Kingsmere","Oriel Ridge, North","Outer Zone"\n'
                 '2,"Unknown","N/A","N/A"\n')
    got = src.read_zones(spark, path).orderBy("location_id").collect()
    assert [tuple(r) for r in got] == [(1, "Kingsmere", "Oriel Ridge, North", "Outer Zone"), (2, "Unknown", "N/A", "N/A")]


def test_wide_staging_rows_run_compiled_in_any_session(spark, scratch_dir):
    limit = "spark.sql.codegen.hugeMethodLimit"
    found = {}

    class Watched(WarehouseStore):
        def write(self, build_id, name, df, **layout):
            found[name] = self.spark.conf.get(limit)
            return super().write(build_id, name, df, **layout)

    before = spark.conf.get(limit)
    spark.conf.set(limit, "65535")
    try:
        wh_plan.build_warehouse(spark, text_rows(spark, trip("2026-03-01 10:00:00", "2026-03-01 10:20:00")), Watched(spark, scratch_dir))
        assert (found["stg_trip"], spark.conf.get(limit)) == ("8000", "65535")
    finally:
        spark.conf.set(limit, before)
