"""Every job whose result does not depend on surrogate keys equals its DuckDB statement."""

from __future__ import annotations

import pytest
from compare import diff

from fareway import jobs
from fareway.plans import duckdb_sql as sql

CASES = {
    "repair_zone_lookup": (jobs.repair_zone_lookup, sql.REPAIRED_ZONES_SQL),
    "drop_missing_passengers": (jobs.drop_missing_passengers, sql.TRIPS_WITH_PASSENGERS_SQL),
    "decode_trip_codes": (jobs.decode_trip_codes, sql.DECODED_TRIPS_SQL),
    "enrich_trip_zones": (jobs.enrich_trip_zones, sql.ENRICHED_TRIPS_SQL),
    "prepare_trips": (jobs.prepare_trips, sql.PREPARED_TRIPS_SQL),
    "distinct_trip_records": (jobs.distinct_trip_records, sql.DISTINCT_TRIPS_SQL),
    "unmatched_location_ids": (jobs.unmatched_location_ids, sql.UNMATCHED_LOCATION_IDS_SQL),
    "location_name_merges": (jobs.location_name_merges, sql.LOCATION_NAME_MERGES_SQL),
    "load_audit": (jobs.load_audit, sql.LOAD_AUDIT_SQL),
    "dim_date": (jobs.dim_date, sql.CALENDAR_SQL),
    "daily_revenue": (jobs.daily_revenue, sql.DAILY_REVENUE_SQL),
    "busiest_hours": (jobs.busiest_hours, sql.BUSIEST_HOURS_SQL),
    "airport_weekend_profile": (jobs.airport_weekend_profile, sql.AIRPORT_WEEKEND_PROFILE_SQL),
    "payment_mix": (jobs.payment_mix, sql.PAYMENT_MIX_SQL),
    "revenue_pareto": (jobs.revenue_pareto, sql.REVENUE_PARETO_SQL),
    "half_month_change": (jobs.half_month_change, sql.HALF_MONTH_CHANGE_SQL),
    "reconcile_facts": (jobs.reconcile_facts, sql.RECONCILE_FACTS_SQL),
    "reconcile_cells_detail": (jobs.reconcile_cells_detail, sql.RECONCILE_CELLS_DETAIL_SQL),
    "report_kpis": (jobs.report_kpis, sql.KPIS_SQL),
    "report_revenue_by_day": (jobs.report_revenue_by_day, sql.REVENUE_BY_DAY_SQL),
    "report_trips_by_hour": (jobs.report_trips_by_hour, sql.TRIPS_BY_HOUR_SQL),
    "report_avg_total_by_hour": (jobs.report_avg_total_by_hour, sql.AVG_TOTAL_BY_HOUR_SQL),
    "report_payment_split": (jobs.report_payment_split, sql.PAYMENT_SPLIT_SQL),
    "report_concentration_curve": (jobs.report_concentration_curve, sql.CONCENTRATION_CURVE_SQL),
    "report_airport_value_matrix": (jobs.report_airport_value_matrix, sql.AIRPORT_VALUE_MATRIX_SQL),
    "report_borough_change": (jobs.report_borough_change, sql.BOROUGH_CHANGE_SQL),
    "stream_daily_zone_vendor": (jobs.stream_daily_zone_vendor, sql.NATURAL_DAILY_SNAPSHOT_SQL),
    "stream_prepare_trips": (jobs.stream_prepare_trips, sql.PREPARED_TRIPS_SQL),
    "borough_flows": (jobs.borough_flows, sql.BOROUGH_FLOWS_SQL),
    "quarantine_summary": (jobs.quarantine_summary, sql.QUARANTINE_SUMMARY_SQL),
    "vendor_day_share": (jobs.vendor_day_share, sql.VENDOR_DAY_SHARE_SQL),
    "zone_flow_balance": (jobs.zone_flow_balance, sql.ZONE_FLOW_BALANCE_SQL),
    "taxi_zone_hourly_profile": (jobs.taxi_zone_hourly_profile, sql.TAXI_ZONE_HOURLY_PROFILE_SQL),
    "trip_cube": (jobs.trip_cube, sql.TRIP_CUBE_SQL),
    "zone_travel_times": (jobs.zone_travel_times, sql.ZONE_TRAVEL_TIMES_SQL),
    "release_anonymous_trips": (jobs.release_anonymous_trips, sql.ANONYMOUS_TRIPS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_at_sf001(spark, sf001, name):
    job, statement = CASES[name]
    assert diff(job(spark, sf001), sf001, statement) == []


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_on_odd_rows(spark, odd, name):
    job, statement = CASES[name]
    assert diff(job(spark, odd), odd, statement) == []
