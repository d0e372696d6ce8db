"""Staging rules on hand-made edge rows, including the rejected-row quarantine."""

from __future__ import annotations

from decimal import Decimal

from rows import text_rows, trip

from fareway.operators.staging import quarantine_invalid_trips, stage_trips


def _staged(spark, *overrides):
    return stage_trips(text_rows(spark, *overrides)).orderBy("PickupDT").collect()


def test_label_cleaning(spark):
    got = _staged(spark,
                  trip("2026-03-02 08:00:00", "2026-03-02 08:10:00", vendor_id=""),
                  trip("2026-03-02 09:00:00", "2026-03-02 09:10:00", vendor_id="  "),
                  trip("2026-03-02 10:00:00", "2026-03-02 10:10:00", payment_type="Cash\r",
                       do_service_zone="Core Zone\r", ratecode_id=" Standard rate "),
                  trip("2026-03-02 11:00:00", "2026-03-02 11:10:00", vendor_id=None))
    assert [r.VendorName for r in got] == ["Unknown", "", "Curb Mobility, LLC", "Unknown"]
    assert got[2].PaymentTypeDesc == "Cash"
    assert got[2].DOServiceZone == "Core Zone"
    assert got[2].RateCodeDesc == "Standard rate"


def test_counts_groups_and_lenient_numbers(spark):
    counts = ["1.0", "0", "4", "5", "", "two", "2.7", None]
    rows = [trip(f"2026-03-02 0{i}:00:00", f"2026-03-02 0{i}:10:00", passenger_count=c)
            for i, c in enumerate(counts)]
    rows[0].update(fare_amount="abc", total_amount="12,50", tip_amount="", extra=None, tolls_amount="1e1")
    got = _staged(spark, *rows)
    assert [r.PassengerCount for r in got] == [1, 0, 4, 5, None, 0, 2, None]
    assert [r.PassengerGroupCode for r in got] == ["P1", "UNK", "P3_4", "P5plus", "UNK", "UNK", "P2", "UNK"]
    first = got[0]
    assert first.FareAmount == Decimal("0.00")
    assert first.TotalAmount == Decimal("12.00")
    assert first.TipAmount == Decimal("0.00") and first.Extra == Decimal("0.00")
    assert first.TollsAmount == Decimal("10.00")
    assert first.NetAmountExclTips == Decimal("12.00")


def test_flags(spark):
    flags = ["Y", "yes", " TRUE ", "1", "n", "false", "0", "", None, " y "]
    rows = [trip(f"2026-03-02 {10 + i}:00:00", f"2026-03-02 {10 + i}:10:00", store_and_fwd_flag=f)
            for i, f in enumerate(flags)]
    got = _staged(spark, *rows)
    assert [r.StoreAndForwardFlagBool for r in got] == [1, 1, 1, 1, 0, 0, 0, 0, 0, 1]


def test_recorded_duration_and_speed(spark):
    got = _staged(spark,
                  trip("2026-03-02 08:00:00", "2026-03-02 08:32:33", trip_distance="9.95"),
                  trip("2026-03-02 09:00:00", "2026-03-02 09:25:18", trip_distance="8.09"))
    assert (got[0].TripDurationMinutes, got[0].AverageSpeedMph) == (Decimal("32.55"), Decimal("18.341"))
    assert (got[1].TripDurationMinutes, got[1].AverageSpeedMph) == (Decimal("25.30"), Decimal("19.186"))


def test_overflowing_speed_is_null_and_row_kept(spark):
    got = _staged(spark, trip("2026-03-02 08:00:00", "2026-03-02 08:00:01", trip_distance="3000"))
    assert len(got) == 1 and got[0].AverageSpeedMph is None


def test_airport_flag_uses_pickup_end_only(spark):
    got = _staged(spark,
                  trip("2026-03-02 08:00:00", "2026-03-02 08:10:00", pu_zone="CITY AIRPORT"),
                  trip("2026-03-02 09:00:00", "2026-03-02 09:10:00", do_zone="Harlow Airport",
                       do_service_zone="Airports"),
                  trip("2026-03-02 10:00:00", "2026-03-02 10:10:00", airport_fee="1.75"),
                  trip("2026-03-02 11:00:00", "2026-03-02 11:10:00", pu_service_zone="airports"))
    assert [r.IsAirportTrip for r in got] == [1, 0, 1, 1]


def test_invalid_spans_are_quarantined_with_reasons(spark):
    df = text_rows(spark,
                   trip("2026-03-02 08:00:00", "2026-03-02 08:00:00"),
                   trip("2026-03-02 08:00:00", "2026-03-02 07:59:00"),
                   trip("2026-03-07T10:15:00", "2026-03-07 10:30:00"),
                   trip(None, "2026-03-07 10:30:00"),
                   trip("2026-03-02 08:00:00", "07-03-2026 10:15"),
                   trip("2026-02-30 08:00:00", "2026-03-02 08:10:00"),
                   trip("2026-03-02 08:00:00", "2026-03-02 08:10:00", total_amount="-12.50"))
    staged = stage_trips(df).collect()
    assert len(staged) == 1 and staged[0].TotalAmount == Decimal("-12.50")
    reasons = sorted(r.reason for r in quarantine_invalid_trips(df).collect())
    assert reasons == sorted(["not_after_pickup", "not_after_pickup", "bad_pickup", "bad_pickup",
                              "bad_dropoff", "bad_pickup"])


def test_wall_clock_duration_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = _staged(spark, trip("2025-03-09 01:30:00", "2025-03-09 02:30:00"))
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    assert got[0].TripDurationMinutes == Decimal("60.00")
    assert (got[0].PickupDateKey, got[0].PickupTimeKey, got[0].DropoffTimeKey) == (20250309, 90, 150)
