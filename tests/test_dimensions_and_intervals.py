"""Dimensions, interval measures and the daily snapshot on hand-made rows."""

from __future__ import annotations

import random
import zlib

from rows import text_rows, trip

from fareway import schemas
from fareway.operators import dimensions, facts, intervals
from fareway.operators.staging import stage_trips


def _stg(spark, *rows):
    return stage_trips(text_rows(spark, *rows))


def test_location_flags_and_crc(spark):
    stg = _stg(spark,
               trip("2026-03-02 08:00:00", "2026-03-02 08:10:00", do_borough="Kingsmere",
                    do_zone="Harlow International Airport", do_service_zone="Airports"),
               trip("2026-03-02 09:00:00", "2026-03-02 09:10:00", pu_zone="Oriel Ridge", do_zone="Inlet Row",
                    airport_fee="1.75", cbd_congestion_fee="0.75"))
    locs = {r.Zone: r for r in dimensions.dim_location(stg).collect()}
    assert locs["Harlow International Airport"].IsAirport == 1
    assert locs["Oriel Ridge"].IsAirport == 1 and locs["Inlet Row"].IsAirport == 1
    assert locs["Oriel Ridge"].IsCBD == 1 and locs["Elm Landing"].IsCBD == 0
    assert locs["Elm Landing"].IsAirport == 0
    r = locs["Harlow International Airport"]
    assert r.LocationID == zlib.crc32(f"{r.Borough}|{r.Zone}|{r.ServiceZone}".encode("utf-8"))
    assert sorted(x.LocationKey for x in locs.values()) == list(range(1, len(locs) + 1))


def test_keys_do_not_depend_on_row_order(spark):
    rows = [trip(f"2026-03-0{d} 08:00:00", f"2026-03-0{d} 08:10:00", vendor_id=v, payment_type=p)
            for d, v, p in [(1, "Helix", "Cash"), (2, "Curb Mobility, LLC", "Dispute"),
                            (3, "Creative Mobile Technologies, LLC", "Credit card")]]
    a = _stg(spark, *rows)
    b = _stg(spark, *reversed(rows)).repartition(3)
    for build in (dimensions.dim_vendor, dimensions.dim_payment_type, dimensions.dim_location):
        assert sorted(build(a).collect()) == sorted(build(b).collect())


def test_vendor_codes_differ_from_meter_codes(spark):
    stg = _stg(spark, *[trip("2026-03-02 08:00:00", "2026-03-02 08:10:00", vendor_id=v)
                        for v in ["Creative Mobile Technologies, LLC", "Curb Mobility, LLC", "Helix", "nan", ""]])
    codes = {r.VendorName: r.VendorCode for r in dimensions.dim_vendor(stg).collect()}
    assert codes == {"Creative Mobile Technologies, LLC": 2, "Curb Mobility, LLC": 1, "Helix": 3,
                     "nan": None, "Unknown": None}


def test_calendar_has_no_gaps(spark):
    stg = _stg(spark, trip("2024-01-01 08:00:00", "2024-01-01 08:10:00"),
               trip("2024-01-05 08:00:00", "2024-01-05 08:10:00"))
    days = dimensions.dim_date(stg).orderBy("DateKey").collect()
    assert [d.DateKey for d in days] == [20240101, 20240102, 20240103, 20240104, 20240105]
    assert days[0].DayOfWeekName == "Monday" and days[0].DayOfWeekNumber == 1 and days[0].IsWeekend == 0
    assert days[0].MonthName == "January" and days[0].Quarter == 1
    assert days[-2].IsWeekend == 0 and dimensions.dim_date(stg.limit(0)).count() == 0


def test_time_of_day_and_passenger_groups(spark):
    minutes = dimensions.dim_time_of_day(spark).collect()
    assert len(minutes) == 1440
    by_key = {m.TimeKey: m for m in minutes}
    assert by_key[0].TimeLabel == "00:00" and by_key[0].TimeBucket == "LateNight"
    assert by_key[5 * 60].TimeBucket == "Morning" and by_key[12 * 60].TimeBucket == "Afternoon"
    assert by_key[17 * 60].TimeBucket == "Evening" and by_key[1439].TimeBucket == "Night"
    assert by_key[1439].TimeLabel == "23:59"
    groups = dimensions.dim_passenger_group(spark).orderBy("PassengerGroupKey").collect()
    assert [g.PassengerGroupCode for g in groups] == ["P1", "P2", "P3_4", "P5plus", "UNK"]
    assert groups[3].MaxPassengers is None and groups[4].MinPassengers == 0


def _snapshot(spark, *rows):
    return {(r.DateKey, r.Zone): r for r in facts.natural_daily_snapshot(_stg(spark, *rows)).collect()}


def test_checkpoints_and_peaks_follow_the_interval_rules(spark):
    snap = _snapshot(spark, trip("2026-03-02 08:50:00", "2026-03-02 09:00:00"),
                     trip("2026-03-02 09:00:00", "2026-03-02 09:10:00"))
    cell = snap[(20260302, "Elm Landing")]
    assert (cell.OpenTripsAtPeakHourMorning, cell.MaxSimultaneousTrips) == (2, 1)

    snap = _snapshot(spark, trip("2026-03-02 09:00:10", "2026-03-02 09:00:40"))
    cell = snap[(20260302, "Elm Landing")]
    assert (cell.OpenTripsAtPeakHourMorning, cell.MaxSimultaneousTrips) == (1, 0)

    snap = _snapshot(spark, trip("2026-03-02 17:00:00", "2026-03-03 01:00:00"),
                     trip("2026-03-02 23:00:00", "2026-03-02 23:10:00"))
    cell = snap[(20260302, "Elm Landing")]
    assert (cell.OpenTripsAtPeakHourNight, cell.MaxSimultaneousTrips, cell.TripsCount) == (0, 2, 2)
    assert (20260303, "Elm Landing") not in snap


def _stamp(day: int, seconds: int) -> str:
    d, rest = divmod(seconds, 86400)
    return f"2026-03-{day + d:02d} {rest // 3600:02d}:{rest % 3600 // 60:02d}:{rest % 60:02d}"


def test_sweep_matches_minute_by_minute_count(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(300):
        day = rng.choice([2, 3])
        start = rng.randrange(0, 1440 * 60)
        length = rng.choice([rng.randrange(1, 50), rng.randrange(60, 3 * 3600), rng.randrange(1, 30 * 3600)])
        end = start + length
        rows.append((day, start, end, _stamp(day, start), _stamp(day, end), rng.choice(["Elm Landing", "Dove Square"])))
    stg = _stg(spark, *[trip(a, b, pu_zone=z) for _, _, _, a, b, z in rows])
    got = {(r.DateKey, r.Zone): r for r in facts.natural_daily_snapshot(stg).collect()}
    for (day, zone) in {(d, z) for d, _, _, _, _, z in rows}:
        mine = [(s // 60, e // 60, e // 86400 == 0) for d, s, e, _, _, z in rows if d == day and z == zone]
        best = max(sum(1 for a, b, same in mine if a <= t) - sum(1 for a, b, same in mine if same and b <= t)
                   for t in range(1440))
        at9 = sum(1 for a, b, same in mine if same and a <= 540 <= b)
        cell = got[(20260300 + day, zone)]
        assert cell.MaxSimultaneousTrips == max(best, 0)
        assert cell.OpenTripsAtPeakHourMorning == at9
        assert cell.TripsCount == len(mine)


def test_open_trips_by_minute_peaks_equal_snapshot(spark):
    stg = _stg(spark, trip("2026-03-02 08:50:00", "2026-03-02 09:30:00"),
               trip("2026-03-02 09:00:00", "2026-03-02 09:10:00"), trip("2026-03-02 09:05:00", "2026-03-02 09:06:00"))
    cells = facts.natural_trip_cells(stg)
    running = intervals.open_by_minute(intervals.minute_net(cells, schemas.NATURAL_CELL), schemas.NATURAL_CELL)
    by_minute = {r.TimeKey: r.OpenTrips for r in running.collect()}
    assert by_minute == {530: 1, 540: 2, 545: 3, 546: 2, 550: 1, 570: 0}
    assert facts.natural_daily_snapshot(stg).first().MaxSimultaneousTrips == 3
