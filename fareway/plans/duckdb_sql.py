"""Independent statements of what the jobs return, as DuckDB SQL over the source tables.

Each constant is one complete query over views named ``trip_records``, ``zone_lookup``
and ``processed_trips``. They restate the rules from scratch (staging included) in a
second engine, so the test suite can compare every job whose result does not depend on
surrogate key values. Rounding half up is done in integer arithmetic, where DuckDB
would otherwise divide in floating point.
"""

from __future__ import annotations

from fareway.functions.text import LEADING_NUMBER

CR = "chr(13)"


def _number_text(col: str) -> str:
    return f"trim(regexp_extract(replace({col}, {CR}, ''), '{LEADING_NUMBER}', 0))"


def _amount(col: str, p: int, s: int) -> str:
    num = _number_text(col)
    return (f"(CASE WHEN coalesce({num}, '') = '' THEN CAST(0 AS DECIMAL({p},{s})) "
            f"ELSE TRY_CAST(TRY_CAST({num} AS DECIMAL(38,10)) AS DECIMAL({p},{s})) END)")


def _label(col: str) -> str:
    return f"trim(coalesce(nullif(replace({col}, {CR}, ''), ''), 'Unknown'))"


def _wallclock(col: str) -> str:
    text = f"replace({col}, {CR}, '')"
    return (f"(CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN TRY_CAST({text} AS TIMESTAMP) END)")


def half_up(num: str, den: str, scale: int) -> str:
    """round(num / den, log10(scale)) half up (away from zero) for integer num, den > 0,
    as an exact decimal; ``scale`` is 10, 100, ...
    """
    places = len(str(scale)) - 1
    q = (f"(CASE WHEN ({num}) >= 0 THEN (2 * ({num}) * {scale} + ({den})) // (2 * ({den})) "
         f"ELSE -((2 * (-({num})) * {scale} + ({den})) // (2 * ({den}))) END)")
    return f"(CAST({q} AS DECIMAL(38,0)) / {scale})::DECIMAL(38,{places})"


def _cents(col: str) -> str:
    return f"CAST(({col}) * 100 AS HUGEINT)"


_MONEY = [("FareAmount", "fare_amount"), ("Extra", "extra"), ("MtaTax", "mta_tax"), ("TipAmount", "tip_amount"),
          ("TollsAmount", "tolls_amount"), ("ImprovementSurcharge", "improvement_surcharge"),
          ("TotalAmount", "total_amount"), ("CongestionSurcharge", "congestion_surcharge"),
          ("AirportFee", "airport_fee"), ("CbdCongestionFee", "cbd_congestion_fee")]
_PC = _number_text("passenger_count")

# Staging restated: parse, clean and derive prepared text trips; keep valid time spans.
STAGED_TRIPS_CTE = f"""
WITH parsed AS (
  SELECT *, {_wallclock('pickup_datetime')} AS pu_ts, {_wallclock('dropoff_datetime')} AS do_ts
  FROM processed_trips
),
base AS (
  SELECT
    pu_ts AS PickupDT, do_ts AS DropoffDT,
    CAST(year(pu_ts) * 10000 + month(pu_ts) * 100 + day(pu_ts) AS INTEGER) AS PickupDateKey,
    CAST(year(do_ts) * 10000 + month(do_ts) * 100 + day(do_ts) AS INTEGER) AS DropoffDateKey,
    CAST(hour(pu_ts) * 60 + minute(pu_ts) AS INTEGER) AS PickupTimeKey,
    CAST(hour(do_ts) * 60 + minute(do_ts) AS INTEGER) AS DropoffTimeKey,
    {_label('vendor_id')} AS VendorName,
    CASE WHEN coalesce(replace(passenger_count, {CR}, ''), '') = '' THEN NULL
         WHEN coalesce({_PC}, '') = '' THEN 0
         ELSE TRY_CAST(trunc(TRY_CAST({_PC} AS DECIMAL(38,10))) AS INTEGER) END AS PassengerCount,
    {_amount('trip_distance', 10, 3)} AS TripDistance,
    {_label('ratecode_id')} AS RateCodeDesc,
    {_label('payment_type')} AS PaymentTypeDesc,
    CASE WHEN upper(trim(replace(coalesce(store_and_fwd_flag, ''), {CR}, ''))) IN ('Y', 'YES', 'TRUE', '1')
         THEN 1 ELSE 0 END AS StoreAndForwardFlagBool,
    {', '.join(f"{_amount(src, 10, 2)} AS {name}" for name, src in _MONEY)},
    {_label('pu_borough')} AS PUBorough, {_label('pu_zone')} AS PUZone,
    {_label('pu_service_zone')} AS PUServiceZone,
    {_label('do_borough')} AS DOBorough, {_label('do_zone')} AS DOZone,
    {_label('do_service_zone')} AS DOServiceZone,
    date_diff('second', pu_ts, do_ts) AS secs
  FROM parsed
  WHERE pu_ts IS NOT NULL AND do_ts IS NOT NULL AND pu_ts < do_ts
),
stg AS (
  SELECT *,
    CASE WHEN PassengerCount = 1 THEN 'P1' WHEN PassengerCount = 2 THEN 'P2'
         WHEN PassengerCount IN (3, 4) THEN 'P3_4' WHEN PassengerCount >= 5 THEN 'P5plus'
         ELSE 'UNK' END AS PassengerGroupCode,
    CASE WHEN coalesce(AirportFee > 0, false) OR lower(PUServiceZone) = 'airports'
              OR contains(lower(PUZone), 'airport') THEN 1 ELSE 0 END AS IsAirportTrip,
    CASE WHEN coalesce(CbdCongestionFee > 0, false) THEN 1 ELSE 0 END AS IsCBDTrip,
    CASE WHEN coalesce(CongestionSurcharge > 0, false) THEN 1 ELSE 0 END AS IsCongestionSurcharge,
    CAST((CAST((200 * secs + 60) // 120 AS DECIMAL(38,0)) / 100) AS DECIMAL(10,2)) AS TripDurationMinutes,
    TRY_CAST({half_up('CAST(TripDistance * 1000 AS HUGEINT) * 3600', 'secs * 1000', 1000)} AS DECIMAL(10,3))
      AS AverageSpeedMph,
    TRY_CAST(Extra + MtaTax + TollsAmount + ImprovementSurcharge + CongestionSurcharge + AirportFee
             + CbdCongestionFee AS DECIMAL(10,2)) AS TotalSurcharges,
    TRY_CAST(TotalAmount - TipAmount AS DECIMAL(10,2)) AS NetAmountExclTips
  FROM base
)"""

_MARCH = "PickupDateKey >= 20260301 AND PickupDateKey < 20260401"

# Trips and revenue per pickup day of March 2026, with the total row first.
DAILY_REVENUE_SQL = STAGED_TRIPS_CTE + f"""
SELECT CAST(PickupDT AS DATE) AS FullDate, count(*) AS Trips, CAST(sum(TotalAmount) AS DECIMAL(20,2)) AS Revenue
FROM stg WHERE {_MARCH}
GROUP BY ROLLUP (CAST(PickupDT AS DATE))
HAVING count(*) > 0
ORDER BY FullDate NULLS FIRST
"""

# Pickups and mean total per hour for the default borough (Manhattan), busiest first.
BUSIEST_HOURS_SQL = STAGED_TRIPS_CTE + f"""
SELECT CAST(PickupTimeKey // 60 AS INTEGER) AS Hour, count(*) AS Trips,
       CAST(avg(TotalAmount) AS DECIMAL(14,6)) AS AvgTotal
FROM stg WHERE {_MARCH} AND lower(PUBorough) = lower('Manhattan')
GROUP BY 1 ORDER BY Trips DESC, Hour
"""

# Weekend airport trips picked up from 20:00 to 23:59, by weekday name and hour.
AIRPORT_WEEKEND_PROFILE_SQL = STAGED_TRIPS_CTE + f"""
SELECT strftime(PickupDT, '%A') AS DayOfWeekName, CAST(PickupTimeKey // 60 AS INTEGER) AS Hour,
       count(*) AS Trips, CAST(avg(TripDistance) AS DECIMAL(14,7)) AS AvgMiles,
       CAST(avg(TotalAmount) AS DECIMAL(14,6)) AS AvgTotal
FROM stg
WHERE {_MARCH} AND IsAirportTrip = 1 AND isodow(PickupDT) IN (6, 7) AND PickupTimeKey // 60 BETWEEN 20 AND 23
GROUP BY 1, 2 ORDER BY 1, 2
"""

# Cash, card and all trips per pickup borough.
PAYMENT_MIX_SQL = STAGED_TRIPS_CTE + f"""
SELECT PUBorough AS Borough,
       count(*) FILTER (WHERE lower(PaymentTypeDesc) = 'cash') AS Trips_Cash,
       count(*) FILTER (WHERE lower(PaymentTypeDesc) = 'credit card') AS Trips_Card,
       count(*) AS Trips_Total
FROM stg WHERE {_MARCH}
GROUP BY 1 ORDER BY Trips_Total DESC, Borough
"""

_PARETO = STAGED_TRIPS_CTE + f""",
zones AS (
  SELECT PUZone AS Zone, CAST(sum(TotalAmount) AS DECIMAL(20,2)) AS Revenue FROM stg WHERE {_MARCH} GROUP BY 1
),
ranked AS (
  SELECT Zone, Revenue, sum(Revenue) OVER () AS total,
         sum(Revenue) OVER (ORDER BY Revenue DESC, Zone ROWS UNBOUNDED PRECEDING) AS running
  FROM zones
),
pareto AS (
  SELECT Zone, Revenue,
         CAST({half_up(_cents('Revenue') + ' * 100', _cents('total'), 100)} AS DECIMAL(10,2)) AS SharePct,
         CAST({half_up(_cents('running') + ' * 100', _cents('total'), 100)} AS DECIMAL(10,2)) AS CumSharePct
  FROM ranked WHERE total > 0 AND running <= 0.70 * total
)"""

# Zones making up the first 70% of March revenue, with share and cumulative share.
REVENUE_PARETO_SQL = _PARETO + """
SELECT Zone, Revenue, SharePct, CumSharePct FROM pareto ORDER BY Revenue DESC, Zone
"""

_HALVES = STAGED_TRIPS_CTE + f""",
halves AS (
  SELECT PUBorough AS Borough,
         CAST(sum(CASE WHEN day(PickupDT) <= 15 THEN TotalAmount END) AS DECIMAL(20,2)) AS Rev_H1,
         CAST(sum(CASE WHEN day(PickupDT) > 15 THEN TotalAmount END) AS DECIMAL(20,2)) AS Rev_H2
  FROM stg WHERE {_MARCH} GROUP BY 1
),
change AS (
  SELECT Borough, Rev_H1, Rev_H2, CAST(Rev_H2 - Rev_H1 AS DECIMAL(21,2)) AS Diff_Rev,
         CASE WHEN Rev_H1 IS NULL OR Rev_H1 = 0 OR Rev_H2 IS NULL THEN NULL
              WHEN Rev_H1 > 0 THEN CAST({half_up(_cents('Rev_H2 - Rev_H1') + ' * 100', _cents('Rev_H1'), 100)}
                                        AS DECIMAL(10,2))
              ELSE CAST({half_up('-' + _cents('Rev_H2 - Rev_H1') + ' * 100', _cents('-Rev_H1'), 100)}
                        AS DECIMAL(10,2)) END AS PctChange_H2_vs_H1
  FROM halves
)"""

# Revenue per pickup borough in days 1-15 against days 16 and later, and the change.
HALF_MONTH_CHANGE_SQL = _HALVES + """
SELECT * FROM change ORDER BY PctChange_H2_vs_H1 DESC NULLS LAST, Borough
"""

# Both facts come from the same staged trips, so every cell agrees.
RECONCILE_FACTS_SQL = STAGED_TRIPS_CTE + f"""
SELECT count(*) AS ComparedCells, CAST(0 AS BIGINT) AS MissingInDailyFact, CAST(0 AS BIGINT) AS MissingInFactTrip,
       CAST(0 AS BIGINT) AS CellsWithTripDifference, CAST(0 AS BIGINT) AS CellsWithTotalDifference,
       CAST(0 AS BIGINT) AS CellsWithAnyDifference
FROM (SELECT DISTINCT PickupDateKey, VendorName, PUBorough, PUZone, PUServiceZone FROM stg WHERE {_MARCH})
"""

# No cell disagrees on a correct build.
RECONCILE_CELLS_DETAIL_SQL = """
SELECT CAST(NULL AS INTEGER) AS DateKey, CAST(NULL AS INTEGER) AS VendorKey,
       CAST(NULL AS INTEGER) AS PickupLocationKey, CAST(NULL AS BIGINT) AS Trips_FromFactTrip,
       CAST(NULL AS DECIMAL(20,2)) AS Total_FromFactTrip, CAST(NULL AS BIGINT) AS Trips_DailyFact,
       CAST(NULL AS DECIMAL(14,2)) AS Total_DailyFact
WHERE false
"""

# The calendar from the earliest staged pickup date to the latest staged dropoff date.
CALENDAR_SQL = STAGED_TRIPS_CTE + """,
bounds AS (SELECT min(CAST(PickupDT AS DATE)) AS lo, max(CAST(DropoffDT AS DATE)) AS hi FROM stg),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM bounds WHERE lo IS NOT NULL)
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS DateKey, d AS FullDate,
       CAST(day(d) AS INTEGER) AS Day, CAST(month(d) AS INTEGER) AS Month, strftime(d, '%B') AS MonthName,
       CAST(quarter(d) AS INTEGER) AS Quarter, CAST(year(d) AS INTEGER) AS Year,
       CAST(isodow(d) AS INTEGER) AS DayOfWeekNumber, strftime(d, '%A') AS DayOfWeekName,
       CASE WHEN isodow(d) >= 6 THEN 1 ELSE 0 END AS IsWeekend
FROM days ORDER BY DateKey
"""

_DAILY = STAGED_TRIPS_CTE + f""",
daily AS (
  SELECT CAST(PickupDT AS DATE) AS FullDate, count(*) AS Trips, CAST(sum(TotalAmount) AS DECIMAL(20,2)) AS Revenue
  FROM stg WHERE {_MARCH} GROUP BY ROLLUP (CAST(PickupDT AS DATE)) HAVING count(*) > 0
)"""

# Headline figures of March: trips, revenue and revenue per trip.
KPIS_SQL = _DAILY + f"""
SELECT CAST(coalesce(max(Trips) FILTER (WHERE FullDate IS NULL), 0) AS BIGINT) AS Trips,
       CAST(coalesce(max(Revenue) FILTER (WHERE FullDate IS NULL), 0) AS DECIMAL(20,2)) AS Revenue,
       CASE WHEN coalesce(max(Trips) FILTER (WHERE FullDate IS NULL), 0) = 0 THEN NULL
            ELSE CAST({half_up(_cents('max(Revenue) FILTER (WHERE FullDate IS NULL)'),
                               'max(Trips) FILTER (WHERE FullDate IS NULL) * 100', 100)} AS DECIMAL(20,2))
       END AS RevenuePerTrip
FROM daily
"""

# The daily revenue series of March without the total row.
REVENUE_BY_DAY_SQL = _DAILY + """
SELECT FullDate, Trips, Revenue FROM daily WHERE FullDate IS NOT NULL ORDER BY FullDate
"""

_HOURS = STAGED_TRIPS_CTE + f""",
hours AS (
  SELECT CAST(PickupTimeKey // 60 AS INTEGER) AS Hour, count(*) AS Trips,
         CAST(avg(TotalAmount) AS DECIMAL(14,6)) AS AvgTotal
  FROM stg WHERE {_MARCH} AND lower(PUBorough) = lower('Manhattan') GROUP BY 1
)"""

# Trip counts per pickup hour for the default borough (Manhattan), in clock order.
TRIPS_BY_HOUR_SQL = _HOURS + """
SELECT Hour, Trips FROM hours ORDER BY Hour
"""

# Mean trip total per pickup hour for the default borough (Manhattan), in clock order.
AVG_TOTAL_BY_HOUR_SQL = _HOURS + """
SELECT Hour, CAST(AvgTotal AS DOUBLE) AS AvgTotal FROM hours ORDER BY Hour
"""

# Cash and card shares of the chosen borough (the default one, else the busiest).
PAYMENT_SPLIT_SQL = STAGED_TRIPS_CTE + f""",
mix AS (
  SELECT PUBorough AS Borough,
         count(*) FILTER (WHERE lower(PaymentTypeDesc) = 'cash') AS Trips_Cash,
         count(*) FILTER (WHERE lower(PaymentTypeDesc) = 'credit card') AS Trips_Card,
         count(*) AS Trips_Total
  FROM stg WHERE {_MARCH} GROUP BY 1
),
chosen AS (
  SELECT * FROM mix ORDER BY (lower(Borough) = lower('Manhattan')) DESC, Trips_Total DESC, Borough LIMIT 1
),
rows AS (
  SELECT Borough, 'Cash' AS Payment, Trips_Cash AS Trips, Trips_Cash + Trips_Card AS both_ FROM chosen
  UNION ALL
  SELECT Borough, 'Card', Trips_Card, Trips_Cash + Trips_Card FROM chosen
)
SELECT Borough, Payment, CAST(Trips AS BIGINT) AS Trips,
       CASE WHEN both_ > 0 THEN CAST({half_up('Trips * 100', 'both_', 10)} AS DECIMAL(10,1)) END AS SharePct
FROM rows
"""

# Rank, revenue and cumulative share of the zones making up the first 70% of revenue.
CONCENTRATION_CURVE_SQL = _PARETO + """
SELECT CAST(row_number() OVER (ORDER BY Revenue DESC, Zone) AS INTEGER) AS Position, Zone, Revenue, CumSharePct
FROM pareto ORDER BY Position
"""

# Hour x weekend-day matrix of the mean airport-trip total.
AIRPORT_VALUE_MATRIX_SQL = STAGED_TRIPS_CTE + f""",
profile AS (
  SELECT strftime(PickupDT, '%A') AS DayOfWeekName, CAST(PickupTimeKey // 60 AS INTEGER) AS Hour,
         CAST(avg(TotalAmount) AS DECIMAL(14,6)) AS AvgTotal
  FROM stg
  WHERE {_MARCH} AND IsAirportTrip = 1 AND isodow(PickupDT) IN (6, 7) AND PickupTimeKey // 60 BETWEEN 20 AND 23
  GROUP BY 1, 2
)
SELECT Hour, avg(CAST(AvgTotal AS DOUBLE)) FILTER (WHERE DayOfWeekName = 'Saturday') AS Saturday,
       avg(CAST(AvgTotal AS DOUBLE)) FILTER (WHERE DayOfWeekName = 'Sunday') AS Sunday
FROM profile GROUP BY Hour ORDER BY Hour
"""

# Half-month change of the default boroughs, largest first.
BOROUGH_CHANGE_SQL = _HALVES + """
SELECT Borough, PctChange_H2_vs_H1 FROM change
WHERE Borough IN ('Brooklyn', 'Manhattan', 'Queens') AND PctChange_H2_vs_H1 IS NOT NULL
ORDER BY PctChange_H2_vs_H1 DESC, Borough
"""

# The daily zone-vendor snapshot keyed by natural values: totals, checkpoints, peaks.
NATURAL_DAILY_SNAPSHOT_SQL = STAGED_TRIPS_CTE + """,
cells AS (
  SELECT PickupDateKey AS DateKey, VendorName, PUBorough AS Borough, PUZone AS Zone, PUServiceZone AS ServiceZone,
         DropoffDateKey, PickupTimeKey, DropoffTimeKey, TripDistance, FareAmount, TotalAmount, TipAmount,
         TollsAmount, TripDurationMinutes
  FROM stg
),
tot AS (
  SELECT DateKey, VendorName, Borough, Zone, ServiceZone, count(*) AS TripsCount,
         CAST(sum(TripDistance) AS DECIMAL(14,3)) AS TotalTripDistance,
         CAST(sum(FareAmount) AS DECIMAL(14,2)) AS TotalFareAmount,
         CAST(sum(TotalAmount) AS DECIMAL(14,2)) AS TotalTotalAmount,
         CAST(sum(TipAmount) AS DECIMAL(14,2)) AS TotalTipAmount,
         CAST(sum(TollsAmount) AS DECIMAL(14,2)) AS TotalTollsAmount,
         CAST(sum(TripDurationMinutes) AS DECIMAL(14,2)) AS TotalDurationMinutes,
         count(*) FILTER (WHERE DropoffDateKey = DateKey AND PickupTimeKey <= 540 AND DropoffTimeKey >= 540)
           AS OpenTripsAtPeakHourMorning,
         count(*) FILTER (WHERE DropoffDateKey = DateKey AND PickupTimeKey <= 1080 AND DropoffTimeKey >= 1080)
           AS OpenTripsAtPeakHourNight
  FROM cells GROUP BY 1, 2, 3, 4, 5
),
ev AS (
  SELECT DateKey, VendorName, Borough, Zone, ServiceZone, PickupTimeKey AS t, 1 AS d FROM cells
  UNION ALL
  SELECT DateKey, VendorName, Borough, Zone, ServiceZone, DropoffTimeKey, -1 FROM cells
  WHERE DropoffDateKey = DateKey
),
net AS (SELECT DateKey, VendorName, Borough, Zone, ServiceZone, t, sum(d) AS n FROM ev GROUP BY 1, 2, 3, 4, 5, 6),
run AS (
  SELECT DateKey, VendorName, Borough, Zone, ServiceZone,
         sum(n) OVER (PARTITION BY DateKey, VendorName, Borough, Zone, ServiceZone ORDER BY t
                      ROWS UNBOUNDED PRECEDING) AS s
  FROM net
),
peak AS (SELECT DateKey, VendorName, Borough, Zone, ServiceZone, max(s) AS m FROM run GROUP BY 1, 2, 3, 4, 5)
SELECT tot.DateKey, tot.VendorName, tot.Borough, tot.Zone, tot.ServiceZone, TripsCount, TotalTripDistance,
       TotalFareAmount, TotalTotalAmount, TotalTipAmount, TotalTollsAmount, TotalDurationMinutes,
       CAST(greatest(coalesce(peak.m, 0), 0) AS BIGINT) AS MaxSimultaneousTrips,
       CAST(OpenTripsAtPeakHourMorning AS BIGINT) AS OpenTripsAtPeakHourMorning,
       CAST(OpenTripsAtPeakHourNight AS BIGINT) AS OpenTripsAtPeakHourNight
FROM tot JOIN peak USING (DateKey, VendorName, Borough, Zone, ServiceZone)
ORDER BY 1, 2, 3, 4, 5
"""

# The zone lookup with its two placeholder rows repaired.
REPAIRED_ZONES_SQL = """
WITH a AS (
  SELECT location_id, borough,
         CASE WHEN borough = 'Unknown' THEN 'Unknown' ELSE zone END AS zone,
         CASE WHEN borough = 'Unknown' THEN 'Unknown' ELSE service_zone END AS service_zone
  FROM zone_lookup
)
SELECT location_id, CASE WHEN zone = 'Outside of NYC' THEN 'Outside of NYC' ELSE borough END AS borough, zone,
       CASE WHEN zone = 'Outside of NYC' THEN 'Outside of NYC' ELSE service_zone END AS service_zone
FROM a ORDER BY location_id
"""

# Raw trips that have a passenger count.
TRIPS_WITH_PASSENGERS_SQL = """
SELECT * FROM trip_records WHERE passenger_count IS NOT NULL
"""

_DECODE = """
  CASE vendor_id WHEN 1 THEN 'Creative Mobile Technologies, LLC' WHEN 2 THEN 'Curb Mobility, LLC'
                 WHEN 7 THEN 'Helix' END AS vendor_id,
  pickup_datetime, dropoff_datetime, passenger_count, trip_distance,
  CASE ratecode_id WHEN 1 THEN 'Standard rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark'
                   WHEN 4 THEN 'Nassau or Westchester' WHEN 5 THEN 'Negotiated fare' WHEN 6 THEN 'Group ride'
                   WHEN 99 THEN 'Null/unknown' END AS ratecode_id,
  coalesce(store_and_fwd_flag, 'N') AS store_and_fwd_flag"""
_DECODE_PAYMENT = """
  CASE payment_type WHEN 0 THEN 'Flex Fare trip' WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash'
                    WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown'
                    WHEN 6 THEN 'Voided trip' END AS payment_type"""
_MONEY_COLS = ("fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, "
               "congestion_surcharge, airport_fee, cbd_congestion_fee")

# Raw trips with code labels and a defaulted store-and-forward flag.
DECODED_TRIPS_SQL = f"""
SELECT {_DECODE}, pu_location_id, do_location_id, {_DECODE_PAYMENT}, {_MONEY_COLS}
FROM trip_records
"""

_ZONES = "repaired AS (" + REPAIRED_ZONES_SQL.replace("ORDER BY location_id", "") + ")"
_ZONE_COLS = ("pz.borough AS pu_borough, pz.zone AS pu_zone, pz.service_zone AS pu_service_zone, "
              "dz.borough AS do_borough, dz.zone AS do_zone, dz.service_zone AS do_service_zone")

# Raw trips with pickup and dropoff names from the repaired lookup instead of ids.
ENRICHED_TRIPS_SQL = f"""
WITH {_ZONES}
SELECT t.vendor_id, t.pickup_datetime, t.dropoff_datetime, t.passenger_count, t.trip_distance, t.ratecode_id,
       t.store_and_fwd_flag, t.payment_type, {', '.join('t.' + c for c in _MONEY_COLS.split(', '))}, {_ZONE_COLS}
FROM trip_records t
LEFT JOIN repaired pz ON t.pu_location_id = pz.location_id
LEFT JOIN repaired dz ON t.do_location_id = dz.location_id
"""

# Prepared trips: passengers present, codes decoded, zone names attached.
PREPARED_TRIPS_SQL = f"""
WITH {_ZONES},
decoded AS (
  SELECT {_DECODE}, pu_location_id, do_location_id, {_DECODE_PAYMENT}, {_MONEY_COLS}
  FROM trip_records WHERE passenger_count IS NOT NULL
)
SELECT t.vendor_id, t.pickup_datetime, t.dropoff_datetime, t.passenger_count, t.trip_distance, t.ratecode_id,
       t.store_and_fwd_flag, t.payment_type, {', '.join('t.' + c for c in _MONEY_COLS.split(', '))}, {_ZONE_COLS}
FROM decoded t
LEFT JOIN repaired pz ON t.pu_location_id = pz.location_id
LEFT JOIN repaired dz ON t.do_location_id = dz.location_id
"""

# Raw trips without exact repeats.
DISTINCT_TRIPS_SQL = """
SELECT DISTINCT * FROM trip_records
"""

# Trips per role and location id that the lookup does not know.
UNMATCHED_LOCATION_IDS_SQL = """
WITH uses AS (
  SELECT 'pickup' AS role, pu_location_id AS location_id FROM trip_records
  UNION ALL
  SELECT 'dropoff', do_location_id FROM trip_records
)
SELECT role, CAST(location_id AS INTEGER) AS location_id, count(*) AS trips
FROM uses
WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM zone_lookup)
GROUP BY 1, 2 ORDER BY 1, 2
"""

# Repaired lookup names shared by two or more ids.
LOCATION_NAME_MERGES_SQL = f"""
WITH {_ZONES}
SELECT borough, zone, service_zone, list(CAST(location_id AS INTEGER) ORDER BY location_id) AS location_ids,
       CAST(count(*) AS INTEGER) AS id_count
FROM repaired GROUP BY 1, 2, 3 HAVING count(*) >= 2 ORDER BY 1, 2, 3
"""

# Trips and revenue between pickup and dropoff boroughs in March.
BOROUGH_FLOWS_SQL = STAGED_TRIPS_CTE + f"""
SELECT PUBorough AS PickupBorough, DOBorough AS DropoffBorough, count(*) AS Trips,
       CAST(sum(TotalAmount) AS DECIMAL(20,2)) AS Revenue
FROM stg WHERE {_MARCH} GROUP BY 1, 2 ORDER BY Trips DESC, 1, 2
"""

# Each vendor's trips and revenue per pickup day of March, with its share of the day.
VENDOR_DAY_SHARE_SQL = STAGED_TRIPS_CTE + f""",
cells AS (
  SELECT CAST(PickupDT AS DATE) AS FullDate, VendorName, count(*) AS Trips,
         CAST(sum(TotalAmount) AS DECIMAL(20,2)) AS Revenue
  FROM stg WHERE {_MARCH} GROUP BY 1, 2
),
days AS (SELECT *, sum(Trips) OVER (PARTITION BY FullDate) AS dt, sum(Revenue) OVER (PARTITION BY FullDate) AS dr
         FROM cells)
SELECT FullDate, VendorName, Trips, Revenue,
       CAST({half_up('Trips * 100', 'dt', 100)} AS DECIMAL(10,2)) AS TripSharePct,
       CASE WHEN dr = 0 THEN NULL
            WHEN dr > 0 THEN CAST({half_up(_cents('Revenue') + ' * 100', _cents('dr'), 100)} AS DECIMAL(10,2))
            ELSE CAST({half_up('-' + _cents('Revenue') + ' * 100', _cents('-dr'), 100)} AS DECIMAL(10,2)) END
         AS RevenueSharePct
FROM days ORDER BY FullDate, VendorName
"""

# Departures and arrivals of March per location and clock hour, with the running balance.
ZONE_FLOW_BALANCE_SQL = STAGED_TRIPS_CTE + """,
ends AS (
  SELECT PUBorough AS Borough, PUZone AS Zone, PUServiceZone AS ServiceZone,
         date_trunc('hour', PickupDT) AS HourStart, 1 AS d, 0 AS a FROM stg
  UNION ALL
  SELECT DOBorough, DOZone, DOServiceZone, date_trunc('hour', DropoffDT), 0, 1 FROM stg
)
SELECT Borough, Zone, ServiceZone, HourStart, CAST(sum(d) AS BIGINT) AS Departures, CAST(sum(a) AS BIGINT) AS Arrivals,
       CAST(sum(sum(a) - sum(d)) OVER (PARTITION BY Borough, Zone, ServiceZone ORDER BY HourStart) AS BIGINT) AS Balance
FROM ends WHERE HourStart >= TIMESTAMP '2026-03-01' AND HourStart < TIMESTAMP '2026-04-01'
GROUP BY 1, 2, 3, 4
"""

# Trips, revenue and speed of March per pickup location and hour, against the location's mean.
TAXI_ZONE_HOURLY_PROFILE_SQL = STAGED_TRIPS_CTE + f""",
trips AS (SELECT *, coalesce(TotalAmount, 0) AS paid FROM stg WHERE {_MARCH}),
places AS (SELECT PUBorough, PUZone, PUServiceZone, CAST(sum(paid) AS DOUBLE) / count(*) AS mean FROM trips GROUP BY ALL)
SELECT PUBorough AS Borough, PUZone AS Zone, PUServiceZone AS ServiceZone, CAST(hour(PickupDT) AS INTEGER) AS Hour,
       count(*) AS Trips, CAST(sum(paid) AS DECIMAL(20,2)) AS Revenue,
       CAST(sum(paid) AS DOUBLE) / count(*) AS RevenuePerTrip,
       CASE WHEN any_value(mean) <> 0 THEN 100 * (CAST(sum(paid) AS DOUBLE) / count(*)) / any_value(mean) END AS PctOfZoneMean,
       CAST(sum(coalesce(TripDistance, 0)) AS DOUBLE) * 60 / CAST(sum(TripDurationMinutes) AS DOUBLE) AS MeanSpeedMph
FROM trips JOIN places USING (PUBorough, PUZone, PUServiceZone)
GROUP BY 1, 2, 3, 4
"""

# Trips, revenue and miles of March for every subset of five attributes; null means all values.
TRIP_CUBE_SQL = STAGED_TRIPS_CTE + f""",
trips AS (
  SELECT CAST(PickupDT AS DATE) AS FullDate, PUBorough AS Borough, VendorName, PaymentTypeDesc, TotalAmount, TripDistance,
         CASE WHEN hour(PickupDT) < 5 THEN 'LateNight' WHEN hour(PickupDT) < 12 THEN 'Morning'
              WHEN hour(PickupDT) < 17 THEN 'Afternoon' WHEN hour(PickupDT) < 21 THEN 'Evening' ELSE 'Night' END AS TimeBucket
  FROM stg WHERE {_MARCH}
)
SELECT FullDate, TimeBucket, Borough, VendorName, PaymentTypeDesc, count(*) AS Trips,
       CAST(coalesce(sum(TotalAmount), 0) AS DECIMAL(20,2)) AS Revenue,
       CAST(coalesce(sum(TripDistance), 0) AS DECIMAL(20,3)) AS Miles
FROM trips GROUP BY CUBE (FullDate, TimeBucket, Borough, VendorName, PaymentTypeDesc) HAVING count(*) > 0
"""

# Rejected prepared trips per reason: unparsable pickup, unparsable dropoff, or not after.
QUARANTINE_SUMMARY_SQL = f"""
WITH parsed AS (
  SELECT {_wallclock('pickup_datetime')} AS pu_ts, {_wallclock('dropoff_datetime')} AS do_ts FROM processed_trips
)
SELECT CASE WHEN pu_ts IS NULL THEN 'bad_pickup' WHEN do_ts IS NULL THEN 'bad_dropoff'
            ELSE 'not_after_pickup' END AS reason, count(*) AS rows
FROM parsed WHERE pu_ts IS NULL OR do_ts IS NULL OR do_ts <= pu_ts
GROUP BY 1 ORDER BY 1
"""

# Row counts at each stage of preparation (no sample) and staging.
LOAD_AUDIT_SQL = STAGED_TRIPS_CTE + """
SELECT 'read' AS stage, CAST(count(*) AS BIGINT) AS rows FROM trip_records
UNION ALL SELECT 'sampled', count(*) FROM trip_records
UNION ALL SELECT 'dropped_null_passengers', count(*) FILTER (WHERE passenger_count IS NULL) FROM trip_records
UNION ALL SELECT 'prepared', count(*) FILTER (WHERE passenger_count IS NOT NULL) FROM trip_records
UNION ALL SELECT 'text_rows', count(*) FROM processed_trips
UNION ALL SELECT 'staged', count(*) FROM stg
UNION ALL SELECT 'rejected', (SELECT count(*) FROM processed_trips) - (SELECT count(*) FROM stg)
"""

_METERED = "dropoff_datetime > pickup_datetime"
_MARCH_RECORDS = f"pickup_datetime >= TIMESTAMP '2026-03-01' AND pickup_datetime < TIMESTAMP '2026-04-01' AND {_METERED}"
_ZONES = "zones AS (SELECT location_id AS id, min(borough) AS borough FROM zone_lookup WHERE location_id IS NOT NULL GROUP BY 1)"

# Travel times for every pair of zones and part of the day, from the zones, boroughs or the city.
ZONE_TRAVEL_TIMES_SQL = f"""
WITH {_ZONES},
parts(part, first, last) AS (VALUES ('LateNight', 0, 4), ('Morning', 5, 11), ('Afternoon', 12, 16), ('Evening', 17, 20), ('Night', 21, 23)),
rides AS (SELECT p.id AS pu, d.id AS dof, p.borough AS pb, d.borough AS db, part, datediff('second', pickup_datetime, dropoff_datetime) AS s
  FROM trip_records JOIN zones p ON p.id = pu_location_id JOIN zones d ON d.id = do_location_id
  JOIN parts ON hour(pickup_datetime) BETWEEN first AND last WHERE {_METERED}),
by_zone AS (SELECT pu, dof, part, count(*) AS n, quantile_disc(s, 0.5) AS m, quantile_disc(s, 0.9) AS q FROM rides GROUP BY ALL),
by_borough AS (SELECT pb, db, part, count(*) AS n, quantile_disc(s, 0.5) AS m, quantile_disc(s, 0.9) AS q FROM rides GROUP BY ALL),
by_city AS (SELECT part, count(*) AS n, quantile_disc(s, 0.5) AS m, quantile_disc(s, 0.9) AS q FROM rides GROUP BY ALL)
SELECT p.id AS pu_location_id, d.id AS do_location_id, parts.part AS time_bucket,
  CASE WHEN z.n >= 10 THEN 'zones' WHEN b.n >= 10 THEN 'boroughs' ELSE 'city' END AS basis,
  CASE WHEN z.n >= 10 THEN z.n WHEN b.n >= 10 THEN b.n ELSE coalesce(c.n, 0) END AS trips,
  CASE WHEN z.n >= 10 THEN z.m WHEN b.n >= 10 THEN b.m ELSE c.m END AS median_seconds,
  CASE WHEN z.n >= 10 THEN z.q WHEN b.n >= 10 THEN b.q ELSE c.q END AS p90_seconds
FROM zones p CROSS JOIN zones d CROSS JOIN parts
LEFT JOIN by_zone z ON z.pu = p.id AND z.dof = d.id AND z.part = parts.part
LEFT JOIN by_borough b ON b.pb IS NOT DISTINCT FROM p.borough AND b.db IS NOT DISTINCT FROM d.borough AND b.part = parts.part
LEFT JOIN by_city c ON c.part = parts.part
"""

# Published trip groups of March 2026, level by level, each from the trips that the former left.
ANONYMOUS_TRIPS_SQL = f"""
WITH zones AS (SELECT location_id AS id, min(CASE WHEN zone = 'Outside of NYC' AND borough IS DISTINCT FROM 'Unknown' THEN zone ELSE borough END) AS borough
  FROM zone_lookup WHERE location_id IS NOT NULL GROUP BY 1),
rides AS (SELECT DISTINCT vendor_id, pickup_datetime AS t, dropoff_datetime AS u, CAST(pickup_datetime AS DATE) AS day, p.id AS pu, d.id AS dof,
  p.borough AS pb, d.borough AS db FROM trip_records JOIN zones p ON p.id = pu_location_id JOIN zones d ON d.id = do_location_id WHERE {_MARCH_RECORDS}),
one AS (SELECT *, count(*) OVER (PARTITION BY day, pu, dof) AS n FROM rides),
two AS (SELECT * EXCLUDE n, count(*) OVER (PARTITION BY day, pu, db) AS n FROM one WHERE n < 10),
three AS (SELECT * EXCLUDE n, count(*) OVER (PARTITION BY day, pb, db) AS n FROM two WHERE n < 10),
four AS (SELECT * EXCLUDE n, count(*) OVER (PARTITION BY pb, db) AS n FROM three WHERE n < 10),
shown AS (SELECT 1 AS level, day, pu, dof, pb, db, t, u FROM one WHERE n >= 10
  UNION ALL SELECT 2, day, pu, NULL, pb, db, t, u FROM two WHERE n >= 10
  UNION ALL SELECT 3, day, NULL, NULL, pb, db, t, u FROM three WHERE n >= 10
  UNION ALL SELECT 4, NULL, NULL, NULL, pb, db, t, u FROM four WHERE n >= 10)
SELECT level, day AS pickup_date, pu AS pu_location_id, dof AS do_location_id, pb AS pu_borough, db AS do_borough,
  count(*) AS trips, avg(datediff('second', t, u)) / 60 AS mean_minutes
FROM shown GROUP BY ALL
"""
