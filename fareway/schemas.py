"""Column names and types of the raw inputs and of every warehouse table."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw meter records: 20 columns in file order.
RAW_TRIP_FIELDS = [
    ("vendor_id", "int"),
    ("pickup_datetime", "timestamp_ntz"),
    ("dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "double"),
    ("trip_distance", "double"),
    ("ratecode_id", "int"),
    ("store_and_fwd_flag", "string"),
    ("pu_location_id", "int"),
    ("do_location_id", "int"),
    ("payment_type", "int"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("congestion_surcharge", "double"),
    ("airport_fee", "double"),
    ("cbd_congestion_fee", "double"),
]
RAW_TRIP_COLUMNS = [name for name, _ in RAW_TRIP_FIELDS]
_TYPES = {"int": T.IntegerType(), "timestamp_ntz": T.TimestampNTZType(), "double": T.DoubleType(),
          "string": T.StringType()}


def struct(fields: list[tuple[str, str]]) -> T.StructType:
    """A nullable StructType from (name, simple type name) pairs."""
    return T.StructType([T.StructField(n, _TYPES[t], True) for n, t in fields])


RAW_TRIP_SCHEMA = struct(RAW_TRIP_FIELDS)

ZONE_SCHEMA = struct([("location_id", "int"), ("borough", "string"), ("zone", "string"), ("service_zone", "string")])

# The ten money columns, in file order.
MONEY_COLUMNS = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee", "cbd_congestion_fee",
]

ZONE_LABELS = ["borough", "zone", "service_zone"]

# Prepared trips: the raw columns without the two location ids, then six zone labels.
PREPARED_COLUMNS = [c for c in RAW_TRIP_COLUMNS if c not in ("pu_location_id", "do_location_id")] + [
    f"{role}_{label}" for role in ("pu", "do") for label in ZONE_LABELS
]
PREPARED_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in PREPARED_COLUMNS])

# Staging money columns and the text column each comes from.
STAGE_MONEY = [
    ("FareAmount", "fare_amount"),
    ("Extra", "extra"),
    ("MtaTax", "mta_tax"),
    ("TipAmount", "tip_amount"),
    ("TollsAmount", "tolls_amount"),
    ("ImprovementSurcharge", "improvement_surcharge"),
    ("TotalAmount", "total_amount"),
    ("CongestionSurcharge", "congestion_surcharge"),
    ("AirportFee", "airport_fee"),
    ("CbdCongestionFee", "cbd_congestion_fee"),
]
MONEY_MEASURES = [name for name, _ in STAGE_MONEY]
TRIP_FLAGS = ["StoreAndForwardFlagBool", "IsAirportTrip", "IsCBDTrip", "IsCongestionSurcharge"]
LOCATION_NAMES = ["Borough", "Zone", "ServiceZone"]
PU_NAMES = ["PUBorough", "PUZone", "PUServiceZone"]
DO_NAMES = ["DOBorough", "DOZone", "DOServiceZone"]

STAGE_COLUMNS = (
    ["StgTripId", "PickupDT", "DropoffDT", "PickupDateKey", "DropoffDateKey", "PickupTimeKey", "DropoffTimeKey",
     "VendorName", "PassengerCount", "PassengerGroupCode", "TripDistance", "RateCodeDesc", "PaymentTypeDesc"]
    + TRIP_FLAGS + MONEY_MEASURES + PU_NAMES + DO_NAMES
    + ["TripDurationMinutes", "AverageSpeedMph", "TotalSurcharges", "NetAmountExclTips"]
)

TRIP_MEASURES = ["TripDistance"] + MONEY_MEASURES + [
    "TripDurationMinutes", "AverageSpeedMph", "TotalSurcharges", "NetAmountExclTips"]

FACT_KEYS = [
    "PickupDateKey", "DropoffDateKey", "PickupTimeKey", "DropoffTimeKey", "VendorKey", "PickupLocationKey",
    "DropoffLocationKey", "RateCodeKey", "PaymentTypeKey", "TripCharacteristicsKey", "PassengerGroupKey",
]
FACT_TRIP_COLUMNS = ["FactTripKey"] + FACT_KEYS + TRIP_MEASURES

CELL_KEYS = ["DateKey", "VendorKey", "PickupLocationKey"]
DAILY_TOTAL_COLUMNS = [
    "TripsCount", "TotalTripDistance", "TotalFareAmount", "TotalTotalAmount", "TotalTipAmount",
    "TotalTollsAmount", "TotalDurationMinutes",
]
DAILY_OCCUPANCY_COLUMNS = ["MaxSimultaneousTrips", "OpenTripsAtPeakHourMorning", "OpenTripsAtPeakHourNight"]
DAILY_FACT_COLUMNS = CELL_KEYS + DAILY_TOTAL_COLUMNS + DAILY_OCCUPANCY_COLUMNS

# Natural cell of the daily snapshot: pickup day, vendor name and pickup location names.
NATURAL_CELL = ["DateKey", "VendorName", "Borough", "Zone", "ServiceZone"]
NATURAL_DAILY_COLUMNS = NATURAL_CELL + DAILY_TOTAL_COLUMNS + DAILY_OCCUPANCY_COLUMNS

# Tables of one warehouse build, in load order.
WAREHOUSE_TABLES = [
    "stg_trip", "dim_date", "dim_time_of_day", "dim_vendor", "dim_location", "dim_rate_code",
    "dim_payment_type", "dim_passenger_group", "dim_trip_characteristics", "fact_trip", "fact_daily_zone_vendor",
]
