"""Integrity checks of a stored warehouse, each returning a table of findings.

Foreign keys, unique keys and column rules are checked after the load instead of being
enforced while writing. Each check makes one pass per table: the referenced dimensions
are broadcast into a single scan of a fact, and all column rules of a table are
``count_if`` terms of a single aggregate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway import schemas
from fareway.functions import codes
from fareway.operators.keys import broadcast_if_small

# Foreign keys: (table, column, referenced table, referenced column).
FOREIGN_KEYS = [
    ("fact_trip", "PickupDateKey", "dim_date", "DateKey"),
    ("fact_trip", "DropoffDateKey", "dim_date", "DateKey"),
    ("fact_trip", "PickupTimeKey", "dim_time_of_day", "TimeKey"),
    ("fact_trip", "DropoffTimeKey", "dim_time_of_day", "TimeKey"),
    ("fact_trip", "VendorKey", "dim_vendor", "VendorKey"),
    ("fact_trip", "PickupLocationKey", "dim_location", "LocationKey"),
    ("fact_trip", "DropoffLocationKey", "dim_location", "LocationKey"),
    ("fact_trip", "RateCodeKey", "dim_rate_code", "RateCodeKey"),
    ("fact_trip", "PaymentTypeKey", "dim_payment_type", "PaymentTypeKey"),
    ("fact_trip", "TripCharacteristicsKey", "dim_trip_characteristics", "TripCharacteristicsKey"),
    ("fact_trip", "PassengerGroupKey", "dim_passenger_group", "PassengerGroupKey"),
    ("fact_daily_zone_vendor", "DateKey", "dim_date", "DateKey"),
    ("fact_daily_zone_vendor", "VendorKey", "dim_vendor", "VendorKey"),
    ("fact_daily_zone_vendor", "PickupLocationKey", "dim_location", "LocationKey"),
]

# Primary and unique keys: (table, columns).
UNIQUE_KEYS = [
    ("stg_trip", ["StgTripId"]),
    ("dim_date", ["DateKey"]),
    ("dim_time_of_day", ["TimeKey"]),
    ("dim_vendor", ["VendorKey"]),
    ("dim_vendor", ["VendorName"]),
    ("dim_vendor", ["VendorCode"]),
    ("dim_location", ["LocationKey"]),
    ("dim_location", ["LocationID"]),
    ("dim_location", ["Borough", "Zone", "ServiceZone"]),
    ("dim_rate_code", ["RateCodeKey"]),
    ("dim_rate_code", ["RateCodeDesc"]),
    ("dim_payment_type", ["PaymentTypeKey"]),
    ("dim_payment_type", ["PaymentTypeDesc"]),
    ("dim_passenger_group", ["PassengerGroupKey"]),
    ("dim_passenger_group", ["PassengerGroupCode"]),
    ("dim_trip_characteristics", ["TripCharacteristicsKey"]),
    ("dim_trip_characteristics", schemas.TRIP_FLAGS),
    ("fact_trip", ["FactTripKey"]),
    ("fact_daily_zone_vendor", schemas.CELL_KEYS),
]

# Columns that may hold nulls; every other warehouse column is required.
NULLABLE = {
    "stg_trip": {"PickupDT", "DropoffDT", "PickupDateKey", "DropoffDateKey", "PickupTimeKey", "DropoffTimeKey",
                 "PassengerCount", "TripDurationMinutes", "AverageSpeedMph", "TotalSurcharges",
                 "NetAmountExclTips"},
    "fact_trip": {"AverageSpeedMph"},
    "dim_vendor": {"VendorCode"},
    "dim_passenger_group": {"MaxPassengers"},
}

_ZONE_WIDTHS = {"Borough": 60, "Zone": 120, "ServiceZone": 60}

# Character limits of label columns, per table.
WIDTHS = {
    "stg_trip": {"VendorName": 100, "PassengerGroupCode": 10, "RateCodeDesc": 50, "PaymentTypeDesc": 50,
                 **{f"{role}{k}": v for role in ("PU", "DO") for k, v in _ZONE_WIDTHS.items()}},
    "dim_vendor": {"VendorName": 100},
    "dim_location": dict(_ZONE_WIDTHS),
    "dim_rate_code": {"RateCodeDesc": 50},
    "dim_payment_type": {"PaymentTypeDesc": 60},
    "dim_passenger_group": {"PassengerGroupCode": 10, "PassengerGroupDesc": 50},
    "dim_date": {"MonthName": 15, "DayOfWeekName": 10},
    "dim_time_of_day": {"TimeLabel": 20, "TimeBucket": 20},
}

_TRIP_DECIMALS = {"TripDistance": (10, 3), **{m: (10, 2) for m in schemas.MONEY_MEASURES},
                  "TripDurationMinutes": (10, 2), "AverageSpeedMph": (10, 3),
                  "TotalSurcharges": (10, 2), "NetAmountExclTips": (10, 2)}

# Declared decimal precision and scale of measure columns, per table.
DECIMALS = {
    "stg_trip": _TRIP_DECIMALS,
    "fact_trip": _TRIP_DECIMALS,
    "fact_daily_zone_vendor": {"TotalTripDistance": (14, 3), **{
        c: (14, 2) for c in ["TotalFareAmount", "TotalTotalAmount", "TotalTipAmount", "TotalTollsAmount",
                             "TotalDurationMinutes"]}},
}


def _rows_from_wide(wide: DataFrame, labels: list[str], name_col: str, value_col: str) -> DataFrame:
    """Turns a one-row aggregate with columns _v0.._vN into rows of (label, value)."""
    cols = [f"_v{i}" for i in range(len(labels))]
    long = wide.unpivot([], cols, "_name", value_col)
    names = codes.lookup(dict(zip(cols, labels)), F.col("_name"))
    return long.select(names.alias(name_col), F.col(value_col).cast("bigint").alias(value_col))


def check_foreign_keys(tables: dict[str, DataFrame], sizes: dict[str, int] | None = None) -> DataFrame:
    """Orphans per foreign key: non-null values that match no key of the dimension.

    Returns constraint_name ('table.column') and orphans, one row per constraint.
    """
    sizes = sizes or {}
    results = []
    for table in dict.fromkeys(t for t, *_ in FOREIGN_KEYS):
        fks = [fk for fk in FOREIGN_KEYS if fk[0] == table]
        df = tables[table].select(*dict.fromkeys(col for _, col, _, _ in fks))
        terms = []
        for i, (_, col, ref_table, ref_col) in enumerate(fks):
            marker = f"_hit{i}"
            keys = tables[ref_table].select(F.col(ref_col).alias(f"_ref{i}")).distinct().withColumn(marker, F.lit(1))
            df = df.join(broadcast_if_small(keys, sizes.get(ref_table)), F.col(col) == F.col(f"_ref{i}"), "left")
            terms.append(F.count_if(F.col(col).isNotNull() & F.col(marker).isNull()).alias(f"_v{i}"))
        wide = df.agg(*terms)
        results.append(_rows_from_wide(wide, [f"{table}.{c}" for _, c, _, _ in fks], "constraint_name", "orphans"))
    return reduce(DataFrame.unionByName, results)


def check_unique_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Duplicates per declared key: distinct key values held by more than one row.

    Key values with a null part are ignored. Returns key_name ('table(col,col)') and
    duplicates, one row per key.
    """
    results = []
    for table, cols in UNIQUE_KEYS:
        df = tables[table].select(*cols)
        for c in cols:
            df = df.filter(F.col(c).isNotNull())
        dup = df.groupBy(*cols).count().filter(F.col("count") > 1)
        results.append(dup.agg(F.count(F.lit(1)).cast("bigint").alias("duplicates"))
                       .select(F.lit(f"{table}({','.join(cols)})").alias("key_name"), "duplicates"))
    return reduce(DataFrame.unionByName, results)


def _limit_terms(table: str, df: DataFrame) -> list[tuple[str, str, F.Column]]:
    terms = []
    nullable = NULLABLE.get(table, set())
    for c in df.columns:
        if c not in nullable:
            terms.append((c, "not_null", F.count_if(F.col(c).isNull())))
    for c, limit in WIDTHS.get(table, {}).items():
        if c in df.columns:
            terms.append((c, "width", F.count_if(F.char_length(F.col(c)) > limit)))
    for c, (p, s) in DECIMALS.get(table, {}).items():
        if c in df.columns:
            bound = F.lit(10 ** (p - s)).cast("decimal(38,0)")
            beyond = F.abs(F.col(c).cast("decimal(38,10)")) >= bound
            if c not in nullable:  # staging leaves out only numbers that are too wide for the column
                beyond = F.col(c).isNull() | beyond
            terms.append((c, "range", F.count_if(beyond)))
    return terms


def check_column_limits(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking a column rule, per (table, column, rule) with at least one.

    Rules: 'not_null' for required columns, 'width' for labels over their character
    limit, 'range' for decimals beyond their declared precision.
    """
    results = []
    for table, df in tables.items():
        terms = _limit_terms(table, df)
        if not terms:
            continue
        names = [f"{c}|{rule}" for c, rule, _ in terms]
        wide = df.agg(*[expr.alias(f"_v{i}") for i, (_, _, expr) in enumerate(terms)])
        long = _rows_from_wide(wide, names, "_what", "violations")
        results.append(long.select(
            F.lit(table).alias("table_name"),
            F.split_part(F.col("_what"), F.lit("|"), F.lit(1)).alias("column_name"),
            F.split_part(F.col("_what"), F.lit("|"), F.lit(2)).alias("rule"),
            F.col("violations").cast("bigint").alias("violations"),
        ))
    return reduce(DataFrame.unionByName, results).filter(F.col("violations") > 0)
