"""Staging: type, clean and derive prepared text trips, and set rejected rows aside.

Staging is one projection and one filter over the text rows, with no shuffle, so it
scales with the input and runs as a single pipelined stage per file split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway import schemas
from fareway.functions import calendar as cal
from fareway.functions import text as tx

# Name of the column that carries a stable row id from the source, when it has one.
SOURCE_ROW_ID = "source_row_id"

_PICKUP = "_pickup_ts"
_DROPOFF = "_dropoff_ts"


def with_rejection_reason(processed: DataFrame) -> DataFrame:
    """Adds the parsed timestamps and ``reason``, null for rows that staging keeps.

    Reasons, first match wins: 'bad_pickup' (pickup null or not yyyy-MM-dd HH:mm:ss),
    'bad_dropoff' (dropoff does not parse), 'not_after_pickup' (dropoff not after pickup).
    """
    parsed = processed.withColumns({
        _PICKUP: tx.parse_wallclock("pickup_datetime"),
        _DROPOFF: tx.parse_wallclock("dropoff_datetime"),
    })
    pu, do = F.col(_PICKUP), F.col(_DROPOFF)
    reason = (
        F.when(pu.isNull(), F.lit("bad_pickup"))
        .when(do.isNull(), F.lit("bad_dropoff"))
        .when(do <= pu, F.lit("not_after_pickup"))
    )
    return parsed.withColumn("reason", reason)


def _positive(c: str):
    return F.coalesce(F.col(c) > 0, F.lit(False))


def _staged_projection(df: DataFrame, id_col: str | None) -> DataFrame:
    pu, do = F.col(_PICKUP), F.col(_DROPOFF)
    seconds = cal.elapsed_seconds(pu, do)
    money = {name: tx.parse_amount(src, 10, 2) for name, src in schemas.STAGE_MONEY}
    labels = {
        "VendorName": tx.clean_label("vendor_id"),
        "RateCodeDesc": tx.clean_label("ratecode_id"),
        "PaymentTypeDesc": tx.clean_label("payment_type"),
        "PUBorough": tx.clean_label("pu_borough"),
        "PUZone": tx.clean_label("pu_zone"),
        "PUServiceZone": tx.clean_label("pu_service_zone"),
        "DOBorough": tx.clean_label("do_borough"),
        "DOZone": tx.clean_label("do_zone"),
        "DOServiceZone": tx.clean_label("do_service_zone"),
    }
    row_id = F.col(id_col).cast("bigint") if id_col else F.monotonically_increasing_id()
    base = df.select(
        row_id.alias("StgTripId"),
        pu.alias("PickupDT"),
        do.alias("DropoffDT"),
        cal.date_key(pu).alias("PickupDateKey"),
        cal.date_key(do).alias("DropoffDateKey"),
        cal.time_key(pu).alias("PickupTimeKey"),
        cal.time_key(do).alias("DropoffTimeKey"),
        *[expr.alias(name) for name, expr in labels.items()],
        tx.parse_count("passenger_count").alias("PassengerCount"),
        tx.parse_amount("trip_distance", 10, 3).alias("TripDistance"),
        tx.parse_flag("store_and_fwd_flag").alias("StoreAndForwardFlagBool"),
        *[expr.alias(name) for name, expr in money.items()],
        seconds.alias("_seconds"),
    )
    airport = _positive("AirportFee") | tx.equals_ci("PUServiceZone", "Airports") | tx.contains_ci("PUZone", "airport")
    derived = base.withColumns({
        "PassengerGroupCode": tx.passenger_group("PassengerCount"),
        "IsAirportTrip": airport.cast("int"),
        "IsCBDTrip": _positive("CbdCongestionFee").cast("int"),
        "IsCongestionSurcharge": _positive("CongestionSurcharge").cast("int"),
        "TripDurationMinutes": cal.duration_minutes("_seconds"),
        "AverageSpeedMph": cal.speed_mph("TripDistance", "_seconds"),
        "TotalSurcharges": (
            F.col("Extra") + F.col("MtaTax") + F.col("TollsAmount") + F.col("ImprovementSurcharge")
            + F.col("CongestionSurcharge") + F.col("AirportFee") + F.col("CbdCongestionFee")
        ).try_cast("decimal(10,2)"),
        "NetAmountExclTips": (F.col("TotalAmount") - F.col("TipAmount")).try_cast("decimal(10,2)"),
    })
    return derived.select(*schemas.STAGE_COLUMNS)


def stage_trips(processed: DataFrame, id_col: str | None = SOURCE_ROW_ID) -> DataFrame:
    """Typed staging rows of the prepared text trips that have a valid time span.

    ``processed`` holds the 24 text columns. Rows whose pickup and dropoff parse as
    yyyy-MM-dd HH:mm:ss with pickup strictly first are kept, repeats included. The id
    comes from ``id_col`` when the source provides one (see ``sources.tables``), which
    keeps it stable under recomputation; otherwise a generated id is used, and the
    result should be written before it is reused.
    """
    if id_col and id_col not in processed.columns:
        id_col = None
    checked = with_rejection_reason(processed)
    return _staged_projection(checked.filter(F.col("reason").isNull()), id_col)


def quarantine_invalid_trips(processed: DataFrame) -> DataFrame:
    """The text rows that staging rejects, unchanged, each with its rejection reason."""
    checked = with_rejection_reason(processed)
    return checked.filter(F.col("reason").isNotNull()).select(*schemas.PREPARED_COLUMNS, "reason")
