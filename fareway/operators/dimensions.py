"""Dimension builders over staged trips.

Each dimension is a distinct or aggregate over a few staging columns (partial
aggregation happens before the shuffle, so hot labels cost no more than rare ones),
then numbered by its natural key. Their size is bounded by the distinct labels, not by
the trips. A full build collects the members of all dimensions in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway import schemas
from fareway.functions import calendar as cal
from fareway.functions import codes
from fareway.functions import text as tx
from fareway.operators.keys import literal_rows, number_rows


def dim_date(stg: DataFrame) -> DataFrame:
    """Every calendar day from the earliest pickup date to the latest dropoff date.

    No gaps and no cap on length; an empty input gives no rows. Monday is day 1, the
    weekend is Saturday and Sunday, month and weekday names are full English names.
    """
    bounds = stg.agg(
        F.min(F.to_date("PickupDT")).alias("lo"),
        F.max(F.to_date("DropoffDT")).alias("hi"),
    ).filter(F.col("lo").isNotNull() & (F.col("lo") <= F.col("hi")))
    days = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("FullDate"))
    return calendar_rows(days)


def calendar_rows(days: DataFrame) -> DataFrame:
    """Calendar attributes for a column ``FullDate`` of dates."""
    d = F.col("FullDate")
    dow = (F.weekday(d) + 1).cast("int")
    return days.select(
        cal.date_key(d).alias("DateKey"),
        d.alias("FullDate"),
        F.dayofmonth(d).cast("int").alias("Day"),
        F.month(d).cast("int").alias("Month"),
        F.date_format(d, "MMMM").alias("MonthName"),
        F.quarter(d).cast("int").alias("Quarter"),
        F.year(d).cast("int").alias("Year"),
        dow.alias("DayOfWeekNumber"),
        F.date_format(d, "EEEE").alias("DayOfWeekName"),
        (dow >= 6).cast("int").alias("IsWeekend"),
    )


def dim_time_of_day(spark: SparkSession) -> DataFrame:
    """The 1,440 minutes of a day with an HH:MM label and a named part of the day."""
    minutes = spark.range(0, 1440, numPartitions=1).select(F.col("id").cast("int").alias("TimeKey"))
    hour = (F.col("TimeKey") / 60).cast("int")
    bucket = None
    for label, first_hour in reversed(codes.TIME_BUCKETS):
        cond = hour >= first_hour
        bucket = F.when(cond, F.lit(label)) if bucket is None else bucket.when(cond, F.lit(label))
    return minutes.select(
        "TimeKey",
        hour.alias("Hour"),
        (F.col("TimeKey") % 60).cast("int").alias("Minute"),
        F.concat(F.lpad(hour.cast("string"), 2, "0"), F.lit(":"),
                 F.lpad((F.col("TimeKey") % 60).cast("string"), 2, "0")).alias("TimeLabel"),
        bucket.alias("TimeBucket"),
    )


def dim_vendor(stg: DataFrame, vendor_codes: dict = codes.WAREHOUSE_VENDOR_CODES) -> DataFrame:
    """One row per distinct vendor name, with the warehouse vendor code (null if unlisted)."""
    names = stg.select("VendorName").distinct()
    keyed = number_rows(names, ["VendorName"], "VendorKey")
    return keyed.select("VendorKey", codes.lookup(vendor_codes, F.col("VendorName")).cast("int").alias("VendorCode"),
                        "VendorName")


def location_flag(service_zone, zone) -> F.Column:
    """Airport by name: service zone 'Airports' or a zone containing 'airport', any case."""
    return tx.equals_ci(service_zone, "Airports") | tx.contains_ci(zone, "airport")


def location_uses(stg: DataFrame) -> DataFrame:
    """Both roles of every trip as rows of (Borough, Zone, ServiceZone, fee flags).

    One scan: each trip yields its pickup and its dropoff names through ``inline``.
    """
    def role(names):
        return F.struct(
            *[F.col(n).alias(o) for n, o in zip(names, schemas.LOCATION_NAMES)],
            (F.col("AirportFee") > 0).alias("airport_fee"),
            (F.col("CbdCongestionFee") > 0).alias("cbd_fee"),
        )

    return stg.select(F.inline(F.array(role(schemas.PU_NAMES), role(schemas.DO_NAMES))))


def location_members(stg: DataFrame) -> DataFrame:
    """Distinct locations with the trip-fee evidence seen for them in either role."""
    return location_uses(stg).groupBy(*schemas.LOCATION_NAMES).agg(
        F.max(F.col("airport_fee").cast("int")).alias("fee_airport"),
        F.max(F.col("cbd_fee").cast("int")).alias("fee_cbd"),
    )


def finish_locations(members: DataFrame) -> DataFrame:
    """Location rows from members with fee evidence, still without a surrogate key."""
    is_airport = (F.coalesce(F.col("fee_airport"), F.lit(0)) == 1) | location_flag("ServiceZone", "Zone")
    return members.select(
        F.crc32(F.concat_ws("|", *schemas.LOCATION_NAMES).cast("binary")).cast("bigint").alias("LocationID"),
        *schemas.LOCATION_NAMES,
        is_airport.cast("int").alias("IsAirport"),
        F.coalesce(F.col("fee_cbd"), F.lit(0)).cast("int").alias("IsCBD"),
    )


def dim_location(stg: DataFrame) -> DataFrame:
    """One row per distinct (Borough, Zone, ServiceZone) over pickup and dropoff labels.

    ``LocationID`` is the CRC-32 of 'Borough|Zone|ServiceZone' in UTF-8. ``IsAirport`` is
    1 if a trip using the location in either role paid an airport fee, or the names say
    airport; ``IsCBD`` is 1 if such a trip paid the congestion-zone fee.
    """
    return keyed_locations(finish_locations(location_members(stg)))


def keyed_locations(rows: DataFrame) -> DataFrame:
    """Finished locations with surrogate keys in the order of their names."""
    keyed = number_rows(rows, schemas.LOCATION_NAMES, "LocationKey")
    return keyed.select("LocationKey", "LocationID", *schemas.LOCATION_NAMES, "IsAirport", "IsCBD")


def dim_rate_code(stg: DataFrame) -> DataFrame:
    """One row per distinct rate label."""
    return number_rows(stg.select("RateCodeDesc").distinct(), ["RateCodeDesc"], "RateCodeKey").select(
        "RateCodeKey", "RateCodeDesc")


def dim_payment_type(stg: DataFrame) -> DataFrame:
    """One row per distinct payment label."""
    return number_rows(stg.select("PaymentTypeDesc").distinct(), ["PaymentTypeDesc"], "PaymentTypeKey").select(
        "PaymentTypeKey", "PaymentTypeDesc")


def dim_passenger_group(spark: SparkSession) -> DataFrame:
    """The five fixed passenger bands, keyed 1..5 in their listed order, used or not."""
    rows = [(i + 1, code, desc, lo, hi) for i, (code, desc, lo, hi) in enumerate(codes.PASSENGER_GROUPS)]
    return literal_rows(spark, rows, [("PassengerGroupKey", "int"), ("PassengerGroupCode", "string"),
                                      ("PassengerGroupDesc", "string"), ("MinPassengers", "int"),
                                      ("MaxPassengers", "int")])


def dim_trip_characteristics(stg: DataFrame) -> DataFrame:
    """One row per combination of the four trip flags that occurs, at most 16."""
    combos = stg.select(*schemas.TRIP_FLAGS).distinct()
    return number_rows(combos, schemas.TRIP_FLAGS, "TripCharacteristicsKey").select(
        "TripCharacteristicsKey", *schemas.TRIP_FLAGS)


def dimension_members(stg: DataFrame) -> DataFrame:
    """Every distinct label, flag combination and location of the staged trips, in one pass.

    One row per kind and labels, with the fee evidence of locations and, on the vendors, the
    first and last day of their trips.
    """
    def member(kind: str, labels: list[str], airport=None, cbd=None, first=None, last=None) -> F.Column:
        return F.struct(F.lit(kind).alias("kind"), F.array(*[F.col(c).cast("string") for c in labels]).alias("labels"),
                        F.lit(airport).cast("int").alias("fee_airport"), F.lit(cbd).cast("int").alias("fee_cbd"),
                        F.lit(first).cast("date").alias("first"), F.lit(last).cast("date").alias("last"))

    fees = F.col("AirportFee") > 0, F.col("CbdCongestionFee") > 0
    uses = stg.select(F.inline(F.array(
        member("vendor", ["VendorName"], first=F.to_date("PickupDT"), last=F.to_date("DropoffDT")),
        member("rate", ["RateCodeDesc"]), member("payment", ["PaymentTypeDesc"]), member("flags", schemas.TRIP_FLAGS),
        member("location", schemas.PU_NAMES, *fees), member("location", schemas.DO_NAMES, *fees))))
    return uses.groupBy("kind", "labels").agg(
        F.max("fee_airport").alias("fee_airport"), F.max("fee_cbd").alias("fee_cbd"),
        F.min("first").alias("PickupDT"), F.max("last").alias("DropoffDT"))


def build_dimensions(stg: DataFrame) -> dict[str, DataFrame]:
    """All eight dimensions of the star schema, keyed by table name, from one pass over the trips."""
    spark = stg.sparkSession
    members = dimension_members(stg).checkpoint()

    def of(kind: str, names: list[str]) -> DataFrame:
        types = {name: stg.schema[name].dataType if name in stg.columns else "string" for name in names}
        labels = [F.col("labels")[i].cast(types[name]).alias(name) for i, name in enumerate(names)]
        return members.where(F.col("kind") == kind).select(*labels, "fee_airport", "fee_cbd", "PickupDT", "DropoffDT")

    return {
        "dim_date": dim_date(of("vendor", ["VendorName"])),
        "dim_time_of_day": dim_time_of_day(spark),
        "dim_vendor": dim_vendor(of("vendor", ["VendorName"])),
        "dim_location": keyed_locations(finish_locations(of("location", schemas.LOCATION_NAMES))),
        "dim_rate_code": dim_rate_code(of("rate", ["RateCodeDesc"])),
        "dim_payment_type": dim_payment_type(of("payment", ["PaymentTypeDesc"])),
        "dim_passenger_group": dim_passenger_group(spark),
        "dim_trip_characteristics": dim_trip_characteristics(of("flags", schemas.TRIP_FLAGS)),
    }
