"""Wide views over the star schema for ad-hoc analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway import schemas
from fareway.sources.store import Warehouse


def trip_star_view(wh: Warehouse) -> DataFrame:
    """Each trip fact row with the labels of every dimension role it points to.

    All dimensions are broadcast lookups, so the view is a single map-side pass over
    the fact and stays partitioned like it.
    """
    f = wh.table("fact_trip")
    pu_day = wh.lookup("dim_date").select(F.col("DateKey").alias("PickupDateKey"), F.col("FullDate").alias("PickupDate"))
    do_day = wh.lookup("dim_date").select(F.col("DateKey").alias("DropoffDateKey"),
                                          F.col("FullDate").alias("DropoffDate"))
    pu_time = wh.lookup("dim_time_of_day").select(F.col("TimeKey").alias("PickupTimeKey"),
                                                  F.col("Hour").alias("PickupHour"),
                                                  F.col("TimeBucket").alias("PickupTimeBucket"))
    loc = wh.lookup("dim_location")
    pu_loc = loc.select(F.col("LocationKey").alias("PickupLocationKey"),
                        *[F.col(a).alias(b) for a, b in zip(schemas.LOCATION_NAMES, schemas.PU_NAMES)])
    do_loc = loc.select(F.col("LocationKey").alias("DropoffLocationKey"),
                        *[F.col(a).alias(b) for a, b in zip(schemas.LOCATION_NAMES, schemas.DO_NAMES)])
    joined = (f.join(pu_day, "PickupDateKey", "left").join(do_day, "DropoffDateKey", "left")
              .join(pu_time, "PickupTimeKey", "left")
              .join(wh.lookup("dim_vendor"), "VendorKey", "left")
              .join(pu_loc, "PickupLocationKey", "left").join(do_loc, "DropoffLocationKey", "left")
              .join(wh.lookup("dim_rate_code"), "RateCodeKey", "left")
              .join(wh.lookup("dim_payment_type"), "PaymentTypeKey", "left")
              .join(wh.lookup("dim_passenger_group").select("PassengerGroupKey", "PassengerGroupCode"),
                    "PassengerGroupKey", "left")
              .join(wh.lookup("dim_trip_characteristics"), "TripCharacteristicsKey", "left"))
    return joined.select(
        "FactTripKey", "PickupDate", "PickupHour", "PickupTimeBucket", "DropoffDate", "VendorName", "VendorCode",
        *schemas.PU_NAMES, *schemas.DO_NAMES, "RateCodeDesc", "PaymentTypeDesc", "PassengerGroupCode",
        *schemas.TRIP_FLAGS, "TripDistance", *schemas.MONEY_MEASURES, "TripDurationMinutes", "AverageSpeedMph",
    )
