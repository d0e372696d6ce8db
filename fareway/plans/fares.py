"""What a ride usually costs, learned from earlier trips, beside what was charged.

For every rate code the usual fare is a base, a price per mile and a price per minute. They are
the ones with the least sum of absolute errors over earlier trips, so that single wrong fares
don't move them. Earlier trips are first reduced to cells of like distance, length and fare in one
pass; all fitting works on that table, whose size doesn't grow with the number of trips.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareway.functions.calendar import elapsed_seconds
from fareway.operators.keys import literal_rows
from fareway.plans.trip_patterns import picked_up_within

# Longer rides are taken for errors of the meter: nothing is learned from them.
MAX_MILES = 100
MAX_MINUTES = 180
# Rounds of fitting, each weighing the cells by their error in the one before.
ROUNDS = 8
# Errors in dollars below this count as equal.
LEAST_ERROR = 0.05
# A rate code with fewer earlier trips is priced as all codes together.
MIN_TRIPS = 20
AUDITED_COLUMNS = ["vendor_id", "pickup_datetime", "dropoff_datetime", "trip_distance", "ratecode_id",
                   "pu_location_id", "do_location_id", "fare_amount"]

# What tells prices apart: by_time (for rides without a believable distance), any_code (all codes together), ratecode_id.
RATE = ["by_time", "any_code", "ratecode_id"]
# Base, price per mile and price per minute of each rate.
Prices = dict[tuple[bool, bool, int | None], list[float]]


def plausible_distance() -> Column:
    """Whether the metered distance can be believed; false if it is null or not a number."""
    return F.coalesce(F.col("trip_distance").between(0, MAX_MILES), F.lit(False))


def fare_cells(earlier: DataFrame) -> DataFrame:
    """Earlier rides as cells of like distance, length and fare: their rate, n and the means miles, minutes and fare.

    Each cell occurs for its own code and for all codes, both with its miles and by time alone.
    """
    miles, minutes, fare = F.col("trip_distance"), F.col("minutes"), F.col("fare_amount")
    cells = earlier.where(plausible_distance() & (minutes <= MAX_MINUTES)).groupBy(
        "ratecode_id", F.round(miles * 2).alias("_miles"), F.round(minutes / 2).alias("_minutes"), F.round(fare).alias("_fare"))
    # Sums of whole numbers are the same in any order.
    means = cells.agg(F.count("*").alias("n"), *[
        (F.sum(F.round(c * unit).cast("bigint")) / unit / F.count("*")).alias(name)
        for name, c, unit in (("miles", miles, 1000), ("minutes", minutes, 60), ("fare", fare, 100))])
    rates = F.inline(F.array(*[
        F.struct(F.lit(by_time).alias("by_time"), F.lit(any_code).alias("any_code"),
                 (F.lit(None).cast("int") if any_code else F.col("ratecode_id")).alias("ratecode_id"),
                 (F.lit(0.0) if by_time else F.col("miles")).alias("miles"))
        for by_time in (False, True) for any_code in (False, True)]))
    return means.select(rates, "n", "minutes", "fare")


def with_usual_fare(rides: DataFrame, prices: Prices) -> DataFrame:
    """``rides`` (their rate, miles and minutes) with usual_fare; null where the rate has no prices."""
    table = literal_rows(rides.sparkSession, [(*rate, *p) for rate, p in prices.items()],
                         [("_by_time", "boolean"), ("_any_code", "boolean"), ("_code", "int"),
                          ("_base", "double"), ("_mile", "double"), ("_minute", "double")])
    same = (F.col("by_time") == F.col("_by_time")) & (F.col("any_code") == F.col("_any_code")) & F.col("ratecode_id").eqNullSafe(F.col("_code"))
    # The prices have a few rows per rate code, so they are small by nature.
    return rides.join(F.broadcast(table), same, "left").withColumn(
        "usual_fare", F.expr("_base + _mile * miles + _minute * minutes")).drop(*table.columns)


def learn_prices(cells: DataFrame) -> Prices:
    """The prices of each rate with the least sum of absolute errors over ``cells``."""
    features = [F.lit(1.0), F.col("miles"), F.col("minutes")]
    products = [(i, j) for i in range(3) for j in range(i, 3)]
    weighed = cells.withColumn("weight", F.col("n"))
    prices: Prices = {}
    for _ in range(ROUNDS):
        terms = [features[i] * features[j] for i, j in products] + [f * F.col("fare") for f in features]
        sums = weighed.groupBy(*RATE).agg(F.sum("n"), *[F.sum((F.col("weight") * t).cast("decimal(38,6)")).cast("double") for t in terms])
        for by_time, any_code, code, n, *totals in sums.collect():
            if n < MIN_TRIPS and not any_code:
                continue
            square = np.zeros((3, 3))
            for (i, j), value in zip(products, totals):
                square[i, j] = square[j, i] = value
            # Where rides are too alike to tell what they were charged for, it was the base.
            square[[1, 2], [1, 2]] += 1e-6 * square[0, 0]
            prices[by_time, any_code, code] = np.linalg.solve(square, totals[6:]).round(6).tolist()
        error = F.abs(F.col("usual_fare") - F.col("fare"))
        weighed = with_usual_fare(cells, prices).where("usual_fare IS NOT NULL").withColumn(
            "weight", F.col("n") / F.greatest(error, F.lit(LEAST_ERROR)))
    return prices


def audit_fares(trips: DataFrame, first_day: dt.date, n_days: int = 7) -> DataFrame:
    """Every ride picked up in ``n_days`` days from ``first_day``, with fare_amount and expected_fare.

    Prices are learned only from rides picked up before ``first_day``. Rides without a believable
    distance are priced by their time. Records without a positive fare or whose dropoff isn't
    after the pickup don't count; repeated ones count each time. Without earlier rides every
    expected_fare is 0.
    """
    minutes = elapsed_seconds("pickup_datetime", "dropoff_datetime") / 60
    rides = trips.where("fare_amount > 0 AND NOT isnan(fare_amount) AND dropoff_datetime > pickup_datetime").select(
        *AUDITED_COLUMNS, minutes.alias("minutes"))
    earlier = rides.where(F.col("pickup_datetime") < F.lit(str(first_day)).cast("timestamp_ntz"))
    prices = learn_prices(fare_cells(earlier).checkpoint())
    # Codes that are new or rare cost what all codes together do.
    known = [code for by_time, any_code, code in prices if not by_time and not any_code]
    is_known = F.coalesce(F.col("ratecode_id").isin([c for c in known if c is not None]), F.lit(None in known))
    audited = rides.where(picked_up_within((first_day, first_day + dt.timedelta(days=n_days)))).select(
        F.struct(*AUDITED_COLUMNS).alias("ride"), (~plausible_distance()).alias("by_time"), (~is_known).alias("any_code"),
        F.when(is_known, F.col("ratecode_id")).alias("ratecode_id"),
        F.when(plausible_distance(), F.col("trip_distance")).otherwise(0.0).alias("miles"), "minutes")
    expected = F.round(F.greatest(F.coalesce("usual_fare", F.lit(0.0)), F.lit(0.0)), 2)
    return with_usual_fare(audited, prices).select("ride.*", expected.alias("expected_fare"))
