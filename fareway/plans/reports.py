"""Report datasets: the table behind each chart of the monthly report.

Each function extends the plan of the query it reads, so only the final rows of the
report ever reach the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareway.functions import text as tx
from fareway.functions.calendar import DEFAULT_PERIOD
from fareway.plans import queries

# The weekend day names, the columns of the airport value matrix.
WEEKEND_DAYS = ("Saturday", "Sunday")

# Boroughs shown in the half-month change chart.
CHANGE_BOROUGHS = ("Brooklyn", "Manhattan", "Queens")


def _half_up_ratio(numerator, denominator, places: int):
    """round(100 * n / d, places) half up, in integer arithmetic; null when d is 0.

    For non-negative counts: floor((2 * 10^places * 100 * n + d) / (2 * d)) / 10^places.
    """
    scale = 10 ** places
    n = numerator.cast("decimal(38,0)")
    d = denominator.cast("decimal(38,0)")
    scaled = F.floor((n * (2 * 100 * scale) + d) / (d * 2))
    return F.when(d > 0, (scaled / scale).cast(f"decimal(10,{places})"))


def kpis(daily: DataFrame) -> DataFrame:
    """Trips, revenue and revenue per trip of the period.

    Taken from the total row (null date) when present, else summed over the days; no
    rows at all give 0 trips and 0 revenue. Revenue per trip is rounded half up to 2
    places, null for 0 trips.
    """
    is_total = F.col("FullDate").isNull()
    summary = daily.agg(
        F.coalesce(F.max(F.when(is_total, F.col("Trips"))), F.sum(F.when(~is_total, F.col("Trips"))),
                   F.lit(0)).cast("bigint").alias("Trips"),
        F.coalesce(F.max(F.when(is_total, F.col("Revenue"))), F.sum(F.when(~is_total, F.col("Revenue"))),
                   F.lit(0)).cast("decimal(20,2)").alias("Revenue"),
    )
    per_trip = F.round(F.try_divide(F.col("Revenue"), F.nullif(F.col("Trips"), F.lit(0))), 2)
    return summary.select("Trips", "Revenue", per_trip.cast("decimal(20,2)").alias("RevenuePerTrip"))


def revenue_by_day(daily: DataFrame) -> DataFrame:
    """The daily series without the total row, in date order."""
    return daily.filter(F.col("FullDate").isNotNull()).select("FullDate", "Trips", "Revenue").orderBy("FullDate")


def trips_by_hour(hours: DataFrame) -> DataFrame:
    """Trip counts per pickup hour, in clock order; hours without trips are absent."""
    return hours.select("Hour", "Trips").orderBy("Hour")


def avg_total_by_hour(hours: DataFrame) -> DataFrame:
    """Mean trip total per pickup hour as a double, in clock order."""
    return hours.select("Hour", F.col("AvgTotal").cast("double").alias("AvgTotal")).orderBy("Hour")


def payment_split(mix: DataFrame, borough: str = "Manhattan") -> DataFrame:
    """Cash and card shares of one borough's cash-plus-card trips.

    The borough matches ignoring case; without a match the borough with the most trips
    (ties: name ascending) is used. Shares are rounded half up to 1 place, null when
    the borough has no cash or card trip.
    """
    chosen = mix.orderBy(tx.equals_ci("Borough", borough).desc(), F.col("Trips_Total").desc(),
                         F.col("Borough").asc()).limit(1)
    both = F.col("Trips_Cash") + F.col("Trips_Card")
    rows = chosen.select(
        "Borough", both.alias("_both"),
        F.inline(F.array(
            F.struct(F.lit("Cash").alias("Payment"), F.col("Trips_Cash").alias("Trips")),
            F.struct(F.lit("Card").alias("Payment"), F.col("Trips_Card").alias("Trips")),
        )),
    )
    return rows.select("Borough", "Payment", F.col("Trips").cast("bigint").alias("Trips"),
                       _half_up_ratio(F.col("Trips"), F.col("_both"), 1).alias("SharePct"))


def concentration_curve(pareto: DataFrame) -> DataFrame:
    """Position (rank by revenue, ties by zone), zone, revenue and cumulative share."""
    rank = Window.orderBy(F.col("Revenue").desc(), F.col("Zone").asc())
    return pareto.select(F.row_number().over(rank).cast("int").alias("Position"), "Zone", "Revenue",
                         "CumSharePct").orderBy("Position")


def airport_value_matrix(profile: DataFrame, days=WEEKEND_DAYS) -> DataFrame:
    """Hour x weekend-day matrix of mean airport-trip total, as doubles."""
    values = profile.select("Hour", "DayOfWeekName", F.col("AvgTotal").cast("double").alias("AvgTotal"))
    return values.groupBy("Hour").pivot("DayOfWeekName", list(days)).agg(F.avg("AvgTotal")).orderBy("Hour")


def borough_change(change: DataFrame, boroughs=CHANGE_BOROUGHS) -> DataFrame:
    """Non-null half-month change for the listed boroughs, largest change first."""
    return (change.filter(F.col("Borough").isin(list(boroughs)) & F.col("PctChange_H2_vs_H1").isNotNull())
            .select("Borough", "PctChange_H2_vs_H1")
            .orderBy(F.col("PctChange_H2_vs_H1").desc(), F.col("Borough").asc()))


def monthly_questions(wh, period=None) -> dict:
    """Every saved question of the month, by table name."""
    period = period or DEFAULT_PERIOD
    top = queries.top_cells(wh, period)
    first = top.select("PickupDateKey", "PickupLocationKey").first()
    out = {
        "q_daily_revenue": queries.daily_revenue(wh, period), "q_busiest_hours": queries.busiest_hours(wh, period),
        "q_airport_weekend_profile": queries.airport_weekend_profile(wh, period), "q_payment_mix": queries.payment_mix(wh, period),
        "q_revenue_pareto": queries.revenue_pareto(wh, period), "q_top_cells": top,
        "q_reconcile_facts": queries.reconcile_facts(wh, period), "q_half_month_change": queries.half_month_change(wh, period),
    }
    if first is not None:
        out["q_drill_through"] = queries.drill_through(wh, first.PickupDateKey, first.PickupLocationKey)
    return out


def monthly_reports(wh) -> dict:
    """Every report dataset of the month, by table name, from the stored answers of its questions.

    The answers are a few rows each, so no report reads the trips again.
    """
    daily, hours, profile = wh.table("q_daily_revenue"), wh.table("q_busiest_hours"), wh.table("q_airport_weekend_profile")
    return {
        "report_kpis": kpis(daily), "report_revenue_by_day": revenue_by_day(daily),
        "report_trips_by_hour": trips_by_hour(hours), "report_avg_total_by_hour": avg_total_by_hour(hours),
        "report_payment_split": payment_split(wh.table("q_payment_mix")),
        "report_concentration_curve": concentration_curve(wh.table("q_revenue_pareto")),
        "report_airport_value_matrix": airport_value_matrix(profile), "report_borough_change": borough_change(wh.table("q_half_month_change")),
    }
