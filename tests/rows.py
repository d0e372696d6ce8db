"""Builders of small hand-made trip rows for tests.

All values produced here are made up for the tests; they describe no real trip.
"""

from __future__ import annotations

from fareway import schemas

# Defaults of one prepared text trip (made up for the tests).
TEXT_DEFAULTS = {
    "vendor_id": "Curb Mobility, LLC",
    "pickup_datetime": "2026-03-02 08:00:00",
    "dropoff_datetime": "2026-03-02 08:10:00",
    "passenger_count": "1.0",
    "trip_distance": "1.50",
    "ratecode_id": "Standard rate",
    "store_and_fwd_flag": "N",
    "payment_type": "Credit card",
    "fare_amount": "10.00",
    "extra": "0.00",
    "mta_tax": "0.50",
    "tip_amount": "1.00",
    "tolls_amount": "0.00",
    "improvement_surcharge": "1.00",
    "total_amount": "12.50",
    "congestion_surcharge": "0.00",
    "airport_fee": "0.00",
    "cbd_congestion_fee": "0.00",
    "pu_borough": "Harborside",
    "pu_zone": "Elm Landing",
    "pu_service_zone": "Core Zone",
    "do_borough": "Harborside",
    "do_zone": "Dove Square",
    "do_service_zone": "Core Zone",
}


def text_rows(spark, *overrides: dict):
    """A DataFrame of prepared text trips, one per dict of overridden fields."""
    rows = [tuple({**TEXT_DEFAULTS, **o}[c] for c in schemas.PREPARED_COLUMNS) for o in overrides]
    return spark.createDataFrame(rows, schemas.PREPARED_TEXT_SCHEMA)


def trip(pickup: str, dropoff: str, **fields) -> dict:
    """Overrides for one trip with the given pickup and dropoff times."""
    return {"pickup_datetime": pickup, "dropoff_datetime": dropoff, **fields}
