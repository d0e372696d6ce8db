"""Code maps of the meter records and of the warehouse, and a map lookup expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Meter vendor codes and their labels.
VENDORS = {
    1: "Creative Mobile Technologies, LLC",
    2: "Curb Mobility, LLC",
    7: "Helix",
}

# Rate codes and their labels.
RATE_CODES = {
    1: "Standard rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group ride",
    99: "Null/unknown",
}

# Payment type codes and their labels.
PAYMENT_TYPES = {
    0: "Flex Fare trip",
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

# Warehouse vendor codes by vendor name. They differ from the meter codes on purpose:
# the warehouse numbers Curb first and gives Helix 3.
WAREHOUSE_VENDOR_CODES = {
    "Curb Mobility, LLC": 1,
    "Creative Mobile Technologies, LLC": 2,
    "Helix": 3,
}

# Passenger bands of the passenger-group dimension: code, description, min, max.
PASSENGER_GROUPS = [
    ("P1", "Solo", 1, 1),
    ("P2", "Couple", 2, 2),
    ("P3_4", "Small group (3-4)", 3, 4),
    ("P5plus", "Large group (5+)", 5, None),
    ("UNK", "Unknown", 0, None),
]

# Minute-of-day buckets of the time dimension: label and first hour; each runs to the next.
TIME_BUCKETS = [
    ("LateNight", 0),
    ("Morning", 5),
    ("Afternoon", 12),
    ("Evening", 17),
    ("Night", 21),
]


def lookup(mapping: dict, key: Column) -> Column:
    """Value of ``mapping`` for ``key``; null for a null or unlisted key.

    The map is a literal expression, so the lookup stays inside generated code.
    """
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), key)
