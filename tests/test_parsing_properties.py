"""Lenient number parsing against a plain-Python statement of the rule."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fareway.functions import text as tx

PATTERN = re.compile(r"^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")


def expected_amount(s: str | None, precision: int = 10, scale: int = 2):
    """The longest leading number, half up to ``scale``; 0 for none; None if too wide."""
    m = PATTERN.match((s or "").replace("\r", ""))
    if not m:
        return Decimal(0).quantize(Decimal(1).scaleb(-scale))
    try:
        value = Decimal(m.group(0).strip()).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) < Decimal(10) ** (precision - scale) else None


def expected_count(s: str | None):
    if (s or "").replace("\r", "") == "":
        return None
    m = PATTERN.match(s.replace("\r", ""))
    if not m:
        return 0
    value = int(Decimal(m.group(0).strip()))
    return value if -(2 ** 31) <= value < 2 ** 31 else None


TEXT = st.text(alphabet="0123456789.,+-eE a\r", max_size=12)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(TEXT, st.none()), min_size=20, max_size=120))
def test_amounts_and_counts_follow_the_leading_number_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select("s", tx.parse_amount("s").alias("a"), tx.parse_amount("s", 10, 3).alias("d"),
                    tx.parse_count("s").alias("n")).collect()
    for row in got:
        assert row.a == expected_amount(row.s), row.s
        assert row.d == expected_amount(row.s, 10, 3), row.s
        assert row.n == expected_count(row.s), row.s
