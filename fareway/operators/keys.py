"""Surrogate keys and size-checked broadcast hints."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped to every executor for a map-side join: about
# 40 MB where all three labels of a location are as long as their columns allow. Larger inputs
# are left to the planner, which goes by their bytes.
BROADCAST_ROW_LIMIT = 100_000


def number_rows(df: DataFrame, order_cols: list[str], key: str, offset=0) -> DataFrame:
    """Adds ``key``: 1-based integers in ``order_cols`` order, plus ``offset``.

    Used for dimension members, whose number is bounded by the distinct labels rather
    than by the trips, so the single ordered pass stays small. Ordering by the natural
    key makes the numbering independent of partitioning and input order.
    """
    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    return df.withColumn(key, (F.row_number().over(w) + offset).cast("int"))


def broadcast_if_small(df: DataFrame, rows: int | None, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` with a broadcast hint when its known row count is at most ``limit``.

    With an unknown or larger count no hint is given and the planner decides from its
    own size estimate.
    """
    if rows is not None and rows <= limit:
        return F.broadcast(df)
    return df


def counted_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast hint after counting at most ``limit + 1`` rows of ``df``.

    For inputs with no recorded size, such as a lookup file: the probe reads no more
    than the limit, so its cost is bounded too.
    """
    rows = df.limit(limit + 1).count()
    return broadcast_if_small(df, rows, limit)


def literal_rows(spark, rows: list[tuple], fields: list[tuple[str, str]]) -> DataFrame:
    """A small DataFrame of literal rows, planned as a JVM-side constant relation.

    ``fields`` are (name, SQL type) pairs. Unlike a local Python list handed to
    ``createDataFrame``, this needs no Python worker to build.
    """
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(t).alias(n) for n, t in fields])
    structs = [F.struct(*[F.lit(v).cast(t).alias(n) for v, (n, t) in zip(row, fields)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))
