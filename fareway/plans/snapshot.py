"""An updatable daily zone-vendor snapshot: merge batches of trips into stored cells.

Totals and checkpoint counts are additive, but the peak of open trips is not, so the
store keeps, next to the snapshot, the per-cell, per-minute nets of pickups and
same-day dropoffs (at most 1,440 rows per cell). Merging a batch:

1. aggregates the batch to cell totals and cell-minute nets (partial aggregation
   first, so hot cells cost no more than cold ones);
2. reads only the stored day partitions the batch touches;
3. adds the totals, re-nets the minutes and recomputes the peak of every touched cell;
4. writes the new rows of those days to a pending folder of the batch, then replaces
   exactly those day partitions (dynamic partition overwrite); other days are never
   rewritten;
5. records the batch as merged.

A repeated batch id is skipped. A merge stopped after the pending folder is complete,
which a ready record says, resumes from it instead of recomputing, so a restart never counts a batch twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway import schemas
from fareway.operators import facts, intervals
from fareway.operators.keys import literal_rows

_ADDITIVE = schemas.DAILY_TOTAL_COLUMNS + list(intervals.CHECKPOINTS)


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def merged_totals(trips: DataFrame, old: DataFrame | None, keys: list[str]) -> DataFrame:
    """Additive cell measures of ``trips`` added to the stored cells ``old``."""
    totals = trips.groupBy(*keys).agg(*facts.total_terms(), *intervals.open_at_terms())
    if old is not None:
        totals = totals.unionByName(old.select(*keys, *_ADDITIVE))
    return totals.groupBy(*keys).agg(
        F.sum("TripsCount").cast("bigint").alias("TripsCount"),
        facts.total("TotalTripDistance", "decimal(14,3)").alias("TotalTripDistance"),
        *[facts.total(c, "decimal(14,2)").alias(c) for c in schemas.DAILY_TOTAL_COLUMNS[2:]],
        *[F.sum(c).cast("bigint").alias(c) for c in intervals.CHECKPOINTS],
    )


def merged_nets(trips: DataFrame, old: DataFrame | None, keys: list[str]) -> DataFrame:
    """Per cell and minute: the nets of ``trips`` added to the stored nets ``old``."""
    nets = intervals.minute_net(trips, keys)
    if old is not None:
        nets = nets.unionByName(old.select(*keys, "TimeKey", "net"))
    return nets.groupBy(*keys, "TimeKey").agg(F.sum("net").cast("bigint").alias("net"))


def negated(cells: DataFrame, columns: list[str]) -> DataFrame:
    """``cells`` with the signs of ``columns`` turned, to be taken out of a sum."""
    return cells.withColumns({c: -F.col(c) for c in columns})


def snapshot_rows(totals: DataFrame, nets: DataFrame, keys: list[str]) -> DataFrame:
    """Snapshot rows from merged cell totals and merged minute nets."""
    peaks = intervals.peak_open(nets, keys)
    return totals.join(peaks, keys, "left").select(
        *keys, *schemas.DAILY_TOTAL_COLUMNS,
        F.coalesce(F.col("MaxSimultaneousTrips"), F.lit(0)).cast("bigint").alias("MaxSimultaneousTrips"),
        *intervals.CHECKPOINTS,
    )


class DailySnapshotStore:
    """Stored snapshot, minute nets and merged-batch log below ``root``.

    ``keys`` are the cell columns, starting with ``DateKey`` (the partition column).
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str] = schemas.NATURAL_CELL):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)

    @property
    def snapshot_path(self) -> str:
        return f"{self.root}/snapshot"

    @property
    def minutes_path(self) -> str:
        return f"{self.root}/minutes"

    def _pending(self, batch_id: str, part: str) -> str:
        return f"{self.root}/_pending/batch_id={batch_id}/{part}"

    def has_merged(self, batch_id: str) -> bool:
        log = _read(self.spark, f"{self.root}/_batches")
        return log is not None and not log.where(F.col("batch_id") == batch_id).isEmpty()

    def snapshot(self) -> DataFrame:
        """The current snapshot rows (empty, with the right columns, before any merge)."""
        found = _read(self.spark, self.snapshot_path)
        if found is None:
            return self.spark.createDataFrame([], self._snapshot_schema())
        # A cell whose trips were all taken out again stays stored with a count of 0.
        return found.where("TripsCount > 0").select(*self.keys, *schemas.DAILY_TOTAL_COLUMNS, *schemas.DAILY_OCCUPANCY_COLUMNS)

    def _snapshot_schema(self) -> str:
        key_types = {"DateKey": "int", "VendorKey": "int", "PickupLocationKey": "int"}
        cols = [f"{k} {key_types.get(k, 'string')}" for k in self.keys]
        cols += ["TripsCount bigint", "TotalTripDistance decimal(14,3)", "TotalFareAmount decimal(14,2)",
                 "TotalTotalAmount decimal(14,2)", "TotalTipAmount decimal(14,2)",
                 "TotalTollsAmount decimal(14,2)", "TotalDurationMinutes decimal(14,2)",
                 "MaxSimultaneousTrips bigint", "OpenTripsAtPeakHourMorning bigint",
                 "OpenTripsAtPeakHourNight bigint"]
        return ", ".join(cols)

    def merge(self, trips: DataFrame, batch_id: str, retracted: DataFrame | None = None) -> DataFrame:
        """Merges trip rows (cell keys plus trip columns) as batch ``batch_id``.

        ``trips`` carries ``DateKey``, the other cell keys, ``DropoffDateKey``,
        ``PickupTimeKey``, ``DropoffTimeKey`` and the six summed measures, as
        ``facts.natural_trip_cells`` or ``facts.trip_cells`` give them. ``retracted`` trips, merged
        earlier, are taken out of their cells in the same step.
        """
        batch_id = str(batch_id)
        if self.has_merged(batch_id):
            return self.snapshot()
        # The ready record is written last: without it the pending tables may be incomplete.
        if _read(self.spark, self._pending(batch_id, "ready")) is None:
            if not self._compute_pending(trips, retracted, batch_id):
                self._log(batch_id)
                return self.snapshot()
            self._write_id(batch_id, self._pending(batch_id, "ready"))
        pending_snap = self.spark.read.parquet(self._pending(batch_id, "snapshot"))
        pending_min = self.spark.read.parquet(self._pending(batch_id, "minutes"))
        self._replace_days(pending_min, self.minutes_path)
        self._replace_days(pending_snap, self.snapshot_path)
        self._log(batch_id)
        return self.snapshot()

    def _compute_pending(self, trips: DataFrame, retracted: DataFrame | None, batch_id: str) -> bool:
        keys = self.keys
        changed = trips if retracted is None else trips.unionByName(retracted)
        days = [r.DateKey for r in changed.select("DateKey").distinct().collect()]
        if not days:
            return False
        in_days = F.col("DateKey").isin(days)
        old_snap, old_min = (None if old is None else old.filter(in_days) for old in (
            _read(self.spark, self.snapshot_path), _read(self.spark, self.minutes_path)))
        if retracted is not None:
            old_snap = old_snap.select(*keys, *_ADDITIVE).unionByName(negated(merged_totals(retracted, None, keys), _ADDITIVE))
            old_min = old_min.select(*keys, "TimeKey", "net").unionByName(negated(intervals.minute_net(retracted, keys), ["net"]))
        merged_nets(trips, old_min, keys).write.mode("overwrite").parquet(self._pending(batch_id, "minutes"))
        stored_nets = self.spark.read.parquet(self._pending(batch_id, "minutes"))
        totals = merged_totals(trips, old_snap, keys)
        snapshot_rows(totals, stored_nets, keys).write.mode("overwrite").parquet(self._pending(batch_id, "snapshot"))
        return True

    def _replace_days(self, rows: DataFrame, path: str) -> None:
        (rows.hint("rebalance", "DateKey").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("DateKey").parquet(path))

    def _log(self, batch_id: str) -> None:
        self._write_id(batch_id, f"{self.root}/_batches")

    def _write_id(self, batch_id: str, path: str) -> None:
        literal_rows(self.spark, [(batch_id,)], [("batch_id", "string")]).coalesce(1).write.mode("append").parquet(path)


def natural_snapshot_store(spark: SparkSession, root: str) -> DailySnapshotStore:
    """A snapshot store keyed by natural values: day, vendor name, pickup names."""
    return DailySnapshotStore(spark, root, schemas.NATURAL_CELL)


def merge_daily_zone_vendor(store: DailySnapshotStore, staged_batch: DataFrame, batch_id: str) -> DataFrame:
    """Upserts a batch of staged trips into the natural-key snapshot; returns it."""
    return store.merge(facts.natural_trip_cells(staged_batch), batch_id)
