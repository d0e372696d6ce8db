"""Structured Streaming jobs: preparation, staging and the daily snapshot, fed by files.

Every stream watches file names only and hands each micro-batch of them to the batch
operators of the monthly load. It keeps all its state below one lasting folder: the
checkpoint, the tables it writes, and a log with the size and change time of every file that
it has read. New files are found by Spark's file source, which knows each path once. A file
that was replaced in place is found by comparing the log with the folder whenever the stream
starts; it is read again, and the rows of its earlier version no longer count.

Tables hold a folder per micro-batch (overwritten on replay) and file, so a restart from
the checkpoint neither loses nor repeats rows. Lateness never drops a trip: there is no
watermark, because a late trip must still change its pickup day's cell.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareway import schemas
from fareway.operators import facts, prepare
from fareway.operators.keys import counted_broadcast, number_rows
from fareway.operators.staging import SOURCE_ROW_ID, stage_trips, with_rejection_reason
from fareway.plans.snapshot import DailySnapshotStore
from fareway.sources.tables import ROW_INDEX_BITS

# Listing-only schema of the file-notification stream (content is never read).
FILE_LISTING_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
# Number of a file version in the order in which the stream read them.
FILE = "file_ordinal"


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _versions(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The files as they are now: path, _file (as rows of the file spell it) and version."""
    version = F.xxhash64("path", "length", "modificationTime").alias("version")
    return spark.read.format("binaryFile").load(paths).select("path", F.col("_metadata.file_path").alias("_file"), version)


def _latest(log: DataFrame) -> DataFrame:
    """The last logged version of each path."""
    newest = Window.partitionBy("path").orderBy(F.col(FILE).desc())
    return log.withColumn("_age", F.row_number().over(newest)).where("_age = 1").drop("_age")


def _log_files(spark: SparkSession, root: str, paths: list[str], batch_id: int) -> tuple[DataFrame, DataFrame | None]:
    """Logs the versions that this micro-batch reads; returns them and those that they replace."""
    found, log = _versions(spark, paths), _read(spark, f"{root}/files")
    known = None if log is None else log.where(F.col("batch_id") < batch_id)
    offset = 0
    if known is not None:
        top = known.agg(F.max(FILE)).first()[0]
        offset = 0 if top is None else top + 1
        found = found.join(known.select("version"), "version", "left_anti")
    path = f"{root}/files/batch_id={batch_id}"
    number_rows(found, ["path"], FILE, offset=offset - 1).write.mode("overwrite").parquet(path)
    new = spark.read.parquet(path)
    return new, None if known is None else _latest(known).join(new.select("path"), "path", "left_semi")


def note_replaced_files(spark: SparkSession, glob: str, root: str) -> None:
    """Queues files whose size or change time differs from the log's last version of them."""
    log = _read(spark, f"{root}/files")
    if log is None:
        replaced = spark.range(0).select(F.lit("").alias("path"))
    else:
        last = _latest(log).select("path", F.col("version").alias("last"))
        replaced = _versions(spark, glob).join(last, "path").where("version != last").select("path")
    replaced.coalesce(1).write.mode("append").json(f"{root}/replaced")


def _start(spark: SparkSession, glob: str, root: str, handler: Callable[[DataFrame, DataFrame | None, int], None],
           available_now: bool, max_files: int, name: str) -> StreamingQuery:
    """A stream that calls ``handler`` with the file versions to read, those they replace and the batch id."""
    note_replaced_files(spark, glob, root)
    new = (spark.readStream.schema(FILE_LISTING_SCHEMA).format("binaryFile")
           .option("maxFilesPerTrigger", max_files).load(glob).select("path"))
    again = spark.readStream.schema("path string").json(f"{root}/replaced")

    def handle(batch: DataFrame, batch_id: int) -> None:
        paths = sorted({r.path for r in batch.collect()})
        if paths:
            handler(*_log_files(spark, root, paths, batch_id), batch_id)

    writer = new.union(again).writeStream.foreachBatch(handle).option("checkpointLocation", f"{root}/_checkpoint").queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _append(rows: DataFrame, root: str, table: str, batch_id: int) -> None:
    rows.write.mode("overwrite").partitionBy(FILE).option("partitionOverwriteMode", "static").parquet(f"{root}/{table}/batch_id={batch_id}")


def _rows_of(spark: SparkSession, root: str, table: str, files: DataFrame) -> DataFrame:
    """What the stream has written to ``table`` for the given file versions."""
    return spark.read.parquet(f"{root}/{table}").join(counted_broadcast(files.select(FILE)), FILE, "left_semi")


def read_stream_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """All rows that a stream has written to ``table``, for the last version of every file."""
    return _rows_of(spark, root, table, _latest(spark.read.parquet(f"{root}/files"))).drop("batch_id", FILE)


def _tagged(rows: DataFrame, files: DataFrame) -> DataFrame:
    """``rows``, read from files, with the number of their file version and a row id that holds it."""
    numbers = counted_broadcast(files.select("_file", FILE))
    tagged = rows.withColumns({"_file": F.col("_metadata.file_path"), "_row": F.col("_metadata.row_index")}).join(numbers, "_file")
    row_id = F.shiftleft(F.col(FILE).cast("bigint"), ROW_INDEX_BITS) + F.col("_row")
    return tagged.withColumn(SOURCE_ROW_ID, row_id).drop("_file", "_row")


def _paths(files: DataFrame) -> list[str]:
    return [r.path for r in files.select("path").collect()]


# Preparation of raw trip files.

def start_prepare_stream(spark: SparkSession, trips_glob: str, zones: DataFrame, root: str, available_now: bool = True,
                         max_files_per_trigger: int = 64) -> StreamingQuery:
    """Prepares raw trip files as they arrive and appends them to the table ``prepared`` below ``root``.

    Each micro-batch checks every file's schema against the expected 20 columns; matching
    files are prepared with the batch operators (broadcast zone lookup, no shuffle), others are
    listed in the table ``rejected_files`` with their columns.
    """
    repaired = prepare.repair_zone_lookup(zones)
    expected = [(f.name, f.dataType) for f in schemas.RAW_TRIP_SCHEMA.fields]

    def handle(files: DataFrame, replaced: DataFrame | None, batch_id: int) -> None:
        found = {p: spark.read.parquet(p).schema for p in _paths(files)}
        good = [p for p, schema in found.items() if [(f.name, f.dataType) for f in schema.fields] == expected]
        if good:
            trips = _tagged(spark.read.parquet(*good), files).drop(SOURCE_ROW_ID)
            _append(prepare.prepared_trips(trips, repaired), root, "prepared", batch_id)
        bad = [(p, schema.simpleString()) for p, schema in found.items() if p not in good]
        if bad:
            listed = spark.createDataFrame(bad, "path string, found_schema string").join(files.select("path", FILE), "path")
            _append(listed, root, "rejected_files", batch_id)

    return _start(spark, trips_glob, root, handle, available_now, max_files_per_trigger, "prepare_trips")


# Staging of prepared text files.

def _stage_files(spark: SparkSession, files: DataFrame, root: str, batch_id: int) -> None:
    """Stages the files' valid rows into ``stg_trip`` and sets the others aside in ``quarantine_trip``."""
    paths = _paths(files)
    if paths:
        rows = _tagged(spark.read.schema(schemas.PREPARED_TEXT_SCHEMA).parquet(*paths), files)
        staged = stage_trips(rows).withColumn(FILE, F.shiftright("StgTripId", ROW_INDEX_BITS).cast("int"))
        _append(staged, root, "stg_trip", batch_id)
        rejected = with_rejection_reason(rows).where("reason is not null")
        _append(rejected.select(*schemas.PREPARED_COLUMNS, "reason", FILE), root, "quarantine_trip", batch_id)


def start_stage_stream(spark: SparkSession, processed_glob: str, root: str, available_now: bool = True,
                       max_files_per_trigger: int = 16) -> StreamingQuery:
    """Stages prepared text files as they arrive.

    Valid rows are appended to the table ``stg_trip`` below ``root``, rejected rows with their
    reason to ``quarantine_trip``. Trip ids are the number of the file version and the row's
    index inside the file, so they stay distinct across batches and stable on replay.
    """
    def handle(files: DataFrame, replaced: DataFrame | None, batch_id: int) -> None:
        _stage_files(spark, files, root, batch_id)

    return _start(spark, processed_glob, root, handle, available_now, max_files_per_trigger, "stage_trips")


# Daily snapshot kept up to date.

def start_daily_snapshot_stream(spark: SparkSession, processed_glob: str, store: DailySnapshotStore, root: str,
                                available_now: bool = True, max_files_per_trigger: int = 16) -> StreamingQuery:
    """Merges each micro-batch of prepared text trips into the natural-key snapshot.

    Batches are named after the stream's folder, so several feeds can share a store. Rows that
    staging rejects never count; a late trip updates its pickup day's cell. Staged trips are
    kept below ``root``, so that those of a replaced file can be taken out of their cells.
    """
    feed = hashlib.sha256(root.encode("utf-8")).hexdigest()[:16]

    def cells(files: DataFrame | None) -> DataFrame | None:
        return None if files is None else facts.natural_trip_cells(_rows_of(spark, root, "stg_trip", files))

    def handle(files: DataFrame, replaced: DataFrame | None, batch_id: int) -> None:
        _stage_files(spark, files, root, batch_id)
        if _read(spark, f"{root}/stg_trip") is not None:
            retracted = None if replaced is None or replaced.isEmpty() else cells(replaced)
            store.merge(cells(files), f"stream-{feed}-{batch_id}", retracted)

    return _start(spark, processed_glob, root, handle, available_now, max_files_per_trigger, "daily_zone_vendor")
