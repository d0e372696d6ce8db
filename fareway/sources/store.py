"""The warehouse store: versioned builds published through manifests.

Every build writes its tables into fresh folders ``builds/<build_id>/<table>``. Only when
every table is written does the build write its manifest (table paths and row counts)
under ``manifests/build_id=<build_id>``. Readers open the newest manifest, so they see a
whole old build or a whole new one, never a mix, and a build stopped half way leaves no
manifest and is simply ignored; rerunning starts a new folder.

Trips and daily snapshots are stored by pickup day, and the manifest lists each day's
folder. A load that touches some days writes those anew and lists the others' folders
again. Such a build names the one it was made from, its parent, and is published only while
that one is still the newest, so that no load undoes another. Tables derived later from a
build, such as a cube, are attached to that build and never change which one is the newest.

Old builds stay where they are: the store never deletes folders it did not create in
the same run. Remove superseded ``builds/`` folders with the cluster's own tools.
"""

from __future__ import annotations

import datetime as dt
import secrets
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway import schemas
from fareway.operators.keys import broadcast_if_small, literal_rows
from fareway.session import shared_root

# Bumped whenever the way tables are derived changes, so stored builds made by older
# code are not reused for new requests.
LOGIC_VERSION = "fareway-warehouse-3"

# Builds already opened, by Spark application, store root and input fingerprint. Builds
# never change once published, so reusing the newest one seen is safe; the frames of an
# ended application are not.
_LATEST: dict[tuple[str, str, str], "Warehouse"] = {}

MANIFEST_SCHEMA = (
    "created string, kind string, source string, fingerprint string, parent string, "
    "tables array<struct<name:string,paths:array<string>,rows:bigint>>, batches array<string>, build_id string"
)
ATTACHMENT_SCHEMA = "path string, rows bigint, build_id string, name string"

# Kind of a manifest that only records that a build broke its constraints.
REFUSED = "refused"

# Columns of tables that are stored by day, as the day's column is kept in the folder names.
_COLUMNS = {"stg_trip": schemas.STAGE_COLUMNS, "fact_trip": schemas.FACT_TRIP_COLUMNS,
            "fact_daily_zone_vendor": schemas.DAILY_FACT_COLUMNS}


class StaleBuildError(RuntimeError):
    """The build that a load started from is no longer the newest one."""


def source_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the files under ``paths``: their names, sizes and change times.

    Only the listing is read, and it is added up where it lies, so the cost grows with the
    number of files, not bytes.
    """
    files = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    totals = [spark.read.format("binaryFile").load(p).agg(F.count("*"), F.sum(files)).first() for p in paths]
    return "|".join([LOGIC_VERSION, *(f"{n}-{digest}" for n, digest in totals)])


def day_of(path: str) -> int | None:
    """The day key that a folder is for, or None for a folder that isn't stored by day."""
    _, found, value = path.rpartition("/")[2].partition("=")
    return int(value) if found else None


def open_parts(spark: SparkSession, paths: list[str], name: str = "") -> DataFrame:
    """One table from its folders, which may come from several builds."""
    bases: dict[str, list[str]] = {}
    for path in paths:
        bases.setdefault(path if day_of(path) is None else path.rpartition("/")[0], []).append(path)
    frames = [spark.read.option("basePath", base).parquet(*parts) for base, parts in bases.items()]
    columns = _COLUMNS.get(name, frames[0].columns)
    return reduce(DataFrame.unionByName, [f.select(*columns) for f in frames])


class Warehouse:
    """The tables of one published build, opened lazily from their stored paths."""

    def __init__(self, spark: SparkSession, build_id: str, paths: dict, rows: dict[str, int],
                 batches: list[str] | None = None, published: bool = True):
        self.published = published
        self.spark = spark
        self.build_id = build_id
        self.paths = {n: list(p) for n, p in paths.items()}
        self.rows = dict(rows)
        self.batches = list(batches or [])
        self._frames: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """The stored table ``name`` as a DataFrame (the union of its stored parts)."""
        if name not in self._frames:
            self._frames[name] = open_parts(self.spark, self.paths[name], name)
        return self._frames[name]

    def split_days(self, name: str, days) -> tuple[list[str], list[str]]:
        """The folders of table ``name`` for the given days, and those of all other days."""
        inside = [p for p in self.paths.get(name, []) if day_of(p) in days]
        return inside, [p for p in self.paths.get(name, []) if day_of(p) not in days]

    def lookup(self, name: str) -> DataFrame:
        """A dimension, hinted for broadcast when its recorded row count is small."""
        return broadcast_if_small(self.table(name), self.rows.get(name))

    def register_views(self, prefix: str = "") -> None:
        """Makes every stored table queryable by name in ``spark.sql``."""
        for name in self.paths:
            self.table(name).createOrReplaceTempView(prefix + name)

    def row_counts(self, names: list[str]) -> DataFrame:
        """One row per table in ``names``: table_name and its stored row count."""
        return literal_rows(self.spark, [(n, int(self.rows[n])) for n in names],
                            [("table_name", "string"), ("row_count", "bigint")])


class WarehouseStore:
    """Builds and published manifests below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def shared(cls, spark: SparkSession, name: str = "warehouse") -> "WarehouseStore":
        """The store below the cluster's shared folder (``spark.checkpoint.dir``)."""
        return cls(spark, f"{shared_root(spark)}/fareway/{name}")

    def _seen(self, fingerprint: str) -> tuple[str, str, str]:
        return self.spark.sparkContext.applicationId, self.root, fingerprint

    @staticmethod
    def new_build_id() -> str:
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"{stamp}-{secrets.token_hex(4)}"

    def table_path(self, build_id: str, name: str) -> str:
        return f"{self.root}/builds/{build_id}/{name}"

    def write(self, build_id: str, name: str, df: DataFrame, day_column: str | None = None,
              sort_by: list[str] | None = None, spread: bool = True) -> tuple[list[str], int]:
        """Writes ``df`` as table ``name`` of the build; returns its folders and its rows.

        With a ``day_column`` every day has a folder. Rows are first rebalanced by day, so each
        folder gets few, evenly sized files (adaptive execution splits a hot day across several
        tasks); ``spread=False`` saves that shuffle for rows that already lie by day. Rows are
        counted from the stored footers.
        """
        path = self.table_path(build_id, name)
        out = df.hint("rebalance", day_column) if day_column and spread else df
        if sort_by:
            out = out.sortWithinPartitions(*sort_by)
        writer = out.write.mode("overwrite")
        if not day_column:
            writer.parquet(path)
            return [path], self.spark.read.parquet(path).count()
        writer.partitionBy(day_column).parquet(path)
        try:
            days = self.spark.read.parquet(path).groupBy(day_column).count().orderBy(day_column).collect()
        except AnalysisException:  # without rows there are no folders to read columns from
            df.limit(0).write.mode("overwrite").parquet(path)
            return [path], 0
        return [f"{path}/{day_column}={day}" for day, _ in days], sum(n for _, n in days)

    def publish(self, build_id: str, paths: dict, rows: dict[str, int], fingerprint: str = "", kind: str = "full",
                batches: list[str] | None = None, source: str = "", parent: Warehouse | None = None) -> Warehouse:
        """Makes a finished build visible to readers by writing its manifest.

        With a ``parent``, the build that this one continues, it is published only if that one
        is still the newest; else StaleBuildError is raised and readers notice nothing.
        """
        if parent is not None:
            newest = self.latest()
            if newest is None or newest.build_id != parent.build_id:
                raise StaleBuildError(f"{parent.build_id} is no longer the newest build below {self.root}; load again from the newest")
        self._write_manifest(build_id, kind, source, fingerprint, parent.build_id if parent else "", paths, rows, batches or [])
        found = Warehouse(self.spark, build_id, paths, rows, batches)
        _LATEST[self._seen(fingerprint)] = found
        return found

    def refuse(self, build_id: str, fingerprint: str = "", source: str = "") -> None:
        """Records that the build of this input broke its constraints; its tables stay unpublished."""
        self._write_manifest(build_id, REFUSED, source, fingerprint, "", {}, {}, [])

    def has_refused(self, fingerprint: str) -> bool:
        found = self.manifests()
        return found is not None and not found.where(
            (F.col("kind") == REFUSED) & (F.col("fingerprint") == fingerprint)).isEmpty()

    def _write_manifest(self, build_id: str, kind: str, source: str, fingerprint: str, parent: str,
                        paths: dict[str, list[str]], rows: dict[str, int], batches: list[str]) -> None:
        tables = [F.struct(F.lit(name).alias("name"), F.array(*[F.lit(p) for p in parts]).cast("array<string>").alias("paths"),
                           F.lit(int(rows.get(name, 0))).cast("bigint").alias("rows")) for name, parts in paths.items()]
        texts = {"created": dt.datetime.now(dt.timezone.utc).isoformat(), "kind": kind, "source": source,
                 "fingerprint": fingerprint, "parent": parent}
        manifest = self.spark.range(1).select(
            *[F.lit(value).alias(name) for name, value in texts.items()],
            *([F.array(*tables).alias("tables")] if tables else []),
            F.array(*[F.lit(b) for b in batches]).cast("array<string>").alias("batches"))
        manifest.coalesce(1).write.mode("overwrite").json(f"{self.root}/manifests/build_id={build_id}")

    def attach(self, wh: Warehouse, name: str, df: DataFrame) -> Warehouse:
        """Stores ``df``, derived from ``wh``, as a further table of that build."""
        path, rows = self.write(wh.build_id, f"{name}-{secrets.token_hex(4)}", df)
        record = literal_rows(self.spark, [(path[0], rows)], [("path", "string"), ("rows", "bigint")])
        record.coalesce(1).write.mode("overwrite").json(f"{self.root}/attachments/build_id={wh.build_id}/name={name}")
        wh.paths[name], wh.rows[name] = path, rows
        return wh

    def _attachments(self, build_id: str) -> list:
        try:
            found = self.spark.read.schema(ATTACHMENT_SCHEMA).json(f"{self.root}/attachments")
        except AnalysisException:
            return []
        return found.where(F.col("build_id") == build_id).collect()

    def manifests(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(MANIFEST_SCHEMA).json(f"{self.root}/manifests")
        except AnalysisException:
            return None

    def latest(self, fingerprint: str | None = None, source: str | None = None) -> Warehouse | None:
        """The newest published build (of this input state or source path, if given)."""
        if fingerprint is not None and self._seen(fingerprint) in _LATEST:
            return _LATEST[self._seen(fingerprint)]
        found = self.manifests()
        if found is None:
            return None
        found = found.where(F.col("kind") != REFUSED)
        if fingerprint is not None:
            found = found.where(F.col("fingerprint") == fingerprint)
        if source is not None:
            found = found.where(F.col("source") == source)
        row = found.orderBy(F.col("created").desc(), F.col("build_id").desc()).select("build_id", "tables", "batches").first()
        if row is None:
            return None
        paths = {t.name: list(t.paths) for t in row.tables}
        rows = {t.name: int(t.rows) for t in row.tables}
        for table in self._attachments(row.build_id):
            paths[table.name], rows[table.name] = [table.path], int(table.rows)
        opened = Warehouse(self.spark, row.build_id, paths, rows, list(row.batches or []))
        if fingerprint is not None:
            _LATEST[self._seen(fingerprint)] = opened
        return opened


def open_warehouse(spark: SparkSession, root: str, register: bool = True) -> Warehouse | None:
    """The newest build published below ``root``, its tables registered as views."""
    wh = WarehouseStore(spark, root).latest()
    if wh is not None and register:
        wh.register_views()
    return wh
