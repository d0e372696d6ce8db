"""Full reload of the trip star schema from prepared trips.

Order of work, each step reading what the previous one stored:

1. stage the text rows once and store ``stg_trip`` (plus ``quarantine_trip``, the
   rejected rows with their reasons, next to it);
2. build the eight dimensions from the stored staging table;
3. build ``fact_trip`` with broadcast lookups of the stored dimensions and store it
   partitioned by pickup date, sorted by pickup location inside each day;
4. build ``fact_daily_zone_vendor`` from the stored trip fact;
5. run the integrity checks and publish the build's manifest.

Storing each layer before the next reads it keeps every plan short and makes ids and
keys fixed for all readers of the build.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway import schemas
from fareway.operators import dimensions, facts, quality
from fareway.operators.staging import SOURCE_ROW_ID, quarantine_invalid_trips, stage_trips
from fareway.session import compiled_wide_rows
from fareway.sources.store import Warehouse, WarehouseStore, open_parts

# How the two facts are stored: a folder per pickup day, sorted for row-group skipping.
FACT_LAYOUT = {"day_column": "PickupDateKey", "sort_by": ["PickupDateKey", "PickupLocationKey", "FactTripKey"], "spread": False}
DAILY_LAYOUT = {"day_column": "DateKey", "sort_by": ["DateKey", "PickupLocationKey", "VendorKey"]}


def _store(store: WarehouseStore, build_id: str, name: str, df, paths: dict, rows: dict, **layout) -> DataFrame:
    """Writes one table of the build and records its folders and row count.

    ``df`` may also be a function that builds the DataFrame, so that planning happens
    on the writing thread too.
    """
    paths[name], rows[name] = store.write(build_id, name, df() if callable(df) else df, **layout)
    return open_parts(store.spark, paths[name], name)


def _store_all(store: WarehouseStore, build_id: str, frames: dict, paths: dict, rows: dict,
               layouts: dict[str, dict] | None = None) -> dict[str, DataFrame]:
    """Writes independent tables concurrently, so their small jobs share the cluster."""
    with ThreadPoolExecutor(max_workers=max(1, min(8, len(frames)))) as pool:
        futures = {name: pool.submit(_store, store, build_id, name, df, paths, rows, **(layouts or {}).get(name, {}))
                   for name, df in frames.items()}
        return {name: f.result() for name, f in futures.items()}


def build_warehouse(spark: SparkSession, processed: DataFrame, store: WarehouseStore,
                    fingerprint: str = "", run_checks: bool = True, extra=(),
                    require_valid: bool = False, source: str = "") -> Warehouse:
    """Builds, stores and publishes every warehouse table from prepared text trips.

    Each run writes a new build and replaces the published one as a whole; nothing is
    appended to an earlier build. Each function in ``extra`` maps the unpublished build to
    more tables (query and report results) that are stored and published with it; it finds
    those of the functions before it already stored. With
    ``require_valid``, a build with orphans or duplicate keys is returned unpublished, and the
    store remembers that this state of its ``source`` was refused.
    """
    build_id = store.new_build_id()
    paths: dict[str, list[str]] = {}
    rows: dict[str, int] = {}
    if SOURCE_ROW_ID not in processed.columns:
        processed = processed.withColumn(SOURCE_ROW_ID, F.monotonically_increasing_id())

    # Staged trips are dealt out by day once; the fact made from them then needs no shuffle.
    with compiled_wide_rows(spark):
        first = _store_all(store, build_id, {"stg_trip": stage_trips(processed),
                                             "quarantine_trip": quarantine_invalid_trips(processed)},
                           paths, rows, {"stg_trip": {"day_column": "PickupDateKey"}})
    stg = first["stg_trip"]

    dims = _store_all(store, build_id,
                      {name: df.coalesce(1) for name, df in dimensions.build_dimensions(stg).items()}, paths, rows)

    fact = _store(store, build_id, "fact_trip", facts.fact_trip(stg, dims, rows), paths, rows, **FACT_LAYOUT)
    daily = _store(store, build_id, "fact_daily_zone_vendor", facts.fact_daily_zone_vendor(fact), paths, rows, **DAILY_LAYOUT)

    if run_checks:
        stored = {"stg_trip": stg, **dims, "fact_trip": fact, "fact_daily_zone_vendor": daily}
        tables = {name: stored[name] for name in schemas.WAREHOUSE_TABLES}
        checks = {
            "check_foreign_keys": lambda: quality.check_foreign_keys(tables, rows).coalesce(1),
            "check_unique_keys": lambda: quality.check_unique_keys(tables).coalesce(1),
            "check_column_limits": lambda: quality.check_column_limits(tables).coalesce(1),
        }
        results = _store_all(store, build_id, checks, paths, rows)
        if require_valid and not constraint_violations(results).where("violations > 0").isEmpty():
            store.refuse(build_id, fingerprint, source)
            return Warehouse(spark, build_id, paths, rows, published=False)

    for tables_of in extra:
        more = tables_of(Warehouse(spark, build_id, paths, rows))
        _store_all(store, build_id, {n: df.coalesce(1) for n, df in more.items()}, paths, rows)

    return store.publish(build_id, paths, rows, fingerprint=fingerprint, source=source)


def constraint_violations(checks: dict[str, DataFrame]) -> DataFrame:
    """Orphans per foreign key and duplicates per unique key: constraint_name, violations."""
    return checks["check_foreign_keys"].select("constraint_name", F.col("orphans").alias("violations")).unionByName(
        checks["check_unique_keys"].select(F.col("key_name").alias("constraint_name"), F.col("duplicates").alias("violations")))


def warehouse_tables(wh: Warehouse) -> dict[str, DataFrame]:
    """The eleven warehouse tables of a build, by name."""
    return {name: wh.table(name) for name in schemas.WAREHOUSE_TABLES}


def build_summary(wh: Warehouse, all_tables: bool = False) -> DataFrame:
    """One row per stored warehouse table (or every stored table): name and row count."""
    return wh.row_counts(list(wh.paths) if all_tables else schemas.WAREHOUSE_TABLES)
