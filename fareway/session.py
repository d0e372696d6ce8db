"""Session helpers: a tuned SparkSession builder and the shared storage root."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job of the package relies on. Adaptive execution coalesces small
# shuffle partitions and splits skewed ones at run time; ANSI mode stays on, so all
# lenient parsing goes through explicit try_ functions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Generated methods above 8,000 bytes are never compiled by the JVM's JIT; falling
    # back to per-operator code for such wide projections (staging) runs faster.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "fareway", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a SparkSession with the package defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def compiled_wide_rows(spark: SparkSession):
    """Lets queries over very wide projections run as code that the JVM compiles, in any session.

    Other queries of the session that start meanwhile give the same rows; the session's own
    limit is back afterwards.
    """
    limit = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(limit)
    spark.conf.set(limit, DEFAULT_CONF[limit])
    try:
        yield
    finally:
        spark.conf.set(limit, before)


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Stored warehouse builds, exports and streaming progress live below it, so every
    executor and every later session sees them. The folder must be set by the cluster
    (or by the caller before the session starts); a machine-local default is never
    invented here.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")
