"""Readers of the raw inputs: trip records, the zone lookup and prepared text trips."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway import schemas
from fareway.operators.keys import broadcast_if_small, literal_rows, number_rows
from fareway.operators.staging import SOURCE_ROW_ID
from fareway.session import shared_root

# Bits of a source row id that hold the row's position inside its file.
ROW_INDEX_BITS = 40


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """Raw trip records with the schema stored in their Parquet files."""
    return spark.read.parquet(path)


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """The zone lookup from Parquet, or from a quoted CSV with a header."""
    if path.rstrip("/").lower().endswith(".csv"):
        return spark.read.csv(path, schema=schemas.ZONE_SCHEMA, header=True, quote='"', escape='"')
    return spark.read.parquet(path).select(*[F.col(f.name).cast(f.dataType) for f in schemas.ZONE_SCHEMA])


def file_ordinals(spark: SparkSession, path: str) -> DataFrame:
    """One row per data file under ``path``: its path and its rank in path order.

    Only the file listing is read (no content), so this is as small as the file count.
    """
    # The metadata column spells paths as it does for the rows of the same files.
    files = spark.read.format("binaryFile").load(path).select(F.col("_metadata.file_path").alias("_file"))
    return number_rows(files, ["_file"], "_file_ordinal")


def with_source_row_id(spark: SparkSession, df: DataFrame, path: str, name: str = SOURCE_ROW_ID) -> DataFrame:
    """Adds a stable row id: the file's rank in path order, then the row's index in it.

    The id depends only on the stored files, not on how they are split into tasks, so
    every recomputation gives every row the same id. Parquet only.
    """
    ordinals = file_ordinals(spark, path)
    n_files = len(df.inputFiles())
    tagged = df.withColumns({"_file": F.col("_metadata.file_path"), "_row": F.col("_metadata.row_index")})
    joined = tagged.join(broadcast_if_small(ordinals, n_files), "_file")
    row_id = F.shiftleft(F.col("_file_ordinal").cast("bigint"), ROW_INDEX_BITS) + F.col("_row")
    return joined.withColumn(name, row_id).drop("_file", "_row", "_file_ordinal")


def read_processed(spark: SparkSession, path: str, fmt: str = "parquet", with_ids: bool = True) -> DataFrame:
    """Prepared trips as 24 text columns, from Parquet or (``fmt='csv'``) the CSV export.

    Parquet input also gets ``source_row_id``, which staging uses as its trip id.
    """
    if fmt == "csv":
        return read_prepared_csv(spark, path)
    df = spark.read.parquet(path).select(*[F.col(c).cast("string") for c in schemas.PREPARED_COLUMNS])
    return with_source_row_id(spark, df, path) if with_ids else df


def read_prepared_csv(spark: SparkSession, path: str) -> DataFrame:
    """The CSV export read back as 24 text columns; the header line is skipped.

    Every field is text, line breaks included; an empty field reads as ''.
    """
    df = spark.read.csv(path, schema=schemas.PREPARED_TEXT_SCHEMA, header=True, quote='"', escape='"',
                        multiLine=True, mode="PERMISSIVE")
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in schemas.PREPARED_COLUMNS])


def stored(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` once to a new folder below the shared one and returns it as read from there."""
    path = f"{shared_root(df.sparkSession)}/fareway/work/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def validate_trip_schema(df: DataFrame) -> DataFrame:
    """Compares the columns and types of every file of a trip table with the expected 20.

    One row per expected or found column: expected_type, found_type and status 'ok',
    'missing', 'unexpected' or 'type_differs'. A column that is right in some files only is
    reported as in the first file where it is wrong. Only file footers are read.
    """
    spark = df.sparkSession
    with ThreadPoolExecutor(max_workers=16) as pool:
        stored = list(pool.map(lambda file: spark.read.parquet(file).schema, df.inputFiles())) or [df.schema]
    expected = dict(schemas.RAW_TRIP_FIELDS)
    files = [{f.name: f.dataType.simpleString() for f in schema.fields} for schema in stored]
    rows = []
    for name in dict.fromkeys([*expected, *(n for file in files for n in file)]):
        e = expected.get(name)
        f = next((file.get(name) for file in files if file.get(name) != e), e)
        status = "missing" if f is None else "unexpected" if e is None else "ok" if e == f else "type_differs"
        rows.append((name, e, f, status))
    return literal_rows(spark, rows, [("column_name", "string"), ("expected_type", "string"),
                                      ("found_type", "string"), ("status", "string")])
