"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from fareway.session import shared_root

# The tables written in this process with their folders, so that only those can be deleted.
_written: dict[int, tuple[DataFrame, str]] = {}


def new_folder(spark, label: str) -> str:
    """A path below the shared folder that no other run uses."""
    return f"{shared_root(spark)}/fareway/llm/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` to the shared folder and returns it as read from there.

    The written table cuts the lineage: a lost executor costs the unfinished tasks only,
    and values such as row positions stay as they were written.
    """
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _written[id(table)] = (table, path)
    return table


def discard(table: DataFrame) -> None:
    """Deletes the files of a table that ``stored`` has written in this session.

    Only for tables that nothing reads any more; others stay until the shared folder is cleared.
    """
    path = _written.pop(id(table))[1]
    context = table.sparkSession.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
