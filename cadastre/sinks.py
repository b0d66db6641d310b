"""Writing typed tables: whole-table replacement, clustered layout, CSV and
JSON exports.

A replaced table is a plain Parquet folder that any reader opens by its path.
A new version is first written whole to a hidden folder beside it. Only then
the two change places: the table's folder gets a hidden name, and the new one
takes its path. A failed write never touches the table, a failed exchange is
undone, and `restore_previous` brings the last version back.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path itself, for listing
    folders on any storage Spark reads."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a table whose write was finished."""
    fs, jpath = hadoop_fs(spark, path)
    return fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(jpath, "_SUCCESS"))


def _beside(path: str, purpose: str) -> str:
    """A new hidden folder in the folder of ``path``; later ones sort last."""
    parent, name = path.rstrip("/").rsplit("/", 1)
    return f"{parent}/.{name}.{purpose}-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def _exchange(spark: SparkSession, new: str, path: str) -> None:
    """Give the folder ``new`` the place of the table at ``path``, which is kept hidden."""
    fs, live = hadoop_fs(spark, path)
    _, staged = hadoop_fs(spark, new)
    _, earlier = hadoop_fs(spark, _beside(path, "earlier"))
    replaced = fs.exists(live)
    if replaced and not fs.rename(live, earlier):
        raise OSError(f"can't replace the table at {path}")
    moved = False
    try:
        moved = fs.rename(staged, live)
    finally:
        if not moved and replaced:
            fs.rename(earlier, live)
    if not moved:
        raise OSError(f"can't move the new version to {path}")


def table_refresh(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path`` whole with ``df``.

    The new version may be computed from the old one. A query that is reading the
    table during the exchange has to be run again.
    """
    staged = _beside(path, "new")
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staged)
    _exchange(df.sparkSession, staged, path)


def restore_previous(spark: SparkSession, path: str) -> None:
    """Bring back the version that the last refresh replaced; the present one is kept hidden."""
    fs, jpath = hadoop_fs(spark, path)
    mark = f".{jpath.getName()}.earlier-"
    names = [status.getPath().getName() for status in fs.listStatus(jpath.getParent())]
    earlier = sorted(name for name in names if name.startswith(mark))
    if not earlier:
        raise FileNotFoundError(f"no earlier version of {path}")
    _exchange(spark, f"{jpath.getParent()}/{earlier[-1]}", path)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The table at ``path`` as ``table_refresh`` left it."""
    if not is_written(spark, path):
        raise FileNotFoundError(f"no finished table at {path}")
    return spark.read.parquet(path)


def clustered_write(
    df: DataFrame,
    path: str,
    partition_by: list[str],
    sort_by: list[str],
) -> None:
    """Write ``df`` partitioned into folders by ``partition_by`` with rows of
    each file ascending by ``sort_by``, ZSTD-compressed.

    Rows are range-partitioned by (partition columns, sort columns) so each
    task writes few folders and a large folder (a state holding a third of
    all sites) is split across many tasks instead of one; each task then sorts
    its rows locally. Parquet min/max statistics on the sort columns let
    readers skip row groups, and a filter on a partition column prunes
    folders.
    """
    keys = [*partition_by, *sort_by]
    n = df.sparkSession.sparkContext.defaultParallelism
    clustered = df.repartitionByRange(max(n, 1), *keys).sortWithinPartitions(*keys)
    (
        clustered.write.mode("overwrite")
        .option("compression", "zstd")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """UTF-8, ``;``-separated, double-quoted where needed with quotes doubled,
    no header; empty strings written as empty fields."""
    (
        df.write.mode("overwrite")
        .option("sep", ";")
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("header", "false")
        .option("emptyValue", "")
        .option("nullValue", "")
        .option("lineSep", "\n")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def write_json(df: DataFrame, path: str) -> None:
    """Gzipped JSON lines with explicit ``null`` for every NULL field.

    The field names and a company's repeated block make up most of a document."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").option("compression", "gzip").json(path)


def opening_month(col: str = "data_inicio"):
    """``YYYY-MM`` of a date column, for partitioning by opening month."""
    return F.date_format(F.col(col), "yyyy-MM")
