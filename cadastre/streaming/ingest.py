"""Ingest dump files as they land, each exactly once, across restarts.

The landing area is read as a stream of file rows (path, modification_time,
length, content) — the shape of ``readStream.format("binaryFile")`` over the
landing folder, or of a landed-file table read as a stream. Each micro-batch
is handled in ``foreachBatch``:

1. the batch's files are parsed once and written to ``_staging/batch=<id>``;
2. cleaned rows are written to ``<snapshot>/<table>/batch=<id>`` (one folder
   per snapshot month and table, appended batch by batch);
3. one status row per file goes to ``_status/batch=<id>``.

Every write of a batch overwrites only that batch's folders, and Structured
Streaming replays an uncommitted batch with the same id and files after a
restart, so a stop at any point neither loses nor duplicates a file.
Progress lives in the checkpoint folder, which must be on shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastre import layouts as L
from cadastre.operators.loads import load_table
from cadastre.session import configure, scratch_path
from cadastre.sinks import hadoop_fs
from cadastre.sources import landing as LD

def file_status(batch: DataFrame, staged: DataFrame) -> DataFrame:
    """One row per landed file of the batch: table by its name, status
    (ignored, failed or loaded) and logical records of loaded files."""
    name = LD.file_name("path")
    files = batch.select(
        "path",
        F.when(~name.startswith(".") & (F.col("length") > 0), LD.table_for_name(name)).alias("table_name"),
    )
    failed = LD.source_rows(staged).where(F.col("status") == "failed").select("path").distinct()
    per_source = LD.record_rows(staged).groupBy("path").agg(F.count(F.lit(1)).alias("records"))
    joined = (
        files.join(failed.withColumn("_failed", F.lit(True)), "path", "left")
        .join(per_source, "path", "left")
    )
    status = (
        F.when(F.col("table_name").isNull(), F.lit("ignored"))
        .when(F.col("_failed"), F.lit("failed"))
        .otherwise(F.lit("loaded"))
    )
    return joined.select(
        "path", "table_name", status.alias("status"),
        F.when(status == "loaded", F.coalesce(F.col("records"), F.lit(0))).cast("bigint").alias("records"),
    )


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Parse, load and report one micro-batch of landed files, idempotently."""
    out_dir = out_dir.rstrip("/")
    staging = f"{out_dir}/_staging/batch={batch_id}"
    # A file whose name tells no table is ignored whole, as its status row says.
    files = LD.landed_files(batch).where(F.col("table_name").isNotNull())
    LD.parse_landed(files).write.mode("overwrite").parquet(staging)
    staged = spark.read.parquet(staging)
    snapshots = files.select("path", "snapshot")
    records = LD.record_rows(staged).join(snapshots, "path")
    pairs = records.select("snapshot", "table_name").distinct().collect()
    for row in pairs:
        snapshot, table = row["snapshot"], row["table_name"]
        if table not in L.ALL_TABLES:
            continue
        part = records.where((F.col("table_name") == table) & F.col("snapshot").eqNullSafe(snapshot))
        typed = load_table(LD.positional(part, table), table)
        folder = snapshot if snapshot is not None else "_no_snapshot"
        typed.write.mode("overwrite").parquet(f"{out_dir}/{folder}/{table}/batch={batch_id}")
    file_status(batch, staged).write.mode("overwrite").parquet(f"{out_dir}/_status/batch={batch_id}")


def start_ingest(
    spark: SparkSession, landed_stream: DataFrame, out_dir: str, checkpoint: str,
    available_now: bool = True,
):
    """Start the ingest query over a stream of landed file rows."""
    writer = (
        landed_stream.writeStream
        .foreachBatch(lambda df, batch_id: process_batch(spark, df, batch_id, out_dir))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingest_status(spark: SparkSession, out_dir: str) -> DataFrame:
    """Final status of every ingested file."""
    return spark.read.parquet(f"{out_dir.rstrip('/')}/_status").select(
        "path", "table_name", "status", F.col("records").cast("bigint"))


def ingested_table(spark: SparkSession, out_dir: str, snapshot: str, table: str) -> DataFrame:
    """All rows appended so far to one snapshot month's typed table."""
    return spark.read.parquet(f"{out_dir.rstrip('/')}/{snapshot}/{table}").drop("batch")


def landed_stream_from_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed-file Parquet table read as a stream of new rows. ``path`` is a
    folder of Parquet files, or one file (then its folder is watched for
    that file name only)."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, jpath = hadoop_fs(spark, path)
    if fs.isFile(jpath):
        reader = reader.option("pathGlobFilter", jpath.getName())
        path = jpath.getParent().toString()
    return reader.parquet(path)


def landed_dump_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ingest over ``<tables_dir>/landed_files.parquet`` until every
    landed row is processed; returns the status of every file."""
    configure(spark)
    base = scratch_path(spark, "stream-ingest")
    stream = landed_stream_from_table(spark, f"{tables_dir.rstrip('/')}/landed_files.parquet")
    query = start_ingest(spark, stream, f"{base}/out", f"{base}/checkpoint")
    query.awaitTermination()
    return ingest_status(spark, f"{base}/out")

