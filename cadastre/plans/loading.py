"""Load jobs: landed dumps to typed tables, reconciliation and reloads, and
the per-table load, refresh and export jobs.

Parsed records of a snapshot are written once to a staging table in the
shared work folder (partitioned by table), which cuts the lineage of the
expensive archive parse: every typed table then loads from its own staging
partition, and a lost executor recomputes from that table, not from the
archives.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastre import layouts as L
from cadastre import sinks
from cadastre.operators import audits as A
from cadastre.operators.loads import load_table
from cadastre.session import configure, scratch_path
from cadastre.sources import landing as LD

log = logging.getLogger(__name__)


def read_landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed file listing stored as ``<tables_dir>/landed_files.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/landed_files.parquet")


def newest_snapshot(landed: DataFrame) -> str | None:
    """The newest landed ``YYYY-MM`` snapshot (one value to the driver)."""
    return LD.newest_snapshot(landed).first()["snapshot"]


def snapshot_files(landed: DataFrame, snapshot: str | None) -> tuple[DataFrame, str | None]:
    """The landed files of a snapshot (default the newest), and its month."""
    snapshot = snapshot or newest_snapshot(landed)
    return LD.landed_files(landed).where(F.col("snapshot") == F.lit(snapshot)), snapshot


def stage_records(spark: SparkSession, landed: DataFrame, snapshot: str | None = None) -> tuple[DataFrame, str]:
    """Parse a snapshot's files once and write the result to a staging table
    partitioned by table; returns it read back, and the snapshot."""
    files, snapshot = snapshot_files(landed, snapshot)
    parsed = LD.parse_landed(files)
    path = scratch_path(spark, f"staging-{snapshot}")
    parsed.write.mode("errorifexists").partitionBy("table_name").parquet(path)
    return spark.read.parquet(path), snapshot


def load_from_records(records: DataFrame, table: str) -> DataFrame:
    """Typed rows of ``table`` from its parsed records."""
    return load_table(LD.positional(records, table), table)


def refresh_tables(records: DataFrame, out_dir: str, tables: list[str]) -> None:
    """Replace each table whole from its staged records. The writes are
    independent Spark jobs, submitted together so small code-list loads
    overlap with the large tables instead of queueing behind them."""
    def write(t: str) -> None:
        part = records.where(F.col("table_name") == t)
        sinks.table_refresh(load_from_records(part, t), table_path(out_dir, t))

    if not tables:
        return
    with ThreadPoolExecutor(max_workers=min(len(tables), 4)) as pool:
        for future in [pool.submit(write, t) for t in tables]:
            future.result()


def table_path(out_dir: str, table: str) -> str:
    return f"{out_dir.rstrip('/')}/{table}"


def loaded_row_counts(spark: SparkSession, out_dir: str, tables=L.ALL_TABLES) -> DataFrame:
    """(table_name, rows) of each finished table under ``out_dir``."""
    parts = []
    for t in tables:
        if sinks.is_written(spark, table_path(out_dir, t)):
            df = sinks.read_current(spark, table_path(out_dir, t))
            parts.append(df.agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).cast("bigint").alias("rows")))
    if not parts:
        return spark.createDataFrame([], "table_name string, rows bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def registry_load(
    spark: SparkSession, landed: DataFrame, out_dir: str, snapshot: str | None = None,
    tables: tuple[str, ...] | None = None,
) -> DataFrame:
    """Load one landed snapshot into typed tables under ``out_dir``, each
    replaced whole. Unreadable archives are skipped, logged and listed in the
    table ``load_errors`` beside the others (see ``load_errors``).

    Returns per table: files (readable files or members loaded), records
    (logical records parsed) and rows_written (rows in the written table).
    """
    configure(spark)
    staged, snapshot = stage_records(spark, landed, snapshot)
    failed = LD.source_rows(staged).where(F.col("status") == "failed").select("path", "reason")
    listed = snapshot_files(landed, snapshot)[0].select("path", "snapshot", "table_name", "length")
    sinks.table_refresh(listed.join(failed, "path"), table_path(out_dir, "load_errors"))
    for row in load_errors(spark, out_dir).select("path", "reason").toLocalIterator():
        log.warning("unreadable archive skipped: %s (%s)", row.path, row.reason)
    counts = A.count_logical_records(staged)
    present = [r["table_name"] for r in counts.select("table_name").collect()]
    wanted = [t for t in present if t in L.ALL_TABLES and (tables is None or t in tables)]
    refresh_tables(LD.record_rows(staged), out_dir, wanted)
    written = loaded_row_counts(spark, out_dir, wanted)
    return counts.where(F.col("table_name").isin(wanted)).join(written, "table_name", "left").select(
        "table_name", "files", "records", F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows_written")
    )


def load_errors(spark: SparkSession, out_dir: str) -> DataFrame:
    """Archives that the last load into ``out_dir`` could not read: ``path``,
    ``snapshot``, ``table_name`` by the file's name, ``length`` and ``reason``."""
    return sinks.read_current(spark, table_path(out_dir, "load_errors"))


def reload_divergent(
    spark: SparkSession, landed: DataFrame, out_dir: str, snapshot: str | None = None,
    max_rounds: int = 3,
) -> DataFrame:
    """Compare each loaded table with its source records and reload only the
    tables that differ, for at most ``max_rounds`` rounds.

    Returns per loaded table: reloads, source_records, loaded_rows after the
    last round, difference and status (ok or divergent)."""
    configure(spark)
    staged, snapshot = stage_records(spark, landed, snapshot)
    source = A.count_logical_records(staged).cache()
    src_counts = {r["table_name"]: r["records"] for r in source.collect()}
    records = LD.record_rows(staged)
    reloads = {t: 0 for t in L.ALL_TABLES}
    for _ in range(max_rounds):
        loaded = {r["table_name"]: r["rows"] for r in loaded_row_counts(spark, out_dir).collect()}
        # A table with source records that was never loaded differs too. One
        # without a source file in the snapshot keeps its rows.
        divergent = [
            t for t in sorted(set(loaded) | set(src_counts))
            if t in L.ALL_TABLES and t in src_counts and src_counts[t] != loaded.get(t)
        ]
        if not divergent:
            break
        refresh_tables(records, out_dir, divergent)
        for t in divergent:
            reloads[t] += 1
    loaded = loaded_row_counts(spark, out_dir)
    rounds = spark.createDataFrame([(t, n) for t, n in reloads.items()], "table_name string, reloads int")
    reconciled = A.reconcile_counts(source, loaded).where(F.col("status") != "missing")
    return reconciled.join(rounds, "table_name", "left").select(
        "table_name", "reloads", "source_records", "loaded_rows", "difference", "status"
    )


# ---------------------------------------------------------------------------
# Landing queries over ``<tables_dir>/landed_files.parquet``
# ---------------------------------------------------------------------------

def landed_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible, non-empty landed files mapped to their tables."""
    return LD.landed_manifest(read_landed(spark, tables_dir))


def snapshot_select(spark: SparkSession, tables_dir: str, as_of) -> DataFrame:
    """Files of the snapshot chosen for ``as_of``."""
    return LD.snapshot_select(read_landed(spark, tables_dir), as_of)


def landing_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives, extracted and other files per landed snapshot."""
    return LD.landing_status(read_landed(spark, tables_dir))


def _parsed(spark, tables_dir, tables=L.ALL_TABLES):
    configure(spark)
    return LD.parse_landed(LD.landed_files(read_landed(spark, tables_dir)), tables)


def zip_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive members and plain files routed to tables; failed archives reported."""
    return A.zip_ingest(_parsed(spark, tables_dir, tables=()))


def failed_files(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """Load a snapshot (default the newest) and return its report of unreadable archives."""
    out_dir = scratch_path(spark, "registry")
    registry_load(spark, read_landed(spark, tables_dir), out_dir, snapshot)
    return load_errors(spark, out_dir)


def csv_encoding_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chosen encoding and accent counts per dump file or member."""
    return A.csv_encoding_fallback(_parsed(spark, tables_dir))


def audit_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encoding checks, records and accent counts per dump file or member."""
    return A.audit_encoding(_parsed(spark, tables_dir))


def audit_row_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record shape counts per dump file or member."""
    return A.audit_row_shape(_parsed(spark, tables_dir))


def audit_tolerant_width(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records valid under the tolerant width rule, per dump file or member."""
    return A.audit_tolerant_width(_parsed(spark, tables_dir))


def audit_bad_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First five malformed records per dump file or member."""
    return A.audit_bad_examples(_parsed(spark, tables_dir))


def audit_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shape counts per source, per table and overall, with file ranks."""
    return A.audit_rollup(A.audit_row_shape(_parsed(spark, tables_dir)))


def csv_ragged_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose field count differs from their layout."""
    return A.csv_ragged_rows(_parsed(spark, tables_dir))


def count_logical_records(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """Files and logical records per table of one snapshot (default newest)."""
    configure(spark)
    files, _ = snapshot_files(read_landed(spark, tables_dir), snapshot)
    return A.count_logical_records(LD.parse_landed(files))


def csv_scan(spark: SparkSession, tables_dir: str, snapshot: str | None = None,
             table: str = "estabelecimentos") -> DataFrame:
    """Raw positional records of one table's dump shards in a snapshot."""
    configure(spark)
    files, _ = snapshot_files(read_landed(spark, tables_dir), snapshot)
    files = files.where((F.col("table_name") == table) | (F.col("kind") == "zip"))
    records = LD.record_rows(LD.parse_landed(files, tables=(table,)))
    return LD.positional(records, table, keep=(LD.source_label().alias("source"),))


def registry_load_query(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """Load the newest landed snapshot into typed tables in the work folder."""
    out_dir = scratch_path(spark, "registry")
    return registry_load(spark, read_landed(spark, tables_dir), out_dir, snapshot)
