"""What changed in the registry between two landed monthly snapshots."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastre.operators.loads import load_table
from cadastre.plans.loading import read_landed
from cadastre.session import configure, scratch_path
from cadastre.sources import landing as LD

#: Tables with one row per key by intent, and the key.
KEYS = {"empresas": "cnpj_basico", "estabelecimentos": "cnpj", "simples": "cnpj_basico"}
CHANGES = "table_name string, key_value string, change string, changed_columns array<string>"


def table_changes(new: DataFrame, old: DataFrame, key: str) -> DataFrame:
    """Keys that differ between two states of a table: `key_value`, `change` (added,
    removed or changed) and `changed_columns`, in table order.

    Both states meet in one aggregate, where each key keeps only its first row of either
    state, so a repeated key never gathers its rows. Rows without a key are left out, and
    two NULLs are equal.
    """
    both = new.withColumn("_new", F.lit(True)).unionByName(old.withColumn("_new", F.lit(False)))
    row = F.struct(*new.columns)
    states = (
        both.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("key_value"))
        .agg(F.min(F.when(F.col("_new"), row)).alias("new"), F.min(F.when(~F.col("_new"), row)).alias("old"))
    )
    differing = F.array_compact(
        F.array(*[F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in new.columns])
    )
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    nothing = F.array().cast("array<string>")
    return (
        states.select("key_value", change.alias("change"), differing.alias("changed_columns"))
        .where((F.col("change") != "changed") | (F.size("changed_columns") > 0))
        .withColumn("changed_columns", F.when(F.col("change") == "changed", F.col("changed_columns")).otherwise(nothing))
    )


def snapshot_changes(
    spark: SparkSession, tables_dir: str, new: str | None = None, old: str | None = None
) -> DataFrame:
    """Every company, site and tax option that was added, removed or changed from month
    `old` to month `new` (`YYYY-MM`; by default the newest landed month and the one
    landed before it).

    The files of both months are parsed once into a staging table. A table takes part
    if each month has a readable file of it; a month that is missing gives no rows.
    """
    configure(spark)
    files = LD.landed_files(read_landed(spark, tables_dir))
    months = sorted(r.snapshot for r in files.select("snapshot").distinct().where("snapshot is not null").collect())
    new = new or (months[-1] if months else None)
    old = old or max((m for m in months if m < (new or "")), default=None)
    if new is None or old is None:
        return spark.createDataFrame([], CHANGES)
    path = scratch_path(spark, "compared-snapshots")
    parsed = LD.parse_landed(files.where(F.col("snapshot").isin(new, old)), tuple(KEYS))
    parsed.withColumn("snapshot", LD.snapshot_of("path")).write.partitionBy("table_name", "snapshot").parquet(path)
    staged = spark.read.parquet(path)
    read = {(r.table_name, r.snapshot) for r in LD.source_rows(staged).select("table_name", "snapshot").distinct().collect()}
    records = LD.record_rows(staged)

    def state(name: str, month: str) -> DataFrame:
        return load_table(LD.positional(records.where(F.col("snapshot") == month), name), name)

    changes = [
        table_changes(state(name, new), state(name, old), key).select(F.lit(name).alias("table_name"), "*")
        for name, key in KEYS.items()
        if {(name, new), (name, old)} <= read
    ]
    return reduce(DataFrame.unionByName, changes, spark.createDataFrame([], CHANGES))
