"""The large registry tables divided by company.

Everything about a company lies in parts of the same number, in all four tables, so
jobs that join them by company read matching parts side by side and shuffle nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastre import layouts as L
from cadastre.session import configure, scratch_path
from cadastre.sources.registry import Registry

ROOT = "cnpj_basico"


def write_by_company(
    spark: SparkSession, tables_dir: str, out_dir: str, prefix: str = "by_company", parts: int | None = None
) -> dict[str, str]:
    """Write the typed large tables in `parts` buckets by company root; returns their names.

    The tables are registered as `<prefix>_<table>`, with their files under `out_dir`; a
    table of that name is replaced. Choose `parts` so that one part of the largest table
    suits a task (default: `spark.sql.shuffle.partitions`).
    """
    configure(spark)
    registry = Registry.open(spark, tables_dir)
    parts = parts or max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    names = {}
    for name in L.LARGE_TABLES:
        names[name] = f"{prefix}_{name}"
        # Divided like the buckets, so that each bucket is one sorted file.
        (
            registry.table(name).repartition(parts, ROOT)
            .write.mode("overwrite").option("path", f"{out_dir.rstrip('/')}/{name}")
            .bucketBy(parts, ROOT).sortBy(ROOT).saveAsTable(names[name])
        )
    return names


def division_report(spark: SparkSession, names: dict[str, str]) -> DataFrame:
    """Per table written by `write_by_company`, as read back: `rows_written`, `companies`,
    and `split_companies` with rows in parts of different numbers, here or elsewhere."""
    part = F.regexp_extract("_metadata.file_name", r"_(\d+)\.", 1).cast("int")
    rows = [
        spark.table(table).select(ROOT, part.alias("part"), F.lit(name).alias("table_name"))
        for name, table in names.items()
    ]
    counts = [F.count_if(F.col("table_name") == name).alias(name) for name in names]
    companies = (
        reduce(DataFrame.unionByName, rows)
        .groupBy(ROOT)
        .agg((F.min("part") != F.max("part")).alias("split"), *counts)
        .withColumn("known", F.col(ROOT).isNotNull())
    )
    totals = companies.agg(
        *[
            F.struct(
                F.lit(name).alias("table_name"),
                F.coalesce(F.sum(name), F.lit(0)).cast("long").alias("rows_written"),
                F.count_if(F.col("known") & (F.col(name) > 0)).alias("companies"),
                F.count_if(F.col("known") & (F.col(name) > 0) & F.col("split")).alias("split_companies"),
            ).alias(name)
            for name in names
        ]
    )
    return totals.select(F.inline(F.array(*names)))


def registry_by_company_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the large tables divided by company to the work folder, and check them."""
    return division_report(spark, write_by_company(spark, tables_dir, scratch_path(spark, "by-company")))
