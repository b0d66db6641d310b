"""Places within ordered groups without gathering a group in one task.

``row_number`` over a window by key sends every row of a key to one task, so
a key holding a third of all rows would be sorted by a single task. Here the
rows are range-partitioned by (key, order), which splits a hot key across as
many partitions as its share of the data needs, and sorted within each
partition. A row's place is then the number of rows of its key in earlier
partitions plus its offset inside its own partition:

- ``monotonically_increasing_id`` after the local sort numbers each
  partition's rows in order (the partition index sits in the high bits);
- one aggregate per (partition, key), combined map-side, gives each slice's
  first id and size; a running sum over a key's slices (at most one per
  partition) gives the rows before each slice;
- joining the slice table back on (partition, key) spreads a hot key over
  as many tasks as it has slices.

The numbered rows feed two branches (slice sizes and the rows themselves),
and each branch would otherwise sample its own range boundaries; they are
therefore checkpointed once to the shared checkpoint folder, which also
keeps the numbering stable if an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadastre.session import work_dir

_PARTITION_BITS = 33


def ordered_positions(
    df: DataFrame,
    key: str,
    order: list[str] | tuple[str, ...],
    out: str = "posicao",
    count_col: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Adds ``out``: the 1-based place of each row within its ``key`` when
    rows are sorted by ``order`` ascending, NULLs first (equal rows take
    neighbouring places), and optionally ``count_col``, the key's row count."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(key).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in order]
    ranged = df.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols)
    numbered = ranged.withColumn("_id", F.monotonically_increasing_id()).withColumn(
        "_slice", F.shiftright(F.col("_id"), _PARTITION_BITS)
    )
    work_dir(spark)
    numbered = numbered.checkpoint(eager=True)
    slices = numbered.groupBy("_slice", key).agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_size")
    )
    before = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_before", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    if count_col:
        slices = slices.withColumn(count_col, F.sum("_size").over(Window.partitionBy(key)).cast("bigint"))
    s = slices.withColumnRenamed(key, "_k").withColumnRenamed("_slice", "_s")
    # The slices go into a hash table, so the whole rows stream by without another sort.
    joined = numbered.join(
        s.hint("shuffle_hash"), (numbered["_slice"] == s["_s"]) & numbered[key].eqNullSafe(s["_k"]), "inner"
    )
    place = (F.col("_before") + (F.col("_id") - F.col("_first")) + 1).cast("int")
    cols = [F.col(c) for c in df.columns] + [place.alias(out)]
    if count_col:
        cols.append(F.col(count_col))
    return joined.select(*cols)
