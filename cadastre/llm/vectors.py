"""Near-duplicate vectors by sorted projection passes.

Equal vectors count as one, with its number of copies. Each pass gives every vector a
word of random-hyperplane bits, sorts all vectors by it, and compares each with its
neighbours in a window. The more vectors there are, the fewer of them a window spans,
so the number of passes follows from their count. Verified pairs join groups across
passes. Within a group every pair is then measured, block against block, so the link
counts don't depend on the window.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from cadastre.llm import chunks as C
from cadastre.llm.components import connected_components, local_groups
from cadastre.operators.ranking import ordered_positions

MIN_COSINE = 0.95
NEIGHBOURS = 512
#: Share of the pairs right at the least cosine that all passes together may miss.
MISSED = 0.001
#: Rows of a sorted pass that are compared in one go, besides those carried over.
PASS_ROWS = 4096
#: Vectors of a group that are measured against as many others at a time.
BLOCK_BYTES = 8 << 20
TILE = 1024


def _rows(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def _hash_bits(rows: np.ndarray, seed: int) -> np.ndarray:
    """63 signs of random projections, as a number that sorts like the bit string."""
    planes = np.random.default_rng([seed, rows.shape[1]]).standard_normal((rows.shape[1], 63))
    return (rows @ planes > 0) @ (1 << np.arange(62, -1, -1, dtype=np.int64))


def _runs(sizes: np.ndarray) -> Iterator[slice]:
    """Neighbouring rows of equal size."""
    cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(sizes)]
    return (slice(a, b) for a, b in pairwise(cuts) if b > a)


def _whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """One table for each combination of `keys`, from batches sorted by them."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        values = np.stack([batch.column(k).to_numpy() for k in keys])
        cuts = [0, *(np.flatnonzero((np.diff(values) != 0).any(axis=0)) + 1).tolist(), len(batch)]
        for a, b in pairwise(cuts):
            if a == b:
                continue
            key = values[:, a].tolist()
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def passes_for(n: int, min_cosine: float, neighbours: int) -> int:
    """Passes after which a pair of `n` scattered vectors is missed with a chance of MISSED.

    Two vectors are neighbours if they share so many leading bits that no more than
    `neighbours` others do. Each bit agrees by the angle between the two.
    """
    if n <= neighbours:
        return 1
    agree = 1 - math.acos(min(1.0, max(0.0, min_cosine))) / math.pi
    chance = agree ** math.ceil(math.log2(n / neighbours))
    return 1 if chance == 1 else math.ceil(math.log(MISSED) / math.log1p(-chance))


def linked_vectors(
    vectors: DataFrame, min_cosine: float = MIN_COSINE, passes: int | None = None, neighbours: int = NEIGHBOURS
) -> DataFrame:
    """Link vectors whose cosine, in double precision, is at least `min_cosine`.

    Returns one row per row of `vectors` (`vec_id`, `embedding`): `vec_id`,
    `n_links` (other rows linked directly), `component_id` (the smallest id
    reachable) and `kept`. Vectors that are null, empty or zero, hold a null or a
    non-finite component, or have a null id link with nothing. Vectors of different
    lengths never link. Rows that repeat an id are compared as rows of their own.
    Without `passes`, their number follows from the count of distinct vectors.
    """
    values = F.col("embedding").cast("array<double>")
    largest = F.array_max(F.transform("v", F.abs))
    usable = F.col("vec_id").isNotNull() & (largest > 0) & F.forall(
        "v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    read = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), values.alias("v"))

    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _runs(batch.column(1).to_numpy()):
                rows = batch.slice(part.start, part.stop - part.start)
                unit = _rows(rows.column(2))
                unit = unit / np.abs(unit).max(axis=1, keepdims=True)
                unit = unit / np.linalg.norm(unit, axis=1, keepdims=True) + 0.0
                keys = pa.array([xxh3_128_digest(row.tobytes()) for row in unit], pa.binary())
                yield pa.RecordBatch.from_arrays([*rows.columns[:2], pa.array(list(unit)), keys], names=["vec_id", "size", "v", "key"])

    units = read.where(usable).select("vec_id", F.size("v").alias("size"), "v")
    units = C.stage(units.mapInArrow(normalise, "vec_id long, size int, v array<double>, key binary"), "unit-vectors")
    once = units.groupBy("key").agg(
        F.first("size").alias("size"), F.first("v").alias("v"), F.count("*").alias("copies"), F.min("vec_id").alias("first")
    )
    once = C.stage(once.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    passes = passes or passes_for(once.count(), min_cosine, neighbours)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _runs(batch.column(1).to_numpy()):
                rows = batch.slice(part.start, part.stop - part.start)
                unit = _rows(rows.column(2))
                for seed in range(passes):
                    columns = [*rows.columns[:2], pa.array(np.full(len(rows), seed, np.int32)), pa.array(_hash_bits(unit, seed))]
                    yield pa.RecordBatch.from_arrays(columns, names=["node", "size", "pass", "bits"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links between each row of a block and at least the next `neighbours`."""
        for table in _whole_groups(batches, ["pass", "block"]):
            nodes = table["node"].to_numpy()
            for part in _runs(table["size"].to_numpy()):
                rows, own = _rows(table["v"].slice(part.start, part.stop - part.start)), nodes[part]
                group = np.arange(len(rows))
                for k in range(0, len(rows), neighbours):
                    a, b = np.nonzero(rows[k : k + neighbours] @ rows[k : k + 2 * neighbours].T >= min_cosine)
                    a, b = a[a < b] + k, b[a < b] + k
                    group = local_groups(len(rows), np.concatenate([a, np.arange(len(rows))]), np.concatenate([b, group]))
                linked = np.flatnonzero(group != np.arange(len(rows)))
                yield pa.RecordBatch.from_arrays([pa.array(own[linked]), pa.array(own[group[linked]])], names=["a", "b"])

    words = once.select("node", "size", "v").mapInArrow(project, "node long, size int, pass int, bits long")
    place = F.col("place") - 1
    block_rows = max(PASS_ROWS, neighbours)
    block = F.floor(place / block_rows).cast("int")
    # The last rows of a block are also the first of the next one.
    carried = F.when(place % block_rows >= block_rows - neighbours, F.array(block, block + 1)).otherwise(F.array(block))
    placed = ordered_positions(words, "pass", ["size", "bits", "node"], "place").select(
        "node", "pass", "place", F.explode(carried).alias("block")
    )
    sorted_passes = (
        placed.join(once.select("node", "size", "v"), "node")
        .repartition("pass", "block")
        .sortWithinPartitions("pass", "block", "place")
    )
    groups = connected_components(sorted_passes.mapInArrow(compare, "a long, b long"))
    members = C.stage(
        groups.union(groups.select("component", "component").distinct())
        .toDF("node", "component")
        .join(once.select("node", "size", "first"), "node"),
        "vector-groups",
    )
    n_slices = F.ceil(F.sum("size") * 8 / BLOCK_BYTES).cast("int")
    sizes = members.groupBy("component").agg(n_slices.alias("slices"), F.min("first").alias("smallest"))
    sliced = members.join(sizes, "component").select(
        "node", "component", "slices", "smallest", F.pmod(F.xxhash64("node"), F.col("slices")).cast("int").alias("own")
    )
    pairs = (
        sliced.join(once.select("node", "v", "copies"), "node")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .select("component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "node", "copies", "v")
        .repartition("component", "low", "high")
        .sortWithinPartitions("component", "low", "high")
    )

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows near each vector of two slices of a group, in the other slice or in its own."""
        for table in _whole_groups(batches, ["component", "low", "high"]):
            rows, copies = _rows(table["v"]), table["copies"].to_numpy()
            own, high = table["own"].to_numpy(), table["high"][0].as_py()
            a, b = np.flatnonzero(own == table["low"][0].as_py()), np.flatnonzero(own == high)
            near = np.zeros(len(rows), np.int64)
            same = table["low"][0].as_py() == high
            for i in range(0, len(a), TILE):
                x = a[i : i + TILE]
                for j in range(0, len(b), TILE):
                    y = b[j : j + TILE]
                    close = (rows[x] @ rows[y].T >= min_cosine) | (x[:, None] == y)
                    near[x] += close @ copies[y]
                    if not same:
                        near[y] += copies[x] @ close
            yield pa.RecordBatch.from_arrays([table["node"].combine_chunks(), pa.array(near)], names=["node", "near"])

    counts = pairs.mapInArrow(measure, "node long, near long").groupBy("node").agg(F.sum("near").alias("near"))
    found = (
        once.select("key", "node", "copies", "first")
        .join(sliced.select("node", "smallest").join(counts, "node"), "node", "left")
        .select("key", (F.coalesce("near", "copies") - 1).alias("n_links"), F.coalesce("smallest", "first").alias("component_id"))
    )
    alone = read.where(~F.coalesce(usable, F.lit(False))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")
    )
    return (
        units.select("vec_id", "key")
        .join(found, "key")
        .select("vec_id", "n_links", "component_id")
        .union(alone)
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all vectors in a folder of tables."""
    return linked_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
