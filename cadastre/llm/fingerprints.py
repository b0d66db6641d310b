"""Near-duplicate documents by the bits of their SimHash fingerprints.

Fingerprints that differ in at most three of 64 bits agree on at least one quarter
of them. Each distinct fingerprint therefore goes to the four buckets of its
quarters. There the fingerprints, rotated so that the shared quarter leads, are
sorted by Gray rank, which puts patterns that share leading bits side by side.
They form a tree: an upper node stands for one shared pattern of leading bits. Pairs
of nodes are compared from the top, differences add up, and a pair of whole groups
is dropped as soon as it exceeds the limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cadastre.llm import chunks as C
from cadastre.llm.components import connected_components, local_groups

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
DIGIT = 8
PAIRS_AT_ONCE = 1 << 20


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority bits of the shingles' hashes; ASCII letters count as lower case."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    span = min(shingle_words, len(words)) - 1
    cuts = zip(starts[: len(starts) - span].tolist(), ends[span:].tolist())
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in cuts], "<u8")
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        part = hashes[k : k + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Place of each 64-bit pattern in the reflected Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        values = values ^ (values >> np.uint64(shift))
    return values


def _child_pairs(first: list[np.ndarray], level: int, a: np.ndarray, b: np.ndarray):
    """Every pair of a child of a and a child of b; within one node each pair once."""
    low_a, low_b = first[level][a], first[level][b]
    n_b = first[level][b + 1] - low_b
    n = (first[level][a + 1] - low_a) * n_b
    pair = np.repeat(np.arange(len(a)), n)
    k = np.arange(len(pair)) - np.repeat(np.cumsum(n) - n, n)
    x, y = low_a[pair] + k // n_b[pair], low_b[pair] + k % n_b[pair]
    keep = (a[pair] != b[pair]) | (x <= y)
    return pair[keep], x[keep], y[keep]


def close_pairs(
    keys: np.ndarray, prints: np.ndarray, max_bits: int = MAX_BITS
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows with equal `keys` whose `prints` differ in at most `max_bits`.

    Rows must be distinct, and sorted by key and Gray rank.
    """
    levels = 64 // DIGIT
    starts = []
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    starts.append(np.flatnonzero(new))
    for level in range(1, levels + 1):
        top = prints >> np.uint64(64 - DIGIT * level)
        new = new.copy()
        new[1:] |= top[1:] != top[:-1]
        starts.append(np.flatnonzero(new))
    first = [np.searchsorted(starts[k + 1], np.append(starts[k], len(keys))) for k in range(levels)]
    digits = [
        ((prints[starts[k + 1]] >> np.uint64(64 - DIGIT * (k + 1))) & np.uint64((1 << DIGIT) - 1)).astype(np.uint8)
        for k in range(levels)
    ]
    roots = np.arange(len(starts[0]))
    todo = [(0, roots, roots, np.zeros(len(roots), np.uint8))]
    while todo:
        level, a, b, differ = todo.pop()
        size = np.cumsum((first[level][a + 1] - first[level][a]) * (first[level][b + 1] - first[level][b]))
        if len(a) > 1 and size[-1] > PAIRS_AT_ONCE:
            cut = min(max(1, int(np.searchsorted(size, PAIRS_AT_ONCE))), len(a) - 1)
            todo += [(level, a[cut:], b[cut:], differ[cut:]), (level, a[:cut], b[:cut], differ[:cut])]
            continue
        pair, x, y = _child_pairs(first, level, a, b)
        differ = differ[pair] + np.bitwise_count(digits[level][x] ^ digits[level][y])
        near = differ <= max_bits
        x, y, differ = x[near], y[near], differ[near]
        if level + 1 < levels:
            if len(x):
                todo.append((level + 1, x, y, differ))
        else:
            yield x[x != y], y[x != y]


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links that connect all fingerprints within `max_bits`: `node`, `to`.

    `prints` has one row per distinct fingerprint: `bits` and a `node` id. Of the
    pairs found in a bucket, only enough to keep their groups connected come back.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("four shared quarters find fingerprints that differ in up to 3 bits")
    buckets = max(
        4 * int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")), prints.count() // 50_000
    )
    quarter = F.shiftrightunsigned(F.expr("shiftleft(bits, 16 * part)"), 48)

    def link(table: pa.Table) -> pa.Table:
        part = table["part"].to_numpy().astype(np.uint64)
        bits, node = table["bits"].to_numpy().view(np.uint64), table["node"].to_numpy()
        turn = part * np.uint64(16)
        turned = np.where(turn > 0, (bits << turn) | (bits >> ((np.uint64(64) - turn) % np.uint64(64))), bits)
        order = np.lexsort((gray_rank(turned), part))
        node, turned, part = node[order], turned[order], part[order]
        group = np.arange(len(node))
        quarters = (part << np.uint64(16)) | (turned >> np.uint64(48))
        for a, b in close_pairs(quarters, turned, max_bits):
            group = local_groups(len(node), np.concatenate([a, np.arange(len(node))]), np.concatenate([b, group]))
        linked = group != np.arange(len(node))
        return pa.table({"node": node[linked], "to": node[group[linked]]})

    spread = (
        prints.select("bits", "node", F.explode(F.array(*map(F.lit, range(4)))).alias("part"))
        .withColumn("bucket", F.pmod(F.xxhash64("part", quarter), F.lit(buckets)))
        .select("bucket", "part", "bits", "node")
    )
    return spread.groupBy("bucket").applyInArrow(link, "node long, to long")


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Returns `doc_id`, `bits` (the fingerprint as a signed 64-bit number) and
    `component_id`, the smallest `doc_id` reachable over fingerprints that differ
    in at most `max_bits` bits. A null or blank text has fingerprint zero and links
    like any other. A null id stays null and never names a group that holds other
    documents. Repeated rows are kept; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            bits = np.array(bits, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits)], names=["doc_id", "bits"])

    source = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(C.NO_ID)),
        F.coalesce("text", F.lit("")).cast("binary"),
    )
    marked = C.stage(source.mapInArrow(run, "doc_id long, bits long"), "fingerprints")
    prints = C.stage(marked.groupBy("bits").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    # Ids may be missing or repeated, so the fingerprints themselves are linked.
    found = connected_components(fingerprint_links(prints.withColumn("node", F.col("bits")), max_bits))
    grouped = prints.join(found, F.col("bits") == F.col("node"), "left").select(
        "bits", "first", F.coalesce("component", "bits").alias("root")
    )
    # The sum lets Spark split the partition of a large group, as it shuffles both sides.
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id")).withColumn("root", F.col("root") + 0)
    group = grouped.join(smallest, "root").select("bits", "component_id")
    joined = marked.join(group, "bits").select("doc_id", "bits", "component_id")
    return C.restore_id(C.restore_id(joined), "component_id")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document in a folder of tables."""
    return near_duplicates(C.read_documents(spark, tables_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
