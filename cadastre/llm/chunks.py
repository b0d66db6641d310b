"""Documents packed into chunks, and questions that all chunks answer together.

Questions such as "does this window occur anywhere else?" need every document,
yet one row per window would multiply the corpus. Here documents are packed into
chunks of a few megabytes. A chunk sends its distinct keys, sorted and packed, to
the buckets that own them; a bucket sees the keys of all chunks and sends one
small answer per key back. Chunks and answers then meet again by chunk number.
Nothing is broadcast or collected, a repeated key crosses the network once per
chunk, and every step is an ordinary shuffle that Spark can repeat after a loss.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastre.session import scratch_path

CHUNK_BYTES = 6 << 20
#: Stands for a missing document id inside chunks: such documents come last.
NO_ID = (1 << 63) - 1
QUESTIONS = "bucket int, chunk long, keys binary, vals binary, records binary"
ANSWERS = "chunk long, bucket int, answers binary"
_SIGN = np.uint64(1 << 63)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write a table once to the shared work folder and read it back."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def compress(data: bytes) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(data)


def decompress(data: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(data)


def pack_ints(values: np.ndarray) -> bytes:
    """Unsigned integers less their minimum, byte plane by byte plane, compressed."""
    values = np.asarray(values, dtype="<u8")
    if not len(values):
        return b""
    low = values.min()
    rest = values - low
    width = max(1, (int(rest.max()).bit_length() + 7) // 8)
    planes = rest.view(np.uint8).reshape(-1, 8)[:, :width].T
    return struct.pack("<QB", int(low), width) + compress(planes.tobytes())


def unpack_ints(data: bytes) -> np.ndarray:
    if not data:
        return np.zeros(0, np.uint64)
    low, width = struct.unpack_from("<QB", data)
    planes = np.frombuffer(decompress(data[9:]), np.uint8).reshape(width, -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, :width] = planes.T
    return out.reshape(-1).view("<u8") + np.uint64(low)


def pack_sorted(values: np.ndarray) -> bytes:
    """Ascending unsigned integers as packed gaps."""
    if not len(values):
        return b""
    return struct.pack("<Q", int(values[0])) + pack_ints(np.diff(values))


def unpack_sorted(data: bytes) -> np.ndarray:
    if not data:
        return np.zeros(0, np.uint64)
    gaps = unpack_ints(data[8:])
    out = np.empty(len(gaps) + 1, np.uint64)
    out[0] = struct.unpack_from("<Q", data)[0]
    np.cumsum(gaps, out=out[1:], dtype=np.uint64)
    out[1:] += out[0]
    return out


def id_order(ids: np.ndarray) -> np.ndarray:
    """Signed ids as unsigned numbers in the same order."""
    return ids.astype(np.int64).view(np.uint64) ^ _SIGN


class Chunk:
    """Documents in ascending id order: `ids`, and `docs` as UTF-8 bytes.

    `rest` holds the other columns of each document as JSON, if they were asked for.
    """

    def __init__(self, number: int, ids: np.ndarray, docs: list[bytes], rest: list[bytes]):
        self.number, self.ids, self.docs, self.rest = number, ids, docs, rest

    def pack(self) -> bytes:
        head = struct.pack("<Q", len(self.docs))
        lengths = np.fromiter(map(len, chain(self.docs, self.rest)), np.int64, 2 * len(self.docs))
        return compress(b"".join([head, self.ids.tobytes(), lengths.tobytes(), *self.docs, *self.rest]))

    @classmethod
    def unpack(cls, number: int, body: bytes) -> Chunk:
        data = decompress(body)
        n = struct.unpack_from("<Q", data)[0]
        ids = np.frombuffer(data, np.int64, n, 8)
        cuts = 8 + 24 * n + np.cumsum([0, *np.frombuffer(data, np.int64, 2 * n, 8 + 8 * n)])
        parts = [data[a:b] for a, b in pairwise(cuts.tolist())]
        return cls(number, ids, parts[:n], parts[n:])


def pack_documents(
    docs: DataFrame, carry: Sequence[str] = (), chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """One row per chunk: `chunk`, `n_bytes` and the packed `body`, written once.

    A missing text counts as empty and a missing id as the largest one. A
    document longer than a chunk fills a chunk of its own. The columns in `carry`
    travel along as JSON.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids: list[int] = []
        texts: list[bytes] = []
        rest: list[bytes] = []
        size = 0

        def flush() -> pa.RecordBatch:
            order = sorted(range(len(ids)), key=lambda i: (ids[i], texts[i]))
            ordered = np.array([ids[i] for i in order], np.int64)
            chunk = Chunk(number, ordered, [texts[i] for i in order], [rest[i] for i in order])
            return pa.RecordBatch.from_pydict({"chunk": [number], "n_bytes": [size], "body": [chunk.pack()]})

        for batch in batches:
            for i, text, other in zip(*(column.to_pylist() for column in batch.columns)):
                ids.append(i)
                texts.append(text)
                rest.append(other)
                size += len(text)
                if size >= chunk_bytes:
                    yield flush()
                    number, ids, texts, rest, size = number + 1, [], [], [], 0
        if ids:
            yield flush()

    source = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
        (F.to_json(F.struct(*carry)) if carry else F.lit("")).cast("binary").alias("rest"),
    )
    return stage(source.mapInArrow(pack, "chunk long, n_bytes long, body binary"), "chunks")


def bucket_count(chunks: DataFrame, bytes_per_bucket: int = 32 << 20) -> int:
    """Enough buckets for every task of a shuffle, and more as the corpus grows."""
    total = chunks.agg(F.sum("n_bytes")).first()[0] or 0
    return max(4 * int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // bytes_per_bucket)


def each_chunk(chunks: DataFrame, work: Callable[[Chunk], pa.RecordBatch], schema: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                yield work(Chunk.unpack(number, body.as_py()))

    return chunks.select("chunk", "body").mapInArrow(run, schema)


def each_answered(
    chunks: DataFrame,
    answers: list[DataFrame],
    work: Callable[..., pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Call `work(chunk, answer, ...)`, one array of answers for each earlier question."""
    told = None
    for k, part in enumerate(answers):
        part = part.withColumn("question", F.lit(k))
        told = part if told is None else told.unionByName(part)
    n = len(answers)

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        row = left.to_pylist()[0]
        parts: list[list] = [[] for _ in range(n)]
        for r in sorted(right.select(["question", "bucket", "answers"]).to_pylist(), key=lambda r: r["bucket"]):
            parts[r["question"]].append(unpack_ints(r["answers"]))
        got = [np.concatenate(p) if p else np.zeros(0, np.uint64) for p in parts]
        return pa.Table.from_batches([work(Chunk.unpack(row["chunk"], row["body"]), *got)])

    return chunks.select("chunk", "body").groupBy("chunk").cogroup(told.groupBy("chunk")).applyInArrow(run, schema)


def questions(
    chunk: int, keys: np.ndarray, vals: np.ndarray | None, n_buckets: int, records: np.ndarray | None = None
) -> pa.RecordBatch:
    """Rows of QUESTIONS for ascending 64-bit `keys`; a bucket owns a range of keys.

    `vals` (unsigned) and `records` (a byte matrix) hold one entry per key.
    """
    owner = ((keys >> np.uint64(32)) * np.uint64(n_buckets)) >> np.uint64(32)
    cuts = np.searchsorted(owner, np.arange(n_buckets + 1, dtype=np.uint64))
    used = np.flatnonzero(np.diff(cuts)).tolist()
    spans = [slice(cuts[b], cuts[b + 1]) for b in used]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(used, pa.int32()),
            pa.array([chunk] * len(used), pa.int64()),
            pa.array([pack_sorted(keys[s]) for s in spans], pa.binary()),
            pa.array([None if vals is None else pack_ints(vals[s]) for s in spans], pa.binary()),
            pa.array([None if records is None else compress(records[s].tobytes()) for s in spans], pa.binary()),
        ],
        names=["bucket", "chunk", "keys", "vals", "records"],
    )


def settle(asked: DataFrame, rule: Callable[..., np.ndarray], name: str) -> DataFrame:
    """Answer the questions of each bucket: `rule(keys, vals, records)` returns one
    unsigned number per key. The answers are written once, so that every later
    reader sees the same ones."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        keys = [unpack_sorted(x.as_py()) for x in table.column("keys")]
        ends = np.cumsum([len(k) for k in keys])
        vals = [unpack_ints(x.as_py()) for x in table.column("vals") if x.is_valid]
        # Unpacked one by one, so that no second copy of all records exists.
        records = b"".join(decompress(x.as_py()) for x in table.column("records") if x.is_valid)
        answers = rule(
            np.concatenate(keys),
            np.concatenate(vals) if vals else None,
            np.frombuffer(records, np.uint8).reshape(int(ends[-1]), -1) if records else None,
        )
        parts = np.split(np.asarray(answers).astype(np.uint64), ends[:-1])
        return pa.table(
            {
                "chunk": table.column("chunk"),
                "bucket": table.column("bucket"),
                "answers": pa.array([pack_ints(p) for p in parts], pa.binary()),
            }
        )

    return stage(asked.groupBy("bucket").applyInArrow(run, ANSWERS), name)


def total_per_key(keys: np.ndarray, vals: np.ndarray, records: None = None) -> np.ndarray:
    """Rule: the sum of the key's values over all chunks."""
    _, place = np.unique(keys, return_inverse=True)
    return np.bincount(place, weights=vals).astype(np.uint64)[place]


def restore_id(df: DataFrame, col: str = "doc_id") -> DataFrame:
    """Turn the stand-in for a missing id back into NULL."""
    return df.withColumn(col, F.when(F.col(col) != NO_ID, F.col(col)))


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")
