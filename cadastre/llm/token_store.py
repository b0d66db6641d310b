"""Token ids on disk in directly addressable codes.

An id is split into chunks of eight bits. Level 0 holds the lowest chunk of every
id, level 1 the next chunk of those ids that have one, and so on. A bitmap per level
says which ids go on, and a directory of its running totals finds an id's place in
the next level. Any token can be read by its position without decoding the block
around it.

A store is a Parquet table of blocks in ascending document order, so Spark commits
it and reads it from any storage.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastre.llm import chunks as C
from cadastre.llm.pieces import groups, word_ids
from cadastre.session import scratch_path

END_ID = 1
RANK_EVERY = 512
BLOCK_CHARS = 4 << 20


def encode(ids: np.ndarray) -> bytes:
    """Directly addressable codes of unsigned numbers below 2^32."""
    out, rest = [], np.asarray(ids, np.uint32)
    while len(rest):
        more = rest > 255
        n_words = -(-len(rest) // RANK_EVERY) * RANK_EVERY // 8
        bitmap = np.zeros(n_words, np.uint8)
        packed = np.packbits(more, bitorder="little")
        bitmap[: len(packed)] = packed
        totals = np.bitwise_count(bitmap).reshape(-1, RANK_EVERY // 8).sum(axis=1, dtype=np.uint64)
        directory = (np.cumsum(totals) - totals).astype("<u4")
        out += [np.array([len(rest)], "<u4").tobytes(), (rest & 255).astype(np.uint8).tobytes()]
        out += [bitmap.tobytes(), directory.tobytes()]
        rest = rest[more] >> 8
    return b"".join(out)


class DirectCodes:
    """Random and sequential access to codes made by `encode`."""

    def __init__(self, data: bytes):
        self.levels, at = [], 0
        while at < len(data):
            n = int(np.frombuffer(data, "<u4", 1, at)[0])
            blocks = -(-n // RANK_EVERY)
            low = np.frombuffer(data, np.uint8, n, at + 4)
            bitmap = np.frombuffer(data, np.uint8, blocks * RANK_EVERY // 8, at + 4 + n)
            at += 4 + n + len(bitmap)
            self.levels.append((low, bitmap, np.frombuffer(data, "<u4", blocks, at)))
            at += 4 * blocks

    def __len__(self) -> int:
        return len(self.levels[0][0]) if self.levels else 0

    def __getitem__(self, position: int) -> int:
        value, shift = 0, 0
        for low, bitmap, directory in self.levels:
            value |= int(low[position]) << shift
            if not bitmap[position >> 3] >> (position & 7) & 1:
                break
            block = position // RANK_EVERY
            whole = bitmap[block * RANK_EVERY // 8 : position >> 3]
            part = int(bitmap[position >> 3]) & ((1 << (position & 7)) - 1)
            position = int(directory[block]) + int(np.bitwise_count(whole).sum()) + part.bit_count()
            shift += 8
        return value

    def all(self) -> np.ndarray:
        value = np.zeros(0, np.uint32)
        for low, bitmap, _ in reversed(self.levels):
            out = low.astype(np.uint32)
            more = np.unpackbits(bitmap, count=len(low), bitorder="little").astype(bool)
            out[more] |= value << np.uint32(8)
            value = out
        return value


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def write_token_store(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END_ID) -> None:
    """Encode every text, close it with `end_id`, and write all ids in `doc_id` order.

    A null text is empty and holds the end id alone; documents with a null id come
    last; rows that share an id follow each other. Other columns are ignored.
    """
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(shared.value)
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in groups(texts, BLOCK_CHARS):
                ids, lengths = known.texts(t.split() for t in texts[a:b])
                closed = np.insert(ids, np.cumsum(lengths), end_id)
                yield pa.RecordBatch.from_pydict(
                    {
                        "part": pa.array([part], pa.int32()),
                        "start": [start],
                        "n_tokens": [len(closed)],
                        "doc_ids": [batch.column(0)[a:b].to_pylist()],
                        "lengths": [(lengths + 1).tolist()],
                        "codes": [encode(closed)],
                    }
                )
                start += len(closed)

    ordered = (
        docs.select(
            F.coalesce(F.col("doc_id").cast("long"), F.lit(C.NO_ID)).alias("doc_id"),
            F.coalesce("text", F.lit("")).cast("binary").alias("text"),
        )
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    schema = "part int, start long, n_tokens long, doc_ids array<long>, lengths array<long>, codes binary"
    ordered.mapInArrow(write, schema).write.parquet(path)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a store: `doc_id`, `start` (ids before it) and its `ids`,
    little-endian 32-bit numbers."""
    blocks = spark.read.parquet(path)
    before, starts = 0, {}
    for row in blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect():
        starts[row.part], before = before, before + row.n

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = DirectCodes(row["codes"]).all().astype("<u4")
                ends = np.cumsum(row["lengths"])
                parts = np.split(ids, ends[:-1])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(starts[row["part"]] + row["start"] + ends - row["lengths"]),
                        pa.array([p.tobytes() for p in parts], pa.binary()),
                    ],
                    names=["doc_id", "start", "ids"],
                )

    return C.restore_id(blocks.mapInArrow(read, "doc_id long, start long, ids binary"))


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ids of all documents to a token store and check them as read back."""
    path = scratch_path(spark, "token-store")
    write_token_store(C.read_documents(spark, tables_dir), path)
    return read_token_store(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
