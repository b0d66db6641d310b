"""Documents packed into training sequences of one length, nearly all of them uncut.

Documents arrive one by one and are never moved. Each goes into an open sequence, or
a new one, so that the sum of the squared numbers of open sequences per fill level
becomes as small as it can. That keeps many different levels open, so that later
documents find a gap of their own size. An array holds the number for every level.

Every task packs the documents of its own partition: nothing is shuffled, and memory
holds the open sequences only, a few hundred at most.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastre.llm import chunks as C
from cadastre.llm.pieces import parts, word_ids
from cadastre.llm.token_store import BLOCK_CHARS, default_tokenizer

SEQUENCE_TOKENS = 4096
END_ID = 2
SEQUENCES_AT_ONCE = 256


class Piece(NamedTuple):
    """Part of a document: its ids from `start` on."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, n: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:n]), self._replace(start=self.start + n, ids=self.ids[n:])


class Packer:
    """Packs pieces into sequences of `length` ids; `finished` collects the full ones."""

    def __init__(self, length: int):
        self.length = length
        self.levels = np.zeros(length + 1, np.int64)
        self.open: dict[int, list[list[Piece]]] = {}
        self.finished: list[list[Piece]] = []

    def add(self, piece: Piece) -> None:
        """Place a document. One longer than a sequence fills as many as it can alone."""
        while len(piece.ids) >= self.length:
            whole, piece = piece.cut(self.length)
            self.finished.append([whole])
        size = len(piece.ids)
        if not size:
            return
        level = self.best_level(size)
        if level:
            self.levels[level] -= 1
            sequence = self.open[level].pop()
        else:
            sequence = []
        sequence.append(piece)
        if level + size == self.length:
            self.finished.append(sequence)
        else:
            self.levels[level + size] += 1
            self.open.setdefault(level + size, []).append(sequence)

    def best_level(self, size: int) -> int:
        """The fill level whose move up by `size` leaves the least sum of squares; 0 is a
        new sequence. The fullest of several equal ones is taken."""
        now, then = self.levels[: self.length - size + 1], self.levels[size:]
        growth = 2 * (then - now) + 2
        # New and full sequences count in no level.
        growth[0] -= 1
        growth[-1] -= 1
        growth[1:][now[1:] == 0] = np.iinfo(np.int64).max
        return self.length - size - int(np.argmin(growth[::-1]))

    def close(self) -> None:
        """Fill the gaps that are left with the documents of the emptiest sequences.

        What remains of those is cut at powers of two, which need no padding.
        """
        left = [(level, sequence) for level in sorted(self.open) for sequence in self.open[level]]
        gaps = sum(self.length - level for level, _ in left)
        loose: list[Piece] = []
        held = 0
        while left and held < gaps:
            level, sequence = left.pop(0)
            gaps -= self.length - level
            held += level
            loose += sequence
        loose.reverse()
        for level, sequence in left:
            self.finished.append(sequence + take(loose, self.length - level))
            held -= self.length - level
        while held:
            size = min(self.length, 1 << held.bit_length() - 1)
            self.finished.append(take(loose, size))
            held -= size


def take(loose: list[Piece], n: int) -> list[Piece]:
    """Take `n` ids off the end of a list of pieces, cutting the last one taken."""
    out = []
    while n:
        piece = loose.pop()
        if len(piece.ids) > n:
            piece, rest = piece.cut(n)
            loose.append(rest)
        out.append(piece)
        n -= len(piece.ids)
    return out


PACKED = (
    "sequence_id long, ids binary, "
    "pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)


def _rows(first: int, sequences: list[list[Piece]]) -> pa.RecordBatch:
    pieces = []
    for sequence in sequences:
        ends = np.cumsum([len(p.ids) for p in sequence]).tolist()
        pieces.append(
            [
                {"doc_id": p.doc_id, "start": p.start, "length": len(p.ids), "doc_tokens": p.doc_tokens, "offset": end - len(p.ids)}
                for p, end in zip(sequence, ends)
            ]
        )
    of_piece = pa.struct([(name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens", "offset")])
    return pa.RecordBatch.from_arrays(
        [
            pa.array(range(first, first + len(sequences)), pa.int64()),
            pa.array([np.concatenate([p.ids for p in s]).astype("<u4").tobytes() for s in sequences], pa.binary()),
            pa.array(pieces, pa.list_(of_piece)),
        ],
        names=["sequence_id", "ids", "pieces"],
    )


def pack_sequences(
    docs: DataFrame, tokenizer: str | None = None, length: int = SEQUENCE_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """Encode every text, close it with `end_id` and pack all ids into sequences.

    One row per sequence: `sequence_id`, its `ids` (little-endian 32-bit numbers) and
    the `pieces` they come from: `doc_id`, `start` (the document's ids before the
    piece), `length`, `doc_tokens` (all ids of the document) and `offset` in the
    sequence. A sequence holds `length` ids; the few last ones of a task may hold a
    smaller power of two. No id is lost or repeated.

    A null or empty text is its end id alone. Null and repeated ids of documents pass
    through, each row as a document of its own, and other columns are ignored. A text
    longer than a sequence fills whole ones, and only its rest is placed among others.
    """
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, packer = word_ids(shared.value), Packer(length)
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at, texts in parts(batch.column(1), BLOCK_CHARS):
                ids, lengths = known.texts(t.split() for t in texts)
                ends = np.cumsum(lengths)
                closed = np.insert(ids, ends, end_id)
                documents = np.split(closed, (ends + np.arange(1, len(ends) + 1))[:-1])
                for doc_id, own in zip(batch.column(0)[at].to_pylist(), documents):
                    # A copy, so that an open sequence doesn't keep the whole block.
                    packer.add(Piece(doc_id, 0, len(own), own.copy()))
                    if len(packer.finished) >= SEQUENCES_AT_ONCE:
                        yield _rows(number, packer.finished)
                        number += len(packer.finished)
                        packer.finished = []
        packer.close()
        if packer.finished:
            yield _rows(number, packer.finished)

    source = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return source.mapInArrow(pack, PACKED)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document went, with a checksum of its ids as packed."""
    packed = pack_sequences(C.read_documents(spark, tables_dir))
    return packed.select("sequence_id", "ids", F.explode("pieces").alias("p")).select(
        "p.doc_id",
        "p.start",
        "p.length",
        F.crc32(F.expr("substring(ids, int(4 * p.offset + 1), int(4 * p.length))")).alias("ids_crc32"),
        "p.doc_tokens",
        "sequence_id",
        "p.offset",
    )
