"""Removal of word windows that already occurred earlier in the corpus.

Count-min prefilter: every chunk of documents sketches its window counts, the
sketches are merged range by range, and the merged counts overestimate how often
a window occurs. Only windows estimated to repeat go into the second pass, which
groups them exactly by a 64-bit fingerprint and finds each one's first place.
A window that repeats is always estimated to repeat, so none is lost.
"""

from __future__ import annotations

from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cadastre.llm import chunks as C

WINDOW = 20
SKETCH_ROWS = 2
KEPT = "doc_id long, n_words long, n_removed long, kept_text binary"
_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))


def rolling(hashes: np.ndarray, width: int) -> np.ndarray:
    """One fingerprint for each run of `width` neighbouring hashes."""
    out, done, step, factor = None, 0, hashes, _MIX[0] | np.uint64(1)
    size = 1
    while size <= width:
        if width & size:
            if out is None:
                out = step
            else:
                n = min(len(out), len(step) - done)
                out = out[:n] * factor + step[done : done + n] if n > 0 else out[:0]
            done += size
        n = len(step) - size
        step = step[:n] * factor + step[size:] if n > 0 else step[:0]
        factor = np.uint64((int(factor) ** 2 + 2) % (1 << 64))
        size *= 2
    return (out ^ (out >> np.uint64(29))) * _MIX[1]


def _windows(chunk: C.Chunk, width: int) -> tuple[list[list[bytes]], np.ndarray, np.ndarray, np.ndarray]:
    """Words by document, the document of each word, and the start and
    fingerprint of each window that lies within one document."""
    words = [doc.split() for doc in chunk.docs]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    owner = np.repeat(np.arange(len(words)), counts)
    hashes = np.fromiter(map(xxh64_intdigest, chain.from_iterable(words)), np.uint64, len(owner))
    if len(owner) < width:
        return words, owner, np.zeros(0, np.int64), np.zeros(0, np.uint64)
    starts = np.flatnonzero(owner[: len(owner) - width + 1] == owner[width - 1 :])
    return words, owner, starts, rolling(hashes, width)[starts]


def _cells(prints: np.ndarray, rows: int, bits: int) -> list[np.ndarray]:
    """The cell of each window in each sketch row; a row has a key range of its own."""
    row_bits = (rows - 1).bit_length()
    drop = np.uint64(64 - bits)
    out = []
    for r in range(rows):
        mixed = (prints ^ (prints >> np.uint64(31))) * _MIX[r % 3] + np.uint64(r)
        mixed = (mixed ^ (mixed >> np.uint64(33))) >> drop << drop
        out.append((mixed >> np.uint64(row_bits)) | (np.uint64(r) << np.uint64(64 - row_bits)) if row_bits else mixed)
    return out


def _first_elsewhere(keys: np.ndarray, vals: np.ndarray, records: None) -> np.ndarray:
    """1 where another chunk has the window in an earlier document."""
    order = np.lexsort((vals, keys))
    sorted_keys = keys[order]
    later = np.zeros(len(keys), np.uint64)
    later[order[1:]] = sorted_keys[1:] == sorted_keys[:-1]
    return later


def covered(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of `n` places lie in [start, start + width) for any start."""
    edge = np.zeros(n + width + 1, np.int32)
    edge[starts] = 1
    total = np.cumsum(edge)
    total[width:] -= total[:-width].copy()
    return total[:n] > 0


def remove_repeated_windows(docs: DataFrame, window: int = WINDOW, sketch_rows: int = SKETCH_ROWS) -> DataFrame:
    """Remove every word covered by a `window`-word run that starts earlier elsewhere.

    Earlier means in a document with a smaller `doc_id`, or earlier in the same
    document; windows are judged on the input. Words are runs of characters other
    than space, tab and line breaks. Returns one row per document: `doc_id`,
    `n_words`, `n_removed` and `kept_text` (UTF-8 bytes, words joined by a space).
    A null text has no words; a document with a null id comes after all others;
    of rows that share an id, one counts as the earlier. Other columns are ignored.
    """
    chunks = C.pack_documents(docs)
    total = chunks.agg(F.sum("n_bytes")).first()[0] or 1
    bits = min(60, int(total).bit_length() + 2)
    buckets = C.bucket_count(chunks)

    def sketch(chunk: C.Chunk) -> pa.RecordBatch:
        prints = _windows(chunk, window)[3]
        parts = [np.unique(c, return_counts=True) for c in _cells(prints, sketch_rows, bits)]
        keys = np.concatenate([p[0] for p in parts])
        counts = np.concatenate([p[1] for p in parts]).astype(np.uint64)
        return C.questions(chunk.number, keys, np.minimum(counts, 2), buckets)

    def suspects(chunk: C.Chunk, counts: np.ndarray):
        """Windows whose smallest cell count says that they repeat."""
        words, owner, starts, prints = _windows(chunk, window)
        repeated, done = np.ones(len(prints), bool), 0
        for cells in _cells(prints, sketch_rows, bits):
            keys, place = np.unique(cells, return_inverse=True)
            repeated &= counts[done : done + len(keys)][place] > 1
            done += len(keys)
        starts, prints = starts[repeated], prints[repeated]
        keys, first, place = np.unique(prints, return_index=True, return_inverse=True)
        return words, owner, starts, keys, first, place

    def ask(chunk: C.Chunk, counts: np.ndarray) -> pa.RecordBatch:
        _, owner, starts, keys, first, _ = suspects(chunk, counts)
        return C.questions(chunk.number, keys, C.id_order(chunk.ids[owner[starts[first]]]), buckets)

    def remove(chunk: C.Chunk, counts: np.ndarray, later: np.ndarray) -> pa.RecordBatch:
        words, owner, starts, keys, first, place = suspects(chunk, counts)
        gone = later[place] > 0
        gone |= first[place] != np.arange(len(place))
        keep = ~covered(starts[gone], window, len(owner))
        kept, done = [], 0
        lost = np.bincount(owner[~keep], minlength=len(words))
        for doc, n_lost in zip(words, lost.tolist()):
            kept.append(b" ".join(compress(doc, keep[done : done + len(doc)].tolist()) if n_lost else doc))
            done += len(doc)
        n_words = np.fromiter(map(len, words), np.int64, len(words))
        return pa.RecordBatch.from_arrays(
            [pa.array(chunk.ids), pa.array(n_words), pa.array(lost.astype(np.int64)), pa.array(kept, pa.binary())],
            names=["doc_id", "n_words", "n_removed", "kept_text"],
        )

    counts = C.settle(C.each_chunk(chunks, sketch, C.QUESTIONS), C.total_per_key, "window-counts")
    later = C.settle(C.each_answered(chunks, [counts], ask, C.QUESTIONS), _first_elsewhere, "window-firsts")
    return C.restore_id(C.each_answered(chunks, [counts, later], remove, KEPT))


def repeated_windows_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words left of every document once repeated 20-word windows are gone."""
    return remove_repeated_windows(C.read_documents(spark, tables_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )
