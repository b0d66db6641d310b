"""Removal of byte strings that another, earlier document also holds.

Two documents that share a string of 50 bytes also share the 24-byte anchors that
the string selects by its content alone. Anchors found in one place only drop out
first. Around each remaining anchor, the distinct 76-byte neighbourhoods meet in
the bucket that owns the anchor. There an enhanced suffix array is built over them,
and a stack scan of its common prefixes walks the interval tree. Intervals of 50
bytes or more that can be preceded by different bytes are the maximal repeats, each
with all of its places, and every place outside the smallest document goes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastre.llm import chunks as C
from cadastre.llm.repeated_windows import covered

LENGTH = 50
ANCHOR = 24
#: Windows that hold a given anchor, and the bytes that those windows span.
STARTS = LENGTH - ANCHOR + 1
SPAN = LENGTH + STARTS - 1
#: Never part of UTF-8 text: marks the places outside a document.
OUTSIDE = 0xFF
BLOCK_BYTES = 1 << 20
ROWS_AT_ONCE = 1 << 13
KEPT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_text binary, rest binary"
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_ALL = (1 << STARTS) - 1
_RANDOM = np.random.default_rng(7).integers(0, 1 << 63, SPAN, np.uint64) * np.uint64(2) + np.uint64(1)


def blocks(docs: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of documents of about BLOCK_BYTES, which bound the working arrays."""
    first, size = 0, 0
    for i, doc in enumerate(docs):
        if size and size + len(doc) > BLOCK_BYTES:
            yield first, i
            first, size = i, 0
        size += len(doc)
    if docs:
        yield first, len(docs)


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """`pick` (minimum or maximum) over each run of `width` values."""
    size = 1
    while 2 * size <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return pick(values[:-rest], values[rest:]) if rest else values


def anchors(text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and fingerprints of the anchors in documents joined end to end.

    Every 50-byte window selects the anchors of the smallest fingerprint in it,
    all of them when they tie, so equal windows select equal anchors.
    """
    n = len(text)
    if n < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    words = np.ndarray((n - 7,), "<u8", np.ascontiguousarray(text), strides=(1,)) * _A
    words ^= words >> np.uint64(32)
    prints = (words[:-16] * _B + words[8:-8]) * _B + words[16:]
    prints ^= prints >> np.uint64(31)
    prints = prints * _A | np.uint64(1)
    least = _sliding(prints, STARTS, np.minimum)
    for end in ends[:-1].tolist():
        least[max(0, end - LENGTH + 1) : end] = 0
    edge = np.zeros(STARTS - 1, np.uint64)
    chosen = _sliding(np.concatenate([edge, least, edge]), STARTS, np.maximum) == prints
    places = np.flatnonzero(chosen)
    return places, prints[places]


def _neighbourhoods(text: np.ndarray, ends: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The document of each place and the SPAN bytes around it, OUTSIDE beyond its document."""
    doc = np.searchsorted(ends, places, side="right")
    padded = np.concatenate([np.full(STARTS - 1, OUTSIDE, np.uint8), text, np.full(LENGTH, OUTSIDE, np.uint8)])
    around = np.lib.stride_tricks.sliding_window_view(padded, SPAN)[places]
    first = places - STARTS + 1
    low, high = np.concatenate([[0], ends[:-1]])[doc] - first, ends[doc] - first
    cut = np.flatnonzero((low > 0) | (high < SPAN))
    column = np.arange(SPAN)
    around[cut] = np.where(
        (column < low[cut, None]) | (column >= high[cut, None]), np.uint8(OUTSIDE), around[cut]
    )
    return doc, around


def _neighbourhood_prints(text: np.ndarray, ends: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Fingerprints of the bytes around each place, of which only a few thousand are held at once."""
    parts = [
        _row_prints(_neighbourhoods(text, ends, places[k : k + ROWS_AT_ONCE])[1])
        for k in range(0, len(places), ROWS_AT_ONCE)
    ]
    return np.concatenate([*parts, np.zeros(0, np.uint64)])


def _row_prints(rows: np.ndarray) -> np.ndarray:
    """One fingerprint per row, a few thousand rows at a time."""
    parts = [rows[k : k + ROWS_AT_ONCE].astype(np.uint64) @ _RANDOM for k in range(0, len(rows), ROWS_AT_ONCE)]
    return np.concatenate([*parts, np.zeros(0, np.uint64)])


def repeat_intervals(common: list[int], least: int) -> Iterator[tuple[int, int, int]]:
    """Common-prefix intervals (length, first, last) of a suffix array by a stack scan.

    `common[i]` is the number of bytes that suffix i shares with the one before it.
    """
    stack: list[tuple[int, int]] = []
    for i, length in enumerate([*common[1:], 0], 1):
        start = i - 1
        while stack and stack[-1][0] > length:
            depth, start = stack.pop()
            yield depth, start, i - 1
        if length >= least and (not stack or stack[-1][0] < length):
            stack.append((length, start))


def _suffix_array(rows: np.ndarray, picked: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, start, length and common prefix of the picked suffixes, in text order.

    A suffix runs from one of the first STARTS bytes to the end of its row or
    document; `picked` marks those to sort, each of at least LENGTH bytes.
    """
    padded = np.full((len(rows), SPAN + 8 * -(-SPAN // 8)), OUTSIDE, np.uint8)
    padded[:, :SPAN] = rows
    row, start = np.nonzero(picked)
    n_words = -(-SPAN // 8)
    flat = np.append(padded.reshape(-1), np.zeros(8, np.uint8))
    big = np.ndarray((padded.size,), ">u8", flat, strides=(1,))
    base = row * padded.shape[1] + start
    words = [big[base + 8 * k].astype(np.uint64) for k in range(n_words)]
    order = np.lexsort(words[::-1])
    row, start = row[order], start[order]
    outside = np.concatenate([rows, np.full((len(rows), 1), OUTSIDE, np.uint8)], axis=1) == OUTSIDE
    last = np.where(outside[:, LENGTH - 1 :].any(axis=1), outside[:, LENGTH - 1 :].argmax(axis=1) + LENGTH - 1, SPAN)
    length = last[row] - start
    common = np.zeros(len(row), np.int64)
    open_ = np.ones(max(len(row) - 1, 0), bool)
    for word in words:
        word = word[order]
        differ = word[1:] ^ word[:-1]
        same = np.full(len(differ), 8, np.int64)
        for k in range(8):
            same -= differ >= np.uint64(1 << (8 * k))
        common[1:] += np.where(open_, same, 0)
        open_ &= differ == 0
    common[1:] = np.minimum(common[1:], np.minimum(length[1:], length[:-1]))
    return row, start, length, common


def _held_before(keys: np.ndarray, docs: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Rule: bit j is set if the window at byte j of a neighbourhood also starts in a smaller document."""
    prints = _row_prints(rows)
    order = np.lexsort((docs, prints))
    new = np.ones(len(order), bool)
    new[1:] = prints[order][1:] != prints[order][:-1]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(new) - 1
    first = order[new]
    masks = np.zeros(len(first), np.int64)
    # Only neighbourhoods that differ around the same anchor need comparing.
    _, anchor, count = np.unique(keys[first], return_inverse=True, return_counts=True)
    several = np.flatnonzero(count[anchor] > 1)
    several = several[np.argsort(anchor[several], kind="stable")]
    turns = np.flatnonzero(np.diff(anchor[several], prepend=-1))
    at = 0
    while at < len(several):
        later = turns[turns >= at + ROWS_AT_ONCE]
        to = int(later[0]) if len(later) else len(several)
        part = several[at:to]
        _mark_repeats(rows[first[part]], docs[first[part]], part, masks)
        at = to
    return np.where(docs > docs[first][group], _ALL, masks[group])


def _window_prints(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of the STARTS windows of each row, and which lie in one document."""
    prints, whole = np.empty((len(rows), STARTS), np.uint64), np.empty((len(rows), STARTS), bool)
    powers = _powers()
    for k in range(0, len(rows), ROWS_AT_ONCE):
        part = rows[k : k + ROWS_AT_ONCE]
        outside = np.cumsum(np.pad(part == OUTSIDE, ((0, 0), (1, 0))), axis=1, dtype=np.int16)
        whole[k : k + ROWS_AT_ONCE] = outside[:, LENGTH:] == outside[:, :STARTS]
        sums = np.cumsum(np.pad(part * powers, ((0, 0), (1, 0))), axis=1, dtype=np.uint64)
        prints[k : k + ROWS_AT_ONCE] = (sums[:, LENGTH:] - sums[:, :STARTS]) * powers[::-1][:STARTS]
    return prints, whole


def _mark_repeats(rows: np.ndarray, docs: np.ndarray, number: np.ndarray, masks: np.ndarray) -> None:
    """Set the bits of windows that a smaller document holds, from the interval tree."""
    prints, whole = _window_prints(rows)
    # A window that repeats with the same byte before it everywhere is part of a longer
    # repeat, and so is all that begins with it: neither enters the suffix array.
    _, first, place, count = np.unique(prints[whole], return_index=True, return_inverse=True, return_counts=True)
    left = np.concatenate([np.full((len(rows), 1), OUTSIDE, np.uint8), rows[:, : STARTS - 1]], axis=1)[whole]
    diverse = np.bincount(place, weights=(left != left[first][place]) | (left == OUTSIDE)) > 0
    shared = np.zeros(whole.shape, bool)
    shared[whole] = ((count > 1) & diverse)[place]
    row, start, _, common = _suffix_array(rows, shared)
    if not len(row):
        return
    before = np.where(start > 0, rows[row, np.maximum(start - 1, 0)], OUTSIDE)
    turns = np.cumsum(np.concatenate([[0], (before[1:] != before[:-1]) | (before[1:] == OUTSIDE)])).tolist()
    held, starts, owner, at_edge = docs[row].tolist(), start.tolist(), number[row].tolist(), (before == OUTSIDE).tolist()
    bits: dict[int, int] = {}
    for length, a, b in repeat_intervals(common.tolist(), LENGTH):
        if turns[a] == turns[b] and not at_edge[a]:
            continue
        smallest = min(held[a : b + 1])
        for k in range(a, b + 1):
            if held[k] > smallest:
                run = (1 << min(starts[k] + length - LENGTH + 1, STARTS)) - (1 << starts[k])
                bits[owner[k]] = bits.get(owner[k], 0) | run
    masks[list(bits)] |= np.fromiter(bits.values(), np.int64, len(bits))


def _powers() -> np.ndarray:
    """Powers of an odd number, so that equal windows at any place compare equal."""
    factors = np.full(SPAN, _A | np.uint64(1))
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def remove_repeated_strings(docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Remove each byte covered by a 50-byte string that also starts in a document
    with a smaller `doc_id`.

    Strings are judged on the input, overlap freely and never cross documents.
    Returns one row per document: `doc_id`, `n_bytes`, `n_removed`, `n_spans` (the
    maximal removed runs) and `kept_text`, the remaining UTF-8 bytes. A null text is
    empty, a document with a null id comes after all others, rows that share an id
    don't remove each other's text. Of the other columns, those named in `carry`
    follow in a struct `rest`.
    """
    chunks = C.pack_documents(docs, carry)
    total = chunks.agg(F.sum("n_bytes")).first()[0] or 1
    drop = np.uint64(max(0, 64 - int(total).bit_length() - 3))
    buckets = C.bucket_count(chunks)

    def found(chunk: C.Chunk) -> Iterator[tuple]:
        for a, b in blocks(chunk.docs):
            text = np.frombuffer(b"".join(chunk.docs[a:b]), np.uint8)
            ends = np.cumsum(np.fromiter(map(len, chunk.docs[a:b]), np.int64, b - a))
            yield a, text, ends, *anchors(text, ends)

    def sketch(chunk: C.Chunk) -> pa.RecordBatch:
        parts = [part[4] >> drop << drop for part in found(chunk)]
        keys, counts = np.unique(np.concatenate(parts), return_counts=True)
        return C.questions(chunk.number, keys, np.minimum(counts, 2).astype(np.uint64), buckets)

    def contexts(chunk: C.Chunk, counts: np.ndarray):
        """Repeated anchors, and in key order the first of each kind of surroundings."""
        parts = list(found(chunk))
        keys, place = np.unique(np.concatenate([p[4] for p in parts]) >> drop << drop, return_inverse=True)
        repeated = counts[place] > 1
        docs_, keys_, prints_, places_, done = [], [], [], [], 0
        for a, text, ends, places, prints in parts:
            keep = repeated[done : done + len(places)]
            done += len(places)
            at = places[keep]
            docs_.append(np.searchsorted(ends, at, side="right") + a)
            keys_.append(prints[keep])
            prints_.append(_neighbourhood_prints(text, ends, at))
            places_.append(at)
        doc, keys, prints = np.concatenate(docs_), np.concatenate(keys_), np.concatenate(prints_)
        order = np.lexsort((doc, prints, keys))
        new = np.ones(len(order), bool)
        new[1:] = (prints[order][1:] != prints[order][:-1]) | (keys[order][1:] != keys[order][:-1])
        group = np.empty(len(order), np.int64)
        group[order] = np.cumsum(new) - 1
        return parts, places_, doc, keys, order[new], group

    def ask(chunk: C.Chunk, counts: np.ndarray) -> pa.RecordBatch:
        parts, places, doc, keys, first, _ = contexts(chunk, counts)
        rows, done = np.empty((len(first), SPAN), np.uint8), 0
        for (_, text, ends, _, _), at in zip(parts, places):
            own = np.flatnonzero((first >= done) & (first < done + len(at)))
            rows[own] = _neighbourhoods(text, ends, at[first[own] - done])[1]
            done += len(at)
        return C.questions(chunk.number, keys[first], C.id_order(chunk.ids[doc[first]]), buckets, rows)

    def remove(chunk: C.Chunk, counts: np.ndarray, masks: np.ndarray) -> pa.RecordBatch:
        parts, places, doc, _, first, group = contexts(chunk, counts)
        ids = chunk.ids[doc]
        mask = np.where(ids > ids[first][group], _ALL, masks[group].astype(np.int64)) if len(group) else group
        kept, lost, spans, done = [], [], [], 0
        for (a, text, ends, _, _), at in zip(parts, places):
            bits, own = mask[done : done + len(at)], doc[done : done + len(at)] - a
            done += len(at)
            low = np.concatenate([[0], ends[:-1]])
            starts = []
            for j in range(STARTS):
                held = (bits >> j) & 1 > 0
                start = at[held] + j - STARTS + 1
                starts.append(start[(start >= low[own[held]]) & (start + LENGTH <= ends[own[held]])])
            gone = covered(np.concatenate(starts), LENGTH, len(text))
            for x, y in zip(low.tolist(), ends.tolist()):
                part = gone[x:y]
                n = int(np.count_nonzero(part))
                lost.append(n)
                spans.append(int(part[0]) + int(np.count_nonzero(part[1:] > part[:-1])) if n else 0)
                kept.append(text[x:y][~part].tobytes() if n else text[x:y].tobytes())
        return pa.RecordBatch.from_arrays(
            [
                pa.array(chunk.ids),
                pa.array([len(d) for d in chunk.docs], pa.int64()),
                pa.array(lost, pa.int64()),
                pa.array(spans, pa.int64()),
                pa.array(kept, pa.binary()),
                pa.array(chunk.rest, pa.binary()),
            ],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_text", "rest"],
        )

    counts = C.settle(C.each_chunk(chunks, sketch, C.QUESTIONS), C.total_per_key, "anchor-counts")
    masks = C.settle(C.each_answered(chunks, [counts], ask, C.QUESTIONS), _held_before, "repeats")
    kept = C.restore_id(C.each_answered(chunks, [counts, masks], remove, KEPT))
    if not carry:
        return kept.drop("rest")
    return kept.withColumn("rest", F.from_json(F.col("rest").cast("string"), docs.select(*carry).schema))


def repeated_strings_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes left of every document once strings of earlier documents are gone."""
    return remove_repeated_strings(C.read_documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_text", 256).alias("kept_sha256")
    )
