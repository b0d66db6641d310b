"""Log probability of documents under an n-gram model held in a Bloom filter.

Every chunk asks the buckets that own its tokens and word pairs. Token counts are
exact. Counts of word pairs are rounded down to powers of two and held in a
log-frequency Bloom filter: a pair counted 2^q times sets the bits of levels 1 to
q + 1, and a reader probes level after level until one is missing. Each bucket holds
the part of the filter for its own pairs, sized by what they set, so the filter grows
with the corpus and no machine needs all of it.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cadastre.llm import chunks as C

PROBES = 3
#: Room in the filter for each level of a pair: about one absent level in 600 seems present.
BITS_PER_LEVEL = 24
#: Share of a token's probability that comes from the pair counts.
PAIR_WEIGHT = 0.05
END = np.uint64(0x0F0E0D0C0B0A0908)
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def held_out_by_id(doc_id: int) -> bool:
    """The fifth of all documents whose id has a CRC-32 of 1 modulo 5."""
    return doc_id != C.NO_ID and zlib.crc32(str(doc_id).encode()) % 5 == 1


def _tokens(chunk: C.Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-cased words, each document closed by END, and their documents."""
    words = [doc.lower().split() for doc in chunk.docs]
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    tokens = np.full(ends[-1], END)
    inner = np.ones(len(tokens), bool)
    inner[ends - 1] = False
    tokens[inner] = np.fromiter(map(xxh64_intdigest, chain.from_iterable(words)), np.uint64)
    return tokens, np.repeat(np.arange(len(words)), np.diff(ends, prepend=0))


def _pairs(tokens: np.ndarray, bits: int) -> np.ndarray:
    """A fingerprint of each token with the one before it; END stands before a document."""
    mixed = (np.concatenate([[END], tokens[:-1]]) * _A + tokens) * _B
    drop = np.uint64(64 - bits)
    return (mixed ^ (mixed >> np.uint64(32))) * _A >> drop << drop


def _places(pairs: np.ndarray, level: int, probe: int, size: int) -> np.ndarray:
    """The bit of each pair for a level and probe within a part of `size` bits."""
    mixed = (pairs + np.uint64((level * PROBES + probe + 1) * int(_B) % (1 << 64))) * _A
    return ((mixed ^ (mixed >> np.uint64(33))) * _B >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)


def fill_filter(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The bits of a filter that holds the counts of distinct pairs; a count of zero sets none."""
    levels = np.frexp(counts)[1]
    bits = np.zeros(max(64, BITS_PER_LEVEL * int(levels.sum())), bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        held = pairs[levels >= level]
        for probe in range(PROBES):
            bits[_places(held, level, probe, len(bits))] = True
    return bits


def read_filter(bits: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """The levels that each pair has in a filter: q + 1 for a count of 2^q, zero if it is absent."""
    levels = np.zeros(len(pairs), np.uint64)
    alive, level = np.arange(len(pairs)), 1
    while len(alive):
        for probe in range(PROBES):
            alive = alive[bits[_places(pairs[alive], level, probe, len(bits))]]
        levels[alive] = level
        level += 1
    return levels


def score_documents(
    docs: DataFrame,
    held_out: Callable[[int], bool] = held_out_by_id,
    pair_weight: float = PAIR_WEIGHT,
) -> DataFrame:
    """Score every document with a model of those that aren't held out.

    Tokens are words in ASCII lower case and one end per document. Returns `doc_id`,
    `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`,
    `base_score` (smoothed single-token log10 probability) and `score`, the
    log10 probability under the pair model. A null text is an empty document, and
    a document with a null id is never held out. Repeated rows count as often as they
    occur; other columns are ignored.
    """
    chunks = C.pack_documents(docs)
    total = chunks.agg(F.sum("n_bytes")).first()[0] or 1
    bits = min(64, int(total).bit_length() + 7)
    buckets = C.bucket_count(chunks)

    def training(chunk: C.Chunk, owner: np.ndarray) -> np.ndarray:
        return np.array([not held_out(int(i)) for i in chunk.ids], bool)[owner]

    def ask_tokens(chunk: C.Chunk) -> pa.RecordBatch:
        tokens, owner = _tokens(chunk)
        keys, place = np.unique(tokens, return_inverse=True)
        counts = np.bincount(place, weights=training(chunk, owner), minlength=len(keys))
        return C.questions(chunk.number, keys, counts.astype(np.uint64), buckets)

    def count_tokens(keys: np.ndarray, vals: np.ndarray, records: None) -> np.ndarray:
        """Twice the count, plus one in the first chunk that asks for the token."""
        _, first, place = np.unique(keys, return_index=True, return_inverse=True)
        counts = np.bincount(place, weights=vals).astype(np.uint64)[place] * np.uint64(2)
        counts[first] += np.uint64(1)
        return counts

    def ask_pairs(chunk: C.Chunk) -> pa.RecordBatch:
        tokens, owner = _tokens(chunk)
        keys, place = np.unique(_pairs(tokens, bits), return_inverse=True)
        counts = np.bincount(place, weights=training(chunk, owner), minlength=len(keys))
        return C.questions(chunk.number, keys, counts.astype(np.uint64), buckets)

    def count_pairs(keys: np.ndarray, vals: np.ndarray, records: None) -> np.ndarray:
        """The levels of each pair in the bucket's part of the filter."""
        pairs, place = np.unique(keys, return_inverse=True)
        return read_filter(fill_filter(pairs, np.bincount(place, weights=vals)), pairs)[place]

    def sizes(batches):
        for batch in batches:
            n = v = 0
            for answers in batch.column(0):
                got = C.unpack_ints(answers.as_py())
                counts = got[got % np.uint64(2) == 1] >> np.uint64(1)
                n, v = n + int(counts.sum()), v + int(np.count_nonzero(counts))
            yield pa.RecordBatch.from_pydict({"n": [n], "v": [v]})

    counts = C.settle(C.each_chunk(chunks, ask_tokens, C.QUESTIONS), count_tokens, "token-counts")
    n, v = counts.select("answers").mapInArrow(sizes, "n long, v long").agg(F.sum("n"), F.sum("v")).first()
    n, v = n or 0, v or 0
    pair_levels = C.settle(C.each_chunk(chunks, ask_pairs, C.QUESTIONS), count_pairs, "pair-counts")

    def score(chunk: C.Chunk, answers: np.ndarray, levels: np.ndarray) -> pa.RecordBatch:
        tokens, owner = _tokens(chunk)
        keys, place = np.unique(tokens, return_inverse=True)
        per_key = (answers >> np.uint64(1)).astype(np.float64)
        count = per_key[place]
        base = (count + 0.5) / (n + 0.5 * (v + 1))
        end = per_key[np.searchsorted(keys, END)]
        history = np.concatenate([[end], count[:-1]])
        _, pair = np.unique(_pairs(tokens, bits), return_inverse=True)
        seen = np.where(levels > 0, np.exp2(levels.astype(np.float64) - 1), 0)[pair]
        seen = np.minimum(seen, np.minimum(history, count))
        chance = pair_weight * seen / np.maximum(history, 1) + (1 - pair_weight) * base
        docs = len(chunk.docs)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(chunk.ids),
                pa.array([held_out(int(i)) for i in chunk.ids], pa.bool_()),
                pa.array(np.bincount(owner, minlength=docs)),
                pa.array(np.bincount(owner[count > 0], minlength=docs)),
                pa.array(np.bincount(owner, weights=np.log10(base), minlength=docs)),
                pa.array(np.bincount(owner, weights=np.log10(chance), minlength=docs)),
            ],
            names=["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"],
        )

    scored = C.each_answered(chunks, [counts, pair_levels], score, SCORES)
    return C.restore_id(scored).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"), "base_score", "score"
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of every document in a folder of tables."""
    return score_documents(C.read_documents(spark, tables_dir))
