"""Documents that hold passages of a benchmark, also edited ones.

The words of an item and of a document window of the same size are read by a random
walk: a shared random bit of each word decides whether the walk stays on it or moves
on. After an insertion or deletion the two walks soon meet again, so texts at a small
edit distance give strings at a small Hamming distance (the CGK embedding). Samples of
the walked positions serve as hash keys. Several walks, begun at several places of the
item, make it all but certain that an edited copy shares a key with its item. Every
candidate is then verified by its exact edit distance over the whole item.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cadastre.llm import chunks as C
from cadastre.llm.pieces import groups

MIN_SIMILARITY = 0.8
#: Shorter items must match word for word.
MIN_WORDS = 8
#: Shorter items need to agree in fewer samples of a walk, which then spans fewer words.
LONG_WORDS = 20
SHORT_SAMPLES = 5
#: A walk begins at every word of an item that has so many words left.
LEAST_WALKED = 5
WALKS = 3
STEPS = 12
SAMPLED = 8
ITEMS_AT_ONCE = 20_000
LEAK_FIELDS = ("item_id", "start", "distance", "item_words")
LEAK = f"struct<{', '.join(f'{name}: long' for name in LEAK_FIELDS)}>"
_PUNCTUATION = b"!\"'(),.:;?[]{}<>*_`~|"
_TURNS = np.random.default_rng(11).integers(0, 1 << 63, (WALKS, STEPS), np.uint64) * np.uint64(2) + np.uint64(1)
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def words_of(text: bytes) -> list[bytes]:
    """Words in ASCII lower case without punctuation."""
    return text.lower().translate(None, _PUNCTUATION).split()


def _hash(words: list[list[bytes]]) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, chain.from_iterable(words)), np.uint64, sum(map(len, words)))


def _samples(walk: int) -> list[int]:
    """Steps of a walk that make up its key; the first word always does."""
    rng = np.random.default_rng([10, walk])
    return [0, *sorted((rng.choice(STEPS - 1, SAMPLED - 1, replace=False) + 1).tolist())]


def _step(symbols: np.ndarray, walk: int, step: int) -> np.ndarray:
    """The shared random bit of each word at one step."""
    return ((symbols * _TURNS[walk, step]) >> np.uint64(63)).astype(np.int64)


def _extend(key: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    mixed = (key ^ symbols) * _B
    return mixed ^ (mixed >> np.uint64(29))


def edit_distance(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Fewest word edits that turn the item into any part of the text, and that part's end."""
    row = np.zeros(len(text) + 1, np.int64)
    places = np.arange(len(text) + 1)
    for k, word in enumerate(item.tolist(), 1):
        best = np.minimum(row[1:] + 1, row[:-1] + (text != word))
        row = np.minimum.accumulate(np.concatenate([[k], best]) - places) + places
    end = int(row.argmin())
    return int(row[end]), end


class Items:
    """Benchmark items with the keys of their walks."""

    def __init__(self, ids: list, texts: list[bytes]):
        self.ids = ids
        self.words = [_hash([words_of(t)]) for t in texts]
        self.vocabulary = [frozenset(w.tolist()) for w in self.words]
        self.exact = {
            n: self._sorted(np.array([_windows(self.words[k], n)[0] for k in owners]), np.array(owners))
            for n in range(1, MIN_WORDS)
            if (owners := [k for k, w in enumerate(self.words) if len(w) == n])
        }
        self.starts = [np.arange(len(w) - LEAST_WALKED + 1 if len(w) >= MIN_WORDS else 0) for w in self.words]
        self.tables = [self._table(walk) for walk in range(WALKS)]

    def _table(self, walk: int):
        """For each sampled step a bitmap of the keys so far; and the keys by which short
        and long items are found, by the number of samples, with their items and places."""
        owner = np.repeat(np.arange(len(self.words)), [len(s) for s in self.starts])
        offset = np.concatenate([*self.starts, np.zeros(0, np.int64)])
        text = np.concatenate([*self.words, np.zeros(STEPS, np.uint64)])
        ends = np.cumsum([len(w) for w in self.words]).astype(np.int64)
        first = (np.concatenate([[0], ends[:-1]]) if len(ends) else ends)[owner] + offset
        seen = []
        walk_keys(text, first, walk, lambda key, alive: seen.append(key) or np.ones(len(key), bool))
        bitmaps = []
        for keys in seen:
            bitmap = np.zeros(1 << 20, bool)
            bitmap[(keys >> np.uint64(44)).astype(np.int64)] = True
            bitmaps.append(bitmap)
        long = np.array([len(w) >= LONG_WORDS for w in self.words], bool)[owner]
        groups_ = {SHORT_SAMPLES: ~long, SAMPLED: long}
        return bitmaps, {n: self._sorted(seen[n - 1][own], owner[own], offset[own]) for n, own in groups_.items()}

    @staticmethod
    def _sorted(keys: np.ndarray, *others: np.ndarray) -> tuple[np.ndarray, ...]:
        order = np.argsort(keys, kind="stable")
        return keys[order], *(x[order] for x in others)


def walk_keys(text: np.ndarray, at: np.ndarray, walk: int, keep: Callable) -> None:
    """Follow the walks that begin at the places `at`. After every sample, `keep(keys, alive)`
    gets their keys and indexes into `at`, and says which walks go on."""
    alive = np.arange(len(at))
    place, key = at, np.full(len(at), _A)
    samples = _samples(walk)
    for step in range(STEPS):
        symbols = text[place]
        if step in samples:
            key = _extend(key, symbols)
            left = keep(key, alive)
            alive, place, key, symbols = alive[left], place[left], key[left], symbols[left]
        place = np.minimum(place + _step(symbols, walk, step), len(text) - 1)


def _windows(text: np.ndarray, n: int) -> np.ndarray:
    """A key for each run of `n` words."""
    key = np.full(max(len(text) - n + 1, 0), _A)
    for k in range(n):
        key = _extend(key, text[k : k + len(key)])
    return key


def _matches(keys: np.ndarray, key: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Places whose key is among the sorted `keys`, and where it stands there."""
    low, high = np.searchsorted(keys, key), np.searchsorted(keys, key, side="right")
    hit = np.flatnonzero(high > low)
    for place, a, b in zip(at[hit].tolist(), low[hit].tolist(), high[hit].tolist()):
        yield place, slice(a, b)


def find_in(items: Items, docs: list[list[bytes]], min_similarity: float) -> Iterator[tuple[int, int, int, int]]:
    """(document, item, start, distance) for each item that a document holds."""
    text = _hash(docs)
    if not len(text) or not items.ids:
        return
    ends = np.cumsum([len(d) for d in docs])
    best: dict[tuple[int, int], tuple[int, int]] = {}
    tried: set[tuple[int, int]] = set()
    everywhere = np.arange(len(text))
    for n, (keys, owners) in items.exact.items():
        windows = _windows(text, n)
        for place, found in _matches(keys, windows, everywhere[: len(windows)]):
            doc = int(np.searchsorted(ends, place, side="right"))
            for item in owners[found].tolist():
                if place + n <= ends[doc] and np.array_equal(text[place : place + n], items.words[item]):
                    first = place - int(ends[doc]) + len(docs[doc])
                    best[doc, item] = min(best.get((doc, item), (0, first)), (0, first))
    for walk, (bitmaps, tables) in enumerate(items.tables):
        hits: list[tuple] = []
        levels = count()

        def look(key: np.ndarray, alive: np.ndarray) -> np.ndarray:
            level = next(levels)
            likely = bitmaps[level][(key >> np.uint64(44)).view(np.int64)]
            if level + 1 in tables:
                keys, owners, offsets = tables[level + 1]
                found = _matches(keys, key[likely], alive[likely])
                hits.extend((place, owners[at], offsets[at]) for place, at in found)
            return likely

        walk_keys(text, everywhere, walk, look)
        for place, owners, offsets in hits:
            doc = int(np.searchsorted(ends, place, side="right"))
            for item, offset in zip(owners.tolist(), offsets.tolist()):
                begin = place - offset
                if best.get((doc, item), (1, 0))[0] == 0 or (item, begin) in tried:
                    continue
                tried.add((item, begin))
                words = items.words[item]
                allowed = int((1 - min_similarity) * len(words) + 1e-9)
                start = max(begin - allowed, int(ends[doc]) - len(docs[doc]))
                window = text[start : min(begin + len(words) + allowed, int(ends[doc]))]
                # Every word that the window lacks takes an edit.
                if len(items.vocabulary[item].difference(window.tolist())) > allowed:
                    continue
                distance, end = edit_distance(words, window)
                if distance <= allowed:
                    first = start + max(0, end - len(words)) - int(ends[doc]) + len(docs[doc])
                    best[doc, item] = min(best.get((doc, item), (distance, first)), (distance, first))
    for (doc, item), (distance, first) in best.items():
        yield doc, item, first, distance


def leaks_column(benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY) -> Callable[[Column], Column]:
    """A function from text to the array of benchmark items that it holds (LEAK).

    `benchmark` has `item_id` and `text`. An item is found where at most a share of
    1 - `min_similarity` of its words is edited. Case and punctuation don't count.
    Items under eight words must match word for word. An item without words is found
    nowhere, and a null text holds none. A large benchmark is searched in blocks.
    """
    context = benchmark.sparkSession.sparkContext
    rows = benchmark.where("text is not null").select(F.col("item_id").cast("long"), F.col("text").cast("binary"))
    rows = rows.toLocalIterator()
    searches = []
    while block := list(islice(rows, ITEMS_AT_ONCE)):
        searches.append(_search(context.broadcast(([r[0] for r in block], [bytes(r[1]) for r in block])), min_similarity))
    if not searches:
        return lambda text: F.array().cast(f"array<{LEAK}>")
    return lambda text: F.concat(*[search(F.coalesce(text, F.lit(""))) for search in searches])


def _search(shared: Broadcast, min_similarity: float) -> Callable[[Column], Column]:
    @F.arrow_udf(f"array<{LEAK}>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        items = Items(*shared.value)
        for batch in batches:
            texts = [text.encode() for text in batch.to_pylist()]
            found: list[list[dict]] = [[] for _ in texts]
            for a, b in groups(texts):
                for doc, item, start, distance in find_in(items, [words_of(t) for t in texts[a:b]], min_similarity):
                    size = len(items.words[item])
                    found[a + doc].append(
                        {"item_id": items.ids[item], "start": start, "distance": distance, "item_words": size}
                    )
            yield pa.array(found, pa.list_(pa.struct([(name, pa.int64()) for name in LEAK_FIELDS])))

    return search


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Benchmark items inside documents: one row per document and item.

    Returns `doc_id`, `item_id`, `start` (the word of the document near which the
    passage begins), `distance` in word edits and `item_words`. Repeated rows on
    either side are found each; null ids come back as null; other columns are ignored.
    """
    leaks = leaks_column(benchmark, min_similarity)
    return docs.select("doc_id", F.explode(leaks(F.col("text"))).alias("leak")).select("doc_id", "leak.*")


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of a folder of tables that hold passages of its benchmark."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return find_leaks(C.read_documents(spark, tables_dir), benchmark)
