"""The words of all documents as a sparse matrix with one global dictionary.

Documents are counted shard by shard, each with a dictionary of its own. The
dictionaries then meet in one shuffle that numbers every distinct word once, and the
numbers return to the shards. So a word crosses the network once per shard, never
once per occurrence, and nothing is held in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadastre.llm import chunks as C

#: Text that a task counts at once.
SHARD_BYTES = 32 << 20
#: Words that are sorted at once.
WORDS_AT_ONCE = 1 << 18
_RANK_BITS = 40


def count_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of some texts, and a compressed sparse row for each text: how many
    entries it has, and for each entry the word's place among the words and its count.

    A word is a run of characters other than ASCII white space, taken as it stands.
    """
    split = pc.ascii_split_whitespace(texts)
    ends = split.offsets.to_numpy()
    coded = split.flatten().dictionary_encode()
    words, places = coded.dictionary, coded.indices.to_numpy()
    del split, coded
    # Between two white spaces lies an empty word, which is none.
    empty = pc.index(words, "").as_py()
    n_words = max(len(words), 1)
    lengths, terms, counts = [], [], []
    first = 0
    while first < len(texts):
        stop = max(first + 1, int(np.searchsorted(ends, ends[first] + WORDS_AT_ONCE, side="right")) - 1)
        text = np.repeat(np.arange(stop - first), np.diff(ends[first : stop + 1]))
        cells, n = np.unique(text * n_words + places[ends[first] : ends[stop]], return_counts=True)
        text, term = np.divmod(cells, n_words)
        filled = term != empty
        lengths.append(np.bincount(text[filled], minlength=stop - first))
        terms.append(term[filled].astype(np.int32))
        counts.append(n[filled].astype(np.int32))
        first = stop
    return words, *map(np.concatenate, (lengths, terms, counts))


def _count_shards(docs: DataFrame) -> DataFrame:
    """Documents of a task counted together until they reach SHARD_BYTES."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        held: list[pa.RecordBatch] = []
        size = 0

        def flush() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            rows, texts = (table.column(i).chunk(0) for i in range(2))
            words, lengths, terms, counts = count_words(texts)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([shard], pa.int64()),
                    pa.array([size], pa.int64()),
                    pa.ListArray.from_arrays([0, len(rows)], rows),
                    pa.ListArray.from_arrays([0, len(words)], words),
                    *[pa.array([C.pack_ints(x)], pa.binary()) for x in (lengths, terms, counts)],
                ],
                names=["shard", "n_bytes", "rows", "words", "lengths", "terms", "counts"],
            )

        for batch in batches:
            at = 0
            ends = np.cumsum(pc.binary_length(batch.column(1)).to_numpy())
            while at < len(batch):
                # Up to the document with which the shard is full.
                before = ends[at - 1] if at else 0
                stop = min(int(np.searchsorted(ends, before + SHARD_BYTES - size)) + 1, len(batch))
                held.append(batch.slice(at, stop - at))
                size += int(ends[stop - 1] - before)
                at = stop
                if size >= SHARD_BYTES:
                    yield flush()
                    shard, held, size = shard + 1, [], 0
        if held:
            yield flush()

    rows = docs.schema[0].dataType.simpleString()
    schema = f"shard long, n_bytes long, rows array<{rows}>, words array<string>, lengths binary, terms binary, counts binary"
    return C.stage(docs.mapInArrow(run, schema), "word-counts")


def _number_words(shards: DataFrame) -> DataFrame:
    """The global number of every word of every shard: `shard`, `place` in it, `term`.

    Words are dealt over buckets, and a word's number is its bucket and its rank there.
    """
    n = C.bucket_count(shards)
    words = shards.select("shard", F.posexplode("words").alias("place", "word"))
    bucket = F.pmod(F.hash("word"), F.lit(n))
    rank = F.dense_rank().over(Window.partitionBy("bucket").orderBy("word"))
    term = F.shiftleft(F.col("bucket").cast("long"), _RANK_BITS) + rank
    return words.withColumn("bucket", bucket).repartition(n, "bucket").select("shard", "place", term.alias("term"))


def term_matrix(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The document-term matrix of `text`, in shards of compressed sparse rows.

    One row per shard: `rows`, the columns `keep` of its documents; and packed by
    `chunks.pack_ints`, `lengths` (entries of each document), `terms` (global numbers of
    words) and `counts`. A null or empty text is a row without entries. A document
    longer than a shard has one of its own.
    """
    shards = _count_shards(docs.select(F.struct(*keep).alias("row"), F.coalesce("text", F.lit("")).alias("text")))
    numbers = _number_words(shards)

    def number(shard: pa.Table, words: pa.Table) -> pa.Table:
        terms = np.zeros(len(words), np.int64)
        terms[words.column("place").to_numpy()] = words.column("term").to_numpy()
        local = C.unpack_ints(shard.column("terms")[0].as_py()).astype(np.int64)
        packed = pa.array([C.pack_ints(terms[local])], pa.binary())
        return shard.set_column(shard.schema.get_field_index("terms"), "terms", packed)

    matrix = shards.drop("words", "n_bytes")
    return matrix.groupBy("shard").cogroup(numbers.groupBy("shard")).applyInArrow(number, matrix.schema)


def row_totals(matrix: DataFrame) -> DataFrame:
    """The kept columns of every document with `n_words`, the sum of its row, and
    `n_distinct`, the row's entries other than zero."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                lengths, counts = (C.unpack_ints(batch.column(c)[i].as_py()).astype(np.int64) for c in (1, 2))
                ends = np.concatenate([[0], np.cumsum(counts)])[np.concatenate([[0], np.cumsum(lengths)])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[i].values, pa.array(np.diff(ends)), pa.array(lengths)],
                    names=["row", "n_words", "n_distinct"],
                )

    row = matrix.schema["rows"].dataType.elementType.simpleString()
    schema = f"row {row}, n_words long, n_distinct long"
    totals = matrix.select("rows", "lengths", "counts").mapInArrow(run, schema)
    return totals.select("row.*", "n_words", "n_distinct")
