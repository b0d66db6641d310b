"""How five quality filters of documents act on each other, in every order.

A filter that looks useful alone may remove only what another one removes anyway. The
audit decides once per document which filters it fails, counts the documents of each
part of the corpus by that set, and works out all orders from the counts.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadastre.llm import chunks as C
from cadastre.llm.term_matrix import row_totals, term_matrix

#: A: too few words. B: too few distinct words. C: too many capitals. D: holds symbols
#: of markup. E: a copy of an earlier document. Each has one bit in a set of filters.
FILTERS = "ABCDE"
BIT = {name: 1 << i for i, name in enumerate(FILTERS)}
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
SYMBOLS = "[#$%&*|]"


def _failing(**conditions: Column) -> Column:
    return sum((F.when(failed, BIT[name]).otherwise(0) for name, failed in conditions.items()), F.lit(0))


def failed_filters(docs: DataFrame) -> DataFrame:
    """Every document with the set of filters A to D that it fails, and a digest of its text.

    Returns `doc_id`, `part` (its source, or an empty string), `digest` and `fails`.
    """
    text = F.coalesce("text", F.lit(""))
    capitals = F.regexp_count(text, F.lit("[A-Z]"))
    flagged = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
        _failing(C=capitals * 100 > F.length(text) * MAX_CAPITALS_PERCENT, D=text.rlike(SYMBOLS)).alias("fails"),
        text.alias("text"),
    )
    few = F.col("n_words") < MIN_WORDS
    repetitive = F.col("n_distinct") * 100 < F.col("n_words") * MIN_DISTINCT_PERCENT
    totals = row_totals(term_matrix(flagged, ["doc_id", "part", "digest", "fails"]))
    return totals.select("doc_id", "part", "digest", (F.col("fails") + _failing(A=few, B=repetitive)).alias("fails"))


def count_failures(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents of each part by the set of filters they fail, copies (E) included.

    Returns `part`, `fails`, `n`, `good` and `toxic`. Copies are counted together before
    they meet, so a text that a third of all documents share is a handful of rows.
    """
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    kind = ["digest", "part", "fails", "good", "toxic"]
    marked = failed.join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])
    rows = marked.groupBy("doc_id", *kind).agg(F.count(F.lit(1)).alias("n"))
    place = F.coalesce("doc_id", F.lit(C.NO_ID))
    kinds = rows.groupBy(*kind).agg(F.min(F.struct(place.alias("place"), "n")).alias("first"), F.sum("n").alias("n"))
    earliest = F.min("first.place").over(Window.partitionBy("digest"))
    originals = F.when(F.col("first.place") == earliest, F.col("first.n")).otherwise(0)
    split = F.array(
        F.struct(F.col("fails"), F.col("originals").alias("n")),
        F.struct((F.col("fails") + BIT["E"]).alias("fails"), (F.col("n") - F.col("originals")).alias("n")),
    )
    return (
        kinds.withColumn("originals", originals)
        .select("part", "good", "toxic", F.inline(split))
        .groupBy("part", "fails")
        .agg(
            F.sum("n").alias("n"),
            F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
            F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic"),
        )
    )


def _steps() -> str:
    """All orders of the filters, step by step, with the filters applied before as a set."""
    steps = []
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            steps.append(f"struct('{''.join(order)}' as filter_order, {step} as step, {before} as before, {BIT[name]} as own)")
            before |= BIT[name]
    return f"array({', '.join(steps)})"


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of every order, per part of the corpus.

    `docs` has `doc_id`, `source` and `text`; a part is one source, and a missing source
    is an empty string. `labels` has `doc_id`, `quality` and `toxic`. Returns `part`,
    `filter_order`, `step` and the documents `kept` after it, `removed` by it, `redundant`
    (failing its filter but removed before), `unique_fails` (failing no other), those
    removed that are labelled good (`good_lost`) or toxic (`toxic_lost`), and `shapley`,
    what the filter removes summed over all orders.

    A null text is empty. Rows that share an id are documents of their own, but no
    copies of each other; a document without an id counts as the last one. An empty
    table has no parts. Other columns are ignored.
    """
    counted = count_failures(failed_filters(docs), labels)
    sets = counted.groupBy("part").agg(F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("sets"))

    def total(condition: str, value: str = "s.n") -> Column:
        return F.expr(f"aggregate(filter(sets, s -> {condition}), 0L, (total, s) -> total + {value})")

    removed = "s.fails & own != 0 and s.fails & before = 0"
    orders = sum(1 for _ in permutations(FILTERS))
    return sets.select("part", "sets", F.inline(F.expr(_steps()))).select(
        "part",
        "filter_order",
        "step",
        total("s.fails & (before | own) = 0").alias("kept"),
        total(removed).alias("removed"),
        total("s.fails & own != 0 and s.fails & before != 0").alias("redundant"),
        total("s.fails = own").alias("unique_fails"),
        total(removed, "s.good").alias("good_lost"),
        total(removed, "s.toxic").alias("toxic_lost"),
        # Of the filters that a document fails, each comes first in equally many orders.
        total("s.fails & own != 0", f"s.n * ({orders} div bit_count(s.fails))").alias("shapley"),
    )


def document_filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit over all documents of a folder of tables."""
    return filter_interactions(C.read_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet"))
