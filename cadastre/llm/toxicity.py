"""Toxicity scores from a weighted lexicon.

Texts are folded first: accents and look-alike letters become plain ones, digits and
signs that stand for letters are read as letters. Words and word beginnings that take
up more of toxic than of clean documents are learned with weights from labelled
documents, together with exception phrases: one or two words that begin alike but
belong to clean documents. An Aho-Corasick automaton finds all of them in one pass, and
a logistic curve turns the total weight, set against the length of the text, into a
score.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastre.llm import chunks as C

#: Labelled documents that the lexicon is learned from, at most. They bound its size too.
MAX_TRAINING = 20_000
#: Letters of the word beginnings that are learned, besides whole words of any length.
BEGINNINGS = range(3, 9)
#: Toxic documents that a word or beginning must occur in, and clean ones for an exception.
MIN_DOCS = 5
MIN_CLEAN_DOCS = 2
#: Least logarithm of a word's share of toxic documents over its share of clean ones.
MIN_LOG_ODDS = 2.0
#: Added to both shares, so that words which one side lacks get a finite weight.
LEAST_SHARE = 1e-5
#: Letters of other scripts that look like Latin ones.
LOOKALIKES = dict(zip("авекмнорстухіјѕԁɡαβεικνορτυχ", "abekmhopctyxijsdgabeiknoptux"))
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s"}
INVISIBLE = "­​‌‍⁠﻿"


@lru_cache(maxsize=1)
def folding_table() -> dict[int, str]:
    """Each character below U+2100, and the full-width forms, as plain letters or a space."""
    table = {}
    for code in [*range(0x2100), *range(0xFF01, 0xFF5F)]:
        plain = [c for c in unicodedata.normalize("NFKD", chr(code).lower()) if not unicodedata.combining(c)]
        folded = "".join(LOOKALIKES.get(c, SUBSTITUTES.get(c, c)) for c in plain)
        table[code] = "".join(c if c.isalpha() else " " for c in folded)
        if unicodedata.combining(chr(code)) or chr(code) in INVISIBLE:
            table[code] = ""
    return table


def fold(text: str) -> str:
    return f" {text.translate(folding_table())} "


def _beginnings(word: str) -> list[str]:
    """Beginnings of a word, and the whole word closed by a space."""
    return [*(word[:n] for n in BEGINNINGS if n <= len(word)), f"{word} "]


def _phrases(words: list[str], marks: set[str]) -> list[str]:
    """Words that a mark begins, alone and with the word after them, each closed by a space."""
    begun = {word for word in set(words) if not marks.isdisjoint(_beginnings(word))}
    places = [i for i, word in enumerate(words) if word in begun]
    return [f"{words[i]} " for i in places] + [f"{words[i]} {words[i + 1]} " for i in places if i + 1 < len(words)]


def rate(
    labelled: DataFrame, units: Callable[[list[str]], list[str]], features: Callable[[str], list[str]], counted: int
) -> DataFrame:
    """How much more of toxic than of clean documents each feature takes up.

    `units` are taken from a document's words, and `features` from each unit. Returns
    `feature`, `docs` (documents with `toxic` = `counted` that hold it) and `odds`, the
    logarithm of its mean share of a toxic document's words over that of a clean one's.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, of_units, shares = Counter(), (Counter(), Counter()), (Counter(), Counter())
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = fold(text).split()
                found = Counter(units(words))
                for unit, n in found.items():
                    of_units[toxic][unit] += n / len(words)
                if toxic == counted:
                    docs.update({feature for unit in found for feature in features(unit)})
            for side in (0, 1):
                for unit, share in of_units[side].items():
                    for feature in features(unit):
                        shares[side][feature] += share
            seen = list(shares[0].keys() | shares[1].keys())
            columns = [pa.array([c[f] for f in seen], kind) for c, kind in ((docs, pa.int64()), *((c, pa.float64()) for c in shares))]
            yield pa.RecordBatch.from_arrays([pa.array(seen, pa.string()), *columns], names=["feature", "docs", "clean", "toxic"])

    total = labelled.agg(F.count_if(F.col("toxic") == 0).alias("clean"), F.count_if(F.col("toxic") == 1).alias("toxic")).first()
    clean, toxic = (F.col(side) / max(total[side], 1) + LEAST_SHARE for side in ("clean", "toxic"))
    return (
        labelled.select("text", "toxic")
        .mapInArrow(count, "feature string, docs long, clean double, toxic double")
        .groupBy("feature")
        .agg(*(F.sum(c).alias(c) for c in ("docs", "clean", "toxic")))
        .select("feature", "docs", F.log(toxic / clean).alias("odds"))
    )


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Weights of words and word beginnings, and zero for exception phrases.

    `labelled` holds `text` and `toxic`. Without documents of both kinds nothing is
    learned. Of beginnings that contain each other the shortest counts, prolonged as
    long as no toxic document is lost.
    """
    if labelled.select("toxic").distinct().count() < 2:
        return {}
    rated = rate(labelled, lambda words: words, _beginnings, counted=1)
    marked = rated.where((F.col("docs") >= MIN_DOCS) & (F.col("odds") >= MIN_LOG_ODDS))
    rows = {row.feature: row for row in marked.collect()}
    longer = {feature[:-1]: feature for feature, row in rows.items() if feature[:-1] in rows and row.docs == rows[feature[:-1]].docs}
    lexicon: dict[str, float] = {}
    covered: set[str] = set()
    for feature in sorted(rows, key=lambda f: (len(f), f)):
        if not any(feature[:n] in covered for n in range(1, len(feature))):
            covered.add(feature)
            while feature in longer:
                feature = longer[feature]
            lexicon[feature] = rows[feature].odds
    marks = set(lexicon)
    rated = rate(labelled, lambda words: _phrases(words, marks), lambda phrase: [phrase], counted=0)
    harmless = rated.where((F.col("docs") >= MIN_CLEAN_DOCS) & (F.col("odds") < 0))
    return lexicon | {row.feature: 0.0 for row in harmless.select("feature").collect()}


def build_automaton(lexicon: dict[str, float]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase, weight in lexicon.items():
        automaton.add_word(f" {phrase}", (len(phrase) + 1, weight))
    automaton.make_automaton()
    return automaton


@lru_cache(maxsize=2)
def compiled(lexicon: tuple[tuple[str, float], ...]) -> ahocorasick.Automaton:
    return build_automaton(dict(lexicon))


def weigh(automaton: ahocorasick.Automaton, text: str) -> tuple[float, int]:
    """Total weight of the lexicon's matches in a text, and its number of words.

    Of the matches that start at one word the longest counts, so an exception
    phrase cancels the beginning that it contains.
    """
    folded = fold(text)
    found: dict[int, tuple[int, float]] = {}
    if len(automaton):
        for end, (length, weight) in automaton.iter(folded):
            found[end - length] = max(found.get(end - length, (0, 0.0)), (length, weight))
    return sum(w for _, w in found.values()), len(folded.split())


def _curve(weight: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(weight)), np.log1p(weight), np.log1p(words) * (weight > 0)], axis=1)


def fit_curve(weight: np.ndarray, words: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression with a small penalty, by Newton's method."""
    x, beta = _curve(weight, words), np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (toxic - p) - 0.1 * beta
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), slope)
        beta += np.clip(step, -5, 5)
    return beta


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never read: ids with a CRC-32 divisible by 5."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_training: int = MAX_TRAINING) -> Callable[[Column], Column]:
    """Learn from `labels` (`doc_id`, `toxic` 0 or 1) a function from text to score.

    At most `max_training` labelled documents that aren't held out, picked by a hash
    of the id, teach the lexicon and the curve. Rows with null labels or ids teach
    nothing; without labels of both kinds every score is 0.
    """
    chosen = (
        labels.where(~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
        .select("doc_id", F.col("toxic").cast("long").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")
        .limit(max_training)
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    labelled = C.stage(texts.join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "labelled")
    lexicon = learn_lexicon(labelled)

    @F.arrow_udf("struct<weight: double, words: long>")
    def matches(texts: pa.Array) -> pa.Array:
        automaton = compiled(tuple(lexicon.items()))
        found = [weigh(automaton, text.as_py() or "") for text in texts]
        weight, words = ([f[k] for f in found] for k in (0, 1))
        return pa.StructArray.from_arrays([pa.array(weight, pa.float64()), pa.array(words, pa.int64())], ["weight", "words"])

    if not lexicon:
        return lambda text: F.lit(0.0)
    known = labelled.select(matches("text").alias("m"), "toxic").select("m.*", "toxic").toPandas()
    a, b, c = map(float, fit_curve(*(known[name].to_numpy() for name in ("weight", "words", "toxic"))))

    def score(text: Column) -> Column:
        return F.transform(
            F.array(matches(text)),
            lambda m: 1
            / (1 + F.exp(-(a + b * F.log1p(m["weight"]) + F.when(m["weight"] > 0, c * F.log1p(m["words"])).otherwise(0.0)))),
        )[0]

    return score


def score_toxicity(docs: DataFrame, labels: DataFrame, max_training: int = MAX_TRAINING) -> DataFrame:
    """Score every text between 0 and 1; higher means more likely toxic.

    Returns `doc_id`, `held_out`, `score` and `predicted` (1 from a score of 0.5). A
    null text scores like one without matches. Repeated rows and null ids are scored
    like others; other columns are ignored.
    """
    score = fit_toxicity(docs, labels, max_training)
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text")).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document in a folder of tables, learned from its labels."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return score_toxicity(C.read_documents(spark, tables_dir), labels)
