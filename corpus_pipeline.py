"""Prepare a corpus of documents for training, stage by stage.

Toxic documents go first, then all but one of each group of near duplicates, then
strings that an earlier document already holds, then documents with benchmark
passages; what is left is encoded. Each stage works on everything that the one
before it kept, written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastre.llm import benchmark_leaks, byte_pairs, chunks, fingerprints, repeated_strings, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a toxicity score under 0.5, learned from the folder's labels."""
    score = toxicity.fit_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.where(score(F.col("text")) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group, the one with the smallest id.

    Rows that share an id stay or go together, and documents without an id stay.
    """
    groups = fingerprints.near_duplicates(docs)
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_repeated_strings(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document without the strings of 50 bytes that an earlier one also holds.

    A character cut in two goes as a whole. A document that is left without text
    stays, with an empty one; a null text becomes empty. `n_chars` is counted anew.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    kept = repeated_strings.remove_repeated_strings(docs, ["doc_id", *others])
    text = F.expr("try_validate_utf8(cast(kept_text as string))")
    # Replacement characters of the document itself are spelled out while broken bytes go.
    broken = F.col("kept_text").cast("string")
    for old, new in (("\x01", "\x01a"), ("�", "\x01b")):
        broken = F.replace(broken, F.lit(old), F.lit(new))
    broken = F.call_function("make_valid_utf8", broken)
    for old, new in (("�", ""), ("\x01b", "�"), ("\x01a", "\x01")):
        broken = F.replace(broken, F.lit(old), F.lit(new))
    rows = kept.select("rest.*", F.coalesce(text, broken).alias("text"))
    if "n_chars" in others:
        rows = rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rows.select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any passage of the folder's benchmark."""
    leaks = benchmark_leaks.leaks_column(spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return docs.where(F.size(leaks(F.col("text"))) == 0)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document."""
    return byte_pairs.encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_strings", drop_repeated_strings),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = chunks.read_documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = chunks.stage(stage(spark, docs, tables_dir), name)
    return docs
