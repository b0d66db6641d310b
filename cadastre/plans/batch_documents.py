"""Whole company documents, partners included, for a table of requested site keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastre import layouts as L
from cadastre.operators import documents as D
from cadastre.operators.enrich import first_per_key, only_companies
from cadastre.plans.registry_queries import resolve_site_keys
from cadastre.session import configure
from cadastre.sources.registry import Registry

def documents_for_keys(registry: Registry, requests: DataFrame, col: str = "requested") -> DataFrame:
    """One row per request: `requested`, `cnpj`, `status`, `estabelecimento` and `empresa`.

    Keys may be masked. The status is invalid without 14 digits, else found or not_found,
    and only found sites have a document: the site's blocks, and its company's with tax
    regimes and all partners. Of a repeated site, the first row counts.
    """
    digits = F.regexp_replace(F.col(col), "[^0-9]", "")
    wanted = requests.select(digits.alias("cnpj")).where(F.length("cnpj") == 14).distinct()
    roots = wanted.select(F.left("cnpj", F.lit(8)).alias("cnpj_basico")).distinct()
    tables = {name: registry.table(name) for name in L.LARGE_TABLES}
    tables = only_companies(tables, roots, {"estabelecimentos": wanted})
    answered = resolve_site_keys(requests, tables["estabelecimentos"], col)
    # Requests join the plain site rows, so that finished documents are never moved.
    # Equal requests go as one row with their number.
    found = answered.where("status = 'found'").groupBy("cnpj", "requested", "status").agg(F.count("*").alias("times"))
    asked = first_per_key(tables["estabelecimentos"], "cnpj").join(found, "cnpj")
    keep = ("requested", "status", "times")
    flat = D.company_documents(
        asked, tables["empresas"], tables["simples"], tables["socios"], registry.code_lists, keep
    )
    nested = D.nest_document(flat, D.partner_lists(tables["socios"], registry.code_lists), keep)
    each = nested.withColumn("time", F.explode(F.sequence(F.lit(1), "times")))
    # Requests without a document pass by the joins, so they never gather in one task.
    rest = answered.where("status != 'found'")
    return each.select("requested", "cnpj", "status", "estabelecimento", "empresa").unionByName(
        rest, allowMissingColumns=True
    )


def company_documents_batch(spark: SparkSession, tables_dir: str, requests: DataFrame) -> DataFrame:
    """Documents for a table of requests, from the registry in a folder."""
    configure(spark)
    return documents_for_keys(Registry.open(spark, tables_dir), requests)
