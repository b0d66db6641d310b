"""Joins that attach company, tax-option and code-list fields to sites,
companies and partners.

The registry enforces no foreign key and its tables repeat keys, so every
enrichment is a left join against a side that holds at most one row per key:
``first_per_key`` picks that row repeatably. Code lists are small and fixed in
size; joins against them are left to Catalyst, which broadcasts a side only
when its estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` and
falls back to a sort-merge join otherwise. Hot company roots (a chain with
sites everywhere) land on the streamed side of a many-to-one join, where
adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastre.functions.cleaning import split_code_list


def first_per_key(df: DataFrame, key: str, count_col: str | None = None) -> DataFrame:
    """One row per ``key`` value: the row that sorts first over all columns
    in table order, ascending, NULLs first. NULL keys form one group.

    ``min`` over a struct of every column is a plain aggregate, so Spark
    combines map-side before the shuffle and a hot key never gathers its rows
    in one task. ``count_col`` adds the group size.
    """
    cols = df.columns
    aggs = [F.min(F.struct(*[F.col(c) for c in cols])).alias("_first")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    grouped = df.groupBy(key).agg(*aggs)
    # The grouping column itself, so that a join on the key reuses the partitioning.
    out = [F.col(c) if c == key else F.col(f"_first.{c}").alias(c) for c in cols]
    if count_col:
        out.append(F.col(count_col))
    return grouped.select(*out)


#: So many company roots are still written into the scans as a list.
LISTED_ROOTS = 1000


def only_companies(
    tables: dict[str, DataFrame], roots: DataFrame, keys: dict[str, DataFrame] | None = None
) -> dict[str, DataFrame]:
    """The rows of each table whose company is in `roots`.

    A short list of roots becomes a filter of the scans, which skips parts and row
    groups without them. A longer one is joined, and its size decides how. A table in
    `keys` is then joined with those keys instead, which spreads its rows by them.
    """
    listed = [r[0] for r in roots.limit(LISTED_ROOTS + 1).collect()]
    if len(listed) <= LISTED_ROOTS:
        return {name: df.where(F.col("cnpj_basico").isin(listed)) for name, df in tables.items()}
    by = {name: (keys or {}).get(name, roots) for name in tables}
    return {name: df.join(by[name], by[name].columns, "left_semi") for name, df in tables.items()}


def code_lookup(code_list: DataFrame) -> DataFrame:
    """A code list with one row per ``codigo`` (``codigo``, ``descricao``), so
    joining it never multiplies rows."""
    return first_per_key(code_list.select("codigo", "descricao"), "codigo")


def describe(
    df: DataFrame, code_list: DataFrame, code_col: str, desc_col: str
) -> DataFrame:
    """Left-join ``code_list`` on ``df[code_col] == codigo`` and add its
    description as ``desc_col``; NULL or unknown codes give NULL."""
    lookup = code_lookup(code_list).select(
        F.col("codigo").alias(f"_k_{desc_col}"), F.col("descricao").alias(desc_col)
    )
    joined = df.join(lookup, F.col(code_col) == F.col(f"_k_{desc_col}"), "left")
    return joined.drop(f"_k_{desc_col}")


def join_company(sites: DataFrame, empresas: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Sites with their company's fields; sites without a company keep NULLs."""
    emp = first_per_key(empresas, "cnpj_basico")
    if cols is not None:
        emp = emp.select("cnpj_basico", *cols)
    return sites.join(emp, "cnpj_basico", "left")


def join_tax_options(sites: DataFrame, simples: DataFrame) -> DataFrame:
    """Sites with their company's tax-option row; none gives NULLs."""
    return sites.join(first_per_key(simples, "cnpj_basico"), "cnpj_basico", "left")


def partner_counts(socios: DataFrame) -> DataFrame:
    """``qtd_socios`` per root: partner rows, repeats counted."""
    return socios.groupBy("cnpj_basico").agg(F.count(F.lit(1)).alias("qtd_socios"))


def join_partner_count(df: DataFrame, socios: DataFrame) -> DataFrame:
    """Adds ``qtd_socios`` (0 when the root has no partner row)."""
    joined = df.join(partner_counts(socios), "cnpj_basico", "left")
    return joined.withColumn("qtd_socios", F.coalesce(F.col("qtd_socios"), F.lit(0).cast("bigint")))


def describe_establishment(sites: DataFrame, code_lists: dict[str, DataFrame]) -> DataFrame:
    """City, main activity, status reason and country descriptions."""
    out = describe(sites, code_lists["municipios"], "municipio", "municipio_desc")
    out = describe(out, code_lists["cnaes"], "cnae_fiscal", "cnae_fiscal_desc")
    out = describe(out, code_lists["motivos"], "motivo_situacao", "motivo_desc")
    return describe(out, code_lists["paises"], "pais", "pais_desc")


def describe_company(empresas: DataFrame, code_lists: dict[str, DataFrame]) -> DataFrame:
    """Legal-form and responsible-role descriptions."""
    out = describe(empresas, code_lists["naturezas"], "natureza_juridica", "natureza_desc")
    return describe(
        out, code_lists["qualificacoes"], "qualificacao_do_responsavel", "qualificacao_desc"
    )


def describe_partners(socios: DataFrame, code_lists: dict[str, DataFrame]) -> DataFrame:
    """Country, partner-role and representative-role descriptions."""
    out = describe(socios, code_lists["paises"], "pais", "pais_desc")
    out = describe(out, code_lists["qualificacoes"], "qualificacao_socio", "qualificacao_socio_desc")
    return describe(
        out, code_lists["qualificacoes"], "qualificacao_representante",
        "qualificacao_representante_desc",
    )


def _literal_map(pairs: list[tuple[str, str]]) -> Column:
    if not pairs:
        return F.create_map().cast("map<string,string>")
    keys = F.array(*[F.lit(k) for k, _ in pairs])
    values = F.array(*[F.lit(v) for _, v in pairs])
    return F.map_from_arrays(keys, values)


# Spark looks a key up in a map by scanning it, so the activity map is split
# by the first two characters of the code: one scan over at most 100 bucket
# keys, then one over the few codes of that bucket.
_BUCKET_CHARS = 2


def _bucketed_lookup(pairs: list[tuple[str, str]]):
    """A function from a code column to its description through a two-level
    literal map."""
    buckets: dict[str, list[tuple[str, str]]] = {}
    for code, desc in pairs:
        buckets.setdefault(code[:_BUCKET_CHARS], []).append((code, desc))
    if not buckets:
        return lambda t: F.lit(None).cast("string")
    outer = F.map_from_arrays(
        F.array(*[F.lit(b) for b in buckets]),
        F.array(*[_literal_map(v) for v in buckets.values()]),
    )
    return lambda t: F.try_element_at(F.try_element_at(outer, F.left(t, F.lit(_BUCKET_CHARS))), t)


def secondary_activity_labels(
    sites: DataFrame, cnaes: DataFrame, out_col: str = "secundarios",
    source_col: str = "cnae_fiscal_secundaria",
) -> DataFrame:
    """Adds ``out_col``: the site's secondary activity codes, in source order
    with repeats, each as ``struct<codigo, descricao>``.

    The activity list is a code list of fixed size. It becomes a two-level
    literal map, so labelling is a narrow projection with no shuffle of the
    site table.
    """
    rows = code_lookup(cnaes).where("codigo is not null").collect()
    describe_code = _bucketed_lookup([(r["codigo"], r["descricao"]) for r in rows])
    labelled = F.transform(
        split_code_list(source_col),
        lambda t: F.struct(t.alias("codigo"), describe_code(t).alias("descricao")),
    )
    return sites.withColumn(out_col, labelled)
