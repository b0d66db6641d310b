"""References between the registry tables and code lists, which no database enforces."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastre import layouts as L
from cadastre.functions.cleaning import split_code_list

#: Table and column of each reference, and the table whose keys it should hold.
REFERENCES = (
    ("estabelecimentos", "cnpj_basico", "empresas"),
    ("socios", "cnpj_basico", "empresas"),
    ("simples", "cnpj_basico", "empresas"),
    ("estabelecimentos", "municipio", "municipios"),
    ("estabelecimentos", "cnae_fiscal", "cnaes"),
    ("estabelecimentos", "cnae_fiscal_secundaria", "cnaes"),
    ("estabelecimentos", "motivo_situacao", "motivos"),
    ("estabelecimentos", "pais", "paises"),
    ("empresas", "natureza_juridica", "naturezas"),
    ("empresas", "qualificacao_do_responsavel", "qualificacoes"),
    ("socios", "pais", "paises"),
    ("socios", "qualificacao_socio", "qualificacoes"),
    ("socios", "qualificacao_representante", "qualificacoes"),
)


def _values(column: str) -> Column:
    if column == "cnae_fiscal_secundaria":
        return split_code_list(column)
    return F.array(column)


def _tagged(values: Column, target: str, reference: int) -> Column:
    """Values as (target, value, reference) entries; the target's own keys are reference -1."""
    return F.transform(
        values,
        lambda v: F.struct(F.lit(target).alias("target"), v.alias("value"), F.lit(reference).alias("reference")),
    )


def audit_references(table: Callable[[str], DataFrame]) -> DataFrame:
    """One row per reference: `used` values, `orphans` that the target lacks, and the
    distinct `missing_values` among them.

    `table` gives a loaded table by name. Every table is read once: its references and,
    if others point to it, its keys become (target, value) rows, counted within each
    task. Values and keys then meet in a single shuffle, where a key that millions of
    rows use is a handful of counts.
    """
    tagged = []
    for name in L.ALL_TABLES:
        entries = [
            _tagged(_values(column), target, k)
            for k, (source, column, target) in enumerate(REFERENCES)
            if source == name
        ]
        if any(target == name for _, _, target in REFERENCES):
            entries.append(_tagged(F.array("codigo" if name in L.CODE_LISTS else "cnpj_basico"), name, -1))
        tagged.append(table(name).select(F.inline(F.concat(*entries))))
    uses = [F.count_if(F.col("reference") == k).alias(f"uses_{k}") for k in range(len(REFERENCES))]
    values = (
        reduce(DataFrame.unionByName, tagged)
        .where("value is not null")
        .groupBy("target", "value")
        .agg(F.max(F.col("reference") == -1).alias("known"), *uses)
    )
    totals = []
    for k in range(len(REFERENCES)):
        n = F.col(f"uses_{k}")
        orphaned = ~F.col("known") & (n > 0)
        totals += [
            F.sum(n).alias(f"used_{k}"),
            F.sum(F.when(orphaned, n).otherwise(0)).alias(f"orphans_{k}"),
            F.count_if(orphaned).alias(f"missing_{k}"),
        ]
    rows = [
        F.struct(
            *[F.lit(x).alias(c) for c, x in zip(("table_name", "column_name", "target"), reference)],
            *[
                F.coalesce(f"{figure}_{k}", F.lit(0).cast("long")).alias(out)
                for figure, out in (("used", "used"), ("orphans", "orphans"), ("missing", "missing_values"))
            ],
        )
        for k, reference in enumerate(REFERENCES)
    ]
    return values.agg(*totals).select(F.inline(F.array(*rows)))
