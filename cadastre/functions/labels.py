"""Fixed-wording labels for size class and partner age band."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadastre.layouts import FAIXA_ETARIA_LABELS, PORTE_LABELS


def _map_literal(mapping: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(v) for v in chain.from_iterable(mapping.items())])


def label(c: str | Column, mapping: dict[str, str]) -> Column:
    """Label of a code from a literal map; unknown codes and NULL give NULL."""
    code = F.col(c) if isinstance(c, str) else c
    return F.try_element_at(_map_literal(mapping), code)


def porte_label(c: str | Column) -> Column:
    return label(c, PORTE_LABELS)


def faixa_etaria_label(c: str | Column) -> Column:
    return label(c, FAIXA_ETARIA_LABELS)


def label_sql(expr: str, mapping: dict[str, str]) -> str:
    """DuckDB ``CASE`` of the same labels, for reference queries."""
    arms = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in mapping.items())
    return f"(CASE {expr} {arms} END)"
