"""Clean and type the raw registry tables.

Each load is a few narrow projections of native expressions over the raw
all-string table: no shuffle, no Python, and Catalyst prunes the columns a
query does not use. Rows are never dropped or deduplicated; repeats are reported by the
constraint audit and resolved where a join needs one row per key.

The ``*_SQL`` constants state the same loads in DuckDB SQL over the raw tables,
as references for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cadastre import layouts as L
from cadastre.functions.cleaning import (
    clean_code_sql,
    clean_date_sql,
    clean_money_sql,
    clean_text_sql,
    code_expr,
    date_range_expr,
    date_text_expr,
    money_text_expr,
    text_expr,
)


def _typed(raw: DataFrame, fields, codes, dates=(), money=()) -> DataFrame:
    """Three narrow projections: the text rule on every field, then codes,
    dates and amounts from the cleaned text, then the date range check.

    Each cleaned value is computed once and referenced by name afterwards;
    Catalyst keeps the projections apart rather than inline the cleaning
    expression several times, so plans and generated code stay small, and
    whole-stage code generation fuses the three into one pass. The rules are
    given as SQL expressions, so building a load costs three calls into the
    JVM whatever the number of columns."""
    text = raw.selectExpr(*[f"{text_expr(f'`{n}`')} AS `{n}`" for n in fields])
    parsed = []
    for n in fields:
        c = f"`{n}`"
        if n in codes:
            parsed.append(f"{code_expr(c, codes[n])} AS {c}")
        elif n in dates:
            parsed.append(f"{date_text_expr(c)} AS {c}")
        elif n in money:
            parsed.append(f"{money_text_expr(c)} AS {c}")
        else:
            parsed.append(c)
    typed = text.selectExpr(*parsed)
    return typed.selectExpr(*[
        f"{date_range_expr(f'`{n}`')} AS `{n}`" if n in dates else f"`{n}`" for n in fields
    ])


def _typed_sql(fields, codes, dates=(), money=()) -> list[str]:
    out = []
    for name in fields:
        if name in codes:
            out.append(f"{clean_code_sql(name, codes[name])} AS {name}")
        elif name in dates:
            out.append(f"{clean_date_sql(name)} AS {name}")
        elif name in money:
            out.append(f"{clean_money_sql(name)} AS {name}")
        else:
            out.append(f"{clean_text_sql(name)} AS {name}")
    return out


def load_estabelecimentos(raw: DataFrame) -> DataFrame:
    """Typed site table: 30 cleaned fields plus the derived 14-digit ``cnpj``."""
    typed = _typed(
        raw, L.ESTABELECIMENTOS_FIELDS, L.ESTABELECIMENTOS_CODES, L.ESTABELECIMENTOS_DATES
    )
    return typed.selectExpr("concat(cnpj_basico, cnpj_ordem, cnpj_dv) AS cnpj", *L.ESTABELECIMENTOS_FIELDS)


def load_empresas(raw: DataFrame) -> DataFrame:
    """Typed company table with an exact ``decimal(20,2)`` capital."""
    return _typed(raw, L.EMPRESAS_FIELDS, L.EMPRESAS_CODES, money=L.EMPRESAS_MONEY)


def load_socios(raw: DataFrame) -> DataFrame:
    """Typed partner table; identical partner rows are kept."""
    return _typed(raw, L.SOCIOS_FIELDS, L.SOCIOS_CODES, L.SOCIOS_DATES)


def load_simples(raw: DataFrame) -> DataFrame:
    """Typed tax-option table; ``00000000`` dates become NULL."""
    return _typed(raw, L.SIMPLES_FIELDS, L.SIMPLES_CODES, L.SIMPLES_DATES)


def load_code_list(raw: DataFrame, name: str) -> DataFrame:
    """A code list with its code padded to the list's width (default 4)."""
    width = L.CODE_LIST_WIDTHS.get(name, 4)
    return raw.selectExpr(
        f"{code_expr(text_expr('codigo'), width)} AS codigo",
        f"{text_expr('descricao')} AS descricao",
    )


LOADERS = {
    "estabelecimentos": load_estabelecimentos,
    "empresas": load_empresas,
    "socios": load_socios,
    "simples": load_simples,
}


def load_table(raw: DataFrame, name: str) -> DataFrame:
    """Load any registry table by name."""
    if name in LOADERS:
        return LOADERS[name](raw)
    if name in L.CODE_LIST_WIDTHS:
        return load_code_list(raw, name)
    raise ValueError(f"unknown registry table: {name}")


# Reference loads in DuckDB SQL, each over the raw table of the same name.
LOAD_ESTABELECIMENTOS_SQL = (
    "SELECT {cb} || {co} || {cd} AS cnpj, ".format(
        cb=clean_code_sql("cnpj_basico", 8),
        co=clean_code_sql("cnpj_ordem", 4),
        cd=clean_code_sql("cnpj_dv", 2),
    )
    + ", ".join(
        _typed_sql(
            L.ESTABELECIMENTOS_FIELDS, L.ESTABELECIMENTOS_CODES,
            L.ESTABELECIMENTOS_DATES,
        )
    )
    + " FROM estabelecimentos"
)
LOAD_EMPRESAS_SQL = (
    "SELECT "
    + ", ".join(_typed_sql(L.EMPRESAS_FIELDS, L.EMPRESAS_CODES, money=L.EMPRESAS_MONEY))
    + " FROM empresas"
)
LOAD_SOCIOS_SQL = (
    "SELECT "
    + ", ".join(_typed_sql(L.SOCIOS_FIELDS, L.SOCIOS_CODES, L.SOCIOS_DATES))
    + " FROM socios"
)
LOAD_SIMPLES_SQL = (
    "SELECT "
    + ", ".join(_typed_sql(L.SIMPLES_FIELDS, L.SIMPLES_CODES, L.SIMPLES_DATES))
    + " FROM simples"
)
LOAD_CODE_LISTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS list_name, {clean_code_sql('codigo', width)} AS codigo, "
    f"{clean_text_sql('descricao')} AS descricao FROM {name}"
    for name, width in L.CODE_LIST_WIDTHS.items()
)


def load_code_list_sql(name: str) -> str:
    width = L.CODE_LIST_WIDTHS[name]
    return (
        f"SELECT {clean_code_sql('codigo', width)} AS codigo, "
        f"{clean_text_sql('descricao')} AS descricao FROM {name}"
    )


def registry_ctes_sql() -> str:
    """``WITH`` clause naming every cleaned table: est, emp, soc, sim and one
    per code list (``cl_<name>``)."""
    parts = [
        f"est AS ({LOAD_ESTABELECIMENTOS_SQL})",
        f"emp AS ({LOAD_EMPRESAS_SQL})",
        f"soc AS ({LOAD_SOCIOS_SQL})",
        f"sim AS ({LOAD_SIMPLES_SQL})",
    ]
    parts += [f"cl_{n} AS ({load_code_list_sql(n)})" for n in L.CODE_LISTS]
    return "WITH " + ", ".join(parts)
