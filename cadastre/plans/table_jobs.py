"""Per-table jobs over raw registry tables (``<tables_dir>/<name>.parquet``):
typed loads written to the work folder, whole-table refresh, clustered
layout, CSV and JSON exports, and table audits.

Jobs that write return the written table read back, so the returned rows are
exactly what a reader of the output sees.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastre import layouts as L
from cadastre import sinks
from cadastre.functions.cleaning import (
    clean_code,
    clean_date,
    clean_money,
    clean_text,
    compose_cnpj,
    format_date,
    parse_written_date,
)
from cadastre.operators import audits as A
from cadastre.operators import documents as D
from cadastre.operators.loads import load_code_list, load_table
from cadastre.operators.references import audit_references as find_orphans
from cadastre.session import configure, scratch_path
from cadastre.sources.registry import Registry, read_table


def _raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, tables_dir, name)


def write_typed(spark: SparkSession, tables_dir: str, name: str, out_dir: str | None = None) -> DataFrame:
    """Load one raw table, replace its typed table whole and read it back."""
    out_dir = out_dir or scratch_path(spark, "typed")
    target = f"{out_dir.rstrip('/')}/{name}"
    sinks.table_refresh(load_table(_raw(spark, tables_dir, name), name), target)
    return sinks.read_current(spark, target)


def load_estabelecimentos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed site table with the derived key, written and read back."""
    return write_typed(spark, tables_dir, "estabelecimentos")


def load_empresas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed company table, written and read back."""
    return write_typed(spark, tables_dir, "empresas")


def load_socios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed partner table, written and read back."""
    return write_typed(spark, tables_dir, "socios")


def load_simples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed tax-option table, written and read back."""
    return write_typed(spark, tables_dir, "simples")


def load_code_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six typed code lists, each written as its own table; returned as
    one (list_name, codigo, descricao) DataFrame read back."""
    out_dir = scratch_path(spark, "code-lists")

    def write(name: str) -> None:
        sinks.table_refresh(load_code_list(_raw(spark, tables_dir, name), name), f"{out_dir}/{name}")

    with ThreadPoolExecutor(max_workers=len(L.CODE_LISTS)) as pool:
        for future in [pool.submit(write, n) for n in L.CODE_LISTS]:
            future.result()
    parts = [
        sinks.read_current(spark, f"{out_dir}/{name}").select(
            F.lit(name).alias("list_name"), "codigo", "descricao")
        for name in L.CODE_LISTS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_refresh(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Replace the typed company table at ``target`` whole with a fresh load.

    The new version takes the table's place once it is written whole, so a
    failed run leaves the previous version readable."""
    target = target or scratch_path(spark, "empresas-current")
    sinks.table_refresh(load_table(_raw(spark, tables_dir, "empresas"), "empresas"), target)
    return sinks.read_current(spark, target)


def clustered_registry_write(
    spark: SparkSession, tables_dir: str, target: str | None = None, by_opening_month: bool = False
) -> DataFrame:
    """Write the typed site table partitioned by state (or opening month),
    rows ordered by city, activity and key within each file, ZSTD-compressed;
    returns the written table read back."""
    target = target or scratch_path(spark, "estabelecimentos-clustered")
    sites = load_table(_raw(spark, tables_dir, "estabelecimentos"), "estabelecimentos")
    sort_by = ["municipio", "cnae_fiscal", "cnpj"]
    if by_opening_month:
        sites = sites.withColumn("abertura_mes", sinks.opening_month("data_inicio"))
        sinks.clustered_write(sites, target, ["abertura_mes"], sort_by)
        return spark.read.parquet(target).drop("abertura_mes")
    sinks.clustered_write(sites, target, ["uf"], sort_by)
    back = spark.read.schema(sites.schema).parquet(target)
    return back.select(*sites.columns)


def normalized_rows(raw: DataFrame) -> DataFrame:
    """Raw site records normalized for export: NULs removed, NULL or blank
    values emptied, other values untrimmed, dates as DD/MM/YYYY."""
    out = []
    for name in L.ESTABELECIMENTOS_FIELDS:
        if name in L.ESTABELECIMENTOS_DATES:
            value = F.coalesce(format_date(clean_date(name)), F.lit(""))
        else:
            no_nul = F.regexp_replace(F.col(name), r"\x00", "")
            value = F.when(clean_text(no_nul).isNull(), F.lit("")).otherwise(no_nul)
        out.append(value.alias(name))
    return raw.select(*out)


def _read_export(spark: SparkSession, path: str) -> DataFrame:
    schema = ", ".join(f"{c} string" for c in L.ESTABELECIMENTOS_FIELDS)
    return (
        spark.read.schema(schema)
        .option("sep", ";").option("quote", '"').option("escape", '"')
        # Values may hold carriage returns, so the line end must not be guessed.
        .option("multiLine", "true").option("lineSep", "\n").option("encoding", "UTF-8")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def normalized_csv_export(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the raw site records as a normalized UTF-8 ``;`` dump; returns
    the files read back as strings, empty fields as empty strings."""
    target = target or scratch_path(spark, "estabelecimentos-csv")
    sinks.write_csv(normalized_rows(_raw(spark, tables_dir, "estabelecimentos")), target)
    back = _read_export(spark, target)
    return back.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in L.ESTABELECIMENTOS_FIELDS])


def retype_columns(df: DataFrame, date_cols, codes: dict[str, int], money_cols=()) -> DataFrame:
    """Text columns of a reloaded dump to typed ones: DD/MM/YYYY text to
    dates and amounts to decimals (a column that has its type already is left
    unchanged), codes padded, other text cleaned."""
    types = dict(df.dtypes)
    out = []
    for name in df.columns:
        if types[name] != "string":
            out.append(F.col(name))
        elif name in date_cols:
            out.append(parse_written_date(name).alias(name))
        elif name in money_cols:
            out.append(clean_money(name).alias(name))
        elif name in codes:
            out.append(clean_code(name, codes[name]).alias(name))
        else:
            out.append(clean_text(name).alias(name))
    return df.select(*out)


def normalized_export_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the site records normalized, read the dump back and retype it
    into the typed site table."""
    target = scratch_path(spark, "estabelecimentos-csv")
    sinks.write_csv(normalized_rows(_raw(spark, tables_dir, "estabelecimentos")), target)
    typed = retype_columns(_read_export(spark, target), L.ESTABELECIMENTOS_DATES, L.ESTABELECIMENTOS_CODES)
    cnpj = compose_cnpj(F.col("cnpj_basico"), F.col("cnpj_ordem"), F.col("cnpj_dv"))
    return typed.select(cnpj.alias("cnpj"), *L.ESTABELECIMENTOS_FIELDS)


def company_documents_export(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write every site's company document as JSON lines with explicit
    nulls; returns the documents read back, flattened."""
    configure(spark)
    target = target or scratch_path(spark, "documents-json")
    r = Registry.open(spark, tables_dir)
    docs = D.company_documents(r.estabelecimentos, r.empresas, r.simples, r.socios, r.code_lists)
    nested = D.nest_document(docs, D.partner_lists(r.socios, r.code_lists))
    sinks.write_json(nested, target)
    back = spark.read.schema(nested.schema).json(target)
    return D.flatten_document(back)


def audit_populated_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows within the tolerant populated-field bounds per raw large table."""
    return A.audit_populated_fields({t: _raw(spark, tables_dir, t) for t in L.LARGE_TABLES})


def table_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and text bytes per raw registry table, the total and the top five."""
    return A.table_stats({t: _raw(spark, tables_dir, t) for t in L.ALL_TABLES})


def audit_accents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accent and replacement-character counts of the loaded text columns."""
    configure(spark)
    r = Registry.open(spark, tables_dir)
    return A.audit_accents({t: r.table(t) for t in A.ACCENT_COLUMNS})


def audit_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key duplicates, NULL keys and over-wide values per loaded table."""
    configure(spark)
    r = Registry.open(spark, tables_dir)
    return A.audit_constraints({t: r.table(t) for t in L.ALL_TABLES})


def audit_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values of every reference between the loaded tables that point to nothing."""
    configure(spark)
    return find_orphans(Registry.open(spark, tables_dir).table)
