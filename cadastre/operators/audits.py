"""Data-quality audits of a load: record shape, encoding, accents, keys,
widths and counts.

Every audit is an aggregate over all the data (no sampling): per-file audits
group the parsed records of ``cadastre.sources.landing.parse_landed`` by
source, table audits aggregate the loaded tables column-wise in one pass.
Aggregates combine map-side, so a hot file or table never gathers its rows in
one task; only the few malformed examples per file pass through a window.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadastre import layouts as L
from cadastre.sources.landing import record_rows, source_label, source_rows

ACCENT_CLASS = f"[{L.PORTUGUESE_ACCENTS}]"
REPLACEMENT_CHAR = "�"


def expected_width(table: str | Column = "table_name") -> Column:
    """Layout width of the routed table."""
    t = F.col(table) if isinstance(table, str) else table
    out = None
    for name, width in L.TABLE_WIDTHS.items():
        cond = t == F.lit(name)
        out = F.when(cond, F.lit(width)) if out is None else out.when(cond, F.lit(width))
    return out.cast("int")


def _count_chars(text: Column, char_class: str) -> Column:
    return F.coalesce(F.length(F.regexp_replace(text, f"[^{char_class[1:-1]}]", "")), F.lit(0))


def _sources_with_records(parsed: DataFrame) -> DataFrame:
    """Readable, table-routed sources with the counts of their records.

    A source's own row and its records meet in one aggregate, so every file is
    parsed once. The source's row has no fields and adds nothing to the counts."""
    width = expected_width()
    found = F.col("n_fields")
    text = F.concat_ws("", F.col("fields"))
    return parsed.where((F.col("status") == "ok") & F.col("table_name").isNotNull()).groupBy(
        "path", "member", "table_name"
    ).agg(
        *[F.max(c).alias(c) for c in ("encoding", "utf8_ok", "cp1252_ok")],
        F.count("record_number").alias("records"),
        F.count_if(found == width).alias("exact"),
        F.count_if(found < width).alias("too_few"),
        F.count_if(found > width).alias("too_many"),
        F.count_if((found >= width) & (found <= F.floor(width * 11 / 10))).alias("tolerant_valid"),
        F.sum(_count_chars(text, ACCENT_CLASS)).alias("accented_chars"),
        F.sum(_count_chars(text, f"[{REPLACEMENT_CHAR}]")).alias("replacement_chars"),
    )


def zip_ingest(parsed: DataFrame) -> DataFrame:
    """One row per archive member or plain file of the manifest; one failed
    row per unreadable archive."""
    return source_rows(parsed).select("path", "member", "table_name", "bytes", "status")


def csv_encoding_fallback(parsed: DataFrame) -> DataFrame:
    """Chosen encoding and accent and replacement-character counts per source."""
    s = _sources_with_records(parsed)
    return s.select("path", "member", "encoding", "accented_chars", "replacement_chars")


def audit_encoding(parsed: DataFrame) -> DataFrame:
    """UTF-8, Latin-1 and Windows-1252 decodability per source, the chosen
    encoding, records and accent counts."""
    s = _sources_with_records(parsed)
    return s.select(
        "path", "member", "utf8_ok", F.lit(True).alias("latin1_ok"), "cp1252_ok",
        F.col("encoding").alias("chosen"), "records", "accented_chars", "replacement_chars",
    )


def audit_row_shape(parsed: DataFrame) -> DataFrame:
    """Per source: records with exactly, fewer or more fields than the layout."""
    s = _sources_with_records(parsed)
    malformed = F.col("too_few") + F.col("too_many")
    pct = F.when(F.col("records") == 0, F.lit(0.0)).otherwise(
        F.lit(100.0) * malformed / F.col("records")
    )
    return s.select(
        "path", "member", "table_name", "records", "exact", "too_few", "too_many",
        pct.cast("double").alias("pct_malformed"),
    )


def audit_tolerant_width(parsed: DataFrame) -> DataFrame:
    """Per source: records with width <= fields <= floor(1.1 * width)."""
    s = _sources_with_records(parsed)
    return s.select(
        "path", "member", "table_name",
        F.col("tolerant_valid").alias("valid"),
        (F.col("records") - F.col("tolerant_valid")).alias("invalid"),
    )


def csv_ragged_rows(parsed: DataFrame) -> DataFrame:
    """Records whose field count differs from their table's width."""
    width = expected_width()
    recs = record_rows(parsed).where(F.col("n_fields") != width)
    return recs.select(
        "path", "member", "table_name", "record_number",
        F.col("n_fields").alias("fields"), width.alias("expected"),
        F.when(F.col("n_fields") < width, F.lit("short")).otherwise(F.lit("long")).alias("shape"),
    )


def audit_bad_examples(parsed: DataFrame, per_source: int = 5, preview_len: int = 100) -> DataFrame:
    """The first ``per_source`` malformed records of each source with a
    preview of their first three fields. The parser numbers each source's
    malformed records in file order, so this is a filter, not a window."""
    width = expected_width()
    first = record_rows(parsed).where(F.col("malformed_rank") <= per_source)
    joined = F.array_join(F.slice("fields", 1, 3), ";", "")
    preview = F.when(
        F.length(joined) > preview_len, F.concat(F.left(joined, F.lit(preview_len)), F.lit("..."))
    ).otherwise(joined)
    return first.select(
        "path", "member", "record_number", width.alias("expected"),
        F.col("n_fields").alias("found"), preview.alias("preview"),
    )


def audit_rollup(shape: DataFrame) -> DataFrame:
    """Per-source shape counts rolled up to per-table and overall totals, with
    each source's rank within its table by malformed records."""
    per_source = shape.select(
        "table_name", source_label().alias("source"), "records",
        (F.col("too_few") + F.col("too_many")).alias("malformed"),
    )
    rolled = per_source.rollup("table_name", "source").agg(
        F.sum("records").cast("bigint").alias("records"),
        F.sum("malformed").cast("bigint").alias("malformed"),
        F.grouping_id().alias("_level"),
    )
    pct = F.when(F.col("records") == 0, F.lit(None)).otherwise(
        F.lit(100.0) * F.col("malformed") / F.col("records")
    )
    rank_w = Window.partitionBy("table_name", "_level").orderBy(
        F.col("malformed").desc(), F.col("source").asc()
    )
    return rolled.select(
        "table_name", "source", "records", "malformed",
        pct.cast("double").alias("pct_malformed"),
        F.when(F.col("_level") == 0, F.row_number().over(rank_w)).cast("int").alias("file_rank"),
    )


def count_logical_records(parsed: DataFrame) -> DataFrame:
    """Per table: readable routed files or members and their logical records."""
    s = _sources_with_records(parsed)
    return s.groupBy("table_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.sum("records").cast("bigint").alias("records"),
    )


def reconcile_counts(source: DataFrame, loaded: DataFrame) -> DataFrame:
    """Per table on either side: source files and records against loaded rows.

    ``source`` has (table_name, files, records); ``loaded`` has (table_name,
    rows). Status is ok when equal, missing when nothing was loaded, else
    divergent."""
    joined = source.join(loaded, "table_name", "full")
    zero = F.lit(0).cast("bigint")
    src = F.coalesce(F.col("records"), zero)
    rows = F.coalesce(F.col("rows"), zero)
    return joined.select(
        "table_name",
        F.coalesce(F.col("files"), zero).alias("files"),
        src.alias("source_records"),
        rows.alias("loaded_rows"),
        (src - rows).alias("difference"),
        F.when(F.col("rows").isNull(), F.lit("missing"))
        .when(src == rows, F.lit("ok"))
        .otherwise(F.lit("divergent")).alias("status"),
    )


# ---------------------------------------------------------------------------
# Table audits
# ---------------------------------------------------------------------------

def audit_populated_fields(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Per raw table: rows whose non-NULL value count n satisfies
    width <= n <= floor(1.1 * width)."""
    parts = []
    for name, df in raw_tables.items():
        n = len(df.columns)
        populated = sum((F.col(c).isNotNull().cast("int") for c in df.columns), F.lit(0))
        valid = (populated >= n) & (populated <= (n * 11) // 10)
        parts.append(df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).cast("bigint").alias("row_count"),
            F.count_if(valid).cast("bigint").alias("valid"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "row_count", "valid", (F.col("row_count") - F.col("valid")).alias("invalid"))


def table_stats(tables: dict[str, DataFrame], top: int = 5) -> DataFrame:
    """Rows and UTF-8 text bytes per table, a total row and the ``top``
    largest tables by rows (ties by name)."""
    parts = []
    for name, df in tables.items():
        text_bytes = sum(
            (F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)).cast("bigint") for c in df.columns),
            F.lit(0).cast("bigint"),
        )
        parts.append(df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).cast("bigint").alias("row_count"),
            F.coalesce(F.sum(text_bytes), F.lit(0)).cast("bigint").alias("text_bytes"),
        ))
    per_table = parts[0]
    for p in parts[1:]:
        per_table = per_table.unionByName(p)
    rank = F.row_number().over(Window.orderBy(F.col("row_count").desc(), F.col("table_name").asc()))
    ranked = per_table.withColumn("top5", rank <= top)
    total = per_table.agg(
        F.lit(None).cast("string").alias("table_name"),
        F.sum("row_count").cast("bigint").alias("row_count"),
        F.sum("text_bytes").cast("bigint").alias("text_bytes"),
        F.lit(None).cast("boolean").alias("top5"),
    )
    return ranked.unionByName(total)


ACCENT_COLUMNS = {
    "empresas": ("razao_social",),
    "estabelecimentos": ("nome_fantasia", "logradouro", "bairro"),
    "socios": ("nome_socio",),
}


def audit_accents(tables: dict[str, DataFrame], columns: dict[str, tuple[str, ...]] = ACCENT_COLUMNS) -> DataFrame:
    """Per table and text column: non-NULL values, values with Portuguese
    accents, values with U+FFFD and the accents seen (by code point).

    The accent alphabet is fixed, so "accents seen" is one boolean aggregate
    per letter, combined map-side; no value lists are collected."""
    letters = sorted(L.PORTUGUESE_ACCENTS)
    parts = []
    for table, cols in columns.items():
        aggs, rows = [], []
        for c in cols:
            v = F.col(c)
            aggs += [
                F.count(v).alias(f"{c}_non_null"),
                F.count_if(v.rlike(ACCENT_CLASS)).alias(f"{c}_with_accents"),
                F.count_if(v.contains(REPLACEMENT_CHAR)).alias(f"{c}_with_replacement"),
                F.array_compact(
                    F.array(*[F.when(F.max(F.coalesce(v.contains(ch), F.lit(False))), F.lit(ch)) for ch in letters])
                ).alias(f"{c}_accents"),
            ]
            figures = ("non_null", "with_accents", "with_replacement", "accents")
            rows.append(F.struct(
                F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                *[F.col(f"{c}_{figure}").alias(figure) for figure in figures],
            ))
        # All columns of a table in one scan.
        parts.append(tables[table].agg(*aggs).select(F.inline(F.array(*rows))))
    return reduce(DataFrame.unionByName, parts)


KEY_COLUMNS = {
    "empresas": "cnpj_basico",
    "simples": "cnpj_basico",
    "estabelecimentos": "cnpj",
    **{name: "codigo" for name in L.CODE_LISTS},
}


def audit_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Duplicate keys, NULL keys and over-wide values per loaded table; only
    rules with at least one violation are reported."""
    parts = []
    for table, df in tables.items():
        key = KEY_COLUMNS.get(table)
        wide = {c: F.count_if(F.length(c) > w) for c, w in L.TEXT_WIDTHS.get(table, {}).items()}
        rules = [("too_wide", c, F.sum(f"_wide_{c}") if key else found) for c, found in wide.items()]
        if key is not None:
            # One scan and one shuffle: wide values are counted per key on the way.
            df = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"), *[n.alias(f"_wide_{c}") for c, n in wide.items()])
            missing = F.col(key).isNull()
            rules += [
                ("duplicate_key", key, F.count_if(~missing & (F.col("_rows") > 1))),
                ("null_key", key, F.sum(F.when(missing, F.col("_rows")))),
            ]
        if rules:
            rows = [
                F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.lit(rule).alias("rule"),
                         F.col(f"{rule}_{c}").alias("violations"))
                for rule, c, _ in rules
            ]
            totals = df.agg(*[n.alias(f"{rule}_{c}") for rule, c, n in rules])
            parts.append(totals.select(F.inline(F.array(*rows))))
    return reduce(DataFrame.unionByName, parts).where(F.col("violations") > 0)
