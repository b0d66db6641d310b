"""Text tables turned into typed ones, with an account of what each column lost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cadastre import layouts as L
from cadastre import sinks
from cadastre.functions.cleaning import clean_money, clean_text, parse_written_date

DATES = {
    "estabelecimentos": L.ESTABELECIMENTOS_DATES,
    "socios": L.SOCIOS_DATES,
    "simples": L.SIMPLES_DATES,
}
AMOUNTS = {"empresas": L.EMPRESAS_MONEY}
REPORT = (
    "table_name string, column_name string, filled bigint, converted bigint, lost bigint, "
    "smallest string, largest string"
)


def retyped_columns(df: DataFrame, name: str) -> dict[str, tuple[Column, Column]]:
    """The text and the typed value of each date and amount column of a registry table.

    Dates are written DD/MM/YYYY. A column that has its type already stands for both.
    """
    rules = {c: parse_written_date for c in DATES.get(name, ())} | {c: clean_money for c in AMOUNTS.get(name, ())}
    types = dict(df.dtypes)
    return {
        c: (clean_text(c), rule(c)) if types[c] == "string" else (F.col(c), F.col(c)) for c, rule in rules.items()
    }


def retype_tables(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each table under `out_dir` with real dates and amounts, and report per column
    how many values were `filled`, `converted` and `lost`, and the `smallest` and `largest`.

    All rows and other columns stay as they are. The figures are gathered while the rows
    are written, so every table is read once. Retyping a written table changes nothing.
    """
    report = []
    for name, df in tables.items():
        columns = retyped_columns(df, name)
        typed = df.select(
            *[columns[c][1].alias(c) if c in columns else F.col(c) for c in df.columns],
            *[columns[c][0].isNotNull().alias(f"_filled_{c}") for c in columns],
        )
        seen = Observation(name)
        figures = []
        for c in columns:
            figures += [
                F.count_if(f"_filled_{c}").alias(f"{c}_filled"),
                F.count(c).alias(f"{c}_converted"),
                F.min(c).cast("string").alias(f"{c}_smallest"),
                F.max(c).cast("string").alias(f"{c}_largest"),
            ]
        sinks.table_refresh(typed.observe(seen, *figures).select(*df.columns), f"{out_dir.rstrip('/')}/{name}")
        for c in columns:
            filled, converted, smallest, largest = (
                seen.get[f"{c}_{figure}"] for figure in ("filled", "converted", "smallest", "largest")
            )
            report.append((name, c, filled, converted, filled - converted, smallest, largest))
    return spark.createDataFrame(report, REPORT)
