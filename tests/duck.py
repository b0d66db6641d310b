"""Results of Spark and of reference SQL in DuckDB as lists of plain rows."""

from __future__ import annotations

import glob
import os

import duckdb


def plain(value):
    return [plain(v) for v in value] if isinstance(value, (list, tuple)) else value


def spark_rows(df):
    return sorted((plain(row) for row in df.collect()), key=repr)


def sql_rows(tables_dir: str, sql: str):
    session = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path).removesuffix(".parquet")
        session.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return sorted((plain(row) for row in session.execute(sql).fetchall()), key=repr)
