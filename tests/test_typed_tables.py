"""Retyped, replaced and divided tables. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from cadastre import layouts as L
from cadastre import sinks
from cadastre.operators import enrich as E
from cadastre.plans.by_company import division_report, write_by_company
from cadastre.plans.retype import retype_tables
from cadastre.plans.table_jobs import _read_export
from cadastre.sources.registry import Registry


def test_retyping_reports_losses_and_is_repeatable(spark, tmp_path):
    schema = ", ".join(f"{c} string" for c in L.SIMPLES_FIELDS)
    simples = spark.createDataFrame(
        [
            ("1", "S", "01/02/2020", None, "N", " 31/12/1999 ", "00000000"),
            ("1", "S", "01/02/2020", None, "N", "31/02/2020", " "),
            ("2", "x ", "20200201", None, None, "01/01/1850", "\x00"),
        ],
        schema,
    )
    empresas = spark.createDataFrame(
        [("1", "A", None, None, "1500,5", None, None), ("2", "B", None, None, "-1", None, None)],
        ", ".join(f"{c} string" for c in L.EMPRESAS_FIELDS),
    )
    report = retype_tables(spark, {"simples": simples, "empresas": empresas}, str(tmp_path))
    figures = {r.column_name: tuple(r)[2:] for r in report.collect()}
    assert figures == {
        "data_opcao_simples": (3, 2, 1, "2020-02-01", "2020-02-01"),
        "data_exclusao_simples": (0, 0, 0, None, None),
        "data_opcao_mei": (3, 1, 2, "1999-12-31", "1999-12-31"),
        "data_exclusao_mei": (1, 0, 1, None, None),
        "capital_social": (2, 1, 1, "1500.50", "1500.50"),
    }
    written = {name: spark.read.parquet(f"{tmp_path}/{name}") for name in ("simples", "empresas")}
    assert sorted(written["simples"].collect(), key=repr)[0][:3] == ("1", "S", dt.date(2020, 2, 1))
    assert {r.capital_social for r in written["empresas"].collect()} == {Decimal("1500.50"), None}

    before = {name: sorted(df.collect(), key=repr) for name, df in written.items()}
    again = retype_tables(spark, written, str(tmp_path))
    assert {r.column_name: r.lost for r in again.collect()} == dict.fromkeys(figures, 0)
    assert {name: sorted(spark.read.parquet(f"{tmp_path}/{name}").collect(), key=repr) for name in before} == before


def test_plain_readers_see_one_version(spark, tmp_path):
    path = str(tmp_path / "t")

    def values():
        table = spark.read.parquet(path)
        assert table.columns == ["x"]
        return sorted(r.x for r in table.collect())

    for rows in ([1, 2, 2], [3], [4, 5]):
        sinks.table_refresh(spark.createDataFrame([(x,) for x in rows], "x int"), path)
        assert values() == rows
    with pytest.raises(Exception):
        sinks.table_refresh(spark.range(3).selectExpr("cast(raise_error('broken') as int) as x"), path)
    assert values() == [4, 5]
    sinks.table_refresh(spark.read.parquet(path).where("x > 4"), path)
    assert values() == [5]
    sinks.restore_previous(spark, path)
    assert values() == [4, 5]


def test_values_with_carriage_returns_survive_an_export(spark, tmp_path):
    row = {c: "" for c in L.ESTABELECIMENTOS_FIELDS} | {"cnpj_basico": "1", "complemento": "a\rb\r\nc\nd", "email": "\r"}
    rows = [tuple(row.values())] * 4
    path = str(tmp_path / "csv")
    sinks.write_csv(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in row)), path)
    back = _read_export(spark, path).collect()
    assert [(r.cnpj_basico, r.complemento, r.email) for r in back] == [("1", "a\rb\r\nc\nd", "\r")] * 4


def test_joins_by_company_shuffle_nothing(spark, sf_dir, tmp_path):
    names = write_by_company(spark, sf_dir, str(tmp_path), prefix="divided", parts=5)
    report = {r.table_name: tuple(r)[1:] for r in division_report(spark, names).collect()}
    loaded = Registry.from_raw(spark, sf_dir)
    for name in L.LARGE_TABLES:
        table = loaded.table(name)
        companies = table.select("cnpj_basico").distinct().count()
        assert report[name] == (table.count(), companies, 0)
    divided = Registry.from_catalog(spark, names, sf_dir)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = E.join_company(divided.estabelecimentos, divided.empresas, ["razao_social"])
        joined = E.join_partner_count(E.join_tax_options(joined, divided.simples), divided.socios)
        assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
        assert joined.count() == loaded.estabelecimentos.count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
