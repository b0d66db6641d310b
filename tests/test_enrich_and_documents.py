"""Joins, labels and nested blocks on small hand-made tables."""

from __future__ import annotations

import datetime as dt

from cadastre.operators import documents as D
from cadastre.operators import enrich as E
from cadastre.sources.registry import Registry

EMP = ("cnpj_basico string, razao_social string, natureza_juridica string, "
       "qualificacao_do_responsavel string, capital_social decimal(20,2), porte string, ente_federativo string")
SOC = ("cnpj_basico string, identificador_socio string, nome_socio string, cnpj_cpf_socio string, "
       "qualificacao_socio string, data_entrada_sociedade date, pais string, representante_legal string, "
       "nome_representante string, qualificacao_representante string, faixa_etaria string")


def test_first_per_key_sorts_nulls_first_and_groups_null_keys(spark):
    emp = spark.createDataFrame([
        ("00000001", "B", None, None, None, None, None),
        ("00000001", None, None, None, None, None, None),
        ("00000001", "A", None, None, None, None, None),
        (None, "X", None, None, None, None, None),
        (None, "W", None, None, None, None, None),
    ], EMP)
    out = {r["cnpj_basico"]: r for r in E.first_per_key(emp, "cnpj_basico", "repeats").collect()}
    assert out["00000001"]["razao_social"] is None
    assert out["00000001"]["repeats"] == 3
    assert out[None]["razao_social"] == "W"


def test_describe_never_multiplies_rows(spark):
    sites = spark.createDataFrame([("0001",), ("0001",), ("9999",), (None,)], "municipio string")
    cities = spark.createDataFrame([("0001", "B"), ("0001", "A")], "codigo string, descricao string")
    out = E.describe(sites, cities, "municipio", "municipio_desc").collect()
    assert len(out) == 4
    assert sorted((r["municipio"] or "", r["municipio_desc"] or "") for r in out) == [
        ("", ""), ("0001", "A"), ("0001", "A"), ("9999", "")]


def test_secondary_labels_keep_order_repeats_and_unknown_codes(spark):
    sites = spark.createDataFrame([("1", "7000000,6000000,7000000,1234567"), ("2", None)],
                                  "cnpj string, cnae_fiscal_secundaria string")
    cnaes = spark.createDataFrame([("6000000", "Seis"), ("7000000", "Sete")], "codigo string, descricao string")
    got = {r["cnpj"]: [tuple(x) for x in r["secundarios"]]
           for r in E.secondary_activity_labels(sites, cnaes).collect()}
    assert got["1"] == [("7000000", "Sete"), ("6000000", "Seis"), ("7000000", "Sete"), ("1234567", None)]
    assert got["2"] == []


def test_nest_partners_places_and_empty_rows(spark):
    emp = spark.createDataFrame([
        ("00000001", "A", None, None, None, None, None),
        ("00000002", "B", None, None, None, None, None),
        ("00000002", "B2", None, None, None, None, None),
    ], EMP)
    d = dt.date(2020, 1, 1)
    soc = spark.createDataFrame([
        ("00000001", "2", "ZOE", None, "49", d, None, None, None, None, "1"),
        ("00000001", "2", "ANA", None, "49", d, None, None, None, None, "1"),
        ("00000001", "2", "ANA", None, "49", d, None, None, None, None, "1"),
        ("00000001", "2", None, None, "49", d, None, None, None, None, "1"),
        ("00000009", "2", "ORPHAN", None, "49", d, None, None, None, None, "1"),
    ], SOC)
    rows = D.nest_partners(emp, soc).collect()
    by_root = {}
    for r in rows:
        by_root.setdefault(r["cnpj_basico"], []).append(r)
    assert "00000009" not in by_root
    first = sorted(by_root["00000001"], key=lambda r: r["posicao"])
    assert [r["posicao"] for r in first] == [1, 2, 3, 4]
    assert [r["nome_socio"] for r in first] == [None, "ANA", "ANA", "ZOE"]
    assert {r["qtd_socios"] for r in first} == {4}
    (empty,) = by_root["00000002"]
    assert empty["posicao"] is None and empty["qtd_socios"] == 0 and empty["nome_socio"] is None


def test_tax_blocks_each_decided_alone(spark):
    sim = spark.createDataFrame([
        ("00000001", "N", None, None, None, None, None),
        ("00000002", None, None, None, "S", dt.date(2020, 1, 1), None),
        ("00000003", None, None, None, None, None, None),
    ], "cnpj_basico string, opcao_simples string, data_opcao_simples date, data_exclusao_simples date, "
       "opcao_mei string, data_opcao_mei date, data_exclusao_mei date")
    out = {r["cnpj_basico"]: r for r in D.tax_regime_blocks(sim).collect()}
    assert out["00000001"]["simples"]["opcao_simples"] == "N" and out["00000001"]["mei"] is None
    assert out["00000002"]["simples"] is None and out["00000002"]["mei"]["opcao_mei"] == "S"
    assert out["00000003"]["simples"] is None and out["00000003"]["mei"] is None


def test_partner_count_counts_rows_not_people(spark):
    roots = spark.createDataFrame([("00000001",), ("00000002",)], "cnpj_basico string")
    d = dt.date(2020, 1, 1)
    soc = spark.createDataFrame([("00000001", "2", "ANA", None, "49", d, None, None, None, None, "1")] * 2, SOC)
    out = {r["cnpj_basico"]: r["qtd_socios"] for r in E.join_partner_count(roots, soc).collect()}
    assert out == {"00000001": 2, "00000002": 0}


def test_ordered_positions_match_row_number_with_a_hot_key(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from cadastre.operators.ranking import ordered_positions

    # One hot key holds most rows, with identical rows and NULLs in the order columns.
    rows = [("HOT", i % 7, None if i % 5 == 0 else f"n{i % 11}") for i in range(3000)]
    rows += [(f"k{i % 40}", i % 3, f"n{i}") for i in range(400)] + [(None, 1, "x"), (None, 0, None)]
    df = spark.createDataFrame(rows, "k string, a int, b string")
    got = ordered_positions(df, "k", ["a", "b"], "pos", count_col="n", partitions=7)
    w = Window.partitionBy("k").orderBy(F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first())
    want = df.withColumn("pos", F.row_number().over(w)).withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("k")))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_secondary_labels_over_many_buckets(spark):
    codes = [f"{i:07d}" for i in range(0, 9_000_000, 13_337)]
    cnaes = spark.createDataFrame([(c, f"d{c}") for c in codes], "codigo string, descricao string")
    text = ",".join(codes[::7] + ["0000001", "99"])
    sites = spark.createDataFrame([("1", text)], "cnpj string, cnae_fiscal_secundaria string")
    (row,) = E.secondary_activity_labels(sites, cnaes).collect()
    want = [(c, f"d{c}") for c in codes[::7]] + [("0000001", None)]
    assert [tuple(x) for x in row["secundarios"]] == want


def test_companies_without_partners_are_found_without_the_partner_rows(spark, sf_dir):
    registry = Registry.open(spark, sf_dir)
    plan = D.nest_partners(registry.empresas, registry.socios)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan and "LeftSemi" not in plan
