"""Cleaning rules on hand-made raw values, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cadastre.operators.loads import load_empresas, load_simples, load_socios
from cadastre.functions.cleaning import clean_text, split_code_list


def _one_col(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_text_rule(spark):
    df = _one_col(spark, ["  a\x00b\t", "\t  ", "", None, "x  y", "Ação "])
    got = [r[0] for r in df.select(clean_text("v")).collect()]
    assert got == ["ab", None, None, None, "x  y", "Ação"]


def test_company_load_codes_and_money(spark):
    rows = [
        ("412337", " ACME\x00 LTDA ", "2062", "5", "1500,00", "1", None),
        ("00000001", "B", "2062", "05", "0,00", "03", ""),
        ("2", "C", "1", "49", "-1", "05", " "),
        ("3", "D", None, None, "1.000,50", None, None),
        ("4", "E", None, None, "12,5,0", None, None),
        ("5", "F", None, None, "abc", None, None),
        ("6", "G", None, None, "1000.50", None, None),
        ("7", "H", None, None, "12,345", None, None),
        ("8", "I", None, None, "1234567890123456789012", None, None),
    ]
    raw = spark.createDataFrame(rows, "cnpj_basico string, razao_social string, natureza_juridica string, "
                                "qualificacao_do_responsavel string, capital_social string, porte string, "
                                "ente_federativo string")
    out = {r["razao_social"]: r for r in load_empresas(raw).collect()}
    assert out["ACME LTDA"]["cnpj_basico"] == "00412337"
    assert out["ACME LTDA"]["capital_social"] == Decimal("1500.00")
    assert out["ACME LTDA"]["qualificacao_do_responsavel"] == "05"
    assert out["ACME LTDA"]["porte"] == "01"
    assert out["B"]["capital_social"] == Decimal("0.00")
    assert out["B"]["ente_federativo"] is None
    assert out["C"]["capital_social"] is None
    assert out["D"]["capital_social"] is None
    assert out["E"]["capital_social"] is None
    assert out["F"]["capital_social"] is None
    assert out["G"]["capital_social"] == Decimal("1000.50")
    assert out["H"]["capital_social"] == Decimal("12.35")
    assert out["I"]["capital_social"] is None


def test_date_rule(spark):
    values = ["20230601", "2023-06-01", "00000000", "0", "20230230", "18991231", "21010101",
              "2023-6-1", "20230601 BC", " 20230601 ", None, "21001231", "19000101"]
    raw = spark.createDataFrame(
        [("1", "S", v, None, "N", None, None) for v in values],
        "cnpj_basico string, opcao_simples string, data_opcao_simples string, data_exclusao_simples string, "
        "opcao_mei string, data_opcao_mei string, data_exclusao_mei string",
    )
    got = [r["data_opcao_simples"] for r in load_simples(raw).collect()]
    d = dt.date
    assert got == [d(2023, 6, 1), d(2023, 6, 1), None, None, None, None, None, None, None,
                   d(2023, 6, 1), None, d(2100, 12, 31), d(1900, 1, 1)]


def test_partner_codes_keep_masks_and_cut_width(spark):
    raw = spark.createDataFrame(
        [("1", "2", "ANA", "***123456**", "49", "20200101", None, "***000000**", None, "0", "10"),
         ("1", "2", "ANA", "***123456**", "49", "20200101", None, "S", None, "0", "A")],
        "cnpj_basico string, identificador_socio string, nome_socio string, cnpj_cpf_socio string, "
        "qualificacao_socio string, data_entrada_sociedade string, pais string, representante_legal string, "
        "nome_representante string, qualificacao_representante string, faixa_etaria string",
    )
    rows = load_socios(raw).collect()
    assert len(rows) == 2
    assert [r["faixa_etaria"] for r in rows] == ["1", "A"]
    assert rows[0]["representante_legal"] == "***000000**"
    assert rows[1]["representante_legal"] == "S"
    assert rows[0]["qualificacao_representante"] == "00"


def test_secondary_code_list(spark):
    df = _one_col(spark, ["6202300, 6203100,12,,6202300", None, "", " 1234567 ,x"])
    got = [r[0] for r in df.select(split_code_list("v")).collect()]
    assert got == [["6202300", "6203100", "6202300"], [], [], ["1234567"]]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab 0\t\x00çÃ,; ")), max_size=8), min_size=1, max_size=5))
def test_cleaning_is_idempotent(spark, values):
    df = _one_col(spark, values)
    once = df.select(clean_text("v").alias("v"))
    twice = once.select(clean_text("v").alias("v"))
    assert once.collect() == twice.collect()


def test_load_keeps_every_row(spark):
    raw = spark.createDataFrame([("1", "X", None, None, None, None, None)] * 3,
                                "cnpj_basico string, razao_social string, natureza_juridica string, "
                                "qualificacao_do_responsavel string, capital_social string, porte string, "
                                "ente_federativo string")
    assert load_empresas(raw).count() == 3
    assert load_empresas(raw).where(F.col("cnpj_basico") == "00000001").count() == 3
