"""Filters, paging and summaries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cadastre.operators import search as S


def test_parameter_validation():
    assert S.normalize_cnpj("12.345.678/0001-99") == "12345678000199"
    with pytest.raises(ValueError):
        S.normalize_cnpj("123")
    assert S.normalize_root("412337") == "00412337"
    with pytest.raises(ValueError):
        S.normalize_root("123456789")
    with pytest.raises(ValueError):
        S.normalize_cnae("62023")
    assert S.normalize_cnae("6202-3/00") == "6202300"
    assert S.normalize_uf("sp ") == "SP"
    with pytest.raises(ValueError):
        S.normalize_matriz_filial("3")
    with pytest.raises(ValueError):
        S.normalize_page(1, 1001)
    with pytest.raises(ValueError):
        S.normalize_page(0, 10)
    assert S.SiteFilters(situacao_cadastral="2").normalized().situacao_cadastral == "02"


def test_pages_are_disjoint_and_cover_everything(spark):
    df = spark.range(0, 57).select(F.format_string("%014d", "id").alias("cnpj"), (F.col("id") % 3).alias("x"))
    seen = []
    for page in range(1, 8):
        seen += [r["cnpj"] for r in S.paginate(df, page, 10).collect()]
    assert seen == sorted(seen) and len(seen) == 57 and len(set(seen)) == 57


def test_page_summary(spark):
    df = spark.range(0, 12345).select(F.col("id").cast("string").alias("cnpj"))
    r = S.page_summary(df, 124, 100).first()
    assert (r["total"], r["total_pages"], r["rows_on_page"]) == (12345, 124, 45)
    r = S.page_summary(df.limit(0), 1, 100).first()
    assert (r["total"], r["total_pages"], r["rows_on_page"]) == (0, 0, 0)
    r = S.page_summary(df.limit(100), 2, 100).first()
    assert (r["total_pages"], r["rows_on_page"]) == (1, 0)


def test_cnae_secondary_tokens_are_not_trimmed(spark):
    df = spark.createDataFrame([
        ("1", "0000000", "6202300,1"), ("2", "0000000", " 6202300"), ("3", "0000000", "16202300"),
        ("4", "6202300", None), ("5", "0000000", "1,6202300"),
    ], "cnpj string, cnae_fiscal string, cnae_fiscal_secundaria string")
    got = sorted(r["cnpj"] for r in df.where(S.cnae_filter("6202300", True)).collect())
    assert got == ["1", "4", "5"]


def test_text_filter_is_literal(spark):
    df = spark.createDataFrame([("1", "50% OFF"), ("2", "500 OFF"), ("3", None)], "cnpj string, nome_fantasia string")
    assert [r["cnpj"] for r in df.where(S.text_filter("0%")).collect()] == ["1"]


def test_terms_filter_ignores_case_not_accents(spark):
    df = spark.createDataFrame([("COMÉRCIO LTDA", None), ("comercio", "X LTDA"), (None, None)], "a string, b string")
    assert df.where(S.terms_filter("comércio ltda", ["a", "b"])).count() == 1
    assert df.where(S.terms_filter("comercio ltda", ["a", "b"])).count() == 1


def test_deep_pages_match_top_k(spark):
    df = spark.range(0, 503).select(
        F.format_string("%014d", (F.col("id") * 7919) % 503).alias("cnpj"), (F.col("id") % 4).alias("x"))
    df = df.unionByName(df.limit(20))
    for page in (1, 3, 6, 26):
        shallow = [tuple(r) for r in S.paginate(df, page, 20).collect()]
        deep = [tuple(r) for r in S.range_page(df, S.order_columns(df), 20 * (page - 1), 20).collect()]
        assert deep == shallow
    assert S.range_page(df, S.order_columns(df), 780, 20).count() == 0
