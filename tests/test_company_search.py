"""Company search pages and filtered sites over the test tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from cadastre.operators.enrich import first_per_key
from cadastre.plans import loading as LP
from cadastre.plans import registry_queries as Q
from cadastre.sources.registry import Registry


def test_page_keeps_the_order_of_repeated_sites(spark, sf_dir):
    sites = Registry.open(spark, sf_dir).estabelecimentos
    repeated = sites.groupBy("cnpj").count().where("count > 1").orderBy("cnpj").first()["cnpj"]
    before = sites.where(F.col("cnpj") < repeated).count()
    page = before // 50 + 1
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = Q.search_companies(spark, sf_dir, page=page, page_size=50).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    flat = Q.search_establishments(spark, sf_dir, page=page, page_size=50).collect()
    shown = ["cnpj", "matriz_filial", "nome_fantasia", "situacao_cadastral", "data_situacao"]
    assert [[r[c] for c in shown] for r in found] == [[r[c] for c in shown] for r in flat]


def test_filtered_sites_pass_every_filter(spark, sf_dir):
    everything = Registry.open(spark, sf_dir).estabelecimentos
    found = Q.filtered_establishments(spark, sf_dir, uf="sp", situacao_cadastral="2", matriz_filial="1")
    expected = everything.where("uf = 'SP' and situacao_cadastral = '02' and matriz_filial = '1'").count()
    assert 0 < found.count() == expected < everything.count()


def test_company_filters_by_size_and_partner_count(spark, sf_dir):
    tables = Registry.open(spark, sf_dir)
    sized = first_per_key(tables.empresas, "cnpj_basico").where("porte = '05'").select("cnpj_basico")
    alone = tables.socios.select("cnpj_basico").distinct()
    sites = tables.estabelecimentos
    total = Q.search_companies_total(spark, sf_dir, porte="05").first()["total"]
    assert total == sites.join(sized, "cnpj_basico", "left_semi").select("cnpj").distinct().count() > 0
    total = Q.search_companies_total(spark, sf_dir, qtd_socios_max=0).first()["total"]
    assert total == sites.join(alone, "cnpj_basico", "left_anti").select("cnpj").distinct().count() > 0


def test_failed_files_are_reported(spark, sf_dir):
    found = LP.failed_files(spark, sf_dir).collect()
    assert found and all(r.path.endswith(".zip") and r.length > 0 and r.reason for r in found)


def test_filtered_companies_find_their_sites_once(spark, sf_dir):
    found = Q.filtered_companies(spark, sf_dir, uf="SP", simples="S")
    assert not [path for path in found.inputFiles() if "estabelecimentos" in path]
    assert found.count() > 0
