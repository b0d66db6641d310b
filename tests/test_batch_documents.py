"""Documents for requested keys."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from cadastre import layouts as L
from cadastre.operators import enrich
from cadastre.plans import batch_documents as BD
from cadastre.plans import registry_queries as Q
from cadastre.plans.by_company import write_by_company
from cadastre.sources.registry import Registry


def requests(spark, keys):
    return spark.createDataFrame([(k,) for k in keys], "requested string")


def test_each_request_gets_its_document(spark, sf_dir):
    registry = Registry.open(spark, sf_dir)
    partners = registry.socios.groupBy("cnpj_basico").count().where("count > 1")
    key = registry.estabelecimentos.join(partners, "cnpj_basico").orderBy("cnpj").first()["cnpj"]
    masked = f"{key[:2]}.{key[2:5]}.{key[5:8]}/{key[8:12]}-{key[12:]}"
    asked = requests(spark, [key, masked, "00000000000000", "12", None])
    found = {r.requested: r for r in BD.documents_for_keys(registry, asked).collect()}
    assert {k: r.status for k, r in found.items()} == {
        key: "found", masked: "found", "00000000000000": "not_found", "12": "invalid", None: "invalid",
    }
    profile = Q.company_profile(spark, sf_dir, key).first()
    for r in (found[key], found[masked]):
        assert r.estabelecimento.identificacao.cnpj == key
        assert r.estabelecimento.endereco.municipio_desc == profile.municipio_desc
        assert r.empresa.identificacao.razao_social == profile.razao_social
        assert len(r.empresa.socios) == r.empresa.qtd_socios == profile.qtd_socios > 1
    assert found["12"].empresa is None


def test_many_requests_equal_few(spark, sf_dir, monkeypatch):
    registry = Registry.open(spark, sf_dir)
    keys = [r.cnpj for r in registry.estabelecimentos.select("cnpj").orderBy("cnpj").limit(40).collect()]
    listed = BD.documents_for_keys(registry, requests(spark, keys)).collect()
    monkeypatch.setattr(enrich, "LISTED_ROOTS", 1)
    joined = BD.documents_for_keys(registry, requests(spark, keys)).collect()
    assert len(listed) == 40 and sorted(listed, key=repr) == sorted(joined, key=repr)


def test_a_small_batch_reads_few_parts(spark, sf_dir, tmp_path):
    names = write_by_company(spark, sf_dir, str(tmp_path), prefix="asked", parts=16)
    registry = Registry.from_catalog(spark, names, sf_dir)
    key = registry.estabelecimentos.where(F.col("cnpj").isNotNull()).first()["cnpj"]
    plan = BD.documents_for_keys(registry, requests(spark, [key]))._jdf.queryExecution().executedPlan().toString()
    assert "SelectedBucketsCount: 1 out of 16" in plan
    assert "SelectedBucketsCount: 16 out of 16" not in plan


def test_finished_documents_are_not_shuffled(spark, tmp_path, monkeypatch, capsys):
    given = {
        "estabelecimentos": [{"cnpj_basico": str(c), "cnpj_ordem": "1", "cnpj_dv": "10"} for c in (1, 2, 2)],
        "empresas": [{"cnpj_basico": "1", "razao_social": "UM"}],
        "socios": [{"cnpj_basico": "1", "nome_socio": name} for name in ("BIA", "ANA")],
    }
    for name in L.ALL_TABLES:
        fields = L.TABLE_FIELDS[name]
        rows = [tuple(row.get(f) for f in fields) for row in given.get(name, [])]
        table = spark.createDataFrame(rows, ", ".join(f"{f} string" for f in fields))
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    monkeypatch.setattr(enrich, "LISTED_ROOTS", 1)
    keys = ["00000001000110", "00000001000110", "00000001/0001-10", "00000002000110", "00000003000110", "3", "3"]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        documents = BD.documents_for_keys(Registry.open(spark, str(tmp_path)), requests(spark, keys))
        documents.explain("formatted")
        rows = documents.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert moved and not [columns for columns in moved if "empresa#" in columns]
    assert sorted(r.requested for r in rows) == sorted(keys)
    for r in rows:
        partners = r.empresa and [p.identificacao.nome_socio for p in r.empresa.socios]
        assert partners == (["ANA", "BIA"] if r.cnpj == "00000001000110" else None)
        known = r.cnpj in ("00000001000110", "00000002000110")
        assert (r.estabelecimento is not None) == (r.status == "found") == known
