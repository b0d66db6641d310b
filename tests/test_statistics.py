"""Figures of the whole registry against SQL, and facets against single searches."""

from __future__ import annotations

import random

import pytest

from cadastre.operators.groups import corporate_groups
from cadastre.plans import table_jobs as TJ


def test_references_are_checked_in_one_scan_per_table(spark, sf_dir):
    plan = TJ.audit_references(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 10


def test_groups_of_a_chain_a_ring_and_a_hub(spark):
    chain = [(f"{i:08d}", f"{i + 1:08d}000100") for i in range(100, 160)]
    ring = [(f"{200 + i:08d}", f"{200 + (i + 1) % 7:08d}000191") for i in range(7)]
    hub = [(f"{i:08d}", "99.999.999/0001-00") for i in range(300, 340)]
    others = [("00000001", "***123456**"), (None, "00000001000100"), ("00000002", "00000002000100"), ("00000003", None)]
    rows = (chain + ring + hub + others) * 2
    socios = spark.createDataFrame(rows, "cnpj_basico string, cnpj_cpf_socio string")
    found = {r.cnpj_basico: tuple(r)[1:] for r in corporate_groups(socios).collect()}
    assert len(found) == 61 + 7 + 41
    assert found["00000160"] == ("00000100", 61, 0, 1)
    assert found["00000203"] == ("00000200", 7, 1, 1)
    assert found["99999999"] == ("00000300", 41, 0, 40)


def _trigrams(name):
    words = "".join(c if c.isalnum() else " " for c in name.lower()).split()
    return {f"  {w} "[i : i + 3] for w in words for i in range(len(w) + 1)}
