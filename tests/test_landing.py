"""Landed dumps: manifest, snapshot choice, archives, encodings and records.

Every file below is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import io
import zipfile

from pyspark.sql import functions as F

from cadastre.operators import audits as A
from cadastre.sources import landing as LD

SCHEMA = "path string, modification_time timestamp, length bigint, content binary"
WHEN = dt.datetime(2026, 12, 13, 8, 30)


def _zip(name: str, data: bytes) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr(name, data)
    return buf.getvalue()


def landed(spark, files):
    return spark.createDataFrame([(p, WHEN, len(c), bytearray(c)) for p, c in files], SCHEMA)


COMPANIES = (
    '"00000001";"ACME;LTDA";"2062";"05";"100,00";"01";""\n'
    "\n"
    '"00000002";"LINE\nBREAK ""Q"" back\\";"2062";"05";"1,00";"01";""\n'
    '"00000003";"SHORT"\n'
    '"00000004";"A";"B";"C";"D";"E";"F";"G"\n'
)
CITIES_LATIN1 = '"0001";"SÃO PAULO"\n"0002";"JOÃO PESSOA"\n'.encode("latin-1")


def sample(spark):
    return landed(spark, [
        ("/landing/2026-12/Empresas0.zip", _zip("K.D61213.EMPRECSV", COMPANIES.encode("utf-8"))),
        ("/landing/2026-12/extracted/F.MUNICCSV", CITIES_LATIN1),
        ("/landing/2026-12/Socios0c.zip", _zip("K.SOCIOCSV", b'"1";"2"\n' * 50)[:-40]),
        ("/landing/2026-12/.~lock.Empresas0.zip#", b"lock"),
        ("/landing/2026-12/Estabelecimentos9.zip", b""),
        ("/landing/2026-11/Empresas0.zip", _zip("K.D61114.EMPRECSV", b'"1";"A";"";"";"";"";""\n')),
        ("/landing/2026-12/notas.txt", b"free text"),
    ])


def test_manifest_rules(spark):
    rows = {r["path"]: r for r in LD.landed_manifest(sample(spark)).collect()}
    assert "/landing/2026-12/.~lock.Empresas0.zip#" not in rows
    assert "/landing/2026-12/Estabelecimentos9.zip" not in rows
    assert rows["/landing/2026-12/extracted/F.MUNICCSV"]["table_name"] == "municipios"
    assert rows["/landing/2026-12/extracted/F.MUNICCSV"]["snapshot"] == "2026-12"
    assert rows["/landing/2026-12/Empresas0.zip"]["kind"] == "zip"
    assert rows["/landing/2026-12/notas.txt"]["table_name"] is None


def test_snapshot_choice(spark):
    df = sample(spark)
    def months(as_of):
        return {r["snapshot"] for r in LD.snapshot_select(df, as_of).collect()}

    assert months("2026-12-31") == {"2026-12"}
    assert months("2027-01-05") == {"2026-12"}
    assert months("2026-11-01") == {"2026-11"}
    assert months("2027-03-01") == set()


def test_records_are_quote_aware_and_decoded(spark):
    parsed = LD.parse_landed(LD.landed_files(sample(spark)))
    recs = LD.record_rows(parsed).where(F.col("path") == "/landing/2026-12/Empresas0.zip").orderBy("record_number")
    rows = recs.collect()
    assert [r["record_number"] for r in rows] == [1, 2, 3, 4]
    assert rows[0]["fields"][1] == "ACME;LTDA"
    assert rows[1]["fields"][1] == 'LINE\nBREAK "Q" back\\'
    assert rows[0]["fields"][6] is None
    assert [r["n_fields"] for r in rows] == [7, 7, 2, 8]
    cities = LD.record_rows(parsed).where(F.col("table_name") == "municipios").collect()
    assert sorted(r["fields"][1] for r in cities) == ["JOÃO PESSOA", "SÃO PAULO"]


def test_sources_report_failed_archives(spark):
    src = {(r["path"], r["member"]): r for r in LD.source_rows(LD.parse_landed(LD.landed_files(sample(spark)), tables=())).collect()}
    failed = src[("/landing/2026-12/Socios0c.zip", None)]
    assert failed["status"] == "failed" and failed["table_name"] is None and failed["bytes"] is None
    ok = src[("/landing/2026-12/Empresas0.zip", "K.D61213.EMPRECSV")]
    assert ok["status"] == "ok" and ok["encoding"] == "utf-8" and ok["bytes"] == len(COMPANIES.encode())
    assert src[("/landing/2026-12/extracted/F.MUNICCSV", None)]["encoding"] == "latin-1"


def test_shape_audits(spark):
    parsed = LD.parse_landed(LD.landed_files(sample(spark)))
    shape = {r["path"]: r for r in A.audit_row_shape(parsed).collect()}
    emp = shape["/landing/2026-12/Empresas0.zip"]
    assert (emp["records"], emp["exact"], emp["too_few"], emp["too_many"]) == (4, 2, 1, 1)
    assert emp["pct_malformed"] == 50.0
    tolerant = {r["path"]: r for r in A.audit_tolerant_width(parsed).collect()}
    assert (tolerant["/landing/2026-12/Empresas0.zip"]["valid"], tolerant["/landing/2026-12/Empresas0.zip"]["invalid"]) == (2, 2)
    bad = A.audit_bad_examples(parsed).where(F.col("path") == "/landing/2026-12/Empresas0.zip").orderBy("record_number").collect()
    assert [(r["record_number"], r["found"]) for r in bad] == [(3, 2), (4, 8)]
    assert bad[0]["preview"] == "00000003;SHORT"
    accents = {r["path"]: r for r in A.csv_encoding_fallback(parsed).collect()}
    assert accents["/landing/2026-12/extracted/F.MUNICCSV"]["accented_chars"] == 2


def test_file_audits_parse_each_file_once(spark, capsys):
    A.audit_row_shape(LD.parse_landed(LD.landed_files(sample(spark)))).explain()
    plan = capsys.readouterr().out
    assert plan.count("MapInArrow") == 1 and "Join" not in plan


def test_parser_keeps_to_the_wanted_tables(spark):
    parsed = LD.parse_landed(LD.landed_files(sample(spark)), tables=("municipios",))
    assert {r["table_name"] for r in LD.record_rows(parsed).collect()} == {"municipios"}


def test_rollup_ranks_files(spark):
    parsed = LD.parse_landed(LD.landed_files(sample(spark)))
    rows = A.audit_rollup(A.audit_row_shape(parsed)).collect()
    total = [r for r in rows if r["table_name"] is None]
    assert len(total) == 1 and total[0]["file_rank"] is None
    emp = sorted((r for r in rows if r["table_name"] == "empresas" and r["source"] is not None),
                 key=lambda r: r["file_rank"])
    assert emp[0]["source"].startswith("/landing/2026-12/Empresas0.zip!") and emp[0]["file_rank"] == 1
