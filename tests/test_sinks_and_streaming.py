"""Whole-table refresh, CSV round trip and restartable stream ingest.

Rows and files below are made up for the test.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import gzip
import io
import os
import tempfile
import zipfile

from cadastre import layouts as L
from cadastre import sinks
from cadastre.operators.loads import load_estabelecimentos
from cadastre.plans.table_jobs import normalized_rows, retype_columns, _read_export
from cadastre.streaming import ingest as ST

EST_SCHEMA = ", ".join(f"{c} string" for c in L.ESTABELECIMENTOS_FIELDS)


def _site(**over):
    row = {c: None for c in L.ESTABELECIMENTOS_FIELDS}
    row.update(cnpj_basico="1", cnpj_ordem="1", cnpj_dv="1", matriz_filial="1")
    row.update(over)
    return tuple(row[c] for c in L.ESTABELECIMENTOS_FIELDS)


def test_refresh_replaces_whole_table(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="refresh-"), "t")
    sinks.table_refresh(spark.createDataFrame([(1,), (2,), (2,)], "x int"), path)
    assert sorted(r.x for r in sinks.read_current(spark, path).collect()) == [1, 2, 2]
    sinks.table_refresh(spark.createDataFrame([(3,)], "x int"), path)
    assert [r.x for r in sinks.read_current(spark, path).collect()] == [3]
    os.makedirs(os.path.join(path, "version=999999999999999-failed"))
    assert [r.x for r in sinks.read_current(spark, path).collect()] == [3]


def test_csv_export_round_trip_equals_load(spark):
    raw = spark.createDataFrame([
        _site(nome_fantasia=' "Q" ;x ', complemento="line\nbreak\\", data_inicio="20230601"),
        _site(nome_fantasia="\t ", data_situacao="00000000", data_situacao_especial="2023-06-01"),
        _site(nome_fantasia="A\x00B", cnae_fiscal_secundaria="1,2,", uf="sp", municipio="1"),
        _site(),
        _site(),
    ], EST_SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    sinks.write_csv(normalized_rows(raw), path)
    back = retype_columns(_read_export(spark, path), L.ESTABELECIMENTOS_DATES, L.ESTABELECIMENTOS_CODES)
    expected = load_estabelecimentos(raw).drop("cnpj")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)


def _zip(name, data):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr(name, data)
    return buf.getvalue()


def test_stream_ingest_survives_restart(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(base, "landing")
    when = dt.datetime(2026, 12, 13)
    files = [
        ("/landing/2026-12/Empresas0.zip", _zip("X.EMPRECSV", b'"1";"A";"";"";"";"";""\n"2";"B"\n')),
        ("/landing/2026-12/F.MOTICSV", b'"1";"MOTIVO"\n'),
        ("/landing/2026-12/.hidden", b"x"),
        ("/landing/2026-12/Socios0c.zip", b"PK\x03\x04broken"),
    ]
    schema = "path string, modification_time timestamp, length bigint, content binary"
    for i, (p, c) in enumerate(files):
        spark.createDataFrame([(p, when, len(c), bytearray(c))], schema).write.parquet(f"{landing}/part{i}")
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "ckpt")

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1) \
            .option("recursiveFileLookup", "true").parquet(landing)
        ST.start_ingest(spark, stream, out, ckpt).awaitTermination()

    run()
    first = sorted(map(tuple, ST.ingest_status(spark, out).collect()), key=repr)
    run()
    second = sorted(map(tuple, ST.ingest_status(spark, out).collect()), key=repr)
    assert first == second
    status = {r[0]: r for r in first}
    assert status["/landing/2026-12/Empresas0.zip"][2:] == ("loaded", 2)
    assert status["/landing/2026-12/.hidden"][1:3] == (None, "ignored")
    assert status["/landing/2026-12/Socios0c.zip"][2] == "failed"
    assert ST.ingested_table(spark, out, "2026-12", "empresas").count() == 2


def test_queries_read_typed_tables_like_raw_ones(spark, sf_dir):
    from cadastre.plans import registry_queries as Q
    from cadastre.plans.table_jobs import write_typed

    typed_dir = tempfile.mkdtemp(prefix="typed-")
    for name in L.ALL_TABLES:
        write_typed(spark, sf_dir, name, out_dir=typed_dir)
    raw = sorted(map(tuple, Q.active_head_offices_sp_simples(spark, sf_dir).collect()))
    typed_df = Q.active_head_offices_sp_simples(spark, typed_dir)
    assert sorted(map(tuple, typed_df.collect())) == raw
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        typed_df.explain("formatted")
    assert "EqualTo(uf,SP)" in buf.getvalue()


def test_json_is_compressed_and_keeps_nulls(spark, tmp_path):
    sinks.write_json(spark.createDataFrame([("1", None)], "cnpj string, empresa string").coalesce(1), str(tmp_path / "documents"))
    (part,) = [gzip.decompress(path.read_bytes()) for path in (tmp_path / "documents").glob("part-*.json.gz")]
    assert part == b'{"cnpj":"1","empresa":null}\n'
