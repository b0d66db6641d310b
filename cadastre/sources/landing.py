"""Landed dump files: the manifest, snapshot choice, archive expansion,
encoding detection and quote-aware record parsing.

Landed files arrive as a binary file listing (``path``, ``modification_time``,
``length``, ``content``), the shape ``spark.read.format("binaryFile")``
produces. Everything that looks at names runs as native column expressions
over ``path`` and ``length`` only, so the file contents are never read for
it. Archive expansion and record parsing need per-file imperative logic: one
``mapInArrow`` task streams each file (or archive member) through ``zipfile``
and Python's C-implemented ``csv`` reader, emitting records in Arrow batches;
no file is ever held whole as a Python string or passed through the driver.
"""

from __future__ import annotations

import codecs
import csv
import datetime as dt
import io
import sys
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadastre import layouts as L

CHUNK = 1 << 20


# ---------------------------------------------------------------------------
# Names and manifest (native expressions only)
# ---------------------------------------------------------------------------

def file_name(path: str | Column = "path") -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"([^/]*)$", 1)


def table_for_name(name: Column) -> Column:
    """Table routed by the first name token found in the upper-cased name."""
    upper = F.upper(name)
    out = None
    for token, table in L.NAME_TOKENS:
        cond = upper.contains(token)
        out = F.when(cond, F.lit(table)) if out is None else out.when(cond, F.lit(table))
    return out


def snapshot_of(path: str | Column = "path") -> Column:
    """The ``YYYY-MM`` folder directly under ``landing``, else NULL."""
    p = F.col(path) if isinstance(path, str) else path
    s = F.regexp_extract(p, r"(^|/)landing/([0-9]{4}-[0-9]{2})/", 2)
    return F.when(s != "", s)


def landed_files(landed: DataFrame) -> DataFrame:
    """Visible, non-empty landed files with name, snapshot, kind, table and content.

    The content is read only where a later step uses it."""
    name = file_name("path")
    return (
        landed.where(~name.startswith(".") & (F.col("length") > 0))
        .select(
            "path",
            name.alias("file_name"),
            snapshot_of("path").alias("snapshot"),
            F.when(F.lower(name).endswith(".zip"), F.lit("zip")).otherwise(F.lit("plain")).alias("kind"),
            table_for_name(name).alias("table_name"),
            F.col("length").cast("bigint").alias("length"),
            "content",
        )
    )


def landed_manifest(landed: DataFrame) -> DataFrame:
    """Visible, non-empty landed files with name, snapshot, kind and table."""
    return landed_files(landed).drop("content")


def previous_month(month: str) -> str:
    year, mon = int(month[:4]), int(month[5:7])
    year, mon = (year - 1, 12) if mon == 1 else (year, mon - 1)
    return f"{year:04d}-{mon:02d}"


def snapshot_select(landed: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Manifest rows of the month of ``as_of`` if landed, else of the month
    before; empty when neither is landed. Decided by one aggregate over the
    two candidate months, joined back, so the choice never leaves Spark."""
    month = as_of if isinstance(as_of, str) and len(as_of) == 7 else str(as_of)[:7]
    before = previous_month(month)
    manifest = landed_manifest(landed).where(F.col("snapshot").isin(month, before))
    chosen = manifest.agg(
        F.when(F.max(F.col("snapshot") == F.lit(month)), F.lit(month))
        .when(F.max(F.col("snapshot") == F.lit(before)), F.lit(before))
        .alias("snapshot")
    )
    return manifest.join(chosen, "snapshot", "left_semi").select("path", "snapshot")


def newest_snapshot(landed: DataFrame) -> DataFrame:
    """One-row DataFrame holding the newest landed snapshot month."""
    return landed_manifest(landed).agg(F.max("snapshot").alias("snapshot"))


def landing_status(landed: DataFrame) -> DataFrame:
    """Per landed snapshot: archives, extracted files and other files."""
    name = file_name("path")
    visible = landed.select("path").where(~name.startswith("."))
    is_zip = F.lower(name).endswith(".zip")
    extracted = F.col("path").contains("/extracted/")
    return visible.groupBy(snapshot_of("path").alias("snapshot")).agg(
        F.count_if(is_zip).cast("bigint").alias("archives"),
        F.count_if(~is_zip & extracted).cast("bigint").alias("extracted"),
        F.count_if(~is_zip & ~extracted).cast("bigint").alias("other"),
    )


# ---------------------------------------------------------------------------
# Executor-side expansion and parsing
# ---------------------------------------------------------------------------

PARSED_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("utf8_ok", T.BooleanType()),
    T.StructField("cp1252_ok", T.BooleanType()),
    T.StructField("encoding", T.StringType()),
    T.StructField("record_number", T.LongType()),
    T.StructField("n_fields", T.IntegerType()),
    T.StructField("malformed_rank", T.IntegerType()),
    T.StructField("fields", T.ArrayType(T.StringType())),
])

_ARROW_SCHEMA = pa.schema([
    ("path", pa.string()), ("member", pa.string()), ("table_name", pa.string()),
    ("status", pa.string()), ("reason", pa.string()), ("bytes", pa.int64()), ("utf8_ok", pa.bool_()),
    ("cp1252_ok", pa.bool_()), ("encoding", pa.string()), ("record_number", pa.int64()),
    ("n_fields", pa.int32()), ("malformed_rank", pa.int32()), ("fields", pa.list_(pa.string())),
])

_TOKENS = tuple(L.NAME_TOKENS)
_CP1252_HOLES = tuple(bytes([b]) for b in L.CP1252_UNDEFINED)


def _route(name: str) -> str | None:
    upper = name.upper()
    for token, table in _TOKENS:
        if token in upper:
            return table
    return None


def _scan_bytes(open_stream) -> tuple[int, bool, bool]:
    """One streaming pass: byte count, whole-content UTF-8 validity and
    absence of the bytes Windows-1252 leaves undefined. Raises if the
    stream cannot be read to its end (a damaged archive member)."""
    decoder = codecs.getincrementaldecoder("utf-8")()
    utf8_ok, cp1252_ok, total = True, True, 0
    with open_stream() as stream:
        while True:
            chunk = stream.read(CHUNK)
            if not chunk:
                break
            total += len(chunk)
            if utf8_ok:
                try:
                    decoder.decode(chunk, final=False)
                except UnicodeDecodeError:
                    utf8_ok = False
            if cp1252_ok and any(h in chunk for h in _CP1252_HOLES):
                cp1252_ok = False
    if utf8_ok:
        try:
            decoder.decode(b"", final=True)
        except UnicodeDecodeError:
            utf8_ok = False
    return total, utf8_ok, cp1252_ok


def iter_records(stream, encoding: str) -> Iterator[list[str]]:
    """Records of a ``;``-separated, ``"``-quoted dump: quoted separators and
    line breaks are literal, ``""`` is a quote, a backslash is an ordinary
    character; empty lines are not records."""
    csv.field_size_limit(sys.maxsize)
    text = io.TextIOWrapper(stream, encoding=encoding, newline="")
    reader = csv.reader(
        text, delimiter=";", quotechar='"', doublequote=True, escapechar=None,
        strict=False, skipinitialspace=False,
    )
    for row in reader:
        if row:
            yield row


BATCH_ROWS = 8192


def _source_batch(path, member, table, status, total=None, utf8_ok=None, cp_ok=None, encoding=None, reason=None):
    """One source row (record columns NULL)."""
    return pa.RecordBatch.from_pydict({
        "path": [path], "member": [member], "table_name": [table], "status": [status], "reason": [reason],
        "bytes": [total], "utf8_ok": [utf8_ok], "cp1252_ok": [cp_ok], "encoding": [encoding],
        "record_number": [None], "n_fields": [None], "malformed_rank": [None], "fields": [None],
    }, schema=_ARROW_SCHEMA)


def _record_batch(path, member, table, encoding, first, rows, ranks):
    """Consecutive records of one source; the per-source values are repeated
    column-wise, so each record costs one list append while parsing."""
    n = len(rows)
    return pa.RecordBatch.from_pydict({
        "path": [path] * n, "member": [member] * n, "table_name": [table] * n,
        "status": ["ok"] * n, "reason": [None] * n, "bytes": [None] * n, "utf8_ok": [None] * n,
        "cp1252_ok": [None] * n, "encoding": [encoding] * n,
        "record_number": list(range(first, first + n)),
        "n_fields": [len(r) for r in rows],
        "malformed_rank": ranks,
        "fields": [[f if f else None for f in r] for r in rows],
    }, schema=_ARROW_SCHEMA)


def _sources(path: str, kind: str, content: bytes):
    """(member, table_name, bytes, utf8_ok, cp1252_ok, opener) per readable
    source of one landed file; for an archive that fails, the reason as text."""
    if kind != "zip":
        def opener():
            return io.BytesIO(content)
        total, utf8_ok, cp_ok = _scan_bytes(opener)
        return [(None, _route(path.rsplit("/", 1)[-1]), total, utf8_ok, cp_ok, opener)]
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        out = []
        for info in archive.infolist():
            if info.is_dir():
                continue
            opener = (lambda a=archive, i=info: a.open(i))
            total, utf8_ok, cp_ok = _scan_bytes(opener)
            out.append((info.filename, _route(info.filename.rsplit("/", 1)[-1]), total, utf8_ok, cp_ok, opener))
        return out
    except Exception as problem:
        # Damaged data can raise almost anything in the decompressors.
        return f"{type(problem).__name__}: {problem}"


def _parse_batches(batches: Iterator[pa.RecordBatch], tables: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = batch.column("path").to_pylist()
        kinds = batch.column("kind").to_pylist()
        contents = batch.column("content")
        for i, path in enumerate(paths):
            content = contents[i].as_py()
            sources = _sources(path, kinds[i], content)
            if isinstance(sources, str):
                yield _source_batch(path, None, None, "failed", reason=sources)
                continue
            for member, table, total, utf8_ok, cp_ok, opener in sources:
                encoding = "utf-8" if utf8_ok else "latin-1"
                yield _source_batch(path, member, table, "ok", total, utf8_ok, cp_ok, encoding)
                if table not in tables:
                    continue
                width = L.TABLE_WIDTHS.get(table)
                with opener() as stream:
                    rows, ranks, first, malformed = [], [], 1, 0
                    for fields in iter_records(stream, encoding):
                        rows.append(fields)
                        if len(fields) != width:
                            malformed += 1
                            ranks.append(malformed)
                        else:
                            ranks.append(None)
                        if len(rows) >= BATCH_ROWS:
                            yield _record_batch(path, member, table, encoding, first, rows, ranks)
                            first += len(rows)
                            rows, ranks = [], []
                    if rows:
                        yield _record_batch(path, member, table, encoding, first, rows, ranks)
            del content


def parse_landed(files: DataFrame, tables: tuple[str, ...] = L.ALL_TABLES) -> DataFrame:
    """Expand every file of ``landed_files`` and parse the records of ``tables``.

    Returns one *source row* per readable file or archive member (record
    columns NULL; ``status`` ok, with byte count, UTF-8 and Windows-1252
    checks and the chosen encoding), one failed row per unreadable archive
    with its ``reason`` (``member``, ``table_name`` and ``bytes`` NULL), and one *record row* per
    logical record of each source routed to one of the tables (``record_number`` from 1, ``fields`` with empty
    fields as NULL, ``malformed_rank`` the record's place among the source's
    records whose field count differs from the layout, else NULL). A source
    is read in order by one task anyway, so numbering there costs nothing and
    needs no window over a file's records later. Files are spread over tasks by a hash of their path.
    """
    spread = files.select("path", "kind", "content").repartition(F.col("path"))
    return spread.mapInArrow(lambda it: _parse_batches(it, tables), PARSED_SCHEMA)


def source_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("record_number").isNull())


def record_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("record_number").isNotNull())


def source_label() -> Column:
    """``path``, plus ``!`` and the member name for archive members."""
    return F.when(F.col("member").isNull(), F.col("path")).otherwise(
        F.concat(F.col("path"), F.lit("!"), F.col("member"))
    )


def positional(records: DataFrame, table: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Records of ``table`` as its raw all-string layout: short records padded
    with NULL, extra fields dropped."""
    names = L.TABLE_FIELDS[table]
    cols = [F.get(F.col("fields"), i).alias(n) for i, n in enumerate(names)]
    return records.where(F.col("table_name") == table).select(*keep, *cols)
