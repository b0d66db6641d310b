"""Cleaning rules of the registry, as Spark column expressions.

Text: remove every NUL, strip leading and trailing Unicode white space (tabs
included), and turn a blank value into NULL. Codes: the text rule, then pad
with zeros on the left and keep the leftmost ``n`` characters. Dates: exactly
``YYYYMMDD`` or ``YYYY-MM-DD`` naming a real day in 1900-2100, else NULL.
Money: a decimal comma or point, no sign, rounded half up to two places.

Each rule also exists as a DuckDB SQL template (``*_sql``) so tests can state
the expected rows independently of Spark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters, spelled out so Java and RE2 agree.
WHITE_SPACE_CLASS = (
    r"\t\n\x{0b}\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)
_EDGE_SPACE = f"^[{WHITE_SPACE_CLASS}]+|[{WHITE_SPACE_CLASS}]+$"
# The same characters as a plain string, for ``btrim``.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\f\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_COMPACT_DATE = r"^[0-9]{8}$"
_WRITTEN_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
_AMOUNT = r"^([0-9]+[.]?[0-9]*|[.][0-9]+)$"
MONEY_TYPE = "decimal(20,2)"


def sql_string(value: str) -> str:
    """A Spark SQL string literal; non-ASCII and control characters as
    ``\\uXXXX`` escapes."""
    out = []
    for ch in value:
        if ch in "'\\":
            out.append("\\" + ch)
        elif 32 <= ord(ch) < 127:
            out.append(ch)
        else:
            out.append("\\u%04x" % ord(ch))
    return "'" + "".join(out) + "'"


WHITE_SPACE_LITERAL = sql_string(WHITE_SPACE_CHARS)


# Spark SQL forms of the rules, for ``selectExpr``: a whole table is cleaned
# in a few calls instead of one call per function per column.
def text_expr(e: str) -> str:
    return f"nullif(btrim(replace({e}, chr(0), ''), {WHITE_SPACE_LITERAL}), '')"


def code_expr(e: str, width: int) -> str:
    return f"lpad({e}, {width}, '0')"


def date_text_expr(e: str) -> str:
    return (
        f"CASE WHEN {e} RLIKE '{_COMPACT_DATE}' THEN try_to_date({e}, 'yyyyMMdd') "
        f"WHEN {e} RLIKE '{_ISO_DATE}' THEN try_to_date({e}, 'yyyy-MM-dd') END"
    )


def date_range_expr(e: str) -> str:
    return f"CASE WHEN year({e}) BETWEEN 1900 AND 2100 THEN {e} END"


def money_text_expr(e: str) -> str:
    p = f"replace({e}, ',', '.')"
    return f"CASE WHEN {p} RLIKE '{_AMOUNT}' THEN try_cast({p} AS {MONEY_TYPE}) END"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column, max_len: int | None = None) -> Column:
    """NULs removed, outer white space stripped, blank to NULL; optional cut."""
    s = F.replace(_col(c), F.lit("\x00"), F.lit(""))
    s = F.btrim(s, F.lit(WHITE_SPACE_CHARS))
    if max_len is not None:
        s = F.left(s, F.lit(max_len))
    return F.when(s != "", s)


def clean_code(c: str | Column, width: int) -> Column:
    """Text rule, then zero-padded on the left and cut to ``width``."""
    return F.lpad(clean_text(c), width, "0")


def parse_date_text(s: Column) -> Column:
    """Already-cleaned text in exactly ``YYYYMMDD`` or ``YYYY-MM-DD`` naming a
    real day to a date, else NULL (no range check)."""
    return (
        F.when(s.rlike(_COMPACT_DATE), F.try_to_date(s, "yyyyMMdd"))
        .when(s.rlike(_ISO_DATE), F.try_to_date(s, "yyyy-MM-dd"))
    )


def date_in_range(d: Column) -> Column:
    """The date when its year is within 1900-2100, else NULL."""
    return F.when(F.year(d).between(1900, 2100), d)


def clean_date(c: str | Column) -> Column:
    """``YYYYMMDD`` or ``YYYY-MM-DD`` naming a real day in 1900-2100."""
    return date_in_range(parse_date_text(clean_text(c)))


def parse_written_date(c: str | Column) -> Column:
    """``DD/MM/YYYY``, as exports write dates, naming a real day in 1900-2100."""
    s = clean_text(c)
    return date_in_range(F.when(s.rlike(_WRITTEN_DATE), F.try_to_date(s, "dd/MM/yyyy")))


def parse_money_text(s: Column) -> Column:
    """Already-cleaned text with a decimal comma or point to
    ``decimal(20,2)``; signs, grouping and junk give NULL."""
    p = F.replace(s, F.lit(","), F.lit("."))
    return F.when(p.rlike(_AMOUNT), p.try_cast(MONEY_TYPE))


def clean_money(c: str | Column) -> Column:
    """Decimal comma or point to ``decimal(20,2)``; signs and junk give NULL."""
    return parse_money_text(clean_text(c))


def compose_cnpj(basico: Column, ordem: Column, dv: Column) -> Column:
    """The 14-digit site key; NULL when any part is NULL."""
    return F.concat(basico, ordem, dv)


def digits_only(c: str | Column) -> Column:
    """Keep only the digits 0-9 (removes masks such as ``12.345.678/0001-99``)."""
    return F.regexp_replace(_col(c), "[^0-9]", "")


def format_date(c: str | Column) -> Column:
    """Render a date as ``DD/MM/YYYY``; NULL stays NULL."""
    return F.date_format(_col(c), "dd/MM/yyyy")


def split_code_list(c: str | Column, width: int = 7) -> Column:
    """Comma list to an ordered array of trimmed tokens of exactly ``width``
    characters, repeats kept; NULL or empty text gives an empty array."""
    tokens = F.transform(
        F.split(F.coalesce(_col(c), F.lit("")), ","),
        lambda t: F.btrim(t, F.lit(WHITE_SPACE_CHARS)),
    )
    return F.filter(tokens, lambda t: F.length(t) == width)


# ---------------------------------------------------------------------------
# DuckDB SQL templates of the same rules, for reference queries in tests.
# ---------------------------------------------------------------------------

def clean_text_sql(expr: str) -> str:
    s = (
        f"regexp_replace(replace({expr}, chr(0), ''), "
        f"'{_EDGE_SPACE}', '', 'g')"
    )
    return f"nullif({s}, '')"


def clean_code_sql(expr: str, width: int) -> str:
    return f"lpad({clean_text_sql(expr)}, {width}, '0')"


def clean_date_sql(expr: str) -> str:
    s = clean_text_sql(expr)
    d = (
        f"(CASE WHEN regexp_full_match({s}, '[0-9]{{8}}') "
        f"THEN try_strptime({s}, '%Y%m%d')::DATE "
        f"WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN try_strptime({s}, '%Y-%m-%d')::DATE END)"
    )
    return f"(CASE WHEN year({d}) BETWEEN 1900 AND 2100 THEN {d} END)"


def clean_money_sql(expr: str) -> str:
    s = f"replace({clean_text_sql(expr)}, ',', '.')"
    return (
        f"(CASE WHEN regexp_full_match({s}, '([0-9]+[.]?[0-9]*|[.][0-9]+)') "
        f"THEN TRY_CAST({s} AS DECIMAL(20,2)) END)"
    )


def format_date_sql(expr: str) -> str:
    return f"strftime({expr}, '%d/%m/%Y')"
