"""Filters, paging and counts for site and company searches.

A filter value is validated and normalized on the driver (it is a request
parameter, not data) and becomes a native ``Column`` predicate, so Catalyst
pushes it into the Parquet scan of a typed table. A malformed value raises
``ValueError``: it never silently widens the result.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from decimal import Decimal, InvalidOperation

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastre import layouts as L
from cadastre.functions.cleaning import format_date
from cadastre.session import work_dir

SITE_COLUMNS = ("cnpj",) + L.ESTABELECIMENTOS_FIELDS

PORTE_CODES = ("00", "01", "03", "05")


# ---------------------------------------------------------------------------
# Parameter normalization
# ---------------------------------------------------------------------------

def digits(value: str) -> str:
    return re.sub(r"[^0-9]", "", str(value))


def normalize_cnpj(value: str) -> str:
    """Digits of a masked or plain site key; exactly 14 are required."""
    d = digits(value)
    if len(d) != 14:
        raise ValueError(f"a site key needs 14 digits, got {value!r}")
    return d


def normalize_root(value: str) -> str:
    """Digits of a company root, left-padded to 8; 1 to 8 digits required."""
    d = digits(value)
    if not d or len(d) > 8:
        raise ValueError(f"a company root needs 1 to 8 digits, got {value!r}")
    return d.rjust(8, "0")


def normalize_code(value: str, width: int, name: str) -> str:
    """First ``width`` characters, left-padded with zeros to ``width``."""
    s = str(value).strip()
    if not s:
        raise ValueError(f"empty value for {name}")
    return s[:width].rjust(width, "0")


def normalize_uf(value: str) -> str:
    s = str(value).strip().upper()[:2]
    if len(s) != 2:
        raise ValueError(f"a state needs 2 letters, got {value!r}")
    return s


def normalize_cnae(value: str) -> str:
    """Digits of an activity code cut to 7; fewer than 7 is an error."""
    d = digits(value)[:7]
    if len(d) != 7:
        raise ValueError(f"an activity code needs 7 digits, got {value!r}")
    return d


def normalize_matriz_filial(value: str) -> str:
    s = str(value).strip()[:1]
    if s not in ("1", "2"):
        raise ValueError(f"matriz_filial must be 1 or 2, got {value!r}")
    return s


def normalize_flag(value: str, name: str) -> str:
    s = str(value).strip()
    if s not in ("S", "N"):
        raise ValueError(f"{name} must be S or N, got {value!r}")
    return s


def normalize_amount(value, name: str) -> Decimal:
    try:
        amount = Decimal(str(value).replace(",", "."))
    except InvalidOperation as exc:
        raise ValueError(f"{name} must be a number, got {value!r}") from exc
    if not amount.is_finite():
        raise ValueError(f"{name} must be finite, got {value!r}")
    return amount


def normalize_count(value, name: str) -> int:
    if isinstance(value, bool) or int(value) != value or int(value) < 0:
        raise ValueError(f"{name} must be a whole number >= 0, got {value!r}")
    return int(value)


def normalize_page(page: int, page_size: int) -> tuple[int, int]:
    if int(page) != page or page < 1:
        raise ValueError(f"page starts at 1, got {page!r}")
    if int(page_size) != page_size or not 1 <= page_size <= L.MAX_PAGE_SIZE:
        raise ValueError(f"page_size must be 1 to {L.MAX_PAGE_SIZE}, got {page_size!r}")
    return int(page), int(page_size)


# ---------------------------------------------------------------------------
# Site filters
# ---------------------------------------------------------------------------

@dataclass(frozen=True)
class SiteFilters:
    """The site-table filters of a site search; None means no filter."""

    cnpj: str | None = None
    uf: str | None = None
    municipio: str | None = None
    cnae_fiscal: str | None = None
    situacao_cadastral: str | None = None
    matriz_filial: str | None = None
    q: str | None = None

    def normalized(self) -> "SiteFilters":
        return SiteFilters(
            cnpj=None if self.cnpj is None else normalize_cnpj(self.cnpj),
            uf=None if self.uf is None else normalize_uf(self.uf),
            municipio=None if self.municipio is None else normalize_code(self.municipio, 4, "municipio"),
            cnae_fiscal=None if self.cnae_fiscal is None else normalize_code(self.cnae_fiscal, 7, "cnae_fiscal"),
            situacao_cadastral=None if self.situacao_cadastral is None
            else normalize_code(self.situacao_cadastral, 2, "situacao_cadastral"),
            matriz_filial=None if self.matriz_filial is None
            else normalize_matriz_filial(self.matriz_filial),
            q=self.q,
        )

    def predicate(self) -> Column:
        """AND of the given filters; ``lit(True)`` when none is given."""
        f = self.normalized()
        preds = []
        for name in ("cnpj", "uf", "municipio", "cnae_fiscal", "situacao_cadastral", "matriz_filial"):
            value = getattr(f, name)
            if value is not None:
                preds.append(F.col(name) == F.lit(value))
        if f.q is not None:
            preds.append(text_filter(f.q))
        return and_all(preds)


def and_all(preds: list[Column]) -> Column:
    out = F.lit(True)
    for p in preds:
        out = out & p
    return out


def text_filter(q: str) -> Column:
    """Case-sensitive literal substring of the trade name or the key."""
    return F.col("nome_fantasia").contains(F.lit(q)) | F.col("cnpj").contains(F.lit(q))


def cnae_filter(code: str, secondary: bool = False) -> Column:
    """Main activity equal to ``code``, or, with ``secondary``, any untrimmed
    token of the comma list equal to it."""
    main = F.col("cnae_fiscal") == F.lit(code)
    if not secondary:
        return main
    in_list = F.array_contains(
        F.split(F.coalesce(F.col("cnae_fiscal_secundaria"), F.lit("")), ","), F.lit(code)
    )
    return main | in_list


def terms_filter(q: str, cols: list[str]) -> Column:
    """Every white-space separated term of ``q``, lower-cased, is a substring
    of some lower-cased column."""
    terms = q.split()
    preds = []
    for term in terms:
        hit = None
        for c in cols:
            p = F.coalesce(F.lower(F.col(c)).contains(F.lit(term.lower())), F.lit(False))
            hit = p if hit is None else (hit | p)
        preds.append(hit)
    return and_all(preds)


# ---------------------------------------------------------------------------
# Ordering, paging and summaries
# ---------------------------------------------------------------------------

def order_columns(df: DataFrame, first: str = "cnpj") -> list[Column]:
    """``first`` ascending, then every other column, NULLs first. Columns of
    types Spark cannot order (maps) are skipped."""
    rest = [c for c in df.columns if c != first and not c.startswith("_")]
    return [F.col(first).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in rest]


def paginate(df: DataFrame, page: int = 1, page_size: int = L.DEFAULT_PAGE_SIZE,
             order: list[Column] | None = None) -> DataFrame:
    """Rows ``(page-1)*page_size+1`` onward, at most ``page_size``, in
    ``order`` (default: key then all columns).

    A page is a top-k (``TakeOrderedAndProject``): each task keeps
    ``page*page_size`` rows and no full sort happens. To read far into a
    result, call ``range_page``, which bounds the rows of a task."""
    page, page_size = normalize_page(page, page_size)
    order = order if order is not None else order_columns(df)
    offset = (page - 1) * page_size
    ordered = df.orderBy(*order)
    if offset:
        ordered = ordered.offset(offset)
    return ordered.limit(page_size)


_PARTITION_BITS = 33


def range_page(df: DataFrame, order: list[Column], offset: int, size: int) -> DataFrame:
    """Rows ``offset`` to ``offset + size - 1`` of ``df`` sorted by ``order``.

    The rows are range-partitioned by the order and sorted within each
    partition; one small aggregate counts the rows of each partition (one
    value per partition reaches the driver), which fixes the global position
    of every partition's first row. The page is then a filter on positions,
    so memory per task stays bounded however deep the page is."""
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = df.columns
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    numbered = ranged.withColumn("_id", F.monotonically_increasing_id()).withColumn(
        "_part", F.shiftright(F.col("_id"), _PARTITION_BITS)
    )
    # The sizes and the page must see the same numbering: checkpoint it once
    # to the shared checkpoint folder.
    work_dir(spark)
    numbered = numbered.checkpoint(eager=True)
    sizes = sorted((r["_part"], r["count"]) for r in numbered.groupBy("_part").count().collect())
    starts, total = [], 0
    for part, count in sizes:
        starts.append((part, total))
        total += count
    if not starts or offset >= total:
        return df.limit(0)
    start_of = F.create_map(*[F.lit(x) for pair in starts for x in pair])
    position = F.try_element_at(start_of, F.col("_part")) + (
        F.col("_id") - F.shiftleft(F.col("_part"), _PARTITION_BITS)
    )
    page = numbered.where((position >= offset) & (position < offset + size))
    return page.select(*cols).orderBy(*order)


def flat_site_rows(sites: DataFrame) -> DataFrame:
    """The 31 site columns with the three dates rendered DD/MM/YYYY."""
    return sites.select(
        *[
            format_date(c).alias(c) if c in L.ESTABELECIMENTOS_DATES else F.col(c)
            for c in SITE_COLUMNS
        ]
    )


def page_summary(df: DataFrame, page: int, page_size: int) -> DataFrame:
    """One row: total, page, page_size, total_pages (ceiling, 0 for no rows)
    and rows_on_page, all from a single aggregate over ``df``."""
    page, page_size = normalize_page(page, page_size)
    total = F.count(F.lit(1))
    offset = (page - 1) * page_size
    agg = df.agg(total.alias("total"))
    return agg.select(
        F.col("total").cast("bigint").alias("total"),
        F.lit(page).cast("int").alias("page"),
        F.lit(page_size).cast("int").alias("page_size"),
        F.floor((F.col("total") + F.lit(page_size - 1)) / F.lit(page_size))
        .cast("bigint").alias("total_pages"),
        F.least(
            F.greatest(F.col("total") - F.lit(offset), F.lit(0)), F.lit(page_size)
        ).cast("bigint").alias("rows_on_page"),
    )


def count_distinct_sites(df: DataFrame, out: str = "sites") -> DataFrame:
    """Exact number of distinct non-NULL ``cnpj`` values."""
    return df.agg(F.count_distinct("cnpj").alias(out))

