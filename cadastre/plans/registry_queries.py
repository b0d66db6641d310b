"""End-to-end jobs over a registry snapshot stored as one Parquet dataset per
raw table (``<tables_dir>/<name>.parquet``).

Each job takes ``(spark, tables_dir, ...parameters)`` and returns a lazy
DataFrame; nothing runs until the caller acts on it, except the collection of
the activity code list used for labelling and the sites that a company search finds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadastre import layouts as L
from cadastre.functions.labels import faixa_etaria_label, porte_label
from cadastre.operators import documents as D
from cadastre.operators import enrich as E
from cadastre.operators import search as S
from cadastre.session import configure, work_dir
from cadastre.sources.registry import Registry


def _registry(spark: SparkSession, tables_dir: str) -> Registry:
    configure(spark)
    return Registry.open(spark, tables_dir)


# ---------------------------------------------------------------------------
# Flagship search
# ---------------------------------------------------------------------------

def active_head_offices_sp_simples(spark: SparkSession, tables_dir: str, limit: int = 100) -> DataFrame:
    """Active head offices in SP whose company opted for Simples, with legal
    name, city description and partner count; first ``limit`` by key.

    The site filters reach the scan; only the matching sites meet the
    company, tax-option and partner-count sides, each reduced to one row per
    root before the join.
    """
    r = _registry(spark, tables_dir)
    sites = r.estabelecimentos.where(
        (F.col("uf") == "SP") & (F.col("situacao_cadastral") == "02") & (F.col("matriz_filial") == "1")
    ).select("cnpj", "cnpj_basico", "municipio")
    # Key propagation: the company-side tables only matter for the roots of
    # the filtered sites, so they are cut to those roots before any aggregate.
    roots = sites.select("cnpj_basico")
    simples = r.simples.join(roots, "cnpj_basico", "left_semi")
    empresas = r.empresas.join(roots, "cnpj_basico", "left_semi")
    socios = r.socios.select("cnpj_basico").join(roots, "cnpj_basico", "left_semi")
    opted = E.first_per_key(simples, "cnpj_basico").where(F.col("opcao_simples") == "S")
    sites = sites.join(opted.select("cnpj_basico"), "cnpj_basico", "left_semi")
    sites = E.join_company(sites, empresas, ["razao_social"])
    sites = E.describe(sites, r.code_list("municipios"), "municipio", "municipio_desc")
    sites = E.join_partner_count(sites, socios)
    out = sites.select("cnpj", "razao_social", "municipio", "municipio_desc", "qtd_socios")
    order = [F.col("cnpj").asc_nulls_first(), F.col("razao_social").asc_nulls_first()]
    return out.orderBy(*order).limit(limit)


# ---------------------------------------------------------------------------
# Labels and per-table views
# ---------------------------------------------------------------------------

def company_size_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company's size class with its fixed label."""
    emp = _registry(spark, tables_dir).empresas
    return emp.select("cnpj_basico", "porte", porte_label("porte").alias("porte_desc"))


def partner_age_band_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each partner's age band with its fixed label."""
    soc = _registry(spark, tables_dir).socios
    return soc.select(
        "cnpj_basico", "nome_socio", "faixa_etaria",
        faixa_etaria_label("faixa_etaria").alias("faixa_etaria_desc"),
    )


def secondary_activity_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each site's secondary activities as an ordered list of 7-char codes."""
    from cadastre.functions.cleaning import split_code_list

    est = _registry(spark, tables_dir).estabelecimentos
    return est.select("cnpj", split_code_list("cnae_fiscal_secundaria").alias("cnaes_secundarios"))


def secondary_activity_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each site's secondary activities as ordered (code, description) pairs."""
    r = _registry(spark, tables_dir)
    out = E.secondary_activity_labels(r.estabelecimentos.select("cnpj", "cnae_fiscal_secundaria"),
                                      r.code_list("cnaes"))
    return out.select("cnpj", "secundarios")


def cents_to_amount(df: DataFrame, cents_col: str = "capital_cents", out: str = "capital") -> DataFrame:
    """Adds ``out``: whole cents divided by 100 exactly as ``decimal(20,2)``;
    zero or NULL cents show as NULL, as the registry displays capital."""
    amount = (F.col(cents_col).cast("decimal(22,0)") / F.lit(100)).cast("decimal(20,2)")
    return df.withColumn(out, F.when(F.col(cents_col) != 0, amount))


def dedupe_first_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One company row per root (the first over all columns) and the number
    of rows the root has."""
    emp = _registry(spark, tables_dir).empresas
    return E.first_per_key(emp, "cnpj_basico", count_col="repeats")


def sites_with_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every site row with its company's fields (NULL without a company)."""
    r = _registry(spark, tables_dir)
    cols = ["razao_social", "natureza_juridica", "qualificacao_do_responsavel", "capital_social", "porte"]
    out = E.join_company(r.estabelecimentos.select("cnpj", "cnpj_basico", "nome_fantasia"), r.empresas, cols)
    return out.select("cnpj", "cnpj_basico", "nome_fantasia", *cols)


def sites_with_tax_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every site row with its company's tax-option row (NULL without one)."""
    r = _registry(spark, tables_dir)
    out = E.join_tax_options(r.estabelecimentos.select("cnpj", "cnpj_basico"), r.simples)
    return out.select("cnpj", *[c for c in L.SIMPLES_FIELDS if c != "cnpj_basico"])


def describe_establishment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City, main activity, status reason and country labels of every site."""
    r = _registry(spark, tables_dir)
    sites = r.estabelecimentos.select("cnpj", "municipio", "cnae_fiscal", "motivo_situacao", "pais")
    out = E.describe_establishment(sites, r.code_lists)
    return out.select(
        "cnpj", "municipio", "municipio_desc", "cnae_fiscal", "cnae_fiscal_desc",
        "motivo_situacao", "motivo_desc", "pais", "pais_desc",
    )


def describe_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legal-form and responsible-role labels of every company row."""
    r = _registry(spark, tables_dir)
    emp = r.empresas.select("cnpj_basico", "natureza_juridica", "qualificacao_do_responsavel")
    out = E.describe_company(emp, r.code_lists)
    return out.select(
        "cnpj_basico", "natureza_juridica", "natureza_desc",
        "qualificacao_do_responsavel", "qualificacao_desc",
    )


def describe_partners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country, role and representative-role labels of every partner row."""
    r = _registry(spark, tables_dir)
    soc = r.socios.select("cnpj_basico", "nome_socio", "pais", "qualificacao_socio", "qualificacao_representante")
    out = E.describe_partners(soc, r.code_lists)
    return out.select(
        "cnpj_basico", "nome_socio", "pais", "pais_desc", "qualificacao_socio",
        "qualificacao_socio_desc", "qualificacao_representante",
        "qualificacao_representante_desc",
    )


def count_partners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partner rows per company root, 0 when none."""
    r = _registry(spark, tables_dir)
    roots = r.empresas.select("cnpj_basico").distinct()
    return E.join_partner_count(roots, r.socios).select("cnpj_basico", "qtd_socios")


def nest_partners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company's partners in list order with their place."""
    r = _registry(spark, tables_dir)
    return D.nest_partners(r.empresas, r.socios)


def tax_regime_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company root, the simples and mei blocks, each NULL without its flag."""
    r = _registry(spark, tables_dir)
    roots = r.empresas.select("cnpj_basico").distinct()
    blocks = D.tax_regime_blocks(E.first_per_key(r.simples, "cnpj_basico"))
    return roots.join(blocks, "cnpj_basico", "left").select("cnpj_basico", "simples", "mei")


def establishment_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled site block of every site row."""
    r = _registry(spark, tables_dir)
    return D.establishment_documents(r.estabelecimentos, r.code_lists).select(*D.ESTABLISHMENT_COLUMNS)


def partner_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled block of every partner row."""
    r = _registry(spark, tables_dir)
    docs = D.partner_documents(r.socios, r.code_lists)
    return docs.select("cnpj_basico", *[c for c in docs.columns if c != "cnpj_basico" and not c.startswith("_")])


def company_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The company block of every company root."""
    r = _registry(spark, tables_dir)
    return D.company_blocks(r.empresas, r.simples, r.socios, r.code_lists)


def establishment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A lighter labelled site view with the legal name and raw dates."""
    r = _registry(spark, tables_dir)
    return D.establishment_summary(r.estabelecimentos, r.empresas, r.code_lists)


# ---------------------------------------------------------------------------
# Lookups and searches
# ---------------------------------------------------------------------------

def company_profile(spark: SparkSession, tables_dir: str, key: str) -> DataFrame:
    """The full document of one site given a masked or plain 14-digit key.

    The key's root filters all four large tables, so only that company's
    rows are read and joined."""
    cnpj = S.normalize_cnpj(key)
    root = cnpj[:8]
    r = _registry(spark, tables_dir)
    sites = r.estabelecimentos.where((F.col("cnpj_basico") == root) & (F.col("cnpj") == cnpj))
    emp = r.empresas.where(F.col("cnpj_basico") == root)
    sim = r.simples.where(F.col("cnpj_basico") == root)
    soc = r.socios.where(F.col("cnpj_basico") == root)
    return D.company_documents(sites, emp, sim, soc, r.code_lists).select(*D.DOCUMENT_COLUMNS)


def search_establishments(
    spark: SparkSession, tables_dir: str, *, cnpj=None, uf=None, municipio=None,
    cnae_fiscal=None, situacao_cadastral=None, matriz_filial=None, q=None,
    page: int = 1, page_size: int = L.DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """One page of flat site rows passing the filters, in key order."""
    filters = S.SiteFilters(cnpj, uf, municipio, cnae_fiscal, situacao_cadastral, matriz_filial, q)
    est = _registry(spark, tables_dir).estabelecimentos
    return S.flat_site_rows(S.paginate(est.where(filters.predicate()), page, page_size))


def filtered_establishments(
    spark: SparkSession, tables_dir: str, *, cnpj=None, uf=None, municipio=None,
    cnae_fiscal=None, situacao_cadastral=None, matriz_filial=None, q=None,
) -> DataFrame:
    """All flat site rows passing the filters of ``search_establishments``, in no order."""
    filters = S.SiteFilters(cnpj, uf, municipio, cnae_fiscal, situacao_cadastral, matriz_filial, q)
    return S.flat_site_rows(_registry(spark, tables_dir).estabelecimentos.where(filters.predicate()))


def search_page_summary(
    spark: SparkSession, tables_dir: str, *, cnpj=None, uf=None, municipio=None,
    cnae_fiscal=None, situacao_cadastral=None, matriz_filial=None, q=None,
    page: int = 1, page_size: int = L.DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Total, page, size, page count and rows on the page of a site search."""
    filters = S.SiteFilters(cnpj, uf, municipio, cnae_fiscal, situacao_cadastral, matriz_filial, q)
    est = _registry(spark, tables_dir).estabelecimentos
    return S.page_summary(est.where(filters.predicate()).select("cnpj"), page, page_size)


def count_distinct_sites(
    spark: SparkSession, tables_dir: str, *, cnpj=None, uf=None, municipio=None,
    cnae_fiscal=None, situacao_cadastral=None, matriz_filial=None, q=None,
) -> DataFrame:
    """Exact count of distinct site keys passing the site filters."""
    filters = S.SiteFilters(cnpj, uf, municipio, cnae_fiscal, situacao_cadastral, matriz_filial, q)
    est = _registry(spark, tables_dir).estabelecimentos
    return S.count_distinct_sites(est.where(filters.predicate()))


def search_by_cnae(
    spark: SparkSession, tables_dir: str, code: str, secondary: bool = False,
    page: int = 1, page_size: int = L.DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """One page of flat site rows whose main (or any secondary) activity is ``code``."""
    code = S.normalize_cnae(code)
    est = _registry(spark, tables_dir).estabelecimentos
    return S.flat_site_rows(S.paginate(est.where(S.cnae_filter(code, secondary)), page, page_size))


def sites_for_company(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """All site rows of one company root, in key order."""
    root = S.normalize_root(root)
    est = _registry(spark, tables_dir).estabelecimentos
    out = est.where(F.col("cnpj_basico") == root).select(
        "cnpj", "cnpj_ordem", "matriz_filial", "nome_fantasia", "situacao_cadastral", "uf", "municipio"
    )
    return out.orderBy(*S.order_columns(out))


def _company_filter_sites(r: Registry, *, capital_min=None, capital_max=None, porte=None,
                          natureza_juridica=None):
    """Sites joined to their first company row, filtered on company fields."""
    preds = []
    if capital_min is not None:
        preds.append(F.col("capital_social") >= F.lit(S.normalize_amount(capital_min, "capital_min")))
    if capital_max is not None:
        preds.append(F.col("capital_social") <= F.lit(S.normalize_amount(capital_max, "capital_max")))
    if porte is not None:
        p = S.normalize_code(porte, 2, "porte")
        if p not in S.PORTE_CODES:
            raise ValueError(f"porte must be one of {S.PORTE_CODES}, got {porte!r}")
        preds.append(F.col("porte") == F.lit(p))
    if natureza_juridica is not None:
        preds.append(F.col("natureza_juridica") == F.lit(S.normalize_code(natureza_juridica, 4, "natureza_juridica")))
    return preds


def resolve_site_keys(requests: DataFrame, sites: DataFrame, col: str = "requested") -> DataFrame:
    """Each requested (possibly masked) site key with its digits and status:
    invalid unless 14 digits remain, else found or not_found against the
    site table. One output row per request; the site keys are reduced to
    distinct values before the join so repeated sites never multiply it."""
    d = F.regexp_replace(F.col(col), "[^0-9]", "")
    keyed = requests.select(F.col(col).alias("requested"), F.when(F.length(d) == 14, d).alias("cnpj"))
    # Invalid requests never meet the join: NULL keys would all hash to one
    # shuffle partition, and masked ids can be a large share of requests.
    invalid = keyed.where(F.col("cnpj").isNull()).select(
        "requested", "cnpj", F.lit("invalid").alias("status"))
    known = sites.select("cnpj").where(F.col("cnpj").isNotNull()).distinct().withColumn("_found", F.lit(True))
    valid = keyed.where(F.col("cnpj").isNotNull()).join(known, "cnpj", "left").select(
        "requested", "cnpj",
        F.when(F.col("_found"), F.lit("found")).otherwise(F.lit("not_found")).alias("status"))
    return valid.unionByName(invalid)


def companies_by_capital_range(
    spark: SparkSession, tables_dir: str, *, capital_min=None, capital_max=None,
    porte=None, natureza_juridica=None,
) -> DataFrame:
    """Sites whose company's capital, size and legal form pass the bounds."""
    r = _registry(spark, tables_dir)
    preds = _company_filter_sites(r, capital_min=capital_min, capital_max=capital_max,
                                  porte=porte, natureza_juridica=natureza_juridica)
    cols = ["razao_social", "capital_social", "porte", "natureza_juridica"]
    if preds:
        companies = E.first_per_key(r.empresas, "cnpj_basico").where(S.and_all(preds))
        sites = r.estabelecimentos.select("cnpj", "cnpj_basico").join(
            companies.select("cnpj_basico", *cols), "cnpj_basico", "inner")
    else:
        sites = E.join_company(r.estabelecimentos.select("cnpj", "cnpj_basico"), r.empresas, cols)
    return sites.select("cnpj", *cols)


def companies_by_tax_option(
    spark: SparkSession, tables_dir: str, *, opcao_simples=None, opcao_mei=None
) -> DataFrame:
    """Sites whose company's tax-option flags equal the given ones."""
    r = _registry(spark, tables_dir)
    preds = []
    if opcao_simples is not None:
        preds.append(F.col("opcao_simples") == F.lit(S.normalize_flag(opcao_simples, "opcao_simples")))
    if opcao_mei is not None:
        preds.append(F.col("opcao_mei") == F.lit(S.normalize_flag(opcao_mei, "opcao_mei")))
    options = E.first_per_key(r.simples, "cnpj_basico").where(S.and_all(preds)).select(
        "cnpj_basico", "opcao_simples", "opcao_mei"
    )
    sites = r.estabelecimentos.select("cnpj", "cnpj_basico")
    how = "inner" if preds else "left"
    return sites.join(options, "cnpj_basico", how).select("cnpj", "opcao_simples", "opcao_mei")


def _partner_count_predicate(lo, hi):
    preds = []
    if lo is not None:
        preds.append(F.col("qtd_socios") >= F.lit(S.normalize_count(lo, "lo")))
    if hi is not None:
        preds.append(F.col("qtd_socios") <= F.lit(S.normalize_count(hi, "hi")))
    return S.and_all(preds)


def _sites_by_partner_count(r: Registry, lo, hi, cols):
    sites = r.estabelecimentos.select(*cols)
    return E.join_partner_count(sites, r.socios).where(_partner_count_predicate(lo, hi))


def search_by_partner_count(
    spark: SparkSession, tables_dir: str, lo=None, hi=None,
    page: int = 1, page_size: int = L.DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """One page of sites whose company's partner count lies in [lo, hi]."""
    r = _registry(spark, tables_dir)
    rows = _sites_by_partner_count(r, lo, hi, ["cnpj", "cnpj_basico", "nome_fantasia", "uf"])
    rows = rows.select("cnpj", "nome_fantasia", "uf", "qtd_socios")
    return S.paginate(rows, page, page_size)


def count_sites_by_partner_count(spark: SparkSession, tables_dir: str, lo=None, hi=None) -> DataFrame:
    """Distinct sites whose company's partner count lies in [lo, hi]."""
    r = _registry(spark, tables_dir)
    rows = _sites_by_partner_count(r, lo, hi, ["cnpj", "cnpj_basico"])
    return S.count_distinct_sites(rows)


def name_search(spark: SparkSession, tables_dir: str, q: str) -> DataFrame:
    """Sites whose trade name or company legal name holds every term of
    ``q``, ignoring case."""
    if q is None or not str(q).split():
        raise ValueError("name_search needs at least one term")
    r = _registry(spark, tables_dir)
    sites = E.join_company(r.estabelecimentos.select("cnpj", "cnpj_basico", "nome_fantasia"),
                           r.empresas, ["razao_social"])
    return sites.where(S.terms_filter(q, ["nome_fantasia", "razao_social"])).select(
        "cnpj", "nome_fantasia", "razao_social"
    )


SEARCHABLE_LISTS = ("cnaes", "municipios")


def code_list_search(
    spark: SparkSession, tables_dir: str, list_name: str = "cnaes", q: str | None = None,
    page: int = 1, page_size: int = L.DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """One page of activity or city entries whose description holds ``q``."""
    if list_name not in SEARCHABLE_LISTS:
        raise ValueError(f"list must be one of {SEARCHABLE_LISTS}, got {list_name!r}")
    cl = _registry(spark, tables_dir).code_list(list_name)
    if q is not None:
        cl = cl.where(F.col("descricao").contains(F.lit(q)))
    return S.paginate(cl, page, page_size, order=S.order_columns(cl, "codigo"))


def code_list_term_search(spark: SparkSession, tables_dir: str, list_name: str = "cnaes",
                          q: str = "") -> DataFrame:
    """Entries of a code list where every term of ``q`` is in the code or the
    description, ignoring case."""
    if list_name not in L.CODE_LISTS:
        raise ValueError(f"unknown code list {list_name!r}")
    cl = _registry(spark, tables_dir).code_list(list_name)
    return cl.where(S.terms_filter(q or "", ["codigo", "descricao"]))


def code_list_get(spark: SparkSession, tables_dir: str, list_name: str, code: str) -> DataFrame:
    """The entry of a code list with ``code`` cut and padded to the list's width."""
    if list_name not in L.CODE_LISTS:
        raise ValueError(f"unknown code list {list_name!r}")
    width = L.CODE_LIST_WIDTHS[list_name]
    code = str(code)[:width].rjust(width, "0")
    cl = _registry(spark, tables_dir).code_list(list_name)
    return cl.where(F.col("codigo") == F.lit(code)).orderBy("descricao").limit(1)


def cities_with_sites_in_state(spark: SparkSession, tables_dir: str, uf: str) -> DataFrame:
    """Cities of the city list with at least one site in state ``uf``."""
    uf = S.normalize_uf(uf)
    r = _registry(spark, tables_dir)
    sites = r.estabelecimentos.where(F.col("uf") == F.lit(uf)).select(F.col("municipio").alias("codigo"))
    cities = E.code_lookup(r.code_list("municipios"))
    return cities.join(sites.distinct(), "codigo", "left_semi")


# ---------------------------------------------------------------------------
# Company search: fourteen filters, then enrich only the page
# ---------------------------------------------------------------------------

def _company_search_sites(r: Registry, f: dict) -> DataFrame:
    """Site rows passing the fourteen company-search filters."""
    unknown = set(f) - set(COMPANY_SEARCH_FILTERS)
    if unknown:
        raise ValueError(f"unknown filters: {sorted(unknown)}")
    sites = r.estabelecimentos
    preds = []
    if f.get("cnae_principal") is not None:
        preds.append(F.col("cnae_fiscal") == F.lit(S.normalize_cnae(f["cnae_principal"])))
    if f.get("cnae_secundario") is not None:
        code = S.normalize_cnae(f["cnae_secundario"])
        preds.append(F.array_contains(
            F.split(F.coalesce(F.col("cnae_fiscal_secundaria"), F.lit("")), ","), F.lit(code)))
    site_filters = S.SiteFilters(
        uf=f.get("uf"), municipio=f.get("municipio"),
        situacao_cadastral=f.get("situacao_cadastral"), matriz_filial=f.get("matriz_filial"),
    )
    sites = sites.where(S.and_all(preds) & site_filters.predicate())
    company_preds = _company_filter_sites(
        r, capital_min=f.get("capital_social_min"), capital_max=f.get("capital_social_max"),
        porte=f.get("porte"), natureza_juridica=f.get("natureza_juridica"),
    )
    if company_preds:
        companies = E.first_per_key(r.empresas, "cnpj_basico").where(S.and_all(company_preds))
        sites = sites.join(companies.select("cnpj_basico"), "cnpj_basico", "left_semi")
    tax_preds = []
    if f.get("simples") is not None:
        tax_preds.append(F.col("opcao_simples") == F.lit(S.normalize_flag(f["simples"], "simples")))
    if f.get("mei") is not None:
        tax_preds.append(F.col("opcao_mei") == F.lit(S.normalize_flag(f["mei"], "mei")))
    if tax_preds:
        options = E.first_per_key(r.simples, "cnpj_basico").where(S.and_all(tax_preds))
        sites = sites.join(options.select("cnpj_basico"), "cnpj_basico", "left_semi")
    lo, hi = f.get("qtd_socios_min"), f.get("qtd_socios_max")
    if lo is not None or hi is not None:
        counted = E.join_partner_count(sites.select("cnpj_basico").distinct(), r.socios)
        passing = counted.where(_partner_count_predicate(lo, hi)).select("cnpj_basico")
        sites = sites.join(passing, "cnpj_basico", "left_semi")
    return sites


COMPANY_SEARCH_FILTERS = (
    "cnae_principal", "cnae_secundario", "uf", "municipio", "situacao_cadastral",
    "matriz_filial", "capital_social_min", "capital_social_max", "porte",
    "natureza_juridica", "simples", "mei", "qtd_socios_min", "qtd_socios_max",
)


def search_companies(
    spark: SparkSession, tables_dir: str, page: int = 1,
    page_size: int = L.DEFAULT_PAGE_SIZE, **filters,
) -> DataFrame:
    """One page of company documents for sites passing up to fourteen filters.

    The filters select and page site rows first (a top-k over the site
    columns); only that page is then enriched with labels, company block and
    partner count, so the document joins touch at most ``page_size`` sites.
    """
    r = _registry(spark, tables_dir)
    sites = _company_search_sites(r, filters)
    page_rows = S.paginate(sites.select(*S.SITE_COLUMNS), page, page_size)
    # The page has at most a thousand rows: number them in page order and keep
    # them, so that every join below reads the page instead of finding it again.
    work_dir(spark)
    place = F.row_number().over(Window.orderBy(*S.order_columns(page_rows)))
    page_rows = page_rows.withColumn("_place", place).checkpoint()
    roots = page_rows.select("cnpj_basico").distinct()
    emp = r.empresas.join(roots, "cnpj_basico", "left_semi")
    sim = r.simples.join(roots, "cnpj_basico", "left_semi")
    soc = r.socios.join(roots, "cnpj_basico", "left_semi")
    docs = D.company_documents(page_rows, emp, sim, soc, r.code_lists, keep=("_place",))
    return docs.orderBy("_place").select(*D.DOCUMENT_COLUMNS)


def filtered_companies(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    """The company documents of all sites passing the filters of ``search_companies``, in no order.

    The sites are found once and kept, so that the company tables can be cut to their
    roots before they are joined."""
    r = _registry(spark, tables_dir)
    work_dir(spark)
    sites = _company_search_sites(r, filters).checkpoint()
    roots = sites.select("cnpj_basico").distinct()
    emp, sim, soc = (t.join(roots, "cnpj_basico", "left_semi") for t in (r.empresas, r.simples, r.socios))
    return D.company_documents(sites, emp, sim, soc, r.code_lists).select(*D.DOCUMENT_COLUMNS)


def search_companies_total(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    """Exact number of distinct sites passing the company-search filters."""
    r = _registry(spark, tables_dir)
    return S.count_distinct_sites(_company_search_sites(r, filters), out="total")
