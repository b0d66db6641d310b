"""Company documents: the site block, the partner block, the company block
and their combination, as flat columns for queries and as nested structs for
export.

Site blocks are narrow projections of the site table plus broadcast lookups.
Company blocks are built once per company root and joined to the sites by
root, so partners and tax options are never multiplied by the number of a
company's sites before they are aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastre import layouts as L
from cadastre.functions.cleaning import format_date
from cadastre.functions.labels import faixa_etaria_label, porte_label
from cadastre.operators.ranking import ordered_positions
from cadastre.operators.enrich import (
    describe_company,
    describe_establishment,
    describe_partners,
    first_per_key,
    partner_counts,
    secondary_activity_labels,
)

CD_TYPE = "struct<codigo:string,descricao:string>"

ESTABLISHMENT_COLUMNS = (
    "cnpj", "matriz_filial", "nome_fantasia", "situacao_cadastral",
    "situacao_motivo_desc", "data_situacao", "data_abertura", "situacao_especial",
    "data_situacao_especial", "cnae_principal", "cnae_secundarios",
    "tipo_logradouro", "logradouro", "numero", "complemento", "bairro", "cep",
    "uf", "municipio", "municipio_desc", "cidade_exterior", "pais", "pais_desc",
    "ddd_1", "telefone_1", "ddd_2", "telefone_2", "ddd_fax", "fax", "email",
)

COMPANY_COLUMNS = (
    "razao_social", "natureza_juridica", "qualificacao", "capital_social",
    "porte", "ente_federativo", "opcao_simples", "data_opcao_simples",
    "data_exclusao_simples", "opcao_mei", "data_opcao_mei", "data_exclusao_mei",
    "qtd_socios",
)

DOCUMENT_COLUMNS = ESTABLISHMENT_COLUMNS + COMPANY_COLUMNS

PARTNER_COLUMNS = tuple(c for c in L.SOCIOS_FIELDS if c != "cnpj_basico")

# Partner list order: name, then document, then the remaining fields in table
# order, ascending with NULLs first.
PARTNER_ORDER = ("nome_socio", "cnpj_cpf_socio") + tuple(
    c for c in PARTNER_COLUMNS if c not in ("nome_socio", "cnpj_cpf_socio")
)

PARTNER_DOCUMENT_COLUMNS = (
    "identificador_socio", "nome_socio", "cnpj_cpf_socio", "faixa_etaria",
    "data_entrada_sociedade", "qualificacao_socio", "pais",
    "representante_legal", "nome_representante", "qualificacao_representante",
)


def _cd(code: str, desc) -> F.Column:
    """A ``struct<codigo, descricao>`` that is never NULL itself."""
    d = F.col(desc) if isinstance(desc, str) else desc
    return F.struct(F.col(code).alias("codigo"), d.alias("descricao"))


def establishment_documents(
    sites: DataFrame, code_lists: dict[str, DataFrame], keep: tuple[str, ...] = ()
) -> DataFrame:
    """The site block of each site row, flat: identification, status,
    activities, address and contact, with labels and DD/MM/YYYY dates, then
    the site columns named in ``keep``."""
    described = describe_establishment(sites, code_lists)
    labelled = secondary_activity_labels(
        described, code_lists["cnaes"], out_col="cnae_secundarios"
    )
    return labelled.select(
        "cnpj", "cnpj_basico", "matriz_filial", "nome_fantasia", "situacao_cadastral",
        F.col("motivo_desc").alias("situacao_motivo_desc"),
        format_date("data_situacao").alias("data_situacao"),
        format_date("data_inicio").alias("data_abertura"),
        "situacao_especial",
        format_date("data_situacao_especial").alias("data_situacao_especial"),
        _cd("cnae_fiscal", "cnae_fiscal_desc").alias("cnae_principal"),
        "cnae_secundarios",
        "tipo_logradouro", "logradouro", "numero", "complemento", "bairro", "cep",
        "uf", "municipio", "municipio_desc", "cidade_exterior", "pais", "pais_desc",
        "ddd_1", "telefone_1", "ddd_2", "telefone_2", "ddd_fax", "fax", "email", *keep,
    )


def partner_documents(socios: DataFrame, code_lists: dict[str, DataFrame]) -> DataFrame:
    """Each partner row as a labelled block (flat columns plus cnpj_basico)."""
    described = describe_partners(socios, code_lists)
    return described.select(
        "cnpj_basico", "identificador_socio", "nome_socio", "cnpj_cpf_socio",
        _cd("faixa_etaria", faixa_etaria_label("faixa_etaria")).alias("faixa_etaria"),
        format_date("data_entrada_sociedade").alias("data_entrada_sociedade"),
        _cd("qualificacao_socio", "qualificacao_socio_desc").alias("qualificacao_socio"),
        _cd("pais", "pais_desc").alias("pais"),
        "representante_legal", "nome_representante",
        _cd("qualificacao_representante", "qualificacao_representante_desc").alias(
            "qualificacao_representante"
        ),
        # Sort keys of the list order, carried along for nesting.
        *[F.col(c).alias(f"_o_{c}") for c in PARTNER_ORDER],
    )


def nest_partners(empresas: DataFrame, socios: DataFrame) -> DataFrame:
    """Partners of each company in list order with their 1-based place, plus
    one empty row per company without partners.

    Places come from ``ordered_positions``, which splits a company with a
    very large partner roll across tasks instead of sorting it in one.
    """
    roots = empresas.select("cnpj_basico").where(F.col("cnpj_basico").isNotNull()).distinct()
    partners = socios.join(roots, "cnpj_basico", "left_semi")
    placed = ordered_positions(partners, "cnpj_basico", PARTNER_ORDER, "posicao", count_col="qtd_socios")
    empty = (
        roots.join(socios.select("cnpj_basico").distinct(), "cnpj_basico", "left_anti")
        .select(
            "cnpj_basico",
            F.lit(None).cast("int").alias("posicao"),
            F.lit(0).cast("bigint").alias("qtd_socios"),
            *[F.lit(None).cast(socios.schema[c].dataType).alias(c) for c in PARTNER_COLUMNS],
        )
    )
    cols = ["cnpj_basico", "posicao", "qtd_socios", *PARTNER_COLUMNS]
    return placed.select(*cols).unionByName(empty)


def tax_regime_blocks(simples_first: DataFrame, dates_as_text: bool = False) -> DataFrame:
    """Per root, the ``simples`` and ``mei`` blocks, each NULL unless its flag
    is present (``N`` counts as present). Expects one row per root."""
    def d(c):
        return format_date(c).alias(c) if dates_as_text else F.col(c)

    simples = F.when(
        F.col("opcao_simples").isNotNull(),
        F.struct(F.col("opcao_simples"), d("data_opcao_simples"), d("data_exclusao_simples")),
    )
    mei = F.when(
        F.col("opcao_mei").isNotNull(),
        F.struct(F.col("opcao_mei"), d("data_opcao_mei"), d("data_exclusao_mei")),
    )
    return simples_first.select("cnpj_basico", simples.alias("simples"), mei.alias("mei"))


def company_blocks(
    empresas: DataFrame,
    simples: DataFrame,
    socios: DataFrame,
    code_lists: dict[str, DataFrame],
) -> DataFrame:
    """One block per company root (from its first row): labelled codes, exact
    capital, tax regimes with DD/MM/YYYY dates and the partner count."""
    emp = describe_company(first_per_key(empresas, "cnpj_basico"), code_lists)
    emp = emp.where(F.col("cnpj_basico").isNotNull())
    blocks = tax_regime_blocks(first_per_key(simples, "cnpj_basico"), dates_as_text=True)
    joined = emp.join(blocks, "cnpj_basico", "left").join(
        partner_counts(socios), "cnpj_basico", "left"
    )
    return joined.select(
        "cnpj_basico", "razao_social",
        _cd("natureza_juridica", "natureza_desc").alias("natureza_juridica"),
        _cd("qualificacao_do_responsavel", "qualificacao_desc").alias("qualificacao"),
        "capital_social",
        _cd("porte", porte_label("porte")).alias("porte"),
        "ente_federativo",
        F.col("simples.opcao_simples").alias("opcao_simples"),
        F.col("simples.data_opcao_simples").alias("data_opcao_simples"),
        F.col("simples.data_exclusao_simples").alias("data_exclusao_simples"),
        F.col("mei.opcao_mei").alias("opcao_mei"),
        F.col("mei.data_opcao_mei").alias("data_opcao_mei"),
        F.col("mei.data_exclusao_mei").alias("data_exclusao_mei"),
        F.coalesce(F.col("qtd_socios"), F.lit(0).cast("bigint")).alias("qtd_socios"),
    )


def partner_lists(socios: DataFrame, code_lists: dict[str, DataFrame]) -> DataFrame:
    """Per root, ``socios``: its partner blocks in list order.

    ``sort_array`` over structs led by the order keys gives the list order;
    the aggregate buffers each root's partners, which the registry bounds to
    a company's partner roll (hundreds of rows at most)."""
    docs = partner_documents(socios, code_lists)
    order_keys = [f"_o_{c}" for c in PARTNER_ORDER]
    entry = F.struct(
        F.struct(*[F.col(k) for k in order_keys]).alias("_k"),
        F.struct(
            F.struct("identificador_socio", "nome_socio", "cnpj_cpf_socio").alias("identificacao"),
            "faixa_etaria", "data_entrada_sociedade", "qualificacao_socio", "pais",
            F.struct("representante_legal", "nome_representante", "qualificacao_representante")
            .alias("representante_legal"),
        ).alias("_v"),
    )
    return docs.groupBy("cnpj_basico").agg(
        F.transform(F.sort_array(F.collect_list(entry)), lambda e: e["_v"]).alias("socios")
    )


def company_documents(
    sites: DataFrame,
    empresas: DataFrame,
    simples: DataFrame,
    socios: DataFrame,
    code_lists: dict[str, DataFrame],
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Every site row with its company block: the flat document columns
    (plus ``cnpj_basico`` and the site columns named in ``keep``); company
    columns are NULL without a company row."""
    site_docs = establishment_documents(sites, code_lists, keep)
    companies = company_blocks(empresas, simples, socios, code_lists)
    return site_docs.join(companies, "cnpj_basico", "left").select(
        "cnpj_basico", *DOCUMENT_COLUMNS, *keep
    )


def nest_document(docs: DataFrame, partner_lists_df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flat document columns to the nested export shape
    ``{cnpj, estabelecimento, empresa}``, then the columns named in ``keep``;
    ``empresa`` is NULL without a company row."""
    with_partners = docs.join(partner_lists_df, "cnpj_basico", "left")
    estabelecimento = F.struct(
        F.struct("cnpj", "matriz_filial", "nome_fantasia").alias("identificacao"),
        F.struct(
            "situacao_cadastral", "situacao_motivo_desc", "data_situacao",
            "data_abertura", "situacao_especial", "data_situacao_especial",
        ).alias("situacao"),
        F.struct(
            F.col("cnae_principal").alias("principal"),
            F.col("cnae_secundarios").alias("secundarios"),
        ).alias("cnae"),
        F.struct(
            "tipo_logradouro", "logradouro", "numero", "complemento", "bairro", "cep",
            "uf", "municipio", "municipio_desc", "cidade_exterior", "pais", "pais_desc",
        ).alias("endereco"),
        F.struct(
            "ddd_1", "telefone_1", "ddd_2", "telefone_2", "ddd_fax", "fax", "email"
        ).alias("contato"),
    )
    simples_block = F.when(
        F.col("opcao_simples").isNotNull(),
        F.struct("opcao_simples", "data_opcao_simples", "data_exclusao_simples"),
    )
    mei_block = F.when(
        F.col("opcao_mei").isNotNull(),
        F.struct("opcao_mei", "data_opcao_mei", "data_exclusao_mei"),
    )
    empresa = F.when(
        F.col("qtd_socios").isNotNull(),
        F.struct(
            F.struct("razao_social").alias("identificacao"),
            "natureza_juridica", "qualificacao",
            F.struct("capital_social").alias("capital"),
            "porte", "ente_federativo",
            F.when(
                simples_block.isNotNull() | mei_block.isNotNull(),
                F.struct(simples_block.alias("simples"), mei_block.alias("mei")),
            ).alias("simples"),
            "qtd_socios",
            F.coalesce(F.col("socios"), F.array().cast(
                with_partners.schema["socios"].dataType.simpleString()
            )).alias("socios"),
        ),
    )
    return with_partners.select(
        "cnpj", estabelecimento.alias("estabelecimento"), empresa.alias("empresa"), *keep
    )


def flatten_document(nested: DataFrame) -> DataFrame:
    """The nested export shape back to the flat document columns."""
    e = "estabelecimento"
    c = "empresa"
    return nested.select(
        "cnpj",
        F.col(f"{e}.identificacao.matriz_filial").alias("matriz_filial"),
        F.col(f"{e}.identificacao.nome_fantasia").alias("nome_fantasia"),
        *[F.col(f"{e}.situacao.{k}").alias(k) for k in (
            "situacao_cadastral", "situacao_motivo_desc", "data_situacao",
            "data_abertura", "situacao_especial", "data_situacao_especial")],
        F.col(f"{e}.cnae.principal").alias("cnae_principal"),
        F.col(f"{e}.cnae.secundarios").alias("cnae_secundarios"),
        *[F.col(f"{e}.endereco.{k}").alias(k) for k in (
            "tipo_logradouro", "logradouro", "numero", "complemento", "bairro", "cep",
            "uf", "municipio", "municipio_desc", "cidade_exterior", "pais", "pais_desc")],
        *[F.col(f"{e}.contato.{k}").alias(k) for k in (
            "ddd_1", "telefone_1", "ddd_2", "telefone_2", "ddd_fax", "fax", "email")],
        F.col(f"{c}.identificacao.razao_social").alias("razao_social"),
        F.col(f"{c}.natureza_juridica").alias("natureza_juridica"),
        F.col(f"{c}.qualificacao").alias("qualificacao"),
        F.col(f"{c}.capital.capital_social").cast("decimal(20,2)").alias("capital_social"),
        F.col(f"{c}.porte").alias("porte"),
        F.col(f"{c}.ente_federativo").alias("ente_federativo"),
        F.col(f"{c}.simples.simples.opcao_simples").alias("opcao_simples"),
        F.col(f"{c}.simples.simples.data_opcao_simples").alias("data_opcao_simples"),
        F.col(f"{c}.simples.simples.data_exclusao_simples").alias("data_exclusao_simples"),
        F.col(f"{c}.simples.mei.opcao_mei").alias("opcao_mei"),
        F.col(f"{c}.simples.mei.data_opcao_mei").alias("data_opcao_mei"),
        F.col(f"{c}.simples.mei.data_exclusao_mei").alias("data_exclusao_mei"),
        F.col(f"{c}.qtd_socios").cast("bigint").alias("qtd_socios"),
    )


def establishment_summary(
    sites: DataFrame, empresas: DataFrame, code_lists: dict[str, DataFrame]
) -> DataFrame:
    """A lighter site view: key, names, status, raw dates, address codes with
    labels and the company's legal form, without partners or tax options."""
    described = describe_establishment(sites, code_lists)
    with_company = described.join(
        describe_company(first_per_key(empresas, "cnpj_basico"), code_lists).select(
            "cnpj_basico", "razao_social", "natureza_juridica", "natureza_desc"
        ),
        "cnpj_basico",
        "left",
    )
    return with_company.select(
        "cnpj", "cnpj_basico", "matriz_filial", "razao_social", "nome_fantasia",
        "situacao_cadastral", "motivo_situacao", "motivo_desc", "data_situacao",
        "data_inicio", "cnae_fiscal", "cnae_fiscal_desc", "uf", "municipio",
        "municipio_desc", "pais", "pais_desc", "natureza_juridica", "natureza_desc",
    )
