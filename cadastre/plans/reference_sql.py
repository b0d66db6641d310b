"""Reference SQL (DuckDB dialect) stating what the registry jobs return.

Each constant is one query over the raw tables, registered as views under
their own names; ``REGISTRY_CTES`` cleans them with the same rules as the
load jobs. Tests run these in DuckDB and compare with the Spark jobs run
with their default parameters.
"""

from __future__ import annotations

from cadastre import layouts as L
from cadastre.functions.cleaning import clean_text_sql
from cadastre.functions.labels import label_sql
from cadastre.operators.loads import (
    LOAD_CODE_LISTS_SQL,
    LOAD_EMPRESAS_SQL,
    LOAD_ESTABELECIMENTOS_SQL,
    LOAD_SIMPLES_SQL,
    LOAD_SOCIOS_SQL,
    registry_ctes_sql,
)

REGISTRY_CTES = registry_ctes_sql()

SITE_COLUMNS = ("cnpj",) + L.ESTABELECIMENTOS_FIELDS


def _nulls_first(cols) -> str:
    return ", ".join(f"{c} NULLS FIRST" for c in cols)


def _first_per_key(table: str, key: str, cols) -> str:
    """One row per key: the first over all columns, NULLs first."""
    return (
        f"(SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER "
        f"(PARTITION BY {key} ORDER BY {_nulls_first(cols)}) AS _rn FROM {table}) WHERE _rn = 1)"
    )


EMP_FIRST = _first_per_key("emp", "cnpj_basico", L.EMPRESAS_FIELDS)
SIM_FIRST = _first_per_key("sim", "cnpj_basico", L.SIMPLES_FIELDS)


def _lookup(name: str) -> str:
    return f"(SELECT codigo, min(descricao) AS descricao FROM cl_{name} GROUP BY codigo)"


def _flat_site_select(alias: str = "") -> str:
    p = f"{alias}." if alias else ""
    out = []
    for c in SITE_COLUMNS:
        if c in L.ESTABELECIMENTOS_DATES:
            out.append(f"strftime({p}{c}, '%d/%m/%Y') AS {c}")
        else:
            out.append(f"{p}{c}")
    return ", ".join(out)


LOAD_ESTABELECIMENTOS_REFERENCE_SQL = LOAD_ESTABELECIMENTOS_SQL
LOAD_EMPRESAS_REFERENCE_SQL = LOAD_EMPRESAS_SQL
LOAD_SOCIOS_REFERENCE_SQL = LOAD_SOCIOS_SQL
LOAD_SIMPLES_REFERENCE_SQL = LOAD_SIMPLES_SQL
LOAD_CODE_LISTS_REFERENCE_SQL = LOAD_CODE_LISTS_SQL

ACTIVE_HEAD_OFFICES_SP_SIMPLES_SQL = f"""{REGISTRY_CTES},
ef AS {EMP_FIRST}, sf AS {SIM_FIRST},
pc AS (SELECT cnpj_basico, count(*) AS n FROM soc GROUP BY cnpj_basico)
SELECT e.cnpj, ef.razao_social, e.municipio, m.descricao AS municipio_desc,
       coalesce(pc.n, 0)::BIGINT AS qtd_socios
FROM est e
JOIN sf ON sf.cnpj_basico = e.cnpj_basico AND sf.opcao_simples = 'S'
LEFT JOIN ef ON ef.cnpj_basico = e.cnpj_basico
LEFT JOIN {_lookup('municipios')} m ON m.codigo = e.municipio
LEFT JOIN pc ON pc.cnpj_basico = e.cnpj_basico
WHERE e.uf = 'SP' AND e.situacao_cadastral = '02' AND e.matriz_filial = '1'
ORDER BY e.cnpj NULLS FIRST, ef.razao_social NULLS FIRST
LIMIT 100"""

COMPANY_SIZE_LABELS_SQL = (
    f"{REGISTRY_CTES} SELECT cnpj_basico, porte, {label_sql('porte', L.PORTE_LABELS)} AS porte_desc FROM emp"
)

PARTNER_AGE_BAND_LABELS_SQL = (
    f"{REGISTRY_CTES} SELECT cnpj_basico, nome_socio, faixa_etaria, "
    f"{label_sql('faixa_etaria', L.FAIXA_ETARIA_LABELS)} AS faixa_etaria_desc FROM soc"
)

_TOKENS = (
    "list_filter(list_transform(string_split(coalesce(cnae_fiscal_secundaria, ''), ','), "
    f"lambda t: coalesce({clean_text_sql('t')}, '')), lambda t: length(t) = 7)"
)

SECONDARY_ACTIVITY_LISTS_SQL = f"{REGISTRY_CTES} SELECT cnpj, {_TOKENS} AS cnaes_secundarios FROM est"

SECONDARY_ACTIVITY_LABELS_SQL = f"""{REGISTRY_CTES},
e AS (SELECT row_number() OVER () AS rid, cnpj, {_TOKENS} AS toks FROM est),
u AS (SELECT rid, unnest(toks) AS codigo, generate_subscripts(toks, 1) AS pos FROM e),
l AS (SELECT u.rid, list(struct_pack(codigo := u.codigo, descricao := c.descricao) ORDER BY u.pos) AS secundarios
      FROM u LEFT JOIN {_lookup('cnaes')} c ON c.codigo = u.codigo GROUP BY u.rid)
SELECT e.cnpj, coalesce(l.secundarios, []::STRUCT(codigo VARCHAR, descricao VARCHAR)[]) AS secundarios
FROM e LEFT JOIN l ON l.rid = e.rid"""

DEDUPE_FIRST_PER_KEY_SQL = f"""{REGISTRY_CTES}
SELECT * EXCLUDE (_rn, repeats), repeats FROM (
  SELECT *, row_number() OVER (PARTITION BY cnpj_basico ORDER BY {_nulls_first(L.EMPRESAS_FIELDS)}) AS _rn,
         count(*) OVER (PARTITION BY cnpj_basico) AS repeats
  FROM emp) WHERE _rn = 1"""

SITES_WITH_COMPANY_SQL = f"""{REGISTRY_CTES}, ef AS {EMP_FIRST}
SELECT e.cnpj, e.cnpj_basico, e.nome_fantasia, ef.razao_social, ef.natureza_juridica,
       ef.qualificacao_do_responsavel, ef.capital_social, ef.porte
FROM est e LEFT JOIN ef ON ef.cnpj_basico = e.cnpj_basico"""

SITES_WITH_TAX_OPTIONS_SQL = f"""{REGISTRY_CTES}, sf AS {SIM_FIRST}
SELECT e.cnpj, sf.opcao_simples, sf.data_opcao_simples, sf.data_exclusao_simples,
       sf.opcao_mei, sf.data_opcao_mei, sf.data_exclusao_mei
FROM est e LEFT JOIN sf ON sf.cnpj_basico = e.cnpj_basico"""

DESCRIBE_ESTABLISHMENT_SQL = f"""{REGISTRY_CTES}
SELECT e.cnpj, e.municipio, m.descricao AS municipio_desc, e.cnae_fiscal, c.descricao AS cnae_fiscal_desc,
       e.motivo_situacao, mo.descricao AS motivo_desc, e.pais, p.descricao AS pais_desc
FROM est e
LEFT JOIN {_lookup('municipios')} m ON m.codigo = e.municipio
LEFT JOIN {_lookup('cnaes')} c ON c.codigo = e.cnae_fiscal
LEFT JOIN {_lookup('motivos')} mo ON mo.codigo = e.motivo_situacao
LEFT JOIN {_lookup('paises')} p ON p.codigo = e.pais"""

DESCRIBE_COMPANY_SQL = f"""{REGISTRY_CTES}
SELECT e.cnpj_basico, e.natureza_juridica, n.descricao AS natureza_desc,
       e.qualificacao_do_responsavel, q.descricao AS qualificacao_desc
FROM emp e
LEFT JOIN {_lookup('naturezas')} n ON n.codigo = e.natureza_juridica
LEFT JOIN {_lookup('qualificacoes')} q ON q.codigo = e.qualificacao_do_responsavel"""

DESCRIBE_PARTNERS_SQL = f"""{REGISTRY_CTES}
SELECT s.cnpj_basico, s.nome_socio, s.pais, p.descricao AS pais_desc,
       s.qualificacao_socio, q1.descricao AS qualificacao_socio_desc,
       s.qualificacao_representante, q2.descricao AS qualificacao_representante_desc
FROM soc s
LEFT JOIN {_lookup('paises')} p ON p.codigo = s.pais
LEFT JOIN {_lookup('qualificacoes')} q1 ON q1.codigo = s.qualificacao_socio
LEFT JOIN {_lookup('qualificacoes')} q2 ON q2.codigo = s.qualificacao_representante"""

COUNT_PARTNERS_SQL = f"""{REGISTRY_CTES}
SELECT r.cnpj_basico, coalesce(pc.n, 0)::BIGINT AS qtd_socios
FROM (SELECT DISTINCT cnpj_basico FROM emp) r
LEFT JOIN (SELECT cnpj_basico, count(*) AS n FROM soc GROUP BY cnpj_basico) pc
  ON pc.cnpj_basico = r.cnpj_basico"""

_PARTNER_ORDER = ("nome_socio", "cnpj_cpf_socio") + tuple(
    c for c in L.SOCIOS_FIELDS if c not in ("cnpj_basico", "nome_socio", "cnpj_cpf_socio")
)

NEST_PARTNERS_SQL = f"""{REGISTRY_CTES},
roots AS (SELECT DISTINCT cnpj_basico FROM emp WHERE cnpj_basico IS NOT NULL),
placed AS (
  SELECT s.cnpj_basico,
         row_number() OVER (PARTITION BY s.cnpj_basico ORDER BY {_nulls_first(_PARTNER_ORDER)})::INTEGER AS posicao,
         count(*) OVER (PARTITION BY s.cnpj_basico)::BIGINT AS qtd_socios,
         {", ".join("s." + c for c in L.SOCIOS_FIELDS if c != "cnpj_basico")}
  FROM soc s SEMI JOIN roots r ON r.cnpj_basico = s.cnpj_basico)
SELECT * FROM placed
UNION ALL
SELECT r.cnpj_basico, NULL::INTEGER, 0::BIGINT, {", ".join("NULL" for c in L.SOCIOS_FIELDS if c != "cnpj_basico")}
FROM roots r ANTI JOIN soc s ON s.cnpj_basico = r.cnpj_basico"""

SEARCH_ESTABLISHMENTS_SQL = f"""{REGISTRY_CTES}
SELECT {_flat_site_select()} FROM est
ORDER BY {_nulls_first(SITE_COLUMNS)} LIMIT 100"""

SEARCH_PAGE_SUMMARY_SQL = f"""{REGISTRY_CTES}
SELECT count(*)::BIGINT AS total, 1 AS page, 100 AS page_size,
       ((count(*) + 99) // 100)::BIGINT AS total_pages,
       least(count(*), 100)::BIGINT AS rows_on_page
FROM est"""

COUNT_DISTINCT_SITES_SQL = f"{REGISTRY_CTES} SELECT count(DISTINCT cnpj)::BIGINT AS sites FROM est"

SEARCH_COMPANIES_TOTAL_SQL = f"{REGISTRY_CTES} SELECT count(DISTINCT cnpj)::BIGINT AS total FROM est"

COMPANIES_BY_CAPITAL_RANGE_SQL = f"""{REGISTRY_CTES}, ef AS {EMP_FIRST}
SELECT e.cnpj, ef.razao_social, ef.capital_social, ef.porte, ef.natureza_juridica
FROM est e LEFT JOIN ef ON ef.cnpj_basico = e.cnpj_basico"""

COMPANIES_BY_TAX_OPTION_SQL = f"""{REGISTRY_CTES}, sf AS {SIM_FIRST}
SELECT e.cnpj, sf.opcao_simples, sf.opcao_mei
FROM est e LEFT JOIN sf ON sf.cnpj_basico = e.cnpj_basico"""

SEARCH_BY_PARTNER_COUNT_SQL = f"""{REGISTRY_CTES},
pc AS (SELECT cnpj_basico, count(*) AS n FROM soc GROUP BY cnpj_basico),
rows AS (SELECT e.cnpj, e.nome_fantasia, e.uf, coalesce(pc.n, 0)::BIGINT AS qtd_socios
         FROM est e LEFT JOIN pc ON pc.cnpj_basico = e.cnpj_basico)
SELECT * FROM rows ORDER BY {_nulls_first(("cnpj", "nome_fantasia", "uf", "qtd_socios"))} LIMIT 100"""

COUNT_SITES_BY_PARTNER_COUNT_SQL = f"{REGISTRY_CTES} SELECT count(DISTINCT cnpj)::BIGINT AS sites FROM est"

CODE_LIST_SEARCH_SQL = f"""{REGISTRY_CTES}
SELECT codigo, descricao FROM cl_cnaes ORDER BY codigo NULLS FIRST, descricao NULLS FIRST LIMIT 100"""

CODE_LIST_TERM_SEARCH_SQL = f"{REGISTRY_CTES} SELECT codigo, descricao FROM cl_cnaes"

TABLE_STATS_SQL = (
    "WITH per AS ("
    + " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, count(*)::BIGINT AS row_count, coalesce(sum("
        + " + ".join(f"coalesce(strlen({c}), 0)" for c in L.TABLE_FIELDS[t])
        + "), 0)::BIGINT AS text_bytes FROM "
        + t
        for t in L.ALL_TABLES
    )
    + ") SELECT table_name, row_count, text_bytes, "
    "(row_number() OVER (ORDER BY row_count DESC, table_name ASC)) <= 5 AS top5 FROM per "
    "UNION ALL SELECT NULL, sum(row_count)::BIGINT, sum(text_bytes)::BIGINT, NULL FROM per"
)

AUDIT_POPULATED_FIELDS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS row_count, "
    f"count(*) FILTER (WHERE ({' + '.join(f'({c} IS NOT NULL)::INT' for c in L.TABLE_FIELDS[t])}) "
    f"BETWEEN {len(L.TABLE_FIELDS[t])} AND {len(L.TABLE_FIELDS[t]) * 11 // 10})::BIGINT AS valid, "
    f"count(*) FILTER (WHERE NOT (({' + '.join(f'({c} IS NOT NULL)::INT' for c in L.TABLE_FIELDS[t])}) "
    f"BETWEEN {len(L.TABLE_FIELDS[t])} AND {len(L.TABLE_FIELDS[t]) * 11 // 10}))::BIGINT AS invalid FROM {t}"
    for t in L.LARGE_TABLES
)


def _constraints_sql() -> str:
    keys = {"empresas": ("emp", "cnpj_basico"), "simples": ("sim", "cnpj_basico"),
            "estabelecimentos": ("est", "cnpj")}
    keys.update({n: (f"cl_{n}", "codigo") for n in L.CODE_LISTS})
    cte = {"empresas": "emp", "estabelecimentos": "est", "socios": "soc", "simples": "sim"}
    cte.update({n: f"cl_{n}" for n in L.CODE_LISTS})
    parts = []
    for table in L.ALL_TABLES:
        if table in keys:
            src, key = keys[table]
            parts.append(
                f"SELECT '{table}' AS table_name, '{key}' AS column_name, 'duplicate_key' AS rule, "
                f"(SELECT count(*) FROM (SELECT {key} FROM {src} WHERE {key} IS NOT NULL "
                f"GROUP BY {key} HAVING count(*) > 1))::BIGINT AS violations"
            )
            parts.append(
                f"SELECT '{table}', '{key}', 'null_key', "
                f"(SELECT count(*) FROM {src} WHERE {key} IS NULL)::BIGINT"
            )
        for col, width in L.TEXT_WIDTHS.get(table, {}).items():
            parts.append(
                f"SELECT '{table}', '{col}', 'too_wide', "
                f"(SELECT count(*) FROM {cte[table]} WHERE length({col}) > {width})::BIGINT"
            )
    return f"{REGISTRY_CTES} SELECT * FROM (" + " UNION ALL ".join(parts) + ") WHERE violations > 0"


AUDIT_CONSTRAINTS_SQL = _constraints_sql()

def _cd(code: str, desc: str) -> str:
    return f"struct_pack(codigo := {code}, descricao := {desc})"


def _ddmmyyyy(col: str) -> str:
    return f"strftime({col}, '%d/%m/%Y')"


ESTABLISHMENT_DOCUMENTS_SQL = f"""{REGISTRY_CTES},
e AS (SELECT row_number() OVER () AS rid, *, {_TOKENS} AS toks FROM est),
u AS (SELECT rid, unnest(toks) AS codigo, generate_subscripts(toks, 1) AS pos FROM e),
l AS (SELECT u.rid, list(struct_pack(codigo := u.codigo, descricao := c.descricao) ORDER BY u.pos) AS secundarios
      FROM u LEFT JOIN {_lookup('cnaes')} c ON c.codigo = u.codigo GROUP BY u.rid)
SELECT e.cnpj, e.matriz_filial, e.nome_fantasia, e.situacao_cadastral, mo.descricao AS situacao_motivo_desc,
  {_ddmmyyyy('e.data_situacao')} AS data_situacao, {_ddmmyyyy('e.data_inicio')} AS data_abertura,
  e.situacao_especial, {_ddmmyyyy('e.data_situacao_especial')} AS data_situacao_especial,
  {_cd('e.cnae_fiscal', 'cp.descricao')} AS cnae_principal,
  coalesce(l.secundarios, []::STRUCT(codigo VARCHAR, descricao VARCHAR)[]) AS cnae_secundarios,
  e.tipo_logradouro, e.logradouro, e.numero, e.complemento, e.bairro, e.cep, e.uf, e.municipio,
  m.descricao AS municipio_desc, e.cidade_exterior, e.pais, p.descricao AS pais_desc,
  e.ddd_1, e.telefone_1, e.ddd_2, e.telefone_2, e.ddd_fax, e.fax, e.email
FROM e
LEFT JOIN l ON l.rid = e.rid
LEFT JOIN {_lookup('motivos')} mo ON mo.codigo = e.motivo_situacao
LEFT JOIN {_lookup('cnaes')} cp ON cp.codigo = e.cnae_fiscal
LEFT JOIN {_lookup('municipios')} m ON m.codigo = e.municipio
LEFT JOIN {_lookup('paises')} p ON p.codigo = e.pais"""

TAX_REGIME_BLOCKS_SQL = f"""{REGISTRY_CTES}, sf AS {SIM_FIRST}
SELECT r.cnpj_basico,
  CASE WHEN sf.opcao_simples IS NOT NULL THEN struct_pack(opcao_simples := sf.opcao_simples,
       data_opcao_simples := sf.data_opcao_simples, data_exclusao_simples := sf.data_exclusao_simples) END AS simples,
  CASE WHEN sf.opcao_mei IS NOT NULL THEN struct_pack(opcao_mei := sf.opcao_mei,
       data_opcao_mei := sf.data_opcao_mei, data_exclusao_mei := sf.data_exclusao_mei) END AS mei
FROM (SELECT DISTINCT cnpj_basico FROM emp) r LEFT JOIN sf ON sf.cnpj_basico = r.cnpj_basico"""

PARTNER_DOCUMENTS_SQL = f"""{REGISTRY_CTES}
SELECT s.cnpj_basico, s.identificador_socio, s.nome_socio, s.cnpj_cpf_socio,
  {_cd('s.faixa_etaria', label_sql('s.faixa_etaria', L.FAIXA_ETARIA_LABELS))} AS faixa_etaria,
  {_ddmmyyyy('s.data_entrada_sociedade')} AS data_entrada_sociedade,
  {_cd('s.qualificacao_socio', 'q1.descricao')} AS qualificacao_socio,
  {_cd('s.pais', 'p.descricao')} AS pais,
  s.representante_legal, s.nome_representante,
  {_cd('s.qualificacao_representante', 'q2.descricao')} AS qualificacao_representante
FROM soc s
LEFT JOIN {_lookup('paises')} p ON p.codigo = s.pais
LEFT JOIN {_lookup('qualificacoes')} q1 ON q1.codigo = s.qualificacao_socio
LEFT JOIN {_lookup('qualificacoes')} q2 ON q2.codigo = s.qualificacao_representante"""

COMPANY_BLOCKS_SQL = f"""{REGISTRY_CTES}, ef AS {EMP_FIRST}, sf AS {SIM_FIRST},
pc AS (SELECT cnpj_basico, count(*) AS n FROM soc GROUP BY cnpj_basico)
SELECT ef.cnpj_basico, ef.razao_social,
  {_cd('ef.natureza_juridica', 'n.descricao')} AS natureza_juridica,
  {_cd('ef.qualificacao_do_responsavel', 'q.descricao')} AS qualificacao,
  ef.capital_social,
  {_cd('ef.porte', label_sql('ef.porte', L.PORTE_LABELS))} AS porte,
  ef.ente_federativo,
  CASE WHEN sf.opcao_simples IS NOT NULL THEN sf.opcao_simples END AS opcao_simples,
  CASE WHEN sf.opcao_simples IS NOT NULL THEN {_ddmmyyyy('sf.data_opcao_simples')} END AS data_opcao_simples,
  CASE WHEN sf.opcao_simples IS NOT NULL THEN {_ddmmyyyy('sf.data_exclusao_simples')} END AS data_exclusao_simples,
  CASE WHEN sf.opcao_mei IS NOT NULL THEN sf.opcao_mei END AS opcao_mei,
  CASE WHEN sf.opcao_mei IS NOT NULL THEN {_ddmmyyyy('sf.data_opcao_mei')} END AS data_opcao_mei,
  CASE WHEN sf.opcao_mei IS NOT NULL THEN {_ddmmyyyy('sf.data_exclusao_mei')} END AS data_exclusao_mei,
  coalesce(pc.n, 0)::BIGINT AS qtd_socios
FROM ef
LEFT JOIN sf ON sf.cnpj_basico = ef.cnpj_basico
LEFT JOIN pc ON pc.cnpj_basico = ef.cnpj_basico
LEFT JOIN {_lookup('naturezas')} n ON n.codigo = ef.natureza_juridica
LEFT JOIN {_lookup('qualificacoes')} q ON q.codigo = ef.qualificacao_do_responsavel
WHERE ef.cnpj_basico IS NOT NULL"""

# Queries with default parameters whose result the SQL above states.
REFERENCE_SQL = {
    "load_estabelecimentos": LOAD_ESTABELECIMENTOS_REFERENCE_SQL,
    "load_empresas": LOAD_EMPRESAS_REFERENCE_SQL,
    "load_socios": LOAD_SOCIOS_REFERENCE_SQL,
    "load_simples": LOAD_SIMPLES_REFERENCE_SQL,
    "load_code_lists": LOAD_CODE_LISTS_REFERENCE_SQL,
    "table_refresh": LOAD_EMPRESAS_REFERENCE_SQL,
    "clustered_registry_write": LOAD_ESTABELECIMENTOS_REFERENCE_SQL,
    "normalized_export_roundtrip": LOAD_ESTABELECIMENTOS_REFERENCE_SQL,
    "active_head_offices_sp_simples": ACTIVE_HEAD_OFFICES_SP_SIMPLES_SQL,
    "company_size_labels": COMPANY_SIZE_LABELS_SQL,
    "partner_age_band_labels": PARTNER_AGE_BAND_LABELS_SQL,
    "secondary_activity_lists": SECONDARY_ACTIVITY_LISTS_SQL,
    "secondary_activity_labels": SECONDARY_ACTIVITY_LABELS_SQL,
    "dedupe_first_per_key": DEDUPE_FIRST_PER_KEY_SQL,
    "sites_with_company": SITES_WITH_COMPANY_SQL,
    "sites_with_tax_options": SITES_WITH_TAX_OPTIONS_SQL,
    "describe_establishment": DESCRIBE_ESTABLISHMENT_SQL,
    "describe_company": DESCRIBE_COMPANY_SQL,
    "describe_partners": DESCRIBE_PARTNERS_SQL,
    "count_partners": COUNT_PARTNERS_SQL,
    "tax_regime_blocks": TAX_REGIME_BLOCKS_SQL,
    "establishment_documents": ESTABLISHMENT_DOCUMENTS_SQL,
    "partner_documents": PARTNER_DOCUMENTS_SQL,
    "company_blocks": COMPANY_BLOCKS_SQL,
    "nest_partners": NEST_PARTNERS_SQL,
    "search_establishments": SEARCH_ESTABLISHMENTS_SQL,
    "search_page_summary": SEARCH_PAGE_SUMMARY_SQL,
    "count_distinct_sites": COUNT_DISTINCT_SITES_SQL,
    "search_companies_total": SEARCH_COMPANIES_TOTAL_SQL,
    "companies_by_capital_range": COMPANIES_BY_CAPITAL_RANGE_SQL,
    "companies_by_tax_option": COMPANIES_BY_TAX_OPTION_SQL,
    "search_by_partner_count": SEARCH_BY_PARTNER_COUNT_SQL,
    "count_sites_by_partner_count": COUNT_SITES_BY_PARTNER_COUNT_SQL,
    "code_list_search": CODE_LIST_SEARCH_SQL,
    "code_list_term_search": CODE_LIST_TERM_SEARCH_SQL,
    "table_stats": TABLE_STATS_SQL,
    "audit_populated_fields": AUDIT_POPULATED_FIELDS_SQL,
    "audit_constraints": AUDIT_CONSTRAINTS_SQL,
}
