"""Reference SQL (DuckDB dialect) of the registry's figures, over the raw tables."""

from __future__ import annotations

from cadastre import layouts as L
from cadastre.operators.references import REFERENCES
from cadastre.plans.reference_sql import _TOKENS, EMP_FIRST, REGISTRY_CTES, SIM_FIRST, SITE_COLUMNS, _first_per_key

SEARCH_FACETS_SQL = f"""{REGISTRY_CTES}, ef AS {EMP_FIRST}, sf AS {SIM_FIRST},
pc AS (SELECT cnpj_basico, count(*) AS n FROM soc GROUP BY cnpj_basico),
facets AS (
  SELECT cnpj, 'cnae_principal' AS filter_name, cnae_fiscal AS value FROM est WHERE regexp_full_match(cnae_fiscal, '[0-9]{{7}}')
  UNION ALL
  SELECT cnpj, 'cnae_secundario', code FROM (SELECT cnpj, unnest(string_split(cnae_fiscal_secundaria, ',')) AS code FROM est)
  WHERE regexp_full_match(code, '[0-9]{{7}}')
  UNION ALL SELECT cnpj, 'uf', uf FROM est WHERE uf = upper(uf)
  UNION ALL SELECT cnpj, 'municipio', municipio FROM est
  UNION ALL SELECT cnpj, 'situacao_cadastral', situacao_cadastral FROM est
  UNION ALL SELECT cnpj, 'matriz_filial', matriz_filial FROM est WHERE matriz_filial IN ('1', '2')
  UNION ALL SELECT cnpj, 'porte', porte FROM est JOIN ef USING (cnpj_basico) WHERE porte IN ('00', '01', '03', '05')
  UNION ALL SELECT cnpj, 'natureza_juridica', natureza_juridica FROM est JOIN ef USING (cnpj_basico)
  UNION ALL SELECT cnpj, 'simples', opcao_simples FROM est JOIN sf USING (cnpj_basico) WHERE opcao_simples IN ('S', 'N')
  UNION ALL SELECT cnpj, 'mei', opcao_mei FROM est JOIN sf USING (cnpj_basico) WHERE opcao_mei IN ('S', 'N')
  UNION ALL SELECT cnpj, 'qtd_socios', coalesce(n, 0)::VARCHAR FROM est LEFT JOIN pc USING (cnpj_basico))
SELECT filter_name, value, count(DISTINCT cnpj)::BIGINT AS sites FROM facets
WHERE value IS NOT NULL AND cnpj IS NOT NULL GROUP BY filter_name, value"""

SITE_OPENINGS_CLOSINGS_SQL = f"""{REGISTRY_CTES},
s AS (SELECT * FROM {_first_per_key("est", "cnpj", SITE_COLUMNS)}
      WHERE cnpj IS NOT NULL AND data_inicio IS NOT NULL
        AND (situacao_cadastral IS DISTINCT FROM '08' OR data_situacao IS NOT NULL)),
e AS (SELECT uf, strftime(data_inicio, '%Y-%m') AS month, 1 AS o, 0 AS c FROM s
      UNION ALL SELECT uf, strftime(data_situacao, '%Y-%m'), 0, 1 FROM s WHERE situacao_cadastral = '08'),
m AS (SELECT uf, month, sum(o)::BIGINT AS opened, sum(c)::BIGINT AS closed FROM e GROUP BY uf, month)
SELECT uf, month, opened, closed,
  (SELECT sum(b.opened - b.closed) FROM m b WHERE b.uf IS NOT DISTINCT FROM m.uf AND b.month <= m.month)::BIGINT AS open_at_end
FROM m"""

REGISTRY_STATISTICS_SQL = f"""{REGISTRY_CTES}, ef AS {EMP_FIRST},
s AS (SELECT e.cnpj, e.cnpj_basico, e.uf, left(e.cnae_fiscal, 2) AS division, ef.porte, ef.capital_social
      FROM est e LEFT JOIN ef USING (cnpj_basico) WHERE e.situacao_cadastral = '02' AND e.cnpj IS NOT NULL),
c AS (SELECT grouping(uf) = 0 AS by_uf, grouping(division) = 0 AS by_division, grouping(porte) = 0 AS by_porte,
        uf, division, porte, cnpj_basico, capital_social, count(DISTINCT cnpj) AS sites
      FROM s GROUP BY cnpj_basico, capital_social, CUBE (uf, division, porte))
SELECT by_uf, by_division, by_porte, uf, division, porte, sum(sites)::BIGINT AS sites,
  count(*)::BIGINT AS companies, sum(capital_social)::DECIMAL(30,2) AS capital
FROM c GROUP BY ALL"""


CORPORATE_GROUPS_SQL = f"""{REGISTRY_CTES.replace("WITH", "WITH RECURSIVE", 1)},
d AS (SELECT regexp_replace(cnpj_cpf_socio, '[^0-9]', '', 'g') AS partner, cnpj_basico AS company FROM soc),
l AS (SELECT DISTINCT left(partner, 8) AS owner, company FROM d
      WHERE length(partner) = 14 AND company IS NOT NULL AND left(partner, 8) <> company),
e AS (SELECT owner AS a, company AS b FROM l UNION SELECT company, owner FROM l),
r AS (SELECT a AS node, a AS reached FROM e UNION SELECT r.node, e.b FROM r JOIN e ON e.a = r.reached),
g AS (SELECT node, min(reached) AS group_id, count(*)::BIGINT AS group_size FROM r GROUP BY node)
SELECT node AS cnpj_basico, group_id, group_size,
  (SELECT count(*) FROM l WHERE company = node)::BIGINT AS owners,
  (SELECT count(*) FROM l WHERE owner = node)::BIGINT AS holdings FROM g"""


SIMILAR_COMPANY_NAMES_SQL = f"""{REGISTRY_CTES},
n AS (SELECT razao_social AS name, count(DISTINCT cnpj_basico)::BIGINT AS companies FROM emp
      WHERE razao_social IS NOT NULL GROUP BY razao_social),
w AS (SELECT name, unnest(regexp_extract_all(lower(name), '[\\p{{L}}\\p{{Nd}}]+')) AS word FROM n),
p AS (SELECT name, '  ' || word || ' ' AS padded, unnest(range(1, length(word) + 2)) AS i FROM w),
t AS (SELECT DISTINCT name, padded[i:i + 2] AS trigram FROM p),
z AS (SELECT name, count(*) AS size FROM t GROUP BY name),
s AS (SELECT a.name AS name_a, b.name AS name_b, count(*) AS shared FROM t a JOIN t b USING (trigram)
      WHERE a.name < b.name GROUP BY ALL)
SELECT name_a, name_b, shared / (za.size + zb.size - shared) AS similarity, na.companies AS companies_a,
  nb.companies AS companies_b
FROM s JOIN z za ON za.name = name_a JOIN z zb ON zb.name = name_b
JOIN n na ON na.name = name_a JOIN n nb ON nb.name = name_b
WHERE 5 * shared >= 4 * (za.size + zb.size - shared)"""


def _references_sql() -> str:
    loaded = {"empresas": "emp", "estabelecimentos": "est", "socios": "soc", "simples": "sim"}
    parts = []
    for table, column, target in REFERENCES:
        value = f"unnest({_TOKENS})" if column == "cnae_fiscal_secundaria" else column
        keys = f"SELECT codigo FROM cl_{target}" if target in L.CODE_LISTS else "SELECT cnpj_basico FROM emp"
        parts.append(
            f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{target}' AS target, count(v)::BIGINT AS used, "
            f"count(v) FILTER (WHERE k IS NULL)::BIGINT AS orphans, count(DISTINCT v) FILTER (WHERE k IS NULL)::BIGINT "
            f"AS missing_values FROM (SELECT {value} AS v FROM {loaded[table]}) "
            f"LEFT JOIN (SELECT DISTINCT * FROM ({keys}) AS t(k)) ON v = k"
        )
    return f"{REGISTRY_CTES} " + " UNION ALL ".join(parts)


AUDIT_REFERENCES_SQL = _references_sql()

STATISTICS_SQL = {
    "audit_references": AUDIT_REFERENCES_SQL,
}
