"""Fixed layouts of the registry: column order, code widths and labels.

The registry's dumps are positional, so the column lists below define the
tables: a field's position in a record names it.
"""

from __future__ import annotations

# Site table, in dump order (30 fields).
ESTABELECIMENTOS_FIELDS = (
    "cnpj_basico", "cnpj_ordem", "cnpj_dv", "matriz_filial", "nome_fantasia",
    "situacao_cadastral", "data_situacao", "motivo_situacao", "cidade_exterior",
    "pais", "data_inicio", "cnae_fiscal", "cnae_fiscal_secundaria",
    "tipo_logradouro", "logradouro", "numero", "complemento", "bairro", "cep",
    "uf", "municipio", "ddd_1", "telefone_1", "ddd_2", "telefone_2", "ddd_fax",
    "fax", "email", "situacao_especial", "data_situacao_especial",
)

# Company table, in dump order (7 fields).
EMPRESAS_FIELDS = (
    "cnpj_basico", "razao_social", "natureza_juridica",
    "qualificacao_do_responsavel", "capital_social", "porte", "ente_federativo",
)

# Partner table, in dump order (11 fields).
SOCIOS_FIELDS = (
    "cnpj_basico", "identificador_socio", "nome_socio", "cnpj_cpf_socio",
    "qualificacao_socio", "data_entrada_sociedade", "pais",
    "representante_legal", "nome_representante", "qualificacao_representante",
    "faixa_etaria",
)

# Tax-option table, in dump order (7 fields).
SIMPLES_FIELDS = (
    "cnpj_basico", "opcao_simples", "data_opcao_simples",
    "data_exclusao_simples", "opcao_mei", "data_opcao_mei", "data_exclusao_mei",
)

CODE_LIST_FIELDS = ("codigo", "descricao")

# Code width of each code list's key.
CODE_LIST_WIDTHS = {
    "cnaes": 7,
    "motivos": 2,
    "municipios": 4,
    "naturezas": 4,
    "paises": 3,
    "qualificacoes": 2,
}
CODE_LISTS = tuple(CODE_LIST_WIDTHS)

LARGE_TABLES = ("empresas", "estabelecimentos", "socios", "simples")
ALL_TABLES = LARGE_TABLES + CODE_LISTS

TABLE_FIELDS = {
    "empresas": EMPRESAS_FIELDS,
    "estabelecimentos": ESTABELECIMENTOS_FIELDS,
    "socios": SOCIOS_FIELDS,
    "simples": SIMPLES_FIELDS,
    **{name: CODE_LIST_FIELDS for name in CODE_LISTS},
}

# Number of fields a record of each table must have.
TABLE_WIDTHS = {name: len(fields) for name, fields in TABLE_FIELDS.items()}

# Code columns and their widths; a code is zero-padded and cut to its width.
ESTABELECIMENTOS_CODES = {
    "cnpj_basico": 8, "cnpj_ordem": 4, "cnpj_dv": 2, "matriz_filial": 1,
    "situacao_cadastral": 2, "motivo_situacao": 2, "pais": 3,
    "cnae_fiscal": 7, "cep": 8, "uf": 2, "municipio": 4,
    "ddd_1": 2, "ddd_2": 2, "ddd_fax": 2,
}
ESTABELECIMENTOS_DATES = ("data_situacao", "data_inicio", "data_situacao_especial")

EMPRESAS_CODES = {
    "cnpj_basico": 8, "natureza_juridica": 4,
    "qualificacao_do_responsavel": 2, "porte": 2,
}
EMPRESAS_MONEY = ("capital_social",)

SOCIOS_CODES = {
    "cnpj_basico": 8, "identificador_socio": 1, "qualificacao_socio": 2,
    "pais": 3, "qualificacao_representante": 2, "faixa_etaria": 1,
}
SOCIOS_DATES = ("data_entrada_sociedade",)

SIMPLES_CODES = {"cnpj_basico": 8, "opcao_simples": 1, "opcao_mei": 1}
SIMPLES_DATES = (
    "data_opcao_simples", "data_exclusao_simples", "data_opcao_mei",
    "data_exclusao_mei",
)

# Maximum text widths the registry's database enforced; audited, not enforced.
TEXT_WIDTHS = {
    "empresas": {"razao_social": 200, "ente_federativo": 100},
    "estabelecimentos": {
        "nome_fantasia": 200, "cidade_exterior": 100, "tipo_logradouro": 50,
        "logradouro": 200, "numero": 20, "complemento": 100, "bairro": 100,
        "telefone_1": 15, "telefone_2": 15, "fax": 15, "email": 150,
        "situacao_especial": 100,
    },
    "socios": {"nome_socio": 200, "cnpj_cpf_socio": 20, "nome_representante": 200},
    "cnaes": {"descricao": 300},
    "motivos": {"descricao": 200},
    "municipios": {"descricao": 100},
    "naturezas": {"descricao": 200},
    "paises": {"descricao": 100},
    "qualificacoes": {"descricao": 200},
}

# File-name tokens that route a dump file to its table, tried in this order.
NAME_TOKENS = (
    ("EMPRE", "empresas"),
    ("ESTABELE", "estabelecimentos"),
    ("SOCIO", "socios"),
    ("SIMPLES", "simples"),
    ("CNAE", "cnaes"),
    ("MOTI", "motivos"),
    ("MUNIC", "municipios"),
    ("NATJU", "naturezas"),
    ("PAIS", "paises"),
    ("QUALS", "qualificacoes"),
)

# Size-class labels of the registry (porte).
PORTE_LABELS = {
    "00": "Não informado",
    "01": "Micro empresa",
    "03": "Empresa de pequeno porte",
    "05": "Demais",
}

# Age-band labels of the registry (faixa_etaria).
FAIXA_ETARIA_LABELS = {
    "0": "Não informada",
    "1": "Entre 0 a 12 anos",
    "2": "Entre 13 a 20 anos",
    "3": "Entre 21 a 30 anos",
    "4": "Entre 31 a 40 anos",
    "5": "Entre 41 a 50 anos",
    "6": "Entre 51 a 60 anos",
    "7": "Entre 61 a 70 anos",
    "8": "Entre 71 a 80 anos",
    "9": "Maior de 80 anos",
}

# Lower- and upper-case accented letters used in Portuguese.
PORTUGUESE_ACCENTS = "áàâãéêíóôõúüçÁÀÂÃÉÊÍÓÔÕÚÜÇ"

# Bytes that Windows-1252 leaves undefined.
CP1252_UNDEFINED = (0x81, 0x8D, 0x8F, 0x90, 0x9D)

MAX_PAGE_SIZE = 1000
DEFAULT_PAGE_SIZE = 100
