"""Column expressions: cleaning, typing, formatting and labelling.

Every function here returns a native Spark ``Column``, so cleaning runs inside
whole-stage code generation and never crosses into Python.
"""

from cadastre.functions.cleaning import (
    clean_code,
    clean_date,
    clean_money,
    clean_text,
    compose_cnpj,
    digits_only,
    format_date,
    split_code_list,
)
from cadastre.functions.labels import faixa_etaria_label, porte_label

__all__ = [
    "clean_code",
    "clean_date",
    "clean_money",
    "clean_text",
    "compose_cnpj",
    "digits_only",
    "faixa_etaria_label",
    "format_date",
    "porte_label",
    "split_code_list",
]
