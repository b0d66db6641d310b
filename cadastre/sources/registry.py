"""The registry as ten DataFrames, read raw and cleaned lazily, or typed.

A folder may hold a table in either of two forms:

- raw: ``<dir>/<name>.parquet``, all strings as the dumps deliver them; the
  loads are applied as lazy projections, so a query runs straight over a
  raw snapshot;
- typed: ``<dir>/<name>``, written by the load jobs; filters on cleaned codes
  reach the Parquet scan (row-group statistics, partition pruning).

``Registry.open`` takes, per table, the typed form when present, else the raw
one; ``from_raw`` and ``from_typed`` force one form. ``from_catalog`` reads
tables that are registered by name, such as those divided by company.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadastre import layouts as L
from cadastre.operators.loads import load_table
from cadastre.sinks import is_written, read_current


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One raw or typed table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class Registry:
    """The cleaned registry tables, built on first use.

    Each table is opened on first use, so a job that touches two tables
    never plans the other eight."""

    def __init__(self, spark: SparkSession, tables_dir: str, typed: bool | None = None):
        self._spark = spark
        self._dir = tables_dir
        self._typed = typed
        self._cache: dict[str, DataFrame] = {}

    @classmethod
    def open(cls, spark: SparkSession, tables_dir: str) -> "Registry":
        return cls(spark, tables_dir, typed=None)

    @classmethod
    def from_raw(cls, spark: SparkSession, tables_dir: str) -> "Registry":
        return cls(spark, tables_dir, typed=False)

    @classmethod
    def from_typed(cls, spark: SparkSession, tables_dir: str) -> "Registry":
        return cls(spark, tables_dir, typed=True)

    @classmethod
    def from_catalog(cls, spark: SparkSession, names: dict[str, str], tables_dir: str) -> "Registry":
        """The typed tables registered under ``names``; the others from ``tables_dir``."""
        registry = cls(spark, tables_dir)
        registry._cache = {table: spark.table(name) for table, name in names.items()}
        return registry

    def table(self, name: str) -> DataFrame:
        if name not in L.ALL_TABLES:
            raise ValueError(f"unknown registry table: {name}")
        if name not in self._cache:
            folder = f"{self._dir.rstrip('/')}/{name}"
            typed = self._typed
            if typed is None:
                typed = is_written(self._spark, folder)
            if typed:
                self._cache[name] = read_current(self._spark, folder)
            else:
                self._cache[name] = load_table(read_table(self._spark, self._dir, name), name)
        return self._cache[name]

    def code_list(self, name: str) -> DataFrame:
        if name not in L.CODE_LISTS:
            raise ValueError(f"unknown code list: {name}")
        return self.table(name)

    @property
    def estabelecimentos(self) -> DataFrame:
        return self.table("estabelecimentos")

    @property
    def empresas(self) -> DataFrame:
        return self.table("empresas")

    @property
    def socios(self) -> DataFrame:
        return self.table("socios")

    @property
    def simples(self) -> DataFrame:
        return self.table("simples")

    @property
    def code_lists(self) -> "_CodeLists":
        return _CodeLists(self)


class _CodeLists:
    """Mapping view of the code lists that builds each on first use."""

    def __init__(self, registry: Registry):
        self._r = registry

    def __getitem__(self, name: str) -> DataFrame:
        return self._r.code_list(name)

    def keys(self):
        return L.CODE_LISTS
