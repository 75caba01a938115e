"""Typed access to the warehouse tables and the request feeds.

A :class:`Warehouse` bundles one DataFrame per table. Tables are read with
their declared schema (never inferred), so every operator sees the same
types whatever the files carry.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shoplake.sources.tables import (
    CUSTOMER_REQUESTS_SCHEMA,
    FEEDS,
    ORDER_REQUESTS_SCHEMA,
    SPECS,
    WAREHOUSE_TABLES,
)

DEFAULT_LAYOUT = "{root}/{table}.parquet"


def table_path(root: str, table: str, layout: str = DEFAULT_LAYOUT) -> str:
    return layout.format(root=root.rstrip("/"), table=table)


def read_table(spark: SparkSession, root: str, table: str, layout: str = DEFAULT_LAYOUT) -> DataFrame:
    """Reads one warehouse table with its declared schema."""
    spec = SPECS[table]
    return spark.read.schema(spec.schema).parquet(table_path(root, table, layout))


class Warehouse:
    """The ten warehouse tables, one DataFrame each (``wh.products``, ``wh.order_items``, ...).

    Tables given as DataFrames are used as they are; tables loaded from a folder are read on
    first use, so a job only lists and plans the files it needs.
    """

    TABLES = tuple(s.name for s in WAREHOUSE_TABLES)

    def __init__(self, **tables: DataFrame | Callable[[], DataFrame]):
        missing = set(self.TABLES) - set(tables)
        if missing:
            raise ValueError(f"missing tables: {sorted(missing)}")
        self._sources = dict(tables)
        self._frames: dict[str, DataFrame] = {}

    @classmethod
    def load(cls, spark: SparkSession, root: str, layout: str = DEFAULT_LAYOUT) -> Warehouse:
        """Tables found under ``root`` (one Parquet dataset per table), read when first used."""
        return cls(**{n: partial(read_table, spark, root, n, layout) for n in cls.TABLES})

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            source = self._sources[name]
            self._frames[name] = source if isinstance(source, DataFrame) else source()
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in self.TABLES:
            raise AttributeError(name)
        return self.table(name)

    def with_tables(self, **tables: DataFrame) -> Warehouse:
        return Warehouse(**{**self._sources, **tables})

    def with_appended(self, **rows: DataFrame) -> Warehouse:
        """This warehouse with ``rows`` added to the named tables."""
        return self.with_tables(**{n: self.table(n).unionByName(df.select(self.table(n).columns)) for n, df in rows.items()})

    def register_views(self, prefix: str = "") -> None:
        """Registers every table as a temporary view for SQL users."""
        for name in self.TABLES:
            self.table(name).createOrReplaceTempView(prefix + name)


def read_order_requests(spark: SparkSession, root: str, layout: str = DEFAULT_LAYOUT) -> DataFrame:
    return spark.read.schema(ORDER_REQUESTS_SCHEMA).parquet(table_path(root, "order_requests", layout))


def read_customer_requests(spark: SparkSession, root: str, layout: str = DEFAULT_LAYOUT) -> DataFrame:
    return spark.read.schema(CUSTOMER_REQUESTS_SCHEMA).parquet(table_path(root, "customer_requests", layout))


def read_feed(spark: SparkSession, root: str, table: str, layout: str = DEFAULT_LAYOUT) -> DataFrame:
    """Reads one request feed (a key of ``FEEDS``) with its declared schema."""
    return spark.read.schema(FEEDS[table]).parquet(table_path(root, table, layout))


def unregister(spark: SparkSession, table: str) -> None:
    """Frees the name of an external table, whose files stay; a managed table is refused."""
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{table} exists and is not an external table")
        spark.sql(f"DROP TABLE {table}")
