"""The warehouse store: versioned Parquet tables published atomically.

Plain Parquet has no transactions, and overwriting a path that the same plan
reads deletes the input first.  So every write goes to a brand-new version
folder ``<root>/tables/<name>/v-<id>``, and a load becomes visible only when
a new *manifest* naming the current version of every table is committed.

A manifest is a tiny JSON table written by Spark to
``<root>/_manifests/seq=<n>``.  Spark's commit protocol moves its file into
place only when the write job commits, so a manifest is either complete or
invisible; readers take the highest ``seq``.  A job that dies half way leaves
unreferenced version folders and the previous manifest in force, and a rerun
simply writes new versions.  One writer per warehouse is assumed.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.session import PIECE

TABLE_SCHEMAS = {
    "stg_products": schemas.STG_PRODUCTS,
    "stg_customers": schemas.STG_CUSTOMERS,
    "stg_orders": schemas.STG_ORDERS,
    "stg_order_lines": schemas.STG_ORDER_LINES,
    "dim_product": schemas.DIM_PRODUCT,
    "dim_customer": schemas.DIM_CUSTOMER,
    "dim_date": schemas.DIM_DATE,
    "dim_channel": schemas.DIM_CHANNEL,
    "fact_sales": schemas.FACT_SALES,
    "fact_reviews": schemas.FACT_REVIEWS,
    "sales_totals": "total_by STRING, member STRING, orders BIGINT, units BIGINT, revenue DECIMAL(28,2)",
    # Every staged line joined to its order, before the publish gate.
    "sales_candidates": ("order_id BIGINT, product_id BIGINT, quantity BIGINT, "
                         "amount DECIMAL(18,2), customer_id BIGINT, date_id INT, year INT"),
    "quarantine_reviews": ("external_id STRING, product_id BIGINT, customer_id BIGINT, "
                           "review_date DATE, channel STRING, rating INT, comment STRING, "
                           "received_at TIMESTAMP, reasons ARRAY<STRING>"),
}

STAGING_TABLES = {"products": "stg_products", "customers": "stg_customers",
                  "orders": "stg_orders", "order_lines": "stg_order_lines"}

MANIFEST_SCHEMA = "kind STRING, name STRING, value STRING"
PATH_SEPARATOR = "\n"
#: Tables are written once and read often, over a network: a quarter less to move is worth some more time to write.
COMPRESSION = "zstd"


class Warehouse:
    """A folder of versioned tables plus the manifest that says which are current."""

    def __init__(self, spark: SparkSession, root: str, fresh: bool = False):
        """Open the warehouse at ``root``; ``fresh`` declares a brand-new,
        empty folder, so there is no manifest to read."""
        self.spark = spark
        self.root = root.rstrip("/")
        self._seq: int | None = 0 if fresh else None
        self._tables: dict[str, str] = {}
        self._meta: dict[str, str] = {}

    # -- manifest -------------------------------------------------------------
    def _load(self) -> None:
        if self._seq is not None:
            return
        try:
            df = self.spark.read.schema(MANIFEST_SCHEMA + ", seq BIGINT").json(
                f"{self.root}/_manifests")
            latest = df.agg(F.max("seq")).first()[0]
        except AnalysisException:
            latest = None
        self._seq = int(latest) if latest is not None else 0
        if latest is not None:
            for row in df.where(F.col("seq") == latest).collect():
                target = self._tables if row["kind"] == "table" else self._meta
                target[row["name"]] = row["value"]

    def refresh(self) -> "Warehouse":
        """Forget the cached manifest and read the latest one again."""
        self._seq = None
        self._tables, self._meta = {}, {}
        self._load()
        return self

    @property
    def sequence(self) -> int:
        self._load()
        return int(self._seq or 0)

    def tables(self) -> dict[str, str]:
        self._load()
        return dict(self._tables)

    def meta(self, key: str, default: str | None = None) -> str | None:
        self._load()
        return self._meta.get(key, default)

    def has(self, name: str) -> bool:
        self._load()
        return name in self._tables

    # -- reading and writing --------------------------------------------------
    def read(self, name: str) -> DataFrame:
        """The published version of ``name`` (an empty table if never published)."""
        self._load()
        if name not in self._tables and name not in TABLE_SCHEMAS:
            raise KeyError(f"table {name} has not been published")
        return self.read_folders(name, self.paths(name))

    def read_folders(self, name: str, folders: list[str]) -> DataFrame:
        """The rows of ``name`` in ``folders``: whole versions, or single partitions of them.

        Partitions of different versions are read apart, as Spark finds the
        partition columns below one root only.
        """
        ddl = TABLE_SCHEMAS.get(name)
        if not folders:
            return schemas.empty(self.spark, ddl)
        by_root: dict[str, list[str]] = {}
        for folder in folders:
            root, _, last = folder.rpartition("/")
            by_root.setdefault(root if "=" in last else "", []).append(folder)
        parts = []
        for root, same in by_root.items():
            reader = self.spark.read.option("basePath", root) if root else self.spark.read
            parts.append((reader.schema(schemas.struct_of(ddl)) if ddl is not None else reader).parquet(*same))
        return reduce(DataFrame.unionByName, parts)

    def paths(self, name: str) -> list[str]:
        """Folders holding the published rows of ``name`` (appends add folders)."""
        self._load()
        return [p for p in self._tables.get(name, "").split(PATH_SEPARATOR) if p]

    def read_or(self, name: str, fallback: DataFrame) -> DataFrame:
        return self.read(name) if self.has(name) else fallback

    def new_version_path(self, name: str) -> str:
        return f"{self.root}/tables/{name}/v-{uuid.uuid4().hex}"

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a new, unpublished version of ``name``; returns its path."""
        path = self.new_version_path(name)
        ddl = TABLE_SCHEMAS.get(name)
        out = schemas.conform(df, ddl) if ddl is not None else df
        writer = out.write.mode("errorifexists").option("compression", COMPRESSION).option("parquet.block.size", PIECE)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def appended(self, name: str, new_path: str) -> str:
        """Manifest value for ``name`` with the folder ``new_path`` appended.

        Appending never rewrites existing rows: the table becomes the union of
        its folders, published like any other version.
        """
        return PATH_SEPARATOR.join(self.paths(name) + [new_path])

    def publish(self, tables: dict[str, str], meta: dict[str, str] | None = None) -> int:
        """Make the given versions current, together, in one manifest commit."""
        self._load()
        merged = dict(self._tables)
        merged.update(tables)
        merged_meta = dict(self._meta)
        merged_meta.update(meta or {})
        seq = int(self._seq or 0) + 1
        rows = [("table", k, v) for k, v in sorted(merged.items())]
        rows += [("meta", k, v) for k, v in sorted(merged_meta.items())]
        (self.spark.createDataFrame(rows, schemas.struct_of(MANIFEST_SCHEMA)).coalesce(1)
         .write.mode("errorifexists").json(f"{self.root}/_manifests/seq={seq}"))
        self._seq, self._tables, self._meta = seq, merged, merged_meta
        return seq
