"""The four CSV extracts: products, customers, orders and order lines.

Input is a *line table* per extract: one row per data line of the file, with
``file_name`` and ``line_no`` giving its position and every field kept as the
text found in the file (``""`` for an empty field, NULL for a field missing
from a short row).  :func:`read_csv_files` turns real CSV files into the same
shape, so everything downstream is shared.

Typing is strict and all or nothing: if any numeric field of any of the four
extracts fails, the whole CSV source fails and yields no rows for any entity
(a half-loaded CSV source would silently mix old and new exports).
Every failing field can be listed with :meth:`CsvExtract.cast_failures`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.functions.numbers import strict_integer, strict_money
from tallyhouse.functions.text import or_empty, strip_unicode
from tallyhouse.session import parallel
from tallyhouse.sources.tables import read_optional

# Line-table names of the four extracts.
LINE_TABLES = {
    "products": "product_csv",
    "customers": "customer_csv",
    "orders": "order_csv",
    "order_lines": "order_line_csv",
}

# Header names of the CSV files as exported, mapped to line-table columns.
CSV_HEADERS = {
    "products": {"ProductID": "product_id", "ProductName": "product_name",
                 "Category": "category", "Price": "price", "Stock": "stock"},
    "customers": {"CustomerID": "customer_id", "FirstName": "first_name",
                  "LastName": "last_name", "Email": "email", "Phone": "phone",
                  "City": "city", "Country": "country"},
    "orders": {"OrderID": "order_id", "CustomerID": "customer_id",
               "OrderDate": "order_date", "Status": "status"},
    "order_lines": {"OrderID": "order_id", "ProductID": "product_id",
                    "Quantity": "quantity", "TotalPrice": "total_price"},
}

# Numeric fields per extract and whether each is an integer or money.
NUMERIC_FIELDS = {
    "products": {"product_id": "integer", "price": "money", "stock": "integer"},
    "customers": {"customer_id": "integer"},
    "orders": {"order_id": "integer", "customer_id": "integer"},
    "order_lines": {"order_id": "integer", "product_id": "integer",
                    "quantity": "integer", "total_price": "money"},
}

ROW_SCHEMAS = {
    "products": schemas.CSV_PRODUCT_ROWS,
    "customers": schemas.CSV_CUSTOMER_ROWS,
    "orders": schemas.CSV_ORDER_ROWS,
    "order_lines": schemas.CSV_ORDER_LINE_ROWS,
}

FAILURES_SCHEMA = ("table_name STRING, file_name STRING, line_no BIGINT, "
                   "column_name STRING, raw_value STRING")


def _parse(kind: str, c: Column) -> Column:
    return strict_integer(c) if kind == "integer" else strict_money(c)


def required_columns(entity: str) -> list[str]:
    return list(CSV_HEADERS[entity].values())


def typed_rows(entity: str, lines: DataFrame) -> DataFrame:
    """Typed rows of one extract plus ``_bad``: does any numeric field fail."""
    c = F.col
    if entity == "products":
        cols = [strict_integer(c("product_id")).alias("product_id"),
                or_empty(c("product_name")).alias("name"),
                or_empty(c("category")).alias("category"),
                strict_money(c("price")).alias("price"),
                strict_integer(c("stock")).alias("stock")]
    elif entity == "customers":
        full = F.concat(or_empty(c("first_name")), F.lit(" "), or_empty(c("last_name")))
        cols = [strict_integer(c("customer_id")).alias("customer_id"),
                strip_unicode(full).alias("full_name"),
                or_empty(c("email")).alias("email"),
                or_empty(c("phone")).alias("phone"),
                or_empty(c("city")).alias("city"),
                or_empty(c("country")).alias("country")]
    elif entity == "orders":
        cols = [strict_integer(c("order_id")).alias("order_id"),
                strict_integer(c("customer_id")).alias("customer_id"),
                c("order_date").alias("order_date"),
                or_empty(c("status")).alias("status")]
    else:
        cols = [strict_integer(c("order_id")).alias("order_id"),
                strict_integer(c("product_id")).alias("product_id"),
                strict_integer(c("quantity")).alias("quantity"),
                strict_money(c("total_price")).alias("amount")]
    typed = lines.select(*cols, c("file_name"), c("line_no").cast("bigint").alias("line_no"))
    # A numeric field failed exactly when its parsed column is NULL; flagging
    # from the parsed columns parses each field once.
    parsed = {"total_price": "amount"}
    bad = reduce(lambda a, b: a | b, [c(parsed.get(name, name)).isNull()
                                      for name in NUMERIC_FIELDS[entity]])
    return typed.withColumn("_bad", bad)


class CsvExtract:
    """The four CSV extracts of one export, as line tables (None when absent)."""

    def __init__(self, spark: SparkSession, lines: dict[str, DataFrame | None]):
        self.spark = spark
        self.lines = {e: lines.get(e) for e in schemas.ENTITIES}

    @classmethod
    def from_line_tables(cls, spark: SparkSession, folder: str) -> "CsvExtract":
        """Read ``product_csv``, ``customer_csv``, ``order_csv`` and ``order_line_csv``."""
        return cls(spark, {e: read_optional(spark, folder, t) for e, t in LINE_TABLES.items()})

    @classmethod
    def from_csv_files(cls, spark: SparkSession, paths: dict[str, str], multi_line: bool | None = None) -> "CsvExtract":
        """Read real CSV files (one path or glob per entity) by header name; see :func:`read_csv_files`."""
        return cls(spark, {e: read_csv_files(spark, p, e, multi_line) for e, p in paths.items()})

    def has_columns(self, entity: str) -> bool:
        df = self.lines[entity]
        return df is not None and set(required_columns(entity)).issubset(df.columns)

    def typed(self, entity: str) -> DataFrame:
        """Typed rows with their position and a ``_bad`` flag, before the gate.

        An extract that is absent or lacks a required header yields no rows;
        extra columns are ignored and column order is free.
        """
        if not self.has_columns(entity):
            return schemas.empty(self.spark, ROW_SCHEMAS[entity] + ", _bad BOOLEAN")
        return typed_rows(entity, self.lines[entity])

    def cast_failures(self) -> DataFrame:
        """One row per numeric field that fails its strict type."""
        parts = []
        for entity, fields in NUMERIC_FIELDS.items():
            if not self.has_columns(entity):
                continue
            lines = self.lines[entity]
            checks = F.array(*[
                F.struct(F.lit(name).alias("column_name"), F.col(name).alias("raw_value"),
                         _parse(kind, F.col(name)).isNull().alias("failed"))
                for name, kind in fields.items()])
            # Failing lines are rare: keep only them before exploding their fields.
            any_failed = reduce(lambda a, b: a | b, [_parse(kind, F.col(name)).isNull()
                                                     for name, kind in fields.items()])
            parts.append(
                lines.where(any_failed)
                .select(F.lit(LINE_TABLES[entity]).alias("table_name"), "file_name",
                             F.col("line_no").cast("bigint").alias("line_no"),
                             F.explode(checks).alias("c"))
                .where("c.failed")
                .select("table_name", "file_name", "line_no", "c.column_name", "c.raw_value"))
        if not parts:
            return schemas.empty(self.spark, FAILURES_SCHEMA)
        return reduce(DataFrame.unionByName, parts)

    def failure_count(self) -> int:
        """Number of failing lines over all four extracts (one small job)."""
        parts = [self.typed(e).agg(F.count_if("_bad").alias("n")) for e in schemas.ENTITIES]
        return int(reduce(DataFrame.unionByName, parts).agg(F.sum("n")).first()[0] or 0)

    def rows(self, entity: str, checked_ok: bool | None = None) -> DataFrame:
        """Gated typed rows: no rows at all when any CSV numeric field fails."""
        ok = self.failure_count() == 0 if checked_ok is None else checked_ok
        if not ok:
            return schemas.empty(self.spark, ROW_SCHEMAS[entity])
        return self.typed(entity).drop("_bad")


def read_csv_files(spark: SparkSession, path: str, entity: str,
                   multi_line: bool | None = None) -> DataFrame | None:
    """Read CSV files into the line-table shape of ``entity``; None if there are none.

    Every field is read as text and found by its header name: files whose columns
    stand in different orders are read separately, as Spark binds by position.
    Doubled quotes are the escape, and a byte-order mark before the first header is
    ignored.  With ``multi_line``, fields may hold line breaks, but one task reads a
    whole file; the default is on for products and customers, whose texts may hold
    them, and off for orders and order lines, which are large and have none.

    ``file_name`` is the whole path, so files of one name in several folders stay apart.
    ``line_no`` increases with the record's position in its file; it is the byte at
    which the record's split begins plus the record's number there.
    """
    multi_line = entity in ("products", "customers") if multi_line is None else multi_line
    reader = (spark.read.option("header", True).option("multiLine", multi_line)
              .option("escape", '"').option("encoding", "UTF-8"))
    try:
        files = spark.read.text(path).inputFiles()
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return None
        raise
    by_header: dict[tuple[str, ...], list[str]] = {}
    for file, header in zip(files, parallel(lambda f: tuple(reader.csv(f).columns), files)):
        by_header.setdefault(header, []).append(file)
    renames = CSV_HEADERS[entity]
    in_partition = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    parts = []
    for header, same in by_header.items():
        fields = [F.col(f"`{name}`").alias(renames[name.lstrip("\ufeff")]) for name in header
                  if name.lstrip("\ufeff") in renames]
        parts.append(reader.csv(same).select(
            *fields, F.col("_metadata.file_path").alias("file_name"),
            (F.col("_metadata.file_block_start") + in_partition + 2).alias("line_no")))
    # A file that lacks a required header yields no rows.
    whole = [p for p in parts if set(required_columns(entity)).issubset(p.columns)]
    return reduce(DataFrame.unionByName, whole or parts[:1]) if parts else None
