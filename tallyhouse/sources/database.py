"""The operational order database: orders and order lines.

The tables are read in full under canonical column names.  A missing table,
or one lacking a required column, yields no rows for that entity rather than
an error, so the other sources still load.  Over JDBC the table is read in
parallel key ranges; the ranges cover every row, including keys outside the
sampled bounds, so splitting never changes the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.functions.numbers import money_from_double

# Column names of the operational tables as the source system spells them,
# mapped to canonical names; canonical names are accepted as they are.
DB_COLUMNS = {"OrderID": "order_id", "CustomerID": "customer_id", "OrderDate": "order_date",
              "Status": "status", "ProductID": "product_id", "Quantity": "quantity",
              "TotalPrice": "total_price"}

ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "status"]
ORDER_LINE_COLUMNS = ["order_id", "product_id", "quantity", "total_price"]


def _canonical(df: DataFrame) -> DataFrame:
    return df.select([F.col(f"`{c}`").alias(DB_COLUMNS.get(c, c)) for c in df.columns])


def db_order_rows(spark: SparkSession, table: DataFrame | None) -> DataFrame:
    """Orders as stored: date text unchanged, a NULL status stays NULL."""
    if table is None:
        return schemas.empty(spark, schemas.DB_ORDER_ROWS)
    df = _canonical(table)
    if not set(ORDER_COLUMNS).issubset(df.columns):
        return schemas.empty(spark, schemas.DB_ORDER_ROWS)
    return df.select(F.col("order_id").cast("bigint"), F.col("customer_id").cast("bigint"),
                     F.col("order_date").cast("string"), F.col("status").cast("string"))


def db_order_line_rows(spark: SparkSession, table: DataFrame | None) -> DataFrame:
    """Order lines with ``amount`` as exact money rounded half-up from the
    stored binary float's shortest decimal form."""
    if table is None:
        return schemas.empty(spark, schemas.DB_ORDER_LINE_ROWS)
    df = _canonical(table)
    if not set(ORDER_LINE_COLUMNS).issubset(df.columns):
        return schemas.empty(spark, schemas.DB_ORDER_LINE_ROWS)
    price = F.col("total_price")
    amount = money_from_double(price.cast("double")) if dict(df.dtypes)["total_price"] in (
        "double", "float") else price.try_cast("decimal(18,2)")
    return df.select(F.col("order_id").cast("bigint"), F.col("product_id").cast("bigint"),
                     F.col("quantity").cast("bigint"), amount.alias("amount"))


def read_jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
                    num_partitions: int = 16, properties: dict[str, str] | None = None
                    ) -> DataFrame:
    """Read a database table over JDBC, in ``num_partitions`` key ranges when a
    numeric ``partition_column`` is given.

    The bounds come from one MIN/MAX query that Spark pushes down to the
    database (so the dialect quotes the column); keys outside them still land
    in the first or last range.
    """
    props = dict(properties or {})
    if not partition_column:
        return spark.read.jdbc(url, table, properties=props)
    bounds = (spark.read.format("jdbc").options(url=url, dbtable=table, pushDownAggregate="true",
                                                **props).load()
              .agg(F.min(partition_column), F.max(partition_column)).first())
    if bounds is None or bounds[0] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=int(bounds[0]),
                           upperBound=int(bounds[1]) + 1, numPartitions=num_partitions,
                           properties=props)
