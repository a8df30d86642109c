"""Spark schemas of the staging and warehouse tables.

Every table has a declared schema; nothing is inferred.  Money is an exact
``DECIMAL(18,2)`` so sums never depend on how rows are split across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

MONEY = "decimal(18,2)"
TOTAL = "decimal(28,2)"

STG_PRODUCTS = ("product_id BIGINT, name STRING, category STRING, price DECIMAL(18,2), "
                "stock BIGINT, source STRING")
STG_CUSTOMERS = ("customer_id BIGINT, full_name STRING, email STRING, phone STRING, "
                 "city STRING, country STRING, source STRING")
STG_ORDERS = "order_id BIGINT, customer_id BIGINT, order_date STRING, status STRING, source STRING"
STG_ORDER_LINES = ("order_id BIGINT, product_id BIGINT, quantity BIGINT, amount DECIMAL(18,2), "
                   "source STRING")

DIM_PRODUCT = ("product_id BIGINT, name STRING, category STRING, price DECIMAL(18,2), "
               "stock BIGINT, created_at TIMESTAMP, updated_at TIMESTAMP")
DIM_CUSTOMER = ("customer_id BIGINT, full_name STRING, email STRING, phone STRING, city STRING, "
                "country STRING, created_at TIMESTAMP, updated_at TIMESTAMP")
DIM_DATE = ("date_id INT, date DATE, year INT, month INT, quarter INT, iso_week INT, "
            "weekday INT, month_name STRING, day_name STRING")
DIM_CHANNEL = "channel_id BIGINT, name STRING, description STRING, created_at TIMESTAMP"

FACT_SALES = ("sale_id BIGINT, order_id BIGINT, product_id BIGINT, customer_id BIGINT, "
              "date_id INT, quantity BIGINT, amount DECIMAL(18,2), year INT")
FACT_REVIEWS = ("review_id BIGINT, product_id BIGINT, customer_id BIGINT, date_id INT, "
                "channel_id BIGINT, rating INT, sentiment STRING, comment STRING, "
                "external_id STRING")

# Reader outputs: staging columns plus the position that orders rows in a source.
CSV_PRODUCT_ROWS = ("product_id BIGINT, name STRING, category STRING, price DECIMAL(18,2), "
                    "stock BIGINT, file_name STRING, line_no BIGINT")
CSV_CUSTOMER_ROWS = ("customer_id BIGINT, full_name STRING, email STRING, phone STRING, "
                     "city STRING, country STRING, file_name STRING, line_no BIGINT")
CSV_ORDER_ROWS = ("order_id BIGINT, customer_id BIGINT, order_date STRING, status STRING, "
                  "file_name STRING, line_no BIGINT")
CSV_ORDER_LINE_ROWS = ("order_id BIGINT, product_id BIGINT, quantity BIGINT, "
                       "amount DECIMAL(18,2), file_name STRING, line_no BIGINT")
DB_ORDER_ROWS = "order_id BIGINT, customer_id BIGINT, order_date STRING, status STRING"
DB_ORDER_LINE_ROWS = "order_id BIGINT, product_id BIGINT, quantity BIGINT, amount DECIMAL(18,2)"
API_PRODUCT_ROWS = ("product_id BIGINT, name STRING, category STRING, price DECIMAL(18,2), "
                    "stock BIGINT, response_id BIGINT, element_no INT")
API_CUSTOMER_ROWS = ("customer_id BIGINT, full_name STRING, email STRING, phone STRING, "
                     "city STRING, country STRING, response_id BIGINT, element_no INT")

# Value columns of each staged entity, in staging order.
ENTITY_KEYS = {
    "products": ["product_id"],
    "customers": ["customer_id"],
    "orders": ["order_id"],
    "order_lines": ["order_id", "product_id"],
}
ENTITY_VALUES = {
    "products": ["product_id", "name", "category", "price", "stock"],
    "customers": ["customer_id", "full_name", "email", "phone", "city", "country"],
    "orders": ["order_id", "customer_id", "order_date", "status"],
    "order_lines": ["order_id", "product_id", "quantity", "amount"],
}
ENTITY_STAGING = {
    "products": STG_PRODUCTS,
    "customers": STG_CUSTOMERS,
    "orders": STG_ORDERS,
    "order_lines": STG_ORDER_LINES,
}
ENTITIES = ("products", "customers", "orders", "order_lines")


def struct_of(ddl: str) -> StructType:
    """Parse a DDL column list into a StructType."""
    return StructType.fromDDL(ddl)


def empty(spark: SparkSession, ddl: str) -> DataFrame:
    """An empty DataFrame with the given schema."""
    return spark.createDataFrame([], struct_of(ddl))


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select and cast ``df``'s columns to exactly the schema ``ddl``."""
    from pyspark.sql import functions as F
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in struct_of(ddl).fields])
