"""The sales fact: one row per order line joined to its order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_key_from_text
from tallyhouse.operators.ids import numbered, target_partitions
from tallyhouse.operators.merge import candidates, last_writer_wins

FACT_COLUMNS = ["sale_id", "order_id", "product_id", "customer_id", "date_id", "quantity",
                "amount", "year"]
#: Rows of orders and lines that one task sorts at most, on average.
ROWS_PER_TASK = 2_000_000


def with_date_columns(df: DataFrame) -> DataFrame:
    key = date_key_from_text(F.col("order_date"))
    return (df.withColumn("date_id", key.try_cast("int"))
            .withColumn("year", F.floor(F.col("date_id") / 10000).cast("int")))


def staged_sales_candidates(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Staged lines joined to staged orders; lines whose order is in no source
    vanish.  Every status counts as a sale and amounts are taken as given."""
    dated = with_date_columns(orders.select("order_id", "customer_id", "order_date")).drop("order_date")
    return lines.select("order_id", "product_id", "quantity", "amount").join(dated, "order_id")


def in_sale_order(lines: DataFrame, orders: DataFrame, position: list[str] | None = None) -> DataFrame:
    """Lines with the customer and day of their order, sorted as their sale ids will follow:
    by order, product and ``position``.

    ``orders`` has one row per order.  Orders and lines are shuffled together, once, so that each
    order comes right before its lines.  A join and a sort would shuffle the lines twice.
    """
    place = ["product_id", *(position or [])]
    dated = with_date_columns(orders.select("order_id", "customer_id", "order_date"))
    rows = lines.select("order_id", "quantity", "amount", *place, F.lit(True).alias("is_line")).unionByName(
        dated.select("order_id", F.struct("customer_id", "date_id", "year").alias("order"), F.lit(False).alias("is_line")),
        allowMissingColumns=True).where("order_id is not null")
    partitions = max(target_partitions(lines), (lines.count() + orders.count()) // ROWS_PER_TASK)
    so_far = Window.partitionBy("order_id").orderBy("is_line", *place).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.repartitionByRange(partitions, "order_id").withColumn("order", F.first("order").over(so_far)) \
        .where("is_line and order is not null").select("order_id", "quantity", "amount", *place, "order.*")


def number_sales(written: DataFrame) -> DataFrame:
    """Give written candidate rows sale ids 1..N in the order that they were written in."""
    return numbered(written, "sale_id").select(*FACT_COLUMNS)


def direct_sales_candidates(csv_lines: DataFrame, csv_orders: DataFrame) -> DataFrame:
    """CSV lines with the last CSV row of their order, in the order of their sale ids,
    keeping every repeated line (their amounts add up in reports)."""
    last_orders = last_writer_wins(
        [candidates(csv_orders, ["order_id", "customer_id", "order_date", "status"], "csv", 1,
                    ["file_name", "line_no"])], ["order_id"])
    return in_sale_order(csv_lines, last_orders, ["file_name", "line_no"])
