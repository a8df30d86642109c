"""Stored summaries of the sales fact: totals by member, and distinct counts by day.

Reports read these instead of the fact.  Totals are brought up to date from changed
sales alone.  Distinct counts are kept as mergeable sketches, so any range of days can be
answered, however many days a customer bought on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Base-2 logarithm of a sketch's registers: a standard error below 1 %, and 16 kB for a day at most.
SKETCH_SIZE = 14
#: Over how many tasks the days are spread.  Spark sorts all sales of a task that has more than 128 days to keep sketches of.
DAY_GROUPS = 64


def month_text(date_id: Column) -> Column:
    """The month of a date key such as 20240305, as '2024-03'."""
    return F.format_string("%04d-%02d", F.floor(date_id / 10000), F.floor(date_id / 100) % 100)


def sales_totals(sales: DataFrame, dim_product: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Orders, units and revenue by month, country, category and product name.

    Sales are added up for each order first, so a member with very many sales is spread over tasks.
    They are brought together by order before they are repeated for each kind of member, so that
    each sale is shuffled once and not four times.
    """
    known = (sales.join(dim_product.select("product_id", "name", "category"), "product_id", "left")
             .join(dim_customer.select("customer_id", "country"), "customer_id", "left"))
    members = {"month": month_text(F.col("date_id")), "country": F.col("country"), "category": F.col("category"), "product_name": F.col("name")}
    each = F.explode(F.array(*[F.struct(F.lit(by).alias("total_by"), member.alias("member")) for by, member in members.items()]))
    return (known.repartition("order_id").select("order_id", "quantity", "amount", each.alias("m")).groupBy("m.total_by", "m.member", "order_id")
            .agg(F.sum("quantity").alias("units"), F.sum("amount").alias("revenue"))
            .groupBy("total_by", "member").agg(F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue")))


def updated_totals(totals: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Stored ``totals`` after the totals ``before`` of some orders have become those ``after``.

    Both must cover all sales of these orders, so that each order counts once.  Members left
    without an order disappear.
    """
    measures = ("orders", "units", "revenue")
    gone = before.select("total_by", "member", *[(-F.col(m)).alias(m) for m in measures])
    return (totals.unionByName(gone).unionByName(after).groupBy("total_by", "member")
            .agg(*[F.sum(m).alias(m) for m in measures]).where("orders > 0"))


def daily_distinct(fact: DataFrame) -> DataFrame:
    """Sketches of each day's different orders and customers.

    A day's sales are brought together first, so that each is added to the one sketch of its day.
    Otherwise every task would keep and send sketches of nearly all days.
    """
    by_day = fact.select("date_id", "order_id", "customer_id").repartition(DAY_GROUPS, "date_id")
    return by_day.groupBy("date_id").agg(*[F.hll_sketch_agg(f"{c}_id", SKETCH_SIZE).alias(f"{c}s") for c in ("order", "customer")])


def distinct_by_month(daily: DataFrame) -> DataFrame:
    """Estimated different orders and customers of each month, and of the twelve months that end with it.

    One row for each month from the first to the last with sales; none without sales.
    """
    first_day = F.to_date(F.concat(month_text(F.col("date_id")), F.lit("-01")))
    monthly = daily.groupBy(first_day.alias("month")).agg(*[F.hll_union_agg(c).alias(c) for c in ("orders", "customers")])
    months = monthly.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first is not null") \
        .select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    year = (monthly.select(F.explode(F.expr("sequence(month, add_months(month, 11), interval 1 month)")).alias("month"), "orders", "customers")
            .groupBy("month").agg(*[F.hll_sketch_estimate(F.hll_union_agg(c)).alias(f"{c}_12m") for c in ("orders", "customers")]))
    own = monthly.select("month", *[F.hll_sketch_estimate(c).alias(c) for c in ("orders", "customers")])
    return months.join(own, "month", "left").join(year, "month", "left").select(
        F.date_format("month", "yyyy-MM").alias("month"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in ("orders", "customers", "orders_12m", "customers_12m")])
