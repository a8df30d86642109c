"""Reports over the sales and review stars, each a DataFrame.

Ranked reports break ties on the group key (NULL first), so results are
deterministic.  Money is summed as exact decimals and rounded half-up only at
the end.  Where a report groups by a dimension attribute, the fact is first
aggregated by its foreign key -- a partial aggregate, so a hot product costs
nothing extra -- and only those per-key totals meet the dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import money_ratio_half_up, ratio_half_up
from tallyhouse.functions.text import display_cell
from tallyhouse.plans.dimensions import broadcast_days

HEADLINE_SCHEMA = ("orders BIGINT, units BIGINT, revenue DECIMAL(28,2), "
                   "revenue_millions DECIMAL(28,2), average_ticket DECIMAL(28,2)")


def headline_kpis(fact: DataFrame) -> DataFrame:
    """Orders, units, revenue, revenue in millions and average ticket, one pass.

    The average ticket is revenue per distinct order (not per line).  With an
    empty fact: 0 orders and NULL measures.
    """
    totals = fact.agg(F.count_distinct("order_id").cast("bigint").alias("orders"),
                      F.sum("quantity").cast("bigint").alias("units"),
                      F.sum("amount").cast("decimal(28,2)").alias("revenue"))
    return totals.select(
        "orders", "units", "revenue",
        F.round(F.col("revenue") / F.lit(1000000), 2).cast("decimal(28,2)").alias("revenue_millions"),
        money_ratio_half_up(F.col("revenue"), F.col("orders"), 2).cast("decimal(28,2)")
        .alias("average_ticket"))


def monthly_units(fact: DataFrame, calendar: DataFrame, first_year: int = 2023,
                  last_year: int = 2026, limit: int = 18) -> DataFrame:
    """Units per calendar month in the year range; the earliest ``limit`` months
    that have sales, without filling gaps."""
    days = broadcast_days(calendar.where(F.col("year").between(first_year, last_year))
                       .select("date_id", "year", "month", "month_name"))
    # The fact is partitioned by year, so this filter prunes whole folders.
    in_range = fact.where(F.col("year").between(first_year, last_year)) \
        .groupBy("date_id").agg(F.sum("quantity").alias("q"))
    per_month = (in_range.join(days, "date_id")
                 .groupBy("year", "month", "month_name")
                 .agg(F.sum("q").cast("bigint").alias("units")))
    return (per_month.orderBy("year", "month").limit(limit)
            .select("year", "month",
                    F.format_string("%d-%02d", "year", "month").alias("period"),
                    F.concat_ws(" ", "month_name", F.col("year").cast("string")).alias("label"),
                    "units"))


def _units_by(fact: DataFrame, key: str) -> DataFrame:
    return fact.groupBy(key).agg(F.sum("quantity").alias("_units"),
                                 F.sum("amount").alias("_revenue"),
                                 F.count(F.lit(1)).alias("_lines"))


def top_countries_by_units(fact: DataFrame, dim_customer: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customer countries with the most units; NULL and '' are separate."""
    per_customer = _units_by(fact, "customer_id")
    grouped = (per_customer.join(dim_customer.select("customer_id", "country"), "customer_id")
               .groupBy("country").agg(F.sum("_units").cast("bigint").alias("units")))
    return grouped.orderBy(F.col("units").desc(), F.col("country").asc_nulls_first()).limit(k)


def revenue_by_category(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Revenue per category as stored, largest first, every category listed."""
    per_product = _units_by(fact, "product_id")
    grouped = (per_product.join(dim_product.select("product_id", "category"), "product_id")
               .groupBy("category").agg(F.sum("_revenue").cast("decimal(28,2)").alias("revenue")))
    return grouped.orderBy(F.col("revenue").desc(), F.col("category").asc_nulls_first())


def top_products_by_units(fact: DataFrame, dim_product: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` product names with the most units; products sharing a name count together."""
    per_product = _units_by(fact, "product_id")
    grouped = (per_product.join(dim_product.select("product_id", "name"), "product_id")
               .groupBy("name").agg(F.sum("_units").cast("bigint").alias("units")))
    return grouped.orderBy(F.col("units").desc(), F.col("name").asc_nulls_first()).limit(k)


def top_products_by_revenue(fact: DataFrame, dim_product: DataFrame, k: int = 12) -> DataFrame:
    """The ``k`` products (by id) with the highest revenue, with line and unit counts."""
    per_product = _units_by(fact, "product_id")
    ranked = (per_product.join(dim_product.select("product_id", "name"), "product_id")
              .select("product_id", "name", F.col("_lines").cast("bigint").alias("lines"),
                      F.col("_units").cast("bigint").alias("units"),
                      F.round("_revenue", 2).cast("decimal(28,2)").alias("revenue")))
    return ranked.orderBy(F.col("revenue").desc(), F.col("product_id").asc()).limit(k)


def first_by_id(fact: DataFrame, id_col: str, n: int) -> DataFrame:
    """The ``n`` rows with the smallest id (a bounded top-k, no full sort)."""
    return fact.orderBy(F.col(id_col).asc()).limit(n)


def sales_detail_view(fact: DataFrame, dim_product: DataFrame, dim_customer: DataFrame,
                      calendar: DataFrame, n: int = 12) -> DataFrame:
    """The first ``n`` sales by id with product, customer and date resolved.

    The published fact passed its key checks, so every sale has its three
    dimension rows and the inner joins can run after the top-k: only ``n``
    rows are joined instead of the whole fact.
    """
    first = first_by_id(fact, "sale_id", n)
    joined = (first.join(dim_product.select("product_id", F.col("name").alias("product_name")),
                         "product_id")
              .join(dim_customer.select("customer_id", F.col("full_name").alias("customer_name")),
                    "customer_id")
              .join(broadcast_days(calendar.select("date_id", "date")), "date_id"))
    return joined.select("sale_id", "order_id", "product_name", "customer_name", "date",
                         "quantity", "amount").orderBy("sale_id")


def review_detail_view(reviews: DataFrame, dim_product: DataFrame, calendar: DataFrame,
                       channels: DataFrame, n: int = 12) -> DataFrame:
    """The first ``n`` reviews by id with product name, date and channel;
    the customer is not joined, so anonymous reviews stay."""
    first = first_by_id(reviews, "review_id", n)
    joined = (first.join(dim_product.select("product_id", F.col("name").alias("product_name")),
                         "product_id")
              .join(broadcast_days(calendar.select("date_id", "date")), "date_id")
              .join(channels.select("channel_id", F.col("name").alias("channel")), "channel_id"))
    return joined.select("review_id", "product_name", "date", "channel", "rating", "sentiment",
                         "comment").orderBy("review_id")


def sentiment_summary(reviews: DataFrame) -> DataFrame:
    """Per sentiment (NULL its own group): reviews, mean rating and share of all."""
    groups = reviews.groupBy("sentiment").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("rating").alias("_sum"),
        F.count("rating").alias("_rated"))
    # At most four groups: a global window over them is free.
    total = F.sum("reviews").over(Window.partitionBy())
    return (groups.select(
        "sentiment", F.col("reviews").cast("bigint"),
        ratio_half_up(F.col("_sum"), F.col("_rated"), 2).cast("decimal(10,2)").alias("avg_rating"),
        ratio_half_up(F.col("reviews") * 100, total, 1).cast("decimal(5,1)").alias("pct"))
        .orderBy(F.col("reviews").desc(), F.col("sentiment").asc_nulls_first()))


def preview(df: DataFrame, id_col: str, columns: list[str], n: int) -> DataFrame:
    """The first ``n`` rows by id with only ``columns``; text cells shortened."""
    types = dict(df.dtypes)
    cells = [display_cell(F.col(c)).alias(c) if types[c] == "string" else F.col(c)
             for c in columns]
    return first_by_id(df.select(*columns), id_col, n).select(*cells).orderBy(id_col)


DASHBOARD_SCHEMA = "section STRING, position INT, label STRING, value DECIMAL(28,2)"


def sales_dashboard(fact: DataFrame, dim_product: DataFrame, dim_customer: DataFrame,
                    calendar: DataFrame) -> DataFrame:
    """Every figure of the sales dashboard as one long table.

    Sections: ``kpi`` (orders, units, revenue, revenue_millions,
    average_ticket), ``monthly_units`` (label = period), ``top_countries``,
    ``revenue_by_category`` and ``top_products`` (by units).  ``position``
    is the rank within the section.
    """
    kpis = headline_kpis(fact)
    names = ["orders", "units", "revenue", "revenue_millions", "average_ticket"]
    kpi_rows = kpis.select(F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(n).alias("label"),
                 F.col(n).cast("decimal(28,2)").alias("value")) for i, n in enumerate(names)
    ])).alias("r")).select(F.lit("kpi").alias("section"), "r.*")

    def ranked(df: DataFrame, section: str, label: str, value: str, order) -> DataFrame:
        w = Window.partitionBy(F.lit(section)).orderBy(*order)
        return df.select(F.lit(section).alias("section"),
                         F.row_number().over(w).cast("int").alias("position"),
                         F.coalesce(F.col(label).cast("string"), F.lit("")).alias("label"),
                         F.col(value).cast("decimal(28,2)").alias("value"))

    months = ranked(monthly_units(fact, calendar), "monthly_units", "period", "units",
                    [F.col("year"), F.col("month")])
    countries = ranked(top_countries_by_units(fact, dim_customer), "top_countries", "country",
                       "units", [F.col("units").desc(), F.col("country").asc_nulls_first()])
    categories = ranked(revenue_by_category(fact, dim_product), "revenue_by_category",
                        "category", "revenue",
                        [F.col("revenue").desc(), F.col("category").asc_nulls_first()])
    products = ranked(top_products_by_units(fact, dim_product), "top_products", "name", "units",
                      [F.col("units").desc(), F.col("name").asc_nulls_first()])
    return (kpi_rows.unionByName(months).unionByName(countries).unionByName(categories)
            .unionByName(products))
