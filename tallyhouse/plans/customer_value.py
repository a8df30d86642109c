"""Reports that set sales beside customers and their opinions."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import ratio_half_up
from tallyhouse.operators.ids import positions
from tallyhouse.session import checkpoint_dir


def product_scorecard(sales: DataFrame, reviews: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Each product's units and revenue beside the number and tone of its reviews.

    Both facts are aggregated by product before they meet, so neither multiplies
    the other.  Products without sales or reviews stay, with zeros and NULL ratios.
    """
    sold = sales.groupBy("product_id").agg(F.sum("quantity").alias("units"), F.sum("amount").alias("revenue"))
    told = reviews.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("rating").alias("_ratings"), F.count("rating").alias("_rated"),
        F.count_if(F.col("sentiment") == "negativo").alias("_negative"), F.count("sentiment").alias("_toned"))
    zero = lambda name, kind: F.coalesce(name, F.lit(0)).cast(kind).alias(name)
    return (dim_product.select("product_id", "name", "category")
            .join(sold, "product_id", "left").join(told, "product_id", "left")
            .select("product_id", "name", "category", zero("units", "bigint"), zero("revenue", "decimal(28,2)"),
                    zero("reviews", "bigint"),
                    ratio_half_up(F.col("_ratings"), F.col("_rated"), 2).cast("decimal(10,2)").alias("avg_rating"),
                    ratio_half_up(F.col("_negative") * 100, F.col("_toned"), 1).cast("decimal(5,1)").alias("negative_pct")))


def fifths(customers: DataFrame, measure: str, total: int) -> Column:
    """A score from 1 to 5: one more for each fifth of all customers with a smaller ``measure``.

    Equal values score alike.  Only the four smallest values that reach the next
    score leave the cluster, whatever the number of customers.
    """
    placed = positions(customers.select(measure), [measure]).groupBy(measure).agg((F.min("position") - 1).alias("below"))
    cuts = placed.agg(*[F.min(F.when(5 * F.col("below") >= k * total, F.col(measure))).alias(str(k)) for k in range(1, 5)]).first()
    score = F.lit(1)
    for cut in cuts:
        if cut is not None:
            score = score + (F.col(measure) >= F.lit(cut)).cast("int")
    return score


def customer_segments(sales: DataFrame) -> DataFrame:
    """Each buying customer's recency, frequency and revenue, with scores from 1 to 5 (best)."""
    customers = sales.groupBy("customer_id").agg(
        F.max("date_id").alias("last_date_id"), F.count_distinct("order_id").alias("orders"),
        F.sum("amount").cast("decimal(28,2)").alias("revenue"))
    # Counted, ranked by each measure and scored: written once, so the sales are read once.
    path = f"{checkpoint_dir(sales.sparkSession).rstrip('/')}/customers-{uuid.uuid4().hex}"
    customers.write.parquet(path)
    customers = sales.sparkSession.read.schema(customers.schema).parquet(path)
    total = customers.count()
    scores = {"recency_score": "last_date_id", "frequency_score": "orders", "monetary_score": "revenue"}
    return customers.select("*", *[fifths(customers, m, total).cast("int").alias(s) for s, m in scores.items()])


def verified_reviews(reviews: DataFrame, sales: DataFrame) -> DataFrame:
    """Each review with its customer's latest purchase of the product up to the review's day.

    A pair of product and customer has one list of purchase days, at most as long as
    the calendar, so purchases never multiply a review.  Anonymous reviews take no part
    in the join and so do not meet in one task.
    """
    bought = sales.groupBy("product_id", "customer_id").agg(F.collect_set("date_id").alias("_days"))
    columns = ["external_id", "product_id", "customer_id", "date_id", "rating"]
    named = reviews.where("customer_id is not null").select(*columns).join(bought, ["product_id", "customer_id"], "left")
    latest = F.array_max(F.filter("_days", lambda day: day <= F.col("date_id")))
    anonymous = reviews.where("customer_id is null").select(*columns, F.lit(None).cast("int").alias("last_purchase_id"))
    return (named.select(*columns, latest.alias("last_purchase_id")).unionByName(anonymous)
            .withColumn("verified", F.col("last_purchase_id").isNotNull()))
