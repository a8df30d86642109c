"""The review fact: the received feed, generated reviews and key pools."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.functions.dates import date_id
from tallyhouse.functions.draws import index_draw, unit_draw
from tallyhouse.operators.ids import dense_ids, positions
from tallyhouse.session import parallel
from tallyhouse.plans.dimensions import broadcast_days

REVIEW_COLUMNS = ["review_id", "product_id", "customer_id", "date_id", "channel_id", "rating",
                  "sentiment", "comment", "external_id"]
QUARANTINE_SCHEMA = ("external_id STRING, product_id BIGINT, customer_id BIGINT, "
                     "review_date DATE, channel STRING, rating INT, comment STRING, "
                     "received_at TIMESTAMP, reasons ARRAY<STRING>")
POOLS_SCHEMA = "pool STRING, position BIGINT, key_value BIGINT"

# Comment texts for generated reviews, by sentiment.
COMMENT_POOLS = {
    "positivo": [
        "Mi hija lo usa a diario y está encantada.",
        "Se monta en cinco minutos, sin herramientas.",
        "Pesa poco y cabe en cualquier mochila.",
        "El color es precioso al natural.",
        "Ya es el tercero que regalo este año.",
        "Silencioso incluso por la noche.",
        "La batería me aguanta todo el fin de semana.",
        "Después de un año sigue como nuevo.",
        "Las instrucciones se entienden a la primera.",
        "Me ha ahorrado muchas horas en la cocina.",
    ],
    "neutro": [
        "Todavía no sé si me lo quedo.",
        "Lo uso de vez en cuando.",
        "Esperaba otro tono de azul, pero me apaño.",
        "Hace lo mismo que el que tenía antes.",
        "A mi pareja le gusta más que a mí.",
        "Tres estrellas: ni frío ni calor.",
    ],
    "negativo": [
        "Hace un ruido insoportable.",
        "Faltaban dos tornillos en la bolsa.",
        "La talla no se parece en nada a la tabla.",
        "Huele a plástico quemado al encenderlo.",
        "Se destiñó en el primer lavado.",
        "El botón se queda atascado cada dos por tres.",
        "Pedí uno rojo y me mandaron uno verde.",
    ],
}


def rating_sentiment(rating: Column) -> Column:
    """4 or more 'positivo', 3 'neutro', anything else 'negativo'; NULL stays NULL."""
    return (F.when(rating.isNull(), F.lit(None).cast("string"))
            .when(rating >= 4, F.lit("positivo"))
            .when(rating == 3, F.lit("neutro"))
            .otherwise(F.lit("negativo")))


def _flag(keys: DataFrame, key: str, flag: str) -> DataFrame:
    return keys.select(F.col(key), F.lit(True).alias(flag)).where(F.col(key).isNotNull())


def map_review_feed(feed: DataFrame, channels: DataFrame, dim_product: DataFrame,
                    dim_customer: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every feed row mapped to fact columns, with the reasons it fails (if any).

    Checks: rating NULL or 1..5; a known channel (exact name); a known
    product; a NULL or known customer; a review date inside the calendar.
    Membership flags come from left joins on unique dimension keys.  The
    calendar slice is bounded by its year range and broadcast; the other
    joins are left to adaptive execution, which broadcasts small sides from
    runtime sizes and splits skewed keys.
    """
    ch = channels.select(F.col("name").alias("channel"), "channel_id")
    days = broadcast_days(_flag(calendar, "date_id", "_in_calendar"))
    # Anonymous reviews match no customer; a hash keeps them from meeting in one task.
    customers = _flag(dim_customer, "customer_id", "_known_customer").withColumnRenamed("customer_id", "_customer")
    mapped = (feed
              .withColumn("date_id", date_id(F.col("review_date")))
              .join(ch, "channel", "left")
              .join(_flag(dim_product, "product_id", "_known_product"), "product_id", "left")
              .withColumn("_spread", F.coalesce("customer_id", F.xxhash64("external_id", "received_at")))
              .join(customers, (F.col("_spread") == F.col("_customer")) & F.col("customer_id").isNotNull(), "left")
              .join(days, "date_id", "left")
              .withColumn("sentiment", rating_sentiment(F.col("rating"))))
    reasons = F.filter(F.array(
        F.when(F.col("rating").isNotNull() & ~F.col("rating").between(1, 5),
               F.lit("rating_out_of_range")),
        F.when(F.col("channel_id").isNull(), F.lit("unknown_channel")),
        F.when(F.col("_known_product").isNull(), F.lit("unknown_product")),
        F.when(F.col("customer_id").isNotNull() & F.col("_known_customer").isNull(),
               F.lit("unknown_customer")),
        F.when(F.col("_in_calendar").isNull(), F.lit("date_outside_calendar")),
    ), lambda r: r.isNotNull())
    return mapped.withColumn("reasons", reasons).drop("_known_product", "_known_customer",
                                                      "_in_calendar", "_spread", "_customer")


def accepted_reviews(mapped: DataFrame) -> DataFrame:
    return mapped.where(F.size("reasons") == 0)


def quarantined_reviews(mapped: DataFrame) -> DataFrame:
    return schemas.conform(mapped.where(F.size("reasons") > 0), QUARANTINE_SCHEMA)


# Id order: receipt time and external id; the remaining fields only make ties
# between different messages deterministic.
REVIEW_ORDER = ["received_at", "external_id", "product_id", "customer_id", "review_date",
                "channel", "rating", "comment"]


def number_reviews(rows: DataFrame, start: int = 1) -> DataFrame:
    """Review ids ``start``.. in (received_at, external_id) order."""
    order = [F.col(c).asc_nulls_first() for c in REVIEW_ORDER]
    return dense_ids(rows, order, "review_id", start=start).select(*REVIEW_COLUMNS)


def dimension_key_pools(spark: SparkSession, dim_product: DataFrame, dim_customer: DataFrame,
                        calendar: DataFrame, first_day: str = "2021-01-01",
                        last_day: str = "2025-12-31") -> DataFrame:
    """Ordered key pools: every product id, every customer id and the calendar
    days of the review range, each numbered from 1 in ascending order."""
    specs = (("product", dim_product, "product_id"),
             ("customer", dim_customer, "customer_id"),
             ("date", calendar.where(F.col("date").between(
                 F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))), "date_id"))

    def pool_positions(spec: tuple[str, DataFrame, str]) -> DataFrame:
        pool, df, col = spec
        keys = df.select(F.col(col).cast("bigint").alias("key_value"))
        return positions(keys, ["key_value"], "position").select(
            F.lit(pool).alias("pool"), "position", "key_value")

    parts = parallel(pool_positions, specs)
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def generate_reviews(spark: SparkSession, pools: DataFrame, channels: DataFrame, n: int = 800,
                     seed: int = 42, anonymous_share: float = 0.05,
                     comment_pools: dict[str, list[str]] | None = None) -> DataFrame:
    """``n`` synthetic reviews sampling real dimension keys with replacement.

    Every draw hashes (seed, row, field), so the same seed and pools give the
    same rows on any cluster layout.  Rating is uniform on 1..5, the comment
    uniform within its sentiment's pool, the channel uniform over the stored
    channels, product and date uniform over their pools; a customer is drawn
    unless the review is anonymous (share ``anonymous_share``, or always when
    there are no customers).  With no products or no dates: no rows.
    """
    texts = comment_pools or COMMENT_POOLS
    sizes = {r["pool"]: int(r["n"]) for r in pools.groupBy("pool").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    n_products, n_customers, n_dates = (sizes.get("product", 0), sizes.get("customer", 0),
                                        sizes.get("date", 0))
    if n <= 0 or n_products == 0 or n_dates == 0:
        return schemas.empty(spark, schemas.FACT_REVIEWS)
    channel_pool = positions(channels.select("channel_id"), ["channel_id"], "position")
    n_channels = channel_pool.count()

    i = F.col("review_id")
    rating = (F.lit(1) + index_draw(seed, i, "rating", 5)).cast("int")
    pools_map = F.create_map(*[x for s, lst in texts.items()
                               for x in (F.lit(s), F.array(*[F.lit(t) for t in lst]))])
    sizes_map = F.create_map(*[x for s, lst in texts.items() for x in (F.lit(s), F.lit(len(lst)))])
    base = (spark.range(1, n + 1).withColumnRenamed("id", "review_id")
            .withColumn("rating", rating)
            .withColumn("sentiment", rating_sentiment(F.col("rating")))
            .withColumn("comment", F.element_at(
                F.element_at(pools_map, F.col("sentiment")),
                (index_draw(seed, i, "comment", F.element_at(sizes_map, F.col("sentiment")))
                 + 1).cast("int")))
            .withColumn("_product_pos", index_draw(seed, i, "product", n_products) + 1)
            .withColumn("_date_pos", index_draw(seed, i, "date", n_dates) + 1)
            .withColumn("_channel_pos", index_draw(seed, i, "channel", max(n_channels, 1)) + 1)
            .withColumn("_customer_pos", F.when(
                (F.lit(n_customers) > 0) & (unit_draw(seed, i, "anonymous") >= anonymous_share),
                index_draw(seed, i, "customer", max(n_customers, 1)) + 1).otherwise(-i))
            .withColumn("external_id", F.format_string("EXT-%05d", i)))

    def pool(name: str, pos_col: str, out: str) -> DataFrame:
        return pools.where(F.col("pool") == name).select(
            F.col("position").alias(pos_col), F.col("key_value").alias(out))

    joined = (base
              .join(pool("product", "_product_pos", "product_id"), "_product_pos")
              .join(pool("date", "_date_pos", "date_id"), "_date_pos")
              .join(pool("customer", "_customer_pos", "customer_id"), "_customer_pos", "left")
              .join(channel_pool.select(F.col("position").alias("_channel_pos"), "channel_id"),
                    "_channel_pos"))
    return schemas.conform(joined, schemas.FACT_REVIEWS)
