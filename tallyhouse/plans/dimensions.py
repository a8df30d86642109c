"""Dimensions: calendar, review channels, and product/customer upserts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.functions.dates import (DAY_NAMES_ES, MONTH_NAMES_ES, date_id, iso_weekday,
                                        label_at)
from tallyhouse.operators.upsert import insert_if_absent, upsert_replace

# Default review channels in id order: name and description.
DEFAULT_CHANNELS = [
    ("Encuesta Web", "Cuestionario que el cliente rellena en un formulario"),
    ("Tienda Online", "Reseñas publicadas junto a cada artículo"),
    ("Redes Sociales", "Publicaciones que nombran a la marca"),
    ("App Móvil", "Notas puestas con el teléfono"),
]


def calendar(spark: SparkSession, first_year: int = 2020, last_year: int = 2026,
             month_names: list[str] | None = None,
             day_names: list[str] | None = None) -> DataFrame:
    """One row per day from ``first_year``-01-01 to ``last_year``-12-31.

    The week is the ISO-8601 week but the year is the calendar year, so
    2021-01-01 is year 2021, week 53.  Built from ``spark.range`` so no task
    ever holds the whole date list.
    """
    start = _dt.date(first_year, 1, 1)
    days = (_dt.date(last_year, 12, 31) - start).days + 1
    months = month_names or MONTH_NAMES_ES
    weekdays = day_names or DAY_NAMES_ES
    d = F.col("date")
    return (spark.range(0, max(days, 0), numPartitions=1)
            .select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))
            .select(date_id(d).alias("date_id"), d,
                    F.year(d).alias("year"), F.month(d).alias("month"),
                    F.quarter(d).alias("quarter"), F.weekofyear(d).alias("iso_week"),
                    iso_weekday(d).alias("weekday"),
                    label_at(months, F.month(d)).alias("month_name"),
                    label_at(weekdays, iso_weekday(d)).alias("day_name")))


def broadcast_days(days: DataFrame) -> DataFrame:
    """Mark (a slice of) the calendar for a broadcast join.

    The calendar holds one row per day, so even a century is under 40,000
    small rows: its size is bounded by its year range, not by the facts.
    """
    return F.broadcast(days)


def fill_calendar(spark: SparkSession, existing: DataFrame | None, first_year: int = 2020,
                  last_year: int = 2026) -> DataFrame:
    """Add the days of the range that ``existing`` lacks; existing rows win."""
    days = calendar(spark, first_year, last_year)
    if existing is None:
        return days
    return insert_if_absent(schemas.conform(existing, schemas.DIM_DATE), days, ["date_id"])


def seed_channels(spark: SparkSession, existing: DataFrame | None,
                  run_ts: _dt.datetime,
                  channels: list[tuple[str, str]] | None = None) -> DataFrame:
    """Insert the channels whose names are not stored yet.

    New ids continue from the largest stored id, in list order; stored rows
    never change, so seeding twice gives the same rows.  Names compare exactly.
    """
    wanted = channels or DEFAULT_CHANNELS
    old = existing if existing is not None else schemas.empty(spark, schemas.DIM_CHANNEL)
    top = old.agg(F.max("channel_id")).first()[0] or 0
    seeds = spark.createDataFrame([(i, n, d) for i, (n, d) in enumerate(wanted)],
                                  "_ord INT, name STRING, description STRING")
    # At most len(wanted) rows: ordering them in one window is free.
    new = (seeds.join(old.select("name"), "name", "left_anti")
           .withColumn("channel_id", (F.lit(int(top)) + F.row_number().over(
               Window.orderBy("_ord"))).cast("bigint"))
           .withColumn("created_at", F.lit(run_ts).cast("timestamp")))
    return old.unionByName(new.select(*old.columns))


def upsert_dim_product(old: DataFrame, staged: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """Type-1 upsert of products by id; products that stop arriving are kept."""
    new = staged.select("product_id", "name", "category", "price", "stock")
    return upsert_replace(schemas.conform(old, schemas.DIM_PRODUCT), new, ["product_id"], run_ts)


def upsert_dim_customer(old: DataFrame, staged: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """Type-1 upsert of customers by id; customers that stop arriving are kept."""
    new = staged.select("customer_id", "full_name", "email", "phone", "city", "country")
    return upsert_replace(schemas.conform(old, schemas.DIM_CUSTOMER), new, ["customer_id"],
                          run_ts)
