"""Audits that explain what a load silently decided.

Each audit is a grouped query.  Repeated keys and review redeliveries are
found with two-level grouping (first by key and full value, then by key), so
no group's rows are ever collected into one task, and partial aggregation
keeps hot keys cheap.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.functions.dates import date_key_from_text
from tallyhouse.operators.merge import candidates, last_writer_wins
from tallyhouse.plans.dimensions import broadcast_days

REPEATED_SCHEMA = ("source STRING, entity STRING, entity_key STRING, occurrences BIGINT, "
                   "variants BIGINT")
CONFLICTS_SCHEMA = "entity STRING, entity_key STRING, sources STRING, winner STRING"


def entity_key(entity: str) -> Column:
    """The key as text: the id in decimal, or 'order_id:product_id' for lines."""
    if entity == "order_lines":
        return F.concat_ws(":", F.col("order_id").cast("string"),
                           F.col("product_id").cast("string"))
    return F.col(schemas.ENTITY_KEYS[entity][0]).cast("string")


def dropped_order_lines(staged_lines: DataFrame, staged_orders: DataFrame) -> DataFrame:
    """Staged lines whose order is in no source (the sales load drops them)."""
    return staged_lines.join(staged_orders.select("order_id"), "order_id", "left_anti") \
        .select("order_id", "product_id", "quantity", "amount", "source")


def date_key_failures(staged_orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Staged orders whose date text gives no integer, or an integer that is
    not a calendar date key."""
    keyed = staged_orders.withColumn("date_key", date_key_from_text(F.col("order_date")))
    days = broadcast_days(calendar.select(F.col("date_id").cast("bigint").alias("date_key"),
                                       F.lit(True).alias("_known")))
    flagged = keyed.join(days, "date_key", "left")
    reason = (F.when(F.col("date_key").isNull(), F.lit("not_integer"))
              .when(F.col("_known").isNull(), F.lit("not_in_calendar")))
    return (flagged.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("order_id", "order_date", "date_key", "reason", "source"))


def repeated_source_keys(reader_rows: dict[str, dict[str, DataFrame]]) -> DataFrame:
    """Keys occurring more than once within one source, with the number of
    distinct value combinations among them (positions ignored)."""
    parts = []
    for source, entities in reader_rows.items():
        for entity, rows in entities.items():
            values = schemas.ENTITY_VALUES[entity]
            keys = schemas.ENTITY_KEYS[entity]
            by_value = rows.groupBy(*values).agg(F.count(F.lit(1)).alias("_n"))
            per_key = by_value.groupBy(*keys).agg(F.sum("_n").alias("occurrences"),
                                                  F.count(F.lit(1)).alias("variants"))
            parts.append(per_key.where(F.col("occurrences") > 1).select(
                F.lit(source).alias("source"), F.lit(entity).alias("entity"),
                entity_key(entity).alias("entity_key"),
                F.col("occurrences").cast("bigint"), F.col("variants").cast("bigint")))
    return reduce(DataFrame.unionByName, parts)


def cross_source_conflicts(per_source: list[tuple[str, int, dict[str, DataFrame],
                                                  dict[str, list[str]]]]) -> DataFrame:
    """Keys supplied by two or more sources whose last rows differ in any value.

    ``per_source`` lists (source, rank, entity rows, positions).  A key has at
    most one row per source after the within-source merge, so every group
    here holds at most as many rows as there are sources.
    """
    parts = []
    for entity in schemas.ENTITIES:
        values = schemas.ENTITY_VALUES[entity]
        keys = schemas.ENTITY_KEYS[entity]
        winners = [last_writer_wins([candidates(rows[entity], values, name, rank,
                                                positions.get(entity, []))],
                                    keys).withColumn("_rank", F.lit(rank))
                   for name, rank, rows, positions in per_source if entity in rows]
        if len(winners) < 2:
            continue
        union = reduce(DataFrame.unionByName, winners)
        # Rows differ exactly when the smallest and largest value struct differ
        # (NULL fields compare equal); this avoids a distinct aggregate.
        grouped = union.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("_sources"),
            F.min(F.struct(*values)).alias("_low"), F.max(F.struct(*values)).alias("_high"),
            F.array_sort(F.collect_list(F.struct("_rank", "source"))).alias("_tags"))
        differs = ~F.col("_low").eqNullSafe(F.col("_high"))
        parts.append(grouped.where((F.col("_sources") > 1) & differs).select(
            F.lit(entity).alias("entity"), entity_key(entity).alias("entity_key"),
            F.concat_ws(",", F.transform("_tags", lambda t: t["source"])).alias("sources"),
            F.element_at("_tags", -1)["source"].alias("winner")))
    if not parts:
        return None
    return reduce(DataFrame.unionByName, parts)


def duplicate_review_deliveries(feed: DataFrame) -> DataFrame:
    """External ids received more than once: deliveries, distinct versions
    (all columns but received_at) and first and last receipt."""
    version_cols = [c for c in feed.columns if c != "received_at"]
    by_version = feed.groupBy(*version_cols).agg(F.count(F.lit(1)).alias("_n"),
                                                 F.min("received_at").alias("_first"),
                                                 F.max("received_at").alias("_last"))
    per_id = by_version.groupBy("external_id").agg(
        F.sum("_n").cast("bigint").alias("deliveries"),
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        F.min("_first").alias("first_received"), F.max("_last").alias("last_received"))
    return per_id.where(F.col("deliveries") > 1)
