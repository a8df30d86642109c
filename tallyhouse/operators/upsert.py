"""Keyed upserts for dimensions.

Both are anti-joins plus a union: Parquet has no MERGE, and an anti-join on
the key lets Spark pick a broadcast or shuffled join from runtime sizes.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert_replace(old: DataFrame, new: DataFrame, keys: list[str],
                   run_ts: _dt.datetime, stamp_columns: tuple[str, ...] = ("created_at",
                                                                          "updated_at")
                   ) -> DataFrame:
    """Type-1 upsert: new rows replace old rows with the same key, and both
    audit timestamps of a replaced or inserted row become ``run_ts``.
    Old rows whose key is absent from ``new`` are kept unchanged; nothing is
    ever removed."""
    stamped = new
    for c in stamp_columns:
        stamped = stamped.withColumn(c, F.lit(run_ts).cast("timestamp"))
    stamped = stamped.select(*old.columns)
    return old.join(stamped.select(*keys), keys, "left_anti").unionByName(stamped)


def insert_if_absent(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Add only unseen keys; an existing row always wins."""
    return old.unionByName(new.select(*old.columns).join(old.select(*keys), keys, "left_anti"))
