"""Bounded-memory sketches: distinct counts and heavy hitters.

Both run as one pass in which every task keeps a fixed-size summary and the
summaries are merged; no task ever holds more than the summary, whatever the
data size or skew.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, col: str, out: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``col`` values (relative error about
    ``rsd``; an empty input gives 0)."""
    return df.agg(F.approx_count_distinct(col, rsd).cast("double").alias(out))


def heavy_hitters(df: DataFrame, key: str, weight: str, out: str, capacity: int = 2000,
                  report_share: float = 0.0075) -> DataFrame:
    """Keys whose total weight is a large share of the whole, with estimates.

    Each task folds its rows into a weighted Misra-Gries summary of
    ``capacity`` counters (Arrow batches, one pandas aggregate per batch).
    Summaries are mergeable: summing the per-task counters undercounts any
    key by at most W / (capacity + 1), W being the total weight, which each
    task also reports.  Keys whose merged estimate reaches ``report_share``
    of W are returned -- with the default capacity every key holding 1% of W
    is found and none below 0.5% is reported.
    """
    total_marker = "_total"

    def misra_gries(counters: pd.Series) -> pd.Series:
        # Shrink to at most ``capacity`` counters by subtracting the
        # (capacity+1)-th largest weight.
        if len(counters) <= capacity:
            return counters
        cut = counters.nlargest(capacity + 1).iloc[-1]
        shrunk = counters - cut
        return shrunk[shrunk > 0]

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="float64")
        total = 0.0
        for batch in batches:
            w = batch[weight].astype("float64").fillna(0.0)
            total += float(w.sum())
            grouped = w.groupby(batch[key]).sum()
            counters = misra_gries(counters.add(grouped, fill_value=0.0))
        rows = pd.DataFrame({"k": counters.index.astype("int64"), "w": counters.values,
                             "kind": "key"})
        rows = pd.concat([rows, pd.DataFrame({"k": [0], "w": [total], "kind": [total_marker]})])
        yield rows

    summaries = df.select(key, weight).where(F.col(key).isNotNull()).mapInPandas(
        summarise, "k BIGINT, w DOUBLE, kind STRING")
    # At most capacity rows per task plus one total each: small, and kept so
    # the pass over the data runs once for both the total and the keys.
    merged = summaries.groupBy("kind", "k").agg(F.sum("w").alias("w")).persist()
    total = merged.where(F.col("kind") == total_marker).agg(F.sum("w")).first()[0] or 0.0
    return (merged.where((F.col("kind") == "key") & (F.col("w") >= F.lit(total * report_share)))
            .select(F.col("k").alias(key), F.col("w").alias(out)))
