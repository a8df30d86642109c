"""Last-writer-wins consolidation of several sources by business key.

Every candidate row carries its source, the source's rank in run order and
its position inside the source.  For each key the row with the greatest
(rank, position) wins *whole*: a NULL from a later source erases an earlier
value, values are never combined column by column, and repeated rows are
never summed.

The winner is picked with ``row_number() = 1`` over a window partitioned by
the key.  Spark plans this with a partial ``WindowGroupLimit`` before the
shuffle, so each map task forwards at most one row per key: a key that
repeats millions of times (a hot product re-exported again and again) costs
one row per task in the exchange, not millions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Candidate rows are normalised to these ordering columns.
RANK = "_rank"
POS_TEXT = "_pos_text"
POS_MAJOR = "_pos_major"
POS_MINOR = "_pos_minor"
ORDERING = [RANK, POS_TEXT, POS_MAJOR, POS_MINOR]


def candidates(rows: DataFrame, values: list[str], source: str, rank: int,
               position: list[str] | None = None) -> DataFrame:
    """Tag a source's rows for merging.

    ``position`` lists up to three columns giving file order within the
    source: for CSV (file_name, line_no), for the API (response_id,
    element_no).  A source with one row per key needs none.
    """
    position = position or []
    text = [p for p in position if dict(rows.dtypes)[p] == "string"]
    nums = [p for p in position if p not in text]
    pos_text = F.col(text[0]) if text else F.lit("")
    major = F.col(nums[0]).cast("bigint") if nums else F.lit(0).cast("bigint")
    minor = F.col(nums[1]).cast("bigint") if len(nums) > 1 else F.lit(0).cast("bigint")
    return rows.select(*[F.col(v) for v in values], F.lit(source).alias("source"),
                       F.lit(rank).alias(RANK), pos_text.alias(POS_TEXT),
                       major.alias(POS_MAJOR), minor.alias(POS_MINOR))


def winner_order() -> list[Column]:
    return [F.col(c).desc() for c in ORDERING]


def last_writer_wins(batches: list[DataFrame], keys: list[str],
                     keep_ordering: bool = False) -> DataFrame:
    """One row per key: the candidate with the greatest (rank, position)."""
    union = reduce(lambda a, b: a.unionByName(b), batches)
    w = Window.partitionBy(*keys).orderBy(*winner_order())
    winners = union.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    return winners if keep_ordering else winners.drop(*ORDERING)


def put_over(current: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """``current`` with the last ``batch`` row of each key in place of the row it had for that key.

    ``current`` has one row per key and ``batch`` is tagged with :func:`candidates`.  Both
    go through one window, so the batch is read and shuffled once.  A null in a key
    equals only a null of the same source.
    """
    old = current.select("*", F.lit(-1).alias(RANK), F.lit("").alias(POS_TEXT),
                         *[F.lit(0).cast("bigint").alias(c) for c in (POS_MAJOR, POS_MINOR)])
    no_key = F.when(reduce(Column.__or__, [F.col(k).isNull() for k in keys]), F.col("source"))
    rows = old.unionByName(batch.select(*old.columns)).withColumn("_no_key", no_key)
    return last_writer_wins([rows], [*keys, "_no_key"]).select(*current.columns)


def replace_source(current: DataFrame, source: str, batch: DataFrame, keys: list[str],
                   rank: int) -> DataFrame:
    """Delete ``source``'s rows from a staged table, then upsert its new batch.

    Batch rows replace whatever row holds their key, whichever source it came
    from; within the batch the last position wins.  Rows the source lost
    earlier do not come back.  ``batch`` must already be tagged with
    :func:`candidates`.  An empty batch should not be passed: callers skip
    the entity so that its old rows stay.
    """
    return put_over(current.where(F.col("source") != F.lit(source)), batch, keys)
