"""Dividing rows among shards by jump consistent hashing.

A key's shard follows from the key and the number of shards alone: there is no
table of the ring to keep.  When a shard is appended, rows only move into it, and
only its share of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Jumps at most.  A key makes about ln(shards) jumps, each to a later shard; with a
#: billion shards, fewer than one key in 10**40 would make as many as this.
JUMPS = 160
#: Blocks of keys that each shard's rows are numbered in.
BLOCKS = 1024


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, from 0 to ``shards`` - 1, of a key of any type; null is a key like others.

    From a shard, a key jumps to the next one at which a growing number of shards
    would have moved it; the last jump that stays below ``shards`` gives its place.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    seed = F.xxhash64(key)

    def jump(state: Column, step: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(seed, step), 33) + 1) / F.lit(float(1 << 31))
        further = F.least(F.floor((state["next"] + 1) / draw), F.lit(shards).cast("bigint"))
        return F.when(state["next"] >= shards, state).otherwise(
            F.struct(state["next"].alias("at"), further.alias("next")))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit(0).cast("bigint").alias("next"))
    steps = F.sequence(F.lit(1), F.lit(min(shards, JUMPS)))
    return F.aggregate(steps, start, jump)["at"].cast("int")


def number_rows(df: DataFrame, key: str, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Number each shard's rows from 0 without a gap, in an order that the keys decide.

    A shard's rows are dealt into blocks by their key's hash.  A small table of the
    blocks' sizes, one row for each block, gives the number that each block starts with.
    """
    blocks = df.withColumn("_block", F.pmod(F.xxhash64(key), F.lit(BLOCKS)).cast("int"))
    sizes = blocks.groupBy(shard, "_block").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(shard).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(shard, "_block", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(shard, "_block").orderBy(key)) - 1
    return (blocks.withColumn("_place", place).join(F.broadcast(starts), [shard, "_block"])
            .withColumn(slot, (F.col("_start") + F.col("_place")).cast("bigint"))
            .drop("_block", "_place", "_start"))


def assign_shards(df: DataFrame, key: str, shards: int, slots: bool = True) -> DataFrame:
    """Add ``shard`` and, unless told otherwise, ``slot``: the row's number in its shard.

    Rows with the same key, repeated rows too, go to the same shard.
    """
    out = df.withColumn("shard", jump_shard(F.col(key), shards))
    return number_rows(out, key) if slots else out
