"""Mixing sources to target weights by repeating documents.

The sizes of each source are summed, a repetition rate follows for each, and a
document is emitted floor(rate) times plus once more with the probability of the
fraction.  The draw is a hash of the document's key, so reruns agree.

Few or unequal documents drawn by the bare fraction can miss their source's target
by far.  So the draws are sorted into bins, and a source takes the bins whose words
come nearest to what the whole copies leave open: within half a bin, which is one
document in a small source and about a ``BINS``-th of a large one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.common import cut, small_side

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Equal ranges that the draws of a source's documents are sorted into.
BINS = 4096


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0,
                   weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """For each source: source, source_size, target and rate (target / source_size).

    ``sizes`` has source and source_size, one row for each source.  The targets sum
    to ``share`` of all sizes, in proportion to the weights.  None is above ``most``
    times its source's size: what is over goes to the other sources by weight.

    Sources are filled up in the order in which they reach their limit when all
    grow by weight.  Those before the first that stays below its limit are full; the
    rest divide what is left.  This takes one window over one row for each source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1)
    full = F.col("source_size") * F.lit(most)
    filling = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    before, after = (filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing))
    left = F.sum("source_size").over(whole) * F.lit(share) - F.coalesce(F.sum(full).over(before), F.lit(0.0))
    level = left / F.sum("weight").over(after)  # words for each unit of weight, if all before are full
    return (sizes.withColumn("weight", weight).withColumn("_level", level)
            .withColumn("_free", F.when(F.col("_level") * F.col("weight") < full, F.col("_level")))
            .withColumn("_common", F.first("_free", ignorenulls=True).over(
                filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
            .select("source", "source_size",
                    F.coalesce(F.least(full, F.col("_common") * F.col("weight")), full).alias("target"))
            .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)))


def repetitions(df: DataFrame, key: str = "doc_id", source: str = "source", size: str = "size",
                share: float = 1.5, most: float = 2.0, seed: int = 10) -> DataFrame:
    """Add source_size, target and copies (how often the mix takes the row) to each row, replacing columns of these names.

    A null source is a source of its own.  Rows of no size are taken like others of
    their source.  Repeated rows share their key and so their draw.
    """
    df = df.drop("source_size", "target", "copies").withColumn("_bin", F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(BINS)))
    drawn = cut(df.groupBy(F.col(source).alias("source"), "_bin").agg(F.sum(size).cast("bigint").alias("words")))
    targets = source_targets(drawn.groupBy("source").agg(F.sum("words").alias("source_size")), share, most)
    rates = small_side(last_bins(drawn, targets).withColumnsRenamed({"source": "_source", "rate": "_rate"}))
    copies = F.floor("_rate") + F.when(F.col("_bin") <= F.col("_last"), 1).otherwise(0)
    return (df.join(rates, df[source].eqNullSafe(F.col("_source")), "left")
            .withColumn("copies", copies.cast("bigint")).drop("_source", "_rate", "_bin", "_last"))


def last_bins(drawn: DataFrame, targets: DataFrame) -> DataFrame:
    """Add _last to ``targets``: the last bin whose documents get one more copy (-1: none).

    ``drawn`` has the words of each source's bins: source, _bin and words.
    """
    left_open = F.col("target") - F.floor("rate") * F.col("source_size")
    so_far = F.sum("words").over(Window.partitionBy("source").orderBy("_bin"))
    ends = drawn.join(targets.withColumnRenamed("source", "_of"), F.col("source").eqNullSafe(F.col("_of"))) \
        .withColumn("_off", F.abs(so_far - left_open))
    best = ends.groupBy(*targets.columns).agg(F.min(F.struct("_off", "_bin")).alias("_best"))
    return best.withColumn("_last", F.when(F.col("_best._off") < left_open, F.col("_best._bin")).otherwise(-1)).drop("_best")


def mix(df: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
        share: float = 1.5, most: float = 2.0, seed: int = 10) -> DataFrame:
    """The mixed rows: each row of ``df`` as often as the mix takes it, with the same columns."""
    sized = df.select(F.struct("*").alias("_row"), F.col(key).alias("_key"), F.col(source).alias("_from"),
                      word_count(F.col(text)).alias("_size"))
    return (repetitions(sized, "_key", "_from", "_size", share, most, seed)
            .select("_row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
            .select("_row.*"))
