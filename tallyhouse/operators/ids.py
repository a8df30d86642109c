"""Dense surrogate keys 1..N in a total order, without a single-task window.

``row_number()`` over an unpartitioned window would pull the whole table
into one task.  Instead rows are range-partitioned on the order, sorted
within partitions and written once as Parquet -- so the sampled range bounds
stay fixed even if an executor is lost and a stage is recomputed.  Files are
then in order, and so are the rows of each.  Each file's row count gives a
start offset (one small aggregate, one row per file, broadcast back), and a
row's id is its file's offset plus its place in the file, which Spark's reader
knows: neither has to be stored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.session import checkpoint_dir

_FILE = "_id_file"
_LOCAL = "_id_local"


def target_partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    configured = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(1, configured)


def in_order(df: DataFrame, order: list[Column | str], partitions: int | None = None) -> DataFrame:
    """``df`` sorted so that, once written as Parquet, :func:`numbered` can number it."""
    return df.repartitionByRange(partitions or target_partitions(df), *order).sortWithinPartitions(*order)


def numbered(written: DataFrame, id_col: str, start: int = 1) -> DataFrame:
    """Add ``id_col`` numbering the rows of a Parquet table that was written :func:`in_order`."""
    placed = written.select("*", F.col("_metadata.file_name").alias(_FILE), F.col("_metadata.row_index").alias(_LOCAL))
    # One row per file: bounded by the partition count, safe to broadcast.
    counts = placed.groupBy(_FILE).agg(F.count(F.lit(1)).alias("_n"))
    # Names hold the partition's number, of five digits or more.
    before = Window.orderBy(F.length(_FILE), _FILE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_FILE, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return placed.join(F.broadcast(offsets), _FILE) \
        .withColumn(id_col, (F.lit(start) + F.col("_offset") + F.col(_LOCAL)).cast("bigint")) \
        .drop(_FILE, _LOCAL, "_offset")


def dense_ids(df: DataFrame, order: list[Column | str], id_col: str, start: int = 1,
              partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` numbering rows ``start, start+1, ...`` in ``order``.

    ``order`` should be a total order; rows tied on it get consecutive ids in
    an unspecified order.  The numbered rows are read from a copy written to the
    shared checkpoint folder, so they are safe to use in several actions.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/dense-ids-{uuid.uuid4().hex}"
    in_order(df, order, partitions).write.parquet(path)
    return numbered(spark.read.schema(df.schema).parquet(path), id_col, start)


def positions(df: DataFrame, order: list[Column | str], col: str = "position") -> DataFrame:
    """Number rows from 1 in ``order`` (see :func:`dense_ids`)."""
    return dense_ids(df, order, col, start=1)
