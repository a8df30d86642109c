"""Session helpers: building a session and locating shared folders.

Jobs cut lineage with reliable checkpoints or written tables.  Both must live
in a folder every executor can reach, so the folder always comes from the
session (``spark.checkpoint.dir``), never from a machine-local default.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

WAREHOUSE_CONF = "spark.tallyhouse.warehouse.dir"
#: The most bytes of a file that one task reads with :func:`reader_in_pieces`; row groups must not be larger.
PIECE = 16 << 20
#: Rows that a task gets on average after a shuffle of :func:`in_small_tasks`, at most.
TASK_ROWS = 1_000_000


def build_session(master: str | None = None, app_name: str = "tallyhouse",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session configured the way the jobs expect.

    AQE is on so that join strategies, partition counts and skewed joins are
    re-planned from runtime statistics; the session time zone is UTC because
    all timestamps in the warehouse are UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "static",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder, registering it if needed.

    The folder is read from the SparkContext, else from ``spark.checkpoint.dir``.
    There is deliberately no fallback: a machine-local folder would lose data
    when an executor is lost on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or \
        spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def warehouse_root(spark: SparkSession) -> str:
    """Folder under which job entry points create their warehouses.

    ``spark.tallyhouse.warehouse.dir`` wins; otherwise a folder beside the
    session's checkpoints, which is shared storage by the same reasoning.
    """
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/tallyhouse-warehouse"


def new_run_folder(spark: SparkSession, kind: str) -> str:
    """A fresh, never-used folder under the warehouse root."""
    return f"{warehouse_root(spark)}/{kind}-{uuid.uuid4().hex[:12]}"


def reader_in_pieces(spark: SparkSession) -> SparkSession:
    """A session that reads files so that no task gets more than ``PIECE`` bytes.

    Narrow rows take ten times more memory than room in a file.  Tasks that sort or
    group what they read would spill with Spark's usual 128 MB.  Spark has this setting
    for whole sessions only, hence a second one with the settings of ``spark``.
    """
    return _session_with(spark, "spark.sql.files.maxPartitionBytes", PIECE)


def _session_with(spark: SparkSession, setting: str, value: int | str) -> SparkSession:
    """A second session with the settings of ``spark`` but for one."""
    other = spark.newSession()
    for name, old in spark.conf.getAll.items():
        if other.conf.isModifiable(name):
            other.conf.set(name, old)
    other.conf.set(setting, value)
    return other


def read_in_pieces(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of Parquet files as a DataFrame of ``spark``, read by :func:`reader_in_pieces`."""
    # A union belongs to the session of its first part; the optimizer drops the empty one.
    return spark.createDataFrame([], schema).limit(0).union(reader_in_pieces(spark).read.schema(schema).parquet(path))


def in_small_tasks(df: DataFrame, rows: int) -> DataFrame:
    """``df``, to be written by a second session that shuffles ``rows`` rows into enough partitions.

    With a fixed number of partitions, a task's memory would grow with the input.
    """
    spark = df.sparkSession
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // TASK_ROWS))
    other = _session_with(spark, "spark.sql.shuffle.partitions", partitions)
    return other.createDataFrame([], df.schema).limit(0).union(df)  # see read_in_pieces


def without_old_shuffles(df: DataFrame) -> DataFrame:
    """``df`` in a second session that removes a query's shuffle files when the query ends.

    For jobs of many steps that write each result: otherwise the files of all steps
    stay on the executors' disks until the driver collects its garbage.  The results
    are written with zstd, as they stay.
    """
    other = _session_with(df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    other.conf.set("spark.sql.parquet.compression.codec", "zstd")
    return other.createDataFrame([], df.schema).limit(0).union(df)  # see read_in_pieces


def parallel(fn: Callable, items: Iterable) -> list:
    """Apply ``fn`` to every item from a small thread pool, keeping order.

    Used for independent Spark actions (writes of different tables): each
    thread submits its own job and the scheduler runs them concurrently.
    """
    items = list(items)
    if len(items) <= 1:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=min(8, len(items))) as pool:
        return list(pool.map(fn, items))
