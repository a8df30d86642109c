"""Streaming upsert of the staged tables.

CSV extracts, database extracts and API responses arrive as files.  Every row is
typed like the batch readers and tagged with its source rank and position.  Each
micro-batch is reduced to the greatest (rank, position) row of each key, and the
exactly-once sink appends these to a change log.  So a batch costs work in
proportion to its own size, and no executor has to hold the staged table's keys in
memory between batches, however many there are.

Reading the staged table compacts the log by the same rule.  The rule -- later
sources over CSV, later position over earlier -- is a maximum, so the result does
not depend on how the input was split into batches.

Like the batch reader, one bad number in any of the four CSV extracts fails the
CSV source as a whole.  A stream of its own watches them all and records the
failure; reads then drop CSV winners.  Every other source outranks CSV rows, so
a key whose winner is a CSV row had no other row: dropping it gives exactly the
result without the CSV source, also for rows applied long before the failure.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.operators.merge import ORDERING, candidates
from tallyhouse.session import checkpoint_dir, new_run_folder
from tallyhouse.sources import api, database
from tallyhouse.sources.csv_extract import LINE_TABLES, required_columns, typed_rows
from tallyhouse.sources.tables import read_optional, table_path
from tallyhouse.streaming.sink import idempotent_batch
from tallyhouse.warehouse import Warehouse

STREAM_TABLES = {e: f"stream_stg_{e}" for e in schemas.ENTITIES}
#: The table that each entity comes from besides its CSV extract.
OTHER_TABLES = {"products": "api_responses", "customers": "api_responses",
                "orders": "source_orders", "order_lines": "source_order_lines"}
REJECTS = "stream_csv_rejects"
CSV_FAILED = "stream.csv_failed"


def file_stream(spark: SparkSession, path: str, max_files: int) -> DataFrame:
    """A stream of the Parquet files at ``path`` (a folder, or one file).

    A single file is watched through its folder with a file-name filter,
    since stream sources must be folders.
    """
    table = spark.read.parquet(path)
    reader = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", max_files)
    folder, _, name = path.rstrip("/").rpartition("/")
    if [unquote(f).rsplit("/", 1)[-1] for f in table.inputFiles()[:2]] == [name]:
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def table_stream(spark: SparkSession, folder: str, name: str, max_files: int) -> DataFrame | None:
    """A stream of the table ``name``, or None when ``folder`` doesn't hold it."""
    if read_optional(spark, folder, name) is None:
        return None
    return file_stream(spark, table_path(folder, name), max_files)


def csv_stream(spark: SparkSession, folder: str, entity: str, max_files: int) -> DataFrame | None:
    """An extract's typed rows with ``_bad``; None when it is absent or lacks a required header."""
    lines = table_stream(spark, folder, LINE_TABLES[entity], max_files)
    if lines is None or not set(required_columns(entity)).issubset(lines.columns):
        return None
    return typed_rows(entity, lines)


def other_rows(spark: SparkSession, entity: str, stream: DataFrame) -> DataFrame:
    """Candidates of the source that outranks the entity's CSV extract."""
    values = schemas.ENTITY_VALUES[entity]
    if entity in ("products", "customers"):
        rows = api.api_product_rows(stream) if entity == "products" else api.api_customer_rows(stream)
        return candidates(rows, values, "api", 3, ["response_id", "element_no"])
    rows = database.db_order_rows(spark, stream) if entity == "orders" else database.db_order_line_rows(spark, stream)
    return candidates(rows, values, "db", 2)


def winners(rows: DataFrame, entity: str) -> DataFrame:
    """The greatest candidate of each key: by its ordering, and by its values where that is equal."""
    columns = ORDERING + schemas.ENTITY_VALUES[entity] + ["source"]
    greatest_first = Window.partitionBy(*schemas.ENTITY_KEYS[entity]).orderBy(*[F.col(c).desc() for c in columns])
    return rows.withColumn("_rn", F.row_number().over(greatest_first)).where("_rn = 1").select(*columns)


def watch_csv(spark: SparkSession, wh: Warehouse, folder: str, checkpoint: str, max_files: int) -> None:
    """Record rows with a bad number in any CSV extract, and that the CSV source has failed."""
    streams = [(e, csv_stream(spark, folder, e, max_files)) for e in schemas.ENTITIES]
    failing = [rows.where("_bad").select(F.lit(LINE_TABLES[e]).alias("table_name"), "file_name", "line_no")
               for e, rows in streams if rows is not None]
    if not failing:
        return

    def record(batch: DataFrame, batch_id: int) -> tuple[dict[str, str], dict[str, str]]:
        path = wh.write(REJECTS, batch)
        if spark.read.schema(batch.schema).parquet(path).isEmpty():
            return {}, {}
        return {REJECTS: wh.appended(REJECTS, path)}, {CSV_FAILED: "1"}

    query = (reduce(DataFrame.unionByName, failing).writeStream
             .foreachBatch(idempotent_batch(wh, REJECTS, record))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def upsert_entity(spark: SparkSession, wh: Warehouse, entity: str, folder: str,
                  checkpoint: str, max_files: int) -> None:
    """Run one entity's stream until all available input is processed."""
    table = STREAM_TABLES[entity]
    typed = csv_stream(spark, folder, entity, max_files)
    other = table_stream(spark, folder, OTHER_TABLES[entity], max_files)
    rows = []
    if typed is not None:
        rows.append(candidates(typed.where(~F.col("_bad")), schemas.ENTITY_VALUES[entity], "csv", 1,
                               ["file_name", "line_no"]))
    if other is not None:
        rows.append(other_rows(spark, entity, other))
    if not rows:
        return

    def append_changes(batch: DataFrame, batch_id: int) -> tuple[dict[str, str], dict[str, str]]:
        path = wh.write(f"{table}_changes", winners(batch, entity))
        return {f"{table}_changes": wh.appended(f"{table}_changes", path)}, {}

    query = (reduce(DataFrame.unionByName, rows).writeStream
             .foreachBatch(idempotent_batch(wh, f"{table}_changes", append_changes))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def _compacted(wh: Warehouse, entity: str) -> DataFrame:
    table = STREAM_TABLES[entity]
    return winners(wh.spark.read.parquet(*wh.paths(f"{table}_changes")), entity)


def compact_changes(wh: Warehouse, entity: str) -> None:
    """Replace the change log by one row per key (run between stream runs).

    The log only ever grows by the keys each batch holds; compacting it
    keeps reads proportional to the number of keys, not of batches.
    """
    wh.refresh()
    table = STREAM_TABLES[entity]
    if not wh.has(f"{table}_changes"):
        return
    path = wh.write(f"{table}_changes", _compacted(wh, entity))
    wh.publish({f"{table}_changes": path})


def final_table(wh: Warehouse, entity: str) -> DataFrame:
    """The staged table as batch staging would give it, compacted from the log."""
    wh.refresh()
    table = STREAM_TABLES[entity]
    spark = wh.spark
    if not wh.has(f"{table}_changes"):
        return schemas.empty(spark, schemas.ENTITY_STAGING[entity])
    compacted = _compacted(wh, entity)
    if wh.meta(CSV_FAILED) == "1":
        compacted = compacted.where(F.col("source") != "csv")
    return schemas.conform(compacted, schemas.ENTITY_STAGING[entity])


def run(spark: SparkSession, folder: str, entities: tuple[str, ...], wh: Warehouse,
        checkpoint_root: str, max_files: int = 1000) -> None:
    """Keep the staged tables of ``entities`` current from the input tables in ``folder``.

    Restarting with the same warehouse and checkpoint root resumes without loss or
    repeats, provided that the same tables exist: an absent table is left out of the
    streams.  Read the results with :func:`final_table`.
    """
    watch_csv(spark, wh, folder, f"{checkpoint_root}/{REJECTS}", max_files)
    for entity in entities:
        upsert_entity(spark, wh, entity, folder, f"{checkpoint_root}/{STREAM_TABLES[entity]}", max_files)


def run_to_completion(spark: SparkSession, source_dir: str, entities: tuple[str, ...]) -> Warehouse:
    """Stream the input tables of ``source_dir`` into a new staging warehouse."""
    wh = Warehouse(spark, new_run_folder(spark, "stream-staging"), fresh=True)
    ckpt = f"{checkpoint_dir(spark).rstrip('/')}/streams/{wh.root.rsplit('/', 1)[-1]}"
    run(spark, source_dir, entities, wh, ckpt)
    return wh
