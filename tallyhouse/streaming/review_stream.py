"""Streaming append of the review feed to the review fact.

Messages are checked and mapped exactly as the batch feed load does, against
the published dimensions, and appended in micro-batches.  No watermark is
set: nothing is aggregated, so a message is never dropped for arriving late,
however far its receipt lies after its review date.  Ids continue from the
largest id already appended, in (received_at, external_id) order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.plans import reviews
from tallyhouse.session import checkpoint_dir, new_run_folder
from tallyhouse.sources.tables import table_path
from tallyhouse.streaming.sink import idempotent_batch
from tallyhouse.streaming.staging_stream import file_stream
from tallyhouse.warehouse import Warehouse

FACT = "stream_fact_reviews"
QUARANTINE = "stream_quarantine_reviews"


def run(spark: SparkSession, feed_path: str, dims: Warehouse, wh: Warehouse,
        checkpoint: str, max_files: int = 1000) -> DataFrame:
    """Append the streamed feed at ``feed_path`` to ``wh``'s review fact until
    all available input is processed; returns the fact."""
    feed = file_stream(spark, feed_path, max_files)
    channels = dims.read("dim_channel")
    products, customers, calendar = (dims.read("dim_product"), dims.read("dim_customer"),
                                     dims.read("dim_date"))

    def apply(batch: DataFrame, batch_id: int) -> tuple[dict[str, str], dict[str, str]]:
        mapped = reviews.map_review_feed(batch, channels, products, customers, calendar)
        mapped_path = wh.write(f"_{FACT}_mapped", mapped)
        mapped = spark.read.parquet(mapped_path)
        start = int(wh.meta("stream.review_ids.next", "1"))
        numbered = reviews.number_reviews(reviews.accepted_reviews(mapped), start)
        new_path = wh.write(FACT, schemas.conform(numbered, schemas.FACT_REVIEWS))
        top = spark.read.parquet(new_path).agg(F.max("review_id")).first()[0]
        bad_path = wh.write(QUARANTINE, reviews.quarantined_reviews(mapped))
        meta = {"stream.review_ids.next": str(int(top) + 1)} if top is not None else {}
        return ({FACT: wh.appended(FACT, new_path),
                 QUARANTINE: wh.appended(QUARANTINE, bad_path)}, meta)

    query = (feed.writeStream.foreachBatch(idempotent_batch(wh, FACT, apply))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    wh.refresh()
    if not wh.has(FACT):
        return schemas.empty(spark, schemas.FACT_REVIEWS)
    return spark.read.schema(schemas.struct_of(schemas.FACT_REVIEWS)).parquet(*wh.paths(FACT))


def run_to_completion(spark: SparkSession, source_dir: str, dims: Warehouse) -> DataFrame:
    """Stream ``source_dir``'s review feed into a new warehouse; the final fact
    without review ids."""
    wh = Warehouse(spark, new_run_folder(spark, "stream-reviews"), fresh=True)
    ckpt = f"{checkpoint_dir(spark).rstrip('/')}/streams/{wh.root.rsplit('/', 1)[-1]}"
    fact = run(spark, table_path(source_dir, "review_feed"), dims, wh, ckpt)
    return fact.drop("review_id")
