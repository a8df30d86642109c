"""Load pipelines: the staged sales load, the direct CSV load, fact reloads.

Every load follows the same shape: compute, write new table versions, check
the publish gate against what was written, and only then publish all
versions together in one manifest commit.  A rejected or crashed load leaves
the previously published tables in force; a rerun on the same inputs writes
the same rows.
"""

from __future__ import annotations

import datetime as _dt
import logging
import time
import uuid
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.operators import quality
from tallyhouse.plans import dimensions, sales, staging
from tallyhouse.sources import api
from tallyhouse.sources.csv_extract import ROW_SCHEMAS, CsvExtract
from tallyhouse.session import in_small_tasks, parallel, reader_in_pieces
from tallyhouse.sources.ingest import (ApiSource, CsvSource, DatabaseSource, LandedSource, NoSourceLoaded, Source,
                                       land_sources, status_frame)
from tallyhouse.warehouse import PATH_SEPARATOR, STAGING_TABLES, Warehouse

DEFAULT_RUN_TS = _dt.datetime(2026, 7, 1, 0, 0, 0)

log = logging.getLogger("tallyhouse.loads")


@contextmanager
def step(name: str):
    """Log how long a load step took (logger ``tallyhouse.loads``, INFO)."""
    start = time.monotonic()
    try:
        yield
    finally:
        log.info("%s took %.2fs", name, time.monotonic() - start)


class StagingMissing(RuntimeError):
    """A reload asked to reuse staging, but no staging has been published."""


@dataclass
class SalesLoad:
    """What a sales load produced (all DataFrames read back from storage)."""
    fact: DataFrame
    status: DataFrame
    gate: quality.GateReport
    landed: list[LandedSource]
    sequence: int


def _read(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    return spark.read.schema(schemas.struct_of(ddl)).parquet(path)


def sales_gate(dim_product: DataFrame, dim_customer: DataFrame, calendar: DataFrame,
               fact: DataFrame) -> quality.GateReport:
    """Constraint and key checks of a candidate sales fact and its dimensions."""
    return quality.evaluate_gate(
        quality.sales_constraint_rules(dim_product, dim_customer, calendar, fact),
        quality.sales_fk_checks(fact, dim_product, dim_customer, calendar))


def gate_mark(wh: Warehouse, paths: dict[str, str]) -> dict[str, str]:
    """What the manifest notes when a sales fact and its dimensions have passed the gate.

    It names their versions, so it no longer holds once any of them is replaced
    without a check.  ``paths`` are the versions about to be published.
    """
    versions = wh.tables() | paths
    return {"gated_sales": "|".join(versions.get(t, "") for t in ("fact_sales", "dim_product", "dim_customer", "dim_date"))}


def changes_gate(wh: Warehouse, changed: DataFrame, fact: DataFrame) -> quality.GateReport:
    """Check a sales fact of which only the rows ``changed`` are not yet published.

    If the published fact has passed the gate with today's dimensions, all other
    rows still satisfy it and only ``changed`` is read; otherwise the whole ``fact`` is.
    """
    dims = wh.read("dim_product"), wh.read("dim_customer"), wh.read("dim_date")
    if wh.meta("gated_sales") != gate_mark(wh, {})["gated_sales"]:
        return sales_gate(*dims, fact)
    return quality.evaluate_gate([quality.sales_not_null(changed)], quality.sales_fk_checks(changed, *dims))


def write_fact_sales(wh: Warehouse, numbered: DataFrame) -> str:
    """Write a numbered sales fact partitioned by year, date-sorted within files
    so Parquet statistics can skip row groups on date filters; a day's ids are in
    order, which takes less room."""
    return wh.write("fact_sales", numbered.sortWithinPartitions("year", "date_id", "sale_id"),
                    partition_by=["year"])


def land_and_stage(wh: Warehouse, sources: list[Source], allow_empty: bool = False
                   ) -> tuple[dict[str, str], list[LandedSource]]:
    """Land every source and write the four staging tables (unpublished).

    Staging starts empty each run: every table is rebuilt from this run's
    sources only.
    """
    spark = wh.spark
    run = uuid.uuid4().hex[:12]
    with step("land sources"):
        landed = land_sources(spark, sources, f"{wh.root}/landing/{run}")
    if not allow_empty and not any(s.status == "ok" for s in landed):
        raise NoSourceLoaded(landed)
    with step("write staging"):
        written = parallel(lambda item: wh.write(item[1], in_small_tasks(
            staging.stage_entity(spark, landed, item[0]), sum(s.counts[item[0]] for s in landed))), STAGING_TABLES.items())
        staged_paths = dict(zip(STAGING_TABLES.values(), written))
    return staged_paths, landed


def staged_sales_load(wh: Warehouse, sources: list[Source], prior_products: DataFrame | None,
                      prior_customers: DataFrame | None, run_ts: _dt.datetime = DEFAULT_RUN_TS,
                      first_year: int = 2020, last_year: int = 2026,
                      allow_empty: bool = False, gated: bool = True) -> SalesLoad:
    """Extract, stage, upsert dimensions and publish the validated sales fact.

    Staging, dimensions, calendar and fact are published together.  Raises
    :class:`quality.LoadRejected` (nothing published) when the candidate fact
    breaks a constraint or key, and :class:`NoSourceLoaded` when no source
    yields rows and ``allow_empty`` is not set.  Without ``gated`` the fact is
    published unchecked, as the state that a later update starts from.
    """
    staged_paths, landed = land_and_stage(wh, sources, allow_empty)
    try:
        paths, gate = build_sales_from_staging(wh, staged_paths, prior_products,
                                               prior_customers, run_ts, first_year, last_year,
                                               gated)
    except quality.LoadRejected as rejected:
        rejected.written.update(staged_paths)
        rejected.landed = landed
        raise
    paths.update(staged_paths)
    with step("publish"):
        seq = wh.publish(paths, gate_mark(wh, paths) if gated else None)
    return SalesLoad(wh.read("fact_sales"), status_frame(wh.spark, landed), gate, landed, seq)


def source_files_load(wh: Warehouse, csv_paths: dict[str, str], orders: DataFrame | None, order_lines: DataFrame | None,
                      requests: DataFrame | None, prior_products: DataFrame | None = None, prior_customers: DataFrame | None = None,
                      multi_line: bool | None = None, run_ts: _dt.datetime = DEFAULT_RUN_TS) -> SalesLoad:
    """Load the sales warehouse in one run from CSV files, a database and API pages.

    ``csv_paths`` names a file, folder or glob for each entity that has an extract.  The
    database's tables come as DataFrames, as from ``database.read_jdbc_table``, and
    ``requests`` lists the API pages as ``api.fetch_responses`` takes them.  Each page is
    fetched once.  What is absent gives no rows.  The rules are those of
    :func:`staged_sales_load`, and so is the result, with one status row for each source.
    """
    spark = wh.spark
    with step("fetch pages"):
        responses = schemas.empty(spark, api.RESPONSES_SCHEMA) if requests is None else \
            api.fetch_once(spark, requests, f"{wh.root}/landing/{uuid.uuid4().hex[:12]}/responses")
    sources = [CsvSource(CsvExtract.from_csv_files(spark, csv_paths, multi_line)), DatabaseSource(spark, orders, order_lines),
               ApiSource(responses)]
    return staged_sales_load(wh, sources, prior_products, prior_customers, run_ts)


def wh_schema(table: str) -> str:
    from tallyhouse.warehouse import TABLE_SCHEMAS
    return TABLE_SCHEMAS[table]


def build_sales_from_staging(wh: Warehouse, staged_paths: dict[str, str],
                             prior_products: DataFrame | None,
                             prior_customers: DataFrame | None, run_ts: _dt.datetime,
                             first_year: int = 2020, last_year: int = 2026,
                             gated: bool = True) -> tuple[dict[str, str], quality.GateReport]:
    """Write dimensions, calendar and the numbered fact from staging; gate them.

    Nothing is published here; the caller publishes the returned versions
    together with whatever else belongs to the same commit.
    """
    spark = wh.spark
    staged = {t: spark.read.schema(schemas.struct_of(wh_schema(t))).parquet(
        *p.split(PATH_SEPARATOR)) for t, p in staged_paths.items()}
    old_products = wh.read_or("dim_product", prior_products if prior_products is not None
                              else schemas.empty(spark, schemas.DIM_PRODUCT))
    old_customers = wh.read_or("dim_customer", prior_customers if prior_customers is not None
                               else schemas.empty(spark, schemas.DIM_CUSTOMER))
    paths = {}
    with step("write dimensions"):
        existing_days = wh.read("dim_date") if wh.has("dim_date") else None
        plans = {
            "dim_product": dimensions.upsert_dim_product(old_products, staged["stg_products"],
                                                         run_ts),
            "dim_customer": dimensions.upsert_dim_customer(old_customers,
                                                           staged["stg_customers"], run_ts),
            "dim_date": dimensions.fill_calendar(spark, existing_days, first_year, last_year),
        }
        paths.update(zip(plans, parallel(lambda item: wh.write(*item), plans.items())))
    dim_product = _read(spark, paths["dim_product"], schemas.DIM_PRODUCT)
    dim_customer = _read(spark, paths["dim_customer"], schemas.DIM_CUSTOMER)
    calendar = _read(spark, paths["dim_date"], schemas.DIM_DATE)

    # The candidate fact feeds both the gate and the numbering: write it once, in the order of its ids.
    with step("write candidate fact"):
        candidates_path = wh.write("sales_candidates", sales.in_sale_order(staged["stg_order_lines"], staged["stg_orders"]))
    candidates = spark.read.parquet(candidates_path)
    paths["sales_candidates"] = candidates_path
    with step("publish gate"):
        gate = sales_gate(dim_product, dim_customer, calendar, candidates) if gated \
            else quality.GateReport([])
    if not gate.passed:
        raise quality.LoadRejected(gate, written=paths)
    with step("number and write fact"):
        paths["fact_sales"] = write_fact_sales(wh, sales.number_sales(reader_in_pieces(spark).read.parquet(candidates_path)))
    return paths, gate


def direct_sales_load(wh: Warehouse, csv: CsvExtract, prior_products: DataFrame | None,
                      prior_customers: DataFrame | None, run_ts: _dt.datetime = DEFAULT_RUN_TS,
                      first_year: int = 2020, last_year: int = 2026) -> DataFrame:
    """Load the sales star straight from the CSV extracts, without staging.

    Dimensions are upserted with the last CSV row per id; orders keep their
    last row; every CSV line is kept, repeats of one (order, product)
    included.  The CSV source is landed once; any failing CSV number fails
    the job before any table is written.
    """
    from tallyhouse.operators.merge import candidates, last_writer_wins
    from tallyhouse.sources.ingest import CsvSource, land_source
    spark = wh.spark
    with step("land csv"):
        landed = land_source(spark, CsvSource(csv), f"{wh.root}/landing/{uuid.uuid4().hex[:12]}")
    if landed.status == "failed":
        raise quality.LoadRejected(quality.GateReport([("csv.source_failed", 1)]))
    rows = {e: landed.frames[e] if e in landed.frames else schemas.empty(spark, ROW_SCHEMAS[e])
            for e in schemas.ENTITIES}

    def last_per_key(entity: str) -> DataFrame:
        return last_writer_wins([candidates(rows[entity], schemas.ENTITY_VALUES[entity], "csv", 1,
                                            ["file_name", "line_no"])],
                                schemas.ENTITY_KEYS[entity])

    old_products = wh.read_or("dim_product", prior_products if prior_products is not None
                              else schemas.empty(spark, schemas.DIM_PRODUCT))
    old_customers = wh.read_or("dim_customer", prior_customers if prior_customers is not None
                               else schemas.empty(spark, schemas.DIM_CUSTOMER))
    plans = {
        "dim_product": dimensions.upsert_dim_product(old_products, last_per_key("products"),
                                                     run_ts),
        "dim_customer": dimensions.upsert_dim_customer(old_customers, last_per_key("customers"),
                                                       run_ts),
        "dim_date": dimensions.fill_calendar(
            spark, wh.read("dim_date") if wh.has("dim_date") else None, first_year, last_year),
    }
    with step("write dimensions"):
        paths = dict(zip(plans, parallel(lambda item: wh.write(*item), plans.items())))
    dim_product = _read(spark, paths["dim_product"], schemas.DIM_PRODUCT)
    dim_customer = _read(spark, paths["dim_customer"], schemas.DIM_CUSTOMER)
    calendar = _read(spark, paths["dim_date"], schemas.DIM_DATE)
    candidates_df = reader_in_pieces(spark).read.parquet(wh.write("_sales_candidates", sales.direct_sales_candidates(
        rows["order_lines"], rows["orders"])))
    gate = sales_gate(dim_product, dim_customer, calendar, candidates_df)
    if not gate.passed:
        raise quality.LoadRejected(gate)
    paths["fact_sales"] = write_fact_sales(wh, sales.number_sales(candidates_df))
    wh.publish(paths, gate_mark(wh, paths))
    return wh.read("fact_sales")


def truncate_facts(wh: Warehouse) -> DataFrame:
    """Empty both facts and restart their ids; returns rows removed per table.

    Publishing empty versions is the truncation: ids are always numbered from
    the facts' current contents, so the next load starts at 1 again.
    """
    spark = wh.spark
    counts = []
    paths = {}
    for table in ("fact_sales", "fact_reviews"):
        counts.append((table, wh.read(table).count() if wh.has(table) else 0))
        ddl = wh_schema(table)
        paths[table] = wh.write(table, schemas.empty(spark, ddl),
                                partition_by=["year"] if table == "fact_sales" else None)
    wh.publish(paths)
    return spark.createDataFrame(counts, "table_name STRING, rows_removed BIGINT")


def ensure_tables(wh: Warehouse, names: list[str]) -> list[str]:
    """Publish an empty table for each name not yet in the warehouse.

    Existing tables and their data are left alone.  Returns the names created.
    """
    missing = [n for n in names if not wh.has(n)]
    if missing:
        paths = parallel(lambda n: wh.write(n, schemas.empty(wh.spark, wh_schema(n)),
                                            partition_by=["year"] if n == "fact_sales"
                                            else None), missing)
        wh.publish(dict(zip(missing, paths)))
    return missing


def seed_channel_dimension(wh: Warehouse, run_ts: _dt.datetime = DEFAULT_RUN_TS,
                           publish: bool = True) -> str:
    """Seed the default channels into ``dim_channel``; returns the new version."""
    existing = wh.read("dim_channel") if wh.has("dim_channel") else None
    path = wh.write("dim_channel", dimensions.seed_channels(wh.spark, existing, run_ts))
    if publish:
        wh.publish({"dim_channel": path})
    return path


@dataclass
class ReviewLoad:
    appended: DataFrame
    quarantine: DataFrame
    rows_appended: int


#: The feed of the latest review load with its fact columns and the reasons rows fail.
MAPPED_FEED = "review_feed_mapped"


def review_feed_load(wh: Warehouse, feed: DataFrame,
                     dims: dict[str, DataFrame] | None = None) -> ReviewLoad:
    """Append the received feed to ``fact_reviews``; failing rows go to quarantine.

    Nothing is deduplicated: redeliveries and edits each add a row.  Ids
    continue after the largest stored id, in (received_at, external_id) order.
    The appended rows and the quarantine are published in one commit.
    """
    from tallyhouse.plans import reviews
    spark = wh.spark
    dims = dims or {t: wh.read(t) for t in ("dim_product", "dim_customer", "dim_date")}
    channels = wh.read("dim_channel")
    mapped = reviews.map_review_feed(feed, channels, dims["dim_product"], dims["dim_customer"],
                                     dims["dim_date"])
    with step("map review feed"):
        mapped_path = wh.write(MAPPED_FEED, mapped)
    mapped = spark.read.parquet(mapped_path)
    start = max_id(wh.read("fact_reviews"), "review_id") + 1 if wh.has("fact_reviews") else 1
    with step("number and append reviews"):
        numbered = reviews.number_reviews(reviews.accepted_reviews(mapped), start)
        obs = Observation(f"reviews_appended_{uuid.uuid4().hex[:8]}")
        new_path = wh.new_version_path("fact_reviews")
        (schemas.conform(numbered, schemas.FACT_REVIEWS)
         .observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(new_path))
        appended = int(obs.get.get("rows") or 0)
    with step("write quarantine"):
        quarantine_path = wh.write("quarantine_reviews", reviews.quarantined_reviews(mapped))
    wh.publish({"fact_reviews": wh.appended("fact_reviews", new_path),
                "quarantine_reviews": wh.appended("quarantine_reviews", quarantine_path),
                MAPPED_FEED: mapped_path})
    return ReviewLoad(_read(spark, new_path, schemas.FACT_REVIEWS),
                      spark.read.parquet(quarantine_path), appended)


def fact_reload(wh: Warehouse, sources: list[Source] | None, prior_products: DataFrame | None,
                prior_customers: DataFrame | None, n: int = 800, seed: int = 42,
                run_ts: _dt.datetime = DEFAULT_RUN_TS, first_year: int = 2020,
                last_year: int = 2026, review_first_day: str = "2021-01-01",
                review_last_day: str = "2025-12-31") -> DataFrame:
    """Empty both facts, load sales once (ids from 1) and append generated reviews.

    ``sources`` None reuses the staging tables already published instead of
    extracting again.  Everything -- the emptied and reloaded facts, staging,
    dimensions and channels -- is published last, in one commit, so a failure
    anywhere keeps the old facts.  Returns one row per metric.
    """
    from tallyhouse.plans import reviews
    spark = wh.spark
    ensure_tables(wh, ["dim_channel", "fact_reviews"])
    sales_removed = wh.read("fact_sales").count() if wh.has("fact_sales") else 0
    reviews_removed = wh.read("fact_reviews").count() if wh.has("fact_reviews") else 0
    if sources is None:
        missing = [t for t in STAGING_TABLES.values() if not wh.has(t)]
        if missing:
            raise StagingMissing("no published staging to reuse: " + ", ".join(missing))
        staged_paths = {t: PATH_SEPARATOR.join(wh.paths(t)) for t in STAGING_TABLES.values()}
        publish_staging = {}
    else:
        staged_paths, _ = land_and_stage(wh, sources)
        publish_staging = dict(staged_paths)
    paths, _ = build_sales_from_staging(wh, staged_paths, prior_products,
                                        prior_customers, run_ts, first_year, last_year)
    paths.update(publish_staging)
    existing_channels = wh.read("dim_channel") if wh.has("dim_channel") else None
    paths["dim_channel"] = wh.write("dim_channel", dimensions.seed_channels(
        spark, existing_channels, run_ts))
    channels = _read(spark, paths["dim_channel"], schemas.DIM_CHANNEL)
    pools = reviews.dimension_key_pools(
        spark, _read(spark, paths["dim_product"], schemas.DIM_PRODUCT),
        _read(spark, paths["dim_customer"], schemas.DIM_CUSTOMER),
        _read(spark, paths["dim_date"], schemas.DIM_DATE), review_first_day, review_last_day)
    generated = reviews.generate_reviews(spark, pools, channels, n, seed)
    paths["fact_reviews"] = wh.write("fact_reviews", generated)
    wh.publish(paths)
    counts = fact_counts(wh)
    rows = [("sales_removed", sales_removed), ("reviews_removed", reviews_removed),
            ("fact_sales", counts["fact_sales"]), ("fact_reviews", counts["fact_reviews"]),
            ("dim_channel", counts["dim_channel"])]
    return spark.createDataFrame(rows, "metric STRING, value BIGINT")


def fact_counts(wh: Warehouse) -> dict[str, int]:
    return {t: (wh.read(t).count() if wh.has(t) else 0)
            for t in ("fact_sales", "fact_reviews", "dim_channel")}


def max_id(df: DataFrame, col: str) -> int:
    return int(df.agg(F.max(col)).first()[0] or 0)
