"""Job entry points: each takes (spark, source_dir) and returns a DataFrame.

``source_dir`` holds the raw inputs as Parquet tables: the four CSV line
tables (``product_csv``, ``customer_csv``, ``order_csv``, ``order_line_csv``),
the operational database (``source_orders``, ``source_order_lines``), the
API responses (``api_responses``), the review feed (``review_feed``) and the
previous dimensions (``product_dim_prior``, ``customer_dim_prior``).

Load jobs build a fresh warehouse under the session's warehouse folder (see
:func:`tallyhouse.session.warehouse_root`).  Reports and audits read a
warehouse loaded once per session and source folder -- staged sales load,
channel seed and review feed load -- exactly as a reporting team reads the
published star instead of reloading it for every report.
"""

from __future__ import annotations

import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.operators import quality, sketches
from tallyhouse.plans import audits, customer_value, loads, reports, reviews, totals, updates
from tallyhouse.plans import sentiment_model
from tallyhouse.session import in_small_tasks, new_run_folder
from tallyhouse.sources import api, database
from tallyhouse.sources.csv_extract import CsvExtract
from tallyhouse.sources.ingest import LandedSource, NoSourceLoaded, default_sources, status_frame
from tallyhouse.sources.tables import read_optional, read_table
from tallyhouse.warehouse import Warehouse


@dataclass
class LoadedWarehouse:
    """A warehouse after the staged sales load, channel seed and review feed load.

    When the sales load is rejected nothing of it is published; ``candidates``
    then holds the staging and dimension versions it wrote, so audits can
    still explain what the load computed, while the published fact stays
    empty.
    """
    warehouse: Warehouse
    status: DataFrame
    landed: list[LandedSource]
    reviews_appended: int
    candidates: dict[str, str]
    rejection: quality.LoadRejected | None = None

    def table(self, name: str) -> DataFrame:
        """The published table, else the version a rejected load computed."""
        if self.warehouse.has(name) or name not in self.candidates:
            return self.warehouse.read(name)
        from tallyhouse.warehouse import TABLE_SCHEMAS
        return self.warehouse.spark.read.schema(schemas.struct_of(TABLE_SCHEMAS[name])) \
            .parquet(self.candidates[name])

    read = table


_LOADED: dict[tuple[str, str], tuple[int | None, LoadedWarehouse]] = {}
_LOCK = threading.Lock()


def _priors(spark: SparkSession, source_dir: str) -> tuple[DataFrame | None, DataFrame | None]:
    return (read_optional(spark, source_dir, "product_dim_prior"),
            read_optional(spark, source_dir, "customer_dim_prior"))


def build_warehouse(spark: SparkSession, source_dir: str, with_reviews: bool = True
                    ) -> LoadedWarehouse:
    """Run the staged sales load, seed channels and load the review feed into a
    new warehouse."""
    wh = Warehouse(spark, new_run_folder(spark, "warehouse"), fresh=True)
    prior_products, prior_customers = _priors(spark, source_dir)
    rejection = None
    try:
        result = loads.staged_sales_load(wh, default_sources(spark, source_dir), prior_products,
                                         prior_customers)
        landed, candidates = result.landed, {}
    except quality.LoadRejected as rejected:
        rejection, landed, candidates = rejected, rejected.landed, rejected.written
    except NoSourceLoaded as none:
        landed, candidates = none.landed, {}
    state = LoadedWarehouse(wh, status_frame(spark, landed), landed, 0, candidates, rejection)
    loads.seed_channel_dimension(wh)
    if with_reviews:
        feed = read_optional(spark, source_dir, "review_feed")
        if feed is not None:
            dims = {t: state.table(t) for t in ("dim_product", "dim_customer", "dim_date")}
            state.reviews_appended = loads.review_feed_load(wh, feed, dims).rows_appended
    return state


def _state_of_files(spark: SparkSession, source_dir: str) -> int | None:
    """A number that changes with the names, sizes and times of the input files."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(source_dir)
    return files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[0]


def loaded_warehouse(spark: SparkSession, source_dir: str) -> LoadedWarehouse:
    """The session's loaded warehouse for ``source_dir``, built anew when its files have changed."""
    state = _state_of_files(spark, source_dir)
    key = (spark.sparkContext.applicationId, source_dir.rstrip("/"))
    with _LOCK:
        if key not in _LOADED or _LOADED[key][0] != state:
            _LOADED[key] = state, build_warehouse(spark, source_dir)
        return _LOADED[key][1]


def _wh(spark: SparkSession, source_dir: str) -> LoadedWarehouse:
    return loaded_warehouse(spark, source_dir)


# -- sources -------------------------------------------------------------------

def csv_product_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products CSV extract as typed rows with file positions."""
    return CsvExtract.from_line_tables(spark, source_dir).rows("products")


def csv_customer_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers CSV extract as typed rows; full name from first and last name."""
    return CsvExtract.from_line_tables(spark, source_dir).rows("customers")


def csv_order_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders CSV extract as typed rows; the order date stays text."""
    return CsvExtract.from_line_tables(spark, source_dir).rows("orders")


def csv_order_line_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-details CSV extract as typed lines with their amounts."""
    return CsvExtract.from_line_tables(spark, source_dir).rows("order_lines")


def csv_cast_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every CSV numeric field that fails its strict type, as written to quarantine."""
    wh = Warehouse(spark, new_run_folder(spark, "csv-quarantine"), fresh=True)
    path = wh.write("quarantine_csv", CsvExtract.from_line_tables(spark, source_dir).cast_failures())
    wh.publish({"quarantine_csv": path})
    return spark.read.parquet(path)


def db_order_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders of the operational database under canonical names."""
    return database.db_order_rows(spark, read_optional(spark, source_dir, "source_orders"))


def db_order_line_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines of the operational database with exact money amounts."""
    return database.db_order_line_rows(spark, read_optional(spark, source_dir,
                                                            "source_order_lines"))


def _responses(spark: SparkSession, source_dir: str) -> DataFrame:
    df = read_optional(spark, source_dir, "api_responses")
    return df if df is not None else schemas.empty(spark, api.RESPONSES_SCHEMA)


def api_product_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products endpoint normalised by key presence."""
    return api.api_product_rows(_responses(spark, source_dir))


def api_customer_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers endpoint normalised by key presence."""
    return api.api_customer_rows(_responses(spark, source_dir))


def api_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per API response: outcome and accepted, skipped and keyless elements."""
    return api.api_rejects(_responses(spark, source_dir))


def source_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source, in run order: status and rows yielded per entity."""
    return loaded_warehouse(spark, source_dir).status


# -- staging -------------------------------------------------------------------

def staged_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products consolidated from CSV and API: one row per id, the latest source's row whole."""
    return _wh(spark, source_dir).table("stg_products")


def staged_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers consolidated from CSV and API: one row per id, the latest source's row whole."""
    return _wh(spark, source_dir).table("stg_customers")


def staged_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders consolidated from CSV and the database (which wins): one row per order id."""
    return _wh(spark, source_dir).table("stg_orders")


def staged_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines consolidated per (order, product); repeats collapse to the last, never summed."""
    return _wh(spark, source_dir).table("stg_order_lines")


def resent_source_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact after the CSV extracts are sent again and replace all that CSV rows gave to staging."""
    wh = Warehouse(spark, new_run_folder(spark, "resent"), fresh=True)
    staged, _ = loads.land_and_stage(wh, default_sources(spark, source_dir))
    wh.publish(staged)
    extract = CsvExtract.from_line_tables(spark, source_dir)
    ok = extract.failure_count() == 0
    return updates.replace_source(wh, "csv", 1, {e: extract.rows(e, ok) for e in schemas.ENTITIES},
                                  ["file_name", "line_no"], *_priors(spark, source_dir))


def sales_fact_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact of the CSV and API sources after the database extract arrives; known sales keep their ids."""
    wh = _before_database(spark, source_dir)
    return updates.carry_orders(wh, "db", 2, db_order_rows(spark, source_dir), db_order_line_rows(spark, source_dir))


def _before_database(spark: SparkSession, source_dir: str) -> Warehouse:
    """A new warehouse loaded from the CSV and API sources alone."""
    wh = Warehouse(spark, new_run_folder(spark, "incremental"), fresh=True)
    first = [s for s in default_sources(spark, source_dir) if s.name != "db"]
    loads.staged_sales_load(wh, first, *_priors(spark, source_dir), allow_empty=True, gated=False)
    return wh


def sales_totals_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals by month, country, category and product, kept current as the database extract arrives."""
    wh = _before_database(spark, source_dir)
    updates.store_totals(wh)
    updates.carry_orders(wh, "db", 2, db_order_rows(spark, source_dir), db_order_line_rows(spark, source_dir))
    return wh.read("sales_totals")


def period_distinct_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated different orders and customers of each month and trailing year, from stored daily sketches."""
    wh = Warehouse(spark, new_run_folder(spark, "daily-sketches"), fresh=True)
    wh.publish({"daily_distinct": wh.write("daily_distinct", totals.daily_distinct(_wh(spark, source_dir).table("fact_sales")))})
    return totals.distinct_by_month(wh.read("daily_distinct"))


def staging_replace_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged products after replacing the csv source with the CSV products batch."""
    from tallyhouse.plans.staging import replace_source_in_staging
    current = _wh(spark, source_dir).table("stg_products")
    batch = csv_product_rows(spark, source_dir)
    if batch.isEmpty():
        return current
    return replace_source_in_staging(current, "products", "csv", 1, batch,
                                     ["file_name", "line_no"])


# -- dimensions ----------------------------------------------------------------

def upsert_dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension after upserting staging over the previous dimension."""
    return _wh(spark, source_dir).table("dim_product")


def upsert_dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension after upserting staging over the previous dimension."""
    return _wh(spark, source_dir).table("dim_customer")


def calendar_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The day-grain calendar for 2020-2026 with Spanish month and day names."""
    return _wh(spark, source_dir).table("dim_date")


def channel_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The review channels after seeding the four defaults."""
    return _wh(spark, source_dir).table("dim_channel")


def dimension_key_pools(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ordered product, customer and review-date key pools that review generation samples."""
    wh = _wh(spark, source_dir)
    return reviews.dimension_key_pools(spark, wh.table("dim_product"), wh.table("dim_customer"),
                                       wh.table("dim_date"))


def generate_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append 800 generated reviews (seed 42) over the loaded dimensions to a new review fact."""
    pools = dimension_key_pools(spark, source_dir)
    wh = Warehouse(spark, new_run_folder(spark, "generated-reviews"), fresh=True)
    if {"product", "date"} - {r[0] for r in pools.select("pool").distinct().collect()}:
        return wh.read("fact_reviews")  # nothing to review: no channels either
    loads.seed_channel_dimension(wh)
    rows = reviews.generate_reviews(spark, pools, wh.read("dim_channel"), 800, 42)
    wh.publish({"fact_reviews": wh.appended("fact_reviews", wh.write("fact_reviews", rows))})
    return wh.read("fact_reviews")


# -- loads ---------------------------------------------------------------------

def staged_sales_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the staged sales load into a new warehouse; returns the published fact."""
    wh = Warehouse(spark, new_run_folder(spark, "warehouse"), fresh=True)
    prior_products, prior_customers = _priors(spark, source_dir)
    return loads.staged_sales_load(wh, default_sources(spark, source_dir), prior_products,
                                   prior_customers).fact


def direct_sales_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the direct CSV load into a new warehouse; returns the published fact."""
    wh = Warehouse(spark, new_run_folder(spark, "warehouse"), fresh=True)
    prior_products, prior_customers = _priors(spark, source_dir)
    return loads.direct_sales_load(wh, CsvExtract.from_line_tables(spark, source_dir),
                                   prior_products, prior_customers)


def fact_reload(spark: SparkSession, source_dir: str) -> DataFrame:
    """On a freshly loaded warehouse: empty both facts, reload sales from the
    sources and append 800 generated reviews."""
    state = build_warehouse(spark, source_dir)
    prior_products, prior_customers = _priors(spark, source_dir)
    return loads.fact_reload(state.warehouse, default_sources(spark, source_dir),
                             prior_products, prior_customers)


def fact_reload_reuse_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """As :func:`fact_reload`, reusing the published staging tables."""
    state = build_warehouse(spark, source_dir)
    prior_products, prior_customers = _priors(spark, source_dir)
    return loads.fact_reload(state.warehouse, None, prior_products, prior_customers)


def truncate_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """On a freshly loaded warehouse: empty both facts, reporting rows removed."""
    state = build_warehouse(spark, source_dir)
    return loads.truncate_facts(state.warehouse)


def review_feed_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The review fact appended from the received feed."""
    return _wh(spark, source_dir).table("fact_reviews")


def review_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review feed rows the review load rejected, with the reasons for each."""
    return _wh(spark, source_dir).table("quarantine_reviews")


def load_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact and channel row counts and records extracted per source."""
    state = loaded_warehouse(spark, source_dir)
    wh = state.warehouse
    counts = loads.fact_counts(wh)
    rows = [("fact_sales", counts["fact_sales"]), ("fact_reviews", counts["fact_reviews"]),
            ("dim_channel", counts["dim_channel"])]
    rows += [(f"extracted_{s.name}", sum(s.counts.values()) if s.status == "ok" else 0)
             for s in state.landed]
    return spark.createDataFrame(rows, "metric STRING, value BIGINT")


# -- checks and audits -----------------------------------------------------------

def _candidates(spark: SparkSession, source_dir: str
                ) -> tuple[LoadedWarehouse, DataFrame, DataFrame]:
    wh = _wh(spark, source_dir)
    # The load wrote its candidate fact (published with it, or kept when rejected).
    sales_candidates = wh.table("sales_candidates")
    # So did the review load with the mapped feed, failing rows included.
    if wh.warehouse.has(loads.MAPPED_FEED):
        review_candidates = wh.table(loads.MAPPED_FEED)
    else:
        review_candidates = schemas.empty(spark, schemas.FACT_REVIEWS)
    return wh, sales_candidates, review_candidates


def constraint_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per rule: rows violating required-column, range, domain and uniqueness rules."""
    wh, fact, review_rows = _candidates(spark, source_dir)
    rules = quality.sales_constraint_rules(wh.table("dim_product"), wh.table("dim_customer"),
                                           wh.table("dim_date"), fact)
    rules += quality.review_constraint_rules(review_rows, wh.table("dim_channel"))
    return quality.union_all(rules)


def foreign_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per fact key: rows and distinct values missing from the dimension."""
    wh, fact, review_rows = _candidates(spark, source_dir)
    checks = quality.sales_fk_checks(fact, wh.table("dim_product"), wh.table("dim_customer"),
                                     wh.table("dim_date"))
    checks += quality.review_fk_checks(review_rows, wh.table("dim_product"),
                                       wh.table("dim_customer"), wh.table("dim_date"),
                                       wh.table("dim_channel"))
    return quality.union_all(checks)


def dropped_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged lines whose order is in no source, which the sales load drops."""
    wh = _wh(spark, source_dir)
    return audits.dropped_order_lines(wh.table("stg_order_lines"), wh.table("stg_orders"))


def date_key_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged orders whose date text gives no calendar date key, with the reason."""
    wh = _wh(spark, source_dir)
    return audits.date_key_failures(wh.table("stg_orders"), wh.table("dim_date"))


def _reader_rows(spark: SparkSession, source_dir: str) -> list[LandedSource]:
    return loaded_warehouse(spark, source_dir).landed


def repeated_source_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys repeated within one source, with how many distinct versions they have."""
    landed = _reader_rows(spark, source_dir)
    per_source = {s.name: s.frames for s in landed if s.frames}
    if not per_source:
        return schemas.empty(spark, audits.REPEATED_SCHEMA)
    wh = Warehouse(spark, new_run_folder(spark, "repeated-keys"), fresh=True)
    most = max(n for s in landed for n in s.counts.values())
    wh.publish({"repeated_keys": wh.write("repeated_keys", in_small_tasks(audits.repeated_source_keys(per_source), most))})
    return wh.read("repeated_keys")


def cross_source_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys that several sources supply with different values, and the winning source."""
    landed = _reader_rows(spark, source_dir)
    per_source = [(s.name, s.rank, s.frames, s.positions) for s in landed if s.frames]
    result = audits.cross_source_conflicts(per_source)
    return result if result is not None else schemas.empty(spark, audits.CONFLICTS_SCHEMA)


def duplicate_review_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review ids received more than once: redeliveries versus edited versions."""
    return audits.duplicate_review_deliveries(read_table(spark, source_dir, "review_feed"))


# -- sales reports ---------------------------------------------------------------

def _fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).table("fact_sales")


def headline_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, units, revenue, revenue in millions and average ticket in one pass."""
    return reports.headline_kpis(_fact(spark, source_dir))


def kpi_order_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct orders with at least one sale line."""
    return headline_kpis(spark, source_dir).select("orders")


def kpi_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total units sold."""
    return headline_kpis(spark, source_dir).select("units")


def kpi_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total revenue, exact to the cent."""
    return headline_kpis(spark, source_dir).select("revenue")


def kpi_revenue_millions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total revenue in millions, rounded half-up to two places."""
    return headline_kpis(spark, source_dir).select("revenue_millions")


def kpi_average_ticket(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per distinct order, rounded half-up to two places."""
    return headline_kpis(spark, source_dir).select("average_ticket")


def monthly_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units per month for 2023-2026, the earliest eighteen months with sales."""
    wh = _wh(spark, source_dir)
    return reports.monthly_units(wh.table("fact_sales"), wh.table("dim_date"))


def top_countries_by_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten customer countries with the most units."""
    wh = _wh(spark, source_dir)
    return reports.top_countries_by_units(wh.table("fact_sales"), wh.table("dim_customer"))


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per product category, largest first."""
    wh = _wh(spark, source_dir)
    return reports.revenue_by_category(wh.table("fact_sales"), wh.table("dim_product"))


def top_products_by_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fifteen product names with the most units (shared names count together)."""
    wh = _wh(spark, source_dir)
    return reports.top_products_by_units(wh.table("fact_sales"), wh.table("dim_product"))


def top_products_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twelve products by id with the highest revenue, with lines and units."""
    wh = _wh(spark, source_dir)
    return reports.top_products_by_revenue(wh.table("fact_sales"), wh.table("dim_product"))


def sales_detail_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first twelve sales with product, customer and date resolved."""
    wh = _wh(spark, source_dir)
    return reports.sales_detail_view(wh.table("fact_sales"), wh.table("dim_product"),
                                     wh.table("dim_customer"), wh.table("dim_date"))


def sales_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every dashboard figure in one long table: section, rank, label, value."""
    wh = _wh(spark, source_dir)
    return reports.sales_dashboard(wh.table("fact_sales"), wh.table("dim_product"),
                                   wh.table("dim_customer"), wh.table("dim_date"))


def approx_order_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct orders estimated in one bounded-memory pass (HyperLogLog)."""
    return sketches.approx_distinct(_fact(spark, source_dir), "order_id", "orders_estimate")


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Heavy-hitter products by units from a mergeable bounded summary."""
    return sketches.heavy_hitters(_fact(spark, source_dir), "product_id", "quantity",
                                  "units_estimate")


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every buying customer scored by recency, frequency and revenue."""
    return customer_value.customer_segments(_fact(spark, source_dir))


def product_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product's sales beside its reviews."""
    wh = _wh(spark, source_dir)
    return customer_value.product_scorecard(wh.table("fact_sales"), wh.table("fact_reviews"), wh.table("dim_product"))


def verified_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each review with its customer's latest earlier purchase of the product, if any."""
    wh = _wh(spark, source_dir)
    return customer_value.verified_reviews(wh.table("fact_reviews"), wh.table("fact_sales"))


# -- review reports ----------------------------------------------------------------

def sentiment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sentiment: reviews, mean rating and share of all reviews."""
    return reports.sentiment_summary(_wh(spark, source_dir).table("fact_reviews"))


def review_detail_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first twelve reviews with product name, date and channel."""
    wh = _wh(spark, source_dir)
    return reports.review_detail_view(wh.table("fact_reviews"), wh.table("dim_product"),
                                      wh.table("dim_date"), wh.table("dim_channel"))


def comment_sentiment_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train the comment model on rated reviews, save it, predict every comment."""
    wh = _wh(spark, source_dir)
    model_path = f"{wh.warehouse.root}/models/comment_sentiment"
    return sentiment_model.train_and_predict(wh.table("fact_reviews"), model_path)


# -- previews ------------------------------------------------------------------------

def preview_staged_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first twelve staged products, cells shortened for display."""
    return reports.preview(staged_products(spark, source_dir), "product_id",
                           ["product_id", "name", "category", "price", "stock", "source"], 12)


def preview_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first ten calendar days, cells shortened for display."""
    return reports.preview(calendar_dimension(spark, source_dir), "date_id",
                           ["date_id", "date", "year", "month", "quarter", "month_name",
                            "day_name"], 10)


def preview_dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first twelve products of the dimension, cells shortened for display."""
    return reports.preview(upsert_dim_product(spark, source_dir), "product_id",
                           ["product_id", "name", "category", "price", "stock"], 12)


def preview_dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first twelve customers of the dimension, cells shortened for display."""
    return reports.preview(upsert_dim_customer(spark, source_dir), "customer_id",
                           ["customer_id", "full_name", "email", "city", "country"], 12)


def preview_fact_sales(spark: SparkSession, source_dir: str, rows: int = 12) -> DataFrame:
    """The first sales fact rows (twelve by default), cells shortened for display."""
    return reports.preview(_fact(spark, source_dir), "sale_id",
                           ["sale_id", "order_id", "product_id", "customer_id", "date_id",
                            "quantity", "amount"], rows)


def preview_fact_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first fourteen review fact rows, cells shortened for display."""
    return reports.preview(review_feed_load(spark, source_dir), "review_id",
                           ["review_id", "product_id", "customer_id", "date_id", "channel_id",
                            "rating", "sentiment", "external_id"], 14)


def preview_channels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stored review channel (up to fourteen), cells shortened for display."""
    return reports.preview(channel_dimension(spark, source_dir), "channel_id",
                           ["channel_id", "name", "description"], 14)


# -- streams ---------------------------------------------------------------------------

def staging_stream_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged order lines kept current from streamed CSV and database extracts."""
    from tallyhouse.streaming import staging_stream
    wh = staging_stream.run_to_completion(spark, source_dir, ("orders", "order_lines"))
    return staging_stream.final_table(wh, "order_lines")


def staging_stream_upsert_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged products kept current, like customers, from streamed CSV extracts and API responses."""
    from tallyhouse.streaming import staging_stream
    wh = staging_stream.run_to_completion(spark, source_dir, ("products", "customers"))
    return staging_stream.final_table(wh, "products")


def review_feed_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The review fact appended continuously from the streamed feed."""
    from tallyhouse.streaming import review_stream
    wh = _wh(spark, source_dir)
    return review_stream.run_to_completion(spark, source_dir, wh)


