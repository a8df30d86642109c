"""Edge cases of the load rules, built from small rows made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.functions import numbers
from tallyhouse.functions.text import strip_unicode
from tallyhouse.operators import quality
from tallyhouse.operators.ids import dense_ids
from tallyhouse.operators.merge import candidates, last_writer_wins
from tallyhouse.plans import dimensions, loads, reports, reviews
from tallyhouse.sources import api
from tallyhouse.sources.csv_extract import CsvExtract
from tallyhouse.sources.ingest import ApiSource, CsvSource, DatabaseSource
from tallyhouse.warehouse import Warehouse

RUN_TS = dt.datetime(2026, 7, 1)


def product_lines(spark, rows):
    return spark.createDataFrame(rows, "file_name STRING, line_no BIGINT, product_id STRING, "
                                       "product_name STRING, category STRING, price STRING, "
                                       "stock STRING")


def responses(spark, bodies, endpoint="/productos", status=200):
    rows = [(i + 1, endpoint, 1, dt.datetime(2026, 7, 1), status, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, api.RESPONSES_SCHEMA)


def test_later_source_replaces_whole_row(spark):
    # CSV product 1 has a category; the API's row for it has a NULL category.
    csv_rows = spark.createDataFrame([(1, "Lamp", "Tools", Decimal("5.00"), 3, "a.csv", 2)],
                                     schemas.CSV_PRODUCT_ROWS)
    api_rows = spark.createDataFrame([(1, "Lamp", None, Decimal("5.00"), 3, 1, 1)],
                                     schemas.API_PRODUCT_ROWS)
    values = schemas.ENTITY_VALUES["products"]
    merged = last_writer_wins([candidates(csv_rows, values, "csv", 1, ["file_name", "line_no"]),
                               candidates(api_rows, values, "api", 3,
                                          ["response_id", "element_no"])], ["product_id"])
    row = merged.collect()[0]
    assert row["category"] is None and row["source"] == "api"


def test_repeated_lines_collapse_to_last_and_are_not_summed(spark):
    lines = spark.createDataFrame([(10, 1, 1, Decimal("20.00"), "a.csv", 2),
                                   (10, 1, 1, Decimal("30.00"), "a.csv", 3)],
                                  schemas.CSV_ORDER_LINE_ROWS)
    merged = last_writer_wins([candidates(lines, schemas.ENTITY_VALUES["order_lines"], "csv", 1,
                                          ["file_name", "line_no"])], ["order_id", "product_id"])
    assert [r["amount"] for r in merged.collect()] == [Decimal("30.00")]


def test_merge_equals_last_wins_fold(spark):
    import random
    rng = random.Random(7)
    rows = [(rng.randint(1, 20), f"v{i}", f"f{rng.randint(0, 2)}.csv", rng.randint(2, 50))
            for i in range(300)]
    rows = list({(r[2], r[3]): r for r in rows}.values())  # positions are unique
    df = spark.createDataFrame(rows, "product_id BIGINT, name STRING, file_name STRING, "
                                     "line_no BIGINT")
    merged = last_writer_wins([candidates(df, ["product_id", "name"], "csv", 1,
                                          ["file_name", "line_no"])], ["product_id"])
    expected = {}
    for key, name, file_name, line_no in sorted(rows, key=lambda r: (r[2], r[3])):
        expected[key] = name
    assert {r["product_id"]: r["name"] for r in merged.collect()} == expected


def test_one_bad_number_fails_every_csv_entity(spark):
    lines = {"products": product_lines(spark, [("p.csv", 2, "1", "A", "X", "abc", "3")]),
             "customers": spark.createDataFrame(
                 [("c.csv", 2, "5", "Ana", "Paz", "", "", "", "")],
                 "file_name STRING, line_no BIGINT, customer_id STRING, first_name STRING, "
                 "last_name STRING, email STRING, phone STRING, city STRING, country STRING")}
    csv = CsvExtract(spark, lines)
    assert csv.failure_count() == 1
    assert csv.rows("customers").count() == 0
    failures = csv.cast_failures().collect()
    assert [(r["column_name"], r["raw_value"]) for r in failures] == [("price", "abc")]


def test_missing_required_column_gives_no_rows_for_that_file_only(spark):
    no_stock = spark.createDataFrame([("p.csv", 2, "1", "A", "X", "1.00")],
                                     "file_name STRING, line_no BIGINT, product_id STRING, "
                                     "product_name STRING, category STRING, price STRING")
    orders = spark.createDataFrame([("o.csv", 2, "7", "5", "2024-01-05", None)],
                                   "file_name STRING, line_no BIGINT, order_id STRING, "
                                   "customer_id STRING, order_date STRING, status STRING")
    csv = CsvExtract(spark, {"products": no_stock, "orders": orders})
    assert csv.rows("products").count() == 0
    row = csv.rows("orders").collect()[0]
    assert row["status"] == "" and row["order_id"] == 7


def test_csv_text_kept_and_numbers_strict(spark):
    lines = product_lines(spark, [
        ("p.csv", 2, " 12 ", ' "Lamp"\nlarge ', "", "10.305", "+4"),
        ("p.csv", 3, "13", None, "Tools", "7", "0")])
    rows = {r["product_id"]: r for r in CsvExtract(spark, {"products": lines}).rows("products")
            .collect()}
    assert rows[12]["name"] == ' "Lamp"\nlarge ' and rows[12]["category"] == ""
    assert rows[12]["price"] == Decimal("10.31") and rows[12]["stock"] == 4
    assert rows[13]["name"] == ""


def test_full_name_strips_unicode_space(spark):
    lines = spark.createDataFrame([("c.csv", 2, "5", "\tAna ", "Paz ", None, "1", "", "X")],
                                  "file_name STRING, line_no BIGINT, customer_id STRING, "
                                  "first_name STRING, last_name STRING, email STRING, "
                                  "phone STRING, city STRING, country STRING")
    row = CsvExtract(spark, {"customers": lines}).rows("customers").collect()[0]
    assert row["full_name"] == "Ana  Paz" and row["email"] == "" and row["city"] == ""


def test_api_key_presence(spark):
    body = json.dumps([{"id": 1, "nombre": "A", "precio": None, "Price": 9},
                       {"id": 2, "ProductName": "B", "Price": 9},
                       7, {"ProductID": 4}, {"id": None}, {"id": 3}])
    resp = responses(spark, [body, '{"error":"x"}', "[1,2", None])
    rows = {r["product_id"]: r for r in api.api_product_rows(resp).collect()}
    assert rows[1]["price"] is None and rows[1]["name"] == "A"
    assert rows[2]["name"] == "B" and rows[2]["price"] == Decimal("9.00")
    assert rows[3]["name"] == "" and rows[3]["category"] is None
    rejects = {r["response_id"]: r for r in api.api_rejects(resp).collect()}
    assert (rejects[1]["elements"], rejects[1]["non_objects"], rejects[1]["keyless"],
            rejects[1]["accepted"]) == (6, 1, 2, 3)
    assert [rejects[i]["outcome"] for i in (2, 3, 4)] == ["not_array", "unparsable",
                                                          "unparsable"]


def test_api_customer_name_fallback(spark):
    body = json.dumps([{"id": 3}, {"id": 4, "FirstName": "Ana", "LastName": None},
                       {"id": 5, "nombre_completo": None, "FirstName": "X"}])
    rows = {r["customer_id"]: r["full_name"]
            for r in api.api_customer_rows(responses(spark, [body], "/clientes")).collect()}
    assert rows == {3: " ", 4: "Ana ", 5: None}


def test_upsert_keeps_absent_rows_and_resets_timestamps(spark):
    old = spark.createDataFrame([(1, "a", None, None, None, dt.datetime(2020, 1, 1),
                                  dt.datetime(2020, 1, 1)),
                                 (2, "b", None, None, None, dt.datetime(2020, 1, 1),
                                  dt.datetime(2020, 1, 1))], schemas.DIM_PRODUCT)
    new = spark.createDataFrame([(2, "b2", None, None, None, "api"),
                                 (3, "c", None, None, None, "api")], schemas.STG_PRODUCTS)
    out = {r["product_id"]: r for r in dimensions.upsert_dim_product(old, new, RUN_TS).collect()}
    assert sorted(out) == [1, 2, 3]
    assert out[1]["created_at"] == dt.datetime(2020, 1, 1)
    assert out[2]["name"] == "b2" and out[2]["created_at"] == RUN_TS == out[2]["updated_at"]


def test_replace_source_keeps_rows_it_lost(spark):
    from tallyhouse.plans.staging import replace_source_in_staging
    current = spark.createDataFrame([(1, "a", None, None, None, "api"),
                                     (2, "b", None, None, None, "api"),
                                     (5, "e", None, None, None, "csv")], schemas.STG_PRODUCTS)
    batch = spark.createDataFrame([(2, "b-csv", "", Decimal("1.00"), 1, "p.csv", 2)],
                                  schemas.CSV_PRODUCT_ROWS)
    out = {r["product_id"]: r for r in replace_source_in_staging(
        current, "products", "csv", 1, batch, ["file_name", "line_no"]).collect()}
    assert sorted(out) == [1, 2]
    assert out[2]["source"] == "csv" and out[1]["source"] == "api"


def test_calendar_iso_weeks_and_names(spark):
    days = {r["date_id"]: r for r in dimensions.calendar(spark, 2021, 2024).collect()}
    assert (days[20210101]["year"], days[20210101]["iso_week"], days[20210101]["weekday"]) == \
        (2021, 53, 5)
    assert (days[20241230]["iso_week"], days[20241230]["weekday"]) == (1, 1)
    assert days[20241230]["day_name"] == "Lunes" and days[20241230]["month_name"] == "Diciembre"
    assert len(days) == 1461
    assert dimensions.calendar(spark).count() == 2557


def test_channel_seed_is_idempotent(spark):
    first = dimensions.seed_channels(spark, None, RUN_TS)
    second = dimensions.seed_channels(spark, first, RUN_TS)
    assert sorted((r["channel_id"], r["name"]) for r in second.collect()) == [
        (1, "Encuesta Web"), (2, "Tienda Online"), (3, "Redes Sociales"), (4, "App Móvil")]


def test_date_keys(spark):
    from tallyhouse.functions.dates import date_key_from_text
    df = spark.createDataFrame([("2024-01-05",), ("20240105",), ("2024-1-5",),
                                ("2024-01-05 10:00:00",), ("",), (None,)], "d STRING")
    keys = [r[0] for r in df.select(date_key_from_text(F.col("d"))).collect()]
    assert keys == [20240105, 20240105, 202415, None, None, None]


def test_ties_break_on_key_ascending(spark):
    fact = spark.createDataFrame([(1, 1, 10, 1, 20240101, 5, Decimal("1.00"), 2024),
                                  (2, 2, 11, 2, 20240101, 5, Decimal("1.00"), 2024)],
                                 schemas.FACT_SALES)
    customers = spark.createDataFrame([(1, "x", "", "", "", "Chile", None, None),
                                       (2, "y", "", "", "", "Brasil", None, None)],
                                      schemas.DIM_CUSTOMER)
    top = reports.top_countries_by_units(fact, customers, k=1).collect()
    assert [r["country"] for r in top] == ["Brasil"]


def test_products_sharing_a_name(spark):
    fact = spark.createDataFrame([(1, 1, 1, 1, 20240101, 2, Decimal("1.00"), 2024),
                                  (2, 1, 2, 1, 20240101, 3, Decimal("2.00"), 2024)],
                                 schemas.FACT_SALES)
    products = spark.createDataFrame([(1, "Lamp", "", None, None, None, None),
                                      (2, "Lamp", "", None, None, None, None)],
                                     schemas.DIM_PRODUCT)
    assert reports.top_products_by_units(fact, products).count() == 1
    assert reports.top_products_by_revenue(fact, products).count() == 2


def test_empty_fact_kpis(spark):
    row = reports.headline_kpis(schemas.empty(spark, schemas.FACT_SALES)).collect()[0]
    assert row["orders"] == 0 and row["revenue"] is None and row["average_ticket"] is None


def test_average_ticket_rounds_half_up_exactly(spark):
    fact = spark.createDataFrame([(1, 1, 1, 1, 20240101, 1, Decimal("5.00"), 2024),
                                  (2, 2, 1, 1, 20240101, 1, Decimal("0.35"), 2024)],
                                 schemas.FACT_SALES)
    assert reports.headline_kpis(fact).collect()[0]["average_ticket"] == Decimal("2.68")


def test_monthly_units_keeps_earliest_months(spark):
    rows = [(i + 1, i + 1, 1, 1, 20230000 + (i % 12 + 1) * 100 + 1 + 10000 * (i // 12), 1,
             Decimal("1.00"), 2023 + i // 12) for i in range(20)]
    fact = spark.createDataFrame(rows, schemas.FACT_SALES)
    out = reports.monthly_units(fact, dimensions.calendar(spark, 2020, 2026)).collect()
    assert len(out) == 18 and out[0]["period"] == "2023-01" and out[-1]["period"] == "2024-06"
    assert out[0]["label"] == "Enero 2023"


def test_rating_checks_and_sentiment(spark):
    feed = spark.createDataFrame(
        [("EXT-1", 1, None, dt.date(2024, 1, 1), "Encuesta Web", 0, "x", dt.datetime(2024, 1, 2)),
         ("EXT-2", 1, None, dt.date(2024, 1, 1), "Encuesta Web", 6, "x", dt.datetime(2024, 1, 2)),
         ("EXT-3", 1, None, dt.date(2024, 1, 1), "Encuesta Web", None, "x",
          dt.datetime(2024, 1, 2)),
         ("EXT-4", 1, 9, dt.date(2024, 1, 1), "Tienda", 3, "x", dt.datetime(2024, 1, 2))],
        "external_id STRING, product_id BIGINT, customer_id BIGINT, review_date DATE, "
        "channel STRING, rating INT, comment STRING, received_at TIMESTAMP")
    products = spark.createDataFrame([(1, "a", "", None, None, None, None)], schemas.DIM_PRODUCT)
    mapped = reviews.map_review_feed(feed, dimensions.seed_channels(spark, None, RUN_TS),
                                     products, schemas.empty(spark, schemas.DIM_CUSTOMER),
                                     dimensions.calendar(spark, 2020, 2026))
    got = {r["external_id"]: (r["sentiment"], r["reasons"]) for r in mapped.collect()}
    assert got["EXT-1"] == ("negativo", ["rating_out_of_range"])
    assert got["EXT-3"] == (None, [])
    assert set(got["EXT-4"][1]) == {"unknown_channel", "unknown_customer"}
    rules = {r["rule"]: r["violations"] for r in quality.union_all(
        quality.review_constraint_rules(mapped, dimensions.seed_channels(spark, None, RUN_TS)))
        .collect()}
    assert rules["fact_reviews.rating_range"] == 2


def test_plain_numbers_are_read_without_the_pattern(spark):
    """Each way to write a number gives what the pattern and a cast of the stripped text give."""
    texts = ["7", "-7", "+7", "007", "-0", " 7", "7\u2003", "7.5", "7.50", "-7.50", "7.", ".5", "7.505", "1e3", "0x7", "", " ", "9" * 30, None, "7 8"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for parse, pattern, kind in ((numbers.strict_integer, numbers.INTEGER_PATTERN, "bigint"), (numbers.strict_money, numbers.DECIMAL_PATTERN, "decimal(18,2)")):
        slow = F.when(F.col("t").rlike(pattern), strip_unicode(F.col("t")).try_cast(kind))
        assert df.where(~parse(F.col("t")).eqNullSafe(slow)).collect() == []


def test_dense_ids_are_consecutive_in_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"))
    out = dense_ids(df, ["k"], "rid", start=11, partitions=7).collect()
    pairs = sorted((r["k"], r["rid"]) for r in out)
    assert [p[1] for p in pairs] == list(range(11, 5011))


def test_generated_reviews_are_reproducible_and_well_spread(spark):
    products = spark.range(1, 51).select(F.col("id").alias("product_id"))
    customers = spark.range(1, 21).select(F.col("id").alias("customer_id"))
    pools = reviews.dimension_key_pools(
        spark, products.select("product_id", *[F.lit(None).cast(t).alias(c) for c, t in [
            ("name", "string"), ("category", "string"), ("price", "decimal(18,2)"),
            ("stock", "bigint"), ("created_at", "timestamp"), ("updated_at", "timestamp")]]),
        customers, dimensions.calendar(spark, 2020, 2026))
    channels = dimensions.seed_channels(spark, None, RUN_TS)
    n = 100000
    a = reviews.generate_reviews(spark, pools, channels, n, 42)
    stats = a.agg(F.count(F.lit(1)).alias("n"), F.max("external_id").alias("last"),
                  F.avg((F.col("rating") == 3).cast("int")).alias("neutral"),
                  F.avg(F.col("customer_id").isNull().cast("int")).alias("anon"),
                  F.countDistinct("channel_id").alias("channels")).collect()[0]
    assert stats["n"] == n and stats["channels"] == 4
    assert a.where("review_id = 100000").collect()[0]["external_id"] == "EXT-100000"
    se = (0.2 * 0.8 / n) ** 0.5
    assert abs(stats["neutral"] - 0.2) < 4 * se
    assert abs(stats["anon"] - 0.05) < 4 * (0.05 * 0.95 / n) ** 0.5
    small_a = reviews.generate_reviews(spark, pools, channels, 50, 42).collect()
    small_b = reviews.generate_reviews(spark, pools.repartition(5), channels, 50, 42).collect()
    assert sorted(small_a) == sorted(small_b)
    empty = reviews.generate_reviews(spark, pools.where("pool <> 'product'"), channels, 10, 42)
    assert empty.count() == 0


def test_rejected_load_publishes_nothing(spark, scratch_dir):
    # Line for product 99, which no source or prior dimension holds.
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"), fresh=True)
    csv = CsvExtract(spark, {
        "orders": spark.createDataFrame([("o.csv", 2, "7", "5", "2024-01-05", "ok")],
                                        "file_name STRING, line_no BIGINT, order_id STRING, "
                                        "customer_id STRING, order_date STRING, status STRING"),
        "order_lines": spark.createDataFrame([("l.csv", 2, "7", "99", "1", "2.00")],
                                             "file_name STRING, line_no BIGINT, order_id STRING, "
                                             "product_id STRING, quantity STRING, "
                                             "total_price STRING")})
    customers = spark.createDataFrame([(5, "Ana", "", "", "", "", None, None)],
                                      schemas.DIM_CUSTOMER)
    with pytest.raises(quality.LoadRejected) as err:
        loads.staged_sales_load(wh, [CsvSource(csv)], None, customers)
    assert dict(err.value.report.failures) == {"fact_sales.product_id": 1}
    assert not wh.refresh().has("fact_sales") and not wh.has("stg_orders")


def test_no_source_refused_unless_allowed(spark, scratch_dir):
    from tallyhouse.sources.ingest import NoSourceLoaded
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"), fresh=True)
    empty_api = ApiSource(responses(spark, ['{"error": "down"}'], status=503))
    with pytest.raises(NoSourceLoaded):
        loads.staged_sales_load(wh, [empty_api, DatabaseSource(spark, None, None)], None, None)
    load = loads.staged_sales_load(wh, [empty_api], None, None, allow_empty=True)
    assert load.fact.count() == 0


def test_reload_numbers_from_one_each_time(spark, small_dir, scratch_dir):
    from tallyhouse.sources.ingest import default_sources
    from tallyhouse.sources.tables import read_optional
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"), fresh=True)
    priors = (read_optional(spark, small_dir, "product_dim_prior"),
              read_optional(spark, small_dir, "customer_dim_prior"))
    first = loads.staged_sales_load(wh, default_sources(spark, small_dir), *priors).fact
    rows_a = sorted(first.collect())
    metrics = {r["metric"]: r["value"] for r in loads.fact_reload(wh, None, *priors, n=30).collect()}
    assert metrics["sales_removed"] == len(rows_a) == metrics["fact_sales"]
    assert metrics["fact_reviews"] == 30 and metrics["dim_channel"] == 4
    again = {r["metric"]: r["value"] for r in loads.fact_reload(wh, None, *priors, n=30).collect()}
    assert again["sales_removed"] == len(rows_a) and again["reviews_removed"] == 30
    assert sorted(wh.read("fact_sales").collect()) == rows_a
    assert wh.read("fact_reviews").agg(F.min("review_id")).collect()[0][0] == 1
    removed = {r["table_name"]: r["rows_removed"] for r in loads.truncate_facts(wh).collect()}
    assert removed == {"fact_sales": len(rows_a), "fact_reviews": 30}
    assert wh.read("fact_sales").count() == 0 and wh.read("fact_reviews").count() == 0


def test_category_revenue_adds_up_to_total(spark, mid_dir):
    from tallyhouse import jobs
    total = jobs.kpi_revenue(spark, mid_dir).collect()[0][0]
    parts = jobs.revenue_by_category(spark, mid_dir).agg(F.sum("revenue")).collect()[0][0]
    assert parts == total


def test_merge_does_not_depend_on_partitioning(spark, mid_dir):
    from tallyhouse import jobs
    lines = jobs.csv_order_line_rows(spark, mid_dir)
    values = schemas.ENTITY_VALUES["order_lines"]

    def merged(df):
        return last_writer_wins([candidates(df, values, "csv", 1, ["file_name", "line_no"])],
                                ["order_id", "product_id"])
    a = merged(lines.repartition(3)).collect()
    b = merged(lines.repartition(11, "product_id")).collect()
    assert sorted(a) == sorted(b)


def test_hot_product_on_a_third_of_lines(spark, scratch_dir):
    # Made-up lines: product 1 is on every third line, orders repeat in re-exports.
    n = 3000
    lines = [("l.csv", i + 2, str(100 + i // 2), "1" if i % 3 == 0 else str(2 + i % 40),
              str(1 + i % 4), f"{(i % 97) + 0.5:.2f}") for i in range(n)]
    lines += [("m.csv", i + 2, str(100 + i // 2), "1", "9", "1.00") for i in range(0, n, 30)]
    orders = [("o.csv", i + 2, str(100 + i), str(1 + i % 5), "2024-03-01", "ok")
              for i in range(n // 2)]
    csv = CsvExtract(spark, {
        "order_lines": spark.createDataFrame(lines, "file_name STRING, line_no BIGINT, "
                                                    "order_id STRING, product_id STRING, "
                                                    "quantity STRING, total_price STRING"),
        "orders": spark.createDataFrame(orders, "file_name STRING, line_no BIGINT, "
                                                "order_id STRING, customer_id STRING, "
                                                "order_date STRING, status STRING")})
    products = spark.createDataFrame([(i, f"p{i}", "c", None, None, None, None)
                                      for i in range(1, 45)], schemas.DIM_PRODUCT)
    customers = spark.createDataFrame([(i, f"c{i}", "", "", "", "X", None, None)
                                       for i in range(1, 6)], schemas.DIM_CUSTOMER)
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"), fresh=True)
    fact = loads.staged_sales_load(wh, [CsvSource(csv)], products, customers).fact
    expected = {}
    for file_name, line_no, order, product, qty, price in sorted(lines, key=lambda r: r[:2]):
        expected[(int(order), int(product))] = (int(qty), Decimal(price))
    got = {(r["order_id"], r["product_id"]): (r["quantity"], r["amount"])
           for r in fact.collect()}
    assert got == expected
    hot = reports.top_products_by_units(fact, products, k=1).collect()[0]
    assert hot["name"] == "p1"
    assert hot["units"] == sum(q for (o, p), (q, a) in expected.items() if p == 1)
