"""Streams resume without loss or repeats; sketches and the model meet their bounds."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse import jobs
from tallyhouse.operators import sketches
from tallyhouse.plans import sentiment_model
from tallyhouse.sources.csv_extract import LINE_TABLES
from tallyhouse.streaming import review_stream, staging_stream
from tallyhouse.streaming.sink import idempotent_batch
from tallyhouse.warehouse import Warehouse


def write_file(df, folder, name):
    """Write ``df`` as the single Parquet file ``folder/name``."""
    tmp = f"{folder}/_tmp_{name}"
    df.coalesce(1).write.parquet(tmp)
    part = next(f for f in os.listdir(tmp) if f.endswith(".parquet"))
    os.makedirs(folder, exist_ok=True)
    os.rename(f"{tmp}/{part}", f"{folder}/{name}")


def split_table(spark, src, name, out, parts):
    """Write a table as ``parts`` files, in order of (file_name, line_no)."""
    df = spark.read.parquet(f"{src}/{name}.parquet")
    order = ["file_name", "line_no"] if "line_no" in df.columns else df.columns[:2]
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    for p in range(1, parts + 1):
        write_file(ranked.where(F.col("_part") == p).drop("_part"), f"{out}/{name}",
                   f"part{p:03d}.parquet")


def arrive(spark, src, tables, out, parts, of=3):
    """Add these parts of each table's files to its folder in ``out``."""
    for name in tables:
        if not os.path.exists(f"{out}-split/{name}"):
            split_table(spark, src, name, f"{out}-split", of)
        for p in parts:
            write_file(spark.read.parquet(f"{out}-split/{name}/part{p:03d}.parquet"), f"{out}/{name}.parquet", f"part{p:03d}.parquet")


@pytest.mark.parametrize("entities, others", [(("orders", "order_lines"), ("source_orders", "source_order_lines")),
                                              (("products", "customers"), ("api_responses",))])
def test_staging_stream_resumes_to_batch_result(spark, small_dir, scratch_dir, entities, others):
    """Tables are folders of files; the first run sees two of three files, the next one all."""
    tables = (*LINE_TABLES.values(), *others)
    folder, ckpt = f"{scratch_dir}/arrived", f"{scratch_dir}/ckpt"
    wh = Warehouse(spark, f"{scratch_dir}/wh", fresh=True)
    arrive(spark, small_dir, tables, folder, (1, 2))
    staging_stream.run(spark, folder, entities, wh, ckpt, max_files=1)
    staging_stream.compact_changes(wh, entities[1])
    arrive(spark, small_dir, tables, folder, (3,))
    staging_stream.run(spark, folder, entities, wh, ckpt, max_files=1)
    for entity in entities:
        batch = getattr(jobs, f"staged_{entity}")(spark, small_dir)
        assert Counter(staging_stream.final_table(wh, entity).collect()) == Counter(batch.collect())


def test_a_bad_number_in_any_extract_withdraws_streamed_csv_rows(spark, scratch_dir):
    """Made-up rows: the product extract turns out bad after orders and products were applied."""
    def add(name, rows, schema, part):
        write_file(spark.createDataFrame(rows, schema), f"{scratch_dir}/in/{name}.parquet", f"{part}.parquet")

    products = "file_name string, line_no int, product_id string, product_name string, category string, price string, stock string"
    add("product_csv", [("a.csv", 2, "1", "Lamp", "Home", "2.50", "3"), ("a.csv", 3, "2", "Chair", "Home", "9", "1")], products, "a")
    add("order_csv", [("o.csv", 2, "7", "5", "2024-01-02", "ok")], "file_name string, line_no int, order_id string, customer_id string, order_date string, status string", "a")
    add("source_orders", [(8, 5, "2024-01-03", None)], "order_id bigint, customer_id bigint, order_date string, status string", "a")
    add("api_responses", [(1, "/productos", 1, 200, '[{"id": "2", "nombre": null}, {"id": 2.5}, {"id": "abc"}]')],
        "response_id bigint, endpoint string, page bigint, http_status int, body string", "a")
    wh, entities = Warehouse(spark, f"{scratch_dir}/wh", fresh=True), ("orders", "products")
    keys = lambda: [sorted(r[0] for r in staging_stream.final_table(wh, e).collect()) for e in entities]
    staging_stream.run(spark, f"{scratch_dir}/in", entities, wh, f"{scratch_dir}/ckpt")
    assert keys() == [[7, 8], [1, 2]]
    add("product_csv", [("b.csv", 2, "3", "Desk", "Home", "dear", "3")], products, "b")
    staging_stream.run(spark, f"{scratch_dir}/in", entities, wh, f"{scratch_dir}/ckpt")
    assert keys() == [[8], [2]]
    assert staging_stream.final_table(wh, "products").first()["name"] is None


def test_staging_stream_holds_no_rows_between_batches(spark, scratch_dir):
    """Two versions of an order in one table: the greater stays, and nothing is kept in a state store."""
    rows = spark.createDataFrame([(8, 5, "2024-01-03", None), (8, 5, "2024-01-03", "paid")], "order_id bigint, customer_id bigint, order_date string, status string")
    write_file(rows, f"{scratch_dir}/in/source_orders.parquet", "a.parquet")
    wh = Warehouse(spark, f"{scratch_dir}/wh", fresh=True)
    staging_stream.run(spark, f"{scratch_dir}/in", ("orders",), wh, f"{scratch_dir}/ckpt")
    assert [tuple(r) for r in staging_stream.final_table(wh, "orders").collect()] == [(8, 5, "2024-01-03", "paid", "db")]
    assert not os.path.exists(f"{scratch_dir}/ckpt/stream_stg_orders/state")


def test_replayed_batch_is_not_applied_twice(spark, scratch_dir):
    wh = Warehouse(spark, f"{scratch_dir}/wh", fresh=True)
    applied = []

    def apply(batch, batch_id):
        applied.append(batch_id)
        return {"t": wh.write("t", batch)}, {}

    run = idempotent_batch(wh, "t", apply)
    df = spark.range(3)
    run(df, 0)
    run(df, 0)
    run(df, 1)
    assert applied == [0, 1]


def test_review_stream_equals_batch_feed_load(spark, small_dir, scratch_dir):
    state = jobs.loaded_warehouse(spark, small_dir)
    feed = spark.read.parquet(f"{small_dir}/review_feed.parquet")
    ranked = feed.withColumn("_p", F.ntile(3).over(Window.orderBy("received_at")))
    for p in (1, 2, 3):
        write_file(ranked.where(F.col("_p") == p).drop("_p"), f"{scratch_dir}/feed",
                   f"part{p}.parquet")
    wh = Warehouse(spark, f"{scratch_dir}/wh", fresh=True)
    fact = review_stream.run(spark, f"{scratch_dir}/feed", state, wh, f"{scratch_dir}/ckpt")
    batch = jobs.review_feed_load(spark, small_dir)
    assert Counter(fact.drop("review_id").collect()) == Counter(batch.drop("review_id").collect())
    ids = [r["review_id"] for r in fact.collect()]
    assert len(ids) == len(set(ids))


def test_heavy_hitters_match_brute_force(spark):
    # Product 1 carries a third of all units; the rest are spread thin.
    rows = spark.range(0, 60000).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 5000 + 2)
        .alias("product_id"), (F.col("id") % 4 + 1).alias("quantity")).repartition(6)
    exact = {r["product_id"]: r["u"] for r in rows.groupBy("product_id")
             .agg(F.sum("quantity").alias("u")).collect()}
    total = sum(exact.values())
    got = {r["product_id"]: r["units_estimate"] for r in sketches.heavy_hitters(
        rows, "product_id", "quantity", "units_estimate").collect()}
    must = {k for k, v in exact.items() if v >= 0.01 * total}
    assert must <= set(got)
    assert all(exact[k] >= 0.005 * total for k in got)
    assert all(abs(got[k] - exact[k]) <= 0.005 * total for k in got)


def test_approx_distinct_within_five_percent(spark):
    df = spark.range(0, 200000).select((F.col("id") % 77777).alias("order_id")).repartition(7)
    est = sketches.approx_distinct(df, "order_id", "orders_estimate").collect()[0][0]
    assert abs(est - 77777) <= 0.05 * 77777


def test_comment_model_accuracy(spark, mid_dir, scratch_dir):
    fact = jobs.review_feed_load(spark, mid_dir)
    model = sentiment_model.train(fact)
    model.write().save(f"{scratch_dir}/model")
    pred = sentiment_model.predict(model, fact)
    train = sentiment_model.commented(fact).where(F.col("rating").isNotNull()) \
        .select("review_id", "sentiment", "text")
    joined = train.join(pred, "review_id")
    overall = joined.agg(F.avg((F.col("predicted") == F.col("sentiment")).cast("int"))) \
        .collect()[0][0]
    assert overall >= 0.85
    per_label = joined.groupBy("sentiment").agg(
        F.avg((F.col("predicted") == F.col("sentiment")).cast("int")).alias("a")).collect()
    assert all(r["a"] >= 0.70 for r in per_label)
    same_text = pred.join(sentiment_model.commented(fact).select("review_id", "text"),
                          "review_id").groupBy("text").agg(
        F.countDistinct("predicted").alias("k"))
    assert same_text.where("k > 1").count() == 0
    assert os.path.isdir(f"{scratch_dir}/model")


def test_comment_model_generalises_to_held_out_rows(spark, mid_dir):
    fact = sentiment_model.commented(jobs.review_feed_load(spark, mid_dir)) \
        .where(F.col("rating").isNotNull())
    bucket = F.pmod(F.xxhash64("review_id"), F.lit(5))
    train, held_out = fact.where(bucket != 0), fact.where(bucket == 0)
    model = sentiment_model.train(train)
    scored = held_out.join(sentiment_model.predict(model, held_out), "review_id")
    accuracy = scored.agg(F.avg((F.col("predicted") == F.col("sentiment")).cast("int"))) \
        .collect()[0][0]
    assert accuracy >= 0.80


def test_dashboard_repeats_the_reports(spark, mid_dir):
    dash = {(r["section"], r["position"]): (r["label"], r["value"])
            for r in jobs.sales_dashboard(spark, mid_dir).collect()}
    kpis = jobs.headline_kpis(spark, mid_dir).collect()[0]
    assert dash[("kpi", 3)] == ("revenue", kpis["revenue"])
    assert dash[("kpi", 1)][1] == kpis["orders"]
    categories = jobs.revenue_by_category(spark, mid_dir).collect()
    for i, row in enumerate(categories, start=1):
        assert dash[("revenue_by_category", i)] == (row["category"] or "", row["revenue"])
    months = jobs.monthly_units(spark, mid_dir).collect()
    assert [dash[("monthly_units", i + 1)][0] for i in range(len(months))] == \
        [m["period"] for m in months]
