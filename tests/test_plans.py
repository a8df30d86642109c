"""Physical plans keep the properties that matter at scale."""

from __future__ import annotations

import re

from tallyhouse import jobs, session
from tallyhouse.operators import merge
from tallyhouse.plans import customer_value, sales, staging, totals

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_merge_limits_each_key_before_the_shuffle(spark, small_dir):
    state = jobs.loaded_warehouse(spark, small_dir)
    text = plan(staging.stage_entity(spark, state.landed, "order_lines"))
    assert "WindowGroupLimit" in text
    assert text.count("Exchange") == 1


def test_monthly_units_prunes_years_and_columns(spark, small_dir):
    text = plan(jobs.monthly_units(spark, small_dir))
    assert "PartitionFilters: [isnotnull(year" in text or "year#" in text
    assert "TakeOrderedAndProject" in text
    assert "BroadcastExchange" in text


def test_reports_and_checks_stay_in_the_jvm(spark, small_dir):
    for name in ("headline_kpis", "revenue_by_category", "top_countries_by_units",
                 "top_products_by_revenue", "sentiment_summary", "constraint_violations",
                 "foreign_key_violations", "cross_source_conflicts", "repeated_source_keys",
                 "api_product_rows", "csv_order_line_rows"):
        text = plan(getattr(jobs, name)(spark, small_dir))
        assert not any(node in text for node in PYTHON_NODES), name


def few_sales(spark):
    return spark.createDataFrame([(1, 1, 7, 20240105, 2, 5), (1, 2, 7, 20240105, 1, 3), (2, 1, 8, 20240210, 4, 9)],
                                 "order_id bigint, product_id bigint, customer_id bigint, date_id int, quantity bigint, amount int")


def test_segments_add_up_the_sales_once(spark):
    segments = customer_value.customer_segments(few_sales(spark))
    assert "Aggregate" not in plan(segments)
    assert sorted(segments.select("customer_id", "orders").collect()) == [(7, 1), (8, 1)]


def test_totals_shuffle_sales_before_repeating_them(spark):
    products = spark.createDataFrame([(1, "Cup", "Home")], "product_id bigint, name string, category string")
    customers = spark.createDataFrame([(7, "PE")], "customer_id bigint, country string")
    result = totals.sales_totals(few_sales(spark), products, customers)
    by_order = [keys for keys in re.findall(r"hashpartitioning\(([^)]*)\)", plan(result)) if "order_id" in keys]
    assert len(by_order) == 1 and "total_by" not in by_order[0]
    assert {(r.total_by, r.member): (r.orders, r.units) for r in result.collect()}["product_name", "Cup"] == (2, 6)


def test_daily_sketches_are_made_after_the_shuffle(spark):
    text = plan(totals.daily_distinct(few_sales(spark)))
    assert text.count("Exchange") == 1
    assert text.rindex("ObjectHashAggregate") < text.index("Exchange")  # the plan's last steps come first


def test_landed_rows_are_read_in_pieces(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(session, "PIECE", 1 << 16)
    path = f"{scratch_dir}/rows"
    rows = spark.range(200_000).selectExpr("id", "hash(id) AS h")
    rows.coalesce(1).write.option("parquet.block.size", session.PIECE).parquet(path)
    size = sum(f.length for f in spark.read.format("binaryFile").load(path).select("length").collect())
    pieces = session.read_in_pieces(spark, path, rows.schema)
    assert pieces.sparkSession is spark and "Union" not in plan(pieces)
    assert pieces.rdd.getNumPartitions() >= size // session.PIECE > spark.read.parquet(path).rdd.getNumPartitions()
    assert pieces.exceptAll(rows).isEmpty() and pieces.count() == 200_000


def test_sources_land_in_pieces(spark, small_dir):
    for source in jobs.loaded_warehouse(spark, small_dir).landed:
        for rows in source.frames.values():
            relation = rows._jdf.queryExecution().optimizedPlan().collectLeaves().head().relation()
            assert relation.sparkSession().conf().get("spark.sql.files.maxPartitionBytes") == str(session.PIECE)


def test_sales_meet_their_orders_in_one_shuffle(spark):
    lines = spark.createDataFrame([(2, 9, 1, 5), (2, 3, 4, 6), (1, 7, 2, 8), (5, 7, 1, 1), (None, 1, 1, 1), (1, None, 3, 2)],
                                  "order_id bigint, product_id bigint, quantity bigint, amount int")
    orders = spark.createDataFrame([(1, 70, "2024-01-05"), (2, None, "2024-02-10"), (3, 71, "2024-02-11"), (None, 72, "2024-02-12")],
                                   "order_id bigint, customer_id bigint, order_date string")
    sold = sales.in_sale_order(lines, orders)
    assert plan(sold).count("Exchange") == 1 and "Join" not in plan(sold)
    assert [(r.order_id, r.product_id, r.customer_id, r.date_id, r.quantity) for r in sold.collect()] == [
        (1, None, 70, 20240105, 3), (1, 7, 70, 20240105, 2), (2, 3, None, 20240210, 4), (2, 9, None, 20240210, 1)]


def test_a_batch_put_over_a_table_is_shuffled_once(spark):
    current = spark.createDataFrame([(1, "old", "csv"), (2, "old", "api"), (None, "old", "csv")], "id bigint, name string, source string")
    batch = spark.createDataFrame([(2, "first", 1), (2, "last", 2), (3, "new", 3), (None, "new", 4)], "id bigint, name string, line bigint")
    result = merge.put_over(current, merge.candidates(batch, ["id", "name"], "db", 2, ["line"]), ["id"])
    assert plan(result).count("Exchange") == 1
    assert sorted(map(tuple, result.collect()), key=str) == [
        (1, "old", "csv"), (2, "last", "db"), (3, "new", "db"), (None, "new", "db"), (None, "old", "csv")]


def test_more_rows_are_shuffled_into_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 10)
    counts = session.in_small_tasks(spark.range(1000).selectExpr("id * 7 AS id").groupBy("id").count(), 1000)
    assert "hashpartitioning(id#" in plan(counts) and ", 100)" in plan(counts)
    assert counts.count() == 1000
