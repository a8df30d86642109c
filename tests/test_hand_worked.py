"""Loads and reports over a few made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse import jobs
from tallyhouse.plans import dimensions

LONG = "P" * 40
JAN, FEB = dt.date(2024, 1, 5), dt.date(2024, 2, 10)
TABLES = {
    "product_csv": ("product_id, product_name, category, price, stock", [("1", "Cup", "Home", "5", "1"), ("2", LONG, "Office", "1.005", "1")]),
    "customer_csv": ("customer_id, first_name, last_name, email, phone, city, country",
                     [("7", "Ana", "B", "", "", "", "PE"), ("8", "Li", "C", "", "", "", "CL")]),
    "order_csv": ("order_id, customer_id, order_date, status", [("10", "7", "2024-01-05", "paid"), ("11", "8", "2024-02-10", "")]),
    # The first line is sent again with another amount; the last one belongs to no order.
    "order_line_csv": ("order_id, product_id, quantity, total_price",
                       [("10", "1", "1", "5"), ("10", "1", "2", "1500000"), ("10", "2", "1", "250000"), ("11", "1", "3", "1000000.01"), ("99", "1", "1", "1")]),
}
REVIEWS = [("EXT-1", 1, 7, JAN, "Encuesta Web", 5, "Bien", dt.datetime(2024, 2, 1)), ("EXT-2", 2, None, FEB, "App Móvil", 2, None, dt.datetime(2024, 1, 15)),
           ("EXT-3", 1, 7, JAN, "Tienda Online", 4, "", dt.datetime(2024, 3, 1)), ("EXT-4", 1, 8, JAN, "Encuesta Web", None, "?", dt.datetime(2024, 3, 2))]


@pytest.fixture(scope="module")
def folder(spark):
    root = tempfile.mkdtemp(prefix="run-")
    for name, (columns, rows) in TABLES.items():
        df = spark.createDataFrame([(f"{name}.csv", i + 2, *r) for i, r in enumerate(rows)],
                                   "file_name string, line_no bigint, " + ", ".join(f"{c} string" for c in columns.split(", ")))
        df.coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    spark.createDataFrame(REVIEWS, "external_id string, product_id bigint, customer_id bigint, review_date date, channel string, "
                                   "rating int, comment string, received_at timestamp").write.parquet(os.path.join(root, "review_feed.parquet"))
    return root


CUP, PEN, MORE = Decimal("1500000.00"), Decimal("250000.00"), Decimal("1000000.01")
EXPECTED = {
    "staged_sales_load": [(1, 10, 1, 7, 20240105, 2, CUP, 2024), (2, 10, 2, 7, 20240105, 1, PEN, 2024), (3, 11, 1, 8, 20240210, 3, MORE, 2024)],
    "direct_sales_load": [(1, 10, 1, 7, 20240105, 1, Decimal("5.00"), 2024), (2, 10, 1, 7, 20240105, 2, CUP, 2024),
                          (3, 10, 2, 7, 20240105, 1, PEN, 2024), (4, 11, 1, 8, 20240210, 3, MORE, 2024)],
    "sales_detail_view": [(1, 10, "Cup", "Ana B", JAN, 2, CUP), (2, 10, LONG, "Ana B", JAN, 1, PEN), (3, 11, "Cup", "Li C", FEB, 3, MORE)],
    "kpi_units": [(6,)],
    "kpi_revenue_millions": [(Decimal("2.75"),)],
    "kpi_average_ticket": [(Decimal("1375000.01"),)],
    "top_products_by_revenue": [(1, "Cup", 2, 5, Decimal("2500000.01")), (2, LONG, 1, 1, PEN)],
    "preview_dim_product": [(1, "Cup", "Home", Decimal("5.00"), 1), (2, "P" * 34 + "…", "Office", Decimal("1.01"), 1)],
    "review_detail_view": [(1, LONG, FEB, "App Móvil", 2, "negativo", None), (2, "Cup", JAN, "Encuesta Web", 5, "positivo", "Bien"),
                           (3, "Cup", JAN, "Tienda Online", 4, "positivo", ""), (4, "Cup", JAN, "Encuesta Web", None, None, "?")],
    "sentiment_summary": [("positivo", 2, Decimal("4.50"), Decimal("50.0")), (None, 1, None, Decimal("25.0")), ("negativo", 1, Decimal("2.00"), Decimal("25.0"))],
    "product_scorecard": [(1, "Cup", "Home", 5, Decimal("2500000.01"), 3, Decimal("4.50"), Decimal("0.0")), (2, LONG, "Office", 1, PEN, 1, Decimal("2.00"), Decimal("100.0"))],
    "customer_segments": [(7, 20240105, 1, CUP + PEN, 1, 1, 3), (8, 20240210, 1, MORE, 3, 1, 1)],
    # A purchase on the review's own day counts, a later one does not.
    "verified_reviews": [("EXT-1", 1, 7, 20240105, 5, 20240105, True), ("EXT-2", 2, None, 20240210, 2, None, False),
                         ("EXT-3", 1, 7, 20240105, 4, 20240105, True), ("EXT-4", 1, 8, 20240105, None, None, False)],
    "load_summary": [("fact_sales", 3), ("fact_reviews", 4), ("dim_channel", 4), ("extracted_csv", 11), ("extracted_db", 0), ("extracted_api", 0)],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_results_worked_out_by_hand(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    unordered = {"staged_sales_load", "direct_sales_load", "product_scorecard", "customer_segments", "verified_reviews"}
    assert [tuple(r) for r in (df.orderBy(df.columns[0]) if name in unordered else df).collect()] == EXPECTED[name]


def test_a_day_that_exists_is_kept(spark):
    year = dimensions.fill_calendar(spark, None, 2024, 2024)
    own = year.where("date_id = 20240229").withColumn("month_name", F.lit("own name"))
    filled = dimensions.fill_calendar(spark, own, 2024, 2024)
    assert filled.count() == 366 and [r.month_name for r in filled.where("date_id = 20240229").collect()] == ["own name"]


def test_sales_are_numbered_where_they_were_checked(spark, folder):
    """The load doesn't write its sales once more to number them."""
    copies = lambda: {f for f in os.listdir(spark.sparkContext.getCheckpointDir().removeprefix("file:")) if f.startswith("dense-ids")}
    before = copies()
    fact = jobs.staged_sales_load(spark, folder)
    assert [tuple(r) for r in fact.select("sale_id", "order_id", "product_id").orderBy("sale_id").collect()] == [(1, 10, 1), (2, 10, 2), (3, 11, 1)]
    assert copies() == before
