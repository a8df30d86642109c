"""Reports follow their sources, and real CSV files are read by header name."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from tallyhouse import jobs
from tallyhouse.plans import reviews
from tallyhouse.sources.csv_extract import CsvExtract


def test_reports_follow_changed_sources(spark, small_dir, scratch_dir):
    folder = os.path.join(scratch_dir, "inputs")
    shutil.copytree(small_dir, folder, copy_function=shutil.copyfile)  # the sources may be read-only
    before = jobs.kpi_units(spark, folder).first()[0]
    lines = spark.read.parquet(f"{small_dir}/source_order_lines.parquet").withColumn("quantity", F.col("quantity") + 1)
    changed = os.path.join(scratch_dir, "changed")
    lines.coalesce(1).write.parquet(changed)
    part = next(f for f in os.listdir(changed) if f.endswith(".parquet"))
    shutil.copyfile(os.path.join(changed, part), f"{folder}/source_order_lines.parquet")
    checksum = f"{folder}/.source_order_lines.parquet.crc"
    assert not os.path.exists(checksum)
    assert jobs.kpi_units(spark, folder).first()[0] > before


def test_csv_files_with_columns_in_different_order(spark, scratch_dir):
    # Made-up order lines; the second file has its columns in another order.
    files = {"a.csv": "OrderID,ProductID,Quantity,TotalPrice\n1,10,2,5.00\n2,20,1,3.00\n",
             "b.csv": "ProductID,OrderID,TotalPrice,Quantity\n30,3,7.00,4\n"}
    for name, text in files.items():
        with open(os.path.join(scratch_dir, name), "w", encoding="utf-8") as f:
            f.write(text)
    extract = CsvExtract.from_csv_files(spark, {"order_lines": scratch_dir + "/*.csv", "orders": scratch_dir + "/none.csv"})
    rows = extract.rows("order_lines").orderBy("order_id").collect()
    assert [(r.order_id, r.product_id, r.quantity) for r in rows] == [(1, 10, 2), (2, 20, 1), (3, 30, 4)]
    assert rows[0].line_no < rows[1].line_no
    assert extract.rows("orders").count() == 0


def test_status_lists_all_sources_when_none_has_rows(spark, scratch_dir):
    spark.range(1).write.parquet(os.path.join(scratch_dir, "unrelated.parquet"))
    rows = jobs.source_status(spark, scratch_dir).orderBy("source_rank").collect()
    assert [(r.source, r.status) for r in rows] == [("csv", "empty"), ("db", "empty"), ("api", "empty")]


def test_generated_reviews_are_appended(spark, small_dir):
    rows = jobs.generate_reviews(spark, small_dir)
    assert rows.count() == 800 and any("fact_reviews" in f for f in rows.inputFiles())
    texts = {t for pool in reviews.COMMENT_POOLS.values() for t in pool}
    assert {r.comment for r in rows.select("comment").distinct().collect()} <= texts
