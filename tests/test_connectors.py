"""Connectors: databases, real CSV files and API pages over file:// URLs.

All rows here are made up for the test.
"""

from __future__ import annotations

import json
import os
from decimal import Decimal

from pyspark.sql import functions as F

from tallyhouse.sources import api, database
from tallyhouse.sources.csv_extract import CsvExtract


def test_real_csv_files_bind_by_header(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "csv")
    os.makedirs(folder)
    with open(os.path.join(folder, "products.csv"), "w", encoding="utf-8") as f:
        f.write("\ufeffStock,ProductName,ProductID,Extra,Category,Price\n"
                '5,"Lamp ""XL""",1,x,"Home\nGarden",10.50\n'
                "7,Chair,2,y,,3\n")
    csv = CsvExtract.from_csv_files(spark, {"products": os.path.join(folder, "products.csv")})
    rows = {r["product_id"]: r for r in csv.rows("products").collect()}
    assert rows[1]["name"] == 'Lamp "XL"' and rows[1]["category"] == "Home\nGarden"
    assert rows[1]["price"] == Decimal("10.50") and rows[1]["stock"] == 5
    assert rows[2]["category"] == "" and rows[2]["line_no"] > rows[1]["line_no"]


def test_fetch_pages_from_urls(spark, scratch_dir):
    page = os.path.join(scratch_dir, "productos-1.json")
    with open(page, "w", encoding="utf-8") as f:
        json.dump([{"id": 1, "nombre": "A", "precio": 2.5}], f)
    requests = spark.createDataFrame(
        [(1, "/productos", 1, "file://" + page),
         (2, "/productos", 2, "file://" + os.path.join(scratch_dir, "missing.json"))],
        "request_no BIGINT, endpoint STRING, page BIGINT, url STRING")
    responses = api.fetch_responses(spark, requests, timeout=5)
    got = {r["response_id"]: r for r in responses.collect()}
    assert got[1]["http_status"] == 200 and got[2]["http_status"] == 0
    rows = api.api_product_rows(responses).collect()
    assert [(r["product_id"], r["price"]) for r in rows] == [(1, Decimal("2.50"))]


def test_jdbc_table_in_key_ranges(spark, scratch_dir):
    # An embedded, in-process Derby database: no server and no port.
    url = f"jdbc:derby:{scratch_dir}/derby-orders;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    rows = spark.range(1, 2001).select(
        F.col("id").alias("OrderID"), (F.col("id") % 13).alias("CustomerID"),
        F.lit("2024-02-03").alias("OrderDate"),
        F.when(F.col("id") % 3 == 0, F.lit(None)).otherwise(F.lit("Shipped")).alias("Status"))
    rows.write.jdbc(url, "PEDIDOS", properties=props)
    whole = database.read_jdbc_table(spark, url, "PEDIDOS", properties=props)
    split = database.read_jdbc_table(spark, url, "PEDIDOS", partition_column="OrderID",
                                     num_partitions=5, properties=props)
    assert split.rdd.getNumPartitions() == 5
    assert sorted(whole.collect()) == sorted(split.collect())
    typed = database.db_order_rows(spark, split)
    assert typed.count() == 2000 and typed.where(F.col("status").isNull()).count() == 666
