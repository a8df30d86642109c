"""One load from CSV files, a database and API pages, and what stops it.  All rows are made up."""

from __future__ import annotations

import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans import loads
from tallyhouse.sources import api
from tallyhouse.sources.ingest import Source, land_source
from tallyhouse.warehouse import Warehouse


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_load_from_files_database_and_pages(spark, scratch_dir, monkeypatch):
    # The second product file orders its columns otherwise and has one more; the customer file lacks a header.
    write(f"{scratch_dir}/products", "a.csv", 'ProductID,ProductName,Category,Price,Stock\n1,"Lamp, ""XL""\nred",Home,2.5,3\n2,Chair,Home,4,1\n')
    write(f"{scratch_dir}/products", "b.csv", "Stock,Price,Note,ProductName,Category,ProductID\n7,9.99,x,Desk,Home,2\n")
    write(f"{scratch_dir}/customers", "a.csv", "CustomerID,FirstName\n5,Ana\n")
    write(f"{scratch_dir}/orders", "a.csv", "OrderID,CustomerID,OrderDate,Status\n10,5,2024-01-02,ok\n")
    write(f"{scratch_dir}/lines", "a.csv", "OrderID,ProductID,Quantity,TotalPrice\n10,1,1,2.50\n10,2,3,30\n")
    write(f"{scratch_dir}/pages", "clientes", json.dumps([{"id": 5, "nombre_completo": "Ana B"}, {"id": 5.5}]))
    write(f"{scratch_dir}/pages", "productos", json.dumps([{"id": 1, "nombre": "Lamp"}]))
    requests = spark.createDataFrame([(i + 1, f"/{name}", 1, f"file://{scratch_dir}/pages/{name}") for i, name in enumerate(("clientes", "productos", "gone"))],
                                     "request_no bigint, endpoint string, page bigint, url string")
    orders = spark.createDataFrame([(10, 5, "2024-01-03", "sent")], "order_id bigint, customer_id bigint, order_date string, status string")
    fetched = []
    once = api.fetch_responses
    monkeypatch.setattr(api, "fetch_responses", lambda *a: fetched.append(a) or once(*a))
    wh = Warehouse(spark, f"{scratch_dir}/wh", fresh=True)
    paths = {e: f"{scratch_dir}/{n}" for e, n in (("products", "products"), ("customers", "customers"), ("orders", "orders"), ("order_lines", "lines"))}
    load = loads.source_files_load(wh, paths, orders, None, requests)
    assert [(r.order_id, r.product_id, r.customer_id, r.date_id, r.quantity, r.amount) for r in load.fact.orderBy("sale_id").collect()] == \
        [(10, 1, 5, 20240103, 1, Decimal("2.50")), (10, 2, 5, 20240103, 3, Decimal("30.00"))]
    assert {r.product_id: (r["name"], r.source) for r in wh.read("stg_products").collect()} == {1: ("Lamp", "api"), 2: ("Desk", "csv")}
    assert [(r.source, r.status, r.products, r.customers) for r in load.status.collect()] == [("csv", "ok", 3, 0), ("db", "ok", 0, 0), ("api", "ok", 1, 1)]
    assert len(fetched) == 1


class OneTable(Source):
    name, rank = "one", 1

    def __init__(self, rows):
        self.rows = rows

    def extract(self):
        return {"orders": self.rows}


def test_bad_data_fails_its_source_only(spark, scratch_dir):
    rows = spark.range(3).select(F.when(F.col("id") == 2, F.lit("x")).otherwise("1").cast("int").alias("order_id"))
    assert land_source(spark, OneTable(rows), f"{scratch_dir}/a").status == "failed"
    assert land_source(spark, OneTable(spark.range(3)), f"{scratch_dir}/b").status == "ok"


def test_a_fault_of_the_cluster_stops_the_load(spark, scratch_dir):
    def full(batches):
        raise OSError(28, "No space left on device")
        yield

    with pytest.raises(Exception, match="No space left"):
        land_source(spark, OneTable(spark.range(3).mapInArrow(full, "id bigint")), f"{scratch_dir}/a")
