"""Updates of a published warehouse, on a few made-up rows with results worked out by hand."""

from __future__ import annotations

import os
import random
from decimal import Decimal

import pytest

from tallyhouse import schemas
from tallyhouse.operators.quality import LoadRejected
from tallyhouse.plans import loads, totals, updates
from tallyhouse.sources.ingest import Source
from tallyhouse.warehouse import Warehouse

ROWS = {"products": "product_id BIGINT, name STRING, category STRING, price DECIMAL(18,2), stock BIGINT",
        "customers": "customer_id BIGINT, full_name STRING, email STRING, phone STRING, city STRING, country STRING",
        "orders": "order_id BIGINT, customer_id BIGINT, order_date STRING, status STRING",
        "order_lines": "order_id BIGINT, product_id BIGINT, quantity BIGINT, amount DECIMAL(18,2)"}


def frame(spark, entity, rows):
    text = spark.createDataFrame([tuple(None if v is None else str(v) for v in r) for r in rows],
                                 ", ".join(f"{c} STRING" for c in schemas.ENTITY_VALUES[entity]))
    return schemas.conform(text, ROWS[entity])


class MadeUp(Source):
    name, rank = "csv", 1

    def __init__(self, spark):
        self.frames = {
            "products": frame(spark, "products", [(1, "Cup", "Home", 5, 1), (2, "Pen", "Office", 1, 1)]),
            "customers": frame(spark, "customers", [(c, "A B", None, None, None, None) for c in (7, 8)]),
            "orders": frame(spark, "orders", [(10, 7, "2024-01-05", "paid")]),
            "order_lines": frame(spark, "order_lines", [(10, 1, 2, 5), (12, 1, 1, 1)])}

    def extract(self):
        return self.frames


def sales(df):
    return sorted((r.sale_id, r.order_id, r.product_id, r.customer_id, r.date_id, r.quantity) for r in df.collect())


@pytest.fixture()
def warehouse(spark, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "warehouse"), fresh=True)
    assert sales(loads.staged_sales_load(wh, [MadeUp(spark)], None, None).fact) == [(1, 10, 1, 7, 20240105, 2)]
    return wh


def test_new_orders_keep_the_ids_of_known_sales(spark, warehouse):
    orders = frame(spark, "orders", [(10, 8, "2024-01-06", "sent"), (12, 7, "2024-02-01", None), (9, 7, "2024-03-01", None)])
    lines = frame(spark, "order_lines", [(10, 2, 1, 3), (9, 1, 4, 2)])
    expected = [(1, 10, 1, 8, 20240106, 2), (2, 9, 1, 7, 20240301, 4), (3, 10, 2, 8, 20240106, 1), (4, 12, 1, 7, 20240201, 1)]
    for _ in range(2):
        assert sales(updates.carry_orders(warehouse, "db", 2, orders, lines)) == expected
    unknown = frame(spark, "orders", [(10, 99, "2024-01-06", "sent")])
    with pytest.raises(LoadRejected):
        updates.carry_orders(warehouse, "db", 2, unknown, lines)
    assert sales(warehouse.refresh().read("fact_sales")) == expected


def test_stored_totals_follow_changed_orders(spark, warehouse):
    known = lambda: {(r.total_by, r.member): (r.orders, r.units, r.revenue) for r in warehouse.refresh().read("sales_totals").collect()}
    updates.store_totals(warehouse)
    cup = (1, 2, Decimal(5))
    assert known() == {("month", "2024-01"): cup, ("country", None): cup, ("category", "Home"): cup, ("product_name", "Cup"): cup}
    orders = frame(spark, "orders", [(10, 8, "2024-02-06", "sent"), (12, 7, "2024-02-01", None)])
    lines = frame(spark, "order_lines", [(10, 2, 1, 3)])
    both = (2, 4, Decimal(9))  # order 10 with a cup and a pen, and order 12 with a cup
    for _ in range(2):
        updates.carry_orders(warehouse, "db", 2, orders, lines)
        assert known() == {("month", "2024-02"): both, ("country", None): both, ("category", "Home"): (2, 3, Decimal(6)), ("product_name", "Cup"): (2, 3, Decimal(6)),
                           ("category", "Office"): (1, 1, Decimal(3)), ("product_name", "Pen"): (1, 1, Decimal(3))}
    with pytest.raises(LoadRejected):
        updates.carry_orders(warehouse, "db", 2, frame(spark, "orders", [(10, 99, "2024-01-06", "sent")]), lines)
    assert known()["month", "2024-02"] == both


def test_distinct_counts_of_months(spark):
    # Made-up sales: customer 1 buys in all months, the others once; no sales in March 2023.
    sales = [(n, 1, 20230100 + 1 + n % 20) for n in range(300)] + [(1000 + n, n, 20230201) for n in range(1, 901)] + [(5000, 1, 20240101), (5000, 1, 20240102)]
    fact = spark.createDataFrame(sales + [(5001, None, 20230401)], "order_id bigint, customer_id bigint, date_id int")
    got = {r.month: (r.orders, r.customers, r.orders_12m, r.customers_12m) for r in totals.distinct_by_month(totals.daily_distinct(fact)).collect()}
    assert sorted(got) == [f"2023-{m:02d}" for m in range(1, 13)] + ["2024-01"]
    for month, exact in {"2023-01": (300, 1, 300, 1), "2023-02": (900, 900, 1200, 900), "2023-03": (0, 0, 1200, 900), "2023-04": (1, 0, 1201, 900),
                         "2024-01": (1, 1, 902, 900)}.items():
        assert got[month] == pytest.approx(exact, rel=0.05)
    assert totals.distinct_by_month(totals.daily_distinct(fact.limit(0))).count() == 0


def test_a_source_sent_again_replaces_its_rows(spark, warehouse):
    updates.carry_orders(warehouse, "db", 2, frame(spark, "orders", [(12, 7, "2024-02-01", None)]),
                         frame(spark, "order_lines", [(10, 2, 1, 3), (12, 2, 5, 3)]))
    again = {"order_lines": frame(spark, "order_lines", [(12, 2, 6, 1)]), "orders": frame(spark, "orders", [])}
    for _ in range(2):
        fact = updates.replace_source(warehouse, "csv", 1, again, [])
        assert sales(fact) == [(1, 10, 2, 7, 20240105, 1), (2, 12, 2, 7, 20240201, 6)]


def test_only_years_with_changed_sales_are_written(spark, warehouse):
    carry = lambda orders, lines: updates.carry_orders(warehouse, "db", 2, frame(spark, "orders", orders), frame(spark, "order_lines", lines))
    carry([(20, 7, "2022-05-01", None), (21, 8, "2023-05-01", None)], [(20, 1, 1, 1), (21, 1, 1, 1)])
    before = updates.year_folders(warehouse)
    assert sorted(before) == ["year=2022", "year=2023", "year=2024"]
    fact = carry([(21, 8, "2024-06-01", None)], [])  # moves from 2023 to 2024
    after = updates.year_folders(warehouse)
    assert sorted(after) == ["year=2022", "year=2024"] and after["year=2022"] == before["year=2022"]
    assert sales(fact) == [(1, 10, 1, 7, 20240105, 2), (2, 20, 1, 7, 20220501, 1), (3, 21, 1, 8, 20240601, 1)]
    assert sorted(r.year for r in fact.collect()) == [2022, 2024, 2024]
    carry([], [])
    assert updates.year_folders(warehouse) == after and sales(warehouse.refresh().read("fact_sales")) == sales(fact)


def test_checking_changes_agrees_with_checking_all(spark, warehouse):
    """Random batches, some with unknown customers, products or days, are rejected by both checks or by none."""
    draw, outcomes = random.Random(5), set()
    for turn in range(4):
        orders = [(draw.randrange(10, 16), draw.choice([7, 8, 8, 99] if turn % 2 else [7, 8]), draw.choice(["2024-01-05", "2023-02-01"]), None)
                  for _ in range(2)]
        lines = [(o[0], draw.choice([1, 2, 2, 50] if turn % 3 == 0 else [1, 2]), 1, 1) for o in orders]
        batch = frame(spark, "orders", orders), frame(spark, "order_lines", lines)
        assert warehouse.meta("gated_sales") == loads.gate_mark(warehouse, {})["gated_sales"]
        rejected = None
        try:
            updates.carry_orders(warehouse, "db", 2, *batch)
        except LoadRejected as error:
            rejected = error
        versions = rejected.written["fact_sales"].split("\n") if rejected else warehouse.paths("fact_sales")
        whole = loads.sales_gate(*(warehouse.read(t) for t in ("dim_product", "dim_customer", "dim_date")),
                                 warehouse.read_folders("fact_sales", versions))
        assert whole.failures == (rejected.report.failures if rejected else [])
        outcomes.add(whole.passed)
    assert outcomes == {True, False}
