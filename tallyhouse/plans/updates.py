"""Bringing a published warehouse up to date with what one source sends later.

Both updates write new versions of the tables they change, check them by the
rules of the full load, and publish them together; a rejected update leaves
the published tables as they were.  Applying a batch twice changes nothing.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, Row

from tallyhouse import schemas
from tallyhouse.operators import quality
from tallyhouse.operators.ids import dense_ids
from tallyhouse.operators.merge import candidates, put_over
from tallyhouse.plans import loads, sales, staging, totals
from tallyhouse.session import parallel
from tallyhouse.warehouse import PATH_SEPARATOR, STAGING_TABLES, Warehouse

SALE_KEY = ["order_id", "product_id"]


def replace_source(wh: Warehouse, source: str, rank: int, batches: dict[str, DataFrame],
                   positions: list[str], prior_products: DataFrame | None = None,
                   prior_customers: DataFrame | None = None,
                   run_ts: _dt.datetime = loads.DEFAULT_RUN_TS) -> DataFrame:
    """Replace all that ``source`` contributed to staging and publish sales anew.

    ``batches`` holds the re-sent rows per entity.  They win over every staged
    row with their key; an entity without rows keeps its staging table.
    Returns the sales fact, numbered from 1.
    """
    def replaced(item: tuple[str, str]) -> str:
        entity, table = item
        if entity not in batches or batches[entity].isEmpty():
            return PATH_SEPARATOR.join(wh.paths(table))
        return wh.write(table, staging.replace_source_in_staging(
            wh.read(table), entity, source, rank, batches[entity], positions))

    staged = dict(zip(STAGING_TABLES.values(), parallel(replaced, STAGING_TABLES.items())))
    paths, _ = loads.build_sales_from_staging(wh, staged, prior_products, prior_customers, run_ts)
    if wh.has("sales_totals"):
        paths["sales_totals"] = wh.write("sales_totals", totals.sales_totals(
            *(wh.spark.read.parquet(paths[t]) for t in ("fact_sales", "dim_product", "dim_customer"))))
    wh.publish(paths | staged, loads.gate_mark(wh, paths))
    return wh.read("fact_sales")


def year_folders(wh: Warehouse) -> dict[str, str]:
    """The folder that holds each year of the published sales fact, by its name (``year=2024``)."""
    folders = {}
    for path in wh.paths("fact_sales"):
        last = path.rpartition("/")[2]
        if "=" in last:
            folders[last] = path
        else:  # a whole version: its years are read from the folders' names, not from rows
            years = wh.read_folders("fact_sales", [path]).select("year").distinct().collect()
            folders.update({f: f"{path}/{f}" for f in map(_folder, years)})
    return folders


def _folder(row: Row) -> str:
    return f"year={'__HIVE_DEFAULT_PARTITION__' if row.year is None else row.year}"


def carry_orders(wh: Warehouse, source: str, rank: int, orders: DataFrame,
                 order_lines: DataFrame) -> DataFrame:
    """Merge newly arrived orders and lines into staging and carry them into the sales fact.

    Only sales of orders that the batch names are computed and checked again, and
    only years that hold such sales, before or after, are written; the folders of
    all other years stay part of the fact.  Sales already in the fact keep
    their ids, and new ones continue after the highest, in order of
    (order_id, product_id).  Stored totals follow from the sales of these
    orders alone, and are published together with the fact.  Returns the fact.
    """
    def merged(item: tuple[str, DataFrame]) -> str:
        entity, batch = item
        table, keys = STAGING_TABLES[entity], schemas.ENTITY_KEYS[entity]
        return wh.write(table, put_over(wh.read(table), candidates(batch, schemas.ENTITY_VALUES[entity], source, rank), keys))

    spark, fact = wh.spark, wh.read("fact_sales")
    batches = {"orders": orders, "order_lines": order_lines}
    paths = dict(zip((STAGING_TABLES[e] for e in batches), parallel(merged, batches.items())))
    staged_orders, staged_lines = (spark.read.parquet(p) for p in paths.values())

    touched = orders.select("order_id").union(order_lines.select("order_id")).distinct()
    before = spark.read.parquet(wh.write("sales_before", fact.join(touched, "order_id", "left_semi")))
    changed = sales.staged_sales_candidates(staged_lines.join(touched, "order_id", "left_semi"), staged_orders) \
        .join(before.select(*SALE_KEY, "sale_id"), SALE_KEY, "left")
    changed = spark.read.parquet(wh.write("changed_sales", changed))
    added = dense_ids(changed.where("sale_id is null").drop("sale_id"), SALE_KEY, "sale_id",
                      start=loads.max_id(fact, "sale_id") + 1)

    folders = year_folders(wh)
    rewritten = {_folder(r) for r in before.select("year").union(changed.select("year")).distinct().collect()}
    same_years = wh.read_folders("fact_sales", [p for f, p in folders.items() if f in rewritten])
    parts = [same_years.join(touched, "order_id", "left_anti"), changed.where("sale_id is not null"), added]
    written = loads.write_fact_sales(wh, reduce(DataFrame.unionByName, [p.select(*sales.FACT_COLUMNS) for p in parts]))
    versions = [p for f, p in folders.items() if f not in rewritten] + [written]
    paths["fact_sales"] = PATH_SEPARATOR.join(versions)

    gate = loads.changes_gate(wh, changed, wh.read_folders("fact_sales", versions))
    if not gate.passed:
        raise quality.LoadRejected(gate, written=paths)
    if wh.has("sales_totals"):
        dims = wh.read("dim_product"), wh.read("dim_customer")
        paths["sales_totals"] = wh.write("sales_totals", totals.updated_totals(
            wh.read("sales_totals"), totals.sales_totals(before, *dims), totals.sales_totals(changed, *dims)))
    wh.publish(paths, loads.gate_mark(wh, paths))
    return wh.read("fact_sales")


def store_totals(wh: Warehouse) -> None:
    """Add up the published sales fact once; later updates keep these totals current."""
    wh.publish({"sales_totals": wh.write("sales_totals", totals.sales_totals(
        wh.read("fact_sales"), wh.read("dim_product"), wh.read("dim_customer")))})
