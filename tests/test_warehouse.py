"""The versioned store: writes are invisible until published, publishes are
whole, appends add folders and a reopened warehouse sees the latest state."""

from __future__ import annotations

import os

from tallyhouse import schemas
from tallyhouse.plans import loads
from tallyhouse.warehouse import Warehouse


def test_publish_makes_versions_visible_together(spark, scratch_dir):
    root = os.path.join(scratch_dir, "wh")
    wh = Warehouse(spark, root, fresh=True)
    a = wh.write("dim_channel", spark.createDataFrame(
        [(1, "Web", "d", None)], schemas.DIM_CHANNEL))
    b = wh.write("fact_reviews", schemas.empty(spark, schemas.FACT_REVIEWS))
    assert not Warehouse(spark, root).has("dim_channel")
    wh.publish({"dim_channel": a, "fact_reviews": b}, {"note": "first"})
    reopened = Warehouse(spark, root)
    assert reopened.has("dim_channel") and reopened.has("fact_reviews")
    assert reopened.meta("note") == "first" and reopened.sequence == 1
    assert reopened.read("dim_channel").count() == 1


def test_append_adds_a_folder_and_keeps_old_rows(spark, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"), fresh=True)
    row = [(1, 1, None, 20240101, 1, 5, "positivo", "ok", "EXT-1")]
    first = wh.write("fact_reviews", spark.createDataFrame(row, schemas.FACT_REVIEWS))
    wh.publish({"fact_reviews": first})
    second = wh.write("fact_reviews", spark.createDataFrame(row, schemas.FACT_REVIEWS))
    wh.publish({"fact_reviews": wh.appended("fact_reviews", second)})
    assert len(wh.paths("fact_reviews")) == 2
    assert Warehouse(spark, wh.root).read("fact_reviews").count() == 2


def test_unpublished_tables_read_empty_and_ensure_tables_creates_them(spark, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"), fresh=True)
    assert wh.read("fact_sales").count() == 0
    assert sorted(loads.ensure_tables(wh, ["fact_sales", "dim_channel"])) == [
        "dim_channel", "fact_sales"]
    assert loads.ensure_tables(wh, ["fact_sales"]) == []
    assert wh.read("fact_sales").columns == schemas.struct_of(schemas.FACT_SALES).fieldNames()
