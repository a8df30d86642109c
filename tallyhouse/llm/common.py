"""Helpers that the corpus operators share."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import checkpoint_dir

#: Rows up to which a table of groups (sources, languages) is sent to every executor.
SMALL_ROWS = 100_000


def column(batch: pa.RecordBatch, name: str) -> pa.Array:
    return batch.column(batch.schema.get_field_index(name))


def text_values(batch: pa.RecordBatch, name: str) -> list[str | None]:
    return column(batch, name).to_pylist()


def text_bytes(batch: pa.RecordBatch, name: str) -> Iterable[bytes]:
    """The texts as UTF-8, one at a time; null counts as empty."""
    for x in column(batch, name).cast(pa.binary()):
        yield x.as_py() or b""


def pieces(batches: Iterable[pa.RecordBatch], rows: int = 1000) -> Iterable[pa.RecordBatch]:
    """The batches in pieces of at most ``rows`` rows, so that less is held at a time.

    Workers outlive their tasks, so unused memory is given back at the end.
    """
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
    pa.default_memory_pool().release_unused()


def carry(batch: pa.RecordBatch, kept: list[str], new: dict[str, pa.Array]) -> pa.RecordBatch:
    """The batch's ``kept`` columns and then the ``new`` ones."""
    return pa.RecordBatch.from_arrays([*(column(batch, c) for c in kept), *new.values()], names=[*kept, *new])


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Like :func:`cut`, as a Parquet table: for wide rows and for results read in part."""
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def schema_text(df: DataFrame, kept: list[str], *new: str) -> str:
    """The schema of ``kept`` columns of ``df`` and then ``new`` ones, for Arrow functions."""
    return ", ".join([*(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in kept), *new])


def small_side(df: DataFrame) -> DataFrame:
    """Mark a written table for broadcast if it has at most ``SMALL_ROWS`` rows.

    Larger ones are returned as they are and join by a shuffle.
    """
    df = cut(df)
    return F.broadcast(df) if df.count() <= SMALL_ROWS else df


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The connected components of ``links``: (id, component_id), the smallest id of each.

    Each turn hangs every group below its smallest neighbour, follows these hooks
    to their end, and merges the links that remain between groups.  Hooks always
    lead to a smaller id, so they form no circle, and at most half of the groups
    remain after a turn.  Ids without links are not in the result.
    """
    edges = cut(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct())
    roots = None
    while not edges.isEmpty():
        hooks = cut(edges.groupBy("a").agg(F.min("b").alias("to")))
        while True:  # each step doubles how far a hook reaches
            further = hooks.select(F.col("a").alias("to"), F.col("to").alias("next"))
            step = cut(hooks.join(further, "to", "left").select("a", F.coalesce("next", "to").alias("to"), F.col("next").isNotNull().alias("moved")))
            hooks = step.select("a", "to")
            if step.where("moved").isEmpty():
                break
        if roots is None:
            ends = edges.select("b").distinct().join(hooks, F.col("b") == F.col("a"), "left_anti")
            roots = hooks.select(F.col("a").alias("id"), F.col("to").alias("component_id")).union(ends.select("b", "b"))
        else:
            roots = roots.join(hooks, F.col("component_id") == F.col("a"), "left") \
                .select("id", F.coalesce("to", "component_id").alias("component_id"))
        roots = cut(roots)
        for end in ("a", "b"):
            moved = hooks.select(F.col("a").alias(end), F.col("to").alias("_to"))
            other = "b" if end == "a" else "a"
            edges = edges.join(moved, end, "left").select(F.coalesce("_to", end).alias(end), other)
        edges = cut(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    return roots if roots is not None else edges.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
