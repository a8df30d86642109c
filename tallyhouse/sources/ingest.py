"""Running pluggable sources in order and landing each one separately.

A source turns its input into typed entity rows (products, customers, orders,
order lines) with a position that orders rows inside the source.  Spark is
lazy, so a source's errors only surface when its data is computed; each
source is therefore *landed* -- written to its own folder -- inside its own
``try``.  A failed source contributes nothing and never stops the others.  A fault
of the cluster, such as a lost executor or a full disk, says nothing about the source:
it stops the load, which would otherwise be published without that source's rows.
Row counts (and, for CSV, the count of failing numeric fields) are collected
with an ``Observation`` during the landing write, so no extra pass is needed.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.session import PIECE, parallel, read_in_pieces
from tallyhouse.sources import api, database
from tallyhouse.sources.csv_extract import CsvExtract
from tallyhouse.sources.tables import read_optional
from tallyhouse.warehouse import COMPRESSION

STATUS_SCHEMA = ("source STRING, source_rank INT, status STRING, products BIGINT, "
                 "customers BIGINT, orders BIGINT, order_lines BIGINT")


class Source:
    """A pluggable source: a name, a rank in run order and entity rows."""

    name: str = ""
    rank: int = 0
    #: position columns per entity, oldest to newest
    positions: dict[str, list[str]] = {}

    def extract(self) -> dict[str, DataFrame]:
        """Entity name -> typed rows (lazy).  An absent key: entity not supplied."""
        raise NotImplementedError

    def failed_rows(self, landed: dict[str, DataFrame]) -> int:
        """Rows that make the whole source fail (0 for sources that never fail)."""
        return 0


class CsvSource(Source):
    name, rank = "csv", 1
    positions = {e: ["file_name", "line_no"] for e in schemas.ENTITIES}

    def __init__(self, extract: CsvExtract):
        self.csv = extract

    def extract(self) -> dict[str, DataFrame]:
        return {e: self.csv.typed(e) for e in schemas.ENTITIES}


class DatabaseSource(Source):
    name, rank = "db", 2
    positions = {"orders": [], "order_lines": []}

    def __init__(self, spark: SparkSession, orders: DataFrame | None,
                 order_lines: DataFrame | None):
        self.spark, self.orders, self.order_lines = spark, orders, order_lines

    def extract(self) -> dict[str, DataFrame]:
        return {"orders": database.db_order_rows(self.spark, self.orders),
                "order_lines": database.db_order_line_rows(self.spark, self.order_lines)}


class ApiSource(Source):
    name, rank = "api", 3
    positions = {"products": ["response_id", "element_no"],
                 "customers": ["response_id", "element_no"]}

    def __init__(self, responses: DataFrame):
        self.responses = responses

    def extract(self) -> dict[str, DataFrame]:
        return {"products": api.api_product_rows(self.responses),
                "customers": api.api_customer_rows(self.responses)}


def default_sources(spark: SparkSession, folder: str) -> list[Source]:
    """CSV, database and API sources over the input tables in ``folder``."""
    sources: list[Source] = [CsvSource(CsvExtract.from_line_tables(spark, folder)),
                             DatabaseSource(spark, read_optional(spark, folder, "source_orders"),
                                            read_optional(spark, folder, "source_order_lines"))]
    responses = read_optional(spark, folder, "api_responses")
    if responses is None:
        responses = schemas.empty(spark, api.RESPONSES_SCHEMA)
    return [*sources, ApiSource(responses)]


@dataclass
class LandedSource:
    name: str
    rank: int
    status: str
    counts: dict[str, int]
    frames: dict[str, DataFrame] = field(default_factory=dict)
    positions: dict[str, list[str]] = field(default_factory=dict)
    error: str | None = None


#: SQL states of bad values (22), missing tables and columns (42) and failed connections (08), and faults that a database driver reports.
SOURCE_FAULTS = re.compile(r"SQLSTATE: (22|42|08)|java\.sql\.\w*Exception")


def is_source_fault(fault: Exception) -> bool:
    """Does a fault lie in a source's data or in reaching it, rather than in the cluster?

    A failed task hides the first fault behind others, so all that is known of it is searched.
    """
    if isinstance(fault, AnalysisException):
        return True
    known, cause = [str(fault)], getattr(fault, "java_exception", None) or getattr(fault, "_origin", None)
    while cause is not None:
        known.append(cause.toString())
        cause = cause.getCause()
    return SOURCE_FAULTS.search("\n".join(known)) is not None


def land_source(spark: SparkSession, source: Source, folder: str) -> LandedSource:
    """Write each entity of ``source`` under ``folder`` and report its status."""
    counts = {e: 0 for e in schemas.ENTITIES}
    try:
        frames = source.extract()

        def land(item: tuple[str, DataFrame]) -> tuple[str, int, int, DataFrame]:
            entity, df = item
            obs = Observation(f"{source.name}_{entity}_{uuid.uuid4().hex[:8]}")
            metrics = [F.count(F.lit(1)).alias("rows")]
            if "_bad" in df.columns:
                metrics.append(F.count_if("_bad").alias("bad"))
            path = f"{folder}/{source.name}/{entity}"
            df.observe(obs, *metrics).write.mode("errorifexists").options(**{"compression": COMPRESSION, "parquet.block.size": PIECE}).parquet(path)
            got = obs.get
            return (entity, int(got.get("rows") or 0), int(got.get("bad") or 0),
                    read_in_pieces(spark, path, df.schema))

        landed: dict[str, DataFrame] = {}
        bad = 0
        for entity, rows, bad_rows, df in parallel(land, frames.items()):
            counts[entity] = rows
            bad += bad_rows
            landed[entity] = df
        if bad:
            return LandedSource(source.name, source.rank, "failed", {e: 0 for e in counts},
                                error=f"{bad} rows with invalid numbers")
        status = "ok" if sum(counts.values()) else "empty"
        cleaned = {e: (d.drop("_bad") if "_bad" in d.columns else d) for e, d in landed.items()}
        return LandedSource(source.name, source.rank, status, counts,
                            cleaned if status == "ok" else {}, dict(source.positions))
    except Exception as exc:
        if not is_source_fault(exc):
            raise
        return LandedSource(source.name, source.rank, "failed", {e: 0 for e in counts},
                            error=f"{type(exc).__name__}: {exc}")


def land_sources(spark: SparkSession, sources: list[Source], folder: str) -> list[LandedSource]:
    """Land every source; results come back in run order.

    Sources are independent, so their landing jobs are submitted together
    from a thread pool and Spark runs them side by side; each still fails
    on its own.
    """
    ordered = sorted(sources, key=lambda s: s.rank)
    return parallel(lambda s: land_source(spark, s, folder), ordered)


def status_frame(spark: SparkSession, landed: list[LandedSource]) -> DataFrame:
    """One status row per source, in run order."""
    rows = [(s.name, s.rank, s.status, s.counts["products"], s.counts["customers"],
             s.counts["orders"], s.counts["order_lines"]) for s in landed]
    return spark.createDataFrame(rows, schemas.struct_of(STATUS_SCHEMA))


class NoSourceLoaded(RuntimeError):
    """Every source was empty or failed and ``allow_empty`` was not set."""

    def __init__(self, landed: list[LandedSource]):
        super().__init__("every source was empty or failed")
        self.landed = landed
