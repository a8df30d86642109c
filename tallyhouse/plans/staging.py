"""Staging: one current row per business key across all landed sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.operators.merge import candidates, last_writer_wins, replace_source
from tallyhouse.sources.ingest import LandedSource


def entity_candidates(landed: list[LandedSource], entity: str) -> list[DataFrame]:
    values = schemas.ENTITY_VALUES[entity]
    return [candidates(s.frames[entity], values, s.name, s.rank, s.positions.get(entity, []))
            for s in landed if entity in s.frames]


def stage_entity(spark: SparkSession, landed: list[LandedSource], entity: str) -> DataFrame:
    """The staged table of ``entity``: for each key the row of the latest source,
    and within a source the row at the latest position, taken whole."""
    batches = entity_candidates(landed, entity)
    if not batches:
        return schemas.empty(spark, schemas.ENTITY_STAGING[entity])
    return schemas.conform(last_writer_wins(batches, schemas.ENTITY_KEYS[entity]),
                           schemas.ENTITY_STAGING[entity])


def replace_source_in_staging(current: DataFrame, entity: str, source: str, rank: int,
                              batch: DataFrame, positions: list[str]) -> DataFrame:
    """Delete ``source``'s rows of one staged entity and upsert its new batch.

    An empty batch leaves the table as it was: callers check
    ``batch.isEmpty()`` first (one cheap job), because deleting a source's rows
    without replacements would lose data the source still holds.
    """
    tagged = candidates(batch, schemas.ENTITY_VALUES[entity], source, rank, positions)
    return schemas.conform(replace_source(current, source, tagged, schemas.ENTITY_KEYS[entity],
                                          rank), schemas.ENTITY_STAGING[entity])
