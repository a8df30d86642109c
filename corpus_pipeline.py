"""A corpus pipeline: from raw documents to token ids, in stages.

Each stage is a function of (spark, docs, source_dir) that returns the documents
it keeps; ``run`` writes every stage's result and reads it again for the next one.
All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import bpe, exact_dedup, language_id, mixing, ngram_join
from tallyhouse.llm.common import stored
from tallyhouse.llm.jobs import learned_rows
from tallyhouse.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop texts without letters and texts far from every language that labels teach."""
    model = language_id.fit(docs.where(learned_rows()))
    return language_id.predict(docs, model, keep_text=True).where("not rejected").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group with three quarters of their shingles in common."""
    return ngram_join.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat documents so that the sources reach their target weights."""
    return mixing.mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace each text by its token ids."""
    return bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [("language", keep_known_languages), ("exact copies", drop_exact_copies), ("near copies", drop_near_copies),
          ("mixture", mix_sources), ("tokens", tokenize)]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``source_dir``."""
    docs = read_table(spark, source_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir))
    return docs
