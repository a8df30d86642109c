"""Exact deduplication by recipes of content-defined chunks.

A text is cut where its own content says so, so equal texts are cut alike.  A
chunk's identifier is a digest, and a job that moves every different chunk once
verifies that no identifier names two contents.  From then on only recipes, the
ordered lists of identifiers, are compared: a long document moves as a few bytes.

Texts are equal when they are identical after lower-casing A to Z only; a null
text counts as empty, and empty texts are equal to each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.common import carry, cut, pieces, schema_text, stored, text_bytes

#: Bytes of a chunk: at least, on average beyond that, and at most.
LEAST, AVERAGE, MOST = 2048, 4096, 32768
#: Bytes that decide about a cut, and how many of them the hash has gathered after each doubling.
WINDOW = 16
#: A fixed random number for each byte value.
GEAR = np.random.default_rng(20).integers(0, 1 << 32, 256, dtype=np.uint32)


def chunks(text: bytes) -> list[bytes]:
    """Cut a text at places that only the bytes right before them decide."""
    if len(text) <= LEAST:
        return [text]
    h = GEAR[np.frombuffer(text, np.uint8)]
    width = 1
    while width < WINDOW:  # the hash of twice as many bytes from two halves
        h[width:] = h[width:] + (h[:-width] << np.uint32(width))
        width *= 2
    places = np.flatnonzero((h >> np.uint32(12)) % np.uint32(AVERAGE) == 0) + 1
    out, start = [], 0
    while start < len(text):
        k = np.searchsorted(places, start + LEAST)
        end = min(int(places[k]) if k < len(places) else len(text), start + MOST, len(text))
        out.append(text[start:end])
        start = end
    return out


def _digest(chunk: bytes, size: int) -> bytes:
    return hashlib.blake2b(chunk, digest_size=size).digest()


def identifier_size(df: DataFrame, text: str = "text", size: int = 16) -> int:
    """Bytes for chunk identifiers with which each names one content only.

    Every different chunk is moved once and compared.  If two share an identifier,
    longer identifiers are tried, up to the 64 bytes that the digest can have.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found = {c for t in text_bytes(batch, text) for c in chunks(t.lower())}
            yield pa.RecordBatch.from_arrays(
                [pa.array([_digest(c, size) for c in found], pa.binary()), pa.array(list(found), pa.binary())],
                names=["id", "content"])

    contents = df.select(text).mapInArrow(run, "id binary, content binary").distinct()
    if contents.groupBy("id").count().where("count > 1").isEmpty():
        return size
    if size >= 64:
        raise ValueError("two chunks share a digest of 64 bytes")
    return identifier_size(df, text, min(64, 2 * size))


def with_recipes(df: DataFrame, text: str = "text", recipe: str = "recipe", size: int | None = None,
                 digest: str | None = None, keep_text: bool = True) -> DataFrame:
    """Add each text's recipe and, if named, the ``digest`` (SHA-256) of its normalised text."""
    size = size or identifier_size(df, text)
    kept = [c for c in df.columns if c not in (recipe, digest) and (keep_text or c != text)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            recipes, digests = [], []
            for t in text_bytes(batch, text):
                t = t.lower()  # of bytes: A to Z only
                recipes.append(b"".join([_digest(c, size) for c in chunks(t)]))
                if digest:
                    digests.append(hashlib.sha256(t).hexdigest())
            new = {recipe: pa.array(recipes, pa.binary())} | ({digest: pa.array(digests, pa.string())} if digest else {})
            yield carry(batch, kept, new)

    new = [f"`{recipe}` binary"] + ([f"`{digest}` string"] if digest else [])
    return df.mapInArrow(run, schema_text(df, kept, *new))


def copy_groups(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row: key, keep_id (the largest key among equal texts), group_size, kept, text_sha256.

    Repeated rows count as copies; those that share the kept key are all marked as
    kept.  Rows without a key are kept only if no equal text has one.
    """
    docs = stored(with_recipes(df.select(key, text), text, "_recipe", digest="text_sha256", keep_text=False))
    groups = cut(docs.groupBy("_recipe").agg(F.max(key).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
                 .where("group_size > 1"))
    alone = F.col("group_size").isNull()
    return docs.join(groups, "_recipe", "left").select(
        key, F.when(alone, F.col(key)).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        (alone | F.col(key).eqNullSafe(F.col("keep_id"))).alias("kept"), "text_sha256")


def drop_copies(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``df`` without copies: of equal texts, one row with the largest key stays.

    Each task drops what it can before rows move, so a text with millions of copies
    costs one row for each task.
    """
    last = Window.partitionBy("_recipe").orderBy(F.col(key).desc_nulls_last())
    return (with_recipes(df, text, "_recipe").withColumn("_place", F.row_number().over(last))
            .where("_place = 1").select(*[F.col(f"`{c}`") for c in df.columns]))
