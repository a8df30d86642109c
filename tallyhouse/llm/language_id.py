"""Telling a text's language by its nearest centroid.

A text becomes a vector of its three-byte sequences, weighted by TF-IDF and scaled
to length one.  Each language has several centroids, found by clustering a bounded
sample of its labelled texts.  The closest centroid by cosine names the language;
a text that is far from all of them is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.common import carry, pieces, schema_text, small_side, stored, text_values

#: Length of the vectors; sequences share places by hashing.
PLACES = 4096
#: About so many different labelled texts of each language, chosen by hash, are learned from.
SAMPLE = 1000
#: Centroids of each language.
CENTROIDS = 3
#: White space, digits and ASCII punctuation all end a word.
LETTERS_ONLY = bytes(b if chr(b).isalpha() or b > 127 else 32 for b in range(256))


def counts(text: str) -> np.ndarray:
    """Logarithmic counts of the text's three-byte sequences, by place."""
    own = b" ".join([b"", *text.lower().encode("utf-8", "replace").translate(LETTERS_ONLY).split(), b""])
    b = np.frombuffer(own, np.uint8).astype(np.uint32)
    if len(b) < 3:
        return np.zeros(PLACES, np.float32)
    mixed = (b[:-2] << np.uint32(16) | b[1:-1] << np.uint32(8) | b[2:]) * np.uint32(2654435761)
    return np.log1p(np.bincount(mixed >> np.uint32(20), minlength=PLACES)).astype(np.float32)


def scaled(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=-1, keepdims=True), 1e-12)


@dataclass
class LanguageModel:
    """``centroids`` by row, the language of each, and the cosine below which a text is too far."""
    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least: np.ndarray


def _cluster(x: np.ndarray, k: int) -> np.ndarray:
    """Spherical k-means from evenly spread starts; fewer centroids if some stay empty."""
    k = min(k, len(x))
    centers = x[np.linspace(0, len(x) - 1, k).astype(int)]
    for _ in range(12):
        near = (x @ centers.T).argmax(1)
        centers = scaled(np.stack([x[near == c].mean(0) for c in range(len(centers)) if (near == c).any()]))
    return centers


def fit(labelled: DataFrame, text: str = "text", language: str = "lang", sample: int = SAMPLE,
        far: float = 0.1) -> LanguageModel:
    """Learn from about ``sample`` different texts of each language; null texts and languages are left out.

    A text is too far from a centroid if its cosine is below ``far`` times that of the
    farthest text it was learned from.  Raises ``ValueError`` if nothing is labelled.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("lang")).dropna()
    sizes = rows.select("lang", F.xxhash64("text").alias("hash")).distinct().groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    draw = F.shiftrightunsigned(F.xxhash64("text"), 11) / F.lit(float(1 << 53))
    chosen = stored(rows.join(small_side(sizes), "lang").where(draw < F.lit(float(sample)) / F.col("n"))
                    .select("lang", "text").distinct().repartition(8))

    def document_frequency(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(PLACES), 0
        for batch in batches:
            for t in text_values(batch, "text"):
                total, n = total + (counts(t) > 0), n + 1
        yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([total.tolist()])], names=["n", "df"])

    parts = chosen.mapInArrow(document_frequency, "n bigint, df array<double>").collect()  # one row a task, of eight
    total = sum(p.n for p in parts)
    if not total:
        raise ValueError("no labelled text to learn languages from")
    idf = np.log((1 + total) / (1 + sum(np.array(p.df) for p in parts))).astype(np.float32)

    def centroids(group: pd.DataFrame) -> pd.DataFrame:
        x = scaled(np.stack([counts(t) * idf for t in group.text.sort_values()]))
        own = _cluster(x, CENTROIDS)
        cosine = x @ own.T
        near = cosine.argmax(1)
        least = [cosine[near == c, c].min(initial=1.0) * far for c in range(len(own))]
        return pd.DataFrame({"lang": group.lang.iloc[0], "center": own.tolist(), "least": least})

    found = sorted(chosen.groupBy("lang").applyInPandas(centroids, "lang string, center array<float>, least double").collect(),
                   key=lambda r: (r.lang, r.center))
    return LanguageModel(idf, np.array([r.center for r in found], np.float32), [r.lang for r in found],
                         np.array([r.least for r in found]))


def predict(df: DataFrame, model: LanguageModel, text: str = "text", keep_text: bool = False) -> DataFrame:
    """Add lang_pred, score (the cosine, 0 to 1) and rejected to each row.

    Null texts and texts without a letter get ``und`` and score 0, and are rejected.
    A rejected text with letters still names the closest language.
    """
    new = ["lang_pred", "score", "rejected"]
    kept = [c for c in df.columns if c not in new and (keep_text or c != text)]
    shared = df.sparkSession.sparkContext.broadcast(model)  # a few centroids for each language

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in pieces(batches):
            texts = text_values(batch, text)
            names, scores, rejected = [], [], []
            for at in range(0, len(texts), 256):
                part = texts[at: at + 256]
                cosine = scaled(np.stack([counts(t or "") for t in part]) * m.idf) @ m.centroids.T
                for t, row, k in zip(part, cosine, cosine.argmax(1)):
                    known = any(map(str.isalpha, t or ""))
                    names.append(m.languages[k] if known else "und")
                    scores.append(min(1.0, max(0.0, float(row[k]))) if known else 0.0)
                    rejected.append(not known or bool(row[k] < m.least[k]))
            yield carry(batch, kept, {"lang_pred": pa.array(names, pa.string()), "score": pa.array(scores, pa.float64()),
                                      "rejected": pa.array(rejected, pa.bool_())})

    return df.mapInArrow(run, schema_text(df, kept, "lang_pred string", "score double", "rejected boolean"))
