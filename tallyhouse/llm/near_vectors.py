"""Near-duplicate embeddings by NN-descent.

Each vector keeps a list of its closest neighbours with the same label.  The lists
start from random trees, whose leaves hold vectors on the same side of several
planes, and are refined by comparing the neighbours of each vector with each other:
a neighbour's neighbour is likely to be a neighbour.  A list that holds nothing but
links is saturated and may grow to twice its length.  This goes on until no new link
appears.  An audit then compares some vectors with all others; if too few of their
links are known, further trees are grown.

Links lead to groups.  Large groups fill the lists of their members, so further trees
look for links between them and join those that have any.  Within each group all
vectors are compared, block by block, in double precision.  Only counts leave a block, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.common import carry, column, components, cut, pieces, schema_text, small_side, stored

NEIGHBOURS = 8
TREES = 4
#: About so many vectors share a leaf; larger leaves are dealt into parts.
LEAF = 200
#: Vectors compared with each other at a time.
BLOCK = 500
#: Vectors of the audit, and the share of their links that must be known.
AUDITED, RECALL = 500, 0.99
ROUNDS = 8


def unit_vectors(df: DataFrame, key: str, embedding: str, label: str) -> DataFrame:
    """id, label and the vector scaled to length one, as packed doubles.

    Rows without an id or label, and vectors that are null or zero or hold null or
    non-finite components, are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            vectors = []
            for v in column(batch, "v").to_pylist():
                x = np.array(v if v and None not in v else [0.0], float)
                largest = np.abs(x).max()
                x = x / largest if 0 < largest < np.inf else np.zeros(1)
                length = np.sqrt(x @ x)
                vectors.append((x / length).tobytes() if length > 0 else None)
            vectors = pa.array(vectors, pa.binary())
            yield pa.RecordBatch.from_arrays([column(batch, "id"), column(batch, "label"), vectors],
                                             names=["id", "label", "v"]).filter(vectors.is_valid())

    rows = df.select(F.col(key).alias("id"), F.col(label).alias("label"), F.col(embedding).alias("v")).dropna()
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    return rows.mapInArrow(run, f"id {kinds['id']}, label {kinds['label']}, v binary")


def _matrix(vectors: pa.Array | pa.ChunkedArray, kind=np.float64) -> np.ndarray:
    return np.stack([np.frombuffer(v, np.float64) for v in vectors.to_pylist()]).astype(kind)


def _closest(ids: np.ndarray, x: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(id, neighbour, cosine) for the ``k`` closest others of each vector."""
    cosine = x @ x.T
    np.fill_diagonal(cosine, -2)
    k = min(k, len(ids) - 1)
    near = np.argpartition(-cosine, k - 1, axis=1)[:, :k] if k > 0 else np.empty((len(ids), 0), int)
    return np.repeat(ids, near.shape[1]), ids[near].ravel(), np.take_along_axis(cosine, near, 1).ravel()


def _compared(groups: DataFrame, bucket: str, k: int) -> DataFrame:
    """The closest neighbours within each ``node``'s rows (node, id, v); nodes of a bucket go together."""
    kind = groups.schema["id"].dataType.simpleString()

    def run(table: pa.Table) -> pa.Table:
        nodes = np.unique(np.array(table["node"].to_pylist()), return_inverse=True)[1]
        ids, x = np.array(table["id"].to_pylist()), _matrix(table["v"])
        order = np.argsort(nodes, kind="stable")
        found = [_closest(ids[part], x[part], k) for part in np.split(order, np.flatnonzero(np.diff(nodes[order])) + 1)]
        a, b, c = (np.concatenate(z) for z in zip(*found))
        return pa.table({"id": pa.array(a, table["id"].type), "other": pa.array(b, table["id"].type), "cosine": pa.array(c, pa.float64())})

    return groups.groupBy(bucket).applyInArrow(run, f"id {kind}, other {kind}, cosine double")


def leaves(vectors: DataFrame, seed: int) -> DataFrame:
    """The rows of ``vectors`` with the ``node`` they fall into in each of ``TREES`` random trees.

    Each label has as many splitting planes as its own size asks for.
    """
    length = F.octet_length("v").alias("length")
    planes = F.greatest(F.lit(0), F.ceil(F.log2(F.count(F.lit(1)) / LEAF))).cast("int")
    depths = small_side(vectors.groupBy("label", length).agg(planes.alias("planes")))
    most, kept = depths.agg(F.max("planes")).first()[0] or 0, vectors.columns

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = 1 << np.arange(most)
        for batch in pieces(batches):
            found = []
            for v in column(batch, "v").to_pylist():
                x = np.frombuffer(v, np.float64)
                normal = np.random.default_rng([seed, len(x)]).standard_normal((len(x), TREES * most)) if most else None
                found.append(((x @ normal > 0).reshape(TREES, most) @ powers).tolist() if most else [0] * TREES)
            yield carry(batch, kept, {"leaves": pa.array(found, pa.list_(pa.int64()))})

    rows = (vectors.mapInArrow(sides, schema_text(vectors, kept, "leaves array<bigint>"))
            .select("*", length, F.posexplode("leaves").alias("tree", "leaf")).join(depths, ["label", "length"])
            .where((F.col("planes") > 0) | (F.col("tree") == 0))  # without planes all trees are the same
            .withColumn("leaf", F.xxhash64("label", "length", "tree", F.expr("leaf & (shiftleft(1L, planes) - 1)"))))
    sizes = cut(rows.groupBy("leaf").count())
    parts = F.pmod(F.xxhash64("id", "tree", F.lit(seed)), F.ceil(F.col("count") / (2 * LEAF)).cast("bigint"))
    return rows.join(sizes, "leaf").select(F.xxhash64("leaf", parts).alias("node"), *kept)


def shortened(edges: DataFrame, threshold: float) -> DataFrame:
    """The closest neighbours of each vector: ``NEIGHBOURS``, or twice its links if those fill the list."""
    by_id = Window.partitionBy("id").orderBy(F.desc("cosine"), "other")
    known = edges.groupBy("id", "other").agg(F.max("cosine").alias("cosine"))
    linked = F.when(F.col("cosine") >= threshold, 2).otherwise(1)
    return known.withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= NEIGHBOURS * linked).drop("place")


def descended(vectors: DataFrame, edges: DataFrame, threshold: float, buckets: int) -> DataFrame:
    """Refine the lists until no new link appears."""
    edges, links = stored(shortened(edges, threshold)), -1
    for _ in range(ROUNDS):
        now = edges.where(F.col("cosine") >= threshold).count()
        if now <= links:
            break
        links = now
        back = Window.partitionBy("node").orderBy(F.desc("cosine"), "id")
        pointing = (edges.select(F.col("other").alias("node"), "id", "cosine").withColumn("place", F.row_number().over(back))
                    .where(F.col("place") <= NEIGHBOURS).select("node", "id"))
        around = edges.select(F.col("id").alias("node"), F.col("other").alias("id")).union(pointing).distinct()
        near = around.join(vectors.select("id", "v"), "id").withColumn("bucket", F.pmod(F.xxhash64("node"), F.lit(buckets)))
        edges = stored(shortened(edges.union(_compared(near, "bucket", NEIGHBOURS)), threshold))
    return edges


def joined(vectors: DataFrame, groups: DataFrame, threshold: float, seed: int) -> DataFrame:
    """``groups``, with those made one that link with each other.

    Where a group fills the lists of its members, they show no link that leads out of it.
    So the members of such groups meet again in the leaves of further trees, where all links
    between groups count, until two turns find none.
    """
    kind = vectors.schema["id"].dataType.simpleString()

    def run(table: pa.Table) -> pa.Table:
        names, own = np.unique(np.array(table["component_id"].to_pylist()), return_inverse=True)
        x = _matrix(table["v"])
        a, b = np.nonzero((x @ x.T >= threshold) & (own[:, None] < own[None, :]))
        pairs = np.unique(own[a] * len(names) + own[b])
        return pa.table({end: pa.array(names[at], table["id"].type) for end, at in (("a", pairs // len(names)), ("b", pairs % len(names)))})

    quiet = 0
    while quiet < 2:
        large = groups.groupBy("component_id").count().where(F.col("count") > NEIGHBOURS).select("component_id")
        crowded = stored(vectors.select("id", "label", "v").join(groups.join(large, "component_id"), "id"))
        if crowded.isEmpty():
            break
        seed += ROUNDS
        found = cut(leaves(crowded, seed).groupBy("node").applyInArrow(run, f"a {kind}, b {kind}").distinct())
        quiet = quiet + 1 if found.isEmpty() else 0
        if not quiet:
            moved = components(found).select(F.col("id").alias("component_id"), F.col("component_id").alias("to"))
            groups = cut(groups.join(moved, "component_id", "left").select("id", F.coalesce("to", "component_id").alias("component_id")))
    return groups


def link_counts(vectors: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """(id, n): how many vectors, copies counted, each one links with in its group."""
    sizes = groups.groupBy("component_id").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("bigint").alias("blocks"))
    dealt = (groups.join(cut(sizes), "component_id").join(vectors.select("id", "v", "copies"), "id")
             .withColumn("own", F.pmod(F.xxhash64("id"), "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))))
    pair = F.xxhash64("component_id", F.least("own", "other"), F.greatest("own", "other"))
    kind = vectors.schema["id"].dataType.simpleString()

    def run(table: pa.Table) -> pa.Table:
        x, own = _matrix(table["v"]), np.array(table["own"].to_pylist())
        links = x @ x.T >= threshold
        np.fill_diagonal(links, False)
        if (own != own[0]).any():  # two blocks: only what links one with the other
            links &= own[:, None] != own[None, :]
        return pa.table({"id": table["id"], "n": pa.array(links @ np.array(table["copies"].to_pylist()), pa.int64())})

    return (dealt.select(pair.alias("pair"), "id", "v", "copies", "own").groupBy("pair")
            .applyInArrow(run, f"id {kind}, n bigint").groupBy("id").agg(F.sum("n").alias("n")))


def recall(vectors: DataFrame, counts: DataFrame, threshold: float) -> float:
    """The known share of a vector's links: the mean over the labels of the mean over their vectors.

    About ``AUDITED`` vectors, as many of each label, are compared with all others.  So neither
    a large label nor a group with very many links hides what others lack.
    """
    sizes = small_side(vectors.groupBy("label").count())
    draw = F.shiftrightunsigned(F.xxhash64("id"), 11) / F.lit(float(1 << 53))
    asked = vectors.join(sizes, "label").where(draw < F.lit(AUDITED / max(1, sizes.count())) / F.col("count")).limit(4 * AUDITED)
    queries = asked.select("id", "label", "v").collect()  # at most 4 * AUDITED rows
    if not queries:
        return 1.0
    by_kind: dict = {}
    for q in queries:
        by_kind.setdefault((q.label, len(q.v)), []).append(q)
    shared = vectors.sparkSession.sparkContext.broadcast(
        {k: ([q.id for q in v], np.stack([np.frombuffer(q.v, np.float64) for q in v])) for k, v in by_kind.items()})
    kind = vectors.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            ids, sums = [], []
            for label, v, copies, own in zip(*(column(batch, c).to_pylist() for c in ("label", "v", "copies", "id"))):
                if (label, len(v)) in shared.value:
                    names, x = shared.value[label, len(v)]
                    hits = [names[i] for i in np.flatnonzero(x @ np.frombuffer(v, np.float64) >= threshold) if names[i] != own]
                    ids += hits
                    sums += [copies] * len(hits)
            yield pa.RecordBatch.from_arrays([pa.array(ids, column(batch, "id").type), pa.array(sums, pa.int64())], names=["id", "true"])

    true = vectors.select("id", "label", "v", "copies").mapInArrow(run, f"id {kind}, true bigint").groupBy("id").agg(F.sum("true").alias("true"))
    labels, shares = {q.id: q.label for q in queries}, {}
    for r in true.join(counts, "id", "left").select("id", "true", F.coalesce("n", F.lit(0)).alias("n")).collect():
        shares.setdefault(labels[r.id], []).append(min(1.0, r.n / r.true))
    return float(np.mean([np.mean(x) for x in shares.values()])) if shares else 1.0


def near_vectors(df: DataFrame, key: str = "vec_id", embedding: str = "embedding", label: str = "label",
                 threshold: float = 0.98) -> DataFrame:
    """For each row: key, n_links, component_id (the smallest key reachable by links) and kept.

    Vectors link when their labels are equal and their cosine reaches ``threshold``.
    Equal vectors are one until the end.  Rows that :func:`unit_vectors` leaves out
    link with nothing.  Keys name one vector each.  Raises ``RuntimeError`` if too few
    links are known in the end.
    """
    every = stored(unit_vectors(df, key, embedding, label))
    vectors = stored(every.groupBy("label", "v").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")))
    buckets = max(1, vectors.count() // LEAF)
    edges = None
    for attempt in range(ROUNDS):
        trees = _compared(leaves(vectors.select("id", "label", "v"), attempt), "node", NEIGHBOURS)
        edges = descended(vectors, trees if edges is None else edges.union(trees), threshold, buckets)
        # Within rounding of the threshold; the counts below decide in the same arithmetic.
        groups = components(edges.where(F.col("cosine") >= threshold).select(F.col("id").alias("a"), F.col("other").alias("b")))
        groups = joined(vectors, groups, threshold, attempt)
        counts = stored(link_counts(vectors, groups, threshold))
        if recall(vectors, counts, threshold) >= RECALL:
            break
    else:
        raise RuntimeError(f"less than {RECALL:.0%} of the links are known after {ROUNDS} turns")
    known = stored(vectors.join(groups, "id", "left").join(counts, "id", "left").select(
        "label", "v", F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    linked = every.join(known, ["label", "v"]).select(F.col("id").alias(key), "component_id", "n_links")
    return (df.select(key).join(linked, key, "left")
            .select(key, F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", key).alias("component_id"))
            .withColumn("kept", F.col(key).eqNullSafe(F.col("component_id"))))
