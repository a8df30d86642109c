"""Joining documents whose shingle sets have a Jaccard similarity of three quarters.

Tokens are hashes of five-word shingles, in the order of their values, which is a
random one.  The first ``PREFIX`` tokens of a set are its prefix; up to that length
a set is looked at whole.

* A token that no other prefix holds cannot help to find a partner.
* A rare token, one in fewer than ``FREQUENT`` sets, is a key by itself.
* Frequent tokens, such as those of passages that many documents share, are keys
  only in combinations of ``COMBINED`` that follow each other, and only where they
  alone could be all that a set has in common with a partner.  The prefix is extended for them:
  it is several times as long as single tokens would need.

Two sets with u different tokens in all, of which a quarter at most are not
common, have u / 4 - 2 such combinations in common at least, and more than u / 4
different tokens beyond the frequent ones cannot all differ.  So sets whose partners
all fit in the prefix lose none.  For longer ones the order is random, and a pair has
less than one chance in 10**12 to share no key.

Pairs that share a key are then verified on all shingles of their whole texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.common import column, components, cut, pieces, small_side, stored, text_bytes
from tallyhouse.llm.shingles import shingles

PREFIX = 192
FREQUENT = 40
COMBINED = 3
#: Sets of at most so many tokens also use combinations of two.
SHORT = 16
#: Share of a prefix that any partner has in common, where the prefix is a sample of a long set.
COMMON = 0.5
#: Sets compared with each other at a time.
BLOCK = 250


def shingle_sets(df: DataFrame, key: str, text: str) -> DataFrame:
    """For each row: id, n_shingles, a digest of the whole set, and its prefix."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            sizes, digests, prefixes = [], [], []
            for t in text_bytes(batch, text):
                s = shingles(t)
                sizes.append(len(s))
                digests.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest())
                prefixes.append(s[:PREFIX])
            yield pa.RecordBatch.from_arrays(
                [column(batch, key), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(prefixes, pa.list_(pa.int64()))], names=["id", "n_shingles", "digest", "prefix"])

    kind = df.schema[key].dataType.simpleString()
    return df.select(key, text).mapInArrow(run, f"id {kind}, n_shingles bigint, digest binary, prefix array<bigint>")


def wanted_texts(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Those of ``texts`` (id, text) that ``ids`` names."""
    return stored(texts.join(small_side(ids.select("id").distinct()), "id", "left_semi"))


def gathered(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (a, b) that connect what is similar within each group of ``members`` (id, lead).

    All sets of a group are compared, in blocks; a block returns one pair for each
    row at most, whatever the number of similar pairs in it.
    """
    sizes = cut(members.groupBy("lead").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("bigint").alias("blocks"),
                                            F.count(F.lit(1)).alias("n")).where("n > 1"))
    dealt = members.join(sizes, "lead").withColumn("own", F.pmod(F.xxhash64("id"), "blocks")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    dealt = stored(dealt.select("id", F.xxhash64("lead", F.least("own", "other"), F.greatest("own", "other")).alias("pair")))

    def run(table: pa.Table) -> pa.Table:
        sets = [shingles(t) for part in table.to_batches() for t in text_bytes(part, "text")]
        size = np.array([len(s) for s in sets])
        tokens, place, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(len(sets)), size)[n[place] > 1]
        place = np.unique(place[n[place] > 1], return_inverse=True)[1]
        common = np.zeros((len(sets), len(sets)), np.float32)
        for start in range(0, place.max(initial=-1) + 1, 4096):
            here = (place >= start) & (place < start + 4096)
            has = np.zeros((len(sets), 4096), np.float32)
            has[owner[here], place[here] - start] = 1
            common += has @ has.T
        links = 100 * common >= 75 * (size[:, None] + size - common)
        np.fill_diagonal(links, True)
        least, before = np.arange(len(sets)), None
        while before is None or (least != before).any():
            before = least
            least = np.where(links, least, len(sets)).min(1)
        ids = table["id"].combine_chunks()
        hung = np.flatnonzero(least != np.arange(len(sets)))
        return pa.table({"a": ids.take(pa.array(least[hung])), "b": ids.take(pa.array(hung))})

    kind = members.schema["id"].dataType.simpleString()
    return dealt.join(wanted_texts(texts, dealt), "id").groupBy("pair").applyInArrow(run, f"a {kind}, b {kind}")


def similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose whole shingle sets have three quarters in common.

    ``texts`` (id, text) holds one row for each id.
    """
    needed = wanted_texts(texts, pairs.select(F.explode(F.array("a", "b")).alias("id")))
    side = lambda end: needed.select(F.col("id").alias(end), F.col("text").alias(f"text_{end}"))
    both = pairs.select("a", "b").join(side("b"), "b").join(side("a"), "a").select("a", "b", "text_a", "text_b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, own = None, None  # the pairs of one document come together
        for batch in pieces(batches):
            keep = []
            for a, t, u in zip(column(batch, "a").to_pylist(), text_bytes(batch, "text_a"), text_bytes(batch, "text_b")):
                if own is None or a != last:
                    last, own = a, shingles(t)
                other = shingles(u)
                common = len(np.intersect1d(own, other, assume_unique=True))
                keep.append(100 * common >= 75 * (len(own) + len(other) - common))
            yield pa.RecordBatch.from_arrays([column(batch, "a"), column(batch, "b")], names=["a", "b"]).filter(pa.array(keep))

    kind = pairs.schema["a"].dataType.simpleString()
    return both.mapInArrow(run, f"a {kind}, b {kind}")


def least_common(length: str) -> F.Column:
    """How many tokens of a prefix of this length any partner's prefix has in common at least.

    Up to three quarters of ``PREFIX``, the set and all its partners are looked at whole.
    """
    return F.when(F.col(length) <= 0.75 * PREFIX, 0.75).otherwise(COMMON) * F.col(length)


def shared_tokens(sets: DataFrame) -> DataFrame:
    """Sets that may have a partner, with those tokens of their prefixes that others hold too.

    ``shared`` lists them in order: token, in how many prefixes it is (n), and the
    smallest id among these (first).
    """
    tokens = sets.select("id", F.explode("prefix").alias("token"))
    known = stored(tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first")).where("n > 1"))
    lists = (tokens.join(known, "token").groupBy("id")
             .agg(F.array_sort(F.collect_list(F.struct("token", "n", "first"))).alias("shared")))
    return (lists.join(sets.select("id", "n_shingles", F.size("prefix").alias("length")), "id")
            .where(F.size("shared") >= least_common("length")))


def keys(sets: DataFrame) -> DataFrame:
    """A row for each set and each of its keys, with what the filters need."""
    is_frequent = lambda t: t["n"] >= FREQUENT
    split = sets.withColumn("frequent", F.transform(F.filter("shared", is_frequent), lambda t: t["token"])) \
        .withColumn("rare", F.transform(F.filter("shared", lambda t: ~is_frequent(t)), lambda t: t["token"])) \
        .withColumn("n_frequent", F.size("frequent"))
    few = F.col("n_frequent") >= least_common("length")

    def runs(k: int, when) -> F.Column:
        places = F.when(when & (F.col("n_frequent") >= k), F.sequence(F.lit(1), F.col("n_frequent") - k + 1))
        return F.coalesce(F.transform(places, lambda i: F.xxhash64(F.lit(k), F.slice("frequent", i, k))),
                          F.array().cast("array<bigint>"))

    every = F.concat("rare", runs(COMBINED, few), runs(2, few & (F.col("length") <= SHORT)))
    return split.select("id", "n_shingles", "length", "n_frequent", F.explode(every).alias("key"))


def links(sets: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (a, b) that connect all similar sets.

    Each set goes to the group of the document that most of its tokens lead to, so
    near copies meet there, however many they are, and are compared in blocks.  Sets
    of different groups that share a key are compared pair by pair.
    """
    found = stored(shared_tokens(sets))
    leads = stored(found.select("id", F.explode("shared.first").alias("first"))
                   .groupBy("id", "first").count().groupBy("id").agg(F.max_by("first", F.struct("count", -F.col("first"))).alias("lead")))
    near = cut(gathered(leads, texts))
    apart = stored(keys(found).join(leads, "id").join(components(near), "id", "left")
                   .withColumn("group", F.coalesce("component_id", "id")).drop("component_id"))
    mixed = apart.groupBy("key").agg(*[f(c).alias(f"{n}_{c}") for c in ("group", "lead") for n, f in (("low", F.min), ("high", F.max))]) \
        .where("low_group < high_group and low_lead < high_lead")
    rows = apart.join(cut(mixed.select("key")), "key")
    x, y = (rows.select("key", *[F.col(c).alias(f"{c}_{s}") for c in ("id", "group", "lead", "n_shingles", "length", "n_frequent")]) for s in "xy")
    pairs = (x.join(y, "key").where("id_x < id_y and group_x <> group_y and lead_x <> lead_y")
             .where("4 * n_shingles_x >= 3 * n_shingles_y and 4 * n_shingles_y >= 3 * n_shingles_x")
             .groupBy(F.col("id_x").alias("a"), F.col("id_y").alias("b"))
             .agg(F.count(F.lit(1)).alias("common"), F.first(F.least("n_frequent_x", "n_frequent_y")).alias("frequent"),
                  F.first(F.least("length_x", "length_y")).alias("length"))
             .where(F.col("common") + F.col("frequent") >= least_common("length")))
    return near.unionByName(similar(stored(pairs.select("a", "b")), texts))


def near_groups(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row: key, n_shingles and component_id, the smallest key reachable by links.

    Equal sets are one document until the end.  Texts without a word, null ones too,
    link with nothing.  Keys name one text each; rows without a key link with nothing.
    """
    sets = stored(shingle_sets(df, key, text))
    linked = sets.where("n_shingles > 0 and id is not null")
    classes = cut(linked.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")))
    ones = linked.join(classes.select(F.col("first").alias("id")), "id", "left_semi")
    texts = df.select(F.col(key).alias("id"), F.col(text).alias("text"))
    groups = components(links(ones, texts)).withColumnRenamed("id", "first")
    known = cut(classes.join(groups, "first", "left").where("n > 1 or component_id is not null")
                .select("digest", F.coalesce("component_id", "first").alias("component_id")))
    return (sets.join(known, "digest", "left")
            .select(F.col("id").alias(key), "n_shingles",
                    F.when((F.col("n_shingles") > 0) & F.col("id").isNotNull(), F.col("component_id")).alias("_group"))
            .select(key, "n_shingles", F.coalesce("_group", key).alias("component_id")))


def drop_near_copies(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``df`` without near copies: the one with the smallest key of each group stays.

    Rows that repeat the kept key all stay, and so do rows without a key.
    """
    copies = stored(near_groups(df, key, text)).where(f"component_id <> `{key}`").select(key).distinct()
    return df.join(small_side(copies), key, "left_anti").select(df.columns)
