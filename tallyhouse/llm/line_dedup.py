"""Removing lines that repeat an earlier one, exactly or nearly.

A line is the set of its different words, after lower-casing A to Z.  Lines are
similar when their sets have three quarters of all their words in common; in
reading order (key of the document, number of the line) the later one goes.

Equal sets are one line until the end.  The others are joined by pairs of words that
are neighbours when a set is in order, rarest words first.  A word that only one of two
similar sets holds parts at most two pairs of that set and one of the other, so at most
half as many pairs as a set has words differ, and one of the first n // 2 + 1 pairs of
each is shared.  Few other sets share a pair of rare words, however large the corpus is.
Sizes and a sketch of 128 bits rule out most of them; the rest is verified.
One earlier line is enough to remove a line, so each is first compared with the
earliest one that its pairs lead to; only the others are joined with all lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.common import column, cut, pieces, stored, text_bytes
from tallyhouse.llm.shingles import mixed, words
from tallyhouse.session import without_old_shuffles

#: A word is frequent if it is more than one in so many words; there can be no more frequent words than this.
FREQUENT = 1 << 17
#: Words are numbers: frequent ones their place among the frequent words, rarest first, plus this, all others a smaller hash.
COMMON = 1 << 47
#: Up to so many ids of sets, about 10 MB, are sent to every executor.
SENT_IDS = 1_000_000


def line_words(batch: pa.RecordBatch, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The lines that hold a word: row and number of each, then each word's line (0, 1, ...) and hash."""
    texts = [t.lower() for t in text_bytes(batch, text)]
    n = np.array([t.count(b"\n") + 1 for t in texts], np.int64)
    whole = b"\n".join(texts)
    starts, hashes = words(whole)
    # The line of each word among all lines of the batch, then among those that hold a word.
    lines = np.searchsorted(np.flatnonzero(np.frombuffer(whole, np.uint8) == 10), starts)
    new = np.diff(lines, prepend=-1) > 0
    lines, owner = lines[new], np.cumsum(new) - 1
    rows = np.searchsorted(np.cumsum(n), lines, side="right")
    return rows, lines - (np.cumsum(n) - n)[rows], owner, (hashes.view(np.uint64) >> np.uint64(17)).view(np.int64)


def in_order(owner: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different numbers (below 2 ** 48) of each line in order, and where each line starts."""
    if len(owner) and owner[-1] >= 1 << 15:
        order = np.lexsort((numbers, owner))
        owner, numbers = owner[order], numbers[order]
    else:  # much faster
        both = np.sort(owner << 48 | numbers)
        owner, numbers = both >> 48, both & ((1 << 48) - 1)
    new = (np.diff(owner, prepend=-1) > 0) | (np.diff(numbers, prepend=-1) != 0)
    owner, numbers = owner[new], numbers[new]
    return numbers, np.flatnonzero(np.diff(owner, prepend=-1))


def digests(hashes: np.ndarray, starts: np.ndarray) -> list[pa.Array]:
    """128 bits for each line's different words, in any order."""
    twice = hashes.view(np.uint64) * np.uint64(2)
    return [pa.array((np.add.reduceat(mixed(twice + np.uint64(k)), starts) if len(starts) else twice).view(np.int64)) for k in (0, 1)]


def lines_and_counts(df: DataFrame, key: str, text: str) -> DataFrame:
    """A row (doc, line, d0, d1) for each line with a word, and rows (word, n) of words that are frequent in a part of the texts."""
    kind = df.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc", "line", "d0", "d1", "word", "n"]
        for batch in pieces(batches):
            rows, numbers, owner, hashes = line_words(batch, text)
            docs = column(batch, key).take(pa.array(rows))
            none = pa.nulls(len(rows), pa.int64())
            yield pa.RecordBatch.from_arrays([docs, pa.array(numbers), *digests(*in_order(owner, hashes)), none, none], names=names)
            found, n = np.unique(hashes, return_counts=True)
            often = n > len(hashes) / FREQUENT  # so is each word that is frequent in all texts, somewhere
            none = pa.nulls(int(often.sum()), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.nulls(len(none), docs.type), none, none, none, pa.array(found[often]), pa.array(n[often])], names=names)

    return df.select(key, text).mapInArrow(run, f"doc {kind}, line bigint, d0 bigint, d1 bigint, word bigint, n bigint")


def frequent_words(counts: DataFrame) -> np.ndarray:
    """The hashes of frequent words, those in most places last.  Their order decides how fast similar lines are found, not which."""
    counts = stored(counts.groupBy("word").agg(F.sum("n").alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    rows = counts.where(F.col("n") > total / FREQUENT).orderBy("n", "word").collect()  # fewer than FREQUENT
    return np.array([r.word for r in rows], np.int64)


def word_sets(df: DataFrame, key: str, text: str, frequent: np.ndarray) -> DataFrame:
    """A row for each line with a word: doc, line, a digest and a sketch of its words, and the words, rarest first."""
    by_hash = np.argsort(frequent)
    shared = df.sparkSession.sparkContext.broadcast((frequent, by_hash))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, by_hash = shared.value
        known = frequent[by_hash]
        for batch in pieces(batches):
            rows, numbers, owner, hashes = line_words(batch, text)
            if len(known):
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                hashes = np.where(known[at] == hashes, by_hash[at] + COMMON, hashes)
            words, starts = in_order(owner, hashes)
            hashes = words.copy()
            hashes[words >= COMMON] = frequent[words[words >= COMMON] - COMMON]
            bits = np.uint64(1) << (hashes % 64).astype(np.uint64)
            parts = [np.where(hashes // 64 % 2 == k, bits, np.uint64(0)) for k in (0, 1)]
            sketch = [pa.array((np.bitwise_xor.reduceat(p, starts) if len(rows) else p).view(np.int64)) for p in parts]
            lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(words)), pa.int32()), pa.array(words))
            yield pa.RecordBatch.from_arrays([column(batch, key).take(pa.array(rows)), pa.array(numbers), *digests(hashes, starts), *sketch, lists],
                                             names=["doc", "line", "d0", "d1", "s0", "s1", "words"])

    kind = df.schema[key].dataType.simpleString()
    return df.select(key, text).mapInArrow(run, f"doc {kind}, line bigint, d0 bigint, d1 bigint, s0 bigint, s1 bigint, words array<bigint>")


def distance(x: Column, y: Column) -> Column:
    """In how many bits two sketches differ: at most in as many as there are words in only one of the sets."""
    return F.bit_count(x["s0"].bitwiseXOR(y["s0"])) + F.bit_count(x["s1"].bitwiseXOR(y["s1"]))


def may_be_similar(x: Column, y: Column) -> Column:
    """Do the sizes and sketches of two sets allow three quarters in common?"""
    a, b = x["size"], y["size"]
    return (4 * a >= 3 * b) & (4 * b >= 3 * a) & (7 * distance(x, y) <= a + b)


def shared_pairs(one: DataFrame) -> DataFrame:
    """(pair, id) of the pairs of rare neighbours that another set of a like size has."""
    n = F.floor(F.size("words") / 2).cast("int") + 1
    pairs = F.arrays_zip(F.slice("words", F.lit(1), n).alias("x"), F.slice("words", F.lit(2), n).alias("y"))
    # Up to two words: only equal sets are similar.  Fewer bits take less room.
    tokens = one.where(F.size("words") > 2).select("id", F.size("words").alias("size"), F.explode(pairs).alias("p")) \
        .select(F.shiftrightunsigned(F.xxhash64("p.x", "p.y"), 16).alias("pair"), "id", "size")
    by_size = Window.partitionBy("pair").orderBy("size")
    return (tokens.withColumns({"before": F.lag("size").over(by_size), "after": F.lead("size").over(by_size)})
            .where("4 * before >= 3 * size OR 4 * size >= 3 * after").select("pair", "id"))


def led_pairs(tokens: DataFrame) -> DataFrame:
    """Pairs (a, b) of a set b and the most alike of the earliest sets that share its pairs; one for each b at most.

    Most variants of a common line are found here, so that they need not be joined with each other.
    """
    lead = F.first("set").over(Window.partitionBy("pair", F.floor(F.log(4 / 3, F.col("set.size")))).orderBy("set.at"))
    x, y = F.col("lead"), F.col("set")
    return (tokens.withColumn("lead", lead).where(x["id"] != y["id"]).where(may_be_similar(x, y))
            .groupBy(y["id"].alias("b")).agg(F.min_by(x["id"], F.struct(distance(x, y), x["at"])).alias("a")).select("a", "b"))


def repeating(pairs: DataFrame, one: DataFrame) -> DataFrame:
    """The ids of those b of ``pairs`` (a, b) that have three quarters of all words in common with their a."""
    pairs = stored(pairs)
    needed = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    if needed.count() <= SENT_IDS:  # then the words of all other sets stay where they are
        needed = F.broadcast(needed)
    sets = stored(one.select("id", "words").join(needed, "id", "left_semi"))
    a, b = (sets.select(F.col("id").alias(s), F.col("words").alias(f"words_{s}")) for s in "ab")
    common = F.size(F.array_intersect("words_a", "words_b"))
    return stored(pairs.join(a, "a").join(b, "b").where(100 * common >= 75 * (F.size("words_a") + F.size("words_b") - common))
                  .select(F.col("b").alias("id")).distinct())


def later_lines(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc, line) of every line that is similar to an earlier one; lines count from 0.

    Lines without a word, and so null and empty texts, repeat nothing.
    """
    df = without_old_shuffles(df)
    found = stored(lines_and_counts(df, key, text))
    frequent = frequent_words(found.where("word IS NOT NULL").select("word", "n"))
    one = stored(word_sets(df, key, text, frequent).groupBy("d0", "d1").agg(
        F.min(F.struct("doc", "line")).alias("first"), F.count(F.lit(1)).alias("n"), *[F.first(c).alias(c) for c in ("s0", "s1", "words")])
        .withColumn("id", F.monotonically_increasing_id()))
    shared = stored(shared_pairs(one))
    # The place of each set in reading order takes less room than its first line.
    sets = stored(one.select("first", "id", F.size("words").alias("size"), "s0", "s1").orderBy("first")
                  .select("id", F.monotonically_increasing_id().alias("at"), "size", "s0", "s1"))
    tokens = stored(shared.join(sets, "id").select("pair", F.struct("at", "id", "size", "s0", "s1").alias("set")))
    led = repeating(led_pairs(tokens), one)
    open_tokens = tokens.join(led, F.col("set.id") == led["id"], "left_anti")
    x, y = F.col("x"), F.col("y")
    pairs = (tokens.withColumnRenamed("set", "x").join(open_tokens.withColumnRenamed("set", "y"), "pair")
             .where(x["at"] < y["at"]).where(may_be_similar(x, y)).select(x["id"].alias("a"), y["id"].alias("b")).distinct())
    close = led.union(repeating(pairs, one)).withColumn("all", F.lit(True))
    gone = cut(one.select("id", "d0", "d1", "first", "n").join(close, "id", "left").where("all OR n > 1")
               .select("d0", "d1", "first", F.coalesce("all", F.lit(False)).alias("all")))
    return found.where("word IS NULL").select("doc", "line", "d0", "d1").join(gone, ["d0", "d1"]) \
        .where(F.col("all") | (F.struct("doc", "line") > F.col("first"))).select("doc", "line")


def drop_later_lines(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` with the later ones of similar lines taken out of its texts.

    Adds n_lines and removed (line numbers, from 0); columns of these names are replaced.  Null
    texts stay null.  Rows with one key are in the order of a hash of their texts, and equal rows
    are one text: they lose the same lines.
    """
    others = [F.col(f"`{c}`") for c in df.columns if c not in ("n_lines", "removed")]
    rows = df.select(F.struct(*others).alias("row"), F.struct(F.col(key), F.xxhash64(text)).alias("doc"))
    whole = F.col("row").getField(text)
    gone = cut(later_lines(rows.select("doc", whole.alias("text")), "doc").groupBy("doc").agg(F.array_sort(F.collect_set("line")).alias("removed")))
    parts = F.split(whole, "\n", -1)
    kept = F.filter(F.transform(parts, lambda line, i: F.struct(line.alias("line"), i.cast("bigint").alias("i"))),
                    lambda p: ~F.array_contains("removed", p["i"]))
    left = F.when(F.size("removed") == 0, whole).otherwise(F.array_join(F.transform(kept, lambda p: p["line"]), "\n"))
    return (rows.join(gone, "doc", "left").withColumn("removed", F.coalesce("removed", F.array().cast("array<bigint>")))
            .select(F.col("row").withField(f"`{text}`", left).alias("row"), F.coalesce(F.size(parts), F.lit(0)).cast("bigint").alias("n_lines"), "removed")
            .select("row.*", "removed", "n_lines"))
