"""Removing passages that repeat, byte for byte, what stands earlier in the corpus.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts earlier: in a
document with a smaller key, or at an earlier place of the same one.  The first of all
equal strings stays.  Strings are judged on the texts as they came.

The suffixes of a corpus in order would show each string next to its equals, but they are
too many to sort.  So texts are first cut into stretches that equal strings share:

* A string's anchor is the least hash among its substrings of ``ANCHOR`` bytes.  Equal
  strings have equal anchors.  Neighbouring strings with one anchor form a stretch.
* Stretches are sorted by anchor and content.  An anchor with a single stretch can repeat
  nothing but itself.  A stretch whose whole content stands before it goes.
* What is left are anchors with several contents, mostly at the ends of copied passages.
  Only there are suffixes put in order.  The previous and the next one with a smaller
  position give the longest earlier match, the suffix's longest previous factor.

An anchor with very many contents, such as the edge of a passage that a third of all
documents quote, is first divided: each of its strings becomes its own anchor.

Stretches are named by two 64-bit hashes; two different ones share both by chance with a
probability of about 1 in 10**36 a pair.  What the suffix order decides is compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyhouse.llm.common import carry, column, cut, schema_text, stored

#: Bytes of a string that counts as repeated.
LENGTH = 100
#: Bytes of the substrings that strings are first grouped by.
ANCHOR = 50
#: Bytes of text whose hashes are held at a time.
PIECE = 1 << 17
#: An anchor with more different stretches than this is divided.
MANY = 5000
#: Stretches whose suffixes are put in order at a time, unless one anchor has more.
TOGETHER = 1000
_BYTES = np.random.default_rng(13).integers(0, 1 << 63, 256, dtype=np.uint64)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def _substring_hashes(text: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` bytes from each place on: twice as many with each step."""
    h, own, factor = _BYTES[text], 1, _FACTOR
    with np.errstate(over="ignore"):
        while 2 * own <= width:
            h = h[:-own] * factor + h[own:]
            own, factor = 2 * own, factor * factor
        rest = width - own
        return _mixed(h[:len(h) - rest] * factor + h[rest:]) if rest else _mixed(h)


def _sliding_least(h: np.ndarray, width: int) -> np.ndarray:
    """The least of ``width`` values from each place on."""
    own = 1
    while 2 * own <= width:
        h, own = np.minimum(h[:-own], h[own:]), 2 * own
    rest = width - own
    return np.minimum(h[:len(h) - rest], h[rest:]) if rest else h


def stretches(texts: list[bytes], width: int, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """The stretches of texts of at least ``length`` bytes: text, start, strings, anchor, content and loops of each.

    A stretch of n strings has n + length - 1 bytes.  One that loops can repeat itself.
    """
    sizes = np.array([len(t) for t in texts])
    begins = np.cumsum(sizes) - sizes
    h = _substring_hashes(np.frombuffer(b"".join(texts), np.uint8), width)
    anchors = _sliding_least(h, length - width + 1)
    whole = np.ones(len(anchors), bool)  # strings within one text
    for end in (begins[1:]).tolist():
        whole[end - length + 1: end] = False
    new = np.ones(len(anchors) + 1, bool)
    new[1:-1] = (anchors[1:] != anchors[:-1]) | (whole[1:] != whole[:-1])
    places = np.flatnonzero(new)
    starts, n = places[:-1], np.diff(places)
    starts, n = starts[whole[starts]], n[whole[starts]]
    most = length - width + 1  # longer stretches, of text that repeats itself, are cut
    if (n > most).any():
        parts = -(-n // most)
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts, left = np.repeat(starts, parts) + nth * most, np.repeat(n, parts) - nth * most
        n = np.minimum(left, most)
    # Of two equal strings in a stretch, the later one starts behind the first one's anchor.
    own = np.append(0, np.cumsum(h[:len(anchors)] == anchors))
    loops = own[starts + n - 1] > own[starts]
    content = n.astype(np.uint64)
    with np.errstate(over="ignore"):
        for first in (starts, starts + n - 1):  # two strings cover a stretch, and ``parts`` substrings each string
            parts = -(-length // width)
            for k in range(parts):
                content = _mixed(content * _FACTOR + h[first + (k * (length - width) // max(1, parts - 1))])
    text = np.searchsorted(begins, starts, side="right") - 1
    return text, starts - begins[text], n, anchors[starts].view(np.int64), content.view(np.int64), loops


def _anchored(df: DataFrame, width: int) -> DataFrame:
    """The stretches of ``df`` (row, at, content): row, at, start, n, anchor, digest and loops."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, int, bytes]] = []

        def flush() -> pa.RecordBatch:
            text, start, n, anchor, digest, loops = stretches([h[3] for h in held], width)
            rows, ats, offsets = (np.array([h[k] for h in held], np.int64)[text] for k in range(3))
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(x) for x in (rows, ats, (offsets + start).astype(np.int32), n.astype(np.int32), anchor, digest, loops)],
                                              names=["row", "at", "start", "n", "anchor", "digest", "loops"])

        size = 0
        for batch in batches:
            rows, ats = (column(batch, c).to_pylist() for c in ("row", "at"))
            for row, at, content in zip(rows, ats, column(batch, "content")):
                text = content.as_py()
                for offset in range(0, len(text) - LENGTH + 1, PIECE):
                    part = text[offset: offset + PIECE + LENGTH - 1]
                    held.append((row, at, offset, part))
                    size += len(part)
                    if size >= PIECE:
                        yield flush()
                        size = 0
        if held:
            yield flush()

    return df.where(F.octet_length("content") >= LENGTH).mapInArrow(
        run, "row bigint, at bigint, start int, n int, anchor bigint, digest bigint, loops boolean")


def _judged(rows: DataFrame) -> DataFrame:
    """Those stretches that may repeat something: ``known`` if the same one stands before, open otherwise.

    Rows are sorted and dealt out by all that tells them apart, so a stretch with very many
    copies is spread over tasks.  At the edge of a task's rows a stretch stays open.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            if not batch.num_rows:
                continue
            anchor, digest = (column(batch, c).to_numpy() for c in ("anchor", "digest"))
            same = np.zeros(len(anchor) + 1, bool)
            same[1:-1] = anchor[1:] == anchor[:-1]
            same[0] = before is not None and anchor[0] == before[0]
            known = same[:-1].copy()
            known[1:] &= digest[1:] == digest[:-1]
            known[0] &= before is not None and digest[0] == before[1]
            same[-1] = True  # the next rows may have the same anchor
            run_of = np.cumsum(~same[:-1])
            several = np.bincount(run_of, ~known, minlength=run_of[-1] + 1) > 1
            several[run_of[-1]] = True
            if before is None or same[0]:
                several[run_of[0]] = True
            before = anchor[-1], digest[-1]
            keep = known | several[run_of] | column(batch, "loops").to_numpy(zero_copy_only=False)
            kept = batch.filter(pa.array(keep))
            yield carry(kept, ["row", "at", "start", "n", "anchor"], {"known": pa.array(known[keep])})

    order = ["anchor", "digest", "row", "at", "start"]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        run, "row bigint, at bigint, start int, n int, anchor bigint, known boolean")


def previous_factors(order: np.ndarray, common: np.ndarray, position: np.ndarray) -> np.ndarray:
    """For each suffix: does it have ``LENGTH`` bytes in common with one at a smaller position?

    ``order`` lists the suffixes in order, and ``common`` tells of each whether it shares these
    bytes with the one before it.  The longest match at a smaller position is the nearest such
    suffix before or after it in this order.
    """
    n = len(order)
    place = position[order]
    group = np.cumsum(~common)
    found = np.zeros(n, bool)
    for step in (-1, 1):
        near = np.arange(n) + step
        near[near == n] = -1
        while True:  # a nearest one at a larger position leads on to its own nearest
            on = np.flatnonzero(near >= 0)
            on = on[place[near[on]] > place[on]]
            if not len(on):
                break
            near[on] = near[near[on]]
        found |= (near >= 0) & (group[near] == group)
    out = np.empty(n, bool)
    out[order] = found
    return out


def repeated_strings(contents: list[bytes], rows: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What the contents repeat of each other: row, begin and end of each repeated passage.

    A content stands in its row from its start on; smaller rows and starts are earlier.
    """
    strings = np.array([len(c) - LENGTH + 1 for c in contents])
    begins = np.cumsum(strings + LENGTH - 1) - (strings + LENGTH - 1)
    owner = np.repeat(np.arange(len(contents)), strings)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(strings) - strings, strings)
    text = np.frombuffer(b"".join(contents), np.uint8)
    at = begins[owner] + offset
    eights = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(text, 8)).view(">u8")[:, 0].astype(np.uint64)
    keys = [eights[at + min(k, LENGTH - 8)] for k in range(0, LENGTH, 8)]
    order = np.lexsort(keys[::-1])
    common = np.ones(len(order), bool)
    common[0] = False
    for key in keys:
        sorted_key = key[order]
        common[1:] &= sorted_key[1:] == sorted_key[:-1]
    position = np.empty(len(order), np.int64)
    position[np.lexsort((starts[owner] + offset, rows[owner]))] = np.arange(len(order))
    hit = np.flatnonzero(previous_factors(order, common, position))
    if not len(hit):
        return rows[:0], starts[:0], starts[:0]
    new = np.ones(len(hit), bool)
    new[1:] = (np.diff(hit) > 1) | (np.diff(owner[hit]) > 0)
    first, last = hit[new], hit[np.append(np.flatnonzero(new)[1:], len(hit)) - 1]
    return rows[owner[first]], starts[owner[first]] + offset[first], starts[owner[last]] + offset[last] + LENGTH


SPANS = "row bigint, begin bigint, end bigint"


def _compared(contexts: DataFrame) -> DataFrame:
    """The repeated passages in ``contexts`` (anchor, row, at, content), found among those of one anchor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def flush() -> pa.RecordBatch:
            table = pa.Table.from_batches(held)
            held.clear()
            found = repeated_strings(table["content"].to_pylist(), table["row"].to_numpy(), table["at"].to_numpy())
            return pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["row", "begin", "end"])

        for batch in batches:
            anchor = column(batch, "anchor").to_numpy()
            if held and sum(b.num_rows for b in held) >= TOGETHER:
                last = column(held[-1], "anchor")[-1].as_py()
                own = int(np.searchsorted(anchor, last, side="right"))
                held.append(batch.slice(0, own))
                if own == batch.num_rows:
                    continue
                yield flush()
                batch = batch.slice(own)
            if batch.num_rows:
                held.append(batch)
        if held:
            yield flush()

    return contexts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, SPANS)


def _cut_out(df: DataFrame, marks: DataFrame) -> DataFrame:
    """(anchor, row, at, content) of the stretches ``marks``, cut out of ``df`` (row, at, content)."""
    places = marks.groupBy("row", "at").agg(F.collect_list(F.struct("anchor", "start", "n")).alias("places"))
    return (df.join(places, ["row", "at"]).select("row", "at", "content", F.explode("places").alias("p"))
            .select("p.anchor", "row", (F.col("at") + F.col("p.start")).alias("at"),
                    F.substring("content", F.col("p.start") + 1, F.col("p.n") + LENGTH - 1).alias("content")))


def repeated_passages(df: DataFrame, width: int = ANCHOR) -> DataFrame:
    """(row, begin, end) of what ``df`` (row, at, content) repeats; passages may overlap.

    ``content`` stands at the byte ``at`` of its row.
    """
    marks = stored(_judged(_anchored(df, width)))
    whole = marks.where("known").select("row", (F.col("at") + F.col("start")).alias("begin"),
                                        (F.col("at") + F.col("start") + F.col("n") + LENGTH - 1).alias("end"))
    open_marks = marks.where("not known")
    if width < LENGTH:
        many = cut(open_marks.groupBy("anchor").count().where(F.col("count") > MANY).select("anchor"))
        if not many.isEmpty():
            divided = stored(_cut_out(df, open_marks.join(many, "anchor", "left_semi")).drop("anchor"))
            whole = whole.union(repeated_passages(divided, LENGTH))
            open_marks = open_marks.join(many, "anchor", "left_anti")
    return whole.union(_compared(_cut_out(df, open_marks)))


def _contents(df: DataFrame, key: str, text: str, others: list[str]) -> DataFrame:
    """(row, at, content, others): ``row`` is an integer that orders the rows by key, the key itself if it can serve."""
    names = [f"_{i}" for i in range(len(df.columns))]
    rows, name = df.toDF(*names), dict(zip(df.columns, names))
    row = F.col(name[key]).cast("bigint")
    if not isinstance(df.schema[key].dataType, IntegralType) or not rows.groupBy(name[key]).count().where(
            (F.col("count") > 1) | F.col(name[key]).isNull()).isEmpty():
        order = [F.col(name[key]).asc_nulls_last(), F.col(name[text])]
        row = F.col("row")
        rows = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id()))
    return rows.select(row.alias("row"), F.lit(0).cast("bigint").alias("at"), F.coalesce(name[text], F.lit("")).cast("binary").alias("content"),
                       F.struct(*[F.col(name[c]).alias(c) for c in others]).alias("others"))


def drop_repeats(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add n_bytes, n_removed, n_spans (runs of removed bytes) and ``kept``, the bytes that remain.

    ``kept`` is binary, as a passage can begin within a character; it replaces ``text``.
    Null texts count as empty.  Rows with one key are in the order of their texts, and rows
    without a key come last.  Other columns stay; those named like new ones are replaced.
    """
    new = ["n_bytes", "n_removed", "n_spans", "kept"]
    others = [c for c in df.columns if c not in (text, *new)]
    contents = _contents(df, key, text, others)
    spans = repeated_passages(contents.drop("others"))
    gone = spans.groupBy("row").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                removed, runs, kept = [], [], []
                for content, own in zip(column(part, "content"), column(part, "spans")):
                    left, at, n = [], 0, 0
                    content = content.as_py()
                    for s in sorted((s["begin"], s["end"]) for s in own.as_py() or []):
                        if s[0] > at or not n:
                            left.append(content[at: s[0]])
                            n += 1
                        at = max(at, s[1])
                    left.append(content[at:])
                    kept.append(b"".join(left))
                    removed.append(len(content) - len(kept[-1]))
                    runs.append(n)
                yield carry(part, ["others"], {"n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(runs, pa.int64()), "kept": pa.array(kept, pa.binary())})

    joined = contents.join(gone, "row", "left").select("others", "content", "spans")
    out = joined.mapInArrow(run, schema_text(joined, ["others"], "n_removed bigint", "n_spans bigint", "kept binary"))
    return out.select("others.*", (F.octet_length("kept") + F.col("n_removed")).cast("bigint").alias("n_bytes"), "n_removed", "n_spans", "kept")
