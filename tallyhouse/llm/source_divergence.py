"""Auditing how the sources of each language differ in their words.

Texts that a language holds several times are collapsed first: each different text is
split into terms once, and counts for every source as often as it stands there.  What
follows works on one row for each term and the sources that have it; a source without a
term adds nothing to these rows, and its part is worked out from totals.

A term is a run of ASCII letters and of characters beyond ASCII, with only A to Z lower-cased.
Terms in few documents of a language are left out.  A term's weight in a group of documents
is its smoothed share of the group's terms, in billionths:
``1 + floor(10**9 * (count + SMOOTH) / (total + SMOOTH * terms))``.  All arithmetic is exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.common import column, pieces, stored, text_bytes

#: Documents of a language that a term must stand in.
LEAST_DOCUMENTS = 30
#: Added to each count.
SMOOTH = 5
#: Terms reported for each source.
TOP_TERMS = 50
#: Counts that a task holds before it hands them on.
HELD = 300_000
#: Everything in ASCII but letters divides terms.
LETTERS = bytes(b if chr(b).isalpha() or b > 127 else 32 for b in range(256))


def terms(text: bytes) -> list[bytes]:
    return text.lower().translate(LETTERS).split()


def collapsed(df: DataFrame) -> DataFrame:
    """Each different text of a language once: lang, text and copies (source and n, for each source that has it)."""
    rows = df.withColumn("digest", F.unhex(F.sha2("text", 256)))
    copies = (rows.groupBy("lang", "digest", "source").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "n")).alias("copies")))
    return rows.select("lang", "digest", "text").dropDuplicates(["lang", "digest"]).join(copies, ["lang", "digest"]).select("lang", "text", "copies")


def term_counts(texts: DataFrame) -> DataFrame:
    """lang, source, term, documents (those that hold it) and n (its occurrences) from :func:`collapsed` texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

        def flush() -> pa.RecordBatch:
            rows = [(*group, term, documents[term], n) for group, (documents, occurrences) in counts.items() for term, n in occurrences.items()]
            counts.clear()
            kinds = pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 5, kinds)],
                                              names=["lang", "source", "term", "documents", "n"])

        for batch in pieces(batches):
            for lang, copies, text in zip(column(batch, "lang").to_pylist(), column(batch, "copies").to_pylist(), text_bytes(batch, "text")):
                own = Counter(terms(text))
                for c in copies:
                    documents, occurrences = counts[lang, c["source"]]
                    if c["n"] == 1:
                        documents.update(own.keys())
                        occurrences.update(own)
                    else:
                        for term, n in own.items():
                            documents[term] += c["n"]
                            occurrences[term] += c["n"] * n
            if sum(len(x[1]) for x in counts.values()) > HELD:
                yield flush()
        yield flush()

    return (texts.mapInArrow(run, "lang string, source string, term binary, documents bigint, n bigint")
            .groupBy("lang", "source", "term").agg(F.sum("documents").alias("documents"), F.sum("n").alias("n")))


def weight(n: Column, total: Column, kept: Column) -> Column:
    """A term's share of its group's terms in billionths, smoothed; a decimal keeps the product exact."""
    of = F.lit(10**9).cast("decimal(10,0)") * (n + SMOOTH)
    return F.call_function("div", of, total + SMOOTH * kept) + 1


def source_divergence(df: DataFrame, language: str = "lang", source: str = "source", text: str = "text",
                      least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """How far each source is from the others of its language, and which terms it has more of than the language.

    Returns lang, source, part, item, value and rank.  In part ``pair``, item is another source
    and value the difference of all weights.  In part ``term``, item is one of the ``top`` terms
    whose weight is above that in the whole language, and value by how much.  Ranks follow the
    value, largest first, then the item.  Null texts, languages and sources count as empty
    strings; a source without terms is compared like others.  An empty table gives no rows.
    """
    rows = df.select(*[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(n) for c, n in ((language, "lang"), (source, "source"), (text, "text"))])
    kept = stored(term_counts(collapsed(rows)).groupBy("lang", "term")
                  .agg(F.sum("documents").alias("documents"), F.sum("n").alias("in_lang"), F.collect_list(F.struct("source", "n")).alias("sources"))
                  .where(F.col("documents") >= least).select("lang", F.col("term").cast("string").alias("term"), "in_lang", "sources"))
    counts = kept.select("lang", "term", "in_lang", F.explode("sources").alias("s")).select("lang", "term", "in_lang", "s.source", "s.n")
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"), F.sum("in_lang").alias("lang_total"))
    nothing = F.lit(0).cast("bigint")
    groups = stored(
        rows.select("lang", "source").distinct()
        .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").join(langs, "lang", "left")
        .select("lang", "source", *[F.coalesce(c, nothing).alias(c) for c in ("total", "kept", "lang_total")])
        .withColumn("absent", F.when(F.col("kept") > 0, weight(nothing, F.col("total"), F.col("kept"))).otherwise(0)))
    weighed = stored(counts.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "absent", weight(F.col("n"), F.col("total"), F.col("kept")).alias("p"),
        weight(F.col("in_lang"), F.col("lang_total"), F.col("kept")).alias("q")))

    value = F.col("p") - F.col("q")
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    above = (weighed.where(value > 0).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), value.alias("value"))
             .withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top))
    pairs = pair_differences(weighed, groups).select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value")
    return pairs.withColumn("rank", F.row_number().over(by_value)).union(above)


def pair_differences(weighed: DataFrame, groups: DataFrame) -> DataFrame:
    """lang, source, other and value: the differences of two sources' weights, summed over all kept terms.

    Sources without a term all give it the weight ``absent``.  So every term first counts as absent
    from both; then each source's own terms are set right against the other's ``absent``, in one
    row for each different weight; and terms that both have are set right once more.
    """
    other = groups.select("lang", F.col("source").alias("other"), F.col("absent").alias("other_absent"))
    both = groups.join(other, "lang").where("source <> other")
    neither = both.select("lang", "source", "other", (F.col("kept") * F.abs(F.col("absent") - F.col("other_absent"))).alias("value"))
    own = (weighed.groupBy("lang", "source", "absent", "p").agg(F.count(F.lit(1)).alias("n")).join(other, "lang").where("source <> other")
           .select("lang", "source", "other", (F.col("n") * (F.abs(F.col("p") - F.col("other_absent")) - F.abs(F.col("absent") - F.col("other_absent")))).alias("value")))
    turned = lambda x: x.select("lang", F.col("other").alias("source"), F.col("source").alias("other"), "value")
    a, b = (lambda n: F.col(f"a.{n}")), (lambda n: F.col(f"b.{n}"))
    shared = (weighed.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p", "absent")).alias("all"))
              .select("lang", "all", F.explode("all").alias("a")).select("lang", "a", F.explode("all").alias("b")).where(a("source") < b("source"))
              .groupBy("lang", a("source").alias("source"), b("source").alias("other"))
              .agg(F.sum(F.abs(a("p") - b("p")) - F.abs(a("p") - b("absent")) - F.abs(b("p") - a("absent")) + F.abs(a("absent") - b("absent"))).alias("value")))
    parts = [neither, own, turned(own), shared, turned(shared)]
    total = parts[0]
    for part in parts[1:]:
        total = total.unionByName(part)
    return total.groupBy("lang", "source", "other").agg(F.sum("value").cast("bigint").alias("value"))
