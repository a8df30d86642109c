"""Every column of the corpus jobs, and the stages of the pipeline, against plain Python on small made-up documents."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import pytest

import corpus_pipeline
from tallyhouse.llm import jobs

#: Made-up languages: each has letters of its own.
LETTERS = {"aa": "abdeglmo", "bb": "iknprstu", "cc": "бвгдежзи"}
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}


def sentence(rng: random.Random, lang: str, n: int) -> str:
    return " ".join("".join(rng.choices(LETTERS[lang], k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """(doc_id, text, lang, source): copies, a near copy, notices and odd texts among sentences."""
    rng = random.Random(11)
    out = [(i, sentence(rng, lang, rng.randint(20, 60)), lang, f"s{i % 4}") for i, lang in enumerate(list(LETTERS) * 60)]
    out += [(200 + i, out[i][1], out[i][2], "s1") for i in range(5)] + [(210, out[7][1].upper(), None, None)]
    out += [(220, out[8][1] + " end", "cc", "s2"), (221, None, "aa", "s0"), (222, "", None, ""), (223, "12 ½ Ⅷ", "bb", "s3"),
            (224, "All rights reserved, CC-BY. all\tRIGHTS reserved " + sentence(rng, "aa", 30), None, "s1"),
            (225, sentence(rng, "bb", 30) + " é GNU General Public License", "bb", None),
            (226, "λόγος αρχή ψυχή κόσμος φύσις " * 6, None, "s2")]  # a language that no label teaches
    return out


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string").repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


def by_id(df):
    rows = df.collect()
    assert len({r.doc_id for r in rows}) == len(rows)
    return {r.doc_id: r for r in rows}


def digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def lowered(text: str | None) -> bytes:
    return (text or "").encode().lower()


def test_token_digests(spark, rows, folder):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    plain.no_truncation()
    plain.no_padding()
    got = by_id(jobs.token_digests(spark, folder))
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        ids = plain.encode(text or "", add_special_tokens=False).ids
        packed = b"".join(n.to_bytes(4, "little") for n in ids)
        assert tuple(got[i]) == (i, len(ids), digest(packed), digest(plain.decode(ids, skip_special_tokens=False).encode()))


def test_document_copies(spark, rows, folder):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[lowered(text)].append(i)
    got = by_id(jobs.document_copies(spark, folder))
    assert {i: (r.keep_id, r.group_size, r.kept, r.text_sha256) for i, r in got.items()} == {
        i: (max(ids), len(ids), i == max(ids), digest(text)) for text, ids in groups.items() for i in ids}


def test_document_shards(spark, rows, folder):
    got = by_id(jobs.document_shards(spark, folder))
    assert {i: (r["size"], r.text_crc32, r.law) for i, r in got.items()} == {
        i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode()), "key") for i, t, *_ in rows}
    assert all(r.grown_shard in (r.shard, 8) for r in got.values())
    slots = defaultdict(list)
    for r in got.values():
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_mixed_documents(spark, rows, folder):
    sizes, sums = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, *_ in rows}, defaultdict(int)
    for i, _, _, source in rows:
        sums[source] += sizes[i]
    got, taken = by_id(jobs.mixed_documents(spark, folder)), defaultdict(int)
    for i, _, _, source in rows:
        r = got[i]
        assert (r["size"], r.source_size) == (sizes[i], sums[source]) and r.taken in (0, sizes[i], 2 * sizes[i])
        taken[source] += r.taken
    assert sum({s: got[i].target for i, _, _, s in rows}.values()) == pytest.approx(1.5 * sum(sums.values()))
    assert all(abs(taken[s] - got[i].target) <= max(sizes.values()) / 2 for i, _, _, s in rows)


def test_document_languages(spark, rows, folder):
    got = by_id(jobs.document_languages(spark, folder))
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= r.score <= 1 for i, r in got.items())
    assert [got[i].lang_pred for i in (221, 222, 223)] == ["und"] * 3
    assert all(got[i].lang_pred == lang for i, _, lang, _ in rows[:180])


def test_document_licenses(spark, rows, folder):
    got = by_id(jobs.document_licenses(spark, folder))
    for i, text, *_ in rows:
        words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
        places = [(at, label) for label, phrase in PHRASES.items() for at in range(len(words))
                  if words[at: at + len(phrase.split())] == phrase.encode().split()]
        starts, labels = [at for at, _ in places], {label for _, label in places}
        r = got[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels)))
        assert labels <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_each_stage_keeps_the_columns_and_does_its_work(spark, rows, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, folder)
        assert name == "tokens" or out.schema.names == docs.schema.names
        kept[name] = {r.doc_id for r in out.select("doc_id").collect()}
    everything = {i for i, *_ in rows}
    assert kept["language"] == everything - {221, 222, 223, 226}
    assert everything - kept["exact copies"] == {0, 1, 2, 3, 4, 7, 221}
    assert 220 in everything - kept["near copies"] and 8 in kept["near copies"]
    assert kept["tokens"] == everything


def test_the_whole_pipeline(spark, rows, folder):
    got = corpus_pipeline.run(spark, folder).collect()
    ids = {r.doc_id for r in got}
    assert ids and not ids & {0, 1, 2, 3, 4, 7, 220, 221, 222, 223, 226}
    words = {i: len((t or "").split()) for i, t, *_ in rows}
    left = sum(words[i] for i in words if i not in {0, 1, 2, 3, 4, 7, 220, 221, 222, 223, 226})
    assert sum(words[r.doc_id] for r in got) == pytest.approx(1.5 * left, rel=0.1)
    assert all(len(r.ids) % 4 == 0 and len(r.ids) for r in got)
