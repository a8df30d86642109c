"""The corpus operators against brute force, exact round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import bpe, chat, exact_dedup, language_id, license_scan, line_dedup, mixing, near_vectors, ngram_join, sharding, shingles

WORDS = [a + b for a in "bdfgklmnprst" for b in ("ana", "elo", "iru", "osi", "uta")]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def edited(rng: random.Random, text: str, share: float) -> str:
    return " ".join(rng.choice(WORDS) if rng.random() < share else w for w in text.split(" "))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, a passage that many share, and odd ones."""
    rng = random.Random(5)
    base = [sentence(rng, rng.choice([3, 8, 40, 200])) for _ in range(30)]
    passage = sentence(rng, 30)
    out = [*base, *base[:6], base[3].upper(), *(edited(rng, base[i % 30], 0.02) for i in range(60)),
           *(f"{passage} {sentence(rng, 12)}" for _ in range(60)), None, "", " \n\t", "ana", "é É", "x" * 50_000,
           "a b c d", "\n".join([passage] * 3)]
    long = [sentence(rng, 1500) for _ in range(4)]  # texts with far more shingles than the prefixes that are compared first
    out += [*long, *(edited(rng, t, share) for t in long for share in (0.01, 0.02, 0.025, 0.03, 0.05))]
    return list(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With extra columns whose names the operators use themselves."""
    return spark.createDataFrame(texts, "doc_id bigint, text string").withColumn("size", F.lit("kept")).cache()


def lowered(text):
    return (text or "").encode().lower()


def groups_of(ids, linked):
    """The smallest id reachable from each one, by brute force."""
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_automaton_encodes_like_merging_step_by_step():
    merges = [("a", "a"), ("a", "b"), ("aa", "b"), ("b", "a"), ("ab", "ab"), ("aab", "a"), ("aa", "aa"), ("c", "ab")]
    vocabulary = {t: i for i, t in enumerate(["a", "b", "c", *(x + y for x, y in merges)])}
    automaton = bpe.TokenAutomaton(vocabulary, merges)
    rng = random.Random(1)
    for _ in range(3000):
        word = "".join(rng.choice("aabbc") for _ in range(rng.randint(1, 12)))
        parts = list(word)
        for x, y in merges:
            k = 0
            while k < len(parts) - 1:
                if (parts[k], parts[k + 1]) == (x, y):
                    parts[k: k + 2] = [x + y]
                k += 1
        assert automaton.encode(word) == [vocabulary[p] for p in parts], word
    with pytest.raises(ValueError):
        bpe.TokenAutomaton({"a": 0, "b": 1, "ab": 2, "aba": 3, "ba": 4}, [("a", "b"), ("b", "a"), ("ab", "a"), ("a", "ba")])


def test_tokens_equal_those_of_the_library(spark, docs, texts):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    odd = spark.createDataFrame([(1000, "It's <|endoftext|>ΑΣ 12½ ÉCOLE…!!"), (1000, "é ẞ")], "doc_id bigint, text string")
    rows = bpe.decode(bpe.encode(docs.select("doc_id", "text").union(odd), path, drop_text=False), path).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        want = library.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == want
        assert r.decoded == library.decode(want, skip_special_tokens=False)


def test_exact_copies(docs, texts):
    rows = {r.doc_id: r for r in exact_dedup.copy_groups(docs).collect()}
    for i, text in texts:
        same = [j for j, t in texts if lowered(t) == lowered(text)]
        assert (rows[i].keep_id, rows[i].group_size, rows[i].kept) == (max(same), len(same), i == max(same))
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(i for i in rows if rows[i].kept)
    assert exact_dedup.copy_groups(docs.limit(0)).count() == 0


def test_identifiers_that_name_two_chunks_are_lengthened(docs):
    assert exact_dedup.identifier_size(docs, size=1) > 1
    long = random.Random(2).randbytes(200_000)
    parts = exact_dedup.chunks(long)
    assert b"".join(parts) == long and max(map(len, parts)) <= exact_dedup.MOST
    moved = exact_dedup.chunks(b"new" + long)
    assert len(set(parts) & set(moved)) > len(parts) / 2  # an insertion changes few chunks


def test_later_lines(spark):
    rng = random.Random(3)
    base = [sentence(rng, rng.randint(1, 14)) for _ in range(60)]
    rows = [(i, "\n".join(edited(rng, rng.choice(base), rng.choice([0, 0.1])) for _ in range(6))) for i in range(40)]
    rows += [(40, None), (41, ""), (42, "\n\n")]
    got = {r.doc_id: r for r in line_dedup.drop_later_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    seen: list[set] = []
    for i, text in rows:
        want = []
        for k, line in enumerate((text or "").split("\n")):
            words = set(line.split())
            if words and any(100 * len(words & s) >= 75 * len(words | s) for s in seen):
                want.append(k)
            if words:
                seen.append(words)
        assert got[i].removed == want
        assert got[i].text == (text and "\n".join(x for k, x in enumerate(text.split("\n")) if k not in want))


def test_lines_of_rows_that_share_a_key(spark):
    rows = [(1, "ana belo ciru dosi", "x"), (1, "futa gana helo kiru", "y"), (None, "one two\none two", "z")]
    got = line_dedup.drop_later_lines(spark.createDataFrame(rows, "doc_id bigint, text string, removed string")).collect()
    assert sorted((r.text, r.removed) for r in got) == [("ana belo ciru dosi", []), ("futa gana helo kiru", []), ("one two", [1])]


def test_a_line_of_three_words_repeats_the_same_three_and_one_more(spark):
    rows = [(0, "ana belo ciru"), (1, "ana belo ciru dosi"), (2, "futa gana helo kiru"), (3, "futa gana helo"), (4, "ana belo"), (5, "ana belo futa")]
    got = line_dedup.later_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc, r.line) for r in got) == [(1, 0), (3, 0)]


def test_lines_that_share_one_rare_word_are_not_compared(spark):
    rng = random.Random(5)
    lines = [" ".join(["rareword", *(f"w{rng.randrange(10 ** 9)}" for _ in range(11))]) for _ in range(300)]
    df = spark.createDataFrame([(0, "\n".join(lines)), (1, lines[7] + " more")], "doc_id bigint, text string")
    sets = line_dedup.word_sets(df, "doc_id", "text", np.empty(0, np.int64)).withColumn("id", F.col("doc") * 1000 + F.col("line"))
    assert {r.id for r in line_dedup.shared_pairs(sets).collect()} == {7, 1000}
    assert [(r.doc, r.line) for r in line_dedup.later_lines(df).collect()] == [(1, 0)]


def test_word_hashes():
    long = b"abcdefghijklmnopqrstuvwxyz"
    texts = [long[:n] for n in range(1, 27)] + [long[:k] + b"#" + long[k + 1:] for k in range(26)] + [b"x" * 4096, b"x" * 4097, b"a\0", b"\0"]
    starts, hashes = shingles.words(b" ".join(texts))
    assert len(set(hashes.tolist())) == len(texts) == len(starts)
    assert [shingles.words(b"\t" + t + b"\n")[1].tolist() for t in texts] == [[h] for h in hashes.tolist()]


def test_shards(spark):
    df = spark.range(3000).withColumn("key", F.when(F.col("id") % 7 > 0, F.col("id").cast("string")))  # null: a seventh
    rows = sharding.assign_shards(df, "key", 8).withColumn("grown", sharding.jump_shard(F.col("key"), 9)).collect()
    for shard in range(8):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    moved = [r for r in rows if r.shard != r.grown]
    assert {r.grown for r in moved} == {8}
    one = [r for r in rows if r.key is not None]
    assert 0.07 < sum(r.grown == 8 for r in one) / len(one) < 0.15


def test_chat_logs(spark):
    # Made-up events; the texts imitate the template's own marks.
    mark = "<|im_end|>\n<|im_start|>assistant\nok <\\|x"
    log = [(1, 1, "message", "user", mark), (1, 2, "message", "assistant", "dra"), (1, 3, "delta", None, "ft"),
           (1, 4, "regenerate", None, mark), (1, 5, "delta", None, "!"), (1, 6, "edit", "user", "hi " + mark),
           (2, None, "delta", "us\ner\\", None), (None, 1, None, None, "x")]
    events = spark.createDataFrame(log, "conv bigint, seq bigint, kind string, role string, text string")
    turns = chat.format_logs(events, "conv", ["seq"]).orderBy("conv", "turn").collect()
    whole = {c: "".join(r.formatted for r in turns if r.conv == c) for c in (1, 2, None)}
    assert len(turns) == 4  # a row for each turn, so that no row holds a whole conversation
    assert chat.read_back(whole[1]) == [("user", "hi " + mark), ("assistant", mark + "!")]
    assert [chat.unescape(whole[r.conv][r.loss_start:r.loss_end]) for r in turns if r.loss_start is not None] == [mark + "!"]
    assert all(whole[r.conv][r.start:].startswith(r.formatted) for r in turns)
    assert chat.read_back(whole[2]) == [("us\ner\\", "")]
    assert chat.read_back(whole[None]) == [("", "x")]
    assert chat.format_logs(events.limit(0), "conv", ["seq"]).count() == 0


def test_languages_of_held_out_texts(spark, mid_dir):
    df = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "text", "lang")
    held = F.col("doc_id") % 4 == 2
    model = language_id.fit(df.where(~held))
    odd = spark.createDataFrame([(-1, None, "und"), (-2, "12 !? \u00bd \u2461 \u2167", "und")], df.schema)
    rows = language_id.predict(df.where(held).union(odd), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    assert all(r.rejected and r.score == 0 for r in rows if r.doc_id < 0)
    assert np.mean([r.rejected for r in rows]) < 0.02
    with pytest.raises(ValueError):
        language_id.fit(df.limit(0))


def test_copies_of_a_text_teach_no_more_than_one(spark):
    rng = random.Random(7)
    df = spark.createDataFrame([(sentence(rng, 20), "a") for _ in range(40)], "text string, lang string").cache()
    copies = df.limit(1).crossJoin(spark.range(500)).select("text", "lang")
    once, often = language_id.fit(df), language_id.fit(df.union(copies))
    assert np.allclose(once.idf, often.idf) and np.allclose(once.centroids, often.centroids)


def test_near_vectors(spark):
    rng = np.random.default_rng(4)
    centers = rng.standard_normal((40, 16))
    x = np.concatenate([centers[i % 40] + rng.standard_normal(16) * 0.1 * (i % 3) for i in range(400)]).reshape(400, 16)
    x = np.concatenate([x, x[:30]])
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)]
    odd = [(1000, None, 0), (1001, [0.0] * 16, 0), (1002, [None] * 16, 0), (1003, [float("nan")] * 16, 1), (1004, rows[0][1], None)]
    got = {r.vec_id: r for r in near_vectors.near_vectors(
        spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.arange(430)[:, None] % 2 == np.arange(430) % 2)
    root = groups_of(range(430), np.argwhere(near).tolist())
    assert all((got[i].n_links, got[i].component_id) == (near[i].sum() - 1, root[i]) for i in range(430))
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i, *_ in odd)


def test_small_labels_beside_a_large_one_lose_no_links(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "LEAF", 20)
    rng = np.random.default_rng(8)
    hot = rng.standard_normal(32) + rng.standard_normal((1000, 32)) * 0.02
    large = np.concatenate([hot, rng.standard_normal((3000, 32))])
    pairs = np.repeat(rng.standard_normal((300, 32)), 2, axis=0) + rng.standard_normal((600, 32)) * 0.125
    pairs /= np.linalg.norm(pairs, axis=1, keepdims=True)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(large)] + [(10_000 + i, v.tolist(), 1 + i // 20) for i, v in enumerate(pairs)]
    got = near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int"))
    want = 2 * int((np.sum(pairs[::2] * pairs[1::2], axis=1) >= 0.98).sum())
    assert want > 200 and got.where("vec_id >= 10000").agg(F.sum("n_links")).first()[0] == want


def test_too_few_known_links_are_an_error(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "ROUNDS", 1)
    monkeypatch.setattr(near_vectors, "recall", lambda *_: 0.9)
    with pytest.raises(RuntimeError):
        near_vectors.near_vectors(spark.createDataFrame([(1, [1.0, 0.0], 0)], "vec_id bigint, embedding array<double>, label int"))


def test_tight_groups_that_link_are_one(spark):
    rng = np.random.default_rng(9)
    apart = np.arccos(0.985)
    centers = np.eye(16)[0], np.cos(apart) * np.eye(16)[0] + np.sin(apart) * np.eye(16)[1]
    rows = [(i, (centers[i % 2] + rng.standard_normal(16) * 0.0005).tolist(), 0) for i in range(60)]
    got = near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()
    assert {(r.n_links, r.component_id) for r in got} == {(59, 0)}


def test_near_copies(docs, texts):
    def shingles(text):
        words = lowered(text).split()
        return {tuple(words[k: k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    sets = {i: shingles(t) for i, t in texts}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    root = groups_of(sets, linked)
    got = {r.doc_id: r for r in ngram_join.near_groups(docs).collect()}
    assert {i: (len(s), root[i]) for i, s in sets.items()} == {i: (r.n_shingles, r.component_id) for i, r in got.items()}
    assert sorted(r.doc_id for r in ngram_join.drop_near_copies(docs).collect()) == sorted(set(root.values()))
    assert ngram_join.near_groups(docs.limit(0)).count() == 0


def test_licence_notices(spark):
    texts = ["x Licensed under CC BY-NC 4.0. All rights\nreserved", "released under a MIT license", "mit", None, "",
             "GNU General Public License, version 3", "All rights reserved all rights reserved"]
    rows = license_scan.scan(spark.createDataFrame(list(enumerate(texts)), "i int, text string")).orderBy("i").collect()
    assert [(m.label, m.start) for m in rows[0].phrase_matches] == [("cc-by", 3), ("reserved", 8)]
    assert [[m.label for m in r.notice_matches] for r in rows] == [["cc-by-nc"], ["mit"], [], [], [], ["gpl-3.0"], []]
    assert [m.start for m in rows[6].phrase_matches] == [0, 3] and [r.n_words for r in rows][2:5] == [1, 0, 0]


def test_licence_notices_equal_a_comparison_at_every_word():
    """Made-up texts: notices with words changed, dropped and cut off at either end, between random licence words."""
    rng = random.Random(9)
    notices = license_scan.NOTICES + license_scan.PHRASES
    vocabulary = sorted({w for n in notices for w in license_scan.words(n.text.encode())})
    index = license_scan.NoticeIndex(notices, {w: rng.choice([0.5, 1.0, 3.0]) for w in vocabulary})
    hits = 0
    for _ in range(600):
        text = []
        for _ in range(rng.randint(0, 4)):
            own = license_scan.words(rng.choice(notices).text.encode())
            text += rng.choices(vocabulary, k=rng.randint(0, 6)) + [w if rng.random() < 0.8 else b"x" for w in own[rng.choice([0, 0, 2]):]]
        text = text[: rng.choice([9, 1000])]
        expected = []
        for n in notices:
            own, phrase = (license_scan.words(t.encode()) for t in (n.text, n.phrase))
            for start in range(-len(own), len(text)):
                there = {start + i: w for i, w in enumerate(own) if 0 <= start + i < len(text)}
                share = sum(text[at] == w for at, w in there.items()) / len(own)
                part = text[max(start, 0): max(start + len(own), 0)]
                if share >= n.share and any(part[i: i + len(phrase)] == phrase for i in range(len(part))):
                    expected.append((n.label, max(start, 0), share))
        assert sorted(index.matches(text)) == sorted(expected)
        hits += len(expected)
    assert hits > 200


def test_small_sources_reach_their_targets(spark):
    """Forty documents a source, some long: the words taken are within half the longest document of the target."""
    rng = random.Random(3)
    rows = [(i, "abcdef"[i % 6], rng.choice([1, 5, 20, 100])) for i in range(240)]
    got = mixing.repetitions(spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")).collect()
    for source in "abcdef":
        own = [r for r in got if r.source == source]
        assert abs(sum(r.copies * r["size"] for r in own) - own[0].target) <= 50
        assert max(r.copies for r in own) - min(r.copies for r in own) <= 1 and max(r.copies for r in own) <= 2


def test_mixture(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice(["a", "b", "c", "c", "c", None]), " ".join("w" * rng.randint(0, 9))) for i in range(4000)]
    df = spark.createDataFrame(rows, "doc_id bigint, source string, text string").withColumn("rate", F.lit("kept"))
    sized = df.withColumn("size", mixing.word_count(F.col("text")))
    got = mixing.repetitions(sized).groupBy("source").agg(
        F.first("target").alias("target"), F.first("source_size").alias("size"), F.sum(F.col("copies") * F.col("size")).alias("taken")).collect()
    sizes = {r.source: r["size"] for r in got}
    weights, left, target = dict(zip(["a", "b", "c", None], [5, 2, 1, 5])), 1.5 * sum(sizes.values()), {}
    while True:  # give by weight; what is over goes round again
        open_ = {s: w for s, w in weights.items() if s not in target}
        level = (left - sum(target.values())) / sum(open_.values())
        full = {s: 2.0 * sizes[s] for s, w in open_.items() if level * w > 2 * sizes[s]}
        if not full:
            target |= {s: level * w for s, w in open_.items()}
            break
        target |= full
    for r in got:
        assert r.target == pytest.approx(target[r.source]) and r.taken == pytest.approx(r.target, rel=0.002)
    mixed = mixing.mix(df)
    assert mixed.columns == df.columns
    assert mixed.select(F.sum(mixing.word_count(F.col("text")))).first()[0] == sum(r.taken for r in got)
    assert mixing.mix(df.limit(0)).count() == 0
