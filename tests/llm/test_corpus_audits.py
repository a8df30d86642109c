"""Aligned tokens, differences between sources and repeated passages against brute force, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyhouse.llm import alignment, jobs, passage_dedup, source_divergence

#: Letters, control strings, characters of several bytes and ones that the vocabularies have no token for.
ODD_TEXTS = [None, "", " ", "a▁b", "Hé 你𓀀𓀀x ½ \x00 <|endoftext|> </s> Σ", "日本語のテキスト、漢字🙂🙃  zwei\n\n\tdrei", "é" * 3000,
             "   lead  trail   ", "́", "𓀀", "the cat and the dog", "the cat and the dog"]


def tokenizer_files() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def aligned_by_bytes(texts: list[str | None]) -> list[tuple]:
    """What the job returns for each text, from the byte at which every token ends."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    first, second = Tokenizer.from_file(tokenizer_files()[0]), SentencePieceProcessor(model_file=tokenizer_files()[1])
    first.encode_special_tokens = True
    symbols = {s: b for b, s in enumerate(alignment.byte_symbols())}
    known, linked = [], Counter()
    for text in texts:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        parts = ([bytes([symbols[c] for c in first.id_to_token(i)]) for i in a],
                 [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [second.id_to_piece(i)]])
        if any(b"".join(p) != f" {text}".encode() for p in parts) or not text:
            a, b, parts = [], [], ([], [])
        ends = [dict(zip(np.cumsum([len(x) for x in p]).tolist(), range(len(p)))) for p in parts]
        groups, links, i, j = [], [], 0, 0
        for end in sorted(ends[0].keys() & ends[1].keys()):
            u, v = ends[0][end] + 1, ends[1][end] + 1
            groups.append(",".join(map(str, a[i:u])) + "|" + ",".join(map(str, b[j:v])))
            links.append((a[u - 1], b[v - 1]))
            i, j = u, v
        linked.update(links)
        known.append((len(a), len(b), groups, links))
    best = defaultdict(int)
    for (_, b), n in linked.items():
        best[b] = max(best[b], n)
    return [(a, b, len(groups), len(links), sum(linked[x] == best[x[1]] for x in links), sum(linked[x] for x in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for a, b, groups, links in known]


def test_aligned_tokens(spark):
    rng = random.Random(11)
    texts = ODD_TEXTS + ["".join(rng.choice("aé你𓀀🙂▁ \n.½́ß") for _ in range(rng.randint(1, 9))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = sorted(map(tuple, jobs.aligned_rows(docs, *tokenizer_files()).collect()))
    assert got == [(i, *row) for i, row in enumerate(aligned_by_bytes(texts))]
    assert jobs.aligned_rows(docs.limit(0), *tokenizer_files()).count() == 0


def differences(rows: list[tuple], least: int, top: int) -> list[tuple]:
    """The audit's rows, each term of each source weighed for itself."""
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    documents, counts, out = defaultdict(Counter), defaultdict(Counter), []
    for lang, source, text in rows:
        words = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(low))
        documents[lang or ""].update(set(words))
        counts[lang or "", source or ""].update(words)
    for lang in {lang for lang, _ in counts}:
        kept = [t for t, n in documents[lang].items() if n >= least]
        own = {source: c for (of, source), c in counts.items() if of == lang}
        weigh = lambda c: {t: 1 + 10**9 * (c[t] + 5) // (sum(c[u] for u in kept) + 5 * len(kept)) for t in kept}
        whole, weights = weigh(sum(own.values(), Counter())), {source: weigh(c) for source, c in own.items()}
        for source, p in weights.items():
            pairs = [(sum(abs(p[t] - q[t]) for t in kept), other) for other, q in weights.items() if other != source]
            terms = [(p[t] - whole[t], t) for t in kept if own[source][t] and p[t] > whole[t]]
            for part, found, most in (("pair", pairs, len(pairs)), ("term", terms, top)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                out += [(lang, source, part, item, value, k + 1) for k, (value, item) in enumerate(found[:most])]
    return sorted(out)


def test_source_divergence(spark):
    rng = random.Random(12)
    words = ["Ana", "ana", "belo", "ciru", "ñandú", "x1y", "Éa", "·", "zeta-eta"]
    rows = [(rng.choice(["a", "b", None]), rng.choice(["s", "t", "ü", None]), " ".join(rng.choices(words, range(1, 10), k=rng.randint(0, 9)))) for _ in range(300)]
    rows += [("a", "s", "ana " * 50)] * 40 + [("a", "t", "ana " * 50)] * 3 + [("c", "only", None), ("b", "silent", "12 34")]
    df = spark.createDataFrame(rows, "lang string, source string, text string")
    got = source_divergence.source_divergence(df, least=20, top=3)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == differences(rows, 20, 3)
    assert source_divergence.source_divergence(df.limit(0)).count() == 0


def without_repeats(texts: list[bytes]) -> list[tuple[int, int, bytes]]:
    """Removed bytes, removed runs and what remains, with a set of all strings so far."""
    seen, out, length = set(), [], passage_dedup.LENGTH
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if text[i: i + length] in seen:
                gone[i: i + length] = b"\1" * length
            seen.add(text[i: i + length])
        runs = len(re.findall(b"\1+", bytes(gone)))
        out.append((sum(gone), runs, bytes(b for b, g in zip(text, gone) if not g)))
    return out


@pytest.mark.parametrize("many, piece", [(5000, 1 << 20), (3, 700)])
def test_repeated_passages(spark, monkeypatch, many, piece):
    """Also with anchors that count as frequent early, and with texts hashed in small pieces."""
    monkeypatch.setattr(passage_dedup, "MANY", many)
    monkeypatch.setattr(passage_dedup, "PIECE", piece)
    rng = random.Random(13)
    some = lambda n: "".join(rng.choices("abcdefghij é", k=n))
    passages = [some(n) for n in (98, 99, 100, 101, 180, 400)]
    texts = [some(rng.randint(0, 60)) + rng.choice(passages)[rng.randint(0, 5):] + some(rng.randint(0, 60)) for _ in range(150)]
    texts += [None, "", "x" * 3000, "ab" * 400, some(37) * 20, texts[0], some(3000), texts[5] + texts[6], "y" * 99, "x" * 120]
    rows = [(i, t, i) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, row int").repartition(5)  # ``row`` is a name that the operator uses
    got = sorted((r.doc_id, r.n_removed, r.n_spans, bytes(r.kept)) for r in passage_dedup.drop_repeats(df).collect())
    assert got == [(i, *x) for i, x in enumerate(without_repeats([(t or "").encode() for t in texts]))]


def test_repeated_passages_of_rows_without_distinct_keys(spark):
    text = "".join(random.Random(1).choices("abcdefgh", k=150))
    rows = [("b", text + "1"), ("b", text), (None, text), ("a", None), ("a", text)]
    got = passage_dedup.drop_repeats(spark.createDataFrame(rows, "name string, text string"), "name").collect()
    assert sorted((r.name or "", r.n_bytes, r.n_removed) for r in got) == [("", 150, 150), ("a", 0, 0), ("a", 150, 0), ("b", 150, 150), ("b", 151, 150)]
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert passage_dedup.drop_repeats(empty).count() == 0
