"""Byte-pair encoding with a tokenization automaton.

The merges of a vocabulary are compiled, one after the other, into a
deterministic automaton whose arcs carry tokens.  It accepts exactly the token
sequences that applying the merges produces, so a word has one path only.

The automaton starts with one state that every single symbol loops on.  The
gadget for a merge ``u v -> t`` then

* adds an arc ``t`` next to every arc ``u`` that ``v`` could follow; it leads to
  where ``v`` led at that moment, and
* cuts the arc ``v`` behind ``u``, since the two can no longer stand side by side.

Where an arc leads depends on its token alone, so a state is kept as the cuts
made behind its token, each with the rank of its merge; an arc inherits what
had been cut before it was added.  The table stays linear in the merges.

Encoding walks the table through a pre-split word, longest arc first, and gives
up a position at most once.  Decoding emits the labels of the arcs.
"""

from __future__ import annotations

import json
import re
import struct
import unicodedata
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.common import carry, column, pieces, schema_text, text_values

#: What separates words for the tokenizer: characters of the Unicode class White_Space.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Words kept with their ids in each Python worker; the store is emptied when full.
WORD_STORE = 200_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in own else chr(next(spare)) for b in range(256)]


class TokenAutomaton:
    """The compiled merges.  Tokens are their ids in the vocabulary.

    ``merges`` are pairs in order of rank; ``end`` is the mark that the last symbol
    of a word carries ("" for none).  Raises ``ValueError`` when two merges make
    the same token, as no arc could then tell which one did.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], end: str = ""):
        self.rank: dict[int, int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.cuts: dict[int, dict[int, int]] = {}
        self.known: dict[tuple[int, int], bool] = {}
        made = {a + b for a, b in merges}
        arcs = {label: t for label, t in vocabulary.items() if label not in made}
        for rank, (a, b) in enumerate(merges):
            u, v, token = arcs.get(a), arcs.get(b), vocabulary[a + b]
            if token in self.rank:
                raise ValueError(f"two merges make the token {a + b!r}")
            if u is None or v is None or not self._open(u, v):
                continue  # the two never meet, so the token is never made
            self.rank[token], self.parts[token] = rank, (u, v)
            self.cuts.setdefault(u, {})[v] = rank
            arcs[a + b] = token
        self.last = {s[: len(s) - len(end)]: t for s, t in arcs.items() if s.endswith(end)}
        inner = {s: t for s, t in arcs.items() if not end or not s.endswith(end)}
        # The beginning of an arc's label that is no label itself leads on, but has no token.
        self.inner = dict.fromkeys((s[:k] for s in [*inner, *self.last] for k in range(1, len(s) + 1)), -1) | inner

    def _open(self, token: int, following: int) -> bool:
        """Is there an arc ``following`` where the arc ``token`` leads?"""
        before = float("inf")  # later than any merge so far
        while True:
            cuts, arc, added = self.cuts.get(token), following, before
            while cuts:
                at = cuts.get(arc)
                if at is not None and at < before and at <= added:
                    return False
                if arc not in self.parts:
                    break
                added, arc = self.rank[arc], self.parts[arc][0]
            if token not in self.parts:
                return True
            before, token = self.rank[token], self.parts[token][1]

    def encode(self, word: str) -> list[int]:
        """The tokens of one word, given as symbols."""
        path: list[int] = []
        ends = [0]
        closed: set[int] = set()
        inner, last, known, size = self.inner, self.last, self.known, len(word)
        limit = at = 0  # a limit other than 0: only arcs that end before it are left here
        while at < size:
            arcs, to = [], at + 1
            while (token := inner.get(word[at:to])) is not None and to < size:
                if token >= 0:
                    arcs.append((token, to))
                to += 1
            if to == size and (token := last.get(word[at:])) is not None:
                arcs.append((token, size))
            while arcs:
                token, to = arcs.pop()
                if limit and to >= limit or to in closed:
                    continue
                if not path:
                    break
                pair = (path[-1], token)
                go = known.get(pair)
                if go is None:
                    if len(known) >= WORD_STORE:
                        known.clear()
                    go = known[pair] = self._open(*pair)
                if go:
                    break
            else:  # no arc goes on from here, so no token ends at this place
                if not path:
                    raise ValueError(f"no tokens for {word!r}")
                closed.add(at)
                path.pop()
                limit = ends.pop()
                at = ends[-1]
                continue
            path.append(token)
            ends.append(to)
            at, limit = to, 0
        return path


class WordTokenizer:
    """Encodes texts as a tokenizer definition file says, and decodes ids.

    Reads definitions whose texts are put into NFC and lower case and split into
    words, and whose words are byte-level BPE with an end mark.  A special token's
    string in a text is that token.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.end = model.get("end_of_word_suffix") or ""
        self.rules = model["vocab"], merges, self.end
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        top = max([*self.special.values(), *model["vocab"].values()])
        self.labels = np.array([""] * (top + 1), dtype=object)
        for label, token in [*model["vocab"].items(), *self.special.items()]:
            self.labels[token] = label
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        split = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.split = regex.compile(split)
        self.words = _Store(self._word)
        self.chunks = re.compile(f"[^{WHITE_SPACE}]+")
        self.symbols = byte_symbols()
        self.store = _Store(self._chunk)

    @cached_property
    def automaton(self) -> TokenAutomaton:
        """Compiled when the first word is encoded; decoding does without."""
        return TokenAutomaton(*self.rules)

    def _word(self, word: str) -> bytes:
        ids = self.automaton.encode("".join([self.symbols[b] for b in word.encode()]))
        return struct.pack(f"<{len(ids)}I", *ids)

    def _chunk(self, chunk: str) -> bytes:
        """Packed ids of a piece of text without white space."""
        # Each character by itself: no sigma takes its form at the end of a word.
        text = unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
        return b"".join([self.words[word] for word in self.split.findall(text)])

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        parts = self.specials.split(text) if self.specials else [text]
        out = []
        for k, part in enumerate(parts):
            if k % 2:
                out.append(np.array([self.special[part]], "<u4").tobytes())
            else:
                out += map(self.store.__getitem__, self.chunks.findall(part))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The labels of the ids, joined by spaces."""
        return " ".join(self.labels[np.frombuffer(ids, "<u4")].tolist())


class _Store(dict):
    """Results by key, computed when first asked for; emptied when full."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, key):
        if len(self) >= WORD_STORE:
            self.clear()
        value = self[key] = self.compute(key)
        return value


_OPENED: dict[int, WordTokenizer] = {}


def _shared(definition) -> WordTokenizer:
    """The tokenizer of a broadcast definition, compiled once in each Python worker."""
    key = hash(definition.value)
    if key not in _OPENED:
        _OPENED.clear()
        _OPENED[key] = WordTokenizer(definition.value)
    return _OPENED[key]


def _broadcast(spark: SparkSession, tokenizer_file: str):
    """The definition file's text: a vocabulary, whose size has nothing to do with the data."""
    with open(tokenizer_file, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encode(df: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "ids",
           drop_text: bool = True) -> DataFrame:
    """Add ``ids``: the text's token ids, packed as little-endian unsigned 32-bit integers.

    Whole texts are encoded, whatever their length; a null or empty text has no
    tokens.  Other columns and repeated rows are kept; a column named like ``ids``
    is replaced.  ``drop_text`` leaves the text out of the result.
    """
    definition = _broadcast(df.sparkSession, tokenizer_file)
    kept = [c for c in df.columns if c != ids and not (drop_text and c == text)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _shared(definition)
        for batch in pieces(batches):
            packed = [tokenizer.encode(t or "") for t in text_values(batch, text)]
            yield carry(batch, kept, {ids: pa.array(packed, pa.binary())})

    return df.mapInArrow(run, schema_text(df, kept, f"`{ids}` binary"))


def decode(df: DataFrame, tokenizer_file: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add ``decoded``: the labels of the packed ids, joined by spaces (null ids: empty)."""
    definition = _broadcast(df.sparkSession, tokenizer_file)
    kept = [c for c in df.columns if c != decoded]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _shared(definition)
        for batch in pieces(batches):
            texts = [tokenizer.decode(x or b"") for x in column(batch, ids).to_pylist()]
            yield carry(batch, kept, {decoded: pa.array(texts, pa.string())})

    return df.mapInArrow(run, schema_text(df, kept, f"`{decoded}` string"))
