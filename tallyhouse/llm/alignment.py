"""Aligning the tokens that two tokenizers make of the same texts.

One is a byte-level tokenizer of the tokenizers library, the other a sentencepiece model with
byte fallback.  Both tell for each token which characters it covers.  Places where both end a
token with a character are cuts already.  Other tokens end inside a character: parts of a
multibyte one, and bytes that sentencepiece has no piece for.  Only these are placed by
their decoded bytes.

The tokens between two cuts form a group, and the last token of each side in it are linked,
as they end together.  One of two linked tokens ends with the other's bytes, so a
token has only a few possible partners, and a table of all linked pairs is bounded by the two
vocabularies, whatever the texts.

A text's first word counts as preceded by a space, as sentencepiece adds one.  No token of
either side goes on behind a word into a space, so words are aligned by themselves, many at a time,
and common ones only once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.bpe import byte_symbols
from tallyhouse.llm.common import carry, column, pieces, schema_text, text_values

#: What sentencepiece writes for a space.
SPACE = "▁"
#: Texts whose tokens are held at a time.
ROWS = 250
#: Characters of the words whose alignment each Python worker keeps; the store is emptied when full.
WORD_STORE = 1_500_000
#: Words that are given to the tokenizers at a time.
TOGETHER = 1000
#: Where a single space divides two words.
BETWEEN_WORDS = re.compile(r"(?<=\S)(?= \S)")


@dataclass(slots=True, eq=False)
class Aligned:
    """The numbers of tokens, the groups as text (``a1,a2|b1;a3|b2,b3``), and the packed linked pairs."""
    n_a: int
    n_b: int
    groups: str
    links: bytes


NOTHING = Aligned(0, 0, "", b"")


def _numbers(marks: str, n: int) -> list[np.ndarray]:
    """For each mark, all numbers below ``n`` as text with the mark behind."""
    return [np.array([f"{i}{mark}" for i in range(n)], dtype=object) for mark in marks]


class TokenizerPair:
    """Both tokenizers, opened from their files."""

    def __init__(self, byte_level: str, pieces_model: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
        self.first = Tokenizer.from_file(byte_level)
        self.first.encode_special_tokens = True  # their strings in a text are ordinary text
        self.second = SentencePieceProcessor(model_file=pieces_model)
        symbols = {s: b for b, s in enumerate(byte_symbols())}
        self.bytes_a = [bytes([symbols[c] for c in self.first.id_to_token(i)]) if all(c in symbols for c in self.first.id_to_token(i)) else b""
                        for i in range(self.first.get_vocab_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace(SPACE, " ").encode()
                        for i in range(self.second.get_piece_size()) for p in [self.second.id_to_piece(i)]]
        self.sizes = [np.array([len(x) for x in known]) for known in (self.bytes_a, self.bytes_b)]
        self.texts = _numbers(",|", len(self.bytes_a)), _numbers(",;", len(self.bytes_b))
        self.divided = not any(SPACE in self.second.id_to_piece(i).lstrip(SPACE) for i in range(len(self.bytes_b)))
        self.known: dict[str, Aligned | None] = {}
        self.held = 0

    def align(self, texts: list[str | None]) -> list[Aligned]:
        """Nothing for empty texts and for those whose tokens don't hold exactly their bytes on both sides."""
        split = [(BETWEEN_WORDS.split(f" {t}") if self.divided else [f" {t}"]) if t else [] for t in texts]
        if self.held > WORD_STORE:
            self.known.clear()
            self.held = 0
        new = {w for words in split for w in words}.difference(self.known)
        alone = [w for w in new if not self.divided or w[-1].isspace()]
        plain = [w for w in new.difference(alone) if w.isascii()]
        others = list(new.difference(alone, plain))
        for words in ([w] for w in alone), batched(plain, TOGETHER), batched(others, TOGETHER):
            for some in words:
                self.known.update(zip(some, self._align(some)))
        self.held += sum(map(len, new))
        return [self._joined([self.known[w] for w in words]) for words in split]

    @staticmethod
    def _joined(parts: list[Aligned | None]) -> Aligned:
        if None in parts:
            return NOTHING
        return Aligned(sum([p.n_a for p in parts]), sum([p.n_b for p in parts]), ";".join([p.groups for p in parts]), b"".join([p.links for p in parts]))

    def _align(self, words: Sequence[str]) -> list[Aligned | None]:
        """Each word's own tokens; words begin with a space.  None for those whose bytes they don't hold."""
        if not words:
            return []
        text = "".join(words)
        plain = text.isascii()  # a character is a byte, so the tokens' lengths are their spans
        own = self.first.encode(text, add_special_tokens=False)
        other = {"ids": self.second.encode(text[1:])} if plain else self.second.encode(text[1:], return_type="offset_mapping")
        expected = text.encode()
        if b"".join([self.bytes_a[i] for i in own.ids]) != expected or b"".join([self.bytes_b[i] for i in other["ids"]]) != expected:
            half = len(words) // 2
            return self._align(words[:half]) + self._align(words[half:]) if half else [None]
        a, b = np.array(own.ids), np.array(other["ids"])
        bytes_a, bytes_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        if plain:
            _, ends_a, ends_b = np.intersect1d(bytes_a, bytes_b, assume_unique=True, return_indices=True)
        else:
            ends_a, ends_b = _cuts(np.array(own.offsets), np.array(other["offsets"]) + 1, bytes_a, bytes_b)
        links = a[ends_a].astype(np.int64) * len(self.bytes_b) + b[ends_b]
        tokens = self._tokens(a, b, ends_a, ends_b)
        # Both sides end a token with each word: which group is it?
        last = np.searchsorted(bytes_a[ends_a], np.cumsum([len(w.encode()) for w in words]))
        out, i, j, k = [], 0, 0, 0
        for group, u, v in zip((last + 1).tolist(), (ends_a[last] + 1).tolist(), (ends_b[last] + 1).tolist()):
            out.append(Aligned(u - i, v - j, "".join(tokens[i + j: u + v])[:-1], links[k:group].tobytes()))
            i, j, k = u, v, group
        return out

    def _tokens(self, a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> list[str]:
        """The tokens as text, group by group, given the places of each group's last ones."""
        out = np.empty(len(a) + len(b), object)
        for own, ends, others, numbers in ((a, ends_a, np.append(0, ends_b + 1), self.texts[0]), (b, ends_b, ends_a + 1, self.texts[1])):
            text = numbers[0][own]
            text[ends] = numbers[1][own[ends]]
            out[np.arange(len(own)) + np.repeat(others[:len(ends)], np.diff(ends, prepend=-1))] = text
        return out.tolist()


def _cuts(spans_a: np.ndarray, spans_b: np.ndarray, bytes_a: np.ndarray, bytes_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which tokens end together, given the characters that each covers and the byte at which it ends."""
    spans_b[0, 0] = 0  # the added space
    # A token ends with a character if the next one begins there; of a character's fallback bytes, the last one covers it.
    whole_a = np.append(spans_a[1:, 0] >= spans_a[:-1, 1], True)
    whole_b = spans_b[:, 1] > spans_b[:, 0]
    found = []
    for ends_a, ends_b, of_a, of_b in ((spans_a[:, 1], spans_b[:, 1], whole_a, whole_b), (bytes_a, bytes_b, ~whole_a, ~whole_b)):
        a, b = np.flatnonzero(of_a), np.flatnonzero(of_b)
        _, i, j = np.intersect1d(ends_a[a], ends_b[b], assume_unique=True, return_indices=True)
        found.append((a[i], b[j]))
    return tuple(np.sort(np.concatenate(x)) for x in zip(*found))


@lru_cache(maxsize=1)
def _opened(byte_level: str, pieces_model: str) -> TokenizerPair:
    """Opened once in each Python worker."""
    return TokenizerPair(byte_level, pieces_model)


def align(df: DataFrame, byte_level: str, pieces_model: str, text: str = "text") -> DataFrame:
    """Replace ``text`` by n_a, n_b, groups (as text) and links, the linked pairs of token ids in order.

    A pair is ``a * B + b``, where B is the number of sentencepiece's tokens.  Null and empty texts,
    and those whose tokens don't hold exactly their bytes, have no tokens, groups ('') or links.
    Other columns and repeated rows stay; those named like new ones are replaced.  Both files must
    be readable on every executor.
    """
    new = ["n_a", "n_b", "groups", "links"]
    kept = [c for c in df.columns if c not in (text, *new)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _opened(byte_level, pieces_model)
        for batch in pieces(batches, ROWS):
            found = pair.align(text_values(batch, text))
            ends = np.cumsum([0, *(len(x.links) // 8 for x in found)])
            links = np.frombuffer(b"".join([x.links for x in found]), np.int64)
            yield carry(batch, kept, {"n_a": pa.array([x.n_a for x in found], pa.int64()), "n_b": pa.array([x.n_b for x in found], pa.int64()),
                                      "groups": pa.array([x.groups for x in found], pa.string()),
                                      "links": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(links))})

    return df.mapInArrow(run, schema_text(df, kept, "n_a bigint", "n_b bigint", "groups string", "links array<bigint>"))


def link_support(aligned: DataFrame, pieces_model: str) -> DataFrame:
    """Replace ``links`` by n_links, count_sum and n_best: how common each text's links are in all of ``aligned``.

    A link's count is how often its pair is linked in the whole table.  ``count_sum`` adds these up,
    and ``n_best`` is the number of links with no more common partner for their sentencepiece token.
    ``aligned`` is read twice, so pass a written table.
    """
    from sentencepiece import SentencePieceProcessor
    size = SentencePieceProcessor(model_file=pieces_model).get_piece_size()
    # At most one row for each end that a token of one side shares with a token of the other.
    table = aligned.select(F.explode("links").alias("pair")).groupBy("pair").count().toArrow()
    pairs, counts = (table[c].to_numpy() for c in ("pair", "count"))
    order = np.argsort(pairs)
    pairs, counts = pairs[order], counts[order]
    most = np.zeros(size, np.int64)
    np.maximum.at(most, pairs % size, counts)
    shared = aligned.sparkSession.sparkContext.broadcast((pairs, counts, counts == most[pairs % size]))
    kept = [c for c in aligned.columns if c not in ("links", "n_links", "count_sum", "n_best")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, often, best = shared.value
        for batch in pieces(batches):
            links = column(batch, "links")
            ends = links.offsets.to_numpy()
            at = np.searchsorted(known, links.flatten().to_numpy())
            sums = [np.append(0, np.cumsum(x[at]))[ends - ends[0]] for x in (often, best)]
            new = [np.diff(x).astype(np.int64) for x in (ends, *sums)]
            yield carry(batch, kept, dict(zip(("n_links", "count_sum", "n_best"), map(pa.array, new))))

    return aligned.mapInArrow(run, schema_text(aligned, kept, "n_links bigint", "count_sum bigint", "n_best bigint"))
