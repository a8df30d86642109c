"""Finding licence notices by a positional index of rare words.

Notices are templates: passages of licences.  Their words' document frequencies are
counted over all texts, and each template is indexed under its rarest words, with
their places in it.  A text's licence words are looked up there from the rarest on,
and the places found are intersected: only where several rare words agree on the
word at which a template would start are all its words compared, and its mandatory
phrase must stand there.

Words are runs of ASCII letters and digits and of any other characters beyond
ASCII, after lower-casing A to Z only.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.common import carry, schema_text, text_bytes

WORD_BYTES = bytes(b if chr(b) in "0123456789abcdefghijklmnopqrstuvwxyz" or b > 127 else 32 for b in range(256))
MATCHES = "array<struct<label:string,start:bigint,share:double>>"


@dataclass(frozen=True)
class Notice:
    """A notice: ``phrase`` must stand in it as it is, and ``share`` of its words at their places."""
    label: str
    text: str
    phrase: str
    share: float = 0.6


#: Phrases that count wherever their words stand one after the other.
PHRASES = (Notice("cc-by", "cc by", "cc by", 1.0),
           Notice("gpl", "general public license", "general public license", 1.0),
           Notice("reserved", "all rights reserved", "all rights reserved", 1.0))
#: Passages of licences that allow for other wording around their mandatory phrase.
NOTICES = (
    Notice("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2"),
    Notice("apache-2.0", "you may not use this file except in compliance with the license you may obtain a copy of the license at",
           "except in compliance with the license"),
    Notice("apache-2.0", "unless required by applicable law or agreed to in writing software distributed under the license is "
           "distributed on an as is basis without warranties or conditions of any kind either express or implied",
           "distributed on an as is basis"),
    Notice("boost", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and "
           "accompanying documentation covered by this license", "any person or organization obtaining a copy"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           "redistribution and use in source and binary forms"),
    Notice("bsd", "redistributions of source code must retain the above copyright notice this list of conditions and the following "
           "disclaimer", "redistributions of source code must retain"),
    Notice("bsd", "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following "
           "disclaimer in the documentation and or other materials provided with the distribution",
           "redistributions in binary form must reproduce"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Notice("gpl-3.0", "licensed under the gnu general public license version 3", "general public license version 3"),
    Notice("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
           "license as published by the free software foundation", "gnu general public license as published"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
           "for any purpose with or without fee is hereby granted"),
    Notice("lgpl", "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general "
           "public license as published by the free software foundation", "gnu lesser general public license"),
    Notice("mit", "released under the mit license", "mit license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
           "permission is hereby granted free of charge"),
    Notice("mit", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the "
           "software", "this permission notice shall be included in all copies"),
    Notice("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    Notice("zlib", "this software is provided as is without any express or implied warranty in no event will the authors be held liable "
           "for any damages arising from the use of this software", "in no event will the authors be held liable"))
#: Rare words that must agree on a template's start before it is compared.
VOTES = 3


def words(text: bytes) -> list[bytes]:
    return text.lower().translate(WORD_BYTES).split()


class NoticeIndex:
    """Places of each notice's rarest words, by word, from the rarest on.

    With ``share`` of n words in place, at most n - share * n are missing.  So of the
    rarest words beyond that number by ``VOTES``, that many stand in place, and the
    first of them is among those beyond it by one.  Only these open a start; the more
    common ones are met later and count only for starts that are open.
    """

    def __init__(self, notices: tuple[Notice, ...], idf: dict[bytes, float]):
        self.notices = []
        places: dict[bytes, list[tuple[int, int, bool]]] = {}
        for k, notice in enumerate(notices):
            text = words(notice.text.encode())
            needed = math.ceil(notice.share * len(text))
            missing, votes = len(text) - needed, min(VOTES, needed)
            self.notices.append((notice, text, words(notice.phrase.encode()), votes))
            rarest = sorted(range(len(text)), key=lambda i: (-idf.get(text[i], 0.0), text[i], i))
            for nth, i in enumerate(rarest[: missing + votes]):
                places.setdefault(text[i], []).append((k, i, nth <= missing))
        self.places = {w: places[w] for w in sorted(places, key=lambda w: (-idf.get(w, 0.0), w))}

    def starts(self, text: list[bytes]) -> list[tuple[int, int]]:
        """(notice, start) wherever enough of the notice's rare words stand in their places."""
        found: dict[bytes, list[int]] = {}
        for at, w in enumerate(text):
            if w in self.places:
                found.setdefault(w, []).append(at)
        agree: dict[tuple[int, int], int] = {}
        for w in filter(found.__contains__, self.places):
            for k, i, opens in self.places[w]:
                for at in found[w]:
                    if opens or (k, at - i) in agree:
                        agree[k, at - i] = agree.get((k, at - i), 0) + 1
        return [start for start, n in agree.items() if n >= self.notices[start[0]][3]]

    def matches(self, text: list[bytes]) -> list[tuple[str, int, float]]:
        """(label, word at which the notice starts, share of its words in place), by place."""
        found = []
        for k, start in self.starts(text):
            notice, own, phrase, _ = self.notices[k]
            there = text[max(start, 0): start + len(own)]
            share = sum(a == b for a, b in zip(own[max(-start, 0):], there)) / len(own)
            if share >= notice.share and any(there[i: i + len(phrase)] == phrase for i in range(len(there))):
                found.append((notice.label, max(start, 0), share))
        return sorted(found, key=lambda m: (m[1], m[0]))


def notice_idf(df: DataFrame, notices: tuple[Notice, ...], text: str = "text") -> dict[bytes, float]:
    """Inverse document frequency of the notices' words over all texts."""
    vocabulary = {w for n in notices for w in words(n.text.encode())}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for t in text_bytes(batch, text):
                seen[None] += 1
                seen.update(vocabulary.intersection(words(t)))
        yield pa.RecordBatch.from_arrays([pa.array([*seen], pa.binary()), pa.array([*seen.values()], pa.int64())],
                                         names=["word", "n"])

    # One row for each word of the notices, and one with the number of texts.
    counts = {r.word and bytes(r.word): r.n for r in
              df.select(text).mapInArrow(run, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n")).collect()}
    return {w: math.log((1 + counts.get(None, 0)) / (1 + counts.get(w, 0))) for w in vocabulary}


def scan(df: DataFrame, text: str = "text", notices: tuple[Notice, ...] = NOTICES,
         phrases: tuple[Notice, ...] = PHRASES) -> DataFrame:
    """Replace ``text`` by n_words, phrase_matches and notice_matches (label, start, share).

    All places are given, in order.  A null or empty text has no words and no matches;
    other columns and repeated rows stay as they are.
    """
    idf = notice_idf(df, phrases + notices, text)
    new = ["n_words", "phrase_matches", "notice_matches"]
    kept = [c for c in df.columns if c not in (text, *new)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        exact, loose = NoticeIndex(phrases, idf), NoticeIndex(notices, idf)
        kind = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("share", pa.float64())]))
        as_rows = lambda found: [dict(zip(("label", "start", "share"), m)) for m in found]
        for batch in batches:
            n, a, b = [], [], []
            for t in text_bytes(batch, text):
                own = words(t)
                n.append(len(own))
                a.append(as_rows(exact.matches(own)))
                b.append(as_rows(loose.matches(own)))
            yield carry(batch, kept, dict(zip(new, (pa.array(n, pa.int64()), pa.array(a, kind), pa.array(b, kind)))))

    return df.mapInArrow(run, schema_text(df, kept, "n_words bigint", f"phrase_matches {MATCHES}", f"notice_matches {MATCHES}"))
