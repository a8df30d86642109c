"""Five-word shingles of texts, as sets of 64-bit hashes."""

from __future__ import annotations

import hashlib
import re

import numpy as np

WIDTH = 5
#: Odd numbers that tell apart the places of a word in a shingle.
PLACES = np.random.default_rng(8).integers(0, 1 << 62, WIDTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Longer words, in bytes, are hashed one by one.
LONG = 4096
#: The lowest 0 to 8 bytes of a number.
_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
#: Bytes of text whose words are hashed at a time, unless a word is longer.
SEGMENT = 1 << 20
SPACE = re.compile(rb"[ \t-\r]")
_IS_SPACE = np.array([SPACE.match(bytes([b])) is not None for b in range(256)])


def words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of ``text`` starts, and its hash.  ASCII white space divides words."""
    starts, hashes, at = [np.empty(0, np.int64)], [np.empty(0, np.int64)], 0
    while at < len(text):
        space = SPACE.search(text, at + SEGMENT)
        end = space.start() if space else len(text)
        own, h = _segment(text[at:end])
        starts.append(own + at)
        hashes.append(h)
        at = end
    return np.concatenate(starts), np.concatenate(hashes)


def _segment(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    inside = np.zeros(len(text) + 2, np.int8)
    inside[1:-1] = ~_IS_SPACE[np.frombuffer(text, np.uint8)]
    edges = np.diff(inside)
    starts = np.flatnonzero(edges == 1)
    sizes = np.flatnonzero(edges == -1) - starts
    eight = np.ndarray(len(text) + 1, "<u8", text + bytes(8), strides=(1,))  # the eight bytes from each place on
    h = mixed((eight[starts] & _BYTES[np.minimum(sizes, 8)]) + sizes.astype(np.uint64) * PLACES[0])
    at, more = 8, np.flatnonzero((sizes > 8) & (sizes <= LONG))
    while len(more):
        h[more] = mixed(h[more] * PLACES[1] + (eight[starts[more] + at] & _BYTES[np.minimum(sizes[more] - at, 8)]))
        at += 8
        more = more[sizes[more] > at]
    h = h.view(np.int64)
    for k in np.flatnonzero(sizes > LONG).tolist():
        h[k] = int.from_bytes(hashlib.blake2b(text[starts[k]: starts[k] + sizes[k]], digest_size=8).digest(), "little", signed=True)
    return starts, h


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the last steps of SplitMix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingles(text: bytes) -> np.ndarray:
    """The sorted hashes of a text's different shingles.

    Words are divided by ASCII white space after lower-casing A to Z.  Fewer than
    five words make one shingle; without a word there is none.
    """
    h = words(text.lower())[1].view(np.uint64)
    if not len(h):
        return np.empty(0, np.int64)
    n = max(1, len(h) - WIDTH + 1)
    total = np.full(n, min(len(h), WIDTH), np.uint64)
    for k in range(min(len(h), WIDTH)):
        total += h[k: k + n] * PLACES[k]
    return np.unique(mixed(total).view(np.int64))
