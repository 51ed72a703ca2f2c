"""Vectorised hashes of the words of a text and of runs of words."""

from __future__ import annotations

import numpy as np
import xxhash

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
SEGMENT = 1 << 18
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


def _powers(base: int) -> np.ndarray:
    out = np.full(SEGMENT + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE), _powers(_INVERSE)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    return h * np.uint64(0xCA5A826395121157)


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word in order.  Words are runs of other bytes
    than space and 9 to 13; A-Z count as a-z.

    A word's hash is a difference of prefix sums of its bytes, weighted by
    powers of one odd number, so all words of a segment are hashed at once.
    Segments end between words; a word as long as one is hashed by itself.
    """
    data = text.encode("utf-8", "surrogatepass").lower()
    out, at = [], 0
    while at < len(data):
        end = min(len(data), at + SEGMENT)
        if end - at == SEGMENT:
            gaps = np.flatnonzero(_SPACE[np.frombuffer(data, np.uint8,
                                                       SEGMENT, at)])
            if not len(gaps):
                word = data[at:].split(None, 1)[0]
                out.append(np.array([xxhash.xxh3_64_intdigest(word)],
                                    np.uint64))
                at += len(word)
                continue
            end = at + int(gaps[-1]) + 1
        piece = np.frombuffer(data, np.uint8, end - at, at)
        inside = np.zeros(len(piece) + 2, np.int8)
        inside[1:-1] = ~_SPACE[piece]
        edge = np.diff(inside)
        starts, stops = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum((piece.astype(np.uint64) + np.uint64(1)) * _UP[:len(piece)],
                  out=sums[1:])
        out.append((sums[stops] - sums[starts]) * _DOWN[starts])
        at = end
    return mixed(np.concatenate(out)) if out else np.zeros(0, np.uint64)


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` words, or of all words where fewer."""
    n = min(n, len(words))
    if not n:
        return words
    out = words[:len(words) - n + 1].copy()
    for k in range(1, n):
        out = mixed(out) + words[k:len(words) - n + 1 + k]
    return mixed(out + np.uint64(n))
