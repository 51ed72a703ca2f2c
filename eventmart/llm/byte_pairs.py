"""Byte-level BPE encoding and decoding by dynamic programming on prefixes."""

from __future__ import annotations

import base64
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import regex
from pyspark.sql import DataFrame

# How a text is split before encoding; each match is encoded on its own.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
                 r"| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# What a worker remembers: some 90 MB of token pairs, 140 MB of words.
MOST_PAIRS = 1_000_000
MOST_WORDS = 1_000_000
# Rows that are encoded together.
FEW_ROWS = 500


class BytePairs:
    """The vocabulary of a byte-level BPE, given as the rank of each token.

    ``last_tokens`` has, for every prefix of some bytes, the last token of
    that prefix's encoding.  It is unique, and a token may follow it only if
    the two stay apart when their bytes are encoded together.  So a prefix's
    encoding is read by walking back through the table, bytes are appended
    without touching what is there, and an edit in the middle only renews the
    entries from the edit to where the old ones hold again.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.longest = max(map(len, ranks), default=1)
        self._apart: dict[int, bool] = {}

    def merge(self, data: bytes) -> list[int]:
        """Encode short ``data`` by its definition: join the neighbours of the
        lowest rank, the leftmost first, as long as any can be joined."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            joined = [self.ranks.get(a + b) for a, b in zip(parts, parts[1:])]
            known = [r for r in joined if r is not None]
            if not known:
                break
            i = joined.index(min(known))
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]

    def _may_follow(self, last: int, token: int) -> bool:
        """Whether ``token`` stays apart from ``last`` before it; a last token
        of -1 stands for the beginning."""
        alone = [token] if last < 0 else [last, token]
        return self.merge(b"".join(map(self.tokens.__getitem__,
                                       alone))) == alone

    def _fits(self, last: int, token: int) -> bool:
        """``_may_follow``, remembered for the next time."""
        if len(self._apart) >= MOST_PAIRS:
            self._apart.clear()
        fits = self._apart[last << 24 | token] = self._may_follow(last, token)
        return fits

    def _extend(self, lasts: list[int], data: bytes, stop: int) -> None:
        """Continue the table ``lasts`` of ``data`` to its byte ``stop``."""
        # One loop without calls, as it runs for every byte of a new word.
        rank, apart, longest = self.ranks.get, self._apart.get, self.longest
        for end in range(len(lasts) + 1, stop + 1):
            # Exactly one token fits, and mostly a short one.
            for start in range(end - 1, max(-1, end - longest - 1), -1):
                token = rank(data[start:end])
                if token is None:
                    continue
                last = lasts[start - 1] if start else -1
                fits = apart(last << 24 | token)
                if fits or fits is None and self._fits(last, token):
                    lasts.append(token)
                    break
            else:
                raise ValueError("the vocabulary lacks a byte of the text")

    def last_tokens(self, data: bytes, known: list[int] = ()) -> list[int]:
        """The table for ``data``; ``known``: that of a prefix of it."""
        lasts = list(known)
        self._extend(lasts, data, len(data))
        return lasts

    def edited(self, old: bytes, lasts: list[int], start: int, stop: int,
               new: bytes) -> tuple[bytes, list[int]]:
        """Bytes and table after ``old[start:stop]`` became ``new``."""
        data = old[:start] + new + old[stop:]
        out, shift, same = lasts[:start], len(data) - len(old), 0
        for end in range(start + 1, len(data) + 1):
            self._extend(out, data, end)
            was = end - shift
            same = (same + 1 if was > stop and lasts[was - 1] == out[-1]
                    else 0)
            if same >= self.longest:  # no later entry looks further back
                return data, out + lasts[was:]
        return data, out

    def read_back(self, lasts: list[int]) -> list[int]:
        """The encoding that a table of last tokens stands for."""
        ids, end = [], len(lasts)
        while end:
            ids.append(lasts[end - 1])
            end -= len(self.tokens[ids[-1]])
        return ids[::-1]

    def encode_piece(self, data: bytes) -> list[int]:
        """The ids of one match of the split pattern."""
        whole = self.ranks.get(data)
        return ([whole] if whole is not None
                else self.read_back(self.last_tokens(data)))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class _Mixed(Exception):
    """White space of more than one character, or at an end of the text."""


class SpacedText(dict):
    """Encodes texts and remembers the ids of what stands between spaces.

    A single space or line break between two other characters is always where
    one match of the split pattern ends or begins, and so is the place between
    a letter and a last full stop or comma.  What lies between is encoded apart;
    words come again and again.  A text with any other
    white space is encoded as a whole.  Ids are little-endian unsigned 32-bit.
    """

    def __init__(self, encode: Callable[[str], list[int]],
                 most: int = MOST_WORDS):
        super().__init__()
        self._encode, self._most = encode, most
        self._start = len(encode("\n")) * 4
        self._ends = {mark: self.ids(mark) for mark in ".,"}

    def ids(self, text: str) -> bytes:
        ids = self._encode(text)
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, stretch: str) -> bytes:
        broken = stretch[:1] == "\n"
        body = stretch[broken:]
        if not body or body[0].isspace() or body[-1].isspace():
            raise _Mixed
        if body[-1] in ".," and body[-2:-1].isalpha():
            found = self[stretch[:-1]] + self._ends[body[-1]]
        else:
            found = self.ids(stretch if broken else " " + stretch)
        if len(stretch) <= 64:
            if len(self) >= self._most:
                self.clear()
            self[stretch] = found
        return found

    def encode(self, text: str) -> bytes:
        """The ids of the whole text; none for an empty one."""
        if not text:
            return b""
        stretches = ("\n" + text).replace("\n", " \n").split(" ")
        try:
            return b"".join(map(self.__getitem__,
                                stretches[1:]))[self._start:]
        except _Mixed:
            return self.ids(text)


def read_bytes(path: str) -> bytes:
    """A small file's content, by a local path or a file system's URI."""
    if "://" not in path:
        with open(path, "rb") as f:
            return f.read()
    fs, inner = pafs.FileSystem.from_uri(path)
    with fs.open_input_stream(inner) as f:
        return f.read()


@lru_cache(2)
def load(ranks_path: str) -> tuple[BytePairs, SpacedText]:
    """Vocabulary and encoder of a file with a base64 token and its rank in
    each line; a worker process reads it once."""
    lines = read_bytes(ranks_path).splitlines()
    pairs = BytePairs({base64.b64decode(t): int(r)
                       for t, r in map(bytes.split, filter(None, lines))})
    split = regex.compile(SPLIT_PATTERN.replace(r"[^\s", r"[^\p{White_Space}")
                          .replace(r"\s", r"\p{White_Space}")
                          .replace(r"\S", r"\P{White_Space}"))

    def encode(text: str) -> list[int]:
        return list(chain.from_iterable(
            pairs.encode_piece(p.encode()) for p in split.findall(text)))

    return pairs, SpacedText(encode)


def encode_batches(batches: Iterator[pa.RecordBatch], ranks_path: str,
                   column: str = "text") -> Iterator[pa.RecordBatch]:
    """``batches`` with ``ids``, a few rows at a time."""
    _, spaced = load(ranks_path)
    for batch in batches:
        for start in range(0, batch.num_rows, FEW_ROWS):
            part = batch.slice(start, FEW_ROWS)
            ids = [spaced.encode(t.as_py() or "") for t in part.column(column)]
            yield part.append_column("ids", pa.array(ids, pa.binary()))


def encode_texts(docs: DataFrame, ranks_path: str,
                 column: str = "text") -> DataFrame:
    """``docs`` with ``ids``: the token ids of the whole text, as
    little-endian unsigned 32-bit numbers.

    Null and empty texts have no ids, an empty table stays empty, and a column
    named ids is replaced.  Tasks hold one batch of rows, so memory follows the
    longest text.
    """
    kept = docs.drop("ids")
    schema = kept.withColumn("ids", kept[column].cast("binary")).schema
    return kept.mapInArrow(
        lambda batches: encode_batches(batches, ranks_path, column), schema)


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` with ``decoded``: the bytes that ``ids`` stand for."""
    kept = encoded.drop("decoded")
    schema = kept.withColumn("decoded", kept["ids"]).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, _ = load(ranks_path)
        for batch in batches:
            out = [pairs.decode(np.frombuffer(i.as_py() or b"", "<u4").tolist())
                   for i in batch.column("ids")]
            yield batch.append_column("decoded", pa.array(out, pa.binary()))

    return kept.mapInArrow(run, schema)
