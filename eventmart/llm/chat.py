"""Chat formatting on the level of tokens, and reading it back."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmart.llm.byte_pairs import BytePairs, load

# A turn is START role BODY text END.  These strings have ids of their own,
# right after the vocabulary's and the free one behind it.
START, BODY, END = MARKS = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TRAINED = "assistant"


def escaped(text: str) -> str:
    """``text`` with a backslash put into whatever could begin a mark."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescaped(text: str) -> str:
    """The text that ``escaped`` was given."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


@lru_cache(2)
def mark_ids(pairs: BytePairs) -> tuple[int, int, int]:
    """The reserved ids of the marks; a vocabulary is searched once."""
    free = max(pairs.tokens) + 2
    return free, free + 1, free + 2


def format_turns(turns: DataFrame, ranks_path: str) -> DataFrame:
    """conv_id, ``place`` from 0 in its conversation, ``first_token`` (the
    conversation's tokens before), ``ids`` and ``loss`` of every turn.

    A conversation's sequence is that of its turns, ordered by turn, role and
    text, nulls first; it is kept turn by turn, so no conversation has to fit
    in memory.  Role and text are escaped and encoded apart, and the reserved
    ids are put between, so no text can forge a mark.  ``loss`` has a byte per
    token, 1 for those of an assistant's text: the prefix sums of a sequence
    with +1 where such a segment begins and -1 where it ends.

    Null roles and texts are empty ones.  All rows without conv_id form one
    conversation; equal rows are separate turns; other columns are left out.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = turns.select(
        "conv_id", (F.row_number().over(order).cast("long") - 1)
        .alias("place"), "role", "text")
    schema = T.StructType([
        *placed.select("conv_id", "place").schema,
        T.StructField("ids", T.BinaryType()),
        T.StructField("loss", T.BinaryType()),
        T.StructField("n_tokens", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, spaced = load(ranks_path)
        start, body, end = (np.array([i], "<u4").tobytes()
                            for i in mark_ids(pairs))
        for batch in batches:
            ids, masks, sizes = [], [], []
            for role, text in zip(batch.column("role").to_pylist(),
                                  batch.column("text").to_pylist()):
                segments = [start, spaced.encode(escaped(role or "")), body,
                            spaced.encode(escaped(text or "")), end]
                edges = np.cumsum([0, *(len(s) // 4 for s in segments)])
                steps = np.zeros(edges[-1] + 1, np.int8)
                if role == TRAINED:
                    steps[edges[3]] += 1
                    steps[edges[4]] -= 1
                ids.append(b"".join(segments))
                masks.append(np.cumsum(steps[:-1], dtype=np.int8).tobytes())
                sizes.append(int(edges[-1]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("place"),
                 pa.array(ids, pa.binary()), pa.array(masks, pa.binary()),
                 pa.array(sizes, pa.int64())], names=schema.names)

    before = Window.partitionBy("conv_id").orderBy("place")
    return placed.mapInArrow(run, schema).select(
        "conv_id", "place", (F.sum("n_tokens").over(before)
                             - F.col("n_tokens")).alias("first_token"),
        "ids", "loss")


class _Digest:
    """What is read back of one conversation, turn by turn."""

    def __init__(self) -> None:
        self.turns = self.loss_chars = self.chars = 0
        self.said, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, pairs: BytePairs, ids: np.ndarray, loss: np.ndarray) -> None:
        start, body, end = marks = mark_ids(pairs)
        at = np.flatnonzero(ids >= start)
        if ids[at].tolist() != [start, body, end] or at[0] or (
                at[2] != len(ids) - 1):
            raise ValueError("a turn's marks are not where they belong")
        role, text = (pairs.decode(ids[a + 1:b].tolist()).decode()
                      for a, b in zip(at, at[1:]))
        trained = unescaped(pairs.decode(
            ids[loss.astype(bool)].tolist()).decode())
        self.turns += 1
        self.said.update(f"{unescaped(role)}\n{unescaped(text)}\n".encode())
        self.loss.update(trained.encode())
        self.loss_chars += len(trained)
        self.chars += len(role) + len(text) + sum(map(len, MARKS[:len(marks)]))

    def row(self) -> tuple:
        return (self.turns, self.said.hexdigest(), self.loss_chars,
                self.loss.hexdigest(), self.chars)


def read_back(formatted: DataFrame, ranks_path: str) -> DataFrame:
    """A row per conversation of ``format_turns``, from its ids and mask alone:
    conv_id, n_turns, turns_sha256 (of role, line break, text, line break for
    each turn), loss_chars and loss_sha256 (of the text under the mask), and
    formatted_chars.  Turns pass in order, one at a time."""
    schema = T.StructType([
        formatted.schema["conv_id"], T.StructField("n_turns", T.LongType()),
        T.StructField("turns_sha256", T.StringType()),
        T.StructField("loss_chars", T.LongType()),
        T.StructField("loss_sha256", T.StringType()),
        T.StructField("formatted_chars", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, _ = load(ranks_path)
        now, digest = None, None

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * len(schema)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                names=schema.names)

        for batch in batches:
            types = [batch.schema.field("conv_id").type, pa.int64(),
                     pa.string(), pa.int64(), pa.string(), pa.int64()]
            done = []
            for conv, ids, loss in zip(*(batch.column(c) for c in
                                         ("conv_id", "ids", "loss"))):
                conv = conv.as_py()
                if digest is None or conv != now:
                    if digest:
                        done.append((now, *digest.row()))
                    now, digest = conv, _Digest()
                digest.add(pairs, np.frombuffer(ids.as_py(), "<u4"),
                           np.frombuffer(loss.as_py(), np.int8))
            yield packed(done)
        if digest:
            yield packed([(now, *digest.row())])

    return (formatted.repartition("conv_id")
            .sortWithinPartitions("conv_id", "place")
            .select("conv_id", "ids", "loss").mapInArrow(run, schema))
