"""Which tokens of two vocabularies stand for the same bytes of a text.

Vocabulary A is a byte-level one for the tokenizers library, B a sentencepiece
model.  Where a token of each ends at the same byte, a text is cut; tokens in
the same stretch between two cuts are linked.  How many documents link two ids
tells which token of one vocabulary replaces which of the other.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from eventmart.llm.byte_pairs import SPLIT_PATTERN, read_bytes
from eventmart.llm.packing import byte_letters
from eventmart.llm.rows import stored

#: Texts are aligned together up to this many bytes, or one by one above it.
CHUNK_BYTES = 2 << 20
#: Links in a group from which on its ids are counted before they are paired.
LARGE_GROUP = 1000
SPACE = "▁"
MARKS = (",", "|", ";")
_COUNTS = ("n_a", "n_b", "n_groups", "n_links")


@dataclass
class Vocabulary:
    """How to encode pieces of a text, and the bytes of each id.  ``apart``:
    whether no token reaches over a single space or line break."""

    encode: Callable[[list[str]], list[list[int]]]
    tokens: pa.BinaryArray
    apart: bool = True


@lru_cache(2)
def byte_level(path: str) -> Vocabulary:
    """The vocabulary of a byte-level BPE file whose ids follow its merges."""
    model = json.loads(read_bytes(path))["model"]
    known, letters = model["vocab"], byte_letters()
    merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "")
              for m in model["merges"]]
    order = [known[m] for m in merged]
    if order != sorted(order):
        raise ValueError(f"the ids in {path} are not in the order of merges")
    bytes_of = {letter: b for b, letter in letters.items()}
    ranks = {bytes(map(bytes_of.__getitem__, m)): known[m]
             for m in (*letters.values(), *merged)}
    tokens = [b""] * (max(known.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    encoding = tiktoken.Encoding("a", pat_str=SPLIT_PATTERN,
                                 mergeable_ranks=ranks, special_tokens={})
    return Vocabulary(lambda pieces: [*map(encoding.encode_ordinary, pieces)],
                      pa.array(tokens, pa.binary()))


@lru_cache(2)
def sentence_pieces(path: str) -> Vocabulary:
    """The vocabulary of a sentencepiece model, which itself puts a space
    before a text."""
    model = SentencePieceProcessor(model_proto=read_bytes(path))
    names = [*map(model.id_to_piece, range(model.get_piece_size()))]
    tokens = [bytes([int(p[3:5], 16)]) if model.is_byte(i)
              else p.replace(SPACE, " ").encode() for i, p in enumerate(names)]

    def encode(pieces: list[str]) -> list[list[int]]:
        # Before a line break, the model's space is a token of its own.
        spaced = [p[0] == " " for p in pieces]
        found = model.encode([p[s:] for p, s in zip(pieces, spaced)],
                             num_threads=1)
        return [ids if s else ids[1:] for ids, s in zip(found, spaced)]

    return Vocabulary(encode, pa.array(tokens, pa.binary()), not any(
        SPACE in p.lstrip(SPACE) or "\n" in p for p in names))


def pieces_of(text: str) -> list[str]:
    """A space and ``text``, cut before each single space and line break that
    stands between other characters."""
    if "\0" not in text and " ".join(text.split()) == text.replace("\n", " "):
        return f" {text}".replace(" ", "\0 ").replace("\n", "\0\n").split(
            "\0")[1:]
    return re.split(r"(?<=\S)(?=[ \n]\S)", " " + text)


@lru_cache(1)
def decimals(size: int) -> pa.BinaryArray:
    """Every id below ``size`` in decimal, before each of ``MARKS``."""
    return pa.array([f"{i}{mark}".encode() for i in range(size)
                     for mark in MARKS], pa.binary())


def _joined(values: pa.BinaryArray) -> tuple[bytes, np.ndarray]:
    """All values behind one another, and where each of them ends."""
    _, offsets, data = values.buffers()
    ends = np.frombuffer(offsets, np.int32)[:len(values) + 1]
    return data.to_pybytes()[:ends[-1]] if data else b"", ends


def _same(values: np.ndarray) -> np.ndarray:
    """Whether each value is followed by an equal one."""
    return np.append(values[1:] == values[:-1], False)[:len(values)]


class Side:
    """One vocabulary's tokens of all pieces: ``ids`` flat, ``piece`` the piece
    that each belongs to, and ``end``: the byte there where it ends, plus
    ``width`` for every piece before."""

    def __init__(self, encoded: list[list[int]], tokens: pa.BinaryArray,
                 width: int):
        self.sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        lists = pa.ListArray.from_arrays(
            pa.array(np.append(0, self.sizes.cumsum()), pa.int32()),
            pa.array(chain.from_iterable(encoded), pa.int32()))
        flat = lists.flatten()
        self.piece = pc.list_parent_indices(lists).to_numpy()
        self.data, ends = _joined(tokens.take(flat))
        self.ids = flat.to_numpy().astype(np.int64)
        self.stops = ends[lists.offsets.to_numpy()].astype(np.int64)
        self.end = ends[1:] - self.stops[self.piece] + width * self.piece

    def spells(self, data: list[bytes]) -> np.ndarray:
        """Whether each piece's tokens have the bytes in ``data``."""
        stops = np.fromiter(map(len, data), np.int64, len(data)).cumsum()
        if (self.stops[1:] == stops).all() and self.data == b"".join(data):
            return np.ones(len(data), bool)
        return np.array([self.data[x:y] == d for x, y, d in zip(
            self.stops, self.stops[1:], data)], bool)

    def cut(self, cuts: np.ndarray) -> None:
        """Number the ``groups`` that ``cuts`` end, and find their first
        token and their ``counts``."""
        self.groups = np.searchsorted(cuts, self.end)
        self.counts = np.bincount(self.groups, minlength=len(cuts))
        self.first = self.counts.cumsum() - self.counts


class Aligned:
    """Distinct pieces of texts, aligned: per piece whether both vocabularies
    spell it (``exact``), its ``counts``, its groups ``written`` out with a
    semicolon behind each, and the ``pairs`` of ids in its groups, with
    ``times``, from ``starts`` on."""

    def __init__(self, pieces: list[str], a: Vocabulary, b: Vocabulary):
        data = [p.encode() for p in pieces]
        width = 1 + max(map(len, data), default=0)
        encoded = [v.encode(pieces) for v in (a, b)]
        sides = [Side(e, v.tokens, width) for e, v in zip(encoded, (a, b))]
        self.exact = np.ones(len(pieces), bool)
        for side in sides:
            self.exact &= side.spells(data)
        if not self.exact.all():
            sides = [Side([i if x else [] for i, x in zip(e, self.exact)],
                          v.tokens, width)
                     for e, v in zip(encoded, (a, b))]
        ends = [pa.table({"end": s.end}) for s in sides]
        cuts = np.sort(ends[0].join(ends[1], "end", join_type="inner",
                                    use_threads=False)["end"].to_numpy())
        for side in sides:
            side.cut(cuts)
        piece, n = cuts // width, len(pieces)
        self.counts = [
            *(s.sizes for s in sides), np.bincount(piece, minlength=n),
            np.bincount(piece, sides[0].counts * sides[1].counts,
                        n).astype(np.int64)]
        self.written = _written(*sides)
        keys, self.times = _links(*sides, piece)
        self.pairs = keys["pair"]
        self.starts = np.searchsorted(keys["piece"], np.arange(n + 1))


def _links(a: Side, b: Side,
           piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of ids in the same group, counted and sorted by piece."""
    size = a.counts * b.counts
    # In a large group few ids come again and again: count them first.
    small = size[a.groups] <= LARGE_GROUP
    group, times = a.groups[small], b.counts[a.groups[small]]
    stop = times.cumsum()
    right = b.ids[np.arange(times.sum())
                  + np.repeat(b.first[group] - stop + times, times)]
    found = [(np.repeat(piece[group], times), np.repeat(a.ids[small], times),
              right, np.ones(len(right), np.int64))]
    for g in np.flatnonzero(size > LARGE_GROUP).tolist():
        (x, n_x), (y, n_y) = (np.unique(
            s.ids[s.first[g]:s.first[g] + s.counts[g]], return_counts=True)
            for s in (a, b))
        found.append((np.full(len(x) * len(y), piece[g]),
                      np.repeat(x, len(y)), np.tile(y, len(x)),
                      np.outer(n_x, n_y).ravel()))
    at, left, right, times = map(np.concatenate, zip(*found))
    order = np.argsort(at, kind="stable")
    return {"piece": at[order], "pair": (left << 32 | right)[order]}, times[
        order]


def _written(a: Side, b: Side) -> pa.BinaryArray:
    """Each piece's groups as ``a1,a2|b1;a3|b2,b3;``."""
    told = np.zeros(len(a.ids) + len(b.ids), np.int64)
    for side, other, mark in ((a, b.first, 1), (b, a.first + a.counts, 2)):
        told[np.arange(len(side.ids)) + other[side.groups]] = (
            len(MARKS) * side.ids + np.where(_same(side.groups), 0, mark))
    top = int(told.max(initial=0)) // len(MARKS) + 1
    data, ends = _joined(decimals(1 << top.bit_length()).take(pa.array(told)))
    stops = ends[np.append(0, (a.sizes + b.sizes).cumsum())]
    return pa.Array.from_buffers(pa.binary(), len(a.sizes), [
        None, pa.py_buffer(stops.astype(np.int32)), pa.py_buffer(data)])


def align(texts: list[str | None], a: Vocabulary, b: Vocabulary
          ) -> tuple[list[np.ndarray], list[bytes], pa.Table]:
    """Counts per text, the groups of each text written out, and a table of
    ``doc``, ``pair`` (A's id times 2**32 plus B's) and ``times``.

    What stands between spaces is aligned once, however often it comes.
    """
    apart = a.apart and b.apart
    cut = [(pieces_of(t) if apart else [" " + t]) if t else [] for t in texts]
    sizes = np.fromiter(map(len, cut), np.int64, len(cut))
    known = pa.array(chain.from_iterable(cut), pa.string()).dictionary_encode()
    found = Aligned(known.dictionary.to_pylist(), a, b)
    doc, piece = np.repeat(np.arange(len(cut)), sizes), known.indices.to_numpy()
    wrong = np.unique(doc[~found.exact[piece]])
    if len(wrong):
        right = ~np.isin(doc, wrong)
        doc, piece = doc[right], piece[right]
        sizes[wrong] = 0
    counts = [np.bincount(doc, c[piece], len(cut)).astype(np.int64)
              for c in found.counts]
    data, ends = _joined(found.written.take(pa.array(piece)))
    stops = ends[np.append(0, sizes.cumsum())]
    held, often = np.unique(doc * len(found.exact) + piece, return_counts=True)
    doc, piece = np.divmod(held, max(1, len(found.exact)))
    n = found.starts[piece + 1] - found.starts[piece]
    at = np.arange(n.sum()) + np.repeat(
        found.starts[piece] - n.cumsum() + n, n)
    links = pa.table({"doc": np.repeat(doc, n), "pair": found.pairs[at],
                      "times": np.repeat(often, n) * found.times[at]})
    links = links.group_by(["doc", "pair"], use_threads=False).aggregate(
        [("times", "sum")]).rename_columns(["doc", "pair", "times"])
    return (counts, [data[x:max(x, y - 1)] for x, y in zip(stops, stops[1:])],
            links.sort_by("doc"))


def chunks(texts: list[str | None], most: int) -> Iterator[slice]:
    """Runs of texts of ``most`` characters together, or of a single one."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text or "") > most:
            yield slice(start, i)
            start, size = i, 0
        size += len(text or "")
    if texts:
        yield slice(start, len(texts))


def align_tokens(docs: DataFrame, byte_path: str | None = None,
                 piece_path: str | None = None,
                 with_groups: bool = True) -> DataFrame:
    """A stored row per document: doc_id, tokens of each vocabulary (``n_a``,
    ``n_b``), ``n_groups``, ``n_links`` (pairs of linked tokens),
    ``groups_sha256`` and, if asked for, ``groups``: the ids of every group, as
    ``a1,a2|b1;a3|b2,b3``.

    A text that is null or empty, or that either vocabulary doesn't spell
    exactly, has no tokens: counts of 0 and an empty string for groups and
    digest.  Equal rows are aligned one by one, other columns are left out.

    Columns that begin with an underscore serve ``link_counts`` and
    ``with_link_counts``: documents are aligned in chunks, ``_links`` counts
    per document how often it has each pair of its chunk's ``_pairs``, and
    those have the number of documents that hold them, on a chunk's first row.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    byte_path = byte_path or os.path.join(folder, "byte_bpe_50k.json")
    piece_path = piece_path or os.path.join(folder, "piece_bpe_32k.model")
    docs = docs.select("doc_id", "text")
    links = T.ArrayType(T.StructType([T.StructField("at", T.IntegerType()),
                                      T.StructField("times", T.LongType())]))
    pairs = T.ArrayType(T.StructType([T.StructField("pair", T.LongType()),
                                      T.StructField("docs", T.LongType())]))
    schema = T.StructType([
        docs.schema["doc_id"],
        *(T.StructField(c, T.LongType()) for c in _COUNTS),
        T.StructField("groups_sha256", T.StringType()),
        *([T.StructField("groups", T.StringType())] if with_groups else []),
        T.StructField("_chunk", T.LongType()),
        T.StructField("_links", links), T.StructField("_pairs", pairs)])

    def rows(ids: pa.Array, texts: list, chunk: int) -> pa.RecordBatch:
        counts, groups, found = align(texts, byte_level(byte_path),
                                      sentence_pieces(piece_path))
        held = found.group_by("pair", use_threads=False).aggregate(
            [("doc", "count")])
        at = pc.index_in(found["pair"], held["pair"]).combine_chunks()
        ends = np.append(0, np.bincount(found["doc"].to_numpy(),
                                        minlength=len(texts)).cumsum())
        first = np.full(len(texts) + 1, len(held))
        first[0] = 0
        return pa.RecordBatch.from_arrays([
            ids, *map(pa.array, counts),
            pa.array([hashlib.sha256(g).hexdigest() if g else ""
                      for g in groups]),
            *([pa.array(g.decode() for g in groups)] if with_groups else []),
            pa.array(np.full(len(texts), chunk)),
            pa.ListArray.from_arrays(pa.array(ends, pa.int32()), _structs(
                at=at, times=found["times"])),
            pa.ListArray.from_arrays(pa.array(first, pa.int32()), _structs(
                pair=held["pair"], docs=held["doc_count"]))],
            names=schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Only one attempt of a task is stored, so these numbers are unique.
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for part in chunks(texts, CHUNK_BYTES):
                yield rows(batch.column("doc_id")[part], texts[part], chunk)
                chunk += 1

    return stored(docs.mapInArrow(run, schema), "aligned")


def _structs(**columns: pa.ChunkedArray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c
         for c in columns.values()], names=list(columns))


def _chunk_pairs(aligned: DataFrame) -> DataFrame:
    return aligned.select(
        "_chunk", F.posexplode("_pairs").alias("at", "p")).select(
        "_chunk", "at", F.shiftright("p.pair", 32).cast("int").alias("a"),
        F.col("p.pair").bitwiseAND((1 << 32) - 1).cast("int").alias("b"),
        "p.docs")


def link_counts(aligned: DataFrame) -> DataFrame:
    """For ids ``a`` and ``b`` that any document of ``align_tokens`` links, how
    many do (``docs``), and whether that is the most for ``a`` (``best``).

    Counts come summed up by chunk; an id meets at most all of B's ids.
    """
    total = _chunk_pairs(aligned).groupBy("a", "b").agg(
        F.sum("docs").alias("docs"))
    most = F.max("docs").over(Window.partitionBy("a"))
    return total.withColumn("best", F.col("docs") == most)


def with_link_counts(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best``, the links whose count in ``counts`` is the
    most for their id of A, and ``count_sum``, the sum of all links' counts.

    Each chunk gets the counts of its own pairs, so no id is a hot key.
    """
    told = _chunk_pairs(aligned).drop("docs").join(counts, ["a", "b"]).select(
        F.col("_chunk").alias("chunk"), "at", "docs", "best")
    plain = [c for c in aligned.columns if c[0] != "_"]
    schema = T.StructType([*aligned.select(*plain).schema,
                           T.StructField("n_best", T.LongType()),
                           T.StructField("count_sum", T.LongType())])

    def sums(rows: pa.Table, told: pa.Table) -> pa.Table:
        value = np.zeros((2, len(told)), np.int64)
        value[:, told["at"].to_numpy()] = (
            told["best"].cast(pa.int64()).to_numpy(), told["docs"].to_numpy())
        links = rows["_links"].combine_chunks()
        flat, doc = links.flatten(), pc.list_parent_indices(links)
        found = np.zeros((2, len(rows)), np.int64)
        for out, v in zip(found, value):
            np.add.at(out, doc.to_numpy(), v[flat.field("at").to_numpy()]
                      * flat.field("times").to_numpy())
        return pa.Table.from_arrays(
            [*(rows[c] for c in plain), *map(pa.array, found)],
            names=schema.names)

    return (aligned.drop("_pairs").groupBy("_chunk")
            .cogroup(told.groupBy("chunk")).applyInArrow(sums, schema))
