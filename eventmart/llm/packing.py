"""Packing of tokenised documents into training sequences of one length."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from eventmart.llm.byte_pairs import SpacedText, read_bytes
from eventmart.llm.rows import ROW_KEY, with_row_key

GROUP_DOCS = 2048
END_ID = 0

PIECE = T.StructType([
    T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()),
    T.StructField("ids_crc32", T.LongType()),
    T.StructField("doc_tokens", T.LongType()),
])


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies: itself
    where it can be printed, else the next free one from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return {b: chr(b if b in shown else next(free)) for b in range(256)}


@lru_cache(2)
def _tokenizer(path: str) -> SpacedText:
    tokenizer = Tokenizer.from_str(read_bytes(path).decode())
    letters, model = byte_letters(), tokenizer.model
    plain = isinstance(tokenizer.pre_tokenizer, ByteLevel) and (
        tokenizer.normalizer is None)

    def encode(text: str) -> list[int]:
        if plain and text[1:].isalpha() and text[0] == " ":
            # One word is never split, so the model can have it at once.
            word = text.encode().decode("latin-1").translate(letters)
            return [t.id for t in model.tokenize(word)]
        return tokenizer.encode(text, add_special_tokens=False).ids

    return SpacedText(encode, most=1_200_000)


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """The items of each bin: every item, the largest first, goes to the first
    bin with room for it.

    A tournament tree holds the free room of all bins, each inner node the
    most below it, so a bin is found in as many steps as the tree is high.
    """
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    room = [capacity] * (2 * leaves)
    bins: list[list[int]] = []
    for item in np.argsort(-sizes, kind="stable").tolist():
        size, at = int(sizes[item]), 1
        while at < leaves:
            at *= 2
            if room[at] < size:
                at += 1
        if at - leaves == len(bins):
            bins.append([])
        bins[at - leaves].append(item)
        room[at] -= size
        while at > 1:
            at //= 2
            room[at] = max(room[2 * at], room[2 * at + 1])
    return bins


def lay_out(sizes: np.ndarray, capacity: int,
            most_padding: int) -> list[tuple[int, int, int, int, int]]:
    """(item, start in it, length, sequence, offset) for every piece.

    Bins that first-fit decreasing leaves with more than ``most_padding`` free
    places are laid end to end instead and cut at each full sequence, so only
    the last sequence can be padded further.
    """
    pieces, sequence, loose = [], 0, []
    for items in first_fit_decreasing(sizes, capacity):
        if capacity - sum(int(sizes[i]) for i in items) > most_padding:
            loose += items
            continue
        offset = 0
        for i in items:
            pieces.append((i, 0, int(sizes[i]), sequence, offset))
            offset += int(sizes[i])
        sequence += 1
    offset = 0
    for i in loose:
        start = 0
        while start < sizes[i]:
            length = min(int(sizes[i]) - start, capacity - offset)
            pieces.append((i, start, length, sequence, offset))
            start, offset = start + length, offset + length
            if offset == capacity:
                sequence, offset = sequence + 1, 0
    return pieces


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None,
                   capacity: int = 1024, most_padding: int = 8,
                   seed: int = 0) -> DataFrame:
    """Where each piece of each document lies in sequences of ``capacity``.

    A document is its text's ids (none for a null or empty text; a special
    token's string in it stands for that token) and the end id 0.  What fills whole sequences is cut off first; the rests are packed by
    first-fit decreasing, in groups of about 2,048 documents that are drawn at
    random, so a task holds one group's rests however large the table is.

    Returns doc_id, start (the document's ids before the piece), length,
    ids_crc32 (of the ids as little-endian unsigned 32-bit numbers),
    doc_tokens, sequence_id and offset.  Equal rows are packed one by one; an
    empty table gives no pieces; other columns are left out.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"],
                                          "byte_bpe_50k.json")
    keyed = with_row_key(docs.select("doc_id", "text"))
    groups = max(1, round(docs.count() / GROUP_DOCS))
    drawn = keyed.select("doc_id", "text", F.pmod(
        F.xxhash64(*ROW_KEY, F.lit(seed)), F.lit(groups)).alias("part"))
    id_field = drawn.schema["doc_id"]
    cut = T.StructType([id_field, T.StructField("part", T.LongType()),
                        *PIECE, T.StructField("ids", T.BinaryType())])
    packed = T.StructType([id_field, *PIECE,
                           T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    end = np.array([END_ID], "<u4").tobytes()
    width = 4 * capacity

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spaced = _tokenizer(path)
        for batch in batches:
            at, starts, lengths, crcs, tokens, rests = ([] for _ in range(6))
            for row, text in enumerate(batch.column("text")):
                ids = spaced.encode(text.as_py() or "") + end
                for b in range(0, len(ids), width):
                    piece = ids[b:b + width]
                    at.append(row)
                    starts.append(b // 4)
                    lengths.append(len(piece) // 4)
                    crcs.append(zlib.crc32(piece))
                    tokens.append(len(ids) // 4)
                    rests.append(piece if len(piece) < width else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(at, pa.int64())),
                 batch.column("part").take(pa.array(at, pa.int64())),
                 *(pa.array(c, pa.int64())
                   for c in (starts, lengths, crcs, tokens)),
                 pa.array(rests, pa.binary())], names=cut.names)

    def pack(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        starts, lengths, crcs = (group.column(c).to_numpy() for c in
                                 ("start", "length", "ids_crc32"))
        first = group.column("part")[0].as_py() << 32
        whole = np.flatnonzero(lengths == capacity)
        rest = np.flatnonzero(lengths < capacity)
        laid = np.array(lay_out(lengths[rest], capacity, most_padding),
                        np.int64).reshape(-1, 5)
        item = rest[laid[:, 0]]
        crc = crcs[item].copy()
        ids = group.column("ids")
        for k in np.flatnonzero(laid[:, 2] < lengths[item]).tolist():
            a, n = 4 * int(laid[k, 1]), 4 * int(laid[k, 2])
            crc[k] = zlib.crc32(ids[int(item[k])].as_py()[a:a + n])
        rows = pa.array(np.concatenate([whole, item]))
        free = int(laid[:, 3].max(initial=-1)) + 1
        return pa.Table.from_arrays(
            [group.column("doc_id").take(rows),
             *(pa.array(np.concatenate(x)) for x in (
                 (starts[whole], starts[item] + laid[:, 1]),
                 (lengths[whole], laid[:, 2]), (crcs[whole], crc))),
             group.column("doc_tokens").take(rows),
             *(pa.array(np.concatenate(x)) for x in (
                 (first + free + np.arange(len(whole)), first + laid[:, 3]),
                 (np.zeros(len(whole), np.int64), laid[:, 4])))],
            names=packed.names)

    return (drawn.mapInArrow(tokenise, cut).groupBy("part")
            .applyInArrow(pack, packed))
