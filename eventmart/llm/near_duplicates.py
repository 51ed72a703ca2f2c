"""Near-duplicate documents by a Hamming join of MinHash signatures."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmart.llm.graph import components
from eventmart.llm.rows import ROW_KEY, stored, with_row_key
from eventmart.llm.shingles import mixed, run_hashes, word_hashes

POSITIONS = 64
# A pair exactly at the threshold exceeds the guaranteed distance this rarely.
MISS = 1e-4
BLOCK = 1500
_RNG = np.random.default_rng(7)
_TIMES = _RNG.integers(0, 1 << 32, POSITIONS, np.uint32) | np.uint32(1)
_PLUS = _RNG.integers(0, 1 << 32, POSITIONS, np.uint32)


def shingle_set(text: str | None, n_words: int) -> np.ndarray:
    """Sorted hashes of a text's distinct runs of ``n_words`` words."""
    return np.unique(run_hashes(word_hashes(text or ""), n_words))


def signature(shingles: np.ndarray) -> np.ndarray:
    """16 bits of the least hash of the set under each of 64 functions."""
    h = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(POSITIONS, (1 << 32) - 1, np.uint32)
    for at in range(0, len(h), 1024):
        part = h[None, at:at + 1024] * _TIMES[:, None] + _PLUS[:, None]
        np.minimum(least, part.min(axis=1), out=least)
    return least.astype(np.uint16)


def signature_distance(percent: int) -> int:
    """The number of positions in which the signatures of two sets of this
    similarity differ at most, but for a chance of ``MISS``."""
    p, below = 1 - percent / 100, 0.0
    for d in range(POSITIONS):
        below += (math.comb(POSITIONS, d) * p ** d
                  * (1 - p) ** (POSITIONS - d))
        if below >= 1 - MISS:
            return d
    return POSITIONS


def chunk_keys(signatures: np.ndarray, distance: int) -> np.ndarray:
    """Keys of which any two signatures within ``distance`` share one.

    Among distance // 2 + 1 chunks, one has a single error at most.  Each
    position of a chunk is left out in turn, as the place of that error, and
    the rest of the chunk is the key.
    """
    edges = np.linspace(0, POSITIONS, distance // 2 + 2).astype(int)
    keys = np.empty((len(signatures), POSITIONS), np.uint64)
    wide = signatures.astype(np.uint64)
    for a, b in zip(edges, edges[1:]):
        for gap in range(a, b):
            key = np.full(len(signatures), gap + 1, np.uint64)
            for p in range(a, b):
                if p != gap:
                    key = mixed(key) + wide[:, p]
            keys[:, gap] = mixed(key)
    return keys.view(np.int64)


def similar_pairs(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each two of the sets, whether they are similar enough, exactly.

    Common elements are counted by a product of 0/1 matrices over the elements
    that at least two sets hold, some thousand of them at a time.
    """
    sizes = np.array([len(s) for s in sets], np.float64)
    owner = np.repeat(np.arange(len(sets)), sizes.astype(int))
    found, column, count = np.unique(np.concatenate(sets), return_inverse=True,
                                     return_counts=True)
    shared = count[column] > 1
    number = np.cumsum(count > 1) - 1
    owner, column = owner[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (first, first + width))
        has = np.zeros((len(sets), min(width, int(column[-1]) + 1 - first)),
                       np.float32)
        has[owner[a:b], column[a:b] - first] = 1
        common += has @ has.T
    union = sizes[:, None] + sizes[None, :] - common
    return 100 * common.astype(np.float64) >= percent * union


def spanning_links(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that join what ``linked`` joins, one less than the members of
    each component."""
    new = np.ones(len(linked), bool)
    for first in range(len(linked)):
        if new[first]:
            new[first], reach = False, [first]
            while reach:
                near = np.flatnonzero(linked[reach.pop()] & new)
                new[near] = False
                reach += near.tolist()
                yield from ((first, n) for n in near.tolist())


def shingle_classes(docs: DataFrame, n_words: int) -> DataFrame:
    """doc_id, row key and n_shingles of each document, ``node`` (16 bytes
    that stand for the shingle set; null for an empty one) and signature."""
    kept = ["doc_id", *ROW_KEY]
    schema = T.StructType([
        *docs.select(kept).schema, T.StructField("n_shingles", T.LongType()),
        T.StructField("node", T.BinaryType()),
        T.StructField("signature", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, signatures = [], [], []
            for text in batch.column("text"):
                found = shingle_set(text.as_py(), n_words)
                sizes.append(len(found))
                nodes.append(xxhash.xxh3_128_digest(found.tobytes())
                             if len(found) else None)
                signatures.append(signature(found).tobytes()
                                  if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(sizes, pa.int64()),
                 pa.array(nodes, pa.binary()),
                 pa.array(signatures, pa.binary())], names=schema.names)

    return docs.select(*kept, "text").mapInArrow(run, schema)


def _keyed(classes: DataFrame, distance: int) -> DataFrame:
    """A row of ``node`` and ``key`` for each chunk key of each class."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            signatures = np.frombuffer(
                b"".join(batch.column("signature").to_pylist()),
                np.uint16).reshape(-1, POSITIONS)
            keys = chunk_keys(signatures, distance)
            rows = np.repeat(np.arange(len(keys)), POSITIONS)
            yield pa.RecordBatch.from_arrays(
                [batch.column("node").take(pa.array(rows)),
                 pa.array(keys.ravel())], names=["node", "key"])

    return classes.select("node", "signature").mapInArrow(
        run, "node binary, key long")


def _verified(members: DataFrame, n_words: int, percent: int) -> DataFrame:
    """Links (a, b) between the similar ones of each group.

    ``members`` has the group, the node and its text.  Groups come one after
    another in a sorted partition, and each is read alone.
    """

    def links(nodes: list[bytes], texts: list[str]) -> Iterator[tuple]:
        if len(nodes) > 1:
            sets = [shingle_set(t, n_words) for t in texts]
            for i, j in spanning_links(similar_pairs(sets, percent)):
                yield nodes[i], nodes[j]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, nodes, texts = None, [], []

        def packed(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([x[k] for x in found], pa.binary())
                 for k in (0, 1)], names=["a", "b"])

        for batch in batches:
            found = []
            for row in batch.to_pylist():
                group = row["leader"], row["low"], row["high"]
                if group != now:
                    found += links(nodes, texts)
                    now, nodes, texts = group, [], []
                nodes.append(row["node"])
                texts.append(row["text"])
            yield packed(found)
        yield packed(list(links(nodes, texts)))

    group = ["leader", "low", "high"]
    return (members.repartition(*group).sortWithinPartitions(*group)
            .select(*group, "node", "text")
            .mapInArrow(run, "a binary, b binary"))


def near_duplicates(docs: DataFrame, n_words: int = 5,
                    percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every document.

    Documents are linked when their sets of ``n_words``-word shingles have at
    least ``percent`` hundredths of their union in common.  ``component_id``
    is the least doc_id reachable over links, and the document of that id is
    the one ``kept``.  A text with fewer words is one shingle; one without
    words, empty or null, is linked with nothing.

    Documents with equal sets form a class first, so copies cost nothing
    later.  The signatures of classes are cut in chunks such that any two
    within the signature distance of the threshold share a key.  All that
    share a key also meet under its least class, the leader; there, all pairs
    are compared on full sets, in blocks of some 1,500 texts, and only links
    that join components leave the task.

    Of rows with equal doc_id and equal text, one is kept.  Null doc_ids come
    last where the least is taken.  Extra columns are left out but for those of
    the row key; an empty table gives an empty result.
    """
    docs = with_row_key(docs).select("doc_id", *ROW_KEY, "text")
    every = stored(shingle_classes(docs, n_words), "shingles")
    row = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", *ROW_KEY)
    classes = (every.where("node is not null").groupBy("node")
               .agg(F.min(row).alias("row"),
                    F.first("signature").alias("signature")))
    keys = _keyed(classes, signature_distance(percent))
    leaders = (keys.groupBy("key").agg(F.min("node").alias("leader"),
                                       F.count("*").alias("n"))
               .where("n > 1").select("key", "leader"))
    followers = stored(keys.join(leaders, "key").where("node != leader")
                       .select("leader", "node").distinct(), "followers")
    blocks = (followers.groupBy("leader").count().select(
        "leader", F.ceil(F.col("count") / BLOCK).cast("int").alias("n")))
    numbers = F.explode(F.sequence(F.lit(0), F.col("n") - 1))
    here = F.pmod(F.xxhash64("node"), F.col("n")).cast("int")
    met = (followers.join(blocks, "leader").withColumn("here", here)
           .withColumn("other", numbers)
           .select("leader", "node", F.least("here", "other").alias("low"),
                   F.greatest("here", "other").alias("high")))
    met = met.union(blocks.withColumn("low", numbers).select(
        "leader", F.col("leader").alias("node"), "low",
        F.col("low").alias("high")))
    wanted = followers.select("node").union(followers.select("leader"))
    texts = docs.select(*ROW_KEY, "text").join(
        classes.join(wanted, "node", "left_semi")
        .select("node", *(F.col(f"row.{c}") for c in ROW_KEY)), [*ROW_KEY])
    links = _verified(met.join(texts, "node"), n_words, percent)
    rooted = (classes.select("node", "row").join(components(links), "node",
                                                 "left")
              .withColumn("root", F.coalesce("root", "node")))
    least = rooted.groupBy("root").agg(F.min("row").alias("least"))
    named = rooted.join(least, "root").select("node", "least")
    first = F.struct(*(F.col(f"least.{c}") for c in ROW_KEY))
    return every.join(named, "node", "left").select(
        "doc_id", *ROW_KEY, "n_shingles",
        F.when(F.isnull("least"), F.col("doc_id"))
        .otherwise(F.col("least.doc_id")).alias("component_id"),
        (F.isnull("least") | (F.struct(*ROW_KEY) == first)).alias("kept"))


def one_of_each(docs: DataFrame, n_words: int = 5,
                percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near duplicates."""
    keyed = with_row_key(docs)
    kept = near_duplicates(keyed, n_words, percent).where("kept")
    return keyed.join(kept.select(*ROW_KEY), [*ROW_KEY], "left_semi").drop(
        *ROW_KEY)
