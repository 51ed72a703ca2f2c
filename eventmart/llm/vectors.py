"""Near-duplicate vectors by counting collisions of projections."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.llm.graph import components
from eventmart.llm.rows import stored

PROJECTIONS = 32
BLOCK = 4096
WHOLE_BLOCKS = 16     # no more blocks than that until they hold ...
LARGE_BLOCK = 32_768  # ... so many vectors
MISS = 1e-6
WIDTH = 1.5   # a window's half width, in deviations of a pair at the limit
STEPS = 12    # the half width in steps of the stored projections
REACH = 5.0   # of the first projection, in the same deviations
_FIELDS = "node binary, vector binary, x double, places binary"


def least_count() -> int:
    """The most collisions that a pair at the limit misses at most with a
    chance of ``MISS``."""
    p, below = math.erf(WIDTH / math.sqrt(2)), 0.0
    for n in range(PROJECTIONS + 1):
        below += (math.comb(PROJECTIONS, n) * p ** n
                  * (1 - p) ** (PROJECTIONS - n))
        if below > MISS:
            return n
    return PROJECTIONS


def _projected(vectors: DataFrame, column: str, spread: float) -> DataFrame:
    """Each row's vec_id, with the node (a hash of the vector), the unit
    vector and its projections; nulls for a vector that links with nothing."""
    schema = vectors.select("vec_id", *(
        F.lit(None).cast(t).alias(n) for n, t in map(
            str.split, _FIELDS.split(", ")))).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, np.ndarray] = {}
        for batch in batches:
            rows = []
            for value in batch.column(column):
                v = np.array(value.as_py() or [], np.float64)
                top = np.abs(v).max(initial=0)
                if not top or not np.isfinite(top):
                    rows.append((None,) * 4)
                    continue
                unit = v / top
                unit /= np.linalg.norm(unit)
                if len(v) not in known:
                    rng = np.random.default_rng(len(v))
                    known[len(v)] = rng.standard_normal(
                        (len(v), PROJECTIONS + 1))
                first, *rest = unit @ known[len(v)]
                places = np.floor(np.array(rest) * STEPS / (WIDTH * spread))
                rows.append((xxhash.xxh3_128_digest(v.tobytes()),
                             unit.tobytes(), 1000.0 * len(v) + first,
                             places.astype(np.int64).astype(np.uint8)
                             .tobytes()))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), *(pa.array(c, t) for c, t in zip(
                    columns, (pa.binary(), pa.binary(), pa.float64(),
                              pa.binary())))], names=schema.names)

    return vectors.select("vec_id", column).mapInArrow(run, schema)


def _linked(group: pa.Table, least: float) -> pa.Table:
    """Links inside one pair of blocks: for each vector that has any, their
    number (copies counted) and one vector that all it reaches share."""
    low, high, block = (group.column(c).to_numpy()
                        for c in ("low", "high", "block"))
    nodes = group.column("node").to_pylist()
    copies = group.column("copies").to_numpy()
    vectors = group.column("vector").to_pylist()
    places = np.frombuffer(b"".join(group.column("places").to_pylist()),
                           np.uint8).reshape(-1, PROJECTIONS)
    lengths = np.array([len(v) for v in vectors])
    links, label = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
    need, inside = least_count(), low[0] == high[0]
    for length in np.unique(lengths).tolist():
        own = np.flatnonzero(lengths == length)
        here = own if inside else own[block[own] == low[0]]
        there = own if inside else own[block[own] == high[0]]
        units = {s: np.frombuffer(b"".join(vectors[i] for i in at))
                 .reshape(len(at), length // 8)
                 for s, at in (("here", here), ("there", there))}
        columns = np.ascontiguousarray(places[there].T)
        step = min(256, max(32, 256 * BLOCK // max(1, len(there))))
        for at in range(0, len(here), step):
            rows = here[at:at + step]
            begin = at if inside else 0  # each pair once
            hits = np.zeros((len(rows), len(there) - begin), np.uint8)
            for p in range(PROJECTIONS):
                gap = places[rows, p][:, None] - columns[p][None, begin:]
                hits += (gap + np.uint8(STEPS + 1)) <= 2 * STEPS + 2
            passed = hits >= need
            if inside:
                passed &= ~np.tri(*passed.shape, dtype=bool)
            r = np.flatnonzero(passed.any(1))
            c = np.flatnonzero(passed.any(0))
            close = (units["here"][at + r] @ units["there"][begin + c].T
                     >= least) & passed[np.ix_(r, c)]
            r, c = rows[r], there[begin + c]
            links[r] += close @ copies[c]
            links[c] += copies[r] @ close
            for i, row in enumerate(close):
                if row.any():
                    met = label[np.append(c[row], r[i])]
                    if (met != met[0]).any():
                        label[np.isin(label, met)] = met.min()
    some = np.flatnonzero(links)
    return pa.table({
        "node": pa.array([nodes[i] for i in some], pa.binary()),
        "root": pa.array([nodes[label[i]] for i in some], pa.binary()),
        "links": pa.array(links[some], pa.int64())})


def _blocks(count: int) -> int:
    """Number of blocks: each vector is sent to most of them."""
    return max(1, min(math.ceil(count / BLOCK), WHOLE_BLOCKS),
               math.ceil(count / LARGE_BLOCK))


def _dealt(batches: Iterator[pa.RecordBatch], cuts: list[float],
           reach: float) -> Iterator[pa.RecordBatch]:
    """Every vector once for each pair of blocks that it is compared in, one
    block after another, so that no batch is larger than the one it is from."""
    floor, roof = np.array([-np.inf, *cuts]), np.array([*cuts, np.inf])
    meets = ((floor[:, None] - reach <= roof)
             & (roof[:, None] + reach >= floor))
    for batch in batches:
        own = np.searchsorted(cuts, batch.column("x").to_numpy(), side="right")
        for other in range(len(floor)):
            at = np.flatnonzero(meets[other][own])
            if len(at):
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(k.astype(np.int64)) for k in (
                        np.minimum(own[at], other), np.maximum(own[at], other),
                        own[at])),
                     *(batch.column(c).take(pa.array(at))
                       for c in ("node", "copies", "vector", "places"))],
                    names=["low", "high", "block", "node", "copies", "vector",
                           "places"])


def near_vectors(vectors: DataFrame, column: str = "embedding",
                 least: float = 0.95) -> DataFrame:
    """vec_id, n_links, component_id and kept of every vector.

    Two vectors are linked when their cosine is ``least`` or more, whatever
    else their rows hold.  Null, empty and zero vectors, and those with null or
    non-finite components, link with nothing; neither do vectors of different
    lengths.  ``component_id`` is the least vec_id reachable by links, and the
    vector of that id is ``kept``.

    Equal vectors are compared as one.  The others are sorted by a random
    projection and cut in blocks of about 4,096, or up to 32,768 in large
    tables.  Two blocks meet only if the window around a vector of one reaches
    the other; there, the windows of 32 more projections are counted for each
    pair, and pairs with as many collisions as a true link has, but for one in
    a million, are verified.
    Tasks hold two blocks and return a row for each linked vector, never pairs.
    One projection leaves out only a part of the blocks, so work grows faster
    than the table.
    """
    spread = math.sqrt(2 - 2 * least)
    every = stored(_projected(vectors, column, spread), "vectors")
    classes = stored(every.where("node is not null").groupBy("node").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"),
        *(F.first(c).alias(c) for c in ("vector", "x", "places"))), "classes")
    n = _blocks(classes.count())
    cuts = classes.approxQuantile("x", [i / n for i in range(1, n)],
                                  0.1 / n) if n > 1 else []
    reach = REACH * spread
    found = stored(
        classes.mapInArrow(lambda b: _dealt(b, cuts, reach), "low long, "
                           "high long, block long, node binary, copies long, "
                           "vector binary, places binary")
        .groupBy("low", "high")
        .applyInArrow(lambda g: _linked(g.combine_chunks(), least),
                      "node binary, root binary, links long"), "links")
    roots = components(found.select(F.col("node").alias("a"),
                                    F.col("root").alias("b")))
    sums = found.groupBy("node").agg(F.sum("links").alias("links"))
    rooted = (classes.select("node", "vec_id", "copies")
              .join(sums, "node", "left").join(roots, "node", "left")
              .withColumn("root", F.coalesce("root", "node")))
    ids = rooted.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    named = rooted.join(ids, "root").select(
        "node", "component_id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (every.select("vec_id", "node").join(named, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id")))
