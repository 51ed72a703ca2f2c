"""The tree of shared beginnings of conversations.

A node stands for the first ``depth`` turns of one or more conversations.
Conversations are told apart by digests of whole blocks of turns; only in a
block where those that came the same way part are single turns compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmart.llm.rows import stored

#: Turns in a block, and ids that are joined to one text for a digest.
BLOCK = 8
IDS = 10_000
NODE = ("depth", "n1", "n2")
UP = ("up_depth", "up1", "up2")
EDGE = ("block", "from1", "from2", "n1", "n2")


def blocks(turns: DataFrame, conversations: DataFrame | None = None,
           size: int = BLOCK) -> DataFrame:
    """A row per conversation and block of ``size`` turns: the digests of all
    turns before the block (``from1``, ``from2``) and up to its end (``n1``,
    ``n2``), and its ``turns``, each with depth, digest and ``before``, the text
    bytes of the turns ahead of it.

    Each conversation begins with an empty turn of depth 0.  The digest of a
    beginning is the exclusive or of hashes of its turns with their places, 128
    bits in all, so it grows turn by turn and no row needs the whole way.
    """
    said = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    hashes = [F.xxhash64(F.lit(i), *said) for i in (1, 2)]
    told = turns.where("conv_id is not null").select("conv_id", "turn", hashes[0].alias("h1"),
                        hashes[1].alias("h2"), F.octet_length(said[1])
                        .cast("long").alias("bytes"))
    order = Window.partitionBy("conv_id").orderBy("turn", "h1", "h2")
    placed = told.withColumn("depth", F.row_number().over(order).cast("long"))
    ids = (conversations if conversations is not None else turns)
    start = ids.select("conv_id").dropna().distinct().select(
        "conv_id", *(F.lit(0).cast("long").alias(c)
                     for c in ("depth", "h1", "h2", "bytes")))
    placed = placed.select(
        "conv_id", "depth", *(F.xxhash64("depth", h).alias(h)
                              for h in ("h1", "h2")), "bytes").union(start)
    way = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(
        Window.unboundedPreceding, 0)
    turn = F.struct("depth", *(F.bit_xor(h).over(way).alias(n) for h, n in
                               (("h1", "n1"), ("h2", "n2"))),
                    "h1", "h2", (F.sum("bytes").over(way) - F.col("bytes"))
                    .alias("before"), "bytes")
    rows = placed.select("conv_id", turn.alias("t")).groupBy(
        "conv_id", F.expr(f"t.depth div {size}").alias("block")).agg(
        F.array_sort(F.collect_list("t")).alias("turns"))
    first, last = F.col("turns")[0], F.element_at("turns", -1)
    return rows.select(
        "conv_id", "block",
        first["n1"].bitwiseXOR(first["h1"]).alias("from1"),
        first["n2"].bitwiseXOR(first["h2"]).alias("from2"),
        last["n1"].alias("n1"), last["n2"].alias("n2"), "turns")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None,
                size: int = BLOCK) -> DataFrame:
    """A row per node of the tree of ``turns`` (conv_id, turn, role, text).

    Columns: conv_id (the least of the conversations that begin so: its
    members), depth, parent_conv_id (null at the root), n_convs (members),
    n_children, n_leaves (nodes without children from here on), saved_tokens
    (text bytes that need not be stored again: of every node from here on, its
    last text's, for each member but one) and ends_sha256 (of the decimal ids of
    the conversations that end here, ascending, with commas between).

    Turns are ordered by ``turn``, nulls first, and among equals by a hash of
    what is said; null roles and texts are empty ones.  ``conversations`` names
    all conv_ids where some may have no turns.  Rows without conv_id and other
    columns are left out; empty tables give no nodes.
    """
    every = stored(blocks(turns, conversations, size), "blocks")
    edges = stored(every.groupBy(*EDGE).agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("least"),
        F.any_value("turns").alias("turns")), "edges")
    # Where all go the same way through a block, so they do turn by turn.
    forks = edges.groupBy("block", "from1", "from2").agg(
        (F.count("*") > 1).alias("fork"))
    edges = stored(edges.join(forks, ["block", "from1", "from2"]), "ways")

    def at_turns(rows: DataFrame, **sums: str) -> DataFrame:
        """``rows``: edges with ``turns`` and values; values by node."""
        lone = rows.where("!fork").select(F.explode("turns").alias("t"), *sums)
        split = rows.where("fork").select(
            F.explode("turns").alias("t"), *sums).groupBy("t").agg(
            *(F.expr(f"{f}({c})").alias(c) for c, f in sums.items()))
        return lone.union(split)

    up = [F.col("t.depth") - 1, *(F.col(f"t.n{i}").bitwiseXOR(
        F.col(f"t.h{i}")) for i in (1, 2))]
    nodes = stored(at_turns(edges, n_convs="sum", least="min").select(
        *(F.col(f"t.{c}").alias(c) for c in NODE), "t.before",
        *(c.alias(name) for c, name in zip(up, UP)), "n_convs",
        F.col("least").alias("conv_id")), "nodes")
    children = nodes.where("depth > 0").groupBy(*UP).agg(
        F.count("*").alias("n_children"))
    grown = stored(nodes.join(children.select(
        *(F.col(u).alias(c) for u, c in zip(UP, NODE)), "n_children"),
        [*NODE], "left").na.fill(0, ["n_children"]), "grown")

    # A conversation owns the nodes that it is the least member of, from some
    # turn on to its end.  It shares only the text before that turn.
    own = grown.groupBy("conv_id").agg(
        F.min("before").alias("shared"),
        F.max((F.col("n_children") == 0).cast("long")).alias("leaf"))
    last = F.element_at("turns", -1)
    ends = every.groupBy("conv_id").agg(F.max(F.struct(
        last["depth"].alias("depth"), last["n1"].alias("n1"),
        last["n2"].alias("n2"),
        (last["before"] + last["bytes"]).alias("total"))).alias("end"))
    known = stored(ends.join(own, "conv_id", "left").select(
        "conv_id", "end.*", F.coalesce("shared", "end.total").alias("shared"),
        F.coalesce("leaf", F.lit(0)).alias("leaf")), "conversations")
    sums = every.select("conv_id", *EDGE).join(
        known.select("conv_id", "shared", "leaf"), "conv_id").groupBy(
        *EDGE).agg(F.sum("shared").alias("shared"), F.sum("leaf").alias("leaf"))
    below = at_turns(edges.join(sums, [*EDGE]), shared="sum", leaf="sum")
    below = below.select(*(F.col(f"t.{c}").alias(c) for c in NODE), "shared",
                         F.col("leaf").alias("n_leaves"))
    full = (grown.join(below, [*NODE])
            .join(own.select("conv_id", F.col("shared").alias("own")),
                  "conv_id")
            .join(_ends(known), [*NODE], "left"))
    above = nodes.select(*(F.col(c).alias(u) for c, u in zip(NODE, UP)),
                         F.col("conv_id").alias("parent_conv_id"))
    return stored(full, "full").join(above, [*UP], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        "n_leaves", (F.col("shared") - F.col("own")
                     - (F.col("n_convs") - 1) * F.col("before"))
        .alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))


def _ends(known: DataFrame) -> DataFrame:
    """Per node, the digest of the ids that end there.  Ids are joined in runs
    first, so a node where a third of all conversations end is few rows."""
    ids = F.array_sort(F.collect_list("conv_id")).cast("array<string>")
    runs = known.groupBy(*NODE, F.expr(f"conv_id div {IDS}").alias("run")).agg(
        F.array_join(ids, ",").alias("ids"))
    schema = T.StructType([*runs.select(*NODE).schema,
                           T.StructField("ends_sha256", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest, done = None, None, []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[:-1] != now:
                    if now:
                        done.append((*now, digest.hexdigest()))
                    now, digest = row[:-1], hashlib.sha256()
                else:
                    digest.update(b",")
                digest.update(row[-1].encode())
            if done:
                yield _rows(done, schema)
                done = []
        if now:
            yield _rows([(*now, digest.hexdigest())], schema)

    return (runs.repartition(*NODE).sortWithinPartitions(*NODE, "run")
            .select(*NODE, "ids").mapInArrow(run, schema))


def _rows(rows: list[tuple], schema: T.StructType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows))],
                                      names=schema.names)
