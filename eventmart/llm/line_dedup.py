"""Removal of passages that an earlier line run of the corpus holds already."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.llm.rows import ROW_KEY, stored, with_row_key

WORD = r"[^\x20\x09-\x0D]+"


def fingerprints(docs: DataFrame, min_words: int) -> DataFrame:
    """The lines chosen as fingerprints by winnowing, with those around them.

    A window is the shortest run of lines with ``min_words`` words or more that
    begins at a line with a word; its least line hash, the first of equal ones,
    is chosen.  Two places that share a run of that length share a window, so
    both choose the same line in it.  ``back`` and ``ahead`` hold the lines up
    to the chosen one and from it on, as far as a match of ``min_words`` words
    can need them.
    """
    lines = docs.select("doc_id", *ROW_KEY, F.posexplode(F.transform(
        F.split("text", "\n"), lambda x: F.struct(
            F.xxhash64(x).alias("hash"),
            F.regexp_count(x, F.lit(WORD)).alias("words")))))
    lines = lines.select("doc_id", *ROW_KEY, "pos", "col.*").where("words > 0")
    doc = Window.partitionBy(*ROW_KEY)
    lines = lines.withColumn("stop", F.sum("words").over(doc.orderBy("pos")))
    lines = lines.withColumn("begin", F.col("stop") - F.col("words"))
    line = F.collect_list(F.struct("hash", "pos", "begin", "stop"))
    near = lines.select(
        "*", F.max("stop").over(doc).alias("total"),
        line.over(doc.orderBy("begin").rangeBetween(0, min_words - 1))
        .alias("ahead"),
        line.over(doc.orderBy("stop").rangeBetween(1 - min_words, 0))
        .alias("back"))
    least = F.when(F.col("begin") + min_words <= F.col("total"),
                   F.array_min("ahead")["pos"])
    reaching = doc.orderBy("begin").rangeBetween(1 - min_words, 0)
    return (near.withColumn("least", least)
            .withColumn("chosen", F.collect_list("least").over(reaching))
            .where(F.array_contains("chosen", F.col("pos")))
            .select("doc_id", *ROW_KEY, F.col("hash").alias("fingerprint"),
                    "back", "ahead"))


def extended(found: DataFrame, min_words: int) -> DataFrame:
    """The runs of ``min_words`` words that reach out from each fingerprint.

    From every line before it the run goes on just far enough behind it, and
    from every line behind it just far enough back.  All runs that a longer
    match holds cover it, so a match is followed to both of its ends.
    ``content`` is the hash of a run's lines, ``first`` and ``last`` its ends.
    """
    def enough(s: Column, e: Column) -> Column:
        return e["stop"] - s["begin"] >= min_words

    onwards = F.transform("back", lambda s: F.struct(
        s["pos"].alias("first"),
        F.get(F.filter("ahead", lambda e: enough(s, e)), F.lit(0))["pos"]
        .alias("last")))
    backwards = F.transform("ahead", lambda e: F.struct(
        F.array_max(F.transform(F.filter("back", lambda s: enough(s, e)),
                                lambda s: s["pos"])).alias("first"),
        e["pos"].alias("last")))
    around = F.array_union("back", "ahead")
    return (found.select("doc_id", *ROW_KEY, around.alias("around"), F.explode(
                F.array_distinct(F.concat(onwards, backwards))).alias("run"))
            .where("run.first is not null and run.last is not null")
            .select("doc_id", *ROW_KEY, "run.first", "run.last",
                    F.xxhash64(F.transform(F.filter(
                        "around", lambda x: x["pos"].between(
                            F.col("run.first"), F.col("run.last"))),
                        lambda x: x["hash"])).alias("content")))


def drop_repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` without the line runs of ``min_words`` words or more that occur
    before, in a document of lower doc_id or further up in the same one.

    ``removed_lines`` counts the lines that went.  A document that only
    repeats others stays, with an empty text; null texts and whatever is
    shorter stay as they are.  Rows of equal doc_id follow their stored order,
    those without one come last.  A column named removed_lines is replaced.

    Fingerprints are joined first, and only those that occur elsewhere too are
    extended, in both directions.  A run is compared with its first place alone,
    and places are summed up before they are shuffled, so a passage found in
    every third document makes no pairs.
    """
    docs = with_row_key(docs.drop("removed_lines"))
    found = stored(fingerprints(docs, min_words), "fingerprints")
    repeated = (found.groupBy("fingerprint").count()
                .where("count > 1").select("fingerprint"))
    suspect = stored(extended(found.join(repeated, "fingerprint", "left_semi"),
                              min_words), "runs")
    order = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", *ROW_KEY,
                     "first", "last")
    origin = (suspect.groupBy("content").agg(
        F.min(order).alias("origin"), F.count("*").alias("n"))
        .where("n > 1").drop("n"))
    same = F.lit(True)
    for c in ROW_KEY:
        same = same & (F.col(c) == F.col(f"origin.{c}"))
    gone = (suspect.join(origin, "content")
            .where(~same | (F.col("first") > F.col("origin.last")))
            .select(*ROW_KEY, F.explode(F.sequence("first", "last"))
                    .alias("line"))
            .groupBy(*ROW_KEY).agg(F.collect_set("line").alias("_gone")))
    split = docs.withColumn("text", F.split("text", "\n"))
    every = F.sequence(F.lit(0), F.size("text") - 1)
    left = F.transform(F.array_except(every, "_gone"),
                       lambda i: F.col("text")[i])
    return (split.join(gone, [*ROW_KEY], "left")
            .withColumn("removed_lines",
                        F.coalesce(F.size("_gone"), F.lit(0)))
            .withColumn("text", F.array_join(
                F.when(F.isnull("_gone") | F.isnull("text"), F.col("text"))
                .otherwise(left), "\n"))
            .select(*[c for c in docs.columns if c not in ROW_KEY],
                    "removed_lines"))
