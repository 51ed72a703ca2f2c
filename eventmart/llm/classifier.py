"""A text quality classifier: ordinal regression on graded ratings."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE = 10_000
LEAST_DOCS = 5
# A feature takes part when its share among low grades is off by so many
# standard deviations.
LEAST_SIGNAL = 4.0
MOST_FEATURES = 1000
_WORD = re.compile(r"\w+")
_MARKS = re.compile(r"[^\w\s]+")


@dataclass(frozen=True)
class GradeModel:
    """Weights of hashed text features, shared by all grades, and the ordered
    thresholds between grades."""

    weights: dict[int, float]
    thresholds: list[float]

    def tails(self, text: str | None) -> np.ndarray:
        """The probability of each grade from 1 on, or of a higher one."""
        score = sum(self.weights.get(f, 0.0) for f in features(text))
        return 1 / (1 + np.exp(np.clip(
            np.array(self.thresholds) - score, -500, 500)))


def features(text: str | None) -> set[int]:
    """Hashes of what a text contains: its words in lower case, its runs of
    marks, how often words repeat the one before, and each full tenth of its
    words that stands in capitals, so that partly shouted texts share features
    with wholly shouted ones."""
    text = text or ""
    words = _WORD.findall(text.lower())
    names = {*words, *_MARKS.findall(text)}
    n = max(1, len(words))
    again = sum(a == b for a, b in zip(words, words[1:]))
    capitals = sum(map(str.isupper, _WORD.findall(text)))
    names.add(f" again {10 * again // n}")
    names.update(f" capitals {k + 1}" for k in range(10 * capitals // n))
    return {zlib.crc32(x.encode()) for x in names}


def fit_grades(docs: list[np.ndarray], grades: np.ndarray,
               steps: int = 400) -> GradeModel | None:
    """The cumulative-link model of some documents' features and grades.

    The chance of grade j or less is the logistic of threshold j less the
    document's score.  Features that are rare or tell nothing of low grades are
    left out first.  None if all grades are the same.
    """
    levels = int(grades.max(initial=0))
    if len(set(grades.tolist())) < 2:
        return None
    owner = np.repeat(np.arange(len(docs)), [len(d) for d in docs])
    names, column, count = np.unique(np.concatenate(docs), return_inverse=True,
                                     return_counts=True)
    signal = np.zeros(len(names))
    for level in range(levels):
        low = grades <= level
        p = low.mean()
        if 0 < p < 1:
            hits = np.bincount(column, weights=low[owner],
                               minlength=len(names))
            signal = np.maximum(signal, np.abs(hits - count * p)
                                / np.sqrt(count * p * (1 - p)))
    signal[(count < LEAST_DOCS) | (signal < LEAST_SIGNAL)] = 0
    chosen = np.argsort(-signal, kind="stable")[:MOST_FEATURES]
    chosen = chosen[signal[chosen] > 0]
    place = np.full(len(names), -1)
    place[chosen] = np.arange(len(chosen))
    has = np.zeros((len(docs), len(chosen)), np.float32)
    known = place[column] >= 0
    has[owner[known], place[column[known]]] = 1

    # Parameters: weights, the first threshold, logarithms of the gaps.
    x = np.zeros(len(chosen) + levels)
    x[len(chosen)] = -1.0
    mean, square = np.zeros_like(x), np.zeros_like(x)
    rows = np.arange(len(docs))
    for step in range(1, steps + 1):
        w, first, gaps = np.split(x, [len(chosen), len(chosen) + 1])
        cuts = first + np.concatenate([[0], np.cumsum(np.exp(gaps))])
        score = has @ w.astype(np.float32)
        below = np.ones((len(docs), levels + 2))
        below[:, 0] = 0
        below[:, 1:-1] = 1 / (1 + np.exp(np.clip(
            score[:, None] - cuts[None, :], -30, 30)))
        up, down = below[rows, grades + 1], below[rows, grades]
        chance = np.maximum(up - down, 1e-9)
        by_cut = np.zeros((len(docs), levels + 2))
        by_cut[rows, grades + 1] = -up * (1 - up) / chance
        by_cut[rows, grades] += down * (1 - down) / chance
        by_cut = by_cut[:, 1:-1].mean(0)
        slope = np.concatenate([
            has.T @ (1 - up - down).astype(np.float32) / len(docs) + 1e-4 * w,
            [by_cut.sum()],
            [by_cut[k + 1:].sum() * np.exp(g) for k, g in enumerate(gaps)]])
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope ** 2
        x = x - 0.05 * (mean / (1 - 0.9 ** step)) / (
            np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    w, first, gaps = np.split(x, [len(chosen), len(chosen) + 1])
    cuts = first + np.concatenate([[0], np.cumsum(np.exp(gaps))])
    return GradeModel(dict(zip(names[chosen].tolist(), w.tolist())),
                      cuts.tolist())


def train(docs: DataFrame, ratings: DataFrame,
          sample: int = SAMPLE) -> GradeModel | None:
    """A model from the texts of ``docs`` and ``ratings`` (doc_id and grade, an
    integer from 0 up).

    At most ``sample`` ratings take part, picked by a hash of doc_id; that
    bounds the one task which fits the model and its memory.  Ratings without
    doc_id or grade are left out.  None where fewer than two grades are rated.
    """
    chosen = (ratings.select("doc_id", F.col("grade").cast("int"))
              .dropna().dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(features(t.as_py())) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("grade"), pa.array(found, pa.list_(pa.int64()))],
                names=["grade", "features"])

    def fit(group: pa.Table) -> pa.Table:
        model = fit_grades(
            [np.asarray(f, np.int64) for f in
             group.column("features").to_pylist()],
            group.column("grade").to_numpy().astype(int))
        names, values = [], []
        if model:
            names = [*model.weights, *[None] * len(model.thresholds)]
            values = [*model.weights.values(), *model.thresholds]
        return pa.table({"name": pa.array(names, pa.int64()),
                         "value": pa.array(values, pa.float64())})

    found = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .select("grade", "text")
             .mapInArrow(hashed, "grade int, features array<long>")
             .groupBy(F.lit(1).alias("all"))
             .applyInArrow(fit, "name long, value double").collect())
    if not found:
        return None
    return GradeModel({r.name: r.value for r in found if r.name is not None},
                      sorted(r.value for r in found if r.name is None))


def grade_documents(docs: DataFrame, model: GradeModel | None,
                    good: int = 2, least: float = 0.5) -> DataFrame:
    """``docs`` with ``grade`` (expected), ``good_chance`` (of grade ``good``
    or higher) and ``kept`` (that chance is at least ``least``).

    Texts are read whole; null and empty ones are graded by the thresholds
    alone.  Without a model, the first two are null and all rows are kept.
    Columns of these names are replaced.
    """
    kept = docs.drop("grade", "good_chance", "kept")
    if model is None:
        return kept.select("*", F.lit(None).cast("double").alias("grade"),
                           F.lit(None).cast("double").alias("good_chance"),
                           F.lit(True).alias("kept"))
    schema = kept.select("*", F.lit(0.0).alias("grade"),
                         F.lit(0.0).alias("good_chance")).schema
    top = min(good, len(model.thresholds)) - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tails = [model.tails(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([float(t.sum()) for t in tails],
                                          pa.float64()),
                 pa.array([float(t[top]) for t in tails], pa.float64())],
                names=schema.names)

    return kept.mapInArrow(run, schema).withColumn(
        "kept", F.col("good_chance") >= least)
