"""Quality rules on documents, with verdicts on whole hosts."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmart.llm.rows import stored

# Words are runs of other characters than these.
BREAKS = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MOST_REPEATED = 50  # hundredths of a text's words
# These two are signs of refuse, which count by the text's host.
MOST_SYMBOLS = 10  # hundredths of a text's characters, without breaks
MOST_DUP_LINES = 50  # hundredths of a text's lines that hold words
# How many times likelier a text with such a sign is refuse than its host's
# failure rate says, and a text without one is not.
SIGN_ODDS = 9
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines",
          "n_repeat_words")


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    seen, total, until = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if seen[window] > 1:
            total += i + 3 - max(until, i)
            until = i + 3
    return total


def measure(text: str | None) -> tuple[int, int, int, int, int]:
    """The counts named in ``COUNTS``; a null text has no words."""
    text = text or ""
    data = text.encode()  # bytes split at space and 9 to 13 only, as words do
    words = data.split()
    lines = [x for x in data.split(b"\n") if x.strip()]
    return (len(words), len(text) - sum(map(text.count, BREAKS)),
            sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(words))


def filled_lines(text: str | None) -> int:
    """Lines that hold words."""
    return sum(map(bool, map(bytes.strip, (text or "").encode().split(b"\n"))))


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with a long column for each of ``COUNTS``, with
    ``base_failed``: under 50 words, or over half of them in repeated
    three-word windows, and with ``host_failed``: that, or over a tenth
    symbols, or over half of the lines repeated.  Columns of these names are
    replaced."""
    kept = docs.drop(*COUNTS, "base_failed", "host_failed")
    schema = T.StructType([*kept.schema, *(
        T.StructField(c, T.LongType()) for c in (*COUNTS, "_lines"))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            found = [(*measure(t), filled_lines(t)) for t in texts]
            columns = list(zip(*found)) or [()] * (len(COUNTS) + 1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(c, pa.int64()) for c in columns)],
                names=schema.names)

    return kept.mapInArrow(run, schema).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words")
           > MOST_REPEATED * F.col("n_words"))).withColumn(
        "host_failed", F.col("base_failed")
        | (100 * F.col("n_symbols") > MOST_SYMBOLS * F.col("word_chars"))
        | (100 * F.col("n_dup_lines") > MOST_DUP_LINES * F.col("_lines"))
    ).drop("_lines")


def host_rates(judged: DataFrame, host: str = "source") -> DataFrame:
    """Per host, its documents, failures and shrunk failure ``rate``.

    The prior is a beta law with the mean and the variance that the hosts'
    own rates show, less the variance that chance gives hosts of their size;
    a host of few documents therefore stays near the mean of all hosts.
    """
    hosts = judged.groupBy(host).agg(
        F.count("*").alias("docs"),
        F.count_if("host_failed").alias("failures"))
    share = F.col("failures") / F.col("docs")
    prior = hosts.agg(
        (F.sum("failures") / F.sum("docs")).alias("mean"),
        F.coalesce(F.var_samp(share), F.lit(0.0)).alias("spread"),
        F.avg(1 / F.col("docs")).alias("noise"))
    chance = F.col("mean") * (1 - F.col("mean"))
    true = F.greatest(F.col("spread") - chance * F.col("noise"),
                      chance * 0.001)
    weight = F.when(chance > 0, F.greatest(chance / true - 1, F.lit(1.0))
                    ).otherwise(1.0)
    return (hosts.join(F.broadcast(prior.select("mean", weight.alias("w"))))
            .select(host, "docs", "failures",
                    ((F.col("failures") + F.col("mean") * F.col("w"))
                     / (F.col("docs") + F.col("w"))).alias("rate")))


def judged(counted: DataFrame, host: str = "source") -> DataFrame:
    """The result of ``measured`` with ``host_rate`` and ``kept`` in place of
    ``host_failed``.

    A document is kept when it passes the base rules and is more likely sound
    than refuse.  Its host's shrunk failure rate says how likely that is at
    first; many symbols or repeated lines then speak against it by nine to one,
    and their absence for it.  So a host that serves a tenth refuse or more loses
    the texts with such signs, one of nine tenths or more loses all its texts,
    and any other keeps both, as a sign there is likely a rule's mistake.
    Documents without a host form one host together.  The measured rows are
    stored once, as hosts can be judged only after all their documents; hosts
    are counted before they are shuffled, so a large one is no burden.
    """
    every = stored(counted.drop("host_rate", "kept"), "measured")
    rates = host_rates(every, host).select(
        F.col(host).alias("_host"), F.col("rate").alias("host_rate"))
    # The odds of refuse, multiplied out so that a rate of 1 divides nothing.
    rate = F.col("host_rate")
    sound = F.when(F.col("host_failed"), SIGN_ODDS * rate < 1 - rate
                   ).otherwise(rate < SIGN_ODDS * (1 - rate))
    return (every.join(rates, F.col(host).eqNullSafe(F.col("_host")), "left")
            .withColumn("kept", ~F.col("base_failed") & sound)
            .drop("_host", "host_failed"))
