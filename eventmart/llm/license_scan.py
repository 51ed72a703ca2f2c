"""Search for licenses by ordered signature rules."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from eventmart.llm.license_rules import PHRASES, RULES

# Words are runs of digits, ASCII letters and all that is not ASCII; this table
# puts letters into lower case and a space in place of any other byte.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else
                   b if b >= 128 or chr(b).isalnum() else 32
                   for b in range(256))
PLACE = T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("strength", T.DoubleType()),
    T.StructField("first_word", T.LongType()),
    T.StructField("last_word", T.LongType()),
    T.StructField("phrase", T.BooleanType())])


class Rule(NamedTuple):
    label: str
    strength: float
    keyword: bytes
    signature: re.Pattern[bytes]
    phrase: bool


def parsed(lines: str, phrase: bool = False) -> list[Rule]:
    """The rules in ``lines``, one ``label | strength | keyword | signature``
    each."""
    found = []
    for line in filter(str.strip, lines.splitlines()):
        label, strength, keyword, signature = line.split(" | ", 3)
        found.append(Rule(label, int(strength) / 10, keyword.encode(),
                          re.compile(f" (?:{signature})(?= )".encode()),
                          phrase))
    return found


class Cover:
    """Intervals of which none contains another, to ask whether one of them
    contains a new one."""

    def __init__(self) -> None:
        self.starts: list[int] = []
        self.stops: list[int] = []

    def add(self, start: int, stop: int) -> bool:
        """Add an interval unless it lies within one that is here."""
        at = bisect_right(self.starts, start)
        if at and self.stops[at - 1] >= stop:
            return False
        # Those that the new one contains follow each other.
        first = bisect_left(self.starts, start)
        last = bisect_right(self.stops, stop)
        self.starts[first:last] = [start]
        self.stops[first:last] = [stop]
        return True


class Scanner:
    """Finds what ``rules`` match in a text, the earliest rule first."""

    def __init__(self, rules: list[Rule]):
        self.rules = rules
        self.by_keyword = defaultdict(list)
        for i, rule in enumerate(rules):
            self.by_keyword[rule.keyword].append(i)
        self.keywords = frozenset(self.by_keyword)

    def scan(self, text: str) -> tuple[int, list[tuple]]:
        """The number of words, and a ``PLACE`` for each match that stays."""
        words = text.encode().translate(WORD_BYTES).split()
        known = self.keywords.intersection(words)
        if not known:
            return len(words), []
        line = b" " + b" ".join(words) + b" "
        spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
        cover, found = Cover(), []
        for i in sorted(i for k in known for i in self.by_keyword[k]):
            label, strength, _, signature, phrase = self.rules[i]
            for match in signature.finditer(line):
                first, stop = np.searchsorted(spaces, match.span()).tolist()
                if cover.add(first, stop - 1) or phrase:
                    found.append((label, strength, first, stop - 1, phrase))
        return len(words), found


@lru_cache(4)
def _scanner(rules: str, phrases: str) -> Scanner:
    return Scanner(parsed(phrases, phrase=True) + parsed(rules))


def find_licenses(docs: DataFrame, rules: str = RULES,
                  phrases: str = PHRASES) -> DataFrame:
    """``docs`` with ``n_words`` and ``licenses``: the places in ``text`` that
    name a license, each with its label, strength (0 to 1), first and last word
    (from 0) and whether it is one of the plain ``phrases``.

    A match within that of an earlier rule is left out, but every place of a
    phrase stays.  A null text has no words.  Texts are searched one by one and
    as a whole.  Equal rows get equal results, an empty table none, and columns
    of these two names are replaced.
    """
    kept = docs.drop("n_words", "licenses")
    schema = T.StructType([*kept.schema, T.StructField("n_words", T.LongType()),
                           T.StructField("licenses", T.ArrayType(PLACE))])
    place = pa.struct([("label", pa.string()), ("strength", pa.float64()),
                       ("first_word", pa.int64()), ("last_word", pa.int64()),
                       ("phrase", pa.bool_())])
    names = PLACE.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _scanner(rules, phrases)
        for batch in batches:
            sizes, places = [], []
            for text in batch.column("text"):
                n, found = scanner.scan(text.as_py() or "")
                sizes.append(n)
                places.append([dict(zip(names, p)) for p in found])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(sizes, pa.int64()),
                 pa.array(places, pa.list_(place))], names=schema.names)

    return kept.mapInArrow(run, schema)
