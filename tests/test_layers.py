"""Layer writes: partition replacement, Gold merges and sessions."""

import datetime as dt
import os
import random
from decimal import Decimal
from itertools import groupby

from eventmart.operators.sessions import sessions


def _gold_rows(spark, rows):
    return spark.createDataFrame(rows,
                                 "event_date date, event_type string, "
                                 "event_count bigint, unique_users bigint, "
                                 "total_amount decimal(28,2), avg_amount "
                                 "double, last_event_at timestamp, "
                                 "_gold_aggregated_at timestamp")


def _files(path):
    out = {}
    for d, _, names in os.walk(path):
        for n in names:
            if n.endswith(".parquet"):
                p = os.path.join(d, n)
                out[p] = os.stat(p).st_mtime_ns
    return out


def test_sessions_match_brute_force(spark):
    random.seed(3)
    rows = []
    for user in range(4):
        t = dt.datetime(2024, 1, 1, 22)
        for _ in range(200):
            t += dt.timedelta(minutes=random.choice(
                [0, 1, 5, 29, 30, 31, 200, 60 * 20]))
            rows.append((user, t, random.choice(["purchase", "view"])))
    df = spark.createDataFrame(
        rows, "user_id long, event_time timestamp, event_type string")
    got = sorted(tuple(r) for r in sessions(df).collect())
    expect = []
    for user, group in groupby(sorted(rows), key=lambda r: r[0]):
        group = list(group)
        current = [group[0]]
        for r in group[1:]:
            if (r[1] - current[-1][1]).total_seconds() >= 1800:
                expect.append(current)
                current = [r]
            else:
                current.append(r)
        expect.append(current)
    expect = sorted((s[0][0], s[0][1], s[-1][1], len(s),
                     sum(r[2] == "purchase" for r in s)) for s in expect)
    assert got == expect
