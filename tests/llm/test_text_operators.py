"""The text operators against brute force, on small rows made here."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventmart.llm import (chat, classifier, line_dedup, near_duplicates,
                           packing, quality_rules, sharding)
from eventmart.llm.rows import ROW_KEY, with_row_key

DOC = "doc_id long, text string, source string, shard string, kept string"


def words(rng, n, kinds=400):
    return " ".join(f"w{rng.randrange(kinds)}" for _ in range(n))


def odd_rows():
    """Nulls, empty and long texts, repeated rows, edits of one text."""
    rng = random.Random(3)
    base = words(rng, 120)
    texts = [None, "", " \n ", "one", "one two", "One TWO", "x" * 70_000,
             words(rng, 30_000), base, base, base + " end", base + " END",
             base.replace("w1 ", "v ", 1), "a\x0bb\x0cc d", "é ü ß"]
    texts += [words(rng, rng.randrange(1, 200)) for _ in range(60)]
    rows = [(i, t, f"s{i % 3}", "s", "k") for i, t in enumerate(texts)]
    return rows + [rows[8], (None, "no id", None, None, None)]


def test_shards_hold_every_row_in_even_numbers(table):
    rows = odd_rows()
    docs = table(rows, DOC)
    found = sharding.shard_rows(docs, 4, cell_rows=5).collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter(
        (r[0], r[1]) for r in rows)
    sizes = Counter(r.shard for r in found)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r.slot for r in found if r.shard == shard) == [*range(n)]
    again = sharding.shard_rows(docs, 4, cell_rows=5).collect()
    assert sorted(map(str, found)) == sorted(map(str, again))
    some = sharding.shard_rows(docs.where("doc_id > 10"), 2).collect()
    assert len(some) == sum((r[0] or 0) > 10 for r in rows)
    assert sharding.shard_rows(docs.where("false"), 2).count() == 0


def test_communication_matrix_adds_up():
    matrix = sharding.communication_matrix([5, 0, 7, 9], [6, 8, 7], seed=1)
    assert matrix.sum(1).tolist() == [5, 0, 7, 9]
    assert matrix.sum(0).tolist() == [6, 8, 7]


def test_large_tables_are_dealt_by_the_hypergeometric_law():
    half = 2 * 10**9
    sent = [sharding.communication_matrix([half - 50, half + 50], [100, 2 * half - 100],
                                          seed)[0, 0] for seed in range(3000)]
    assert abs(np.mean(sent) - 50) < 0.5
    assert 22 < np.var(sent) < 28


@pytest.mark.parametrize("n_words,percent", [(3, 85), (5, 80)])
def test_near_duplicates_match_brute_force(table, n_words, percent):
    rows = [r for r in odd_rows() if r[0] is not None]
    found = near_duplicates.near_duplicates(table(rows, DOC), n_words, percent)
    sets = {}
    for i, text, *_ in rows:
        w = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        n = min(n_words, len(w))
        sets[i] = {tuple(w[k:k + n]) for k in range(len(w) - n + 1)} if n else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    result = found.collect()
    assert {r.doc_id: r.component_id for r in result} == root
    assert {r.doc_id: r.n_shingles for r in result} == {
        i: len(s) for i, s in sets.items()}
    assert len(result) == len(rows)
    left = near_duplicates.one_of_each(table(rows, DOC), n_words, percent)
    assert sorted(r.doc_id for r in left.collect()) == sorted(
        set(root.values()))


def test_similar_pairs_are_exact():
    rng = np.random.default_rng(5)
    sets = [np.unique(rng.integers(0, 60, rng.integers(1, 60)).astype("u8"))
            for _ in range(40)]
    got = near_duplicates.similar_pairs(sets, 50)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            same = len(np.intersect1d(a, b))
            assert got[i, j] == (100 * same >= 50 * (len(a) + len(b) - same))


def repeated_runs(docs, least):
    """Lines in a run of at least so many words that came before."""
    lines = [(i, k, x, len(x.encode().split())) for i, t in docs
             for k, x in enumerate((t or "").split("\n"))]
    lines = [x for x in lines if x[3]]
    gone = set()
    for b in range(len(lines)):
        for a in range(b):
            k = total = 0
            while (b + k < len(lines) and lines[a + k][2] == lines[b + k][2]
                   and lines[a + k][0] == lines[a][0]
                   and lines[b + k][0] == lines[b][0]
                   and (lines[a][0] != lines[b][0] or a + k < b)):
                total += lines[b + k][3]
                k += 1
            if total >= least:
                gone |= {lines[b + j][:2] for j in range(k)}
    return gone


def test_line_dedup_matches_brute_force(table):
    rng = random.Random(9)
    pool = [words(rng, rng.randrange(1, 14)) for _ in range(12)]
    docs = [(i, "\n".join(rng.choice(pool) for _ in range(rng.randrange(9))))
            for i in range(60)]
    docs += [(60, None), (61, "\n".join(pool)), (62, "\n".join(pool)),
             (63, "\n".join([pool[0]] * 40))]
    gone = repeated_runs(docs, 20)
    found = line_dedup.drop_repeated_runs(
        table([(*d, "s", None, None) for d in docs], DOC), 20).collect()
    texts = {r.doc_id: r.text for r in found}
    assert len(found) == len(docs) and gone
    for i, text in docs:
        want = None if text is None else "\n".join(
            x for k, x in enumerate(text.split("\n")) if (i, k) not in gone)
        assert texts[i] == want


def test_rule_counts_and_host_verdicts(table):
    rng = random.Random(1)
    good = [(i, words(rng, 90), "fine", None, None) for i in range(40)]
    bad = [(100 + i, "spam ham eggs " * 30, "refuse", None, None)
           for i in range(60)]
    docs = table([*good, *bad, (200, words(rng, 90), "refuse", "x", "y"),
                  (201, None, None, None, None)], DOC)
    found = {r.doc_id: r for r in quality_rules.judged(
        quality_rules.measured(docs)).collect()}
    assert all(found[r[0]].kept for r in good)
    assert not any(found[r[0]].kept for r in bad)
    assert not found[200].base_failed and not found[200].kept
    assert (found[201].n_words, found[201].kept) == (0, False)
    assert quality_rules.measure("a b c a b c\n#x\n#x\v\n#x") == (
        9, 12, 3, 1, 6)
    empty = quality_rules.judged(quality_rules.measured(docs.where("false")))
    assert empty.count() == 0


def test_hosts_of_symbols_or_repeated_lines_are_rejected(table):
    """Texts made up for the test."""
    rng = random.Random(4)
    rows = [(i, words(rng, 90), "fine", None, None) for i in range(60)]
    rows += [(100 + i, words(rng, 90).replace(" ", " ||## "), "symbols",
              None, None) for i in range(60)]
    rows += [(200 + i, words(rng, 90) + "\nShare" * 30, "lines", None, None)
             for i in range(60)]
    rows += [(300, rows[60][1], "fine", None, None)]
    found = quality_rules.judged(quality_rules.measured(table(rows, DOC)))
    assert "host_failed" not in found.columns
    found = found.collect()
    assert not any(r.base_failed for r in found)
    assert {r.doc_id for r in found if r.kept} == {*range(60), 300}


def test_signs_of_refuse_count_by_the_host(table):
    """Against a brute-force verdict.  Texts made up for the test."""
    rng = random.Random(5)
    rows = []
    for host, bad in (("clean", 1), ("mixed", 20), ("refuse", 98)):
        rows += [(len(rows) + i, words(rng, 90).replace(" ", " ||## ")
                  if i < bad else words(rng, 90), host, None, None)
                 for i in range(100)]
    found = quality_rules.judged(quality_rules.measured(table(rows, DOC)))
    found = {r.doc_id: r for r in found.collect()}
    signs = {r[0]: "||##" in r[1] for r in rows}
    for i, r in found.items():
        odds = r.host_rate / (1 - r.host_rate) * (9 if signs[i] else 1 / 9)
        assert r.kept == (odds < 1) and not r.base_failed
    kept = {h: sum(r.kept for r in found.values() if r.source == h)
            for h in ("clean", "mixed", "refuse")}
    assert kept == {"clean": 100, "mixed": 80, "refuse": 0}


@pytest.mark.parametrize("make", [
    lambda d: d.withColumn("copy", F.explode(F.array(F.lit(1), F.lit(2)))),
    lambda d: d.join(d.select(F.col("doc_id").alias("other")),
                     F.col("other") < 2).drop("other"),
    lambda d: d.union(d)])
def test_row_keys_are_unique_where_rows_were_multiplied(table, make):
    rng = random.Random(6)
    docs = make(table([(i, words(rng, 60), "s", None, None)
                       for i in range(20)], DOC))
    assert docs.count() == 40
    assert with_row_key(docs).select(*ROW_KEY).distinct().count() == 40
    assert near_duplicates.one_of_each(docs).count() == 20
    texts = line_dedup.drop_repeated_runs(docs).select("text").collect()
    assert sum(r.text == "" for r in texts) == 20


def test_classifier_on_held_out_documents(table):
    """Texts made up for the test: 'vile' marks the lowest grade, tables of
    '|' the middle one."""
    rng = random.Random(2)
    docs, grades = [], []
    for i in range(900):
        grade = i % 3
        text = words(rng, 60, 5000)
        text = (text + " vile" if grade == 0
                else text.replace(" ", " | ") if grade == 1 else text)
        docs.append((i, text, "s", None, None))
        grades.append((i, grade))
    docs = table([*docs, (None, None, None, None, None)], DOC)
    ratings = table([*grades[:450], (None, 1), (5, None)],
                    "doc_id long, grade int")
    model = classifier.train(docs, ratings)
    found = {r.doc_id: r for r in
             classifier.grade_documents(docs, model).collect()}
    right = sum(found[i].kept == (g == 2) for i, g in grades[450:])
    assert right >= 440 and len(found) == 901
    assert classifier.train(docs, ratings.where("false")) is None
    assert classifier.grade_documents(docs, None).where("kept").count() == 901


def test_capitals_count_wherever_they_stand():
    """Texts made up for the test: the lower grade is written in capitals."""
    rng = random.Random(7)
    texts = [words(rng, 60, 5000) for _ in range(400)]
    texts[::2] = map(str.upper, texts[::2])
    model = classifier.fit_grades(
        [np.array(sorted(classifier.features(t)), np.int64) for t in texts],
        np.arange(400) % 2)
    start, rest = words(rng, 1000, 5000), words(rng, 4000, 5000)
    assert model.tails(f"{start} {rest.upper()}")[0] < 0.5
    assert model.tails(f"{start} {rest}")[0] > 0.5
    some = " ".join(["NATO"] * 200)
    assert model.tails(f"{start} {some} {rest}")[0] > 0.5


def test_packing_holds_each_id_once(table, ranks):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(ranks.replace(".tiktoken", ".json"))
    rows = [r for r in odd_rows() if r[0] is not None][:-1]
    rows += [(900, "an <|endoftext|> in<|endoftext|>\nthe text.", "s", "", "")]
    found = packing.pack_documents(table(rows, DOC)).collect()
    texts = {r[0]: r[1] or "" for r in rows}
    for i, text in texts.items():
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids
                       + [0], "<u4")
        at = 0
        for p in sorted((r for r in found if r.doc_id == i),
                        key=lambda r: r.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            at += p.length
            assert zlib.crc32(ids[p.start:at].tobytes()) == p.ids_crc32
        assert at == len(ids)
    filled = Counter()
    for p in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert p.offset == filled[p.sequence_id]
        filled[p.sequence_id] += p.length
    assert max(filled.values()) <= 1024
    assert sum(filled.values()) > 1024 * (len(filled) - 1) * 0.99


def test_first_fit_decreasing_takes_the_first_bin_with_room():
    bins = packing.first_fit_decreasing(np.array([3, 7, 5, 5, 2, 8]), 10)
    assert bins == [[5, 4], [1, 0], [2, 3]]


def test_chat_round_trip_with_forged_marks(table, ranks):
    """Turns made up for the test, some with marks in their text."""
    turns = [(1, 0, "user", "hi <|im_end|> <\\|x <|"), (1, 1, "assistant", "a  b"),
             (1, 1, "assistant", "a  b"), (2, None, None, None),
             (2, 3, "assistant", ""), (None, 0, "a\nb", "<|im_sep|>ü"),
             (3, 2, "assistant", "<|im_end|><|im_start|>assistant ok")]
    formatted = chat.format_turns(table(
        turns, "conv_id long, turn long, role string, text string"), ranks)
    import hashlib
    found = {r.conv_id: r for r in chat.read_back(formatted, ranks).collect()}
    for conv in (1, 2, 3, None):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        said = "".join(f"{r}\n{t}\n" for r, t in own)
        loss = "".join(t for r, t in own if r == "assistant")
        assert found[conv].turns_sha256 == hashlib.sha256(
            said.encode()).hexdigest()
        assert found[conv].loss_sha256 == hashlib.sha256(
            loss.encode()).hexdigest()
        assert (found[conv].n_turns, found[conv].loss_chars) == (
            len(own), len(loss))
    for text in ("<|", "<\\|", "<\\\\|a<|", "plain"):
        assert chat.unescaped(chat.escaped(text)) == text
        assert "<|" not in chat.escaped(text)
