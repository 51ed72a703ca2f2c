"""Byte pairs, archives and vectors against references and brute force."""

import base64
import hashlib
import io
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from eventmart.llm import byte_pairs, graph, vectors, warc

TEXTS = ["", " ", "a", "  two  spaces ", "line\n\nbreaks \n here\n", "don't we'll",
         "tab\tand\rreturn", "é ü ß 你好 🙂🙂", "x" * 500, "1234 56,78.",
         "<|endoftext|>", "a\x1cb \x85 c", "word,word.\nNext. 'S", "...,, a.,"]


@pytest.fixture(scope="module")
def reference(ranks):
    lines = open(ranks, "rb").read().splitlines()
    return tiktoken.Encoding(
        "test", pat_str=byte_pairs.SPLIT_PATTERN, special_tokens={},
        mergeable_ranks={base64.b64decode(t): int(r)
                         for t, r in map(bytes.split, lines)})


def test_encoding_equals_reference_and_decodes(table, ranks, reference):
    rng = random.Random(4)
    texts = TEXTS + ["".join(rng.choice("abé .,\n\t'sTHE1 ") for _ in range(80))
                     for _ in range(200)]
    docs = table([*enumerate(texts), (-1, None)], "doc_id long, text string")
    encoded = byte_pairs.encode_texts(docs, ranks)
    found = byte_pairs.decode_ids(encoded, ranks).collect()
    assert len(found) == len(texts) + 1
    for row in found:
        ids = np.frombuffer(bytes(row.ids), "<u4").tolist()
        assert ids == reference.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_appending_and_editing_keep_the_table_exact(ranks):
    pairs, _ = byte_pairs.load(ranks)
    rng = random.Random(6)
    data = bytes(rng.choice(b"theraniong ") for _ in range(400))
    lasts = pairs.last_tokens(data)
    assert pairs.read_back(lasts) == pairs.merge(data)
    assert pairs.last_tokens(data + b"tion", lasts) == pairs.last_tokens(
        data + b"tion")
    for new in (b"", b"the", b"xyz" * 5):
        edited, table = pairs.edited(data, lasts, 100, 107, new)
        assert edited == data[:100] + new + data[107:]
        assert table == pairs.last_tokens(edited)


def test_archives_round_trip(table):
    rows = [(1, "http://a/ü\r\nX: y", "<p>é</p>"), (2, None, "<p>é</p>"),
            (3, "http://b", None), (4, "http://c", ""), (5, "http://d", "z" * 3_000_000),
            (5, "http://d", "z" * 3_000_000), (6, "http://e", "once\r\n\r\n")]
    pages = table(rows, "page_id long, url string, html string")
    folder = warc.archive_folder(pages)
    found = warc.read_archives(warc.write_archives(pages, folder),
                               folder).collect()
    assert len(found) == len(rows)
    for r in found:
        html = next(h for p, _, h in rows if p == r.page_id) or ""
        data = html.encode()
        last = max(p for p, _, h in rows if (h or "") == html)
        assert r.payload_bytes == len(data)
        assert r.payload_digest == base64.b32encode(
            hashlib.sha1(data).digest()).decode()
        if r.record_type == "revisit":
            assert r.refers_to == last
        else:
            assert r.page_id == last and r.refers_to is None
    full = [r.page_id for r in found if r.record_type == "response"]
    assert sorted(full) == [2, 4, 5, 6]


def test_damaged_archive_is_refused():
    member = warc.record(1, "http://a", b"payload", None, False, "now")
    assert len(list(warc.read_records(io.BytesIO(member * 3)))) == 3
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(member[:-20])))


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (102, 100)]
    found = graph.components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.root for r in found.collect()} == {
        **{i: 0 for i in range(1, 41)}, 101: 100, 102: 100}


def test_vectors_match_brute_force(table, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 100)
    rng = np.random.default_rng(8)
    base = rng.standard_normal((300, 24))
    near = base[:60].repeat(3, 0) + 0.12 * rng.standard_normal((180, 24))
    every = np.concatenate([base, near, base[:20]]).astype("f4")
    rows = [(i, v.tolist()) for i, v in enumerate(every)]
    rows += [(900, None), (901, []), (902, [0.0] * 24), (903, [None] * 24),
             (904, [float("nan")] * 24), (905, [1.0, 2.0]), (906, [2.0, 4.0])]
    found = {r.vec_id: r for r in vectors.near_vectors(table(
        rows, "vec_id long, embedding array<float>")).collect()}
    unit = every.astype("f8")
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    root = np.arange(len(every))
    for _ in range(10):
        root = np.array([root[row].min() for row in linked])
    for i in range(len(every)):
        assert found[i].n_links == linked[i].sum() - 1
        assert found[i].component_id == root[i]
    assert [found[i].n_links for i in range(900, 907)] == [0] * 5 + [1, 1]
    assert found[906].component_id == 905 and len(found) == len(rows)


def test_vectors_are_dealt_in_batches_no_larger_than_those_read():
    x = np.random.default_rng(3).standard_normal(500)
    cuts = sorted(x)[10::10]
    batch = pa.RecordBatch.from_pydict({
        "x": x, "copies": [1] * 500, **{c: [b"made up"] * 500 for c in (
            "node", "vector", "places")}})
    dealt = list(vectors._dealt(iter([batch]), cuts, 10.0))
    assert max(b.num_rows for b in dealt) <= 500
    # All blocks are in reach of each other here.
    assert sum(b.num_rows for b in dealt) == 500 * (len(cuts) + 1)


def test_large_tables_have_larger_blocks():
    assert [vectors._blocks(n) for n in (0, 5_000, 60_000, 500_000, 600_000)
            ] == [1, 2, 15, 16, 19]
