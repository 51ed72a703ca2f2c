"""Aligned tokens against a plain walk through both encodings."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from eventmart.llm import token_alignment
from eventmart.llm.packing import byte_letters

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_OF = {letter: b for b, letter in byte_letters().items()}


@pytest.fixture(scope="module")
def encoders():
    plain = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    plain.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")

    def a(text):
        return [(i, bytes(BYTE_OF[c] for c in plain.id_to_token(i)))
                for i in plain.encode(" " + text, add_special_tokens=False).ids]

    def b(text):
        return [(i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i)
                 else p.replace("▁", " ").encode())
                for i in pieces.encode(text) for p in [pieces.id_to_piece(i)]]

    return a, b


def groups(text, encoders):
    """The ids of both sides between common ends, found step by step."""
    sides = [e(text or "") for e in encoders]
    if not text or any(b"".join(t for _, t in s) != b" " + text.encode()
                       for s in sides):
        return []
    out, ends, now = [], [0, 0], ([], [])
    left = [s[::-1] for s in sides]
    while any(left):
        k = int(ends[0] > ends[1] or not left[0])
        i, token = left[k].pop()
        now[k].append(i)
        ends[k] += len(token)
        if ends[0] == ends[1]:
            out.append(now)
            now = ([], [])
    return out


def test_alignment_matches_a_plain_walk(table, encoders, monkeypatch):
    monkeypatch.setattr(token_alignment, "CHUNK_BYTES", 500)
    monkeypatch.setattr(token_alignment, "LARGE_GROUP", 3)
    rng = random.Random(5)
    texts = [None, "", " ", "\n", "▁", "a▁b c", "  two  spaces \n\n x", "one",
             "<|endoftext|> <s> </s>", "x" * 3000, "é🙂ﬁ\0 b", "tab\t.\x1c c",
             "again and again", "again and again", "line\nbreaks here.\n"]
    texts += ["".join(rng.choice("abé .,\n\t'sTHE1 ") for _ in range(90))
              for _ in range(60)]
    texts += [" ".join(rng.choice(["there", "nation", "über", "12", "."])
                       for _ in range(50)) for _ in range(20)]
    docs = table([(i, t, "s", "k") for i, t in enumerate(texts)] + [(1, "", "", "")],
                 "doc_id long, text string, n_a string, _links string")
    aligned = token_alignment.align_tokens(docs)
    found = token_alignment.with_link_counts(
        aligned, token_alignment.link_counts(aligned)).collect()
    assert len(found) == len(texts) + 1
    want = [groups(t, encoders) for t in texts]
    links = [Counter((a, b) for g in gs for a in g[0] for b in g[1])
             for gs in want]
    docs_with = Counter(pair for found in links for pair in found)
    most = {}
    for (a, _), n in docs_with.items():
        most[a] = max(n, most.get(a, 0))
    for r in found:
        gs, pairs = want[r.doc_id], links[r.doc_id]
        told = ";".join("|".join(",".join(map(str, side)) for side in g)
                        for g in gs)
        assert r.groups == told
        assert r.groups_sha256 == (
            hashlib.sha256(told.encode()).hexdigest() if gs else "")
        assert (r.n_a, r.n_b, r.n_groups) == (
            sum(len(g[0]) for g in gs), sum(len(g[1]) for g in gs), len(gs))
        assert r.n_links == sum(pairs.values())
        assert r.n_best == sum(n for p, n in pairs.items()
                               if docs_with[p] == most[p[0]])
        assert r.count_sum == sum(n * docs_with[p] for p, n in pairs.items())


def test_an_empty_table_has_no_alignment(table):
    aligned = token_alignment.align_tokens(
        table([], "doc_id long, text string", files=1))
    counts = token_alignment.link_counts(aligned)
    assert counts.count() == 0
    assert token_alignment.with_link_counts(aligned, counts).count() == 0


def test_texts_are_cut_between_words_only():
    assert token_alignment.pieces_of("a b\nc") == [" a", " b", "\nc"]
    assert token_alignment.pieces_of("a  b\n") == [" a  b\n"]
    assert token_alignment.pieces_of("a b  c d") == [" a", " b  c", " d"]
    for text in (" ", "\0a b", "a\tb c", "x\n\ny z"):
        assert "".join(token_alignment.pieces_of(text)) == " " + text
    assert np.all(token_alignment._same(np.array([1, 1, 2])) == [1, 0, 0])
