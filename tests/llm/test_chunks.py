"""Shared passages against a search of every stretch in every other document."""

import random

import pytest

from shelfwise.llm import chunks
from tests.llm.test_text_operators import documents, prose


def covered(texts, n):
    """Per text: for each character the smallest index that shares a stretch over it, or None."""
    holders = {}
    for i, text in enumerate(texts):
        for k in range(len(text or "") - n + 1):
            holders.setdefault(text[k : k + n], set()).add(i)
    found = []
    for text in texts:
        own = [None] * len(text or "")
        for k in range(len(own) - n + 1):
            held = holders[text[k : k + n]]
            if len(held) > 1:
                own[k : k + n] = [min(held) if x is None else min(x, min(held)) for x in own[k : k + n]]
        found.append(own)
    return found


@pytest.mark.parametrize("block", [chunks.BLOCK, 6])
def test_every_shared_stretch_is_found(spark, monkeypatch, block):
    monkeypatch.setattr(chunks, "BLOCK", block)  # the small one makes frequent seeds
    r = random.Random(6)
    passages = [prose(i, 60) for i in range(8)]
    texts = [None, "", "é" * 400, "é" * 150, passages[0]]
    for i in range(90):  # pieces of passages of any length, so that documents share more with some than with others
        parts = [prose(1000 + i, 5)]
        for _ in range(r.randrange(4)):
            own = r.choice(passages)
            begin = r.randrange(len(own) - 60)
            parts += [own[begin : begin + r.randrange(60, 300)], prose(2000 + r.randrange(9999), r.randrange(1, 12))]
        texts.append("".join(parts))
    texts += [texts[20]] * 9
    found = [[None] * len(text or "") for text in texts]
    for row in chunks.shared_passages(documents(spark, texts)).collect():
        assert row.end - row.start >= (chunks.MIN_SHARED if row.first_id != row.doc_id else 1)
        assert found[row.doc_id][row.start : row.end] == [None] * (row.end - row.start)
        found[row.doc_id][row.start : row.end] = [row.first_id] * (row.end - row.start)
    expected = covered(texts, chunks.MIN_SHARED)
    assert [[x is not None for x in own] for own in found] == [[x is not None for x in own] for own in expected]
    # What stays is what no earlier document has.
    assert [[x == i for x in own] for i, own in enumerate(found)] == [[x == i for x in own] for i, own in enumerate(expected)]


def test_a_longer_passage_of_later_documents(spark):
    texts, pairs = [], 30
    copied = [prose(5000 + i, 40)[:140] for i in range(pairs)]
    texts += [f"{prose(6000 + i, 20)}|{p[:100]}|{prose(7000 + i, 20)}" for i, p in enumerate(copied)]
    texts += [f"{prose(8000 + i, 20)}{'<['[k]}{p}{'>]'[k]}{prose(9000 + i, 20)}" for k in range(2) for i, p in enumerate(copied, k * 500)]
    found = {(row.doc_id, row.first_id): texts[row.doc_id][row.start : row.end] for row in chunks.shared_passages(documents(spark, texts)).collect()}
    assert found == {(i + pairs * k, i + pairs): p for i, p in enumerate(copied) for k in (1, 2)}
