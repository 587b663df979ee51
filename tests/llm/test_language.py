"""Cross-parsing against a plain greedy parse, and scripts with many letters."""

import random

import numpy as np

from shelfwise.llm import language
from tests.llm.test_text_operators import prose


def greedy(sample, text):
    """Longest matches of ``text`` in ``sample``; a code that the sample lacks is a phrase of its own."""
    n, at = 0, 0
    while at < len(text):
        length = 1
        while at + length < len(text) and text[at : at + length + 1] in sample:
            length += 1
        n, at = n + 1, at + length
    return n


def test_phrases_equal_a_greedy_parse(spark):
    r = random.Random(8)
    texts = [prose(i, r.randrange(1, 400)) for i in range(30)] + ["", "a", prose(99, 3000)]
    docs = spark.createDataFrame([(i, prose(500 + i, 90), "xy"[i % 2]) for i in range(8)], "doc_id long, text string, lang string")
    model = language.fit(docs, sample_documents=4, sample_chars=2000)
    samples = {lang: b"\1".join(model.codes(t.text[:2000]).tobytes() for t in sorted(docs.where(f"lang = '{lang}'").selectExpr("xxhash64(doc_id) AS h", "text").collect())) + b"\1" for lang in "xy"}
    coded = [model.codes(t) for t in texts]
    expected = [[greedy(samples[lang][:2000], own.tobytes()) for lang in "xy"] for own in coded]
    assert model.phrases(coded).tolist() == expected


def test_large_scripts_keep_their_letters_apart(spark):
    # Made-up languages that share a script of 3,000 letters but no words.
    r = random.Random(2)
    words = {lang: ["".join(chr(0x4E00 + r.randrange(3000)) for _ in range(2)) for _ in range(400)] for lang in ("p", "q")}
    rows = [(i, "".join(r.choices(words["pq"[i % 2]], k=80)), "pq"[i % 2]) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.identify(docs, language.fit(docs.where("doc_id < 100"))).where("doc_id >= 100").collect()
    assert all(row.lang_pred == row.lang for row in found) and len(found) == 100


def test_no_labelled_text(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, "en")], "doc_id long, text string, lang string")
    assert [(r.lang_pred, r.score) for r in language.identify(docs, language.fit(docs)).collect()] == [("und", 0.0)] * 2
    assert language.identify(docs.limit(0), language.fit(docs.limit(0))).count() == 0
