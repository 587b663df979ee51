"""Importance resampling against a plain version of the whole computation."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from shelfwise.llm import resampling
from tests.llm.test_text_operators import prose


def plain(docs, targets, n_buckets, max_run, min_words, percent):
    def features(text):
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(own[i : i + n]) for n in range(1, max_run + 1) for i in range(len(own) - n + 1)]
        return len(own), [zlib.crc32(r.encode()) % n_buckets for r in runs]

    s, t = (Counter(b for text in texts for b in features(text)[1]) for texts in ([text for _, text in docs], targets))
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + n_buckets) / ((s[b] + 1) * (t.total() + n_buckets)))) for b in range(n_buckets)}
    rows = []
    for doc_id, text in docs:
        n_words, found = features(text)
        u = (int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        weight = sum(gain[b] for b in found)
        rows.append((doc_id, n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(u)))))
    ranked = sorted((r for r in rows if r[1] >= min_words), key=lambda r: (-r[4], r[0] is None, r[0] or 0))
    drawn = percent * len(ranked) // 100
    return ranked[:drawn], rows


def test_sample_equals_a_plain_sort(spark):
    r = random.Random(4)
    docs = [(i, prose(i, r.randrange(0, 60))) for i in range(600)] + [(7, prose(7, 30))] * 90 + [(None, prose(8, 30))] * 5
    docs += [(700, None), (701, ""), (702, "ÉTÉ été Été, a-b_c 1٣"), (703, "\0 ?!")]
    targets = [prose(1000 + i, 40) for i in range(20)] + [None, ""]
    target = spark.createDataFrame([(t,) for t in targets], "text string")
    # A column that clashes with a result's name is made up for the test.
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, rank string")
    for max_run, percent in ((1, 10), (2, 70)):
        found = [tuple(row) for row in resampling.resample(df, target, max_run=max_run, n_buckets=500, percent=percent).collect()]
        drawn, rows = plain(docs, targets, 500, max_run, 20, percent)
        assert Counter(f[:5] for f in found) == Counter(rows)
        by_rank = sorted((f for f in found if f[5] is not None), key=lambda f: f[5])
        assert [f[:5] for f in by_rank] == drawn
        assert [f[5] for f in by_rank] == list(range(1, len(drawn) + 1))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(none, none).count() == 0
    assert resampling.resample(spark.createDataFrame([(1, prose(1, 30))], "doc_id long, text string"), none, percent=100).first()["rank"] == 1
