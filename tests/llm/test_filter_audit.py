"""The filter audit against removing documents one by one."""

import random
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from shelfwise.llm import filter_audit

FAILS = {
    "A": lambda t: len(t.split()) < 200,
    "B": lambda t: 100 * len(set(t.split())) < 50 * len(t.split()),
    "C": lambda t: 100 * sum("A" <= c <= "Z" for c in t) > 3 * len(t),
    "D": lambda t: any(c in "#$%&*|" for c in t),
}


def plain(docs):
    """``docs``: (part, failed filters, good, toxic)."""
    orders = ["".join(o) for o in permutations("ABCDE")]
    for part in {d[0] for d in docs}:
        own = [d for d in docs if d[0] == part]
        rows = []
        for order in orders:
            left = own
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                rows.append([part, order, step, len(left), len(gone), sum(name in d[1] for d in own) - len(gone), sum(d[1] == {name} for d in own),
                             sum(d[2] for d in gone), sum(d[3] for d in gone)])
        shapley = Counter()
        for row in rows:
            shapley[row[1][row[2] - 1]] += row[4]
        yield from (tuple(row + [shapley[row[1][row[2] - 1]]]) for row in rows)


def test_every_order_equals_plain_removal(spark, tmp_path):
    r = random.Random(9)
    texts = [None, "", " \t\v\f\r\n x y ", "A" * 10, "a & b", "a | b"]
    for _ in range(60):
        own = [f"w{r.randrange(r.choice([30, 4000]))}" for _ in range(r.choice([20, 199, 200, 260]))]
        texts.append(" ".join(w.upper() if r.random() < 0.05 else w for w in own) + r.choice(["", "", " #"]))
    rows = [(i, r.choice(texts), r.choice(["en", "de", "", None])) for i in range(300)] + [(4, "again", "de"), (4, "again", "de")]
    labels = {i: (r.randrange(2), r.randrange(2)) for i in range(0, 300, 3)}
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality long, toxic long").write.parquet(str(tmp_path / "labels.parquet"))
    first = {}
    for i, text, _ in rows:
        first[text or ""] = min(i, first.get(text or "", i))
    judged = [(lang or "", {n for n, fails in FAILS.items() if fails(_ascii_split(text))} | ({"E"} if first[text or ""] < i else set()), *labels.get(i, (0, 0))) for i, text, lang in rows]
    found = [tuple(row) for row in filter_audit.document_filter_audit(spark, str(tmp_path)).collect()]
    assert Counter(found) == Counter(plain(judged))


class _ascii_split(str):
    """A text whose words end at ASCII white space only; null is empty."""

    def __new__(cls, text):
        return super().__new__(cls, text or "")

    def split(self):
        return self.encode().split()


def test_no_documents_and_rows_without_ids(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "a"), (3, "a"), (None, "b"), (None, "b"), (5, "c")], "id long, digest string")
    assert Counter(map(tuple, filter_audit.with_repeats_marked(docs, "id", "digest").collect())) == Counter(
        {(None, "a", True): 2, (3, "a", False): 1, (None, "b", False): 2, (5, "c", False): 1})
    nothing = filter_audit.audit(docs.limit(0), {"X": F.col("id") > 1}, F.col("digest"), F.lit(True), F.lit(True))
    assert nothing.count() == 0
