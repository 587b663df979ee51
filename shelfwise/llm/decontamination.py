"""Benchmark passages that leaked into documents, with a few edits allowed."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Edits allowed in a passage, as a share of its characters.
EDIT_SHARE = 0.06
# Shorter passages only count as whole words: "art" isn't in "party".
WORD_CHARS = 24
# Characters of passages searched in one pass over the documents.
BLOCK_CHARS = 4_000_000

_PUNCTUATION_TO_SPACE = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def plain(text: str) -> str:
    """Lower-cased text with one space for each run of ASCII punctuation and white space."""
    return b" ".join(text.lower().encode().translate(_PUNCTUATION_TO_SPACE).split()).decode()


def edit_distance_within(pattern: str, text: str) -> tuple[int, int]:
    """Fewest edits that turn ``pattern`` into some part of ``text``, and where that part ends.

    Myers' algorithm: one column of the edit table lives in the bits of two
    integers and moves on by one character of ``text`` at a time.
    """
    masks: dict[str, int] = defaultdict(int)
    for i, c in enumerate(pattern):
        masks[c] |= 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    plus, minus, score = full, 0, len(pattern)
    best, end = score, 0
    for j, c in enumerate(text, 1):
        match = masks.get(c, 0)
        across = (((match & plus) + plus) ^ plus) | match | minus
        up, down = minus | (~(across | plus) & full), plus & across
        score += bool(up & top) - bool(down & top)
        up, down = up << 1, down << 1
        plus, minus = (down | ~(match | minus | up)) & full, up & (match | minus)
        if score < best:
            best, end = score, j
    return best, end


class PassageFinder:
    """Finds passages within their error budget.

    A passage with a budget of k edits is split into k + 1 pieces.  At least one
    of them is intact in any copy, so exact hits of pieces lead to every copy.
    """

    def __init__(self, passages: list[tuple[object, str]], edit_share: float):
        self.passages = [(key, text, int(len(text) * edit_share)) for key, text in passages]
        places = defaultdict(list)
        for i, (_, text, budget) in enumerate(self.passages):
            cuts = [len(text) * p // (budget + 1) for p in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:]):
                places[text[start:end]].append((i, end))
        self.pieces = ahocorasick.Automaton()
        for piece, where in places.items():
            self.pieces.add_word(piece, where)
        self.pieces.make_automaton()

    def find(self, text: str) -> list[tuple[object, int]]:
        """Key and fewest edits of each passage found in ``text`` (already plain)."""
        found, tried = {}, {}
        for last, where in self.pieces.iter(text):
            for i, end in where:
                start = last + 1 - end  # where the passage begins if nothing before the piece was edited
                if found.get(i) == 0 or tried.get(i) == start:
                    continue
                tried[i] = start
                _, passage, budget = self.passages[i]
                around = text[max(0, start - budget) : start + len(passage) + budget]
                edits = 0 if passage in around else edit_distance_within(passage, around)[0]
                if edits <= budget:
                    found[i] = min(edits, found.get(i, edits))
        return [(self.passages[i][0], edits) for i, edits in found.items()]


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text", edit_share: float = EDIT_SHARE) -> DataFrame:
    """``(id, item id, edits)`` for every benchmark passage in every document.

    Texts are compared as lower-case words without punctuation.  A copy may
    differ by ``edit_share`` of the passage's characters.  Passages under
    ``WORD_CHARS`` characters must begin and end with whole words.  Null and empty texts
    match nothing, and repeated rows give repeated results.  The benchmark is the query set: it is searched in
    blocks of bounded size, each in one pass over the documents.
    """
    spark = docs.sparkSession
    schema = f"{id_col} {docs.schema[id_col].dataType.simpleString()}, {item_col} {benchmark.schema[item_col].dataType.simpleString()}, edits int"
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where("text is not null").distinct()
    n_blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    found = None
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)) == block).collect()
        passages = [(r.item, p if len(p) >= WORD_CHARS else f" {p} ") for r in rows if (p := plain(r.text))]
        if not passages:
            continue
        shared = spark.sparkContext.broadcast(passages)
        part = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null").mapInPandas(
            _searcher(shared, edit_share, id_col, item_col), schema)
        found = part if found is None else found.union(part)
    return found if found is not None else spark.createDataFrame([], schema)


def _searcher(shared, edit_share: float, id_col: str, item_col: str):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = PassageFinder(shared.value, edit_share)
        for batch in batches:
            rows = [(i, key, edits) for i, text in zip(batch["id"], batch["text"]) for key, edits in finder.find(f" {plain(text)} ")]
            yield pd.DataFrame(rows, columns=[id_col, item_col, "edits"])

    return search


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the passage and its edits."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
