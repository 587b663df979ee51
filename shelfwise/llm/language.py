"""Language of a text by cross-parsing against labelled samples.

A suffix automaton of each language's sample text recognises exactly the
sample's substrings.  A text is cut greedily into the longest phrases that the
sample contains; the language whose sample needs the fewest bits for them wins.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
# The labelled sample: so many documents of a language, and characters of it in all.
SAMPLE_DOCUMENTS = 200
SAMPLE_CHARS = 40_000
# Codes: 0 is padding, 1 all that isn't a letter, 2 a letter that no sample has.  The most frequent letters have one of
# their own; any other is written as three digits, so that no letter of a large script passes for another.
LETTERS, DIGITS = 61, 32
_WIDTH = 3 + LETTERS + DIGITS
_NEW_PHRASE = 1 << 30


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``codes``; state 0 is the start."""
    step, link, longest, last = [{}], [-1], [0], 0
    for c in codes:
        new = len(step)
        step.append({})
        link.append(0)
        longest.append(longest[last] + 1)
        p, last = last, new
        while p != -1 and c not in step[p]:
            step[p][c] = new
            p = link[p]
        if p == -1:
            continue
        q = step[p][c]
        if longest[q] != longest[p] + 1:
            copy = len(step)
            step.append(dict(step[q]))
            link.append(link[q])
            longest.append(longest[p] + 1)
            while p != -1 and step[p].get(c) == q:
                step[p][c] = copy
                p = link[p]
            link[q], q = copy, copy
        link[new] = q
    return step


def _parser(codes: np.ndarray) -> np.ndarray:
    """Next state (times the table's width) for state and code; a bit marks where a new phrase begins."""
    step = suffix_automaton(codes.tolist())
    table = np.full((len(step), _WIDTH), _NEW_PHRASE, np.int32)
    for c, to in step[0].items():
        table[:, c] = to * _WIDTH | _NEW_PHRASE
    for state, own in enumerate(step[1:], 1):
        for c, to in own.items():
            table[state, c] = to * _WIDTH
    table[:, 0] = 0
    return table.ravel()


@dataclass
class LanguageModel:
    languages: list[str]
    letters: np.ndarray  # code of each code point
    parsers: list[np.ndarray]
    bits: np.ndarray  # cost of a phrase, by language

    def codes(self, text: str) -> np.ndarray:
        """Codes of the lower-cased text, with each run of other characters as one."""
        points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = self.letters[points]
        codes = codes[(codes != 1) | (np.diff(codes, prepend=1) != 0)]
        rare = codes >= _WIDTH
        if rare.any():
            number, digit = codes[rare].astype(np.int64) - _WIDTH, 3 + LETTERS
            digits = np.stack([number // DIGITS**2, number // DIGITS % DIGITS, number % DIGITS], axis=1) + digit
            repeats = np.where(rare, 3, 1)
            codes = np.repeat(codes, repeats)
            codes[np.repeat(rare, repeats)] = digits.ravel()
        return codes.astype(np.uint8)

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Phrases of each text by language.

        Texts lie one after another in lanes as long as the longest of them, and all lanes are parsed side by side.
        """
        total = np.zeros((len(texts), len(self.languages)), np.int64)
        length = max(map(len, texts), default=0) + 1  # padding after each text begins the next one anew
        begins, lane, used = [], 0, 0
        for text in texts:
            if used + len(text) + 1 > length:
                lane, used = lane + 1, 0
            begins.append(lane * length + used)
            used += len(text) + 1
        flat = np.zeros((lane + 1) * length, np.uint8)
        for begin, text in zip(begins, texts):
            flat[begin : begin + len(text)] = text
        columns, begins = np.ascontiguousarray(flat.reshape(-1, length).T), np.array(begins, np.int64)
        starts_phrase = np.zeros(columns.shape, np.uint8)
        for k, parser in enumerate(self.parsers):
            state = np.zeros(lane + 1, np.int32)
            for i, column in enumerate(columns):
                state = parser[state + column]
                starts_phrase[i] = state >> 30
                state &= _NEW_PHRASE - 1
            so_far = np.append(0, np.cumsum(starts_phrase.T.ravel(), dtype=np.int64))
            total[:, k] = so_far[begins + np.fromiter(map(len, texts), np.int64, len(texts))] - so_far[begins]
        return total

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """Language and score; the score is the language's posterior when bits count as -log2 likelihood."""
        if not self.languages:
            return pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": 0.0})
        coded = [self.codes(t) if isinstance(t, str) else np.zeros(0, np.uint8) for t in texts]
        lang, score = np.zeros(len(coded), np.int64), np.zeros(len(coded))
        waiting, size = [], 0
        # A few million characters at a time, of texts of similar length, so that their lanes are full.
        for n, i in enumerate(sorted(range(len(coded)), key=lambda i: len(coded[i])), 1):
            waiting.append(i)
            size += len(coded[i])
            if size > 4_000_000 or n == len(coded):
                cost = self.phrases([coded[k] for k in waiting]) * self.bits
                best = cost.min(axis=1, keepdims=True)
                score[waiting] = 1 / np.exp2(np.maximum(best - cost, -1000)).sum(axis=1)
                lang[waiting] = cost.argmin(axis=1)
                waiting, size = [], 0
        known = np.array([bool((c > 1).any()) for c in coded], bool)
        return pd.DataFrame({"lang_pred": np.where(known, np.array(self.languages, object)[lang], UNKNOWN), "score": np.where(known, score, 0.0)})


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
        sample_documents: int = SAMPLE_DOCUMENTS, sample_chars: int = SAMPLE_CHARS) -> LanguageModel:
    """Learn the languages of ``lang_col`` from a bounded sample of labelled rows.

    The sample has at most ``sample_documents`` rows of each language, those
    with the smallest hash of their id, and ``sample_chars`` characters in all.
    Of each text it takes the beginning, four times its even share of these characters
    at most, so that a long text doesn't stand for its language alone.  Rows without a
    label or text are left out.  If nothing is left, the model knows no language.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    order = Window.partitionBy("lang").orderBy("hash", "id")
    chosen = (
        docs.where(F.col(lang_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.xxhash64(id_col).alias("hash"))
        .withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= sample_documents).select("id").distinct()
    )
    each = 4 * sample_chars // sample_documents
    rows = (
        labelled.join(F.broadcast(chosen), F.col(id_col).eqNullSafe(F.col("id")), "left_semi")
        .select(F.col(lang_col).alias("lang"), F.substring(text_col, 1, each).alias("text"), F.xxhash64(id_col).alias("hash"))
        .orderBy("lang", "hash", "text").collect()
    )
    letters = Counter(c for row in rows for c in row.text.lower() if c.isalpha())
    of = np.ones(0x110000, np.uint16)
    of[[i for i in range(0x110000) if chr(i).isalpha()]] = 2
    for rank, (letter, _) in enumerate(letters.most_common(LETTERS + DIGITS**3)):
        of[ord(letter)] = 3 + rank if rank < LETTERS else _WIDTH + rank - LETTERS
    model = LanguageModel(sorted({row.lang for row in rows}), of, [], np.zeros(0))
    samples = [np.concatenate([np.append(model.codes(row.text), np.uint8(1)) for row in rows if row.lang == lang])[:sample_chars] for lang in model.languages]
    model.parsers = [_parser(s) for s in samples]
    model.bits = np.array([np.log2(len(s) + 1) for s in samples])
    return model


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row.

    Null texts and texts without a letter are ``und`` with score 0.  Of equally
    cheap languages the first by name wins, and a model without languages knows no text.
    Columns of those names are replaced, and one named ``_found`` is left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    predicted = F.pandas_udf(lambda texts: shared.value.predict(texts), "lang_pred string, score double")
    return docs.drop("lang_pred", "score").withColumn("_found", predicted(text_col)).select("*", "_found.*").drop("_found")


def held_out(id_col: str = "doc_id"):
    """True for the quarter of all ids that no model learns from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the labels of three quarters of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = identify(docs.select("doc_id", "text"), fit(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
