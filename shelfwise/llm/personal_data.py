"""Personal data in texts: exact patterns, and a classifier that learns from votes of weak labelers.

Four patterns give the certain finds.  Wider patterns give candidates, such as a
card number with a wrong check digit or a phone number without a country code.
Labelers vote on each candidate; expectation-maximisation estimates how reliable
each of them is, without any labelled text, and a classifier is trained on the
resulting probabilities.  All work on texts is done by Spark's own functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

# Each pattern finds the same as its plain form (in comments), but never reads a long run of characters twice.
BASE = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
    # [0-9]([ -]?[0-9])+ with 16 digits or more
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
CANDIDATES = {
    "email": r"[A-Za-z0-9._%+-]{1,64} ?[\[(](?:at|AT)[\])] ?[A-Za-z0-9-]{1,63}(?:(?:\.| ?[\[(](?:dot|DOT)[\])] ?)[A-Za-z0-9-]{1,63})+",
    "ip": r"(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}",
    "card": r"(?:[0-9]{4}[ -]?){3}[0-9]{1,7}(?![0-9])|[0-9]{4}[ -]?[0-9]{6}[ -]?[0-9]{5}(?![0-9])",
    "phone": r"(?:\+?[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-][0-9]{4}(?![0-9])",
}
_ANY_CANDIDATE = r"(?<![0-9A-Za-z._+:-])(?:" + "|".join(CANDIDATES.values()) + ")"

# Words before a span that speak for personal data, and those that speak for another kind of number.
CUES_FOR = "mail|phone|tel|telephone|mobile|call|fax|card|visa|mastercard|ip|address|contact|telefon|karte|adresse|téléphone|carte|courriel|teléfono|tarjeta|correo"
CUES_AGAINST = "version|isbn|issn|doi|article|section|order|invoice|serial|part|license|licence|release|figure|table|page"
LABELERS = ("format", "gazetteer", "context", "alone")
EM_ROUNDS, FIT_ROUNDS = 50, 500


def spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` as ``(start, end, value)``, in code points."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("out"))
    return F.aggregate(F.arrays_zip(between.alias("gap"), found.alias("value")), start, lambda seen, x: F.when(x["value"].isNull(), seen).otherwise(F.struct(
        (seen.at + F.length(x["gap"]) + F.length(x["value"])).alias("at"),
        F.concat(seen.out, F.array(F.struct(
            (seen.at + F.length(x["gap"])).alias("start"), (seen.at + F.length(x["gap"]) + F.length(x["value"])).alias("end"), x["value"].alias("value")))).alias("out"))),
        lambda seen: seen.out)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a number fits: every second digit from the right counts double."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + b) % 10 == 0


def _holds(kind: str, span: Column) -> Column:
    """What a match of a base pattern must fulfil besides."""
    value = span.value
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.regexp_like(part, F.lit("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")))
    if kind == "card":
        return F.length(_digits(value)).between(16, 19) & passes_luhn(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def with_finds(docs: DataFrame, text_col: str) -> DataFrame:
    """Add ``_base`` (spans of the base patterns by kind) and ``_wide`` (candidates with kind and votes)."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    some = {"email": text.contains("@"), "ip": F.lit(True), "card": F.lit(True), "phone": text.contains("+")}
    raw = docs.withColumns({f"_{k}": F.when(some[k], spans(text, BASE[k])).otherwise(none) for k in KINDS} | {"_any": spans(text, _ANY_CANDIDATE)})
    base = F.struct(*[F.filter(F.col(f"_{k}"), partial(_holds, k)).alias(k) for k in KINDS])
    return raw.withColumns({"_base": base, "_wide": F.transform("_any", lambda s: _judged(s, text))}).drop("_any", *[f"_{k}" for k in KINDS])


def _judged(span: Column, text: Column) -> Column:
    """A candidate with its kind and a vote of each labeler: 1 for personal data, -1 against, 0 if it can't tell."""
    value, n = span.value, F.length(_digits(span.value))
    kind = F.when(F.regexp_like(value, F.lit(r"[\[(](?:at|AT)[\])]")), "email").when(value.contains(":"), "ip").when(n >= 13, "card").otherwise("phone")
    before = F.lower(F.substring(text, F.greatest(F.lit(1), span.start - 19), F.least(F.lit(20), span.start)))
    after = F.substring(text, span.end + 1, F.lit(1))
    vote = lambda good, bad: F.when(good, 1).when(bad, -1).otherwise(0)
    usual = F.when(kind == "card", n.between(15, 16)).when(kind == "phone", n.between(10, 12)).otherwise(F.lit(True))
    # First digits of card issuers; area codes never start with 0 or 1; common top-level domains.
    known = F.when(kind == "card", F.regexp_like(value, F.lit("^[3-6]"))).when(kind == "phone", F.regexp_like(value, F.lit(r"^\+|^\(?[2-9]"))).when(
        kind == "email", F.regexp_like(value, F.lit("(?i)(?:com|org|net|edu|gov|de|fr|es|uk)$"))).otherwise(F.lit(False))
    return F.struct(
        span.start.alias("start"), span.end.alias("end"), kind.alias("kind"),
        vote(usual, ~usual).alias("format"), vote(known, F.lit(False)).alias("gazetteer"),
        vote(F.regexp_like(before, F.lit(rf"\b(?:{CUES_FOR})\b\W*$")), F.regexp_like(before, F.lit(rf"\b(?:{CUES_AGAINST})\b\W*$"))).alias("context"),
        vote(F.regexp_like(after, F.lit(r"^[\s.,;:!?)#$%&*]?$")), F.regexp_like(after, F.lit(r"^[\w=/-]"))).alias("alone"))


@dataclass
class SpanClassifier:
    """A linear rule on a candidate's votes, and what was learned of the labelers."""

    bias: float
    weights: dict[str, float]
    reliability: dict[str, float]

    def accepts(self, candidate: Column) -> Column:
        return sum((candidate[k] * w for k, w in self.weights.items()), F.lit(self.bias)) > 0


def learn(votes: list[tuple[tuple[int, ...], int]]) -> SpanClassifier:
    """Estimate the labelers' reliabilities from ``(votes, count)`` and train the classifier on the result.

    Labelers are taken to err independently, each as often on either side.
    They start as right in four votes of five, which also counts as a few
    observations, so that with no or few candidates they keep that weight.
    """
    sigmoid = lambda x: 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))
    right, prior = [0.8] * len(LABELERS), 0.5
    for _ in range(EM_ROUNDS):
        yes = [sigmoid(math.log(prior / (1 - prior)) + sum(v * math.log(r / (1 - r)) for v, r in zip(own, right))) for own, _ in votes]
        prior = (5 + sum(p * n for p, (_, n) in zip(yes, votes))) / (10 + sum(n for _, n in votes))
        for k in range(len(LABELERS)):
            cast = [(p if own[k] > 0 else 1 - p, n) for p, (own, n) in zip(yes, votes) if own[k]]
            right[k] = (8 + sum(p * n for p, n in cast)) / (10 + sum(n for _, n in cast))
    rows = [((1, *own), p, n) for p, (own, n) in zip(yes, votes)] if votes else []
    rows += [((1, *[v] * len(LABELERS)), float(v > 0), 1) for v in (1, -1)]  # agreement decides
    total, weights = sum(n for _, _, n in rows), [0.0] * (1 + len(LABELERS))
    for _ in range(FIT_ROUNDS):
        errors = [(x, n * (p - sigmoid(sum(a * w for a, w in zip(x, weights))))) for x, p, n in rows]
        weights = [w + sum(x[k] * e for x, e in errors) / total - 1e-4 * w for k, w in enumerate(weights)]
    return SpanClassifier(weights[0], dict(zip(LABELERS, weights[1:])), dict(zip(LABELERS, right)))


def fit(docs: DataFrame, text_col: str = "text") -> SpanClassifier:
    """Learn from the candidates of all texts.  Only counts of vote patterns, 81 at most, reach the driver."""
    found = with_finds(docs.select(text_col), text_col).select(F.explode("_wide").alias("c")).groupBy(*[f"c.{k}" for k in LABELERS]).count()
    return learn(sorted((tuple(row[k] for k in LABELERS), row["count"]) for row in found.collect()))


def find_personal_data(docs: DataFrame, model: SpanClassifier, text_col: str = "text") -> DataFrame:
    """Add ``base`` and ``spans``: arrays of ``(kind, start, end)``, by kind and start, in code points.

    ``base`` has what the base patterns find; ``spans`` also has the candidates
    that the classifier accepts, unless they overlap a base span.  Null and empty
    texts have none.  Columns of these names are replaced.
    """
    found = with_finds(docs.drop("base", "spans"), text_col)
    entry = lambda i, s: F.struct(F.lit(i).alias("nth"), s.start.alias("start"), s.end.alias("end"), F.lit(KINDS[i]).alias("kind"))
    listed = F.concat(*[F.transform(F.col("_base")[k], partial(entry, i)) for i, k in enumerate(KINDS)])
    found = found.withColumn("_listed", listed)
    nth = lambda c: F.array_position(F.array(*map(F.lit, KINDS)), c.kind).cast("int") - 1
    more = F.filter("_wide", lambda c: model.accepts(c) & ~F.exists("_listed", lambda s: (s.start < c.end) & (c.start < s.end)))
    both = F.array_sort(F.concat("_listed", F.transform(more, lambda c: F.struct(nth(c).alias("nth"), c.start.alias("start"), c.end.alias("end"), c.kind.alias("kind")))))
    plain = lambda spans: F.transform(spans, lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end")))
    return found.withColumns({"base": plain(F.col("_listed")), "spans": plain(both)}).drop("_base", "_wide", "_listed")


def redact(docs: DataFrame, model: SpanClassifier, text_col: str = "text") -> DataFrame:
    """``docs`` with every span replaced by its kind in brackets, such as ``[email]``; null texts stay null."""
    found = find_personal_data(docs.withColumn("_row", F.struct("*")).select("_row", F.col(text_col).alias("_text")), model, "_text")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    in_order = F.array_sort(F.transform("spans", lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), s.kind.alias("kind"))))
    done = F.aggregate(in_order, start, lambda seen, s: F.struct(
        F.greatest(seen.at, s.end).alias("at"),
        F.concat(seen.out, F.substring(F.col("_text"), seen.at + 1, F.greatest(F.lit(0), s.start - seen.at)),
                 F.when(s.start >= seen.at, F.concat(F.lit("["), s.kind, F.lit("]"))).otherwise("")).alias("out")),
        lambda seen: F.concat(seen.out, F.substring(F.col("_text"), seen.at + 1, F.length("_text"))))
    text = F.when(F.size("spans") > 0, done).otherwise(F.col("_text"))
    return found.select(*[text.alias(c) if c == text_col else F.col("_row")[c].alias(c) for c in docs.columns])


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the base spans, and all spans."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs, fit(docs))
    joined = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    is_kind = lambda kind, s: s.kind == kind
    counts = [F.size(F.filter("base", partial(is_kind, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))
