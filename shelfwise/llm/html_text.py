"""Main text of web pages, with the page template deduced from pages of the same host.

Elements and texts that occur equally often on a host's pages form classes, and the
valid classes are nested into a tree by the elements they stand in.  What differs from
page to page fills the tree's slots.  The slot that takes in most of these words, over
all pages of the host, holds the main text.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A class of tokens belongs to the template if it is on this share of a host's pages, and on so many.
TEMPLATE_SHARE = 0.5
TEMPLATE_PAGES = 5
# The main slot is the innermost element with this share of the words outside the template.
SLOT_SHARE = 0.5
# Tasks that a single host's pages can spread over.
HOST_PARTS = 64

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|iframe|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)|([^<]+|<)", re.S | re.I)
_NAMES = re.compile(r"(?<![\w-])(class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

# Elements that stand in a line of text, so their tags don't end a block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q",
          "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Elements without an end tag.
VOID = {"area", "base", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that end an open one of the same name.
SELF_CLOSING = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
# Elements, and words in class, id or role, of what surrounds an article.  Inside it, where headings and sections are named
# after what they say, only elements and whole classes and roles count.
AROUND = {"nav", "aside", "footer", "form", "head", "button", "select", "dialog", "menu", "navbar", "navigation", "sidebar", "ad", "ads",
          "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo", "banner", "cookie", "cookies", "consent", "notice",
          "notices", "alert", "popup", "modal", "newsletter", "subscribe", "comment", "comments", "disqus", "breadcrumb", "breadcrumbs",
          "pagination", "share", "social", "related", "complementary", "contentinfo", "search", "login"}
# These are part of the page outside an article, and part of the article inside it.
HEADER = {"header", "masthead"}
ARTICLE = {"article", "main", "articlebody"}


class Element(NamedTuple):
    """An open element: its names from the root on, where it stands, and the tokens of the elements around it, its own last."""

    name: str
    path: str
    place: str
    tokens: tuple[int, ...]


def text_blocks(page: str) -> Iterator[tuple[Element, str]]:
    """The element and text of each block.

    The element's place is ``article``, ``around`` or ``page``.  Its path has the
    names of the open elements, without their classes and ids, which often name the
    single page.  Its token tells it from others of the same parent by its name, its
    classes without their numbers, and its place among those that are alike.
    """
    open_, parts, alike = [Element("", "", "page", ())], [], [Counter()]
    for m in _TOKEN.finditer(page):
        if m[5]:
            parts.append(m[5])
            continue
        if not m[3]:
            continue
        name = m[3].lower()
        if name == "br":
            parts.append(" ")
        elif name not in INLINE:
            if parts:
                if text := " ".join(html.unescape("".join(parts)).split()):
                    yield open_[-1], text
                parts = []
            if m[2] or name in SELF_CLOSING:
                for k in range(len(open_) - 1, 0, -1):
                    if open_[k].name == name:
                        del open_[k:], alike[k:]
                        break
                    if not m[2] and open_[k].name not in SELF_CLOSING:
                        break
            if not m[2] and name not in VOID:
                _, path, place, tokens = open_[-1]
                names, classes = {name}, ""
                if m[4]:
                    given = [(key.lower(), a or b or c) for key, a, b, c in _NAMES.findall(m[4])]
                    classes = re.sub(r"\d+", "0", " ".join(value for key, value in given if key == "class"))
                    if place == "article":
                        names.update(word for key, value in given if key in ("class", "role") for word in value.lower().split())
                    else:
                        names.update(re.split(r"[^a-z]+", " ".join(value for _, value in given).lower()))
                if place != "around":
                    if names & AROUND or place == "page" and names & HEADER:
                        place = "around"
                    elif names & ARTICLE:
                        place = "article"
                kind = f"{name} {classes}"
                alike[-1][kind] += 1
                own = _token(str(tokens[-1:]), kind, str(alike[-1][kind]))
                open_.append(Element(name, f"{path}/{name}", place, (*tokens, own)))
                alike.append(Counter())
    if text := " ".join(html.unescape("".join(parts)).split()):
        yield open_[-1], text


def _token(*parts: str) -> int:
    return xxhash.xxh64_intdigest("\0".join(parts).encode()) - (1 << 63)


class Part(NamedTuple):
    """A text or an element of a host's pages: the element around it, and its words and blocks on all pages."""

    token: int
    parent: int
    is_text: bool
    words: int
    blocks: int


def main_slot(parts: list[Part]) -> int:
    """The element whose slots hold the main text, or 0 if the host's elements don't tell.

    ``parts`` are the template's texts and the elements that are on enough pages.  They
    are nested by their parents, and the words of template texts are taken off all
    elements around them.  From the outermost element on, the one inside with most of the
    words is entered as long as it holds several blocks: a single block is a heading or
    a paragraph, not what holds them.
    """
    elements = {part.token: part for part in parts if not part.is_text}
    free = {token: part.words for token, part in elements.items()}
    inside = defaultdict(list)
    for part in parts:
        if not part.is_text:
            inside[part.parent].append(part.token)
            continue
        around = part.parent
        while around in elements:
            free[around] -= part.words
            around = elements[around].parent
    slot, words = 0, sum(free[token] for token in inside[0])
    while inside[slot]:
        most = max(inside[slot], key=lambda token: (free[token], token))
        if free[most] <= SLOT_SHARE * words or elements[most].blocks < 2:
            break
        slot, words = most, free[most]
    return slot


def page_templates(pages: DataFrame, share: float = TEMPLATE_SHARE, min_pages: int = TEMPLATE_PAGES) -> DataFrame:
    """``(host, template, slot)``: hashes of the texts, each in its element, that make up each host's template, and its main slot.

    ``pages`` has ``host``, ``page`` (a long that tells pages apart) and ``html``.
    A token is an element, or a text in its element, which counts as many tokens as it
    has words.  Tokens that occur equally often on every page have the same
    occurrence vector; its hash is summed up page by page, so no host's pages have
    to meet in one task.  Such a class is valid if it has more than one token and is
    on ``share`` of the host's pages: a single word that many pages happen to have
    is no template.  A host with fewer than ``min_pages`` pages has no template, as too
    little would tell its fixed texts from a story that it printed twice.
    """

    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, page, text in zip(batch["host"], batch["page"], batch["html"]):
                rows.append((host, page, 0, 1, 0, 0, 0, False))  # the page itself
                seen, words, blocks, parent = Counter(), Counter(), Counter(), {}
                for element, block in text_blocks(text):
                    if element.place != "around":
                        n, token = block.count(" ") + 1, _token(element.path, block)
                        seen[token] += 1
                        words[token] += n
                        parent.setdefault(token, element.tokens[-1] if element.tokens else 0)
                        for outer, own in zip((0, *element.tokens), element.tokens):
                            parent[own] = outer
                            words[own] += n
                            blocks[own] += 1
                rows += [(host, page, token, seen[token] or 1, words[token], blocks[token], outer, token in seen) for token, outer in parent.items()]
            yield pd.DataFrame(rows, columns=["host", "page", "token", "n", "words", "blocks", "parent", "is_text"])

    vectors = pages.mapInPandas(tokens, "host string, page long, token long, n int, words long, blocks int, parent long, is_text boolean").groupBy("host", "token").agg(
        F.count("*").alias("pages"), F.bit_xor(F.xxhash64("page", "n")).alias("vector"), F.sum("words").alias("words"),
        F.sum("blocks").alias("blocks"), F.min("parent").alias("parent"), F.max("is_text").alias("is_text"), F.sum("n").alias("n")).where(F.col("pages") >= min_pages)
    of_host = vectors.where("token = 0").select("host", F.col("pages").alias("all_pages"))
    part = F.struct("token", "parent", "is_text", "words", F.expr("cast(blocks / pages as int)").alias("blocks"))
    # A host has at most as many such tokens as two of its pages, as each is on half of them.
    classes = vectors.where("token != 0").join(of_host, "host").where(F.col("pages") >= share * F.col("all_pages")).groupBy("host", "pages", "vector").agg(
        F.sum(F.when(F.col("is_text"), F.col("words") / F.col("n")).otherwise(1)).alias("size"), F.collect_list(part).alias("parts"))
    nested = classes.select("host", F.filter("parts", lambda p: ~p["is_text"] | (F.col("size") > 1)).alias("parts")).groupBy("host").agg(F.flatten(F.collect_list("parts")).alias("parts"))

    def slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [[Part(p["token"], p["parent"], p["is_text"], p["words"], p["blocks"]) for p in own] for own in batch["parts"]]
            yield pd.DataFrame({"host": batch["host"], "template": [[p.token for p in own if p.is_text] for own in parts], "slot": [main_slot(own) for own in parts]})

    return nested.mapInPandas(slots, "host string, template array<long>, slot long")


def main_text(page: str, template: set[int], slot: int = 0) -> str:
    """What fills the template's slots in its main slot.

    If the page's host has no such slot, or the page nothing in it, names of elements tell
    the article from the rest.  An article that the template holds as a whole is then either a fixed part of the
    host's pages or one text under many addresses, so the longer of it and the rest
    of the page is taken.
    """
    blocks = [(element, text, _token(element.path, text) in template) for element, text in text_blocks(page) if element.place != "around"]
    if slot and (main := " ".join(text for element, text, fixed in blocks if slot in element.tokens and not fixed)):
        return main
    article, own, rest = (" ".join(text for element, text, fixed in blocks if element.place == wanted and not (fixed and slots_only))
                          for wanted, slots_only in (("article", False), ("article", True), ("page", True)))
    return own or max(article, rest, key=len)


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(id, url, text)`` of every page.

    Pages without a url count as one host.  Null and empty pages have an empty
    text; broken markup is read as far as it goes.  Repeated rows give repeated
    results.
    """
    host = F.lower(F.regexp_extract(F.coalesce(url_col, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("html"), host.alias("host"))
    templates = page_templates(rows.select("host", F.xxhash64("id", "url").alias("page"), "html"))

    def extracted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(page, set() if t is None else set(t), slot) for page, t, slot in zip(batch["html"], batch["template"], batch["slot"])]
            yield pd.DataFrame({id_col: batch["id"], url_col: batch["url"], "text": texts})

    # A host's pages are dealt over several keys, and its template is copied to each.
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("id", "url"), F.lit(HOST_PARTS)).cast("int"))
    copies = templates.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
    schema = f"{id_col} {pages.schema[id_col].dataType.simpleString()}, {url_col} string, text string"
    return dealt.join(copies, ["host", "part"], "left").select("id", "url", "html", "template", F.coalesce("slot", F.lit(0)).alias("slot")).mapInPandas(extracted, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
