"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.stored import stored

SHINGLE_WORDS = 3
MAX_BITS = 3
# A bucket with more members than this is compared tile by tile.
TILE = 2048

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64 majority bits of the XXH64 values (seed 42) of a text's word shingles.

    ASCII letters are lower-cased and words end at ASCII white space.  A text
    with fewer words than a shingle has one shingle of all its words; without
    words (or null) the fingerprint is 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), 42) for i in range(n)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, 4096):  # a long text's bits are counted in pieces
        bits = np.unpackbits(hashes[start : start + 4096].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.uint16)
    return int(np.packbits(ones * 2 > n).view(">u8")[0])


def with_fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(id, fingerprint)`` of every row; the fingerprint's 64 bits are held in a signed long."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.fromiter((fingerprint(t, shingle_words) for t in batch["text"]), np.uint64, len(batch))
            yield pd.DataFrame({"id": batch["id"], "fingerprint": values.view(np.int64)})

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
        hashed, f"id {id_type}, fingerprint long")


def _block_keys(max_bits: int) -> list[tuple[int, int]]:
    """(number, mask) of each choice of two among ``max_bits`` + 2 blocks of the 64 bits.

    ``max_bits`` differing bits leave at least two blocks untouched, so close
    fingerprints agree under at least one of the masks.
    """
    n = max_bits + 2
    edges = [64 * i // n for i in range(n + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [(i, a | b) for i, (a, b) in enumerate(combinations(masks, 2))]


def _links_of_runs(tile: np.ndarray, prints: np.ndarray, node: np.ndarray, max_bits: int) -> list[pd.DataFrame]:
    """Links that join what is close within each run of equal ``tile`` values.

    Pairs are compared at growing distance in the run.  A pair is returned only
    while its ends aren't joined yet, so a run of n rows gives about n links,
    not n squared.
    """
    n, found = len(tile), []
    ends = np.searchsorted(tile, tile, side="right")
    group, left, step = np.arange(n), np.arange(n), 1
    while len(left := left[left + step < ends[left]]):
        right = left + step
        close = np.bitwise_count(prints[left] ^ prints[right]) <= max_bits
        new = close & (group[left] != group[right])
        if new.any():
            a, b = left[new], right[new]
            found.append(pd.DataFrame({"a": node[a], "b": node[b]}))
            while True:  # join the groups of the new pairs
                low = np.minimum(group[a], group[b])
                before = group.copy()
                np.minimum.at(group, group[a], low)
                np.minimum.at(group, group[b], low)
                group = group[group]
                if (group == before).all():
                    break
        step += 1
    return found


def close_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect the rows of ``prints (node long, fingerprint long)`` within ``max_bits``.

    Fingerprints are expected to be distinct.  They meet in buckets of equal
    blocks.  A bucket of more than ``TILE`` rows is dealt into parts, and every
    two parts are compared in a task of their own, so no bucket has to fit into
    one task and none is cut.
    """
    masks = _block_keys(max_bits)
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    keys = F.array(*[F.struct(F.lit(i).alias("block"), F.col("fingerprint").bitwiseAND(F.lit(signed(m))).alias("bits")) for i, m in masks])
    rows = prints.select("node", "fingerprint", F.explode(keys).alias("key")).select("node", "fingerprint", F.xxhash64("key.block", "key.bits").alias("bucket"))
    parts = rows.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket", F.ceil(F.col("n") / TILE).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("fingerprint", F.lit(1)), F.col("parts")).cast("int")
    tiles = (
        rows.join(parts, "bucket").withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("tile"), "node", "fingerprint")
    )

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = pd.concat([rest, batch]) if rest is not None else batch
            tile = batch["tile"].to_numpy()
            done = int(np.searchsorted(tile, tile[-1]))  # the last run may go on in the next batch
            rest = batch.iloc[done:]
            yield from runs(batch.iloc[:done])
        if rest is not None:
            yield from runs(rest)

    def runs(batch: pd.DataFrame) -> list[pd.DataFrame]:
        return _links_of_runs(batch["tile"].to_numpy(), batch["fingerprint"].to_numpy().view(np.uint64), batch["node"].to_numpy(), max_bits)

    return tiles.repartition("tile").sortWithinPartitions("tile").mapInPandas(linked, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(id, fingerprint, component_id)`` of every row of ``docs``.

    Rows are linked if their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id that links reach.  Equal texts share a
    fingerprint and meet as one node, so a large group of copies costs no pairs.
    Ids are integers.  Null and wordless texts share fingerprint 0.  A row without
    an id gets its group's component; repeated rows give repeated results.
    """
    prints = stored(with_fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("id").cast("long").alias("node")), "fingerprint_nodes")
    groups = connected_components(close_links(nodes.where("node is not null"), max_bits))
    named = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
