"""Passages that several documents share, found by content-defined chunks.

Chunks form around the places where a rolling hash of the text is least, so copies of
a passage are cut alike wherever they stand.  Digests bring together the chunks that
may share text, and there every stretch of the wanted length is compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.stored import stored

# Shared text counts from so many characters in a row: a long sentence, not a phrase or a licence line.
MIN_SHARED = 120
# A chunk is recognised by so many characters; the gear hash reaches as far.
SEED = 32

# Chunks with the same seed that one task compares at once; the stretches of more frequent ones are grouped by digest.
BLOCK = 20_000

# One random number for each low byte of a code point.
_GEAR = np.random.default_rng(20).integers(0, 1 << 32, 256, np.uint32)


def chunk_bounds(text: str, min_shared: int = MIN_SHARED) -> tuple[list[int], list[int], list[int]]:
    """The seed, start and end of every chunk of ``text``, in code points.

    A gear hash rolls over the text: each step shifts it left and adds the
    character's number, so it depends on the last ``SEED`` characters only.  Each
    stretch of ``min_shared`` characters goes to that of its seeds with the least
    hash, and the stretches of one seed make up a chunk.  So chunks vary in length
    and overlap, and a stretch that two texts share lies in chunks with equal seeds.
    """
    if len(text) < min_shared:
        return [], [], []
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    rolled = _GEAR[points & 255]
    for step in (1, 2, 4, 8, 16):  # the sum of 32 shifted numbers, doubled up
        rolled[step:] = rolled[step:] + (rolled[:-step] << np.uint32(step))
    least = rolled[SEED - 1 :].astype(np.uint64) << np.uint64(32) | np.arange(len(text) - SEED + 1, dtype=np.uint64)
    width, wanted = 1, min_shared - SEED + 1
    while width < wanted:  # the least of ever wider windows
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.flatnonzero(np.diff(at, prepend=-1))
    return at[starts].tolist(), starts.tolist(), (np.append(starts[1:], len(at)) - 1 + min_shared).tolist()


def _digest(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)


def chunked(docs: DataFrame, min_shared: int) -> DataFrame:
    """``(id, start, end, seed)`` of every chunk of ``docs (id, text)``, with the digest of its seed."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in (batch.iloc[i : i + 500] for i in range(0, len(batch), 500)):
                bounds = [chunk_bounds(t, min_shared) for t in rows["text"]]
                yield pd.DataFrame({
                    "id": np.repeat(rows["id"].to_numpy(), [len(seeds) for seeds, _, _ in bounds]),
                    "start": np.concatenate([np.array(starts, np.int64) for _, starts, _ in bounds]),
                    "end": np.concatenate([np.array(ends, np.int64) for _, _, ends in bounds]),
                    "seed": np.array([_digest(t[i : i + SEED]) for t, (seeds, _, _) in zip(rows["text"], bounds) for i in seeds], np.int64),
                })

    return docs.mapInPandas(cut, f"id {docs.schema['id'].dataType.simpleString()}, start int, end int, seed long")


def _with_texts(places: DataFrame, texts: DataFrame) -> DataFrame:
    """``(seed, id, start, chunk)``: the text of every chunk in the lists of ``places (id, chunks)``."""

    def taken(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                text, own = batch.column(1)[row].as_py(), batch.column(2)[row].values
                seeds, starts, ends = (own.field(name) for name in ("seed", "start", "end"))
                chunks = pa.array([text[i:j] for i, j in zip(starts.to_pylist(), ends.to_pylist())], pa.string())
                yield pa.RecordBatch.from_arrays([seeds, pa.repeat(batch.column(0)[row], len(own)), starts, chunks], ["seed", "id", "start", "chunk"])

    return texts.join(places, "id").select("id", "text", "chunks").mapInArrow(taken, f"seed long, id {texts.schema['id'].dataType.simpleString()}, start int, chunk string")


def stretch_digests(points: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit digest of every stretch of ``length`` code points, put together from stretches of powers of two."""
    part = (points.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    part ^= part >> np.uint64(29)
    factor, size, found, done = 0xD1342543DE82EF95, 1, None, 0
    while True:
        if length & size:
            found = part if found is None else found[: len(part) - done] * np.uint64(factor) + part[done:]
            done += size
        if done == length:
            return found
        part = part[:-size] * np.uint64(factor) + part[size:]
        factor, size = factor * factor % (1 << 64), size * 2


def _stretches(chunks: list[str], starts: np.ndarray, min_shared: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start in the document, and digest of every stretch of ``min_shared`` characters in ``chunks``."""
    sizes = np.fromiter(map(len, chunks), np.int64, len(chunks))
    digests = stretch_digests(np.frombuffer("".join(chunks).encode("utf-32-le", "surrogatepass"), np.uint32), min_shared)
    n = sizes - min_shared + 1
    row = np.repeat(np.arange(len(chunks)), n)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    return row, starts[row] + nth, digests[(np.cumsum(sizes) - sizes)[row] + nth]


def _shared_in_block(rows: pd.DataFrame, min_shared: int) -> pd.DataFrame:
    """``(id, start, end, first_id)``: what the chunks ``rows (id, start, chunk)`` share with another id among them."""
    row, start, digest = _stretches(list(rows["chunk"]), rows["start"].to_numpy(), min_shared)
    ids, code = np.unique(rows["id"].to_numpy(), return_inverse=True)
    order = np.argsort(digest)
    classes = np.flatnonzero(np.diff(digest[order], prepend=~digest[order[:1]]))
    held = code[row[order]]
    first, last = np.minimum.reduceat(held, classes), np.maximum.reduceat(held, classes)
    sizes = np.diff(classes, append=len(order))
    first_of, shared = np.empty(len(order), np.int64), np.empty(len(order), bool)
    first_of[order], shared[order] = np.repeat(first, sizes), np.repeat(first != last, sizes)

    at = np.flatnonzero(shared)
    goes_on = (np.diff(at, prepend=-2) == 1) & (np.diff(row[at], prepend=-1) == 0) & (np.diff(first_of[at], prepend=-1) == 0)
    begins = np.flatnonzero(~goes_on)
    ends = np.append(begins[1:], len(at))[: len(begins)] - 1
    return pd.DataFrame({"id": ids[code[row[at[begins]]]], "start": start[at[begins]], "end": start[at[ends]] + min_shared, "first_id": ids[first_of[at[begins]]]})


def _shared_by_few(chunks: DataFrame, min_shared: int) -> DataFrame:
    """``(id, start, end, first_id)`` of the stretches that ``chunks`` share, for seeds with at most ``BLOCK`` chunks."""

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, n = [], 0
        for batch in batches:
            for begin in range(0, len(batch), BLOCK):
                waiting.append(batch.iloc[begin : begin + BLOCK])
                n += len(waiting[-1])
                if n >= BLOCK:
                    rows = pd.concat(waiting)
                    whole = int(np.searchsorted(rows["seed"].to_numpy(), rows["seed"].iloc[-1]))  # the last seed may go on
                    if whole:
                        yield _shared_in_block(rows.iloc[:whole], min_shared)
                    waiting, n = [rows.iloc[whole:]], len(rows) - whole
        if n:
            yield _shared_in_block(pd.concat(waiting), min_shared)

    id_type = chunks.schema["id"].dataType.simpleString()
    return chunks.repartition("seed").sortWithinPartitions("seed").mapInPandas(compared, f"id {id_type}, start int, end int, first_id {id_type}")


def _shared_by_many(chunks: DataFrame, min_shared: int) -> DataFrame:
    """The same for seeds with any number of chunks: every stretch is a row, so frequent ones are combined before they are exchanged."""

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in (batch.iloc[i : i + BLOCK] for i in range(0, len(batch), BLOCK)):
                row, start, digest = _stretches(list(rows["chunk"]), rows["start"].to_numpy(), min_shared)
                yield pd.DataFrame({"id": rows["id"].to_numpy()[row], "start": start, "digest": digest.view(np.int64)})

    stretches = chunks.mapInPandas(spread, f"id {chunks.schema['id'].dataType.simpleString()}, start int, digest long")
    shared = stretches.groupBy("digest").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).where("first_id < last_id")
    return stretches.join(shared, "digest").select("id", "start", (F.col("start") + min_shared).alias("end"), "first_id")


def joined_parts(parts: list[tuple], min_shared: int) -> list[tuple]:
    """``(start, end, first_id)`` of the passages that ``parts (own, start, end, first_id)`` of one text make up.

    Parts that touch are one passage.  What is to stay (``own``) ends where a
    passage of another document begins.
    """
    passages = {False: [], True: []}
    for own, start, end, first_id in sorted(parts, key=lambda p: p[1]):
        done = passages[own]
        if done and start <= done[-1][1]:
            done[-1] = (done[-1][0], max(end, done[-1][1]), min(first_id, done[-1][2]))
        else:
            done.append((start, end, first_id))
    others, own = ([p for p in passages[k] if p[1] - p[0] >= min_shared] for k in (False, True))
    stay = []
    for start, end, first_id in own:
        for low, high, _ in others:
            if low < end and high > start:
                if low > start:
                    stay.append((start, low, first_id))
                start = high
        if start < end:
            stay.append((start, end, first_id))
    return others + stay


def shared_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_shared: int = MIN_SHARED) -> DataFrame:
    """``(id, start, end, first_id)``: parts of texts that occur in other documents too.

    A character belongs to a passage if it lies in ``min_shared`` characters in a
    row (``SEED`` at least) that a document of another id has as well, whichever it
    is.  ``start`` and ``end`` count code points.  ``first_id`` is the smallest id that has
    a part of the passage, so it equals the row's own id where the passage is to stay.
    Null and empty texts and rows without an id share nothing; text repeated only
    within one id doesn't count.
    """
    if min_shared < SEED:
        raise ValueError(f"min_shared must be {SEED} at least")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null and text != ''")
    chunks = stored(chunked(texts, min_shared), "chunks")
    seeds = chunks.groupBy("seed").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"), F.count("*").alias("n")).where("first_id < last_id")
    # A document's list is shorter than its text.
    places = stored(chunks.join(seeds.select("seed", (F.col("n") > BLOCK).alias("frequent")), "seed").groupBy("id", "frequent").agg(
        F.collect_list(F.struct("seed", "start", "end")).alias("chunks")), "shared_chunks")
    parts = _shared_by_few(_with_texts(places.where("not frequent"), texts), min_shared)
    if not places.where("frequent").isEmpty():
        parts = parts.union(_shared_by_many(_with_texts(places.where("frequent"), texts), min_shared))

    def join_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(own_id, *p) for own_id, found in zip(batch["id"], batch["parts"])
                    for p in joined_parts([(x["first_id"] == own_id, x["start"], x["end"], x["first_id"]) for x in found], min_shared)]
            yield pd.DataFrame(rows, columns=[id_col, "start", "end", "first_id"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return parts.groupBy("id").agg(F.collect_list(F.struct("start", "end", "first_id")).alias("parts")).mapInPandas(
        join_up, f"{id_col} {id_type}, start int, end int, first_id {id_type}")


def without_repeats(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every passage cut out whose ``first_id`` is another document.

    Other columns and documents without such passages stay as they are.
    """
    cuts = passages.where(F.col(id_col) != F.col("first_id")).groupBy(id_col).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_cuts"))
    ends = F.concat(F.array(F.lit(0)), F.col("_cuts.end"))
    starts = F.concat(F.col("_cuts.start"), F.array(F.length(text_col)))
    kept = F.array_join(F.zip_with(ends, starts, lambda a, b: F.substring(F.col(text_col), a + 1, F.greatest(b - a, F.lit(0)))), "")
    return docs.join(cuts, id_col, "left").withColumn(text_col, F.when(F.col("_cuts").isNull(), F.col(text_col)).otherwise(kept)).drop("_cuts")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share passages with others: the passages, and the text that stays."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    passages = stored(shared_passages(docs), "passages")
    listed = passages.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end", "first_id"))).alias("passages"),
        F.sum(F.col("end") - F.col("start")).alias("shared_chars"))
    return without_repeats(docs, passages).join(listed, "doc_id")
