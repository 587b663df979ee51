"""Byte-level BPE over a corpus: each distinct word is encoded once.

Texts are cut where a split pattern for words always cuts, before a space that
ends no run of white space.  The words of a block of documents are numbered and its
distinct words travel to the task that looks after their bucket.  All copies of a word
share a bucket, so it is encoded there once for the whole corpus.  The token ids travel
back to the block, where the numbers put them in place.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The split pattern published with the vocabulary files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# Characters of the texts that number their words together.
BLOCK_CHARS = 2_000_000

# A space inside or at the end of a run of white space belongs to that run's token.
_RUN = regex.compile(r"\s (?!\S)")
_CUT = regex.compile(r"(?<!\s)(?= )|(?<=\s)(?= \S)")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: a base64 token and its id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def pieces(text: str) -> list[str]:
    """Parts of ``text`` that the split pattern treats alike alone and in place."""
    if "\0" in text or _RUN.search(text):
        return _CUT.split(text)
    return text.replace(" ", "\0 ").split("\0")


def _blocks(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """``batch`` in parts of about ``BLOCK_CHARS`` characters, of one row at least."""
    before = batch["text"].str.len().fillna(0).cumsum().shift(fill_value=0)
    for _, rows in batch.groupby((before // BLOCK_CHARS).astype("int64")):
        yield rows


def _pack(numbers: np.ndarray) -> bytes:
    """Compressed 32-bit numbers; their high bytes are stored together, as most are zero."""
    return zstandard.compress(np.ascontiguousarray(numbers, "<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 3)


def _unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1).T).view("<u4").ravel()


class _TokensOfWords(dict):
    """The packed token ids of every word asked for, each encoded when it first comes up."""

    def __init__(self, coder: tiktoken.Encoding):
        super().__init__()
        self.encode = coder.encode_ordinary

    def __missing__(self, word: str) -> bytes:
        self[word] = ids = np.array(self.encode(word), "<u4").tobytes()
        return ids


def _lay_out(codes: np.ndarray, starts: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The token ids of the pieces ``codes``, one piece after another."""
    n = counts[codes]
    ends = np.cumsum(n)
    return ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[codes] - (ends - n), n)]


def encode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text",
           pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``(id, token_ids)`` of every row: ids as little-endian unsigned 32-bit integers in one binary value.

    The ids are those of encoding each match of ``pattern`` on its own, without
    special tokens.  ``pattern`` must take at most one leading space into a word
    and otherwise keep white space apart, as the default does.  Null and empty
    texts have no ids; repeated rows give repeated results; null ids stay null.
    """
    spark = docs.sparkSession
    n_buckets = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    vocabulary = spark.sparkContext.broadcast(ranks)  # as large as the rank file, whatever the corpus
    id_type = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # The same rows get the same block when a lost task runs again.
        first = (TaskContext.get().partitionId() + 1) << 32
        for block, rows in enumerate((part for batch in batches for part in _blocks(batch)), first):
            number: dict[str, int] = defaultdict()
            number.default_factory = number.__len__
            codes = [np.fromiter(map(number.__getitem__, pieces(text) if text else ()), np.uint32) for text in rows["text"]]
            words = list(number)
            bucket = np.fromiter((zlib.crc32(w.encode()) for w in words), np.uint32, len(words)) % n_buckets
            # Words are numbered bucket by bucket, so the first number of a bucket gives all of its words'.
            order = np.argsort(bucket, kind="stable")
            place = np.empty(len(order), np.uint32)
            place[order] = np.arange(len(order), dtype=np.uint32)
            cuts = np.searchsorted(bucket[order], np.arange(n_buckets + 1))
            parts = [(b, i, [words[k] for k in order[i:j]]) for b, (i, j) in enumerate(zip(cuts, cuts[1:])) if j > i]
            yield pd.DataFrame({
                "key": [b for b, _, _ in parts] + [block],
                "block": block,
                "first": [i for _, i, _ in parts] + [0],
                "lengths": [_pack(np.fromiter(map(len, own), np.uint32)) for _, _, own in parts] + [_pack(np.fromiter(map(len, codes), np.uint32))],
                "content": [zstandard.compress("".join(own).encode()) for _, _, own in parts] + [_pack(place[np.concatenate(codes)])],
                "ids": [None] * len(parts) + [list(rows["id"])],
            })

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens_of = _TokensOfWords(tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=vocabulary.value, special_tokens={}))
        for batch in batches:
            for row in batch[batch["ids"].isna()].itertuples():
                text, ends = zstandard.decompress(row.content).decode(), np.cumsum(_unpack(row.lengths)).tolist()
                tokens = [tokens_of[text[i:j]] for i, j in zip([0, *ends], ends)]
                yield pd.DataFrame({
                    "key": [row.block], "first": [row.first],
                    "counts": [_pack(np.fromiter(map(len, tokens), np.uint32) // 4)],
                    "tokens": [_pack(np.frombuffer(b"".join(tokens), "<u4"))],
                })

    def assembled(texts: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
        own, words = texts.iloc[0], words.sort_values("first")
        codes, ends = _unpack(own["content"]), np.cumsum(_unpack(own["lengths"]), dtype=np.int64)
        counts = np.concatenate([np.zeros(0, np.int64), *map(_unpack, words["counts"])]).astype(np.int64)
        tokens = np.concatenate([np.zeros(0, np.uint32), *map(_unpack, words["tokens"])])
        starts = np.cumsum(counts) - counts
        return pd.DataFrame({"id": list(own["ids"]), "token_ids": [_lay_out(codes[i:j], starts, counts, tokens).tobytes() for i, j in zip([0, *ends], ends)]})

    # One exchange takes the words to their buckets and the texts' numbers to their block, where the ids join them.
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    moved = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
        cut, f"key long, block long, first int, lengths binary, content binary, ids array<{id_type}>").repartition(n_parts, "key")
    back = moved.mapInPandas(encoded, "key long, first int, counts binary, tokens binary")
    # The partition's number ties this filter to its place after the exchange, which both sides then share.
    texts = moved.where(F.when(F.spark_partition_id() >= 0, F.col("ids").isNotNull()))
    put_together = texts.groupBy("key").cogroup(back.groupBy("key")).applyInPandas(assembled, f"id {id_type}, token_ids binary")
    return put_together.withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids_col: str = "token_ids") -> DataFrame:
    """Add ``decoded`` (binary): the bytes of the tokens in ``ids_col``, looked up in the token table.

    Null ids give null; a column named ``decoded`` is replaced.
    """
    table = encoded.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})

    @F.arrow_udf("binary")
    def joined(ids: pa.Array) -> pa.Array:
        of = table.value.__getitem__
        return pa.array((b"".join(map(of, np.frombuffer(x.as_buffer(), "<u4").tolist())) if x.is_valid else None for x in ids), pa.binary())

    return encoded.withColumn("decoded", joined(ids_col))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's token ids and of the text decoded from them."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    tokens = decode(encode(spark.read.parquet(f"{folder}/documents.parquet"), ranks), ranks)
    return tokens.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                         F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
