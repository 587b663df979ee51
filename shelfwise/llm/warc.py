"""Web archives: WARC records in ZIP packages, written by Spark and read by byte ranges.

A package holds two stored (uncompressed) members: ``archive/data.warc.gz``, in
which every record is a gzip member of its own, and ``indexes/index.jsonl``, which
has the place of each record.  So a reader finds any record from the package's
directory and index, and reads its bytes only.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import struct
import zipfile
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.stored import stored
from shelfwise.sources.workspace import work_dir

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
# A package is closed once it has so many bytes; a larger record gets one of its own.
PACKAGE_BYTES = 32 << 20
WRITTEN_AT = "2020-01-01T00:00:00Z"
RECORDS = "record_id string, target_uri string, record_type string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(record_id: str, url: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """A response with its payload, or a revisit that names the response with the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{quote(record_id, safe='')}>",
        "WARC-Date": WRITTEN_AT,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url is not None:
        fields["WARC-Target-URI"] = quote(url, safe="%/:=&?~#+!$,;'@()*[]")
    if refers_to is not None:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<urn:page:{quote(refers_to, safe='')}>"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def package(records: list[bytes]) -> bytes:
    """A ZIP package of gzipped records.  Its comment is the line feed that Spark's text writer adds at the end."""
    index, at = [], 0
    for record in records:
        index.append(json.dumps({"offset": at, "length": len(record)}))
        at += len(record)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as zipped:
        zipped.writestr(zipfile.ZipInfo(ARCHIVE), b"".join(records))
        zipped.writestr(zipfile.ZipInfo(INDEX), "\n".join(index))
        zipped.comment = b"\n"
    return out.getvalue()[:-1]


def stored_members(file, size: int) -> dict[str, tuple[int, int]]:
    """Offset and length of the data of each stored member of a ZIP file, from its central directory.

    Reads the end of the file, the ZIP64 records if there are any, the
    directory, and the local header of each member.
    """

    def read(at: int, n: int) -> bytes:
        file.seek(at)
        return file.read(n)

    tail_at = max(0, size - 65_557)  # the end record and the longest comment
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file")
    length, start = struct.unpack_from("<II", tail, end + 12)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":
        wide = read(struct.unpack_from("<Q", tail, end - 12)[0], 56)
        length, start = struct.unpack_from("<QQ", wide, 40)
    directory, at, members = read(start, length), 0, {}
    while directory[at : at + 4] == b"PK\x01\x02":
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
        local, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + n_name].decode()
        extra, at = directory[at + 46 + n_name : at + 46 + n_name + n_extra], at + 46 + n_name + n_extra + n_comment
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values stand in for those that are all ones, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full, packed, local = (next(wide) if v == 0xFFFFFFFF else v for v in (full, packed, local))
            extra = extra[4 + n :]
        if method == 0:
            members[name] = local + 30 + sum(struct.unpack("<HH", read(local + 26, 4))), packed
    return members


def _opened(path: str):
    """The file at a path as Spark names it, on any file system that Arrow opens."""
    store, name = fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path.startswith("file:/") and not path.startswith("file://") else path)
    return store.open_input_file(name)


def parse_record(record: bytes) -> dict:
    """The fields of ``RECORDS`` of one WARC record; of a revisit, the payload is null and its size is that of the original."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    size = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    return {
        "record_id": fields["WARC-Record-ID"], "target_uri": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
        "refers_to": fields.get("WARC-Refers-To"), "payload_bytes": size if revisit else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else payload_digest(payload),
        "payload": None if revisit else payload,
    }


def write_packages(pages: DataFrame, out: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", min_bytes: int = 0) -> None:
    """Write a WARC record for every row of ``pages`` to ZIP packages in the new folder ``out``.

    Of rows with the same payload of at least ``min_bytes``, the one with the
    largest id is the response, and the others revisit it.  An id may have several
    payloads, each a record of its own.  Null html is an empty payload.  Rows that repeat the response's id are responses too, and so
    are rows without an id, as nothing could tell them from each other.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    same = pages.select(F.col(id_col).alias("id"), F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size")).where(F.col("size") >= min_bytes)
    same = stored(same.where("id is not null"), "payload_digests")
    originals = same.groupBy("digest").agg(F.max("id").alias("original"), F.min("id").alias("least")).where("least < original")
    revisits = same.join(originals, "digest").where("id < original").select("id", "digest", F.col("original").cast("string").alias("original")).distinct()
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"), F.sha1(payload).alias("digest")).join(revisits, ["id", "digest"], "left")

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        records, size = [], 0
        for batch in batches:
            for row in batch.itertuples():
                records.append(gzip.compress(warc_record(row.id or "", row.url, row.payload, row.original), 1, mtime=0))
                size += len(records[-1])
                if size >= PACKAGE_BYTES:
                    yield pd.DataFrame({"package": [package(records)]})
                    records, size = [], 0
        if records:
            yield pd.DataFrame({"package": [package(records)]})

    # Spark's text writer puts bytes as they are, one row a file, on any store and safe against tasks that run twice.
    rows.select(F.col("id").cast("string").alias("id"), "url", "payload", "original").mapInPandas(packed, "package binary").select(
        F.col("package").cast("string")).write.option("maxRecordsPerFile", 1).text(out)


def read_packages(spark: SparkSession, folder: str) -> DataFrame:
    """The records (``RECORDS``) of all ZIP packages in ``folder``, read by byte ranges.

    One pass lists the records from each package's directory and index; the list
    is dealt out anew, so the records of a large package are read by many tasks.
    """

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, size in zip(batch["path"], batch["length"]):
                with _opened(path) as file:
                    members = stored_members(file, size)
                    file.seek(members[INDEX][0])
                    places = [json.loads(x) for x in file.read(members[INDEX][1]).splitlines()]
                yield pd.DataFrame({"path": path, "offset": [members[ARCHIVE][0] + p["offset"] for p in places], "length": [p["length"] for p in places]})

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, places in batch.groupby("path"):
                with _opened(path) as raw, io.BufferedReader(raw, 1 << 20) as file:
                    for part in (places.iloc[i : i + 1000] for i in range(0, len(places), 1000)):
                        records = []
                        for offset, length in zip(part["offset"], part["length"]):
                            file.seek(offset)
                            records.append(parse_record(gzip.decompress(file.read(length))))
                        yield pd.DataFrame(records)[[x.split()[0] for x in RECORDS.split(", ")]]

    files = spark.read.format("binaryFile").load(folder).select("path", "length")
    places = files.mapInPandas(listed, "path string, offset long, length long")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return places.repartitionByRange(n, "path", "offset").sortWithinPartitions("path", "offset").mapInPandas(read, RECORDS)


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back, and list what each page's record says."""
    out = work_dir(spark, "warc")
    write_packages(spark.read.parquet(f"{folder}/pages.parquet"), out)
    number = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).cast("long")
    return read_packages(spark, out).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))
