"""Write and read web archives compressed with Zstandard and a dictionary.

An archive starts with a skippable frame that holds the dictionary; every record
is a frame of its own, so readers can start at any record.  A page whose payload
was archived before becomes a revisit record that refers to the first.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.session import materialize, shared_dir, ship_package

#: Magic number of the frame that holds the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Payload bytes of one archive, of the sample its dictionary learns from, and of the dictionary.
ARCHIVE_BYTES, SAMPLE_BYTES, DICTIONARY_BYTES = 2**26, 2**21, 2**15


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page: dict, date: str) -> bytes:
    """The bytes of one record; page: id, url, payload, kind, refers_to."""
    payload = page["payload"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if page["kind"] == "response" else b"")
    head = {
        "WARC-Type": page["kind"],
        "WARC-Record-ID": f"<urn:page:{page['id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join(c if c > " " else f"%{ord(c):02X}" for c in page["url"] or "about:blank"),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if page["kind"] == "revisit":
        head |= {"WARC-Profile": IDENTICAL, "WARC-Refers-To": f"<urn:page:{page['refers_to']}>"}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def archive(records: list[bytes]) -> bytes:
    """An archive of the records, its dictionary learnt from the first of them."""
    sample, size = [], 0
    for data in records:
        if size >= SAMPLE_BYTES:
            break
        sample.append(data[:DICTIONARY_BYTES])
        size += len(sample[-1])
    try:
        learnt = zstandard.train_dictionary(DICTIONARY_BYTES, sample).as_bytes()
    except zstandard.ZstdError:  # too few records to learn from: the first serves as it is
        learnt = b"".join(sample)[:DICTIONARY_BYTES]
    writer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(learnt), write_checksum=True)
    return b"".join([struct.pack("<II", DICTIONARY_FRAME, len(learnt)), learnt, *map(writer.compress, records)])


def frames(data: bytes) -> Iterator[bytes]:
    """The content of each frame after the dictionary's."""
    view = memoryview(data)
    magic, size = struct.unpack_from("<II", view)
    if magic != DICTIONARY_FRAME or 8 + size > len(view):
        raise ValueError("the archive does not start with a dictionary frame")
    learnt = bytes(view[8 : 8 + size])
    if learnt[:4] == b"\x28\xb5\x2f\xfd":  # the dictionary may itself be compressed
        learnt = zstandard.ZstdDecompressor().decompress(learnt, max_output_size=2**30)
    reader, at = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(learnt)), 8 + size
    while at < len(view):
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if at >= len(view):
                raise ValueError("the last record is cut off")
            piece = view[at : at + 2**14]
            parts.append(frame.decompress(piece))
            at += len(piece) - len(frame.unused_data)
        yield b"".join(parts)


def parsed(data: bytes) -> dict:
    """The fields of a record, after checking its headers, lengths and digest."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    first, *lines = head.decode().split("\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    length = int(fields.get("content-length", -1))
    if not first.startswith("WARC/1.") or not gap or length + 4 != len(rest) or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"malformed record {fields.get('warc-record-id')}")
    http, gap, payload = rest[:length].partition(b"\r\n\r\n")
    sent = {k.lower(): v for k, _, v in (line.partition(":") for line in http.decode().split("\r\n")[1:])}
    size, own = int(sent["content-length"]), fields["warc-payload-digest"].removeprefix("sha1:")
    if fields["warc-type"] == "response" and (len(payload) != size or digest(payload) != own):
        raise ValueError(f"the payload of {fields['warc-record-id']} is not what its headers say")
    name = lambda key: None if key not in fields or fields[key] == "<urn:page:None>" else fields[key][10:-1]
    return {"id": name("warc-record-id"), "url": fields["warc-target-uri"], "kind": fields["warc-type"], "refers_to": name("warc-refers-to"), "bytes": size, "digest": own, "payload": payload if fields["warc-type"] == "response" else None}


def first_payloads(pages: DataFrame, id_col: str, url_col: str, payload_col: str, least_bytes: int) -> DataFrame:
    """(id, url, payload, kind, refers_to): of equal payloads the one with the smallest id is the response."""
    payload = F.coalesce(pages[payload_col].cast("binary"), F.lit(b""))
    rows = pages.select(pages[id_col].cast("long").alias("id"), pages[url_col].alias("url"), payload.alias("payload"), F.sha1(payload).alias("sha"))
    firsts = rows.filter(F.octet_length("payload") >= least_bytes).groupBy("sha").agg(F.min("id").alias("first"))
    joined = rows.join(firsts, "sha", "left")
    again = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    return joined.select("id", "url", "payload", F.when(again, "revisit").otherwise("response").alias("kind"), F.when(again, F.col("first")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", least_bytes: int = 0) -> DataFrame:
    """Archive every page below `folder`, a place all executors reach; returns a table of paths.

    Null payloads count as empty.  Only payloads of `least_bytes` or more become
    revisits.  A retried task writes new files, and only finished ones are listed.
    """
    ship_package(pages.sparkSession)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches):
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)

        def close(records):
            path = f"{root}/{uuid.uuid4().hex}.warc.zst"
            with store.open_output_stream(path, compression=None) as out:
                out.write(archive(records))
            return pa.RecordBatch.from_pydict({"path": [path], "records": pa.array([len(records)], pa.int64())})

        records, size = [], 0
        for page in (row for batch in batches for part in range(0, batch.num_rows, 500) for row in batch.slice(part, 500).to_pylist()):
            records.append(record(page, date))
            size += len(records[-1])
            if size >= ARCHIVE_BYTES:
                yield close(records)
                records, size = [], 0
        if records:
            yield close(records)

    rows = first_payloads(pages, id_col, url_col, payload_col, least_bytes)
    return materialize(pages.sparkSession, rows.mapInArrow(run, "path string, records long"), "archives")


def read_archives(paths: DataFrame, folder: str) -> DataFrame:
    """Every record of the archives (path): id, url, kind, refers_to, bytes, digest, payload.

    A malformed archive, header, length or digest raises ValueError.
    """

    def rows(batches: Iterable) -> Iterator[dict]:
        store, _ = fs.FileSystem.from_uri(folder)
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            with store.open_input_file(path) as file:
                yield from map(parsed, frames(file.read()))

    kinds = pa.schema([("id", pa.string()), ("url", pa.string()), ("kind", pa.string()), ("refers_to", pa.string()), ("bytes", pa.int64()), ("digest", pa.string()), ("payload", pa.binary())])

    def run(batches):
        held = []
        for row in rows(batches):
            held.append(row)
            if len(held) == 500:
                yield pa.RecordBatch.from_pylist(held, kinds)
                held = []
        yield pa.RecordBatch.from_pylist(held, kinds)

    return paths.select("path").mapInArrow(run, "id string, url string, kind string, refers_to string, bytes long, digest string, payload binary")


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages and read the archives back."""
    folder = shared_dir(spark, f"archives-{uuid.uuid4().hex}")
    paths = write_archives(spark.read.parquet(f"{tables}/pages.parquet"), folder)
    return read_archives(paths.repartition(max(1, paths.count())), folder).select(
        F.col("id").cast("long").alias("page_id"),
        F.col("bytes").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        F.col("kind").alias("record_type"),
        F.col("refers_to").cast("long").alias("refers_to"),
    )
