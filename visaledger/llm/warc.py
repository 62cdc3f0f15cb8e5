"""WARC archives compressed with a dictionary of their own, and a reader for them.

Each archive is a Zstandard file: a leading skippable frame holds the dictionary, trained on the
archive's first records, and every record is a frame of its own that uses it. Archives are written by
Spark's text writer, so they go to any file system and survive lost tasks. That writer ends
each row with a line feed, which here is the content of a one-byte skippable frame.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from visaledger.llm.common import slices
from visaledger.session import new_run_folder

#: Frame that holds the dictionary, and the frame that takes in the writer's line feed.
DICTIONARY_MAGIC = 0x184D2A5D
LINE_FEED = struct.pack("<II", 0x184D2A50, 1)

#: Bytes of a dictionary, and of the records it is trained on, at most.
DICTIONARY_BYTES = 64 << 10
TRAINED_ON = 4 << 20

#: Payloads under this length are stored again each time.
SHARED_BYTES = 1000

LEVEL = 3
RECORD_ID = "urn:page:"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
           captured: str) -> bytes:
    """One WARC record: the response with its payload, or a revisit that names the response."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    fields = [f"WARC-Type: {'revisit' if revisit else 'response'}",
              f"WARC-Record-ID: <{RECORD_ID}{'' if page_id is None else page_id}>",
              f"WARC-Date: {captured}",
              f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
              "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if url:
        fields.append("WARC-Target-URI: " + "".join(url.split()))
    if revisit:
        fields += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   f"WARC-Refers-To: <{RECORD_ID}{refers_to}>"]
    return "\r\n".join(["WARC/1.1", *fields, "", ""]).encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


def train(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary for the records; none when they are too few or too alike to train one."""
    for size in (DICTIONARY_BYTES, DICTIONARY_BYTES // 16, 1024):
        try:
            return zstandard.train_dictionary(size, records)
        except zstandard.ZstdError:
            continue
    return None


def compress(records: Iterator[bytes]) -> Iterator[bytes]:
    """Rows of an archive. The first holds the dictionary; each ends ready to take in a line feed."""
    sample, held = [], 0
    for one in records:
        sample.append(one)
        held += len(one)
        if held >= TRAINED_ON:
            break
    if not sample:
        return
    dictionary = train([s[:TRAINED_ON // 16] for s in sample])
    if dictionary:
        data = dictionary.as_bytes()
        yield struct.pack("<II", DICTIONARY_MAGIC, len(data)) + data + LINE_FEED
    packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_checksum=True) if dictionary \
        else zstandard.ZstdCompressor(level=LEVEL, write_checksum=True)
    for some in (sample, records):
        for one in some:
            yield packer.compress(one) + LINE_FEED


def frame_end(data: memoryview, at: int) -> int:
    """Where the Zstandard frame that starts at ``at`` ends, found from its block headers."""
    checksum = data[at + 4] >> 2 & 1
    at += zstandard.frame_header_size(bytes(data[at:at + 18]))
    while True:
        head = int.from_bytes(data[at:at + 3], "little")
        at += 3 + (1 if head >> 1 & 3 == 1 else head >> 3)  # a run-length block stores one byte
        if head & 1:
            return at + 4 * checksum


def read_records(archive: bytes) -> Iterator[bytes]:
    """The records of an archive, one at a time."""
    data, at = memoryview(archive), 0
    unpacker = zstandard.ZstdDecompressor()
    while at < len(data):
        magic, size = struct.unpack("<II", data[at:at + 8])
        if magic >> 4 == DICTIONARY_MAGIC >> 4:
            if magic == DICTIONARY_MAGIC:
                unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[at + 8:at + 8 + size]))
            at += 8 + size
        else:
            end = frame_end(data, at)
            yield unpacker.decompress(data[at:end])
            at = end


def parse(data: bytes) -> dict:
    """Fields and payload of a record; a revisit has no payload, only its length and digest."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    http, _, rest = block.partition(b"\r\n\r\n")
    number = lambda name: int(v) if (v := fields.get(name, "")[1 + len(RECORD_ID):-1]) else None
    kind = fields["WARC-Type"]
    length = int(http.rpartition(b"Content-Length: ")[2])
    payload = rest[:length] if kind == "response" else None
    return {"page_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": kind,
            "payload_bytes": length, "refers_to": number("WARC-Refers-To"), "payload": payload,
            "payload_digest": hashlib.sha1(payload).hexdigest() if payload is not None
            else base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex()}


def write_archives(pages: DataFrame, path: str, captured: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record for each page into archives in the new folder ``path``.

    The payload is the html in UTF-8 (null: empty). Of pages with one payload of at least 1000 bytes
    the one with the largest page_id stores it; the others are revisits that name it. Repeated
    rows of that page each store it, as do pages without an id. ``captured`` is the records' date,
    for tables that have none.
    """
    digest = F.sha1(F.coalesce("html", F.lit("")).cast("binary"))
    rows = pages.select("page_id", "url", "html", digest.alias("digest"))
    stored = pages.where(F.octet_length("html") >= SHARED_BYTES).groupBy(digest.alias("same")) \
        .agg(F.max("page_id").alias("response"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(stored, F.col("digest") == F.col("same"), "left").select(
        "page_id", "url", "html", "digest",
        F.when(F.col("page_id") != F.col("response"), F.col("response")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[bytes]:
            for batch in batches:
                for part in slices(batch, "html"):
                    for r in part.to_pylist():
                        yield record(r["page_id"], r["url"], (r["html"] or "").encode("utf-8"), r["digest"],
                                     r["refers_to"], captured)

        for row in compress(records()):
            yield pa.RecordBatch.from_arrays([pa.array([row], pa.binary())], names=["value"])

    rows.mapInArrow(write, "value binary").select(F.col("value").cast("string")).write.text(path, lineSep="\n")


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row for each record in the archives of a folder; ``payloads`` false leaves those out."""
    schema = "page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, " \
             "refers_to bigint" + ", payload binary" * payloads
    names = [c.split()[0] for c in schema.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("content"):
                rows, held = [], 0
                for data in read_records(archive.as_buffer()):
                    rows.append({k: v for k, v in parse(data).items() if k in names})
                    held += len(data)
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema=arrow)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    arrow = to_arrow_schema(StructType.fromDDL(schema))
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, schema)


def archive_and_read(pages: DataFrame) -> DataFrame:
    """Archive pages in the shared work folder and read them back, without payloads."""
    path = new_run_folder(pages.sparkSession, "warc")
    write_archives(pages, path)
    return read_archives(pages.sparkSession, path, payloads=False)
