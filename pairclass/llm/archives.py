"""Write web pages to dictionary-compressed WARC files and read them back.

Every archive begins with a skippable frame that holds a Zstandard dictionary
built from the archive's own records. Each record is then a frame of its own, so
a reader can begin at any record. Of pages with equal payloads one is stored as a
response; the others are revisit records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, functions as F

from pairclass.session import materialize, work_path

#: Magic number of the skippable frame that holds an archive's dictionary.
DICTIONARY_FRAME = 0x184D2A5D
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORDS = "page_id {id}, url string, payload_bytes long, payload_digest string, record_type string, refers_to {id}, payload binary"


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def with_references(pages: DataFrame) -> DataFrame:
    """Add ``refers_to``: the largest ``page_id`` with the same html, null for that page itself.

    Null html equals empty html. Rows that repeat the largest id are responses too.
    """
    named = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    shared = named.groupBy("digest").agg(F.max("page_id").alias("newest"), F.count("*").alias("copies"))
    # stored, so that the join reads two plain shuffles and Spark can split a much-copied page
    shared = materialize(shared.where("copies > 1").select("digest", "newest"), "shared-payloads")
    return named.join(shared, "digest", "left").select(
        "page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("newest")), F.col("newest")).alias("refers_to"))


def record(page_id, url: str | None, payload: bytes, refers_to, date: str) -> bytes:
    """One WARC record. A revisit keeps the payload's length and digest but not its bytes."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    head += [f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> dict:
    """The fields of a record; digest and length are taken from the payload where the record has one."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: re.sub(r"^<urn:page:|>$", "", fields.get(name, "")) or None
    kind = fields["WARC-Type"]
    out = {"page_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": kind, "refers_to": number("WARC-Refers-To")}
    if kind == "response":
        return out | {"payload": payload, "payload_bytes": len(payload), "payload_digest": payload_digest(payload)}
    length = next(int(line[16:]) for line in http.split(b"\r\n") if line.startswith(b"Content-Length: "))
    return out | {"payload": None, "payload_bytes": length, "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:")}


def build_dictionary(records: list[bytes], size: int) -> zstandard.ZstdCompressionDict:
    """A dictionary trained on ``records``; where they are too few or too alike to train on, their own first bytes."""
    try:
        return zstandard.train_dictionary(size, records, k=512, d=8)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(records)[:size], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def _open(path: str):
    return pa.fs.FileSystem.from_uri(re.sub(r"^file:/*", "file:///", path) if path.startswith("file:") else path)


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = 256 << 20, sample_bytes: int = 4 << 20, dictionary_bytes: int = 64 << 10) -> DataFrame:
    """Write ``pages`` (page_id, url, html, refers_to) under ``folder``, which all executors must reach.

    Returns a row per archive: ``path`` and ``records``. An archive is closed beyond
    ``archive_bytes``; its dictionary is built from its first ``sample_bytes`` of records.
    Files left by tasks that failed are in no row. No pages give no archives.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def archives(records: Iterator[bytes]) -> Iterator[tuple[str, int]]:
        for first in records:
            sample, held = [first], len(first)
            while held < sample_bytes and (following := next(records, None)) is not None:
                sample.append(following)
                held += len(following)
            dictionary = build_dictionary(sample, dictionary_bytes)
            compress = zstandard.ZstdCompressor(level=3, dict_data=dictionary).compress
            path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
            store, at = _open(path)
            store.create_dir(at.rpartition("/")[0])
            with store.open_output_stream(at) as out:
                stored = dictionary.as_bytes()
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(stored)) + stored)
                for data in sample:
                    out.write(compress(data))
                written = len(sample)
                while out.tell() < archive_bytes and (data := next(records, None)) is not None:
                    out.write(compress(data))
                    written += 1
            yield path, written

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record(page.as_py(), url.as_py(), (html.as_py() or "").encode(), refers_to.as_py(), date)
            for batch in batches for page, url, html, refers_to in zip(*batch.columns)
        )
        for path, written in archives(records):
            yield pa.record_batch({"path": [path], "records": [written]})

    return materialize(pages.select("page_id", "url", "html", "refers_to").mapInArrow(run, "path string, records long"), "archives")


def frames(path: str, chunk: int = 1 << 16) -> Iterator[bytes]:
    """The records of an archive, one after the other."""
    store, at = _open(path)
    with store.open_input_stream(at) as source:
        magic, size = struct.unpack("<II", source.read(8))
        if magic != DICTIONARY_FRAME:
            raise ValueError(f"{path} has no leading dictionary")
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(source.read(size)))
        data = source.read(chunk)
        while data:
            frame, parts = reader.decompressobj(), []
            while not frame.eof:
                if not data:
                    raise ValueError(f"{path} ends within a record")
                parts.append(frame.decompress(data))
                data = frame.unused_data or source.read(chunk)
            yield b"".join(parts)


def read_archives(archives: DataFrame, id_type: str = "bigint", payloads: bool = True) -> DataFrame:
    """Records of the archives at ``path``: id, url, payload length and digest, type, reference and payload.

    Revisits have no payload. With ``payloads=False`` no row has one.
    """
    schema = _RECORDS.format(id=id_type)
    as_id = int if id_type in ("bigint", "int") else str

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}
        for path in (p.as_py() for batch in batches for p in batch.column("path")):
            rows, held = [], 0
            for data in frames(path):
                row = parse(data)
                for name in ("page_id", "refers_to"):
                    row[name] = None if row[name] is None else as_id(row[name])
                if not payloads:
                    row["payload"] = None
                rows.append(row)
                held += len(row["payload"] or b"") + 200
                if held > 4 << 20:
                    yield table(rows, kinds)
                    rows, held = [], 0
            if rows:
                yield table(rows, kinds)

    def table(rows: list[dict], kinds: dict) -> pa.RecordBatch:
        ids = {"bigint": pa.int64(), "int": pa.int32()}.get(id_type, pa.string())
        kinds = {"page_id": ids, "refers_to": ids} | kinds
        names = [part.split()[0] for part in schema.split(", ")]
        return pa.record_batch({n: pa.array([r[n] for r in rows], kinds.get(n, pa.string())) for n in names})

    # a number that is asked for is kept, where Spark would read all these short rows in one task
    tasks = max(archives.count(), 1)
    return archives.select("path").repartition(tasks, "path").mapInArrow(run, schema)


def archive_pages(spark, root: str, folder: str | None = None) -> DataFrame:
    """Archive every row of ``pages``, read the archives back and report each record.

    ``folder`` defaults to a new one in the shared checkpoint folder.
    """
    pages = spark.read.parquet(f"{root}/pages.parquet")
    written = write_archives(with_references(pages), folder or work_path(spark, "warc"))
    records = read_archives(written, pages.schema["page_id"].dataType.simpleString(), payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
