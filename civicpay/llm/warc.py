"""Web pages as WARC archives, written and read in chunks.

A payload may be far larger than a task should hold, so neither side works on whole records.  When
writing, each page becomes rows of (record, chunk number, bytes), which go into the archive one
after another; when reading, a record comes back as such rows, each with the digest of all bytes so
far.  The digest of a record's last chunk is that of its payload.

Archives follow WARC 1.1: one gzip member for each record, so that a reader can start at any of
them.  Of records with equal payloads one holds the payload as a response, and the others refer to
it as revisits.  Pages are told apart by their ids, which name the records.
"""

from __future__ import annotations

import base64
import datetime
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from civicpay.llm.common import join_counted, open_folder, shared_folder, stored

CHUNK = 1 << 20
MANIFEST = "archive string, records long"
CHUNKS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
          "chunk int, data binary, bytes_so_far long, digest_so_far string, is_last boolean")
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


# ------------------------------------------------------------------- writing

def _marked_revisits(pages: DataFrame, smallest: int) -> DataFrame:
    """Pages with digests of their payload and in ``_keep`` the id of the response to their payload.

    Only digests are grouped.  Payloads that very many pages share meet their group by broadcast.
    """
    hashed = pages.withColumns({"_sha1": F.sha1("payload"), "_key": F.concat(F.sha2("payload", 256), F.sha1("payload"))})
    groups = (hashed.groupBy("_key").agg(F.max("page_id").alias("_keep"), F.count(F.lit(1)).alias("_copies")))
    known = join_counted(hashed, groups, "_key", "_copies")
    single = F.length("payload") < smallest
    return known.withColumn("_response", single | F.col("page_id").eqNullSafe(F.col("_keep")))


def _chunk_rows(pages: DataFrame, chunk: int) -> DataFrame:
    """Each page as one row for each chunk of its payload, in order; an empty payload is one chunk."""
    size = F.length("payload")
    starts = F.sequence(F.lit(0), F.greatest(size - 1, F.lit(0)), F.lit(chunk))
    whole = F.when(F.col("_response"), F.col("payload")).otherwise(F.lit(b""))
    return pages.select(
        "page_id", "url", F.when(~F.col("_response"), F.col("_keep")).alias("refers_to"), "_response", "_sha1",
        size.cast("long").alias("payload_bytes"), whole.alias("payload"),
        F.explode(F.when(F.col("_response"), starts).otherwise(F.array(F.lit(0)))).alias("start")).select(
        "page_id", "url", "refers_to", "_response", "_sha1", "payload_bytes", "start",
        F.substring("payload", F.col("start") + 1, F.lit(chunk)).alias("data"))


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _header(fields: dict[str, str | None]) -> bytes:
    """A record header; line breaks inside a value become blanks, and missing values are left out."""
    lines = [f"{name}: {' '.join(value.splitlines())}" for name, value in fields.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode()


class _Writer:
    """Writes records to a stream as gzip members, whatever their size."""

    def __init__(self, out: io.IOBase, date: str):
        self.out, self.date, self.records = out, date, 0
        self.member = None
        info = b"software: civicpay\r\nformat: WARC File Format 1.1\r\n"
        self.start({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
                    "Content-Type": "application/warc-fields"}, len(info))
        self.add(info)

    def start(self, fields: dict[str, str | None], length: int) -> None:
        self.finish()
        self.member = zlib.compressobj(6, zlib.DEFLATED, 31)
        self.add(_header(fields | {"WARC-Date": self.date, "Content-Length": str(length)}))

    def add(self, data: bytes) -> None:
        self.out.write(self.member.compress(data))

    def finish(self) -> None:
        if self.member:
            self.out.write(self.member.compress(b"\r\n\r\n") + self.member.flush())
            self.member = None

    def page(self, row: dict) -> None:
        """Start the record of a page; its payload follows in chunks."""
        size = row["payload_bytes"]
        reply = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
        response = row["_response"]
        self.start({"WARC-Type": "response" if response else "revisit", "WARC-Record-ID": _name(row["page_id"]),
                    "WARC-Target-URI": row["url"], "Content-Type": "application/http; msgtype=response",
                    "WARC-Payload-Digest": f"sha1:{_base32(bytes.fromhex(row['_sha1']))}",
                    "WARC-Profile": None if response else REVISIT,
                    "WARC-Refers-To": None if response else _name(row["refers_to"])}, len(reply) + size * response)
        self.add(reply)
        self.records += 1


def write_warc(pages: DataFrame, folder: str | None = None, date: datetime.datetime | None = None,
               smallest_revisit: int = 0, chunk: int = CHUNK) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives in ``folder``; return their names and numbers of records.

    The payload is the html in UTF-8; a missing one is empty.  Of equal payloads of at least
    ``smallest_revisit`` bytes, that of the largest page id is stored; rows that share this id too
    are all stored.  Every row gives a record.  A missing url gives a record without one, a missing
    id one without a number.  Other columns are not read, and an empty table gives no archives.

    Each task writes one archive.  A repeated attempt writes another, and only the one whose task
    succeeded is in the result.  ``folder`` is by default a new one under the cluster's shared folder.
    """
    folder = shared_folder(pages.sparkSession, folder, "warc")
    date = (date or datetime.datetime.now(datetime.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        system, root = open_folder(folder)
        system.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        with system.open_output_stream(f"{root}/{name}", compression=None) as out:
            writer = _Writer(out, date)
            for batch in (b for part in ([first], batches) for b in part):
                data = batch.column(batch.num_columns - 1)
                for row, part in zip(batch.drop_columns(["data"]).to_pylist(), data):
                    if row["start"] == 0:
                        writer.page(row)
                    writer.add(part.as_buffer())
            writer.finish()
        yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "records": [writer.records]})

    payload = F.encode(F.coalesce(F.col("html"), F.lit("")), "UTF-8").alias("payload")
    marked = _marked_revisits(pages.select(F.col("page_id").cast("long"), "url", payload), smallest_revisit)
    return stored(_chunk_rows(marked, chunk).mapInArrow(write, MANIFEST), "warc_manifest")


# ------------------------------------------------------------------- reading

def _fields(file: io.BufferedIOBase) -> dict[str, str]:
    """The named fields up to the next empty line, names in lower case."""
    found = {}
    for line in iter(file.readline, b"\r\n"):
        if not line:
            raise EOFError("an archive ends inside a header")
        name, _, value = line.decode().partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def _page_number(name: str | None) -> int | None:
    digits = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def read_records(file: io.BufferedIOBase, chunk: int = CHUNK) -> Iterator[tuple]:
    """The responses and revisits of an open archive as rows of :data:`CHUNKS`."""
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record starts with {line[:20]!r}")
        record = _fields(file)
        left, kind = int(record["content-length"]), record["warc-type"]
        if kind not in ("response", "revisit"):
            while left:
                left -= len(file.read(min(chunk, left))) or left
            continue
        start = file.tell()
        file.readline()  # the status line of the reply
        reply = _fields(file)
        left -= file.tell() - start
        digest, size, number, last = hashlib.sha1(), 0, 0, False
        while not last:
            data = file.read(min(chunk, left))
            if not data and left:
                raise EOFError("an archive ends inside a payload")
            digest.update(data)
            size, left = size + len(data), left - len(data)
            last = not left
            yield (_page_number(record["warc-record-id"]), record.get("warc-target-uri"), kind,
                   _page_number(record.get("warc-refers-to")), int(reply["content-length"]),
                   record["warc-payload-digest"].removeprefix("sha1:"), number, data, size, _base32(digest.digest()), last)
            number += 1


def read_warc(manifest: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """The records of the archives that ``manifest`` names, as one row for each chunk of payload.

    ``digest_so_far`` is the SHA-1 of all chunks up to this one.  ``payload_bytes`` and
    ``payload_digest`` are those of the full payload as the record states them, for revisits too,
    whose own payload is empty.
    """
    kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.binary(),
             pa.int64(), pa.string(), pa.bool_())
    names = [x.split()[0] for x in CHUNKS.split(", ")]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names=names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archives in batches:
            for archive in archives.column(0).to_pylist():
                system, path = open_folder(archive)
                rows, size = [], 0
                with system.open_input_stream(path, compression=None) as raw, gzip.open(raw) as file:
                    for row in read_records(file, chunk):
                        rows.append(row)
                        size += len(row[7]) + 500
                        if size > 4 * CHUNK:
                            yield batch(rows)
                            rows, size = [], 0
                if rows:
                    yield batch(rows)

    # An archive is much work behind a small row: give each a task of its own.
    return manifest.select("archive").repartition(max(1, manifest.count())).mapInArrow(read, CHUNKS)


def whole_records(chunks: DataFrame) -> DataFrame:
    """One row for each record, after its payload was read to the end and found to be what it says."""
    stated: Column = F.col("payload_digest")
    right = (F.col("record_type") == "revisit") | (F.col("digest_so_far") == stated)
    return chunks.filter("is_last").select(
        "page_id", "url", "payload_bytes",
        F.when(right, stated).otherwise(F.raise_error(F.concat(F.lit("damaged payload: "), stated))).alias("payload_digest"),
        "record_type", "refers_to")
