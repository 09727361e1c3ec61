"""WARC archives: writing, record-wise recompression with an offset index, and reading.

Crawls often arrive as archives compressed in one piece, which can only be read from the
start.  ``normalise`` inflates such a file once, gives every record a gzip member of its own
and writes a sidecar index of their places, so single records can be read later.  On the way
it turns repeated payloads into revisit records.
"""

from __future__ import annotations

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm import shared_files
from kestrel.session import scratch_path

CHUNK = 1 << 20
GZIP = 31  # zlib's window setting for gzip headers
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# How the parts of the sidecar index are named and typed.
INDEX = pa.schema([("offset", pa.int64()), ("length", pa.int64()), ("page_id", pa.int64())])


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None, sha1: str) -> str:
    """The same page with the same payload always has the same record id, so others can refer to it."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {sha1}').urn}>"


def record(kind: str, headers: list[tuple[str, object]], block: bytes) -> bytes:
    """A record with the given headers; type and length come from here."""
    own = ("warc-type", "content-length")
    lines = ["WARC/1.1", f"WARC-Type: {kind}", *(f"{k}: {v}" for k, v in headers if v is not None and k.lower() not in own), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def inflated(uri: str) -> Iterator[bytes]:
    """The bytes of a gzip file of any number of members, in bounded chunks."""
    with shared_files.read_stream(uri) as file:
        engine = zlib.decompressobj(GZIP)
        while data := file.read(CHUNK):
            while data:
                yield engine.decompress(data, CHUNK)
                data = engine.unconsumed_tail
                if engine.eof:
                    data, engine = engine.unused_data, zlib.decompressobj(GZIP)


class _Reader(io.RawIOBase):
    def __init__(self, chunks: Iterator[bytes]):
        self.chunks, self.rest = chunks, b""

    def readable(self) -> bool:
        return True

    def readinto(self, into) -> int:
        while not self.rest:
            if (chunk := next(self.chunks, None)) is None:
                return 0
            self.rest = chunk
        n = min(len(into), len(self.rest))
        into[:n], self.rest = self.rest[:n], self.rest[n:]
        return n


def lookup(headers: list[tuple[str, str]]) -> dict[str, str]:
    """Headers by their names in lower case."""
    return {name.lower(): value for name, value in headers}


def payload_of(fields: dict[str, str], block: bytes) -> bytes:
    """What a block holds behind its HTTP head, if it has one."""
    return block.partition(b"\r\n\r\n")[2] if fields.get("content-type", "").startswith("application/http") else block


def records(chunks: Iterator[bytes]) -> Iterator[tuple[list[tuple[str, str]], bytes]]:
    """Headers, as written, and block of each record of an inflated archive."""
    stream = io.BufferedReader(_Reader(chunks), CHUNK)
    while version := stream.readline():
        if not version.strip():
            continue
        headers = []
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.partition(b":")
            headers.append((name.decode("utf-8", "replace").strip(), value.decode("utf-8", "replace").strip()))
        yield headers, stream.read(int(lookup(headers)["content-length"]))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write each page as a response record, every task's share as one gzip stream; a row per record.

    Columns: file, place (number of the record in its file), page_id, payload_bytes,
    payload_digest.  The payload is the page's html in UTF-8; a null html is an empty payload.
    """

    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        uri = out = None
        place = 0
        for batch in batches:
            if batch.num_rows and out is None:
                uri = shared_files.new_file(folder, ".warc.gz")
                out, engine = shared_files.write_stream(uri), zlib.compressobj(1, wbits=GZIP)
            rows = []
            for page_id, url, html in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "html"))):
                payload = (html or "").encode("utf-8", "surrogatepass")
                sha1 = digest(payload)
                headers = [("WARC-Record-ID", record_id(page_id, sha1)), ("WARC-Date", date), ("WARC-Target-URI", "".join((url or "").split()) or "urn:page:unknown"),
                           ("WARC-Payload-Digest", f"sha1:{sha1}"), ("X-Page-Id", page_id), ("X-Payload-Length", len(payload)),
                           ("Content-Type", "application/http; msgtype=response")]
                out.write(engine.compress(record("response", headers, HTTP + payload)))
                rows.append((uri, place, page_id, len(payload), sha1))
                place += 1
            if rows:
                names = ["file", "place", "page_id", "payload_bytes", "payload_digest"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string()))], names)
        if out is not None:
            out.write(engine.flush())
            out.close()

    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html")).mapInArrow(
        write, "file string, place long, page_id long, payload_bytes long, payload_digest string")


def find_revisits(written: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Records whose payload (of ``least_bytes`` or more) an earlier page has: file, place, refers_to.

    The page with the smallest page_id keeps the payload.  Records that share that id all keep
    it, and so do records without an id whose payload no page with an id has.
    """
    large = written.where(F.col("payload_bytes") >= least_bytes)
    first = large.groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1 AND refers_to IS NOT NULL").drop("n")
    return large.join(first, on="payload_digest").where(~F.col("page_id").eqNullSafe(F.col("refers_to"))).select("file", "place", "refers_to")


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives record by record; one row with the new ``file`` for each.

    ``archives`` has a row per file: file, and revisits, a list of (place, refers_to) of records
    to store without their payload.  All headers are kept, also of records of other kinds.  Next to each new file stands its index, an Arrow stream of
    offset, length and page_id of every member.  A task holds one record at a time.
    """

    def rewrite(batches):
        for batch in batches:
            for uri, revisits in zip(batch["file"].to_pylist(), batch["revisits"].to_pylist()):
                refers = {r["place"]: r["refers_to"] for r in revisits or ()}
                new = shared_files.new_file(folder, ".warc.gz")
                offset, index = 0, []
                with shared_files.write_stream(new) as out:
                    for place, (headers, block) in enumerate(records(inflated(uri))):
                        fields = lookup(headers)
                        kind = fields["warc-type"]
                        if place in refers:
                            sha1, kind = fields["warc-payload-digest"].removeprefix("sha1:"), "revisit"
                            headers += [("WARC-Profile", PROFILE), ("WARC-Refers-To", record_id(refers[place], sha1)), ("X-Refers-To-Page", refers[place])]
                            block = block[: block.index(b"\r\n\r\n") + 4]
                        engine = zlib.compressobj(3, wbits=GZIP)
                        member = engine.compress(record(kind, headers, block)) + engine.flush()
                        out.write(member)
                        index.append((offset, len(member), int(fields["x-page-id"]) if "x-page-id" in fields else None))
                        offset += len(member)
                with shared_files.write_stream(f"{new}.index") as out, pa.ipc.new_stream(out, INDEX) as writer:
                    writer.write_batch(pa.RecordBatch.from_arrays([pa.array([r[i] for r in index], f.type) for i, f in enumerate(INDEX)], schema=INDEX))
                yield pa.RecordBatch.from_pydict({"file": [new]})

    return archives.select("file", "revisits").mapInArrow(rewrite, "file string")


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of normalised archives, each read by its index entry.

    Columns: page_id, payload_bytes, payload_digest, record_type, refers_to, offset, length.
    Length and digest are taken from the payload itself, those of a revisit made by ``normalise``
    from its headers.  Records that hold no page, such as ``warcinfo``, have no page_id.
    """

    def read(batches):
        for batch in batches:
            for uri in batch["file"].to_pylist():
                with shared_files.read_stream(f"{uri}.index") as index:
                    entries = pa.ipc.open_stream(index).read_all().to_pydict()
                with shared_files.read_at(uri) as file:
                    rows = []
                    for offset, length in zip(entries["offset"], entries["length"]):
                        (headers, block), = records(iter([zlib.decompress(file.read_at(length, offset), GZIP)]))
                        fields = lookup(headers)
                        if "x-payload-length" in fields and fields["warc-type"] == "revisit":
                            size, sha1 = int(fields["x-payload-length"]), fields["warc-payload-digest"].removeprefix("sha1:")
                        else:
                            payload = payload_of(fields, block)
                            size, sha1 = len(payload), digest(payload)
                        number = lambda name: int(fields[name]) if name in fields else None
                        rows.append((number("x-page-id"), size, sha1, fields["warc-type"], number("x-refers-to-page"), offset, length))
                types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64())
                names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "offset", "length"]
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)

    return archives.select("file").mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, offset long, length long")


def archive_pages(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Archive all pages in the session's shared folder, normalise the archives and read them back."""
    spark = pages.sparkSession
    table = scratch_path(spark, "warc-records")
    write_archives(pages, scratch_path(spark, "warc-streams")).write.parquet(table)
    written = spark.read.parquet(table)
    # One row per file; a file's list is no longer than the file.
    revisits = find_revisits(written, least_bytes).groupBy("file").agg(F.collect_list(F.struct("place", "refers_to")).alias("revisits"))
    files = written.select("file").distinct()
    n = max(1, files.count())
    new = scratch_path(spark, "warc-files")
    normalise(files.join(revisits, on="file", how="left").repartition(n), scratch_path(spark, "warc")).write.parquet(new)
    return read_archives(spark.read.parquet(new).repartition(n))
