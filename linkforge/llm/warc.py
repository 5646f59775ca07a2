"""WARC archives of web pages, written and read as streams of chunks.

Every record is a gzip member of its own, as in other .warc.gz files.  A record
is never held whole.  Payloads travel as rows of a chunk table: the
record's id, a chunk number and at most ``CHUNK`` bytes.  Writers append the
chunks to archive files, one file for each task; readers turn archives back into
chunk rows that carry the length and SHA-1 digest of the payload so far.

Archive files lie in a folder that driver and executors share.  A writer
returns the names of its finished files, and only those are read, so a task
that was repeated after a lost executor leaves no double records.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkforge.session import materialize

CHUNK = 1 << 20
#: Payloads below this size are always written in full.
LEAST_REVISIT = 1000
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK_SCHEMA = "record_id bigint, record_type string, refers_to bigint, url string, chunk int, data binary, last boolean, payload_bytes bigint, payload_digest string"


def archive_records(pages: DataFrame, key: str = "page_id", url: str = "url", body: str = "html") -> DataFrame:
    """Decide for every page whether it is a response or revisits another one.

    Of pages with equal payloads of ``LEAST_REVISIT`` bytes or more, the one with
    the largest key is the response.  Null payloads are empty.  Keys are unique
    integers.
    """
    payload = F.coalesce(F.col(f"`{body}`"), F.lit("")).cast("binary")
    rows = pages.select(F.col(f"`{key}`").cast("bigint").alias("record_id"), F.col(f"`{url}`").alias("url"), payload.alias("payload"))
    rows = rows.withColumns({"payload_digest": F.sha1("payload"), "payload_bytes": F.octet_length("payload").cast("bigint")})
    copies = rows.where(F.col("payload_bytes") >= LEAST_REVISIT).groupBy("payload_digest").agg(F.max("record_id").alias("response"), F.count("*").alias("n"))
    copies = materialize(copies.where("n > 1").select("payload_digest", "response"), "copies")
    return rows.join(copies.hint("shuffle_hash"), "payload_digest", "left").select(
        "record_id", "url", "payload", "payload_digest", "payload_bytes", F.when(F.col("response") != F.col("record_id"), F.col("response")).alias("refers_to")
    )


def payload_chunks(records: DataFrame) -> DataFrame:
    """Cut payloads into numbered chunks that stay together and in order; revisits have one empty chunk."""
    last = F.when(F.col("refers_to").isNotNull(), 0).otherwise(F.greatest(F.lit(0), F.ceil(F.col("payload_bytes") / CHUNK) - 1)).cast("int")
    cut = records.select("*", F.explode(F.sequence(F.lit(0), last)).alias("chunk"))
    data = F.when(F.col("refers_to").isNull(), F.substring("payload", F.col("chunk") * CHUNK + 1, F.lit(CHUNK))).otherwise(F.lit(b""))
    return cut.select("record_id", "url", "payload_digest", "payload_bytes", "refers_to", "chunk", data.alias("data"))


def record_head(row: dict, date: str) -> bytes:
    """The headers of a record and of its HTTP message, up to the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    revisit = row["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{row['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if row["url"] is None else quote(row["url"], safe="%/:?#[]@!$&'()*+,;=~"),
        "WARC-Payload-Digest": f"sha1:{row['payload_digest']}",
        "WARC-Refers-To": f"<urn:page:{row['refers_to']}>" if revisit else None,
        "WARC-Profile": REVISIT if revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(http) + (0 if revisit else row["payload_bytes"]),
    }
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None).encode() + b"\r\n" + http


def write_archives(chunks: DataFrame, folder: str) -> DataFrame:
    """Write chunk rows to archive files in ``folder``: ``(path, records)`` of each finished file.

    The chunks of a record must follow each other in one partition, as
    :func:`payload_chunks` leaves them.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, path, records, member = None, "", 0, None
        for batch in batches:
            for row in map(dict, (zip(batch.schema.names, values, strict=True) for values in zip(*(c.to_pylist() for c in batch.columns), strict=True))):
                if out is None:
                    files, base = FileSystem.from_uri(folder)
                    files.create_dir(base, recursive=True)
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out, path = files.open_output_stream(f"{base}/{name}", compression=None), f"{folder}/{name}"
                if row["chunk"] == 0:
                    if member is not None:
                        out.write(member.compress(b"\r\n\r\n") + member.flush())
                    member = zlib.compressobj(level=3, wbits=31)
                    out.write(member.compress(record_head(row, date)))
                    records += 1
                out.write(member.compress(row["data"]))
        if out is not None:
            out.write(member.compress(b"\r\n\r\n") + member.flush())
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]})

    return materialize(chunks.mapInArrow(run, "path string, records bigint"), "archives")


def parse_archive(stream) -> Iterator[tuple]:
    """Chunk rows of one archive; stops with ValueError if a payload does not match its digest or length."""
    while (line := stream.readline()) in (b"\r\n", b"\n"):
        pass
    while line:
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no record starts here: {line[:40]!r}")
        fields = read_fields(stream)
        left = int(fields["content-length"])
        start = stream.tell()
        stream.readline()
        http = read_fields(stream)
        left -= stream.tell() - start
        number = lambda value: int(value.strip("<>").rpartition(":")[2]) if value else None
        kind, declared = fields["warc-type"], fields["warc-payload-digest"].partition(":")[2]
        known = (number(fields["warc-record-id"]), kind, number(fields.get("warc-refers-to")), fields.get("warc-target-uri"))
        if kind == "revisit":
            yield (*known, 0, b"", True, int(http["content-length"]), declared)
        else:
            digest, size, chunk = hashlib.sha1(), 0, 0
            while True:
                data = stream.read(min(left, CHUNK))
                if left and not data:
                    raise ValueError(f"record {known[0]} is cut off")
                left -= len(data)
                size += len(data)
                digest.update(data)
                if not left and (digest.hexdigest() != declared or size != int(http["content-length"])):
                    raise ValueError(f"the payload of record {known[0]} does not match its digest or length")
                yield (*known, chunk, data, not left, size, digest.hexdigest())
                chunk += 1
                if not left:
                    break
        while (line := stream.readline()) in (b"\r\n", b"\n"):
            pass


def read_fields(stream) -> dict[str, str]:
    """Header lines up to the blank one, by lower-case name."""
    fields = {}
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


def read_archives(archives: DataFrame) -> DataFrame:
    """The chunk table of the archives named in the column ``path``.

    Columns: ``record_id``, ``record_type``, ``refers_to``, ``url``, ``chunk``,
    ``data``, ``last``, and the length and SHA-1 digest of the payload up to and
    with this chunk.  A revisit has one row without data, with the length and
    digest of the full payload.
    """
    names = [f.split()[0] for f in CHUNK_SCHEMA.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int32(), pa.binary(), pa.bool_(), pa.int64(), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            files, name = FileSystem.from_uri(path)
            rows, held = [], 0
            with files.open_input_file(name) as raw, gzip.GzipFile(fileobj=raw) as stream:
                for row in parse_archive(stream):
                    rows.append(row)
                    held += len(row[5])
                    if held >= 4 * CHUNK or len(rows) >= 5000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    # One archive a task: tasks are as many as the writers were.
    paths = archives.select("path")
    return paths.repartition(max(1, archives.count()), "path").mapInArrow(run, CHUNK_SCHEMA)

