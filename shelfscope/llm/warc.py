"""Read and write WARC archives of web pages, one gzip member for each record.

An archive is read from start to end in small pieces, so neither its length nor
that of a record decides how much memory a task takes. Archives are opened with
Arrow's file systems: local or shared folders, HDFS, S3 and the like.
"""

from __future__ import annotations

import io
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfscope.llm.storage import stored

#: Bytes read or unpacked at once.
PIECE = 1 << 20
#: The form of the record ids that the writer gives to pages.
PAGE_ID = "urn:page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = "archive string, record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long, intact boolean"
ARCHIVE = "archive string, records long"


class _Packed:
    """The bytes of an archive that no member has used yet."""

    def __init__(self, stream) -> None:
        self.stream, self.rest = stream, b""

    def take(self) -> bytes:
        taken, self.rest = self.rest or self.stream.read(PIECE), b""
        return taken


class _Member(io.RawIOBase):
    """One gzip member, unpacked as it is read."""

    def __init__(self, packed: _Packed) -> None:
        self.packed, self.unzip = packed, zlib.decompressobj(wbits=31)

    def readable(self) -> bool:
        return True

    def readinto(self, target) -> int:
        while not self.unzip.eof:
            taken = self.packed.take()
            piece = self.unzip.decompress(taken, len(target))
            self.packed.rest = self.unzip.unused_data if self.unzip.eof else self.unzip.unconsumed_tail
            if piece:
                target[: len(piece)] = piece
                return len(piece)
            if not taken:
                break
        return 0


def _fields(member: io.BufferedReader) -> tuple[dict[str, str], int]:
    """Header fields up to the empty line, with names in lower case, and the bytes they take."""
    fields, size = {}, 0
    for line in iter(member.readline, b""):
        size += len(line)
        if not line.strip():
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields, size


def read_records(stream, with_payloads: bool = False) -> Iterator[tuple]:
    """The records of an archive in their order.

    Each is record_id, record_type, target_uri, refers_to, payload_digest (SHA-1
    in base 32), payload_bytes, intact and, with ``with_payloads``, the payload.
    The payload of an HTTP record is what follows its HTTP header. A record is intact if it has its full
    length and the digest that it names; a revisit has no payload, so its digest
    is the one it names. An archive may end inside a record, which is then not intact.
    """
    packed = _Packed(stream)
    while start := packed.take():
        packed.rest = start
        member = io.BufferedReader(_Member(packed), PIECE)
        version = member.readline()
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        fields, _ = _fields(member)
        left = int(fields.get("content-length", 0))
        if fields.get("content-type", "").startswith("application/http"):
            left -= _fields(member)[1]
        digest, size, kept = sha1(), 0, []
        while left > 0 and (piece := member.read(min(left, PIECE))):
            left, size = left - len(piece), size + len(piece)
            digest.update(piece)
            if with_payloads:
                kept.append(piece)
        whole = left == 0 and member.read(5) == b"\r\n\r\n"
        named, found = fields.get("warc-payload-digest", "").removeprefix("sha1:"), b32encode(digest.digest()).decode()
        kind = fields.get("warc-type")
        if kind == "revisit" and size == 0:
            found = named
        record = (_bare(fields.get("warc-record-id")), kind, fields.get("warc-target-uri"), _bare(fields.get("warc-refers-to")))
        yield *record, found, size, whole and named in ("", found), *([b"".join(kept)] if with_payloads else [])


def _bare(uri: str | None) -> str | None:
    return uri and uri.removeprefix("<").removesuffix(">")


def read_archives(archives: DataFrame, with_payloads: bool = False) -> DataFrame:
    """The records of all archives named in the column ``archive``, each archive read by one task.

    Returns archive and the fields of ``read_records``. The payloads are only kept if asked for.
    """
    schema = StructType.fromDDL(RECORD + ", payload binary" * with_payloads)
    arrow = to_arrow_schema(schema)
    rows_at_once = 100 if with_payloads else 10_000

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch.column(0).to_pylist()):
            system, place = fs.FileSystem.from_uri(path)
            with system.open_input_stream(place, compression=None) as stream:
                rows = []
                for record in read_records(stream, with_payloads):
                    rows.append((path, *record))
                    if len(rows) == rows_at_once:
                        yield _batch(rows, arrow)
                        rows = []
                if rows:
                    yield _batch(rows, arrow)

    paths = archives.select("archive")
    return paths.repartition(max(1, paths.count())).mapInArrow(read, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*rows), schema.types)], schema=schema)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """The records with the payload length of a revisit taken from the record that it refers to.

    A revisit whose record is not among them has a null length.
    """
    sizes = records.where("record_type = 'response'").groupBy(F.col("record_id").alias("response")).agg(F.max("payload_bytes").alias("response_bytes"))
    joined = records.join(sizes, F.col("refers_to") == F.col("response"), "left")
    size = F.when(F.col("record_type") == "revisit", F.col("response_bytes")).otherwise(F.col("payload_bytes"))
    return joined.withColumn("payload_bytes", size).select(records.columns)


def _header(**fields: str | int | None) -> bytes:
    lines = [f"{name.replace('_', '-')}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode()


def _record(page_id: int | None, url: str | None, html: str | None, digest: str, response: int | None, date: str) -> bytes:
    """A page as one gzip member: a response with its payload, or a revisit of ``response`` without."""
    payload = b"" if response is not None else (html or "").encode()
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    name = uuid4().urn if page_id is None else f"{PAGE_ID}{page_id}"
    header = _header(
        WARC_Type="response" if response is None else "revisit",
        WARC_Record_ID=f"<{name}>",
        WARC_Date=date,
        WARC_Target_URI=quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else None,
        WARC_Payload_Digest=f"sha1:{b32encode(bytes.fromhex(digest)).decode()}",
        WARC_Refers_To=None if response is None else f"<{PAGE_ID}{response}>",
        WARC_Profile=None if response is None else SAME_PAYLOAD,
        Content_Type="application/http; msgtype=response",
        Content_Length=len(http) + len(payload),
    )
    pack = zlib.compressobj(6, wbits=31)
    return pack.compress(header + http + payload + b"\r\n\r\n") + pack.flush()


def write_archives(pages: DataFrame, folder: str, date: datetime | None = None) -> DataFrame:
    """Write pages (page_id, url, html) into new archives in ``folder``; return their names and sizes.

    Of pages with equal html, the one with the largest page_id is stored and the
    others refer to it. A null html is an empty one, a null url is left out. A page
    without an id gets a random record id; if no page with the same html has an
    id, each of them is stored. Rows that repeat an id and its html are stored alike.
    A task that runs twice writes two files, of which the returned table names one: read the archives by this table.
    """
    day = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    digest = F.sha1(F.coalesce("html", F.lit("")))
    keys = pages.select("page_id", digest.alias("digest"))
    largest = keys.groupBy("digest").agg(F.max("page_id").alias("response"), F.count("*").alias("pages"))
    again = keys.join(largest.where("pages > 1"), "digest").where("response IS DISTINCT FROM page_id").select("page_id", "digest", "response").distinct()
    chosen = pages.select(F.col("page_id").cast("long"), "url", "html", digest.alias("digest"))
    again = again.select(F.col("page_id").alias("again_id"), F.col("digest").alias("again_digest"), "response")
    same = F.col("page_id").eqNullSafe(F.col("again_id")) & (F.col("digest") == F.col("again_digest"))
    chosen = chosen.join(again, same, "left").select("page_id", "url", "html", "digest", "response")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        first = next(rows, None)
        if first is None:
            return
        archive, count = f"{folder.rstrip('/')}/{uuid4().hex}.warc.gz", 0
        system, place = fs.FileSystem.from_uri(archive)
        system.create_dir(place.rpartition("/")[0], recursive=True)
        with system.open_output_stream(place, compression=None) as out:
            for row in (one for some in ([first], rows) for one in some):
                out.write(_record(*row, day))
                count += 1
        yield pa.RecordBatch.from_arrays([pa.array([archive]), pa.array([count])], ["archive", "records"])

    return stored(chosen.mapInArrow(write, ARCHIVE), "archives")
