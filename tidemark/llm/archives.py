"""Converts legacy ARC web archives to WARC.

An ARC file begins with a version block whose field line names the parts of every
record's header line; version 1 has five, version 2 ten.  Records are cut by the
length that their header declares.  WARC needs more than ARC has: record ids,
ISO dates, record types and digests are derived from what is there, so a
conversion that is repeated gives the same records.  Of captures with an equal
payload one stays a response, and the others become revisits of it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.graph import kept
from tidemark.session import ship_by_value

#: What the field names of either version's header line mean.
FIELDS = {b"URL": "uri", b"IP-address": "ip", b"Archive-date": "date", b"Content-type": "type", b"Archive-length": "length"}
#: Smallest payload, in bytes, that a revisit record may stand for.
LEAST_BYTES = 0
END = b"\r\n\r\n"
#: Old servers also ended header lines with a line feed alone.
HTTP_LINE, HTTP_END = re.compile(rb"\r?\n"), re.compile(rb"\r?\n\r?\n|\Z")


def payload_digest(payload: bytes) -> str:
    """The SHA-1 of a payload in base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def plain(content: bytes) -> bytes:
    """A file's bytes, unpacked if they are one or more gzip members."""
    parts = []
    while content[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        parts += [member.decompress(content), member.flush()]
        content = member.unused_data
    return b"".join(parts) if parts else content


def _http_parts(block: bytes) -> tuple[dict[str, str], bytes]:
    """Headers in lower case, and payload, of an HTTP response; other content is all payload."""
    if not block.startswith(b"HTTP/"):
        return {}, block
    end = HTTP_END.search(block)
    head, payload = block[:end.start()], block[end.end():]
    pairs = (line.partition(b":") for line in HTTP_LINE.split(head)[1:])
    return {k.decode("latin-1").strip().lower(): v.decode("latin-1").strip() for k, _, v in pairs}, payload


def parse_arc(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and content of each record of an ARC file, the version block left out."""
    if not content:
        return
    first, _, rest = content.partition(b"\n")
    size = int(first.split(b" ")[-1])
    version, _, names = rest[:size].strip(b"\n").partition(b"\n")
    if version.split(b" ")[0] not in (b"1", b"2"):
        raise ValueError(f"unknown ARC version: {version[:40]!r}")
    names = names.split(b"\n")[0].split(b" ")
    at = len(first) + 1 + size
    while at < len(content):
        if content[at:at + 1] == b"\n":  # between records
            at += 1
            continue
        end = content.index(b"\n", at)
        values = content[at:end].rsplit(b" ", len(names) - 1)  # some URLs hold spaces
        if len(values) != len(names):
            raise ValueError(f"header line doesn't fit its version: {content[at:end][:80]!r}")
        fields = {FIELDS[k]: v.decode("latin-1") for k, v in zip(names, values) if k in FIELDS}
        at = end + 1 + int(fields["length"])
        yield fields, content[end + 1:at]


def read_arc(spark: SparkSession, path: str, order_header: str) -> DataFrame:
    """The records of the ARC files at ``path``, gzipped or not.

    ``order_header`` names the HTTP header with the number that decides which of
    several equal payloads stays a response.  Spaces in URLs are percent-encoded.  A
    file whose header lines don't fit its version stops the read.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for fields, block in parse_arc(plain(content.as_py())):
                    headers, payload = _http_parts(block)
                    fields["uri"] = fields["uri"].replace(" ", "%20")
                    digest = payload_digest(payload)
                    order = headers.get(order_header.lower())
                    name = "\n".join((fields["uri"], fields["date"], digest, order or ""))
                    rows.append({"record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}", "uri": fields["uri"],
                                 "ip": fields["ip"], "date": fields["date"], "digest": digest, "size": len(payload),
                                 "rank": int(order) if order else None, "block": block})
                    size += len(block)
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([*((n, pa.string()) for n in ("record_id", "uri", "ip", "date", "digest")),
                        ("size", pa.int64()), ("rank", pa.int64()), ("block", pa.binary())])
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        scan, "record_id string, uri string, ip string, date string, digest string, size long, rank long, block binary")


def write_warc(records: DataFrame, path: str, least_bytes: int = LEAST_BYTES) -> None:
    """Write the records of ``read_arc`` as gzipped WARC files.

    Of records with equal payloads of at least ``least_bytes``, the one with the
    highest rank is the response; the others keep their HTTP headers and refer to it.
    """
    first = records.select("digest", "size", F.struct("rank", "record_id").alias("first")) \
                   .where(F.col("size") >= least_bytes).groupBy(F.col("digest").alias("of")).agg(F.max("first").alias("first"))
    first = kept(first, "first-captures")  # so that the join can split a digest that very many records have
    joined = records.join(first, F.col("digest") == F.col("of"), "left")
    revisit = (F.col("size") >= least_bytes) & (F.col("first.record_id") != F.col("record_id"))
    head = F.octet_length("block") - F.col("size")  # the HTTP headers, without the payload
    line = lambda name, value: F.concat(F.lit(f"\r\n{name}: "), value)
    when = F.date_format(F.to_timestamp("date", "yyyyMMddHHmmss"), "yyyy-MM-dd'T'HH:mm:ss'Z'")

    def record(kind: str, block: Column, *more: Column) -> Column:
        header = F.concat(
            F.lit(f"WARC/1.1\r\nWARC-Type: {kind}"), line("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
            line("WARC-Date", when), line("WARC-Target-URI", F.col("uri")), line("WARC-IP-Address", F.col("ip")),
            line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")), line("X-Payload-Length", F.col("size").cast("string")),
            *more, F.lit("\r\nContent-Type: application/http;msgtype=response"),
            line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n\r\n"))
        return F.concat(header.cast("binary"), block)

    refers = line("WARC-Refers-To", F.concat(F.lit("<"), "first.record_id", F.lit(">")))
    profile = F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    whole = F.when(revisit, record("revisit", F.substring("block", F.lit(1), head), refers, profile)) \
             .otherwise(record("response", F.col("block")))
    # The text writer puts a string's bytes out unchanged, and what it sets between rows is what ends a WARC record.
    joined.select(whole.cast("string").alias("value")).write.option("lineSep", END.decode()).option("compression", "gzip").text(path)


def parse_warc(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of a WARC file."""
    at = 0
    while at < len(content):
        end = content.index(END, at)
        lines = content[at:end].decode().split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"not a WARC record: {lines[0][:40]!r}")
        headers = dict(line.split(": ", 1) for line in lines[1:])
        at = end + 4 + int(headers["Content-Length"])
        yield headers, content[end + 4:at]
        at += 4


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of WARC files: type, ids, date, HTTP headers, and size and digest of the full payload.

    A response's payload is measured; a revisit has what its headers tell of it.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for headers, block in parse_warc(plain(content.as_py())):
                    http, payload = _http_parts(block)
                    revisit = headers["WARC-Type"] == "revisit"
                    rows.append({
                        "record_type": headers["WARC-Type"], "record_id": headers["WARC-Record-ID"].strip("<>"),
                        "refers_to": headers["WARC-Refers-To"].strip("<>") if revisit else None,
                        "uri": headers["WARC-Target-URI"], "date": headers["WARC-Date"], "http": list(http.items()),
                        "payload_bytes": int(headers["X-Payload-Length"]) if revisit else len(payload),
                        "payload_digest": headers["WARC-Payload-Digest"].partition(":")[2] if revisit else payload_digest(payload)})
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([*((n, pa.string()) for n in ("record_type", "record_id", "refers_to", "uri", "date")),
                        ("http", pa.map_(pa.string(), pa.string())), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        scan, "record_type string, record_id string, refers_to string, uri string, date string, "
              "http map<string,string>, payload_bytes long, payload_digest string")


ship_by_value(__name__)
