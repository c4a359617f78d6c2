"""Writing web captures as WARC files and assembling them again.

Each capture is a transaction of three records: the request, the response, and
metadata.  Request and metadata name the response in ``WARC-Concurrent-To``.
Of captures with equal payloads, the one with the smallest key holds the
payload in a response record; the others are revisit records that refer to it.

Records are text with CRLF line ends, so Spark's text writer makes the files in
any store that Spark can write to, and its binary reader brings them back.

Defined results: a null payload is an empty one; a null address is left out of
the headers; rows repeated under the smallest key are all responses, and rows
without a key are revisits if any equal row has one.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
END = "\r\n"
#: Captures in one file at most, which bounds what a reading task holds.
FILE_CAPTURES = 20_000
#: Payload bytes that a reading task hands on at once.
BATCH_BYTES = 8 << 20

RECORD = ("type string, id string, concurrent_to string, uri string, digest string, size bigint, "
          "fields map<string, string>, payload binary")


def base32(digest: Column) -> Column:
    """A digest of 40 hexadecimal digits in base 32: each five of them make four of its characters."""
    digits = []
    for i in range(0, 40, 5):
        bits = F.conv(F.substring(digest, i + 1, 5), 16, 10).cast("int")
        digits += [F.substring(F.lit(BASE32), F.shiftright(bits, s).bitwiseAND(31) + 1, F.lit(1))
                   for s in (15, 10, 5, 0)]
    return F.concat(*digits)


def _record(headers: dict[str, Column | str], block: Column) -> Column:
    """A WARC record; headers with a null value are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value))
             for name, value in headers.items()]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    return F.concat(F.concat_ws(END, F.lit("WARC/1.1"), *lines, length), F.lit(END * 2), block)


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html",
                   date: str = "2000-01-01T00:00:00Z") -> None:
    """Write a WARC transaction for every row into gzipped files in the new folder ``folder``."""
    body = F.coalesce(F.col(payload), F.lit(""))
    pages = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), body.alias("body"),
                         F.sha1(body.cast("binary")).alias("sha1"))
    firsts = pages.groupBy("sha1").agg(F.min("key").alias("first"))
    pages = pages.join(firsts, "sha1").withColumn("uuid", F.uuid())
    own = F.col("key").eqNullSafe(F.col("first"))
    response = F.concat(F.lit("<urn:uuid:"), "uuid", F.lit(">"))
    uri = F.regexp_replace("url", r"[\x00-\x20]", "%20")
    common = {"WARC-Date": date, "WARC-Target-URI": uri}
    part_of = lambda kind: common | {
        "WARC-Type": kind, "WARC-Record-ID": F.concat(F.lit(f"<urn:{kind}:"), "uuid", F.lit(">")),
        "WARC-Concurrent-To": response}
    answer = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
                      F.octet_length("body").cast("string"), F.lit(END * 2), F.when(own, F.col("body")).otherwise(""))
    request = F.concat(F.lit("GET "), F.coalesce(uri, F.lit("/")), F.lit(f" HTTP/1.1{END * 2}"))
    notes = F.concat_ws(END, F.concat(F.lit("key: "), F.col("key").cast("string")),
                        F.when(~own, F.concat(F.lit("refers-to-key: "), F.col("first").cast("string"))))
    records = F.array(
        _record(part_of("request") | {"Content-Type": "application/http; msgtype=request"}, request),
        _record(common | {"WARC-Type": F.when(own, "response").otherwise("revisit"), "WARC-Record-ID": response,
                          "WARC-Profile": F.when(~own, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                          "WARC-Payload-Digest": F.concat(F.lit("sha1:"), base32(F.col("sha1"))),
                          "Content-Type": "application/http; msgtype=response"}, answer),
        _record(part_of("metadata") | {"Content-Type": "application/warc-fields"}, notes))
    (pages.select(F.explode(records).alias("value")).write.option("lineSep", END * 2)
     .option("compression", "gzip").option("maxRecordsPerFile", 3 * FILE_CAPTURES).text(folder))


def _fields(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines if b":" in line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_records(archive: bytes) -> Iterator[dict]:
    """The records of one gzipped WARC file, as rows of ``RECORD``."""
    with gzip.GzipFile(fileobj=io.BytesIO(archive)) as f:
        while line := f.readline():
            if not line.strip():
                continue
            lines = []
            while (line := f.readline()).strip():
                lines.append(line)
            head = _fields(lines)
            block = f.read(int(head["content-length"]))
            kind, fields, payload, size = head["warc-type"], {}, None, None
            digest = head.get("warc-payload-digest", "").removeprefix("sha1:") or None
            if kind == "metadata":
                fields = _fields(block.split(b"\r\n"))
            elif kind in ("response", "revisit"):
                http, _, rest = block.partition(b"\r\n\r\n")
                size = int(_fields(http.split(b"\r\n")[1:])["content-length"])
                if kind == "response":
                    payload, size = rest, len(rest)
                    if base64.b32encode(hashlib.sha1(rest).digest()).decode() != digest:
                        raise ValueError(f"payload of {head['warc-record-id']} does not match its digest")
            yield {"type": kind, "id": head["warc-record-id"], "concurrent_to": head.get("warc-concurrent-to"),
                   "uri": head.get("warc-target-uri"), "digest": digest, "size": size,
                   "fields": list(fields.items()), "payload": payload}


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives in ``folder``."""
    text = pa.string()
    kind = pa.schema([("type", text), ("id", text), ("concurrent_to", text), ("uri", text), ("digest", text),
                      ("size", pa.int64()), ("fields", pa.map_(text, text)), ("payload", pa.binary())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for archive in batch.column(0):
                for row in parse_records(archive.as_py()):
                    rows.append(row)
                    held += 500 + len(row["payload"] or b"")
                    if held >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, kind)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, kind)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(parse, RECORD)


def assemble(records: DataFrame) -> DataFrame:
    """One row per capture: its ``id`` and the nested ``request``, ``response`` and ``metadata`` records.

    The records meet by the response's id, which is their own or what they are concurrent to.
    """
    whole = F.struct(*[F.col(c) for c in records.columns if c != "concurrent_to"])
    of = lambda *kinds: F.first(F.when(F.col("type").isin(*kinds), whole), ignorenulls=True)
    return records.groupBy(F.coalesce("concurrent_to", "id").alias("capture")).agg(
        of("request").alias("request"), of("response", "revisit").alias("response"), of("metadata").alias("metadata"))
