"""Web archives: write captures as WARC files, read them back as one row for each capture.

A capture is three records: the response (or a revisit, where an equal payload is
stored already), the request, and metadata. The last two name the first in
WARC-Concurrent-To; reading joins them through it.

Spark's text writer makes the files, with the blank lines between records as its
line separator. So parts are committed by Spark and may lie in any store.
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

RECORDS_PER_FILE = 60_000
_ID = "urn:capture:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_of_hex(digest: Column) -> Column:
    """A hexadecimal digest of 40 digits in base32."""
    groups = F.transform(
        F.sequence(F.lit(0), F.lit(7)),
        lambda i: F.lpad(F.conv(F.substring(digest, i * 5 + 1, F.lit(5)), 16, 32), 4, "0"),
    )
    return F.translate(
        F.array_join(groups, ""), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def _record(kind: str | Column, record_id: Column, headers: list[tuple[str, Column | str]], block: Column) -> Column:
    """One WARC record but for the blank lines after it. A header whose value is null is left out."""
    lines = [F.lit("WARC/1.1\r\nWARC-Type: "), F.lit(kind) if isinstance(kind, str) else kind]
    for name, value in [("WARC-Record-ID", F.concat(F.lit("<"), record_id, F.lit(">"))), *headers]:
        value = F.lit(value) if isinstance(value, str) else value
        lines.append(F.coalesce(F.concat(F.lit(f"\r\n{name}: "), value), F.lit("")))
    length = F.octet_length(block).cast("string")
    return F.concat(*lines, F.lit("\r\nContent-Length: "), length, F.lit("\r\n\r\n"), block)


def write_warc(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write every row of ``pages`` (page_id, url, html) as a capture to WARC files in ``path``.

    Of captures with equal payloads of at least ``least_bytes``, the one with the
    largest page_id is stored, the others become revisits of it. A null html is an
    empty payload, a null url an empty one; a row without a page_id counts as the
    smallest. Repeated rows are all written; if they have the largest page_id, each
    is a response. Other columns are ignored.
    """
    rows = pages.select(
        pages["page_id"].cast("long").alias("page_id"),
        F.regexp_replace(F.coalesce(pages["url"], F.lit("")), r"[\x00-\x20\x7f]+", "%20").alias("url"),
        F.coalesce(pages["html"], F.lit("")).alias("html"),
    ).withColumns({"sha1": F.sha1(F.encode("html", "UTF-8")), "n": F.octet_length("html")})
    rows = rows.withColumn("key", F.struct("page_id", F.xxhash64("url").alias("address"), "sha1"))
    repeated = (
        rows.filter(F.col("n") >= least_bytes).groupBy("sha1", "n")
        .agg(F.count(F.lit(1)).alias("_rows"), F.max("key").alias("first")).filter("_rows > 1").drop("_rows")
    )
    rows = rows.join(repeated, ["sha1", "n"], "left")

    def capture_id(key: str) -> Column:
        page = F.coalesce(F.col(f"{key}.page_id").cast("string"), F.lit("none"))
        # With the payload's digest, a page that was crawled again has an id for each of its versions.
        return F.concat(F.lit(_ID), page, F.lit(":"), F.hex(f"{key}.address"), F.lit(":"), F.col(f"{key}.sha1"))

    revisit = ~F.coalesce(F.col("first").eqNullSafe(F.col("key")) | F.isnull("first"), F.lit(True))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("n").cast("string"), F.lit("\r\n\r\n"),
    )
    date = ("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                                      "yyyy-MM-dd'T'HH:mm:ss'Z'"))
    target = ("WARC-Target-URI", F.col("url"))
    own = capture_id("key")
    together = ("WARC-Concurrent-To", F.concat(F.lit("<"), own, F.lit(">")))
    main = _record(
        F.when(revisit, "revisit").otherwise("response"), own,
        [date, target, ("Content-Type", "application/http;msgtype=response"),
         ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32_of_hex(F.col("sha1")))),
         ("WARC-Profile", F.when(revisit, _PROFILE)),
         ("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<"), capture_id("first"), F.lit(">"))))],
        F.when(revisit, http).otherwise(F.concat(http, F.col("html"))),
    )
    place = F.regexp_extract("url", r"^[a-zA-Z]+://([^/?#]*)([^#]*)", 2)
    host = F.regexp_extract("url", r"^[a-zA-Z]+://([^/?#]*)", 1)
    request = _record(
        "request", F.concat(own, F.lit(":request")),
        [date, target, together, ("Content-Type", "application/http;msgtype=request")],
        F.concat(F.lit("GET "), F.when(place == "", "/").otherwise(place), F.lit(" HTTP/1.1\r\nHost: "), host,
                 F.lit("\r\n\r\n")),
    )
    metadata = _record(
        "metadata", F.concat(own, F.lit(":metadata")),
        [date, target, together, ("Content-Type", "application/warc-fields")],
        F.concat(F.lit("pageId: "), F.coalesce(F.col("page_id").cast("string"), F.lit("none")), F.lit("\r\n")),
    )
    records = rows.select(F.explode(F.array(request, main, metadata)).alias("value"))
    records.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option(
        "maxRecordsPerFile", RECORDS_PER_FILE
    ).text(path)


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    found: dict[str, str] = {}
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def parse_warc(content: bytes) -> Iterator[dict]:
    """The records of one WARC file, compressed or not; HTTP payloads come without their headers."""
    raw: io.BufferedIOBase = io.BytesIO(content)
    stream = gzip.GzipFile(fileobj=raw) if content[:2] == b"\x1f\x8b" else raw
    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        headers = _headers(stream)
        block = stream.read(int(headers["content-length"]))
        kind, payload, stored = headers["warc-type"], block, None
        if headers.get("content-type", "").startswith("application/http"):
            http = io.BytesIO(block)
            http.readline()
            stored = _headers(http).get("content-length")
            payload = http.read()
        digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
        size = int(stored) if kind == "revisit" and stored else len(payload)
        if kind == "response":
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield {
            "record_id": headers["warc-record-id"].strip("<>"), "kind": kind,
            "concurrent_to": headers["warc-concurrent-to"].strip("<>") if "warc-concurrent-to" in headers else None,
            "refers_to": headers["warc-refers-to"].strip("<>") if "warc-refers-to" in headers else None,
            "url": headers.get("warc-target-uri"), "payload_bytes": size, "payload_digest": digest or None,
            "payload": payload,
        }


_RECORD = pa.schema(
    [*((x, pa.string()) for x in ("record_id", "kind", "concurrent_to", "refers_to", "url")),
     ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the WARC files in ``path``, one row each."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                held, size = [], 0
                for record in parse_warc(content.as_py()):
                    held.append(record)
                    size += len(record["payload"])
                    if size > 8 << 20 or len(held) >= 4000:
                        yield pa.RecordBatch.from_pylist(held, schema=_RECORD)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema=_RECORD)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    ddl = ("record_id string, kind string, concurrent_to string, refers_to string, url string, "
           "payload_bytes bigint, payload_digest string, payload binary")
    return files.mapInArrow(parse, ddl)


def assemble_captures(records: DataFrame, with_payload: bool = True) -> DataFrame:
    """One row for each capture: its response or revisit, its request and its metadata as structs.

    Request and metadata are found through the record they are concurrent to; one
    that is missing is null. Records that were written several times under one id
    give as many rows.
    """
    fields = [c for c in records.columns if with_payload or c != "payload"]
    request = F.col("kind") == "request"
    metadata = F.col("kind") == "metadata"
    main = ~request & ~metadata
    # The parts that are read from payloads stay when the payloads themselves go.
    rows = records.select(
        F.coalesce("concurrent_to", "record_id").alias("capture"), "kind", F.struct(*fields).alias("record"),
        F.when(~main, F.col("payload").cast("string")).alias("fields"),
    )
    parts = rows.groupBy("capture").agg(
        F.first(F.when(main, F.col("record")), ignorenulls=True).alias("response"),
        F.first(F.when(request, F.struct("record", "fields")), ignorenulls=True).alias("request"),
        F.first(F.when(metadata, F.struct("record", "fields")), ignorenulls=True).alias("metadata"),
        F.greatest(F.count_if(main), F.lit(1)).cast("int").alias("_times"),
    )
    return parts.withColumn("_times", F.explode(F.sequence(F.lit(1), "_times"))).drop("_times")


def captured_page(record_id: Column) -> Column:
    """The page_id in the id of a record that ``write_warc`` made; null where the page had none."""
    return F.split_part(record_id, F.lit(":"), F.lit(3)).try_cast("long")
