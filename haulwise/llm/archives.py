"""WARC archives in which a payload is stored once.

Page headers are grouped by payload digest; the record with the smallest page_id keeps the
payload (``response``), the others become ``revisit`` records that refer to it. Archives are
written and read by Spark, so they can lie in any store Spark reaches.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwise.llm.store import folder, saved, table

CRLF = "\r\n"
RECORDS_PER_FILE = 2000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 of the SHA-1 digest: eight characters for each ten hex digits."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(payload), at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """(page_id, url, payload, digest, payload_bytes, refers_to) of pages (page_id, url, html).

    ``refers_to`` is the page that holds an equal payload, NULL where the page holds its own:
    payloads below ``min_bytes`` always do. A NULL html is an empty payload. Rows that repeat a
    page_id are records of their own.
    """
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                         F.coalesce(F.col("html").cast("string"), F.lit("")).alias("payload"))
    digest, size = base32_sha1(F.col("payload").cast("binary")), F.octet_length("payload").cast("long")
    shared = (pages.select("page_id", digest.alias("digest"), size.alias("n")).where(F.col("n") >= min_bytes)
              .groupBy("digest").agg(F.min("page_id").alias("_first"), F.count("*").alias("_n")).where("_n > 1"))
    # Stored, so that Spark knows whether this table is small enough to leave the pages in place.
    shared = saved(shared.select("digest", "_first"), "shared-payloads")
    known = pages.withColumns({"digest": digest, "payload_bytes": size}).join(shared, "digest", "left")
    refers = F.when((F.col("_first") != F.col("page_id")) & (F.col("payload_bytes") >= min_bytes), F.col("_first"))
    return known.withColumn("refers_to", refers).drop("_first")


def write_archives(records: DataFrame, path: str, date: str = "2025-01-01T00:00:00Z") -> None:
    """Write resolved pages as WARC 1.1 records with fresh headers, dated ``date``."""
    revisit = F.col("refers_to").isNotNull()
    body = F.when(revisit, "").otherwise(F.col("payload"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                    F.col("payload_bytes"), F.lit(CRLF * 2))
    uri = F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20\x7f]", "%20")
    head = F.concat(
        F.lit("WARC/1.1" + CRLF + "WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"{CRLF}WARC-Date: {date}{CRLF}WARC-Record-ID: <urn:page:"), F.col("page_id"),
        F.lit(f">{CRLF}WARC-Target-URI: "), uri, F.lit(f"{CRLF}WARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisit, F.concat(F.lit(f"{CRLF}WARC-Profile: {PROFILE}{CRLF}WARC-Refers-To: <urn:page:"), F.col("refers_to"), F.lit(">")))
        .otherwise(""),
        F.lit(f"{CRLF}Content-Type: application/http; msgtype=response{CRLF}Content-Length: "),
        F.octet_length(http) + F.octet_length(body), F.lit(CRLF * 2))
    (records.select(F.concat(head, http, body).alias("value")).write
     .option("lineSep", CRLF * 2).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def parse(data: bytes) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """(WARC headers, HTTP headers, payload) of each record of an archive."""
    def headers(block: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in block.decode().split(CRLF)[1:])

    at = 0
    while at < len(data):
        start = data.index(b"\r\n\r\n", at) + 4
        head = headers(data[at:start - 4])
        end = start + int(head["Content-Length"])
        body = data.index(b"\r\n\r\n", start) + 4
        yield head, headers(data[start:body - 4]), data[body:end]
        at = end + 4


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record below ``path``; ``payload`` is NULL for revisits, or if not asked for."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]
        for batch in batches:
            for data in batch["content"]:
                found = []
                for head, http, payload in parse(data.as_py()):
                    refers = head.get("WARC-Refers-To")
                    found.append((int(head["WARC-Record-ID"][10:-1]), head["WARC-Target-URI"], head["WARC-Type"],
                                  int(refers[10:-1]) if refers else None, head["WARC-Payload-Digest"].removeprefix("sha1:"),
                                  int(http["Content-Length"]), payload if payloads and not refers else None))
                if found:
                    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*found), types)], names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        rows, "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages of a data folder as archives and list the records read back from them."""
    path = folder(spark, "archives")
    write_archives(resolve(table(spark, data_dir, "pages")), path)
    return read_archives(spark, path, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
