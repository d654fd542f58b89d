"""WARC archives without repeated payloads.

Records with equal payloads are found by shuffling headers, not payloads, on
the payload digest.  One record keeps the payload; the others become revisit
records that refer to it.  Archives are written with fresh headers and read
back with revisits resolved.
"""

from __future__ import annotations

import gzip
import re
from typing import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_BYTES = 64_000_000  # payload bytes aimed at in one archive file
_RECORD_END = "\r\n\r\n"
_FIELD = re.compile(rb"^([!-9;-~]+):[ \t]*(.*?)\r?$", re.M)
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a payload in upper-case base 32, from its hexadecimal form."""
    digits = F.sha1(payload.cast("binary"))
    # Five hexadecimal digits are four base-32 digits.
    parts = [F.lpad(F.conv(F.substring(digits, 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve(pages: DataFrame) -> DataFrame:
    """Pages with ``digest``, ``size`` and ``refers_to``.

    Among equal payloads the largest page_id is the original and
    ``refers_to`` is null for it; the others refer to it.  A null html is an
    empty payload.  A row without a page_id never is an original for others.
    """
    body = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", body.alias("html"), payload_digest(body).alias("digest"),
                        F.octet_length(body).cast("long").alias("size"))
    originals = (rows.groupBy("digest").agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n"))
                 .where("n > 1").select("digest", "original"))
    return (rows.join(originals, "digest", "left")
            .withColumn("refers_to", F.expr("if(page_id <=> original, null, original)")).drop("original"))


def write_archives(resolved: DataFrame, path: str, when: str = "2000-01-01T00:00:00Z") -> None:
    """Write gzip-compressed WARC 1.1 files, one record a row, below ``path``.

    ``when`` is the date of all records.  Files hold about ``FILE_BYTES``, so
    that a task can read one whole.
    """
    mean = resolved.agg(F.avg("size")).first()[0] or 0
    page = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    revisit = F.col("refers_to").isNotNull()
    block = F.concat(F.lit(_HTTP_HEAD), F.when(revisit, "").otherwise(F.col("html")))
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "%20")
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), page, F.lit(">\r\nWARC-Date: "), F.lit(when),
        F.when(url != "", F.concat(F.lit("\r\nWARC-Target-URI: "), url)).otherwise(""),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisit, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                  "\r\nWARC-Refers-To: <urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit(_RECORD_END))
    (resolved.select(F.concat(head, block).alias("record")).write
     .option("maxRecordsPerFile", max(1, int(FILE_BYTES / (mean + 500))))
     .text(path, compression="gzip", lineSep=_RECORD_END))


def records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record of a file."""
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", at)
        fields = {k.decode().lower(): v.decode() for k, v in _FIELD.findall(data, at, end)}
        start = end + 4
        at = start + int(fields["content-length"])
        yield fields, data[start:at]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record: ``page_id``, ``url``, ``record_type``, ``digest``, ``refers_to``, ``payload``."""
    def page(value: str | None) -> int | None:
        number = (value or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    names = ["page_id", "url", "record_type", "digest", "refers_to", "payload"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for f, block in records(gzip.decompress(content.as_py())):
                    rows.append((page(f["warc-record-id"]), f.get("warc-target-uri"), f["warc-type"],
                                 f["warc-payload-digest"].removeprefix("sha1:"), page(f.get("warc-refers-to")),
                                 block.partition(b"\r\n\r\n")[2]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, type=k) for c, k in zip(zip(*rows) if rows else [()] * 6, kinds)], names)

    return (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
            .mapInArrow(run, "page_id bigint, url string, record_type string, digest string, refers_to bigint,"
                             " payload binary"))


def payload_index(archives: DataFrame) -> DataFrame:
    """One row a record with the size and digest of its full payload.

    A revisit takes both from the response it refers to.
    """
    rows = archives.select("page_id", "record_type", "refers_to", F.octet_length("payload").cast("long").alias("own"),
                           payload_digest(F.col("payload")).alias("own_digest"))
    responses = (rows.where("record_type = 'response' AND page_id IS NOT NULL").dropDuplicates(["page_id", "own_digest"])
                 .selectExpr("page_id AS refers_to", "own AS size", "own_digest AS digest"))
    named = rows.where("refers_to IS NOT NULL").select("refers_to").distinct()
    return (rows.join(responses.join(named, "refers_to", "left_semi"), "refers_to", "left")
            .select("page_id", F.coalesce("size", "own").alias("payload_bytes"),
                    F.coalesce("digest", "own_digest").alias("payload_digest"), "record_type", "refers_to"))
