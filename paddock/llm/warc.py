"""Content-addressed web archives: every payload is stored once, under its SHA-256 digest.

An archive folder holds two Parquet tables.  ``payloads`` has the bytes of each
different payload; ``records`` has one row per capture with its exact WARC
header.  Captures that repeat an earlier payload are revisit records.  The
original records come back by a join on the digest, which is checked again then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Shorter payloads are cheaper to repeat than to refer to: they are always responses.
LEAST_SHARED_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = "\r\n"


def _record_id(page: Column, digest: Column) -> Column:
    """A stable record id, so that a task that runs again writes the same header."""
    h = F.md5(F.concat_ws(":", page.cast("string"), digest))
    parts = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing where the value is null; line breaks in values become blanks."""
    line = F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "), F.lit(END))
    return F.coalesce(line, F.lit(""))


def write_archive(pages: DataFrame, path: str, captured: str = "1970-01-01T00:00:00Z") -> None:
    """Archive (page_id, url, html) rows under ``path``; a null html is an empty payload.

    Of captures with equal payloads of at least 100 bytes, the one with the
    smallest page id is the response and the others are revisits.  Rows that
    share the smallest id are all responses.  ``captured`` is the WARC date.
    """
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"),
                         F.octet_length(payload).cast("bigint").alias("length"))
    pages.select("digest", "payload").dropDuplicates(["digest"]).write.option(
        "compression", "zstd").parquet(f"{path}/payloads")
    first = (pages.where(F.col("length") >= LEAST_SHARED_BYTES).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("captures"))
             .where("captures > 1 and first is not null").select("digest", "first"))
    rows = pages.select("page_id", "url", "digest", "length").join(first, "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    refers = F.when(revisit, F.col("first"))
    header = F.concat(
        F.lit("WARC/1.1" + END),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", _record_id(F.col("page_id"), F.col("digest"))),
        _field("WARC-Date", F.lit(captured)),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        _field("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        _field("WARC-Refers-To", F.when(revisit, _record_id(refers, F.col("digest")))),
        _field("Content-Length", F.when(revisit, 0).otherwise(F.col("length"))), F.lit(END))
    (rows.select("page_id", "digest", header.alias("header"), refers.alias("refers_to"))
     .write.option("compression", "zstd").parquet(f"{path}/records"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every capture with its header and full payload; fails if a payload doesn't match its digest."""
    records = spark.read.schema("page_id bigint, digest string, header string, refers_to bigint").parquet(f"{path}/records")
    payloads = spark.read.schema("digest string, payload binary").parquet(f"{path}/payloads")
    checked = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged or missing payload "), F.col("digest"))).cast("binary"))
    return records.join(payloads, "digest", "left").select(
        "page_id", "header", checked.alias("payload"), "refers_to")


def original_records(captures: DataFrame) -> DataFrame:
    """Add ``record``: the bytes of the WARC record as written, header, block and end."""
    block = F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b""))
    return captures.withColumn("record", F.concat(F.encode("header", "UTF-8"), block, F.lit(b"\r\n\r\n")))


def header_field(name: str, header: str = "header") -> Column:
    """The value of a header line, null if there is none."""
    found = F.regexp_extract(header, rf"\r\n{name}: ([^\r\n]*)", 1)
    return F.when(found != "", found)
