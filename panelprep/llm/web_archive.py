"""A web archive that stores each payload once.

The records are WARC 1.1 records of web pages.  An archive is a folder of two
Parquet tables: `payloads` holds the bytes of each distinct payload under their
SHA-256 digest, `headers` the exact header bytes of each record, up to the
payload.  Joining both gives every record back byte for byte.  Digests are
computed anew on reading, and a payload that does not match its own fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads from this size on are stored as a response once and as revisits of it after that.
REVISIT_BYTES = 100
END = "\r\n"


def _record_id(page_id: str | Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page_id).cast("string"), F.lit("")), F.lit(">"))


def _header(date: str) -> Column:
    """WARC header and HTTP header of a record; a revisit's block ends with the HTTP header."""
    revisit = F.col("first_id").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
                    F.col("payload_bytes"), F.lit(END * 2))
    length = F.length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    fields = [
        F.lit("WARC/1.1"),
        F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: "), _record_id("page_id")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", "")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_id("first_id"))),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), length),
    ]
    return F.encode(F.concat(F.concat_ws(END, *fields), F.lit(END * 2), http), "UTF-8")


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record for each row of `pages` (page_id, url, html) to a new archive at `path`.

    The payload is the html in UTF-8; a null one is empty.  Of equal payloads
    of REVISIT_BYTES or more, the record with the smallest page_id is the
    response and all others revisit it.  Rows without url have no target URI.
    Repeated rows are records of their own, all responses if they are the
    first.  `date` is written to all records.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload"))
    rows = rows.withColumns({"digest": F.sha2("payload", 256), "payload_bytes": F.octet_length("payload").cast("long")})
    firsts = rows.groupBy("digest").agg(F.min("page_id").alias("first_id"))

    one = firsts.select(F.col("first_id").alias("one_id"), F.col("digest").alias("one_digest"))
    (rows.select("page_id", "digest", "payload")
     .join(one, F.col("page_id").eqNullSafe(F.col("one_id")) & (F.col("digest") == F.col("one_digest")), "left_semi")
     .select("digest", "payload").write.parquet(f"{path}/payloads"))

    revisits = F.when((F.col("payload_bytes") >= REVISIT_BYTES) & (F.col("page_id") != F.col("first_id")), F.col("first_id"))
    (rows.drop("payload").join(firsts, "digest").withColumn("first_id", revisits)
     .select("page_id", "digest", _header(date).alias("header")).write.parquet(f"{path}/headers"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """page_id, header and payload of all records; `whole_record` puts them together."""
    checked = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("binary"))
    payloads = spark.read.parquet(f"{path}/payloads").select("digest", checked.alias("payload"))
    # A page_id that was repeated with the same page stored its payload as often.
    return (spark.read.parquet(f"{path}/headers").join(payloads.dropDuplicates(["digest"]), "digest")
            .select("page_id", "header", "payload"))


def header_field(name: str) -> Column:
    """A field of the WARC header; null if it has none of that name."""
    found = F.regexp_extract(F.decode("header", "UTF-8"), rf"\r\n{name}: ([^\r]*)\r\n", 1)
    return F.when(found != "", found)


def whole_record() -> Column:
    """The bytes of a record as they stand in a WARC file."""
    body = F.when(header_field("WARC-Type") == "revisit", F.encode(F.lit(""), "UTF-8")).otherwise(F.col("payload"))
    return F.concat("header", body, F.encode(F.lit(END * 2), "UTF-8"))
