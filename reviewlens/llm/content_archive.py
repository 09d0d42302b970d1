"""A content-addressed web archive: every distinct payload is stored once.

An archive is a folder of two tables.  ``payloads`` holds the bytes under their
SHA-256 digest; ``headers`` holds each record's exact header block and the
digest of its payload.  Records that repeat an earlier payload are written as
revisits.  A join of the two tables gives back the original records, byte for
byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads below this size are not worth a revisit record.
MIN_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_urn(page_id: Column) -> Column:
    """A stable record id, made from the page id: a name-based UUID."""
    name = F.sha2(F.concat(F.lit("page:"), F.coalesce(page_id.cast("string"), F.lit(""))), 256)
    parts = [F.substring(name, 1, 8), F.substring(name, 9, 4), F.concat(F.lit("8"), F.substring(name, 14, 3)),
             F.concat(F.lit("8"), F.substring(name, 18, 3)), F.substring(name, 21, 12)]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def write_archive(pages: DataFrame, folder: str, captured_at: str = "1970-01-01T00:00:00Z", id_col: str = "page_id",
                  url_col: str = "url", payload_col: str = "html", min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write one record per page into the new archive ``folder``.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with
    the smallest id becomes the response and the others revisit it.  A NULL
    payload is empty; a NULL URL is left out of the header; pages with a NULL
    id are always responses.  Repeated rows give one record each.
    """
    payload = F.encode(F.coalesce(F.col(payload_col), F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    rows.select("digest", "payload").dropDuplicates(["digest"]).write.parquet(f"{folder}/payloads")

    # A revisited payload's holders meet only as per-task minima, and the join back carries no payload.
    narrow = rows.select("page_id", "url", "digest", F.octet_length("payload").cast("long").alias("payload_bytes"))
    first = narrow.where(F.col("payload_bytes") >= min_revisit_bytes).groupBy("digest").agg(F.min("page_id").alias("refers_to"))
    placed = narrow.join(first, "digest", "left")
    revisits = F.col("page_id").isNotNull() & (F.col("page_id") != F.col("refers_to"))

    def line(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value), F.lit("\r\n"))

    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisits, "revisit").otherwise("response")),
        line("WARC-Record-ID", _record_urn(F.col("page_id"))),
        line("WARC-Date", captured_at),
        F.coalesce(line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", "")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(revisits, F.concat(line("WARC-Profile", REVISIT_PROFILE), line("WARC-Refers-To", _record_urn(F.col("refers_to"))))).otherwise(""),
        line("Content-Type", "text/html; charset=utf-8"),
        line("Content-Length", F.when(revisits, F.lit(0)).otherwise(F.col("payload_bytes")).cast("string")),
        F.lit("\r\n"),
    )
    placed.select("page_id", "digest", F.when(revisits, F.col("refers_to")).alias("refers_to"), F.encode(header, "UTF-8").alias("header")).write.parquet(f"{folder}/headers")


def _verified(payloads: DataFrame) -> DataFrame:
    """Stored payloads, failing the job where bytes no longer match their digest."""
    intact = F.sha2("payload", 256) == F.col("digest")
    broken = F.raise_error(F.concat(F.lit("stored payload does not match its digest "), "digest")).cast("binary")
    return payloads.withColumn("payload", F.when(intact, F.col("payload")).otherwise(broken))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild every record as written: ``page_id, record, payload``.

    ``record`` is the exact record, whose block is empty for revisits;
    ``payload`` is the full payload, also for revisits.
    """
    headers = spark.read.parquet(f"{folder}/headers")
    joined = headers.join(_verified(spark.read.parquet(f"{folder}/payloads")), "digest")
    end = F.encode(F.lit("\r\n\r\n"), "UTF-8")
    block = F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.encode(F.lit(""), "UTF-8"))
    return joined.select("page_id", F.concat("header", block, end).alias("record"), "payload")


def record_index(spark: SparkSession, folder: str) -> DataFrame:
    """Describe every archived record from its header and its verified payload.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to``.
    Payloads are measured and verified once each; only their figures are joined
    to the records, so a payload shared by many pages is never multiplied.
    """
    stored = _verified(spark.read.parquet(f"{folder}/payloads")).select("digest", F.octet_length("payload").cast("long").alias("payload_bytes"))
    header = F.decode("header", "UTF-8")
    records = spark.read.parquet(f"{folder}/headers").select(
        "page_id",
        F.regexp_extract(header, r"\r\nWARC-Payload-Digest: sha256:([0-9a-f]{64})\r\n", 1).alias("digest"),
        F.regexp_extract(header, r"\r\nWARC-Type: (\w+)\r\n", 1).alias("record_type"),
        "refers_to",
    )
    return records.join(stored, "digest").select("page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to")
