"""Content-addressed web archive.

Payload bytes are stored once under their SHA-256 digest, record headers are
stored apart exactly as written, and a join of the two gives back every
original WARC record. Both tables are Parquet in one archive folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = "\r\n"


def capture_records(pages: DataFrame, revisit_bytes: int = 1000,
                    captured_at: str = "1970-01-01T00:00:00Z", id_col: str = "page_id",
                    url_col: str = "url", body_col: str = "html") -> tuple[DataFrame, DataFrame]:
    """One WARC record per page, as two tables that share a ``digest``.

    The first has a ``header`` (exact bytes) per page, the second a ``payload``
    per page, copies included.

    Of pages with one payload of at least ``revisit_bytes`` bytes, the one with
    the largest id becomes the response and the others revisits of it; rows
    that repeat that id are all responses, and so are smaller payloads. A
    null body is an empty payload, a null URL an empty one. Line ends inside a
    URL are percent-encoded, so no URL can break a header.
    """
    raw = pages.select(
        F.col(id_col).cast("string").alias("id"), F.col(id_col).alias("order_id"),
        F.regexp_replace(F.regexp_replace(F.coalesce(F.col(url_col), F.lit("")), "\r", "%0D"), "\n", "%0A").alias("url"),
        F.coalesce(F.col(body_col).cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumns({"digest": F.sha2("payload", 256), "sha1": F.sha1("payload"), "size": F.length("payload")})
    newest = raw.where(F.col("size") >= revisit_bytes).groupBy("digest").agg(
        F.max("order_id").alias("newest"), F.count("*").alias("copies")
    ).where("copies > 1").select(F.col("digest").alias("copied"), "newest")
    joined = raw.drop("payload").join(newest, raw["digest"] == newest["copied"], "left")
    revisit = F.col("newest").isNotNull() & ~F.col("order_id").eqNullSafe(F.col("newest"))
    urn = lambda col: F.concat(F.lit("<urn:page:"), F.coalesce(col, F.lit("")), F.lit(">"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(END))
    header = F.concat(
        F.lit(f"WARC/1.1{END}"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", urn(F.col("id"))),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-Date", F.lit(captured_at)),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.when(revisit, F.concat(line("WARC-Refers-To", urn(F.col("newest").cast("string"))),
                                 line("WARC-Profile", F.lit(REVISIT_PROFILE)))).otherwise(""),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.when(revisit, "0").otherwise(F.col("size").cast("string"))),
        F.lit(END))
    return joined.select(header.cast("binary").alias("header"), "digest"), raw.select("payload", "digest")


def write_archive(headers: DataFrame, payloads: DataFrame, folder: str) -> None:
    """Store every header, and each distinct payload once, under a new ``folder``.

    Payloads that share a digest are compared by length and a second hash
    before one of them is kept; a mismatch fails the write.
    """
    headers.write.option("compression", "zstd").parquet(f"{folder}/headers")
    check = F.struct(F.length("payload"), F.xxhash64("payload"))
    payloads.groupBy("digest").agg(
        F.first("payload").alias("payload"), F.min(check).alias("low"), F.max(check).alias("high"),
    ).select("digest", F.when(F.col("low") == F.col("high"), F.col("payload")).otherwise(
        F.raise_error(F.lit("two payloads share one digest"))).alias("payload"),
    ).write.option("compression", "zstd").parquet(f"{folder}/payloads")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archive, rebuilt by joining headers to payloads.

    Columns: ``record`` (the exact WARC bytes), ``header``, ``payload`` (the full
    one, for revisits too), ``payload_bytes``, ``payload_digest`` (SHA-1 of the
    stored bytes), and from the header ``record_id``, ``record_type`` and
    ``refers_to``. Stored bytes that no longer have their digest fail the read.
    Length and digest are computed before the join, so a query that leaves out
    ``record`` and ``payload`` moves no payload.
    """
    stored = spark.read.schema("digest string, payload binary").parquet(f"{folder}/payloads")
    payloads = stored.select(
        "digest", "payload", F.length("payload").cast("bigint").alias("payload_bytes"),
        F.when(F.sha2("payload", 256) == F.col("digest"), F.sha1("payload")).otherwise(
            F.raise_error(F.lit("a stored payload does not have its digest"))).alias("payload_digest"))
    headers = spark.read.schema("header binary, digest string").parquet(f"{folder}/headers")
    text = F.col("header").cast("string")
    field = lambda pattern: F.nullif(F.regexp_extract(text, rf"\r\n{pattern}\r\n", 1), F.lit(""))
    kind = field(r"WARC-Type: (\w+)")
    block = F.when(kind == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return headers.join(payloads, "digest").select(
        F.concat("header", block, F.lit(f"{END}{END}".encode())).alias("record"),
        "header", "payload", "payload_bytes", "payload_digest",
        field(r"WARC-Record-ID: <urn:page:([^\r]*)>").alias("record_id"), kind.alias("record_type"),
        field(r"WARC-Refers-To: <urn:page:([^\r]*)>").alias("refers_to"))
