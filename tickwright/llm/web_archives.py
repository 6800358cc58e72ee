"""Web pages as archive records, equal payloads stored once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def page_records(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """WARC records for ``pages`` (page_id, url, html; other columns are
    ignored), ready for the ``warc`` format.

    The payload is the html in UTF-8, empty where null.  Of pages with equal
    payloads of at least ``least_bytes`` bytes, those with the smallest page_id
    are responses; the others are revisits that refer to it and carry no
    payload.  Pages without a page_id refer to it like the others, and are
    responses if no page of their group has one.
    """
    payload = F.coalesce(F.encode("html", "utf-8"), F.lit("").cast("binary"))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("hex"))
    firsts = rows.groupBy("hex").agg(F.min("page_id").alias("first_id"))
    joined = rows.join(firsts, "hex").withColumn(
        "again", (F.octet_length("payload") >= least_bytes) & ~F.col("page_id").eqNullSafe(F.col("first_id")))
    return joined.select(
        F.when(F.col("again"), "revisit").otherwise("response").alias("record_type"), _urn(F.col("page_id")).alias("record_id"),
        F.col("url").alias("target_uri"), F.lit("2026-01-02T00:00:00Z").alias("warc_date"), _base32(F.col("hex")).alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(F.col("again"), _urn(F.col("first_id"))).alias("refers_to"), F.when(~F.col("again"), F.col("payload")).alias("payload"))


def _urn(page_id: Column) -> Column:
    return F.concat(F.lit("urn:page:"), page_id.cast("string"))


def page_id_of(urn: Column) -> Column:
    return F.regexp_extract(urn, r"^urn:page:(-?\d+)$", 1).try_cast("long")


def _base32(hex_digest: Column) -> Column:
    """RFC 4648 text of a SHA-1: each ten hexadecimal digits are eight characters."""
    alphabet = F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
    letters = [F.substring(alphabet, (F.shiftright(F.conv(F.substring(hex_digest, 10 * part + 1, 10), 16, 10).cast("long"), 35 - 5 * k)
                                      .bitwiseAND(F.lit(31)) + 1).cast("int"), F.lit(1)) for part in range(4) for k in range(8)]
    return F.concat(*letters)
