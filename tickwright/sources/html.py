"""Symbols from stored HTML listing pages, parsed with JVM regular expressions.

Only a page's first ``<table>`` counts.  Its header row (the first row with
``<th>`` cells) names the columns; the ``Symbol`` column is the one whose
trimmed text equals the header name.  Every later row with ``<td>`` cells
gives one symbol: the cell's text with tags removed, trimmed, in vendor form
('.' -> '-').  Pages are processed whole, one row per page, entirely inside
Spark's expression engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwright.functions import strip_tags, url_path, vendor_symbol

# Rows and cells end at their closing tag or, since HTML lets both be
# omitted, where the next row or cell (or the table) begins.
FIRST_TABLE = r"(?is)<table\b.*?</table\s*>"
ROW = r"(?is)<tr\b[^>]*>(.*?)(?=</tr\s*>|<tr\b|</tbody|</thead|</tfoot|</table|$)"
HEADER_CELL = r"(?is)<th\b[^>]*>(.*?)(?=</th\s*>|<t[dh]\b|$)"
CELL = r"(?is)<t[dh]\b[^>]*>(.*?)(?=</t[dh]\s*>|<t[dh]\b|$)"


def table_symbols(pages: DataFrame, header: str = "Symbol") -> DataFrame:
    """One row per data row of each page's first table:
    ``page_id, position, symbol`` (position counts the table's rows from 1,
    the header row included)."""
    table = F.regexp_extract(F.col("html"), FIRST_TABLE, 0)
    rows = F.regexp_extract_all(table, F.lit(ROW), 1)
    parsed = pages.select("page_id", rows.alias("rows"))
    is_header = F.transform(F.col("rows"), lambda r: r.rlike(r"(?i)<th\b"))
    parsed = parsed.withColumn("hdr", F.array_position(is_header, True).cast("int"))
    header_cells = F.transform(
        F.regexp_extract_all(F.try_element_at(F.col("rows"), F.col("hdr")), F.lit(HEADER_CELL), 1),
        strip_tags)
    parsed = parsed.withColumn("sym_idx", F.array_position(header_cells, header).cast("int"))
    body = (parsed.where((F.col("hdr") > 0) & (F.col("sym_idx") > 0))
            .select("page_id", "hdr", "sym_idx", F.posexplode("rows").alias("pos", "row")))
    data = body.where((F.col("pos") + 1 > F.col("hdr")) & F.col("row").rlike(r"(?i)<td\b"))
    cell = F.try_element_at(F.regexp_extract_all(F.col("row"), F.lit(CELL), 1), F.col("sym_idx"))
    return data.select("page_id", (F.col("pos") + 1).cast("int").alias("position"),
                       vendor_symbol(strip_tags(cell)).alias("symbol"))


def latest_listing_pages(pages: DataFrame, as_of=None) -> DataFrame:
    """Pages of each listing address's newest fetch (at or before ``as_of``).

    The newest instant per address is a small aggregate joined back to the
    pages, so page bodies never travel through a shuffle."""
    rows = pages.withColumn("url_path", url_path(F.col("url")))
    if as_of is not None:
        rows = rows.where(F.col("fetched_at") <= F.lit(as_of).cast("timestamp"))
    newest = rows.groupBy("url_path").agg(F.max("fetched_at").alias("fetched_at"))
    return rows.join(newest, ["url_path", "fetched_at"], "left_semi")


def listing_symbols(pages: DataFrame) -> DataFrame:
    """Distinct symbols per listing (address without query, fetch instant)."""
    syms = table_symbols(pages)
    keyed = pages.select("page_id", url_path(F.col("url")).alias("url_path"), "fetched_at")
    return (syms.where(F.col("symbol").isNotNull()).join(keyed, "page_id")
            .select("url_path", "fetched_at", "symbol").distinct())


def listing_changes(pages: DataFrame) -> DataFrame:
    """Symbols added to or removed from each listing compared with the
    previous fetch of the same address."""
    symbols = listing_symbols(pages)
    listings = pages.select(url_path(F.col("url")).alias("url_path"), "fetched_at").distinct()
    w = Window.partitionBy("url_path").orderBy("fetched_at")
    seq = listings.select("url_path", "fetched_at", F.lag("fetched_at").over(w).alias("prev_at"),
                          F.lead("fetched_at").over(w).alias("next_at"))
    prev_syms = symbols.select("url_path", F.col("fetched_at").alias("prev_at"), "symbol")
    added = (symbols.join(seq.where(F.col("prev_at").isNotNull()), ["url_path", "fetched_at"])
             .join(prev_syms, ["url_path", "prev_at", "symbol"], "left_anti")
             .select("url_path", "fetched_at", "symbol", F.lit("added").alias("change")))
    next_syms = symbols.select("url_path", F.col("fetched_at").alias("next_at"), "symbol")
    removed = (symbols.join(seq.where(F.col("next_at").isNotNull()), ["url_path", "fetched_at"])
               .join(next_syms, ["url_path", "next_at", "symbol"], "left_anti")
               .select("url_path", F.col("next_at").alias("fetched_at"), "symbol",
                       F.lit("removed").alias("change")))
    return added.unionByName(removed)
