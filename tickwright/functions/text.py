"""String expressions for symbols, tickers and listing pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_ticker(c: Column) -> Column:
    """Upper-case with leading/trailing spaces removed (tabs and other
    white space are kept, as a SQL ``upper(trim(x))`` does)."""
    return F.upper(F.trim(c))


def vendor_symbol(c: Column) -> Column:
    """Listing form to vendor form: every '.' becomes '-' (BRK.B -> BRK-B)."""
    return F.translate(c, ".", "-")


def strip_tags(c: Column) -> Column:
    """Text of an HTML fragment: tags removed, surrounding white space trimmed."""
    no_tags = F.regexp_replace(c, r"<[^>]*>", "")
    return F.regexp_replace(no_tags, r"^\s+|\s+$", "")


def url_path(c: Column) -> Column:
    """The address without its query string (text before the first '?')."""
    return F.substring_index(c, "?", 1)
