"""Surrogate keys: MD5 over a text form of several columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text used for a null part, so that (null, 'x') and ('', 'x') differ.
NULL_PART = "_null_"
DATE_TEXT = "yyyy-MM-dd"
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def key_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DateType):
        text = F.date_format(c, DATE_TEXT)
    elif isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        text = F.date_format(c, TIMESTAMP_TEXT)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(NULL_PART))


def surrogate_key(*parts: tuple[Column, T.DataType]) -> Column:
    """32-char lower-case hex MD5 of the parts joined with '-'.

    Timestamps keep microseconds so distinct instants never share a key.
    """
    return F.md5(F.concat_ws("-", *[key_text(c, t) for c, t in parts]))
