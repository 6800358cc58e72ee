"""Counts that describe how a whole text is built, the input of the quality
rules and of the quality classifier."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwright.llm.words import distinct, text_bytes, window_hashes, word_hashes

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct_words",
          "n_upper", "n_marks", "n_digits", "n_lines"]
SHARES = ["symbols", "repeated_words", "repeated_lines", "distinct_words", "word_length", "capitals", "marks",
          "digits", "length", "line_length"]


def repeated_words(hashes: np.ndarray, width: int = 3) -> int:
    """Words that lie in a ``width``-word window found at least twice."""
    windows = window_hashes(hashes, width)
    if len(windows) < 2:
        return 0
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    again = np.zeros(len(windows) + 1, bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    covered = np.zeros(len(hashes), bool)
    for k in range(width):
        covered[k:k + len(windows)] |= again[:-1]
    return int(covered.sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def text_counts(text: str | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text; a null text counts as empty."""
    text = text or ""
    data = text_bytes(text)
    hashes = word_hashes(data)
    kinds = np.bincount(data, minlength=128)
    return (len(hashes), len(text) - int(kinds[[ord(c) for c in SPACES]].sum()),
            int(kinds[[ord(c) for c in SYMBOLS]].sum()), repeated_lines(text), repeated_words(hashes),
            len(distinct(hashes)), int(kinds[65:91].sum()), int(kinds[[33, 63]].sum()),
            int(kinds[48:58].sum()), text.count("\n") + 1)


@F.arrow_udf(T.ArrayType(T.LongType()))
def counts_of(text: pa.Array) -> pa.Array:
    """``COUNTS`` of a text column, as one array per row."""
    rows = np.array([text_counts(x.as_py()) for x in text], np.int64).reshape(len(text), len(COUNTS))
    return pa.ListArray.from_arrays(np.arange(len(text) + 1, dtype=np.int32) * len(COUNTS), rows.ravel())


def count_rows(column: pa.Array) -> np.ndarray:
    """A column made by ``counts_of`` as a matrix with a row per text."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), len(COUNTS))


def shares(counts: np.ndarray) -> np.ndarray:
    """The ``SHARES`` of each row of counts: comparable between short and long
    texts."""
    c = dict(zip(COUNTS, np.asarray(counts, float).T))
    words, chars = np.maximum(c["n_words"], 1), np.maximum(c["word_chars"], 1)
    return np.stack([
        np.sqrt(c["n_symbols"] / chars), np.sqrt(c["n_repeat_words"] / words), np.sqrt(c["n_dup_lines"] / c["n_lines"]),
        c["n_distinct_words"] / words ** 0.9, np.minimum(c["word_chars"] / words, 20) / 10,
        np.sqrt(c["n_upper"] / chars), np.sqrt(c["n_marks"] / words), np.sqrt(c["n_digits"] / chars),
        np.log1p(c["n_words"]) / 8, np.log1p(c["n_words"] / c["n_lines"]) / 5], axis=1)
