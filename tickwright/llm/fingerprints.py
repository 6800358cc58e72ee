"""Document fingerprints by a homomorphic multiset hash.

Each paragraph hashes to a wide vector, and a document's fingerprint is their
sum, lane by lane, modulo a power of two.  It does not depend on the order of
paragraphs, and a paragraph is inserted or deleted by adding or subtracting its
vector.

A vector has two parts.  The first has random lanes of 32 bits: equal sums mean
equal paragraphs.  The second has lanes of 32 bits that add up signs drawn for
the paragraph's three-word runs: the angle between two sums tells how much of
their text two documents share.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwright.llm.words import mixed_bits, text_bytes, window_hashes, word_hashes

EQUAL_LANES, LIKE_LANES = 32, 128
#: Documents are dealt out by ranges of their ids, of about so many rows each
#: until there are so many ranges; from then on the ranges grow.
PART_ROWS, MAX_PARTS = 5_000, 16_384
_BREAK = word_hashes(text_bytes("\x00"))[0]


class Fingerprint:
    """Sum of the vectors of a multiset of paragraphs."""

    def __init__(self, equal: np.ndarray, like: np.ndarray):
        self.equal, self.like = equal, like

    @classmethod
    def of(cls, text: str) -> Fingerprint:
        """Fingerprint of the lines of ``text``, each a paragraph."""
        digests = b"".join(hashlib.shake_128(line).digest(4 * EQUAL_LANES) for line in text.encode("utf-8", "replace").split(b"\n"))
        equal = np.frombuffer(digests, "<u4").reshape(-1, EQUAL_LANES).sum(axis=0, dtype=np.uint32)
        # A word of its own between paragraphs marks the runs that cross them.
        words = word_hashes(text_bytes(text.replace("\n", " \x00 ")))
        runs, breaks = window_hashes(words, 3), words == _BREAK
        if len(runs):
            runs = runs[~(breaks[:-2] | breaks[1:-1] | breaks[2:])]
        bits = np.unpackbits(np.stack([runs, mixed_bits(runs + np.uint64(1))], axis=1).view(np.uint8), axis=None).reshape(-1, LIKE_LANES)
        return cls(equal, (2 * bits.sum(axis=0, dtype=np.int64) - len(runs)).astype(np.int32))

    def __add__(self, other: Fingerprint) -> Fingerprint:
        return Fingerprint(self.equal + other.equal, self.like + other.like)

    def __sub__(self, other: Fingerprint) -> Fingerprint:
        return Fingerprint(self.equal - other.equal, self.like - other.like)

    def __str__(self) -> str:
        return base64.b64encode(self.equal.astype("<u4").tobytes() + self.like.astype("<i4").tobytes()).decode()

    def likeness(self, other: Fingerprint) -> float:
        """1 for equal paragraphs, else about the share of text in common."""
        if (self.equal == other.equal).all():
            return 1.0
        a, b = self.like.astype(float), other.like.astype(float)
        scale = np.sqrt((a @ a) * (b @ b))
        return float(np.clip(a @ b / scale, 0, 1)) if scale else 0.0


def edited_text(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by the start of ``following``."""
    cut = len(text) // 4
    return text[:len(text) - cut] + following[:cut]


def _fingerprinted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last, waiting = None, None
    for batch in batches:
        rows = []
        for part, extra, doc_id, text in zip(*(batch.column(c) for c in ("part", "extra", "doc_id", "text"))):
            part, extra, text = part.as_py(), extra.as_py(), text.as_py() or ""
            if last is not None and part == last[0] and last[1]:
                continue  # a further copy of the row that closes the part
            own = Fingerprint.of(text)
            if waiting is not None:
                _, before, own_before = waiting
                edited = edited_text(before, text)
                # Only the paragraphs behind the edit are taken out and put in again.
                same = before.rfind("\n", 0, len(before) - len(before) // 4) + 1
                changed = own_before - Fingerprint.of(before[same:]) + Fingerprint.of(edited[same:])
                rows.append((waiting[0], len(before), hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest(), str(own_before),
                             str(changed), own_before.likeness(changed), own_before.likeness(own)))
            last, waiting = (part, extra), None if extra else (doc_id.as_py(), text, own)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(c), kind) for c, kind in zip(zip(*rows) if rows else [()] * 7, [
                pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()])],
            ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text of ``docs`` (doc_id, text; other columns are
    ignored) and of its edit with the next document, ascending by doc_id.

    The last document is followed by the first.  Null doc_ids come first, null
    texts are empty, rows with equal doc_ids follow each other by text.
    """
    key = F.coalesce("doc_id", F.lit(-2 ** 63))
    n = docs.count()
    parts = min(MAX_PARTS, max(1, n // PART_ROWS))
    found = docs.agg(F.percentile_approx(key, [i / parts for i in range(parts)], 20 * parts), F.min(key)).first()
    # The smallest doc_id of each part; its row also closes the part before.
    firsts = np.array(sorted({*(found[0] or []), *([] if found[1] is None else [found[1]])}), np.int64)

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def parts_of(keys: pa.Array) -> pa.Array:
        values = keys.to_numpy()
        part = np.searchsorted(firsts, values, side="right") - 1
        return pa.array([[p, (p - 1) % len(firsts)] if firsts[p] == v else [p] for p, v in zip(part.tolist(), values.tolist())],
                        pa.list_(pa.int32()))

    spread = docs.select("doc_id", "text", F.posexplode(parts_of(key)).alias("extra", "part"))
    return (spread.withColumn("extra", F.col("extra") == 1).repartition("part")
            .sortWithinPartitions("part", "extra", F.col("doc_id").asc_nulls_first(), "text")
            .mapInArrow(_fingerprinted, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string,"
                                        " edited_fingerprint string, near_edited double, near_next double"))
