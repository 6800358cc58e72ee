"""Quality scores from document statistics.

Random Fourier features approximate a Gaussian kernel over the standardised
statistics.  Ridge regression on them needs only the normal equations, which
are summed per partition and then over partitions, so any number of labelled
rows can be used.  Isotonic regression on rows set aside turns the fitted
values into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.llm.text_statistics import SHARES, count_rows, shares

BINS = 1000


@dataclass
class QualityModel:
    """``mean``, ``spread`` standardise the statistics; ``weights`` are those of
    the random features, the constant last; ``knots`` map fitted values to
    probabilities."""

    features: int
    width: float
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    knots: tuple[np.ndarray, np.ndarray] | None = None

    def random_features(self, counts: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(7)
        directions = rng.normal(size=(len(SHARES), self.features)) / self.width
        phases = rng.uniform(0, 2 * np.pi, self.features)
        rows = np.clip((shares(counts) - self.mean) / self.spread, -8, 8)
        waves = np.sqrt(2 / self.features) * np.cos(rows @ directions + phases)
        return np.column_stack([waves, np.ones(len(rows))])

    def fitted(self, counts: np.ndarray) -> np.ndarray:
        return self.random_features(counts) @ self.weights

    def scores(self, counts: np.ndarray) -> np.ndarray:
        value = np.clip(self.fitted(counts), -1, 2)
        if self.knots is None:
            return np.clip(value, 0, 1)
        # A small share of the fitted value keeps the order of texts on one isotonic step.
        return np.clip(0.998 * np.interp(value, *self.knots) + 0.002 * (value + 1) / 3, 0, 1)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Closest non-decreasing sequence to ``values`` by weighted squares."""
    blocks: list[list[float]] = []
    for value, weight in zip(values, weights):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v, w, n = blocks.pop()
            last = blocks[-1]
            last[0] = (last[0] * last[1] + v * w) / (last[1] + w)
            last[1] += w
            last[2] += n
    return np.concatenate([np.full(int(n), v) for v, _, n in blocks]) if blocks else np.empty(0)


def _counts_and_labels(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return count_rows(batch.column("counts")), batch.column("label").to_numpy()


def fit_quality_model(labelled: DataFrame, features: int = 160, width: float = 4.0, ridge: float = 1e-3) -> QualityModel:
    """Model learnt from every row of ``labelled`` (doc_id, counts, label 0 to 1).

    A quarter of the rows, chosen by a hash of doc_id, is set aside for the
    calibration.  Without rows each text scores 0.5.
    """
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total, squares = 0, np.zeros(len(SHARES)), np.zeros(len(SHARES))
        for batch in batches:
            rows = shares(_counts_and_labels(batch)[0])
            n, total, squares = n + len(rows), total + rows.sum(axis=0), squares + (rows ** 2).sum(axis=0)
        cells = np.concatenate([[n], total, squares])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], ["cell", "value"])

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((features + 1, features + 2))
        for batch in batches:
            counts, labels = _counts_and_labels(batch)
            rows = model.random_features(counts)
            total += rows.T @ np.column_stack([rows, labels])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, labels = _counts_and_labels(batch)
            value = np.clip(model.fitted(counts), -1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.floor((value + 1) / 3 * BINS).astype(np.int64)), pa.array(value), pa.array(labels)],
                ["bin", "value", "label"])

    def summed(rows: DataFrame, run) -> np.ndarray:
        cells = (rows.mapInArrow(run, "cell bigint, value double").groupBy("cell").agg(F.sum("value").alias("value"))
                 .toPandas().sort_values("cell"))
        return cells["value"].to_numpy()

    aside = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    learn = labelled.where(~aside).select("counts", F.col("label").cast("double"))
    cells = summed(learn, moments)
    if not len(cells) or not cells[0]:
        return QualityModel(features, width, np.zeros(len(SHARES)), np.ones(len(SHARES)), np.append(np.zeros(features), 0.5))
    mean, squares = cells[1:].reshape(2, -1) / cells[0]
    model = QualityModel(features, width, mean, np.sqrt(np.maximum(squares - mean ** 2, 1e-6)))
    total = summed(learn, equations).reshape(features + 1, features + 2)
    penalty = np.diag(np.append(np.full(features, ridge * cells[0]), 1e-9))
    model.weights = np.linalg.solve(total[:, :-1] + penalty, total[:, -1])
    steps = (labelled.where(aside).select("counts", F.col("label").cast("double"))
             .mapInArrow(binned, "bin bigint, value double, label double").groupBy("bin")
             .agg(F.avg("value").alias("value"), F.avg("label").alias("label"), F.count("*").alias("n"))
             .toPandas().sort_values("bin"))
    if len(steps) > 1:
        model.knots = steps["value"].to_numpy(), isotonic(steps["label"].to_numpy(), steps["n"].to_numpy())
    return model


def quality_score(model: QualityModel, counts: Column) -> Column:
    """Probability of good quality for a column made by ``counts_of``."""
    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(model.scores(count_rows(column)))
    return score(counts)


def is_held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learnt from; a third, by a checksum of
    doc_id.  Rows without a doc_id have no label and count as not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def labelled_counts(counted: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, counts, label) of the documents that may be learnt from; several
    labels of a document are averaged, null ones ignored."""
    known = (labels.where("quality is not null").where(~is_held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.avg("quality").alias("label")))
    return counted.select("doc_id", "counts").join(known, "doc_id")
