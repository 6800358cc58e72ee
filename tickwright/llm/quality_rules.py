"""Quality rules: fixed base rules, then an isolation forest on how far the
statistics of a text lie outside the usual range."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.llm.isolation_forest import IsolationForest
from tickwright.llm.running_totals import uniform
from tickwright.llm.storage import stored
from tickwright.llm.text_statistics import COUNTS, SHARES, count_rows, shares

RULES = ["symbols", "repeated_words", "distinct_words", "word_length", "capitals", "marks"]
_COLUMNS = [SHARES.index(x) for x in RULES]
#: Trees of the forest and rows that each is grown from.
TREES, TREE_ROWS = 100, 256


def base_failed(counts: np.ndarray, least_words: int = 50, most_repeated: int = 50) -> np.ndarray:
    """Too few words, or too large a percentage of them in repeated windows."""
    words, repeated = counts[:, COUNTS.index("n_words")], counts[:, COUNTS.index("n_repeat_words")]
    return (words < least_words) | (100 * repeated > most_repeated * words)


class QualityRules:
    """Verdict on a text from its counts: the base rules and an anomaly score
    under a threshold.  ``low`` and ``high`` bound the usual range of each share;
    without a forest the base rules decide alone."""

    def __init__(self, low: np.ndarray | None = None, high: np.ndarray | None = None,
                 forest: IsolationForest | None = None, threshold: float = 1.0):
        self.low, self.high, self.forest, self.threshold = low, high, forest, threshold

    def excess(self, counts: np.ndarray) -> np.ndarray:
        """How far each share lies outside the usual range; values inside say nothing."""
        rows = shares(counts)[:, _COLUMNS]
        return np.maximum(rows - self.high, 0) + np.minimum(rows - self.low, 0)

    def scores(self, counts: np.ndarray) -> np.ndarray:
        return self.forest.scores(self.excess(counts))

    def kept(self, counts: np.ndarray) -> np.ndarray:
        passed = ~base_failed(counts)
        if self.forest is not None:
            passed &= self.scores(counts) <= self.threshold
        return passed


def _best_threshold(scores: np.ndarray, good: np.ndarray, bad: np.ndarray) -> float:
    """The score that separates good from bad rows best, in shares of each;
    ``good`` and ``bad`` count the rows of each score, in ascending order."""
    best = int(np.argmax(np.cumsum(good) / good.sum() - np.cumsum(bad) / bad.sum()))
    return float((scores[best] + scores[min(best + 1, len(scores) - 1)]) / 2)


def _usual_range(good: DataFrame, n: int, usual: float) -> np.ndarray:
    """Lowest and highest usual value of each share over all ``n`` rows of
    ``good``, from how often each value occurs, to six decimals."""
    @F.arrow_udf("array<bigint>")
    def steps(column: pa.Array) -> pa.Array:
        return pa.array(list(np.round(shares(count_rows(column))[:, _COLUMNS] * 1e6).astype(np.int64)), pa.list_(pa.int64()))
    seen = good.select(F.posexplode(steps("counts")).alias("share", "step")).groupBy("share", "step").count()
    running = seen.withColumn("upto", F.expr("sum(count) over (partition by share order by step)"))
    # Each end lies between the values of two neighbouring rows.
    ends = np.array([1 - usual, usual]) * (n - 1)
    places = [int(f(x)) for f in (np.floor, np.ceil) for x in ends]
    found = running.groupBy("share").agg(*(F.min(F.when(F.col("upto") > F.lit(k), F.col("step"))).alias(f"v{i}") for i, k in enumerate(places)))
    below, above = np.array([r[1:] for r in found.orderBy("share").collect()], float).T.reshape(2, 2, -1) / 1e6
    return below + (above - below) * (ends % 1)[:, None]


def fit_quality_rules(counted: DataFrame, labels: DataFrame, usual: float = 0.995) -> QualityRules:
    """Rules learnt from ``counted`` (doc_id, counts) and ``labels`` (doc_id,
    quality: 1 good, 0 bad).

    The usual range and the threshold come from all labelled rows.  Each tree of
    the forest is grown, as the method wants it, from a few rows of its own,
    drawn from all of them by a hash of doc_id.  Null labels are ignored.
    Unless both kinds are labelled, the base rules decide alone.
    """
    @F.arrow_udf("boolean")
    def passes(column: pa.Array) -> pa.Array:
        return pa.array(~base_failed(count_rows(column)))

    known = labels.where("quality is not null").groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    rows = stored(counted.select("doc_id", "counts").where(passes("counts")).join(known, "doc_id"), "labelled")
    n, n_good = rows.agg(F.count("*"), F.count_if("good")).first()
    if not 0 < n_good < n:
        return QualityRules()
    rules = QualityRules(*_usual_range(rows.where("good"), n_good, usual))
    # Places are spread evenly, so hardly more rows than needed lie below this one.
    wanted = TREES * TREE_ROWS
    drawn = (rows.withColumn("place", uniform(F.col("doc_id"))).where(F.col("place") < 1.2 * wanted / n)
             .orderBy("place", "doc_id").limit(wanted).select("counts").toPandas())
    rules.forest = IsolationForest(rules.excess(np.array(drawn["counts"].tolist(), np.int64)), TREES, TREE_ROWS)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(np.round(rules.scores(count_rows(column)), 6))
    found = (rows.groupBy(score("counts").alias("score")).agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
             .orderBy("score").toPandas())
    rules.threshold = _best_threshold(*(found[c].to_numpy(float) for c in ("score", "good", "bad")))
    return rules


def verdict(rules: QualityRules, counts: Column) -> Column:
    """Struct (base_failed, kept) for a column made by ``counts_of``."""
    @F.arrow_udf("base_failed boolean, kept boolean")
    def judge(column: pa.Array) -> pa.Array:
        rows = count_rows(column)
        return pa.StructArray.from_arrays([pa.array(base_failed(rows)), pa.array(rules.kept(rows))], ["base_failed", "kept"])
    return judge(counts)
