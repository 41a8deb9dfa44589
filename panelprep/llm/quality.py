"""Quality scores of texts by a regularised quadratic discriminant.

Each text is described by a few statistics of its whole length, transformed so
that their distribution within a class is close to normal.  Both quality classes
get a mean and a covariance matrix, shrunk towards the pooled covariance and
towards its diagonal so that it can always be inverted.  A score is the
probability of the good class from the difference of both log densities, whose
Mahalanobis distances come from Cholesky factors computed once.

The moments are sums over all labelled texts, added up by Spark; only one matrix
per class, of a few hundred numbers, reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelprep.llm.word_hashes import shingles, words
from panelprep.llm.workers import release_memory, share_package

#: Score from which a text counts as good.
ACCEPTED = 0.7
STATISTICS = ("length", "word_length", "capitals", "digits", "stops", "symbols", "other_bytes", "lines",
              "distinct_words", "distinct_shingles")
CLASS_OF_BYTE = np.zeros(256, "u1")
for _number, _bytes in enumerate((range(65, 91), range(48, 58), b".,;:!?'\"-()", b"#$%&*+/<=>@[\\]^_`{|}~", range(128, 256), b"\n")):
    CLASS_OF_BYTE[list(_bytes)] = _number + 1


def statistics(texts: pa.Array) -> np.ndarray:
    """A row of transformed statistics for each text; not-a-number for texts without words."""
    texts = octets = texts.fill_null("").cast(pa.large_binary())
    data = np.frombuffer(octets.buffers()[2] or b"", "u1")
    bounds = np.frombuffer(octets.buffers()[1], "i8")[octets.offset:octets.offset + len(octets) + 1]
    out = np.full((len(texts), len(STATISTICS)), np.nan)
    for found in words(texts):
        n = np.diff(found.ends)
        some = np.flatnonzero(n)
        if not len(some):
            continue
        rows, n = found.first_text + some, n[some]
        part = CLASS_OF_BYTE[data[bounds[found.first_text]:bounds[found.first_text + len(found.ends) - 1]]]
        size = np.diff(found.text_starts)[some]
        counts = [np.add.reduceat(part == c, found.text_starts[some], dtype="i8") for c in range(1, 7)]
        in_words = np.add.reduceat(found.stops - found.starts, found.ends[some])
        hashes, where = shingles(found, 3)
        ends = np.searchsorted(where, found.ends)
        distinct = [len(np.unique(found.hashes[found.ends[t]:found.ends[t + 1]])) for t in some]
        runs = [len(np.unique(hashes[ends[t]:ends[t + 1]])) for t in some]
        out[rows, 0] = np.log(n)
        out[rows, 1] = np.log(in_words / n)
        for i, count in enumerate(counts):
            out[rows, 2 + i] = np.log((count + 0.5) / (size + 50))
        out[rows, 8] = np.log(distinct / n ** 0.9)
        out[rows, 9] = np.log(runs / (ends[some + 1] - ends[some]) + 0.01)
    return out


def statistics_column(text: str) -> Column:
    """`statistics` of a text column as array<double>; null for texts without words."""
    share_package()

    def describe(texts: pa.Array) -> pa.Array:
        rows = statistics(texts)
        release_memory()
        return pa.array([None if np.isnan(row[0]) else row for row in rows], pa.list_(pa.float64()))

    return F.arrow_udf(describe, T.ArrayType(T.DoubleType()))(text)


@dataclass
class QualityModel:
    """Mean and inverted Cholesky factor of each class (0 bad, 1 good), and the constant of the log odds."""

    means: np.ndarray
    factors: np.ndarray
    constant: float
    scale: float

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        bad, good = (((rows - m) @ f.T) ** 2 for m, f in zip(self.means, self.factors, strict=True))
        return self.scale * (self.constant + (bad.sum(axis=1) - good.sum(axis=1)) / 2)


def model_from_moments(moments: dict[int, np.ndarray], to_pooled: float = 0.5, to_diagonal: float = 0.05,
                       scale: float = 0.5) -> QualityModel:
    """A model from each class's matrix of summed products of (1, statistics).

    `to_pooled` and `to_diagonal` are the shares of the pooled covariance and of
    the diagonal in each class covariance.  `scale` below 1 makes up for
    statistics that depend on each other in ways a covariance does not show.
    A class without texts takes the other one's moments; without any labelled
    text every score is 0.5.
    """
    present = [m for m in moments.values() if m[0, 0] > 0] or [np.eye(len(STATISTICS) + 1)]
    both = [moments[c] if c in moments and moments[c][0, 0] > 0 else present[0] for c in (0, 1)]
    counts = np.array([m[0, 0] for m in both])
    means = np.array([m[0, 1:] / m[0, 0] for m in both])
    covariances = np.array([m[1:, 1:] / m[0, 0] - np.outer(mean, mean) for m, mean in zip(both, means, strict=True)])
    pooled = np.average(covariances, axis=0, weights=counts)
    shrunk = (1 - to_pooled) * covariances + to_pooled * pooled
    diagonal = np.array([np.diag(np.diag(c)) for c in shrunk])
    shrunk = (1 - to_diagonal) * shrunk + to_diagonal * diagonal + 1e-4 * np.eye(len(pooled))
    lower = np.linalg.cholesky(shrunk)
    log_roots = np.log(np.diagonal(lower, axis1=1, axis2=2)).sum(axis=1)
    return QualityModel(means, np.linalg.inv(lower), float(np.log(counts[1] / counts[0]) + log_roots[0] - log_roots[1]), scale)


def fit_quality(labelled: DataFrame) -> QualityModel:
    """Learn from rows of statistics (array<double>) and quality (0 or 1); rows with a null are left out."""
    share_package()
    n = len(STATISTICS) + 1

    def add_up(batches):
        total = np.zeros((2, n, n))
        for batch in batches:
            quality = batch["quality"].to_numpy(zero_copy_only=False)
            rows = np.array(batch["statistics"].to_pylist(), "f8").reshape(len(quality), n - 1)
            rows = np.hstack([np.ones((len(rows), 1)), rows])
            for c in (0, 1):
                total[c] += rows[quality == c].T @ rows[quality == c]
        quality, i, j = np.indices(total.shape).reshape(3, -1)
        yield pa.RecordBatch.from_arrays([*map(pa.array, (quality, i, j, total.ravel()))], ["quality", "i", "j", "value"])

    sums = (labelled.select("statistics", F.col("quality").cast("int")).dropna()
            .mapInArrow(add_up, "quality long, i long, j long, value double")
            .groupBy("quality", "i", "j").agg(F.sum("value").alias("value")).toPandas())
    moments = np.zeros((2, n, n))
    moments[sums["quality"], sums["i"], sums["j"]] = sums["value"]
    return model_from_moments(dict(enumerate(moments)))


def score_column(model: QualityModel, text: str) -> Column:
    """Probability that a text is good; 0 for null texts and texts without words."""
    share_package()

    def score(texts: pa.Array) -> pa.Array:
        odds = model.log_odds(statistics(texts))
        release_memory()
        return pa.array(np.nan_to_num(1 / (1 + np.exp(-np.clip(odds, -500, 500)))))

    return F.arrow_udf(score, T.DoubleType())(text)


def train_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn the quality of `labels` (doc_id, quality) from the texts of `docs` (doc_id, text)."""
    # Statistics are joined, not texts: some eighty bytes a document.
    described = docs.select("doc_id", statistics_column("text").alias("statistics"))
    return fit_quality(described.join(labels.select("doc_id", "quality").distinct(), "doc_id"))
