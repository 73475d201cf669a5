"""Text quality scores from regularised quadratic discriminant analysis.

Each text becomes a short vector of transformed statistics. Both classes get a normal
distribution with its own covariance, shrunk towards the common one and towards a
sphere. A score is the probability of the good class, from the difference of the two
log densities, with the Cholesky factors worked out once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.tables import read_table, stored

FOLDS = 5
THRESHOLD = 0.3
TO_COMMON, TO_SPHERE = 0.1, 0.05

_BYTES = np.arange(256, dtype=np.uint8)
_KINDS = {
    "upper": np.char.isupper(_BYTES.view("S1")), "digit": np.char.isdigit(_BYTES.view("S1")),
    "space": np.char.isspace(_BYTES.view("S1")), "stop": np.isin(_BYTES, np.frombuffer(b".,;:?'\"-()", np.uint8)),
    "shout": _BYTES == ord("!"), "symbol": np.isin(_BYTES, np.frombuffer(b"#*$%&|<>=+~^_\\/@{}[]", np.uint8)),
}
_KIND_TABLE = np.array(list(_KINDS.values()), float).T
STATISTICS = [*_KINDS, "words", "word_length", "distinct", "most_common", "stutter", "lines", "repeated_lines"]


def statistics(text: str | None) -> list[float]:
    """Transformed statistics of a whole text; a null text counts as empty. Shares are
    logits with half a count on either side, so that none is infinite."""
    raw = (text or "").encode()
    words, lines = raw.split(), [line for line in raw.split(b"\n") if line.strip()]
    n, size = len(words), len(raw)

    def logit(part: float, whole: float) -> float:
        return float(np.log((part + 0.5) / (whole - part + 0.5)))

    kinds = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _KIND_TABLE
    counts = Counter(words)
    return [*(logit(k, size) for k in kinds), float(np.log1p(n)), float(np.log1p((size - kinds[2]) / max(n, 1))),
            logit(len(counts), n), logit(max(counts.values(), default=0), n), logit(sum(map(eq, words, words[1:])), n),
            float(np.log1p(len(lines))), logit(len(lines) - len(set(lines)), len(lines))]


def with_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the vector ``x`` of every text."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = pa.array([statistics(t) for t in batch.column(1).to_pylist()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), x], names=["doc_id", "x"])

    return docs.select("doc_id", "text").mapInArrow(measure, "doc_id long, x array<double>")


@dataclass(frozen=True)
class Discriminant:
    """Per class (0, 1): log prior, mean and the inverse of the covariance's Cholesky factor."""

    priors: np.ndarray
    means: np.ndarray
    factors: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        def log_density(k: int) -> np.ndarray:
            distance = np.square((x - self.means[k]) @ self.factors[k].T).sum(axis=1)
            return self.priors[k] + np.log(np.diag(self.factors[k])).sum() - distance / 2

        return 1 / (1 + np.exp(np.clip(log_density(0) - log_density(1), -700, 700)))


def fit(labelled: DataFrame) -> Discriminant:
    """Fit on rows (x, label 0 or 1). Sums and products are gathered by class in the
    tasks; only these few numbers reach the driver. A class without rows gets the common
    distribution, so that scores then follow the classes' shares alone."""
    size = len(STATISTICS)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 + size + size * size))
        for batch in batches:
            x = np.array(batch.column(0).to_pylist(), float).reshape(-1, size)
            label = batch.column(1).to_numpy(zero_copy_only=False)
            for k in (0, 1):
                own = x[label == k]
                total[k] += np.concatenate([[len(own)], own.sum(axis=0), (own.T @ own).ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], names=["place", "value"])

    sums = (labelled.select("x", F.col("label").cast("int").alias("label")).where("label in (0, 1)")
            .mapInArrow(gather, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).collect())
    total = np.zeros(2 * (1 + size + size * size))
    for place, value in sums:
        total[place] = value
    total = total.reshape(2, -1)
    counts, first, second = total[:, 0], total[:, 1:1 + size], total[:, 1 + size:].reshape(2, size, size)

    def moments(n, s, p):
        mean = s / max(n, 1)
        return mean, p / max(n, 1) - np.outer(mean, mean)

    mean, _ = moments(counts.sum(), first.sum(axis=0), second.sum(axis=0))
    own = [moments(*x) if x[0] else (mean, np.zeros((size, size))) for x in zip(counts, first, second)]
    common = sum(n * c for n, (_, c) in zip(counts, own)) / max(counts.sum(), 1)
    spread = np.diag(np.maximum(np.diag(common), 1e-3))
    factors = []
    for n, (_, covariance) in zip(counts, own):
        mixed = (1 - TO_COMMON) * covariance + TO_COMMON * common if n else common
        factors.append(np.linalg.inv(np.linalg.cholesky((1 - TO_SPHERE) * mixed + TO_SPHERE * spread)))
    return Discriminant(np.log((counts + 1) / (counts.sum() + 2)), np.array([m for m, _ in own]), np.array(factors))


def scored(measured: DataFrame, model: Discriminant) -> DataFrame:
    """``measured`` rows (doc_id, x) as doc_id and score."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch.column(1).to_pylist(), float).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(x))], names=["doc_id", "score"])

    return measured.select("doc_id", "x").mapInArrow(score, "doc_id long, score double")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is held out from learning."""
    measured = stored(with_statistics(read_table(spark, data_dir, "documents")), "statistics")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, F.lit(False))
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = fit(measured.where(~held_out).join(labels, "doc_id"))
    return scored(measured, model).select("doc_id", held_out.alias("held_out"), "score",
                                          (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
