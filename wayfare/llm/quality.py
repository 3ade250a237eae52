"""Quality classifier: ordinal regression on graded ratings.

The text's byte trigrams hash into a fixed number of weights that all grades
share; ordered thresholds turn the one weighted mean into the chance of
reaching each grade. From these come the expected grade and, for selection,
the chance of at least a given grade.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.llm.words import slices, text_bytes

BITS = 16
#: Most ratings that a fit uses: those whose hashed id is smallest.
MAX_RATED = 4000
ROUNDS = 250
SCALE = 100.0


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigram of every byte but the last two of a text, and the bounds of each text's."""
    raw, bounds = text_bytes(texts)
    b = raw.astype(np.uint32)
    hashed = ((b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
    counts = np.maximum(np.diff(bounds) - 2, 0)
    keep = np.ones(len(hashed), bool)
    for back in (1, 2):
        edge = bounds[1:-1] - back
        keep[edge[(edge >= 0) & (edge < len(keep))]] = False
    return hashed[keep], np.concatenate([[0], np.cumsum(counts)])


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values between neighbouring bounds; 0 between equal ones."""
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            grams, bounds = _trigrams(part.column("text"))
            found = [np.unique(grams[a:b], return_counts=True) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [part.column("grade"), pa.array([g.astype(np.uint16).tobytes() for g, _ in found], pa.binary()),
                 pa.array([(n / max(1, n.sum())).astype(np.float32).tobytes() for _, n in found], pa.binary())],
                ["grade", "grams", "shares"])


def fit_ordinal(rows: np.ndarray, grams: np.ndarray, shares: np.ndarray, grades: np.ndarray,
                rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Fit shared weights and ascending thresholds by maximum likelihood, with Adam steps.

    ``rows``, ``grams`` and ``shares`` list the non-zero features. With a
    single grade there is nothing to learn: weights and thresholds stay 0.
    """
    top = int(grades.max(initial=0))
    weights, gaps = np.zeros(1 << BITS), np.concatenate([[0.0], np.zeros(max(0, top - 1))])
    if len(np.unique(grades)) < 2:
        return weights, np.zeros(top)
    means, squares = [np.zeros_like(weights), np.zeros_like(gaps)], [np.zeros_like(weights), np.zeros_like(gaps)]
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -40, 40)))
    for step in range(1, rounds + 1):
        bars = np.cumsum(np.concatenate([gaps[:1], np.exp(gaps[1:])]))
        score = np.bincount(rows, weights[grams] * shares, len(grades)) * SCALE
        reach = np.column_stack([np.ones(len(grades)), sigmoid(score[:, None] - bars), np.zeros(len(grades))])
        at = np.arange(len(grades))
        low, high = reach[at, grades], reach[at, grades + 1]
        # The slope of log(low - high) is low' - high' over their difference.
        slope_low, slope_high = low * (1 - low), high * (1 - high)
        odds = np.maximum(low - high, 1e-9)
        by_score = (slope_low - slope_high) / odds / len(grades)
        by_bar = np.zeros(top + 2)
        np.add.at(by_bar, grades, -slope_low / odds / len(grades))
        np.add.at(by_bar, grades + 1, slope_high / odds / len(grades))
        by_bar = np.cumsum(by_bar[1:-1][::-1])[::-1]
        by_bar[1:] *= np.exp(gaps[1:])
        slopes = [np.bincount(grams, by_score[rows] * shares, len(weights)) * SCALE - 1e-5 * weights, by_bar]
        for x, slope, mean, square, rate in zip((weights, gaps), slopes, means, squares, (0.02, 0.05)):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            x += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights, np.cumsum(np.concatenate([gaps[:1], np.exp(gaps[1:])]))


def train(docs: DataFrame, ratings: DataFrame, most: int = MAX_RATED) -> tuple[np.ndarray, np.ndarray]:
    """Fit on the rated documents; ``ratings`` has doc_id and an integer ``grade`` from 0 up.

    At most ``most`` ratings take part, chosen by hashed id; so the features
    gathered on the driver are bounded. Ratings without a grade or document
    are ignored.
    """
    chosen = (ratings.where("grade is not null and doc_id is not null").select("doc_id", F.col("grade").cast("int"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(most))
    rated = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("grade", "text")
    found = rated.mapInArrow(_features, "grade int, grams binary, shares binary").collect()
    if not found:
        return np.zeros(1 << BITS), np.zeros(1)
    grams = [np.frombuffer(r["grams"], np.uint16) for r in found]
    rows = np.repeat(np.arange(len(found)), [len(g) for g in grams])
    shares = np.concatenate([np.frombuffer(r["shares"], np.float32) for r in found])
    return fit_ordinal(rows, np.concatenate(grams), shares, np.array([r["grade"] for r in found]))


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], columns: list[str]) -> DataFrame:
    """Return ``columns`` of every row with ``expected_grade`` and ``reach``, the chance of each grade from 1 up.

    A null text or one of under three bytes has no trigram and gets what the
    thresholds alone say.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model[0].astype(np.float32), model[1]))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bars = shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                grams, bounds = _trigrams(part.column("text"))
                mean = _sums(weights[grams], bounds) / np.maximum(np.diff(bounds), 1) * SCALE
                reach = 1 / (1 + np.exp(-np.clip(mean[:, None] - bars, -40, 40)))
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(c) for c in columns], pa.array(reach.sum(1)), pa.array(list(reach))],
                    [*columns, "expected_grade", "reach"])

    kept = docs.select(*dict.fromkeys([*columns, "text"]))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*columns).schema)
    return kept.mapInArrow(apply, f"{fields}, expected_grade double, reach array<double>")


def grades_from_labels(labels: DataFrame) -> DataFrame:
    """Three grades from the two judgements of ``labels``: 0 poor, 1 good but toxic, 2 good and civil."""
    return labels.select("doc_id", (F.col("quality") * (2 - F.col("toxic"))).cast("int").alias("grade"))
