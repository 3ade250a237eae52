"""Toxicity scores from class-conditional Kneser-Ney models of words.

Each class, toxic and ordinary, has a model of its own. As Kneser and Ney
propose, a word's chance there follows not from how often it occurs but from
how many different words it follows, so that a phrase repeated again and again
counts once. Every count is discounted, and what the discounts free goes to a
backoff that both classes share: the number of different words that the word
follows in either. A rare word is thus about as likely in both classes.

A few insults in a long text vanish in a mean over all of it. The two
log-likelihoods are therefore compared for every passage of ``PASSAGE`` words,
normalised by that length, and the passage that speaks most for the toxic class
stands for the text. A logistic curve fitted on rows kept out of the counts
turns this into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.llm.words import slices, word_hashes
from wayfare.session import stored

#: Most labels that take part, chosen by hashed id; they bound the models.
MAX_RATED = 20_000
DISCOUNT = 3
PASSAGE = 5
#: Evidence is gathered in steps of this width for the calibration.
STEP = 0.01


def _followed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different (word, word before it, class) of every run of texts; a text's first word follows 0."""
    for batch in batches:
        for part in slices(batch, "text"):
            word, bounds = word_hashes(part.column("text"))
            before = np.roll(word, 1)
            before[bounds[:-1][np.diff(bounds) > 0]] = 0
            toxic = np.repeat(part.column("toxic").to_numpy(), np.diff(bounds))
            rows = np.rec.fromarrays([word.view(np.int64), (before >> np.uint64(32)).astype(np.uint32).view(np.int32), toxic])
            rows = np.unique(rows)
            yield pa.RecordBatch.from_arrays([pa.array(rows[name]) for name in rows.dtype.names], ["word", "before", "toxic"])


def word_ratios(rated: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """Word hashes in order, their log of toxic over ordinary chance, and that log for all other words.

    ``rated`` has text and toxic. Words whose counts the discount uses up in
    both classes have the ratio of unknown words, so only the others are sent
    to the driver. Without texts of both classes every ratio is 0.
    """
    pairs = rated.select("toxic", "text").mapInArrow(_followed, "word long, before int, toxic int")
    seen = pairs.groupBy("word", "before").agg(F.max("toxic").alias("toxic"), F.max(1 - F.col("toxic")).alias("ordinary"))
    words = stored(seen.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"),
                                            F.count(F.lit(1)).alias("either")), "followed-words")
    freed = [F.sum(F.least(c, F.lit(DISCOUNT))).alias(f"freed_{c}") for c in ("toxic", "ordinary")]
    total = words.agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"), F.sum("either").alias("either"),
                      F.count(F.lit(1)).alias("words"), *freed).first()
    if not total["toxic"] or not total["ordinary"]:
        return np.zeros(0, np.uint64), np.zeros(0), 0.0
    known = words.where(F.greatest("toxic", "ordinary") > DISCOUNT).orderBy("word").toArrow()
    column = lambda name: known.column(name).to_numpy()
    shared = (column("either") + 0.5) / (total["either"] + 0.5 * total["words"])
    chance = {c: (np.maximum(column(c) - DISCOUNT, 0) + total[f"freed_{c}"] * shared) / total[c] for c in ("toxic", "ordinary")}
    unknown = np.log(total["freed_toxic"] / total["toxic"]) - np.log(total["freed_ordinary"] / total["ordinary"])
    keys = column("word").view(np.uint64)
    order = np.argsort(keys)
    return keys[order], np.log(chance["toxic"] / chance["ordinary"])[order], float(unknown)


def strongest_passages(texts: pa.Array, model: tuple[np.ndarray, np.ndarray, float]) -> np.ndarray:
    """The highest mean ratio over ``PASSAGE`` words in a row of every text; words missing at its end count 0.

    A text without words has 0.
    """
    keys, ratios, unknown = model
    word, bounds = word_hashes(texts)
    ratio = np.full(len(word), unknown)
    if len(keys):
        at = np.minimum(np.searchsorted(keys, word), len(keys) - 1)
        ratio = np.where(keys[at] == word, ratios[at], unknown)
    sums = np.concatenate([[0.0], np.cumsum(ratio)])
    counts = np.diff(bounds)
    start = np.arange(len(word))
    mean = (sums[np.minimum(start + PASSAGE, np.repeat(bounds[1:], counts))] - sums[start]) / PASSAGE
    out = np.zeros(len(counts))
    if len(word):
        out[counts > 0] = np.maximum.reduceat(mean, bounds[:-1][counts > 0])
    return out


def _evidence(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float], columns: list[str]) -> DataFrame:
    """``columns`` and the evidence of every text's strongest passage."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = strongest_passages(part.column("text"), shared.value)
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in columns], pa.array(found)], [*columns, "evidence"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*columns).schema)
    return docs.select(*columns, "text").mapInArrow(apply, f"{fields}, evidence double")


def fit_curve(ratio: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton steps with a light pull to a flat curve."""
    if not len(ratio) or not weight[toxic == 1].sum() or not weight[toxic == 0].sum():
        return 1.0, 0.0
    spread = float(np.sqrt(np.average((ratio - np.average(ratio, weights=weight))**2, weights=weight))) or 1.0
    x = np.column_stack([ratio / spread, np.ones(len(ratio))])
    beta, pull = np.zeros(2), np.diag([0.02, 1e-6])
    loss = lambda b: weight @ np.logaddexp(0, (1 - 2 * toxic) * (x @ b)) + b @ pull @ b / 2
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -40, 40)))
        slope = x.T @ (weight * (p - toxic)) + pull @ beta
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + pull + 1e-9 * np.eye(2), slope)
        while loss(beta - step) > loss(beta) and np.abs(step).max() > 1e-9:
            step /= 2
        beta = beta - step
        if np.abs(step).max() < 1e-7:
            break
    return float(beta[0] / spread), float(beta[1])


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column, most: int = MAX_RATED) -> DataFrame:
    """Return doc_id, held_out and score, the probability that a text is toxic, for every row of ``docs``.

    ``labels`` has doc_id and toxic (0 or 1; others are ignored). Rows for
    which ``held_out`` holds teach nothing. Of the others, three in four give
    the counts and one in four the logistic curve, by hashed id. At most ``most``
    labels are used, also chosen by hashed id. Null and empty
    texts, and all texts when no label is left, get the curve's value for no evidence.
    """
    rated = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    rated = rated.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most)
    known = docs.select("doc_id", "text").where(~held_out).join(F.broadcast(rated), "doc_id")
    for_curve = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    model = word_ratios(known.where(~for_curve))
    binned = (_evidence(known.where(for_curve), model, ["toxic"])
              .groupBy("toxic", F.round(F.col("evidence") / STEP).alias("bin")).count().toArrow())
    slope, offset = fit_curve(binned.column("bin").to_numpy() * STEP, binned.column("toxic").to_numpy(),
                              binned.column("count").to_numpy().astype(float))
    scored = _evidence(docs.withColumn("held_out", held_out), model, ["doc_id", "held_out"])
    return scored.select("doc_id", "held_out",
                         (1 / (1 + F.exp(-(F.col("evidence") * slope + offset)))).alias("score"))
