"""From stored segments to training-ready examples.

Cleaning keeps the six modelled modes, complete features and segments longer
than 10 s and 10 m. The class index orders modes by frequency (ties by code
point) and the nine features are standardised with the sample deviation.
Fits are single aggregates whose few numbers come back to the driver, like an
MLlib estimator; applying them is a plain projection.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.functions.hashing import key_bucket
from wayfare.schemas import FEATURES

# The transport modes the classifiers learn.
MODELLED_MODES = ["walk", "bus", "bike", "car", "subway", "train"]
SEGMENT_KEYS = ["user_id", "traj_id", "mode"]
SPLIT_SEED = 42
TEST_PERCENT = 20


def keep_modes(segments: DataFrame, modes: Sequence[str] = MODELLED_MODES) -> DataFrame:
    """Rows whose mode is exactly one of ``modes`` (case-sensitive; NULL dropped)."""
    return segments.where(F.col("mode").isin(list(modes)))


def drop_incomplete(segments: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Drop rows with a NULL or NaN feature; infinite values stay."""
    return segments.dropna(how="any", subset=list(features))


def drop_short_segments(segments: DataFrame, min_seconds: float = 10, min_meters: float = 10) -> DataFrame:
    """Keep rows strictly longer than both limits."""
    return segments.where((F.col("duration_seconds") > min_seconds) & (F.col("total_distance_m") > min_meters))


def clean_segments(segments: DataFrame, modes: Sequence[str] = MODELLED_MODES) -> DataFrame:
    """Segments fit for training; repeated rows stay repeated."""
    return drop_short_segments(drop_incomplete(keep_modes(segments, modes)))


def mode_counts_index(rows: DataFrame) -> DataFrame:
    """Mode, row count and 0-based class index (count desc, then mode by code point).

    The window runs over one row per mode, a vocabulary-sized table.
    """
    from pyspark.sql import Window
    counts = rows.groupBy("mode").agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.col("n").desc(), F.col("mode").asc())
    return counts.select("mode", "n", (F.row_number().over(w) - 1).cast("double").alias("label"))


@dataclass(frozen=True)
class LabelIndex:
    """Fitted class index: ``labels[i]`` is the mode with index ``i``."""

    labels: tuple[str, ...]

    def label_of(self, mode: Column) -> Column:
        """Class index of a mode as a double, NULL for a mode not in the index."""
        expr = F.lit(None).cast("double")
        for i, m in enumerate(self.labels):
            expr = F.when(mode == F.lit(m), F.lit(float(i))).otherwise(expr)
        return expr

    def mode_of(self, index: Column) -> Column:
        """Mode name of a class index."""
        arr = F.array(*[F.lit(m) for m in self.labels])
        return F.element_at(arr, index.cast("int") + 1)


def fit_label_index(rows: DataFrame) -> LabelIndex:
    ordered = mode_counts_index(rows).orderBy("label").collect()
    return LabelIndex(tuple(r["mode"] for r in ordered))


@dataclass(frozen=True)
class Standardizer:
    """Fitted means and sample deviations of the features."""

    means: tuple[float, ...]
    stds: tuple[float, ...]
    features: tuple[str, ...] = tuple(FEATURES)

    def columns(self, prefix: str = "z_") -> list[Column]:
        out = []
        for f, m, s in zip(self.features, self.means, self.stds):
            z = F.lit(0.0) if (s is None or s == 0.0) else (F.col(f) - F.lit(m)) / F.lit(s)
            out.append(z.cast("double").alias(prefix + f))
        return out


def fit_standardizer(rows: DataFrame, features: Sequence[str] = FEATURES) -> Standardizer:
    """Mean and sample standard deviation of each feature, in one aggregate.

    Raises ValueError where a feature has infinite values, which leave neither
    a mean nor a deviation; drop or correct these rows first.
    """
    aggs = [F.count_if(F.abs(F.col(f).cast("double")) == float("inf")).alias(f"i_{f}") for f in features]
    for f in features:
        aggs += [F.avg(F.col(f).cast("double")).alias(f"m_{f}"), F.stddev_samp(F.col(f).cast("double")).alias(f"s_{f}")]
    r = rows.agg(*aggs).collect()[0]
    infinite = [f"{f} in {r[f'i_{f}']} rows" for f in features if r[f"i_{f}"]]
    if infinite:
        raise ValueError(f"cannot standardise infinite values: {', '.join(infinite)}")
    return Standardizer(tuple(r[f"m_{f}"] for f in features),
                        tuple(r[f"s_{f}"] if r[f"s_{f}"] is not None else 0.0 for f in features),
                        tuple(features))


def split_bucket(keys: Sequence[str] = SEGMENT_KEYS, seed: int = SPLIT_SEED) -> Column:
    """Deterministic bucket 0-99 of a key, see :func:`wayfare.functions.key_bucket`."""
    return key_bucket(*keys, seed=seed)


def hash_split(rows: DataFrame, keys: Sequence[str] = SEGMENT_KEYS, seed: int = SPLIT_SEED,
               test_percent: int = TEST_PERCENT) -> DataFrame:
    """Adds ``bucket`` and ``split`` ('test' when bucket < test_percent, else 'train')."""
    b = split_bucket(keys, seed)
    return (rows.withColumn("bucket", b)
            .withColumn("split", F.when(F.col("bucket") < test_percent, F.lit("test")).otherwise(F.lit("train"))))


def distinct_segments(rows: DataFrame) -> DataFrame:
    """One row per segment key; repeated rows of a key are identical."""
    return rows.dropDuplicates(SEGMENT_KEYS)


@dataclass(frozen=True)
class Preparation:
    """Fitted preparation: class index and feature standardiser."""

    index: LabelIndex
    scaler: Standardizer

    def transform(self, rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        return rows.select(*SEGMENT_KEYS, *keep, self.index.label_of(F.col("mode")).alias("label"),
                           *self.scaler.columns())


def fit_preparation(rows: DataFrame) -> Preparation:
    return Preparation(fit_label_index(rows), fit_standardizer(rows))


def prepare_examples(segments: DataFrame, fit_on: str = "train", seed: int = SPLIT_SEED,
                     test_percent: int = TEST_PERCENT,
                     split_keys: Sequence[str] = SEGMENT_KEYS) -> tuple[DataFrame, Preparation]:
    """Cleaned, split examples with class index and z-features; and the fitted preparation.

    ``fit_on="train"`` fits index and scaler on training rows only (repeated
    rows counted); ``"all"`` fits on every cleaned row. Returns one row per
    distinct segment key with its split tag. ``split_keys=["user_id"]``
    holds out whole users.
    """
    clean = hash_split(clean_segments(segments), keys=split_keys, seed=seed, test_percent=test_percent)
    fit_rows = clean.where(F.col("split") == "train") if fit_on == "train" else clean
    prep = fit_preparation(fit_rows)
    return prep.transform(distinct_segments(clean), keep=["split"]), prep


def split_counts(segments: DataFrame, seed: int = SPLIT_SEED, test_percent: int = TEST_PERCENT) -> DataFrame:
    """Rows cleaned, and on each side of the split; always three rows, from one pass."""
    clean = hash_split(clean_segments(segments), seed=seed, test_percent=test_percent)
    n = clean.agg(F.count(F.lit(1)).alias("cleaned"),
                  *[F.count_if(F.col("split") == side).alias(side) for side in ("train", "test")])
    return n.unpivot([], ["cleaned", "train", "test"], "split", "n")


def prepare_random_split_examples(segments: DataFrame, seed: int = SPLIT_SEED,
                               test_fraction: float = TEST_PERCENT / 100) -> tuple[DataFrame, Preparation]:
    """Index and scaler fitted on all cleaned rows, then one seeded random row
    split. Repeated rows stay and may fall on both sides, and test rows take
    part in the fit; kept for comparison with the hash-split default."""
    clean = clean_segments(segments)
    prep = fit_preparation(clean)
    examples = prep.transform(clean)
    train, test = examples.randomSplit([1 - test_fraction, test_fraction], seed=seed)
    return (train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test"))),
            prep)
