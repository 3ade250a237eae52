"""Mixing sources to target weights by repeating documents.

Each source gets a repetition rate: its target divided by its size. A document
appears floor(rate) times, plus once more with the fraction as probability.
That last draw hashes the document's id, so a rerun gives the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfare.session import stored

WEIGHTS = (3, 1, 2)
TOTAL = 1.5
MOST = 2.0
SEEDS = 32


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.size(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")), F.lit(0)).cast("long")


def _extra(seed: Column) -> Column:
    """1 for a document drawn for one more copy, else 0; its id and the seed decide."""
    drawn = F.pmod(F.xxhash64(seed, F.col("doc_id")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return (drawn < F.col("mix_rate") - F.floor("mix_rate")).cast("int")


def source_targets(sizes: DataFrame, weights: Sequence[float], total: float, most: float) -> DataFrame:
    """Return source, source_size and target, one row per source.

    ``sizes`` holds source and source_size. Sources in code point order, null
    last, take the weights in turn and share ``total`` times all words by
    them. No target exceeds ``most`` times its source; what is cut off is
    shared again among the others. Sorting by the share at which a source
    reaches its limit turns that repeated sharing into one running sum.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    s = sizes.select(
        "source", "source_size", (F.col("source_size") * float(most)).alias("limit"),
        F.element_at(cycle, (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
        .alias("weight"))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    s = s.withColumns({
        "full": F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)),
        "open": F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)),
        "wanted": F.sum("source_size").over(everything) * float(total),
    })
    s = s.withColumn("level", (F.col("wanted") - F.col("full")) / F.col("open"))
    reached = F.when(F.col("level") * F.col("weight") < F.col("limit"), F.col("level"))
    s = s.withColumn("level", F.max(reached).over(everything))
    target = F.least(F.col("limit"), F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))
    return s.select("source", "source_size", target.alias("target"))


def source_rates(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, total: float = TOTAL,
                 most: float = MOST) -> DataFrame:
    """Return per source mix_source, mix_source_size, mix_target, mix_rate and mix_seed.

    ``sizes`` holds doc_id, source and size for every document. Of a few seeds
    for the draws, every source takes the one that brings it nearest to its
    target, which matters where a source has few documents.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, weights, total, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rates = stored(targets.select(
        F.col("source").alias("mix_source"), F.col("source_size").alias("mix_source_size"),
        F.col("target").alias("mix_target"), rate.alias("mix_rate")), "mix-rates")
    extra = _with_rates(sizes, rates).groupBy("mix_source", "mix_source_size", "mix_target", "mix_rate").agg(
        *[F.sum(F.col("size") * _extra(F.lit(k))).alias(f"extra{k}") for k in range(SEEDS)])
    short = F.col("mix_target") - F.floor("mix_rate") * F.col("mix_source_size")
    misses = F.array(*[F.struct(F.abs(F.col(f"extra{k}") - short), F.lit(k).alias("seed")) for k in range(SEEDS)])
    seeded = extra.select("mix_source", "mix_source_size", "mix_target", "mix_rate",
                          F.array_min(misses)["seed"].alias("mix_seed"))
    return stored(seeded, "mix-seeds")


def _with_rates(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """Join the rates by source; rows without a source form a source of their own."""
    return rows.join(rates, F.col("source").eqNullSafe(F.col("mix_source")))


def with_copies(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the rates' columns and ``mix_copies``, how often the mix repeats each row."""
    copies = (F.floor("mix_rate") + _extra(F.col("mix_seed"))).cast("int")
    return _with_rates(rows, rates).withColumn("mix_copies", copies)


def document_sizes(docs: DataFrame) -> DataFrame:
    return stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")


def mix_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, total: float = TOTAL,
                  most: float = MOST) -> DataFrame:
    """Return the mix: each row of ``docs`` with all its columns, as often as its source's rate asks for.

    A null or empty text has size 0; it is repeated like the rest of its
    source, which changes no count of words. A source whose texts are all
    empty has rate 0 and drops out. Rows sharing an id share the draw.
    """
    rates = source_rates(document_sizes(docs), weights, total, most)
    repeated = with_copies(docs, rates).where("mix_copies > 0")
    return (repeated.withColumn("mix_copy", F.explode(F.sequence(F.lit(1), "mix_copies")))
            .select(*docs.columns))
