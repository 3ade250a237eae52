"""Quality rules whose thresholds follow the data of each language and source.

Four measures are taken of every text. Mergeable quantile sketches describe
each measure per language and source; a document fails where it lies far
outside the middle half of its own group. Groups too small to speak for
themselves use their language's merged sketch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.session import stored

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: A group needs so many documents for thresholds of its own.
MIN_GROUP = 100
#: Distance from the middle half, in its widths, and the least distance for groups without spread.
FENCE = 5.0
MEASURES = {
    "symbol_share": ("try_divide(n_symbols, word_chars)", 0.05),
    "word_length": ("try_divide(word_chars, n_words)", 1.5),
    "dup_line_share": ("try_divide(n_dup_lines, n_lines)", 0.3),
    "repeat_share": ("try_divide(n_repeat_words, n_words)", 0.1),
}


def _repeated_words(hashes: Column, width: int) -> Column:
    """Words covered by windows that occur more than once; ``hashes`` has one hash per window."""
    placed = F.array_sort(F.transform(hashes, lambda h, at: F.struct(h.alias("h"), at.alias("at"))))
    # A one-element array binds the sorted windows once for all comparisons.
    repeated = F.transform(F.array(placed), lambda s: F.array_sort(F.transform(
        F.filter(F.transform(s, lambda e, k: F.struct(
            e["at"].alias("at"),
            (F.coalesce(F.get(s, k - 1)["h"] == e["h"], F.lit(False))
             | F.coalesce(F.get(s, k + 1)["h"] == e["h"], F.lit(False))).alias("twice"))), lambda e: e["twice"]),
        lambda e: e["at"])))[0]
    covered = F.aggregate(
        repeated, F.struct(F.lit(0).alias("words"), F.lit(-width).alias("last")),
        lambda sofar, at: F.struct((sofar["words"] + F.least(F.lit(width), at - sofar["last"])).alias("words"),
                                   at.alias("last")))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(covered["words"])


def measure_texts(docs: DataFrame) -> DataFrame:
    """Return doc_id, lang, source and the counts that the rules use, one row per row of ``docs``.

    Words are runs of characters other than ASCII white space. A null or empty
    text has zeros everywhere.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        "doc_id", "lang", "source", text.alias("text"), F.array_remove(F.split(text, SPACE), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    windows = F.expr(f"if(size(words) < {WINDOW}, cast(array() as array<bigint>), transform(array(words), w -> "
                     f"transform(sequence(1, size(w) - {WINDOW - 1}), i -> xxhash64(slice(w, i, {WINDOW}))))[0])")
    counted = split.select(
        "doc_id", "lang", "source", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("windows"))
    return counted.withColumn("n_repeat_words", _repeated_words(F.col("windows"), WINDOW).cast("long")).drop("windows")


def fences(measured: DataFrame) -> DataFrame:
    """Return of_lang, of_source and, per measure, the array ``<measure>_fence`` of its lowest and highest usual value."""
    sketches = measured.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.expr(f"kll_sketch_agg_double(cast({rule} as double))").alias(name) for name, (rule, _) in MEASURES.items()])
    sketches = stored(sketches, "quality-sketches")
    merged = sketches.groupBy(F.col("lang").alias("of_lang")).agg(
        *[F.expr(f"kll_merge_agg_double({name})").alias(f"{name}_all") for name in MEASURES])
    both = sketches.join(merged, F.col("lang").eqNullSafe(F.col("of_lang")))

    def fence(name: str, least: float) -> Column:
        sketch = F.when(F.col("rows") >= MIN_GROUP, F.col(name)).otherwise(F.col(f"{name}_all"))
        filled = F.when(F.kll_sketch_get_n_double(sketch) > 0, sketch)
        low, high = (F.kll_sketch_get_quantile_double(filled, F.lit(q)) for q in (0.25, 0.75))
        reach = F.greatest(FENCE * (high - low), F.lit(least))
        return F.array(low - reach, high + reach).alias(f"{name}_fence")

    return stored(both.select("of_lang", F.col("source").alias("of_source"),
                              *[fence(name, least) for name, (_, least) in MEASURES.items()]), "quality-fences")


def judge_quality(docs: DataFrame) -> DataFrame:
    """Return the counts of every row of ``docs`` with base_failed and kept.

    base_failed marks texts of under 20 words, or with over 30 % of their words
    in repeated windows of eight; they are never kept. Others are kept unless a
    measure lies outside its group's fences. Missing languages and sources
    form groups of their own.
    """
    measured = stored(measure_texts(docs), "text-measures")
    limits = fences(measured)
    joined = measured.join(limits, F.col("lang").eqNullSafe(F.col("of_lang"))
                           & F.col("source").eqNullSafe(F.col("of_source")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    usual = F.lit(True)
    for name, (rule, _) in MEASURES.items():
        usual &= F.coalesce(F.expr(f"{rule} between {name}_fence[0] and {name}_fence[1]"), F.lit(True))
    return joined.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & usual).alias("kept"))
