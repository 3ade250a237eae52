"""Find stretches of text that repeat themselves with a fixed period of words, and collapse them.

Words are what white space (space, tab to carriage return) separates. A run is
a stretch of consecutive words that are all equal to the word ``period`` places
before them; its period is the smallest such number, it lasts three periods and
24 words at least, and no neighbouring word continues it.

Every text is cut into overlapping tiles, one set for each octave of periods
(up to 15 words, 16 to 31, 32 to 63, ...). A tile is solved on its own: a match
of its first words one period later is extended both ways with Z-functions, up
to the tile's ends. The pieces are then brought together by text and period and
stitched into whole runs. Only texts with such pieces cross the network.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfare.llm.words import mix, slices
from wayfare.session import fresh_dir

MIN_WORDS = 24
MIN_PERIODS = 3
#: Words in a block of the first octave, which holds all periods under twice as many.
FIRST_BLOCK = 8

PIECE = pa.struct([("period", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
RUNS = "array<struct<start:int,period:int,length:int>>"


def z_function(words: Sequence) -> list[int]:
    """For every position, how many words from there on equal those at the beginning."""
    n = len(words)
    z = [0] * n
    left = right = 0
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and words[k] == words[i + k]:
            k += 1
        z[i] = k
        if i + k > right:
            left, right = i, i + k
    return z


def _is_power(ahead: list[int], period: int) -> bool:
    """Whether the first ``period`` words repeat a shorter unit a whole number of times."""
    rest, prime = period, 2
    while rest > 1:
        if prime * prime > rest:
            prime = rest
        if rest % prime == 0:
            unit = period // prime
            if ahead[unit] >= period - unit:
                return True
            while rest % prime == 0:
                rest //= prime
        prime += 1
    return False


def solve_tile(words: Sequence, at: int, block: int, periods: Sequence[int]) -> Iterator[tuple[int, int, int]]:
    """Pieces (period, start, end): every word from start to end equals the one a period later.

    The tile reaches from one block before ``at`` to four after it. Periods
    that are multiples of a shorter one are left out.
    """
    ahead = z_function(words[at:at + 4 * block])
    before = words[max(at - block, 0):at][::-1]
    reach = words[max(at - block, 0):at + 2 * block - 1][::-1]
    behind = z_function([*before, None, *reach])
    last = max(at - block, 0) + len(reach) - 1
    for period in periods:
        if ahead[period] >= block and not _is_power(ahead, period):
            back = behind[len(before) + 1 + last - (at + period - 1)] if before else 0
            yield period, at - back, at + ahead[period]


def periodic_pieces(words: list[bytes]) -> Iterator[tuple[int, int, int]]:
    """Pieces of all runs of a text, tile by tile.

    A run holds at least one whole block that is repeated a period later.
    Hashes of all blocks pick out these tiles; what they hold is then compared
    word by word.
    """
    n = len(words)
    if n < MIN_WORDS:
        return
    hashes = mix(np.fromiter(map(hash, words), np.int64, n).view(np.uint64))
    width, block = 1, FIRST_BLOCK
    while MIN_PERIODS * block <= n:
        while width < block:
            hashes = mix(hashes[:-width] * np.uint64(3) + hashes[width:])
            width *= 2
        rows = np.zeros((len(hashes) // block + 2, block), np.uint64)
        rows.reshape(-1)[:len(hashes)] = hashes
        same = rows[1:] == rows[:-1, :1]
        offset = block
        if block == FIRST_BLOCK:
            same = np.hstack([rows[:-1, 1:] == rows[:-1, :1], same])
            offset = 1
        same[(len(hashes) - 1) // block + 1:] = False
        for tile in np.flatnonzero(same.any(1)).tolist():
            at = tile * block
            periods = np.flatnonzero(same[tile]) + offset
            yield from solve_tile(words, at, block, periods[at + periods + block <= n].tolist())
        block *= 2


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            split = [(t or "").encode().split() for t in part.column("text").to_pylist()]
            pieces = [[{"period": p, "start": a, "end": b} for p, a, b in periodic_pieces(words)] for words in split]
            joined = [b" ".join(words).decode() for words in split]
            yield pa.RecordBatch.from_arrays(
                [part.column("row_key"), part.column("doc_id"), pa.array(joined, pa.string()),
                 pa.array(pieces, pa.list_(PIECE))], ["row_key", "doc_id", "text", "pieces"])


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            texts = []
            for text, runs in zip(part.column("text").to_pylist(), part.column("runs").to_pylist()):
                words = text.encode().split()
                keep = np.ones(len(words), bool)
                for run in runs:
                    keep[run["start"] + run["period"]:run["start"] + run["length"]] = False
                texts.append(b" ".join([words[k] for k in np.flatnonzero(keep)]).decode())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(texts, pa.string()), part.column("runs")],
                                             ["doc_id", "text", "runs"])


def stitch(pieces: DataFrame) -> DataFrame:
    """Whole runs (row_key, runs) from pieces (row_key, period, start, end) that overlap or touch."""
    order = Window.partitionBy("row_key", "period").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    numbered = pieces.withColumn("opens", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    numbered = numbered.withColumn("run", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    runs = numbered.groupBy("row_key", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    runs = runs.withColumn("length", F.col("end") - F.col("start") + F.col("period"))
    long_enough = F.col("length") >= F.greatest(F.lit(MIN_WORDS), MIN_PERIODS * F.col("period"))
    return (runs.where(long_enough).groupBy("row_key")
            .agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs")))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Keep the first period of every run: doc_id, text and runs, one row for each document.

    ``text`` has the words that are left, joined by one space. ``runs`` lists
    start (word number from 0), period and length in words, by start, then
    period. A null, empty or short text has no runs. Rows are told apart by a
    key of their own, so null and repeated ids do no harm; other columns are
    ignored.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "periodic-pieces")
    found = docs.select(F.monotonically_increasing_id().alias("row_key"), "doc_id", "text").mapInArrow(
        _find, "row_key long, doc_id long, text string, pieces array<struct<period:int,start:int,end:int>>")
    found.write.option("compression", "zstd").parquet(path)
    found = spark.read.schema(found.schema).parquet(path)
    some = F.size("pieces") > 0
    runs = stitch(found.where(some).select("row_key", F.inline("pieces")))
    none = F.array().cast(RUNS)
    repeating = (found.where(some).select("row_key", "doc_id", "text").join(runs, "row_key", "left")
                 .select("doc_id", "text", F.coalesce("runs", none).alias("runs"))
                 .mapInArrow(_collapse, f"doc_id long, text string, runs {RUNS}"))
    return found.where(~some).select("doc_id", "text", none.alias("runs")).unionByName(repeating)
