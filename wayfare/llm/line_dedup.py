"""Removal of lines that many documents repeat, with levelled sorted runs of line hashes.

Every batch of documents adds one sorted run: a row per line hash with the
number of documents holding the line and the largest of their ids. When a
level has gathered ``FANOUT`` runs, they are merged into one run of the next
level, so a growing corpus never rewrites its whole index for one batch. The
lines of a batch are then anti-joined with the runs: a line goes when enough
documents hold it and this document is not the one that keeps it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.session import stored

WHITE = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MIN_CHARS = 40
MIN_DOCS = 5
BATCHES = 6
FANOUT = 3


class LineRuns:
    """Sorted runs of (line, docs, keeper), kept in levels."""

    def __init__(self, fanout: int = FANOUT):
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = []

    def add(self, lines: DataFrame) -> None:
        """Add a batch of (line, doc_id) as a run of its own, then merge the levels that are full."""
        self._put(0, lines.where("line is not null").groupBy("line")
                  .agg(F.count(F.lit(1)).alias("docs"), F.max("doc_id").alias("keeper")))

    def merged(self) -> DataFrame:
        """One row per line hash over all runs."""
        runs = [run for level in self.levels for run in level]
        return self._merge(runs)

    def _put(self, level: int, run: DataFrame) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(stored(run.repartition("line").sortWithinPartitions("line"), "line-run"))
        if len(self.levels[level]) == self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._put(level + 1, self._merge(full))

    @staticmethod
    def _merge(runs: list[DataFrame]) -> DataFrame:
        union = runs[0]
        for run in runs[1:]:
            union = union.unionByName(run)
        return union.groupBy("line").agg(F.sum("docs").alias("docs"), F.max("keeper").alias("keeper"))


def line_key(line: Column, min_chars: int) -> Column:
    """Hash of a line without its outer white space and with A-Z in lower case; null if it is short."""
    bare = F.btrim(line, F.lit(WHITE))
    return F.when(F.length(bare) >= min_chars, F.unhex(F.md5(F.translate(bare, UPPER, UPPER.lower()))))


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS,
                        batches: int = BATCHES) -> DataFrame:
    """Return doc_id, n_lines, n_dropped and the text that is left, for every row of ``docs``.

    Lines of at least ``min_chars`` characters that ``min_docs`` documents or
    more hold stay only in the document with the largest id; a document that
    holds such a line several times keeps or loses all of them. Shorter lines
    always stay. A null or empty text is one empty line. Rows that repeat both
    id and text count as one document and are treated alike. Rows without an
    id count too, but keep a line only if no row with an id holds it.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("version", F.xxhash64("text"))
    lines = docs.select("doc_id", "version", F.posexplode(F.split("text", "\n")).alias("at", "raw"))
    lines = stored(lines.select("doc_id", "version", "at", line_key(F.col("raw"), min_chars).alias("line")), "lines")
    held = (lines.where("line is not null")
            .select("doc_id", "version", "line").distinct())
    runs = LineRuns()
    batch = F.pmod(F.xxhash64("doc_id"), F.lit(batches))
    for k in range(batches):
        runs.add(held.where(batch == k))
    spent = stored(runs.merged().where(F.col("docs") >= min_docs), "repeated-lines")
    left = lines.join(spent, (lines.line == spent.line) & ~lines.doc_id.eqNullSafe(spent.keeper), "left_anti")
    left = left.groupBy("doc_id", "version").agg(F.sort_array(F.collect_set("at")).alias("kept_at"))
    joined = docs.alias("d").join(left.alias("k"), F.expr("d.doc_id <=> k.doc_id and d.version = k.version"), "left")
    # The split lines are passed as a lambda argument, so a text is split once and not once a line.
    kept = F.expr("transform(array(split(text, '\n')), "
                  "lines -> array_join(transform(kept_at, at -> lines[at]), '\n'))[0]")
    n_lines = F.size(F.split("text", "\n"))
    return joined.select(
        "d.doc_id", n_lines.cast("long").alias("n_lines"),
        (n_lines - F.coalesce(F.size("kept_at"), F.lit(0))).cast("long").alias("n_dropped"),
        F.when(F.size("kept_at") == n_lines, F.col("text")).otherwise(F.coalesce(kept, F.lit(""))).alias("text"))
