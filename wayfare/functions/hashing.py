"""Deterministic key hashing for repeatable splits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_bucket(*parts: Column | str, seed: int = 42, buckets: int = 100) -> Column:
    """Bucket in [0, buckets) from the MD5 of ``seed|part1|part2|...``.

    The first eight hex digits of the MD5 of the UTF-8 text are read as an
    unsigned integer. The value depends only on the key text, never on row
    order or partitioning, so a key always lands in the same bucket.
    """
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    text = F.concat_ws("|", F.lit(str(seed)), *cols)
    head = F.substring(F.md5(F.encode(text, "UTF-8")), 1, 8)
    return (F.conv(head, 16, 10).cast("bigint") % F.lit(buckets)).cast("int")
