"""Periodic runs against a check of every stretch of small made-up texts."""

import hashlib
import random

from tests.llm.rows import frame, odd_rows, prose
from wayfare.llm import periodic_runs, queries


def runs_by_definition(words):
    """Every (start, period, length), found by looking at all periods of the whole text."""
    n, best = len(words), {}
    for period in range(1, n // 3 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(24, 3 * period):
                best.setdefault((start, length), period)
            start = max(end, start) + 1
    return sorted((start, period, length) for (start, length), period in best.items())


def repetitive(seed):
    draw = random.Random(seed)
    words = []
    while len(words) < draw.choice([30, 90, 400]):
        unit = draw.choices("ab" if draw.random() < 0.4 else prose(seed, 40).split(), k=draw.choice([1, 2, 3, 7, 8, 15, 16, 17, 40]))
        words += unit * draw.randint(1, 9) + draw.choices("abc", k=draw.randint(0, 3))
        words += unit[:draw.randint(0, len(unit))]
    return words


def stitched(words):
    by_period = {}
    for period, start, end in sorted(periodic_runs.periodic_pieces([w.encode() for w in words])):
        spans = by_period.setdefault(period, [])
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], end)
        else:
            spans.append([start, end])
    return sorted((a, p, b - a + p) for p, spans in by_period.items() for a, b in spans if b - a + p >= max(24, 3 * p))


def test_tiles_find_every_run():
    for seed in range(600):
        words = repetitive(seed)
        assert stitched(words) == runs_by_definition(words), seed


def test_digests_of_documents(spark):
    texts = [(k, "  ".join(repetitive(k)) + "\n") for k in range(60)]
    rows = [(i, t) for i, t, *_ in odd_rows()] + [(100 + i, t) for i, t in texts] + [(300, "é x " * 5000), (301, prose(1, 500))]
    docs = frame(spark, rows).withColumnRenamed("source", "pieces").repartition(5)
    got = sorted(map(tuple, queries.collapsed_repetition(docs).collect()), key=str)
    want = []
    for i, text in rows:
        words = (text or "").encode().split()
        runs = runs_by_definition(words) if i != 300 else [(0, 2, 10000)]
        dropped = {k for a, p, n in runs for k in range(a + p, a + n)}
        most = min(runs, key=lambda r: (-r[2] / r[1], r[0], r[1]), default=None)
        digest = lambda data: hashlib.sha256(data).hexdigest()
        want.append((i, len(runs), *((most[0], most[2], most[1], 1000 * most[2] // most[1]) if most else [None] * 4),
                     digest("".join(f"{a},{n},{p}\n" for a, p, n in runs).encode()),
                     digest(b" ".join(w for k, w in enumerate(words) if k not in dropped))))
    assert got == sorted(want, key=str)
    assert queries.collapsed_repetition(frame(spark, [])).count() == 0
