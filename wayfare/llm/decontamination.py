"""Benchmark decontamination by greedy string tiling.

A test item and a document share tiles: word runs of at least ``MIN_TILE``
words that occur in both, each word belonging to one tile only. The longest
run is marked first, then the next longest among what is left, so passages
count in whatever order a document has them. A document is contaminated by an
item when tiles cover enough of the item's words.

Runs of ``MIN_TILE`` words are the seeds: a document meets an item only where
it shares one. Seeds of the items are spread to all tasks in blocks of bounded
size, and each block passes over the documents once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.llm.words import shingles, slices, word_hashes

MIN_TILE = 5
COVERAGE = 0.6
#: Bytes of item texts in one block.
BLOCK_BYTES = 32 << 20
FILTER_BITS = 20


def _runs(words: np.ndarray, free: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and running hashes of all runs of ``length`` unmarked words."""
    if len(words) < length:
        return np.zeros(0, int), np.zeros(0, np.uint64)
    taken = np.concatenate([[0], np.cumsum(~free)])
    at = np.flatnonzero(taken[length:] == taken[:-length])
    powers = np.multiply.accumulate(np.concatenate([[1], np.full(len(words), 0x9E3779B97F4A7C15)]).astype(np.uint64))
    sums = np.concatenate([[0], np.cumsum(words * powers[1:])]).astype(np.uint64)
    hashes = sums[at + length] - sums[at]
    # A fixed last power makes equal runs equal wherever they stand.
    return at, hashes * _inverse(powers[at])


def _inverse(odd: np.ndarray) -> np.ndarray:
    """Inverses modulo 2^64 by Newton's steps, each of which doubles the right bits."""
    x = odd.copy()
    for _ in range(6):
        x = x * (np.uint64(2) - odd * x)
    return x


def _common(item: np.ndarray, doc: np.ndarray) -> int:
    """Number of equal words at the start of both."""
    n = min(len(item), len(doc))
    differ = np.flatnonzero(item[:n] != doc[:n])
    return int(differ[0]) if len(differ) else n


def tiles(item: np.ndarray, doc: np.ndarray, least: int = MIN_TILE) -> list[tuple[int, int, int]]:
    """Greedy string tiling of two sequences of word hashes: (start in item, start in doc, words) of every tile.

    Running hashes of the wanted length find equal runs among unmarked words;
    these grow to their full length and are marked, longest first. The length
    halves whenever no run is left.
    """
    free_item, free_doc = np.ones(len(item), bool), np.ones(len(doc), bool)
    found, length = [], max(least, min(len(item), len(doc)))
    while True:
        starts = defaultdict(list)
        for at, key in zip(*(x.tolist() for x in _runs(item, free_item, length))):
            starts[key].append(at)
        at, keys = _runs(doc, free_doc, length)
        seen = np.isin(keys, np.array(list(starts), np.uint64))
        # Marked words differ from every word, so runs end at them.
        left, right = np.where(free_item, item, 0), np.where(free_doc, doc, 1)
        matches = [(_common(left[a:], right[b:]), a, b)
                   for b, key in zip(at[seen].tolist(), keys[seen].tolist()) for a in starts[key]]
        marked = False
        for n, a, b in sorted(matches, key=lambda m: (-m[0], m[1], m[2])):
            if n >= length and free_item[a:a + n].all() and free_doc[b:b + n].all():
                free_item[a:a + n] = free_doc[b:b + n] = False
                found.append((a, b, n))
                marked = True
        if not marked:
            if length == least:
                return found
            length = max(least, length // 2)


class _Seeds:
    """Shared runs of a block of items, looked up for whole batches of documents."""

    def __init__(self, ids: list, texts: pa.Array):
        hashes, bounds = word_hashes(texts)
        keys, _, of = shingles(hashes, bounds, MIN_TILE)
        item = np.repeat(np.arange(len(ids)), np.diff(of))
        long = np.diff(bounds)[item] >= MIN_TILE
        order = np.argsort(keys[long], kind="stable")
        self.ids, self.words = ids, np.split(hashes, bounds[1:-1])
        self.keys, self.items = keys[long][order], item[long][order]
        self.hint = np.zeros(1 << FILTER_BITS, bool)
        self.hint[self.keys >> np.uint64(64 - FILTER_BITS)] = True

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, int, list[tuple[int, int, int]]]]:
        """(text, item, tiles) for every text and item that share a seed."""
        hashes, bounds = word_hashes(texts)
        keys, at, of = shingles(hashes, bounds, MIN_TILE)
        maybe = np.flatnonzero(self.hint[keys >> np.uint64(64 - FILTER_BITS)])
        first, last = (np.searchsorted(self.keys, keys[maybe], side) for side in ("left", "right"))
        text = np.searchsorted(of, maybe, "right") - 1
        spans: dict[tuple[int, int], list[int]] = {}
        for k in np.flatnonzero(last > first).tolist():
            word = int(at[maybe[k]])
            for item in set(self.items[first[k]:last[k]].tolist()):
                span = spans.setdefault((int(text[k]), item), [word, word])
                span[1] = word
        for (row, item), (start, end) in spans.items():
            # Tiles lie between the first seed and the end of the last one.
            found = tiles(self.words[item], hashes[start:min(end + MIN_TILE, bounds[row + 1])])
            yield row, item, [(a, b + start - int(bounds[row]), n) for a, b, n in found]


def find_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Return doc_id, item_id, coverage, n_tiles and first_word for every document and item it gives away.

    ``coverage`` is the share of the item's words in tiles, first_word where
    the first of them starts in the document. Items of under ``MIN_TILE`` words,
    and null or empty texts on either side, never match. Repeated rows repeat
    their results.
    """
    spark = docs.sparkSession
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = size // BLOCK_BYTES + 1
    schema = f"doc_id long, item_id {benchmark.schema['item_id'].dataType.simpleString()}, " \
             "coverage double, n_tiles int, first_word long"
    found = None
    for k in range(n_blocks):
        # The hash deals items of about BLOCK_BYTES in all to each block.
        block = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == k)
        rows = block.select("item_id", "text").collect()
        shared = spark.sparkContext.broadcast(([r["item_id"] for r in rows], [r["text"] for r in rows]))
        part = docs.select("doc_id", "text").mapInArrow(_leak_step(shared, coverage), schema)
        found = part if found is None else found.unionByName(part)
    return found


def _leak_step(shared: Broadcast, least: float):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts = shared.value
        seeds = _Seeds(ids, pa.array(texts, pa.string()))
        for batch in batches:
            for part in slices(batch, "text"):
                rows, items, shares, counts, firsts = [], [], [], [], []
                for row, item, found in seeds.matches(part.column("text")):
                    covered = sum(n for _, _, n in found) / len(seeds.words[item])
                    if covered >= least:
                        rows.append(row)
                        items.append(ids[item])
                        shares.append(covered)
                        counts.append(len(found))
                        firsts.append(min(b for _, b, _ in found))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id").take(pa.array(rows)), pa.array(items), pa.array(shares),
                         pa.array(counts, pa.int32()), pa.array(firsts)],
                        ["doc_id", "item_id", "coverage", "n_tiles", "first_word"])
    return match
