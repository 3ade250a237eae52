"""Near-duplicate documents by improved consistent weighted sampling.

A document is a weighted set of five-word shingles: how often each occurs,
times how rare it is in the corpus. Copies make a shingle common too, so
rarity adds a quarter at most; more would make large families of copies seem
unlike each other. Consistent weighted samples of two sets
are equal with a probability equal to their weighted Jaccard similarity.
Samples in bands put likely duplicates into common buckets; their similarity
is then computed in full.

Within a bucket documents are compared with a few leaders, not all with all,
and linked to those they are like. The first leader is the document that
meets most others over all bands, as an original does among its edited copies.
What is left unlinked gets new leaders for as long as these link anything. This joins most families at little cost, but misses documents that
are alike and yet unlike every leader. All documents of buckets that still hold
several components therefore go through an exact similarity join on their
rarest shingles, which finds every pair of them that is alike. Each document
brings an outline of its shingles there, so that pairs which are close but not
close enough are told apart before any text moves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfare.llm.words import mix, shingles, slices, word_hashes
from wayfare.operators.components import connected_components
from wayfare.session import stored

WIDTH = 5
SIMILARITY = 0.8
BANDS = 12
ROWS = 4
#: Shingles in fewer than this share of the documents all weigh the same.
COMMON = 0.01
#: Documents in one part of the corpus when common shingles are sought.
PART_ROWS = 5000
#: Most document ids (about 25 MB) sent to every task to pick out texts; beyond it the texts are shuffled.
SENT_IDS = 1_000_000
#: 64-bit words in the outline of a document.
OUTLINE = 16
#: Bits of a shingle's hash that tell the shingles of one text apart.
KEY_BITS = 44

_TABLE = 1 << 14
_draw = np.random.default_rng(7)
_R = _draw.gamma(2, 1, _TABLE)
_LOG_C = np.log(_draw.gamma(2, 1, _TABLE))
_BETA = _draw.random(_TABLE)
_SPIN = _draw.integers(1, 2**62, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)


def weighted_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of all texts in a row, how often each occurs, and the texts' bounds."""
    keys, _, bounds = shingles(*word_hashes(texts), WIDTH)
    text = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(bounds))
    pairs, uses = np.unique(text << np.uint64(KEY_BITS) | keys >> np.uint64(64 - KEY_BITS), return_counts=True)
    edges = np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(KEY_BITS)
    return pairs & np.uint64((1 << KEY_BITS) - 1), uses, np.searchsorted(pairs, edges)


class Rarity:
    """Weight of shingles by inverse document frequency: 1 for one that all documents hold, up to 1.25.

    Exact for the common shingles given; all others weigh the same.
    """

    def __init__(self, keys: np.ndarray, docs: np.ndarray, total: int):
        order = np.argsort(keys)
        self.keys = keys[order]
        self.weights = 1 + np.log(total / docs[order]) / np.log(1 / COMMON) / 4

    def __call__(self, shingle: np.ndarray) -> np.ndarray:
        out = np.full(len(shingle), 1.25)
        if len(self.keys):
            at = np.minimum(np.searchsorted(self.keys, shingle), len(self.keys) - 1)
            hit = self.keys[at] == shingle
            out[hit] = self.weights[at[hit]]
        return out


def bands(shingle: np.ndarray, weight: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One value for every text (which must have shingles) and band, from ``ROWS`` samples each."""
    starts, log_weight, spread = bounds[:-1], np.log(weight), mix(shingle)
    tie = (spread & np.uint64(0xFFFFFF)).astype(np.float64) * 1e-12
    out = np.zeros((BANDS, len(starts)), np.uint64)
    for k, spin in enumerate(_SPIN):
        at = (spread * spin) >> np.uint64(64 - 14)
        r = _R[at]
        level = np.floor(log_weight / r + _BETA[at])
        # The log of the sample's rank; it depends on the shingle and its level alone.
        rank = _LOG_C[at] - r * (level - _BETA[at] + 1) + tie
        least = np.minimum.reduceat(rank, starts)
        out[k // ROWS] = mix(out[k // ROWS] * np.uint64(0x9E3779B97F4A7C15) + least.view(np.uint64))
    return out.T


def _frequent(found: list[np.ndarray], rows: int) -> pa.RecordBatch:
    keys, counts = np.unique(np.concatenate(found), return_counts=True)
    often = counts >= COMMON / 2 * rows
    return pa.RecordBatch.from_arrays(
        [pa.array(keys[often].astype(np.int64)), pa.array(counts[often]), pa.array(np.full(often.sum(), rows))],
        ["shingle", "docs", "rows"])


def common_candidates(texts: DataFrame, total: int) -> DataFrame:
    """Shingles that may be held by at least ``COMMON`` of the ``total`` texts.

    Every part of the corpus counts the shingles that half this share of its
    texts hold. In parts that do not name a shingle, fewer hold it; what they
    can add at most decides whether it stays. One that stays is thus held by
    half the share of all texts at least, so their number is bounded by the
    shingles of a text over half of ``COMMON``, however small the parts are.
    """
    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, found = 0, [np.zeros(0, np.uint64)]
        for batch in batches:
            for part in slices(batch, "text"):
                rows += part.num_rows
                found.append(weighted_sets(part.column("text"))[0])
                if rows >= PART_ROWS:
                    yield _frequent(found, rows)
                    rows, found = 0, found[:1]
        yield _frequent(found, rows)

    named = texts.select("text").mapInArrow(local, "shingle long, docs long, rows long")
    return (named.groupBy("shingle").agg(F.sum("docs").alias("docs"), F.sum("rows").alias("rows"))
            .where(F.col("docs") + COMMON / 2 * (total - F.col("rows")) >= COMMON * total - 1e-6).select("shingle"))


def common_shingles(docs: DataFrame, total: int) -> Rarity:
    """Count the documents of all shingles that at least ``COMMON`` of the ``total`` documents hold.

    A first pass finds candidates, a second counts them everywhere.
    """
    texts = docs.select("text")
    rows = common_candidates(texts, total).toArrow()
    wanted = docs.sparkSession.sparkContext.broadcast(np.sort(rows.column(0).to_numpy().astype(np.uint64)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = wanted.value
        uses = np.zeros(len(keys) + 1, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                shingle, _, _ = weighted_sets(part.column("text"))
                at = np.searchsorted(keys, shingle)
                hit = np.append(keys, np.uint64(2**64 - 1))[at] == shingle
                uses += np.bincount(at[hit], minlength=len(uses))
        yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), pa.array(uses[:-1])], ["shingle", "docs"])

    counted = (texts.mapInArrow(count, "shingle long, docs long").groupBy("shingle").agg(F.sum("docs").alias("docs"))
               .where(F.col("docs") >= COMMON * total).toArrow())
    return Rarity(counted.column("shingle").to_numpy().astype(np.uint64), counted.column("docs").to_numpy(), total)


def _sign_step(rarity):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                shingle, uses, bounds = weighted_sets(part.column("text"))
                some = np.flatnonzero(np.diff(bounds))
                if len(some):
                    found = bands(shingle, uses * rarity.value(shingle), np.append(bounds[some], bounds[-1]))
                    yield pa.RecordBatch.from_arrays(
                        [part.column("node").take(pa.array(some)), pa.array(list(found.view(np.int64)))],
                        ["node", "bands"])
    return sign


def _compare_step(rarity, least: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                sides = []
                for column in ("text", "leader_text"):
                    shingle, uses, bounds = weighted_sets(part.column(column))
                    row = np.repeat(np.arange(part.num_rows, dtype=np.uint64), np.diff(bounds))
                    sides.append((row << np.uint64(KEY_BITS) | shingle, uses * rarity.value(shingle), row))
                (a, wa, ra), (b, wb, rb) = sides
                _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
                total = lambda row, weight: np.bincount(row.astype(np.int64), weight, part.num_rows)
                both = total(ra[i], np.minimum(wa[i], wb[j]))
                alike = both >= least * (total(ra, wa) + total(rb, wb) - both) - 1e-9
                yield pa.RecordBatch.from_arrays([part.column("node"), part.column("leader"), pa.array(alike)],
                                                 ["node", "leader", "alike"])
    return compare


def _leaders(rest: DataFrame) -> DataFrame:
    """Two leaders for every bucket that holds several components: (bucket, leader, led_from)."""
    key = F.struct("component", "node")
    ends = rest.groupBy("bucket").agg(
        F.min(key).alias("low"), F.max(key).alias("high"), F.max(F.struct("meets", "component", "node")).alias("most"))
    central = F.struct(F.col("most.component").alias("component"), F.col("most.node").alias("node"))
    chosen = F.slice(F.array_distinct(F.array(central, "low", "high")), 1, 2)
    return (ends.where("low.component < high.component").select("bucket", F.explode(chosen).alias("l"))
            .select("bucket", F.col("l.node").alias("leader"), F.col("l.component").alias("led_from")))


def _shingle_step(rarity):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                shingle, uses, bounds = weighted_sets(part.column("text"))
                weight = uses * rarity.value(shingle)
                row = np.repeat(np.arange(part.num_rows), np.diff(bounds))
                whole = np.bincount(row, weight, part.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("node").take(pa.array(row)), part.column("component").take(pa.array(row)),
                     pa.array(shingle.astype(np.int64)), pa.array(weight), pa.array(whole[row])],
                    ["node", "component", "shingle", "weight", "whole"])
    return weigh


def _outline_step(rarity):
    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                shingle, _, bounds = weighted_sets(part.column("text"))
                marks = np.zeros((part.num_rows, OUTLINE * 64), bool)
                marks[np.repeat(np.arange(part.num_rows), np.diff(bounds)), shingle % np.uint64(OUTLINE * 64)] = True
                words = np.packbits(marks, axis=1).view(np.int64)
                # Every text here shares a bucket with another, so none is without shingles.
                lightest = np.minimum.reduceat(rarity.value(shingle), bounds[:-1])
                yield pa.RecordBatch.from_arrays([part.column("node"), pa.array(list(words)), pa.array(marks.sum(1)), pa.array(lightest)],
                                                 ["node", "outline", "marks", "lightest"])
    return outline


def _fitting_outlines(needed: Column) -> Column:
    """Whether the outlines of ``a`` and ``b`` let both texts have the weight ``needed`` in common.

    A bit set in one outline only stands for a shingle that the other text lacks.
    """
    common = [F.bit_count(F.col("a.outline")[k].bitwiseAND(F.col("b.outline")[k])) for k in range(OUTLINE)]
    least = [F.col(f"{side}.marks") - (F.col(f"{side}.whole") + 1e-6 - needed) / F.col(f"{side}.lightest") for side in "ab"]
    return sum(common[1:], common[0]) >= F.greatest(*least)


def possible_pairs(texts: DataFrame, rarity, similarity: float) -> DataFrame:
    """Pairs (node, leader) of different components that hold every pair of at least ``similarity``.

    ``texts`` has node, component and text. Only shingles that several
    components hold can be common to such a pair. With these in one order for
    all texts, rarest first, a pair has at most the weight in common that is
    left in either text from their first common shingle on. To be alike, both
    need a share of t / (1 + t) of their joint weight left there, so one of
    the two has at least 2t / (1 + t) of its own weight left. The outlines of
    both texts bound what they have in common a second time.
    """
    held = stored(texts.mapInArrow(_shingle_step(rarity),
                                   "node long, component long, shingle long, weight double, whole double"), "shingles")
    shared = (held.groupBy("shingle").agg(F.count(F.lit(1)).alias("docs"), F.min("component").alias("low"),
                                          F.max("component").alias("high"))
              .where("low < high").select("shingle", "docs"))
    onward = Window.partitionBy("node").orderBy(F.desc("docs"), F.desc("shingle")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    # The sums of a text's weights may differ in their last digits.
    ranked = (held.join(shared, "shingle").withColumn("left", F.sum("weight").over(onward) + 1e-6)
              .where(F.col("left") >= similarity * F.col("whole")).select("node", "component", "shingle", "left", "whole"))
    outlines = stored(texts.select("node", "text").mapInArrow(
        _outline_step(rarity), "node long, outline array<long>, marks long, lightest double"), "outlines")
    ranked = stored(ranked, "rare-shingles").join(outlines, "node")
    a, b = ranked.where(F.col("left") >= 2 * similarity / (1 + similarity) * F.col("whole")).alias("a"), ranked.alias("b")
    needed = similarity / (1 + similarity) * (F.col("a.whole") + F.col("b.whole"))
    enough = (F.least("a.left", "b.left") >= needed) & _fitting_outlines(needed)
    return (a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.component") != F.col("b.component")) & enough)
            .select(F.greatest("a.node", "b.node").alias("node"), F.least("a.node", "b.node").alias("leader")).distinct())


def _alike(pairs: DataFrame, texts: DataFrame, rarity, similarity: float) -> DataFrame:
    """Those of the pairs (node, leader) that are alike, as links (node, component)."""
    leader_texts = texts.select(F.col("node").alias("leader"), F.col("text").alias("leader_text"))
    compared = (stored(pairs, "pairs").join(texts, "node").join(leader_texts, "leader")
                .select("node", "leader", "text", "leader_text")
                .mapInArrow(_compare_step(rarity, similarity), "node long, leader long, alike boolean"))
    return compared.where("alike").select("node", F.col("leader").alias("component"))


def linked_texts(members: DataFrame, texts: DataFrame, rarity, similarity: float) -> DataFrame:
    """Return (node, component) of all nodes that are like another in one of their buckets."""
    labels = _led_components(members, texts, rarity, similarity)
    placed = members.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = (placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("bucket"))
    open_nodes = stored(placed.join(mixed, "bucket", "left_semi").select("node", "component").distinct(), "open-nodes")
    if open_nodes.isEmpty():
        return labels
    pairs = possible_pairs(texts.join(open_nodes, "node").select("node", "component", "text"), rarity, similarity)
    return connected_components(labels.unionByName(_alike(pairs, texts, rarity, similarity)), "node", "component")


def _led_components(members: DataFrame, texts: DataFrame, rarity, similarity: float) -> DataFrame:
    """Components (node, component) made by the links between documents and the leaders of their buckets."""
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"))
    meets = members.join(sizes, "bucket").groupBy("node").agg(F.sum("size").alias("meets"))
    rest = stored(members.join(meets, "node").withColumn("component", F.col("node")), "rest")
    labels = members.sparkSession.createDataFrame([], "node long, component long")
    while True:
        leaders = stored(_leaders(rest), "leaders")
        if leaders.isEmpty():
            return labels
        pairs = rest.join(leaders, "bucket").where("component <> led_from").select(
            F.greatest("node", "leader").alias("node"), F.least("node", "leader").alias("leader")).distinct()
        links = stored(_alike(pairs, texts, rarity, similarity), "alike")
        if links.isEmpty():
            return labels
        labels = stored(connected_components(labels.unionByName(links), "node", "component"), "components")
        rest = stored(rest.drop("component").join(labels, "node", "left")
                      .withColumn("component", F.coalesce("component", "node")), "rest")
        led = leaders.select("bucket", F.col("leader").alias("node")).join(rest, ["bucket", "node"])
        led = led.select("bucket", "component").distinct()
        won = rest.join(leaders.select("bucket", F.col("leader").alias("node")), ["bucket", "node"], "left_anti").join(
            led, ["bucket", "component"], "left_semi").select("bucket").distinct()
        rest = stored(rest.join(led, ["bucket", "component"], "left_anti").join(won, "bucket", "left_semi"), "rest")


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Return doc_id and class_id, the smallest id of its class, for every row of ``docs``.

    A class holds equal texts and texts linked by a weighted Jaccard
    similarity of at least ``similarity``, in one or several steps. A text
    without words is like equal texts only. A null text is a class of its own;
    a row without an id gets the class of its text, null if no row with an id
    belongs to it. Different texts that share an id share their class.
    """
    copies = stored(docs.select("doc_id", F.md5("text").alias("copy")), "copies")
    firsts = stored(copies.where("copy is not null").groupBy("copy").agg(F.min("doc_id").alias("node")), "first-copies")
    # Of equal texts only the first goes on.
    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").alias("node"), "text")
    rarity = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, copies.count()))
    signed = texts.mapInArrow(_sign_step(rarity), "node long, bands array<long>").join(firsts, "node", "left_semi")
    members = signed.select("node", F.posexplode("bands").alias("band", "value")).select(
        F.xxhash64("band", "value").alias("bucket"), "node")
    members = stored(members, "signatures")
    shared = (members.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high"))
              .where("low < high").select("bucket"))
    members = stored(members.join(shared, "bucket", "left_semi"), "buckets")
    chosen = stored(members.select("node").distinct(), "bucket-nodes")
    if chosen.count() <= SENT_IDS:
        chosen = F.broadcast(chosen)
    involved = stored(texts.join(chosen, "node", "left_semi"), "bucket-texts")
    labels = linked_texts(members, involved, rarity, similarity)
    of_copy = firsts.join(labels, "node", "left").select("copy", F.coalesce("component", "node").alias("class_of_copy"))
    joined = copies.join(of_copy, "copy", "left").select("doc_id", F.coalesce("class_of_copy", "doc_id").alias("class_id"))
    return joined
