"""Token files, quality and toxicity models, near duplicates and benchmark leaks."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import ODD, frame, odd_rows, prose
from wayfare.llm import decontamination, near_dedup, quality, token_store, toxicity
from wayfare.llm.words import shingles, word_hashes


def test_tokens_round_trip(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = [(7 * k % 101, t) for k, t in enumerate([*ODD, *(prose(k, 30).capitalize() + ".\n\nIt's 1,234!" for k in range(40))])]
    got = token_store.encode_documents(frame(spark, rows).repartition(4)).orderBy("doc_id").collect()
    start = 0
    for (i, text), r in zip(sorted(rows, key=lambda x: x[0]), got, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        raw = np.array(ids, "<u4").tobytes()
        assert (r["doc_id"], r["start"], r["n_tokens"], r["ids_crc32"]) == (i, start, len(ids), zlib.crc32(raw))
        start += len(ids)
    assert token_store.encode_documents(frame(spark, [])).count() == 0
    assert token_store.encode_documents(frame(spark, odd_rows())).count() == len(odd_rows())


def test_pieces_give_the_ids_of_whole_texts():
    """Random made-up texts of letters, marks, controls and all kinds of white space."""
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    draw = random.Random(5)
    signs = ["a", "The", "9", " ", " ", "'s", "'", ".", "!", "\n", "\t", "\r", "\x1c", "\x1d", "\x1f", "\x00", "\x7f", "é", "漢", "\u2003", "\x85"]
    texts = ["".join(draw.choices(signs, k=draw.randint(0, 12))) for _ in range(20_000)]
    ids, counts = token_store.encode_texts(tokenizer, pa.array(texts))
    whole = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert counts.tolist() == [len(x) for x in whole] and ids.tolist() == [i for x in whole for i in x]


def test_packing_all_lengths():
    counts = np.array([0, 1, 5, 4, 0, 3])
    values = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 1, 2, 3, 4, 5], np.uint32)
    control, data = token_store.pack(values, counts)
    assert [len(x) for x in control.to_pylist()] == [0, 1, 2, 1, 0, 1]
    assert (token_store.unpack(control, data, counts) == values).all()


def test_word_hashes_and_shingles():
    hashes, bounds = word_hashes(pa.array(["One two", None, "ONE, twö two", "", "one"]))
    assert bounds.tolist() == [0, 2, 2, 5, 5, 6]
    assert hashes[0] == hashes[2] == hashes[5] and hashes[1] == hashes[4] != hashes[3]
    keys, at, of = shingles(hashes, bounds, 2)
    assert at.tolist() == [0, 2, 3, 5] and of.tolist() == [0, 1, 1, 3, 3, 4] and len(set(keys.tolist())) == 4


def rated(n):
    """Made-up texts of three grades: marks only, some harsh words, plain prose."""
    rows = []
    for k in range(n):
        text = prose(k, 60)
        if k % 3 == 0:
            text = " ".join(w + "***" for w in text.split())
        elif k % 3 == 1:
            text += " zwoddel zwoddel knarx zwoddel knarx"
        rows.append((k, text, "en", "a"))
    return rows


def test_quality_grades_held_out(spark):
    docs = frame(spark, rated(900))
    ratings = spark.range(600).select(F.col("id").alias("doc_id"), (F.col("id") % 3).cast("int").alias("grade"))
    model = quality.train(docs, ratings)
    assert model[1][0] < model[1][1]
    got = quality.score(docs, model, ["doc_id"]).where("doc_id >= 600").collect()
    right = np.mean([round(r["expected_grade"]) == r["doc_id"] % 3 for r in got])
    assert right > 0.95
    assert all(r["reach"][0] >= r["reach"][1] for r in got)
    assert quality.score(frame(spark, odd_rows()), model, ["doc_id", "source"]).count() == len(odd_rows())
    flat = quality.train(docs, ratings.where("false"))
    assert {r["reach"][0] for r in quality.score(docs, flat, ["doc_id"]).collect()} == {0.5}


def test_toxic_words_held_out(spark):
    rows = [(k, prose(k, 80) + (" stupidus knarx" if k % 5 == 0 else ""), "en", "a") for k in range(1500)]
    labels = spark.range(1500).select(F.col("id").alias("doc_id"), (F.col("id") % 5 == 0).cast("int").alias("toxic"))
    labels = labels.unionByName(spark.createDataFrame([(None, 1), (3, None)], "doc_id long, toxic int"))
    held = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    got = [r for r in toxicity.score_toxicity(frame(spark, rows), labels, held).collect() if r["held_out"]]
    assert np.mean([(r["score"] >= 0.3) == (r["doc_id"] % 5 == 0) for r in got]) > 0.97
    odd = toxicity.score_toxicity(frame(spark, odd_rows()), labels.where("false"), held).collect()
    assert len(odd) == len(odd_rows()) and all(0 <= r["score"] <= 1 for r in odd)


def test_word_ratios_by_hand(spark):
    """Chances from the number of different words before each word, counted in plain Python."""
    draw = random.Random(3)
    rows = [(k % 3 == 0, " ".join(draw.choices(["ab", "cd", "ef", "gh", "ij", "kl", "mn"], k=12) + ["zz"] * (k % 3 == 0))) for k in range(40)]
    rows += [(False, None), (True, "")]
    before = {True: set(), False: set()}
    for toxic, text in rows:
        words = (text or "").split()
        before[toxic] |= set(zip(words, [None, *words]))
    either, vocabulary = before[True] | before[False], {w for w, _ in before[True] | before[False]}
    follows = lambda pairs, w: sum(x == w for x, _ in pairs)

    def chance(toxic, w):
        pairs, d = before[toxic], toxicity.DISCOUNT
        freed = sum(min(d, follows(pairs, x)) for x in vocabulary)
        backoff = (follows(either, w) + 0.5) / (len(either) + 0.5 * len(vocabulary))
        return (max(follows(pairs, w) - d, 0) + freed * backoff) / len(pairs)

    keys, ratios, unknown = toxicity.word_ratios(spark.createDataFrame([(int(t), x) for t, x in rows], "toxic int, text string"))
    assert len(keys)
    for w in vocabulary:
        key = word_hashes(pa.array([w]))[0][0]
        got = ratios[keys == key][0] if key in keys else unknown
        assert got == pytest.approx(np.log(chance(True, w) / chance(False, w)))
    found = toxicity.strongest_passages(pa.array(["", "qq zz", None]), (keys, ratios, unknown))
    zz = ratios[keys == word_hashes(pa.array(["zz"]))[0][0]].sum() or unknown
    assert found == pytest.approx([0, max(unknown + zz, zz) / toxicity.PASSAGE, 0])


def edited(text, share, seed):
    """Replace words in one stretch of the text."""
    words = text.split()
    n = max(1, int(len(words) * share))
    at = seed * 7 % (len(words) - n)
    return " ".join(words[:at] + prose(f"edit{seed}", n).split() + words[at + n:])


def jaccard(a, b):
    sets = [{tuple(t.lower().split()[k:k + 5]) for k in range(max(1, len(t.split()) - 4))} for t in (a, b)]
    return len(sets[0] & sets[1]) / len(sets[0] | sets[1])


def test_near_duplicates_match_brute_force(spark):
    """Families of copies and edits, one of them a third of all rows, and texts that share half their words."""
    texts = {k: prose(k, 120) for k in range(60)}
    for k in range(60, 110):
        texts[k] = edited(texts[0], 0.02 + 0.04 * (k % 2), k)
    for k in range(110, 140):
        texts[k] = edited(texts[k - 109], (0.03, 0.3, 0.5)[k % 3], k)
    for k in range(140, 150):
        texts[k] = texts[5]
    parent = {k: k for k in texts}

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a in texts:
        for b in texts:
            if a < b and jaccard(texts[a], texts[b]) >= 0.8:
                high, low = sorted((root(a), root(b)), reverse=True)
                parent[high] = low
    got = near_dedup.near_duplicates(frame(spark, list(texts.items())).repartition(4)).collect()
    assert {r["doc_id"]: r["class_id"] for r in got} == {k: root(k) for k in texts}


def test_links_between_documents_unlike_their_leaders(spark):
    """One bucket, led by two documents unlike all others, holds a pair and a chain."""
    pair, chain = prose(3, 200), prose(4, 200).split()
    swap = lambda at: " ".join(chain[:at] + prose(f"swap{at}", 12).split() + chain[at + 12:])
    texts = {1: prose(1, 200), 2: pair, 3: edited(pair, 0.03, 3), 4: swap(20), 5: " ".join(chain), 6: swap(120), 9: prose(9, 200)}
    assert jaccard(texts[4], texts[6]) < 0.8 <= min(jaccard(texts[4], texts[5]), jaccard(texts[5], texts[6]))
    members = spark.createDataFrame([(0, k) for k in texts], "bucket long, node long")
    rarity = spark.sparkContext.broadcast(near_dedup.Rarity(np.zeros(0, np.uint64), np.zeros(0), len(texts)))
    got = near_dedup.linked_texts(members, frame(spark, list(texts.items())).select(F.col("doc_id").alias("node"), "text"),
                                  rarity, 0.8).collect()
    assert {r["node"]: r["component"] for r in got} == {2: 2, 3: 2, 4: 4, 5: 4, 6: 4}


def test_common_shingles_of_small_parts(spark):
    """Parts of a few texts each name all their shingles, yet only the common ones are candidates."""
    shared = prose("shared", 5)
    rows = [(k, prose(k, 30) + (" " + shared if k % 50 == 0 else "")) for k in range(600)]
    docs = frame(spark, rows).repartition(60)
    assert near_dedup.common_candidates(docs, 600).count() == 1
    found = near_dedup.common_shingles(docs, 600)
    assert len(found.keys) == 1 and found.weights[0] == pytest.approx(1 + np.log(50) / np.log(100) / 4)


def test_near_duplicates_of_odd_rows(spark):
    got = near_dedup.near_duplicates(frame(spark, odd_rows())).collect()
    assert len(got) == len(odd_rows())
    assert {r["class_id"] for r in got if r["doc_id"] == 0} == {0}
    assert near_dedup.near_duplicates(frame(spark, [])).count() == 0


def greedy(a, b, least=5):
    """Greedy string tiling by trying all pairs of starts; the number of covered words."""
    free_a, free_b, covered = [True] * len(a), [True] * len(b), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(a)):
            for j in range(len(b)):
                n = 0
                while (i + n < len(a) and j + n < len(b) and a[i + n] == b[j + n] and free_a[i + n] and free_b[j + n]):
                    n += 1
                if n > best[0]:
                    best = (n, i, j)
        n, i, j = best
        if n < least:
            return covered
        covered += n
        free_a[i:i + n] = free_b[j:j + n] = [False] * n


@pytest.mark.parametrize("seed", range(12))
def test_tiles_cover_as_much_as_trying_everything(seed):
    draw = np.random.default_rng(seed)
    item, doc = draw.integers(5, 9, 40).astype(np.uint64), draw.integers(5, 9, 70).astype(np.uint64)
    doc[10:30], doc[40:52] = item[20:40], item[3:15]
    found = decontamination.tiles(item, doc)
    for a, b, n in found:
        assert n >= 5 and (item[a:a + n] == doc[b:b + n]).all()
    for k in (0, 1):
        places = [p for t in found for p in range(t[k], t[k] + t[2])]
        assert len(places) == len(set(places))
    assert sum(n for *_, n in found) == pytest.approx(greedy(item.tolist(), doc.tolist()), abs=4)


def test_leaks_in_any_order(spark):
    items = {k: prose(f"item{k}", 36) for k in range(5)} | {5: "too short", 6: None, 7: ""}
    words = items[1].split()
    rows = [(1, f"{prose(1, 50)}\n{items[0].upper()}. {prose(2, 20)}"), (2, " ".join([prose(3, 9), *words[18:], prose(4, 9), *words[:18]])),
            (3, prose(5, 80)), (4, " ".join(items[2].split()[:12]) + prose(6, 40)), (5, "too short"), (6, None), (7, items[3] + " " + items[4])]
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = decontamination.find_leaks(frame(spark, rows), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == {(1, 0), (2, 1), (7, 3), (7, 4)}
    assert {r["doc_id"]: r["n_tiles"] for r in got}[2] == 2
    assert {r["first_word"] for r in got if r["doc_id"] == 1} == {50}
    assert decontamination.find_leaks(frame(spark, odd_rows()), benchmark.where("false")).count() == 0
