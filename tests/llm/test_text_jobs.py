"""Line removal, shards, mixing, licence scans and quality rules against plain Python."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import frame, odd_rows, prose
from wayfare.llm import license_scan, line_dedup, mixing, quality_rules, sharding

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WHITE = " \t\n\x0b\x0c\r"


def corpus():
    """Made-up documents with shared lines, repeated passages, notices and odd rows."""
    shared = [prose(f"line{k}", 9) for k in range(4)]
    rows = []
    for k in range(60):
        lines = [prose(k * 10 + j, 5 + 7 * j) for j in range(k % 4 + 1)]
        lines += [f"  {s.upper() if k % 2 else s}\t" for j, s in enumerate(shared) if k % (j + 2) == 0]
        if k % 9 == 0:
            lines += ["Licensed under CC BY-NC 4.0.", "(c) All rights reserved. All   RIGHTS\nreserved", "cc by cc by"]
        if k % 11 == 0:
            lines += ["This program is free software: redistribute it under terms of the GNU General Public License",
                      "Released today under the MIT License", "mit license"]
        if k % 13 == 0:
            lines += [prose(k, 12)] * 3 + ["*** $$ " + prose(k, 12)]
        rows.append((100 + k, "\n".join(lines), "en" if k % 3 else "fr", f"s{k % 4}"))
    return rows + odd_rows()[:16]


@pytest.fixture(scope="module")
def docs(spark):
    return frame(spark, corpus()).repartition(5).withColumn("size", F.lit("clash")).withColumn("line", F.lit(1)).cache()


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_repeated_lines(docs):
    key = lambda line: line.strip(WHITE).translate(LOWER)
    holders = defaultdict(set)
    for i, text, *_ in corpus():
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(i)
    spent = {k: max(ids) for k, ids in holders.items() if len(ids) >= 5}
    assert spent
    got = by_id(line_dedup.drop_repeated_lines(docs))
    for i, text, *_ in corpus():
        lines = (text or "").split("\n")
        left = [x for x in lines if spent.get(key(x), i) == i]
        assert (got[i]["n_lines"], got[i]["n_dropped"], got[i]["text"]) == (
            len(lines), len(lines) - len(left), "\n".join(left))


def test_odd_rows_survive_every_job(spark):
    docs = frame(spark, odd_rows())
    n = docs.count()
    assert line_dedup.drop_repeated_lines(docs).count() == n
    assert sharding.positions(sharding.shard_documents(docs, 3).drop("text")).count() == n
    assert license_scan.scan_licenses(docs).count() == n
    assert quality_rules.judge_quality(docs).count() == n
    sizes = mixing.document_sizes(docs)
    assert mixing.with_copies(sizes, mixing.source_rates(sizes)).count() == n
    assert mixing.mix_documents(docs).columns == docs.columns
    empty = docs.where("false")
    for job in (line_dedup.drop_repeated_lines, license_scan.scan_licenses, quality_rules.judge_quality,
                mixing.mix_documents, lambda d: sharding.shard_documents(d, 3)):
        assert job(empty).count() == 0


def test_line_runs_merge_levels(spark):
    runs = line_dedup.LineRuns(fanout=2)
    for k in range(5):
        runs.add(spark.createDataFrame([(b"a", k), (bytes([k]), k), (None, k)], "line binary, doc_id long"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    got = {bytes(r["line"]): (r["docs"], r["keeper"]) for r in runs.merged().collect()}
    assert got == {b"a": (5, 4), **{bytes([k]): (1, k) for k in range(5)}}


def test_shards_are_even_and_whole(docs):
    records = sharding.shard_documents(docs.drop("size"), 6)
    got = sharding.positions(records.select("shard", "virtual_slot", "doc_id", "size")).collect()
    assert sorted(r["doc_id"] for r in got) == sorted(i for i, *_ in corpus())
    places = defaultdict(list)
    load = Counter()
    for r in got:
        places[r["shard"]].append(r["position"])
        load[r["shard"]] += r["size"]
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    largest = max(len((t or "").encode()) + 8 for _, t, *_ in corpus())
    assert set(load) == set(range(6)) and max(load.values()) - min(load.values()) <= largest


def test_rebalancing_moves_little():
    sizes = {k: 100 + k % 7 for k in range(1000)}
    before = sharding.rebalance(sizes, 10)
    load = lambda placed: Counter({s: sum(sizes[k] for k in placed if placed[k] == s) for s in set(placed.values())})
    assert max(load(before).values()) - min(load(before).values()) <= 107
    assert sharding.rebalance(sizes, 10, before) == before
    grown = sharding.rebalance(sizes, 11, before)
    moved = [k for k in sizes if grown[k] != before[k]]
    assert len(moved) < 1000 / 11 * 1.2 and {grown[k] for k in moved} <= {10}
    assert max(load(grown).values()) < sum(sizes.values()) / 11 * 1.02


def targets(sizes, weights=(3, 1, 2), total=1.5, most=2.0):
    """The rule as told: share by weight, cut at the limit, share the excess again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode("utf-32-be")) + [None] * (None in sizes)
    weight = {s: weights[k % 3] for k, s in enumerate(names)}
    out, left = dict.fromkeys(names, 0.0), total * sum(sizes.values())
    open_ = set(names)
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if share * weight[s] >= most * sizes[s]}
        if not full:
            return out | {s: share * weight[s] for s in open_}
        for s in full:
            out[s] = most * sizes[s]
            left -= out[s]
        open_ -= full
    return out


def test_mix_reaches_targets(spark):
    rows = [(k, prose(k, 5 + k % 40), "en", [f"s{k % 7}", "big", None][min(k % 9, 2)]) for k in range(900)]
    docs = frame(spark, rows)
    sizes = mixing.document_sizes(docs)
    planned = mixing.with_copies(sizes, mixing.source_rates(sizes)).collect()
    by_source = Counter()
    taken = Counter()
    for r in planned:
        by_source[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["mix_copies"]
        assert r["size"] == len(rows[r["doc_id"]][1].split()) and 0 <= r["mix_copies"] <= 2
    want = targets(by_source)
    for r in planned:
        assert r["mix_target"] == pytest.approx(want[r["source"]])
    for s, n in want.items():
        assert abs(taken[s] - n) <= 0.02 * n + 30
    mixed = Counter(r["doc_id"] for r in mixing.mix_documents(docs).select("doc_id").collect())
    assert mixed == Counter({r["doc_id"]: r["mix_copies"] for r in planned if r["mix_copies"]})


def test_licence_places_and_notices(docs):
    got = by_id(license_scan.scan_licenses(docs))
    words_of = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(LOWER))
    templates = [(label, set(words_of(t)), len(words_of(t))) for label, t in license_scan.TEMPLATES]
    seen = set()
    for i, text, *_ in corpus():
        words = words_of(text or "")
        places = [(k, label) for phrase, label in license_scan.PHRASES for k in range(len(words))
                  if words[k:k + len(phrase.split())] == phrase.split()]
        # Every run of words up to a quarter longer than the template.
        shares = {(label, len(t & block) / len(t)) for label, t, size in templates for k in range(len(words))
                  if t & set(license_scan.NAMES) <= (block := set(words[k:k + size * 5 // 4]))}
        labels = {label for _, label in places} | {label for label, share in shares if share >= 0.8}
        best = max((share for _, share in shares if share >= 0.8), default=0.0)
        seen |= labels
        r = got[i]
        assert (r["n_words"], r["n_base"]) == (len(words), len(places))
        assert (r["first_word"], r["last_word"]) == (
            (min(places)[0], max(places)[0]) if places else (None, None))
        assert r["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert r["labels"] == ",".join(sorted(labels))
        assert r["score"] == pytest.approx(1.0 if places else best)
    assert {"cc-by", "cc-by-nc", "gpl", "mit", "reserved"} <= seen


def test_wrapped_notices(spark):
    """The usual line breaks of licence files, after other text of any length."""
    notices = {
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy\n"
               "of this software and associated documentation files (the \"Software\"), to deal",
        "bsd": "# Redistribution and use in source and binary forms, with or without\n"
               "# modification, are permitted provided that the following conditions are met:"}
    rows = [(f"{prose(k, k)}\n{text}\n{prose(k + 1, 70)}", label) for k in range(1, 50, 4) for label, text in notices.items()]
    got = by_id(license_scan.scan_licenses(frame(spark, [(k, text) for k, (text, _) in enumerate(rows)])))
    assert [got[k]["labels"] for k in range(len(rows))] == [label for _, label in rows]


def test_notices_get_no_other_licence(spark):
    own = {"Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc", "Licensed under CC BY-SA 4.0": "cc-by,cc-by-sa",
           "Licensed under CC BY 4.0": "cc-by", "Released under the Apache License": "", "Released under the MIT License": "mit",
           **{text: {"gpl": "gpl", "cc-by-nc": "cc-by,cc-by-nc", "cc-by-sa": "cc-by,cc-by-sa"}.get(label, label)
              for label, text in license_scan.TEMPLATES}}
    got = by_id(license_scan.scan_licenses(frame(spark, list(enumerate(own)))))
    assert {text: got[k]["labels"] for k, text in enumerate(own)} == own


def test_sentences_that_only_use_the_words_of_a_notice(spark):
    texts = ["Students at MIT worked under the new director and the driving license office was closed.",
             "The GNU project is a public effort; this office is free to write software for it, and you can, under the general terms "
             "of a contract, ask for a program or modify one that others redistribute, if only the license fee is paid.",
             "The new version of the Apache helicopter was licensed in 2004, and 0 of the 2 pilots under review had a license.",
             "In the nc region 4 shops and 0 banks, licensed by the state, were seen under a bridge near cc road."]
    got = by_id(license_scan.scan_licenses(frame(spark, list(enumerate(texts)))))
    assert {r["labels"] for r in got.values()} == {""}


def test_quality_counts(docs):
    got = by_id(quality_rules.judge_quality(docs))
    failed = 0
    for i, text, *_ in corpus():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = defaultdict(list)
        for k in range(len(words) - 7):
            windows[tuple(words[k:k + 8])].append(k)
        repeated = {p for at in windows.values() if len(at) > 1 for k in at for p in range(k, k + 8)}
        lines = [x for x in (text or "").split("\n") if x.strip(WHITE)]
        r = got[i]
        assert [r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == [
            len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(repeated)]
        assert r["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r["base_failed"] and r["kept"])
        failed += r["base_failed"]
    assert failed


def test_fences_follow_the_group(spark):
    """In a source where marks are usual they are no fault; elsewhere they are."""
    marked = lambda k: " ".join(w + "#" for w in prose(k, 40).split())
    rows = [(k, marked(k), "en", "code") for k in range(150)]
    rows += [(k, marked(k) if k == 200 else prose(k, 40), "en", "news") for k in range(150, 350)]
    got = by_id(quality_rules.judge_quality(frame(spark, rows)))
    assert {i for i, r in got.items() if not r["kept"]} == {200}


def test_digest_of_left_text(docs):
    left = line_dedup.drop_repeated_lines(docs).withColumn("sha", F.sha2(F.encode("text", "UTF-8"), 256))
    for r in left.collect():
        assert r["sha"] == hashlib.sha256(r["text"].encode()).hexdigest()
