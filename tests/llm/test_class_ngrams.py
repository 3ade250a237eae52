"""The class-based model on small made-up corpora."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import frame, odd_rows, prose
from wayfare.llm import class_ngrams, queries


def sentences(seed, n):
    """Made-up sentences in which word kinds follow each other in a fixed order."""
    draw = random.Random(seed)
    kinds = [[f"{k}{i}" for i in "abcdefghijklmnop"] for k in ("the", "red", "dog", "eats")]
    return " ".join(draw.choice(kinds[k % 4]) for k in range(n))


def test_single_word_scores_and_counts(spark, tmp_path):
    rows = [(i, t) for i, t, *_ in odd_rows() if i is not None and i >= 0]
    rows = [(k, t) for k, (_, t) in enumerate(rows)] + [(100 + k, prose(k % 9, 50)) for k in range(40)] + [(None, "one A a")]
    frame(spark, rows).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(map(tuple, queries.language_model_scores(spark, str(tmp_path)).collect()), key=str)
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    split = [(i, (t or "").encode().lower().split() + [None]) for i, t in rows]
    uses = Counter(w for i, words in split if not held(i) for w in words)
    total = sum(uses.values())
    want = sorted([(i, held(i), len(words), sum(uses[w] > 0 for w in words), total,
                    sum(np.log10((uses[w] + 1) / (total + len(uses) + 1)) for w in words)) for i, words in split], key=str)
    assert [r[:5] for r in got] == [r[:5] for r in want]
    assert [r[5] for r in got] == pytest.approx([r[5] for r in want])
    assert all(np.isfinite(r[6]) and r[6] < 0 for r in got)


def parts(spark, rows, frequent, core, classes):
    docs = frame(spark, rows).withColumn("held_out", F.lit(False))
    words = class_ngrams.count_words(docs).cache()
    top = words.orderBy(F.desc("uses"), "word").limit(frequent).collect()
    codes = {r["word"].encode(): k for k, r in enumerate(top, 1)}
    coded = class_ngrams.code_texts(docs, codes)
    uses = np.array([len(rows), *(r["uses"] for r in top)])
    return coded, words, class_ngrams.learn(words, coded, codes, uses, core, classes)


def test_chances_add_up_and_scores_follow_the_model(spark):
    rows = [(k, sentences(k, 60) + f" rare{k} x{k}. {'y' * (k % 9 + 1)}") for k in range(30)]
    coded, words, m = parts(spark, rows, 50, 20, 6)
    counts = {r["word"].encode(): r["uses"] for r in words.collect()}

    def log_word(w):
        if w is None or w in m.codes:
            return m.log_word[m.codes.get(w, 0)]
        f = class_ngrams.form(w)
        left = counts[w] - m.discount if w in counts else m.discount * m.form_words[f]
        return np.log10(left / m.form_uses[f]) if m.form_uses[f] else 0.0

    kind = lambda w: m.class_of[m.codes.get(w, 0) if w is None or w in m.codes else len(m.codes) + 1 + class_ngrams.form(w)]
    unseen = [b"zz9", b"z.z", "é".encode(), b"z" * 30, b"zz", b"zzzzzzzz"]
    assert [class_ngrams.form(w) for w in unseen] == list(range(6))
    for before in range(6 + class_ngrams.FORMS):
        assert sum(10 ** (m.log_next[before, kind(w)] + log_word(w)) for w in [None, *counts, *unseen]) == pytest.approx(1)
    got = {r["doc_id"]: r["score"] for r in class_ngrams.score_coded(coded, words, m).collect()}
    for i, text in rows:
        line = [None, *text.encode().lower().split(), None]
        assert got[i] == pytest.approx(sum(m.log_next[kind(a), kind(b)] + log_word(b) for a, b in zip(line, line[1:])))


def test_exchange_finds_word_kinds_and_helps_held_out_texts(spark):
    rows = [(k, sentences(k, 80)) for k in range(120)]
    got = class_ngrams.score_texts(frame(spark, rows), F.col("doc_id") % 4 == 0, classes=8).where("held_out").agg(
        F.sum("base_score"), F.sum("score")).first()
    # Knowing the kind that comes next saves two bits a word.
    assert got[1] - got[0] > 0.8 * 30 * 80 * np.log10(4)
    alone = class_ngrams.score_texts(frame(spark, rows), F.col("doc_id") % 4 == 0, frequent=40, core=30, classes=8)
    assert alone.where("held_out").agg(F.sum("score")).first()[0] > got[0]


def test_empty_tables(spark):
    assert class_ngrams.score_texts(frame(spark, []), F.lit(False)).count() == 0
    only = class_ngrams.score_texts(frame(spark, [(1, "a b"), (2, None)]), F.lit(True)).orderBy("doc_id").collect()
    assert [(r["n_tokens"], r["n_known"], r["train_tokens"], r["base_score"]) for r in only] == [(3, 0, 0, 0), (1, 0, 0, 0)]
