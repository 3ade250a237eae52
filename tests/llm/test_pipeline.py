"""Stages of the corpus pipeline on small made-up tables."""

from collections import Counter

import corpus_pipeline
from tests.llm.rows import frame, prose


def test_one_row_of_every_class_is_kept(spark):
    """Rows without an id stay if their text is new, and copies go even where they share an id."""
    a, b, c, d = (prose(k, 60) for k in range(4))
    rows = [(None, a), (1, b), (1, b), (2, b), (None, b), (3, c), (3, d), (None, c), (4, None), (None, None), (None, None)]
    docs = frame(spark, rows).repartition(3)
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert got.columns == docs.columns
    assert Counter((r["doc_id"], r["text"]) for r in got.collect()) == Counter(
        [(None, a), (1, b), (3, c), (3, d), (4, None), (None, None), (None, None)])


def test_leaks_go_by_their_text(spark, tmp_path):
    """A leak goes whatever its id, and a clean row that shares the id stays."""
    item, clean = prose(90, 40), prose(91, 60)
    spark.createDataFrame([("i1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    leak = f"{prose(92, 20)} {item}"
    docs = frame(spark, [(None, leak), (1, leak), (1, clean), (None, clean), (2, None)])
    got = corpus_pipeline.drop_leaks(spark, docs, str(tmp_path))
    assert got.columns == docs.columns
    assert Counter((r["doc_id"], r["text"]) for r in got.collect()) == Counter([(1, clean), (None, clean), (2, None)])
