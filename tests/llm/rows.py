"""Small document tables for the tests. All texts are made up."""

import random

from pyspark.sql import types as T

SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("n_chars", T.LongType())])


def frame(spark, rows):
    """Documents from (doc_id, text) or (doc_id, text, lang, source)."""
    full = [(*r, "en", "web")[:4] if len(r) == 2 else r for r in rows]
    return spark.createDataFrame([(*r, len(r[1] or "")) for r in full], SCHEMA)


def prose(seed, words):
    """Random words, so that two seeds share next to nothing."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmnoprstuvw", k=draw.randint(2, 9))) for _ in range(words))


#: Texts that a job has to survive: none, empty, white space, marks, wide characters, long ones.
ODD = [None, "", " ", "\n", "\n\n\n", "a", "A b\tc\x0bd", "é ß 漢字  x", "...", "x\n x \nX\n", "İK K",
       "word " * 3000, "\U0001f600 \U0001f600", "tab\tand\r\nline", "<|endoftext|> a", "  two  spaces  "]


def odd_rows():
    rows = [(k, t, ["en", None][k % 2], ["a", None, "b"][k % 3]) for k, t in enumerate(ODD)]
    return rows + rows[:4] + [(None, "no id", "en", "a"), (None, None, None, None)]
