"""Score texts with a class-based bigram model learned from the corpus itself.

The chance of a token is that of its class after the class before it, times
that of the token within its class. Tokens are the words that white space
separates, A-Z lower-cased, and one end after each text.

Classes are found by exchange: each of the commonest words moves to the class
that raises the likelihood of the corpus most, over and over. The counts this
needs come from the whole corpus; their number is bounded by the number of
these words. The other frequent words then take one such step each, by the
classes they follow. Words too rare to say much about their neighbours share
classes by form. Their own counts, which grow with the corpus, never leave
Spark: each text's rare words are joined with them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.llm.words import slices
from wayfare.session import fresh_dir, stored

#: Words that texts are coded with, and the commonest of them that exchange classes; both sent to the tasks.
FREQUENT, CORE = 50_000, 1_023
#: Classes of frequent words; class 0 holds the end of a text only.
CLASSES = 64
FORMS = 6
EXCHANGES = 10
#: Distinct words that a task counts before it passes them on.
COUNTED = 500_000
END = 0


def tokens(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def form(word: bytes) -> int:
    """The form class of a rare word: with digits, after a mark, outside ASCII, very long, short, or any other."""
    if not word.isalpha():
        if any(0x30 <= c < 0x3A for c in word):
            return 0
        return 2 if not word.isascii() else 1
    return 3 if len(word) > 20 else 4 if len(word) < 7 else 5


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(pairs: np.ndarray, classes: int = CLASSES, rounds: int = EXCHANGES) -> np.ndarray:
    """Classes of words from the matrix of how often each follows each; word 0 stays alone in class 0.

    Every word in turn goes where the log-likelihood of the class bigrams is
    highest, until a round moves none.
    """
    n = len(pairs)
    of = np.where(np.arange(n) > 0, 1 + np.arange(n) % (classes - 1), 0)
    member = np.zeros((n, classes))
    member[np.arange(n), of] = 1
    joint = member.T @ pairs @ member
    for _ in range(rounds):
        moved = 0
        for w in range(1, n):
            own, old = pairs[w, w], of[w]
            member[w, old] = 0
            after, before = pairs[w] @ member, pairs[:, w] @ member
            joint[old] -= after
            joint[:, old] -= before
            joint[old, old] -= own
            gain = (_xlogx(joint + after) - _xlogx(joint)).sum(1) + (_xlogx(joint.T + before) - _xlogx(joint.T)).sum(1)
            inside = np.diag(joint)
            gain += (_xlogx(inside + after + before + own) - _xlogx(inside + after) - _xlogx(inside + before) + _xlogx(inside))
            for side, added in ((joint.sum(1), after.sum() + own), (joint.sum(0), before.sum() + own)):
                gain -= _xlogx(side + added) - _xlogx(side)
            gain[0] = -np.inf
            new = int(np.argmax(gain)) if gain.max() > gain[old] + 1e-6 else old
            moved += new != old
            of[w] = new
            member[w, new] = 1
            joint[new] += after
            joint[:, new] += before
            joint[new, new] += own
        if not moved:
            break
    return of


@dataclass(frozen=True)
class ClassModel:
    """A learned model. Codes are 0 for the end, then the frequent words, then one code for each form."""

    codes: dict[bytes, int]
    uses: np.ndarray
    class_of: np.ndarray
    #: log10 chances: of a class after another, and of a frequent word in its class (0 for forms).
    log_next: np.ndarray
    log_word: np.ndarray
    #: By form: uses and number of its rare words.
    form_uses: np.ndarray
    form_words: np.ndarray
    #: What every rare word's uses are lowered by, in favour of unseen words of its form.
    discount: float
    total: int
    distinct: int


def count_words(docs: DataFrame) -> DataFrame:
    """Uses of every word of the corpus: word, form and uses."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def flush():
            rows = [pa.array(found.keys(), pa.binary()).cast(pa.string()), pa.array(map(form, found), pa.int32()),
                    pa.array(found.values(), pa.int64())]
            return pa.RecordBatch.from_arrays(rows, ["word", "form", "uses"])

        for batch in batches:
            for text in batch.column("text").to_pylist():
                found.update(tokens(text))
                if len(found) > COUNTED:
                    yield flush()
                    found.clear()
        yield flush()
    return (docs.select("text").mapInArrow(count, "word string, form int, uses long")
            .groupBy("word", "form").agg(F.sum("uses").alias("uses")))


def code_texts(docs: DataFrame, codes: dict[bytes, int]) -> DataFrame:
    """Every text as two-byte codes, with the rare words it holds and how often."""
    shared = docs.sparkSession.sparkContext.broadcast(codes)
    rare_word = pa.struct([("word", pa.string()), ("form", pa.int32()), ("n", pa.int64())])

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        first_form = len(known) + 1
        for batch in batches:
            for part in slices(batch, "text"):
                coded, rare = [], []
                for text in part.column("text").to_pylist():
                    words = tokens(text)
                    row = np.fromiter((known.get(w, 0) for w in words), np.uint16, len(words))
                    others = np.flatnonzero(row == 0)
                    unknown = [words[k] for k in others]
                    row[others] = [first_form + form(w) for w in unknown]
                    coded.append(row.tobytes())
                    rare.append([{"word": w.decode(), "form": form(w), "n": n} for w, n in Counter(unknown).items()])
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("row_key", "doc_id", "held_out")), pa.array(coded, pa.binary()),
                     pa.array(rare, pa.list_(rare_word))], ["row_key", "doc_id", "held_out", "codes", "rare"])

    path = fresh_dir(docs.sparkSession, "coded-texts")
    coded = docs.select(F.monotonically_increasing_id().alias("row_key"), "doc_id", "held_out", "text").mapInArrow(
        code, "row_key long, doc_id long, held_out boolean, codes binary, rare array<struct<word:string,form:int,n:long>>")
    coded.write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(coded.schema).parquet(path)


def _sequence(codes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all texts in a row with an end before the first and after each, and the place of each text's end."""
    rows = [np.frombuffer(c, np.uint16) for c in codes.to_pylist()]
    end = np.zeros(1, np.uint16)
    flat = np.concatenate([end, *(x for row in rows for x in (row, end))]).astype(np.int64)
    return flat, np.cumsum([len(r) + 1 for r in rows], dtype=np.int64)


def count_pairs(coded: DataFrame, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """How often each group of codes follows each in the texts, as a matrix.

    ``first`` and ``second`` give the group of every code, -1 for none. The
    matrix, and what a task holds, has one cell for each two groups.
    """
    shape = int(first.max()) + 1, int(second.max()) + 1
    shared = coded.sparkSession.sparkContext.broadcast((first, second))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a_of, b_of = shared.value
        total = np.zeros(shape[0] * shape[1], np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                flat, _ = _sequence(batch.column("codes").slice(at, 1000))
                a, b = a_of[flat[:-1]], b_of[flat[1:]]
                cells, uses = np.unique((a * shape[1] + b)[(a >= 0) & (b >= 0)], return_counts=True)
                total[cells] += uses
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["cell", "uses"])

    table = coded.select("codes").mapInArrow(count, "cell long, uses long").groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    out = np.zeros(shape[0] * shape[1], np.int64)
    out[table.column("cell").to_numpy()] = table.column("uses").to_numpy()
    return out.reshape(shape)


def classify(coded: DataFrame, frequent: int, core: int, classes: int) -> np.ndarray:
    """The class of every code: by exchange for the core, by the classes they follow for other frequent words, else by form."""
    n = 1 + frequent + FORMS
    code = np.arange(n)
    in_core = np.where(code <= min(core, frequent), code, -1)
    pairs = count_pairs(coded, in_core, in_core).astype(float)
    of_core = exchange(pairs, classes)
    class_of = np.concatenate([of_core, np.ones(frequent + 1 - len(of_core), np.int64), classes + np.arange(FORMS)])
    if frequent + 1 > len(of_core):
        others = np.where((code >= len(of_core)) & (code <= frequent), code - len(of_core), -1)
        follows = count_pairs(coded, np.where(in_core >= 0, class_of, -1), others).astype(float)
        member = np.eye(classes)[of_core]
        joint = member.T @ pairs @ member + 0.1
        # Chance of each class after each, against its chance anywhere: what a word's own uses add to the likelihood.
        lift = np.log(joint * joint.sum() / joint.sum(1, keepdims=True) / joint.sum(0))
        fit = follows.T @ lift[:len(follows)]
        fit[:, END] = -np.inf
        class_of[len(of_core):frequent + 1][:len(fit)] = np.argmax(fit, 1)
    return class_of


def learn(words: DataFrame, coded: DataFrame, codes: dict[bytes, int], uses: np.ndarray,
          core: int = CORE, classes: int = CLASSES) -> ClassModel:
    """Classes and chances from the word counts and coded texts of the corpus; ``uses`` is by code, forms left out."""
    class_of = classify(coded, len(codes), core, classes)
    k = classes + FORMS
    after = np.zeros((k, k))
    found = count_pairs(coded, class_of, class_of)
    after[:found.shape[0], :found.shape[1]] = found
    anywhere = (after.sum(0) + 1) / (after.sum() + k)
    log_next = np.log10((after + anywhere) / (after.sum(1, keepdims=True) + 1))
    in_class = np.bincount(class_of[:len(uses)], uses, k)
    log_word = np.zeros(len(class_of))
    log_word[:len(uses)] = np.log10(np.maximum(uses, 1) / np.maximum(in_class[class_of[:len(uses)]], 1))
    rows = words.groupBy("form").agg(
        F.sum("uses").alias("uses"), F.count("*").alias("words"), F.count_if(F.col("uses") == 1).alias("once"),
        F.count_if(F.col("uses") == 2).alias("twice")).collect()
    form_uses, form_words = np.zeros(FORMS), np.zeros(FORMS)
    for r in rows:
        form_uses[r["form"]], form_words[r["form"]] = r["uses"], r["words"]
    for word, n in zip(codes, uses[1:].tolist()):
        form_uses[form(word)] -= n
        form_words[form(word)] -= 1
    once, twice = sum(r["once"] for r in rows), sum(r["twice"] for r in rows)
    return ClassModel(codes, uses, class_of, log_next, log_word, form_uses, form_words,
                      (once + 1) / (once + 2 * twice + 2),
                      int(uses[END] + sum(r["uses"] for r in rows)), int((uses[END] > 0) + sum(r["words"] for r in rows)))


def score_coded(coded: DataFrame, words: DataFrame, model: ClassModel) -> DataFrame:
    """Scores of coded texts under the model and under single-word counts."""
    spark = coded.sparkSession
    space = model.total + model.distinct + 1
    shared = spark.sparkContext.broadcast((model.class_of, model.log_next, model.log_word, model.uses))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        class_of, log_next, log_word, uses = shared.value
        known = np.zeros(len(class_of), np.int64)
        known[:len(uses)] = uses > 0
        base = np.zeros(len(class_of))
        base[:len(uses)] = np.log10((uses + 1) / space)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                flat, ends = _sequence(part.column("codes"))
                kind, flat = class_of[flat], flat[1:]
                starts = np.append(0, ends)[:-1]
                sums = [np.add.reduceat(x, starts) for x in (known[flat], base[flat], log_next[kind[:-1], kind[1:]] + log_word[flat])]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("row_key", "doc_id", "held_out")), pa.array(ends - starts), *map(pa.array, sums)],
                    ["row_key", "doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    scored = coded.drop("rare").mapInArrow(
        score, "row_key long, doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    by_form = lambda values: F.get(F.lit(values.tolist()), F.col("form"))
    uses, d = F.coalesce("uses", F.lit(0)), model.discount
    rest = by_form(d * np.maximum(model.form_words, 1))
    in_form = F.when(by_form(model.form_uses) > 0, F.log10(
        F.when(uses > 0, uses - d).otherwise(rest) / by_form(np.maximum(model.form_uses, 1)))).otherwise(0.0)
    rare = (coded.select("row_key", F.inline("rare")).join(words, ["word", "form"], "left").groupBy("row_key").agg(
        F.sum(F.when(uses > 0, F.col("n")).otherwise(0)).alias("more_known"),
        F.sum(F.col("n") * F.log10((uses + 1) / F.lit(float(space)))).alias("more_base"),
        F.sum(F.col("n") * in_form).alias("more_score")))
    plus = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))).alias(a)
    return scored.join(rare, "row_key", "left").select(
        "doc_id", "held_out", "n_tokens", plus("n_known", "more_known"), F.lit(model.total).cast("long").alias("train_tokens"),
        plus("base_score", "more_base"), plus("score", "more_score"))


def score_texts(docs: DataFrame, held_out: Column, frequent: int = FREQUENT, core: int = CORE,
                classes: int = CLASSES) -> DataFrame:
    """Learn from the documents that are not ``held_out`` and score all whole texts.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (log10 chance by add-one counts of single tokens)
    and score (log10 chance under the class model). A null or empty text is
    its end alone. A document for which ``held_out`` is null, as one without
    an id may be, is learned from. Repeated ids keep a row each.
    """
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = docs.where(~F.col("held_out"))
    words = stored(count_words(training), "word-counts")
    top = words.orderBy(F.desc("uses"), "word").limit(frequent).collect()
    codes = {r["word"].encode(): k for k, r in enumerate(top, 1)}
    coded = code_texts(docs, codes)
    learned = coded.where(~F.col("held_out"))
    uses = np.array([learned.count(), *(r["uses"] for r in top)], np.int64)
    return score_coded(coded, words, learn(words, learned, codes, uses, core, classes))
