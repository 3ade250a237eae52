"""Token alignment against encoding every made-up text whole and comparing all pairs of tokens."""

import hashlib
import os
import random
from collections import Counter
from types import SimpleNamespace

import pyarrow as pa

from tests.llm.rows import frame, odd_rows, prose
from wayfare.llm import queries, token_alignment


def tokens(texts):
    """Ids and byte spans of both tokenizers for whole texts; none where the bytes change."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    alphabet = token_alignment.byte_alphabet()
    for text in texts:
        if not text:
            yield [], []
            continue
        a = first.encode(" " + text, add_special_tokens=False)
        a = [(i, bytes(alphabet[c] for c in t)) for i, t in zip(a.ids, a.tokens)]
        b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
              else second.id_to_piece(i).replace("▁", " ").encode()) for i in second.encode(text)]
        same = b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + text).encode()
        yield (a, b) if same else ([], [])


def expected(rows):
    pairs, out = [], []
    for a, b in tokens(text for _, text, *_ in rows):
        spans = []
        for side in (a, b):
            at, found = 0, []
            for i, part in side:
                found.append((i, at, at + len(part)))
                at += len(part)
            spans.append(found)
        linked = [(x, y) for x, s, e in spans[0] for y, t, f in spans[1] if s < f and t < e]
        ends = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups, start = [], 0
        for end in ends:
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in spans))
            start = end
        pairs.append(linked)
        out.append((len(a), len(b), len(groups), groups))
    uses = Counter(p for linked in pairs for p in linked)
    best = {}
    for (_, y), n in uses.items():
        best[y] = max(best.get(y, 0), n)
    return [(row[0], *counts, len(linked), sum(uses[p] == best[p[1]] for p in linked), sum(uses[p] for p in linked),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
            for row, (*counts, groups), linked in zip(rows, out, pairs)]


def noisy(seed):
    """Random characters of all kinds, so that words meet marks, controls and wide spaces."""
    draw = random.Random(seed)
    return "".join(draw.choices(["a", "The", " ", " ", "'s", "12", "\x1f", "\x85", " ", "　", "\n", "\t", "é", "漢", "!", "...",
                                 "<s>", "\U0001f600", "\x00", "ing", "<0x0A>", "<|endoftext|>"], k=draw.randint(1, 40)))


def columns(df):
    return sorted(map(tuple, df.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                                       "groups_sha256").collect()), key=str)


def test_alignment_of_whole_texts(spark, tmp_path):
    rows = [(i, t) for i, t, *_ in odd_rows() if len(t or "") < 9000] + [(100 + k, noisy(k)) for k in range(400)]
    rows += [(600 + k, prose(k % 30, 40).capitalize() + ".") for k in range(60)] + [(700, "a▁b plain")]
    frame(spark, rows).repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    assert columns(queries.tokenizer_alignment(spark, str(tmp_path))) == sorted(expected(rows), key=str)


def test_more_passes_give_the_same(spark):
    docs = frame(spark, [(k, prose(k % 7, 50) + noisy(k)) for k in range(50)])
    once = sorted(map(tuple, token_alignment.align_tokens(docs).collect()))
    assert sorted(map(tuple, token_alignment.align_tokens(docs, pairs_a_pass=300).collect())) == once
    assert token_alignment.align_tokens(frame(spark, [])).count() == 0


def test_a_task_that_forgets_words_counts_the_same(monkeypatch):
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as f:
        models = SimpleNamespace(value=(
            "test", token_alignment.ranked_vocabulary(os.path.join(folder, "byte_bpe_50k.json")), f.read()))
    batches = [pa.RecordBatch.from_pydict({"text": [prose(k % 5, 30) + noisy(k)]}) for k in range(20)]

    def totals():
        found = Counter()
        for batch in token_alignment._count_step(models)(iter(batches)):
            found.update({(r["a"], r["b"]): r["uses"] for r in batch.to_pylist()})
        return found
    want = totals()
    monkeypatch.setattr(token_alignment, "KNOWN_WORDS", 40)
    assert totals() == want and len(want) > 100
