"""Align the tokens that two tokenizers make of the same text.

Both cut a text into tokens; where a token of each ends at the same byte, the
two lists are cut, which gives the smallest groups of tokens that cover the same
bytes. Within a group, tokens whose bytes overlap are linked. How often two ids
are linked in the whole corpus then tells which links are usual ones.

Both tokenizers start a new token at a single space between two visible
characters. Texts are therefore cut there, and each task encodes and aligns a
word it has met before only once. Texts are read twice: to count links, then to
align and score. Nothing is shuffled but the counts of id pairs.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.llm.words import slices
from wayfare.session import stored

FIRST_TOKENIZER = "byte_bpe_50k.json"
SECOND_TOKENIZER = "piece_bpe_32k.model"
#: Most id pairs, with their counts, that a pass over the texts sends to the tasks. More pairs take more passes.
PAIRS_A_PASS = 4_000_000
#: Words and their characters that a task remembers before it starts afresh.
KNOWN_WORDS, KNOWN_CHARS = 400_000, 32_000_000
#: Bytes of text that a task works on at once.
SLICE = 6 << 20

#: How byte-level vocabularies split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
WIDER_SPACE = re.compile(r" \s|\s ")
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes in turn for the characters from 256 up.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def shared_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each byte where a token of both lists ends, in order, how many tokens of either list end up to there."""
    a_index = {end: k for k, end in enumerate(a_ends.tolist(), 1)}
    b_index = {end: k for k, end in enumerate(b_ends.tolist(), 1)}
    common = sorted(a_index.keys() & b_index.keys())
    return np.array([a_index[e] for e in common], np.int64), np.array([b_index[e] for e in common], np.int64)


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of every two tokens whose bytes overlap, and where the overlap ends.

    From one end of any token to the next, exactly one token of either list holds the bytes.
    """
    ends = np.union1d(a_ends, b_ends)
    return np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends), ends


class Models:
    """Both tokenizers, and the bytes and the text of every id."""

    def __init__(self, first: dict[bytes, int], second: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        self.first = Encoding("first", pat_str=SPLIT, mergeable_ranks=first, special_tokens={})
        self.second = SentencePieceProcessor(model_proto=second)
        self.a_bytes = [b""] * (max(first.values()) + 1)
        for token, i in first.items():
            self.a_bytes[i] = token
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in table]) for table in (self.a_bytes, self.b_bytes))
        self.cut_words = not any("▁" in p.lstrip("▁") for p in pieces)
        #: Every id as text, with the mark that follows it inside a group, at its end, and at the end of a word.
        self.a_text, self.b_text = (np.array([[f"{i}{mark}" for mark in marks] for i in range(len(table))], object)
                                    for table, marks in ((self.a_bytes, ",|"), (self.b_bytes, ",;\n")))


_loaded: dict[str, Models] = {}


def load(key: str, first: dict[bytes, int], second: bytes) -> Models:
    """The tokenizers of a job, set up once in each Python worker."""
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = Models(first, second)
    return _loaded[key]


def ranked_vocabulary(path: str) -> dict[bytes, int]:
    """Ids by token bytes of a byte-level BPE file of the tokenizers library, without its special tokens.

    The ids must follow the order of merges, as they do where such a file was
    trained; merging the lowest id first then gives the file's own tokens.
    """
    with open(path, encoding="utf-8") as f:
        model = json.load(f)
    vocabulary, special = model["model"]["vocab"], {t["content"] for t in model["added_tokens"]}
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"{path}: ids do not follow the order of merges")
    alphabet = byte_alphabet()
    return {bytes(alphabet[c] for c in t): i for t, i in vocabulary.items() if t not in special}


class Aligner:
    """The words aligned so far: counts, groups and links by word number.

    A task forgets them when there are many, which bounds its memory.
    """

    def __init__(self, models: Models, with_groups: bool = True):
        self.models, self.with_groups = models, with_groups
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.chars = 0
        self.groups: list[str] = []
        #: For each word: tokens of either kind, groups, links, and whether either tokenizer changes its bytes.
        self.counts = np.zeros((0, 5), np.int64)
        self.links = np.zeros((0, 2), np.int64)

    def full(self) -> bool:
        return len(self.known) > KNOWN_WORDS or self.chars > KNOWN_CHARS

    def words(self, text: str | None) -> list[str]:
        """The parts of a text that are encoded by themselves, each without the space before it."""
        if not text:
            return []
        if not self.models.cut_words:
            return [text]
        if text[0] != " " and text[-1] != " " and not WIDER_SPACE.search(text):
            return text.split(" ")
        parts = SINGLE_SPACE.split(" " + text)
        parts[0] = parts[0][1:]
        return parts

    def _align(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, list[str]]]:
        """Counts, links and groups of words, encoded in a row; a word that a tokenizer changes has none."""
        text = " ".join(words)
        m = self.models
        a, b = m.first.encode_ordinary(" " + text), m.second.encode(text)
        if not (" " + text).encode() == b"".join([m.a_bytes[i] for i in a]) == b"".join([m.b_bytes[i] for i in b]):
            if len(words) == 1:
                yield np.array([[0, 0, 0, 0, 1]]), self.links[:0], [""]
            else:
                yield from self._align(words[:len(words) // 2])
                yield from self._align(words[len(words) // 2:])
            return
        a, b = np.array(a, np.int64), np.array(b, np.int64)
        a_ends, b_ends = np.cumsum(m.a_sizes[a]), np.cumsum(m.b_sizes[b])
        word_ends = np.cumsum([1 + len(w.encode()) for w in words])
        i, j = shared_ends(a_ends, b_ends)
        x, y, ends = overlaps(a_ends, b_ends)
        per_word = [np.diff(np.searchsorted(e, word_ends, "right"), prepend=0) for e in (a_ends, b_ends, a_ends[i - 1], ends)]
        groups = []
        if self.with_groups:
            a_last, b_last = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
            a_last[i - 1] = b_last[j - 1] = 1
            b_last[np.searchsorted(b_ends, word_ends)] = 2
            marked = np.empty(len(a) + len(b), object)
            marked[np.arange(len(a)) + np.repeat(np.append(0, j[:-1]), np.diff(i, prepend=0))] = m.a_text[a, a_last]
            marked[np.arange(len(b)) + np.repeat(i, np.diff(j, prepend=0))] = m.b_text[b, b_last]
            groups = "".join(marked.tolist()).split("\n")[:-1]
        yield np.stack([*per_word, np.zeros(len(words), np.int64)], 1), np.stack([a[x], b[y]], 1), groups

    def learn(self, words: list[str]) -> np.ndarray:
        """Encode and align new words; returns their links.

        Words are encoded many in a row, but for those that begin or end in white space, which could run together.
        """
        alone = [w for w in words if w[0].isspace() or w[-1].isspace() or not self.models.cut_words]
        plain = list(set(words).difference(alone))
        blocks = [plain[k:k + 4000] for k in range(0, len(plain), 4000)] + [[w] for w in alone]
        found = [part for block in blocks for part in self._align(block)]
        for word in (w for block in blocks for w in block):
            self.known[word] = len(self.known)
            self.chars += len(word)
        new = np.concatenate([self.links[:0], *(links for _, links, _ in found)])
        self.counts = np.concatenate([self.counts, *(counts for counts, _, _ in found)])
        self.links = np.concatenate([self.links, new])
        self.groups += [g for _, _, groups in found for g in groups]
        return new

    def read(self, texts: list[str | None]) -> tuple[list[np.ndarray], np.ndarray]:
        """Word numbers of every text, none for a text whose bytes a tokenizer changes; also the links of new words."""
        split = [self.words(t) for t in texts]
        new = self.learn(list(set().union(*split).difference(self.known)))
        numbers = [np.fromiter(map(self.known.__getitem__, words), np.int64, len(words)) for words in split]
        if self.counts[:, 4].any():
            numbers = [n[:0] if self.counts[n, 4].any() else n for n in numbers]
        return numbers, new


def sum_pairs(pairs: np.ndarray, uses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs and the sum of their uses."""
    codes, which = np.unique(pairs[:, 0] << 32 | pairs[:, 1], return_inverse=True)
    total = np.zeros(len(codes), np.int64)
    np.add.at(total, which, uses)
    return codes, total


def _count_step(models):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, uses = Aligner(load(*models.value), with_groups=False), np.zeros(0, np.int64)

        def flush():
            codes, total = sum_pairs(aligner.links, np.repeat(uses, aligner.counts[:, 3]))
            seen = total > 0
            return pa.RecordBatch.from_arrays(
                [pa.array(codes[seen] >> 32), pa.array(codes[seen] & 0xFFFFFFFF), pa.array(total[seen])], ["a", "b", "uses"])

        for batch in batches:
            for part in slices(batch, "text", SLICE):
                if aligner.full():
                    yield flush()
                    aligner.forget()
                    uses = uses[:0]
                numbers, _ = aligner.read(part.column("text").to_pylist())
                found = np.bincount(np.concatenate([uses[:0], *numbers]), minlength=len(aligner.known))
                found[:len(uses)] += uses
                uses = found
        yield flush()
    return count


def _score_step(models, pairs, last: bool):
    """Add the counts of one table of pairs to every text's sums; the last pass returns the alignment too."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(load(*models.value), with_groups=last)
        codes, uses, best = pairs.value
        sums = np.zeros((0, 2), np.int64)
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                if aligner.full():
                    aligner.forget()
                    sums = sums[:0]
                numbers, new = aligner.read(part.column("text").to_pylist())
                code = new[:, 0] << 32 | new[:, 1]
                at = np.minimum(np.searchsorted(codes, code), max(len(codes) - 1, 0))
                hit = codes[at] == code if len(codes) else np.zeros(len(code), bool)
                count = np.where(hit, uses[at], 0) if len(codes) else np.zeros(len(code), np.int64)
                before = np.zeros((len(new) + 1, 2), np.int64)
                np.cumsum(np.stack([hit & (count == best[np.minimum(new[:, 1], len(best) - 1)]), count], 1), 0, out=before[1:])
                ends = np.cumsum(aligner.counts[len(sums):, 3])
                sums = np.concatenate([sums, before[ends] - before[np.append(0, ends)[:-1]]])
                table = np.hstack([aligner.counts[:, :4], sums])
                total = np.array([table[n].sum(0) for n in numbers]).reshape(-1, 6)
                scored = [pa.array(total[:, 4] + part.column("n_best").to_numpy()),
                          pa.array(total[:, 5] + part.column("count_sum").to_numpy())]
                if last:
                    groups = [";".join([aligner.groups[k] for k in n.tolist()]) for n in numbers]
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id"), *[pa.array(total[:, k]) for k in range(4)], *scored, pa.array(groups, pa.string())],
                        ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])
                else:
                    yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("text"), *scored],
                                                     ["doc_id", "text", "n_best", "count_sum"])
    return score


def align_tokens(docs: DataFrame, first_path: str | None = None, second_path: str | None = None,
                 pairs_a_pass: int = PAIRS_A_PASS) -> DataFrame:
    """Token alignment of every whole text, one row for each document.

    ``first_path`` is a byte-level file of the tokenizers library,
    ``second_path`` a model of the sentencepiece library; both default to files
    in the folder that TOKENIZER_DIR names. Texts are encoded with a space
    before them and without special tokens.

    Returns doc_id, n_a and n_b (tokens of either), n_groups, n_links, n_best
    (links at least as common as any other link of their second id), count_sum
    (uses in the corpus, over all links) and groups (``a1,a2|b1;a3|b2``). A
    null or empty text, and one whose bytes a tokenizer changes, has no tokens:
    zeros and empty groups. Null and repeated ids stay as they are.
    """
    spark = docs.sparkSession
    folder = os.environ.get("TOKENIZER_DIR", "")
    first = ranked_vocabulary(first_path or os.path.join(folder, FIRST_TOKENIZER))
    with open(second_path or os.path.join(folder, SECOND_TOKENIZER), "rb") as f:
        models = spark.sparkContext.broadcast((uuid.uuid4().hex, first, f.read()))
    pairs = stored(docs.select("text").mapInArrow(_count_step(models), "a long, b long, uses long")
                   .groupBy("a", "b").agg(F.sum("uses").alias("uses")), "linked-ids")
    passes = max(1, -(-pairs.count() // pairs_a_pass))
    scored = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"))
    for k in range(passes):
        table = pairs.where(F.col("b") % passes == k).toArrow()
        a, b, uses = (table.column(c).to_numpy() for c in ("a", "b", "uses"))
        order = np.argsort(a << 32 | b)
        best = np.zeros(int(b.max(initial=0)) + 1, np.int64)
        np.maximum.at(best, b, uses)
        shared = spark.sparkContext.broadcast(((a << 32 | b)[order], uses[order], best))
        last = k == passes - 1
        scored = scored.mapInArrow(_score_step(models, shared, last),
                                   ALIGNED if last else "doc_id long, text string, n_best long, count_sum long")
        if not last:
            scored = stored(scored, "scored-links")
    return scored
