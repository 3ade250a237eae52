"""Token ids of a corpus in a compact binary file format.

Ids are replaced by their frequency rank in the corpus, so the most common
ones need a single byte. Each rank takes one to four bytes; how many is held
in separate control bytes, two bits an id, four ids a byte. A document's row
has doc_id, n_tokens, control and data; ``vocabulary`` beside the documents
holds the rank of every id. The rows lie in Parquet files, a folder for each
range of ids in ascending order, so writing survives lost executors and any
store that Spark reaches can hold them.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.llm.words import slices, text_bytes
from wayfare.session import fresh_dir, stored

END_ID = 0
TOKENIZER = "byte_bpe_50k.json"
CODED = "doc_id long, n_tokens long, control binary, data binary"

#: White space outside ASCII: texts with any of it are encoded whole.
WIDE_SPACE = r"[\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

#: For each control byte the lengths of its four values.
LENGTHS = 1 + (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3)

_OTHER, _SPACE, _PLAIN, _MARK = range(4)
_KIND = np.full(256, _OTHER, np.uint8)
_KIND[0x21:0x7F] = _MARK
_KIND[[i for i in range(128) if chr(i).isalnum()]] = _PLAIN
_KIND[ord("'")] = _OTHER
_KIND[[*range(0x09, 0x0E), 0x20]] = _SPACE


def _flat_ids(tokenizer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row and the number of ids of each."""
    ids, counts = [], []
    for at in range(0, len(texts), 20_000):
        found = [e.ids for e in tokenizer.encode_batch_fast(texts[at:at + 20_000], add_special_tokens=False)]
        counts += map(len, found)
        ids.append(np.fromiter((i for x in found for i in x), np.uint32))
    return np.concatenate([np.zeros(0, np.uint32), *ids]), np.array(counts, np.int64)


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of every run, one run after the other."""
    before = np.cumsum(counts) - counts
    return np.arange(int(counts.sum())) + np.repeat(starts - before, counts)


def _pieces(texts: pa.Array, added: list[str]) -> tuple[pa.Array, np.ndarray]:
    """Cut texts where a new token starts in any case; also the number of pieces of each.

    That is at a lone white space character between two visible ones, after a
    lone line break, and where punctuation follows an ASCII letter or digit.
    The pieces' ids in a row are then the text's ids. Texts with wide white
    space or with one of the ``added`` tokens stay whole.
    """
    raw, bounds = text_bytes(texts)
    kind = _KIND[raw]
    solid = kind != _SPACE
    cut = np.zeros(len(raw) + 1, bool)
    lone = ~solid[1:-1] & solid[:-2] & solid[2:]
    cut[1:-2] = lone
    cut[2:-1] |= lone & (raw[1:-1] != 0x20)
    cut[1:-1] |= (kind[1:] == _MARK) & (kind[:-1] == _PLAIN)
    filled = texts.fill_null("")
    whole = pc.match_substring_regex(filled, WIDE_SPACE)
    for token in added:
        whole = pc.or_(whole, pc.match_substring(filled, token))
    for k in np.flatnonzero(whole.to_numpy(zero_copy_only=False)):
        cut[bounds[k]:bounds[k + 1]] = False
    cut[bounds[:-1][np.diff(bounds) > 0]] = True
    cut[len(raw)] = False
    starts = np.flatnonzero(cut)
    offsets = np.append(starts, len(raw)).astype(np.int32)
    pieces = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(raw)))
    return pieces, np.diff(np.searchsorted(starts, bounds))


def encode_texts(tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row and the number of ids of each; equal pieces are encoded once."""
    pieces, per_text = _pieces(texts, [t.content for t in tokenizer.get_added_tokens_decoder().values()])
    coded = pieces.dictionary_encode()
    ids, counts = _flat_ids(tokenizer, coded.dictionary.to_pylist())
    which = coded.indices.to_numpy()
    starts = np.cumsum(counts) - counts
    lengths = counts[which]
    flat = ids[spread(starts[which], lengths)]
    return flat, np.add.reduceat(np.append(lengths, 0), np.cumsum(per_text) - per_text) * (per_text > 0)


def with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to every document."""
    out = np.full(len(ids) + len(counts), end_id, np.uint32)
    out[spread(np.cumsum(counts + 1) - counts - 1, counts)] = ids
    return out, counts + 1


def _binary(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Cut ``data`` into one binary value for each of ``sizes`` (in bytes)."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def pack(values: np.ndarray, counts: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Control bytes and data bytes of every document; ``values`` holds all documents' values in a row."""
    code = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    controls = (counts + 3) // 4
    padded = np.zeros(int(controls.sum()) * 4, np.uint8)
    padded[spread((np.cumsum(controls) - controls) * 4, counts)] = code
    control = (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    parts = values.astype("<u4").view(np.uint8).reshape(-1, 4)
    data = parts[np.arange(4) <= code[:, None]]
    before = np.concatenate([[0], np.cumsum(code.astype(np.int64) + 1)])
    ends = np.cumsum(counts)
    return _binary(control, controls), _binary(data, before[ends] - before[ends - counts])


def unpack(control: pa.Array, data: pa.Array, counts: np.ndarray) -> np.ndarray:
    """All documents' values in a row, from what ``pack`` made."""
    flat = lambda x: np.frombuffer(b"".join(x.to_pylist()), np.uint8)
    controls = (counts + 3) // 4
    lengths = LENGTHS[flat(control)].reshape(-1)[spread((np.cumsum(controls) - controls) * 4, counts)]
    raw = np.append(flat(data), np.zeros(4, np.uint8))
    starts = np.cumsum(lengths) - lengths
    out = raw[starts].astype(np.uint32)
    for k in (1, 2, 3):
        more = np.flatnonzero(lengths > k)
        out[more] |= raw[starts[more] + k].astype(np.uint32) << np.uint32(8 * k)
    return out


def _encode_step(tokenizer_json: Broadcast, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_str(tokenizer_json.value)
        for batch in batches:
            for part in slices(batch, "text", 16 << 20):
                ids, counts = with_end(*encode_texts(tokenizer, part.column("text")), end_id)
                kind = np.uint16 if tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(counts),
                     _binary(ids.astype(kind).view(np.uint8), counts * kind().itemsize)],
                    ["doc_id", "n_tokens", "ids"])
    return encode


def _id_counts(batches: Iterator[pa.RecordBatch], kind: str) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for ids in batch.column(0):
            found = np.bincount(np.frombuffer(ids.as_buffer(), kind))
            if len(found) > len(total):
                total = np.concatenate([total, np.zeros(len(found) - len(total), np.int64)])
            total[:len(found)] += found
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "uses"])


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str | None = None, end_id: int = END_ID) -> None:
    """Encode every whole text and write the files at ``path``, in ascending order of doc_id.

    ``tokenizer_path`` is a file of the tokenizers library, by default
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names. A null or
    empty text is ``end_id`` alone. Documents without an id come first; equal
    ids are neighbours in no fixed order. An empty table leaves empty files.
    """
    spark = docs.sparkSession
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as f:
        tokenizer_json = f.read()
    model = json.loads(tokenizer_json)
    wide = max([*model["model"]["vocab"].values(), *[t["id"] for t in model["added_tokens"]], end_id]) >= 1 << 16
    kind = "<u4" if wide else "<u2"
    encoded = stored(docs.select("doc_id", "text").mapInArrow(
        _encode_step(spark.sparkContext.broadcast(tokenizer_json), end_id),
        "doc_id long, n_tokens long, ids binary"), "token-ids")
    uses = (encoded.select("ids").mapInArrow(lambda b: _id_counts(b, kind), "id long, uses long")
            .groupBy("id").agg(F.sum("uses").alias("uses")))
    # One row for each id of the vocabulary at most.
    order = [r["id"] for r in sorted(uses.collect(), key=lambda r: (-r["uses"], r["id"]))]
    spark.createDataFrame([(k, i) for k, i in enumerate(order)], "rank long, id long").coalesce(1).write.parquet(
        f"{path}/vocabulary")
    ranks = np.zeros(max(order, default=0) + 1, np.uint32)
    ranks[order] = np.arange(len(order), dtype=np.uint32)
    shared = spark.sparkContext.broadcast(ranks)

    def recode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                counts = part.column("n_tokens").to_numpy()
                ids = np.frombuffer(b"".join(part.column("ids").to_pylist()), kind)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("n_tokens"), *pack(shared.value[ids], counts)],
                    ["doc_id", "n_tokens", "control", "data"])

    ordered = encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(recode, CODED)
    ordered.withColumn("range", F.spark_partition_id()).write.partitionBy("range").parquet(f"{path}/documents")


def read_tokens(spark, path: str) -> DataFrame:
    """Return the rows of the files: range, doc_id, n_tokens, control and data."""
    return spark.read.schema(f"{CODED}, range int").parquet(f"{path}/documents")


def decoder(spark, path: str):
    """Return a function that gives all token ids of an Arrow batch of rows, one document after the other."""
    rows = spark.read.schema("rank long, id long").parquet(f"{path}/vocabulary").orderBy("rank").collect()
    ids = spark.sparkContext.broadcast(np.array([r["id"] for r in rows], np.uint32))
    return lambda batch: ids.value[
        unpack(batch.column("control"), batch.column("data"), batch.column("n_tokens").to_numpy())]


def token_digests(spark, path: str) -> DataFrame:
    """Read the files back: doc_id, start, n_tokens and ids_crc32 of every document.

    ``start`` is the number of ids before the document; the ranges' sums are
    added up first, so numbering needs no pass over the whole corpus in one task.
    """
    decode = decoder(spark, path)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ends = np.cumsum(part.column("n_tokens").to_numpy()) * 4
                raw = memoryview(decode(part).astype("<u4").tobytes())
                sums = [zlib.crc32(raw[a:b]) for a, b in zip([0, *ends[:-1]], ends)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("range"), part.column("doc_id"), part.column("n_tokens"), pa.array(sums, pa.int64())],
                    ["range", "doc_id", "n_tokens", "ids_crc32"])

    read = stored(read_tokens(spark, path).mapInArrow(
        digest, "range int, doc_id long, n_tokens long, ids_crc32 long"), "token-digests")
    before = read.groupBy("range").agg(F.sum("n_tokens").alias("ids")).selectExpr(
        "range", "sum(ids) over (order by range) - ids as before")
    start = "before + sum(n_tokens) over (partition by range order by doc_id, ids_crc32 rows unbounded preceding)"
    return read.join(before, "range").selectExpr("doc_id", f"{start} - n_tokens as start", "n_tokens", "ids_crc32")


def encode_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Write the tokens of ``docs`` to a fresh folder of the shared work root and return what reading it gives."""
    path = fresh_dir(docs.sparkSession, "tokens")
    write_tokens(docs, path, tokenizer_path)
    return token_digests(docs.sparkSession, path)
