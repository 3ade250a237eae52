"""Batches of texts as flat numpy arrays: bytes, words, word hashes and shingles.

A word is a run of ASCII letters, digits and non-ASCII characters; A-Z count
as a-z. All functions work on whole Arrow arrays, never on single texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_FOLD = np.zeros(256, np.uint8)
_FOLD[0x30:0x3A] = np.arange(0x30, 0x3A)
_FOLD[0x61:0x7B] = np.arange(0x61, 0x7B)
_FOLD[0x41:0x5B] = np.arange(0x61, 0x7B)
_FOLD[0x80:] = np.arange(0x80, 0x100)

_BYTE_VALUE = np.random.default_rng(20).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and the n + 1 bounds between them; a null text is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``most_bytes`` of text, at least one row each.

    The flat arrays made from a slice then stay small, whatever the batch holds.
    """
    _, bounds = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most_bytes, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def _power(kind: str, base: np.uint64, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        more = np.full(max(n, 1 << 21), base, np.uint64)
        more[0] = 1
        _powers[kind] = np.multiply.accumulate(more)
    return _powers[kind][:n]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word in order, and the n + 1 bounds of each text's words."""
    raw, bounds = text_bytes(texts)
    folded = _FOLD[raw]
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = folded != 0
    first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(raw))]
    first[edges] |= inside[1:-1][edges]
    last[edges - 1] |= inside[1:-1][edges - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[folded] * _power("up", _STEP, len(raw)), out=sums[1:])
    hashes = (sums[end] - sums[start]) * _power("down", _STEP_INVERSE, len(raw) + 1)[start]
    return mix(hashes), np.searchsorted(start, bounds).astype(np.int64)


def shingles(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, the index of their first word, and each text's bounds.

    A text with fewer words has one shingle made of all of them; one without words has none.
    """
    n = len(hashes)
    counts = np.diff(bounds)
    end = np.repeat(bounds[1:], counts)
    at = np.arange(n)
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    whole = hashes.copy()
    for j in range(1, width):
        whole = whole * _STEP + np.where(at + j < end, padded[j:n + j], np.uint64(0))
    keep = (at + width <= end) | (at == np.repeat(bounds[:-1], counts))
    per_text = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    return mix(whole[keep]), at[keep], np.concatenate([[0], np.cumsum(per_text)])
