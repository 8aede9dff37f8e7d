"""Remove long byte strings that occur more than once, by sorting sampled suffixes.

A suffix starts at a position that its next bytes choose: the one with the
smallest hash among all that a window can hold. Such suffixes are dealt into
buckets by sampled splitters on their leading bytes, sorted there and compared
with their neighbours (see ``repeats``).
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from shelfscope.llm.repeats import covered, repeated_windows

WINDOW_BYTES = 400
#: Bytes that choose a suffix, as a part of the window.
LEADING_SHARE = 0.65
#: Windows of a text that are looked at together.
SLICE = 1 << 20

_STEP = 0x9E3779B97F4A7C15
_SPREAD = np.random.default_rng(1).integers(0, 2**63, 256, np.int64).astype(np.uint64)


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """The powers of an odd number and of its inverse, modulo 2**64."""
    bases = (_STEP, pow(_STEP, -1, 1 << 64))
    up, down = (np.cumprod(np.r_[np.uint64(1), np.full(2 * SLICE, base, np.uint64)]) for base in bases)
    return up, down


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values, in time independent of the width."""
    padding = np.full(-len(values) % width, np.iinfo(values.dtype).max, values.dtype)
    rows = np.r_[values, padding].reshape(-1, width)
    left = np.minimum.accumulate(rows, axis=1).ravel()
    right = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(right[:n], left[width - 1 : width - 1 + n])


def _anchors(data: bytes, window: int, leading: int) -> np.ndarray:
    """For every window the start of the suffix that stands for it."""
    up, down = _powers()
    sums = np.r_[np.uint64(0), np.cumsum(_SPREAD[np.frombuffer(data, np.uint8)] * up[: len(data)], dtype=np.uint64)]
    hashes = (sums[leading:] - sums[:-leading]) * down[: len(data) - leading + 1]
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    low = np.uint64(22)
    ranked = (hashes >> low << low) | np.arange(len(hashes), dtype=np.uint64)
    return (sliding_minimum(ranked, window - leading + 1) & np.uint64((1 << 22) - 1)).astype(np.int64)


def suffix_runs(text: str, window: int) -> tuple[np.ndarray, ...]:
    """The runs of windows that share a suffix: key, extent, first and last window.

    A key starts with the suffix's first three bytes, so keys sort by leading bytes.
    """
    data, leading = text.encode(), max(1, int(window * LEADING_SHARE))
    keys, extents, firsts, lasts = [], [], [], []
    for start in range(0, max(len(data) - window + 1, 0), SLICE):
        part = data[start : start + SLICE + window - 1]
        anchor = _anchors(part, window, leading)
        begins = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
        ends = np.r_[begins[1:], len(anchor)] - 1
        for at, first, last in zip(anchor[begins].tolist(), begins.tolist(), ends.tolist()):
            suffix = part[at : at + leading]
            keys.append(int.from_bytes(suffix[:3].ljust(3, b"\0"), "big") << 40 | xxhash.xxh64_intdigest(suffix) >> 24)
            extents.append(xxhash.xxh64_intdigest(part[first : last + window], at - first))
        firsts.append(begins + start)
        lasts.append(ends + start)
    none = np.zeros(0, np.int64)
    return np.array(keys, np.uint64), np.array(extents, np.uint64), np.concatenate([none, *firsts]), np.concatenate([none, *lasts])


def window_keys(text: str, firsts: list[int], lasts: list[int], window: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the start of every window from each first to each last."""
    data = text.encode()
    starts = [start for first, last in zip(firsts, lasts) for start in range(first, last + 1)]
    keys = [xxhash.xxh64_intdigest(data[start : start + window]) for start in starts]
    return np.array(keys, np.uint64), np.array(starts, np.int64)


def cut_repeated_bytes(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """What is left of every document without the byte strings that occur more than once.

    Each byte covered by ``window`` bytes that also start anywhere else, in the
    same document or in another one, is removed; all copies go. Returns doc_id,
    n_bytes, n_removed, n_spans (removed stretches), and kept (binary, as a cut
    may fall inside a character), one row per row of ``docs``. Null and short
    texts stay whole. Rows that share an id count as one document; those
    without an id stay whole.
    """
    return _cut(docs, window, lambda kept: kept, "kept binary")


def repeated_bytes_digest(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """As ``cut_repeated_bytes``, with the SHA-256 of the kept bytes as kept_sha256 in place of the bytes."""
    return _cut(docs, window, lambda kept: hashlib.sha256(kept).hexdigest(), "kept_sha256 string")


def _cut(docs: DataFrame, window: int, result: Callable, field: str) -> DataFrame:
    spans = repeated_windows(
        docs,
        lambda text: suffix_runs(text, window),
        lambda text, firsts, lasts: window_keys(text, firsts, lasts, window),
        earlier_only=False,
    )
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", field.split()[0]]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rows = []
            for text, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                data = (text or "").encode()
                gone = covered(found, window, len(data))
                stretches = int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes() if stretches else data
                rows.append((len(data), int(gone.sum()), stretches, result(kept)))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows))], names=names)

    whole = docs.select("doc_id", "text").join(spans, "doc_id", "left").select("doc_id", "text", "spans")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return whole.mapInArrow(cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, {field}")
