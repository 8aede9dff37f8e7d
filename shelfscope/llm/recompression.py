"""Remove repeated passages of words, found through the symbols that recompression gives them.

Recompression shortens a sequence of words in rounds. A round first names every
run of one symbol, then every pair of a left and a right symbol, where a hash
of each symbol tells its side. Names are hashes of what they stand for, so all
tasks give the same text the same name without asking each other. Equal
passages therefore get equal symbols inside; only near their ends may the
surroundings show. Windows that share an inner symbol are compared (see
``repeats``), all others differ.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from shelfscope.llm.repeats import covered, repeated_windows

WINDOW_WORDS = 20
ROUNDS = 2

_MIX = np.uint64(0xBF58476D1CE4E5B9)


def _name(first: np.ndarray, second: np.ndarray, kind: int) -> np.ndarray:
    """The name of a run (symbol and length) or of a pair."""
    mixed = (first ^ np.uint64(kind)) * np.uint64(0x9E3779B97F4A7C15) + second
    mixed ^= mixed >> np.uint64(31)
    mixed *= _MIX
    return mixed ^ mixed >> np.uint64(29)


def symbols(names: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The symbols after some rounds: name, first word, and the words that decide on it.

    The last two arrays bound the context: within any text that holds the words
    from low to high, the symbol comes out the same.
    """
    start = np.arange(len(names))
    low, high = start, start + 1
    for _ in range(rounds):
        begins = np.flatnonzero(np.r_[True, names[1:] != names[:-1]])
        length = np.diff(np.r_[begins, len(names)])
        runs = np.where(length > 1, _name(names[begins], length.astype(np.uint64), 1), names[begins])
        names, start, low, high = runs, start[begins], *_contexts(low, high, begins, length)
        right = (names * _MIX >> np.uint64(63)).astype(bool)
        paired = ~right[:-1] & right[1:]
        begins = np.flatnonzero(~np.r_[False, paired])
        length = np.diff(np.r_[begins, len(names)])
        pairs = np.where(length > 1, _name(names[begins], names[begins + length - 1], 2), names[begins])
        names, start, low, high = pairs, start[begins], *_contexts(low, high, begins, length)
    return names, start, low, high


def _contexts(low: np.ndarray, high: np.ndarray, begins: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The contexts of merged symbols: their own and those of their neighbours; none reaches over an end."""
    before, after = begins - 1, begins + length
    open_end = high[-1] + (1 << 40)
    return np.where(before < 0, -1, low[before]), np.where(after >= len(high), open_end, high[np.minimum(after, len(high) - 1)])


def _line(words: list[bytes]) -> tuple[bytes, np.ndarray]:
    """The words joined by spaces, and where each begins, with one more for the end."""
    return b" ".join(words), np.r_[0, np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)]


def symbol_runs(text: str, window: int) -> tuple[np.ndarray, ...]:
    """The runs of windows that share an inner symbol: key, extent, first and last window.

    Each window is represented by the inner symbol with the smallest name; the
    key names the symbol together with the context that decides on it, as a
    short symbol alone would be too frequent. A window without inner symbols, as
    inside a long run of one word, stands for itself.
    """
    words = text.encode().split()
    n = len(words) - window + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    line, offsets = _line(words)
    names, start, low, high = symbols(np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)))
    windows = np.arange(n)
    begin, end = np.searchsorted(low, windows), np.searchsorted(high, windows + window, "right")
    best = np.where(begin < end, begin, -1)
    for step in range(1, int((end - begin).max())):
        other = begin + step
        better = other < end
        better[better] = names[other[better]] < names[best[better]]
        best[better] = other[better]
    changes = np.r_[True, (best[1:] != best[:-1]) | (best[1:] < 0)]
    first = np.flatnonzero(changes)
    last = np.r_[first[1:], n] - 1
    symbol = best[first]
    own = symbol < 0
    places = np.where(own, 0, start[symbol] - first)
    extents = _text_hashes(line, offsets, first, last + window, places)
    keys = _text_hashes(line, offsets, np.where(own, first, low[symbol]), np.where(own, last + window, high[symbol]))
    return keys, extents, first, last


def _text_hashes(
    line: bytes, offsets: np.ndarray, first: np.ndarray, end: np.ndarray, seeds: np.ndarray | None = None
) -> np.ndarray:
    """A hash of the words from each first up to each end."""
    seeds = np.zeros(len(first), np.int64) if seeds is None else seeds
    spans = zip(offsets[first].tolist(), (offsets[end] - 1).tolist(), seeds.tolist())
    return np.fromiter((xxhash.xxh64_intdigest(line[i:j], seed) for i, j, seed in spans), np.uint64, len(first))


def window_keys(text: str, firsts: list[int], lasts: list[int], window: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the start of every window from each first to each last."""
    line, offsets = _line(text.encode().split())
    starts = np.array([start for first, last in zip(firsts, lasts) for start in range(first, last + 1)], np.int64)
    return _text_hashes(line, offsets, starts, starts + window), starts


def cut_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Every document without the passages that have occurred before.

    Each word covered by ``window`` words that also start earlier, in a document
    with a smaller id or before it in the same one, is removed; the first
    occurrence stays. Returns doc_id, n_words, n_removed and kept (the words
    left, joined by single spaces), one row per row of ``docs``. Null and short
    texts lose nothing. Rows that share an id count as one document; those
    without an id lose nothing.
    """
    return _cut(docs, window, bytes.decode, "kept string")


def repeated_passages_digest(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """As ``cut_repeated_passages``, with the SHA-256 of the words left as kept_sha256 in their place."""
    return _cut(docs, window, lambda kept: hashlib.sha256(kept).hexdigest(), "kept_sha256 string")


def _cut(docs: DataFrame, window: int, result: Callable, field: str) -> DataFrame:
    spans = repeated_windows(
        docs,
        lambda text: symbol_runs(text, window),
        lambda text, firsts, lasts: window_keys(text, firsts, lasts, window),
        earlier_only=True,
    )
    names = ["doc_id", "n_words", "n_removed", field.split()[0]]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rows = []
            for text, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                words = (text or "").encode().split()
                gone = covered(found, window, len(words))
                kept = b" ".join(word for word, removed in zip(words, gone.tolist()) if not removed)
                rows.append((len(words), int(gone.sum()), result(kept)))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows))], names=names)

    whole = docs.select("doc_id", "text").join(spans, "doc_id", "left").select("doc_id", "text", "spans")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return whole.mapInArrow(cut, f"doc_id {kind}, n_words long, n_removed long, {field}")
