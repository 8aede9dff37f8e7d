"""Find every window of a fixed length that occurs more than once in a corpus.

A window is a number of consecutive bytes or words of one document. Sending
every window through a shuffle would multiply the corpus, so neighbouring
windows travel together: all windows that share an anchor, a piece of text
chosen by content alone, form a run. Equal windows have equal anchors, so

- runs with the same text repeat each other in all their windows;
- a run whose anchor occurs nowhere else repeats nothing;
- only runs that share an anchor but differ are compared window by window,
  one run for each different text.

Both comparisons sort rows that were dealt into buckets by splitters. Of equal
runs in one batch of documents only the earliest is compared further. A key
that fills more than one bucket is dealt over all of them and settled across
their bounds by aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.storage import stored

#: key, extent (the run's whole text, hashed), first and last window of each run of a text.
Runs = Callable[[str], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
#: The keys of the windows from each first to each last.
Windows = Callable[[str, list[int], list[int]], tuple[np.ndarray, np.ndarray]]

#: Documents whose keys are sampled for the splitters.
SAMPLE_DOCS = 2000

#: Runs to compare in one bucket; runs of a key that was dealt over several; later copies found before dealing.
PLAIN, HOT, KNOWN = 0, 1, 2

_COLUMNS = ("key", "extent", "doc_id", "first", "last")
_DEALT = "bucket int, kind int, " + ", ".join(f"{name} binary" for name in (*_COLUMNS, "copied"))
_FOUND = ", ".join(f"{name} long" for name in _COLUMNS) + ", repeated boolean, later boolean, contested boolean, settled boolean"


def repeated_windows(docs: DataFrame, runs: Runs, windows: Windows, earlier_only: bool) -> DataFrame:
    """The repeated windows of every document, as doc_id and spans of (first, last) window.

    With ``earlier_only`` a window counts only if an equal one starts earlier: in
    a document with a smaller id, or before it in the same one. Rows that share
    an id count as one document; those without an id take no part.
    """
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def text_runs(batch: pa.RecordBatch) -> list[tuple]:
        return [runs(text) for text in batch.column(1).to_pylist()]

    share = min(1.0, SAMPLE_DOCS / max(texts.count(), 1))
    found = _settled(texts, text_runs, _splitters(texts.sample(share, seed=5), text_runs, buckets))

    open_runs = found.where("contested AND NOT later").groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    open_texts = texts.join(open_runs, "doc_id")

    def text_windows(batch: pa.RecordBatch) -> list[tuple]:
        made = []
        for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            keys, starts = windows(text, [span["first"] for span in spans], [span["last"] for span in spans])
            made.append((keys, np.zeros(len(keys), np.uint64), starts, starts))
        return made

    even = np.linspace(0, 2.0**64, buckets, endpoint=False).astype(np.uint64)[1:]
    single = _settled(open_texts, text_windows, even)
    wanted = "later" if earlier_only else "repeated"
    spans = found.where(wanted).unionByName(single.where(wanted)).groupBy("doc_id")
    return spans.agg(F.collect_list(F.struct("first", "last")).alias("spans"))


def covered(spans: list[dict] | None, window: int, length: int) -> np.ndarray:
    """Which of ``length`` items lie in the windows of the spans."""
    edges = np.zeros(length + 1, np.int64)
    for span in spans or ():
        edges[min(span["first"], length)] += 1
        edges[min(span["last"] + window, length)] -= 1
    return np.cumsum(edges[:-1]) > 0


def _splitters(texts: DataFrame, make: Callable, buckets: int) -> np.ndarray:
    """Keys that cut a sample of all keys into equal parts; a frequent key appears more than once."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [made[0] for made in make(batch)]
            joined = np.concatenate(found).astype(np.uint64) if found else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array([joined.tobytes()])], names=["keys"])

    rows = texts.mapInArrow(keys, "keys binary").collect()
    sample = np.sort(np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(row.keys, np.uint64) for row in rows)]))
    return sample[np.arange(1, buckets) * len(sample) // buckets] if len(sample) else sample


def _settled(texts: DataFrame, make: Callable, splitters: np.ndarray) -> DataFrame:
    """The runs that share their key with others, and what they have in common."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = make(batch)
            if not sum(len(one[0]) for one in made):
                continue
            key, extent, first, last = (np.concatenate(column) for column in zip(*made))
            doc = np.repeat(batch.column(0).to_numpy(), [len(one[0]) for one in made])
            columns = [column.astype(np.int64) for column in (key.view(np.int64), extent.view(np.int64), doc, first, last)]
            columns, _, new_text, copied = _sorted_runs(columns)
            key, spread = columns[0].view(np.uint64), (columns[1] ^ columns[2]).view(np.uint64)
            low, high = np.searchsorted(splitters, key, "left"), np.searchsorted(splitters, key, "right")
            kind = np.where(new_text, np.where(high - low > 1, HOT, PLAIN), KNOWN)
            among = np.select([kind == HOT, kind == KNOWN], [high - low, len(splitters) + 1], 1).astype(np.uint64)
            bucket = np.where(kind == KNOWN, 0, low) + (spread % among).astype(np.int64)
            order = np.lexsort((kind, bucket))
            bucket, kind = bucket[order], kind[order]
            starts = np.flatnonzero(np.r_[True, (bucket[1:] != bucket[:-1]) | (kind[1:] != kind[:-1])])
            packed = ([part.tobytes() for part in np.split(column[order], starts[1:])] for column in [*columns, copied])
            arrays = [pa.array(bucket[starts], pa.int32()), pa.array(kind[starts], pa.int32()), *map(pa.array, packed)]
            yield pa.RecordBatch.from_arrays(arrays, names=["bucket", "kind", *_COLUMNS, "copied"])

    dealt = texts.mapInArrow(deal, _DEALT).repartitionById(len(splitters) + 1, "bucket").sortWithinPartitions("kind")
    compared = stored(dealt.mapInArrow(_compare_buckets, _FOUND), "compared")
    return compared.where("settled").unionByName(_settle_hot_keys(compared.where("NOT settled"))).drop("settled")


def _sorted_runs(columns: list[np.ndarray], copied: np.ndarray | None = None) -> tuple:
    """Sort runs by key, text and place; return them with what neighbours show.

    The results are the columns without repeated places, where a new key and a
    new text begin, and whether the text of each run is known to occur twice.
    """
    order = np.lexsort((columns[3], columns[2], columns[1], columns[0]))
    columns = [column[order] for column in columns]
    changes = [np.r_[True, column[1:] != column[:-1]] for column in columns[:4]]
    place = np.logical_or.reduce(changes)
    new_key, new_text = changes[0], changes[0] | changes[1]
    of_text = np.cumsum(new_text) - 1
    twice = np.bincount(of_text, place) > 1
    if copied is not None:
        twice |= np.bincount(of_text, copied[order]) > 0
    return [column[place] for column in columns], new_key[place], new_text[place], twice[of_text][place]


def _compare_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the runs of each bucket; those that share their key with no other are left out."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for (_, kind), parts in groupby(rows, key=lambda row: row[:2]):
        *columns, copied = (b"".join(column) for column in list(zip(*parts))[2:])
        columns = [np.frombuffer(column, np.int64) for column in columns]
        copied = np.frombuffer(copied, bool)
        if kind == KNOWN:
            repeated = later = kept = np.ones(len(copied), bool)
            contested = ~kept
        else:
            columns, new_key, new_text, repeated = _sorted_runs(columns, copied)
            of_key = np.cumsum(new_key) - 1
            later, contested = ~new_text, np.bincount(of_key, new_text)[of_key] > 1
            kept = contested | repeated | (kind == HOT)
        flags = (repeated, later, contested, np.full(len(kept), kind != HOT))
        arrays = [pa.array(column[kept]) for column in (*columns, *flags)]
        yield pa.RecordBatch.from_arrays(arrays, names=[*_COLUMNS, "repeated", "later", "contested", "settled"])


def _settle_hot_keys(rows: DataFrame) -> DataFrame:
    """Compare the runs of keys that were dealt over several buckets."""
    places = rows.select(*_COLUMNS)
    texts = rows.groupBy("key", "extent").agg(
        F.min(F.struct("doc_id", "first")).alias("earliest"),
        F.max(F.struct("doc_id", "first")).alias("latest"),
        F.max("repeated").alias("copied"),
    )
    keys = texts.groupBy("key").agg((F.min("extent") != F.max("extent")).alias("contested"))
    return places.join(texts, ["key", "extent"]).join(keys, "key").select(
        *_COLUMNS,
        (F.col("copied") | (F.col("earliest") != F.col("latest"))).alias("repeated"),
        (F.struct("doc_id", "first") != F.col("earliest")).alias("later"),
        "contested",
        F.lit(True).alias("settled"),
    )
