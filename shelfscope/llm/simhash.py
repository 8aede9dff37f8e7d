"""Group near-identical documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.components import connected_components
from shelfscope.llm.storage import stored
from shelfscope.llm.texts import per_text, unused_name

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text, as a signed integer.

    Shingles are runs of words with ASCII letters in lower case; repeated ones
    count each time. A text with fewer words is one shingle, one without words
    has fingerprint zero.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    starts = [0, *ends[:-shingle_words]] if len(words) >= shingle_words else [0]
    spans = zip(starts, ends[shingle_words - 1 :] or ends[-1:])
    hashes = np.array([xxhash.xxh64_intdigest(line[start : end - 1], SEED) for start, end in spans], ">u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def near_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Edges (a, b) that connect all distinct ``fingerprint`` values within ``max_bits`` of each other.

    Two fingerprints that differ in at most ``max_bits`` bits differ in at most
    half as many in one of their two halves. Each fingerprint is entered under
    every value near each half, within half of that again, so that such a pair
    always meets under a common value. There the complete distance decides. Of
    the pairs that meet, only enough are returned to connect the same
    fingerprints, never all pairs of a group. Exact copies are one fingerprint,
    so the entries under one value are as many as there are different
    fingerprints close together, however often each occurs.
    """
    radius = -(-(max_bits // 2) // 2)
    flips = [sum(1 << bit for bit in bits) for n in range(radius + 1) for bits in combinations(range(32), n)]
    near = F.array(*(F.lit(flip) for flip in flips))
    halves = F.array(
        F.struct(F.lit(0).alias("half"), F.shiftrightunsigned("fingerprint", 32).alias("value")),
        F.struct(F.lit(1).alias("half"), F.col("fingerprint").bitwiseAND(0xFFFFFFFF).alias("value")),
    )
    entries = (
        fingerprints.select("fingerprint", F.explode(halves).alias("part"))
        .select("fingerprint", "part.*", F.explode(near).alias("flip"))
        .select("fingerprint", F.col("value").bitwiseXOR(F.col("flip")).alias("value"), "half")
        .select("fingerprint", (F.col("value") * 2 + F.col("half")).alias("value"))
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [(batch.column(0).to_numpy(), batch.column(1).to_numpy()) for batch in batches]
        if not columns:
            return
        prints, values = map(np.concatenate, zip(*columns))
        order = np.argsort(values, kind="stable")
        prints, values = prints[order], values[order]
        bounds = np.flatnonzero(np.r_[True, values[1:] != values[:-1], True])
        edges: set[tuple[int, int]] = set()
        for i in np.flatnonzero(np.diff(bounds) > 1):
            edges.update(_spanning_links(prints[bounds[i] : bounds[i + 1]], max_bits))
        a, b = zip(*edges) if edges else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return entries.repartition("value").mapInArrow(link, "a long, b long").distinct()


def _spanning_links(prints: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links within ``max_bits`` that connect the same fingerprints as all such links."""
    rest = prints
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            here = reached.pop()
            close = np.bitwise_count((rest ^ here).view(np.uint64)) <= max_bits
            for other in rest[close]:
                yield int(here), int(other)
            reached.extend(rest[close])
            rest = rest[~close]


def near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The SimHash of every document and its group of near copies.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest
    doc_id that can be reached over fingerprints differing in at most
    ``max_bits`` bits, one row per row of ``docs``. Null and empty texts have
    fingerprint zero and are linked like any other. Rows with a null doc_id get
    a group, but do not name one unless all its ids are null.
    """

    prints = stored(_fingerprints(docs, "fingerprint", ["doc_id"], shingle_words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    groups = _groups(distinct, max_bits).select("fingerprint", F.col("first").alias("component_id"))
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def _fingerprints(docs: DataFrame, name: str, keep: Sequence[str], shingle_words: int) -> DataFrame:
    def build() -> Callable[[list[str]], Iterator[tuple]]:
        return lambda texts: ((fingerprint(text, shingle_words),) for text in texts)

    return per_text(docs, build, f"`{name}` long", keep)


def _groups(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Each distinct fingerprint with the smallest ``first`` of its group."""
    distinct = stored(distinct, "distinct_fingerprints")
    roots = connected_components(near_links(distinct, max_bits))
    rooted = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("first").alias("first"))
    return rooted.drop("first").join(named, "root").select("fingerprint", "first")


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group of near copies, with all its columns: that with the smallest id.

    Of rows that share this id one stays, and a row without an id stays only if its group has no ids. The
    documents are numbered and written with their fingerprints first, which tells all rows apart.
    """
    row = unused_name(docs.columns, "row")
    mark = unused_name([*docs.columns, row], "fingerprint")
    numbered = _fingerprints(docs.withColumn(row, F.monotonically_increasing_id()), mark, [*docs.columns, row], shingle_words)
    numbered = stored(numbered, "fingerprinted_documents")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", F.col(row).alias("row"))).alias("first")
    groups = _groups(numbered.groupBy(F.col(mark).alias("fingerprint")).agg(first), max_bits)
    chosen = groups.select(F.col("first.row").alias(row)).distinct()
    return numbered.join(chosen, row, "left_semi").select(docs.columns)
