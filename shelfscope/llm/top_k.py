"""Exact nearest vectors by inner product, pruned dimension block by dimension block.

Vectors are packed into blocks in vertical layout: one row of numbers for each
dimension. For a query, the products of a few dimensions are added up for all
candidates at once; those that cannot reach the best scores any more, however
well their remaining dimensions fit, are dropped before the next dimensions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 1024
#: Dimensions that are added up between two prunings.
DIMENSIONS = 16
#: Vectors in a packed block of queries, and in one of candidates.
QUERY_BLOCK, CANDIDATE_BLOCK = 256, 8192

_BLOCK = "width int, ids binary, numbers binary"


def _packed(vectors: DataFrame, rows: int) -> DataFrame:
    """Blocks of at most ``rows`` vectors of one length, with whole numbers, dimension by dimension."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array(batch.column(1).value_lengths().to_pylist(), np.int64)
            for width in np.unique(lengths):
                group = batch.filter(pa.array(lengths == width))
                ids, first = np.unique(group.column(0).to_numpy(), return_index=True)
                numbers = group.column(1).flatten().to_numpy().astype(np.float64).reshape(-1, width)[first]
                numbers = np.floor(SCALE * numbers).astype(np.int64)
                for start in range(0, len(ids), rows):
                    part = slice(start, start + rows)
                    packed = [[ids[part].tobytes()], [np.ascontiguousarray(numbers[part].T).tobytes()]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([width], pa.int32()), *map(pa.array, packed)], names=["width", "ids", "numbers"]
                    )

    return vectors.mapInArrow(pack, _BLOCK)


def best_scores(query: np.ndarray, candidates: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Position and score of every candidate that may be among the ``k`` best, all ties included.

    ``candidates`` has a row for each dimension. What the dimensions still to
    come can add is at most the product of the lengths of both remainders.
    """
    width, count = candidates.shape
    alive, score = np.arange(count), np.zeros(count, np.int64)
    squares = np.square(candidates.astype(np.float64))
    rest = squares.sum(axis=0)
    least = None
    for start in range(0, width, DIMENSIONS):
        block = slice(start, start + DIMENSIONS)
        score += query[block] @ candidates[block, alive]
        rest = np.maximum(rest - squares[block, alive].sum(axis=0), 0)
        if count <= k:
            continue
        if least is None:
            leaders = np.argpartition(-score, k - 1)[:k]
            least = (query @ candidates[:, leaders]).min()
        reach = np.sqrt(np.square(query[start + DIMENSIONS :].astype(np.float64)).sum() * rest)
        near = score + reach * (1 + 1e-9) + 1 >= least
        alive, score, rest = alive[near], score[near], rest[near]
    return alive, score


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` highest inner products of every query with all other vectors.

    ``vectors`` has vec_id and embedding, whose numbers x count as floor(1024 x).
    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller
    vec_id, and a query with fewer partners returns them all. Rows whose id or
    vector is null, and vectors that are empty or hold null or non-finite
    numbers, take no part; vectors of different lengths are not compared; rows that share an id
    count as one.

    Queries and candidates meet block by block: the query blocks are copied to
    every group of candidate blocks, and each pair of blocks is one small task.
    """
    number = F.col("embedding").cast("array<double>")
    finite = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
    usable = usable.select(F.col("vec_id").cast("long"), number.alias("embedding"))
    groups = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    queries = _packed(usable.where(is_query), QUERY_BLOCK).select(
        "width", F.col("ids").alias("query_ids"), F.col("numbers").alias("queries"),
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"),
    )
    candidates = _packed(usable, CANDIDATE_BLOCK).withColumn("group", F.pmod(F.xxhash64("ids"), F.lit(groups)).cast("int"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, query_ids, queries, ids, numbers in zip(*(column.to_pylist() for column in batch.columns)):
                query_ids, ids = np.frombuffer(query_ids, np.int64), np.frombuffer(ids, np.int64)
                queries, numbers = (np.frombuffer(x, np.int64).reshape(width, -1) for x in (queries, numbers))
                found = []
                for query_id, query in zip(query_ids, queries.T):
                    at, score = best_scores(query, numbers, k + 1)
                    at, score = at[ids[at] != query_id], score[ids[at] != query_id]
                    best = np.lexsort((ids[at], -score))[:k]
                    found.append((np.full(len(best), query_id), ids[at][best], score[best]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(column)) for column in zip(*found)], names=["query_id", "vec_id", "score"]
                )

    pairs = candidates.join(queries, ["group", "width"]).select("width", "query_ids", "queries", "ids", "numbers")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        pairs.mapInArrow(search, "query_id long, vec_id long, score long")
        .distinct()
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
