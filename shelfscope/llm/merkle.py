"""A Merkle manifest of a dataset: one root digest for all documents, and a short proof for each.

The documents of a source are the leaves of a tree in which every three
neighbours become one digest; the roots of the sources form one more tree. The
manifest stores records that lead from a digest to what lies below it, several
levels at a time. A proof is found by going down from the root: the digits of a
leaf's rank choose the child at each level, and the children not chosen are what
the proof needs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.llm.storage import stored

#: Neighbouring nodes that become one digest.
FANOUT = 3
#: Levels of the tree in one stored record, and the nodes at its lower end.
LEVELS = 5
WIDTH = FANOUT**LEVELS
#: The columns that a leaf covers.
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_NO_PATH = "array<struct<before: array<string>, after: array<string>>>"


@dataclass
class Manifest:
    """The stored tree: leaves with their rank, records for each step down, and the tree over the sources."""

    leaves: DataFrame
    records: list[DataFrame]
    sources: DataFrame
    source_records: list[DataFrame]


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of some values, each with its length in bytes before it; a null is not an empty text."""
    texts = [value.cast("string") for value in values]
    sized = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*sized), 256)


def _ranked(nodes: DataFrame, name: str) -> DataFrame:
    """Number the nodes of each tree by key, and count them.

    Sorted ranges of rows are counted and running sums over the ranges give each
    row its rank, so a tree may hold any part of all nodes. Rows that are equal
    throughout may take each other's place.
    """
    order = ["tree", "key", "digest", "row"]
    rows = stored(nodes.withColumn("row", F.monotonically_increasing_id()), name)
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("row")
    placed = stored(placed.withColumn("place", F.monotonically_increasing_id()), f"{name}_sorted")
    placed = placed.withColumn("range", F.shiftright("place", 33))
    ranges = placed.groupBy("tree", "range").agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select(
        "tree",
        "range",
        (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("offset"),
        F.sum("rows").over(tree).alias("size"),
    )
    return placed.join(starts, ["tree", "range"]).withColumn("rank", F.col("place") + F.col("offset")).drop("range", "place", "offset")


def _levels(lowest: list[str], size: int) -> list[list[str]]:
    """The nodes above some neighbours, up to ``LEVELS`` levels, in a level of ``size`` nodes."""
    levels = [lowest]
    while size > 1 and len(levels) <= LEVELS:
        below, size = levels[-1], -(-size // FANOUT)
        levels.append([sha256("".join(below[i : i + FANOUT]).encode()).hexdigest() for i in range(0, len(below), FANOUT)])
    return levels


def _with_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        levels = [_levels(lowest, size) for lowest, size in zip(*(batch[name].to_pylist() for name in ("lowest", "size")))]
        made = [pa.array([found[-1][0] for found in levels], pa.string()), pa.array(levels, pa.list_(pa.list_(pa.string())))]
        above = pa.array([-(-size // WIDTH) for size in batch["size"].to_pylist()], pa.int64())
        yield pa.RecordBatch.from_arrays([batch["tree"], batch["rank"], above, *made], ["tree", "rank", "size", "digest", "levels"])


def _records(nodes: DataFrame, name: str) -> list[DataFrame]:
    """Build the trees from the leaves up, ``LEVELS`` levels in a step, until each has one node.

    A record holds a node's digest and the levels below it, the lowest first.
    The longest tree's size is all that the calling process reads.
    """
    built: list[DataFrame] = []
    size = nodes.agg(F.max("size")).first()[0] or 0
    while not built or size > 1:
        above = F.floor(F.col("rank") / WIDTH).alias("above")
        groups = nodes.select("tree", "size", above, F.struct("rank", "digest").alias("node")).groupBy("tree", "size", "above")
        lowest = F.array_sort(F.collect_list("node")).getField("digest").alias("lowest")
        groups = groups.agg(lowest).select("tree", F.col("above").alias("rank"), "size", "lowest")
        nodes = stored(groups.mapInArrow(_with_levels, "tree string, rank long, size long, digest string, levels array<array<string>>"), name)
        built.append(nodes)
        size = -(-size // WIDTH)
    return built


def build_manifest(docs: DataFrame, columns: Sequence[str] = LEAF_COLUMNS, keep: Sequence[Column] = ()) -> Manifest:
    """Store the manifest of some documents: per source in the order of doc_id, the sources by name.

    Null ids come first, as does the null source; rows that share an id are ordered by their digest.
    ``leaves`` has the columns tree, rank, size, digest and kept, a struct of doc_id and the columns ``keep``.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    digest = leaf_digest(*(F.col(column) for column in columns))
    kept = F.struct("doc_id", *keep)
    leaves = _ranked(docs.select(tree.alias("tree"), F.col("doc_id").alias("key"), digest.alias("digest"), kept.alias("kept")), "leaves")
    records = _records(leaves, "manifest_records")
    roots = records[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest", F.struct("tree").alias("kept"))
    sources = _ranked(roots, "sources")
    return Manifest(leaves, records, sources, _records(sources, "manifest_source_records"))


def _descend(nodes: DataFrame, requests: DataFrame, records: list[DataFrame]) -> DataFrame:
    """Go from the roots in ``nodes`` down to the requested leaves, collecting the children not chosen.

    Requests that share a node take the way to it together, so the upper levels
    are read once for each node and not once for each leaf.
    """
    wanted = []
    picked = F.struct((F.col("rank") % WIDTH).cast("int").alias("at"), "kept")
    for _ in records:
        requests = requests.groupBy("tree", F.floor(F.col("rank") / WIDTH).alias("above")).agg(F.collect_list(picked).alias("picks"))
        requests = requests.withColumnRenamed("above", "rank")
        wanted.append(requests)
        picked = F.struct((F.col("rank") % WIDTH).cast("int").alias("at"))
    for step, below in zip(reversed(wanted), reversed(records)):
        found = below.select("digest", "levels").dropDuplicates(["digest"])
        nodes = nodes.join(step, ["tree", "rank"]).join(found, "digest").select("*", F.inline("picks")).drop("picks", "digest")
        nodes = nodes.withColumns(
            {
                "rank": F.col("rank") * WIDTH + F.col("at"),
                "digest": F.element_at(F.element_at("levels", 1), F.col("at") + 1),
                "path": F.concat(_not_chosen(F.col("levels"), F.col("at")), "path"),
            }
        ).drop("levels", "at")
    return nodes


def _not_chosen(levels: Column, at: Column) -> Column:
    """The neighbours before and after the way from a node at the lowest level up to the only one at the highest."""

    def beside(level: Column, height: Column) -> Column:
        place = F.floor(at / F.pow(F.lit(FANOUT), height)).cast("int")
        digit = place % FANOUT
        run = F.slice(level, place - digit + 1, FANOUT)
        return F.struct(F.slice(run, F.lit(1), digit).alias("before"), F.slice(run, digit + 2, FANOUT).alias("after"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), beside)


def prove(manifest: Manifest, requests: DataFrame | None = None) -> DataFrame:
    """The proof of every requested leaf; ``requests`` are rows of the manifest's leaves, all of them by default.

    Returns the leaf's kept columns, leaf, subroot (the root of its source),
    root and path: for each level from the leaf up, the digests before and after it.
    """
    top = manifest.source_records[-1].select(
        "tree", "rank", "digest", F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"), F.array().cast(_NO_PATH).alias("path")
    )
    sources = _descend(top, manifest.sources, manifest.source_records)
    sources = sources.select("kept.tree", F.lit(0).cast("long").alias("rank"), "digest", F.col("digest").alias("subroot"), "root", "path")
    leaves = _descend(sources, manifest.leaves if requests is None else requests, manifest.records)
    return leaves.select("kept.*", F.col("digest").alias("leaf"), "subroot", "root", "path")


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(
        path,
        leaf,
        lambda node, level: F.sha2(F.concat(F.array_join(level["before"], ""), node, F.array_join(level["after"], "")), 256),
    )


def verify_delivery(docs: DataFrame, delivered: str = "delivered_text") -> DataFrame:
    """Check delivered texts against the manifest of the original documents.

    ``docs`` has the original columns and, in ``delivered``, each text as it
    arrived. Returns doc_id, leaf, subroot, root, proof_sha256 (of the proof's
    digests, from the leaf up and left to right), folded_root (what the delivered text leads to)
    and verified, one row per row of ``docs``. Nulls are values of their own,
    different from empty texts; other columns are not read.
    """
    arrived = leaf_digest(*(F.col(delivered if column == "text" else column) for column in LEAF_COLUMNS))
    proofs = prove(build_manifest(docs, keep=[arrived.alias("arrived")]))
    others = F.flatten(F.transform("path", lambda level: F.concat(level["before"], level["after"])))
    checked = proofs.withColumns({"proof_sha256": F.sha2(F.array_join(others, ""), 256), "folded_root": fold(F.col("arrived"), F.col("path"))})
    return checked.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
