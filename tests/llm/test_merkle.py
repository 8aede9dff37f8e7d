"""The manifest against a tree built in plain Python. All documents are made up for the tests."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from shelfscope.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, rank string, delivered_text string"


def _hash(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row: tuple, text: str | None) -> str:
    return _hash(*("-" if value is None else f"{len(str(value).encode())}:{value}" for value in (*row[:4], text)))


def _tree(nodes: list[str]) -> tuple[str, list[list[tuple]]]:
    """The root of some nodes, and for each node what stands before and after it at every level."""
    paths, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 3)
        for i in runs:
            for at, leaves in enumerate(under[i : i + 3]):
                for leaf in leaves:
                    paths[leaf].append((nodes[i : i + at], nodes[i + at + 1 : i + 3]))
        under = [sum(under[i : i + 3], []) for i in runs]
        nodes = [_hash(*nodes[i : i + 3]) for i in runs]
    return nodes[0], paths


def _fold(leaf: str, path: list[tuple]) -> str:
    for before, after in path:
        leaf = _hash(*before, leaf, *after)
    return leaf


def test_proofs_equal_those_of_a_plain_tree(spark):
    """One source needs more than one record on the way down."""
    sources = ["big"] * (merkle.WIDTH + 20) + [None, "", "one", "é", "z", "z", "Z"]
    rows = [(i * 7 % 1009, source, None if i % 4 else "en", i, None if i % 9 == 0 else f"a\nb{i}") for i, source in enumerate(sources)]
    delivered = [text and (text if row[0] % 2 else text.replace("\n", "")) for row in rows for text in [row[4]]]
    docs = spark.createDataFrame([(*row, "clash", text) for row, text in zip(rows, delivered)], SCHEMA).repartition(4)
    found = {row.doc_id: row for row in merkle.verify_delivery(docs).collect()}
    groups = defaultdict(list)
    for row, text in zip(rows, delivered):
        groups[row[1]].append((row[0], row, text))
    order = sorted(groups, key=lambda source: (source is not None, (source or "").encode()))
    trees = {source: _tree([_leaf(row, row[4]) for _, row, _ in sorted(groups[source])]) for source in order}
    root, tops = _tree([trees[source][0] for source in order])
    assert len(found) == len(rows)
    for source, top in zip(order, tops):
        for (doc_id, row, text), own in zip(sorted(groups[source]), trees[source][1]):
            path, got = own + top, found[doc_id]
            folded = _fold(_leaf(row, text), path)
            proof = _hash(*(node for before, after in path for node in (*before, *after)))
            assert tuple(got) == (doc_id, _leaf(row, row[4]), trees[source][0], root, proof, folded, text == row[4])


def test_repeated_rows_and_missing_ids_are_leaves_of_their_own(spark):
    rows = [(None, "s", "en", 1, "same", "x", "same")] * 700 + [(1, "s", "en", 1, "same", "x", "same")] * 2
    found = merkle.verify_delivery(spark.createDataFrame(rows, SCHEMA))
    assert found.groupBy("verified").count().collect() == [(True, 702)]
    assert merkle.verify_delivery(spark.createDataFrame([], SCHEMA)).count() == 0


def test_only_the_requested_leaves_are_proved(spark):
    docs = spark.range(600).selectExpr("id AS doc_id", "concat('s', id % 3) AS source", "'en' AS lang", "1 AS n_chars", "'t' AS text")
    manifest = merkle.build_manifest(docs)
    proofs = merkle.prove(manifest, manifest.leaves.where(F.col("kept.doc_id").isin(5, 599)))
    checked = proofs.select("doc_id", (merkle.fold(F.col("leaf"), F.col("path")) == F.col("root")).alias("whole")).collect()
    assert sorted(map(tuple, checked)) == [(5, True), (599, True)]
