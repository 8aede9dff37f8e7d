"""All stages of the corpus pipeline in turn, over small tables with odd rows. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import tempfile

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shelfscope.llm import mixing, secret_scan, simhash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
SECRET = "q7Xw9Lk2Vb4Nn8Rt5Yz1Mc3D"


def _text(rng: random.Random, n: int = 60) -> str:
    return " ".join("".join(rng.choice("abcdeéilnorst") for _ in range(rng.randrange(2, 9))) for _ in range(n))


def _tables(spark) -> tuple[str, dict]:
    rng = random.Random(5)
    good = {i: _text(rng) for i in range(80)}
    good[3] += f' api_key = "{SECRET}" at the end'
    rows = [(i, text, "en", None if i % 10 == 0 else f"s{i % 3}", len(text)) for i, text in good.items()]
    junk = [(100 + i, "### $$$ | " * 30, "en", "s1", 300) for i in range(30)]
    copies = [(i, good[7], None, "s1", None) for i in (7, 7, None, None, 90)]
    lone = _text(rng)
    odd = [(200, None, None, None, None), (201, "", "en", "s2", 0), (None, lone, None, "s2", None), (None, lone, None, "s2", None)]
    folder = tempfile.mkdtemp(prefix="corpus-tables-")
    spark.createDataFrame([*rows, *junk, *copies, *odd], SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, 0) for i in range(60)] + [(100 + i, 0, 0) for i in range(20)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, good | {None: lone}


def test_every_good_text_is_encoded_once(spark):
    folder, good = _tables(spark)
    tokens = corpus_pipeline.run(spark, folder).collect()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {row.doc_id: plain.decode(row.ids) for row in tokens}
    assert sorted(texts, key=str) == sorted(good, key=str) and len(tokens) == len(good)
    assert SECRET not in texts[3] and "<SECRET>" in texts[3]
    assert all(texts[i] == text for i, text in good.items() if i != 3)
    assert len({(row.part, row.row) for row in tokens}) == len(tokens)


def test_no_documents_give_no_tokens(spark):
    folder = tempfile.mkdtemp(prefix="corpus-tables-")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_one_row_of_a_group_stays_whatever_the_ids(spark):
    text, other = _text(random.Random(1)), _text(random.Random(2))
    rows = [(1, text), (1, text), (1, text), (None, text), (None, text), (2, text), (1, other), (None, None), (None, "")]
    docs = spark.createDataFrame([(*row, "clash", 5) for row in rows], "doc_id long, text string, fingerprint string, Row int")
    kept = simhash.drop_near_copies(docs.repartition(4))
    assert kept.columns == docs.columns
    assert sorted((row.doc_id or 0, row.text or "") for row in kept.collect()) == sorted([(1, text), (1, other), (0, "")])


def test_columns_with_the_names_used_inside_pass_unharmed(spark):
    docs = spark.range(20).selectExpr("id AS doc_id", "concat('text ', id) AS text", "'s' AS source", "id AS row", "id AS place", "'x' AS found")
    secret_filter = secret_scan.train_secret_filter(secret_scan.starter_findings(spark))
    for frame in (mixing.in_mixed_order(docs, {"s": 1.0}), secret_scan.mask_secrets(docs, secret_filter)):
        assert frame.columns == docs.columns and frame.where(F.col("row") == F.col("place")).count() == 20
