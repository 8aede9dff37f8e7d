"""The corpus operators against brute force, round trips and held-out labels, on small made-up rows.

All texts, labels and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfscope.llm import (
    bpe,
    mixing,
    quality_classifier,
    quality_rules,
    recompression,
    repeats,
    secret_scan,
    simhash,
    suffix_dedup,
    token_counts,
    top_k,
)
from shelfscope.llm.components import connected_components

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, source string, score string"


def _words(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(["river", "stone", "über", "night", "a", "of"]) + str(rng.randrange(40)) for _ in range(n))


def _texts() -> list[str | None]:
    """Odd and ordinary texts: null, empty, blank, copies, shared passages, one long text, long runs of a word."""
    rng = random.Random(4)
    shared, long = _words(rng, 60), _words(rng, 4000)
    texts = [None, "", " \n\t ", "one", long, long, "same " * 300, "x" * 1000]
    for i in range(30):
        texts.append(_words(rng, 30) + (" " + shared if i % 3 == 0 else "") + "\n" + _words(rng, 20))
    texts += [texts[10], texts[10] + " end", "a  b 　c <|endoftext|> d\r\n\x1c 's it's  ", "퟿\U0001f600 é"]
    return texts


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, None if i % 7 == 0 else f"s{i % 3}", "clash") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _by_id(frame) -> dict:
    return {row.doc_id: row for row in frame.collect()}


def test_tokens_and_ids_equal_the_tokenizer(docs, texts, empty):
    plain = Tokenizer.from_file(TOKENIZER)
    expected = [plain.encode(text or "", add_special_tokens=False).ids for text in texts]
    counts, encoded = _by_id(token_counts.count_tokens(docs, TOKENIZER)), _by_id(bpe.encode_texts(docs, TOKENIZER))
    assert [counts[i].n_tokens for i in range(len(texts))] == [len(ids) for ids in expected]
    assert [encoded[i].ids for i in range(len(texts))] == expected
    assert [encoded[i].decoded for i in range(len(texts))] == [text or "" for text in texts]
    assert token_counts.count_tokens(empty, TOKENIZER).count() == bpe.encode_texts(empty, TOKENIZER).count() == 0


@pytest.mark.parametrize("window", [6, 40])
def test_repeated_bytes_are_cut_as_by_brute_force(docs, texts, empty, window):
    data = [(text or "").encode() for text in texts]
    counts = Counter(one[i : i + window] for one in data for i in range(len(one) - window + 1))
    found = _by_id(suffix_dedup.cut_repeated_bytes(docs, window))
    for doc_id, one in enumerate(data):
        gone = np.zeros(len(one), bool)
        for i in range(len(one) - window + 1):
            if counts[one[i : i + window]] > 1:
                gone[i : i + window] = True
        kept = bytes(byte for byte, cut in zip(one, gone) if not cut)
        assert (found[doc_id].n_removed, bytes(found[doc_id].kept)) == (gone.sum(), kept), doc_id
    assert suffix_dedup.cut_repeated_bytes(empty, window).count() == 0


def test_repeated_passages_are_cut_as_by_brute_force(docs, texts, empty):
    seen, found = set(), _by_id(recompression.cut_repeated_passages(docs, 8))
    for doc_id, text in enumerate(texts):
        words = (text or "").encode().split()
        gone = np.zeros(len(words), bool)
        for i in range(len(words) - 7):
            window = tuple(words[i : i + 8])
            gone[i : i + 8] |= window in seen
            seen.add(window)
        assert found[doc_id].kept == b" ".join(w for w, cut in zip(words, gone) if not cut).decode(), doc_id
    assert recompression.cut_repeated_passages(empty, 8).count() == 0


def test_keys_in_several_buckets_are_settled(spark):
    """A key that fills several buckets gives the same result as one that fits into one."""
    rows = spark.createDataFrame([(i, "text") for i in range(40)], "doc_id long, text string").repartition(20)

    def make(batch):
        ids = batch.column(0).to_pylist()
        one = np.zeros(1, np.int64)
        return [(np.array([9], np.uint64), np.array([i // 2 if i < 20 else i], np.uint64), one, one) for i in ids]

    found = {
        len(splitters): sorted(map(tuple, repeats._settled(rows, make, np.array(splitters, np.uint64)).collect()))
        for splitters in ([5], [5, 9, 9, 9, 12])
    }
    few, many = found.values()
    assert few == many and len(few) == 40
    assert sum(row[5] for row in few) == 20 and sum(row[6] for row in few) == 10 and all(row[7] for row in few)


def test_near_copies_reach_the_smallest_id(docs, texts, empty):
    prints = [np.uint64(simhash.fingerprint(text or "") & (2**64 - 1)) for text in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if np.bitwise_count(prints[i] ^ prints[j]) <= 4) for i in range(len(texts))]
    found = _by_id(simhash.near_copies(docs))
    assert [found[i].component_id for i in range(len(texts))] == group
    assert [int(found[i].fingerprint, 16) for i in range(len(texts))] == prints
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns and {row.doc_id for row in kept.collect()} == set(group)
    assert simhash.near_copies(empty).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 120)] + [(5, 5)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {row.node: row.root for row in found} == {i: 0 for i in range(1, 31)} | {i: 100 for i in range(101, 120)}


def test_quality_is_learned_from_labels(spark, empty):
    rng = random.Random(8)
    rows = []
    for i in range(300):
        text = _words(rng, 40)
        rows.append((i, " ".join(word + "###" for word in text.split()) if i % 5 == 0 else text, "s", "clash"))
    docs = spark.createDataFrame([*rows, (300, None, None, None), (301, "", "s", "clash")], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 5 != 0), 0) for i in range(300)], "doc_id long, quality int, toxic int")
    scored = quality_classifier.score_documents(docs, quality_classifier.fit_quality_classifier(docs, labels))
    held = [row for row in scored.collect() if row.held_out and row.doc_id < 300]
    assert len(held) > 30 and np.mean([row.predicted == int(row.doc_id % 5 != 0) for row in held]) > 0.95
    rules = quality_rules.fit_quality_rules(docs, labels)
    judged = _by_id(quality_rules.judge_documents(docs, rules))
    assert all(judged[i].kept == (i % 5 != 0) for i in range(300)) and judged[300].base_failed and judged[301].base_failed
    assert {row.doc_id for row in quality_rules.keep_good_documents(docs, rules).collect()} == {i for i in range(300) if i % 5}
    small_sample = quality_rules.fit_quality_rules(docs, labels, max_rows=16)
    assert {row.doc_id for row in quality_rules.keep_good_documents(docs, small_sample).collect()} == {i for i in range(300) if i % 5}
    unlabelled = quality_rules.fit_quality_rules(docs, labels.limit(0))
    assert quality_rules.judge_documents(docs, unlabelled).where("kept").count() == 300
    assert quality_rules.judge_documents(empty, rules).count() == 0


def test_rule_statistics_by_hand():
    text = "a b c d e\na b c d e\n\nx # |"
    assert quality_rules.rule_statistics(text)[:5] == (13, 13, 2, 1, 10)


def test_secrets_are_found_and_masked(spark, empty):
    key = "AKIA" + hashlib.md5(b"made up").hexdigest().upper()[:16]
    value = hashlib.sha1(b"made up").hexdigest()
    rows = [
        (1, f"the key {key} is here", "s", "x"),
        (2, f'see token = "{value}" and again {value}', "s", "x"),
        (3, "card 4785380592391139 and a plain text", "s", "x"),
        (4, None, "s", "x"),
        (5, "", "s", "x"),
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    secret_filter = secret_scan.train_secret_filter(secret_scan.starter_findings(spark))
    found = secret_scan.scan_secrets(docs, secret_filter).collect()
    assert {(row.doc_id, row.start) for row in found} >= {(1, 8), (2, 13)} and not {3, 4, 5} & {row.doc_id for row in found}
    masked = _by_id(secret_scan.mask_secrets(docs, secret_filter))
    assert masked[1].text == "the key <SECRET> is here" and value not in masked[2].text
    assert [masked[i].text for i in (3, 4, 5)] == [row[1] for row in rows[2:]]
    assert secret_scan.scan_secrets(empty, secret_filter).count() == 0


def test_short_and_odd_secrets_are_found_where_they_are_assigned(spark):
    """All passwords are made up for the test."""
    secrets = [
        ('password = "{}" # login', "Winter2024!"),
        ("pwd={}", "k3yb0ardcat"),
        ("see postgres://app:{}@db/x for it", "s3cr3t"),
        ("https://oauth2:{}@host/x", "p@ss:w0rd"),
        ('{{"db_password": "{}", "port": 5}}', "a b&c;d=é7"),
        ("Server=x;Pwd={};Database=y", "q9$,Z"),
        ("my password is {}.", "Tr0ub4dor&3"),
        ("run --db-password {} now", "h7nter2x"),
        ('password: str = "{}"', "Ab3#"),
    ]
    plain = [
        "The password is required. Token: the smallest part of a text.",
        "password = getPassword()\ntoken = None",
        "at http://host:8080/x you see the author: someone",
        'password = "${DB_PASSWORD}"',
    ]
    rows = [(i, text.format(secret), "s", "x") for i, (text, secret) in enumerate(secrets)]
    rows += [(100 + i, text, "s", "x") for i, text in enumerate(plain)]
    rows += [(None, 'password = "Winter2024!" and Winter2024! again', "s", "x"), (None, plain[0], "s", "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    secret_filter = secret_scan.train_secret_filter(secret_scan.starter_findings(spark))
    found = secret_scan.scan_secrets(docs.where("doc_id IS NOT NULL"), secret_filter).collect()
    assert {(row.doc_id, row.start, row.secret) for row in found} == {(i, text.format("\0").index("\0"), secret) for i, (text, secret) in enumerate(secrets)}
    masked = secret_scan.mask_secrets(docs, secret_filter).collect()
    expected = [text.format("<SECRET>") for text, _ in secrets] + plain + ['password = "<SECRET>" and <SECRET> again', plain[0]]
    assert sorted(row.text for row in masked) == sorted(expected)


def _slots(weights: dict, blocks: dict) -> dict[str, list[int]]:
    found = {source: [] for source in weights}
    for source, block, slot in mixing.fair_slots(weights, blocks):
        assert block == len(found[source])
        found[source].append(slot)
    return found


@pytest.mark.parametrize(
    "weights",
    [
        {"a": 5.0, "b": 3.3, "c": 0.01, "d": 1.7},
        {"large": 10**0.5, **{f"s{i}": 1.0 for i in range(20)}},
        {"large": 32.0, **{f"s{i}": 1.0 for i in range(2000)}},
    ],
)
def test_every_source_is_within_one_block_of_its_weight(weights):
    run, total = 20_000, sum(weights.values())
    slots = _slots(weights, {source: int(run * weight / total) + 2 for source, weight in weights.items()})
    taken = sorted(slot for found in slots.values() for slot in found)
    assert taken[:run] == list(range(run)) and len(set(taken)) == len(taken)
    for source, found in slots.items():
        had = np.searchsorted(np.array(found), np.arange(run), "right")
        assert np.abs(had - np.arange(1, run + 1) * weights[source] / total).max() < 1 + 1e-9


def test_sources_that_run_out_leave_the_others_their_shares():
    slots = _slots({"a": 1.0, "b": 1.0, "absent": 2.0}, {"a": 2, "b": 50, "unweighted": 3})
    assert len(slots["a"]) == 2 and len(slots["b"]) == 50
    assert all(4 * j <= slot < 4 * (j + 1) for j, slot in enumerate(slots["b"]))


@pytest.mark.parametrize("count", [0, 20, 23])
def test_a_schedule_written_in_batches_is_whole(spark, count):
    slots = list(mixing.fair_slots({"a": 3.0, "b": 1.0}, {"a": count, "b": count}))
    stored = mixing._schedule(spark, slots, batch=10)
    assert sorted(map(tuple, stored.collect())) == sorted(slots) and len(slots) == 2 * count


def test_the_mix_holds_every_document_once(docs, texts, empty):
    placed = mixing.mix_sources(docs, {"s0": 2.0, "s1": 1.0}, block_bytes=500).collect()
    assert sorted(row.doc_id for row in placed) == list(range(len(texts)))
    weighted = [row.slot for row in placed if row.source in ("s0", "s1")]
    assert max(weighted) < min(row.slot for row in placed if row.source not in ("s0", "s1"))
    ordered = mixing.in_mixed_order(docs, mixing.damped_weights(docs))
    assert ordered.columns == docs.columns and ordered.count() == len(texts)
    assert mixing.mix_sources(empty, mixing.damped_weights(empty)).count() == 0


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 40)).round(2)
    vectors[50:80] = vectors[50]
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)]
    odd = [(400, None), (None, rows[0][1]), (401, [None] * 40), (402, [float("nan")] * 40), (403, [1.0]), (404, []), (450, []), rows[7]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    whole = np.floor(1024 * vectors).astype(int)
    expected = set()
    for query in range(0, 300, 50):
        order = sorted((i for i in range(300) if i != query), key=lambda i: (-int(whole[i] @ whole[query]), i))[:10]
        expected |= {(query, rank + 1, i, int(whole[i] @ whole[query])) for rank, i in enumerate(order)}
    found = top_k.nearest_vectors(table, F.col("vec_id") % 50 == 0).collect()
    assert {tuple(row) for row in found} == expected and len(found) == len(expected)


def test_fingerprints_equal_those_made_bit_by_bit(texts):
    """The fingerprint as its definition reads: a bit is one if it is set in over half of the hashes."""
    for text in texts:
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda found: found[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
        expected = sum(1 << bit for bit in range(64) if 2 * sum(one >> bit & 1 for one in hashes) > len(hashes))
        assert simhash.fingerprint(text or "") & (2**64 - 1) == expected


def test_digests_with_the_default_windows(spark):
    """400 bytes and 20 words: one less is not enough, and matches never cross documents."""
    rng = random.Random(9)
    passage, near = _words(rng, 90).encode()[:400].decode("utf-8", "ignore"), _words(rng, 19)
    passage = (passage + "x" * 9)[: 400 - len(passage.encode()) + len(passage)]
    texts = [f"a {passage} b", f"{near} c\n {passage}", f"{near} d {passage[:-1]}", "<|endoftext|> é", None, passage + passage]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    data = [(text or "").encode() for text in texts]
    starts = Counter(one[i : i + 400] for one in data for i in range(len(one) - 399))
    cut, passages = _by_id(suffix_dedup.repeated_bytes_digest(docs)), _by_id(recompression.repeated_passages_digest(docs))
    encoded, counted, plain = _by_id(bpe.encoding_digests(docs, TOKENIZER)), _by_id(token_counts.count_tokens(docs, TOKENIZER, 3)), Tokenizer.from_file(TOKENIZER)
    seen = set()
    for i, one in enumerate(data):
        gone = np.zeros(len(one) + 1, bool)
        for at in range(len(one) - 399):
            gone[at : at + 400] |= starts[one[at : at + 400]] > 1
        kept = bytes(byte for byte, lost in zip(one, gone) if not lost)
        spans = int((gone[1:] < gone[:-1]).sum())
        assert tuple(cut[i])[1:5] == (len(one), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
        words = one.split()
        lost = np.zeros(len(words), bool)
        for at in range(len(words) - 19):
            lost[at : at + 20] |= tuple(words[at : at + 20]) in seen
            seen.add(tuple(words[at : at + 20]))
        kept = b" ".join(word for word, out in zip(words, lost) if not out)
        assert tuple(passages[i])[1:4] == (len(words), int(lost.sum()), hashlib.sha256(kept).hexdigest())
        ids = plain.encode(texts[i] or "", add_special_tokens=False).ids
        assert tuple(encoded[i])[1:4] == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(one).hexdigest())
        assert counted[i].over_limit == (len(ids) > 3)
    assert cut[0].n_removed >= 400 and passages[1].n_removed > 0
