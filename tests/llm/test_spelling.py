"""Spelling groups against a comparison of all words with each other. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from shelfscope.llm import spelling


def _one_edit(a: str, b: str) -> bool:
    """True if one inserted, deleted or replaced letter turns a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _expected(counts: dict[str, int]) -> set[tuple]:
    near = {word: [other for other in counts if _one_edit(word, other)] for word in counts}
    form = {}
    for word, others in near.items():
        if others:
            best = min(others, key=lambda other: (-counts[other], other))
            if counts[best] >= 2 * counts[word]:
                form[word] = best

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {(word, form.get(word), root(word), counts[word], len(near[word]), counts.get(form.get(word))) for word in counts}


@pytest.fixture(scope="module")
def counts():
    """Words of a small alphabet, so that many are near each other, some with equal counts."""
    rng = random.Random(3)
    found = {"".join(rng.choice("aéb÷") for _ in range(rng.randrange(3, 9))): rng.choice([1, 2, 3, 5, 11, 30]) for _ in range(400)}
    return found | {"aaaaa": 3, "aaaaab": 6, "aaaabb": 12, "aaabbb": 24}


def test_groups_equal_a_comparison_of_all_words(spark, counts):
    words = [word.upper() if i % 5 == 0 and word.isascii() else word for word, n in counts.items() for i in range(n)]
    random.Random(1).shuffle(words)
    texts = [" ".join(words[i : i + 50]) + "\n1-x" for i in range(0, len(words), 50)] + [None, "", " \t"]
    docs = spark.createDataFrame([(text, "clash", "clash") for text in texts], "text string, word string, n string").repartition(3)
    counted = Counter(word.replace("A", "a").replace("B", "b") for word in words)
    expected = _expected({word: n for word, n in counted.items() if len(word) >= 5 and n >= 3})
    found = [tuple(row) for row in spelling.group_spellings(docs).collect()]
    assert set(found) == expected and len(found) == len(expected) > 50


def test_words_that_share_a_half_may_fill_several_indexes(spark, counts):
    words = spark.createDataFrame([row for row in counts.items() if len(row[0]) >= 5], "word string, n long")
    few, many = (sorted(spelling.near_words(words, size).collect()) for size in (10_000, 5))
    assert few == many and len(few) > 50


def test_no_documents_have_no_words(spark):
    empty = spark.createDataFrame([], "text string")
    assert spelling.group_spellings(empty).collect() == []
