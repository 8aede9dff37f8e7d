"""Rule statistics of documents, and isolation forests that find the odd ones among them."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.labelled import labelled_sample
from shelfscope.llm.texts import keep_texts, per_text

WORD_SPACE = " \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(ord("A"), ord("Z") + 1))
DIGITS = b"0123456789"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5

RULE_FIELDS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
#: Labelled documents that the forests grow on, at most.
SAMPLE_ROWS = 20_000
TREES, TREE_ROWS = 64, 256
#: A threshold needs so many labelled documents beyond it, and so large a share of bad ones among them.
MIN_REJECTED, BAD_SHARE = 5, 0.99


def repeated_words(words: list[bytes]) -> int:
    """Words inside five-word windows that occur twice or more."""
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered = end = 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + WINDOW - max(start, end)
            end = start + WINDOW
    return covered


def rule_statistics(text: str) -> tuple:
    """The five base counts of a text, and the shares the forest looks at."""
    data = text.encode()
    words = data.split()
    lines = [line for line in text.split("\n") if line.strip(WORD_SPACE)]
    chars = len(text) - sum(map(text.count, WORD_SPACE))
    symbols, upper, digits = (len(data) - len(data.translate(None, kind)) for kind in (SYMBOLS, UPPER, DIGITS))
    repeated, copies = repeated_words(words), len(lines) - len(set(lines))
    n, c = max(len(words), 1), max(chars, 1)
    shares = (symbols / c, copies / max(len(lines), 1), repeated / n, upper / c, digits / c, c / n)
    return len(words), chars, symbols, copies, repeated, shares


def fails_base_rules(n_words: int, n_repeat_words: int) -> bool:
    """Too few words, or too large a part of them in repeated passages."""
    return n_words < MIN_WORDS or 100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words


@dataclass
class IsolationForest:
    """Random splits of the feature space; points that few splits isolate are odd."""

    trees: list[tuple[np.ndarray, ...]]
    rows: int

    @staticmethod
    def fit(points: np.ndarray, trees: int = TREES, rows: int = TREE_ROWS, seed: int = 7) -> IsolationForest:
        rng = np.random.default_rng(seed)
        rows = min(rows, len(points))
        depth = max(1, math.ceil(math.log2(max(rows, 2))))
        return IsolationForest([_grow(points[rng.choice(len(points), rows, False)], depth, rng) for _ in range(trees)], rows)

    def score(self, points: np.ndarray) -> np.ndarray:
        """Oddness from 0 to 1: two to the power of minus the mean path length over the expected one."""
        total = np.zeros(len(points))
        for feature, cut, left, length in self.trees:
            at = np.zeros(len(points), int)
            while (inner := feature[at] >= 0).any():
                now = at[inner]
                at[inner] = left[now] + (points[inner, feature[now]] >= cut[now])
            total += length[at]
        return 2.0 ** (-total / len(self.trees) / max(_expected_path(self.rows), 1e-9))


def _expected_path(n: int) -> float:
    """Mean depth of an unsuccessful search in a binary tree of n points."""
    return 0.0 if n < 2 else 1.0 if n == 2 else 2 * (math.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


def _grow(points: np.ndarray, depth: int, rng: np.random.Generator) -> tuple[np.ndarray, ...]:
    feature, cut, left, length = [-1], [0.0], [0], [0.0]
    open_nodes = [(0, points, 0)]
    while open_nodes:
        node, here, level = open_nodes.pop()
        low, high = here.min(axis=0), here.max(axis=0)
        splits = np.flatnonzero(high > low)
        if level == depth or not len(splits):
            length[node] = level + _expected_path(len(here))
            continue
        feature[node] = int(rng.choice(splits))
        cut[node] = max(rng.uniform(low[feature[node]], high[feature[node]]), np.nextafter(low[feature[node]], np.inf))
        left[node] = len(feature)
        right = here[:, feature[node]] >= cut[node]
        for part in (here[~right], here[right]):
            open_nodes.append((len(feature), part, level + 1))
            for values, value in ((feature, -1), (cut, 0.0), (left, 0), (length, 0.0)):
                values.append(value)
    return np.array(feature), np.array(cut), np.array(left), np.array(length)


@dataclass
class QualityRules:
    """A forest for each share, and the oddness from which that share rejects a document."""

    forests: list[IsolationForest]
    thresholds: list[float]

    def keeps(self, statistics: list[tuple]) -> np.ndarray:
        """Whether each document passes the base rules and is not odd in any share."""
        kept = np.array([not fails_base_rules(row[0], row[4]) for row in statistics], bool)
        for i, (forest, threshold) in enumerate(zip(self.forests, self.thresholds)):
            if len(kept) and threshold < math.inf:
                kept &= forest.score(np.array([[row[5][i]] for row in statistics])) < threshold
        return kept


def calibrated_threshold(levels: np.ndarray, rows: np.ndarray, bad: np.ndarray) -> float:
    """The lowest oddness from which nearly all labelled documents are bad; infinite if there is none.

    ``rows`` and ``bad`` count all labelled documents and the bad ones at each level.
    """
    order = np.argsort(-levels)
    all_from, bad_from = np.cumsum(rows[order]), np.cumsum(bad[order])
    return float(min(levels[order][(all_from >= MIN_REJECTED) & (bad_from >= BAD_SHARE * all_from)], default=math.inf))


def fit_quality_rules(docs: DataFrame, labels: DataFrame, max_rows: int = SAMPLE_ROWS) -> QualityRules:
    """Grow the forests on labelled documents and set their thresholds from the labels.

    The forests grow on at most ``max_rows`` labelled documents; the thresholds
    come from all of them. Those failing the base rules are left out. Each share
    has a forest of its own, so that an odd value is not hidden by others that
    vary among good documents. Without labelled documents nothing counts as odd.
    """
    sample = labelled_sample(docs, labels, "quality", max_rows)
    measured = per_text(sample, _statistics, f"{RULE_FIELDS}, shares array<double>")
    rows = measured.select("doc_id", "n_words", "n_repeat_words", "shares").orderBy("doc_id").collect()
    rows = [row for row in rows if not fails_base_rules(row.n_words, row.n_repeat_words)]
    if not rows:
        return QualityRules([], [])
    shares = np.array([row.shares for row in rows])
    forests = [IsolationForest.fit(shares[:, [i]]) for i in range(shares.shape[1])]
    counts = _count_levels(docs, labels, forests)
    return QualityRules(forests, [calibrated_threshold(*counts[i]) for i in range(len(forests))])


def _count_levels(docs: DataFrame, labels: DataFrame, forests: list[IsolationForest]) -> list[np.ndarray]:
    """For each forest the levels of oddness, and how many labelled and how many bad documents have each.

    A forest has no more levels than its trees have cuts, so few rows reach the
    calling process. Only ids and levels are joined with the labels, not texts.
    """

    def build() -> Callable[[list[str]], Iterator[tuple]]:
        def score(texts: list[str]) -> Iterator[tuple]:
            found = list(map(rule_statistics, texts))
            shares = np.array([row[5] for row in found]).reshape(-1, len(forests))
            levels = np.column_stack([forest.score(shares[:, [i]]) for i, forest in enumerate(forests)])
            return ((None if fails_base_rules(row[0], row[4]) else odd,) for row, odd in zip(found, levels.tolist()))

        return score

    known = labels.where("quality IN (0, 1)").select("doc_id", (1 - F.col("quality")).cast("long").alias("bad"))
    scored = per_text(docs, build, "oddness array<double>").where("oddness IS NOT NULL").join(known, "doc_id")
    levels = scored.select("bad", F.posexplode("oddness").alias("forest", "level")).groupBy("forest", "level")
    counted = levels.agg(F.count("*").alias("rows"), F.sum("bad").alias("bad")).collect()
    return [np.array([row[1:] for row in counted if row.forest == i]).reshape(-1, 3).T for i in range(len(forests))]


def _statistics() -> Callable[[list[str]], Iterator[tuple]]:
    return lambda texts: map(rule_statistics, texts)


def judge_documents(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """The base counts of every document and whether it is kept.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed and kept, one row per row of ``docs``. A null
    or empty text has no words, so it fails the base rules.
    """

    def build() -> Callable[[list[str]], Iterator[tuple]]:
        def judge(texts: list[str]) -> Iterator[tuple]:
            found = list(map(rule_statistics, texts))
            for row, kept in zip(found, rules.keeps(found)):
                yield *row[:5], fails_base_rules(row[0], row[4]), bool(kept)

        return judge

    return per_text(docs, build, f"{RULE_FIELDS}, base_failed boolean, kept boolean")


def keep_good_documents(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """The documents that are kept, with all their columns."""
    return keep_texts(docs, lambda: lambda texts: rules.keeps(list(map(rule_statistics, texts))))
