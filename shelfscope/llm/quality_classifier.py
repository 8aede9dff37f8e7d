"""Score documents with learned vectors of hashed words and character n-grams."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.labelled import labelled_sample
from shelfscope.llm.texts import per_text

BUCKETS = 1 << 17
DIMENSIONS = 8
NGRAMS = (3, 5)
REPEATED = 0
#: Labelled documents that the classifier learns from, at most.
SAMPLE_ROWS = 6_000
EPOCHS = 3
LEARNING_RATE = 0.5
THRESHOLD = 0.3


def subwords(text: str) -> np.ndarray:
    """The bucket of every word and of every 3- and 5-byte n-gram of a text.

    A word that repeats the one before it counts as the mark ``REPEATED``, so
    that repetition is learned as such, whatever the word.
    """
    data = text.encode()
    codes = np.frombuffer(data, np.uint8).astype(np.uint32)
    words = np.fromiter(map(zlib.crc32, data.split()), np.uint32) >> np.uint32(15)
    again = np.flatnonzero(words[1:] == words[:-1]) + 1
    words[again] = REPEATED
    found = [words]
    for n in NGRAMS:
        if len(codes) >= n:
            mixed = np.full(len(codes) - n + 1, n, np.uint32)
            for i in range(n):
                mixed *= np.uint32(0x01000193)
                mixed ^= codes[i : len(codes) - n + 1 + i]
            mixed *= np.uint32(0x9E3779B1)
            found.append(mixed >> np.uint32(15))
    return np.concatenate(found)


@dataclass
class QualityClassifier:
    """Subword vectors, averaged per document, and a softmax over the two labels."""

    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @staticmethod
    def fit(texts: list[str], labels: list[int], epochs: int = EPOCHS, seed: int = 3) -> QualityClassifier:
        """Learn by stochastic gradient descent, one document a step."""
        rng = np.random.default_rng(seed)
        vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
        output, bias = np.zeros((2, DIMENSIONS), np.float32), np.zeros(2, np.float32)
        documents = []
        for text in texts:
            ids, counts = np.unique(subwords(text), return_counts=True)
            documents.append((ids, (counts / max(counts.sum(), 1)).astype(np.float32)))
        steps, done = max(epochs * len(texts), 1), 0
        for _ in range(epochs):
            for i in rng.permutation(len(texts)):
                ids, shares = documents[i]
                rate = LEARNING_RATE * (1 - done / steps)
                done += 1
                mean = shares @ vectors[ids]
                error = _softmax(output @ mean + bias)
                error[labels[i]] -= 1
                vectors[ids] -= rate * len(ids) ** 0.5 * np.outer(shares, error @ output)
                output -= rate * np.outer(error, mean)
                bias -= 0.1 * rate * error
        return QualityClassifier(vectors, output, bias)

    def weights(self) -> tuple[np.ndarray, float]:
        """What each bucket adds to the log-odds of label 1, and the bias.

        The mean of vectors times the output weights equals the mean of these
        products, so a document is scored with one number per subword.
        """
        return self.vectors @ (self.output[1] - self.output[0]), float(self.bias[1] - self.bias[0])


def _softmax(values: np.ndarray) -> np.ndarray:
    powers = np.exp(values - values.max())
    return powers / powers.sum()


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is kept from training: a fifth of all ids, by their CRC-32."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def fit_quality_classifier(docs: DataFrame, labels: DataFrame, max_rows: int = SAMPLE_ROWS) -> QualityClassifier:
    """Learn quality from at most ``max_rows`` labelled documents that are not held out.

    Only their texts are inputs. Without labelled documents every score is 0.5.
    """
    rows = labelled_sample(docs, labels, "quality", max_rows, only=~held_out()).orderBy("doc_id").collect()
    return QualityClassifier.fit([row.text or "" for row in rows], [row.label for row in rows])


def score_documents(docs: DataFrame, classifier: QualityClassifier, threshold: float = THRESHOLD) -> DataFrame:
    """The quality score of every document.

    Returns doc_id, held_out, score (probability of label 1) and predicted (1
    from ``threshold`` on), one row per row of ``docs``. Null and empty texts
    have no subwords, so the bias alone gives their score; a null id counts as
    not held out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(classifier.weights())

    def build() -> Callable[[list[str]], Iterator[tuple]]:
        weights, bias = shared.value

        def score(text: str) -> tuple[float]:
            found = weights[subwords(text)]
            return (1 / (1 + float(np.exp(-bias - (found.mean(dtype=np.float64) if len(found) else 0.0)))),)

        return lambda texts: map(score, texts)

    scored = per_text(docs, build, "score double")
    return scored.select(
        "doc_id",
        F.coalesce(held_out(), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
