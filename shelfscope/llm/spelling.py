"""Group the spelling variants of a corpus: words that are one letter away from a more frequent word.

All words of the corpus are counted. Words are then compared by a bit-sliced
position index: for each position and letter, one long integer has a bit for
every word with that letter there. A word is looked up in as many steps as it
has letters; each step moves all words of the index at once from the set without an error
to those with one replaced, missing or additional letter.

Two words that are one edit apart agree in their first or in their last half, so
only words that share a half are put into one index. A half that very many words
share has several indexes, and its words are looked up in each.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.storage import stored

#: A word is an unbroken run of Latin letters.
WORD = re.compile("[A-Za-zÀ-ÿ]+")
MIN_LENGTH = 5
MIN_COUNT = 3
#: How many times as frequent the usual form is at least.
FORM_RATIO = 2
#: Words in one index.
INDEX_WORDS = 16_384
#: Distinct words that a task counts before it hands them on.
COUNTED_WORDS = 200_000


def count_words(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Every word of the column ``text`` with at least ``min_length`` letters and its number n.

    Only A to Z are put in lower case. A null text has no words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(WORD.findall((text or "").encode().lower().decode()))
                if len(counts) > COUNTED_WORDS:
                    yield _counted(counts)
                    counts = Counter()
        yield _counted(counts)

    def _counted(counts: Counter[str]) -> pa.RecordBatch:
        rows = [(word, n) for word, n in counts.items() if len(word) >= min_length]
        words, numbers = zip(*rows) if rows else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(numbers, pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class PositionIndex:
    """Words by position and letter, most frequent first, to find those that are one edit away."""

    def __init__(self, words: Iterable[tuple[str, int]]) -> None:
        self.words = sorted(words, key=lambda row: (-row[1], row[0]))
        self.at: dict[tuple[int, str], int] = defaultdict(int)
        self.of_length: dict[int, int] = defaultdict(int)
        for i, (word, _) in enumerate(self.words):
            self.of_length[len(word)] |= 1 << i
            for place, letter in enumerate(word):
                self.at[place, letter] |= 1 << i

    def near(self, word: str, new_start: int = 0) -> int:
        """The words one inserted, deleted or replaced letter away, as a set of bits.

        With ``new_start``, only those that differ within so many first letters.
        """
        at, everything = self.at.get, (1 << len(self.words)) - 1
        equal, replaced, longer, shorter = everything, 0, 0, 0
        same_start = 0 if new_start else None
        for place, letter in enumerate(word):
            same = at((place, letter), 0)
            replaced = replaced & same | equal & ~same
            longer = (longer | equal) & at((place + 1, letter), 0)
            shorter = shorter & at((place - 1, letter), 0) | equal
            equal &= same
            if place + 1 == new_start:
                same_start = equal
        length = self.of_length.get
        found = replaced & length(len(word), 0) | (longer | equal) & length(len(word) + 1, 0) | shorter & length(len(word) - 1, 0)
        return found & ~(same_start or 0)


def _entries(words: DataFrame) -> DataFrame:
    """Each word under its halves, as the shorter and as the longer word of a pair."""
    length = F.length("word")
    halves = []
    for shorter in (length, length - 1):
        start = F.floor(shorter / 2).cast("int")
        first = F.struct(shorter.alias("shorter"), F.lit(0).alias("new_start"), F.substring("word", F.lit(1), start).alias("half"))
        last = F.struct(shorter.alias("shorter"), start.alias("new_start"), F.right("word", shorter - start).alias("half"))
        halves += [first, last]
    return words.select("word", "n", F.inline(F.array(*halves)))


def near_words(words: DataFrame, index_words: int = INDEX_WORDS) -> DataFrame:
    """For every word with a near word: n_near, their number, and the most frequent of them.

    ``words`` has distinct words with their number n. Returns word, n_near and
    nearest, a struct of the near word's -n and itself; of equally frequent
    ones the first in code-point order.
    """
    group = ["shorter", "new_start", "half"]
    entries = _entries(words)
    large = entries.groupBy(*group).count().where(F.col("count") > index_words)
    large = large.select(*group, F.ceil(F.col("count") / index_words).cast("int").alias("indexes"))
    indexes = F.coalesce("indexes", F.lit(1))
    entries = entries.join(large, group, "left").select(
        *group, "word", "n", F.pmod(F.xxhash64("word"), indexes).alias("own"), F.explode(F.sequence(F.lit(0), indexes - 1)).alias("index")
    )
    entries = entries.select(*group, "index", (F.col("own") == F.col("index")).alias("indexed"), "word", "n")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        found: list[tuple] = []
        for (shorter, new_start, _, _), members in groupby(rows, key=lambda row: row[:4]):
            index = PositionIndex(())
            for indexed, part in groupby(members, key=lambda row: row[4]):
                asked = (row[5:] for row in part)
                if indexed:
                    asked = list(asked)
                    index = PositionIndex(asked)
                others = index.of_length.get(shorter + 1, 0)
                for word, _ in asked if len(index.words) > 1 or not indexed else ():
                    near = index.near(word, new_start)
                    if len(word) > shorter:
                        near &= ~others
                    if near:
                        best, n = index.words[(near & -near).bit_length() - 1]
                        found.append((word, near.bit_count(), {"order": -n, "form": best}))
                    if len(found) >= 10_000:
                        yield _found(found)
                        found = []
        yield _found(found)

    placed = entries.repartition(*group, "index").sortWithinPartitions(*group, "index", F.desc("indexed"))
    near = placed.mapInArrow(compare, "word string, n_near long, nearest struct<order: long, form: string>")
    return near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("nearest").alias("nearest"))


def _found(rows: list[tuple]) -> pa.RecordBatch:
    words, numbers, nearest = zip(*rows) if rows else ((), (), ())
    kind = pa.struct([("order", pa.int64()), ("form", pa.string())])
    return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(numbers, pa.int64()), pa.array(nearest, kind)], ["word", "n_near", "nearest"])


def _last_forms(links: DataFrame) -> DataFrame:
    """Follow the forms from each word to the last, twice as far in every round.

    A form is at least twice as frequent as its word, so no way leads back and all are short.
    """
    links = stored(links, "form_links")
    while True:
        further = links.select(F.col("word").alias("via"), F.col("root").alias("end"))
        moved = stored(links.join(further, F.col("root") == F.col("via"), "left").select("word", F.coalesce("end", "root").alias("root"), "end"), "form_links")
        if moved.where("end IS NOT NULL").isEmpty():
            return moved.select("word", "root")
        links = moved.select("word", "root")


def group_spellings(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, ratio: float = FORM_RATIO) -> DataFrame:
    """The words of a corpus with the form that each is probably a variant of.

    ``docs`` has the column ``text``. Returns, for every word of at least
    ``min_length`` letters that occurs ``min_count`` times, word, form, root, n,
    n_near and form_n. Near words differ by one inserted, deleted or replaced
    letter. The form is the most frequent near word, if it is ``ratio`` times as
    frequent as the word, else null; the root is where the forms lead to, the word itself without one.
    """
    words = stored(count_words(docs, min_length).where(F.col("n") >= min_count), "words")
    near = words.join(near_words(words), "word", "left")
    form_n = -F.col("nearest.order")
    has_form = form_n >= F.lit(ratio) * F.col("n")
    near = near.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(has_form, F.col("nearest.form")).alias("form"), F.when(has_form, form_n).alias("form_n")
    )
    near = stored(near, "near_words")
    roots = _last_forms(near.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
