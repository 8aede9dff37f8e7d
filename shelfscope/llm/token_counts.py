"""Count the tokens of whole documents, looking up the words that are one token as they stand."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.texts import per_text
from shelfscope.llm.word_units import WordUnits, word_units

#: Merged pre-tokens that a task remembers; beyond them the memory starts anew.
REMEMBERED_WORDS = 500_000
#: Characters of text that are cut into pre-tokens at once.
TEXT_AT_ONCE = 1 << 20


def whole_tokens(units: WordUnits) -> list[str]:
    """The vocabulary strings that encode, alone, as exactly one token.

    Not every entry does: the merges may build other tokens from its text, and
    some entries hold only a part of a character. Each string is therefore
    encoded once and kept only if a single id comes back.
    """
    tokenizer = units.tokenizer
    texts = [tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())]
    return [text for text, ids in zip(texts, units.encode(texts)) if len(ids) == 1]


class _Counts(dict):
    """Tokens by pre-token: 1 for whole tokens, else merged on first sight."""

    def __init__(self, units: WordUnits, whole: list[str]) -> None:
        self.units, self.whole = units, dict.fromkeys(whole, 1)
        super().__init__(self.whole)

    def learn(self, found: set[str]) -> None:
        unknown = [unit for unit in found if unit not in self]
        if len(self) + len(unknown) > REMEMBERED_WORDS and len(self) > len(self.whole):
            self.clear()
            self.update(self.whole)
            unknown = [unit for unit in found if unit not in self]
        self.update(self.units.count(unknown))


def _parts(texts: list[str]) -> Iterator[list[str]]:
    """The texts in turn, as many at once as make up ``TEXT_AT_ONCE``."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= TEXT_AT_ONCE:
            yield part
            part, size = [], 0
    yield part


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens.

    Returns doc_id, n_bytes, n_tokens and over_limit, one row per row of
    ``docs`` (repeated rows included). A null or empty text has no bytes and no
    tokens. Special tokens written in a text count as one token each, as the
    tokenizer reads them. ``tokenizer_file`` is the JSON file of a byte-level
    BPE tokenizer; the vocabulary is sent to the tasks, so only the calling
    process reads the file.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, whole_tokens(word_units(tokenizer_json))))

    def build() -> Callable[[list[str]], Iterator[tuple]]:
        settings, whole = shared.value
        units = word_units(settings)
        counts = _Counts(units, whole)

        def measure(texts: list[str]) -> Iterator[tuple]:
            for part in _parts(texts):
                cut = [units.pre_tokens(text) for text in part]
                counts.learn(set(chain.from_iterable(cut)))
                for text, found in zip(part, cut):
                    yield len(text.encode()), sum(map(counts.__getitem__, found))

        return measure

    measured = per_text(docs, build, "n_bytes long, n_tokens long")
    return measured.withColumn("over_limit", F.col("n_tokens") > limit)
