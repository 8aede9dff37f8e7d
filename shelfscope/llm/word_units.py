"""Cut a text into units that a byte-level BPE tokenizer encodes independently of each other.

A single space between two visible characters always starts a new pre-token,
so the text before it and the text from it on can be encoded apart. Special
tokens are cut out first, as the tokenizer does. Pre-tokens are the smallest such
units; they are found with the tokenizer's own pattern.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer

_WIDE_SPACE = re.compile(r"\s | \s")
_UNIT_BREAK = re.compile(r"(?<=\S) (?=\S)")
#: How byte-level tokenizers cut a text into pre-tokens.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters outside the blocks in which every version of Unicode tells the same letters and numbers.
UNSURE = re.compile("[^\0-\u052f\u1e00-\u206f\u2100-\u2bff\u3000-\u9fff\uac00-\ud7a3\uff00-\uffef]")
#: Words that are encoded as one text.
JOINED_WORDS = 1000
_WORD = regex.compile(r" \p{L}+")


class WordUnits:
    """Splits texts for one byte-level BPE tokenizer given as its JSON text."""

    def __init__(self, tokenizer_json: str) -> None:
        settings = json.loads(tokenizer_json)
        split = settings.get("pre_tokenizer") or {}
        if settings.get("normalizer") or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True):
            raise ValueError("a byte-level tokenizer with its usual pattern, without normalizer and added space, is needed")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = [token["content"] for token in settings["added_tokens"]]
        self.special = special
        self._cut = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")")

    def split(self, text: str) -> list[str]:
        """The units of ``text``; joined, they give the text again."""
        if any(token in text for token in self.special):
            return [unit for part in self._cut.split(text) if part for unit in self._split(part)]
        return self._split(text) if text else []

    def _split(self, text: str) -> list[str]:
        if text in self.special:
            return [text]
        parts = _UNIT_BREAK.split(text) if _WIDE_SPACE.search(text) else text.split(" ")
        if parts[0] == "" and len(parts) > 1:
            return [" " + part for part in parts[1:]]
        return [parts[0], *[" " + part for part in parts[1:]]]

    def pre_tokens(self, text: str) -> list[str]:
        """The pre-tokens of ``text``, or larger units if it has rare characters, whose kind depends on the version of Unicode."""
        if UNSURE.search(text):
            return self.split(text)
        if any(token in text for token in self.special):
            return [found for part in self._cut.split(text) if part for found in ([part] if part in self.special else PRE_TOKEN.findall(part))]
        return PRE_TOKEN.findall(text)

    def encode(self, units: list[str]) -> list[list[int]]:
        """The token ids of each unit."""
        return [found.ids for found in self.tokenizer.encode_batch(units, add_special_tokens=False)]

    def count(self, units: list[str]) -> dict[str, int]:
        """The number of tokens of each unit.

        Words that start with a space stay apart when they are put together, so many are encoded as one text.
        """
        words = [unit for unit in units if _WORD.fullmatch(unit) and not UNSURE.search(unit)]
        counts: dict[str, int] = {}
        for i in range(0, len(words), JOINED_WORDS):
            part = words[i : i + JOINED_WORDS]
            found = self.tokenizer.encode("".join(part), add_special_tokens=False).word_ids
            counts.update(zip(part, np.bincount(np.array(found)).tolist(), strict=True))
        others = [unit for unit in units if unit not in counts]
        return counts | dict(zip(others, map(len, self.encode(others))))


@lru_cache(maxsize=2)
def word_units(tokenizer_json: str) -> WordUnits:
    """The splitter of a tokenizer, made once per Python process."""
    return WordUnits(tokenizer_json)
