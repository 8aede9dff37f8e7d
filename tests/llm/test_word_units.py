"""Pre-tokens found by pattern against those of the tokenizer. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

from shelfscope.llm import token_counts, word_units

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _units() -> word_units.WordUnits:
    with open(TOKENIZER, encoding="utf-8") as file:
        return word_units.word_units(file.read())


def test_every_sure_character_is_of_the_same_kind_for_the_tokenizer():
    pre, sure = _units().tokenizer.pre_tokenizer, [chr(i) for i in range(0x10000) if not 0xD800 <= i < 0xE000]
    sure = [one for one in sure if not word_units.UNSURE.match(one)]
    for i in range(0, len(sure), 5000):
        text = "".join(f"a{one}1{one}!{one} " for one in sure[i : i + 5000])
        assert [place[1] for _, place in pre.pre_tokenize_str(text)] == [found.end() for found in word_units.PRE_TOKEN.finditer(text)]


def test_counts_of_odd_texts_equal_the_tokenizer():
    rng, units = random.Random(6), _units()
    signs = [" ", "  ", "\n", "\t", " é", "ß", "<|endoftext|>", "'s", "'S", " don't", "٣", "½", " ", "՘", "中", "\U0001f600", "\U00010940", "a", " the", " Qx", "...", " -", "\x1c"]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randrange(60))) for _ in range(2000)]
    counts = token_counts._Counts(units, token_counts.whole_tokens(units))
    for text in texts:
        found = units.pre_tokens(text)
        counts.learn(set(found))
        assert "".join(found) == text and sum(map(counts.__getitem__, found)) == len(units.encode([text])[0]), text
