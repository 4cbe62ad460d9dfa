"""Encoding word by word gives what the tokenizer gives for the whole text."""

import struct

import pytest

from brewlake.llm import packing
from brewlake.llm.jobs import tokenizer_definition

# Made up for these tests.
TEXTS = [
    "Plain words, once. Once?! PLAIN\nwords,again", "ÀÉÎ straße, Ñandú. été œuvre× ªº", "it's we'll. rock'n'roll! 'tis,",
    "a1b2, 3.14. $$$ x$$$ end... .,. ,x, *", "İstanbul ΟΔΟΣ, KngstromÅ. 中文, абв.", "startoftext| <|startoftext|>, <|STARTOFTEXT|>.", "",
]


@pytest.mark.parametrize("size", [64_000_000, 2_000])
def test_words_are_encoded_as_in_the_whole_text(monkeypatch, size):
    monkeypatch.setattr(packing, "REMEMBERED_BYTES", size)
    words = packing.WordTokenizer(tokenizer_definition())
    whole = packing.Tokenizer.from_str(tokenizer_definition())
    for text in TEXTS * 2:
        ids = words.encode(text.encode())
        assert list(struct.unpack(f"<{len(ids) // 4}I", ids)) == whole.encode(text, add_special_tokens=False).ids, text


def test_a_common_word_is_encoded_once(monkeypatch):
    """Making room for new words doesn't forget those that every text holds."""
    monkeypatch.setattr(packing, "REMEMBERED_BYTES", 20_000)
    words, learnt = packing.WordTokenizer(tokenizer_definition()), []
    learn = words.learn
    monkeypatch.setattr(words, "learn", lambda new: (learnt.extend(new), learn(new)))
    for i in range(300):
        words.encode(f"common rare{chr(97 + i % 26)}{chr(97 + i // 26)}".encode())
    assert learnt.count(b"common") == 1
