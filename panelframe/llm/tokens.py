"""Fast exact tokenization of natural text with a word-based tokenizer file.

The tokenizer lower-cases, drops white space and splits text into words before
it merges characters, so a word's ids do not depend on its neighbours.  Words
repeat, so their ids are remembered.
"""

from __future__ import annotations

import json
import unicodedata

import numpy as np
import regex
from tokenizers import Tokenizer

WORDS_REMEMBERED = 1_000_000
LETTERS_REMEMBERED = 64
"""Longer words are tokenized each time, so that text without spaces does not fill the memory."""

UNUSUAL = "\x1c\x1d\x1e\x1f\u03a3"
"""Characters that Python's split() and lower() treat differently from the tokenizer."""


def byte_letters() -> dict[int, str]:
    """How byte-level vocabularies write each byte: visible Latin-1 characters
    stand for themselves, the others for the characters from U+0100."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {byte: chr(byte) for byte in visible} | {byte: chr(256 + i) for i, byte in enumerate(hidden)}


class WordCache(dict):
    """Token ids by white-space separated chunk of text, as little-endian bytes."""

    _last: tuple[str, WordCache] | None = None

    def __init__(self, tokenizer: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._special = [token["content"] for token in json.loads(tokenizer).get("added_tokens", ())]
        pattern = json.loads(tokenizer)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._split = regex.compile(pattern).findall
        self._letters = byte_letters()
        self._merge = self._tokenizer.model.tokenize
        self._words: dict[str, bytes] = {}
        self._known: set[str] = set()

    @classmethod
    def of(cls, tokenizer: str) -> WordCache:
        """The cache of this process, kept between the tasks that it runs."""
        if cls._last is None or cls._last[0] != tokenizer:
            cls._last = (tokenizer, cls(tokenizer))
        return cls._last[1]

    def __missing__(self, chunk: str) -> bytes:
        ids = b"".join([self._word(word) for word in self._split(chunk)])
        if len(chunk) <= LETTERS_REMEMBERED:
            self[chunk] = ids
        return ids

    def _word(self, word: str) -> bytes:
        ids = self._words.get(word)
        if ids is None:
            plain = word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(self._letters)
            ids = np.array([t.id for t in self._merge(plain)], dtype="<u4").tobytes()
            if len(word) <= LETTERS_REMEMBERED:
                self._words[word] = ids
        return ids

    def _knows(self, text: str) -> bool:
        """Whether Python knows all characters; the tokenizer may know others, of a later Unicode version."""
        self._known.update(character for character in set(text) if unicodedata.category(character) != "Cn")
        return self._known.issuperset(text)

    def encode(self, text: str) -> bytes:
        """The ids of a text, four bytes each."""
        if len(self) > WORDS_REMEMBERED:
            self.clear()
            self._words.clear()
        if (any(part in text for part in [*UNUSUAL, *self._special])
                or not (text.isascii() or self._known.issuperset(text) or self._knows(text))):
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        plain = text if text.isascii() else unicodedata.normalize("NFC", text)
        return b"".join([self[chunk] for chunk in plain.lower().split()])
