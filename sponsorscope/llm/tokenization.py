"""Encode texts as token ids, stored as little-endian unsigned 32-bit integers."""

import os
import re
import string
import struct
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Timer

import numpy as np
from tokenizers import Tokenizer

from sponsorscope.errors import MissingInputError
from sponsorscope.storage.streams import open_file

TOKEN_DTYPE = np.dtype("<u4")

_WORD_CACHE_SIZE = 690_000
_MISSES_BEFORE_RESET = 10 * _WORD_CACHE_SIZE
_MAX_CACHED_WORD_LENGTH = 32
_IDLE_TIMEOUT_SECONDS = 20
_SPACING_PROBE = b" It's  two\nlines,\t12 words "
_LETTERS = "".join(
    letter
    for letter in map(chr, (*range(0x80), *range(0xC0, 0x100)))
    if letter.isalpha()
)
_MARKS = string.punctuation.replace("'", "")
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{re.escape(_MARKS)}]*)")

_idle_encoders: dict["Vocabulary", "Encoder"] = {}


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file that every executor can read, and the end-of-document token id.

    If ``plain_specials`` is set, special tokens that appear in a text are encoded as ordinary text.
    """

    path: str
    end_id: int
    plain_specials: bool = False


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise MissingInputError(
            "set TOKENIZER_DIR to the folder that holds the tokenizer files"
        )
    return f"{folder}/{name}"


class Encoder:
    """Encodes documents as token ids.

    If the tokenizer is whitespace-insensitive, a text's ids are the concatenated ids of its words.
    Each distinct word is then encoded once and cached, which is several times faster.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        with open_file(vocabulary.path) as file:
            tokenizer = Tokenizer.from_buffer(file.read())
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = vocabulary.plain_specials
        self._words = _TokenIdCache(tokenizer)
        self._end = _pack_ids([vocabulary.end_id])
        self._by_word = self._words.of_text(_SPACING_PROBE) == self._word_by_word(
            _SPACING_PROBE
        )

    def encode(self, text: bytes) -> bytes:
        """Return the token ids of a UTF-8 text, followed by the end-of-document id."""
        return (
            self._word_by_word(text) if self._by_word else self._words.of_text(text)
        ) + self._end

    def _word_by_word(self, text: bytes) -> bytes:
        return b"".join(map(self._words.__getitem__, text.split()))


@contextmanager
def borrowed_encoder(vocabulary: Vocabulary) -> Iterator[Encoder]:
    """Yield an encoder, reusing the previous task's encoder and its word cache if available.

    Idle encoders are evicted after a timeout, because workers are reused for other jobs.
    """
    encoder = _idle_encoders.pop(vocabulary, None) or Encoder(vocabulary)
    yield encoder
    _idle_encoders[vocabulary] = encoder
    eviction_timer = Timer(_IDLE_TIMEOUT_SECONDS, _idle_encoders.clear)
    eviction_timer.daemon = True
    eviction_timer.start()


class _TokenIdCache(dict):
    """Caches token ids for the first words seen, which include the frequent ones. Resets after too many misses.

    Normalization and pre-tokenization cost twice as much as the model itself. If the tokenizer normalizes Latin
    letters independently and splits off trailing punctuation, such words are passed directly to the model.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        def pre_tokenize(text: str) -> list[str]:
            normalized = (
                tokenizer.normalizer.normalize_str(text)
                if tokenizer.normalizer
                else text
            )
            return [
                part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            ]

        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._spelling = None
        self._misses = 0
        if tokenizer.pre_tokenizer:
            char_map = {
                ord(letter): "".join(pre_tokenize(letter)) for letter in _LETTERS
            }
            added_tokens = (
                token.content for token in tokenizer.get_added_tokens_decoder().values()
            )
            may_contain_added_token = any(
                _PLAIN_WORD.fullmatch(f"a{token}") for token in added_tokens
            )
            if (
                pre_tokenize(_LETTERS + _MARKS)
                == [_LETTERS.translate(char_map), *pre_tokenize(_MARKS)]
                and not may_contain_added_token
            ):
                self._spelling = char_map

    def of_text(self, text: bytes) -> bytes:
        return _pack_ids(
            self._tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids
        )

    def __missing__(self, word: bytes) -> bytes:
        match = self._spelling and _PLAIN_WORD.fullmatch(word.decode(errors="replace"))
        if not match:
            ids = self.of_text(word)
        elif match[2]:
            ids = self[match[1].encode()] + self[match[2].encode()]
        else:
            ids = _pack_ids(
                [
                    token.id
                    for token in self._model.tokenize(
                        match[1].translate(self._spelling)
                    )
                ]
            )
        self._misses += 1
        if self._misses % _MISSES_BEFORE_RESET == 0:
            self.clear()
        if len(self) < _WORD_CACHE_SIZE and len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
