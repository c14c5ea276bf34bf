"""Tokenization with a per-word cache, producing the same ids as the underlying tokenizer.

Many tokenizers treat whitespace purely as a word separator. For those, each distinct word is
encoded only once, and plain words (Latin letters plus trailing punctuation) go directly to the
tokenizer's model. A probe text checks for this behaviour; other tokenizers encode full texts.
"""

from __future__ import annotations

import functools
import re
import string
import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from orderloom.llm.arrays import to_list_array, split_words

ID_BYTES = 4
MAX_CACHED_WORDS = 800_000
MAX_CACHED_WORD_BYTES = 16 << 20

LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
PUNCTUATION = "!#$%&)*,.:;?"
_PLAIN_WORD = re.compile(f"([{LETTERS}]+)([{PUNCTUATION}]+)?")
_PROBE_TEXT = f" It's  2 o'clock,\n\tso\r\nGO. {LETTERS}{PUNCTUATION} ".encode()


def ids_to_bytes(ids: list[int]) -> bytes:
    """Serialise token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder:
    """Caching tokenizer built from a JSON `definition`. Does not add special tokens."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._model = self._tokenizer.model
        self._spelling = {
            ord(char): self._as_model_sees(char) for char in LETTERS + PUNCTUATION
        }
        self._words: dict[bytes, bytes] = {}
        self._word_bytes = 0
        self._wordwise = b"".join(
            self._look_up(_PROBE_TEXT.split())
        ) == self._encode_whole(_PROBE_TEXT)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token ids of each binary text, serialised with `ids_to_bytes`."""
        if not self._wordwise:
            return [self._encode_whole(text) for text in texts.to_pylist()]
        codes, text_indices, vocabulary = split_words(texts)
        ids_by_word = pa.array(self._look_up(vocabulary), pa.binary()).take(codes)
        ids_by_text = to_list_array(
            np.searchsorted(text_indices, np.arange(len(texts) + 1)), ids_by_word
        )
        return pc.binary_join(ids_by_text, b"").to_pylist()

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        if (
            len(self._words) > MAX_CACHED_WORDS
            or self._word_bytes > MAX_CACHED_WORD_BYTES
        ):
            self._words, self._word_bytes = {}, 0
        get_cached = self._words.get
        return [get_cached(word) or self._learn(word) for word in words]

    def _learn(self, word: bytes) -> bytes:
        if match := _PLAIN_WORD.fullmatch(word.decode(errors="replace")):
            parts = (part.translate(self._spelling) for part in match.groups() if part)
            ids = ids_to_bytes(
                [token.id for part in parts for token in self._model.tokenize(part)]
            )
        else:
            ids = self._encode_whole(word)
        self._words[word] = ids
        self._word_bytes += len(word)
        return ids

    def _encode_whole(self, text: bytes) -> bytes:
        decoded = text.decode(errors="replace")
        return ids_to_bytes(
            self._tokenizer.encode(decoded, add_special_tokens=False).ids
        )

    def _as_model_sees(self, char: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        char = normalizer.normalize_str(char) if normalizer else char
        return (
            "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(char))
            if pre_tokenizer
            else char
        )


@functools.lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return one encoder per worker process, so its word cache is reused across tasks."""
    return Encoder(definition)
