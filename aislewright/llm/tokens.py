"""Batch tokenization that produces the same ids as encoding each full text with the ``tokenizers`` library."""

import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from aislewright.llm.batches import from_blobs, lengths_to_offsets

_WORD_CACHE_SIZE = 2**20
# Latin-1 letters and trailing punctuation: two pre-tokens that a word-level tokenizer passes to its model unchanged.
_PLAIN_WORD_PATTERN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!#$%&*,.:;?]*)")
# Byte-level vocabularies map unprintable bytes to code points starting at U+0100.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = {
    byte: 0x100 + index for index, byte in enumerate(_UNPRINTABLE_BYTES)
}
_PROBE_TEXT = " \n".join(
    f"Word{chr(code)}  {chr(code)}ing,\t" for code in range(0x21, 0x100)
)


class TextEncoder:
    """Encodes texts without special tokens.

    A tokenizer that lowercases and discards whitespace encodes a word the same way in any context, so ids are cached
    per distinct word. A probe text detects such tokenizers; all others fall back to encoding full texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = _WordIdCache(self._tokenizer)
        probe = pa.array([_PROBE_TEXT])
        self._is_word_level = np.array_equal(
            self._by_word(probe)[0], self._whole(probe)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        return self._by_word(texts) if self._is_word_level else self._whole(texts)

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [_encode_packed(self._tokenizer, text) for text in texts.to_pylist()]
        return from_blobs(pa.array(encoded, pa.binary()), np.uint32)

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._words) > _WORD_CACHE_SIZE:
            self._words.clear()
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        encoded_words = list(
            map(
                self._words.__getitem__, words.dictionary.to_numpy(zero_copy_only=False)
            )
        )
        ids, word_offsets = from_blobs(
            pa.array(encoded_words, pa.binary()).take(words.indices), np.uint32
        )
        return (
            ids,
            word_offsets[
                lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
            ],
        )


class _WordIdCache(dict):
    """Cache of packed token ids per word, computed on first lookup."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._tokenize_piece = tokenizer.model.tokenize

    def __missing__(self, word: str) -> bytes:
        plain_match = _PLAIN_WORD_PATTERN.fullmatch(word)
        if not plain_match:
            ids = _encode_packed(self._tokenizer, word)
        elif (letters := plain_match[1].lower()) != word:
            ids = self[letters] + self[plain_match[2]]
        else:
            piece = (
                word
                if word.isascii()
                else word.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
            )
            ids = array(
                "I", [token.id for token in self._tokenize_piece(piece)]
            ).tobytes()
        self[word] = ids
        return ids


def _encode_packed(tokenizer: Tokenizer, text: str) -> bytes:
    return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
