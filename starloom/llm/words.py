"""Vectorized word tokenization for batches of UTF-8 encoded texts."""

import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from starloom.llm.arrays import lengths_to_offsets, offsets_to_parent_indices

_SPACE = ord(" ")


def build_translation_table(pattern: bytes) -> bytes:
    """Build a translation table that lowercases A-Z and maps non-matching bytes to spaces."""
    table = (
        code if re.fullmatch(pattern, bytes([code])) else _SPACE for code in range(256)
    )
    return bytes(table).lower()


NON_WHITESPACE = build_translation_table(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = build_translation_table(rb"[0-9A-Za-z\x80-\xFF]")
ALPHABETIC = build_translation_table(rb"[A-Za-z\x80-\xFF]")


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, with nulls as empty byte strings."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def hash_bytes(values: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each byte string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, encode_utf8(values)), np.uint64, len(values)
    )


class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    `source` concatenates the texts, each terminated by a newline; `text_offsets` indexes into it.
    Word w is `source[starts[w]:ends[w]]`, and text t has the words `bounds[t]:bounds[t + 1]`.
    `packed` concatenates the lowercased words without separators; `offsets` indexes into it.
    """

    def __init__(self, texts: list[bytes], rule: bytes):
        self.source = b"\n".join([*texts, b""])
        self.text_offsets = lengths_to_offsets(
            np.array([len(text) + 1 for text in texts], np.int64)
        )
        normalized = np.frombuffer(self.source.translate(rule), np.uint8)
        in_word = normalized != _SPACE
        word_boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_offsets)
        self.packed = normalized[in_word]
        self.offsets = lengths_to_offsets(self.ends - self.starts)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return offsets_to_parent_indices(self.bounds)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.packed)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), buffers
        ).dictionary_encode()

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words."""
        return self._encoded.dictionary

    @property
    def ids(self) -> np.ndarray:
        """The vocabulary index of each word."""
        return self._encoded.indices.to_numpy()
