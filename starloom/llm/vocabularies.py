"""Pretrained tokenizers, loaded from files on the driver and serialized to executors."""

import base64
import os
from abc import ABC, abstractmethod
from functools import cached_property
from pathlib import Path

import numpy as np
import regex
import sentencepiece
import tiktoken
import tokenizers

from starloom.llm.arrays import lengths_to_offsets

# Pre-tokenization pattern expected by byte-level BPE rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return a tokenizer's path in `directory`, which defaults to `$TOKENIZER_DIR`."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"give the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


def parse_piece_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a `.tiktoken` file into a mapping from token bytes to merge rank."""
    entries = map(bytes.split, content.splitlines())
    return {base64.b64decode(piece): int(rank) for piece, rank in filter(None, entries)}


class Tokenizer(ABC):
    """Base class holding a tokenizer file's bytes. Each Python worker builds its encoder lazily."""

    def __init__(self, content: bytes):
        self._content = content

    @abstractmethod
    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Encode the whole text and return each token's start and end offsets in code points.

        A token that covers part of a multi-byte character spans the whole character. Strings that
        look like special tokens are encoded as ordinary text.
        """


def _to_code_point_offsets(
    text: str, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    if text.isascii():
        return starts, ends
    char_offsets = lengths_to_offsets(
        np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
    )
    return char_offsets[starts + 1] - 1, char_offsets[ends]


class _TiktokenTokenizer(Tokenizer):
    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        ranks = parse_piece_ranks(self._content)
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    @cached_property
    def _splitting(self) -> tiktoken.Encoding:
        return self._encoding(SPLIT_PATTERN)

    @cached_property
    def _merging(self) -> tiktoken.Encoding:
        return self._encoding("(?s).+")

    @cached_property
    def _lengths(self) -> np.ndarray:
        ranks = parse_piece_ranks(self._content)
        lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        lengths[list(ranks.values())] = list(map(len, ranks))
        return lengths

    def _encode(self, text: str) -> np.ndarray | list[int]:
        try:
            return self._splitting.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            # tiktoken's regex overflows its stack on a run of a million characters of one class.
            chunks = regex.findall(SPLIT_PATTERN, text)
            return [
                token
                for chunk in chunks
                for token in self._merging.encode_ordinary(chunk)
            ]

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        offsets = lengths_to_offsets(self._lengths[self._encode(text)])
        return _to_code_point_offsets(text, offsets[:-1], offsets[1:])


class _HuggingFaceTokenizer(Tokenizer):
    @cached_property
    def _encoder(self) -> tokenizers.Tokenizer:
        encoder = tokenizers.Tokenizer.from_buffer(self._content)
        encoder.encode_special_tokens = True
        encoder.no_truncation()
        encoder.no_padding()
        return encoder

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        offsets = self._encoder.encode(text, add_special_tokens=False).offsets
        return tuple(np.array(offsets, np.int64).reshape(-1, 2).T)


class _SentencePieceTokenizer(Tokenizer):
    @cached_property
    def _encoder(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._content)

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        offsets = self._encoder.encode(text, return_type="offset_mapping")["offsets"]
        return tuple(np.array(offsets, np.int64).reshape(-1, 2).T)


_TOKENIZERS_BY_EXTENSION = {
    ".tiktoken": _TiktokenTokenizer,
    ".json": _HuggingFaceTokenizer,
    ".model": _SentencePieceTokenizer,
}


def load_tokenizer(path: str) -> Tokenizer:
    """Load a `.tiktoken` rank file, a `tokenizers` `.json` file or a SentencePiece `.model`."""
    file = Path(path)
    if file.suffix not in _TOKENIZERS_BY_EXTENSION:
        raise ValueError(
            f"a tokenizer file ends in one of {list(_TOKENIZERS_BY_EXTENSION)}, unlike {path}"
        )
    return _TOKENIZERS_BY_EXTENSION[file.suffix](file.read_bytes())
