"""Encode text as token ids using a `tokenizers` definition file."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from chaintrail.llm.arrays import to_binary_array, get_binary_buffers, chunks
from chaintrail.llm.tasks import MEGABYTE
from chaintrail.llm.word_cache import WordCache
from chaintrail.llm.words import PUNCTUATION, Words, byte_class, encode_utf8

# DataFrames store each token id sequence as a binary value packed with this dtype.
TOKEN_DTYPE = np.dtype("<u4")
ENCODING_BATCH_BYTES = 2 * MEGABYTE

# A tokenizer with only these steps drops whitespace and never merges a letter with punctuation.
_PER_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PER_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# It also emits each digit as its own token regardless of context, so a digit can separate words.
_WORD_SEPARATOR = "0"
_IS_LETTER = byte_class(rb"[A-Za-z]")
_CACHED_WORDS = 550_000
_CACHED_BYTES = 64 * MEGABYTE
# Limit the input size: `tokenizers` encodings use on the order of a hundred bytes per token.
_BYTES_PER_CALL = 65_536
_BYTES_PER_TEXT = 2_048


@dataclass(frozen=True)
class Encoder:
    """A tokenizer definition and end-of-document token id. Executors need no access to the file."""

    definition: str
    end_id: int

    @classmethod
    def from_file(
        cls, filename: str, end_id: int, folder: str | None = None
    ) -> Encoder:
        """Load a tokenizer from `folder`, which defaults to `$TOKENIZER_DIR`."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], filename).read_text("utf-8"),
            end_id,
        )

    def largest_id(self) -> int:
        return max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and the text bounds.

        No special tokens are added and nothing is truncated. Null texts are treated as empty.
        """
        # The word cache uses much of a worker's memory budget, so release unused Arrow memory.
        pa.default_memory_pool().release_unused()
        ids, bounds = _load_tokenizer(self.definition).encode(encode_utf8(texts))
        return np.insert(ids, bounds[1:], self.end_id), bounds + np.arange(len(bounds))


def pack_token_ids(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack the token ids between consecutive bounds into binary values."""
    return to_binary_array(
        ids.astype(TOKEN_DTYPE, copy=False), bounds * TOKEN_DTYPE.itemsize
    )


class _CachingTokenizer:
    """Tokenizer wrapper that caches token ids per word when that is known to give the same ids."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        added_chars = "".join(token["content"] for token in config["added_tokens"])
        self._word_wise = _supports_word_caching(config) and not any(
            map(str.isspace, added_chars)
        )
        # Splitting on punctuation must not break an added token or make it a standalone word.
        self._is_cut_mark = PUNCTUATION.copy()
        self._is_cut_mark[list(f"_{added_chars}".encode())] = False
        can_use_separator = self._word_wise and _WORD_SEPARATOR not in added_chars
        self._divider_id = self._own_id(_WORD_SEPARATOR) if can_use_separator else None
        self._cache = WordCache(self._ask_words, _CACHED_WORDS, _CACHED_BYTES)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        if not self._word_wise:
            return _unpack_token_ids(self._ask(texts))
        words = Words.split(texts)
        punct_offsets = np.flatnonzero(
            np.frombuffer(words.data.translate(self._is_cut_mark), bool)
        )
        words = words.cut_at(punct_offsets[_IS_LETTER[words.octets[punct_offsets - 1]]])
        ids, word_bounds = _unpack_token_ids(self._cache.get(words))
        return ids, word_bounds[words.bounds]

    def _own_id(self, character: str) -> int | None:
        ids = self._tokenizer.encode(character, add_special_tokens=False).ids
        in_vocab = len(ids) == 1 and character in self._tokenizer.id_to_token(ids[0])
        return ids[0] if in_vocab else None

    def _ask_words(self, words: pa.Array) -> pa.Array:
        """Tokenize words, batching them into delimited texts to amortize the per-text overhead."""
        if self._divider_id is None:
            return self._ask(words.to_pylist())
        data, bounds = get_binary_buffers(words)
        word_bytes = words.to_numpy(zero_copy_only=False)
        separator = f" {_WORD_SEPARATOR} ".encode()
        batches = chunks(np.diff(bounds) + len(separator), _BYTES_PER_TEXT)
        ids, _ = _unpack_token_ids(
            self._ask([separator.join([*word_bytes[batch], b""]) for batch in batches])
        )
        # The separator digit can also occur inside words, so count and skip those occurrences.
        skip_counts = np.searchsorted(
            np.flatnonzero(data == ord(_WORD_SEPARATOR)), bounds[1:]
        )
        word_indices = np.arange(len(words))
        separator_indices = np.flatnonzero(ids == self._divider_id)[
            word_indices + skip_counts
        ]
        return pack_token_ids(
            np.delete(ids, separator_indices),
            np.append(0, separator_indices - word_indices),
        )

    def _ask(self, texts: list[bytes]) -> pa.Array:
        results = []
        for batch in chunks(np.fromiter(map(len, texts), np.int64), _BYTES_PER_CALL):
            strings = [text.decode(errors="replace") for text in texts[batch]]
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            results += [
                np.array(encoding.ids, TOKEN_DTYPE).tobytes() for encoding in encodings
            ]
        return pa.array(results, pa.large_binary())


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> _CachingTokenizer:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _CachingTokenizer(definition)


def _supports_word_caching(definition: dict) -> bool:
    normalizers = (definition["normalizer"] or {}).get("normalizers")
    pre_tokenizers = (definition["pre_tokenizer"] or {}).get("pretokenizers", [])
    return (
        normalizers == _PER_WORD_NORMALIZERS
        and pre_tokenizers[:1] == [_PER_WORD_SPLIT]
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and not definition["model"].get("dropout")
    )


def _unpack_token_ids(packed_ids: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = get_binary_buffers(packed_ids)
    return data.view(TOKEN_DTYPE), bounds // TOKEN_DTYPE.itemsize
