"""Encode batches of texts as token ids with a ``tokenizers`` vocabulary."""

from __future__ import annotations

import string
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rowferry.llm.support.arrays import to_binary_array, sizes_to_offsets

# The concatenated token ids of all texts, and each text's start offset followed by the total count.
EncodedBatch = tuple[np.ndarray, np.ndarray]

_CACHED_WORDS = 2**19
_MAX_CACHED_WORD_LENGTH = 64

# UTF-8 lead bytes of U+0300 to U+037F.
_COMBINING_MARK_LEAD_BYTES = (b"\xcc", b"\xcd")

_LETTER, _MARK = 1, 2
_BYTE_KINDS = bytes(
    _LETTER * (chr(byte) in string.ascii_lowercase)
    + _MARK * (chr(byte) in string.punctuation)
    for byte in range(256)
)


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer that is shipped with each task, so executors need no file access.

    Attributes:
        by_word: Whether the tokenizer ignores case and whitespace and splits words where
            punctuation follows a letter. If so, each task encodes every distinct word only once,
            which produces the same ids about ten times faster. ``from_file`` checks this against
            a sample text.
    """

    definition: str
    size: int
    by_word: bool

    @classmethod
    def from_file(cls, path: str | PathLike, *, by_word: bool = False) -> Vocabulary:
        definition = Path(path).read_text(encoding="utf-8")
        tokenizer = _tokenizer(definition)
        sample = pa.array([" Two  WORDS,\tit's\n\n42 (once)\r\nagain\v\f. "])
        if by_word and not np.array_equal(
            _WordCache(tokenizer).encode(sample)[0], _encode_texts(tokenizer, sample)[0]
        ):
            raise ValueError(f"{path} does not encode word by word")
        return cls(definition, max(tokenizer.get_vocab().values()) + 1, by_word)

    def encoder(self) -> Callable[[pa.Array], EncodedBatch]:
        """Return a per-task function that encodes whole texts without adding special tokens."""
        # In a reused worker, Arrow retains memory freed by earlier tasks. Release it so that
        # Python objects can use it.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()
        tokenizer = _tokenizer(self.definition)
        return (
            _WordCache(tokenizer).encode
            if self.by_word
            else partial(_encode_texts, tokenizer)
        )


class _WordCache(dict[str, bytes]):
    """Cache of packed token ids, keyed by word.

    When full, it evicts the most recently added words, which tend to be the rarest.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._special = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]

    def encode(self, texts: pa.Array) -> EncodedBatch:
        word_lists = pc.ascii_split_whitespace(self._with_fewer_forms(texts))
        dict_encoded = pc.dictionary_encode(word_lists.flatten())
        unique_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ids_per_word = pa.array(
            [self[word] for word in unique_words], pa.binary()
        ).take(dict_encoded.indices)
        offsets = (
            sizes_to_offsets(pc.binary_length(ids_per_word).to_numpy())[
                word_lists.offsets
            ]
            // 4
        )
        return np.frombuffer(ids_per_word.buffers()[2], np.uint32, offsets[-1]), offsets

    def __missing__(self, word: str) -> bytes:
        if (
            word.isascii()
            and word.isalpha()
            and word.islower()
            and word not in self._special
        ):
            ids = [token.id for token in self._model.tokenize(word)]
        else:
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        packed = array("I", ids).tobytes()
        if len(self) >= _CACHED_WORDS:
            for _ in range(_CACHED_WORDS // 8):
                self.popitem()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = packed
        return packed

    def _with_fewer_forms(self, texts: pa.Array) -> pa.Array:
        """Normalize ``Word,`` to ``word ,`` to reduce the number of distinct words.

        Texts are left unchanged if normalization could alter their tokens: those containing a
        special token or combining accents, whose Unicode composition depends on case.
        """
        text_bytes = texts.cast(pa.binary()).to_pylist()
        lowercased = b"".join(text_bytes).lower()
        byte_kinds = np.frombuffer(lowercased.translate(_BYTE_KINDS), np.uint8)
        split_points = (
            np.flatnonzero((byte_kinds[:-1] == _LETTER) & (byte_kinds[1:] == _MARK)) + 1
        )
        offsets = sizes_to_offsets([len(text) for text in text_bytes])
        with_spaces = np.insert(
            np.frombuffer(lowercased, np.uint8), split_points, ord(" ")
        )
        normalized = to_binary_array(
            with_spaces, offsets + np.searchsorted(split_points, offsets)
        ).view(pa.string())
        unsafe_patterns = [
            *_COMBINING_MARK_LEAD_BYTES,
            *(token.encode().lower() for token in self._special),
        ]
        keep_original = [
            any(lowercased.find(x, *span) >= 0 for x in unsafe_patterns)
            for span in pairwise(offsets)
        ]
        return (
            pc.if_else(keep_original, texts, normalized)
            if any(keep_original)
            else normalized
        )


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> EncodedBatch:
    ids_per_text = [
        np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        for text in texts.to_pylist()
    ]
    return np.concatenate(ids_per_text), sizes_to_offsets(
        [len(ids) for ids in ids_per_text]
    )


def _tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
