"""Compute 64-bit hashes of the words and word shingles in a batch of UTF-8 texts."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from rowferry.llm.support.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    hash_spans,
    find_run_starts,
)

WHITE_SPACE = " \t\n\v\f\r"
WHITE_SPACE_AND_PUNCTUATION = WHITE_SPACE + string.punctuation


@dataclass(frozen=True)
class TokenizedWords:
    """The words of a batch of texts, stored as flat arrays.

    Attributes:
        hashes: Hash of each word after ASCII lowercasing.
        starts: Byte offset of each word within its text.
        lengths: Length of each word in bytes.
        bounds: Index of each text's first word, followed by the total word count.
    """

    hashes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: Sequence[bytes], separators: str = WHITE_SPACE
    ) -> TokenizedWords:
        """Split texts on runs of ``separators``, which must be ASCII and include the space."""
        translation_table = bytes.maketrans(
            (string.ascii_uppercase + separators).encode(),
            (string.ascii_lowercase + " " * len(separators)).encode(),
        )
        data = b" ".join([b"", *texts, b""]).translate(translation_table)
        in_word = np.frombuffer(data, np.uint8) != ord(" ")
        edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = edges[::2]
        lengths = edges[1::2] - edges[::2]
        text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        bounds = np.searchsorted(starts, text_starts)
        relative_starts = starts - np.repeat(text_starts[:-1], np.diff(bounds))
        return cls(hash_spans(data, starts, lengths), relative_starts, lengths, bounds)

    def shingle_sets(self, size: int) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct shingle hashes of each text.

        A non-empty text with fewer than ``size`` words is treated as a single shingle.
        """
        shingles = ngram_hashes(self.hashes, size)
        for start, end in pairwise(self.bounds.tolist()):
            if end - start >= size:
                text_shingles = np.sort(shingles[start : end - size + 1])
                yield text_shingles[find_run_starts(text_shingles)]
            else:
                yield ngram_hashes(self.hashes[start:end], max(end - start, 1))


def ngram_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a hash for each sliding window of ``size`` consecutive word hashes."""
    num_ngrams = max(len(word_hashes) - size + 1, 0)
    hashes = word_hashes[:num_ngrams].copy()
    for offset in range(1, size):
        hashes *= GOLDEN_RATIO_64
        hashes += word_hashes[offset : offset + num_ngrams]
    return hashes
