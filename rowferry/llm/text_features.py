"""Language-agnostic document features for separating prose from low-quality text."""

import math
import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from rowferry.llm.support.arrays import slice_by_size
from rowferry.llm.support.words import WHITE_SPACE, TokenizedWords

_PROSE_PUNCTUATION = ".,;:?'\"()-"
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "white_space": WHITE_SPACE,
    "line_breaks": "\n",
    "prose_marks": _PROSE_PUNCTUATION,
    "exclamations": "!",
    "symbols": "".join(sorted(set(string.punctuation) - set(_PROSE_PUNCTUATION + "!"))),
}
_RATIO_FEATURES = (
    *_BYTE_CLASSES,
    "short_words",
    "long_words",
    "echoed_words",
    "repeated_words",
    "repeated_triples",
)

# The square-root features make a linear model more sensitive to changes in a ratio near zero.
FEATURES = (
    "log_words",
    *_RATIO_FEATURES,
    *(f"root_{name}" for name in _RATIO_FEATURES),
)

_BYTE_CLASS_MASKS = np.array(
    [[chr(byte) in chars for byte in range(256)] for chars in _BYTE_CLASSES.values()]
)
_SHORT_WORD_BYTES = 3
_LONG_WORD_BYTES = 20
_BYTES_PER_BATCH = 2**19


def text_features(text: Column) -> Column:
    """Return the ``FEATURES`` values as an array column. Null or empty text yields all zeros."""

    @arrow_udf("array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        features = np.zeros((len(texts), len(FEATURES)), np.float32)
        for row_slice in slice_by_size(texts, _BYTES_PER_BATCH):
            features[row_slice] = _compute_features(
                texts[row_slice].fill_null(b"").to_pylist()
            )
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(FEATURES), features.ravel()
        )

    return extract_features(text.cast("binary"))


def _compute_features(texts: list[bytes]) -> np.ndarray:
    words = TokenizedWords.of(texts)
    rows = []
    for text, (start, end), unique_words, unique_trigrams in zip(
        texts,
        pairwise(words.bounds),
        words.shingle_sets(1),
        words.shingle_sets(3),
        strict=True,
    ):
        hashes = words.hashes[start:end]
        lengths = words.lengths[start:end]
        byte_counts = _BYTE_CLASS_MASKS @ np.bincount(
            np.frombuffer(text, np.uint8), minlength=256
        )
        word_counts = np.array(
            [
                np.count_nonzero(lengths <= _SHORT_WORD_BYTES),
                np.count_nonzero(lengths >= _LONG_WORD_BYTES),
                np.count_nonzero(hashes[1:] == hashes[:-1]),
                len(hashes) - len(unique_words),
                max(len(hashes) - 2 - len(unique_trigrams), 0),
            ]
        )
        ratios = np.append(
            byte_counts / max(len(text), 1), word_counts / max(len(hashes), 1)
        )
        rows.append(
            np.concatenate(([math.log1p(len(hashes))], ratios, np.sqrt(ratios)))
        )
    return np.array(rows)
