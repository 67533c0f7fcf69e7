"""Helpers for building small synthetic test corpora."""

import random
import re
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

Row = tuple[int | None, str | None]

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    *(
        "_part",
        "_block",
        "_bitmap",
        "_range",
        "_salt",
        "_carried_0",
        "a.b",
        "digest",
        "size",
    ),
    *(
        "key",
        "line",
        "lines",
        "keep",
        "rank",
        "features",
        "score",
        "start",
        "count",
        "copies",
    ),
)

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark: SparkSession, rows: Sequence[Row]) -> DataFrame:
    """Create a multi-partition DataFrame with ``doc_id``, ``text`` and ``CLASHING_COLUMNS``."""
    return with_clashing_columns(create_df(spark, "doc_id bigint, text string", rows))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.repartition(3).select(
        "*", *(lit("mine").alias(name) for name in CLASHING_COLUMNS)
    )


def generate_words(seed: int, count: int) -> list[str]:
    """Generate random words. Different seeds produce no shared word sequences."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopé", k=rng.randint(2, 11)))
        for _ in range(count)
    ]


def text(seed: int, count: int) -> str:
    return " ".join(generate_words(seed, count))


def replace_random_words(words: Sequence[str], seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words and return the joined text."""
    edited_words = list(words)
    rng = random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        edited_words[index] = f"edit{rng.getrandbits(40)}"
    return " ".join(edited_words)


def ascii_lower(value: str) -> str:
    return value.translate(_ASCII_LOWER_TABLE)


def split_words(value: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", ascii_lower(value or ""))
