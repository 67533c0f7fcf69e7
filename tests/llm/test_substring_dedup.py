import random
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rowferry.llm import passages, substring_dedup, suffix_sort
from rowferry.llm.substring_dedup import remove_spans, find_duplicate_spans
from rowferry.llm.suffix_keys import Block, CoverTupleKeys, PrefixKeys
from rowferry.llm.support.byte_strings import count_below, rank_strings
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    documents,
    replace_random_words,
    generate_words,
    text,
)
from tests.support import to_multiset


def brute_force_substring_dedup(rows, length):
    seen, removal_masks = set(), {}
    for doc_id, doc_text in sorted({row for row in rows if row[0] is not None}):
        data = (doc_text or "").encode()
        removal_masks[doc_id] = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_masks[doc_id][start : start + length] = True
            seen.add(data[start : start + length])
    for doc_id, doc_text in rows:
        data = np.frombuffer((doc_text or "").encode(), np.uint8)
        is_removed = removal_masks.get(doc_id, np.zeros(len(data), bool))
        span_bounds = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).tolist()
        yield doc_id, tuple(zip(span_bounds[::2], span_bounds[1::2])), data[
            ~is_removed
        ].tobytes()


def check(spark, rows, length=100):
    docs_df = documents(spark, rows)
    deduped_df = remove_spans(docs_df, find_duplicate_spans(docs_df, min_bytes=length))
    actual = [
        (row.doc_id, tuple(map(tuple, row.spans)), row.kept_bytes)
        for row in deduped_df.collect()
    ]
    assert to_multiset(actual) == to_multiset(
        list(brute_force_substring_dedup(rows, length))
    )
    assert set(CLASHING_COLUMNS) < set(deduped_df.columns)


@pytest.fixture
def many_small_ranges(monkeypatch):
    monkeypatch.setattr(passages, "BYTES_PER_BLOCK", 3000)
    monkeypatch.setattr(suffix_sort, "KEYS_PER_RANGE", 2000)


@settings(deadline=None)
@given(st.text("\0ab", min_size=30, max_size=120), st.integers(5, 16))
def test_merged_suffix_ranks_match_prefix_sort_order(chars, depth):
    data = chars.encode()
    block = Block(data, np.arange(len(data), 0, -1, np.uint16).tobytes(), [], b"")
    prefix_keys = PrefixKeys(1, CoverTupleKeys.depth_below(depth), 3)
    sampled = prefix_keys.of(block)
    ranks = np.zeros(sampled.count, ">u2")
    ranks[sampled.positions] = prefix_keys.ranks(sampled.keys)

    tuple_keys = CoverTupleKeys(0, depth, 1, 2)
    merged_ranks = tuple_keys.ranks(
        tuple_keys.of(replace(block, ranks=ranks.tobytes())).keys
    )
    prefixes = [data[start : start + depth] for start in range(len(data) - depth + 1)]
    assert merged_ranks.tolist() == [
        sorted(prefixes).index(prefix) for prefix in prefixes
    ]


@pytest.mark.parametrize("width", [1, 7, 8, 9, 14, 15, 40])
@pytest.mark.parametrize("count", [0, 1, 3000])
def test_numeric_string_ranking_matches_byte_order(width, count):
    byte_values = np.random.default_rng(width).choice(
        [0, 1, 255], count * width, p=[0.9, 0.05, 0.05]
    )
    strings = byte_values.astype(np.uint8).view(f"S{width}")
    assert np.array_equal(
        rank_strings(strings), np.searchsorted(np.sort(strings), strings)
    )
    for sorted_sample in (strings[:0], np.sort(strings[::7])):
        assert np.array_equal(
            count_below(strings, sorted_sample), np.searchsorted(sorted_sample, strings)
        )


def test_handles_edge_case_rows(spark):
    ascii_text = text(1, 80).replace("é", "e")
    long_text = text(2, 25_000)
    rows = [
        (5, ascii_text),
        (6, f"#{ascii_text[7:106]}#"),
        (7, f"#{ascii_text[7:107]}#"),
    ]
    rows += [(-1, ascii_text[200:300]), (8, ascii_text[:60]), (9, ascii_text[60:150])]
    rows += [
        (10, None),
        (11, ""),
        (12, "short"),
        (13, "short"),
        (14, "é" * 200),
        (15, "\0" * 101),
    ]
    rows += [
        (16, long_text),
        (17, f"new {long_text} new"),
        (18, long_text),
        (None, long_text[:500]),
    ]
    rows += [(19, f"{text(3, 50)} {long_text[900:1200]}")] * 2
    check(spark, rows)


def test_handles_empty_input(spark):
    check(spark, [])


def test_handles_near_duplicates_and_skewed_passage(
    spark, as_if_huge, many_small_ranges
):
    frequent_passage = text(1, 25)
    words = generate_words(2, 200)
    rows = [
        (i, f"{text(100 + i, i % 9)} {frequent_passage} {text(400 + i, 5)}")
        for i in range(150)
    ]
    rows += [(1000 - i, replace_random_words(words, i, i % 12)) for i in range(40)]
    check(spark, rows)


def test_block_local_duplicate_suffixes_skip_final_shuffle(spark, monkeypatch):
    df_class = type(spark.range(0))
    shuffled_counts = []
    original_group_by = df_class.groupBy

    def group_by_spy(rows, *keys):
        if "doc_ids" in rows.columns:
            shuffled_counts.append(
                rows.select(F.sum(F.length("doc_ids"))).first()[0] // 8
            )
        return original_group_by(rows, *keys)

    monkeypatch.setattr(df_class, "groupBy", group_by_spy)
    rows = [(i, f"{i} {text(i // 2, 400)} {i}") for i in range(20)]
    check(spark, [*rows, (20, text(0, 20))])
    (suffix_count,) = shuffled_counts
    assert suffix_count < 200


def test_handles_blocks_with_large_partition_ids(spark, monkeypatch):
    def find_with_offset_block_ids(blocks_df, depth, scratch):
        offset_df = blocks_df.withColumn("block", col("block") + (10**6 << 32))
        return suffix_sort.later_occurrences(scratch.pin(offset_df), depth, scratch)

    monkeypatch.setattr(
        substring_dedup, "later_occurrences", find_with_offset_block_ids
    )
    check(spark, [(i, f"{i} {text(1, 30)}") for i in range(3)], 14)


@pytest.mark.parametrize("length", [11, 100, 330])
def test_finds_duplicates_at_every_distance_within_passage(spark, length):
    rows = []
    for gap in range(27):
        substring = text(gap, length).replace("é", "e")[: length + gap % 3]
        passage = f"{substring}{'-' * (gap - gap % 3)}{substring}"
        rows += [(gap, f"<{passage}>"), (100 + gap, f"[{passage}]")]
    check(spark, rows, length)


@pytest.mark.parametrize("length", [3, 14, 330])
def test_matches_brute_force_at_different_recursion_depths(
    spark, many_small_ranges, length
):
    rng = random.Random(length)
    fragments = [
        "".join(rng.choices("abcdefgh", k=rng.randint(1, length))) for _ in range(9)
    ]
    check(spark, [(i, "".join(rng.choices(fragments, k=8))) for i in range(40)], length)
