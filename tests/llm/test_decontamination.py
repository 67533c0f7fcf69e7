import numpy as np
import pytest

from rowferry.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_leaks,
    mark_contaminated,
)
from rowferry.llm.simhash import HammingIndex, SlidingSimHash
from tests.llm.corpus import documents, replace_random_words, generate_words, text
from tests.support import to_multiset, create_df


def benchmark(spark, rows):
    return create_df(spark, "item_id bigint, text string", rows)


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 300, np.uint64)
    noise = np.packbits(rng.random((6000, 64)) < 0.09).view(np.uint64)
    queries = np.resize(fingerprints, 6000) ^ noise
    expected = np.argwhere(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert len(expected)
    assert set(zip(*HammingIndex(fingerprints, radius).near(queries))) == set(
        map(tuple, expected)
    )


@pytest.mark.parametrize("width", [1, 14, 255, 700])
def test_sliding_simhash_matches_bitwise_majority_vote(width):
    features = np.random.default_rng(width).integers(
        0, 2**64, 1500, np.uint64
    ) | np.uint64(5)
    bits = np.unpackbits(features.view(np.uint8)).reshape(-1, 64)
    expected = [
        2 * bits[i : i + width].sum(axis=0) > width for i in range(1501 - width)
    ]
    actual = SlidingSimHash(features, width).fingerprints(width)
    assert np.array_equal(actual, np.packbits(expected).view(np.uint64))


@pytest.mark.parametrize("words_per_block", [2**20, 400])
def test_finds_exact_matches_of_any_length_at_any_offset(spark, words_per_block):
    items = [
        (i, text(i, length))
        for i, length in enumerate([3, 5, 14, 18, 19, 31, 59, 300, 320])
    ]
    items.append((9, "solitary"))
    rows, expected = [(100, text(100, 30_000))], []
    for (item_id, item), word_offset in zip(
        items, [0, 1, 8190, 50_000, 5, 9, 8170, 40, 0, 3]
    ):
        prefix = text(200 + item_id, word_offset) + " "
        rows.append(
            (item_id, prefix + item + "%%% " + text(300 + item_id, 7 * (item_id % 2)))
        )
        start = len(prefix.encode())
        expected.append((item_id, item_id, 1.0, start, start + len(item.encode())))
    docs_df = documents(spark, rows)
    benchmark_df = benchmark(spark, items)
    assert to_multiset(
        find_leaks(docs_df, benchmark_df, words_per_block=words_per_block)
    ) == to_multiset(expected)


def test_finds_near_matches_but_not_partial_matches(spark):
    words = generate_words(1, 56)
    rows = [
        (seed, f"{text(seed, 20)} {replace_random_words(words, seed, 1)} end")
        for seed in range(10, 110)
    ]
    rows += [
        (1, " ".join(words[:30])),
        (2, " ".join(words[30:])),
        (3, " ".join(sorted(words))),
    ]
    rows += [
        (4, replace_random_words(words, 4, 9)),
        (5, ",\n".join(words).replace("a", "A")),
    ]
    benchmark_df = benchmark(spark, [(1, " ".join(words)), (2, text(2, 45))])
    leaks_df = find_leaks(documents(spark, rows), benchmark_df, MatchConfig(radius=11))
    matched_ids = {row.doc_id for row in leaks_df.collect()}
    assert matched_ids & set(range(10)) == {5}
    assert len(matched_ids) > 95


def test_default_config_has_high_recall_on_edited_items(spark):
    """Each item retains over 80% of its shingles after a one-word edit."""
    items = [generate_words(seed, 30 + seed) for seed in range(30)]
    rows = [
        (n, f"{text(100 + n, 20)} {replace_random_words(items[n % 30], n, 1)} end")
        for n in range(600)
    ]
    benchmark_df = benchmark(spark, list(enumerate(map(" ".join, items))))
    leaks = find_leaks(documents(spark, rows), benchmark_df).collect()
    assert all(leak.item_id == leak.doc_id % 30 for leak in leaks)
    assert len(leaks) >= 0.98 * len(rows)


def test_downweights_boilerplate_shared_by_all_items(spark):
    template = text(1, 50)
    benchmark_df = benchmark(
        spark, [(i, f"{template} {text(10 + i, 8)}") for i in range(40)]
    )
    rows = [(1, f"{template} {text(2, 30)}"), (2, f"{template} {text(13, 8)}")]
    leaks_df = find_leaks(documents(spark, rows), benchmark_df, MatchConfig(radius=15))
    assert to_multiset(leaks_df.select("doc_id", "item_id")) == to_multiset([(2, 3)])


def test_edge_cases(spark, as_if_huge):
    item = text(1, 20)
    benchmark_df = benchmark(
        spark, [(7, item), (7, item), (6, item), (8, None), (9, "?!"), (None, "x y")]
    )
    rows = [(1, None), (2, ""), (3, f"{item} {item}"), (4, item), (4, item), (5, "x y")]
    docs_df = documents(spark, [*rows, (None, item)])
    leaks_df = find_leaks(docs_df, benchmark_df)

    marked_df = mark_contaminated(docs_df, leaks_df).select(
        "doc_id", "contaminated", "n_items", "item_id"
    )
    assert to_multiset(marked_df) == to_multiset(
        [
            *[(1, False, 0, None), (2, False, 0, None), (None, False, 0, None)],
            *[(3, True, 2, 6), (4, True, 2, 6), (4, True, 2, 6), (5, True, 0, None)],
        ]
    )
    assert leaks_df.filter("doc_id IS NULL").count() == 2
    clean_df = drop_contaminated(docs_df, leaks_df)
    assert clean_df.columns == docs_df.columns
    assert to_multiset(clean_df.select("doc_id")) == to_multiset([(1,), (2,), (None,)])


def test_empty_corpus_or_benchmark(spark):
    assert find_leaks(documents(spark, []), benchmark(spark, [(1, "a b")])).count() == 0
    assert find_leaks(documents(spark, [(1, "a b")]), benchmark(spark, [])).count() == 0
