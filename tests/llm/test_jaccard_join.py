import random
from itertools import combinations, pairwise

import pytest

from rowferry.llm import jaccard_join
from rowferry.llm.jaccard_join import (
    SimilarityConfig,
    deduplicate_by_cluster,
    find_similar_pairs,
    cluster_documents,
)
from rowferry.llm.support.components import find_connected_components
from rowferry.runtime.scratch import ScratchDir
from tests.llm.corpus import (
    documents,
    replace_random_words,
    generate_words,
    text,
    split_words,
)
from tests.support import to_multiset, create_df


def shingles(doc_text, size):
    words = split_words(doc_text)
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, 1))
        if words
    }


def brute_force_similar_pairs(shingle_sets, threshold_percent):
    return [
        (id_a, id_b, len(set_a & set_b) / len(set_a | set_b))
        for (id_a, set_a), (id_b, set_b) in combinations(
            sorted(shingle_sets.items()), 2
        )
        if set_a and 100 * len(set_a & set_b) >= threshold_percent * len(set_a | set_b)
    ]


def smallest_reachable(doc_ids, edges):
    components = {doc_id: {doc_id} for doc_id in doc_ids}
    for a, b, *_ in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return {doc_id: min(members) for doc_id, members in components.items()}


def make_overlapping_documents():
    """Generate lightly edited, overlapping slices of a few texts, so many pairs are near any threshold."""
    rng, rows = random.Random(4), []
    for doc_id in rng.sample(range(-100, 900), 300):
        start = rng.randrange(120)
        words = generate_words(rng.randrange(3), 200)[
            start : start + rng.randint(40, 70)
        ]
        rows.append(
            (doc_id, replace_random_words(words, rng.randrange(40), rng.randrange(2)))
        )
    return rows


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(shingle_words=1, percent=87)]
)
def test_clusters_match_brute_force(spark, as_if_huge, monkeypatch, similarity):
    monkeypatch.setattr(jaccard_join, "_HOLDERS_PER_TILE", 8)
    rows = make_overlapping_documents()
    shingle_sets = {
        doc_id: shingles(doc_text, similarity.shingle_words)
        for doc_id, doc_text in rows
    }
    roots = smallest_reachable(
        shingle_sets, brute_force_similar_pairs(shingle_sets, similarity.percent)
    )
    clusters_df = cluster_documents(documents(spark, rows), similarity)
    assert to_multiset(clusters_df) == to_multiset(
        [
            (doc_id, len(shingle_sets[doc_id]), 1, roots[doc_id])
            for doc_id in shingle_sets
        ]
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = make_overlapping_documents()
    rows.append((1000, rows[0][1]))
    pairs_df, members_df = find_similar_pairs(
        documents(spark, rows), SimilarityConfig(percent=60)
    )
    set_ids = dict(members_df.select("doc_id", "set_id").collect())
    shingle_sets = {
        doc_id: shingles(doc_text, 5)
        for doc_id, doc_text in rows
        if set_ids[doc_id] == doc_id
    }
    assert set_ids[1000] == set_ids[rows[0][0]]
    assert to_multiset(pairs_df) == to_multiset(
        brute_force_similar_pairs(shingle_sets, 60)
    )


def test_edge_cases(spark):
    short_doc = generate_words(1, 14)
    long_doc = generate_words(2, 150_000)
    rows = [
        (1, " ".join(short_doc)),
        (2, " ".join(short_doc[:12])),
        (3, " ".join(short_doc[3:])),
    ]
    rows += [
        (4, None),
        (5, ""),
        (6, " \n"),
        (7, "A\tb"),
        (8, "a B "),
        (9, "a b c"),
        (10, "É"),
    ]
    rows += [
        (11, "é"),
        (12, " ".join(long_doc)),
        (13, replace_random_words(long_doc, 1, 500)),
        (None, "a b"),
    ]
    rows += [(14, "twice"), (14, "twice"), (15, "other"), (15, text(15, 9))]
    docs_df = documents(spark, rows)
    clusters_df = cluster_documents(docs_df)

    duplicate_of = {2: 1, 8: 7, 13: 12}
    shingle_counts = {
        1: 10,
        2: 8,
        3: 7,
        4: 0,
        5: 0,
        6: 0,
        12: 149_996,
        13: 149_996,
        15: 5,
    }
    assert to_multiset(clusters_df) == to_multiset(
        [
            (i, shingle_counts.get(i, 1), 1 + (i > 13), duplicate_of.get(i, i))
            for i in range(1, 16)
        ]
    )
    deduped_df = deduplicate_by_cluster(docs_df, clusters_df)
    assert deduped_df.columns == docs_df.columns
    expected = {row for row in rows if row[0] not in duplicate_of} - {(15, "other")}
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        list(expected)
    )


def test_empty_input(spark):
    assert cluster_documents(documents(spark, [])).count() == 0


def test_large_near_duplicate_cluster_avoids_quadratic_pairing(spark, monkeypatch):
    pair_counts = []
    original_pairs = jaccard_join._JaccardSelfJoin._pairs

    def spy_pairs(self_join, postings_df, probes_df):
        pairs_df = original_pairs(self_join, postings_df, probes_df)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(jaccard_join._JaccardSelfJoin, "_pairs", spy_pairs)
    words = generate_words(1, 150)
    docs_df = documents(
        spark,
        [(doc_id, replace_random_words(words, doc_id, 1)) for doc_id in range(3000)],
    )
    assert to_multiset(
        cluster_documents(docs_df).groupBy("component_id").count()
    ) == to_multiset([(0, 3000)])
    assert sum(pair_counts) < 20 * 3000


def test_connected_components_maps_long_chain_to_min_node(spark):
    nodes = random.Random(5).sample(range(1000), 60)
    edges = [(max(pair), min(pair)) for pair in pairwise(nodes)] + [(2001, 2000)]
    components_df = find_connected_components(
        create_df(spark, "child bigint, parent bigint", edges),
        ScratchDir.lasting(spark),
    )
    min_node = min(nodes)
    assert to_multiset(components_df) == to_multiset(
        [(node, min_node) for node in nodes if node != min_node] + [(2001, 2000)]
    )
