import random
from collections import Counter

import pytest

from rowferry.llm.mixing import assign_round_robin_weights, plan_mix, count_words
from tests.llm.corpus import with_clashing_columns
from tests.support import to_multiset, create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


@pytest.fixture(scope="module")
def sizes(spark):
    rng = random.Random(2)
    sources = ["B"] * 40 + ["a"] * 1500 + ["é"] * 700 + [None] * 760
    rows = [
        (doc_id, source, rng.randrange(20)) for doc_id, source in enumerate(sources)
    ]
    return create_df(spark, "doc_id bigint, source string, size bigint", rows)


@pytest.fixture(scope="module")
def mix(sizes):
    return plan_mix(
        sizes, assign_round_robin_weights(sizes, (5, 2, 1)), budget_share=1.5
    )


def test_assigns_weights_round_robin_by_code_point_with_nulls_last(sizes):
    assert dict(assign_round_robin_weights(sizes, (5, 2, 1)).collect()) == {
        "B": 5,
        "a": 2,
        "é": 1,
        None: 5,
    }


def test_redistributes_excess_budget_of_capped_sources_by_weight(mix):
    source_sizes = {row.source: row.source_size for row in mix.sources.collect()}
    remaining_budget = (
        1.5 * sum(source_sizes.values())
        - 2 * source_sizes["B"]
        - 2 * source_sizes[None]
    )
    assert dict(mix.sources.select("source", "target").collect()) == pytest.approx(
        {
            "B": 2 * source_sizes["B"],
            None: 2 * source_sizes[None],
            "a": remaining_budget * 2 / 3,
            "é": remaining_budget / 3,
        }
    )


def test_every_schedule_prefix_tracks_target_proportions(mix):
    targets = dict(mix.sources.select("source", "target").collect())
    budget = sum(targets.values())
    consumed = Counter()
    for row in mix.schedule.orderBy("start", "size").collect():
        assert row.start == consumed.total()
        consumed[row.source] += row.size
        progress = consumed.total() / budget
        assert all(
            abs(consumed[name] - progress * target) < 50
            for name, target in targets.items()
        )
    assert budget - 20 < consumed.total() <= budget


def test_copy_counts_match_schedule(mix, sizes):
    copies_df = mix.with_copies(sizes).filter("copies > 0").select("doc_id", "copies")
    assert to_multiset(copies_df) == to_multiset(mix.schedule.groupBy("doc_id").count())
    assert to_multiset(mix.apply(sizes).select("doc_id")) == to_multiset(
        mix.schedule.select("doc_id")
    )
    assert max(row.copies for row in copies_df.collect()) == 2


def test_schedule_is_independent_of_partitioning(mix, sizes, as_if_huge):
    repartitioned_mix = plan_mix(
        sizes.repartition(7),
        assign_round_robin_weights(sizes, (5, 2, 1)),
        budget_share=1.5,
    )
    assert to_multiset(repartitioned_mix.schedule) == to_multiset(mix.schedule)


def test_edge_cases(spark):
    rows = [(1, "a\tb\u00a0c  d", "s"), (2, None, "s"), (3, " ", "wordless")]
    rows += [(4, "x", "unweighted")]
    rows += [(5, "y z", None), (5, "y z", None), (None, "w " * 300_000, "s")]
    docs_df = with_clashing_columns(create_df(spark, DOCUMENTS_SCHEMA, rows))
    weights_df = create_df(
        spark,
        WEIGHTS_SCHEMA,
        [("s", 1.0), (None, 1.0), ("wordless", 1.0), ("absent", 9.0)],
    )
    word_counts_df = count_words(docs_df)
    plan = plan_mix(word_counts_df, weights_df, budget_share=5)

    assert to_multiset(
        plan.with_copies(word_counts_df).select("doc_id", "size", "copies")
    ) == to_multiset(
        [
            (1, 3, 2),
            (2, 0, 2),
            (3, 0, 0),
            (4, 1, 0),
            (5, 2, 2),
            (5, 2, 2),
            (None, 300_000, 2),
        ]
    )
    assert plan.apply(docs_df).columns == docs_df.columns
    assert plan.apply(docs_df).count() == 10


def test_empty_input(spark):
    word_counts_df = count_words(create_df(spark, DOCUMENTS_SCHEMA))
    assert (
        plan_mix(word_counts_df, assign_round_robin_weights(word_counts_df, [1]))
        .with_copies(word_counts_df)
        .count()
        == 0
    )
