import numpy as np
import pytest
from pyspark.sql.functions import lit

from rowferry.llm import quality
from rowferry.llm.text_features import FEATURES
from tests.llm.corpus import documents, generate_words, text
from tests.support import to_multiset, create_df

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_synthetic_text(doc_id):
    """Generate a document's text, corrupting every fourth one in one of three ways."""
    words = generate_words(doc_id, 40 + doc_id % 50)
    if doc_id % 4:
        return " ".join(words) + "."
    return [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:2] * 30)][
        doc_id % 3
    ]


@pytest.fixture(scope="module")
def measured(spark):
    return quality.extract_features(
        documents(spark, [(i, make_synthetic_text(i)) for i in range(400)])
    )


@pytest.fixture(scope="module")
def labels(spark):
    label_rows = [(i, int(i % 4 > 0)) for i in range(120)]
    return create_df(
        spark, LABELS_SCHEMA, [*label_rows, (1, 1), (200, None), (None, 0), (9999, 0)]
    )


@pytest.fixture(scope="module")
def trained(measured, labels):
    return quality.train_filter(measured, labels, threshold=0.3)


def test_classifies_unlabelled_documents_correctly(trained, measured):
    predictions = trained.judge(measured).collect()
    assert all(
        row.predicted == (row.doc_id % 4 > 0) == (row.score >= 0.3)
        for row in predictions
    )
    assert trained.reject_share == 0.25


def test_calibration_matches_target_rejection_rate(trained, measured, labels):
    strict_filter = quality.calibrate_filter(
        measured, labels, trained.weights, reject_share=0.6
    )
    rejected_count = strict_filter.judge(measured).filter("predicted = 0").count()
    assert (
        rejected_count / 400
        == strict_filter.reject_share
        == pytest.approx(0.59, abs=0.02)
    )


def test_fit_weights_recovers_true_weights_from_noisy_preferences(spark):
    rng = np.random.default_rng(0)
    true_weights = rng.normal(0, 0.3, len(FEATURES))
    features = rng.normal(size=(500, len(FEATURES)))
    left, right = rng.integers(0, 500, (2, 30_000))
    left_wins = rng.random(30_000) < 1 / (
        1 + np.exp((features[right] - features[left]) @ true_weights)
    )
    pairs = np.where(left_wins, [left, right], [right, left]).T.tolist()
    weights = quality.fit_weights(
        create_df(
            spark,
            "doc_id bigint, features array<float>",
            list(enumerate(features.tolist())),
        ),
        create_df(spark, "winner bigint, loser bigint", pairs),
        max_pairs=20_000,
    )
    assert weights == pytest.approx(true_weights, abs=0.06)


def test_handles_edge_case_rows(spark, trained):
    rows = [
        (1, None),
        (2, ""),
        (3, text(3, 200_000)),
        (None, make_synthetic_text(4)),
        *[(5, make_synthetic_text(5))] * 2,
    ]
    docs_df = documents(spark, rows)
    scored_df = trained.judge(quality.extract_features(docs_df))
    scores = dict(scored_df.select("doc_id", "score").distinct().collect())

    assert scored_df.count() == 6
    assert scores[1] == scores[2]
    assert all(0 <= score <= 1 for score in scores.values())
    filtered_df = trained.keep_good(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(filtered_df.select("doc_id")) == to_multiset(
        scored_df.filter("predicted = 1").select("doc_id")
    )


def test_single_class_labels_accept_all_documents(measured, labels):
    lenient_filter = quality.train_filter(
        measured, labels.withColumn("quality", lit(0))
    )
    assert lenient_filter.judge(measured).filter("predicted = 1").count() == 400


def test_handles_empty_input(spark, labels):
    empty_df = quality.extract_features(documents(spark, []))
    assert quality.train_filter(empty_df, labels).judge(empty_df).count() == 0
