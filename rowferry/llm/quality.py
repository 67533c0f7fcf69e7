"""A quality filter trained on pairwise document preferences (Bradley and Terry, 1952).

A document's logit is a linear function of its text features, and the log odds that one document is
preferred to another is the difference of their logits. The weights minimise the logistic loss on
the feature differences of preference pairs. Logits only define a ranking, so the cutoff between
kept and rejected documents is set at a quantile of the logits over the whole corpus.

The steps are ``extract_features``, ``sample_preference_pairs`` (unless you supply your own pairs),
``fit_weights`` and ``calibrate_filter``; ``train_filter`` runs the last three in order.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    xxhash64,
    zip_with,
)

from rowferry.llm.support.columns import PassthroughRows, quoted_col, text_or_empty
from rowferry.llm.support.shuffles import workspace
from rowferry.llm.text_features import FEATURES, text_features
from rowferry.runtime.scratch import ScratchDir

MAX_PAIRS = 50_000

_PAIRS_PER_DOCUMENT = 8
_L2_PENALTY = 1e-3

# Quantiles come from a histogram of all logits: at most 2**15 bins, each of width 1/256.
_BINS_PER_UNIT = 256
_MAX_LOGIT = 64


@dataclass(frozen=True)
class QualityFilter:
    """Weights for ``FEATURES`` and the logit cutoff ``cut``, at the ``reject_share`` quantile."""

    weights: tuple[float, ...]
    cut: float
    reject_share: float
    threshold: float

    def judge(self, features_df: DataFrame) -> DataFrame:
        """Replace the ``features`` from ``extract_features`` with ``score`` and 0/1 ``predicted``.

        Scores range from 0 to 1, increase with the logit and equal ``threshold`` at the cutoff.
        Identical texts get the same score, and null text is scored as an empty string.
        """
        scored = features_df.withColumn("score", self._score(col("features"))).drop(
            "features"
        )
        return scored.withColumn(
            "predicted", (col("score") >= self.threshold).cast("int")
        )

    def keep_good(self, docs: DataFrame, *, text_column: str = "text") -> DataFrame:
        """Return the rows whose text scores at least ``threshold``, unchanged. Needs no shuffle."""
        passthrough = PassthroughRows(
            docs, features=text_features(text_or_empty(text_column))
        )
        meets_threshold = self._score(col("features")) >= self.threshold
        return passthrough.restored(passthrough.rows.filter(meets_threshold))

    def _score(self, features: Column) -> Column:
        odds_at_cutoff = self.threshold / (1 - self.threshold)
        return 1 / (
            1 + exp(self.cut - _compute_logit(features, self.weights)) / odds_at_cutoff
        )


def extract_features(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Materialize each row's ``doc_id`` and the ``features`` of its full text.

    Null and duplicate ids are preserved, other columns are ignored, and empty input produces
    empty output.
    """
    features = text_features(text_or_empty(text_column)).alias("features")
    features_df = docs.select(quoted_col(id_column).alias("doc_id"), features)
    with workspace(docs.sparkSession):
        return ScratchDir.lasting(docs.sparkSession).pin(features_df)


def train_filter(
    features_df: DataFrame,
    labels: DataFrame,
    *,
    threshold: float = 0.5,
    reject_share: float | None = None,
    max_pairs: int = MAX_PAIRS,
) -> QualityFilter:
    """Train a filter on ``labels``: ``doc_id`` and ``quality`` (1 good, 0 poor, else unlabeled).

    Unless both classes are present, no weights can be learned and the filter keeps every document.

    Args:
        max_pairs: The maximum number of pairs sampled to fit the weights. The quantile is
            computed over all documents and all labels.
    """
    matched_labels = labels.join(features_df, "doc_id", "left_semi")
    weights = fit_weights(
        features_df, sample_preference_pairs(matched_labels, max_pairs), max_pairs
    )
    return calibrate_filter(
        features_df, labels, weights, threshold=threshold, reject_share=reject_share
    )


def sample_preference_pairs(labels: DataFrame, max_pairs: int = MAX_PAIRS) -> DataFrame:
    """Deterministically sample up to ``max_pairs`` of a good ``winner`` and a poor ``loser``."""
    positive_ids, negative_ids = (
        labels.filter(f"quality = {quality} AND doc_id IS NOT NULL")
        .select("doc_id")
        .orderBy(xxhash64("doc_id"))
        .limit(max_pairs)
        .toArrow()["doc_id"]
        .to_numpy()
        for quality in (1, 0)
    )
    num_pairs = min(
        max_pairs,
        len(positive_ids) * len(negative_ids),
        _PAIRS_PER_DOCUMENT * (len(positive_ids) + len(negative_ids)),
    )
    losers = np.random.default_rng(0).permutation(np.resize(negative_ids, num_pairs))
    pairs = pa.table({"winner": np.resize(positive_ids, num_pairs), "loser": losers})
    return labels.sparkSession.createDataFrame(pairs)


def fit_weights(
    features_df: DataFrame, pairs: DataFrame, max_pairs: int = MAX_PAIRS
) -> tuple[float, ...]:
    """Fit the weights on a sample of up to ``max_pairs`` pairs of ``winner`` and ``loser`` ids."""
    sample = (
        pairs.select("winner", "loser")
        .orderBy(xxhash64("winner", "loser"))
        .limit(max_pairs)
    )
    ids = sample.select(explode(array("winner", "loser")).alias("doc_id"))
    sample_features = (
        features_df.join(broadcast(ids), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("features").alias("features"))
    )
    pair_diffs = (
        sample.join(sample_features.toDF("winner", "better"), "winner")
        .join(sample_features.toDF("loser", "worse"), "loser")
        .select(
            "winner",
            "loser",
            zip_with("better", "worse", lambda a, b: a - b).alias("lead"),
        )
        .toArrow()
        .sort_by([("winner", "ascending"), ("loser", "ascending")])
    )
    if not pair_diffs.num_rows:
        return (0.0,) * len(FEATURES)
    feature_diffs = (
        pair_diffs["lead"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return tuple(_minimise_logistic_loss(feature_diffs.astype(np.float64)).tolist())


def calibrate_filter(
    features_df: DataFrame,
    labels: DataFrame,
    weights: tuple[float, ...],
    *,
    threshold: float = 0.5,
    reject_share: float | None = None,
) -> QualityFilter:
    """Build a filter that rejects the lowest-scoring documents, keeping ties at the cutoff.

    Args:
        threshold: The score at the cutoff, read as the probability that a document there is good.
        reject_share: The fraction of the corpus to reject. Defaults to the fraction that
            minimises the misclassification cost on the labels.
    """
    logit = _compute_logit(col("features"), weights)
    clamped = least(greatest(logit, lit(-_MAX_LOGIT)), lit(_MAX_LOGIT))
    doc_labels = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    histogram = (
        features_df.select("doc_id", floor(clamped * _BINS_PER_UNIT).alias("bin"))
        .join(doc_labels, "doc_id", "left")
        .groupBy("bin")
        .agg(count("*"), count_if(col("quality") == 1), count_if(col("quality") == 0))
        .toArrow()
        .sort_by("bin")
    )
    bins, *counts = (column.to_numpy() for column in histogram.columns)
    cum_docs, cum_positive, cum_negative = (
        np.append(0, np.cumsum(bin_counts)) for bin_counts in counts
    )
    cdf = cum_docs / max(cum_docs[-1], 1)
    if reject_share is None:
        costs = (1 - threshold) * cum_positive + threshold * (
            cum_negative[-1] - cum_negative
        )
        best_indices = np.flatnonzero(costs == costs.min())
        reject_share = (
            cdf[best_indices[len(best_indices) // 2]]
            if cum_positive[-1] and cum_negative[-1]
            else 0.0
        )

    rejected_bins = np.searchsorted(cdf, reject_share, "right") - 1
    centres = (bins + 0.5) / _BINS_PER_UNIT if len(bins) else np.zeros(1)
    padded = np.concatenate(([centres[0] - 2], centres, [centres[-1] + 2]))
    cutoff = float(padded[rejected_bins : rejected_bins + 2].mean())
    return QualityFilter(weights, cutoff, float(cdf[rejected_bins]), threshold)


def _compute_logit(features: Column, weights: tuple[float, ...]) -> Column:
    products = zip_with(
        features, lit(list(weights)), lambda value, weight: value * weight
    )
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)


def _minimise_logistic_loss(feature_diffs: np.ndarray) -> np.ndarray:
    """Run Newton's method with step halving. The L2 penalty bounds weights on separable data."""
    scales = np.maximum(np.sqrt(np.mean(feature_diffs**2, axis=0)), 0.01)
    scaled = feature_diffs / scales

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -(scaled @ weights)).mean()
            + _L2_PENALTY / 2 * weights @ weights
        )

    weights, step = np.zeros(len(scales)), np.full(len(scales), math.inf)
    while np.abs(step).max() > 1e-7:
        error_probs = np.exp(-np.logaddexp(0, scaled @ weights))
        gradient = _L2_PENALTY * weights - error_probs @ scaled / len(scaled)
        hessian = (scaled.T * (error_probs * (1 - error_probs))) @ scaled / len(scaled)
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(scales)), gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return weights / scales
