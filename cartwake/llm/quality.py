"""Text quality scoring with a Bradley-Terry model, and corpus filtering at a quantile of the scores.

The model assigns each text a strength that is linear in its features. The probability that one text is preferred to
another is the sigmoid of their strength difference. Preferences only determine a ranking, so the acceptance threshold
is chosen separately, as a quantile of the strengths of all documents.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.llm.frames import bounded_sample, sanitize_text
from cartwake.llm.text_features import FEATURES, extract_text_features
from cartwake.llm.words import SLICE_BYTES
from cartwake.llm.workers import make_arrow_udf
from cartwake.runtime import materialize_as_table
from cartwake.sources.stored import JsonStateStore

# Histogram bin width and range. Strengths beyond the limit are clipped into the outermost bins.
_BIN_WIDTH, _STRENGTH_LIMIT = 0.001, 50.0
_L2_PENALTY = 1e-3
_NEWTON_STEPS = 50
# Lower bound on the scale, so that standardising a near-constant feature does not amplify small changes.
_MIN_SCALE = 0.01


def _features_column(docs: DataFrame) -> Column:
    def featurize(texts: pa.Array) -> pa.Array:
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(FEATURES)
        return pa.ListArray.from_arrays(
            offsets, extract_text_features(texts).astype(np.float32).ravel()
        )

    return make_arrow_udf(docs.sparkSession, featurize, "array<float>", SLICE_BYTES)(
        sanitize_text()
    )


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and text `features`, materialized so that fitting, thresholding and scoring read the texts once.

    All other columns are ignored, so a score depends only on the text.
    """
    return materialize_as_table(
        docs.select("doc_id", _features_column(docs).alias("features"))
    )


def _to_feature_matrix(column: pa.ChunkedArray) -> np.ndarray:
    return (
        column.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
        .astype(np.float64)
    )


class Ranker(NamedTuple):
    """A Bradley-Terry model over standardised, asinh-transformed features and their absolute values."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, winners: np.ndarray, losers: np.ndarray) -> Ranker:
        """Minimise the logistic loss on pairwise feature differences using Newton's method.

        With no training pairs, all weights are zero and every text has strength 0.
        """
        weights = np.zeros(2 * len(FEATURES))
        if not len(winners):
            return cls(np.zeros(len(FEATURES)), np.ones(len(FEATURES)), weights)
        centre = np.median(winners, axis=0)
        scale = np.maximum(np.vstack([winners, losers]).std(axis=0), _MIN_SCALE)
        x_winners, x_losers = (
            np.arcsinh((features - centre) / scale) for features in (winners, losers)
        )
        differences = np.hstack(
            [x_winners - x_losers, np.abs(x_winners) - np.abs(x_losers)]
        )
        for _ in range(_NEWTON_STEPS):
            error_prob = (1 - np.tanh(differences @ weights / 2)) / 2
            gradient = _L2_PENALTY * weights - differences.T @ error_prob / len(
                error_prob
            )
            hessian = (
                (differences.T * (error_prob * (1 - error_prob)))
                @ differences
                / len(error_prob)
            )
            step = np.linalg.solve(
                hessian + _L2_PENALTY * np.eye(len(weights)), gradient
            )
            weights -= step
            if np.abs(step).max() < 1e-8:
                break
        return cls(centre, scale, weights)

    def strength(self, features: Column) -> Column:
        """Return a column expression that computes the Bradley-Terry strength from `features`."""
        params = zip(
            self.centre.tolist(),
            self.scale.tolist(),
            *self.weights.reshape(2, -1).tolist(),
        )

        def score_feature(feature: Column, feature_params: Column) -> Column:
            value = F.asinh((feature - feature_params[0]) / feature_params[1])
            return feature_params[2] * value + feature_params[3] * F.abs(value)

        params_col = F.expr(
            f"array({', '.join('array({!r}D, {!r}D, {!r}D, {!r}D)'.format(*p) for p in params)})"
        )
        return F.aggregate(
            F.zip_with(features, params_col, score_feature),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )


def fit_ranker_from_preferences(
    features_df: DataFrame, preferences: DataFrame, max_pairs: int = 100_000
) -> Ranker:
    """Fit a ranker on a sample of at most `max_pairs` (`winner`, `loser`) pairs. Pairs with unknown ids are dropped."""
    pairs = preferences.select(
        "winner", "loser", F.struct("winner", "loser").alias("pair")
    )
    pairs = pairs.join(features_df.toDF("winner", "won"), "winner").join(
        features_df.toDF("loser", "lost"), "loser"
    )
    sample = bounded_sample(pairs, "pair", max_pairs).toArrow()
    return Ranker.fit(
        _to_feature_matrix(sample["won"]), _to_feature_matrix(sample["lost"])
    )


def _join_labels(features_df: DataFrame, labels: DataFrame) -> DataFrame:
    """Join features to labels, keeping only documents with an unambiguous `quality` of 0 or 1."""
    mean_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
    )
    return features_df.join(mean_labels.filter("quality IN (0, 1)"), "doc_id")


def fit_ranker_from_labels(
    labelled_df: DataFrame, max_examples: int = 20_000, pairs_per_example: int = 4
) -> Ranker:
    """Fit a ranker on positive/negative pairs, drawn from a sample of at most `max_examples` documents per class."""
    positives, negatives = (
        _to_feature_matrix(
            bounded_sample(
                labelled_df.filter(F.col("quality") == label), "doc_id", max_examples
            ).toArrow()["features"]
        )
        for label in (1, 0)
    )
    if not len(positives) or not len(negatives):
        return Ranker.fit(positives[:0], negatives[:0])
    indices = np.arange(pairs_per_example * max(len(positives), len(negatives)))
    return Ranker.fit(
        positives[indices % len(positives)],
        negatives[np.random.default_rng(0).permutation(indices) % len(negatives)],
    )


class StrengthHistogram(NamedTuple):
    """An exact histogram of strengths: the ascending lower edges (`lows`) of the non-empty bins, and their `counts`."""

    lows: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, features_df: DataFrame, ranker: Ranker) -> StrengthHistogram:
        """Build a histogram of all documents. Fixed bins bound the amount of data collected to the driver."""
        limit = F.lit(_STRENGTH_LIMIT)
        strength = F.greatest(
            F.least(ranker.strength(F.col("features")), limit), -limit
        )
        bin_counts = features_df.groupBy(
            F.floor(strength / _BIN_WIDTH).alias("bin")
        ).count()
        bins = np.array(sorted(bin_counts.collect()), np.int64).reshape(-1, 2)
        return cls(bins[:, 0] * _BIN_WIDTH, bins[:, 1])

    def below(self, strengths: np.ndarray | float) -> np.ndarray:
        """Return, for each strength, the number of documents in bins whose lower edge is below it."""
        return np.concatenate([[0], np.cumsum(self.counts)])[
            np.searchsorted(self.lows, strengths)
        ]

    def quantile(self, fraction: float) -> float:
        """Return a threshold midway between two bins, with as many documents below it as `fraction` allows."""
        if not len(self.lows):
            return 0.0
        rejected_bins = np.searchsorted(
            np.cumsum(self.counts), round(fraction * self.counts.sum()), "right"
        )
        gap_starts = np.concatenate([[self.lows[0] - 2], self.lows + _BIN_WIDTH])
        gap_ends = np.concatenate([self.lows, [self.lows[-1] + 2]])
        return float(gap_starts[rejected_bins] + gap_ends[rejected_bins]) / 2


def find_best_rejection_rate(
    corpus: StrengthHistogram,
    positives: StrengthHistogram,
    negatives: StrengthHistogram,
) -> float:
    """Return the corpus rejection rate that misclassifies the fewest labelled documents, with the widest margin."""
    if not len(positives.lows) or not len(negatives.lows):
        return 0.0
    thresholds = np.append(corpus.lows, corpus.lows[-1] + _BIN_WIDTH)
    errors = positives.below(thresholds) - negatives.below(thresholds)
    first = errors.argmin()
    last = first + np.argmax(np.append(errors[first:], np.inf) > errors[first]) - 1
    midpoint = (thresholds[max(first - 1, 0)] + thresholds[last]) / 2
    return float(corpus.below(midpoint) / corpus.counts.sum())


class QualityModel(NamedTuple):
    """A ranker and the strength threshold (`cut`) that a document must reach to be accepted."""

    ranker: Ranker
    cut: float

    @classmethod
    def from_labels(
        cls,
        features_df: DataFrame,
        labels: DataFrame,
        rejection_rate: float | None = None,
        max_examples: int = 20_000,
    ) -> QualityModel:
        """Train on `labels` (`doc_id`, `quality`) and threshold at the `rejection_rate` quantile of all documents.

        The default is the quantile that best agrees with the full label set. Only the ranker is fitted on a sample, of
        at most `max_examples` documents per class. Null, conflicting and unmatched labels are ignored. If either class
        has no examples, the ranker is untrained and nothing is rejected.
        """
        labelled_df = materialize_as_table(_join_labels(features_df, labels))
        ranker = fit_ranker_from_labels(labelled_df, max_examples)
        corpus_histogram = StrengthHistogram.of(features_df, ranker)
        if rejection_rate is None:
            positives, negatives = (
                StrengthHistogram.of(
                    labelled_df.filter(F.col("quality") == label), ranker
                )
                for label in (1, 0)
            )
            rejection_rate = find_best_rejection_rate(
                corpus_histogram, positives, negatives
            )
        return cls(ranker, corpus_histogram.quantile(rejection_rate))

    @classmethod
    def from_preferences(
        cls,
        features_df: DataFrame,
        preferences: DataFrame,
        rejection_rate: float,
        max_pairs: int = 100_000,
    ) -> QualityModel:
        """Train with `fit_ranker_from_preferences` and threshold at the `rejection_rate` quantile."""
        ranker = fit_ranker_from_preferences(features_df, preferences, max_pairs)
        return cls(
            ranker, StrengthHistogram.of(features_df, ranker).quantile(rejection_rate)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model so that later documents can be scored with the same weights and threshold."""
        JsonStateStore(spark, path).put(
            {"ranker": [param.tolist() for param in self.ranker], "cut": self.cut}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Load the model most recently saved to `path`."""
        if not (state := JsonStateStore(spark, path).get()):
            raise FileNotFoundError(f"{path} holds no model")
        return cls(Ranker(*map(np.array, state["ranker"])), state["cut"])

    def score(self, features_df: DataFrame, pass_mark: float = 0.5) -> DataFrame:
        """Return `doc_id`, a `score` from 0 to 1 and an `accepted` flag for each input row.

        The score increases with strength and equals `pass_mark` at the threshold. Identical texts get the same score,
        null text is treated as empty, and long texts are not truncated. Duplicate rows and null ids are preserved, and
        an empty input returns no rows.
        """
        logit = (
            self.ranker.strength(F.col("features"))
            - self.cut
            + math.log(pass_mark / (1 - pass_mark))
        )
        scored_df = features_df.select(
            "doc_id", (1 / (1 + F.exp(-logit))).alias("score")
        )
        return scored_df.withColumn("accepted", F.col("score") >= pass_mark)

    def keep_accepted(self, docs: DataFrame) -> DataFrame:
        """Filter `docs` to the rows that meet the threshold. Features are recomputed to avoid a shuffle."""
        return docs.filter(self.ranker.strength(_features_column(docs)) >= self.cut)
