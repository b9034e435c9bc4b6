"""Train, save and evaluate the regression models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from typing import TypeVar

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwake.config import TIER_A, TIER_B, Rules
from cartwake.operators.tabulate import build_grid
from cartwake.runtime import materialize

_Model = TypeVar("_Model", LogisticRegressionModel, LinearRegressionModel)

# Scores are binned on a log scale, about 0.1% wide per bin. Scores in the same bin rank as ties.
_SCORE_BINS_PER_LOG_UNIT = 1000


def log_scale_sql(value_sql: str, upper_bound: int) -> str:
    """Return SQL for ln(1 + value) rounded to 0.1, clipping the value to [0, `upper_bound`] to limit outliers."""
    return (
        f"rint(10 * log1p(least(greatest(double({value_sql}), 0), {upper_bound}))) / 10"
    )


# SQL feature expressions for the profile attributes available to the tier and customer value rules.
PROFILE_FEATURES = (
    f"tier <=> '{TIER_A}'",
    f"tier <=> '{TIER_B}'",
    *(f"customer_value <=> '{value}'" for value in ("vip", "key", "active", "regular")),
    log_scale_sql("event_count", 1000),
)


def get_last_training_day(first_scored_day: date, rules: Rules) -> date:
    """Return the last day whose attribution window ends before the first scored day."""
    return first_scored_day - timedelta(days=rules.attribution_days + 1)


def _feature_array(features: Sequence[str]) -> Column:
    return F.expr(f"array({', '.join(f'double({feature})' for feature in features)})")


def _save_and_reload(model: _Model, path: str) -> _Model:
    model.write().overwrite().save(path)
    return type(model).load(path)


def fit_logistic_regression(
    df: DataFrame, features: Sequence[str], label_sql: str, path: str
) -> LogisticRegressionModel:
    """Fit and save a logistic regression, and return the reloaded model. Features and label are SQL expressions.

    Identical rows are first aggregated into instance weights. Because features are coarsely discretized, this bounds
    the size of the table the optimizer iterates over. Two weak priors, whose influence shrinks with more data, keep the
    fit finite even with no positive labels: a standard normal on each coefficient, and a pseudo-count of 0.5 per class.
    """
    counts_df = df.groupBy(
        _feature_array(features).alias("cell"), F.expr(f"double({label_sql}) AS label")
    ).count()
    prior_df = build_grid(df.sparkSession, label=[0.0, 1.0]).select(
        _feature_array(["0"] * len(features)), "label", F.lit(0.5)
    )
    training_df = materialize(
        counts_df.union(prior_df)
        .withColumn("features", array_to_vector("cell"))
        .drop("cell")
    )
    l2_penalty = 1 / training_df.groupBy().sum("count").first()[0]
    estimator = LogisticRegression(
        weightCol="count", regParam=l2_penalty, standardization=False, tol=1e-5
    )
    return _save_and_reload(estimator.fit(training_df), path)


def fit_linear_regression(
    df: DataFrame, features: Sequence[str], label_sql: str, weight_sql: str, path: str
) -> LinearRegressionModel:
    """Fit a weighted linear regression in one pass, save it, and return the reloaded model.

    A model trained on empty input predicts 0.
    """
    observed_df = df.select(
        _feature_array(features), F.expr(f"double({label_sql})"), F.expr(weight_sql)
    )
    observed_df = observed_df.toDF("cell", "label", "weight")
    prior_df = build_grid(df.sparkSession, label=[0.0]).select(
        _feature_array(["0"] * len(features)), "label", F.lit(0.01)
    )
    training_df = observed_df.union(prior_df).withColumn(
        "features", array_to_vector("cell")
    )
    estimator = LinearRegression(weightCol="weight", regParam=1e-4, solver="normal")
    return _save_and_reload(estimator.fit(training_df), path)


def predict(
    model: _Model, df: DataFrame, features: Sequence[str], output_col: str
) -> DataFrame:
    """Add `output_col` with the positive-class probability (logistic model) or predicted value (linear model)."""
    scored_df = model.transform(
        df.withColumn("features", array_to_vector(_feature_array(features)))
    )
    is_classifier = isinstance(model, LogisticRegressionModel)
    prediction = (
        vector_to_array("probability")[1] if is_classifier else F.col("prediction")
    )
    return scored_df.select(*df.columns, prediction.alias(output_col))


def evaluate_ranking(
    df: DataFrame, outcome_sql: str, scores: Mapping[str, str]
) -> DataFrame:
    """Evaluate how well each non-negative score ranks the rows by an outcome. Scores and outcome are SQL expressions.

    `auc` is the probability that a row with a positive outcome outranks one without, with ties counting as half.
    `top_fifth_share` is the fraction of the total outcome captured by the top 20% of rows. Rows are first aggregated
    into narrow score bins, so no task has to sort individual rows.
    """
    stack_args = ", ".join(
        f"'{name}', double({score})" for name, score in scores.items()
    )
    bins_df = (
        df.selectExpr(
            f"double({outcome_sql}) AS outcome",
            f"stack({len(scores)}, {stack_args}) AS (ranking, score)",
        )
        .groupBy(
            "ranking", F.expr(f"round({_SCORE_BINS_PER_LOG_UNIT} * ln(score)) AS step")
        )
        .agg(
            *map(
                F.expr,
                (
                    "count(*) size",
                    "count_if(outcome > 0) hits",
                    "sum(outcome) outcome",
                    "sum(score) score",
                ),
            )
        )
    )
    higher_bins_window = (
        Window.partitionBy("ranking")
        .orderBy(F.desc_nulls_last("step"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bins_df.withColumn(
            "size_above", F.zeroifnull(F.sum("size").over(higher_bins_window))
        )
        .withColumn("hits_above", F.zeroifnull(F.sum("hits").over(higher_bins_window)))
        .withColumn("fifth", F.sum("size").over(Window.partitionBy("ranking")) / 5)
        .groupBy("ranking")
        .agg(
            F.expr("sum(size) AS row_count"),
            F.expr("sum(score) / sum(size) AS mean_score"),
            F.expr("sum(outcome) / sum(size) AS mean_outcome"),
            F.expr(
                "try_divide(sum((size - hits) * (hits_above + hits / 2)), 1D * sum(hits) * sum(size - hits)) auc"
            ),
            F.expr(
                "try_divide(sum(outcome * least(greatest((fifth - size_above) / size, 0), 1)), sum(outcome))"
            ).alias("top_fifth_share"),
        )
    )
