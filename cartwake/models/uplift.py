"""Estimate a message's uplift in order probability, so that customers who would buy anyway can be skipped.

Daily runs have no randomised control group, so their estimates are causal only if messaged and unmessaged
candidates with the same features are comparable. Estimates from the holdout trial are causal by design.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.config import DEFAULT_RULES, Rules
from cartwake.functions import strip_text
from cartwake.models import regression
from cartwake.models.regression import PROFILE_FEATURES, log_scale_sql
from cartwake.operators.tabulate import expand_combinations
from cartwake.runtime import materialize_as_table
from cartwake.sources.sinks import OutputFolder

_BASE_COLUMNS = ("tier", "customer_value", "messaged", "ordered")
_ENGAGEMENT_COLUMNS = ("event_count", "key_events", "sessions")
_BASE_FEATURES = (
    *PROFILE_FEATURES,
    log_scale_sql("key_events", 100),
    log_scale_sql("sessions", 100),
)
# Scaling down the interaction terms strengthens their ridge penalty, shrinking towards a common treatment effect.
_INTERACTION_SCALE = 0.3


def _build_features(treatment_sql: str) -> list[str]:
    interactions = (
        f"{_INTERACTION_SCALE} * int({treatment_sql}) * double({feature})"
        for feature in PROFILE_FEATURES
    )
    return [*_BASE_FEATURES, treatment_sql, *interactions]


def with_exposure(
    candidates: DataFrame, ledger: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add `messaged` (sent that day) and `comparable` (false if unmessaged but within an earlier send's window)."""
    sends = ledger.select(strip_text("phone").alias("phone"), "send_date")
    last_message = (
        expand_combinations(sends, days_ago=range(rules.attribution_days + 1))
        .groupBy("phone", F.expr("date_add(send_date, days_ago) AS export_date"))
        .agg(F.expr("min(days_ago) AS days_ago"))
    )
    return candidates.join(last_message, ["phone", "export_date"], "left").selectExpr(
        "* EXCEPT (days_ago)",
        "days_ago <=> 0 AS messaged",
        "nvl(days_ago, 0) = 0 AS comparable",
    )


def _fit_and_score(
    df: DataFrame,
    date_column: str,
    test_start: date,
    model_path: str,
    rules: Rules,
    min_uplift: float,
) -> DataFrame:
    """Train on the `comparable` rows whose attribution window ended before `test_start`, then score all rows."""
    df = materialize_as_table(df)
    train_df = df.filter(
        F.col("comparable")
        & (
            F.col(date_column)
            <= F.lit(regression.get_last_training_day(test_start, rules))
        )
    )
    model = regression.fit_logistic_regression(
        train_df, _build_features("messaged"), "ordered", model_path
    )

    scored = regression.predict(
        model, df, _build_features("true"), "chance_if_messaged"
    )
    return regression.predict(
        model, scored, _build_features("false"), "chance_if_left_alone"
    ).selectExpr(
        *(name for name in df.columns if name not in _ENGAGEMENT_COLUMNS),
        f"{date_column} >= DATE '{test_start}' AS held_out",
        "chance_if_messaged",
        "chance_if_left_alone",
        "chance_if_messaged - chance_if_left_alone AS uplift",
        f"chance_if_messaged - chance_if_left_alone >= {min_uplift} AS worth_messaging",
    )


def message_uplift(
    exposures: DataFrame,
    test_start: date,
    output_dir: str,
    rules: Rules = DEFAULT_RULES,
    min_uplift: float = 0.005,
) -> DataFrame:
    """Predict each candidate's order probability with and without a message, and flag uplift of at least `min_uplift`.

    `exposures` is the output of `targeting.with_window_orders` and `with_exposure`. A single logistic model, whose
    treatment effect can vary by tier, value and engagement, is trained on dates before `test_start`. The remaining
    dates are flagged `held_out`, and their predicted and observed uplift are written to `uplift_quality`.
    """
    output = OutputFolder(exposures.sparkSession, output_dir)
    model_input = exposures.select(
        "export_date", "phone", *_BASE_COLUMNS, *_ENGAGEMENT_COLUMNS, "comparable"
    )
    scored = _fit_and_score(
        model_input,
        "export_date",
        test_start,
        output.claim("uplift_model"),
        rules,
        min_uplift,
    )
    output.write(
        "uplift_quality", _evaluate_uplift(scored.filter("held_out AND comparable"))
    )
    return scored.drop("comparable")


def trial_uplift(
    outcomes: DataFrame,
    output_dir: str,
    rules: Rules = DEFAULT_RULES,
    test_days: int = 28,
    min_uplift: float = 0.005,
) -> DataFrame:
    """Fit and score the `message_uplift` model on `trial.trial_outcomes`, where treatment was randomly assigned.

    The trial's last `test_days` form the test set, flagged `unseen`. Its metrics are written to `trial_uplift_quality`.
    """
    output = OutputFolder(outcomes.sparkSession, output_dir)
    test_start = outcomes.selectExpr(
        f"nvl(max(trial_date), DATE 'epoch') - {test_days - 1}"
    ).first()[0]
    exposures = outcomes.withColumns(
        {"messaged": ~F.col("held_out"), "comparable": F.lit(True)}
    )
    model_input = exposures.select(
        "trial_id",
        "trial_date",
        "customer_id",
        *_BASE_COLUMNS,
        *_ENGAGEMENT_COLUMNS,
        "comparable",
    )
    scored = _fit_and_score(
        model_input,
        "trial_date",
        test_start,
        output.claim("trial_uplift_model"),
        rules,
        min_uplift,
    )
    output.write("trial_uplift_quality", _evaluate_uplift(scored.filter("held_out")))
    return scored.drop("comparable").withColumnRenamed("held_out", "unseen")


def _evaluate_uplift(test_df: DataFrame) -> DataFrame:
    """Compare predicted and observed uplift, stratified by tier because tiers are messaged at different rates."""
    order_rate_sql = "avg(int(ordered)) FILTER (WHERE {})".format
    return test_df.groupBy("worth_messaging", "tier").agg(
        F.expr("count(*) AS candidates"),
        F.expr("count_if(messaged) AS messaged"),
        F.expr("avg(uplift) AS predicted_uplift"),
        F.expr(
            f"{order_rate_sql('messaged')} - {order_rate_sql('NOT messaged')} AS observed_uplift"
        ),
    )
