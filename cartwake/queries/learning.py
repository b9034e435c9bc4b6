"""Machine learning queries that improve on the rule-based ranking and segmentation of customers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartwake.models import segments, sends, thresholds, uplift
from cartwake.queries.shop import ShopContext

# Train/test cutoff: models train on outcomes completed before this date and score data from this date onward.
FIRST_SCORED_DAY = date(2024, 1, 1)


def conversion_propensity(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_SCORED_DAY, **options
) -> DataFrame:
    """Predict the conversion probability of each send from `first_day` onward, training on earlier sends."""
    shop = ShopContext(spark, data_dir, **options)
    features = sends.build_send_features(shop.credited, shop.eligible_orders)
    return sends.conversion_propensity(
        features, first_day, shop.output.root, shop.rules
    )


def expected_send_revenue(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_SCORED_DAY, **options
) -> DataFrame:
    """Predict the expected revenue of each send from `first_day` onward, training on earlier sends."""
    shop = ShopContext(spark, data_dir, **options)
    features = sends.build_send_features(shop.credited, shop.eligible_orders)
    return sends.expected_revenue(features, first_day, shop.output.root, shop.rules)


def learned_tier_thresholds(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Learn the Tier A and B thresholds that best separate buyers from non-buyers, and write them as campaign rules."""
    shop = ShopContext(spark, data_dir, **options)
    return thresholds.learn_tier_thresholds(
        shop.candidate_orders, shop.output.root, shop.rules
    )


def non_converter_segments(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Cluster recipients who never converted into five segments by exposure, engagement and spend."""
    shop = ShopContext(spark, data_dir, **options)
    return segments.segment_phones(
        segments.get_unconverted_phones(shop.credited), shop.output.root
    )


def message_uplift(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_SCORED_DAY, **options
) -> DataFrame:
    """Estimate each historical candidate's uplift in order probability, and whether it justifies sending a message."""
    shop = ShopContext(spark, data_dir, **options)
    candidates_with_exposure = uplift.with_exposure(
        shop.candidate_orders, shop.ledger, shop.rules
    )
    return uplift.message_uplift(
        candidates_with_exposure, first_day, shop.output.root, shop.rules
    )


def trial_uplift(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return an unbiased estimate of a message's uplift in order probability for each holdout trial row."""
    shop = ShopContext(spark, data_dir, **options)
    return uplift.trial_uplift(shop.trial_outcomes, shop.output.root, shop.rules)
