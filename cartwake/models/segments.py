"""Cluster recipients who never converted into segments for targeted follow-up."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.functions import non_blank, parse_money
from cartwake.runtime import materialize
from cartwake.sources.sinks import OutputFolder

_FEATURE_COLUMNS = ("sends", "max_events", "max_spend")


def get_unconverted_phones(attributed_sends: DataFrame) -> DataFrame:
    """Return the send count, maximum event count and maximum spend for each phone with no conversions."""
    return (
        attributed_sends.withColumns(
            {"phone": non_blank("phone"), "spend": parse_money("total_spend_raw")}
        )
        .filter("phone IS NOT NULL")
        .groupBy("phone")
        .agg(
            F.expr("count(*) AS sends"),
            F.expr("greatest(max(event_count), 0) AS max_events"),
            F.expr("greatest(max(spend), 0) AS max_spend"),
            F.expr("count(match_method) AS conversions"),
        )
        .filter("conversions = 0")
        .drop("conversions")
    )


def segment_phones(
    phones: DataFrame, output_dir: str, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Assign a k-means `segment` to each row of `get_unconverted_phones` and write segment sizes and feature means.

    The features are heavy-tailed and use different units, so they are log-transformed and standardised first.
    """
    phones = materialize(phones)
    stats_sql = "struct(avg(log1p({0})) AS mean, stddev_pop(log1p({0})) AS spread) AS {0}".format
    feature_stats = (
        phones.selectExpr(*map(stats_sql, _FEATURE_COLUMNS)).first().asDict()
    )
    scaled_features = [
        (F.log1p(name) - stats.mean) / stats.spread
        for name, stats in feature_stats.items()
        if stats.spread
    ]
    if scaled_features:
        features_df = phones.withColumn(
            "features", array_to_vector(F.array(*scaled_features))
        )
        model = KMeans(
            k=num_segments, seed=seed, maxIter=100, tol=0.005, predictionCol="segment"
        ).fit(features_df)
        segmented = model.transform(features_df).drop("features")
    else:
        segmented = phones.withColumn("segment", F.lit(0))

    means = (
        F.avg(F.col(name).cast("double")).alias(f"mean_{name}")
        for name in _FEATURE_COLUMNS
    )
    profiles = segmented.groupBy("segment").agg(F.expr("count(*) AS phones"), *means)
    OutputFolder(phones.sparkSession, output_dir).write("segment_profiles", profiles)
    return segmented
