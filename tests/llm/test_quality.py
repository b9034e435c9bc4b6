"""Tests for the quality ranker. All texts are synthetic, and the low-quality ones are deliberately corrupted."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwake.llm import queries
from cartwake.llm.quality import (
    QualityModel,
    Ranker,
    StrengthHistogram,
    extract_document_features,
)
from cartwake.llm.text_features import FEATURES
from tests.helpers import get_executed_plan, create_df, collect_sorted_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    table,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def uppercase_words(text, fraction):
    """Uppercase the leading `fraction` of the words and append "!!" to each of them."""
    words = text.split()
    cutoff = round(fraction * len(words))
    return " ".join([word.upper() + "!!" for word in words[:cutoff]] + words[cutoff:])


def test_fit_recovers_true_weights_from_sampled_preferences():
    rng = np.random.default_rng(0)
    first, second = rng.normal(size=(2, 40_000, len(FEATURES)))
    true_weights = np.linspace(-0.6, 0.6, len(FEATURES))
    first_wins = rng.random((40_000, 1)) < 1 / (
        1 + np.exp((np.arcsinh(second) - np.arcsinh(first)) @ true_weights[:, None])
    )
    weights = Ranker.fit(
        np.where(first_wins, first, second), np.where(first_wins, second, first)
    ).weights
    assert weights == pytest.approx(
        np.concatenate([true_weights, 0 * true_weights]), abs=0.07
    )


@pytest.mark.parametrize(
    "share, below", [(0, 0), (0.1, 1), (0.5, 1), (0.7, 7), (1, 10)]
)
def test_quantile_does_not_split_ties(share, below):
    histogram = StrengthHistogram(np.array([-1.0, 0.0, 2.0]), np.array([1, 6, 3]))
    assert histogram.below(histogram.quantile(share)) == below


def test_model_trained_on_preferences_rejects_documents_below_quantile(spark, out):
    degraded_texts = [
        uppercase_words(generate_prose(doc_id, 200), doc_id / 200)
        for doc_id in range(200)
    ]
    features_df = extract_document_features(documents(spark, degraded_texts))
    preferences = [
        (doc_id, doc_id + gap) for doc_id in range(0, 200, 2) for gap in (10, 50)
    ] + [(None, 3)]
    model = QualityModel.from_preferences(
        features_df, create_df(spark, "winner bigint, loser bigint", preferences), 0.25
    )
    model.save(spark, out)
    scored_df = QualityModel.load(spark, out).score(features_df)
    rejected_ids = [
        doc_id
        for (doc_id,) in collect_sorted_rows(scored_df.filter("NOT accepted"), "doc_id")
    ]
    assert len(rejected_ids) == 50 and min(rejected_ids) > 135


@pytest.mark.usefixtures("as_if_huge")
def test_handles_edge_case_rows_and_labels(spark):
    rows = [
        (doc_id, uppercase_words(generate_prose(doc_id, 80), doc_id % 4 == 0))
        for doc_id in range(80)
    ]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(60)] + [
        (1, 1),
        (2, 0),
        (3, None),
        (None, 0),
        (999, 0),
    ]
    edge_case_rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(1, 100_000)], 100),
        rows[1],
        (None, rows[1][1]),
    ]
    docs_df = with_clashing_columns(
        create_df(spark, DOCUMENTS_SCHEMA, rows + edge_case_rows),
        "features",
        "score",
        "quality",
    )
    features_df = extract_document_features(docs_df)
    model = QualityModel.from_labels(
        features_df, create_df(spark, LABELS_SCHEMA, labels), max_examples=30
    )

    scored_rows = model.score(features_df, pass_mark=0.3).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == len(rows + edge_case_rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert [scores[doc_id] >= 0.3 for doc_id in range(80)] == [
        doc_id % 4 > 0 for doc_id in range(80)
    ]
    assert scores[100] == scores[101] and scores[None] == scores[1]

    accepted_df = model.keep_accepted(docs_df)
    assert (
        accepted_df.columns == docs_df.columns
        and "Exchange" not in get_executed_plan(accepted_df)
    )
    assert collect_sorted_rows(accepted_df, "doc_id") == collect_sorted_rows(
        model.score(features_df).filter("accepted"), "doc_id"
    )


@pytest.mark.parametrize(
    "texts, labels", [([], [(0, 1)]), (["a", "b"], []), (["a", "b"], [(0, 0)])]
)
def test_accepts_all_documents_when_a_label_class_is_missing(spark, texts, labels):
    docs_df = documents(spark, texts)
    model = QualityModel.from_labels(
        extract_document_features(docs_df), create_df(spark, LABELS_SCHEMA, labels)
    )
    assert model.keep_accepted(docs_df).count() == len(texts)


def test_classifies_held_out_documents_accurately(spark, large_dir):
    scored_rows = queries.quality_scores(spark, large_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scored_rows)
    labels_by_id = {row["doc_id"]: row["quality"] for row in table(large_dir, "labels")}
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in scored_rows
            if row.held_out and labels_by_id.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) > 0.98


def test_scores_ignore_held_out_labels_and_metadata_columns(
    spark, sample_dir, tmp_path
):
    flipped_quality = F.when(queries.held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df = queries.read_input(spark, sample_dir, "labels").withColumn(
        "quality", flipped_quality
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = queries.read_input(spark, sample_dir, "documents").select(
        "doc_id", "text"
    )
    docs_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_rows(
        queries.quality_scores(spark, str(tmp_path))
    ) == collect_sorted_rows(queries.quality_scores(spark, sample_dir))
