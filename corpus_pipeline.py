"""Convert raw documents into training-ready token ids.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of input tables, and processes the full output
of the previous stage. All but the last preserve their input columns. Cheap filters run first; secrets are masked after
deduplication and decontamination, so that placeholders cannot make two texts look similar.

Every stage treats null text as empty, passes other columns through even if null, and returns an empty table for empty
input. Identical rows count as duplicates, so only one of them is kept.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.llm.decontamination import drop_contaminated
from cartwake.llm.near_duplicates import drop_near_duplicates
from cartwake.llm.piece_codec import SentencePieceCodec
from cartwake.llm.quality import extract_document_features
from cartwake.llm.queries import (
    OWNERSHIP_COLUMNS,
    PIECE_MODEL,
    fit_quality_model,
    read_input,
    get_tokenizer_path,
)
from cartwake.llm.secret_scan import redact_secrets
from cartwake.runtime import materialize_as_table
from cartwake.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labels in `sf_dir`."""
    return fit_quality_model(
        spark, sf_dir, extract_document_features(docs)
    ).keep_accepted(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in `sf_dir`."""
    return drop_contaminated(docs, read_input(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all secrets except widely copied examples and recompute `n_chars`. No documents are dropped."""
    redacted_df = redact_secrets(docs, **OWNERSHIP_COLUMNS)
    return (
        redacted_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted_df
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token `ids`, token count and whether decoding is lossless, treating null text as empty."""
    pieces = SentencePieceCodec(spark, get_tokenizer_path(PIECE_MODEL)).round_trip(
        "text"
    )
    return docs.select("doc_id", "text", pieces.alias("pieces")).selectExpr(
        "doc_id",
        "pieces.ids",
        "bigint(size(pieces.ids)) AS n_tokens",
        "pieces.decoded = nvl(text, '') AS lossless",
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to shared storage."""
    docs = read_input(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="folder with the tables documents, labels and benchmark",
    )
    parser.add_argument("--output", required=True, help="new folder for the token ids")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    args = parser.parse_args()
    run(build_session(args.master), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
