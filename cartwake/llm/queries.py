"""Predefined queries, each applying one operator to a full table in a directory of Parquet inputs.

If an operator's output is large, the query returns counts and digests instead, which can be compared between runs.
Tokenizer files are read from `tokenizer_dir`, falling back to the TOKENIZER_DIR environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.llm.capture_index import merge_capture_index
from cartwake.llm.decontamination import find_benchmark_items
from cartwake.llm.frames import document_key
from cartwake.llm.near_duplicates import cluster_near_duplicates
from cartwake.llm.neighbours import find_nearest_neighbours
from cartwake.llm.piece_codec import SentencePieceCodec
from cartwake.llm.quality import QualityModel, extract_document_features
from cartwake.llm.secret_scan import BASE_KINDS, KINDS, find_secrets
from cartwake.llm.sharding import assign_shards
from cartwake.llm.token_counts import count_tokens
from cartwake.llm.warc import read_warc, write_warc
from cartwake.operators.joins import lookup_join
from cartwake.runtime import new_scratch_path
from cartwake.sources.tables import table_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 2048
QUALITY_THRESHOLD = 0.3
NEIGHBOURS, QUERY_EVERY = 20, 20
NUM_SHARDS = 16
# Documents have no repository column, so each is treated as its own repository, with its source as the owner.
OWNERSHIP_COLUMNS = {"repository": "doc_id", "owner": "source"}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table by name."""
    return spark.read.parquet(table_path(data_dir, name))


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer vocabulary file."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"name the folder that holds {name} in tokenizer_dir or in the variable TOKENIZER_DIR"
        )
    return os.path.join(directory, name)


def _text_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts_df = count_tokens(
        read_input(spark, data_dir, "documents"),
        get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
    )
    over_limit = F.col("n_tokens") > CONTEXT_TOKENS
    return counts_df.select(
        "doc_id",
        _text_bytes().alias("n_bytes"),
        "n_tokens",
        over_limit.alias("over_limit"),
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document, with their containment scores."""
    return find_benchmark_items(
        read_input(spark, data_dir, "documents"),
        read_input(spark, data_dir, "benchmark"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise secrets per document: counts and a digest for the base kinds, all spans, and live and example counts.

    Spans are formatted as `kind:start:end`. For base kinds a span covers the full match, so an assignment starts at the
    variable name; for other kinds it covers only the secret. Rows with duplicate or null ids each report the findings
    in their own text.
    """
    docs = read_input(spark, data_dir, "documents")
    ownership_cols = (
        F.col(column).alias(alias) for alias, column in OWNERSHIP_COLUMNS.items()
    )
    keyed_df = docs.select(document_key(docs).alias("doc_id"), "text", *ownership_cols)
    kind_order = F.array_position(F.lit(list(KINDS)), F.col("kind"))
    is_base = F.col("kind").isin(*BASE_KINDS)
    start = F.when(is_base, F.col("match_start")).otherwise(F.col("start"))
    span = F.struct(
        start, kind_order, F.concat_ws(":", "kind", start, "end").alias("label")
    )

    def concat_span_labels(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_list(spans))["label"], ",")

    kind_filters = {f"n_{kind}": F.col("kind") == kind for kind in BASE_KINDS}
    verdict_filters = {
        f"n_{verdict}": F.col("verdict") == verdict for verdict in ("live", "example")
    }
    summary_df = (
        find_secrets(keyed_df, "repository", "owner")
        .groupBy("doc_id")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in (kind_filters | verdict_filters).items()
            ),
            concat_span_labels(F.when(is_base, span)).alias("base"),
            concat_span_labels(span).alias("spans"),
        )
    )
    return lookup_join(keyed_df.select("doc_id"), summary_df, ["doc_id"]).selectExpr(
        "doc_id.doc_id",
        *(f"nvl({name}, 0) AS {name}" for name in kind_filters),
        "sha2(nvl(base, ''), 256) AS base_sha256",
        "nvl(spans, '') AS spans",
        *(f"nvl({name}, 0) AS {name}" for name in verdict_filters),
    )


def piece_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    codec = SentencePieceCodec(spark, get_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    encoded_df = read_input(spark, data_dir, "documents").select(
        "doc_id", codec.round_trip("text").alias("pieces")
    )
    return encoded_df.select(
        "doc_id",
        F.size("pieces.ids").cast("long").alias("n_tokens"),
        # Serializing to JSON joins the ids with commas without creating a string for each id.
        F.sha2(F.btrim(F.to_json("pieces.ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("pieces.decoded", 256).alias("decoded_sha256"),
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_input(spark, data_dir, "documents"))


def held_out() -> Column:
    """Return a predicate for the 20% holdout set, which is excluded from training and used to measure accuracy."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def fit_quality_model(
    spark: SparkSession, data_dir: str, features_df: DataFrame
) -> QualityModel:
    """Fit a quality model on `features_df` and the labels in `data_dir`, excluding the holdout labels."""
    return QualityModel.from_labels(
        features_df, read_input(spark, data_dir, "labels").filter(~held_out())
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label."""
    features_df = extract_document_features(read_input(spark, data_dir, "documents"))
    scored_df = fit_quality_model(spark, data_dir, features_df).score(
        features_df, QUALITY_THRESHOLD
    )
    predicted = F.col("accepted").cast("int")
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest neighbours by inner product for every twentieth embedding."""
    vectors = read_input(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS
    )


def page_archive(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC (to a scratch directory by default), read them back and return the capture index."""
    archive_dir = archive_dir or new_scratch_path(spark, "archives")
    write_warc(read_input(spark, data_dir, "pages"), archive_dir)
    index = merge_capture_index(read_warc(spark, archive_dir, payloads=False))
    content_cols = ["payload_bytes", "payload_digest", "record_type", "refers_to"]
    return index.select("page_id", *content_cols, "url_key", "position", "capture_no")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a manifest of 16 shards whose row counts differ by at most one, a guarantee recorded in the `law` column.

    A row's shard depends on the other rows as well as its key, so `grown_shard`, the assignment after adding a 17th
    shard, is left null.
    """
    manifest = read_input(spark, data_dir, "documents").select(
        "doc_id",
        (_text_bytes() + 1).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    return assign_shards(manifest, "doc_id", NUM_SHARDS).selectExpr(
        *manifest.columns,
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )
