"""Tests that each pipeline stage is applied to the corpus. All texts and the API key are synthetic."""

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from cartwake.llm import queries
from cartwake.runtime import materialize_as_table
from tests.helpers import create_df, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    edited,
    generate_prose,
    with_clashing_columns,
)

FULL_DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_ITEM = generate_prose(500, 30)
FAKE_API_KEY = "0f1e2d3c4b5a69788796a5b4c3d2e1f0"


def write_corpus(spark, corpus_dir, texts):
    """Write the input tables. Documents with doc_id >= 100 are labelled: 1 for prose, 0 for menu-like text."""
    examples = {
        100
        + n: generate_prose(100 + n, 20 + 9 * n).replace(" ", " " if n % 3 else " | ")
        for n in range(60)
        if texts
    }
    rows = [
        (doc_id, text, None, "web", len(text))
        for doc_id, text in (dict(enumerate(texts)) | examples).items()
    ]
    labels = [(doc_id, int("|" not in text)) for doc_id, text in examples.items()]
    create_df(spark, FULL_DOCUMENTS_SCHEMA, rows).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    create_df(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    create_df(
        spark, "item_id bigint, text string", [(0, BENCHMARK_ITEM)]
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_text = generate_prose(0, 400)
    secret_text = (
        f"{generate_prose(3, 200)} token={FAKE_API_KEY} {generate_prose(4, 200)}"
    )
    texts = [
        clean_text,
        generate_prose(1, 200).replace(" ", " | "),
        clean_text,
        edited(clean_text, 0.005, 1),
        f"{generate_prose(2, 300)} {BENCHMARK_ITEM}",
        secret_text,
    ]
    corpus_dir = write_corpus(spark, tmp_path, texts)
    docs_df = input_df = queries.read_input(spark, corpus_dir, "documents")
    for (_, stage), expected_ids in zip(
        corpus_pipeline.STAGES, [[0, 2, 3, 4, 5], [0, 4, 5], [0, 5], [0, 5]]
    ):
        docs_df = materialize_as_table(stage(spark, docs_df, corpus_dir))
        assert docs_df.dtypes == input_df.dtypes
        assert collect_sorted_rows(docs_df.filter("doc_id < 100"), "doc_id") == list(
            zip(expected_ids)
        )
        assert docs_df.filter("doc_id >= 100").count() == 40
    redacted_text = secret_text.replace(FAKE_API_KEY, "[SECRET]")
    assert collect_sorted_rows(docs_df.filter("doc_id = 5"), "text", "n_chars") == [
        (redacted_text, len(redacted_text))
    ]

    tokenizer = SentencePieceProcessor(
        model_file=queries.get_tokenizer_path(queries.PIECE_MODEL)
    )
    token_ids_by_doc = {
        row.doc_id: tokenizer.encode(row.text) for row in docs_df.collect()
    }
    assert sorted(corpus_pipeline.run(spark, corpus_dir).collect()) == [
        (doc_id, ids, len(ids), True)
        for doc_id, ids in sorted(token_ids_by_doc.items())
    ]


def test_all_stages_handle_edge_case_rows(spark, tmp_path):
    corpus_dir = write_corpus(spark, tmp_path, ["a"])
    edge_case_rows = [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs_df = queries.read_input(spark, corpus_dir, "documents").union(
        create_df(spark, FULL_DOCUMENTS_SCHEMA, [*edge_case_rows, *edge_case_rows, ()])
    )
    docs_df = with_clashing_columns(
        docs_df, "pieces", "ids", "digest", "features", "item_id", "spans"
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, corpus_dir)
        assert result_df.dtypes == docs_df.dtypes and len(result_df.collect()) >= 40
    assert (
        len(corpus_pipeline.encode_pieces(spark, docs_df, corpus_dir).collect())
        == docs_df.count()
    )


@pytest.mark.usefixtures("as_if_huge")
def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
