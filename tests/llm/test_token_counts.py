"""Tests that token counts match the tokenizer library, regardless of which lookup tier serves them."""

import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cartwake.llm import queries
from cartwake.llm.token_counts import (
    TokenCountTable,
    TokenCounter,
    count_tokens,
    sample_frequent_token_counts,
    get_pre_token_boundaries,
)
from tests.helpers import get_executed_plan, create_df, collect_sorted_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    table,
    with_clashing_columns,
)

TOKENIZERS = [queries.WORD_TOKENIZER, "byte_bpe_50k.json"]
FRAGMENTS = [
    *"aZ9 .'\n\t<|>=éΣİ\u0301\u0338\u00a0\u3000",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
    "endoftext",
]


def definition(name):
    return Path(queries.get_tokenizer_path(name)).read_text(encoding="utf-8")


@cache
def library(name):
    return Tokenizer.from_str(definition(name))


@cache
def counter(name):
    return TokenCounter(definition(name), {}, cache_size=16)


def expected_count(text, name=queries.WORD_TOKENIZER):
    return len(library(name).encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize("name", TOKENIZERS)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
    )
)
@settings(max_examples=400, deadline=None)
def test_splitting_into_pre_tokens_preserves_token_count(name, texts):
    assert counter(name).count(pa.array(texts)).to_pylist() == [
        expected_count(text, name) for text in texts
    ]


def test_unrecognised_tokenizer_config_has_no_pre_token_boundaries():
    assert all(counter(name).boundaries.any() for name in TOKENIZERS)
    supported_config = json.loads(definition(queries.WORD_TOKENIZER))
    assert not get_pre_token_boundaries(
        supported_config | {"pre_tokenizer": {"type": "Metaspace"}}
    ).any()
    assert not get_pre_token_boundaries(
        supported_config | {"normalizer": {"type": "Prepend", "prepend": "x"}}
    ).any()


def test_lookup_table_matches_only_stored_keys():
    pre_tokens = [f" w{i}" for i in range(5000)] + ["a", "a\0", "x" * 15]
    counts = np.arange(len(pre_tokens)) % 100
    lookup_table = TokenCountTable(pa.array(pre_tokens), counts)
    assert lookup_table.get(pa.array(pre_tokens)).tolist() == counts.tolist()
    assert (
        lookup_table.get(
            pa.array(["a\0\0", "x" * 16, "x" * 271, " w5000", "w1"])
        ).tolist()
        == [-1] * 5
    )


def test_sampling_selects_most_frequent_pre_tokens(spark):
    texts_df = documents(spark, ["x the the the, of of rare"] * 8).select("text")
    assert sample_frequent_token_counts(
        texts_df, definition(queries.WORD_TOKENIZER), 2, 100
    ) == {" the": 1, " of": 1}


@pytest.mark.parametrize("table_size, cache_size", [(0, 0), (50, 10)])
def test_counts_tokens_and_preserves_edge_case_rows(spark, table_size, cache_size):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(1, 400_000)]),
        (None, "no id"),
        (7, "twice"),
        (7, "twice"),
    ]
    docs_df = with_clashing_columns(
        create_df(spark, DOCUMENTS_SCHEMA, rows), "n_tokens", "piece"
    )
    tokenizer_path = queries.get_tokenizer_path(queries.WORD_TOKENIZER)
    counts_df = count_tokens(
        docs_df, tokenizer_path, table_size=table_size, cache_size=cache_size
    )
    assert counts_df.columns == docs_df.columns
    assert counts_df.select("doc_id", "n_tokens").collect() == [
        (doc_id, expected_count(text)) for doc_id, text in rows
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(
            documents(spark, []), queries.get_tokenizer_path(queries.WORD_TOKENIZER)
        ).collect()
        == []
    )


def test_query_counts_tokens_for_all_sample_documents_without_shuffle(
    spark, sample_dir
):
    counts_df = queries.token_counts(spark, sample_dir)
    docs = table(sample_dir, "documents")
    expected = [
        (doc["doc_id"], doc["text"].encode(), expected_count(doc["text"]))
        for doc in docs
    ]
    assert sorted(collect_sorted_rows(counts_df)) == [
        (doc_id, len(text_bytes), count, count > 2048)
        for doc_id, text_bytes, count in expected
    ]
    assert "Exchange" not in get_executed_plan(counts_df)
