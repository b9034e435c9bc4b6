"""Tests that the backtracking encoder and the decoder match the SentencePiece library."""

from functools import cache
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from cartwake.llm import queries
from cartwake.llm.piece_codec import SentencePieceCodec
from cartwake.llm.piece_model import SentencePieceModel
from tests.helpers import get_executed_plan, create_df, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    table,
    with_clashing_columns,
)

FRAGMENTS = [*" \n\r▁=-.aeé語🧬", "  ", " " * 7, "the", "ing", "tion", "aa", "==", ");"]


@cache
def library():
    return SentencePieceProcessor(
        model_file=queries.get_tokenizer_path(queries.PIECE_MODEL)
    )


@cache
def model():
    return SentencePieceModel(
        queries.get_tokenizer_path(queries.PIECE_MODEL), cache_size=16
    )


@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
        min_size=1,
    )
)
@settings(max_examples=400, deadline=None)
def test_round_trip_matches_sentencepiece(texts):
    id_lists = library().encode(texts, num_threads=1)
    expected = [{"ids": ids, "decoded": library().decode(ids)} for ids in id_lists]
    assert model().round_trip(pa.array(texts)).to_pylist() == expected


@given(st.lists(st.integers(259, 31_999), max_size=12))
@settings(max_examples=400, deadline=None)
def test_backtracking_matches_bpe_merge_on_concatenated_pieces(ids):
    text = "".join(library().id_to_piece(ids)).replace("▁", "")
    assert model().split(text) == model().merge(text)


def test_space_runs_with_tied_scores_merge_left_to_right():
    texts = [
        f"{prefix}{' ' * count}{suffix}"
        for count in range(70)
        for prefix in ("", "a")
        for suffix in ("", "the")
    ]
    assert model().encode(pa.array(texts)).to_pylist() == library().encode(texts)


@given(
    st.lists(
        st.lists(
            st.integers(0, 270) | st.sampled_from([0, 1, 2, 35, 28_705]), max_size=8
        ),
        min_size=1,
    )
)
@settings(max_examples=400, deadline=None)
def test_decode_matches_sentencepiece(id_lists):
    decoded = model().decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library().decode(ids) for ids in id_lists]


def test_rejects_model_with_normalisation(monkeypatch):
    original_encode = SentencePieceProcessor.encode
    monkeypatch.setattr(
        SentencePieceProcessor,
        "encode",
        lambda self, text: original_encode(self, text.strip()),
    )
    with pytest.raises(ValueError, match="no normalisation"):
        SentencePieceModel(queries.get_tokenizer_path(queries.PIECE_MODEL))


def test_encodes_and_decodes_edge_case_rows_in_separate_steps(spark):
    codec = SentencePieceCodec(spark, queries.get_tokenizer_path(queries.PIECE_MODEL))
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 400_000), "twice", "twice"]
    encoded_df = with_clashing_columns(documents(spark, texts), "ids").withColumn(
        "ids", codec.encode("text")
    )
    id_lists = library().encode([text or "" for text in texts])
    assert encoded_df.select("ids", codec.decode("ids")).collect() == [
        (ids, library().decode(ids)) for ids in id_lists
    ]

    invalid_ids_df = create_df(
        spark, "ids array<int>", [(None,), ([None, -1, 32_000],)]
    )
    assert invalid_ids_df.select(codec.decode("ids")).collect() == [
        ("",),
        (library().decode([0, 0, 0]),),
    ]
    assert documents(spark, []).select(codec.round_trip("text")).collect() == []


def test_query_computes_digests_for_all_sample_documents_without_shuffle(
    spark, sample_dir
):
    def build_expected_row(doc):
        ids = library().encode(doc["text"])
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), library().decode(ids))
        )
        return doc["doc_id"], len(ids), *digests

    digests_df = queries.piece_digests(spark, sample_dir)
    assert sorted(collect_sorted_rows(digests_df)) == [
        build_expected_row(doc) for doc in table(sample_dir, "documents")
    ]
    assert "Exchange" not in get_executed_plan(digests_df)
