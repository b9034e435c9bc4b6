"""Tests that the containment search matches a brute-force comparison of all documents and benchmark items."""

import re

import duckdb
import pytest

from cartwake.llm import queries, queries_sql
from cartwake.llm.decontamination import (
    find_candidate_pairs,
    compute_document_signatures,
    drop_contaminated,
    find_benchmark_items,
    item_shingles,
)
from cartwake.runtime import materialize_as_table
from tests.helpers import (
    assert_matches_sql,
    get_executed_plan,
    create_df,
    sort_rows,
    collect_sorted_rows,
)
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    documents,
    edited,
    generate_prose,
    shingle_counts,
    table,
    with_clashing_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force_overlaps(docs, items, threshold=0.8):
    doc_sets = [(doc_id, set(shingle_counts(text))) for doc_id, text in docs]
    item_sets = [(item_id, set(shingle_counts(text))) for item_id, text in items]
    pairs = (
        (doc_id, item_id, len(doc_set & item_set), len(item_set))
        for doc_id, doc_set in doc_sets
        for item_id, item_set in item_sets
        if item_set
    )
    return sort_rows(
        {(*pair, pair[2] / pair[3]) for pair in pairs if pair[2] / pair[3] >= threshold}
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_finds_exact_and_edited_items_across_document_sizes(spark, threshold):
    items = [(i, generate_prose(i, 14 + 3 * i)) for i in range(20)]
    leaks = (edited(items[i % 20][1], i % 7 / 100, i) for i in range(140))
    docs = [
        (i, f"{generate_prose(100 + i, 3 ** (i % 10))} {leak} x")
        for i, leak in enumerate(leaks)
    ]
    expected = brute_force_overlaps(docs, items, threshold)
    assert 40 < len(expected) < 140
    overlaps_df = find_benchmark_items(
        create_df(spark, DOCUMENTS_SCHEMA, docs),
        create_df(spark, ITEMS_SCHEMA, items),
        threshold,
    )
    assert collect_sorted_rows(overlaps_df) == expected


def test_shared_instruction_does_not_cause_candidate_pair_explosion(spark):
    instruction = generate_prose(999, 25)
    questions = [generate_prose(i, 12 + 4 * i) for i in range(30)]
    items = [
        *((i, f"{instruction} {question}") for i, question in enumerate(questions)),
        (30, instruction),
    ]
    texts_with_instruction = [
        f"{generate_prose(100 + i, 50)} {instruction}" for i in range(40)
    ]
    leaks = [edited(text, item_id % 4 / 100, item_id) for item_id, text in items]
    texts = [*texts_with_instruction, *leaks, *questions]
    docs = documents(spark, texts)
    benchmark = create_df(spark, ITEMS_SCHEMA, items)
    assert collect_sorted_rows(
        find_benchmark_items(docs, benchmark)
    ) == brute_force_overlaps(enumerate(texts), items)

    candidates = find_candidate_pairs(
        documents(spark, texts_with_instruction),
        materialize_as_table(item_shingles(benchmark, 5, 0.8)),
        5,
        1e-6,
    )
    assert collect_sorted_rows(candidates, "item.item_id") == [(30,)] * len(
        texts_with_instruction
    )


def test_handles_edge_case_rows_in_corpus_and_benchmark(spark):
    words = [f"w{i}" for i in range(14)]
    item = " ".join(words)
    items = [
        (1, item),
        (1, item),
        (None, item),
        (2, None),
        (3, ""),
        (4, "?!"),
        (5, "two words"),
    ]
    docs = [
        (1, ", ".join(words).upper()),
        (1, ", ".join(words).upper()),
        (None, f"{generate_prose(1, 100_000)}\n{item}"),
        (2, " ".join(words[:12])),  # 8 of 10 shingles, exactly at the threshold
        (3, " ".join(words[:11])),
        (4, "Two  words."),
        (5, "two words too many"),
        (6, None),
        (7, ""),
        (8, "?!"),
    ]
    corpus = with_clashing_columns(
        create_df(spark, DOCUMENTS_SCHEMA, docs),
        "item_id",
        "minhash",
        "_doc_id_in_table",
        "document",
    )
    benchmark = with_clashing_columns(
        create_df(spark, ITEMS_SCHEMA, items), "doc_id", "needed"
    )
    assert collect_sorted_rows(
        find_benchmark_items(corpus, benchmark)
    ) == brute_force_overlaps(docs, items)
    clean_df = drop_contaminated(corpus, benchmark)
    assert clean_df.columns == corpus.columns and collect_sorted_rows(
        clean_df, "doc_id"
    ) == [(3,), (5,), (6,), (7,), (8,)]


def test_documents_with_duplicate_ids_are_checked_independently(spark):
    words = [f"w{i}" for i in range(24)]
    item = " ".join(words)
    halves = [" ".join(words[:14]), " ".join(words[10:])]
    clean_rows = [
        (None, "nothing to see"),
        (1, "nor here"),
        *((2, half) for half in halves),
    ]
    corpus = create_df(spark, DOCUMENTS_SCHEMA, [*clean_rows, (None, item), (1, item)])
    benchmark = create_df(spark, ITEMS_SCHEMA, [(7, item)])
    assert collect_sorted_rows(
        find_benchmark_items(corpus, benchmark), "doc_id", "item_id"
    ) == [(1, 7), (None, 7)]
    assert collect_sorted_rows(drop_contaminated(corpus, benchmark)) == sort_rows(
        clean_rows
    )


@pytest.mark.parametrize(
    "texts, items", [([], [(1, "a b c d e f")]), (["a b c d e f"], [])]
)
def test_empty_corpus_or_benchmark_drops_nothing(spark, texts, items):
    assert drop_contaminated(
        documents(spark, texts), create_df(spark, ITEMS_SCHEMA, items)
    ).count() == len(texts)


def test_signatures_are_sized_by_partition_and_computed_in_one_pass_without_python_udfs(
    spark, sample_dir
):
    docs = documents(
        spark, [" ".join(map(str, range(size + 4))) for size in (1010, 1200, 5000)]
    )
    signature_sizes = (
        compute_document_signatures(docs, 5, fewest_shared=100, miss_rate=1e-6)
        .groupBy("doc_id", "size_bound")
        .count()
    )
    assert collect_sorted_rows(signature_sizes) == [
        (0, 1263, 163),
        (1, 1263, 163),
        (2, 6019, 777),
    ]

    plan = get_executed_plan(
        compute_document_signatures(
            queries.read_input(spark, sample_dir, "documents"), 5, 100, 1e-6
        )
    )
    assert plan.count("split(") == 1 and not re.search(
        "Python|Arrow|Pandas|Exchange", plan
    )


def test_query_matches_brute_force_and_sql_on_sample_data(spark, sample_dir):
    docs = [(row["doc_id"], row["text"]) for row in table(sample_dir, "documents")]
    expected = brute_force_overlaps(
        docs, [(row["item_id"], row["text"]) for row in table(sample_dir, "benchmark")]
    )
    overlaps_df = queries.benchmark_overlaps(spark, sample_dir)
    connection = duckdb.connect()
    assert expected and collect_sorted_rows(overlaps_df) == expected
    for name in ("documents", "benchmark"):
        connection.sql(f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'")
    assert_matches_sql(overlaps_df, connection, queries_sql.BENCHMARK_OVERLAPS)
