"""Tests that shards are balanced, follow the consistent hash ring, and stay mostly stable when shards or rows are added."""

import re
import zlib
from bisect import bisect_left
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cartwake.llm import queries
from cartwake.llm.sharding import assign_shards, compute_shard_capacities, write_shards
from tests.helpers import get_executed_plan, create_df, collect_sorted_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    table,
    with_clashing_columns,
)


def assert_shards_balanced_and_contiguous(sharded_df, num_rows, num_shards):
    sizes = compute_shard_capacities(num_rows, num_shards, 0)
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == num_rows
    assert sorted(collect_sorted_rows(sharded_df, "shard", "slot")) == [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("slack", [0, 0.05, 9])
def test_range_assignment_matches_per_key_ring_traversal(spark, slack):
    virtual_nodes_df = spark.range(5 * 8).selectExpr(
        "int(id % 5) AS shard", "int(id div 5) AS replica"
    )
    ring = sorted(
        virtual_nodes_df.selectExpr("xxhash64(shard, replica) AS point", "*").collect()
    )
    keys = spark.range(1003).selectExpr("xxhash64(id) AS point", "id").collect()
    primary_node = {key.id: bisect_left(ring, (key.point,)) % len(ring) for key in keys}
    remaining_capacity = compute_shard_capacities(1003, 5, slack)
    expected = {}
    for max_probes in (1, len(ring)):
        for _, key in sorted(
            keys, key=lambda key: (ring[primary_node[key.id]].replica, key.point)
        ):
            candidate_shards = (
                ring[(primary_node[key] + step) % len(ring)].shard
                for step in range(max_probes)
            )
            if (
                key not in expected
                and (
                    shard := next(
                        (
                            shard
                            for shard in candidate_shards
                            if remaining_capacity[shard]
                        ),
                        None,
                    )
                )
                is not None
            ):
                expected[key] = shard
                remaining_capacity[shard] -= 1
    assert (
        dict(
            collect_sorted_rows(
                assign_shards(spark.range(1003), "id", 5, 8, slack), "id", "shard"
            )
        )
        == expected
    )


def test_adding_a_shard_or_rows_reassigns_few_rows(spark):
    def collect_assignments(num_rows, num_shards):
        return dict(
            assign_shards(spark.range(num_rows), "id", num_shards)
            .select("id", "shard")
            .collect()
        )

    before = collect_assignments(40_000, 16)
    for after, max_moved_fraction in (
        (collect_assignments(40_000, 17), 1 / 17 + 0.04),
        (collect_assignments(44_000, 16), 0.02),
    ):
        assert (
            sum(after[key] != shard for key, shard in before.items()) / 40_000
            < max_moved_fraction
        )


@pytest.mark.usefixtures("as_if_huge")
def test_shards_stay_balanced_with_hot_key_and_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((7, f"hot {i}") for i in range(200)),
        *[(None, "twice")] * 2,
    ]
    docs_df = with_clashing_columns(
        create_df(spark, DOCUMENTS_SCHEMA, rows), "shard", "rank", "row", "_place"
    )
    sharded_df = assign_shards(docs_df, "doc_id", 16)
    assert_shards_balanced_and_contiguous(sharded_df, len(rows), 16)
    assert collect_sorted_rows(sharded_df.drop("shard", "slot")) == collect_sorted_rows(
        docs_df.drop("shard")
    )
    assert collect_sorted_rows(
        assign_shards(docs_df.repartition(3), "doc_id", 16)
    ) == collect_sorted_rows(sharded_df)


@pytest.mark.parametrize("rows", [0, 3])
def test_fewer_rows_than_shards(spark, rows):
    assert_shards_balanced_and_contiguous(
        assign_shards(spark.range(rows), "id", 16), rows, 16
    )


def test_written_shards_are_sorted_by_slot(spark, out):
    write_shards(assign_shards(spark.range(1000), "id", 4), out)
    for shard in range(4):
        files = sorted(Path(out, f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(250))


def test_query_shards_all_sample_documents_without_python_udfs(spark, sample_dir):
    manifest_df = queries.document_shards(spark, sample_dir)
    docs = table(sample_dir, "documents")
    assert_shards_balanced_and_contiguous(manifest_df, len(docs), 16)
    assert Counter(
        collect_sorted_rows(
            manifest_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
        )
    ) == Counter(
        (
            doc["doc_id"],
            len(doc["text"].encode()) + 1,
            zlib.crc32(doc["text"].encode()),
            "rows",
            None,
        )
        for doc in docs
    )
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop", get_executed_plan(manifest_df)
    )
