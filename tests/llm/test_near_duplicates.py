"""Tests that weighted MinHash produces the same clusters as a brute-force all-pairs comparison."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cartwake.llm import near_duplicates, queries
from cartwake.llm.exchange import Exchange
from cartwake.llm.frames import digest
from cartwake.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from cartwake.llm.shingle_frequencies import map_with_frequencies
from cartwake.llm.weighted_minhash import SimilarityConfig, compute_weighted_minhash
from cartwake.llm.words import decode_code_points, build_shingles, hash_words
from tests.helpers import create_df, sort_rows, collect_sorted_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    edited,
    generate_prose,
    shingle_counts,
    table,
    with_clashing_columns,
)


def brute_force_clusters(rows, threshold=0.8, idf_floor=0.5):
    counts = {text: shingle_counts(text) for text in {text or "" for _, text in rows}}
    inverted_index = defaultdict(list)
    for text, shingles in counts.items():
        for shingle in shingles:
            inverted_index[shingle].append(text)

    def compute_tf_idf(text, shingle):
        idf = math.log((len(counts) + 1) / len(inverted_index[shingle])) / math.log(
            len(counts) + 1
        )
        return (1 + math.log(counts[text][shingle])) * (
            idf_floor + (1 - idf_floor) * idf
        )

    total_weights = {
        text: sum(compute_tf_idf(text, shingle) for shingle in shingles)
        for text, shingles in counts.items()
    }
    overlaps = Counter()
    for shingle, texts in inverted_index.items():
        weights = {text: compute_tf_idf(text, shingle) for text in texts}
        for a, b in combinations(texts, 2):
            overlaps[a, b] += min(weights[a], weights[b])
    clusters = {text: {text} for text in counts}
    for (a, b), overlap in overlaps.items():
        if (
            clusters[a] is not clusters[b]
            and overlap / (total_weights[a] + total_weights[b] - overlap) >= threshold
        ):
            clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    members = defaultdict(list)
    for doc_id, text in rows:
        members[id(clusters[text or ""])].append(doc_id)
    labeled_clusters = (
        (
            doc_ids,
            min((doc_id for doc_id in doc_ids if doc_id is not None), default=None),
        )
        for doc_ids in members.values()
    )
    return sort_rows(
        (doc_id, cluster_id, len(doc_ids))
        for doc_ids, cluster_id in labeled_clusters
        for doc_id in doc_ids
    )


@pytest.mark.parametrize("scale", [1, 0.5, 0.1])
def test_minhash_collision_rate_matches_weighted_jaccard_similarity(scale):
    rng = np.random.default_rng(0)
    shingles = rng.integers(2**63, size=700).astype(np.uint64)
    weights_a = rng.uniform(0.1, 3, 700).astype(np.float32)
    weights_b = weights_a * np.where(np.arange(700) % 2, 1, scale).astype(np.float32)
    similarity = np.minimum(weights_a, weights_b)[100:].sum() / weights_a.sum()
    collision_rate = (
        compute_weighted_minhash(shingles, weights_a, 4000)
        == compute_weighted_minhash(shingles[100:], weights_b[100:], 4000)
    ).mean()
    assert collision_rate == pytest.approx(similarity, abs=0.025)


def test_hashed_shingle_counts_match_reference():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "a b c d e " * 9,
        generate_prose(1, 500),
    ]
    bags = build_shingles(hash_words(decode_code_points(pa.array(texts))), 5)
    actual = [sorted(counts) for counts in np.split(bags.counts, bags.bounds[1:-1])]
    assert actual == [sorted(shingle_counts(text).values()) for text in texts]
    assert len(set(bags.hashes)) == len(set().union(*map(shingle_counts, texts)))


@pytest.mark.parametrize(
    "nodes, expected",
    [(1, (1, 1)), (4096, (4096, 1)), (4097, (65, 2)), (13_000_000, (3606, 2))],
)
def test_exchange_uses_fewest_hops_within_max_fan_out(nodes, expected):
    assert Exchange.of(nodes, 4096) == Exchange(*expected)


@pytest.mark.parametrize("max_fan_out", [100, 3])
def test_shingle_frequencies_span_all_chunks_with_single_or_multiple_hops(
    spark, max_fan_out
):
    texts = [
        f"{generate_prose(0, 20)} {generate_prose(i % 7, 30)} {generate_prose(100 + i, 40)}"
        for i in range(60)
    ]
    frequencies = Counter(shingle for text in texts for shingle in shingle_counts(text))
    keyed_df = documents(spark, texts + texts[:5]).withColumn(
        "digest", digest(F.col("text"))
    )
    frequencies_df = map_with_frequencies(
        keyed_df,
        lambda _, __, counts: list(zip(counts.tolist())),
        "held_by long",
        5,
        chunks=11,
        max_fan_out=max_fan_out,
    )
    assert dict(frequencies_df.groupBy("held_by").count().collect()) == {
        doc_freq: doc_freq * num_shingles
        for doc_freq, num_shingles in Counter(frequencies.values()).items()
    }


def generate_near_duplicate_docs():
    """Generate a large cluster near the threshold, a chain with dissimilar ends, templated pages and unrelated texts."""
    base = generate_prose(1, 150)
    template = generate_prose(2, 120)
    chain = [generate_prose(3, 300)]
    for step in range(12):
        chain.append(edited(chain[-1], 0.01, step))
    return [
        *(edited(base, 0.002 * (i % 20), i) for i in range(120)),
        *chain,
        *(f"{template} {generate_prose(200 + i, 2 + i)}" for i in range(40)),
        *(generate_prose(300 + i, 10 + i) for i in range(60)),
        *[base] * 100,
    ]


def test_clusters_match_brute_force(spark):
    texts = generate_near_duplicate_docs()
    expected = brute_force_clusters(list(enumerate(texts)))
    assert 70 < len({cluster_id for _, cluster_id, _ in expected}) < 200
    assert (
        collect_sorted_rows(cluster_near_duplicates(documents(spark, texts)))
        == expected
    )


@pytest.fixture
def largest_tiles(monkeypatch):
    """Record the number of texts in the largest tile of each pass, or None for a pass with no tiles."""
    original_link = near_duplicates._link_in_tiles
    max_tile_sizes = []

    def link_spy(tiles, *args):
        max_tile_sizes.append(
            tiles.groupBy("pivot", "left", "right")
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        return original_link(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_link_in_tiles", link_spy)
    return max_tile_sizes


@pytest.mark.usefixtures("as_if_huge")
def test_small_chunks_and_blocks_bound_tile_size_without_losing_matches(
    spark, largest_tiles
):
    texts = generate_near_duplicate_docs()
    clusters = cluster_near_duplicates(
        documents(spark, texts),
        SimilarityConfig(idf_floor=0),
        20_000,
        block_shingles=1500,
    )
    assert collect_sorted_rows(clusters) == brute_force_clusters(
        list(enumerate(texts)), idf_floor=0
    )
    assert len(largest_tiles) == 2 and max(largest_tiles) < 35


def test_templated_pages_are_resolved_in_first_pass(spark, largest_tiles):
    # Pages with one unique word are near duplicates of each other; those with 15 have no near duplicates.
    template = generate_prose(1, 140)
    texts = [
        template + "".join(f" own{page}x{n}" for n in range(1 + page % 2 * 14))
        for page in range(6000)
    ]
    clusters = cluster_near_duplicates(
        documents(spark, texts),
        SimilarityConfig(threshold=0.815),
        block_shingles=20_000,
    )
    assert collect_sorted_rows(clusters.groupBy("class_size").count()) == [
        (1, 3000),
        (3000, 3000),
    ]
    assert largest_tiles[0] < 150 and largest_tiles[1] is None


def test_clusters_edge_case_rows_and_keeps_one_per_cluster(spark):
    long_text = generate_prose(1, 60_000)
    texts = [*EDGE_CASE_TEXTS, "A!", long_text, edited(long_text, 0.005, 0)]
    rows = [
        *enumerate(texts),
        (50, "twice"),
        (50, "twice"),
        (None, "twice"),
        (None, "no id"),
        (50, "another text"),
    ]
    docs = with_clashing_columns(
        create_df(spark, DOCUMENTS_SCHEMA, rows), "digest", "row", "class_id", "chunk"
    )
    expected = brute_force_clusters(rows)
    assert collect_sorted_rows(cluster_near_duplicates(docs)) == expected

    deduplicated_df = drop_near_duplicates(docs)
    cluster_ids = {cluster_id for _, cluster_id, _ in expected} - {50, None}
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == sort_rows(
        zip([*cluster_ids, 50, 50, None])
    )


@pytest.mark.parametrize("texts", [[], [None]])
def test_handles_empty_table_and_null_text(spark, texts):
    assert drop_near_duplicates(documents(spark, texts)).count() == len(texts)


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = [(doc["doc_id"], doc["text"]) for doc in table(sample_dir, "documents")]
    assert collect_sorted_rows(
        queries.duplicate_classes(spark, sample_dir)
    ) == brute_force_clusters(rows)
