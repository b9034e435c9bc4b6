"""Near-duplicate clustering with weighted MinHash over TF-IDF shingles.

1. Deduplicate identical texts, so a text with a million copies is shingled once.
2. Count shingle frequencies over the whole corpus, then compute weights and MinHash signatures for the texts that
   could have a near duplicate.
3. Pick the most typical text in each LSH bucket as its pivot. All buckets with the same pivot form a neighbourhood, so
   any two texts that share a band have a neighbourhood in common, and a sketch is shuffled once per neighbourhood
   instead of once per band.
4. Verify each neighbourhood in blocks of bounded size, each including the pivot. Texts that do not link to the pivot
   are then compared with the other blocks, tile by tile, unless their weights rule out any match. Tasks return a
   spanning forest rather than all matching pairs.
5. Compute the clusters as the connected components of those edges.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.llm.frames import digest, sanitize_text
from cartwake.llm.shingle_frequencies import map_with_frequencies
from cartwake.llm.weighted_minhash import (
    SKETCH_SCHEMA,
    SimilarityConfig,
    cluster_sketches,
    sketch_texts,
)
from cartwake.llm.workers import map_partitions, iter_row_batches
from cartwake.operators.identity import connected_components
from cartwake.operators.joins import broadcast_if_small, lookup_join
from cartwake.operators.ranking import first_per_key
from cartwake.runtime import materialize_as_table

CHUNK_BYTES = 8 * 1024 * 1024
BLOCK_SHINGLES = 250_000

# Fixed overhead per row (in bytes) and per sketch (in shingles).
_ROW_OVERHEAD, _SKETCH_OVERHEAD = 32, 64
_ROWS_AT_ONCE = 1024
_TILE = ["pivot", "left", "right"]
_LINKED = "pivot binary, digest binary, root binary, size int, weight double, shared_weight double"


def _compute_sketches(
    docs: DataFrame, texts: DataFrame, similarity: SimilarityConfig, chunk_bytes: int
) -> DataFrame:
    """Sketch each distinct text. Duplicates go to the same chunk, but are dropped up front if they would skew it."""
    row_bytes = F.col("bytes") + _ROW_OVERHEAD
    is_hot = (F.col("copies") - 1) * row_bytes > chunk_bytes // 32
    num_texts, total_bytes = texts.agg(
        F.count("*"), F.sum(row_bytes * F.when(is_hot, 1).otherwise(F.col("copies")))
    ).first()
    hot_keys = broadcast_if_small(
        texts.filter(is_hot).select("digest", "first_id", "copies")
    )
    keyed_docs = docs.select("doc_id", sanitize_text().alias("text")).withColumn(
        "digest", digest(F.col("text"))
    )
    filtered_docs = lookup_join(keyed_docs, hot_keys, ["digest"]).filter(
        "copies IS NULL OR doc_id <=> first_id"
    )

    num_chunks = max(
        math.ceil((total_bytes or 0) / chunk_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    sketch_fn = partial(sketch_texts, texts=num_texts, similarity=similarity)
    return map_with_frequencies(
        filtered_docs, sketch_fn, SKETCH_SCHEMA, similarity.width, num_chunks
    )


def _build_neighbourhoods(sketches: DataFrame) -> DataFrame:
    """Pair each text's `digest` and `size` with the `pivot` of each of its buckets, excluding self-pairs."""
    entries = sketches.select(
        F.explode("bands").alias("band"),
        "digest",
        (F.col("size") + _SKETCH_OVERHEAD).alias("size"),
        (F.col("shared_weight") / F.col("weight")).alias("typical"),
    )
    buckets = entries.groupBy("band").agg(
        F.max(F.struct("typical", "digest"))["digest"].alias("pivot")
    )
    members = lookup_join(entries, buckets, ["band"], "inner").filter("digest != pivot")
    return members.select("pivot", "digest", "size").distinct()


def _link_in_tiles(
    tiles: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Cluster each tile and return each text's cluster `root`, which is the pivot if the text links to it.

    Texts marked as `settled` are already known to link to the pivot.
    """

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        links = []
        for (pivot, *_), tile in groupby(
            chain.from_iterable(iter_row_batches(batches)), itemgetter(*_TILE)
        ):
            members = list(tile)
            settled = np.array([member["settled"] for member in members])
            labels = cluster_sketches(members, settled, similarity)
            roots = dict.fromkeys(labels[settled].tolist(), pivot)
            for member, label in zip(members, labels.tolist()):
                root = roots.setdefault(label, member["digest"])
                if not member["settled"]:
                    size = member["size"] + _SKETCH_OVERHEAD
                    links.append(
                        (
                            pivot,
                            member["digest"],
                            root,
                            size,
                            member["weight"],
                            member["shared_weight"],
                        )
                    )
            if len(links) >= _ROWS_AT_ONCE:
                yield links
                links = []
        yield links

    tile_sketches = tiles.select(*_TILE, "digest", "settled").join(sketches, "digest")
    # An explicit partition count stops small but expensive tiles from being coalesced into one task.
    num_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_tiles = tile_sketches.repartition(
        num_partitions, *_TILE
    ).sortWithinPartitions(*_TILE, "digest")
    return map_partitions(sorted_tiles, link_partition, _LINKED)


def _split_into_tiles(members: DataFrame, oversized: DataFrame) -> DataFrame:
    """Create one tile per neighbourhood, or one per block for those in `oversized`. Every tile includes the pivot."""
    assignments = lookup_join(members, oversized, ["pivot"]).selectExpr(
        "pivot",
        "pmod(xxhash64(digest), nvl(blocks, 1)) AS left",
        "explode(array(digest, pivot)) AS digest",
    )
    return assignments.distinct().withColumns(
        {"right": F.col("left"), "settled": F.expr("digest = pivot")}
    )


def _filter_linkable_members(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the members whose weights allow a match with some member of their neighbourhood.

    A text's overlap is at most its `shared_weight`, while the other text adds its unique shingles and any further weight
    beyond that overlap. This prunes pages that share a template but have too much unique text, without comparing them.
    """
    min_weights = members.groupBy("pivot").agg(
        F.expr("min(weight) AS lightest"),
        F.expr("min(weight - shared_weight) AS least_own"),
    )
    min_partner_weight = F.greatest(
        "lightest", F.col("shared_weight") + F.col("least_own")
    )
    is_linkable = similarity.reached(
        F.col("shared_weight"), F.col("weight") + min_partner_weight
    )
    return lookup_join(members, min_weights, ["pivot"], "inner").filter(is_linkable)


def _build_remaining_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Build tiles that compare each member not yet linked to its pivot with the rest of its neighbourhood.

    Unlinked members fill the first blocks and settled members the rest. Pairs of settled blocks need no comparison.
    """
    members = members.withColumn("settled", F.expr("root = pivot"))
    block_counts = members.groupBy("pivot").agg(
        F.expr(f"ceil(sum(if(settled, 0, size)) / {block_shingles}) AS open"),
        F.expr(f"ceil(sum(if(settled, size, 0)) / {block_shingles}) AS closed"),
    )
    block_expr = "if(settled, open + pmod(xxhash64(digest), closed), pmod(xxhash64(digest), open))"
    return (
        lookup_join(members, block_counts.filter("open > 0"), ["pivot"], "inner")
        .selectExpr(
            "*",
            f"{block_expr} AS block",
            "explode(sequence(0, open + if(settled, 0, closed) - 1)) AS partner",
        )
        .withColumns(
            {
                "left": F.least("block", "partner"),
                "right": F.greatest("block", "partner"),
            }
        )
    )


def _find_duplicate_edges(
    sketches: DataFrame, similarity: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as the full set of verified candidate pairs."""
    members = materialize_as_table(_build_neighbourhoods(sketches))
    block_counts = members.groupBy("pivot").agg(
        F.ceil(F.sum("size") / block_shingles).alias("blocks")
    )
    oversized = broadcast_if_small(block_counts.filter("blocks > 1"))
    links = materialize_as_table(
        _link_in_tiles(_split_into_tiles(members, oversized), sketches, similarity)
    )
    if not oversized.isEmpty():
        remaining = _filter_linkable_members(
            lookup_join(links, oversized, ["pivot"], "left_semi"), similarity
        )
        links = links.union(
            _link_in_tiles(
                _build_remaining_tiles(remaining, block_shingles), sketches, similarity
            )
        )
    return links.selectExpr("digest AS a", "root AS b")


def _compute_clusters(
    docs: DataFrame, similarity: SimilarityConfig, chunk_bytes: int, block_shingles: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `doc_id` and `digest`, and each clustered digest's `component`, `class_id` and `class_size`."""
    text = sanitize_text()
    doc_digests = materialize_as_table(
        docs.select(
            "doc_id", digest(text).alias("digest"), F.octet_length(text).alias("bytes")
        )
    )
    by_text = doc_digests.groupBy("digest", "bytes")
    texts = materialize_as_table(
        by_text.agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    )
    sketches = materialize_as_table(
        _compute_sketches(docs, texts, similarity, chunk_bytes)
    )
    components = connected_components(
        _find_duplicate_edges(sketches, similarity, block_shingles)
    ).toDF("digest", "component")

    clustered = texts.join(components, "digest", "left").filter(
        "copies > 1 OR component IS NOT NULL"
    )
    clustered = materialize_as_table(
        clustered.withColumn("component", F.coalesce("component", "digest"))
    )
    stats = clustered.groupBy("component").agg(
        F.min("first_id").alias("class_id"), F.sum("copies").alias("class_size")
    )
    return doc_digests, lookup_join(
        clustered.select("digest", "component"), stats, ["component"], "inner"
    )


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    chunk_bytes: int = CHUNK_BYTES,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Assign each row of `docs` to a near-duplicate cluster, returning `doc_id`, `class_id` and `class_size`.

    A cluster contains all documents transitively connected by exact or near duplicates, and its id is its smallest
    `doc_id`. Texts without words only match identical texts; null and empty texts are equal. Clustering depends only
    on the text: a repeated row counts as a duplicate, and a row with a null id joins its text's cluster but does not
    set the cluster id. Texts of any length are compared in full, other columns are ignored, and empty input returns
    no rows.

    `chunk_bytes` of text are shingled at a time, using about twenty times that much memory, and a task compares two
    blocks of `block_shingles` shingles. Neither setting affects the result; increase both on large executors.
    """
    doc_digests, clusters = _compute_clusters(
        docs, similarity, chunk_bytes, block_shingles
    )
    return lookup_join(doc_digests, clusters, ["digest"]).selectExpr(
        "doc_id",
        "nvl(class_id, doc_id) AS class_id",
        "nvl(class_size, 1) AS class_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    chunk_bytes: int = CHUNK_BYTES,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Keep one unmodified row with the smallest `doc_id` from each cluster found by `cluster_near_duplicates`."""
    _, clusters = _compute_clusters(docs, similarity, chunk_bytes, block_shingles)
    cluster_lookup = broadcast_if_small(
        clusters.select("digest", "component", "class_id")
    )
    keyed_docs = docs.select(
        digest(sanitize_text()).alias("digest"), F.struct("*").alias("row")
    )
    singletons = lookup_join(keyed_docs, cluster_lookup, ["digest"], "left_anti")
    min_id_rows = lookup_join(keyed_docs, cluster_lookup, ["digest"], "inner").filter(
        "row.doc_id <=> class_id"
    )
    return singletons.select("row.*").union(
        first_per_key(min_id_rows, ["component"], ["digest"]).select("row.*")
    )
