"""Approximate maximum inner product search over learned partitions.

A router fitted on a bounded sample assigns each row to one cell and routes each query to its most probable cells,
whose rows are scored exactly. A cell's rows and queries are cogrouped in tiles of bounded size, so a skewed cell, even
one with a third of all rows or queries, just produces more tiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.llm.frames import bounded_sample
from cartwake.llm.inner_products import as_matrix, top_k_inner_products
from cartwake.llm.router import Router
from cartwake.llm.workers import make_arrow_udf, ship_package
from cartwake.operators.ranking import top_n_per_key
from cartwake.runtime import materialize_as_table
from cartwake.sources.stored import JsonStateStore

TILE_SIZE = 8192

_GRAPH_DEGREE = 15
_MIN_SAMPLES_PER_CELL = 32
_COMPONENTS_PER_BATCH = 1 << 18
_TILE_KEY = ["cell", "block", "lane"]


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Select `vec_id` and `embedding` from the rows that have a non-null id and a finite, nonzero vector."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    valid_vectors = vectors.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid_vectors.select(F.col("vec_id").cast("long"), "embedding")


def build_knn_graph(spark: SparkSession, sample: np.ndarray) -> np.ndarray:
    """Return edges from each row of a bounded sample to its nearest neighbours, splitting the rows across tasks."""
    ship_package(spark)
    sample_broadcast = spark.sparkContext.broadcast(sample)

    def find_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points = sample_broadcast.value
        for ids in (batch["id"].to_numpy() for batch in batches):
            min_scores = np.full(len(ids), -np.inf)
            src, dst, _ = top_k_inner_products(
                ids,
                points[ids],
                min_scores,
                np.arange(len(points)),
                points,
                _GRAPH_DEGREE,
            )
            yield pa.record_batch({"near": src, "far": dst})

    edges = (
        spark.range(len(sample))
        .mapInArrow(find_neighbours, "near long, far long")
        .toArrow()
    )
    sample_broadcast.unpersist()
    return np.column_stack([column.to_numpy() for column in edges.columns])


def _route_to_cells(spark: SparkSession, router: Broadcast, probes: int) -> Column:
    """Return an array of the `probes` most probable cells for the `embedding` column."""

    def route(vectors: pa.Array) -> pa.Array:
        cells = router.value.route(as_matrix(vectors, router.value.dimension), probes)
        return pa.ListArray.from_arrays(
            np.arange(len(cells) + 1, dtype=np.int32) * cells.shape[1], cells.ravel()
        )

    return make_arrow_udf(spark, route, "array<int>", _COMPONENTS_PER_BATCH)(
        F.col("embedding")
    )


def _best(candidates: DataFrame, k: int) -> DataFrame:
    return top_n_per_key(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )


@dataclass(frozen=True)
class VectorIndex:
    """An index of all valid rows with their `cell`, kept in shared storage, and the router that assigns the cells.

    Both indexed rows and queries have the columns `vec_id` and `embedding`. Rows rejected by `filter_valid_vectors` are
    skipped, duplicate rows count once, and shorter vectors are zero-padded. Other columns are ignored, and an index
    built from empty input returns no results.
    """

    rows: DataFrame
    router: Broadcast
    cell_sizes: dict[int, int]
    tile_side: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        cells: int | None = None,
        sample_size: int = 16_384,
        tile_side: int = TILE_SIZE,
    ) -> VectorIndex:
        """Fit a router on at most `sample_size` rows and use it to index all rows.

        `cells` defaults to the square root of the row count and is capped to leave at least 32 sampled vectors per
        cell, so a larger sample allows finer cells. A task holds about `tile_side` rows and as many queries.
        """
        spark = vectors.sparkSession
        rows = filter_valid_vectors(vectors)
        sample = np.unique(
            as_matrix(
                bounded_sample(rows, "vec_id", sample_size).toArrow()["embedding"]
            ),
            axis=0,
        )
        cells = max(
            1,
            min(
                cells or math.isqrt(vectors.count()),
                len(sample) // _MIN_SAMPLES_PER_CELL,
            ),
        )
        router = spark.sparkContext.broadcast(
            Router.fit(sample, build_knn_graph(spark, sample), cells)
        )
        indexed = materialize_as_table(
            rows.withColumn("cell", _route_to_cells(spark, router, 1)[0])
        )
        return cls(
            indexed, router, dict(indexed.groupBy("cell").count().collect()), tile_side
        )

    def save(self, path: str) -> None:
        """Copy the index from scratch storage to a new directory."""
        self.rows.write.parquet(f"{path}/rows")
        router = [param.tolist() for param in self.router.value]
        sizes = list(self.cell_sizes.items())
        JsonStateStore(self.rows.sparkSession, f"{path}/router").put(
            {"router": router, "cell_sizes": sizes}
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, tile_side: int = TILE_SIZE
    ) -> VectorIndex:
        """Load the index saved at `path`."""
        if not (state := JsonStateStore(spark, f"{path}/router").get()):
            raise FileNotFoundError(f"{path} holds no complete index")
        router = spark.sparkContext.broadcast(
            Router(*(np.array(param, np.float32) for param in state["router"]))
        )
        return cls(
            spark.read.parquet(f"{path}/rows"),
            router,
            dict(state["cell_sizes"]),
            tile_side,
        )

    def _bands(self, cell_sizes: dict[int, int]) -> Column:
        """Return the number of bands of about `tile_side` entries that the row's `cell` is split into."""
        counts = (
            max(1, math.ceil(cell_sizes.get(cell, 0) / self.tile_side))
            for cell in range(self.router.value.cells)
        )
        return F.expr(f"array({', '.join(map(str, counts))})[cell]")

    def _visit(self, queries: DataFrame, cells: Column, k: int) -> DataFrame:
        """Probe `cells`, returning for each tile and query the top `k` rows that reach the query's `floor` score."""
        probe_df = queries.select(
            "query_id", "embedding", "floor", F.explode(cells).alias("cell")
        )
        num_blocks = self._bands(self.cell_sizes)
        num_lanes = self._bands(dict(probe_df.groupBy("cell").count().collect()))

        def group_by_tile(
            df: DataFrame,
            key: str,
            salt_col: str,
            num_salts: Column,
            replica_col: str,
            num_replicas: Column,
        ):
            salted = df.withColumn(
                salt_col, F.pmod(F.xxhash64(key), num_salts).cast("int")
            )
            replicated = salted.withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), num_replicas - 1))
            )
            # A tile's cost is rows times queries, so tiles must not be coalesced by their size in bytes.
            num_partitions = int(
                df.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            return replicated.repartition(num_partitions, *_TILE_KEY).groupBy(
                *_TILE_KEY
            )

        def score_tile(
            tile_key: tuple, tile_queries: pa.Table, tile_rows: pa.Table
        ) -> pa.Table:
            matches = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
            if len(tile_queries) and len(tile_rows):
                rows = as_matrix(tile_rows["embedding"])
                query_args = tile_queries["query_id"].to_numpy(), as_matrix(
                    tile_queries["embedding"], rows.shape[1]
                )
                matches = top_k_inner_products(
                    *query_args,
                    tile_queries["floor"].to_numpy(),
                    tile_rows["vec_id"].to_numpy(),
                    rows,
                    k,
                )
            cell = np.full(len(matches[0]), tile_key[0].as_py(), np.int32)
            return pa.table(
                [*matches, cell], names=["query_id", "vec_id", "score", "cell"]
            )

        query_tiles = group_by_tile(
            probe_df, "query_id", "lane", num_lanes, "block", num_blocks
        )
        row_tiles = group_by_tile(
            self.rows, "vec_id", "block", num_blocks, "lane", num_lanes
        )
        return query_tiles.cogroup(row_tiles).applyInArrow(
            score_tile, "query_id long, vec_id long, score double, cell int"
        )

    def _routed(self, queries: DataFrame, probes: int) -> DataFrame:
        """Deduplicate queries by id, keeping the greatest vector, and add the `cells` to probe for each."""
        by_id = filter_valid_vectors(queries).groupBy(F.col("vec_id").alias("query_id"))
        deduplicated = by_id.agg(F.max("embedding").alias("embedding"))
        cells = _route_to_cells(queries.sparkSession, self.router, probes)
        return materialize_as_table(
            deduplicated.withColumns({"cells": cells, "floor": F.lit(-math.inf)})
        )

    def search(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        """Find each query's top `k` rows in its `probes` most probable cells.

        Returns `query_id`, `rank`, `vec_id` and `score`. The score is the double-precision inner product, ties go to the
        smaller `vec_id`, and the row with the query's own id is excluded.

        An initial pass searches the first eighth of the probed cells. Its k-th score is a lower bound for the remaining
        cells, which then return only the few rows that reach it instead of `k` each. A query that finds fewer than `k`
        rows in the initial pass falls back to searching all cells.
        """
        initial_probes = math.ceil(probes / 8)
        routed = self._routed(queries, self.router.value.cells)
        initial_matches = materialize_as_table(
            _best(self._visit(routed, F.slice("cells", 1, initial_probes), k), k)
        )
        min_scores = initial_matches.filter(F.col("rank") == k).select(
            "query_id", "score"
        )
        bounded = routed.join(min_scores, "query_id", "left").withColumn(
            "floor", F.coalesce("score", "floor")
        )
        remaining_probes = F.when(F.col("score").isNull(), F.size("cells")).otherwise(
            probes - initial_probes
        )
        remaining_matches = self._visit(
            bounded, F.slice("cells", initial_probes + 1, remaining_probes), k
        )
        return _best(initial_matches.drop("rank").union(remaining_matches), k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def recall_by_probes(
        self, queries: DataFrame, k: int, sample_size: int = 256
    ) -> np.ndarray:
        """Measure recall@k for 1, 2, ... probes on a sample of at most `sample_size` queries.

        The ground truth comes from a brute-force comparison of those queries with all rows.
        """
        num_cells = self.router.value.cells
        routed = self._routed(
            bounded_sample(filter_valid_vectors(queries), "vec_id", sample_size),
            num_cells,
        )
        ground_truth = _best(self._visit(routed, F.col("cells"), k), k).join(
            routed, "query_id"
        )
        hits_by_probe = dict(
            ground_truth.groupBy(F.expr("array_position(cells, cell)"))
            .count()
            .collect()
        )
        cumulative_hits = np.cumsum(
            [hits_by_probe.get(probe, 0) for probe in range(1, num_cells + 1)]
        )
        return (
            cumulative_hits / cumulative_hits[-1]
            if cumulative_hits[-1]
            else np.ones(num_cells)
        )


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, recall: float = 0.95, **options
) -> DataFrame:
    """Build a `VectorIndex` with `options` and search it with the fewest probes whose measured recall meets `recall`."""
    index = VectorIndex.build(vectors, **options)
    return index.search(
        queries,
        k,
        probes=int(np.argmax(index.recall_by_probes(queries, k) >= recall)) + 1,
    )
