"""Detect benchmark contamination in documents with MinHash containment search, using only Spark expressions.

A document contains an item if it has a large fraction of the item's word shingles. High containment does not imply high
Jaccard similarity, which falls as the document grows, so no single signature length suits all documents. As in LSH
Ensemble (Zhu, Nargesian, Pu and Miller, 2016), documents are partitioned by size, and each partition's signature length
is derived from its upper size bound. Signatures are bottom-k MinHash: the k smallest shingle hashes.

Only the smallest hash shared by an item and a document needs to appear in both signatures:

* For an item with q shingles, of which m must be shared, it is always among the q - m + 1 smallest.
* For a document with at most u shingles, the probability that it is not among the k smallest is at most (1 - k / u) ^ m.

Candidate pairs whose signatures overlap are then verified against the actual shingles.

Items often share an instruction, and one such boilerplate (`stock`) shingle would pair all of them with every document
that quotes it. Boilerplate shingles are therefore ranked last when building an item's signature. With s of them, both
bounds hold for the remaining shingles, of which m - s must be shared. Boilerplate shingles are only looked up for pairs
that can still reach the threshold.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwake.llm.frames import digest, document_key, sanitize_text
from cartwake.operators.joins import broadcast_if_small, lookup_join
from cartwake.runtime import materialize_as_table

_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
# Ratio between the upper bounds of consecutive size partitions.
_PARTITION_RATIO = 1.25
# A shingle that appears in more than this many items is treated as boilerplate (`stock`).
_MAX_ITEMS_PER_SHINGLE = 8
_PAIR_KEY = ["doc_id", "item"]


def _build_shingles(
    text: Column, width: int, encode: Callable[[Column], Column]
) -> Column:
    """Return the distinct encoded shingles of `width` lowercase words. A text with fewer words is a single shingle."""

    def shingle_words(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - width + 1, F.lit(1)))
        shingles = F.transform(
            starts, lambda start: encode(F.slice(words, start, width))
        )
        return F.when(F.size(words) > 0, F.array_distinct(shingles)).otherwise(
            F.array()
        )

    # Bind the words to a lambda argument so the optimizer does not split the text again for every shingle.
    return F.transform(
        F.array(F.array_remove(F.split(F.lower(text), _WORD_SEPARATOR_PATTERN), "")),
        shingle_words,
    )[0]


def _join_words(words: Column) -> Column:
    return F.array_join(words, " ")


def item_shingles(benchmark: DataFrame, width: int, threshold: float) -> DataFrame:
    """Return one row per `item` and `shingle`, with the shingle's `minhash`. Items are keyed by ID and text digest.

    `stock` flags boilerplate shingles shared by many items, and `signed` flags those in the item's signature. Each row
    also carries the item's counts: `item_shingles`, `stock_shingles` and the shingles `needed` for a match.
    """
    items = benchmark.select("item_id", sanitize_text().alias("text")).distinct()
    shingled = items.select(
        F.struct("item_id", digest(F.col("text")).alias("digest")).alias("item"),
        F.explode(_build_shingles(F.col("text"), width, _join_words)).alias("shingle"),
    )
    boilerplate = (
        shingled.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .filter(F.col("holders") > _MAX_ITEMS_PER_SHINGLE)
    )
    item_window = Window.partitionBy("item")
    minhash = F.xxhash64(F.split("shingle", " "))
    shingle_count = F.count("*").over(item_window).cast("int")
    required_count = F.ceil(
        shingle_count * F.lit(threshold).cast("decimal(10, 9)")
    ).cast("int")
    rank = F.row_number().over(
        item_window.orderBy(F.asc_nulls_first("holders"), minhash)
    )
    return lookup_join(shingled, boilerplate, ["shingle"]).select(
        "item",
        "shingle",
        minhash.alias("minhash"),
        F.col("holders").isNotNull().alias("stock"),
        (rank <= shingle_count - required_count + 1).alias("signed"),
        shingle_count.alias("item_shingles"),
        F.count("holders").over(item_window).alias("stock_shingles"),
        required_count.alias("needed"),
    )


def compute_document_signatures(
    docs: DataFrame, width: int, fewest_shared: int, miss_rate: float
) -> DataFrame:
    """Return one row per document and signature `minhash`, with the `size_bound` of the document's size partition."""
    hashed = docs.select(
        "doc_id",
        F.sort_array(_build_shingles(sanitize_text(), width, F.xxhash64)).alias(
            "hashes"
        ),
    )
    size_partition = F.floor(
        F.log(_PARTITION_RATIO, F.greatest(F.size("hashes"), F.lit(1)))
    )
    size_bound = F.ceil(F.pow(F.lit(_PARTITION_RATIO), size_partition + 1))
    signature_length = F.ceil(size_bound * (1 - miss_rate ** (1 / fewest_shared))).cast(
        "int"
    )
    # Make the bound non-nullable so the join does not push down a null filter, which would shingle every text twice.
    sized = hashed.select(
        "doc_id",
        F.coalesce(size_bound, F.lit(0)).alias("size_bound"),
        "hashes",
        signature_length.alias("k"),
    )
    return sized.select(
        "doc_id",
        "size_bound",
        F.explode(F.slice("hashes", 1, F.col("k"))).alias("minhash"),
    )


def find_candidate_pairs(
    docs: DataFrame, items: DataFrame, width: int, miss_rate: float
) -> DataFrame:
    """Return (`doc_id`, `item`) pairs whose signatures overlap, with item counts. `items` comes from `item_shingles`."""
    min_shared = max(
        items.selectExpr("min(needed - stock_shingles)").first()[0] or 0, 1
    )
    index = items.filter("signed").select(
        "minhash", "item", "item_shingles", "stock_shingles", "needed"
    )
    matches = compute_document_signatures(docs, width, min_shared, miss_rate).join(
        broadcast_if_small(index), "minhash"
    )
    return (
        matches.filter("size_bound >= needed").drop("minhash", "size_bound").distinct()
    )


def _verify_candidates(
    docs: DataFrame, items: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Keep candidates with enough `shared_shingles`. Each document is shingled once, however many items it matches."""
    candidate_docs = lookup_join(
        docs,
        broadcast_if_small(candidates.select("doc_id").distinct()),
        ["doc_id"],
        "inner",
    )
    shingled = candidate_docs.select(
        "doc_id",
        F.explode(_build_shingles(sanitize_text(), width, _join_words)).alias(
            "shingle"
        ),
    )
    # Index each boilerplate shingle once, with a null item, to limit join fan-out.
    shingle_index = broadcast_if_small(
        items.selectExpr("shingle", "if(stock, NULL, item) AS item").distinct()
    )
    matches = materialize_as_table(shingled.join(shingle_index, "shingle").distinct())

    def with_hit_count(pairs: DataFrame, hits: DataFrame, output_col: str) -> DataFrame:
        counted = lookup_join(
            pairs,
            hits.groupBy(*_PAIR_KEY).agg(F.count("*").alias(output_col)),
            _PAIR_KEY,
        )
        return counted.fillna(0, [output_col])

    viable_pairs = with_hit_count(candidates, matches, "own").filter(
        "own + stock_shingles >= needed"
    )
    boilerplate_lookups = viable_pairs.select(*_PAIR_KEY).join(
        items.filter("stock").select("item", "shingle"), "item"
    )
    boilerplate_hits = lookup_join(
        boilerplate_lookups,
        matches.filter("item IS NULL").drop("item"),
        ["doc_id", "shingle"],
        "left_semi",
    )
    counted = with_hit_count(viable_pairs, boilerplate_hits, "stock").withColumn(
        "shared_shingles", F.expr("int(own + stock)")
    )
    return counted.filter("shared_shingles >= needed")


def _find_verified_pairs(
    docs: DataFrame,
    key: Column,
    benchmark: DataFrame,
    threshold: float,
    width: int,
    miss_rate: float,
) -> DataFrame:
    """Return the verified document-item pairs, using each document's `key` as its `doc_id`."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    texts = docs.select(key.alias("doc_id"), "text")
    items = materialize_as_table(item_shingles(benchmark, width, threshold))
    return _verify_candidates(
        texts,
        items,
        materialize_as_table(find_candidate_pairs(texts, items, width, miss_rate)),
        width,
    )


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Return one row per document and `benchmark` item (`item_id`, `text`) with containment of at least `threshold`.

    The output columns are `doc_id`, `item_id`, `shared_shingles`, `item_shingles` and their exact ratio, `containment`.
    Words are sequences of letters, marks and digits, compared case-insensitively. `miss_rate` bounds the false-negative
    probability for the shortest item when it is exactly at the threshold. The probability is much lower for longer
    items and closer matches, and a `miss_rate` of 0 guarantees no false negatives.

    Null text and text without words match nothing. An item with fewer than `width` words only matches a document that
    consists of exactly those words. Duplicate rows on either side produce one result row, and different texts that
    share an ID, including a null ID, are evaluated independently. Text is never truncated, other columns are ignored,
    and the result is empty if either input is empty.
    """
    matches = _find_verified_pairs(
        docs, document_key(docs), benchmark, threshold, width, miss_rate
    )
    count_cols = "shared_shingles", "item_shingles"
    return matches.selectExpr(
        "doc_id.doc_id",
        "item.item_id",
        *count_cols,
        "shared_shingles / item_shingles AS containment",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Drop the rows of `docs` in which `find_benchmark_items` finds a match, leaving other rows unchanged."""
    key = document_key(docs)
    matches = _find_verified_pairs(docs, key, benchmark, threshold, width, miss_rate)
    contaminated = broadcast_if_small(
        matches.selectExpr("doc_id AS document").distinct()
    )
    return docs.join(contaminated, key == contaminated["document"], "left_anti")
