"""DataFrame helpers shared by several operators."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

_SAMPLE_SEED = 1009


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD. All operators read text this way."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def digest(text: Column) -> Column:
    """Return the first 16 bytes of the text's SHA-256 hash, used as the grouping key for identical texts."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def document_key(docs: DataFrame) -> Column:
    """Build a struct key, including `doc_id`, that distinguishes any two rows with a different id or text.

    Hashing the texts costs an extra pass over them, so the digest is only included if there are duplicate ids.
    """
    has_duplicate_ids = not docs.groupBy("doc_id").count().filter("count > 1").isEmpty()
    return (
        F.struct("doc_id", digest(sanitize_text()).alias("digest"))
        if has_duplicate_ids
        else F.struct("doc_id")
    )


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Sample at most `limit` rows by a hash of `key`, so the result does not depend on the partitioning."""
    key_hash = F.xxhash64(F.lit(_SAMPLE_SEED), key)
    # Prefilter so that each partition does not contribute `limit` rows of its own.
    candidates = df.filter(F.pmod(key_hash, F.lit(max(df.count(), 1))) < 2 * limit + 32)
    return candidates.orderBy(key_hash, key).limit(limit)


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it does not start a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    rows_json = json.dumps([dict(zip(schema.names, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(schema)))
    )


def repartition_round_robin(
    df: DataFrame, group_col: str, num_groups: int
) -> DataFrame:
    """Assign groups numbered from 0 to partitions round-robin. Hash partitioning so few keys would cause heavy skew."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups_per_task = max(num_groups // shuffle_partitions, 1)
    return df.repartitionById(math.ceil(num_groups / groups_per_task), F.col(group_col))
