"""Content fingerprints that detect input changes in a single scan, without shuffling the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _fingerprint_aggregate(rows: DataFrame) -> Column:
    # xxhash64 skips nulls, so without the null flags a value moving to an adjacent null column would hash the same.
    hash_inputs = [
        expr for name in rows.columns for expr in (F.col(name), F.isnull(name))
    ]
    return F.concat_ws(
        ":", F.count("*"), F.sum(F.xxhash64(*hash_inputs).cast("decimal(28,0)"))
    )


def fingerprint(rows: DataFrame) -> str:
    """Return a short checksum of the rows that is independent of their order and partitioning."""
    return rows.agg(_fingerprint_aggregate(rows)).first()[0]


def fingerprints_by_date(rows: DataFrame, column: str) -> dict[str, str]:
    """Return the `fingerprint` of each date's rows, keyed by ISO date. Only one row per date is collected."""
    return {
        str(day): checksum
        for day, checksum in rows.groupBy(column)
        .agg(_fingerprint_aggregate(rows))
        .collect()
        if day
    }
