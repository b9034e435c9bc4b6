"""Apply the shop's display headers and labels to staff-facing tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwake.config import Wording


def _map_value_class(texts: Mapping[str, str], fallback_column: str) -> Column:
    cases = (
        F.when(F.col("customer_value") == value_class, text)
        for value_class, text in texts.items()
    )
    return F.coalesce(*cases, fallback_column)


def apply_wording(df: DataFrame, wording: Wording) -> DataFrame:
    """Apply the configured headers, value class labels and messages, preserving row order and all other values."""
    texts_by_column = {
        "customer_value": wording.value_labels,
        "message_type": wording.messages,
    }
    columns = (
        (
            _map_value_class(texts_by_column[name], name)
            if name in texts_by_column
            else F.col(name)
        )
        for name in df.columns
    )
    return df.select(*columns).toDF(
        *(wording.headers.get(name, name) for name in df.columns)
    )
