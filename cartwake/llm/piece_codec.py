"""SentencePiece encoding and decoding as column expressions. Neither requires a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cartwake.llm.frames import sanitize_text
from cartwake.llm.piece_model import SentencePieceModel
from cartwake.llm.workers import make_arrow_udf


class SentencePieceCodec:
    """Encodes and decodes text exactly like the `sentencepiece` library, without BOS/EOS ids or sampling.

    The model is read once and broadcast, so executors do not need access to the model file. `cache_size` limits the
    number of encoded segments that each Python worker caches. Each row is processed independently and without
    truncation, so duplicate rows get identical results, empty input returns no rows, and other columns are ignored.
    """

    def __init__(self, spark: SparkSession, model_file: str, cache_size: int = 400_000):
        self._spark = spark
        self._model = spark.sparkContext.broadcast(
            SentencePieceModel(model_file, cache_size)
        )

    def _apply(self, method, return_type: str, column: Column) -> Column:
        model = self._model
        return make_arrow_udf(
            self._spark, lambda values: method(model.value, values), return_type
        )(column)

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids. Null or empty text gives an empty array."""
        return self._apply(SentencePieceModel.encode, "array<int>", sanitize_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text. A null array is treated as empty; null or unknown ids map to the unknown piece."""
        return self._apply(
            SentencePieceModel.decode,
            "string",
            F.coalesce(ids, F.array().cast("array<int>")),
        )

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode the text in one Python UDF call instead of two, returning a struct of `ids` and `decoded`."""
        return self._apply(
            SentencePieceModel.round_trip,
            "struct<ids: array<int>, decoded: string>",
            sanitize_text(text),
        )
