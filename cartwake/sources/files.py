"""Readers for text and CSV inputs that are downloaded or maintained manually.

Each reader returns the same raw table as the corresponding Parquet input, so jobs accept either format. Multiline
CSV files are not splittable; pass `line_breaks=False` for a large file with no line breaks inside its fields.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwake import schemas
from cartwake.config import Wording
from cartwake.functions import non_blank, parse_amount, parse_date
from cartwake.operators.joins import broadcast_if_small, lookup_join
from cartwake.operators.ranking import first_per_key, with_running_total
from cartwake.runtime import materialize
from cartwake.schemas import build_schema, text_columns
from cartwake.sources.tables import InputError

# Standard CSV that preserves values exactly. By default, Spark escapes with backslashes and trims values on write.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
UPLOAD_COLUMNS = ("country_code", "phone")

_BLOCK_COLUMNS = ("file_path", "file_block_start")
_BLOCK_METADATA_COLUMNS = [f"_metadata.{name}" for name in _BLOCK_COLUMNS]
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_FILE_DATE_PATTERN = r"(?<![0-9])[0-9]{4}-?[0-9]{2}-?[0-9]{2}(?![0-9])"


def _number_in_file_order(
    df: DataFrame, output_column: str, per_file: bool, **derived_columns: Column
) -> DataFrame:
    """Add 1-based row numbers, per file or across all files in name order, without shuffling the rows.

    `df` must come directly from a file reader and include `_BLOCK_COLUMNS`. Rows are counted per file block, and
    only those counts are sorted. `derived_columns` adds columns that are evaluated once per block.
    """
    indexed = materialize(df.withColumn("_place", F.monotonically_increasing_id()))
    blocks = indexed.groupBy(*_BLOCK_COLUMNS).agg(
        F.expr("max(_place) AS last_place"), F.expr("count(*) AS size")
    )
    if per_file:
        file_window = Window.partitionBy("file_path").orderBy("file_block_start")
        blocks = blocks.withColumn("last_number", F.sum("size").over(file_window))
    else:
        blocks = with_running_total(
            blocks, [_decode_file_path(), "file_block_start"], "size", "last_number"
        )
    offsets = blocks.selectExpr(
        *_BLOCK_COLUMNS, "last_number - last_place AS _shift"
    ).withColumns(derived_columns)
    numbered = lookup_join(
        indexed, broadcast_if_small(offsets), _BLOCK_COLUMNS, "inner"
    ).selectExpr(f"_place + _shift AS {output_column}", "*")
    return numbered.drop("_place", "_shift", *_BLOCK_COLUMNS)


def _decode_file_path() -> Column:
    """Decode the percent-encoded file path that Spark reports, preserving literal plus signs."""
    return F.expr("url_decode(replace(file_path, '+', '%2B'))")


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Select each line from a batch or streaming text source along with its file path and block offset."""
    return text_df.selectExpr("value AS line_text", *_BLOCK_METADATA_COLUMNS)


def with_line_numbers(lines: DataFrame, export_date: date | None = None) -> DataFrame:
    """Convert the output of `with_file_metadata` to `export_lines`, numbering the lines within each file.

    If `export_date` is omitted, each file name must contain its date as YYYYMMDD or YYYY-MM-DD.
    """
    file_name = F.substring_index(_decode_file_path(), "/", -1)
    date_digits = F.replace(
        F.regexp_substr(file_name, F.lit(_FILE_DATE_PATTERN)), F.lit("-")
    )
    missing_date_error = F.raise_error(
        F.concat(F.lit("no export date in the file name "), file_name)
    )
    date_expr = (
        F.lit(export_date)
        if export_date
        else F.coalesce(F.try_to_date(date_digits, "yyyyMMdd"), missing_date_error)
    )
    numbered = _number_in_file_order(
        lines, "line_no", per_file=True, file_name=file_name, export_date=date_expr
    )
    return numbered.select(*schemas.INPUT_SCHEMAS["export_lines"].names)


def read_export_files(
    spark: SparkSession, path: str, export_date: date | None = None
) -> DataFrame:
    """Read uniquely named analytics export files as `export_lines`. Large files are split and read in parallel."""
    return with_line_numbers(with_file_metadata(spark.read.text(path)), export_date)


def _read_csv_with_header(
    spark: SparkSession,
    path: str,
    row_number_column: str,
    columns: Sequence[str],
    aliases: Mapping[str, str] | None = None,
    optional: Collection[str] = (),
    line_breaks: bool = True,
) -> DataFrame:
    """Read the requested CSV columns as strings, numbering the rows in file name order.

    Columns are matched by header, and missing `optional` columns are omitted. Headers that differ between files
    fail the read instead of misaligning columns.
    """
    csv_options = CSV_OPTIONS | {"multiLine": line_breaks}
    headers = spark.read.options(**csv_options).csv(path).columns or list(columns)
    clean_headers = [header.lstrip(_BYTE_ORDER_MARK).strip() for header in headers]
    header_by_column = {
        (aliases or {}).get(name, name): header
        for name, header in zip(clean_headers, headers)
    }
    missing = [
        name
        for name in columns
        if name not in header_by_column and name not in optional
    ]
    if missing:
        raise InputError(f"{path} lacks {', '.join(missing)}")

    # Spark generates a name (`_c<N>`) for an unnamed column, which would always fail header validation.
    has_unnamed = any(
        header == f"_c{position}" for position, header in enumerate(headers)
    )
    df = (
        spark.read.schema(build_schema(**text_columns(*headers)))
        .options(**csv_options, enforceSchema=has_unnamed)
        .csv(path)
    )
    select_exprs = [
        f"nullif(`{header_by_column[name]}`, '') AS {name}"
        for name in columns
        if name in header_by_column
    ]
    return _number_in_file_order(
        df.selectExpr(*select_exprs, *_BLOCK_METADATA_COLUMNS),
        row_number_column,
        per_file=False,
    )


def read_customer_csv(
    spark: SparkSession, path: str, snapshot_date: date, line_breaks: bool = True
) -> DataFrame:
    """Read a weekly customer report with English or Chinese headers as `customer_snapshots`."""
    columns = schemas.CUSTOMER_COLUMNS
    report = _read_csv_with_header(
        spark,
        path,
        "customer_row",
        columns,
        schemas.CUSTOMER_HEADERS,
        line_breaks=line_breaks,
    )
    return report.select(
        "customer_row", F.lit(snapshot_date).alias("snapshot_date"), *columns
    )


def _invert_mapping(texts: Mapping[str, str]) -> dict[str, str]:
    return {text: name for name, text in texts.items()}


def read_ledger_csv(
    spark: SparkSession,
    path: str,
    line_breaks: bool = True,
    wording: Wording = Wording(),
) -> DataFrame:
    """Read a send log with English, Chinese or custom `wording` headers as `send_ledger`. `seq` is the row number.

    Only `phone` is required. Other missing columns are omitted, so each job can decide whether it needs them.
    """
    columns = schemas.LEDGER_COLUMNS
    aliases = schemas.LEDGER_HEADERS | _invert_mapping(wording.headers)
    return _read_csv_with_header(
        spark, path, "seq", columns, aliases, set(columns) - {"phone"}, line_breaks
    )


def read_staff_log(
    spark: SparkSession, path: str, wording: Wording = Wording()
) -> DataFrame:
    """Read a send log and normalize staff labels to value classes, so reports group old and new entries together."""
    class_by_label = schemas.VALUE_CLASS_LABELS | _invert_mapping(wording.value_labels)
    return read_ledger_csv(spark, path, wording=wording).replace(
        class_by_label, subset="customer_value"
    )


def read_orders_csv(
    spark: SparkSession, path: str, line_breaks: bool = True
) -> DataFrame:
    """Read order CSV files as `shop_orders`.

    If the `order_id` column is missing, the row number is used as the ID. If the `status` column is missing, the
    files are treated as an extract of paid orders.
    """
    columns = schemas.INPUT_SCHEMAS["shop_orders"].names
    default_exprs = {"order_id": "place", "status": "'paid'"}
    orders = _read_csv_with_header(
        spark, path, "place", columns, optional=default_exprs, line_breaks=line_breaks
    )
    select_exprs = (
        name if name in orders.columns else f"{default_exprs[name]} AS {name}"
        for name in columns
    )
    return orders.selectExpr(*select_exprs).withColumn(
        "order_id", F.expr("bigint(order_id)")
    )


def read_profiles_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read member profile lookups as `member_profiles`, keeping the last row for each member."""
    raw_df = _read_csv_with_header(
        spark, path, "place", schemas.INPUT_SCHEMAS["member_profiles"].names
    )
    typed_df = raw_df.withColumns(
        {
            "customer_id": non_blank("customer_id"),
            "join_date": parse_date("join_date"),
            "order_count": parse_amount("order_count").cast("bigint"),
        }
    )
    return first_per_key(
        typed_df.filter("customer_id IS NOT NULL"), ["customer_id"], [F.desc("place")]
    ).drop("place")


def read_opt_out_csv(spark: SparkSession, path: str, list_date: date) -> DataFrame:
    """Read one version of the opt-out sheet (no header, one or two columns) as `opt_out_lists`."""
    reader = spark.read.schema(
        build_schema(**text_columns("cell_a", "cell_b"))
    ).options(**CSV_OPTIONS | {"header": False})
    return reader.csv(path).select(
        F.lit(list_date).alias("list_date"), "cell_a", "cell_b"
    )


def read_order_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read a daily order extract with typed columns."""
    return (
        spark.read.schema(schemas.ORDER_EXTRACT_SCHEMA).options(**CSV_OPTIONS).csv(path)
    )


def read_review_list(
    spark: SparkSession, path: str, wording: Wording = Wording()
) -> DataFrame:
    """Read staff review files, adding the row number as `list_order`. Localized values are left unchanged."""
    review_df = _read_csv_with_header(
        spark,
        path,
        "list_order",
        schemas.REVIEW_COLUMNS,
        _invert_mapping(wording.headers),
    )
    return review_df.withColumns(
        {
            name: F.col(name).cast("long")
            for name in ("event_count", "key_events", "sessions")
        }
    )


def read_upload_list(spark: SparkSession, path: str) -> DataFrame:
    """Read upload files for the messaging platform, adding the row number as `upload_order`."""
    return _read_csv_with_header(
        spark, path, "upload_order", UPLOAD_COLUMNS, line_breaks=False
    )
