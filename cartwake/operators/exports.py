"""Parse the text lines of analytics export files into records with named columns."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwake.config import DEFAULT_RULES, Rules
from cartwake.operators.activity import rejection_reason
from cartwake.operators.joins import broadcast_if_small, lookup_join
from cartwake.schemas import EXPORT_COLUMNS

LINE_KEY = ("file_name", "line_no")

_HAS_CONTENT = """line_text != '' AND NOT startswith(line_text, '#') AND NOT startswith(line_text, '"#')"""
# Matches a comma and the next cell: either quoted text (quotes escaped by doubling) or anything up to the next comma.
_CSV_CELL_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'


def _split_csv_line(line: Column) -> Column:
    """Split a CSV line into an array of cells.

    Avoids `from_csv`, which runs error recovery on every record with too few or too many fields. Most have too few.
    """
    raw_cells = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_CSV_CELL_PATTERN), 1
    )
    return F.when(line.contains('"'), F.transform(raw_cells, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(cell: Column) -> Column:
    unquoted = F.replace(
        cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.like('"%"'), unquoted).otherwise(cell)


def _cells_to_struct(cells: Column) -> Column:
    named_cells = (
        (name, F.get(cells, position)) for position, name in enumerate(EXPORT_COLUMNS)
    )
    return F.struct(
        *(F.when(cell != "", cell).alias(name) for name, cell in named_cells)
    )


def flag_records(lines: DataFrame) -> DataFrame:
    """Parse every line into columns by position and add `is_record`, false for empty, comment and header lines.

    The header is a file's first line with content. It is found by aggregation, so a large file does not have to be
    processed by a single task.
    """
    headers = (
        lines.filter(_HAS_CONTENT)
        .groupBy("file_name")
        .agg(F.min("line_no").alias("header_line"))
    )
    # Use a generator so each line is split only once. A projection would be inlined into every downstream filter.
    named_cells = F.inline(
        F.transform(F.array(_split_csv_line(F.col("line_text"))), _cells_to_struct)
    )
    return lookup_join(lines, broadcast_if_small(headers), ["file_name"]).select(
        *LINE_KEY,
        "export_date",
        named_cells,
        F.expr(f"{_HAS_CONTENT} AND line_no > header_line AS is_record"),
    )


def flag_records_for_dates(lines: DataFrame, export_dates: Sequence[date]) -> DataFrame:
    """Apply `flag_records` to the lines of the given export dates only.

    A file's header may be stored under another date, so headers are looked up by file name. The file name range
    filter is pushed down to the scan, which skips the rest of the archive.
    """
    date_filter = F.col("export_date").isin(list(export_dates))
    min_file, max_file = (
        lines.filter(date_filter).selectExpr("min(file_name)", "max(file_name)").first()
    )
    return flag_records(
        lines.filter(F.col("file_name").between(min_file, max_file))
    ).filter(date_filter)


def filter_records(flagged_lines: DataFrame) -> DataFrame:
    """Keep the lines that `flag_records` flagged as records."""
    return flagged_lines.filter("is_record").drop("is_record")


def parse_export_rows(lines: DataFrame) -> DataFrame:
    """Parse export lines into one row per record, with eleven string fields. Empty and missing cells are null."""
    return filter_records(flag_records(lines))


def get_rejected_records(records: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the records dropped during cleaning, each with its rejection `reason`."""
    return records.withColumn("reason", rejection_reason(rules)).filter(
        "reason IS NOT NULL"
    )


def compute_ingest_counts(
    flagged_lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count lines and raw, rejected and valid records per file in the output of `flag_records`."""
    return (
        flagged_lines.withColumn("reason", rejection_reason(rules))
        .groupBy("file_name")
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("count_if(is_record) AS raw_rows"),
            F.expr("count_if(is_record AND reason = 'bad_id') AS bad_id_rows"),
            F.expr(
                "count_if(is_record AND reason = 'other_stream') AS other_stream_rows"
            ),
            F.expr("count_if(is_record AND reason IS NULL) AS valid_rows"),
        )
    )
