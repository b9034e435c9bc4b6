"""Tests for reading and writing text and CSV files. All personal data and corrupted values are synthetic."""

import csv
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartwake import Wording, schemas
from cartwake.operators.exports import parse_export_rows
from cartwake.operators.opt_outs import get_opt_outs_as_of
from cartwake.plans import ingest
from cartwake.sources import files
from cartwake.sources.tables import InputError
from tests.helpers import configured, create_df, collect_sorted_rows
from tests.shops import NOTES, RUN_DATE, make_member_id

EXPORT_CSV = f"""# made-up export

h0,h1,h2,h3,h4,h5,h6,h7,h8
,,,99,9,9.0,0,0,6,3,Grand total
{make_member_id(1)},demoshop web,ns,40,2,61.5,0,0,1,1
{make_member_id(2)},demoshop web,ns,junk,1,5.0,"1,200.5",1,1,0
{make_member_id(3)},"demoshop, ""outlet""\",ns,45,1,5.0,0,0,1
"# comment between rows"
{make_member_id(4).upper()},demoshop web,ns,40,1,5.0,0,0,1,1
{make_member_id(5)},othershop web,ns,40,1,5.0,0,0,1,1
123456789.987654321,demoshop web,ns,40,1,5.0,0,0,1,0
"""


def put(folder, file_name, text, encoding="utf-8"):
    Path(folder).mkdir(exist_ok=True)
    (Path(folder) / file_name).write_bytes(text.encode(encoding))
    return str(folder)


@pytest.mark.parametrize("line_end, encoding", [("\n", "utf-8"), ("\r\n", "utf-8-sig")])
def test_ingests_directory_of_export_files(spark, tmp_path, out, line_end, encoding):
    folder = put(
        tmp_path / "in",
        "visitors_20240117_00001.csv",
        EXPORT_CSV.replace("\n", line_end),
        encoding,
    )
    put(folder, "visitors 2024-01-18.csv", "# no records\nheader\n")
    result = ingest.ingest_export(spark, folder, out)
    assert (result.raw_rows, result.valid_rows) == (7, 3)
    assert collect_sorted_rows(
        result.activity,
        "line_no",
        "export_date",
        "stream_name",
        "event_count",
        "key_events",
    ) == [
        (5, date(2024, 1, 17), "demoshop web", 40, 1),
        (6, date(2024, 1, 17), "demoshop web", 0, 0),
        (7, date(2024, 1, 17), 'demoshop, "outlet"', 45, 0),
    ]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    folder = put(tmp_path, "a.csv", "".join(f"{number}\n" for number in range(1, 5001)))
    put(folder, "b.csv", "1\n2")
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        assert spark.read.text(folder).rdd.getNumPartitions() > 10
        lines = files.read_export_files(spark, folder, RUN_DATE).collect()
    assert len(lines) == 5002 and all(
        line.line_no == int(line.line_text) for line in lines
    )


def test_export_file_name_without_date_is_rejected(spark, tmp_path):
    with pytest.raises(Exception, match="no export date in the file name download.csv"):
        files.read_export_files(spark, put(tmp_path, "download.csv", EXPORT_CSV))


def test_rerun_overwrites_only_reingested_export_dates(spark, tmp_path, out):
    initial_dir = put(tmp_path / "first", "20240117.csv", EXPORT_CSV)
    put(initial_dir, "20240118.csv", EXPORT_CSV)
    put(initial_dir, "20240119.csv", EXPORT_CSV)
    rerun_dir = put(tmp_path / "second", "20240117.csv", EXPORT_CSV)
    put(rerun_dir, "20240118.csv", "header only\n")
    ingest.ingest_export(spark, initial_dir, out)
    assert ingest.ingest_export(spark, rerun_dir, out).activity.count() == 3
    counts_df = spark.read.parquet(f"{out}/activity").groupBy("export_date").count()
    assert collect_sorted_rows(counts_df) == [
        (date(2024, 1, 17), 3),
        (date(2024, 1, 19), 3),
    ]


def test_unmanaged_output_directory_is_not_overwritten(spark, out):
    Path(out).mkdir()
    unmanaged_dir = put(Path(out, "typed_ledger"), "notes.txt", "keep me")
    with pytest.raises(FileExistsError, match="was not written by these jobs"):
        ingest.load_ledger(create_df(spark, "send_ledger", []), out)
    assert Path(unmanaged_dir, "notes.txt").read_text() == "keep me"


@settings(max_examples=5, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('a,"\\ 陳', max_size=4), min_size=2, max_size=13),
        min_size=20,
        max_size=40,
    )
)
def test_export_lines_are_parsed_as_standard_csv(spark, records):
    def quote_cell(cell):
        return (
            '"' + cell.replace('"', '""') + '"'
            if set(cell) & set(',"') or len(cell) % 2 == 0
            else cell
        )

    csv_lines = ["header", *(",".join(map(quote_cell, record)) for record in records)]
    lines_df = create_df(
        spark,
        "export_lines",
        [("f", line_no, RUN_DATE, text) for line_no, text in enumerate(csv_lines)],
    )
    actual = [
        list(row[3:])
        for row in parse_export_rows(lines_df).orderBy("line_no").collect()
    ]
    assert actual == [
        [cell or None for cell in (record + [""] * 11)[:11]] for record in records
    ]


def test_reads_customer_report_with_chinese_headers(spark, tmp_path, out):
    headers = ["", "extra.column", *reversed(schemas.CUSTOMER_HEADERS)]
    text = f'{",".join(headers)}\r\n0,x,3,"HK$1,000",,,05000001,ann@example.test,Ann One, {make_member_id(1)}\r\n'
    report_df = files.read_customer_csv(
        spark, put(tmp_path / "in", "report.csv", text), date(2024, 1, 15)
    )
    assert collect_sorted_rows(ingest.refresh_customers(report_df, RUN_DATE, out)) == [
        (
            1,
            date(2024, 1, 15),
            make_member_id(1),
            "Ann One",
            "ann@example.test",
            "05000001",
            None,
            None,
            "HK$1,000",
            "3",
        )
        + (1, False)
    ]


def test_reads_customer_report_with_english_headers_and_bom(spark, tmp_path):
    folder = put(
        tmp_path,
        "report.csv",
        ",".join(schemas.CUSTOMER_COLUMNS) + "\n007,,,,,,,\n",
        "utf-8-sig",
    )
    assert collect_sorted_rows(
        files.read_customer_csv(spark, folder, RUN_DATE), "customer_id"
    ) == [("007",)]


def test_large_csv_without_multiline_fields_is_read_in_parallel(spark, tmp_path):
    folder = put(
        tmp_path,
        "log.csv",
        "phone\n" + "".join(f"{number}\n" for number in range(1, 3001)),
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        ledger_df = files.read_ledger_csv(spark, folder, line_breaks=False)
    assert ledger_df.rdd.getNumPartitions() > 5
    assert sorted(ledger_df.collect()) == [
        (number, str(number)) for number in range(1, 3001)
    ]


def test_orders_csv_preserves_source_ids_and_null_status(spark, tmp_path):
    folder = put(
        tmp_path,
        "orders.csv",
        "status,order_id,order_date,customer_name,email,amount\n,42,,,,\n",
    )
    assert collect_sorted_rows(
        files.read_orders_csv(spark, folder), "order_id", "status"
    ) == [(42, None)]


def test_customer_report_with_missing_column_is_rejected(spark, tmp_path):
    with pytest.raises(InputError, match="order_count"):
        files.read_customer_csv(
            spark,
            put(tmp_path, "r.csv", ",".join(schemas.CUSTOMER_COLUMNS[:-1])),
            RUN_DATE,
        )


def test_files_with_mismatched_headers_are_rejected(spark, tmp_path):
    put(tmp_path, "a.csv", "phone,batch\n50000001,b1\n")
    with pytest.raises(Exception, match="header does not conform"):
        files.read_ledger_csv(
            spark, put(tmp_path, "b.csv", "batch,phone\nb1,50000001\n")
        )


@pytest.mark.parametrize(
    "sheet",
    [
        "opt-out list\n852,05000001\n852, 05000001\n852,5000 0002\n50000003\n",
        "opt-out list\n05000001\n05000001\n5000 0002\n",
        "\N{ZERO WIDTH NO-BREAK SPACE}05000001,\r\n05000001,\r\n",
    ],
)
def test_reads_opt_out_csv_with_one_or_two_columns(spark, tmp_path, sheet):
    opt_outs_df = files.read_opt_out_csv(
        spark, put(tmp_path, "sheet.csv", sheet), RUN_DATE
    )
    assert collect_sorted_rows(get_opt_outs_as_of(opt_outs_df, RUN_DATE)) == [
        ("05000001", RUN_DATE, 2)
    ]


def test_orders_csv_load_assigns_ids_casts_types_and_quarantines_invalid_rows(
    spark, tmp_path, out
):
    text = 'order_date,customer_name,email,amount\n2024/01/15,"One, Ann", A@example.test,12.345\nsoon,Bo,,1\n'
    raw_df = files.read_orders_csv(spark, put(tmp_path / "in", "orders.csv", text))
    assert collect_sorted_rows(
        ingest.load_orders(raw_df, out),
        "order_id",
        "order_date",
        "email_key",
        "amount",
        "status",
    ) == [(1, date(2024, 1, 15), "a@example.test", Decimal("12.35"), "paid")]
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/quarantined_orders"), "order_id", "order_date"
    ) == [(2, "soon")]


@pytest.mark.parametrize(
    "wording, headers",
    [
        (Wording(), schemas.LEDGER_COLUMNS),
        (schemas.CHINESE_WORDING, schemas.LEDGER_HEADERS),
    ],
)
def test_ledger_csv_round_trip_preserves_order_and_special_characters(
    spark, out, wording, headers
):
    edge_cases = [
        *NOTES,
        "\r",
        "\n\n",
        '"',
        '""',
        ",",
        "\t",
        "\x00x\x00",
        "\\N",
        "null",
        "send_date",
        "😀",
        " ",
        None,
    ]
    rows = [(-seq, *[edge_cases[seq % len(edge_cases)]] * 12) for seq in range(300)]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        path = ingest.export_ledger_csv(
            create_df(spark, "send_ledger", rows), out, wording
        )
    part_files = sorted(Path(path).glob("*.csv"))
    with part_files[0].open(newline="", encoding="utf-8") as first_file:
        assert next(csv.reader(first_file)) == list(headers)
    assert len(part_files) > 1
    imported_rows = ingest.import_ledger_csv(spark, path, out).orderBy("seq").collect()
    assert imported_rows == [
        (number, *row[1:]) for number, row in enumerate(reversed(rows), 1)
    ]
