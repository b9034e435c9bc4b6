"""Tests for the command-line interface. All personal data is synthetic."""

import json
from pathlib import Path

import pytest

from cartwake import Rules, schemas
from cartwake.cli import main
from cartwake.sources.files import read_upload_list
from cartwake.sources.ledger_store import LedgerStore
from tests.helpers import collect_sorted_rows
from tests.shops import make_member_id


def test_list_command_prints_query_descriptions(capsys):
    main(["list"])
    assert (
        "\ntier_breakdown: Conversions, revenue and mean order amount by intent tier.\n"
        in capsys.readouterr().out
    )


def test_run_command_loads_rules_from_file(spark, sample_dir, tmp_path, out):
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(json.dumps({"attribution_days": 1}, indent=2))
    path_args = [f"--data={sample_dir}", f"--output={out}", f"--rules={rules_path}"]
    main(["run", "conversion_timing", "--run-date=2024-01-16", *path_args])
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/conversion_timing_result"), "days_to_convert"
    ) == [(0,), (1,)]


def test_missing_input_exits_with_one_line_error(spark, tmp_path, out):
    with pytest.raises(SystemExit, match="cartwake: the input shop_orders is missing"):
        main(
            [
                "run",
                "load_orders",
                "--run-date=2024-01-16",
                f"--data={tmp_path}",
                f"--output={out}",
            ]
        )


@pytest.mark.parametrize(
    "change",
    [
        {"tier_a_events": 10},
        {"key_spend": 5},
        {"cooldown_days": -1},
        {"activity_days": 0},
    ],
)
def test_invalid_rules_are_rejected(change):
    with pytest.raises(ValueError):
        Rules(**change)


def test_day_command_runs_from_csv_files(spark, tmp_path, out):
    input_files = {
        "export": [
            "# made up",
            "header",
            *(
                f"{make_member_id(n)},demoshop,ns,{10 * n},1,1,0,0,1,1"
                for n in range(1, 6)
            ),
        ],
        "customers": [
            ",".join(schemas.CUSTOMER_HEADERS),
            *(
                f"{make_member_id(n)},Person {n},p{n}@example.test,5000000{n},,,HK$1,1"
                for n in range(1, 5)
            ),
        ],
        "profiles": [
            ",".join(schemas.INPUT_SCHEMAS["member_profiles"].names),
            f"{make_member_id(5)},Person 5,,5000 0005,,,0",
        ],
        "opt-outs": ["opt-out list", "852,50000001"],
        "orders": [
            "order_date,customer_name,email,amount",
            "2024-04-14,Person 2,p2@example.test,100",
        ],
        "send-log": [
            ",".join(schemas.LEDGER_HEADERS),
            "2024-04-04,2024-04-14,,50000003,,,VIP客戶,,,,04Apr_Batch1,",
        ],
    }
    for name, lines in input_files.items():
        Path(tmp_path, f"{name}.csv").write_text("\n".join(lines), encoding="utf-8")
    path_args = [
        *(f"--{name}={tmp_path}/{name}.csv" for name in input_files),
        f"--ledger={out}/ledger",
        f"--output={out}",
    ]
    main(["day", *path_args, "--customers-date=2024-04-08", "--run-date=2024-04-14"])

    upload_df = read_upload_list(spark, f"{out}/2024-04-14/upload_list")
    assert collect_sorted_rows(upload_df) == [
        (1, "852", "50000004"),
        (2, "852", "50000005"),
    ]
    assert collect_sorted_rows(
        LedgerStore(spark, f"{out}/ledger").read(), "seq", "batch", "customer_value"
    ) == [
        (1, "04Apr_Batch1", "vip"),
        (2, "14Apr_Batch1", "regular"),
        (3, "14Apr_Batch1", "prospect"),
    ]
