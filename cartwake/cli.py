"""Run the cart-recovery jobs."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from cartwake.config import DEFAULT_RULES, Rules
from cartwake.operators.tabulate import build_grid
from cartwake.plans.broadcast import ContactInputs
from cartwake.plans.daily import run_day
from cartwake.queries.catalog import all_queries
from cartwake.schemas import INPUT_SCHEMAS
from cartwake.session import build_session
from cartwake.sources import files
from cartwake.sources.ledger_store import LedgerStore
from cartwake.sources.settings import read_rules
from cartwake.sources.sinks import OutputFolder
from cartwake.sources.tables import InputError, empty_table


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--run-date",
        type=date.fromisoformat,
        required=True,
        help="the day to act as, YYYY-MM-DD",
    )
    common.add_argument("--output", required=True, help="folder for the results")
    common.add_argument(
        "--rules",
        help="JSON file with the campaign rules that differ from the defaults",
    )
    common.add_argument("--master", help="Spark master, unless spark-submit sets it")

    parser = argparse.ArgumentParser(prog="cartwake", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="name the queries and say what each does")

    run_parser = commands.add_parser(
        "run", parents=[common], help="run one query on a folder of Parquet inputs"
    )
    run_parser.add_argument("query", choices=all_queries(), metavar="QUERY")
    run_parser.add_argument(
        "--data", required=True, help="folder with one <name>.parquet per input"
    )
    run_parser.set_defaults(job=_run_query)

    day_parser = commands.add_parser(
        "day",
        parents=[common],
        help="run a whole working day from downloaded CSV files",
    )
    day_parser.add_argument(
        "--export", required=True, help="the run date's analytics export"
    )
    day_parser.add_argument(
        "--customers", required=True, help="the weekly customer report"
    )
    day_parser.add_argument(
        "--customers-date",
        type=date.fromisoformat,
        required=True,
        help="the day of that report",
    )
    day_parser.add_argument(
        "--opt-outs", required=True, help="the headerless opt-out sheet"
    )
    day_parser.add_argument(
        "--orders",
        required=True,
        help="the orders up to now; without a status column, all count as paid",
    )
    day_parser.add_argument(
        "--profiles", help="profiles of members who joined after the customer report"
    )
    day_parser.add_argument(
        "--test-account",
        action="append",
        default=[],
        help="a name used for test orders; repeatable",
    )
    day_parser.add_argument(
        "--ledger", required=True, help="folder of the stored ledger"
    )
    day_parser.add_argument(
        "--send-log",
        help="the hand-kept send log as it now stands, such as the last ledger_csv",
    )
    day_parser.set_defaults(job=_run_daily)
    return parser


def _run_query(spark: SparkSession, args: argparse.Namespace, rules: Rules) -> None:
    result = all_queries()[args.query](
        spark, args.data, run_date=args.run_date, rules=rules, output_dir=args.output
    )
    OutputFolder(spark, args.output).write(f"{args.query}_result", result).show()


def _run_daily(spark: SparkSession, args: argparse.Namespace, rules: Rules) -> None:
    empty_profiles = empty_table(spark, INPUT_SCHEMAS["member_profiles"])
    contacts = ContactInputs(
        files.read_customer_csv(spark, args.customers, args.customers_date),
        files.read_opt_out_csv(spark, args.opt_outs, args.run_date),
        (
            files.read_profiles_csv(spark, args.profiles)
            if args.profiles
            else empty_profiles
        ),
        files.read_orders_csv(spark, args.orders),
    )
    run_day(
        files.read_export_files(spark, args.export, args.run_date),
        contacts,
        build_grid(spark, account_name=args.test_account).to(
            INPUT_SCHEMAS["test_accounts"]
        ),
        args.run_date,
        LedgerStore(spark, args.ledger),
        args.output,
        rules,
        (
            files.read_staff_log(spark, args.send_log, rules.wording)
            if args.send_log
            else None
        ),
    )
    spark.read.parquet(f"{args.output}/{args.run_date}/run_summary").show(vertical=True)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("cartwake").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    try:
        args.job(
            spark, args, read_rules(spark, args.rules) if args.rules else DEFAULT_RULES
        )
    except (InputError, FileExistsError, AnalysisException) as error:
        raise SystemExit(f"cartwake: {error}") from error
