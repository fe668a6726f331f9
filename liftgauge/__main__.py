"""Command-line entry point. Run ``python -m liftgauge COMMAND ...``, or pass this file to ``spark-submit``."""

import argparse
import logging
import pkgutil
import sys

from pyspark.sql import SparkSession

from liftgauge.functions.statistics import ALPHA
from liftgauge.operators.effects import inject_effect
from liftgauge.operators.events import STORED_EVENT_SCHEMA
from liftgauge.operators.planning import DETECTABLE_LIFT, POWER, plan_from_store
from liftgauge.plans.assertions import MODEL_KEYS, key_tests, store_failing_rows
from liftgauge.plans.erasure import erase_users
from liftgauge.plans.warehouse import (
    get_catalog_names,
    check_keys,
    ingest,
    publish_models,
    read_models,
    refresh_from_export,
    refresh_store,
)
from liftgauge.workspace import list_matching_paths


def parse_arguments(argv: list[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="liftgauge", description="A/B test analytics for web shop clickstreams."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    subparser = subparsers.add_parser(
        "ingest", help="load CSV exports and service replies into a store's raw tables"
    )
    subparser.add_argument("input_dir")
    subparser.add_argument("store")
    subparser.add_argument(
        "--feeds-dir", help="folder of the holiday and trend replies, if not input_dir"
    )

    subparser = subparsers.add_parser(
        "plan", help="report how many users the test needs"
    )
    subparser.add_argument("store")
    subparser.add_argument(
        "--lift",
        type=float,
        default=DETECTABLE_LIFT,
        help="absolute lift in conversion to detect",
    )
    subparser.add_argument("--alpha", type=float, default=ALPHA)
    subparser.add_argument("--power", type=float, default=POWER)

    subparser = subparsers.add_parser(
        "plant",
        help="copy a store's events to a new table, with a known effect planted",
    )
    subparser.add_argument("store")
    subparser.add_argument("output")

    subparser = subparsers.add_parser(
        "build", help="build the models from a store's raw tables"
    )
    subparser.add_argument("store")
    subparser.add_argument(
        "--events", help="another event table to build from, such as a planted one"
    )
    subparser.add_argument(
        "--name", help="publish in the schemas NAME_raw, NAME_marts and so on"
    )

    subparser = subparsers.add_parser(
        "test", help="test the models' keys; exits with 1 if a test fails"
    )
    subparser.add_argument("store")
    subparser.add_argument(
        "--key",
        action="append",
        metavar="TABLE.COLUMN",
        help="a key to test instead; repeatable",
    )
    subparser.add_argument(
        "--keep-rows",
        metavar="DIR",
        help="store the failing rows there, as failing_test_rows",
    )

    subparser = subparsers.add_parser(
        "erase", help="remove users from a store and its later loads, and publish again"
    )
    subparser.add_argument("store")
    subparser.add_argument(
        "user_ids", help="Parquet table whose only column holds the ids"
    )
    subparser.add_argument("--name", help="the name under which the store is published")

    subparser = subparsers.add_parser(
        "refresh", help="the weekly run: load, plan, build and test"
    )
    subparser.add_argument(
        "data_dir",
        help="folder of Parquet tables, or an export with a clickstream folder",
    )
    subparser.add_argument("store")
    subparser.add_argument(
        "--name", help="publish in the schemas NAME_raw, NAME_marts and so on"
    )
    subparser.add_argument(
        "--feeds-dir",
        help="folder of an export's holiday and trend replies, if not data_dir",
    )
    subparser.add_argument(
        "--deliveries",
        help="Parquet table of the new deliveries, if not all of data_dir's actions",
    )

    subparser = subparsers.add_parser(
        "run", help="run any job on a folder of input tables and write its result"
    )
    subparser.add_argument(
        "job", help="module and function, such as operators.breakdowns.novelty_curve"
    )
    subparser.add_argument("data_dir")
    subparser.add_argument("output")

    subparser = subparsers.add_parser(
        "follow", help="stream what has landed since the last run into a destination"
    )
    subparser.add_argument(
        "job", help="module and function, such as streaming.loads.follow_sessions"
    )
    subparser.add_argument("landing")
    subparser.add_argument("destination")
    subparser.add_argument(
        "--lookup",
        help="Parquet table of the categories, provinces or holidays, if it needs one",
    )
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    spark = SparkSession.builder.appName(f"liftgauge {args.command}").getOrCreate()

    if args.command == "ingest":
        ingest(spark, args.input_dir, args.store, args.feeds_dir).show()

    elif args.command == "plan":
        plan = plan_from_store(
            spark, args.store, args.lift, args.alpha, args.power
        ).first()
        source = (
            f"measured on {plan.total_sessions:,} sessions"
            if plan.total_sessions
            else "assumed; no events yet"
        )
        print(
            f"Baseline conversion {plan.baseline_cvr:.2%} ({source}), target {plan.target_cvr:.2%}."
        )
        print(f"Two-sided test at alpha {args.alpha} with power {args.power}.")
        if plan.users_total is None:
            print("The baseline leaves no room for this lift.")
        else:
            print(f"The test needs {plan.users_per_arm:,} users per arm.")
            print(
                f"Look at no results until more than {plan.users_total:,} users have enrolled."
            )

    elif args.command == "plant":
        events = spark.read.schema(STORED_EVENT_SCHEMA).parquet(f"{args.store}/events")
        inject_effect(events).write.parquet(args.output)

    elif args.command == "build":
        raw_paths = {"events": args.events} if args.events else None
        publish_models(spark, args.store, raw_paths, args.name).show()
        spark.table(get_catalog_names(spark, args.name)["srm_check"]).show(
            truncate=False
        )

    elif args.command == "test":
        keys = dict(key.split(".", 1) for key in args.key) if args.key else MODEL_KEYS
        tests = check_keys(spark, args.store, keys).collect()
        if args.keep_rows:
            store_failing_rows(
                spark,
                key_tests(keys),
                args.keep_rows,
                read_models(spark, args.store, keys),
            )
        for test in tests:
            print(
                f"{test.status}: {test.test_name} on {test.model_name}.{test.column_name}, {test.failures} failures"
            )
        return int(any(test.status == "fail" for test in tests))

    elif args.command == "erase":
        erase_users(spark, args.store, spark.read.parquet(args.user_ids), args.name)

    elif args.command == "refresh":
        data_dir, store = args.data_dir, args.store
        if not args.deliveries and list_matching_paths(
            spark, f"{data_dir}/clickstream"
        ):
            report = refresh_from_export(
                spark, data_dir, store, args.feeds_dir, args.name
            )
        else:
            deliveries = spark.read.parquet(
                args.deliveries or f"{data_dir}/shop_actions.parquet"
            )
            report = refresh_store(spark, deliveries, data_dir, store, args.name)
        report.show(truncate=False, vertical=True)

    elif args.command == "run":
        job = pkgutil.resolve_name(f"liftgauge.{args.job}")
        job(spark, args.data_dir).write.parquet(args.output)

    elif args.command == "follow":
        job = pkgutil.resolve_name(f"liftgauge.{args.job}")
        lookup = [spark.read.parquet(args.lookup)] if args.lookup else []
        job(spark, args.landing, *lookup, args.destination).awaitTermination()

    return 0


if __name__ == "__main__":
    sys.exit(main())
