"""Command-line interface with one subcommand per job, each taking input and output folders."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from tradeassay.catalog import get_builtin_queries
from tradeassay.learning.classifiers import FOREST_ROWS
from tradeassay.operators.staging import scratch_scope
from tradeassay.plans import (
    alerts,
    bi_export,
    corrections,
    dashboard,
    investigation,
    loading,
    monitoring,
    outside_checks,
    scoring,
    training,
)
from tradeassay.policy import DRIFT_TOLERANCE_PCT
from tradeassay.reports.filters import Filters
from tradeassay.session import build_session
from tradeassay.sinks.store import Store
from tradeassay.sources.inputs import Inputs
from tradeassay.sources.trade_flows import FLOW_NAMES, TradeScope
from tradeassay.streaming.jobs import STREAM_JOBS, run_stream

Results = Mapping[str, DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and print the first rows of each result table."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    num_rows = options.pop("rows")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    spark = build_session()
    inputs = Inputs(spark, options.pop("input"))
    store = Store(spark, options.pop("output"))
    with scratch_scope(spark):
        for name, result_df in job(inputs, store, **options).items():
            print(f"== {name}")
            if num_rows:
                result_df.show(num_rows)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tradeassay", description="Trade-compliance risk analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_command(name: str, job: Callable[..., Results]) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(job),
            description=_get_docstring_summary(job),
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("input", help="folder of input tables")
        subparser.add_argument(
            "output", help="folder of stored tables, exports and models"
        )
        subparser.add_argument(
            "--rows", type=int, default=10, help="rows to print of each result"
        )
        return subparser

    for name, job in {
        "load": loading.run_load,
        "alerts": alerts.run_alerts,
        "merge": corrections.run_merge,
        "rescore": corrections.run_rescore,
        "predict": training.run_prediction,
    }.items():
        add_command(name, job).add_argument(
            "--csv",
            dest="csv_path",
            help="CSV file or folder to take as the deliveries",
        )

    add_command("score", scoring.run_scoring)
    add_command("review", scoring.run_review)
    add_command("investigate", investigation.run_investigation)
    add_command("export", bi_export.run_bi_export)
    add_command("countries", outside_checks.run_country_risk)
    add_command("documents", outside_checks.run_document_check)
    add_command("outliers", training.run_outlier_report)
    add_command("save-model", training.run_model_saving)
    train_parser = add_command("train", training.run_training)
    train_parser.add_argument(
        "--no-cross-validation", dest="cross_validate", action="store_false"
    )
    train_parser.add_argument(
        "--forest-rows", type=int, default=FOREST_ROWS, help="most rows to fit on"
    )
    add_command("prices", outside_checks.run_price_validation).add_argument(
        "--tolerance-pct",
        type=float,
        default=DRIFT_TOLERANCE_PCT,
        help="allowed deviation",
    )
    add_command("monitor", monitoring.run_monitoring).add_argument(
        "--run-id", default="run", help="repeat an id to resume that run"
    )
    add_command("sql", _run_sql).add_argument("statement")

    queries = get_builtin_queries()
    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name", choices=queries, metavar="name", help="one of those below"
    )
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name:27} {_get_docstring_summary(query)}" for name, query in queries.items()
    )

    trade_parser = add_command("trade", _reconcile_trade)
    trade_parser.add_argument(
        "--reporter", type=int, default=TradeScope.reporter_code, help="M49 code"
    )
    trade_parser.add_argument("--year", type=int, default=TradeScope.trade_year)
    trade_parser.add_argument(
        "--flow", choices=FLOW_NAMES, default=TradeScope.flow_code
    )

    dashboard_parser = add_command("dashboard", _refresh_dashboard)
    for filter_flag in ("--countries", "--commodities", "--tiers"):
        dashboard_parser.add_argument(
            filter_flag, nargs="*", default=(), help="values to keep; default all"
        )
    dashboard_parser.add_argument(
        "--with-models", action="store_true", help="also refresh the model panel"
    )

    stream_parser = add_command("stream", run_stream)
    stream_parser.add_argument("name", choices=STREAM_JOBS)
    stream_parser.add_argument(
        "--every", help="keep polling at this interval, such as '1 minute'"
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    return parser


def _get_docstring_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0].replace("``", "")


def _run_query(inputs: Inputs, store: Store, name: str) -> Results:
    """Run a built-in query and write the result to a table of the same name."""
    result_df = get_builtin_queries()[name](inputs.spark, inputs.folder)
    return {name: store.table(name).replace(result_df)}


def _run_sql(inputs: Inputs, store: Store, statement: str) -> Results:
    """Query the input tables and the stored tables by name."""
    inputs.register_views()
    store.register_views()
    return {"result": store.spark.sql(statement)}


def _reconcile_trade(
    inputs: Inputs, store: Store, reporter: int, year: int, flow: str
) -> Results:
    """Export official trade flows and reconcile the ledger against them."""
    return outside_checks.run_trade_reconciliation(
        inputs, store, TradeScope(reporter, year, flow)
    )


def _refresh_dashboard(
    inputs: Inputs, store: Store, with_models: bool, **chosen: Sequence[str]
) -> Results:
    """Write the dashboard datasets for the selected filters."""
    return dashboard.run_dashboard(inputs, store, Filters(**chosen), with_models)
