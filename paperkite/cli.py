"""Command-line interface with one subcommand per job and the job's parameters as options.

Settings dataclasses are flattened into individual options, so ``rules.price_mode`` becomes
``--price-mode``. Lists are passed as JSON. The job's report is printed as a single line of JSON.
"""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from paperkite.jobs import (
    audits,
    exports,
    learning,
    merges,
    pages,
    payouts,
    reports,
    sheets,
)
from paperkite.queries.catalog import run_query
from paperkite.session import start_session
from paperkite.streaming import captures, submissions, visits

JOBS = (
    payouts.settle_payouts,
    payouts.export_payout_workbooks,
    payouts.settle_uploaded_sheets,
    payouts.resettle_payouts,
    payouts.write_transfer_list,
    audits.verify_post_ownership,
    audits.measure_promotion_lift,
    sheets.normalize_followers,
    sheets.report_kpis,
    sheets.write_cost_ledger,
    sheets.ingest_sheets,
    sheets.validate_uploads,
    exports.export_task_orders,
    exports.archive_tasks,
    exports.export_heat_report,
    exports.build_creator_catalogue,
    exports.lookup_creator_profiles,
    exports.shortlist_creators,
    exports.build_invitations,
    exports.recruit_creators,
    exports.plan_capture_resume,
    pages.read_link_lists,
    pages.parse_pages,
    pages.report_note_metrics,
    pages.audit_recent_notes,
    pages.queue_link_refetch,
    reports.deliver_campaign_reports,
    merges.merge_payees,
    merges.log_payee_workbooks,
    merges.merge_cost_uploads,
    merges.merge_creators,
    merges.merge_price_history,
    merges.merge_orders,
    merges.merge_promotions,
    learning.predict_prices,
    learning.predict_viral_posts,
    learning.detect_inflated_claims,
    learning.segment_creators,
    learning.place_creators,
    learning.recommend_creators,
    submissions.accrue_payouts,
    submissions.track_kpi_progress,
    submissions.load_submission_uploads,
    captures.release_task_captures,
    visits.track_note_metrics,
    visits.raise_viral_alerts,
    visits.check_claims,
    run_query,
)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        "paperkite", description="Creator campaign jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in JOBS:
        doc = inspect.getdoc(job)
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. On invalid settings or inputs, print the error and return exit code 1."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        kwargs = _build_kwargs(args.job, args)
        result = args.job(start_session(), **kwargs)
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        print(f"paperkite: {error}", file=sys.stderr)
        return 1
    summary = (
        {"rows": result.count()} if isinstance(result, DataFrame) else asdict(result)
    )
    print(json.dumps(summary, ensure_ascii=False))
    return 0


def _get_cli_parameters(target: Callable) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(target).parameters.values()
        if param.name != "spark"
    ]


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    for param in _get_cli_parameters(target):
        param_type = param.annotation
        flag = "--" + param.name.replace("_", "-")
        converter = str if param_type in (str, str | None) else json.loads
        if is_dataclass(param_type):
            _add_options(parser, param_type)
        elif param_type is bool:
            parser.add_argument(flag, action="store_true")
        elif param.default is param.empty:
            parser.add_argument(flag, type=converter, required=True)
        else:
            help_text = f"default: {json.dumps(param.default, ensure_ascii=False)}"
            parser.add_argument(
                flag, type=converter, default=param.default, help=help_text
            )


def _build_kwargs(target: Callable, args: argparse.Namespace) -> dict[str, object]:
    return {
        param.name: (
            param.annotation(**_build_kwargs(param.annotation, args))
            if is_dataclass(param.annotation)
            else getattr(args, param.name)
        )
        for param in _get_cli_parameters(target)
    }
