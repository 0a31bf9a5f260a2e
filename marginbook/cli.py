"""Command-line interface: ``python -m marginbook JOB SOURCE [options]``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime

from marginbook.jobs import JOBS
from marginbook.period import ReportPeriod
from marginbook.plans.summaries.publishing import UnparseableCellsError
from marginbook.session import build_session
from marginbook.sources import SourceSchemaError

log = logging.getLogger(__name__)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


# A job exposes an option only if its function has a parameter with the same name.
JOB_OPTIONS = {
    "target": {
        "help": "folder for the job's tables; give the same one again to resume or update"
    },
    "strict": {"action": "store_true", "help": "stop on unreadable numbers and dates"},
    "titled": {
        "action": "store_true",
        "help": "name the key columns as the planners do",
    },
    "redo": {
        "type": int,
        "nargs": "+",
        "metavar": "RUN_ID",
        "help": "stored runs to replace",
    },
    "years": {
        "type": int,
        "nargs": "+",
        "metavar": "YEAR",
        "help": "reload these years only",
    },
    "freeze": {
        "type": _parse_timestamp,
        "required": True,
        "help": "time of the freeze; UTC unless it says",
    },
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "marginbook", description="Plan-versus-fact sales reporting."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        summary = inspect.getdoc(job).splitlines()[0].replace("`", "")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "source", help="folder that holds the source tables as Parquet"
        )
        subparser.add_argument(
            "--output", help="new folder for the result; else its top is shown"
        )
        parameters = inspect.signature(job).parameters
        if "period" in parameters:
            subparser.add_argument(
                "--as-of",
                type=date.fromisoformat,
                default=date.today(),
                help="default: today",
            )
            subparser.add_argument(
                "--year", type=int, help="default: the year of --as-of"
            )
        for option, option_kwargs in JOB_OPTIONS.items():
            if option in parameters:
                subparser.add_argument(
                    f"--{option}", default=argparse.SUPPRESS, **option_kwargs
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code, which is 1 if the source data fails validation."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("marginbook").setLevel(logging.INFO)
    options = {name: value for name, value in vars(args).items() if name in JOB_OPTIONS}
    if "as_of" in args:
        options["period"] = ReportPeriod(args.year or args.as_of.year, args.as_of)

    spark = build_session(f"marginbook {args.job}")
    try:
        result_df = JOBS[args.job](spark, args.source, **options)
    except (SourceSchemaError, UnparseableCellsError) as error:
        log.error("%s", error)
        return 1
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()
    return 0
