"""Command-line interface with one subcommand per job."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date

from wickline.jobs import Job, all_jobs
from wickline.models.classifier import BoostingParams
from wickline.session import build_session
from wickline.sources.tables import TableSelection
from wickline.streaming.runner import TriggerConfig

# Options that, when provided, are passed through to the job parameter of the same name.
_PLAIN_OPTIONS = {
    "train_missing": {
        "action": "store_true",
        "help": "train the models that the output folder lacks",
    },
    "widths": {
        "type": int,
        "nargs": "+",
        "metavar": "MINUTES",
        "help": "the bar widths",
    },
    "symbol_pattern": {
        "metavar": "REGEX",
        "help": "the start of a file's name, with its symbol as the first group",
    },
    "max_training_rows": {
        "type": int,
        "help": "about the most rows that one model learns from",
    },
    "load": {"metavar": "NAME", "help": "a name for this load of bars"},
}


def _build_parser(jobs: dict[str, Job], selectable: bool) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wickline", description="Market-signal analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        job_doc = inspect.getdoc(job)
        job_params = inspect.signature(job).parameters
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0].replace("%", "%%"), description=job_doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("folder", help="the folder of the input")
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result to this new folder, rather than show it",
        )
        if "out_dir" in job_params:
            subparser.add_argument(
                "--out",
                required=True,
                help="the folder for the job's tables, models and state",
            )
        if selectable and "data_dir" in job_params:
            subparser.add_argument(
                "--symbols", nargs="+", metavar="SYMBOL", help="take only these symbols"
            )
            subparser.add_argument(
                "--since",
                type=date.fromisoformat,
                metavar="DAY",
                help="the first UTC day to take",
            )
            subparser.add_argument(
                "--until",
                type=date.fromisoformat,
                metavar="DAY",
                help="the last UTC day to take",
            )
        for option in _PLAIN_OPTIONS.keys() & job_params:
            subparser.add_argument(
                f"--{option.replace('_', '-')}",
                default=argparse.SUPPRESS,
                **_PLAIN_OPTIONS[option],
            )
        if "pace" in job_params:
            subparser.add_argument(
                "--every",
                help='keep running, with a batch at this interval, such as "300 seconds"',
            )
            subparser.add_argument(
                "--files-per-batch",
                type=int,
                help="the most files that one batch takes",
            )
        if "boosting" in job_params:
            subparser.add_argument("--trees", type=int, default=BoostingParams.trees)
            subparser.add_argument("--depth", type=int, default=BoostingParams.depth)
            subparser.add_argument("--step", type=float, default=BoostingParams.step)
    return parser


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    """Parse the arguments and run the selected job from ``jobs``, which defaults to the market jobs."""
    args = _build_parser(jobs or all_jobs(), selectable=jobs is None).parse_args(argv)
    source = args.folder
    job_kwargs = {name: getattr(args, name) for name in _PLAIN_OPTIONS if name in args}
    filters = {
        name: value
        for name in ("symbols", "since", "until")
        if (value := getattr(args, name, None))
    }
    if "symbols" in inspect.signature(args.job).parameters:
        job_kwargs |= filters
    elif filters:
        source = TableSelection(source, **filters)
    if "out" in args:
        job_kwargs["out_dir"] = args.out
    if "every" in args:
        job_kwargs["pace"] = TriggerConfig(args.every, args.files_per_batch)
    if "trees" in args:
        job_kwargs["boosting"] = BoostingParams(args.trees, args.depth, args.step)
    result_df = args.job(build_session(), source, **job_kwargs)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=False)
