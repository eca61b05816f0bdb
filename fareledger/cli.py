"""Command-line interface: ``python -m fareledger list | run | follow``."""

import argparse
import inspect
import tomllib
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

from fareledger.catalog import Job, jobs
from fareledger.config import DEFAULT_CONFIG, apply_config_overrides
from fareledger.session import build_session
from fareledger.streaming.billing import start_billing
from fareledger.streaming.late_parts import start_late_parts
from fareledger.streaming.replay import POLL_SECONDS


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    catalog = jobs()
    parser = _build_parser(list(catalog))
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in catalog.items():
            print(f"{name:26} {inspect.getdoc(job).splitlines()[0]}")
        return

    if args.command == "follow":
        job = start_late_parts if args.by_item else start_billing
    else:
        job = catalog[args.job]
    try:
        kwargs = _build_job_kwargs(job, args)
    except ValueError as exc:
        parser.error(str(exc))
    spark = build_session(args.master)
    if args.command == "follow":
        kwargs |= {"priced": True} if args.priced else {}
        job(
            spark, args.data, poll_seconds=args.poll_seconds, **kwargs
        ).awaitTermination()
    elif args.result:
        job(spark, args.data, **kwargs).write.parquet(args.result)
    else:
        job(spark, args.data, **kwargs).show(truncate=40)


def _build_parser(job_names: list[str]) -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--data", required=True, help="folder of the input tables")
    common.add_argument("--master", help="Spark master; leave out under spark-submit")
    common.add_argument("--settings", type=Path, help="TOML file with billing settings")
    common.add_argument(
        "--run-at", type=datetime.fromisoformat, help="ISO run time; default: now"
    )
    common.add_argument("--branches", nargs="*", help="only these branches")
    common.add_argument(
        "--implants", nargs="*", help="only these implants; 0 stands for none"
    )

    parser = argparse.ArgumentParser(
        prog="fareledger", description="Travel invoicing on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    run = subparsers.add_parser("run", parents=[common], help="run one job")
    run.add_argument("job", choices=job_names, metavar="job")
    run.add_argument("--out", help="store for the tables that the job keeps")
    run.add_argument(
        "--result", help="new folder for the result as Parquet, instead of a preview"
    )
    follow = subparsers.add_parser(
        "follow", parents=[common], help="bill bookings as they arrive"
    )
    follow.add_argument(
        "--out", required=True, help="store for invoices, log and counters"
    )
    follow.add_argument("--poll-seconds", type=int, default=POLL_SECONDS)
    mode = follow.add_mutually_exclusive_group()
    mode.add_argument(
        "--priced", action="store_true", help="run a whole cycle on each batch"
    )
    mode.add_argument(
        "--by-item", action="store_true", help="also bill items that come later"
    )
    return parser


def _build_job_kwargs(job: Job, args: argparse.Namespace) -> dict[str, object]:
    """Build the ``config`` and ``out_dir`` arguments. User settings override the job's defaults."""
    overrides = tomllib.loads(args.settings.read_text()) if args.settings else {}
    for name in ("run_at", "branches", "implants"):
        if getattr(args, name) is not None:
            overrides[name] = getattr(args, name)

    parameters = inspect.signature(job).parameters
    kwargs = {}
    if "config" in parameters:
        overrides.setdefault("run_at", datetime.now())
    if overrides:
        base_config = (
            parameters["config"].default if "config" in parameters else DEFAULT_CONFIG
        )
        kwargs["config"] = apply_config_overrides(base_config, overrides)
    if args.out:
        kwargs["out_dir"] = args.out
    unsupported = [name for name in kwargs if name not in parameters]
    if unsupported:
        raise ValueError(f"{job.__name__} takes no {' or '.join(unsupported)}")
    return kwargs
