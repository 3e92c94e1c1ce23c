"""Run a job on a data directory: ``python -m forumlake JOB DATA_DIR [--out OUT_DIR]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from forumlake.jobs.catalog import JOBS, has_parameter
from forumlake.jobs.output import commit_and_read
from forumlake.session import build_session
from forumlake.sources.store import Store
from forumlake.streaming.runner import AVAILABLE_NOW, TriggerConfig


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    options = {}
    if has_parameter(job, "out_dir"):
        if args.out is None:
            parser.error(f"{args.job} writes tables and needs --out")
        options["out_dir"] = args.out
    if has_parameter(job, "pace"):
        options["pace"] = TriggerConfig(
            args.files_per_batch or AVAILABLE_NOW.files_per_batch, args.every
        )
    elif args.every or args.files_per_batch:
        parser.error(f"{args.job} is not a stream")
    if args.n is not None:
        if not has_parameter(job, "n"):
            parser.error(f"{args.job} does not take -n")
        options["n"] = args.n

    spark = build_session(args.master)
    result_df = job(spark, args.data_dir, **options)
    if args.out is not None:
        store = Store(spark, args.out)
        if "out_dir" not in options:
            result_df = commit_and_read(store, args.job, result_df)
        print(
            f"{store.path} is at version {store.version}: {', '.join(store.tables())}"
        )
    if args.show:
        result_df.show(args.show, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    descriptions = {
        name: inspect.getdoc(job).splitlines()[0] for name, job in JOBS.items()
    }
    help_entries = [
        f"  {name}\n      {description}" for name, description in descriptions.items()
    ]
    parser = argparse.ArgumentParser(
        prog="forumlake",
        description="Run one job over a folder of forum tables.",
        epilog="\n".join(["jobs:", *help_entries]).replace("``", ""),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument("data_dir", metavar="DATA_DIR", help="the folder to read")
    parser.add_argument(
        "--out", help="the folder to write to; the same one continues a past run"
    )
    parser.add_argument("-n", type=int, help="the length of a top list")
    parser.add_argument(
        "--every", metavar="TIME", help="keep a stream running, e.g. '1 minute'"
    )
    parser.add_argument(
        "--files-per-batch", type=int, metavar="N", help="files in a micro-batch"
    )
    parser.add_argument(
        "--show", type=int, default=10, metavar="N", help="result rows to print"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    return parser
