"""Run one operator on a data directory: ``python -m forumlake.llm JOB DATA_DIR OUT_DIR``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from forumlake.llm.jobs import JOBS
from forumlake.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    job_descriptions = [f"  {name}\n      {job.__doc__}" for name, job in JOBS.items()]
    parser = argparse.ArgumentParser(
        prog="forumlake.llm",
        description="Run one training-data operator over a folder of Parquet tables.",
        epilog="\n".join(["jobs:", *job_descriptions]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument("data_dir", metavar="DATA_DIR", help="the folder to read")
    parser.add_argument(
        "out_dir", metavar="OUT_DIR", help="the result goes to OUT_DIR/JOB.parquet"
    )
    args = parser.parse_args(argv)

    job = JOBS[args.job]
    writes_files = "out_dir" in inspect.signature(job).parameters
    job_kwargs = {"out_dir": f"{args.out_dir}/{args.job}"} if writes_files else {}
    result = job(build_session(), args.data_dir, **job_kwargs)
    result.write.parquet(f"{args.out_dir}/{args.job}.parquet")


if __name__ == "__main__":
    main()
