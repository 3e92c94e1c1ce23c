"""Registry of jobs by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from forumlake.jobs import (
    estimates,
    exports,
    integrity,
    loads,
    lookups,
    models,
    networks,
    relations,
    reports,
    saves,
    scans,
    search,
    streams,
    threads,
)

_MODULES = (
    scans,
    lookups,
    relations,
    search,
    reports,
    loads,
    exports,
    saves,
    integrity,
    threads,
    networks,
    estimates,
    models,
    streams,
)


def has_parameter(job: Callable[..., DataFrame], parameter: str) -> bool:
    """Return whether a job accepts ``parameter``, such as ``out_dir`` for jobs that write."""
    return parameter in inspect.signature(job).parameters


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and not name.startswith("_")
    and has_parameter(member, "data_dir")
}
