"""Reference SQL queries, in the DuckDB dialect, that give the expected job results for tests.

Each file is named after its job and expects the input tables as views of the same name. The queries
favour clear correctness over performance.
"""

from __future__ import annotations

from importlib import resources


def get_job_queries() -> dict[str, str]:
    """Return the reference SQL, keyed by job name, for every job with an exact expected result."""
    files = sorted(resources.files(__name__).iterdir(), key=lambda file: file.name)
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
        if file.name.endswith(".sql")
    }
