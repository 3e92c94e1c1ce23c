"""Test that running the exported SQL script files in order rebuilds the forum."""

from __future__ import annotations

import sqlite3
from contextlib import closing

from forumlake import TABLES, Store
from forumlake.jobs.exports import export_forum_script
from tests import awkward_forum
from tests.support import collect_sorted_rows


def test_exported_script_rebuilds_all_tables(spark, awkward_dir, tmp_path):
    export_forum_script(spark, awkward_dir, str(tmp_path))
    step_dirs = [
        step_dir
        for _, step_dir in collect_sorted_rows(
            Store(spark, str(tmp_path)).read("script_steps")
        )
    ]
    assert step_dirs == sorted(step_dirs)
    with closing(sqlite3.connect(":memory:")) as conn:
        for file in (
            file
            for step_dir in step_dirs
            for file in (tmp_path / step_dir).glob("part-*")
        ):
            conn.executescript(file.read_bytes().decode())
        for table in TABLES:
            loaded_rows = conn.execute(
                f"SELECT * FROM {table.name} ORDER BY id"
            ).fetchall()
            assert loaded_rows == sorted(awkward_forum.generate_tables()[table.name])
        schema_query = (
            "SELECT name, type, [notnull], pk FROM pragma_table_info('replies')"
        )
        assert conn.execute(schema_query).fetchall() == [
            ("id", "INTEGER", 0, 1),
            ("body", "VARCHAR(1023)", 1, 0),
            ("parent", "INTEGER", 0, 0),
            ("question", "INTEGER", 1, 0),
            ("user", "INTEGER", 1, 0),
        ]
