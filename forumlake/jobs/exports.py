"""Jobs that export the forum for loading into the application database."""

from __future__ import annotations

from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.jobs.output import commit_and_read, writing_to
from forumlake.operators import scripts
from forumlake.plans.combining import union_labelled
from forumlake.plans.concurrency import run_concurrently
from forumlake.sources.forum import Forum

STATEMENTS_PER_FILE = 1_000_000


def export_forum_script(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the forum as a SQL load script and return the INSERT statement for each row.

    The script goes to a new directory with one numbered subdirectory of UTF-8 text files per step,
    so sorting the paths gives the load order, DDL first. Statements never span files. The
    ``script_steps`` table lists the subdirectories and points to the previous export until all
    files are written.
    """
    forum = Forum.read(spark, data_dir)
    inserts = {
        table.name: scripts.insert_statements(df, table) for table, df in forum.items()
    }
    ddl_df = _create_steps_df(
        spark, [scripts.create_statement(table) for table in forum], "statement"
    )
    steps = {"tables": ddl_df, **inserts}
    script_dir = f"script/{uuid4().hex}"
    step_dirs = [f"{script_dir}/{index}_{name}" for index, name in enumerate(steps)]
    with writing_to(spark, out_dir) as store:

        def write_step(df: DataFrame, step_dir: str) -> None:
            writer = df.select("statement").write.option(
                "maxRecordsPerFile", STATEMENTS_PER_FILE
            )
            writer.text(f"{store.path}/{step_dir}")

        run_concurrently(
            spark,
            (partial(write_step, *step) for step in zip(steps.values(), step_dirs)),
        )
        commit_and_read(
            store, "script_steps", _create_steps_df(spark, step_dirs, "folder")
        )
    return union_labelled(inserts, "table_name")


def _create_steps_df(spark: SparkSession, values: list[str], name: str) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        F.posexplode(F.lit(values)).alias("step", name)
    )
