"""Jobs that check integrity constraints and write repaired copies of the forum."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.jobs.output import get_or_copy_tables, writing_to
from forumlake.operators import constraints, merging
from forumlake.operators.loads import conform_to_schema
from forumlake.operators.metrics import collapse_repeats
from forumlake.operators.orphans import mark_orphans
from forumlake.operators.threads import find_broken_links
from forumlake.plans.combining import union_labelled
from forumlake.plans.staging import stage, stage_all
from forumlake.schema import EDGE_TABLES, MIXED_COLUMNS, QUESTIONS, REPLIES, TABLES
from forumlake.sources import feeds
from forumlake.sources.forum import Forum
from forumlake.sources.store import Append, Merge, Replace


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the NOT NULL violations among the calls in the four save logs."""
    calls_df = feeds.read_save_calls(spark, data_dir, feeds.SAVE_LOGS)
    return constraints.check_calls_not_null(calls_df, TABLES)


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the reply ids that would violate the primary key if ``raw_replies`` were loaded."""
    raw_df = feeds.read_feed(spark, data_dir, feeds.RAW_REPLIES)
    incoming_df = conform_to_schema(
        raw_df, REPLIES, feeds.RAW_REPLY_COLUMN_NAMES, keep=["seq"]
    ).select("seq", "id")
    return constraints.check_primary_key(
        incoming_df.distinct(), Forum.read(spark, data_dir).replies
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored foreign keys that reference a missing row."""
    return constraints.check_foreign_keys(Forum.read_sized(spark, data_dir))


def check_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored strings that exceed their column's maximum length."""
    return constraints.check_lengths(Forum.read(spark, data_dir))


def double_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate questions and replies posted by the same author in the same place."""
    forum = Forum.read(spark, data_dir)
    duplicates = {
        table.name: constraints.double_posts(forum[table], table)
        for table in (QUESTIONS, REPLIES)
    }
    return union_labelled(duplicates, "table_name")


def integrity_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Audit the constraints not enforced on write and return the violation count per rule.

    Writes ``violations``, with one row per violation, and ``audit_summary``.
    """
    forum = Forum.read_sized(spark, data_dir)
    with writing_to(spark, out_dir) as store:
        violations_df = stage(constraints.find_violations(forum))
        summary_df = constraints.summarize_violations(forum, violations_df)
        store.commit(
            Replace("violations", violations_df), Replace("audit_summary", summary_df)
        )
    return store.read("audit_summary")


def collapse_repeated_edges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate follows and likes by user and question, and return the row count per pair.

    Keeps the first row of each pair. Writes both tables under their original names, plus
    ``edge_repeats``.
    """
    forum = Forum.read(spark, data_dir)
    with writing_to(spark, out_dir) as store:
        deduplicated = stage_all(
            {table.name: collapse_repeats(forum[table]) for table in EDGE_TABLES}
        )
        store.commit(
            *(
                Replace(table.name, deduplicated[table.name].select(table.columns))
                for table in EDGE_TABLES
            ),
            Replace("edge_repeats", union_labelled(deduplicated, "table_name")),
        )
    return store.read("edge_repeats")


def repair_threads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Make every thread a valid tree without dropping replies, and return the removed links.

    In a copy of ``replies``, each reply with a broken parent link becomes a top-level reply to its
    question. ``cut_links`` records the original parent and the reason.
    """
    with writing_to(spark, out_dir) as store:
        replies_df = get_or_copy_tables(store, Forum.read(spark, data_dir), [REPLIES])[
            REPLIES
        ]
        broken_df = stage(find_broken_links(replies_df))
        repaired_df = broken_df.withColumn("parent_id", F.lit(None).cast("bigint"))
        store.commit(
            Merge(REPLIES.name, repaired_df.select(REPLIES.columns), ["id"]),
            Append(
                "cut_links",
                broken_df.select("id", "question_id", "parent_id", "reason"),
            ),
        )
    return store.read("cut_links")


def purge_orphans(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cascade-delete orphaned rows from a copy of the forum and list the removed rows.

    Writes the five tables and ``removed_rows`` only if the copy passes the foreign key check.
    """
    with writing_to(spark, out_dir) as store:
        flagged_tables = stage_all(mark_orphans(Forum.read(spark, data_dir)))
        clean_forum = Forum.of(
            {table: df.where("not orphaned") for table, df in flagged_tables.items()}
        )
        constraints.require_no_violations(
            constraints.check_foreign_keys(clean_forum), "the copy has broken keys"
        )
        orphans = {
            table.name: df.where("orphaned") for table, df in flagged_tables.items()
        }
        removed_df = union_labelled(orphans, "table_name")
        store.commit(
            *(Replace(table.name, df) for table, df in clean_forum.items()),
            Replace(
                "removed_rows",
                removed_df.select("table_name", *MIXED_COLUMNS, "direct"),
            ),
        )
    return store.read("removed_rows").select("table_name", "id", "direct")


def merge_duplicate_questions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge duplicate questions into their originals in a forum copy and list the affected rows.

    Writes the five tables and ``question_replacements`` only after verifying that the copy retains
    all follows, replies and likes and has no references to removed questions.
    """
    forum = Forum.read(spark, data_dir)
    with writing_to(spark, out_dir) as store:
        replacements_df = stage(merging.question_replacements(forum))
        merged_forum = Forum.of(stage_all(merging.merged_forum(forum, replacements_df)))
        constraints.require_no_violations(
            merging.find_tables_with_id_mismatch(forum, merged_forum),
            "the copy lost rows",
        )
        dangling_refs_df = merging.affected_rows(merged_forum, replacements_df)
        constraints.require_no_violations(
            dangling_refs_df, "the copy refers to removed questions"
        )
        store.commit(
            *(Replace(table.name, df) for table, df in merged_forum.items()),
            Replace("question_replacements", replacements_df),
        )
    return merging.affected_rows(forum, store.read("question_replacements"))
