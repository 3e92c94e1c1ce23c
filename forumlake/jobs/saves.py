"""Jobs that apply save logs: a call without an id is an insert, and any other call is an update.

The first run copies the tables to the output directory. Each run then commits, as one version, the
changed rows, one receipt per call in ``save_receipts``, and the invalid calls in ``rejected_<log>``.
Calls that have a receipt are skipped, so a log can be reprocessed, even after it has grown. A
late-arriving insert gets the next available id, and a late call never overwrites a newer one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.functions.values import has_required_values
from forumlake.jobs.output import (
    filter_unprocessed,
    commit_and_read,
    get_or_copy_tables,
    writing_to,
)
from forumlake.operators import saves
from forumlake.operators.lookups import union_all_tables
from forumlake.operators.metrics import count_by
from forumlake.plans.combining import union_labelled, upsert
from forumlake.plans.sizing import sized_session
from forumlake.plans.staging import stage
from forumlake.schema import EDGE_TABLES, LIKES, QUESTIONS, Table
from forumlake.sources import feeds
from forumlake.sources.forum import Forum
from forumlake.sources.store import Append, Merge, Store

RECEIPTS_TABLE = "save_receipts"
RECEIPT_COLUMNS = ["feed", "seq", "outcome", "table_name", "id"]


def save(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply all four save logs in one commit, and return the union of the five tables."""
    return union_all_tables(_apply_save_logs(spark, data_dir, out_dir, feeds.SAVE_LOGS))


def save_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply ``user_saves`` and return the users."""
    return _apply_save_logs(spark, data_dir, out_dir, [feeds.USER_SAVES]).users


def save_questions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply ``question_saves`` and return the questions."""
    return _apply_save_logs(spark, data_dir, out_dir, [feeds.QUESTION_SAVES]).questions


def save_replies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply ``reply_saves`` and return the replies."""
    return _apply_save_logs(spark, data_dir, out_dir, [feeds.REPLY_SAVES]).replies


def save_follows_and_likes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply each ``edge_saves`` call to its target table, and return the union of both tables."""
    forum = _apply_save_logs(spark, data_dir, out_dir, [feeds.EDGE_SAVES])
    edges = union_labelled(
        {table.name: forum[table] for table in EDGE_TABLES}, "table_name"
    )
    return edges.select("table_name", "id", "user_id", "question_id")


def save_outcomes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Dry-run the four save logs and write the outcome of every call to ``save_outcomes``."""
    calls = _read_save_logs(spark, data_dir, feeds.SAVE_LOGS)
    with writing_to(spark, out_dir) as store:
        resolved = saves.resolve_saves(
            Forum.read_sized(spark, data_dir), calls, keep=[]
        )
        return commit_and_read(
            store, "save_outcomes", resolved.select("feed", "seq", "outcome", "id")
        )


def question_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the question version history produced by ``question_saves``, for audit or rollback."""
    questions = Forum.read_sized(spark, data_dir, [QUESTIONS]).questions
    calls = _read_save_logs(spark, data_dir, [feeds.QUESTION_SAVES])
    resolved = saves.resolve_saves({QUESTIONS: questions}, calls)
    return saves.build_row_history(questions, resolved, QUESTIONS)


def insert_with_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append only the new likes in ``edge_saves``, and return them with their assigned ids.

    The ids come from the receipts, so the result includes likes inserted by an earlier run.
    """
    calls = feeds.read_save_calls(spark, data_dir, [feeds.EDGE_SAVES])
    is_new_like = (
        (F.col("table_name") == LIKES.name)
        & F.col("id").isNull()
        & has_required_values(LIKES)
    )
    new_likes = calls.where(is_new_like).select(
        *saves.CALL_KEY, "table_name", *LIKES.value_columns
    )
    with writing_to(spark, out_dir) as store:
        likes = get_or_copy_tables(store, Forum.read(spark, data_dir), [LIKES])[LIKES]
        pending = filter_unprocessed(store, RECEIPTS_TABLE, new_likes, saves.CALL_KEY)
        if pending is not None:
            inserted = saves.insert_with_ids(likes, pending)
            receipts = inserted.withColumn("outcome", F.lit("inserted"))
            store.commit(
                Append(LIKES.name, inserted.select(LIKES.columns)),
                Append(RECEIPTS_TABLE, receipts.select(RECEIPT_COLUMNS)),
            )
    assigned_ids = (
        store.read(RECEIPTS_TABLE)
        .where(F.col("feed") == feeds.EDGE_SAVES.name)
        .select("seq", "id")
    )
    likes_with_ids = new_likes.dropDuplicates(["seq"]).join(assigned_ids, "seq")
    return likes_with_ids.select("id", "seq", *LIKES.value_columns)


def update_by_id(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply only the updates to existing questions, and return those questions after the update.

    ``question_edits`` records the latest edit per question, and whether it differs from the row in
    ``data_dir``. An edit is reported once, and applied only if newer than all receipts for its row.
    """
    forum = Forum.read(spark, data_dir)
    edits = feeds.read_feed(spark, data_dir, feeds.QUESTION_SAVES)
    latest_edits = saves.update_by_id(forum.questions, edits, QUESTIONS).dropna(
        subset="applied_seq"
    )
    with writing_to(spark, out_dir) as store:
        get_or_copy_tables(store, forum, [QUESTIONS])
        unreported = filter_unprocessed(
            store, "question_edits", stage(latest_edits), ["id", "applied_seq"]
        )
        if unreported is not None:
            pending = unreported.withColumns(
                {
                    "feed": F.lit(feeds.QUESTION_SAVES.name),
                    "seq": F.col("applied_seq"),
                    "outcome": F.lit("updated"),
                    "table_name": F.lit(QUESTIONS.name),
                }
            )
            if RECEIPTS_TABLE in store:
                pending = pending.join(
                    store.read(RECEIPTS_TABLE), saves.CALL_KEY, "left_anti"
                )
                pending = stage(
                    saves.mark_superseded(pending, store.read(RECEIPTS_TABLE))
                )
            store.commit(
                Merge(QUESTIONS.name, saves.get_saved_rows(pending, QUESTIONS), ["id"]),
                Merge(
                    "question_edits",
                    unreported.select("id", "applied_seq", "changed"),
                    ["id"],
                ),
                Append(RECEIPTS_TABLE, pending.select(RECEIPT_COLUMNS)),
            )
    questions = store.read(QUESTIONS.name).join(
        forum.ids(QUESTIONS, "id"), "id", "left_semi"
    )
    return questions.join(store.read("question_edits"), "id", "left").fillna(
        False, ["changed"]
    )


def refresh_like_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update ``like_counts`` incrementally from the net effect of the save calls.

    Only the first run counts the stored likes, as ``likes_before``. ``counted_calls`` tracks the
    calls processed since then, and ``counted_likes`` holds the latest state of the affected likes.
    """
    likes = Forum.read_sized(spark, data_dir, [LIKES]).likes
    calls = _read_save_logs(spark, data_dir, [feeds.EDGE_SAVES])
    calls = calls.where(F.col("table_name") == LIKES.name)
    with writing_to(spark, out_dir) as store:
        if "like_counts" not in store:
            counts = count_by(likes, "question_id", "likes_before")
            commit_and_read(
                store,
                "like_counts",
                counts.withColumn("likes_after", F.col("likes_before")),
            )
        likes = upsert(likes, store.read_or_empty("counted_likes", like=likes), ["id"])
        resolved = _resolve_new_calls(store, "counted_calls", {LIKES: likes}, calls)
        if resolved is not None:
            saved_likes = stage(saves.get_saved_rows(resolved, LIKES))
            updated_counts = saves.recount_likes(
                store.read("like_counts"), likes, saved_likes
            )
            store.commit(
                Merge("like_counts", updated_counts, ["question_id"]),
                Merge("counted_likes", saved_likes, ["id"]),
                Append("counted_calls", resolved.select(RECEIPT_COLUMNS)),
            )
    return store.read("like_counts")


def _read_save_logs(
    spark: SparkSession, data_dir: str, logs: Sequence[feeds.SaveLog]
) -> DataFrame:
    """Read save logs, using small input splits for large logs because each task sorts its input."""
    session = sized_session(spark, feeds.count_rows(spark, data_dir, logs))
    return feeds.read_save_calls(session, data_dir, logs)


def _apply_save_logs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    logs: Sequence[feeds.SaveLog],
) -> Forum:
    tables = [table for log in logs for table in log.tables]
    calls = _read_save_logs(spark, data_dir, logs)
    with writing_to(spark, out_dir) as store:
        get_or_copy_tables(store, Forum.read(spark, data_dir), tables)
        # Saved rows are merged on read with a full-table join, so size the session for the tables.
        session = sized_session(
            spark, store.rows_written([table.name for table in tables])
        )
        forum = Forum.read(session, store.path)
        resolved = _resolve_new_calls(
            store, RECEIPTS_TABLE, {table: forum[table] for table in tables}, calls
        )
        if resolved is not None:
            store.commit(
                *(
                    Merge(table.name, saves.get_saved_rows(resolved, table), ["id"])
                    for table in tables
                ),
                *(
                    Append(f"rejected_{log.name}", _get_rejected_calls(resolved, log))
                    for log in logs
                ),
                Append(RECEIPTS_TABLE, resolved.select(RECEIPT_COLUMNS)),
            )
    return Forum.read(session, store.path)


def _resolve_new_calls(
    store: Store,
    receipts_table: str,
    target_tables: Mapping[Table, DataFrame],
    calls: DataFrame,
) -> DataFrame | None:
    """Resolve the calls not yet in ``receipts_table``, or return ``None`` if a rerun finds none."""
    pending = filter_unprocessed(store, receipts_table, calls, saves.CALL_KEY)
    if pending is None:
        return None
    resolved = stage(saves.resolve_saves(target_tables, pending))
    if receipts_table not in store:
        return resolved
    return stage(saves.mark_superseded(resolved, store.read(receipts_table)))


def _get_rejected_calls(resolved: DataFrame, log: feeds.SaveLog) -> DataFrame:
    """Return a log's rejected calls as submitted, to be fixed and resent with a new ``seq``."""
    rejected = resolved.where(
        (F.col("feed") == log.name) & (F.col("outcome") == "rejected")
    )
    original_calls = rejected.withColumn("table_name", F.col("requested_table"))
    return original_calls.select(*log.columns, "reason")
