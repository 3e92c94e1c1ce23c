"""Ingestion jobs. Each batch is either loaded in full or quarantined in full with a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlake.jobs.output import filter_unprocessed, get_or_copy_tables, writing_to
from forumlake.operators import loads
from forumlake.operators.lookups import union_all_tables
from forumlake.schema import FOLLOWS, LIKES, QUESTIONS, REPLIES, TABLES, USERS
from forumlake.sources.feeds import (
    IMPORT_ROWS,
    RAW_REPLIES,
    RAW_REPLY_COLUMN_NAMES,
    read_feed,
)
from forumlake.sources.forum import Forum
from forumlake.sources.store import Append, Replace, Store

# The most common lookup columns for each table.
CLUSTERING_KEYS = {
    USERS: ["id"],
    QUESTIONS: ["id"],
    FOLLOWS: ["question_id", "id"],
    REPLIES: ["question_id", "id"],
    LIKES: ["question_id", "id"],
}


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform ``raw_replies`` to the replies schema, flagging rows with unparseable numbers."""
    raw_df = read_feed(spark, data_dir, RAW_REPLIES)
    return loads.conform_to_schema(
        raw_df, REPLIES, RAW_REPLY_COLUMN_NAMES, keep=["seq"]
    )


def validate_import_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which batches of ``import_rows`` an import would accept, without writing anything."""
    return loads.validate_import(read_feed(spark, data_dir, IMPORT_ROWS))


def import_forum(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a new forum from ``import_rows`` and return the rows of its five tables.

    The tables and ``rejected_import_rows`` are written in one commit. Each output directory
    supports a single import, because the rows reference ids assigned during that import. Rerunning
    with the same input is a no-op. Raises ``FileExistsError`` if the input has new rows since the
    import, or if the directory already contains forum tables from another source.
    """
    import_df = read_feed(spark, data_dir, IMPORT_ROWS)
    with writing_to(spark, out_dir) as store:
        if (
            filter_unprocessed(
                store, "seen_import_rows", import_df.select("seq"), ["seq"]
            )
            is not None
        ):
            if any(table.name in store for table in TABLES):
                raise FileExistsError(
                    f"{store.path} already holds forum tables, and {data_dir} has rows that they "
                    "were not imported from; import into a new folder"
                )
            result = loads.import_forum(import_df)
            store.commit(
                *(
                    Replace(table.name, accepted_df)
                    for table, accepted_df in result.forum.items()
                ),
                Replace("rejected_import_rows", result.rejected),
                Replace("seen_import_rows", import_df.select("seq")),
            )
    return union_all_tables(Forum.read(spark, store.path))


def bulk_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the valid batches of ``raw_replies`` to a copy of ``replies`` and return that table.

    Invalid batches go to ``rejected_raw_replies``. Reruns load only new batches.
    """
    raw_df = read_feed(spark, data_dir, RAW_REPLIES)
    with writing_to(spark, out_dir) as store:
        replies_df = get_or_copy_tables(store, Forum.read(spark, data_dir), [REPLIES])[
            REPLIES
        ]
        pending_df = filter_unprocessed(store, "seen_raw_replies", raw_df, ["seq"])
        if pending_df is not None:
            committed_batches_df = _read_committed_batches(store, "seen_raw_replies")
            result = loads.bulk_load(
                replies_df,
                pending_df,
                REPLIES,
                RAW_REPLY_COLUMN_NAMES,
                committed_batches_df,
            )
            store.commit(
                Append(REPLIES.name, result.accepted),
                Append("rejected_raw_replies", result.rejected),
                Append("seen_raw_replies", result.seen),
            )
    return store.read(REPLIES.name)


def insert_with_lookup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the questions in ``import_rows`` to a copy of ``questions`` and return those inserted.

    Authors are looked up by first name among the stored users. Inserted rows are also recorded in
    ``inserted_questions``, and invalid batches in ``rejected_drafts``. Reruns add only new batches.
    """
    forum = Forum.read(spark, data_dir)
    import_df = read_feed(spark, data_dir, IMPORT_ROWS)
    import_df = import_df.where(import_df["table_name"] == QUESTIONS.name)
    with writing_to(spark, out_dir) as store:
        questions_df = get_or_copy_tables(store, forum, [QUESTIONS])[QUESTIONS]
        pending_df = filter_unprocessed(store, "seen_drafts", import_df, ["seq"])
        if pending_df is not None:
            committed_batches_df = _read_committed_batches(store, "seen_drafts")
            result = loads.insert_with_lookup(
                forum.users, questions_df, pending_df, committed_batches_df
            )
            store.commit(
                Append(QUESTIONS.name, result.accepted.select(QUESTIONS.columns)),
                Append("inserted_questions", result.accepted),
                Append("rejected_drafts", result.rejected),
                Append("seen_drafts", result.seen),
            )
    return store.read("inserted_questions")


def cluster_forum(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rewrite the five tables sorted by their clustering keys and return their rows.

    Clustering substitutes for an index: Parquet statistics let a lookup on the leading column skip
    nearly every file. ``id`` is the last key so that a hot question is spread across many files.
    ``out_dir`` may equal ``data_dir`` if that is the output directory of earlier loads and saves.
    """
    forum = Forum.read(spark, data_dir)
    clustered_tables = {
        table.name: forum[table].repartitionByRange(*keys).sortWithinPartitions(*keys)
        for table, keys in CLUSTERING_KEYS.items()
    }
    with writing_to(spark, out_dir) as store:
        store.commit(*(Replace(name, df) for name, df in clustered_tables.items()))
    return union_all_tables(Forum.read(spark, store.path))


def _read_committed_batches(store: Store, tracking_table: str) -> DataFrame | None:
    return (
        store.read(tracking_table).select("batch_no")
        if tracking_table in store
        else None
    )
