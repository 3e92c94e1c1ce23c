"""Merge duplicate questions into a single thread."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.operators.constraints import double_posts
from forumlake.plans.combining import union_labelled
from forumlake.plans.joins import skew_join
from forumlake.schema import FOLLOWS, LIKES, QUESTIONS, REPLIES, Table
from forumlake.sources.forum import Forum

_QUESTION_CHILD_TABLES = (FOLLOWS, REPLIES, LIKES)


def question_replacements(forum: Forum) -> DataFrame:
    """Map each ``old_question_id`` to the first question with the same author, title and body."""
    return double_posts(forum.questions, QUESTIONS).toDF(
        "old_question_id", "new_question_id"
    )


def merged_forum(forum: Forum, replacements: DataFrame) -> Forum:
    """Drop duplicate questions and remap their follows, replies and likes to the replacements."""
    id_mapping = replacements.withColumnRenamed("old_question_id", "question_id")
    tables = dict(forum)
    tables[QUESTIONS] = forum.questions.join(
        id_mapping.toDF("id", "kept"), "id", "left_anti"
    )
    for table in _QUESTION_CHILD_TABLES:
        joined_df = skew_join(forum[table], id_mapping, "question_id", "left")
        tables[table] = joined_df.withColumn(
            "question_id", F.coalesce("new_question_id", "question_id")
        )
    return Forum.of(tables)


def affected_rows(forum: Forum, replacements: DataFrame) -> DataFrame:
    """Return the replaced questions and their child rows, each with the new question id."""
    references = {
        table.name: forum[table].select("id", "question_id")
        for table in _QUESTION_CHILD_TABLES
    }
    references[QUESTIONS.name] = forum.questions.selectExpr("id", "id AS question_id")
    references_df = union_labelled(references, "table_name").toDF(
        "table_name", "id", "old_question_id"
    )
    return skew_join(references_df, replacements, "old_question_id")


def find_tables_with_id_mismatch(forum: Forum, forum_copy: Forum) -> DataFrame:
    """Return the question child tables whose row count or id checksum differs in the copy."""

    def union_signed_ids(table: Table) -> DataFrame:
        return (
            forum[table]
            .selectExpr("id", "1 AS sign")
            .union(forum_copy[table].selectExpr("id", "-1"))
        )

    return (
        union_labelled(
            {table.name: union_signed_ids(table) for table in _QUESTION_CHILD_TABLES},
            "table_name",
        )
        .groupBy("table_name")
        .agg(
            F.sum("sign").alias("num_lost"),
            F.bit_xor(F.xxhash64("id")).alias("checksum"),
        )
        .where("num_lost != 0 OR checksum != 0")
    )
