"""Keyword search over questions, used to show authors similar existing questions.

The index is stored in the output directory as the ``search_*`` tables, which are committed together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.jobs.output import commit_and_read, writing_to
from forumlake.operators.search import WordIndex, find_top_matches, build_index
from forumlake.sources.feeds import QUESTION_SAVES, read_feed
from forumlake.sources.forum import Forum
from forumlake.sources.store import Replace, Store

INDEX_TABLES = [f"search_{field}" for field in WordIndex._fields]


def index_questions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the question index, and return each word with its document frequency and weight."""
    with writing_to(spark, out_dir) as store:
        _write_index(store, data_dir)
    return read_index(store).words.select("word", "num_questions", "weight")


def search_questions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n: int = 5
) -> DataFrame:
    """Find the existing questions that best match the title of each new question.

    New questions are the inserts in ``question_saves``, which this job does not apply. Results are
    written to ``question_matches``. An existing index in the output directory is reused without
    checking whether it is stale; run :func:`index_questions` to rebuild it.
    """
    inserts = read_feed(spark, data_dir, QUESTION_SAVES).where(F.isnull("id"))
    titles = inserts.select("seq", "title").distinct()
    with writing_to(spark, out_dir) as store:
        if INDEX_TABLES[0] not in store:
            _write_index(store, data_dir)
        return commit_and_read(
            store, "question_matches", find_top_matches(read_index(store), titles, n)
        )


def read_index(store: Store) -> WordIndex:
    """Load the search index from an output directory, for use with arbitrary queries."""
    return WordIndex(*map(store.read, INDEX_TABLES))


def _write_index(store: Store, data_dir: str) -> None:
    index = build_index(Forum.read(store.spark, data_dir).questions)
    store.commit(*map(Replace, INDEX_TABLES, index))
