"""Turn raw documents into packed training sequences: ``python corpus_pipeline.py DATA_DIR OUT_DIR``.

Each stage consumes the output of the previous one. All stages except the last preserve the schema
of ``documents`` and update ``n_chars`` when the text changes.

Every stage handles long texts without truncation and returns empty output for empty input. Extra
columns may contain nulls and have any name, including names that an operator uses internally.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake import build_session
from forumlake.llm import boilerplate, jaccard, packing, passages, quality
from forumlake.llm.jobs import read_table
from forumlake.plans.staging import release, stage


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out very short or repetitive documents.

    Null and empty texts are also dropped. Rows are evaluated independently, so duplicate rows and
    null ids are kept.
    """
    return quality.filter_by_quality(docs)


def cut_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in at least five sources and five distinct texts.

    Exact duplicate texts count once, so they pass through intact and the next stage keeps the
    first. Null sources are not counted. Texts that are null or blank after cleaning are dropped;
    duplicate rows and null ids are kept.
    """
    wrapped_df = _wrap_rows(docs, "source")
    cleaned_df = boilerplate.remove_boilerplate(
        wrapped_df, min_texts=boilerplate.MIN_SITES
    )
    return _unwrap_rows_with_text(cleaned_df, docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates.

    Ties on ``doc_id`` are broken deterministically. Rows with a null id, or with null or empty
    text, are never treated as duplicates.
    """
    return jaccard.deduplicate_by_jaccard(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of the remaining duplicate passages, so no tie-breaker is needed.

    Passages in duplicate rows count as duplicates, and null ids get no special handling. Texts
    that are null or blank after removal are dropped.
    """
    return _unwrap_rows_with_text(
        passages.remove_duplicate_passages(_wrap_rows(docs)), docs
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each piece, with its token ids, a position in a sequence.

    A null or empty text yields only the end token. Duplicate rows and null ids are all packed, and
    pieces of equal length are ordered by hash. Extra columns are dropped.
    """
    return packing.pack_pieces(packing.tokenize_and_split(docs)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("line_dedup", cut_boilerplate),
    ("jaccard_join", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, staging each result as Parquet."""
    docs = source_df = read_table(spark, sf_dir)
    for _, transform in STAGES:
        previous_df = docs
        docs = stage(transform(spark, docs, sf_dir))
        if previous_df is not source_df:
            release(previous_df)
    return docs


def _wrap_rows(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Nest each row in a struct to avoid name collisions with columns that an operator adds."""
    row = F.struct("*").withField("text", F.lit(""))
    return docs.select("doc_id", "text", *extra_columns, row.alias("original"))


def _unwrap_rows_with_text(wrapped_df: DataFrame, docs: DataFrame) -> DataFrame:
    row = F.col("original").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    return (
        wrapped_df.where(F.col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("out_dir", help="a new folder for the sequences")
    args = parser.parse_args()
    packing.assemble_sequences(run(build_session(), args.data_dir)).write.parquet(
        args.out_dir
    )
