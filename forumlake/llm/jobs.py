"""Jobs that run each operator with its default settings on a full table in a data directory.

When an operator's output is as large as the corpus, the job reports counts and checksums instead,
which are enough to audit a run or to compare two runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.llm import bpe, infilling, packing
from forumlake.llm.boilerplate import remove_boilerplate
from forumlake.llm.embeddings import embedding_classes
from forumlake.llm.html_text import extract_text
from forumlake.llm.jaccard import cluster_by_jaccard
from forumlake.llm.passages import remove_duplicate_passages
from forumlake.llm.personal_data import BASE_PII_KINDS, find_personal_data
from forumlake.llm.quality import evaluate_quality
from forumlake.llm.search import search
from forumlake.llm.search_index import write_index
from forumlake.llm.sharding import assign_shards
from forumlake.llm.token_files import read_token_files, write_token_files
from forumlake.plans.joins import repartition_if_small
from forumlake.plans.staging import get_scratch_folder


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the boilerplate lines shared by five or more sources."""
    cleaned = remove_boilerplate(
        read_table(spark, data_dir).select("doc_id", "text", "source")
    )
    return cleaned.select("doc_id", "n_lines", "n_removed_lines", "text")


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 80%."""
    return cluster_by_jaccard(read_table(spark, data_dir))


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and the visible text of each web page, preserving its layout."""
    pages = extract_text(read_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "title", "text")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return checksums of its token ids and decoded text."""
    return bpe.encode(
        repartition_if_small(read_table(spark, data_dir)), decoded=True
    ).select(
        "doc_id",
        F.array_size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with a cosine similarity of at least 0.95, keeping each cluster's first."""
    return embedding_classes(read_table(spark, data_dir, "embeddings"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the documents into 24 shards balanced by bytes, co-locating identical texts."""
    return assign_shards(read_table(spark, data_dir)).select(
        *("doc_id", "size", "text_crc32"),
        F.lit("bytes").alias("law"),
        *("shard", "slot"),
        # Shards are balanced by size, so the assignment for 25 shards cannot be derived from the id.
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the documents as Huffman-coded token files, then read them back and checksum them."""
    path = out_dir or get_scratch_folder(spark).new_child()[0]
    write_token_files(read_table(spark, data_dir), path)
    stored = read_token_files(spark, path)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 4096-token sequences, with a checksum of each piece."""
    pieces = packing.tokenize_and_split(
        repartition_if_small(read_table(spark, data_dir))
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicated 200-byte substrings, and report removal statistics per document."""
    cleaned = remove_duplicate_passages(
        read_table(spark, data_dir).select("doc_id", "text")
    )
    checksum = F.sha2("kept_bytes", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", checksum)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repetition metrics for each document, and flag whether to keep it."""
    return evaluate_quality(read_table(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "repeat_chars", "longest_repeat"),
    )


def fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply fill-in-the-middle (FIM) to 90% of texts, and checksum the output and restored text."""
    transformed = infilling.apply_fim(
        repartition_if_small(read_table(spark, data_dir)).select("doc_id", "text")
    )
    return transformed.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        F.col("prefix_units").alias("prefix_chars"),
        F.col("middle_units").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infilling.restore_text("output", "form"), 256).alias("restored_sha256"),
    )


def ranked_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Index the documents, and retrieve the top 50 matches for each benchmark item."""
    path = out_dir or get_scratch_folder(spark).new_child()[0]
    index = write_index(repartition_if_small(read_table(spark, data_dir)), path)
    return search(index, read_table(spark, data_dir, "benchmark"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII spans (addresses, numbers, accounts and secrets) in each document."""
    detections = find_personal_data(
        repartition_if_small(read_table(spark, data_dir)).select("doc_id", "text")
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return detections.select(
        "doc_id",
        *(
            F.array_size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


JOBS = {
    job.__name__: job
    for job in (
        html_extraction,
        quality_rules,
        line_dedup,
        jaccard_join,
        embedding_dedup,
        passage_dedup,
        personal_data,
        ranked_search,
        fill_in_middle,
        bpe_round_trip,
        balanced_shards,
        token_files,
        sequence_packing,
    )
}
