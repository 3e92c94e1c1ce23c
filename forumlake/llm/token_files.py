"""Read and write a tokenised corpus as Huffman-coded files, sorted by ascending ``doc_id``.

A corpus is a directory of three Parquet tables, so it can be stored on any file system that Spark
supports and a failed task leaves no partial file behind.

``code``
    The codebook: each ``token_id`` and its code length in ``bits``, derived from corpus-wide token
    counts. The code is canonical, so the lengths fully define it.
``frames``
    One row per run of consecutive documents: its partition (``part``), its token offset within
    that partition (``part_offset``), the ``doc_ids`` with their token counts (``doc_tokens``), and
    the encoded token ids (``bits``). ``checkpoints`` holds the bit offset of every
    ``block_tokens``-th token, so each block can be decoded independently.
``parts``
    The global token offset (``part_start``) of each ``part``. This table is written last and acts
    as the commit marker for the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlake.llm import arrays, tokens
from forumlake.llm.huffman import HuffmanCode, compute_code_lengths
from forumlake.llm.tasks import (
    arrow_schema,
    ship_library,
    with_shuffle_cleanup,
    text_bytes,
)
from forumlake.plans.staging import get_scratch_folder

_FRAME_POSITION_SCHEMA = (
    "part int, part_offset long, doc_ids array<long>, doc_tokens array<long>"
)
_DRAFT_FRAME_SCHEMA = (
    f"{_FRAME_POSITION_SCHEMA}, used_ids array<long>, counts array<long>, picks binary"
)
_FRAME_SCHEMA = (
    f"{_FRAME_POSITION_SCHEMA}, block_tokens int, checkpoints array<long>, bits binary"
)
_CODEBOOK_SCHEMA = "token_id long, bits int"
_PART_SCHEMA = "part int, part_start long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

# Rows are large and compress poorly, so keep row groups small and check their size after every row.
_PARQUET_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    docs_df: DataFrame,
    path: str,
    tokenizer: str | None = None,
    end_id: int = tokens.END_ID,
    max_bits: int = 20,
    block_tokens: int = 256,
    frame_tokens: int = 1 << 19,
) -> None:
    """Tokenise each ``text``, append ``end_id``, and write the ids to the new directory ``path``.

    Texts are shuffled and tokenised once. Only per-token counts are collected to the driver.

    A null or empty text produces only ``end_id``. Long texts are never split; the frame grows to
    fit them. Null ``doc_id`` values sort first, and rows with a duplicate ``doc_id`` are all
    written, ordered by text. Empty input produces an empty corpus. Other columns are ignored.
    """
    spark = docs_df.sparkSession
    ship_library(spark)
    draft_path, remove_drafts = get_scratch_folder(spark).new_child()
    drafts_df = with_shuffle_cleanup(
        _build_draft_frames(docs_df, tokenizer, end_id, frame_tokens)
    )
    drafts_df.write.options(**_PARQUET_WRITE_OPTIONS).parquet(draft_path)
    drafts_df = spark.read.schema(_DRAFT_FRAME_SCHEMA).parquet(draft_path)

    token_counts_df = drafts_df.select(F.inline(F.arrays_zip("used_ids", "counts")))
    totals = (
        token_counts_df.groupBy("used_ids")
        .agg(F.sum("counts"))
        .toArrow()
        .sort_by("used_ids")
    )
    token_ids, counts = (column.to_numpy() for column in totals.columns)
    code_lengths = compute_code_lengths(counts, max_bits)
    codebook = pa.table(
        {"token_id": token_ids, "bits": code_lengths}, arrow_schema(_CODEBOOK_SCHEMA)
    )
    spark.createDataFrame(codebook).coalesce(1).write.parquet(f"{path}/code")

    frames_df = _encode_frames(
        drafts_df, HuffmanCode(token_ids, code_lengths), block_tokens
    )
    frames_df.write.options(**_PARQUET_WRITE_OPTIONS).parquet(f"{path}/frames")

    doc_sizes_df = drafts_df.select("part", F.explode("doc_tokens").alias("size"))
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts_df = doc_sizes_df.groupBy("part").agg(F.sum("size").alias("size"))
    part_start = F.zeroifnull(F.sum("size").over(preceding_window)).alias("part_start")
    parts_df.select("part", part_start).write.parquet(f"{path}/parts")
    remove_drafts()


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode a corpus into one row per document, without a shuffle.

    Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens``, and ``ids`` as
    little-endian unsigned 32-bit integers.
    """
    ship_library(spark)
    codebook = spark.read.schema(_CODEBOOK_SCHEMA).parquet(f"{path}/code").toArrow()
    huffman_code = HuffmanCode(*(column.to_numpy() for column in codebook.columns))
    schema = arrow_schema(_DOCUMENT_SCHEMA)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in _rows(batches):
            bounds = arrays.lengths_to_bounds(frame["doc_tokens"].values.to_numpy())
            token_ids = huffman_code.decode(
                frame["bits"].as_buffer(),
                frame["checkpoints"].values.to_numpy(),
                frame["block_tokens"].as_py(),
            )
            documents = {
                "doc_id": frame["doc_ids"].values,
                "start": frame["part_start"].as_py()
                + frame["part_offset"].as_py()
                + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": arrays.to_binary(token_ids.ravel(), bounds),
            }
            yield pa.record_batch(documents, schema)

    # Small enough to broadcast: there is one row per task that wrote the corpus.
    parts_df = F.broadcast(spark.read.schema(_PART_SCHEMA).parquet(f"{path}/parts"))
    frames_df = spark.read.schema(_FRAME_SCHEMA).parquet(f"{path}/frames")
    return frames_df.join(parts_df, "part").mapInArrow(decode_batches, _DOCUMENT_SCHEMA)


def _build_draft_frames(
    docs_df: DataFrame, tokenizer: str | None, end_id: int, frame_tokens: int
) -> DataFrame:
    """Tokenise documents into dictionary-encoded frames, where ``picks`` indexes ``used_ids``."""
    tokenizer_broadcast = tokens.broadcast_tokenizer(docs_df.sparkSession, tokenizer)
    schema = arrow_schema(_DRAFT_FRAME_SCHEMA)

    def iter_tokenized_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            _, text_bounds = arrays.from_binary(batch["text"])
            for chunk_start, chunk_end in arrays.iter_chunk_ranges(
                text_bounds, tokens.CHUNK_BYTES
            ):
                chunk = batch[chunk_start:chunk_end]
                token_ids, bounds = tokens.encode_documents(
                    chunk["text"], tokenizer_broadcast.value, end_id
                )
                for start, end in arrays.iter_chunk_ranges(bounds, frame_tokens):
                    doc_sizes = np.diff(bounds[start : end + 1])
                    yield chunk["doc_id"][start:end], doc_sizes, token_ids[
                        bounds[start] : bounds[end]
                    ]

    def build_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for doc_ids, doc_sizes, token_ids in iter_tokenized_chunks(batches):
            counts = np.bincount(token_ids)
            used_ids = np.flatnonzero(counts)
            id_to_index = (np.cumsum(counts > 0) - 1).astype(
                np.min_scalar_type(len(used_ids))
            )
            frame = {
                "part": TaskContext.get().partitionId(),
                "part_offset": offset,
                "doc_ids": doc_ids.to_pylist(),
                "doc_tokens": doc_sizes,
                "used_ids": used_ids,
                "counts": counts[used_ids],
                "picks": id_to_index[token_ids].tobytes(),
            }
            yield pa.RecordBatch.from_pylist([frame], schema)
            offset += len(token_ids)

    texts_df = docs_df.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    sorted_df = texts_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    return sorted_df.mapInArrow(build_frames, _DRAFT_FRAME_SCHEMA)


def _encode_frames(
    drafts_df: DataFrame, huffman_code: HuffmanCode, block_tokens: int
) -> DataFrame:
    schema = arrow_schema(_FRAME_SCHEMA)
    position_columns = arrow_schema(_FRAME_POSITION_SCHEMA).names

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for draft in _rows(batches):
            used_ids = draft["used_ids"].values.to_numpy()
            indices = np.frombuffer(
                draft["picks"].as_buffer(), np.min_scalar_type(len(used_ids))
            )
            bits, checkpoints = huffman_code.encode(used_ids[indices], block_tokens)
            frame = {name: draft[name].as_py() for name in position_columns}
            frame |= {
                "block_tokens": block_tokens,
                "checkpoints": checkpoints,
                "bits": bits,
            }
            yield pa.RecordBatch.from_pylist([frame], schema)

    return drafts_df.mapInArrow(encode_batches, _FRAME_SCHEMA)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    for batch in batches:
        yield from batch.to_struct_array()
