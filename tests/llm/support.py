"""Test helpers and small corpora. All texts are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import os
import random
import re
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  padded on both sides \n",
    "It's 3.14, isn't it? Yes... 'twas, I'd say.,!",
    "no\xa0break\u2003spaces\x85and\x1cseparators\u2028here",
    "ÉCOLE e\u0301cole İstanbul ΟΔΟΣ J\u030c a.\u0301 \u0301x ß ǅ",
    "漢字とかな 🙂🙂 👩\u200d🔬 \x00 nul",
    "<|endoftext|> between<|startoftext|>words <|ENDOFTEXT|>",
    "# *bold* $5 & 10% | <tag>\nline\n\nline\n \n \nline ",
    "a" * 5000,
    "ab " * 3000,
]


def generate_text(seed: int, words: int) -> str:
    """Generate a text of random words that are unlikely to occur in any other text."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéü", k=rng.randint(3, 8)))
        for _ in range(words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words with placeholders."""
    words, rng = text.split(" "), random.Random(seed)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def create_documents_df(spark, texts, partitions: int = 3):
    """Create a documents DataFrame, using each text's list index as its `doc_id`."""
    rows = [(doc_id, text, f"site{doc_id % 7}") for doc_id, text in enumerate(texts)]
    return create_df(spark, DOCUMENT_SCHEMA, rows).repartition(partitions)


def with_extra_columns(df, column_names: str):
    """Add the given placeholder columns, a column with a dotted name and an all-null column."""
    extra_columns = {
        name: F.lit("clutter") for name in [*column_names.split(), "odd.name"]
    }
    return df.withColumns(extra_columns | {"nothing": F.lit(None).cast("int")})


def collect_by_id(df, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.toArrow().to_pylist()}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_connected_components(ids, edges) -> dict:
    """Map each id to the minimum id in its connected component."""
    labels = {node: node for node in ids}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def library(path: str | None = None) -> Tokenizer:
    return Tokenizer.from_file(path or get_tokenizer_path())


def library_ids(text: str | None, path: str | None = None) -> list[int]:
    return library(path).encode(text or "", add_special_tokens=False).ids


def run_reference_sql(query: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB against the documents and benchmark tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()
