from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
import xxhash

from forumlake.llm import blocks as blocks_module
from forumlake.llm.blocks import CorpusBlocks, HashCounter
from tests.llm.support import create_documents_df, generate_text, split_words
from tests.support import collect_sorted_rows

TEXTS = [
    None,
    "",
    *(f"everywhere {generate_text(seed % 150, 8)} everywhere" for seed in range(200)),
]


def count_words_by_block(spark, fan_out: int):
    """Split the texts into about 20 blocks and return each block's words with global counts."""
    blocks = CorpusBlocks(create_documents_df(spark, TEXTS), [], block_bytes=1000)
    counter = HashCounter(blocks.count, fan_out)

    def extract_words(batch):
        return [word for text in batch["text"].to_pylist() for word in text.split()]

    def hash_words(batch):
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, extract_words(batch)), np.uint64
        )

    def get_word_counts(batch, responses):
        return {
            "word": extract_words(batch),
            "total": counter.counts(hash_words(batch), responses),
        }

    return blocks.apply(
        get_word_counts, "word string, total long", counter.take(blocks, hash_words)
    )


@pytest.mark.parametrize("fan_out", [3, 5, 1000])
def test_every_block_receives_global_counts(cluster_like, fan_out):
    expected = Counter(word for text in TEXTS for word in split_words(text))
    assert collect_sorted_rows(
        count_words_by_block(cluster_like, fan_out).distinct()
    ) == sorted(expected.items())


def test_fan_out_bounds_rows_per_receiver_for_hot_key(spark, monkeypatch):
    request_dfs = []
    original_answers = blocks_module._answers

    def spy_answers(requests_df, *args):
        request_dfs.append(requests_df)
        return original_answers(requests_df, *args)

    monkeypatch.setattr(blocks_module, "_answers", spy_answers)
    count_words_by_block(spark, fan_out=3)
    assert len(request_dfs) == 3
    for requests_df in request_dfs:
        senders, receivers = zip(*collect_sorted_rows(requests_df, "block", "bucket"))
        assert max(Counter(senders).values()) == max(Counter(receivers).values()) == 3


def test_rejects_fan_out_of_one():
    with pytest.raises(ValueError, match="fan_out"):
        HashCounter(10, fan_out=1)
