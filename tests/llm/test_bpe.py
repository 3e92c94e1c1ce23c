from __future__ import annotations

import random
from hashlib import sha256

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from forumlake.llm import bpe, jobs
from tests.llm import support
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    library,
    library_ids,
    generate_text,
)
from tests.support import create_df, collect_sorted_rows


def assert_matches_reference_tokenizer(spark, texts, path):
    rows_by_id = collect_by_id(
        bpe.decode(bpe.encode(create_documents_df(spark, texts), path), path)
    )
    for doc_id, text in enumerate(texts):
        expected_ids = library_ids(text, path)
        assert rows_by_id[doc_id]["ids"] == expected_ids
        assert rows_by_id[doc_id]["decoded"] == library(path).decode(
            expected_ids, skip_special_tokens=False
        )


def save_tokenizer(tmp_path, model) -> str:
    tokenizer = Tokenizer(model)
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    return str(tmp_path / "tokenizer.json")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_and_decode_match_reference_tokenizer(spark, name):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("aAst'.,! \n1é\u0301漢", k=60)) for _ in range(200)
    ]
    unicode_range_text = "".join(map(chr, range(0x3100)))
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        unicode_range_text,
        generate_text(1, 20_000),
        generate_text(2, 9000).replace(" ", ""),
    ]
    assert_matches_reference_tokenizer(spark, texts, support.get_tokenizer_path(name))


def test_handles_merge_that_creates_lower_rank_pair(spark, tmp_path):
    merges = [("ab", "a"), ("b", "ab"), ("a", "b"), ("a", "a"), ("aba", "b")]
    tokens = ["a", "b", *(left + right for left, right in merges)]
    path = save_tokenizer(
        tmp_path,
        models.BPE({token: token_id for token_id, token in enumerate(tokens)}, merges),
    )
    texts = [f"{i:b}".replace("0", "a").replace("1", "b")[1:] for i in range(1, 512)]
    assert_matches_reference_tokenizer(spark, texts, path)


def test_rejects_unsupported_tokenizer_setting(spark, tmp_path):
    path = save_tokenizer(tmp_path, models.BPE({"?": 0}, [], unk_token="?"))
    with pytest.raises(ValueError, match="unk_token"):
        bpe.encode(create_documents_df(spark, ["a"]), path)


def test_decoding_skips_null_and_unknown_ids(spark):
    ids_df = spark.sql(
        "VALUES (array(0, NULL, -1, 1, 999999)), (NULL), (array()) AS rows(ids)"
    )
    assert collect_sorted_rows(bpe.decode(ids_df), "decoded") == [
        ("",),
        ("",),
        ('! "',),
    ]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [(None, "a", None), *[(1, "b", "x")] * 2]
    docs_df = support.with_extra_columns(
        create_df(spark, DOCUMENT_SCHEMA, rows), "ids decoded"
    )
    encoded_df = bpe.encode(docs_df, decoded=True)
    assert encoded_df.columns == docs_df.columns
    assert collect_sorted_rows(encoded_df, "doc_id", "decoded") == [
        (None, "a</w>"),
        (1, "b</w>"),
        (1, "b</w>"),
    ]
    assert bpe.encode(docs_df.limit(0)).count() == 0


def test_job_reports_checksums(spark, tmp_path):
    create_documents_df(spark, EDGE_CASE_TEXTS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = []
    for doc_id, ids in enumerate(map(library_ids, EDGE_CASE_TEXTS)):
        checksum_inputs = " ".join(map(str, ids)), library().decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(sha256(value.encode()).hexdigest() for value in checksum_inputs),
            )
        )
    assert collect_sorted_rows(jobs.bpe_round_trip(spark, str(tmp_path))) == expected
