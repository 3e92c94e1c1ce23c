from __future__ import annotations

import pytest

from forumlake.llm.__main__ import main
from forumlake.llm.jobs import JOBS
from forumlake.llm.token_files import read_token_files
from tests.llm.support import create_documents_df
from tests.support import collect_sorted_rows


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_job_writes_token_files_and_report(spark, tmp_path):
    create_documents_df(spark, ["a b", None]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    main(["token_files", str(tmp_path), str(tmp_path / "out")])
    report_df = spark.read.parquet(str(tmp_path / "out" / "token_files.parquet"))
    tokens_df = read_token_files(spark, str(tmp_path / "out" / "token_files"))
    assert collect_sorted_rows(tokens_df.drop("ids")) == [(0, 0, 3), (1, 3, 1)]
    assert collect_sorted_rows(report_df.drop("ids_crc32")) == collect_sorted_rows(
        tokens_df.drop("ids")
    )
