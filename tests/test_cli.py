"""Test the command-line interface."""

from __future__ import annotations

import pytest

from forumlake import Store
from forumlake.cli import main
from tests.support import GARDEN_TABLES, collect_sorted_rows, write_data_dir


def test_job_output_can_be_used_as_next_job_input(spark, tmp_path, capsys):
    calls = [(seq, None, "question_followers", None, 1, 3) for seq in range(2)]
    save_logs = {
        "user_saves": [],
        "question_saves": [],
        "reply_saves": [],
        "edge_saves": calls,
    }
    forum_dir = str(tmp_path / "forum")
    reports_dir = str(tmp_path / "reports")

    main(
        [
            "save",
            write_data_dir(tmp_path, GARDEN_TABLES | save_logs),
            "--out",
            forum_dir,
            "--show",
            "0",
        ]
    )
    main(["most_followed_questions", forum_dir, "-n", "1", "--out", reports_dir])

    assert "Which soil suits basil?" in capsys.readouterr().out
    most_followed_df = Store(spark, reports_dir).read("most_followed_questions")
    assert collect_sorted_rows(most_followed_df, "id", "num_followers") == [(3, 4)]


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["save_users", "data"], "needs --out"),
        (["num_likes", "data", "-n", "3"], "does not take -n"),
        (["num_likes", "data", "--every", "1 minute"], "is not a stream"),
    ],
)
def test_rejects_missing_or_unsupported_job_options(arguments, complaint, capsys):
    with pytest.raises(SystemExit):
        main(arguments)
    assert complaint in capsys.readouterr().err
