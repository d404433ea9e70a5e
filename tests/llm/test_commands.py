"""Tests for the corpus operator CLI."""

import pytest

from brookmill.llm import cli
from tests.support import assert_rows, create_df


@pytest.mark.parametrize(
    "command",
    [[], *([name] for name in cli.OPERATORS), *(["query", q] for q in cli.QUERIES)],
)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*command, "--help"])
    assert "usage: python -m brookmill.llm" in capsys.readouterr().out


def test_operator_uses_column_and_threshold_options(spark, tmp_path):
    texts = [(1, "a b c"), (2, "a b d"), (3, "e f g")]
    create_df(spark, texts, "number bigint, text string").write.parquet(
        str(tmp_path / "in")
    )
    path_args = [f"--documents={tmp_path}/in", f"--save-to={tmp_path}/out"]
    cli.main(
        [
            "similar-groups",
            *path_args,
            "--id-column=number",
            "--width=1",
            "--threshold=0.5",
        ]
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "out")), [(1, 3, 1), (2, 3, 1), (3, 3, 3)]
    )
