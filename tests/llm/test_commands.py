"""Test the training data CLI commands."""

import pytest

from martwright.cli import main
from martwright.llm.commands import COMMANDS
from martwright.llm.token_files import read_token_files


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_has_help(command):
    with pytest.raises(SystemExit) as exc_info:
        main([command.__name__, "--help"], COMMANDS)
    assert exc_info.value.code == 0


def test_cli_writes_token_files(spark, small_sample_dir, tmp_path):
    documents_path = f"{small_sample_dir}/documents.parquet"
    options = [
        "--documents",
        documents_path,
        "--folder",
        str(tmp_path),
        "--end-id",
        "0",
    ]
    assert main(["write_tokens", *options], COMMANDS) == 0
    assert (
        read_token_files(spark, str(tmp_path)).count()
        == spark.read.parquet(documents_path).count()
    )
