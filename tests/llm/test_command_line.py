"""Tests for the corpus query command-line interface."""

import pytest

from reliefledger.llm import __main__ as command_line
from tests.llm.corpus import read_rows


def test_writes_query_result_to_output_directory(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(
        ["archived_pages", "--data", data_dir, "--output", str(tmp_path / "records")]
    )
    assert spark.read.parquet(str(tmp_path / "records")).count() == len(
        read_rows(data_dir, "pages")
    )


def test_help_lists_every_query_with_description(capsys):
    with pytest.raises(SystemExit):
        command_line.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(f"\n{query.__name__}: " in help_text for query in command_line.QUERIES)
