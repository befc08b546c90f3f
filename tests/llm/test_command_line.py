"""Tests for the corpus jobs CLI."""

import pytest

from reelhouse.llm.__main__ import main


def test_job_saves_result(spark, sample_data, tmp_path):
    main(["page_texts", "--data", sample_data, "--save", str(tmp_path / "texts")])
    assert spark.read.parquet(str(tmp_path / "texts")).columns == [
        "page_id",
        "url",
        "text",
        "n_chars",
    ]


def test_help_lists_jobs_but_not_helpers(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert "packed_pieces" in help_text and "materialize" not in help_text
