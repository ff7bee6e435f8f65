"""Tests for the corpus report CLI."""

import pytest

from spendlake.llm.cli import main
from spendlake.llm.corpus import read_documents
from tests.support import values


def test_report_is_written_in_full_or_printed(spark, data_dir, tmp_path, capsys):
    output_path = str(tmp_path / "findings")
    main(["secrets", data_dir, "--output", output_path], spark)
    assert values(spark.read.parquet(output_path), "doc_id") == values(
        read_documents(spark, data_dir), "doc_id"
    )
    main(["secrets", data_dir], spark)
    assert "weakest_bits" in capsys.readouterr().out


def test_rejects_unknown_report(data_dir):
    with pytest.raises(SystemExit, match="2"):
        main(["polish", data_dir])
