"""The command line runs a named report and refuses unknown ones."""

from __future__ import annotations

from labelforge.__main__ import main


def test_report_writes_rows(spark, sf001, tmp_path):
    out = str(tmp_path / "out")
    assert main(["report", "word_count", "--root", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{sf001}/questions.parquet").count()


def test_unknown_report(sf001, tmp_path):
    assert main(["report", "no_such_report", "--root", sf001, "--out", str(tmp_path / "x")]) == 2
