"""The export jobs: a rerun after a stop part-way through leaves snapshots and ledger as one clean run."""

from __future__ import annotations

import pytest

from labelforge.plans import exports
from labelforge.sources import ledger as lg

ALLOW = "question.contact-request, question.low quality (spam)"


class Stop(Exception):
    """Simulated stop of the job."""


def snapshot_rows(spark, target, results):
    return {r["path"]: sorted(map(tuple, spark.read.parquet(f"{target}/{r['path']}").collect()))
            for r in results if r["outcome"] == "published"}


def ledger_rows(spark, path):
    return sorted((r["dataset"], r["content"], r["count"], r["build_number"]) for r in lg.read_ledger(spark, path).collect())


@pytest.mark.parametrize("stop_on_append", [2, 3])
def test_positive_export_rerun_after_stop(spark, sf001, tmp_path, monkeypatch, stop_on_append):
    clean_target, clean_ledger = str(tmp_path / "clean"), str(tmp_path / "clean-ledger")
    clean = exports.positive_export(spark, sf001, clean_target, clean_ledger, ALLOW, "1.61").collect()
    assert len(clean) == 4 and {r["outcome"] for r in clean} == {"published"}

    target, ledger = str(tmp_path / "run"), str(tmp_path / "run-ledger")
    real_append, calls = lg.append_ledger, []

    def append(*args, **kwargs):
        calls.append(1)
        if len(calls) == stop_on_append:
            raise Stop()
        return real_append(*args, **kwargs)

    monkeypatch.setattr(lg, "append_ledger", append)
    with pytest.raises(Stop):
        exports.positive_export(spark, sf001, target, ledger, ALLOW, "1.61")
    monkeypatch.setattr(lg, "append_ledger", real_append)
    rerun = exports.positive_export(spark, sf001, target, ledger, ALLOW, "1.61").collect()

    assert sorted(map(tuple, rerun)) == sorted(map(tuple, clean))
    assert ledger_rows(spark, ledger) == ledger_rows(spark, clean_ledger)
    assert snapshot_rows(spark, target, rerun) == snapshot_rows(spark, clean_target, clean)


def test_writers_grow_with_the_data(spark, sf001, tmp_path):
    def files(size: str) -> int:
        conf = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": size,  # and joined in several tasks, as large tables are:
                "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
        before = {k: spark.conf.get(k) for k in conf}
        for k, v in conf.items():
            spark.conf.set(k, v)
        target = str(tmp_path / size)
        results = exports.positive_export(spark, sf001, target, f"{target}-ledger", build="1.61").collect()
        for k, v in before.items():
            spark.conf.set(k, v)
        return len(spark.read.parquet(f"{target}/{results[0]['path']}").inputFiles())

    assert files("64m") == 1 < files("1k")


def test_schema_check_stops_export(spark, tmp_path):
    root = str(tmp_path / "wh")
    spark.createDataFrame([(1, "x")], "question_id int, reason string").write.parquet(f"{root}/deletion_reasons.parquet")
    spark.createDataFrame([(1, "t")], "id bigint, title string").write.parquet(f"{root}/questions.parquet")
    with pytest.raises(ValueError, match="deletion_reasons.question_id"):
        exports.positive_export(spark, root, str(tmp_path / "t"), str(tmp_path / "l"), ALLOW)
