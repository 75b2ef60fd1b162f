"""Size gate cases, guarded publish outcomes and recovery after a stop at every step of a publish."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import pytest

from labelforge.sources import fs
from labelforge.sources import ledger as lg
from labelforge.sources import snapshots as snap

SCHEMA = "question_id bigint, label string, decoded_title string, decoded_body string"


def rows(spark, n, tag="x"):
    return spark.createDataFrame([(i, "__label__x", f"{tag} {i}", "") for i in range(n)], SCHEMA)


def ledger_with(spark, path, history):
    """A ledger holding (count, minutes ago) rows for dataset ``d``."""
    now = datetime.now(timezone.utc)
    data = [("d", "question", c, "deletion-reason", True, "1.60", now - timedelta(minutes=m)) for c, m in history]
    spark.createDataFrame(data, lg.LEDGER_SCHEMA).write.mode("overwrite").parquet(path)


@pytest.mark.parametrize("history,written,expected,outcome", [
    ([], 0, 0, "published"),
    ([], 2, 3, "published"),
    ([(5, 10)], 5, 5, "published"),
    ([(5, 10)], 4, 9, "shrunk"),
    ([(5, 10)], 10, 9, "too_large"),
    ([(9, 20), (5, 10)], 6, 6, "published"),
])
def test_gate_cases(spark, tmp_path, history, written, expected, outcome):
    ledger = str(tmp_path / "ledger")
    if history:
        ledger_with(spark, ledger, history)
    target = str(tmp_path / "snap")
    result = snap.publish(spark, rows(spark, written), target, "d", expected, ledger)
    assert result.outcome == outcome
    assert result.previous == (history[-1][0] if history else 0)
    n_ledger = lg.read_ledger(spark, ledger).count() if fs.exists(spark, ledger) else 0
    if outcome == "published":
        assert result.published_rows == written
        assert n_ledger == len(history) + 1
    else:
        assert result.published_rows is None and not os.path.exists(target)
        assert n_ledger == len(history)
    assert not [p for p in os.listdir(tmp_path) if ".staging-" in p or ".backup-" in p or ".intent-" in p]


def test_failed_gate_keeps_old_version(spark, tmp_path):
    ledger, target = str(tmp_path / "ledger"), str(tmp_path / "snap")
    assert snap.publish(spark, rows(spark, 5, "old"), target, "d", 5, ledger).outcome == "published"
    result = snap.publish(spark, rows(spark, 3, "new"), target, "d", 3, ledger)
    assert result.outcome == "shrunk" and result.published_rows == 5
    assert {r["decoded_title"].split()[0] for r in spark.read.parquet(target).collect()} == {"old"}
    assert lg.read_ledger(spark, ledger).count() == 1


class Stop(Exception):
    """Simulated stop of the job part-way through a publish."""


def _stop_at(monkeypatch, step):
    real_rename, real_append, real_remove = fs.rename, lg.append_ledger, fs.remove_own

    if step == "move_old_aside":
        def rename(spark, src, dst):
            if ".backup-" in dst:
                raise Stop()
            return real_rename(spark, src, dst)
        monkeypatch.setattr(fs, "rename", rename)
    elif step == "move_new_in":
        def rename(spark, src, dst):
            if ".staging-" in src:
                raise Stop()
            return real_rename(spark, src, dst)
        monkeypatch.setattr(fs, "rename", rename)
    elif step == "ledger":
        def append(*a, **k):
            raise Stop()
        monkeypatch.setattr(lg, "append_ledger", append)
    elif step == "cleanup":
        def remove(spark, path):
            if ".backup-" in path:
                raise Stop()
            return real_remove(spark, path)
        monkeypatch.setattr(fs, "remove_own", remove)
    return lambda: (monkeypatch.setattr(fs, "rename", real_rename),
                    monkeypatch.setattr(lg, "append_ledger", real_append),
                    monkeypatch.setattr(fs, "remove_own", real_remove))


@pytest.mark.parametrize("step", ["move_old_aside", "move_new_in", "ledger", "cleanup"])
def test_rerun_after_stop_equals_one_clean_run(spark, tmp_path, monkeypatch, step):
    ledger, target = str(tmp_path / "ledger"), str(tmp_path / "snap")
    snap.publish(spark, rows(spark, 4, "old"), target, "d", 4, ledger)
    restore = _stop_at(monkeypatch, step)
    with pytest.raises(Stop):
        snap.publish(spark, rows(spark, 6, "new"), target, "d", 6, ledger)
    restore()
    result = snap.publish(spark, rows(spark, 6, "new"), target, "d", 6, ledger)
    assert result.outcome == "published" and result.published_rows == 6 and result.previous == 4
    got = spark.read.parquet(target).collect()
    assert len(got) == 6 and {r["decoded_title"].split()[0] for r in got} == {"new"}
    counts = sorted(r["count"] for r in lg.read_ledger(spark, ledger).collect())
    assert counts == [4, 6]
    # The stopped run's intent is kept and marked resolved; nothing else of it is deleted.
    assert sorted(os.listdir(tmp_path)) == ["ledger", "snap"]  # only real versions where readers look
    hidden = tmp_path.parent / ".publishing" / tmp_path.name
    names = [p for p in os.listdir(hidden) if not p.endswith(".crc")]  # checksums of the local file system
    intents = [p.split(".intent-")[1] for p in names if ".intent-" in p]
    resolved = [p.split(".resolved-")[1] for p in names if ".resolved-" in p]
    assert len(intents) == 1 and intents == resolved
    again = snap.publish(spark, rows(spark, 6, "new"), target, "d", 6, ledger)
    assert again.outcome == "published"
    assert sorted(p for p in os.listdir(hidden) if not p.endswith(".crc")) == sorted(names)


def titles(spark, path):
    return {r["decoded_title"].split()[0] for r in spark.read.parquet(path).collect()}


def test_other_rows_of_equal_number_replace_those_of_a_stopped_run(spark, tmp_path, monkeypatch):
    ledger, target = str(tmp_path / "ledger"), str(tmp_path / "snap")
    snap.publish(spark, rows(spark, 6, "first"), target, "d", 6, ledger)
    restore = _stop_at(monkeypatch, "cleanup")
    with pytest.raises(Stop):
        snap.publish(spark, rows(spark, 6, "second"), target, "d", 6, ledger)
    restore()
    assert snap.publish(spark, rows(spark, 6, "third"), target, "d", 6, ledger).outcome == "published"
    assert titles(spark, target) == {"third"}


def test_resumed_run_publishes_other_rows_of_equal_number(spark, tmp_path):
    ledger, target = str(tmp_path / "ledger"), str(tmp_path / "snap")
    snap.publish(spark, rows(spark, 6, "first"), target, "d", 6, ledger)
    snap.publish(spark, rows(spark, 6, "first"), target, "d", 6, ledger, resuming=True)
    assert lg.read_ledger(spark, ledger).count() == 1
    snap.publish(spark, rows(spark, 6, "second"), target, "d", 6, ledger, resuming=True)
    assert titles(spark, target) == {"second"} and lg.read_ledger(spark, ledger).count() == 2


def test_ledger_latest_and_shrinks(spark):
    t = datetime(2020, 1, 1, tzinfo=timezone.utc)
    data = [("a", "question", 5, "s", True, "1.2", t), ("a", "question", 7, "s", True, "1.10", t),
            ("a", "question", 3, "s", True, "1-SNAPSHOT", t + timedelta(seconds=1)),
            ("a", "question", 9, "s", True, "1.3", None), ("b", "question", 1, "s", False, "1.1", t)]
    ledger = spark.createDataFrame(data, lg.LEDGER_SCHEMA)
    latest = {r["dataset"]: (r["count"], r["build_number"]) for r in lg.latest_counts(ledger).collect()}
    assert latest == {"a": (3, "1-SNAPSHOT"), "b": (1, "1.1")}
    got = [(r["build_number"], r["count"], r["prev_count"]) for r in lg.shrinks(ledger).collect()]
    assert got == [("1-SNAPSHOT", 3, 7)]
