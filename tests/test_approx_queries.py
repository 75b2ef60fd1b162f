"""Approximate reports stay within their stated error of the exact answers; sequences have fixed length."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from labelforge import queries as q
from tests.oracle import duck


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_reason_questions_approx_within_five_percent(spark, request, tables):
    root = request.getfixturevalue(tables)
    exact = dict(duck(root).execute(
        "SELECT reason, count(DISTINCT question_id) FROM deletion_reasons WHERE reason IS NOT NULL GROUP BY reason"
    ).fetchall())
    got = {r["reason"]: r for r in q.reason_questions_approx(spark, root).collect()}
    assert got.keys() == exact.keys()
    for reason, n in exact.items():
        assert abs(got[reason]["approx_questions"] - n) <= 0.05 * n


def test_sequences_have_fixed_length(spark, sf001):
    seqs = q.encode_sequences(spark, sf001).collect()
    assert seqs and all(len(r["seq"]) == 50 for r in seqs)
    assert all(all(x > 0 for x in r["seq"][r["seq"].count(0):]) for r in seqs)


def test_warehouse_schema_check_all_ok(spark, sf001):
    rows = q.warehouse_schema_check(spark, sf001).collect()
    assert len(rows) == 21 and all(r["ok"] for r in rows)
    assert pq.ParquetFile(f"{sf001}/questions.parquet").schema_arrow.field("created_at").type.tz == "UTC"
