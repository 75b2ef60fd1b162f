"""Ledger, gate, snapshot and CSV reports equal their SQL statements."""

from __future__ import annotations

import pytest

from labelforge import queries as q
from tests.oracle import assert_same

CASES = [
    (q.ledger_latest, q.LEDGER_LATEST_SQL),
    (q.ledger_shrinks, q.LEDGER_SHRINKS_SQL),
    (q.size_gate, q.SIZE_GATE_SQL),
    (q.snapshot_write, q.SNAPSHOT_WRITE_SQL),
    (q.training_csv_roundtrip, q.TRAINING_CSV_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_query_matches_sql(spark, request, tables, query, sql):
    root = request.getfixturevalue(tables)
    assert_same(query(spark, root), root, sql)
