"""Vocabulary, sequences, pooled vectors and vector checks equal their SQL statements."""

from __future__ import annotations

import pytest

from labelforge import queries as q
from tests.oracle import assert_same

CASES = [
    (q.fit_vocabulary, q.FIT_VOCABULARY_SQL),
    (q.encode_sequences, q.ENCODE_SEQUENCES_SQL),
    (q.embedding_pool, q.EMBEDDING_POOL_SQL),
    (q.vector_table_check, q.VECTOR_TABLE_CHECK_SQL),
    (q.embedding_matrix, q.EMBEDDING_MATRIX_SQL),
    (q.reason_orphans, q.REASON_ORPHANS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_query_matches_sql(spark, request, tables, query, sql):
    root = request.getfixturevalue(tables)
    assert_same(query(spark, root), root, sql, digits=6)
