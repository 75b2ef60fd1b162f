"""Version differences and SQL over the warehouse tables, on hand-worked rows."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from labelforge import queries
from labelforge.operators.changes import dataset_diff
from labelforge.sources import warehouse as wh
from tests.oracle import duck

COLUMNS = "dataset string, question_id long, label string, decoded_title string, decoded_body string, build_number string"


def test_diff_counts_copies_both_ways(spark):
    same, empty, none = ("d", 1, "l", "t", "b"), ("d", 2, "l", "t", ""), ("d", 2, "l", "t", None)
    rows = [(*same, "1"), (*same, "2"), (*same, "2"), (*same, "2"), (*none, "1"), (*empty, "2"), ("e", 3, "l", "t", "b", "0")]
    table = spark.createDataFrame(rows, COLUMNS)
    assert set(map(tuple, dataset_diff(table, "1", "2").collect())) == {
        (*same, "added", 2), (*none, "removed", 1), (*empty, "added", 1)}
    assert set(map(tuple, dataset_diff(table, "2", "1").collect())) == {
        (*same, "removed", 2), (*none, "added", 1), (*empty, "removed", 1)}
    assert dataset_diff(table, "1", "1").count() == 0


def test_examples_by_year_ignore_copies_and_unknown_ids(spark, tmp_path):
    def at(*when):
        return datetime(*when, tzinfo=timezone.utc)

    tables = {
        "questions": ([(1, at(2018, 12, 31, 23, 59), 0), (1, at(2018, 12, 31, 23, 59), 0), (2, at(2019, 1, 1), 1),
                       (3, at(2019, 5, 1), None), (4, None, 0)], "id long, created_at timestamp, is_deleted int"),
        "deletion_reasons": ([(2, "contact-request"), (2, "contact-request"), (3, "Contact-Request"), (9, "contact-request")],
                             "question_id long, reason string"),
        "premoderation": ([(1, "Approved"), (1, "Rejected"), (2, "Approved"), (3, "Approved"), (4, "Approved ")],
                          "question_id long, resolve_status string"),
    }
    for name in wh.REQUIRED_COLUMNS:
        rows, schema = tables.get(name, ([], "id long"))
        spark.createDataFrame(rows, schema).write.parquet(wh.table_path(str(tmp_path), name))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    found = set(map(tuple, queries.warehouse_sql(spark, str(tmp_path)).collect()))
    spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == {(2018, 1, 0, 1), (2019, 2, 1, 0), (None, 1, 0, 0)}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_diff_accounts_for_every_row(spark, request, tables):
    root = request.getfixturevalue(tables)
    change = queries.dataset_diff(spark, root).selectExpr("sum(if(change = 'added', copies, -copies))").first()[0]
    count = f"SELECT count(*) FROM read_parquet('{root}/dataset_snapshots.parquet') WHERE build_number = "
    new, old = (duck(root).execute(f"{count}'{build}'").fetchone()[0] for build in ("1.61", "1.60"))
    assert change == new - old
