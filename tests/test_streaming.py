"""Streams equal their batch counterparts whatever the micro-batch split, and restarts neither lose
nor repeat rows. Inputs are small made-up warehouse tables written by the test."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timezone

from labelforge.plans import datasets as ds
from labelforge.streaming import jobs as st
from labelforge.streaming.sources import read_table_stream

T19 = datetime(2019, 6, 1, tzinfo=timezone.utc)
T18 = datetime(2018, 12, 31, 23, 59, 59, tzinfo=timezone.utc)

QUESTIONS = [(1, "t", "Kontakt bitte", "mail me <b>now</b>", T19, 1), (1, "t", "Kontakt bitte", "mail me <b>now</b>", T19, 1),
             (2, "t", "Frage zwei", "body two", T19, 0), (3, "t", "Alt", "old", T18, 0), (4, "t", "Vier", None, T19, 0),
             (5, "t", None, "five", T19, 0), (6, "t", "Sechs", "six", T19, None)]
Q_SCHEMA = "id bigint, stripped_title string, title string, body string, created_at timestamp, is_deleted int"


def write_tables(spark, root, reasons, ratings):
    spark.createDataFrame(QUESTIONS, Q_SCHEMA).write.parquet(f"{root}/questions.parquet")
    spark.createDataFrame([(10, 2, "a", 0, T19), (11, 3, "b", 0, T19), (12, 4, "c", 1, T19), (13, 5, "d", 0, T19),
                           (14, 6, "e", 0, T19)],
                          "id bigint, question_id bigint, body string, is_deleted int, created_at timestamp") \
        .write.parquet(f"{root}/answers.parquet")
    spark.createDataFrame([(1, "ok"), (2, "stop"), (3, None)], "id bigint, normalized_tag string") \
        .write.parquet(f"{root}/tags.parquet")
    spark.createDataFrame([(1, 2), (2, 3), (1, 5), (3, 4), (1, 6)], "tag_id bigint, question_id bigint") \
        .write.parquet(f"{root}/question_tags.parquet")
    write_parts(spark, f"{root}/deletion_reasons.parquet", reasons, "question_id bigint, reason string")
    write_parts(spark, f"{root}/answer_ratings.parquet", ratings,
                "question_id bigint, answer_id bigint, value double, user_id bigint")


def write_parts(spark, path, rows, schema, mode="overwrite"):
    """Write each chunk of rows as its own file, so a stream sees them as separate files."""
    for i, chunk in enumerate(rows):
        spark.createDataFrame(chunk, schema).coalesce(1).write.mode(mode if i == 0 else "append").parquet(path)


REASONS = [[(1, "contact-request"), (1, "contact-request")], [(2, "spam"), (9, "contact-request")],
           [(1, "Contact-Request"), (5, "contact-request")]]
RATINGS = [[(2, 10, 0.7000000000000001, 1), (2, 10, 0.9, 2)], [(3, 11, 1.0, 1), (4, 12, 1.0, None)],
           [(5, 13, 0.8, 3), (2, 10, 1.0, 4), (6, 14, 1.0, 5)]]


def batch_positives(spark, root):
    return ds.positive_dataset(spark.read.parquet(f"{root}/questions.parquet"),
                               spark.read.parquet(f"{root}/deletion_reasons.parquet"))


def rows_of(df):
    return Counter(map(tuple, df.collect()))


def test_positive_stream_matches_batch_across_batches_and_restart(spark, tmp_path):
    root = str(tmp_path / "wh")
    write_tables(spark, root, REASONS[:2], RATINGS)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    questions = spark.read.parquet(f"{root}/questions.parquet")
    st.positive_stream(read_table_stream(spark, root, "deletion_reasons", 1), questions, out, ck).awaitTermination()
    assert rows_of(spark.read.parquet(out)) == rows_of(batch_positives(spark, root))
    write_parts(spark, f"{root}/deletion_reasons.parquet", REASONS[2:], "question_id bigint, reason string", "append")
    st.positive_stream(read_table_stream(spark, root, "deletion_reasons", 1), questions, out, ck).awaitTermination()
    got = rows_of(spark.read.parquet(out))
    assert got == rows_of(batch_positives(spark, root))
    assert sum(got.values()) == 5  # id 1: 2 reason rows x 2 copies; id 5 once; nothing for 9


def batch_answered(spark, root):
    t = {n: spark.read.parquet(f"{root}/{n}.parquet") for n in ("questions", "answers", "answer_ratings",
                                                                "question_tags", "tags")}
    return ds.answered_negatives(t["questions"], t["answers"], t["answer_ratings"], t["question_tags"], t["tags"],
                                 stop_ids=(2,))


def test_answered_stream_merges_each_question_once(spark, tmp_path):
    root = str(tmp_path / "wh")
    write_tables(spark, root, REASONS, RATINGS[:2])
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    t = {n: spark.read.parquet(f"{root}/{n}.parquet") for n in ("questions", "answers", "question_tags", "tags")}

    def run():
        st.answered_negatives_stream(read_table_stream(spark, root, "answer_ratings", 1), t["questions"],
                                     t["answers"], t["question_tags"], t["tags"], out, ck,
                                     stop_ids=(2,)).awaitTermination()

    run()
    first = rows_of(st.read_dataset(spark, out))
    assert [k[0] for k in first] == [2]
    write_parts(spark, f"{root}/answer_ratings.parquet", RATINGS[2:],
                "question_id bigint, answer_id bigint, value double, user_id bigint", "append")
    run()
    run()  # nothing new: no change
    got = rows_of(st.read_dataset(spark, out))
    assert got == rows_of(batch_answered(spark, root))
    assert sorted(k[0] for k in got) == [2, 5] and set(got.values()) == {1}


def test_score_stream_scores_each_live_question_once(spark, tmp_path):
    from labelforge.plans import training as tr
    from labelforge.sources.bundle import EncodingSettings

    # Made-up training texts: a marker word in the positives.
    examples = spark.createDataFrame(
        [(i, ("kontakt mail " if i % 3 == 0 else "") + f"frage nummer {i % 7} text", 1 if i % 3 == 0 else 0)
         for i in range(1, 121)], "id long, question_text string, target int")
    out = str(tmp_path / "model")
    tr.train_and_evaluate(spark, examples, out,
                          encoding=EncodingSettings(features="id_counts", model="logistic", max_features=50))
    root = str(tmp_path / "wh")
    schema = "id bigint, stripped_title string, title string, body string, created_at timestamp, is_deleted int"
    batches = [[(1, "a", "Kontakt", "mail mich", T19, 0), (2, "b", "Frage", "text", T19, 0)],
               [(3, "c", "Alt", None, T18, 1), (2, "b", "Frage", "text", T19, 0)],
               [(4, "d", None, "kontakt", T19, 0), (5, "e", "Frage", "mail", T19, None)]]
    write_parts(spark, f"{root}/questions.parquet", batches[:2], schema)
    stream_out, ck = str(tmp_path / "scores"), str(tmp_path / "ck")

    def run():
        st.score_stream(spark, read_table_stream(spark, root, "questions", 1), f"{out}/bundle", stream_out,
                        ck).awaitTermination()

    run()
    write_parts(spark, f"{root}/questions.parquet", batches[2:], schema, "append")
    run()
    got = {r["id"]: r["score"] for r in st.read_scores(spark, stream_out).collect()}
    want = {r["id"]: r["score"] for r in
            tr.batch_score(spark, spark.read.parquet(f"{root}/questions.parquet"), f"{out}/bundle").collect()}
    assert sorted(got) == [1, 2, 4] and got == want
    assert st.read_scores(spark, stream_out).count() == 3
