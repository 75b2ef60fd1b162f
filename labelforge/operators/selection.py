"""Row rules behind the dataset jobs: filters, the rating and tag joins, and top-ranked answers.

Every rule is a declarative DataFrame expression, so Catalyst pushes the filters into the Parquet
scans and prunes unused columns. Comparisons use typed literals: a timestamp instant for the
cut-off and a double for the rating, so a stored 0.7000000000000001 passes ``>= 0.7``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from labelforge import settings
from labelforge.operators.skew import DEFAULT_ROWS_PER_TASK, salted_join


def live(df: DataFrame, flag: str = "is_deleted") -> DataFrame:
    """Rows whose deletion flag is exactly 0; a null flag is not live."""
    return df.where(F.col(flag) == F.lit(0))


def created_since(df: DataFrame, cutoff: datetime = settings.RECENT_CUTOFF, column: str = "created_at") -> DataFrame:
    """Rows created at or after ``cutoff`` (an aware datetime); null times drop out."""
    return df.where(F.col(column) >= F.lit(cutoff))


def live_recent_questions(questions: DataFrame, cutoff: datetime = settings.RECENT_CUTOFF) -> DataFrame:
    """Live questions created at or after the cut-off; repeated rows stay repeated."""
    return created_since(live(questions), cutoff).select("id", "created_at")


def ids_for_reason(reasons: DataFrame, reason: str) -> DataFrame:
    """Deletion-reason rows for one reason, matched byte for byte; repeated rows kept."""
    return reasons.where(F.col("reason") == F.lit(reason)).select("question_id")


def fetch_by_ids(questions: DataFrame, ids: DataFrame, id_column: str = "question_id") -> DataFrame:
    """Question rows for a list of ids; each id row times each matching question row gives a row.

    The join is left to the planner: an id list of checked small size is broadcast by Spark's own
    size estimate (or AQE's runtime statistics), a large one is shuffled.
    """
    return ids.select(F.col(id_column).alias("id")).join(questions, "id")


def approved_ids(premoderation: DataFrame, status: str = settings.APPROVED_STATUS) -> DataFrame:
    """Moderation rows whose status is exactly ``status``; repeated rows kept."""
    return premoderation.where(F.col("resolve_status") == F.lit(status)).select("question_id")


def rated_at_least(ratings: DataFrame, minimum: float = settings.MIN_RATING) -> DataFrame:
    """Single rating rows with value >= minimum, compared as doubles; nothing is averaged."""
    return ratings.where(F.col("value") >= F.lit(float(minimum)).cast("double"))


def rated_answers(answers: DataFrame, ratings: DataFrame, minimum: float = settings.MIN_RATING) -> DataFrame:
    """Live answers paired with their good ratings; the question id is the rating's."""
    live_answers = live(answers).select(F.col("id").alias("answer_id"))
    good = rated_at_least(ratings, minimum).select("answer_id", "question_id", "value")
    return good.join(live_answers, "answer_id").select("answer_id", "question_id", "value")


def rated_question_ids(answers: DataFrame, ratings: DataFrame, minimum: float = settings.MIN_RATING) -> DataFrame:
    """Distinct question ids holding a good rating of a live answer.

    Ratings are reduced to distinct (answer, question) pairs before the answer join, and the
    final distinct is combined map-side, so a question with millions of ratings costs one row
    per task before the shuffle.
    """
    pairs = rated_at_least(ratings, minimum).select("answer_id", "question_id").distinct()
    live_answers = live(answers).select(F.col("id").alias("answer_id"))
    return pairs.join(live_answers, "answer_id", "left_semi").select("question_id").distinct()


def stop_names(tags: DataFrame, stop_ids=settings.STOP_TAG_IDS) -> DataFrame:
    """Names carried by the stop tag ids. Tag ids are unique, so this has at most len(stop_ids) rows."""
    return (tags.where(F.col("id").isin([int(i) for i in stop_ids]))
            .where(F.col("normalized_tag").isNotNull())
            .select("normalized_tag").distinct())


def question_tag_names(question_tags: DataFrame, tags: DataFrame, stop_ids=settings.STOP_TAG_IDS,
                       rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Bridge rows resolved to tag names, without null names and stop names (stopped under every id).

    Tag use is strongly skewed, so the bridge side is salted on hot tag ids; when the tag table is
    small the planner still broadcasts it.
    """
    named = tags.where(F.col("normalized_tag").isNotNull()).select(F.col("id").alias("tag_id"), "normalized_tag")
    allowed = named.join(F.broadcast(stop_names(tags, stop_ids)), "normalized_tag", "left_anti")
    bridge = question_tags.select("question_id", "tag_id")
    return salted_join(bridge, allowed, ["tag_id"], "inner", rows_per_task).select(
        "question_id", "tag_id", "normalized_tag")


def tagged_question_ids(question_tags: DataFrame, tags: DataFrame, stop_ids=settings.STOP_TAG_IDS) -> DataFrame:
    """Distinct question ids with at least one allowed tag."""
    return question_tag_names(question_tags, tags, stop_ids).select("question_id").distinct()


def tag_lists(tag_names: DataFrame) -> DataFrame:
    """Each question's allowed tag names, sorted by code point, duplicates kept."""
    return (tag_names.groupBy("question_id")
            .agg(F.sort_array(F.collect_list("normalized_tag")).alias("tags"))
            .withColumn("n_tags", F.size("tags")))


def questions_with_tags(questions: DataFrame, question_tags: DataFrame, tags: DataFrame,
                        cutoff: datetime = settings.RECENT_CUTOFF, stop_ids=settings.STOP_TAG_IDS) -> DataFrame:
    """Live recent questions with their allowed tag list; untagged questions drop out."""
    lists = tag_lists(question_tag_names(question_tags, tags, stop_ids)).select(
        F.col("question_id").alias("id"), "tags")
    return live_recent_questions(questions, cutoff).join(lists, "id").select("id", "created_at", "tags")


def questions_with_good_answers(questions: DataFrame, answers: DataFrame, ratings: DataFrame,
                                cutoff: datetime = settings.RECENT_CUTOFF, minimum: float = settings.MIN_RATING,
                                rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Each live recent question paired with every good rating of a live answer filed under it.

    The rating side is salted on hot questions, so one question with a large share of all
    ratings is spread over several tasks.
    """
    recent = live_recent_questions(questions, cutoff).select(F.col("id").alias("question_id"))
    rated = rated_answers(answers, ratings, minimum)
    # Counted before the join to answers, which can only remove ratings: an upper bound without a second join.
    per_question = rated_at_least(ratings, minimum).groupBy("question_id").agg(F.count(F.lit(1)).alias("_rows"))
    return salted_join(rated, recent, ["question_id"], "inner", rows_per_task, key_counts=per_question).select(
        "question_id", "answer_id", "value")


def top_ranked(df: DataFrame, key: str = "question_id", by: str = "value", k: int = 3,
               rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Rows ranked ``k`` or better within ``key`` by ``by`` descending; ties share a rank.

    A row's rank is 1 plus the number of rows of its key with a strictly greater value. Rows are
    first counted per (key, value), a map-side combined aggregate, so the window only sees one
    row per distinct value even for a hot key. The kept (key, value) pairs are joined back with
    hot pairs salted.
    """
    rows = df.where(F.col(by).isNotNull())
    counts = rows.groupBy(key, by).agg(F.count(F.lit(1)).alias("_rows"))
    ordered = Window.partitionBy(key).orderBy(F.col(by).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = (counts.withColumn("rank", (F.coalesce(F.sum("_rows").over(ordered), F.lit(0)) + 1).cast("int"))
              .where(F.col("rank") <= k).drop("_rows"))
    return salted_join(rows, ranked, [key, by], "inner", rows_per_task, key_counts=counts)
