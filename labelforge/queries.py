"""Named reports over a warehouse root: one ``(spark, root) -> DataFrame`` function each.

Each function reads the tables it needs from ``root`` (``<root>/<table>.parquet``) and applies the
library's operators with the jobs' default parameters. Where a result can be stated in SQL, a
``*_SQL`` constant beside the function states it over views named after the tables; the tests run
it in DuckDB and compare.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelforge import settings
from labelforge.functions.text import clean_text, word_count as word_count_expr
from labelforge.operators import bootstrap as boot
from labelforge.operators import calibration as cal
from labelforge.operators import catalog as cat
from labelforge.operators import changes, counts, drift, quality
from labelforge.operators import selection as sel
from labelforge.operators import features as fe
from labelforge.operators import word_vectors as wv
from labelforge.operators import sampling as smp
from labelforge.plans import cross_validation as cv
from labelforge.plans import datasets as ds
from labelforge.plans import labels as lb
from labelforge.plans import release as rel
from labelforge.plans import training as tr
from labelforge.session import materialize, work_dir
from labelforge.sources import ledger as lg
from labelforge.sources import snapshots as snap
from labelforge.sources import training_csv as csv
from labelforge.sources import warehouse as wh
from labelforge.sources.bundle import VECTOR_FEATURES, EncodingSettings, load_bundle, save_bundle
from labelforge.streaming import jobs as st
from labelforge.streaming import sources as stream_source
from labelforge.streaming import withdrawals as wd

# --------------------------------------------------------------------------------------------
# SQL building blocks (DuckDB dialect)

WHITE_SPACE_SQL = r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"


def clean_sql(x: str) -> str:
    """SQL for the text cleaning rules applied to expression ``x``."""
    s = f"coalesce({x}, '')"
    s = f"regexp_replace({s}, '<[^>]*>', ' ', 'g')"
    s = f"regexp_replace({s}, 'https?://[^{WHITE_SPACE_SQL}]*', ' ', 'g')"
    s = f"regexp_replace(lower({s}), '[^\\p{{L}}\\p{{N}}]+', ' ', 'g')"
    return f"trim({s})"


def word_count_sql(x: str) -> str:
    return f"CAST(len(regexp_extract_all({x}, '[^{WHITE_SPACE_SQL}]+')) AS BIGINT)"


CUTOFF_SQL = "TIMESTAMPTZ '2019-01-01 00:00:00+00'"
STOP_SQL = "(SELECT normalized_tag FROM tags WHERE id IN (100, 107, 114) AND normalized_tag IS NOT NULL)"
LIVE_RECENT_SQL = f"(SELECT id, created_at FROM questions WHERE is_deleted = 0 AND created_at >= {CUTOFF_SQL})"
RATED_ANSWERS_SQL = """(SELECT r.answer_id, r.question_id, r.value FROM answer_ratings r
  JOIN answers a ON a.id = r.answer_id WHERE a.is_deleted = 0 AND r.value >= 0.7)"""
TAG_NAMES_SQL = f"""(SELECT qt.question_id, qt.tag_id, t.normalized_tag FROM question_tags qt
  JOIN tags t ON t.id = qt.tag_id
  WHERE t.normalized_tag IS NOT NULL AND t.normalized_tag NOT IN {STOP_SQL})"""

POSITIVE_DATASET_SQL = f"""
SELECT q.id AS question_id, '__label__contact-request' AS label,
       {clean_sql('q.title')} AS decoded_title, {clean_sql('q.body')} AS decoded_body
FROM deletion_reasons r JOIN questions q ON q.id = r.question_id
WHERE r.reason = 'contact-request'"""

POSITIVE_DATASETS_ALL_SQL = f"""
SELECT q.id AS question_id, '__label__' || r.reason AS label,
       {clean_sql('q.title')} AS decoded_title, {clean_sql('q.body')} AS decoded_body
FROM deletion_reasons r JOIN questions q ON q.id = r.question_id
WHERE r.reason IS NOT NULL"""

APPROVED_NEGATIVES_SQL = f"""
SELECT q.id AS question_id, '__label__legit' AS label,
       {clean_sql('q.title')} AS decoded_title, {clean_sql('q.body')} AS decoded_body
FROM premoderation p JOIN questions q ON q.id = p.question_id
WHERE p.resolve_status = 'Approved' AND q.is_deleted = 0"""

ANSWERED_NEGATIVES_SQL = f"""
SELECT DISTINCT q.id AS question_id, '__label__legit' AS label,
       {clean_sql('q.title')} AS decoded_title, {clean_sql('q.body')} AS decoded_body
FROM questions q
WHERE q.is_deleted = 0 AND q.created_at >= {CUTOFF_SQL}
  AND q.id IN (SELECT question_id FROM {RATED_ANSWERS_SQL})
  AND q.id IN (SELECT question_id FROM {TAG_NAMES_SQL})"""

NEGATIVE_DATASET_SQL = f"""
SELECT DISTINCT * FROM ({APPROVED_NEGATIVES_SQL}
UNION ALL {ANSWERED_NEGATIVES_SQL})"""

TRAINING_TABLE_SQL = f"""
WITH pos AS ({POSITIVE_DATASET_SQL}), neg AS ({NEGATIVE_DATASET_SQL}),
both_sides AS (SELECT question_id, decoded_title, decoded_body, 1 AS target FROM pos
               UNION ALL SELECT question_id, decoded_title, decoded_body, 0 FROM neg)
SELECT question_id AS id, any_value(decoded_title || ' ' || decoded_body) AS question_text,
       CAST(max(target) AS INTEGER) AS target
FROM both_sides GROUP BY question_id"""

LABEL_CONFLICTS_SQL = f"""
WITH pos AS (SELECT question_id, count(*) AS positive_rows FROM ({POSITIVE_DATASET_SQL}) GROUP BY 1),
neg AS (SELECT question_id, count(*) AS negative_rows FROM ({APPROVED_NEGATIVES_SQL}
        UNION ALL {ANSWERED_NEGATIVES_SQL}) GROUP BY 1)
SELECT question_id, positive_rows, negative_rows FROM pos JOIN neg USING (question_id)"""

CLEANED_QUESTIONS_SQL = f"""
SELECT id, {clean_sql('title')} AS decoded_title, {clean_sql('body')} AS decoded_body FROM questions"""

WORD_COUNT_SQL = f"SELECT id, {word_count_sql('body')} AS n_words FROM questions"

LIVE_RECENT_QUESTIONS_SQL = f"SELECT * FROM {LIVE_RECENT_SQL}"

RATED_ANSWERS_QUERY_SQL = f"SELECT * FROM {RATED_ANSWERS_SQL}"

QUESTIONS_WITH_GOOD_ANSWERS_SQL = f"""
SELECT ra.question_id, ra.answer_id, ra.value
FROM {LIVE_RECENT_SQL} q JOIN {RATED_ANSWERS_SQL} ra ON ra.question_id = q.id"""

TOP_ANSWERS_SQL = f"""
SELECT question_id, answer_id, value, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY question_id ORDER BY value DESC) AS rnk
  FROM ({QUESTIONS_WITH_GOOD_ANSWERS_SQL})) WHERE rnk <= 3"""

QUESTION_TAG_NAMES_SQL = f"SELECT * FROM {TAG_NAMES_SQL}"

QUESTION_TAG_LISTS_SQL = f"""
SELECT question_id, list_sort(list(normalized_tag)) AS tags,
       CAST(count(*) AS INTEGER) AS n_tags
FROM {TAG_NAMES_SQL} GROUP BY question_id"""

QUESTIONS_WITH_TAGS_SQL = f"""
SELECT q.id, q.created_at, l.tags FROM {LIVE_RECENT_SQL} q
JOIN (SELECT question_id, list_sort(list(normalized_tag)) AS tags
      FROM {TAG_NAMES_SQL} GROUP BY question_id) l ON l.question_id = q.id"""

DATASET_CATALOG_SQL = """
SELECT 'question' AS content, dataset, slug, 'qc-deletionreason-' || slug || '-ds/1.61' AS path,
       count(*) OVER (PARTITION BY slug) > 1 AS slug_clash
FROM (SELECT dataset, regexp_replace(dataset, '[\\t\\n\\x{0B}\\f\\r \\-()]', '', 'g') AS slug
      FROM (SELECT DISTINCT reason AS dataset FROM deletion_reasons WHERE reason IS NOT NULL))"""

SELECT_DATASETS_SQL = """
WITH entries(entry) AS (VALUES ('question.contact-request'), ('question.low quality (spam)'),
  ('question.copyright'), ('question.no-such-reason'), ('answer.spam')),
catalog AS (SELECT DISTINCT reason AS dataset FROM deletion_reasons WHERE reason IS NOT NULL)
SELECT e.entry, c.dataset FROM entries e LEFT JOIN catalog c ON 'question.' || lower(c.dataset) = e.entry"""

ROW_COUNTS_SQL = """
WITH copies AS (SELECT id, count(*) AS copies FROM questions GROUP BY id)
SELECT r.reason, count(*) AS reason_rows, count(DISTINCT r.question_id) AS distinct_questions,
       count(DISTINCT CASE WHEN c.id IS NOT NULL THEN r.question_id END) AS found_questions,
       CAST(CASE WHEN r.reason IS NULL THEN 0 ELSE coalesce(sum(c.copies), 0) END AS BIGINT) AS joined_rows
FROM deletion_reasons r LEFT JOIN copies c ON c.id = r.question_id GROUP BY r.reason"""

REASON_ORPHANS_SQL = """
SELECT question_id, reason, count(*) AS rows FROM deletion_reasons
WHERE question_id NOT IN (SELECT id FROM questions) GROUP BY question_id, reason"""

CLASS_BALANCE_SQL = f"""
SELECT count(*) FILTER (WHERE target = 1) AS positives, count(*) FILTER (WHERE target = 0) AS negatives,
       CASE WHEN count(*) FILTER (WHERE target = 1) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE target = 0) / count(*) FILTER (WHERE target = 1) END AS neg_per_pos,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE target = 1) / count(*) END AS pos_fraction
FROM ({TRAINING_TABLE_SQL})"""

LENGTH_PROFILE_SQL = f"""
SELECT count(n) AS n, avg(n) AS mean, stddev_samp(n) AS std, min(n) AS min,
       quantile_cont(n, 0.25) AS q25, quantile_cont(n, 0.5) AS q50, quantile_cont(n, 0.75) AS q75, max(n) AS max
FROM (SELECT {word_count_sql('question_text')} AS n FROM ({TRAINING_TABLE_SQL}))"""

PREVIEW_SQL = f"SELECT * FROM ({TRAINING_TABLE_SQL}) ORDER BY id LIMIT 5"


TOKEN_SEPARATORS_SQL = "'!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~' || chr(9) || chr(10)"


def tokens_sql(x: str) -> str:
    """SQL for the token list of text ``x`` (null counts as ``_na_``)."""
    translated = f"translate(lower(coalesce({x}, '_na_')), {TOKEN_SEPARATORS_SQL}, repeat(' ', 34))"
    return f"list_filter(string_split({translated}, ' '), lambda t: t <> '')"


FIT_VOCABULARY_SQL = f"""
SELECT token, CAST(row_number() OVER (ORDER BY freq DESC, token) AS INTEGER) AS token_id, freq FROM (
  SELECT token, count(*) AS freq FROM (
    SELECT unnest({tokens_sql('question_text')}) AS token FROM ({TRAINING_TABLE_SQL})) GROUP BY token)
QUALIFY token_id <= 9999"""

ENCODE_SEQUENCES_SQL = f"""
WITH tk AS (SELECT id, target, {tokens_sql('question_text')} AS toks FROM ({TRAINING_TABLE_SQL})),
v AS ({FIT_VOCABULARY_SQL}),
e AS (SELECT id, unnest(toks) AS token, unnest(range(1, len(toks) + 1)) AS pos FROM tk),
k AS (SELECT e.id, list(v.token_id ORDER BY e.pos) AS ids FROM e JOIN v ON v.token = e.token GROUP BY e.id),
c AS (SELECT tk.id, tk.target, list_slice(coalesce(k.ids, []::INTEGER[]), 1, 50) AS kept
      FROM tk LEFT JOIN k ON k.id = tk.id)
SELECT id, target, list_concat(list_transform(range(50 - len(kept)), lambda x: 0), kept) AS seq FROM c"""

EMBEDDING_POOL_SQL = f"""
WITH enc AS ({ENCODE_SEQUENCES_SQL}), v AS ({FIT_VOCABULARY_SQL}),
m AS (SELECT v.token_id, w.vector FROM v JOIN word_vectors w ON w.token = v.token
      WHERE w.vector IS NOT NULL AND len(w.vector) = 300),
p AS (SELECT id, unnest(seq) AS token_id FROM enc),
u AS (SELECT p.id, m.vector FROM p JOIN m USING (token_id)),
n AS (SELECT id, count(*) AS n_used FROM u GROUP BY id),
d AS (SELECT u.id, r.i, sum(CAST(u.vector[r.i] AS DOUBLE)) AS s FROM u, range(1, 301) r(i) GROUP BY u.id, r.i),
f AS (SELECT d.id, list(d.s / n.n_used ORDER BY d.i) AS features FROM d JOIN n USING (id) GROUP BY d.id)
SELECT enc.id, enc.target, CAST(coalesce(n.n_used, 0) AS INTEGER) AS n_used,
       coalesce(f.features, list_transform(range(300), lambda x: 0.0::DOUBLE)) AS features
FROM enc LEFT JOIN n USING (id) LEFT JOIN f USING (id)"""

VECTOR_TABLE_CHECK_SQL = """
SELECT token, CAST(len(vector) AS INTEGER) AS dim,
       CASE WHEN vector IS NULL THEN 'missing' ELSE 'wrong_dimension' END AS problem
FROM word_vectors WHERE vector IS NULL OR len(vector) <> 300"""

EMBEDDING_MATRIX_SQL = f"""
WITH v AS ({FIT_VOCABULARY_SQL}),
w AS (SELECT token, vector FROM word_vectors WHERE vector IS NOT NULL AND len(vector) = 300)
SELECT v.token_id, v.token, w.vector IS NOT NULL AS found,
       coalesce(w.vector, list_transform(range(300), lambda x: 0.0::FLOAT)) AS vector
FROM v LEFT JOIN w USING (token)
UNION ALL SELECT 0, NULL, false, list_transform(range(300), lambda x: 0.0::FLOAT)"""

BUILD_RANK_SQL = ("CASE WHEN build_number = '1-SNAPSHOT' THEN -1 WHEN regexp_full_match(build_number, '1\\.[0-9]+') "
                  "THEN CAST(substr(build_number, 3) AS BIGINT) END")

LEDGER_LATEST_SQL = f"""
SELECT dataset, content, service, count, build_number, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset, content, service
                               ORDER BY created_at DESC, {BUILD_RANK_SQL} DESC NULLS LAST, count DESC) AS rn
  FROM export_ledger WHERE created_at IS NOT NULL) WHERE rn = 1"""

LEDGER_SHRINKS_SQL = f"""
SELECT dataset, content, service, build_number, created_at, count, prev_count FROM (
  SELECT *, lag(count) OVER (PARTITION BY dataset, content, service
                             ORDER BY created_at, {BUILD_RANK_SQL} NULLS FIRST, count) AS prev_count
  FROM export_ledger WHERE created_at IS NOT NULL) WHERE count < prev_count"""

SIZE_GATE_SQL = f"""
WITH c AS (SELECT r.reason AS dataset, count(*) AS expected, CAST(coalesce(sum(q.copies), 0) AS BIGINT) AS written
           FROM deletion_reasons r LEFT JOIN (SELECT id, count(*) AS copies FROM questions GROUP BY id) q
             ON q.id = r.question_id
           WHERE r.reason IS NOT NULL GROUP BY r.reason),
l AS (SELECT dataset, count FROM ({LEDGER_LATEST_SQL}) WHERE content = 'question' AND service = 'deletion-reason')
SELECT c.dataset, c.written, c.expected, coalesce(l.count, 0) AS previous,
       coalesce(l.count, 0) <= c.written AND c.written <= c.expected AS passed,
       CASE WHEN c.written > c.expected THEN 'too_large' WHEN c.written < coalesce(l.count, 0) THEN 'shrunk'
            ELSE 'published' END AS outcome
FROM c LEFT JOIN l ON l.dataset = c.dataset"""

SNAPSHOT_WRITE_SQL = NEGATIVE_DATASET_SQL

TRAINING_CSV_ROUNDTRIP_SQL = TRAINING_TABLE_SQL

POSITIVE_STREAM_EXPORT_SQL = POSITIVE_DATASET_SQL

ANSWERED_NEGATIVES_STREAM_SQL = ANSWERED_NEGATIVES_SQL

# Questions with the state that the newest of their logged changes left them in.
CURRENT_QUESTIONS_SQL = """(SELECT q.id, q.title, q.body, q.created_at,
  CASE WHEN c.question_id IS NULL THEN q.is_deleted ELSE c.is_deleted END AS is_deleted
  FROM questions q LEFT JOIN (SELECT question_id, is_deleted FROM question_changes
    QUALIFY row_number() OVER (PARTITION BY question_id ORDER BY change_id DESC) = 1) c ON c.question_id = q.id)"""
NEGATIVES_WITH_WITHDRAWALS_SQL = NEGATIVE_DATASET_SQL.replace("questions q", f"{CURRENT_QUESTIONS_SQL} q")


REASON_SPELLINGS_SQL = """
SELECT normalized, reason AS spelling, rows, questions, CAST(spellings AS INTEGER) AS spellings FROM (
  SELECT *, count(*) OVER (PARTITION BY normalized) AS spellings FROM (
    SELECT reason, lower(trim(reason)) AS normalized, count(*) AS rows, count(DISTINCT question_id) AS questions
    FROM deletion_reasons WHERE reason IS NOT NULL GROUP BY reason)) WHERE spellings > 1"""

MODERATION_CONFLICTS_SQL = """
SELECT question_id,
       count(*) FILTER (WHERE resolve_status = 'Approved') AS approved_rows,
       count(*) FILTER (WHERE resolve_status IS NOT NULL AND lower(trim(resolve_status)) <> 'approved') AS other_rows,
       list_sort(list(DISTINCT resolve_status) FILTER (WHERE resolve_status IS NOT NULL
                                                        AND lower(trim(resolve_status)) <> 'approved'))
         AS other_statuses
FROM premoderation GROUP BY question_id
HAVING approved_rows > 0 AND other_rows > 0"""

ANSWERS_BEFORE_QUESTION_SQL = """
SELECT a.id AS answer_id, a.question_id, a.created_at AS answer_created_at, q.question_created_at,
       (epoch_us(q.question_created_at) - epoch_us(a.created_at)) / 1000000.0 AS lag_seconds
FROM answers a JOIN (SELECT id, min(created_at) AS question_created_at FROM questions
                     WHERE created_at IS NOT NULL GROUP BY id) q ON q.id = a.question_id
WHERE a.created_at < q.question_created_at"""


TAG_LABEL_RATES_SQL = f"""
WITH t AS ({TRAINING_TABLE_SQL}), p AS (SELECT DISTINCT question_id, normalized_tag FROM {TAG_NAMES_SQL})
SELECT p.normalized_tag, count(*) AS questions, CAST(sum(t.target) AS BIGINT) AS positives,
       sum(t.target) / count(*) AS positive_rate
FROM p JOIN t ON t.id = p.question_id GROUP BY p.normalized_tag"""


# --------------------------------------------------------------------------------------------
# Table access


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [wh.read_table(spark, root, n) for n in names]


def _training_inputs(spark: SparkSession, root: str) -> list[DataFrame]:
    return _tables(spark, root, "questions", "deletion_reasons", "premoderation", "answers", "answer_ratings",
                   "question_tags", "tags")


def training_rows(spark: SparkSession, root: str) -> DataFrame:
    """The training table over the warehouse at ``root`` with the default rules."""
    return ds.training_table(*_training_inputs(spark, root))


def reused_training_rows(spark: SparkSession, root: str) -> DataFrame:
    """The training table written once under the checkpoint directory, for reports that read it
    several times (sampling passes, vocabulary then encoding), so its joins run once."""
    return materialize(training_rows(spark, root), "training-table")


# --------------------------------------------------------------------------------------------
# Datasets


def dataset_catalog(spark: SparkSession, root: str) -> DataFrame:
    return cat.dataset_catalog(wh.read_table(spark, root, "deletion_reasons"))


# The allow-list the selection report resolves: mixed case, stray spaces, an unknown name and another content.
ALLOW_LIST = "question.contact-request, question.LOW QUALITY (SPAM) ,question.copyright,question.no-such-reason,answer.spam"


def select_datasets(spark: SparkSession, root: str) -> DataFrame:
    catalog = cat.dataset_catalog(wh.read_table(spark, root, "deletion_reasons"))
    return cat.select_datasets(spark, catalog, ALLOW_LIST)


def positive_dataset(spark: SparkSession, root: str) -> DataFrame:
    questions, reasons = _tables(spark, root, "questions", "deletion_reasons")
    return ds.positive_dataset(questions, reasons, settings.CONTACT_REQUEST)


def positive_datasets_all(spark: SparkSession, root: str) -> DataFrame:
    questions, reasons = _tables(spark, root, "questions", "deletion_reasons")
    return ds.positive_datasets_all(questions, reasons)


def approved_negatives(spark: SparkSession, root: str) -> DataFrame:
    questions, premoderation = _tables(spark, root, "questions", "premoderation")
    return ds.approved_negatives(questions, premoderation)


def answered_negatives(spark: SparkSession, root: str) -> DataFrame:
    return ds.answered_negatives(*_tables(spark, root, "questions", "answers", "answer_ratings", "question_tags",
                                          "tags"))


def negative_dataset(spark: SparkSession, root: str) -> DataFrame:
    return ds.negative_dataset(*_tables(spark, root, "questions", "premoderation", "answers", "answer_ratings",
                                        "question_tags", "tags"))


def training_table(spark: SparkSession, root: str) -> DataFrame:
    return training_rows(spark, root)


def label_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return ds.label_conflicts(*_training_inputs(spark, root))


def cleaned_questions(spark: SparkSession, root: str) -> DataFrame:
    questions = wh.read_table(spark, root, "questions")
    return questions.select("id", clean_text("title").alias("decoded_title"), clean_text("body").alias("decoded_body"))


# --------------------------------------------------------------------------------------------
# Selection rules


def live_recent_questions(spark: SparkSession, root: str) -> DataFrame:
    return sel.live_recent_questions(wh.read_table(spark, root, "questions"))


def rated_answers(spark: SparkSession, root: str) -> DataFrame:
    answers, ratings = _tables(spark, root, "answers", "answer_ratings")
    return sel.rated_answers(answers, ratings)


def questions_with_good_answers(spark: SparkSession, root: str) -> DataFrame:
    return sel.questions_with_good_answers(*_tables(spark, root, "questions", "answers", "answer_ratings"))


def top_answers(spark: SparkSession, root: str) -> DataFrame:
    """Ratings ranked third or better per question; the pairs are written once, since ranking reads them
    for counts, hot keys and the final join."""
    pairs = materialize(sel.questions_with_good_answers(*_tables(spark, root, "questions", "answers",
                                                                 "answer_ratings")), "good-answer-pairs")
    return sel.top_ranked(pairs, "question_id", "value", 3).select("question_id", "answer_id", "value", "rank")


def question_tag_names(spark: SparkSession, root: str) -> DataFrame:
    return sel.question_tag_names(*_tables(spark, root, "question_tags", "tags"))


def question_tag_lists(spark: SparkSession, root: str) -> DataFrame:
    return sel.tag_lists(sel.question_tag_names(*_tables(spark, root, "question_tags", "tags")))


def questions_with_tags(spark: SparkSession, root: str) -> DataFrame:
    return sel.questions_with_tags(*_tables(spark, root, "questions", "question_tags", "tags"))


# --------------------------------------------------------------------------------------------
# Counts, checks and profiles


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    reasons, questions = _tables(spark, root, "deletion_reasons", "questions")
    return counts.reason_row_counts(reasons, questions)


def reason_questions_approx(spark: SparkSession, root: str) -> DataFrame:
    return counts.reason_questions_approx(wh.read_table(spark, root, "deletion_reasons"))


def warehouse_schema_check(spark: SparkSession, root: str) -> DataFrame:
    return wh.schema_report(spark, wh.table_schemas(spark, root, wh.REQUIRED_COLUMNS))


def word_count(spark: SparkSession, root: str) -> DataFrame:
    return wh.read_table(spark, root, "questions").select("id", word_count_expr("body").alias("n_words"))



# --------------------------------------------------------------------------------------------
# Sampling and features


def split_dataset(spark: SparkSession, root: str) -> DataFrame:
    return smp.split(reused_training_rows(spark, root), "id").select("id", "split")


def upsample_positives(spark: SparkSession, root: str) -> DataFrame:
    return smp.upsample_positives(spark, reused_training_rows(spark, root)).select(
        "id", "question_text", "target", "draw")


def fit_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    return fe.fit_vocabulary(training_rows(spark, root), "question_text")


def encode_sequences(spark: SparkSession, root: str) -> DataFrame:
    examples = reused_training_rows(spark, root)
    return fe.encode(examples, materialize(fe.fit_vocabulary(examples), "vocabulary"), "id", "question_text", ("target",))


def embedding_pool(spark: SparkSession, root: str) -> DataFrame:
    examples = reused_training_rows(spark, root)
    vocabulary = materialize(fe.fit_vocabulary(examples), "vocabulary")
    matrix = fe.embedding_matrix(spark, vocabulary, wh.read_table(spark, root, "word_vectors"))
    return fe.pool(fe.encode(examples, vocabulary), matrix, "id", ("target",))


def vector_table_check(spark: SparkSession, root: str) -> DataFrame:
    """Quarantines tokens with missing or wrong-sized vectors to a table and returns it."""
    path = work_dir(spark, "vector-quarantine")
    fe.vector_problems(wh.read_table(spark, root, "word_vectors")).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def embedding_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Writes the embedding matrix of the fitted vocabulary, sorted by token_id, and returns it."""
    vocabulary = fe.fit_vocabulary(training_rows(spark, root))
    matrix = fe.embedding_matrix(spark, vocabulary, wh.read_table(spark, root, "word_vectors"))
    path = work_dir(spark, "embedding-matrix")
    matrix.repartitionByRange("token_id").sortWithinPartitions("token_id").write.parquet(path)
    return spark.read.parquet(path)


def reason_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Writes reason rows whose question is missing to a quarantine table and returns it."""
    reasons, questions = _tables(spark, root, "deletion_reasons", "questions")
    path = work_dir(spark, "reason-orphans")
    counts.reason_orphans(reasons, questions).write.parquet(path)
    return spark.read.parquet(path)


# --------------------------------------------------------------------------------------------
# Training and scoring


def _train(spark: SparkSession, root: str, features: str, model: str):
    vectors = wh.read_table(spark, root, "word_vectors") if features in VECTOR_FEATURES else None
    return tr.train(spark, training_rows(spark, root), EncodingSettings(features=features, model=model), vectors)


def train_classifier(spark: SparkSession, root: str) -> DataFrame:
    return _train(spark, root, "pooled_vectors", "logistic").scores


def train_token_count_classifier(spark: SparkSession, root: str) -> DataFrame:
    return _train(spark, root, "token_counts", "logistic").scores


def train_nonlinear_classifier(spark: SparkSession, root: str) -> DataFrame:
    """A one-hidden-layer perceptron on the encoded (50-id) sequences: their id counts and mean word vectors."""
    return _train(spark, root, "id_counts_and_vectors", "mlp").scores


def train_sequence_classifier(spark: SparkSession, root: str) -> DataFrame:
    """A classifier over each sequence's words and ordered word pairs; the test split is also scored backwards."""
    result = _train(spark, root, "ordered_pairs", "logistic")
    backwards = tr.score_with_bundle(result.bundle, result.splits.test, keep=(), backwards=True)
    return result.scores.join(backwards.withColumnRenamed("score", "score_reversed"), "id").select(
        "id", "target", "score", "score_reversed")


def train_reason_classifier(spark: SparkSession, root: str) -> DataFrame:
    """One classifier over all deletion reasons and legit questions; a score per test question and label."""
    return lb.train_label_classifier(ds.labelled_questions(*_training_inputs(spark, root)))


def cross_validated_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all training examples, each by a classifier that never saw it, and the thresholds they support."""
    return cv.cross_validate(spark, training_rows(spark, root), work_dir(spark, "cross-validation"))


def early_stopping_fit(spark: SparkSession, root: str) -> DataFrame:
    rounds = _train(spark, root, "token_counts", "logistic").rounds
    return spark.createDataFrame([(r.round, r.val_loss, r.kept) for r in rounds],
                                 "round int, val_loss double, kept boolean")


def model_bundle_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Trains on token counts, saves the bundle, reloads it in a new session and rescores the test split."""
    result = _train(spark, root, "token_counts", "logistic")
    path = work_dir(spark, "bundle")
    save_bundle(result.bundle, path)
    result.splits.test.write.parquet(f"{path}-test-rows")
    other = spark.newSession()
    reloaded = load_bundle(other, path)
    test_rows = other.read.parquet(f"{path}-test-rows")
    after = tr.score_with_bundle(reloaded, test_rows, keep=()).withColumnRenamed("score", "score_after")
    before = result.scores.select("id", F.col("score").alias("score_before"))
    return before.join(after, "id").select("id", "score_before", "score_after")


def train_and_evaluate(spark: SparkSession, root: str) -> DataFrame:
    return tr.train_and_evaluate(spark, training_rows(spark, root), work_dir(spark, "training"),
                                 wh.read_table(spark, root, "word_vectors"))


def batch_score(spark: SparkSession, root: str) -> DataFrame:
    """Trains a bundle with the training job, then scores every live question with it into a table."""
    out = work_dir(spark, "training")
    tr.train_and_evaluate(spark, training_rows(spark, root), out, wh.read_table(spark, root, "word_vectors"))
    scores = tr.batch_score(spark, wh.read_table(spark, root, "questions"), f"{out}/bundle")
    scores.write.parquet(f"{out}/batch_scores")
    return spark.read.parquet(f"{out}/batch_scores")


# --------------------------------------------------------------------------------------------
# Ledger, gate and snapshots


def ledger_latest(spark: SparkSession, root: str) -> DataFrame:
    return lg.latest_counts(wh.read_table(spark, root, "export_ledger"))


def ledger_shrinks(spark: SparkSession, root: str) -> DataFrame:
    return lg.shrinks(wh.read_table(spark, root, "export_ledger"))


def size_gate(spark: SparkSession, root: str) -> DataFrame:
    """Gate outcome per reason: rows its positive build gives, its reason rows and the last accepted count."""
    reasons, questions, ledger = _tables(spark, root, "deletion_reasons", "questions", "export_ledger")
    per_reason = counts.reason_row_counts(reasons.where(F.col("reason").isNotNull()), questions).select(
        F.col("reason").alias("dataset"), F.col("joined_rows").alias("written"),
        F.col("reason_rows").alias("expected"))
    latest = lg.latest_counts(ledger).where(
        (F.col("content") == settings.CONTENT) & (F.col("service") == settings.SERVICE)).select(
        "dataset", F.col("count").alias("_latest"))
    candidates = per_reason.join(latest, "dataset", "left").withColumn(
        "previous", F.coalesce(F.col("_latest"), F.lit(0)).cast("bigint"))
    passed, outcome = snap.gate_columns()
    return candidates.select("dataset", "written", "expected", "previous", passed.alias("passed"),
                             outcome.alias("outcome"))


def snapshot_write(spark: SparkSession, root: str) -> DataFrame:
    """Writes the negative dataset twice to one snapshot path (the second replaces the first), reads it back."""
    rows = materialize(negative_dataset(spark, root), "negatives")
    path = snap.snapshot_path(work_dir(spark, "snapshots"), settings.NEGATIVE_PREFIX, settings.NEGATIVE_NAME,
                              settings.BUILD)
    snap.write_snapshot(rows, path)
    snap.write_snapshot(rows, path)
    return spark.read.parquet(path)


def training_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Writes the training table as headed CSV files and reads them back with the declared schema."""
    path = work_dir(spark, "training-csv")
    csv.write_examples_csv(training_rows(spark, root), path)
    return csv.read_examples_csv(spark, path)


# --------------------------------------------------------------------------------------------
# Streams (run to completion over the files present, then read back)


def positive_stream_export(spark: SparkSession, root: str) -> DataFrame:
    folder = work_dir(spark, "positive-stream")
    query = st.positive_stream(stream_source.read_table_stream(spark, root, "deletion_reasons"),
                               wh.read_table(spark, root, "questions"), f"{folder}/out", f"{folder}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{folder}/out")


def answered_negatives_stream(spark: SparkSession, root: str) -> DataFrame:
    folder = work_dir(spark, "answered-negatives-stream")
    questions, answers, question_tags, tags = _tables(spark, root, "questions", "answers", "question_tags", "tags")
    query = st.answered_negatives_stream(stream_source.read_table_stream(spark, root, "answer_ratings"), questions,
                                         answers, question_tags, tags, f"{folder}/out", f"{folder}/checkpoint")
    query.awaitTermination()
    return st.read_dataset(spark, f"{folder}/out")


def negatives_with_withdrawals(spark: SparkSession, root: str) -> DataFrame:
    """The negative dataset after all logged deletions and restorations."""
    folder = work_dir(spark, "withdrawals")
    questions, _, *others = _training_inputs(spark, root)
    query = wd.negatives_stream(stream_source.read_table_stream(spark, root, "question_changes"), questions, *others,
                                f"{folder}/out", f"{folder}/checkpoint")
    query.awaitTermination()
    return wd.read_negatives(spark, f"{folder}/out").select(*ds.DATASET_COLUMNS)


def score_stream(spark: SparkSession, root: str) -> DataFrame:
    """Trains a bundle with the training job, then scores the question stream with it."""
    folder = work_dir(spark, "score-stream")
    tr.train_and_evaluate(spark, training_rows(spark, root), f"{folder}/training",
                          wh.read_table(spark, root, "word_vectors"))
    query = st.score_stream(spark, stream_source.read_table_stream(spark, root, "questions"),
                            f"{folder}/training/bundle", f"{folder}/out", f"{folder}/checkpoint")
    query.awaitTermination()
    return st.read_scores(spark, f"{folder}/out")


# --------------------------------------------------------------------------------------------
# Data quality


def reason_spellings(spark: SparkSession, root: str) -> DataFrame:
    return quality.reason_spellings(wh.read_table(spark, root, "deletion_reasons"))


def moderation_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.moderation_conflicts(wh.read_table(spark, root, "premoderation"))


def answers_before_question(spark: SparkSession, root: str) -> DataFrame:
    answers, questions = _tables(spark, root, "answers", "questions")
    return quality.answers_before_question(answers, questions)


def tag_label_rates(spark: SparkSession, root: str) -> DataFrame:
    question_tags, tags = _tables(spark, root, "question_tags", "tags")
    return quality.tag_label_rates(training_rows(spark, root), sel.question_tag_names(question_tags, tags))


# --------------------------------------------------------------------------------------------
# Review


def dataset_diff(spark: SparkSession, root: str) -> DataFrame:
    """Rows that the newest dataset version added or removed, for review before training uses it."""
    return changes.dataset_diff(wh.read_table(spark, root, "dataset_snapshots"), "1.60", "1.61")


def _version_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each model version's finite scores, with target 1 for contact requests."""
    scores, reasons = _tables(spark, root, "model_scores", "deletion_reasons")
    return cal.with_target(cal.finite_scores(scores), sel.ids_for_reason(reasons, settings.CONTACT_REQUEST))


SETTLED_BEFORE = datetime(2020, 1, 1, tzinfo=timezone.utc)


def calibrated_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probabilities for all model scores, learned from questions created before 2020, whose fate is settled."""
    old = wh.read_table(spark, root, "questions").where(F.col("created_at") < F.lit(SETTLED_BEFORE)).select(
        F.col("id").alias("question_id"), F.lit(True).alias("settled")).distinct()
    rows = materialize(_version_scores(spark, root).join(old, "question_id", "left"), "version-scores")
    return cal.calibrate(rows, F.col("settled").isNotNull()).select("question_id", "build_number", "score", "probability")


def threshold_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Each model version's operating thresholds, and how far they could move by chance."""
    rows = materialize(_version_scores(spark, root), "version-scores")
    out = None
    for r in rows.select("build_number").distinct().orderBy("build_number").collect():  # model versions
        one = boot.threshold_ranges(spark, rows.where(F.col("build_number") == r["build_number"])).select(
            F.lit(r["build_number"]).alias("build_number"), "target", "threshold", "lower", "upper")
        out = one if out is None else out.unionByName(one)
    return out if out is not None else spark.createDataFrame(
        [], "build_number string, target double, threshold double, lower double, upper double")


def train_word_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Vectors of the site's own words, written as a table that can stand in for the pretrained ``word_vectors``."""
    texts = wv.question_and_answer_texts(*_tables(spark, root, "questions", "answers"))
    return materialize(wv.learn_vectors(texts), "word-vectors")


def dataset_drift(spark: SparkSession, root: str) -> DataFrame:
    """Stores length summaries of all dataset versions, then compares the two newest from these alone."""
    path = work_dir(spark, "length-summaries")
    drift.length_summaries(wh.read_table(spark, root, "dataset_snapshots")).write.parquet(path)
    return drift.length_drift(spark.read.parquet(path), "1.60", "1.61")


def release_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Trains on the two newest dataset versions and releases the newer classifier if it is no worse."""
    return rel.release_classifier(spark, wh.read_table(spark, root, "dataset_snapshots"), "1.60", "1.61",
                                  work_dir(spark, "release"))


# Questions, contact requests and approved live questions by UTC year of creation.
EXAMPLES_BY_YEAR = """
WITH once AS (SELECT id, max(created_at) AS created_at, max(is_deleted) AS is_deleted FROM questions GROUP BY id),
requests AS (SELECT DISTINCT question_id FROM deletion_reasons WHERE reason = 'contact-request'),
approvals AS (SELECT DISTINCT question_id FROM premoderation WHERE resolve_status = 'Approved')
SELECT year(to_utc_timestamp(created_at, current_timezone())) AS year, count(*) AS questions,
       count(requests.question_id) AS contact_requests,
       count(CASE WHEN is_deleted = 0 THEN approvals.question_id END) AS approved
FROM once LEFT JOIN requests ON requests.question_id = id LEFT JOIN approvals ON approvals.question_id = id
GROUP BY 1"""


def warehouse_sql(spark: SparkSession, root: str) -> DataFrame:
    """How many training examples each year of questions offers, asked as SQL over the warehouse tables."""
    return wh.run_sql(spark, root, EXAMPLES_BY_YEAR)
