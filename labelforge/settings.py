"""Default parameters of the dataset, export and training jobs.

Every job takes these as arguments; the values here are the defaults the daily jobs run with.
"""

from __future__ import annotations

from datetime import datetime, timezone

# Deletion reason whose questions form the default positive class.
CONTACT_REQUEST = "contact-request"

# Moderation status that makes a live question a negative example (exact, case-sensitive).
APPROVED_STATUS = "Approved"

# Answered negatives: questions created at or after this instant, with a rating at least this high.
RECENT_CUTOFF = datetime(2019, 1, 1, 0, 0, 0, tzinfo=timezone.utc)
MIN_RATING = 0.7

# Tag ids whose names are stop names: a question needs one tag outside them to count as answered negative.
STOP_TAG_IDS = (100, 107, 114)

# Label prefix and the negative dataset's name.
LABEL_PREFIX = "__label__"
NEGATIVE_NAME = "notdeleted"
NEGATIVE_LABEL = "legit"

# Snapshot naming and ledger defaults.
BUILD = "1.61"
POSITIVE_PREFIX = "qc-deletionreason-"
NEGATIVE_PREFIX = "qc-"
CONTENT = "question"
SERVICE = "deletion-reason"

# Text encoding.
MAX_FEATURES = 10000  # ids 1..MAX_FEATURES-1; 0 is padding
MAXLEN = 50
PADDING = "pre"
TRUNCATING = "post"
MISSING_TEXT = "_na_"
VECTOR_DIM = 300
PAIR_BUCKETS = 2**16  # hashed features of words and ordered word pairs

# Sampling and evaluation.
SEED = 42
TEST_FRACTION = 0.1
VALIDATION_FRACTION = 0.1
DECISION_THRESHOLD = 0.9
FOLDS = 10
PRECISION_TARGETS = (0.8, 0.85, 0.9, 0.95)
