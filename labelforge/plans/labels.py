"""One classifier over all labels, for questions that may carry several."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelforge import settings
from labelforge.functions.text import tokens
from labelforge.operators import features as fe
from labelforge.operators import sampling as smp
from labelforge.session import materialize


def train_label_classifier(examples: DataFrame, seed: int = settings.SEED, max_features: int = settings.MAX_FEATURES,
                           max_iter: int = 60, reg: float = 0.001) -> DataFrame:
    """Fit on the training split of examples (id, question_text, labels) and score the test split.

    The model shares its probability among all labels (multinomial logistic regression on token counts). An example
    with several labels counts for each of them, with equal parts of its weight. Returns one row per test example and
    label of any training example: ``id``, ``label``, ``is_true`` and ``score``. The model keeps one weight per label
    and token, so labels are expected to be a catalog, not free text without end.
    """
    spark = examples.sparkSession
    dealt = materialize(smp.split(materialize(examples, "examples"), "id", seed=seed), "split")
    train, test = (dealt.where(F.col("split") == s) for s in ("train", "test"))
    names = [r["label"] for r in train.select(F.explode("labels").alias("label")).distinct().orderBy("label").collect()]
    if not names:
        return spark.createDataFrame([], "id bigint, label string, is_true boolean, score double")
    all_labels = F.array(*map(F.lit, names))
    if len(names) == 1:
        scored = test.select("id", "labels", F.array(F.lit(1.0)).alias("scores"))
    else:
        encoder = fe.token_count_model(fe.ordered_tokens(fe.fit_vocabulary(train, "question_text", max_features)),
                                       "_tokens", "features")
        counted = encoder.transform(dealt.withColumn("_tokens", tokens("question_text", settings.MISSING_TEXT)))
        rows = counted.where(F.col("split") == "train").select(
            "features", (1 / F.size("labels")).alias("weight"), F.explode("labels").alias("label"))
        number = (F.array_position(all_labels, F.col("label")) - 1).cast("double")
        model = LogisticRegression(labelCol="number", weightCol="weight", family="multinomial", maxIter=max_iter,
                                   regParam=reg, standardization=False).fit(rows.withColumn("number", number))
        scored = model.transform(counted.where(F.col("split") == "test")).select(
            "id", "labels", vector_to_array("probability").alias("scores"))
    pairs = scored.select("id", "labels", F.inline(F.arrays_zip(all_labels.alias("label"), F.col("scores").alias("score"))))
    return pairs.select("id", "label", F.array_contains("labels", F.col("label")).alias("is_true"), "score")
