"""Supervised classification of mail as offer, candidate or other, trained on reviewer labels."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.functions.attachments import named_files
from mailsift.functions.bodies import enclosed_body, visible_body
from mailsift.functions.clock import start_of_day
from mailsift.functions.headers import sender_address
from mailsift.functions.text import string_array, words
from mailsift.operators.labels import LABELS, OFFER, latest_labels
from mailsift.operators.skew import with_row_number
from mailsift.operators.triage import is_rejected
from mailsift.sources.tables import MESSAGE_KEY, select_distinct_messages
from mailsift.storage.scratch import materialize

log = logging.getLogger(__name__)

TRAIN = "train"
TEST = "test"
UNLABELED = "unlabeled"

NUM_FEATURES = 1 << 15
# Regularization strengths to try, and the fraction of training data held out to compare them.
REG_PARAMS = (1.0, 0.1)
VALIDATION_FRACTION = 0.2

_TOLERANCE = 1e-4
_MAX_ITERATIONS = 500

# Beyond this precision, probabilities vary with task completion order.
_DECIMAL_PLACES = 6


def with_features(messages: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per message with hashed `features`: words by field, and the sender domain."""

    def add_prefix(prefix: str, terms: Column) -> Column:
        return F.transform(terms, lambda term: F.concat(F.lit(prefix), term))

    terms = F.concat(
        F.array_distinct(words(visible_body())),
        add_prefix("enclosed:", F.array_distinct(words(enclosed_body()))),
        add_prefix("subject:", words("subject")),
        add_prefix(
            "file:", words(F.array_join(named_files(messages.nodes).filename, " "))
        ),
        add_prefix(
            "from:", F.array(F.substring_index(sender_address("sender"), "@", -1))
        ),
    )
    return select_distinct_messages(
        _hash_terms(messages, terms), *extra_cols, "features"
    )


def labeled_examples(
    messages: DataFrame, review_labels: DataFrame, test_from: date, *extra_cols: str
) -> DataFrame:
    """Return each message's `features`, `label` and `split`.

    Labeled messages dated on or after `test_from` form the test set.
    """
    is_recent = F.col("internal_ts") >= start_of_day(test_from)
    split = (
        F.when(F.col("label").isNull(), UNLABELED)
        .when(is_recent, TEST)
        .otherwise(TRAIN)
    )
    examples = with_features(messages, "internal_ts", *extra_cols)
    examples = examples.join(latest_labels(review_labels), MESSAGE_KEY, "left")
    return materialize(examples.withColumns({"recent": is_recent, "split": split}))


def train(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a multinomial logistic regression on the hashed terms of the training split.

    The regularization strength is chosen by the lowest log loss on a validation set held out from
    that split. Each fit runs until convergence or the iteration limit.
    """
    label_index = F.array_position(string_array(LABELS), F.col("label")) - 1
    is_validation = (
        F.pmod(F.xxhash64(*MESSAGE_KEY), F.lit(100)) < 100 * VALIDATION_FRACTION
    )
    train_df = examples.filter(examples.split == TRAIN).select(
        "features", "label", is_validation.alias("held")
    )
    # Add-one smoothing: one empty example per class keeps every class possible, even with no labels.
    classes = examples.sparkSession.tvf.explode(string_array(LABELS)).toDF("label")
    empty_examples = _hash_terms(classes, string_array([])).select(
        "features", "label", F.lit(False)
    )
    train_df = materialize(
        train_df.union(empty_examples).withColumn("kind", label_index).hint("rebalance")
    )

    def compute_validation_loss(reg_param: float) -> float:
        scored = _fit(train_df.filter("not held"), reg_param).transform(
            train_df.filter("held")
        )
        true_class_prob = F.get(
            vector_to_array("probability"), F.col("kind").cast("int")
        )
        return scored.agg(F.zeroifnull(F.sum(-F.log(true_class_prob)))).collect()[0][0]

    return _fit(train_df, min(REG_PARAMS, key=compute_validation_loss))


def _fit(train_df: DataFrame, reg_param: float) -> LogisticRegressionModel:
    estimator = LogisticRegression(
        labelCol="kind", family="multinomial", regParam=reg_param
    )
    model = estimator.setTol(_TOLERANCE).setMaxIter(_MAX_ITERATIONS).fit(train_df)
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        log.warning(
            "the classifier had not settled after %d iterations", _MAX_ITERATIONS
        )
    return model


def predict(model: LogisticRegressionModel, examples: DataFrame) -> DataFrame:
    """Add the `predicted` class, its probability as `confidence`, and `offer_score`."""
    scored = model.transform(examples).withColumn(
        "odds", vector_to_array("probability")
    )
    return scored.select(
        *(name for name in examples.columns if name != "features"),
        F.get(string_array(LABELS), scored.prediction.cast("int")).alias("predicted"),
        F.round(F.array_max("odds"), _DECIMAL_PLACES).alias("confidence"),
        F.round(scored.odds[LABELS.index(OFFER)], _DECIMAL_PLACES).alias("offer_score"),
    )


def train_and_classify(examples: DataFrame, output_dir: str) -> DataFrame:
    """Train a model, save it and its test accuracy to `output_dir`, and predict with that copy."""
    train(examples).save(f"{output_dir}/model")
    predictions = predict(LogisticRegressionModel.load(f"{output_dir}/model"), examples)
    is_correct = (predictions.predicted == predictions.label).cast("int")
    metrics = materialize(
        predictions.filter(predictions.split == TEST).agg(
            F.count("*").alias("test_messages"), F.avg(is_correct).alias("accuracy")
        )
    )
    metrics.write.json(f"{output_dir}/accuracy")
    log.info("on %d held-out messages the accuracy is %s", *metrics.collect()[0])
    return predictions


def rank_rejections(examples: DataFrame) -> DataFrame:
    """Rank each mailbox's recent rejected messages by descending offer probability.

    `examples` must include the `outcome` column.
    """
    scored = predict(train(examples), examples.filter(examples.recent & is_rejected()))
    return with_row_number(scored, ["mailbox"], [F.desc("offer_score"), "uid"])


def _hash_terms(df: DataFrame, terms: Column) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
    return hashing_tf.transform(df.withColumn("terms", terms))
