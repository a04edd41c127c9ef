"""Score quality by compression: good text compresses better with a dictionary of good text."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.frames import balanced_sample, map_texts, stored, select_texts

COMPRESSION_LEVEL = 3
# Compress in chunks; otherwise a long text would effectively become its own dictionary.
CHUNK_BYTES = 512
# Short segments let a dictionary cover many kinds of text with only a few training examples.
_TRAINING_PARAMS = {"k": 32, "d": 6, "level": COMPRESSION_LEVEL}

_RIDGE_PENALTY = 1e-6


@dataclass(frozen=True)
class QualityModel:
    """Two Zstandard dictionaries and the log-odds coefficients for (margin, log_ratio, 1)."""

    bad_dictionary: bytes
    good_dictionary: bytes
    calibration: tuple[float, float, float] = (1.0, 0.0, 0.0)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return (doc_id, margin, log_ratio, score) for each (doc_id, text) row, without a shuffle.

        `margin` is (bad - good) / (bad + good) over the text's total compressed sizes, and `score`
        is the probability that the text is good. Repetitive text compresses equally well with both
        dictionaries, so the required margin depends on `log_ratio`, the log of the mean compressed
        size relative to the original size.

        Null or empty text has a margin and log ratio of 0; any other tie also has a margin of 0.
        Very long texts are compressed in full, in chunks. Duplicate rows are scored individually,
        rows without an id are dropped, other columns are ignored, and empty input returns no rows.
        """

        def compute_features(batch: pa.RecordBatch) -> list:
            texts = batch["text"].cast(pa.binary()).to_pylist()
            bad_sizes = _compressed_sizes(self.bad_dictionary, texts)
            good_sizes = _compressed_sizes(self.good_dictionary, texts)
            log_ratio = np.log1p((bad_sizes + good_sizes) / 2) - np.log1p(
                list(map(len, texts))
            )
            return [
                batch["doc_id"],
                (bad_sizes - good_sizes) / np.maximum(bad_sizes + good_sizes, 1),
                log_ratio,
            ]

        schema = "doc_id bigint, margin double, log_ratio double"
        margin_coef, ratio_coef, intercept = self.calibration
        log_odds = (
            F.col("margin") * margin_coef + F.col("log_ratio") * ratio_coef + intercept
        )
        features = map_texts(select_texts(documents), compute_features, schema)
        return features.withColumn("score", (1 + F.tanh(log_odds / 2)) / 2)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_size: int = 2000,
    dictionary_bytes: int = 1 << 16,
) -> QualityModel:
    """Fit a model on (doc_id, text) and (doc_id, quality), where 1 is good and 0 is bad.

    At most `sample_size` labelled documents are sampled, balanced across classes where possible,
    and each is used in full to train its class's dictionary. Scores are calibrated (Platt, 1999)
    with two-fold cross-validation: each fold is scored with dictionaries trained on the other, and
    weighted to match the class proportions among all labels.

    Other label values and labels for missing documents are ignored; a document with both labels
    counts towards both classes. If either class has fewer than two examples, every score is the
    smoothed proportion of good labels.
    """
    texts = select_texts(documents)
    valid_labels = labels.select("doc_id", F.col("quality").cast("int").alias("label"))
    valid_labels = stored(
        valid_labels.filter("label in (0, 1)").distinct().join(texts, "doc_id", "semi")
    )
    class_counts = np.zeros(2)
    for label, count in valid_labels.groupBy("label").count().collect():
        class_counts[label] = count
    if class_counts.min() < 2:
        return QualityModel(
            b"",
            b"",
            (0.0, 0.0, float(np.log((class_counts[1] + 1) / (class_counts[0] + 1)))),
        )

    sample = stored(balanced_sample(texts, valid_labels, sample_size))
    examples = sorted(
        sample.selectExpr("position", "label", "binary(text) as text").collect()
    )

    def train_dictionaries(*folds: int) -> list[bytes]:
        train_rows = [row for row in examples if row.position % 2 in folds]
        texts_by_class = (
            [bytes(row.text) for row in train_rows if row.label == class_label]
            for class_label in (0, 1)
        )
        return [
            _train_dictionary(class_texts, dictionary_bytes)
            for class_texts in texts_by_class
        ]

    calibration_data = []
    for fold in (0, 1):
        held_out = sample.filter(F.col("position") % 2 != fold)
        scored = (
            QualityModel(*train_dictionaries(fold))
            .score(held_out)
            .distinct()
            .join(held_out, "doc_id")
        )
        calibration_data += scored.select("margin", "log_ratio", "label").collect()
    calibration_data = np.array(sorted(calibration_data))
    calibration = _fit_logistic_regression(
        calibration_data[:, :2], calibration_data[:, 2].astype(int), class_counts
    )
    return QualityModel(*train_dictionaries(0, 1), calibration)


def _pieces(text: bytes) -> list[bytes]:
    return [
        text[start : start + CHUNK_BYTES] for start in range(0, len(text), CHUNK_BYTES)
    ]


def _train_dictionary(texts: Sequence[bytes], size: int) -> bytes:
    """Train a dictionary, falling back to the raw text if there is too little training data."""
    chunks = [chunk for text in texts for chunk in _pieces(text)]
    try:
        return zstandard.train_dictionary(size, chunks, **_TRAINING_PARAMS).as_bytes()
    except zstandard.ZstdError:
        return b"".join(chunks)[:size]


def _compressed_sizes(dictionary: bytes, texts: Sequence[bytes]) -> np.ndarray:
    compress = zstandard.ZstdCompressor(
        level=COMPRESSION_LEVEL,
        dict_data=zstandard.ZstdCompressionDict(dictionary),
        write_dict_id=False,
    ).compress
    return np.array([sum(map(len, map(compress, _pieces(text)))) for text in texts])


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, class_counts: np.ndarray
) -> tuple[float, ...]:
    """Fit coefficients by Newton's method. Smoothed targets keep them finite on separable data."""
    sample_counts = np.bincount(labels, minlength=2)
    targets = np.array(
        [1 / (class_counts[0] + 2), (class_counts[1] + 1) / (class_counts[1] + 2)]
    )[labels]
    weights = class_counts[labels] / sample_counts[labels] / class_counts.sum()
    scales = np.array([*(std or 1.0 for std in features.std(axis=0).round(12)), 1.0])
    inputs = np.column_stack([features, np.ones(len(labels))]) / scales

    def loss(coefs: np.ndarray) -> float:
        log_odds = inputs @ coefs
        return (
            weights @ (np.logaddexp(0, log_odds) - targets * log_odds)
            + _RIDGE_PENALTY * coefs @ coefs / 2
        )

    coefs, step, ridge = (
        np.zeros(len(scales)),
        np.ones(len(scales)),
        _RIDGE_PENALTY * np.eye(len(scales)),
    )
    while np.abs(step).max() > 1e-7:
        probs = (1 + np.tanh(inputs @ coefs / 2)) / 2
        hessian = inputs.T * (weights * probs * (1 - probs)) @ inputs + ridge
        step = np.linalg.solve(
            hessian, inputs.T @ (weights * (probs - targets)) + _RIDGE_PENALTY * coefs
        )
        while loss(coefs - step) > loss(coefs):
            step /= 2
        coefs -= step
    return tuple((coefs / scales).tolist())
