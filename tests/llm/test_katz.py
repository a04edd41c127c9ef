import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from mailsift.llm.katz import KatzModel, fit_and_score
from tests.llm.corpus import index_by_id, rows_with_ids, make_edge_case_documents, table

END, START, UNKNOWN = " end", " start", " unknown"


def tokens(text):
    return [*text.encode().lower().split(), END]


class ReferenceKatz:
    """Textbook Katz model that computes each back-off weight by summing probabilities."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for history, word in self.events(text):
                for offset in range(order):
                    self.followers[history[offset:]][word] += 1
        self.frequency = Counter(
            (len(history), count)
            for history, counts in self.followers.items()
            for count in counts.values()
        )
        self.split = cache(self.split)

    def events(self, text):
        padded = [START] * (self.order - 1) + tokens(text)
        return [
            (ngram[:-1], ngram[-1])
            for ngram in zip(*(padded[n:] for n in range(self.order)))
        ]

    def discount(self, history_length, count):
        n = [self.frequency[history_length, r] for r in range(7)]
        if count > 5 or not n[1] or 6 * n[6] == n[1]:
            return 1
        correction = 6 * n[6] / n[1]
        discount = ((count + 1) * n[count + 1] / (count * n[count]) - correction) / (
            1 - correction
        )
        return discount if 0 < discount < 1 else 1

    def split(self, history):
        """Return the probabilities of words seen after `history` and its back-off weight."""
        counts = self.followers.get(history, Counter())
        discounted = {
            word: count * self.discount(len(history), count)
            for word, count in counts.items()
        }
        total = counts.total() + (discounted == counts)
        seen_probs = {word: count / total for word, count in discounted.items()}
        lower_order_mass = (
            math.fsum(self.probability(history[1:], word) for word in seen_probs)
            if history
            else 0
        )
        return seen_probs, (1 - math.fsum(seen_probs.values())) / (1 - lower_order_mass)

    def probability(self, history, word):
        seen_probs, backoff_weight = self.split(history)
        return seen_probs.get(word) or backoff_weight * (
            self.probability(history[1:], word) if history else 1
        )

    def row(self, doc_id, text):
        counts = self.followers[()]
        smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
        return {
            "doc_id": doc_id,
            "n_tokens": len(tokens(text)),
            "n_known": sum(word in counts for word in tokens(text)),
            "train_tokens": counts.total(),
            "unigram_score": sum(
                math.log10((counts[w] + 0.5) / smoothed_total) for w in tokens(text)
            ),
            "score": sum(
                math.log10(self.probability(*event)) for event in self.events(text)
            ),
        }


def zipf_rows(count, seed):
    rng = random.Random(seed)
    lengths = (rng.randrange(80) for _ in range(count))
    return [
        (n, " ".join(f"W{int(rng.paretovariate(0.6))}" for _ in range(length)))
        for n, length in enumerate(lengths)
    ]


def assert_scores(actual, reference, rows):
    actual = actual.toArrow()
    assert len(actual) == len(rows_with_ids(rows))
    for doc_id, text in rows_with_ids(rows):
        assert index_by_id(actual)[doc_id] == pytest.approx(
            reference.row(doc_id, text), rel=1e-9, abs=1e-9
        )


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_match_normalized_reference_model(spark, order):
    rows = zipf_rows(150, order)
    reference = ReferenceKatz([text for doc_id, text in rows if doc_id % 5], order)
    assert reference.discount(order - 1, 1) < 1
    vocabulary = [*reference.followers[()], UNKNOWN]
    for history, _ in reference.events(rows[1][1] + " W1 new W1 W1 W2"):
        assert sum(
            reference.probability(history, word) for word in vocabulary
        ) == pytest.approx(1)

    is_train = F.col("doc_id") % 5 != 0
    _, actual = fit_and_score(
        table(spark, rows), is_train, order, shard_size=900, block_bytes=2000
    )
    assert_scores(actual, reference, rows)


def test_fits_and_scores_edge_case_rows(spark):
    rows = zipf_rows(30, 0) + make_edge_case_documents()
    is_train = F.when(F.col("doc_id") != 3, True)
    reference = ReferenceKatz(
        [text for doc_id, text in rows_with_ids(rows) if doc_id != 3], 2
    )
    assert_scores(fit_and_score(table(spark, rows), is_train)[1], reference, rows)


def test_small_model_scores_larger_corpus(spark):
    train_rows = zipf_rows(20, 1)
    test_rows = zipf_rows(100, 2)
    model, _ = fit_and_score(table(spark, train_rows), F.lit(True))
    reference = ReferenceKatz([text for _, text in train_rows], 2)
    assert_scores(
        model.score(table(spark, test_rows), shard_size=1000), reference, test_rows
    )


def test_saved_model_round_trips_and_is_not_overwritten(spark, tmp_path):
    train_rows = zipf_rows(60, 3)
    test_rows = zipf_rows(20, 4)
    model, _ = fit_and_score(
        table(spark, train_rows), F.lit(True), order=3, shard_size=1000
    )
    model.save(str(tmp_path))
    with pytest.raises(AnalysisException, match="already exists"):
        model.save(str(tmp_path))
    actual = KatzModel.load(spark, str(tmp_path)).score(table(spark, test_rows))
    assert_scores(actual, ReferenceKatz([text for _, text in train_rows], 3), test_rows)


@pytest.mark.parametrize("rows", [[], [(1, "never seen"), (2, None)]])
def test_handles_empty_training_set(spark, rows):
    assert_scores(
        fit_and_score(table(spark, rows), F.lit(False))[1], ReferenceKatz([], 2), rows
    )
