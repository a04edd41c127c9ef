"""A linear-chain conditional random field over words (Lafferty et al., 2001)."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mailsift.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    expand_ranges,
    to_byte_buffer,
    mix64,
)

NUM_HASHED_FEATURES = 1 << 17
MAX_AFFIX_LENGTH = 4
MAX_NGRAM_LENGTH = 3

_REG_PARAM = 3.0
_TOLERANCE = 1e-4
_LBFGS_HISTORY_SIZE = 8


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with `weights[label, feature]`, `transitions[label, next label]` and label lexicons."""

    weights: np.ndarray
    transitions: np.ndarray
    lexicons: Sequence[pa.Array]

    def marginals(
        self, vocabulary: pa.Array, codes: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return each word's marginal label probabilities, conditioned on its full sequence."""
        scores = _emission_scores(
            self.weights, word_features(vocabulary, self.lexicons), len(vocabulary)
        )
        potentials = np.exp(
            scores - scores.max(axis=1, keepdims=True), dtype=np.float32
        )
        forward, backward, _ = forward_backward(
            potentials.take(codes, axis=0),
            np.exp(self.transitions, dtype=np.float32),
            offsets,
        )
        return forward * backward


def word_features(
    vocabulary: pa.Array, lexicons: Sequence[pa.Array]
) -> Iterator[tuple]:
    """Yield (word indices, feature indices) per template: byte n-grams, affixes and lexicons."""
    vocabulary = pc.utf8_lower(vocabulary)
    data, offsets = to_byte_buffer(vocabulary)
    byte_to_word = parent_indices(offsets)
    sizes = np.diff(offsets)
    ngrams = np.zeros(len(data) + 1, np.int64)
    for size in range(1, MAX_AFFIX_LENGTH + 1):
        ngrams = ngrams[:-1] << 8 | data[size - 1 :]
        words = np.flatnonzero(sizes >= size)
        templates = [(words, offsets[words]), (words, offsets[words + 1] - size)]
        if size <= MAX_NGRAM_LENGTH:
            ngram_starts = np.flatnonzero(
                byte_to_word[: len(ngrams)] == byte_to_word[size - 1 :]
            )
            templates.append((byte_to_word[ngram_starts], ngram_starts))
        for template_id, (word_indices, starts) in enumerate(templates):
            hashes = mix64(ngrams[starts] << 8 | template_id << 4 | size).view(np.int64)
            yield word_indices, hashes & NUM_HASHED_FEATURES - 1
    for label, lexicon in enumerate(lexicons):
        matches = np.flatnonzero(pc.is_in(vocabulary, lexicon))
        yield matches, np.full(len(matches), NUM_HASHED_FEATURES + label)


def forward_backward(
    potentials: np.ndarray, exp_transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the scaled forward values, backward values and scaling factor for each word.

    The marginals are `forward * backward`, and the product of a sequence's scaling factors is its
    partition function. All sequences are processed as one batch, packed in time-major order with
    the longest first, so that the words at each time step are contiguous.
    """
    lengths = np.diff(offsets)
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = sizes_to_offsets(batch_sizes)
    rank = np.argsort(np.argsort(-lengths, kind="stable"))
    packed_idx = step_offsets[
        expand_ranges(np.zeros_like(lengths), lengths)
    ] + np.repeat(rank, lengths)
    source_idx = np.empty_like(packed_idx)
    source_idx[packed_idx] = np.arange(len(packed_idx))

    packed = potentials.take(source_idx, axis=0)
    forward = packed.copy()
    backward = np.ones_like(packed)
    scales = np.empty((len(packed), 1), packed.dtype)
    ones = np.ones((len(exp_transitions), 1), packed.dtype)
    step_offsets = step_offsets.tolist()
    spans = list(zip([None, *step_offsets], step_offsets, step_offsets[1:]))
    for prev_start, start, stop in spans:
        current = forward[start:stop]
        if start:
            current *= forward[prev_start : prev_start + stop - start].dot(
                exp_transitions
            )
        current /= current.dot(ones, out=scales[start:stop])
    packed /= scales
    exp_transitions_t = np.ascontiguousarray(exp_transitions.T)
    for prev_start, start, stop in reversed(spans[1:]):
        messages = packed[start:stop] * backward[start:stop]
        messages.dot(
            exp_transitions_t, out=backward[prev_start : prev_start + stop - start]
        )
    return tuple(
        values.take(packed_idx, axis=0) for values in (forward, backward, scales)
    )


def fit_crf(
    vocabulary: pa.Array,
    codes: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    lexicons: Sequence[pa.Array],
) -> LinearChainCRF:
    """Fit a CRF by maximising the L2-regularised log-likelihood until convergence."""
    templates = list(word_features(vocabulary, lexicons))
    words, features = map(np.concatenate, zip(*templates))
    active_features, features = np.unique(features, return_inverse=True)
    one_hot = np.eye(len(lexicons))[labels]
    next_idx = np.setdiff1d(np.arange(len(codes)), offsets)
    transition_counts = one_hot[next_idx - 1].T @ one_hot[next_idx]

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, transitions = np.hsplit(parameters, [len(active_features)])
        scores = _emission_scores(weights, [(words, features)], len(vocabulary))
        scores = (scores - scores.max(axis=1, keepdims=True)).take(codes, axis=0)
        potentials = np.exp(scores)
        exp_transitions = np.exp(transitions)
        forward, backward, scales = forward_backward(
            potentials, exp_transitions, offsets
        )
        loss = (
            np.log(scales).sum()
            - (scores * one_hot).sum()
            - (transitions * transition_counts).sum()
        )
        loss += (
            _REG_PARAM * (np.square(weights).sum() + np.square(transitions).sum()) / 2
        )

        word_errors = (
            np.bincount(codes, error, len(vocabulary))
            for error in (forward * backward - one_hot).T
        )
        weight_grad = np.array(
            [np.bincount(features, error[words]) for error in word_errors]
        )
        messages = (potentials * backward / scales).take(next_idx, axis=0)
        transition_grad = (
            exp_transitions * (forward.take(next_idx - 1, axis=0).T @ messages)
            - transition_counts
        )
        return loss, np.hstack([weight_grad, transition_grad]) + _REG_PARAM * parameters

    log_probs = np.log(
        (transition_counts + 1) / (transition_counts + 1).sum(axis=1, keepdims=True)
    )
    initial_params = np.hstack(
        [np.zeros((len(lexicons), len(active_features))), log_probs - log_probs.mean()]
    )
    # Loss curvature is highest along frequent features, so they get the smallest step sizes.
    occurrences = np.bincount(
        features, np.bincount(codes, minlength=len(vocabulary))[words]
    )
    occurrences = np.hstack(
        [np.tile(occurrences, (len(lexicons), 1)), transition_counts]
    )
    step_sizes = 1 / (_REG_PARAM + np.sqrt(occurrences))
    fitted_params = _minimise(
        loss_and_gradient, initial_params, step_sizes, _TOLERANCE * len(codes)
    )

    weights = np.zeros((len(lexicons), NUM_HASHED_FEATURES + len(lexicons)), np.float32)
    weights[:, active_features], transitions = np.hsplit(
        fitted_params, [len(active_features)]
    )
    return LinearChainCRF(weights, transitions, lexicons)


def _minimise(
    loss_and_gradient: Callable,
    point: np.ndarray,
    step_sizes: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Run L-BFGS until two consecutive steps each reduce the loss by at most `tolerance`.

    A backtracking line search ensures that the loss never increases.
    """
    loss, gradient = loss_and_gradient(point)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    improvements = deque([np.inf], maxlen=2)
    while max(improvements) > tolerance:
        direction, alphas = gradient.copy(), []
        for step, grad_diff in reversed(history):
            alphas.append(np.vdot(step, direction) / np.vdot(step, grad_diff))
            direction -= alphas[-1] * grad_diff
        direction *= step_sizes
        if history:
            step, grad_diff = history[-1]
            direction *= np.vdot(step, grad_diff) / np.vdot(
                grad_diff, step_sizes * grad_diff
            )
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += step * (
                alpha - np.vdot(grad_diff, direction) / np.vdot(step, grad_diff)
            )

        step = -direction / max(np.abs(direction).max(), 1)
        while not (trial := loss_and_gradient(point + step))[0] <= loss:
            step /= 4
        if np.vdot(step, grad_diff := trial[1] - gradient) > 0:
            history.append((step, grad_diff))
        improvements.append(loss - trial[0])
        point, (loss, gradient) = point + step, trial
    return point


def _emission_scores(weights: np.ndarray, templates, vocab_size: int) -> np.ndarray:
    scores = np.zeros((len(weights), vocab_size))
    for word_indices, features in templates:
        for label, label_weights in enumerate(weights):
            scores[label] += np.bincount(
                word_indices, label_weights[features], vocab_size
            )
    return np.ascontiguousarray(scores.T)
