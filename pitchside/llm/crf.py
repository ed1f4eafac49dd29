"""A linear-chain conditional random field (CRF) with two tags: inside or outside a span.

With two tags, the four transition weights reduce to a bias and one inside-to-inside weight (`stay_bonus`). Sequences
are concatenated and processed as one array, with `is_first` marking the sequence boundaries.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pandas as pd

_MAX_LOG_ODDS = 30
_MAX_ITERATIONS = 200
_LBFGS_HISTORY_SIZE = 8
# Stop once the relative decrease in loss falls below this tolerance.
_CONVERGENCE_TOLERANCE = 1e-4
# L2 penalties on the bias and the inside-to-inside transition weight.
_SHARED_PENALTIES = (1e-3, 1.0)


class _FeatureTemplate(NamedTuple):
    """A feature template: the slice `part` of the token at offset `shift`, and the L2 penalty on its weights."""

    shift: int
    part: slice
    penalty: float


# The token itself is the main feature. Affixes and neighbours are regularised more heavily, so they need more evidence.
_FEATURE_TEMPLATES = (
    _FeatureTemplate(0, slice(None), 0.01),
    _FeatureTemplate(0, slice(None, 5), 0.1),
    _FeatureTemplate(0, slice(-3, None), 1.0),
    _FeatureTemplate(-1, slice(None), 1.0),
    _FeatureTemplate(1, slice(None), 1.0),
)


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve r[t] = (a[t] + b[t] r[t-1]) / (1 + c[t] r[t-1]) with initial value r = 0.

    Two consecutive steps compose into one step of the same form, so recursively halving the chain takes O(n) work
    in O(log n) array operations.
    """
    if len(a) < 2:
        return a.copy()
    even = slice(0, len(a) - 1, 2)
    odd = slice(1, None, 2)
    scale = 1 / (1 + c[odd] * a[even])
    result = np.empty_like(a)
    result[odd] = _solve_recurrence(
        (a[odd] + b[odd] * a[even]) * scale,
        (a[odd] * c[even] + b[odd] * b[even]) * scale,
        (c[even] + c[odd] * b[even]) * scale,
    )
    previous = result[1:-1:2]
    result[0], result[2::2] = a[0], (a[2::2] + b[2::2] * previous) / (
        1 + c[2::2] * previous
    )
    return result


class Posterior(NamedTuple):
    """Marginal probabilities that each token is `inside` and that `both` it and the next are, plus log Z."""

    inside: np.ndarray
    both: np.ndarray
    log_normaliser: float


def forward_backward(
    scores: np.ndarray, is_first: np.ndarray, transition_weight: float
) -> Posterior:
    """Marginalise over all tag sequences, given each token's score for the inside tag.

    Forward and backward messages are stored as inside-to-outside odds to avoid overflow and underflow.
    """
    emission = np.exp(np.clip(scores, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    transition = np.exp(transition_weight)
    has_prev = (~is_first).astype(float)
    has_next = np.roll(has_prev, -1)
    forward = _solve_recurrence(emission, emission * transition * has_prev, has_prev)
    backward = _solve_recurrence(
        emission[::-1], (emission * transition * has_next)[::-1], has_next[::-1]
    )[::-1]
    odds = forward * backward / emission
    pairwise = transition * forward[:-1] * backward[1:]
    pairwise = has_prev[1:] * pairwise / (1 + forward[:-1] + backward[1:] + pairwise)
    return Posterior(odds / (1 + odds), pairwise, np.log1p(forward).sum())


def _minimise(
    objective: Callable[[np.ndarray], tuple], params: np.ndarray
) -> np.ndarray:
    """Minimise a convex loss with L-BFGS. `objective` returns the loss, gradient and diagonal Hessian estimate.

    Steps are preconditioned by that diagonal, so the weights of rare tokens converge as fast as those of common ones.
    """
    (loss, gradient, hessian_diag), history = objective(params), deque(
        maxlen=_LBFGS_HISTORY_SIZE
    )
    for _ in range(_MAX_ITERATIONS):
        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        step /= hessian_diag
        if history:
            param_delta, grad_delta = history[-1]
            step *= (
                param_delta @ grad_delta / (grad_delta @ (grad_delta / hessian_diag))
            )
        for param_delta, grad_delta in history:
            step += (
                alphas.pop() - grad_delta @ step / (param_delta @ grad_delta)
            ) * param_delta
        while (trial := objective(params + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        history.append((step, trial[1] - gradient))
        params, improvement, (loss, gradient, hessian_diag) = (
            params + step,
            loss - trial[0],
            trial,
        )
        if improvement <= _CONVERGENCE_TOLERANCE * loss:
            break
    return params


def _encode_sequences(
    sequences: list[list[str]],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Concatenate the sequences and return the token ids, the vocabulary and a mask of sequence starts."""
    token_ids, vocab = pd.factorize(
        np.array([token for tokens in sequences for token in tokens], object)
    )
    is_first = np.zeros(len(token_ids) + 1, bool)
    is_first[np.cumsum([0, *map(len, sequences)])] = True
    return token_ids, vocab, is_first[:-1]


def _parts(vocab: np.ndarray, template: _FeatureTemplate) -> np.ndarray:
    is_full_token = template.part == slice(None)
    return (
        vocab
        if is_full_token
        else np.array([token[template.part] for token in vocab], object)
    )


def _extract_features(
    feature_vocabs: list[pd.Index],
    token_ids: np.ndarray,
    vocab: np.ndarray,
    is_first: np.ndarray,
) -> list[np.ndarray]:
    """Return each token's feature id per template: a 1-based index into the feature vocabulary, or 0 if absent."""
    features = []
    for template, feature_vocab in zip(_FEATURE_TEMPLATES, feature_vocabs):
        feature_ids = np.roll(
            (feature_vocab.get_indexer(_parts(vocab, template)) + 1)[token_ids],
            -template.shift,
        )
        if template.shift:
            feature_ids[is_first if template.shift < 0 else np.roll(is_first, -1)] = 0
        features.append(feature_ids)
    return features


@dataclass(frozen=True)
class SpanTagger:
    """A fitted CRF: per-template feature vocabularies and weights, the bias and the inside-to-inside weight."""

    known: list[pd.Index]
    weights: list[np.ndarray]
    bias: float
    stay_bonus: float

    @classmethod
    def fit(cls, sequences: list[list[str]], tags: np.ndarray) -> Self:
        """Maximise the penalised likelihood of the concatenated tags. If none is true, the model predicts no spans."""
        token_ids, vocab, is_first = _encode_sequences(sequences)
        feature_vocabs = [
            pd.Index(pd.unique(_parts(vocab, template)), object)
            for template in _FEATURE_TEMPLATES
        ]
        sizes = [len(feature_vocab) + 1 for feature_vocab in feature_vocabs]
        if not tags.any():
            return cls(
                feature_vocabs, [np.zeros(size) for size in sizes], -_MAX_LOG_ODDS, 0.0
            )
        features = _extract_features(feature_vocabs, token_ids, vocab, is_first)
        n_inside_pairs = np.count_nonzero(tags[:-1] & tags[1:] & ~is_first[1:])
        penalties = np.append(
            np.repeat([template.penalty for template in _FEATURE_TEMPLATES], sizes),
            _SHARED_PENALTIES,
        )

        def sum_by_feature(
            token_values: np.ndarray, transition_value: float
        ) -> np.ndarray:
            sums = [
                np.append(0, np.bincount(ids, token_values, size)[1:])
                for ids, size in zip(features, sizes)
            ]
            return np.concatenate([*sums, [token_values.sum(), transition_value]])

        def objective(params: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
            *weights, (bias, transition_weight) = np.split(params, np.cumsum(sizes))
            scores = bias + sum(weight[ids] for weight, ids in zip(weights, features))
            p_inside, p_both, log_z = forward_backward(
                scores, is_first, transition_weight
            )
            log_likelihood = (
                np.minimum(scores[tags], _MAX_LOG_ODDS).sum()
                + transition_weight * n_inside_pairs
                - log_z
            )
            return (
                penalties @ params**2 / 2 - log_likelihood,
                penalties * params
                + sum_by_feature(p_inside - tags, p_both.sum() - n_inside_pairs),
                penalties
                + sum_by_feature(p_inside * (1 - p_inside), p_both @ (1 - p_both)),
            )

        initial_params = np.append(np.zeros(sum(sizes)), [np.log(tags.mean()), 0.0])
        *weights, (bias, transition_weight) = np.split(
            _minimise(objective, initial_params), np.cumsum(sizes)
        )
        return cls(feature_vocabs, weights, float(bias), float(transition_weight))

    def marginals(self, sequences: list[list[str]]) -> list[np.ndarray]:
        """Return each token's probability of being inside a span, as one array per sequence."""
        token_ids, vocab, is_first = _encode_sequences(sequences)
        features = _extract_features(self.known, token_ids, vocab, is_first)
        scores = self.bias + sum(
            weight[ids] for weight, ids in zip(self.weights, features)
        )
        p_inside = forward_backward(scores, is_first, self.stay_bonus).inside
        return np.split(
            p_inside, np.cumsum([len(tokens) for tokens in sequences[:-1]], dtype=int)
        )
