"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, 2001).

The score of a label sequence is the sum of ``features @ weights`` over positions labelled 1, plus
``transitions[a][b]`` for each transition from label a to label b.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

_STEP_SIZE, _MOMENTUM, _MEMORY = 0.15, 0.9, 0.99


@dataclass(frozen=True)
class ChainModel:
    weights: tuple[float, ...]
    transitions: tuple[tuple[float, float], tuple[float, float]]

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely labels using Viterbi decoding. Consecutive ``offsets`` delimit each sequence."""
        scores = (features * self.weights).sum(axis=1).tolist()
        (trans_00, trans_01), (trans_10, trans_11) = np.array(self.transitions).tolist()
        labels = [False] * len(scores)
        for start, stop in pairwise(offsets.tolist()):
            if start == stop:
                continue
            best_0 = 0.0
            best_1 = scores[start]
            backpointers = []
            for score in scores[start + 1 : stop]:
                scores_to_0 = (best_0 + trans_00, best_1 + trans_10)
                scores_to_1 = (best_0 + trans_01, best_1 + trans_11)
                backpointers.append(
                    (scores_to_0[1] >= scores_to_0[0], scores_to_1[1] >= scores_to_1[0])
                )
                best_0 = max(scores_to_0)
                best_1 = max(scores_to_1) + score
            labels[stop - 1] = best_1 >= best_0
            for i in range(stop - 2, start - 1, -1):
                labels[i] = backpointers[i - start][labels[i + 1]]
        return np.array(labels, dtype=bool)


def _likelihood_gradient(
    parameters: np.ndarray, features: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return observed minus expected feature counts, using the forward-backward algorithm for the expectations."""
    weights = parameters[:-4]
    transitions = np.exp(parameters[-4:].reshape(2, 2))
    margin = np.tanh(np.einsum("ctf,f->tc", features, weights).clip(-30, 30) / 2)
    emissions = np.stack([1 - margin, 1 + margin], axis=-1)

    def normalize(values: np.ndarray) -> np.ndarray:
        return values / (values[..., :1] + values[..., 1:])

    forward = [normalize(emissions[0])]
    backward = [np.ones_like(emissions[0])]
    for step in range(1, len(emissions)):
        forward.append(
            normalize(
                np.einsum("ca,ab->cb", forward[-1], transitions) * emissions[step]
            )
        )
        backward.append(
            normalize(
                np.einsum("cb,ab->ca", backward[-1] * emissions[-step], transitions)
            )
        )
    forward = np.array(forward)
    backward = np.array(backward[::-1])

    marginal_1 = normalize(forward * backward)[..., 1].T
    prefix_scores = forward[:-1]
    suffix_scores = (emissions * backward)[1:]
    normalizers = np.einsum("tca,ab,tcb->tc", prefix_scores, transitions, suffix_scores)
    expected_transitions = transitions * np.einsum(
        "tca,tcb->ab", prefix_scores / normalizers[..., None], suffix_scores
    )
    observed_transitions = np.bincount(
        (2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4
    )
    return np.concatenate(
        [
            np.einsum("ct,ctf->f", labels - marginal_1, features),
            observed_transitions - expected_transitions.ravel(),
        ]
    )


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    prior: ChainModel,
    prior_variance: float = 4.0,
    steps: int = 150,
) -> ChainModel:
    """Fit a CRF to equal-length sequences by maximising the conditional likelihood with Adam.

    The parameters are regularised by a Gaussian prior centred on ``prior``. ``features`` has shape
    (sequences, positions, features) and ``labels`` has shape (sequences, positions).
    """
    prior_mean = np.concatenate([prior.weights, np.ravel(prior.transitions)])
    parameters = prior_mean
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, steps + 1):
        gradient = (
            _likelihood_gradient(parameters, features, labels)
            - (parameters - prior_mean) / prior_variance
        )
        first_moment = _MOMENTUM * first_moment + (1 - _MOMENTUM) * gradient
        second_moment = _MEMORY * second_moment + (1 - _MEMORY) * gradient**2
        update = (
            first_moment
            / (1 - _MOMENTUM**step)
            / (np.sqrt(second_moment / (1 - _MEMORY**step)) + 1e-9)
        )
        parameters = parameters + _STEP_SIZE * (1 - step / (steps + 1)) * update
    return ChainModel(
        tuple(parameters[:-4].tolist()),
        tuple(map(tuple, parameters[-4:].reshape(2, 2).tolist())),
    )
