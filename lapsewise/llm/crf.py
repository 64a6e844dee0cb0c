"""Batched exact inference for linear-chain CRFs (Lafferty, McCallum and Pereira, 2001)."""

import numpy as np


def forward_backward(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal label probabilities at each position and the expected transition counts.

    `scores` has one row per label and one column per position of the concatenated sequences of the given `lengths`.
    `transitions[i, j]` scores label `j` following label `i`. Step `t` advances all sequences longer than `t`.
    """
    starts = (np.cumsum(lengths) - lengths)[np.argsort(-lengths)]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_indices = [starts[:n_active] + t for t, n_active in enumerate(active_counts)]
    emission_weights = np.exp(scores - scores.max(axis=0))
    transition_weights = np.exp(transitions - transitions.max())
    emissions = [emission_weights.take(indices, axis=1) for indices in step_indices]

    alphas = []
    for emission in emissions:
        alpha = (
            emission * (transition_weights.T @ alphas[-1][:, : emission.shape[1]])
            if alphas
            else emission
        )
        alphas.append(alpha / alpha.sum(axis=0))

    marginals = np.empty_like(emission_weights)
    pair_sums = np.zeros_like(transition_weights)
    next_message = emission_weights[:, :0]
    for indices, emission, alpha in zip(
        step_indices[::-1], emissions[::-1], alphas[::-1]
    ):
        n_continuing = next_message.shape[1]
        beta = np.ones_like(alpha)
        beta[:, :n_continuing] = transition_weights @ next_message
        normaliser = (alpha * beta).sum(axis=0)
        pair_sums += (
            alpha[:, :n_continuing] / normaliser[:n_continuing] @ next_message.T
        )
        beta /= normaliser
        marginals[:, indices], next_message = alpha * beta, emission * beta
    return marginals, pair_sums * transition_weights
