"""A generative label model that combines noisy labeling functions into probabilistic labels.

Each labeling function (LF) either fires or abstains. Given the latent label, the LFs form a tree in
which each depends on one parent, so correlated LFs do not count as independent evidence.
Expectation maximization learns the tree (Chow and Liu, 1968) and each LF's firing rates under both
labels from the frequency of each vote pattern. Known labels anchor the fit.
"""

from dataclasses import dataclass

import numpy as np

UNKNOWN = -1

# Prior firing rates and their pseudo-count, in documents: an LF fires on few clean documents
# and on a moderate fraction of the others.
_PRIOR_RATES = np.array([0.002, 0.1])
_PRIOR_WEIGHT = 2.0

# Cap on the total weight of unlabeled rows, relative to labeled rows. Without it, in a large
# corpus, the latent label would drift to whatever best explains the correlations between LFs.
_MAX_UNKNOWN_WEIGHT = 0.5

_MAX_STEPS = 200


def _count_vote_pairs(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return weighted co-occurrence counts indexed by (label, LF i, LF j, vote i, vote j)."""
    one_hot = (
        np.stack([~votes, votes], axis=2).reshape(len(votes), 2 * votes.shape[1]) * 1.0
    )
    counts = np.stack(
        [(one_hot.T * label_weights) @ one_hot for label_weights in weights]
    )
    return counts.reshape(2, votes.shape[1], 2, votes.shape[1], 2).transpose(
        0, 1, 3, 2, 4
    )


def _learn_dependencies(counts: np.ndarray, max_edges: int) -> np.ndarray:
    """Return each LF's parent (itself if a root), maximizing conditional mutual information."""
    counts = counts + 1e-9
    marginal_product = counts.sum(4, keepdims=True) * counts.sum(3, keepdims=True)
    gains = (
        counts * np.log(counts * counts.sum((3, 4), keepdims=True) / marginal_product)
    ).sum((0, 3, 4))
    parents = np.arange(len(gains))
    best_gain = np.ones(len(gains))
    unvisited = np.ones(len(gains), bool)
    while unvisited.any():
        node = np.argmax(np.where(unvisited, best_gain, -np.inf))
        unvisited[node] = False
        is_better = unvisited & (gains[node] > best_gain)
        parents[is_better], best_gain[is_better] = node, gains[node, is_better]
    pruned = np.argsort(-best_gain, kind="stable")[max_edges:]
    parents[pruned] = pruned
    return parents


@dataclass(frozen=True)
class LabelModel:
    """Fitted class prior, LF dependency structure and per-LF parameters."""

    prevalence: float
    parents: np.ndarray
    # Firing probability, indexed by (label, LF, parent's vote).
    rates: np.ndarray
    # Precision of each LF: the fraction of its votes that are correct.
    accuracies: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, labels: np.ndarray, counts: np.ndarray
    ) -> "LabelModel":
        """Fit on distinct vote patterns, each with its label (or ``UNKNOWN``) and its count.

        Dependency edges can absorb the signal of the latent label, so trees with increasing edge
        counts are fitted and the best is selected by the extended Bayesian information criterion.
        """
        is_labeled = labels != UNKNOWN
        weights = counts.astype(float)
        initial_probs = np.where(is_labeled, labels, 1 - 0.6 ** votes.sum(axis=1))
        initial_weights = np.stack([1 - initial_probs, initial_probs]) * weights
        if {0, 1} <= set(labels):
            initial_weights = initial_weights * is_labeled
            unlabeled_scale = (
                _MAX_UNKNOWN_WEIGHT
                * initial_weights.sum()
                / max(weights[~is_labeled].sum(), 1)
            )
            weights = np.where(is_labeled, weights, weights * min(unlabeled_scale, 1))

        label_mask = np.stack([labels != 1, labels != 0])
        scored_models = []
        edge_penalty = np.log(weights.sum() + 2) + 2 * np.log(votes.shape[1])
        for max_edges in range(votes.shape[1]):
            label_weights = initial_weights
            log_likelihood = -np.inf
            for _ in range(_MAX_STEPS):
                model = cls._most_likely(votes, label_weights, max_edges)
                joint = model._joint(votes) * label_mask
                label_weights = joint / joint.sum(axis=0) * weights
                previous = log_likelihood
                log_likelihood = weights @ np.log(joint.sum(axis=0))
                if abs(log_likelihood - previous) < 1e-3:
                    break
            n_edges = np.count_nonzero(model.parents != np.arange(votes.shape[1]))
            scored_models.append((log_likelihood - n_edges * edge_penalty, model))
            if n_edges < max_edges:
                break
        return max(scored_models, key=lambda scored: scored[0])[1]

    @classmethod
    def _most_likely(
        cls, votes: np.ndarray, weights: np.ndarray, max_edges: int
    ) -> "LabelModel":
        pair_counts = _count_vote_pairs(votes, weights)
        lf_idx = np.arange(votes.shape[1])
        parents = _learn_dependencies(pair_counts, max_edges)
        n_fired = weights @ votes
        totals = weights.sum(axis=1)
        prior = _PRIOR_WEIGHT * _PRIOR_RATES[:, None]
        marginal = ((n_fired + prior) / (totals[:, None] + _PRIOR_WEIGHT))[..., None]
        by_parent = pair_counts[:, parents, lf_idx]
        conditional = (by_parent[..., 1] + _PRIOR_WEIGHT * marginal) / (
            by_parent.sum(3) + _PRIOR_WEIGHT
        )
        return cls(
            float((totals[1] + 0.1) / (totals.sum() + 1)),
            parents,
            np.where((parents == lf_idx)[:, None], marginal, conditional),
            (n_fired[1] + 0.5) / (n_fired.sum(axis=0) + 1),
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        joint = self._joint(votes)
        return joint[1] / joint.sum(axis=0)

    def _joint(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint probability of each label and each row of votes."""
        fire_probs = self.rates[
            :, np.arange(len(self.parents)), votes[:, self.parents].astype(int)
        ]
        priors = [[1 - self.prevalence], [self.prevalence]]
        return np.where(votes, fire_probs, 1 - fire_probs).prod(axis=2) * priors
