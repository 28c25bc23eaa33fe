"""A binary linear-chain conditional random field (CRF) that operates on batches of sequences.

Each item has one active feature for each of a fixed number of templates. The score of a label sequence is the sum
of the feature weights of the items labelled 1, plus a transition weight for each pair of adjacent labels.
"""

from dataclasses import dataclass

import numpy as np

from tillwatch.llm.fitting import minimize


@dataclass(frozen=True)
class ChainCrf:
    """CRF feature and transition weights. ``transitions[a, b]`` is the weight of label ``b`` following label ``a``."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        offsets: np.ndarray,
        num_features: int,
        l2_penalty: float = 1.0,
    ) -> "ChainCrf":
        """Fit by maximising the L2-regularised log-likelihood. ``features`` has one row of feature indices below
        ``num_features`` per item, and sequence ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``.
        """
        labels = labels.astype(np.int64)
        non_start_indices = np.setdiff1d(np.arange(len(labels)), offsets)
        observed_transitions = np.bincount(
            2 * labels[non_start_indices - 1] + labels[non_start_indices], minlength=4
        )

        def sum_by_feature(item_weights: np.ndarray) -> np.ndarray:
            return np.bincount(
                features.ravel(),
                np.repeat(item_weights, features.shape[1]),
                num_features,
            )

        observed = np.concatenate([sum_by_feature(labels), observed_transitions])

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            log_z, marginals, expected_transitions = cls(
                params[:num_features], params[num_features:].reshape(2, 2)
            ).expectations(features, offsets)
            expected = np.concatenate(
                [sum_by_feature(marginals), expected_transitions.ravel()]
            )
            return (
                log_z - observed @ params + l2_penalty * (params @ params) / 2,
                expected - observed + l2_penalty * params,
            )

        best_params = minimize(objective, np.zeros(num_features + 4), tolerance=1e-5)
        return cls(best_params[:num_features], best_params[num_features:].reshape(2, 2))

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the highest-scoring labels for each sequence using the Viterbi algorithm. Ties go to label 1."""
        emissions = self.weights[features].sum(axis=1).tolist()
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        labels = np.ones(len(emissions), bool)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            if start == end:
                continue
            best_0 = 0.0
            best_1 = emissions[start]
            backpointers = []
            for emission in emissions[start + 1 : end]:
                backpointers.append(
                    (
                        best_1 + trans_10 >= best_0 + trans_00,
                        best_1 + trans_11 >= best_0 + trans_01,
                    )
                )
                best_0, best_1 = (
                    max(best_0 + trans_00, best_1 + trans_10),
                    max(best_0 + trans_01, best_1 + trans_11) + emission,
                )
            path = [best_1 >= best_0]
            for prev_labels in reversed(backpointers):
                path.append(prev_labels[path[-1]])
            labels[start:end] = path[::-1]
        return labels

    def expectations(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the summed log partition functions, each item's marginal probability of label 1, and the expected
        transition counts. Uses the forward-backward algorithm, vectorised across sequences.
        """
        lengths = np.diff(offsets)
        emissions = np.column_stack(
            [np.zeros(len(features)), self.weights[features].sum(axis=1)]
        )
        indices_by_step = [
            offsets[:-1][lengths > step] + step
            for step in range(1, lengths.max(initial=0))
        ]
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for indices in indices_by_step:
            forward[indices] += np.logaddexp.reduce(
                forward[indices - 1, :, None] + self.transitions, axis=1
            )
        for indices in reversed(indices_by_step):
            suffix_scores = backward[indices] + emissions[indices]
            backward[indices - 1] = np.logaddexp.reduce(
                self.transitions + suffix_scores[:, None, :], axis=2
            )
        log_z = np.logaddexp.reduce(forward + backward, axis=1)
        indices = np.concatenate([np.empty(0, np.int64), *indices_by_step])
        suffix_scores = (backward + emissions - log_z[:, None])[indices]
        expected_transitions = np.exp(
            forward[indices - 1, :, None] + self.transitions + suffix_scores[:, None, :]
        ).sum(axis=0)
        marginals = np.exp(forward[:, 1] + backward[:, 1] - log_z)
        return (
            float(log_z[offsets[:-1][lengths > 0]].sum()),
            marginals,
            expected_transitions,
        )
