"""Independent NumPy reference implementation of the daily model and its metrics."""

import numpy as np
import pandas as pd

NUMERIC_FEATURES = [
    "day_of_week",
    "month",
    "attacks_prev_1d",
    "attacks_prev_7d",
    "attacks_prev_30d",
    "days_since_last_attack",
]


class ReferenceLogisticRegression:
    """L2-regularized logistic regression, solved to machine precision with Newton's method."""

    def __init__(self, rows: pd.DataFrame):
        self.rows = rows = rows.dropna(subset="target_next_24h")
        self.oblasts = sorted(set(rows.oblast))
        self.medians = rows[NUMERIC_FEATURES].median()
        imputed = rows[NUMERIC_FEATURES].fillna(self.medians)
        self.means = imputed.mean()
        self.scales = imputed.std(ddof=0).replace(0, 1)

        features = self._inputs(rows)
        targets = rows.target_next_24h.to_numpy()
        self.weights = np.zeros(features.shape[1])
        penalty_mask = np.append(np.ones(features.shape[1] - 1), 0)
        for _ in range(20):
            probs = 1 / (1 + np.exp(-features @ self.weights))
            gradient = features.T @ (probs - targets) + penalty_mask * self.weights
            hessian = (features.T * (probs * (1 - probs))) @ features + np.diag(
                penalty_mask
            )
            self.weights -= np.linalg.solve(hessian, gradient)

    def predict(self, rows):
        return 1 / (1 + np.exp(-self._inputs(rows) @ self.weights))

    def _inputs(self, rows):
        one_hot = rows.oblast.to_numpy()[:, None] == np.array(self.oblasts)
        numeric = (
            rows[NUMERIC_FEATURES].fillna(self.medians) - self.means
        ) / self.scales
        return np.column_stack([one_hot, numeric, np.ones(len(rows))]).astype(float)


def compute_reference_metrics(targets, scores):
    """Compute each metric from its definition, using brute-force pairwise comparisons."""
    targets, scores = np.asarray(targets), np.asarray(scores)
    pos_scores = scores[targets == 1][:, None]
    neg_scores = scores[targets == 0]
    return {
        "test_rows": len(targets),
        "positives": len(pos_scores),
        "brier_score": np.mean((scores - targets) ** 2),
        "average_precision": np.mean(
            [targets[scores >= threshold].mean() for threshold in pos_scores]
        ),
        "roc_auc": np.mean(pos_scores > neg_scores)
        + np.mean(pos_scores == neg_scores) / 2,
        "balanced_accuracy": (np.mean(pos_scores >= 0.5) + np.mean(neg_scores < 0.5))
        / 2,
    }
