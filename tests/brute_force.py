"""Brute-force reference implementations of computations that the library runs at scale."""

from collections.abc import Sequence


def levenshtein(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_costs, costs = costs, [i]
        for j, char_b in enumerate(b):
            costs.append(
                min(
                    prev_costs[j] + (char_a != char_b),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def compute_roc_auc(labels_and_scores: Sequence[tuple[int, float]]) -> float:
    """Return the probability that a positive example scores above a negative one, counting ties as 0.5."""
    positives, negatives = (
        [score for label, score in labels_and_scores if label == target]
        for target in (1, 0)
    )
    u_statistic = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return u_statistic / (len(positives) * len(negatives))


def is_within_rank_error(
    estimate: float, values: Sequence[float], quantile: float, error: float
) -> bool:
    n_lt = sum(value < estimate for value in values)
    n_le = sum(value <= estimate for value in values)
    return (
        n_le > n_lt
        and n_lt <= (quantile + error) * len(values) + 1
        and n_le >= (quantile - error) * len(values) - 1
    )
