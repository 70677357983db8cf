"""Brute-force reference implementations of the library's algorithms."""

from collections.abc import Sequence


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[j - 1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def nearest(edges: Sequence[tuple], sources: dict) -> dict:
    """Map each reachable node to its nearest source's (distance, label), breaking ties by smallest label."""
    directed_edges = [*edges, *[(b, a) for a, b in edges]]
    visited = {node: (0, label) for node, label in sources.items()}
    while frontier := sorted(
        (visited[a], b) for a, b in directed_edges if a in visited and b not in visited
    ):
        for (distance, label), node in frontier:
            visited.setdefault(node, (distance + 1, label))
    return visited


def components(edges: Sequence[tuple]) -> list[list]:
    """Return the connected components with at least two nodes, each as a sorted list."""
    result = []
    unvisited = {node for a, b in edges if a != b for node in (a, b)}
    while unvisited:
        result.append(sorted(nearest(edges, {min(unvisited): ""})))
        unvisited -= set(result[-1])
    return result


def area_under_roc(scores_and_labels: Sequence[tuple[float, bool]]) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    positives = [score for score, label in scores_and_labels if label]
    negatives = [score for score, label in scores_and_labels if not label]
    return sum((p > n) + (p == n) / 2 for p in positives for n in negatives) / (
        len(positives) * len(negatives)
    )
