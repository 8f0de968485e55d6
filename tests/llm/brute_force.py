"""Brute-force connected components computed from a dense adjacency matrix."""

import numpy as np


def find_min_reachable_ids(
    ids: list[int | None], adjacency: np.ndarray
) -> list[int | None]:
    """Return the minimum non-null id in each row's connected component."""
    labels = np.arange(len(ids))
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, labels[:, None])
        .min(axis=1)
        .clip(max=labels),
        labels,
    ):
        labels = new_labels
    min_id_by_label = {}
    for row_id, label in sorted(
        pair for pair in zip(ids, labels, strict=True) if pair[0] is not None
    ):
        min_id_by_label.setdefault(label, row_id)
    return [min_id_by_label.get(label) for label in labels]
