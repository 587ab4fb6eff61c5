"""Small brute-force NumPy versions of the distance-based operators."""

from __future__ import annotations

import numpy as np


def pairwise(x: np.ndarray) -> np.ndarray:
    diff = x[:, None, :] - x[None, :, :]
    return np.sqrt((diff * diff).sum(-1))


def dbscan(keys, x: np.ndarray, eps: float, min_samples: int) -> np.ndarray:
    """Exact DBSCAN labels with clusters numbered by their smallest core
    (key, features) and borders joining the smallest neighbouring cluster."""
    n = len(x)
    d = pairwise(x)
    near = d <= eps
    core = near.sum(1) >= min_samples
    parent = list(range(n))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    idx = np.where(core)[0]
    for i in idx:
        for j in idx[near[i, idx]]:
            ri, rj = find(i), find(j)
            if ri != rj:
                parent[ri] = rj
    groups = {}
    for i in idx:
        groups.setdefault(find(i), []).append(i)
    order = sorted(groups.values(), key=lambda members: min((keys[i], *x[i]) for i in members))
    label = np.full(n, -1)
    for c, members in enumerate(order):
        label[members] = c
    out = label.copy()
    for i in np.where(~core)[0]:
        nb = [label[j] for j in idx[near[i, idx]]]
        out[i] = min(nb) if nb else -1
    return out


def kth_distance(x: np.ndarray, k: int) -> np.ndarray:
    d = np.sort(pairwise(x), axis=1)
    return d[:, min(k, len(x)) - 1]
