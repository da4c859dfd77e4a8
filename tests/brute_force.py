"""Brute-force reference implementations for results that SQL cannot express."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable

import numpy as np
import pyarrow.parquet as pq


def rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def usable(
    data_dir: str, table: str = "time_series", key: str = "series_id"
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids of the valid series in ascending order, and their raw points."""
    versions_by_id = defaultdict(dict)
    for row in rows(data_dir, table):
        versions_by_id[row[key]][repr(row)] = np.array(row["points"] or [], dtype=float)
    unique = {
        row_id: next(iter(versions.values()))
        for row_id, versions in sorted(versions_by_id.items())
        if len(versions) == 1
    }
    valid = {
        row_id: p
        for row_id, p in unique.items()
        if len(p) == 256 and np.isfinite(p).all() and p.min() < p.max()
    }
    return np.array(list(valid), dtype=np.int64), np.array(
        list(valid.values())
    ).reshape(-1, 256)


def shapes(
    data_dir: str, table: str = "time_series", key: str = "series_id"
) -> tuple[np.ndarray, np.ndarray]:
    ids, points = usable(data_dir, table, key)
    return ids, znormalize(points)


def query_shapes(data_dir: str) -> tuple[np.ndarray, np.ndarray]:
    return shapes(data_dir, "query_series", "query_id")


def znormalize(points: np.ndarray) -> np.ndarray:
    return (points - points.mean(axis=1, keepdims=True)) / points.std(
        axis=1, keepdims=True
    )


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.array([np.linalg.norm(right - row, axis=1) for row in left]).round(6)


def sketches(data_dir: str, z: np.ndarray) -> np.ndarray:
    vectors = sorted(
        rows(data_dir, "projection_vectors"), key=lambda row: row["vector_no"]
    )
    return z @ np.array([row["weights"] for row in vectors]).T


def cells(data_dir: str, z: np.ndarray, width: float = 2) -> np.ndarray:
    values = sketches(data_dir, z)
    return (np.trunc(values / width) - (values < 0)).astype(int).reshape(-1, 15, 2)


def votes(left_cells: np.ndarray, right_cells: np.ndarray) -> np.ndarray:
    return np.array(
        [(right_cells == row).all(axis=2).sum(axis=1) for row in left_cells]
    )


def warped(a: np.ndarray, b: np.ndarray, max_shift: int = 8) -> float:
    a, b = a.tolist(), b.tolist()
    cost = defaultdict(lambda: np.inf, {(-1, -1): 0.0})
    for i in range(len(a)):
        for j in range(max(0, i - max_shift), min(len(b), i + max_shift + 1)):
            cost[i, j] = (a[i] - b[j]) ** 2 + min(
                cost[i - 1, j], cost[i, j - 1], cost[i - 1, j - 1]
            )
    return round(cost[len(a) - 1, len(b) - 1] ** 0.5, 6)


def labels(data_dir: str) -> dict[int, str]:
    classes_by_id = defaultdict(set)
    for row in rows(data_dir, "series_labels"):
        if row["shape_class"] is not None:
            classes_by_id[row["series_id"]].add(row["shape_class"])
    return {
        series_id: classes.pop()
        for series_id, classes in classes_by_id.items()
        if len(classes) == 1
    }


def propagate_labels(data_dir: str) -> set[tuple]:
    ids, z = shapes(data_dir)
    adjacency = votes(cells(data_dir, z), cells(data_dir, z)) > 9
    labeled = {series_id: (label, 0) for series_id, label in labels(data_dir).items()}
    for step in range(1, len(ids) + 1):
        newly_labeled = {}
        for series_id, neighbor_mask in zip(ids, adjacency, strict=True):
            counts = Counter(
                labeled[neighbor][0]
                for neighbor in ids[neighbor_mask]
                if neighbor in labeled
            )
            if counts and series_id not in labeled:
                newly_labeled[series_id] = (
                    min(
                        (-count, label.encode(), label)
                        for label, count in counts.items()
                    )[2],
                    step,
                )
        if not newly_labeled:
            break
        labeled.update(newly_labeled)
    return {(series_id, *labeled.get(series_id, (None, None))) for series_id in ids}


def farthest_first(data_dir: str, count: int = 16) -> list[tuple]:
    ids, z = shapes(data_dir)
    selected, selection_distances = [0], [None]
    while (
        len(selected) < count
        and (min_distances := distances(z[selected], z).min(axis=0)).max() > 0
    ):
        selected.append(min_distances.argmax())
        selection_distances.append(min_distances.max())
    cluster_sizes = np.bincount(distances(z[selected], z).argmin(axis=0))
    return list(
        zip(
            range(1, count + 1),
            ids[selected],
            selection_distances,
            cluster_sizes,
            strict=False,
        )
    )


def best_k_means_cost(z: np.ndarray, count: int, restarts: int = 10) -> float:
    """Return the lowest sum of squared distances over several k-means++ runs."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return np.maximum(
            (z**2).sum(axis=1)[:, None]
            - 2 * z @ centroids.T
            + (centroids**2).sum(axis=1),
            0,
        )

    def run_k_means(rng: np.random.Generator) -> float:
        centroids = z[[rng.integers(len(z))]]
        while len(centroids) < count:
            costs = squared_distances(centroids).min(axis=1)
            centroids = np.vstack(
                [centroids, z[rng.choice(len(z), p=costs / costs.sum())]]
            )
        for _ in range(30):
            assignments = squared_distances(centroids).argmin(axis=1)
            centroids = np.array(
                [
                    z[assignments == cluster].mean(axis=0)
                    for cluster in np.unique(assignments)
                ]
            )
        return squared_distances(centroids).min(axis=1).sum()

    return min(run_k_means(np.random.default_rng(seed)) for seed in range(restarts))


def components(edges: Iterable[tuple[int, int]]) -> set[frozenset]:
    component_by_node: dict[int, frozenset] = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())
