"""Radial-kernel classifiers for tables of any length.

Random Fourier features turn the kernel into plain products of a few hundred numbers.  The classifier is a
least-squares support vector machine on them, which needs the rows only as sums of products.  These are added up once
per fold; every fold and cost is then solved from the same sums.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

WAVES = 200


class RandomFeatures:
    """Cosines whose mean product is close to exp(-width * squared distance), and a constant."""

    def __init__(self, count: int, width: float, waves: int, seed: int):
        rng = np.random.default_rng(seed)
        self.directions = rng.normal(scale=np.sqrt(2 * width), size=(count, waves))
        self.shifts = rng.uniform(0, 2 * np.pi, waves)

    def __call__(self, features: pa.Array, rows: int) -> np.ndarray:
        x = features.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)
        waves = np.cos(x @ self.directions + self.shifts) * np.sqrt(2 / len(self.shifts))
        return np.column_stack([waves, np.ones(rows)])


def kernel_cross_validation(rows: DataFrame, count: int, folds: int, repeats: int, costs: Sequence[float], width: float,
                            waves: int = WAVES, seed: int = 42) -> DataFrame:
    """``(repeat, fold, setting, label, score)``: every row scored, per repeat and cost, by the model of the other folds.

    ``rows`` holds ``class`` (0 or 1), ``features`` (``count`` numbers) and ``folds``, the row's fold in each repeat, from
    1.  ``setting`` counts the costs from 0.  One task solves the folds of a repeat, from one
    square matrix a fold; only the weights reach the driver.
    """
    expand = RandomFeatures(count, width, waves, seed)
    size = waves + 1

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products, targets = np.zeros((repeats, folds, size, size)), np.zeros((repeats, folds, size))
        for batch in batches:
            x, y = expand(batch["features"], len(batch)), 2.0 * batch["class"].to_numpy() - 1
            fold = batch["folds"].flatten().to_numpy().reshape(len(batch), repeats) - 1
            for r in range(repeats):
                for f in np.unique(fold[:, r]):
                    own = x[fold[:, r] == f]
                    products[r, f] += own.T @ own
                    targets[r, f] += own.T @ y[fold[:, r] == f]
        yield pa.RecordBatch.from_pydict({
            "repeat": pa.array(np.repeat(np.arange(repeats), folds), pa.int32()),
            "fold": pa.array(np.tile(np.arange(folds), repeats), pa.int32()),
            "products": [p.tobytes() for p in products.reshape(-1, size, size)],
            "targets": [t.tobytes() for t in targets.reshape(-1, size)]})

    def solve(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products, targets = np.zeros((folds, size, size)), np.zeros((folds, size))
        for batch in parts:
            for f, own, target in zip(*(batch[name] for name in ("fold", "products", "targets"))):
                products[f.as_py()] += np.frombuffer(own.as_buffer()).reshape(size, size)
                targets[f.as_py()] += np.frombuffer(target.as_buffer())
        found = []
        for f in range(folds):
            values, vectors = np.linalg.eigh(products.sum(0) - products[f])
            along = vectors.T @ (targets.sum(0) - targets[f])
            found.append(vectors @ (along[:, None] / (np.maximum(values, 0)[:, None] + 1 / np.asarray(costs))))
        yield pa.RecordBatch.from_pydict({"repeat": pa.array([key[0].as_py()], pa.int32()), "weights": [np.stack(found).tobytes()]})

    rows = rows.select("class", "features", "folds")
    found = rows.mapInArrow(add_up, "repeat int, fold int, products binary, targets binary").groupBy("repeat").applyInArrow(
        solve, "repeat int, weights binary").toArrow().sort_by("repeat")
    weights = np.stack([np.frombuffer(w.as_buffer()) for w in found["weights"]]).reshape(repeats, folds, size, len(costs))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, label = expand(batch["features"], len(batch)), batch["class"].to_numpy()
            fold = batch["folds"].flatten().to_numpy().reshape(len(batch), repeats)
            for r in range(repeats):
                for f in np.unique(fold[:, r]):
                    own = fold[:, r] == f
                    found = x[own] @ weights[r, f - 1]
                    n, cells = int(own.sum()), found.size
                    yield pa.RecordBatch.from_pydict({
                        "repeat": np.full(cells, r + 1, np.int32), "fold": np.full(cells, f, np.int32),
                        "setting": np.tile(np.arange(len(costs), dtype=np.int32), n),
                        "label": np.repeat(label[own], len(costs)).astype(np.int32), "score": found.ravel()})

    return rows.mapInArrow(
        score, "repeat int, fold int, setting int, label int, score double")
