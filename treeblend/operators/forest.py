"""Batch scoring of packed models over Arrow record batches.

Spark evaluates higher-order functions (``aggregate``/``transform``) outside
whole-stage code generation, one node step at a time, which makes walking
hundreds of trees per row the slowest part of scoring. Here each Arrow batch
of rows walks every tree of a model at once with NumPy: positions form an
(rows x trees) array that moves one level per step. Spark still partitions
the rows; the packed models travel once per executor as a broadcast, and
their size is bounded by the packing limit.

Routing and sums follow ``functions.trees`` exactly: go left when
``x[feat] <= thr``; a leaf keeps its position; predictions add
``weight x output`` tree by tree starting from 0.0, so results are
bit-for-bit those of the column expressions.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

# The batch functions below run in Python workers; ship them by value so
# workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def model_arrays(packed: DataFrame) -> list[dict]:
    """The packed models as flat NumPy arrays, in model_pos order.

    Each model's trees are concatenated; child positions are shifted by the
    tree's offset and -1 marks a leaf.
    """
    models = []
    for row in packed.orderBy("model_pos").collect():
        m = row["model"]
        feat, thr, left, right, value, roots, weights = [], [], [], [], [], [], []
        base, steps = 0, 0
        for t in m["trees"]:
            roots.append(base)
            feat.extend(t["feat"])
            thr.extend(t["thr"])
            left.extend(c + base if c >= 0 else -1 for c in t["left"])
            right.extend(c + base if c >= 0 else -1 for c in t["right"])
            value.extend(t["value"])
            weights.append(float(t["weight"]))
            steps = max(steps, int(t["steps"] or 0))
            base += len(t["feat"])
        scales = np.array([float(s) for s in m["scales"]])
        models.append(
            {
                "model_id": m["model_id"],
                "divisor": np.where(scales == 0.0, 1.0, scales),
                "feat": np.array(feat, dtype=np.int64),
                "thr": np.array(thr, dtype=float),
                "left": np.array(left, dtype=np.int64),
                "right": np.array(right, dtype=np.int64),
                "value": np.array(value, dtype=float),
                "roots": np.array(roots, dtype=np.int64),
                "weights": np.array(weights, dtype=float),
                "steps": steps,
            }
        )
    return models


def feature_matrix(column: pa.Array, width: int) -> np.ndarray:
    """(rows x width) doubles; missing values (null arrays, null or absent elements) are NaN.

    NaN compares false with every threshold, so such values route right,
    exactly as a null comparison does in the column expressions.
    """
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    n = len(column)
    x = np.full((n, width), np.nan)
    lengths = np.minimum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False), width)
    if n and lengths.any():
        starts = column.offsets.to_numpy()[:-1]
        flat = column.values.to_numpy(zero_copy_only=False).astype(float)
        for j in range(width):
            has = lengths > j
            x[has, j] = flat[starts[has] + j]
    return x


def tree_outputs(model: dict, x: np.ndarray) -> np.ndarray:
    """(rows x trees) leaf values reached by the scaled rows ``x``.

    A row sent to a child that the tree lacks stays at the node it has reached.
    """
    n, trees = x.shape[0], len(model["roots"])
    if trees == 0:
        return np.zeros((n, 0))
    pos = np.broadcast_to(model["roots"], (n, trees)).copy()
    rows = np.arange(n)[:, None]
    for _ in range(model["steps"]):
        left, right = model["left"][pos], model["right"][pos]
        if (np.maximum(left, right) < 0).all():
            break
        child = np.where(x[rows, model["feat"][pos]] <= model["thr"][pos], left, right)
        pos = np.where(child < 0, pos, child)
    return model["value"][pos]


def blend(model: dict, outputs: np.ndarray) -> np.ndarray:
    """Sum of weight x output, added tree by tree from 0.0."""
    acc = np.zeros(outputs.shape[0])
    for t, w in enumerate(model["weights"]):
        acc = acc + w * outputs[:, t]
    return acc


def _with_columns(batch: pa.RecordBatch, names: list[str], arrays: list[pa.Array]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(batch.columns) + arrays, names=list(batch.schema.names) + names)


def _score_batches(batches, shared, features: str, width: int):
    models = shared.value
    for batch in batches:
        x = feature_matrix(batch.column(features), width)
        n = x.shape[0]
        for m in models:
            pred = blend(m, tree_outputs(m, x / m["divisor"]))
            yield _with_columns(
                batch,
                ["model_id", "prediction"],
                [pa.array([m["model_id"]] * n, pa.string()), pa.array(pred, pa.float64())],
            )


def _matrix_batches(batches, shared, features: str, width: int, named: bool):
    for batch in batches:
        x = feature_matrix(batch.column(features), width)
        for model in shared.value:
            out = tree_outputs(model, x / model["divisor"])
            offsets = pa.array(np.arange(x.shape[0] + 1, dtype=np.int32) * out.shape[1])
            preds = pa.ListArray.from_arrays(offsets, pa.array(out.reshape(-1), pa.float64()))
            name = {"model_id": pa.array([model["model_id"]] * len(x), pa.string())} if named else {}
            yield _with_columns(batch, [*name, "preds"], [*name.values(), preds])


def _width(models: list[dict]) -> int:
    return int(models[0]["divisor"].size) if models else 0


def score_rows(rows: DataFrame, packed: DataFrame, features: str = "features") -> DataFrame:
    """``rows`` once per packed model, with model_id and prediction."""
    models = model_arrays(packed)
    width = _width(models)
    shared = rows.sparkSession.sparkContext.broadcast(models)
    schema = StructType(list(rows.schema.fields) + [StructField("model_id", StringType()), StructField("prediction", DoubleType())])
    return rows.mapInArrow(lambda it: _score_batches(it, shared, features, width), schema)


def matrix_rows(rows: DataFrame, packed: DataFrame, features: str = "features") -> DataFrame:
    """``rows`` with ``preds``: every tree's output of the one packed model."""
    models = model_arrays(packed)
    if len(models) > 1:
        raise ValueError(f"a prediction matrix takes one model, not {len(models)}")
    return _matrices(rows, models, features, named=False)


def matrix_rows_by_model(rows: DataFrame, packed: DataFrame, features: str = "features") -> DataFrame:
    """``rows`` once per packed model, with model_id and ``preds``."""
    return _matrices(rows, model_arrays(packed), features, named=True)


def matrix_of_trees(rows: DataFrame, trees: list, width: int, features: str = "features") -> DataFrame:
    """``rows`` with ``preds``: the output of each of the grown ``trees`` (``shared_growth.Tree``) on scaled features."""
    roots = np.cumsum([0, *(len(t.n) for t in trees)])
    feat, thr, value = (np.concatenate([getattr(t, name) for t in trees]) for name in ("feature", "threshold", "value"))
    left = np.concatenate([np.array(t.left) + root for t, root in zip(trees, roots)])
    left = np.where(feat < 0, -1, left)
    model = {
        "model_id": "", "divisor": np.ones(width), "feat": np.maximum(feat, 0), "thr": thr, "left": left, "right": np.where(left < 0, -1, left + 1),
        "value": value, "roots": roots[:-1], "weights": np.ones(len(trees)), "steps": max(max(t.depth) for t in trees),
    }
    return _matrices(rows, [model], features, named=False)


def _matrices(rows: DataFrame, models: list[dict], features: str, named: bool) -> DataFrame:
    width = _width(models)
    shared = rows.sparkSession.sparkContext.broadcast(models)
    added = [StructField("model_id", StringType())] * named + [StructField("preds", ArrayType(DoubleType()))]
    return rows.mapInArrow(lambda it: _matrix_batches(it, shared, features, width, named), StructType(list(rows.schema.fields) + added))
