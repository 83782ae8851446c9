"""Boosted tree ensembles as Spark column expressions.

A model is given as parameter tables (``tree_models`` and ``tree_nodes``).
It is small and fixed, so it is loaded once on the Spark driver, its nodes
are numbered densely and its depth is measured.  The model
then travels as one row of node arrays, broadcast to the rows being scored,
and a small array expression walks each tree from its root for ``depth``
levels and adds the leaf values in tree order.  The expression does not grow
with the model, so planning stays fast however many trees there are.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class TreeEnsemble:
    model_id: str
    base_score: float
    left_on_equal: bool
    lag_offset: int | None
    # tree_id -> node_id -> (feature, threshold, left_id, right_id, value)
    trees: dict[int, dict[int, tuple]] = field(default_factory=dict)

    def packed(self) -> dict:
        """The model as dense node arrays: position-indexed feature, threshold,
        left, right and value, the root position of each tree, and the depth.

        Leaves point to themselves (feature 0, threshold +inf), so a walk
        needs no leaf test; a model that goes left on ``<=`` gets each
        threshold raised to the next double, which sends the same rows left
        under ``<``.
        """
        feat, thr, left, right, value, roots = [], [], [], [], [], []
        pos: dict[tuple[int, int], int] = {}
        for tree_id in sorted(self.trees):
            for node_id in sorted(self.trees[tree_id]):
                pos[(tree_id, node_id)] = len(pos)
        depth = 0
        for tree_id in sorted(self.trees):
            nodes = self.trees[tree_id]
            # A broken tree (no root, a missing child) walks to null, so the
            # prediction is null rather than silently wrong.
            roots.append(pos.get((tree_id, 0), MISSING))
            for node_id in sorted(nodes):
                f, t, l, r, v = nodes[node_id]
                inner = f is not None and f >= 0
                here = pos[(tree_id, node_id)]
                feat.append(int(f) if inner else 0)
                if not inner:
                    thr.append(math.inf)
                elif t is None:
                    thr.append(None)
                else:
                    thr.append(math.nextafter(float(t), math.inf) if self.left_on_equal else float(t))
                # Comparing with a null threshold would send every row right.
                whole = inner and t is not None
                left.append(pos.get((tree_id, l), MISSING) if whole else MISSING if inner else here)
                right.append(pos.get((tree_id, r), MISSING) if whole else MISSING if inner else here)
                value.append(None if inner or v is None else float(v))
            if 0 in nodes:
                depth = max(depth, _depth(nodes, 0, 0))
        return {"t_feature": feat, "t_threshold": thr, "t_left": left, "t_right": right,
                "t_value": value, "t_roots": roots, "t_depth": depth,
                "t_base": float(self.base_score), "t_left_on_equal": bool(self.left_on_equal)}


# Position of a node that does not exist; reading it gives null.
MISSING = -2


def _depth(nodes: dict[int, tuple], node_id: int, level: int) -> int:
    if level > len(nodes) or node_id not in nodes:
        return level
    f, _, l, r, _ = nodes[node_id]
    if f is None or f < 0:
        return level
    return max(_depth(nodes, l, level + 1), _depth(nodes, r, level + 1))


PACKED_SCHEMA = ("model_id string, t_feature array<int>, t_threshold array<double>, "
                 "t_left array<int>, t_right array<int>, t_value array<double>, t_roots array<int>, "
                 "t_depth int, t_base double, t_left_on_equal boolean")


class PackedTrees(NamedTuple):
    """Packed tree models, as a table and by model id, and the depth of their deepest tree."""
    table: DataFrame
    depth: int
    packed: dict[str, dict]


def pack_trees(spark, models: dict[str, "TreeEnsemble"]) -> PackedTrees:
    """Packed models ready to broadcast, with the depth that unrolls their walk."""
    return PackedTrees(packed_models(spark, models), max_depth(models), {m: e.packed() for m, e in models.items()})


def packed_models(spark, models: dict[str, "TreeEnsemble"]) -> DataFrame:
    """One broadcastable row of node arrays per model (columns prefixed ``t_``)."""
    rows = []
    for model_id, model in sorted(models.items()):
        p = model.packed()
        rows.append((model_id, p["t_feature"], p["t_threshold"], p["t_left"], p["t_right"],
                     p["t_value"], p["t_roots"], p["t_depth"], p["t_base"], p["t_left_on_equal"]))
    return spark.createDataFrame(rows, PACKED_SCHEMA)


def walk_trees(slot: Callable[[Column], Column], depth: int | None = None) -> Column:
    """Prediction of the packed model in the row's ``t_`` columns.

    ``slot(f)`` gives feature slot ``f`` (an int column, counted from 0).  All
    trees are walked together, one level at a time from their roots (a leaf
    points to itself); leaf values are then added to ``t_base`` in tree
    order.  With ``depth`` known (the deepest tree of any model scored) the
    levels are unrolled; otherwise each tree loops ``t_depth`` times.
    """
    feat, thr = F.col("t_feature"), F.col("t_threshold")
    left, right = F.col("t_left"), F.col("t_right")

    def descend(n):
        go_left = slot(F.get(feat, n)) < F.get(thr, n)
        return F.when(go_left, F.get(left, n)).otherwise(F.get(right, n))

    if depth is not None:
        nodes = F.col("t_roots")
        for _ in range(max(depth, 1)):
            nodes = F.transform(nodes, descend)
        return F.aggregate(nodes, F.col("t_base"), lambda total, n: total + F.get(F.col("t_value"), n))

    def add_tree(total, root):
        leaf = F.aggregate(F.sequence(F.lit(1), F.greatest(F.col("t_depth"), F.lit(1))), root,
                           lambda n, _: descend(n))
        return total + F.get(F.col("t_value"), leaf)

    return F.aggregate(F.col("t_roots"), F.col("t_base"), add_tree)


def packed_scorer(model: dict) -> Callable:
    """The packed ``model`` as a function of a 2-D array of feature rows.

    Like :func:`walk_trees` it walks all trees a level at a time and adds the leaf values in
    tree order; a row that meets a missing node or value is masked.
    """
    # Missing nodes all lead to one more node at the end, which has no value and leads to itself.
    last = len(model["t_value"])

    def places(nodes):
        return np.array([last if n == MISSING else n for n in nodes], dtype=np.int64)

    left, right, roots = places([*model["t_left"], last]), places([*model["t_right"], last]), places(model["t_roots"])
    feature = np.array([*model["t_feature"], 0])
    threshold = np.array([*model["t_threshold"], None], dtype=float)
    values = [*model["t_value"], None]
    value, absent = np.array(values, dtype=float), np.array([v is None for v in values])

    def score(x):
        rows = np.arange(len(x))[:, None]
        nodes = np.broadcast_to(roots, (len(x), len(roots)))
        for _ in range(max(model["t_depth"], 1)):
            nodes = np.where(x[rows, feature[nodes]] < threshold[nodes], left[nodes], right[nodes])
        total = np.full(len(x), model["t_base"])
        for tree in range(len(roots)):
            total += value[nodes[:, tree]]
        return np.ma.masked_array(total, absent[nodes].any(axis=1))

    return score


def max_depth(models: dict[str, "TreeEnsemble"]) -> int:
    """The deepest tree of ``models``."""
    return max((m.packed()["t_depth"] for m in models.values()), default=1)


def load_tree_ensembles(tree_models: DataFrame, tree_nodes: DataFrame,
                        model_ids: list[str] | None = None) -> dict[str, TreeEnsemble]:
    """Load the tree models named by ``model_ids`` (all by default) from their parameter tables."""
    nodes = tree_nodes
    models = tree_models
    if model_ids is not None:
        nodes = nodes.where(F.col("model_id").isin(model_ids))
        models = models.where(F.col("model_id").isin(model_ids))
    out: dict[str, TreeEnsemble] = {}
    for m in models.collect():
        out[m["model_id"]] = TreeEnsemble(m["model_id"], m["base_score"], bool(m["left_on_equal"]),
                                          m.asDict().get("lag_offset"))
    for r in nodes.dropDuplicates(["model_id", "tree_id", "node_id"]).collect():
        model = out.get(r["model_id"])
        if model is None:
            continue
        model.trees.setdefault(r["tree_id"], {})[r["node_id"]] = (
            r["feature"], r["threshold"], r["left_id"], r["right_id"], r["value"])
    return out
