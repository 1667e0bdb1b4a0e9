"""Tree routing as column expressions.

A tree is packed as parallel arrays indexed by node position (0 = root):
``feat``, ``thr``, ``left``, ``right`` (child positions, -1 on leaves) and
``value``; ``steps`` is the tree's depth. A row walks from the root, going
left when ``x[feat] <= thr``, for ``steps`` moves. Leaves keep the position, and
so does a row sent to a child that the tree lacks.
Everything stays in the JVM (higher-order functions, no Python UDF).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def leaf_position(tree: Column, x: Column) -> Column:
    """Position of the leaf that feature array ``x`` reaches in ``tree``."""

    def move(pos, _):
        left, right = tree["left"][pos], tree["right"][pos]
        return (
            F.when((left < 0) & (right < 0), pos)
            .when(x[tree["feat"][pos]] <= tree["thr"][pos], F.when(left < 0, pos).otherwise(left))
            .otherwise(F.when(right < 0, pos).otherwise(right))
        )

    return F.aggregate(F.array_repeat(F.lit(0), tree["steps"]), F.lit(0), move)


def tree_output(tree: Column, x: Column) -> Column:
    """The value of the leaf that ``x`` reaches."""
    return tree["value"][leaf_position(tree, x)]


def bound(value: Column, fn) -> Column:
    """fn(v) with ``value`` evaluated once and passed in as a lambda variable.

    Lambdas re-evaluate any expression they capture on every call, so an
    input used at every step of every tree walk is bound once per row first.
    """
    return F.transform(F.array(value), fn)[0]


def tree_outputs(trees: Column, x: Column) -> Column:
    """array<double> of every tree's output, in the order of ``trees``."""
    return bound(x, lambda xv: F.transform(trees, lambda t: tree_output(t, xv)))


def blend_output(trees: Column, x: Column) -> Column:
    """Sum over trees of weight x tree output."""
    return bound(x, lambda xv: F.aggregate(trees, F.lit(0.0), lambda acc, t: acc + t["weight"] * tree_output(t, xv)))


def weighted_outputs(trees: Column, x: Column) -> Column:
    """array<double> of weight x output for every tree, in the order of ``trees``."""
    return bound(x, lambda xv: F.transform(trees, lambda t: t["weight"] * tree_output(t, xv)))


def prefix_sums(values: Column) -> Column:
    """Running totals: element k is the sum of elements 0..k."""
    return bound(
        values,
        lambda vs: F.transform(vs, lambda _, i: F.aggregate(F.slice(vs, 1, i + 1), F.lit(0.0), lambda a, v: a + v)),
    )
