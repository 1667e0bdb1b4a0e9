"""Growing least-squares regression trees for many learners at once.

All learners' trees grow together, one level per pass over the data:

1. per (learner, node): row count, target sum, min and max target;
2. per (learner, node, feature, distinct value): count and target sum, a hash
   aggregate that combines map-side (hot values collapse before the shuffle);
3. running sums over the distinct values of each (learner, node, feature) give
   every candidate split's left and right sums; the best one per node is a
   ``max`` over a struct (gain first), again partially aggregated;
4. rows move to the chosen child through a join with the level's nodes; rows
   at a leaf are set aside with its value.

A node that few rows reach leaves this scheme: its subtree is grown in one task
(``operators.subtrees``), so deep trees need no pass over the data per level.

Each level's rows and nodes are written as Parquet under the shared
checkpoint folder and read back, so a lost executor recomputes at most one
level, and each level's plan starts from files of known size. Rows that have
moved on are deleted from the level they left.

A row goes left when ``x[feature] <= threshold``. Exact thresholds are
midpoints between adjacent distinct values; binned thresholds are cut points
given per feature. Nodes are numbered level by level, left child before right,
so ids stay dense (0..n-1) at any depth.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from treeblend.functions.draws import keyed_uniform
from treeblend.operators.shared_growth import Tree
from treeblend.operators.subtrees import finished_subtrees
from treeblend.session import Workspace

NODE_COLUMNS = [
    "learner_id",
    "node_id",
    "depth",
    "feature_idx",
    "threshold",
    "left_id",
    "right_id",
    "value",
    "n",
]

PLACED_NODE = ["learner_id", "path", "place", "depth", "feature_idx", "threshold", "value", "n"]
SUBTREE_VALUES = 4_000_000
SHARED_NODES = 200_000
SHARED_LEAF = 1000

CANDIDATE_GROUP = ["learner_id", "node_id", "feature_idx"]


@dataclass
class TreeParams:
    """Options of the tree learner.

    max_depth: None grows until no node can split.
    max_features: None considers every feature; k keeps, per node, the k
        features with the lowest u('feature', learner_id, node_id, feature_idx).
    cuts: per-feature sorted candidate thresholds (binned trees), or None for
        exact midpoints between adjacent distinct values.
    """

    max_depth: int | None = 5
    min_samples_leaf: int = 1
    min_samples_split: int = 2
    max_features: int | None = None
    seed: int = 42
    cuts: list[list[float]] | None = None

    def validate(self, width: int) -> None:
        if self.max_depth is not None and self.max_depth < 0:
            raise ValueError("max_depth must be >= 0 or None")
        if self.min_samples_leaf < 1 or self.min_samples_split < 2:
            raise ValueError("min_samples_leaf must be >= 1 and min_samples_split >= 2")
        if self.max_features is not None and not 1 <= self.max_features <= width:
            raise ValueError(f"max_features must be between 1 and {width}")


def _split_keys(features_exploded: DataFrame, params: TreeParams) -> DataFrame:
    """Replace each value by the key its candidate thresholds are ordered on.

    Exact mode keeps the value. Binned mode maps it to the smallest cut point
    at or above it (+inf above every cut), so "key <= cut" equals "value <= cut".
    """
    if params.cuts is None:
        return features_exploded
    cut_arrays = F.array(*[F.array(*[F.lit(float(c)) for c in cs]).cast("array<double>") for cs in params.cuts])
    above = F.filter(cut_arrays[F.col("feature_idx")], lambda c: c >= F.col("v"))
    key = F.coalesce(F.try_element_at(above, F.lit(1)), F.lit(float("inf")))
    return features_exploded.withColumn("v", key)


def spread(df: DataFrame) -> DataFrame:
    """Rows spread over at least the cluster's parallelism.

    Each level's row files keep this layout (rows move to children through a
    broadcast join, which keeps partitions), so every level runs on all
    cores. Inputs that already have enough partitions are left as they are.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism)


def _allowed_features(nodes: DataFrame, params: TreeParams, width: int) -> DataFrame:
    """(learner_id, node_id, feature_idx) kept by the per-node feature subset."""
    feats = nodes.select("learner_id", "node_id").withColumn(
        "feature_idx", F.explode(F.sequence(F.lit(0), F.lit(width - 1)))
    )
    draw = keyed_uniform(params.seed, "feature", "learner_id", "node_id", "feature_idx")
    ranked = feats.withColumn(
        "r",
        F.row_number().over(Window.partitionBy("learner_id", "node_id").orderBy(draw, F.col("feature_idx"))),
    )
    return ranked.filter(F.col("r") <= params.max_features).select("learner_id", "node_id", "feature_idx")


def _running_sums(agg: DataFrame, space: Workspace) -> DataFrame:
    """Each candidate's left and total sums, however many values a (learner, node, feature) holds.

    The candidates are range-partitioned on (group, value) and stored, so
    every block is a contiguous, bounded slice of one or a few groups.
    Running sums are taken within each block; a small table of per-block
    totals gives each block its offset (the sums of the group's earlier
    blocks), the group totals, and the first value of the next block, so no
    task ever holds a whole group. Adaptive execution merges small blocks.
    """
    ranged = space.store(
        agg.repartitionByRange(*CANDIDATE_GROUP, "v").withColumn("block", F.spark_partition_id()), "candidates"
    )
    per_block = ranged.groupBy(*CANDIDATE_GROUP, "block").agg(
        F.sum("c").alias("bc"), F.sum("st").alias("bs"), F.min("v").alias("first_v"),
        F.min("mn").alias("bmn"), F.max("mx").alias("bmx"),
    )
    group = Window.partitionBy(*CANDIDATE_GROUP)
    in_order = group.orderBy("block")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select(
        *CANDIDATE_GROUP,
        "block",
        F.coalesce(F.sum("bc").over(earlier), F.lit(0)).alias("off_c"),
        F.coalesce(F.sum("bs").over(earlier), F.lit(0.0)).alias("off_s"),
        F.sum("bc").over(group).alias("n_t"),
        F.sum("bs").over(group).alias("s_t"),
        F.min("bmn").over(group).alias("tmin"),
        F.max("bmx").over(group).alias("tmax"),
        F.lead("first_v").over(in_order).alias("next_first"),
    )
    local = Window.partitionBy(*CANDIDATE_GROUP, "block").orderBy("v")
    local_running = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = ranged.select(
        *CANDIDATE_GROUP,
        "block",
        "v",
        F.sum("c").over(local_running).alias("lc"),
        F.sum("st").over(local_running).alias("ls"),
        F.lead("v").over(local).alias("lnext"),
    )
    return within.join(offsets, [*CANDIDATE_GROUP, "block"]).select(
        *CANDIDATE_GROUP,
        "v",
        (F.col("off_c") + F.col("lc")).alias("n_l"),
        (F.col("off_s") + F.col("ls")).alias("s_l"),
        "n_t",
        "s_t",
        "tmin",
        "tmax",
        F.coalesce(F.col("lnext"), F.col("next_first")).alias("v_next"),
    )


def _level_decisions(rows: DataFrame, params: TreeParams, width: int, at_limit: bool, space: Workspace) -> DataFrame:
    """Per (learner_id, node_id) of the level: n, s, tmin, tmax and the best split.

    One pass: rows are exploded to (learner, node, feature, value) and
    aggregated (count, target sum, min, max target) with map-side combining;
    running sums over each (learner, node, feature)'s sorted distinct values
    give every candidate's left and right sums, and a single grouped maximum
    per node picks the best allowed candidate together with the node's own
    totals, read from a feature's last value.
    """
    if at_limit:
        stats = rows.groupBy("learner_id", "node_id").agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("target").alias("s"),
            F.min("target").alias("tmin"),
            F.max("target").alias("tmax"),
        )
        return stats.select(
            "*", F.lit(None).cast("int").alias("feature_idx"), F.lit(None).cast("double").alias("threshold")
        )
    drawn = params.max_features is not None and params.max_features < width
    if drawn:
        # Features that a node did not draw are left out before any value is counted.
        allowed = _allowed_features(rows.select("learner_id", "node_id").distinct(), params, width)
        allowed = space.store(allowed.groupBy("learner_id", "node_id").agg(F.collect_list("feature_idx").alias("drawn")), "drawn")
        value = F.transform("drawn", lambda j: F.struct(j.alias("feature_idx"), F.col("features")[j].alias("v")))
        exploded = rows.join(allowed, ["learner_id", "node_id"]).select("learner_id", "node_id", "target", F.inline(value))
    else:
        exploded = rows.select("learner_id", "node_id", "target", F.posexplode("features").alias("feature_idx", "v"))
    exploded = _split_keys(exploded, params)
    agg = exploded.groupBy("learner_id", "node_id", "feature_idx", "v").agg(
        F.count(F.lit(1)).alias("c"),
        F.sum("target").alias("st"),
        F.min("target").alias("mn"),
        F.max("target").alias("mx"),
    )
    cand = _running_sums(agg, space)
    if params.cuts is None:
        mid = (F.col("v") + F.col("v_next")) / 2.0
        threshold = F.when(mid >= F.col("v_next"), F.col("v")).otherwise(mid)
    else:
        threshold = F.col("v")
    n_r = F.col("n_t") - F.col("n_l")
    s_r = F.col("s_t") - F.col("s_l")
    score = F.pow(F.col("s_l"), 2) / F.col("n_l") + F.pow(s_r, 2) / n_r
    usable = (
        F.col("v_next").isNotNull()
        & (F.col("n_l") >= params.min_samples_leaf)
        & (n_r >= params.min_samples_leaf)
    )
    best = F.struct(
        score.alias("score"),
        (-F.col("feature_idx")).alias("nf"),
        (-threshold).alias("nt"),
        F.col("feature_idx").alias("feature_idx"),
        threshold.alias("threshold"),
    )
    totals = F.struct(F.col("n_t").alias("n"), F.col("s_t").alias("s"), F.col("tmin").alias("tmin"), F.col("tmax").alias("tmax"))
    own = F.col("v_next").isNull() if drawn else (F.col("feature_idx") == 0) & F.col("v_next").isNull()
    per_node = cand.groupBy("learner_id", "node_id").agg(
        F.max(F.when(usable, best)).alias("best"), F.max(F.when(own, totals)).alias("tot")
    )
    splittable = (
        (F.col("tot.n") >= params.min_samples_split) & (F.col("tot.tmin") != F.col("tot.tmax")) & F.col("best").isNotNull()
    )
    return per_node.select(
        "learner_id",
        "node_id",
        F.col("tot.n").alias("n"),
        F.col("tot.s").alias("s"),
        F.col("tot.tmin").alias("tmin"),
        F.col("tot.tmax").alias("tmax"),
        F.when(splittable, F.col("best.feature_idx")).cast("int").alias("feature_idx"),
        F.when(splittable, F.col("best.threshold")).alias("threshold"),
    )


def grow_trees(learner_rows: DataFrame, params: TreeParams, width: int) -> DataFrame:
    """Grow one tree per learner_id on (learner_id, target, features) rows.

    Returns the node table (``NODE_COLUMNS``); leaves have null split columns
    and their value is the mean target of their rows.
    """
    return grow_and_place(learner_rows, params, width)[0]


def grow_and_place(learner_rows: DataFrame, params: TreeParams, width: int, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Grow the trees and report the leaf value that every row reaches on the way.

    Returns the node table and (``keep`` columns, learner_id, value). Rows with
    a null target have no say in the trees but are sent down them like the
    others, so held-out rows need no second pass and trees of any size never
    have to fit in memory.
    """
    params.validate(width)
    start = learner_rows.select(
        F.col("learner_id").cast("int").alias("learner_id"),
        F.lit(0).cast("bigint").alias("node_id"),
        F.col("target").cast("double").alias("target"),
        F.col("features"),
        *keep,
    )
    space, candidates = (Workspace(learner_rows.sparkSession, name) for name in ("trees", "tree-candidates"))
    stored = rows = space.store(spread(start), "rows")
    # Where each node of the level stands: its left and right turns from the root.
    paths = rows.select("learner_id", "node_id").distinct().withColumn("path", F.lit(""))
    # Drawn features and given cut points are chosen level by level, in every node.
    few = SUBTREE_VALUES // width if params.cuts is None and params.max_features in (None, width) else 0
    levels: list[DataFrame] = []
    placed: list[DataFrame] = []
    depth = 0
    while True:
        at_limit = params.max_depth is not None and depth >= params.max_depth
        if few and not at_limit:
            sizes = space.store(rows.groupBy("learner_id", "node_id").agg(F.count("*").alias("rows")).join(paths, ["learner_id", "node_id"]), "sizes")
            small = sizes.where(F.col("rows") <= few).drop("rows").withColumn("depth", F.lit(depth))
            if not small.isEmpty():
                grown = finished_subtrees(rows.join(small, ["learner_id", "node_id"]), keep, params.max_depth, params.min_samples_leaf, params.min_samples_split)
                nodes, done = space.store_split(grown, "is_node", "subtrees")
                levels.append(nodes.select(*PLACED_NODE))
                placed.append(done.select(*keep, "learner_id", "value"))
                if sizes.where(F.col("rows") > few).isEmpty():
                    break
                rows = rows.join(small.select("learner_id", "node_id"), ["learner_id", "node_id"], "left_anti")
        decided = _level_decisions(rows.filter(F.col("target").isNotNull()), params, width, at_limit, candidates)
        by_learner = Window.partitionBy("learner_id")
        ordered = by_learner.orderBy("node_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        is_split = F.col("feature_idx").isNotNull()
        base = F.max("node_id").over(by_learner) + 1
        rank = F.sum(F.when(is_split, 1).otherwise(0)).over(ordered) - 1
        left = F.when(is_split, base + 2 * rank)
        level = space.store(
            decided.join(paths, ["learner_id", "node_id"]).select(
                "learner_id",
                "node_id",
                "path",
                F.lit(0).alias("place"),
                F.lit(depth).alias("depth"),
                "feature_idx",
                "threshold",
                left.cast("bigint").alias("left_id"),
                (left + 1).cast("bigint").alias("right_id"),
                (F.col("s") / F.col("n")).alias("value"),
                F.col("n").cast("bigint").alias("n"),
            ),
            "nodes",
        )
        levels.append(level.select(*PLACED_NODE))
        candidates.clear()
        met = rows.drop("value").join(level.drop("path", "place", "depth", "n"), ["learner_id", "node_id"])
        if level.filter(F.col("left_id").isNotNull()).isEmpty():
            placed.append(met.select(*keep, "learner_id", "value"))
            break
        at_leaf = F.col("left_id").isNull()
        child = F.when(F.col("features")[F.col("feature_idx")] <= F.col("threshold"), F.col("left_id")).otherwise(
            F.col("right_id")
        )
        moved = met.select(
            "learner_id", child.alias("node_id"), "target", F.when(~at_leaf, F.col("features")).alias("features"), *keep,
            "value", at_leaf.alias("at_leaf"),
        )
        done, going_on = space.store_split(moved, "at_leaf", "rows")
        placed.append(done.select(*keep, "learner_id", "value"))
        space.discard(stored)
        stored, rows = going_on, going_on.drop("value")
        turns = F.array(F.struct(F.col("left_id").alias("node_id"), F.lit("0").alias("turn")), F.struct(F.col("right_id").alias("node_id"), F.lit("1").alias("turn")))
        children = level.where("left_id is not null").select("learner_id", "path", F.explode(turns).alias("child"))
        paths = children.select("learner_id", "child.node_id", F.concat("path", "child.turn").alias("path"))
        depth += 1
    return numbered(reduce(DataFrame.unionByName, levels)), reduce(DataFrame.unionByName, placed)


def grows_shared(rows: int, num_learners: int, params: TreeParams, width: int) -> bool:
    """Whether all learners' trees grow from one sorted copy of the rows (``operators.shared_growth``).

    That pays once copies for every learner hold more than SUBTREE_VALUES values. The
    trees have to be small enough to be sent to every task.
    """
    exact = params.cuts is None and params.max_features in (None, width)
    bounded = params.max_depth is not None and num_learners * 2.0**params.max_depth <= SHARED_NODES and params.min_samples_leaf <= SHARED_LEAF
    return exact and bounded and rows * num_learners * width > SUBTREE_VALUES


def node_table(spark: SparkSession, trees: list[Tree]) -> DataFrame:
    """``NODE_COLUMNS`` of trees grown together."""
    rows = []
    for learner, t in enumerate(trees):
        for k, (feature, left) in enumerate(zip(t.feature, t.left)):
            children = (feature, t.threshold[k], left, left + 1) if feature >= 0 else (None,) * 4
            rows.append((learner, k, t.depth[k], *children, t.value[k], t.n[k]))
    kinds = "learner_id int, node_id long, depth int, feature_idx int, threshold double, left_id long, right_id long, value double, n long"
    return spark.createDataFrame(rows, kinds)


def numbered(nodes: DataFrame) -> DataFrame:
    """``NODE_COLUMNS`` of placed nodes, numbered level by level and from left to right."""
    in_order = Window.partitionBy("learner_id").orderBy("depth", "path", "place")
    is_split = F.col("feature_idx").isNotNull()
    splits = F.sum(F.when(is_split, 1).otherwise(0)).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    left = F.when(is_split, 2 * splits - 1).cast("bigint")
    found = nodes.withColumn("node_id", (F.row_number().over(in_order) - 1).cast("bigint")).withColumn("left_id", left)
    return found.withColumn("right_id", F.col("left_id") + 1).select(*NODE_COLUMNS)


def quantile_cuts(train: DataFrame, width: int, bins: int = 32, accuracy: int = 10000) -> list[list[float]]:
    """Per feature, the distinct approximate q/bins quantiles (q = 1..bins-1).

    ``percentile_approx`` keeps a bounded sketch per feature and returns actual
    values; rank error is about N / accuracy.
    """
    probs = [q / bins for q in range(1, bins)]
    exploded = train.select(F.posexplode("features").alias("feature_idx", "v"))
    cuts = exploded.groupBy("feature_idx").agg(F.percentile_approx("v", probs, accuracy).alias("cuts"))
    by_feature = {r["feature_idx"]: r["cuts"] for r in cuts.collect()}
    return [sorted(set(by_feature.get(j) or [])) for j in range(width)]


def quantile_table(train: DataFrame, bins: int = 32, accuracy: int = 10000) -> DataFrame:
    """(feature_idx, q, cut) for q = 1..bins-1, cuts non-decreasing in q."""
    probs = [q / bins for q in range(1, bins)]
    exploded = train.select(F.posexplode("features").alias("feature_idx", "v"))
    cuts = exploded.groupBy("feature_idx").agg(F.percentile_approx("v", probs, accuracy).alias("cuts"))
    return cuts.select(
        F.col("feature_idx").cast("int").alias("feature_idx"), F.posexplode("cuts").alias("q0", "cut")
    ).select("feature_idx", (F.col("q0") + 1).cast("int").alias("q"), "cut")


def leaf_counts(nodes: DataFrame) -> DataFrame:
    """(learner_id, num_leaves)."""
    return nodes.groupBy("learner_id").agg(F.sum(F.when(F.col("left_id").isNull(), 1).otherwise(0)).cast("bigint").alias("num_leaves"))
