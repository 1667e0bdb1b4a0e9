"""Scoring rows with saved or freshly grown tree ensembles.

Models are packed into a small table with one row per model: its scales and
its trees as parallel node arrays (see ``treeblend.functions.trees``). Rows
meet their model through a broadcast hash join on the model's position, so
the big side is never shuffled and every task routes its rows through the
trees in the JVM. The packed table's size is checked first: models of more than
``MAX_PACKED_NODES`` nodes are never packed but meet the rows in one join per
tree level (``score_saved`` and ``matrix_of_saved`` choose).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from treeblend.functions.trees import blend_output, leaf_position, tree_outputs
from treeblend.functions.values import scaled
from treeblend.operators import forest
from treeblend.operators.tree_joins import outputs_by_joins

MAX_PACKED_NODES = 2_000_000


def pack_trees(nodes: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """One row per (model_id, learner_id) with the tree as node arrays.

    ``nodes`` has model_id, learner_id, node_id, depth, feature_idx, threshold,
    left_id, right_id, value. Positions are ranks of node_id within a tree and
    child ids are translated to positions, so any numbering works.
    """
    tree_key = ["model_id", "learner_id"]
    pos = nodes.withColumn("pos", (F.row_number().over(Window.partitionBy(*tree_key).orderBy("node_id")) - 1).cast("int"))
    lookup = pos.select(*tree_key, F.col("node_id").alias("child_id"), F.col("pos").alias("child_pos"))
    with_left = pos.join(
        lookup.withColumnRenamed("child_id", "left_id").withColumnRenamed("child_pos", "left_pos"),
        [*tree_key, "left_id"],
        "left",
    )
    with_both = with_left.join(
        lookup.withColumnRenamed("child_id", "right_id").withColumnRenamed("child_pos", "right_pos"),
        [*tree_key, "right_id"],
        "left",
    )
    node = F.struct(
        F.col("pos"),
        F.coalesce(F.col("feature_idx"), F.lit(0)).alias("feat"),
        F.coalesce(F.col("threshold"), F.lit(0.0)).alias("thr"),
        F.coalesce(F.col("left_pos"), F.lit(-1)).alias("left"),
        F.coalesce(F.col("right_pos"), F.lit(-1)).alias("right"),
        F.col("value"),
        F.col("node_id"),
    )
    packed = with_both.groupBy(*tree_key).agg(
        F.array_sort(F.collect_list(node)).alias("nodes"), F.max("depth").alias("steps")
    )
    trees = packed.select(
        *tree_key,
        F.col("steps").cast("int").alias("steps"),
        F.transform("nodes", lambda x: x["feat"]).alias("feat"),
        F.transform("nodes", lambda x: x["thr"]).alias("thr"),
        F.transform("nodes", lambda x: x["left"]).alias("left"),
        F.transform("nodes", lambda x: x["right"]).alias("right"),
        F.transform("nodes", lambda x: x["value"]).alias("value"),
        F.transform("nodes", lambda x: x["node_id"]).alias("ids"),
    )
    if weights is None:
        return trees.withColumn("weight", F.lit(1.0))
    return trees.join(weights.select(*tree_key, "weight"), tree_key, "left")


def pack_models(model_ids: list[str], nodes: DataFrame, scales: DataFrame, weights: DataFrame | None = None, width: int = 8) -> DataFrame:
    """The packed models: one row per entry of ``model_ids``.

    Columns model_pos (index into ``model_ids``) and model
    struct<model_id, scales array<double>, trees array<tree>>, trees ordered by
    learner_id. Scales are 0 (no scaling) for features without a saved scale.
    """
    wanted = nodes.sparkSession.createDataFrame([(m, i) for i, m in enumerate(model_ids)], "model_id string, model_pos int")
    node_count = nodes.join(F.broadcast(wanted), "model_id", "left_semi").count()
    if node_count > MAX_PACKED_NODES:
        raise ValueError(f"{node_count} tree nodes exceed the packing limit; use score_saved or matrix_of_saved")
    sel_nodes = nodes.join(F.broadcast(wanted), "model_id", "left_semi")
    trees = pack_trees(sel_nodes, weights)
    tree = F.struct("learner_id", F.coalesce(F.col("weight"), F.lit(0.0)).alias("weight"), "steps", "feat", "thr", "left", "right", "value", "ids")
    per_model = trees.groupBy("model_id").agg(F.array_sort(F.collect_list(tree)).alias("trees"))
    scale_arr = scales.join(F.broadcast(wanted), "model_id", "left_semi").groupBy("model_id").agg(
        F.map_from_entries(F.collect_list(F.struct("feature_idx", "max_value"))).alias("smap")
    )
    scale_vec = F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda j: F.coalesce(F.col("smap")[j], F.lit(0.0)))
    empty_trees = F.array().cast(per_model.schema["trees"].dataType)
    return (
        wanted.join(per_model, "model_id", "left")
        .join(scale_arr, "model_id", "left")
        .select(
            "model_pos",
            F.struct(
                F.col("model_id"),
                scale_vec.cast("array<double>").alias("scales"),
                F.coalesce(F.col("trees"), empty_trees).alias("trees"),
            ).alias("model"),
        )
    )


SCALED = "_scaled_features"


def _scaled_input(joined: DataFrame, features: str) -> DataFrame:
    return joined.withColumn(SCALED, scaled(F.col(features), F.col("model.scales")))


def with_model(rows: DataFrame, packed: DataFrame, model_pos: int = 0) -> DataFrame:
    """Attach one packed model to every row by a broadcast hash join on its position.

    The key is generated per row rather than a literal, so the optimizer keeps
    an equi-join instead of folding it into a nested-loop join.
    """
    keyed = rows.withColumn("model_pos", F.explode(F.array(F.lit(model_pos))))
    return keyed.join(F.broadcast(packed), "model_pos").drop("model_pos")


def score_with_models(rows: DataFrame, packed: DataFrame, features: str = "features") -> DataFrame:
    """One row per (input row, packed model): adds model_id and prediction.

    Rows are scored in Arrow batches that walk all trees at once (see
    ``treeblend.operators.forest``); the rows are never shuffled.
    """
    return forest.score_rows(rows, packed, features)


def predict_one(rows: DataFrame, packed: DataFrame, features: str = "features") -> DataFrame:
    """Adds ``prediction`` with the model at position 0."""
    first = packed.filter(F.col("model_pos") == 0)
    return forest.score_rows(rows, first, features).drop("model_id")


def prediction_matrix(rows: DataFrame, packed: DataFrame, features: str = "features") -> DataFrame:
    """Adds ``preds``: every tree's output of the model at position 0, in learner order."""
    return forest.matrix_rows(rows, packed, features)


def score_by_expressions(rows: DataFrame, packed: DataFrame, num_models: int, features: str = "features") -> DataFrame:
    """``score_with_models`` as pure JVM column expressions, without Python workers.

    Each row is repeated once per model and meets that model's trees through
    a broadcast hash join on the model position.
    """
    exploded = rows.withColumn("model_pos", F.explode(F.sequence(F.lit(0), F.lit(num_models - 1))))
    joined = _scaled_input(exploded.join(F.broadcast(packed), "model_pos"), features)
    return joined.withColumn("model_id", F.col("model.model_id")).withColumn(
        "prediction", blend_output(F.col("model.trees"), F.col(SCALED))
    ).drop("model_pos", "model", SCALED)


def matrix_by_expressions(rows: DataFrame, packed: DataFrame, features: str = "features") -> DataFrame:
    """``prediction_matrix`` as pure JVM column expressions."""
    joined = _scaled_input(with_model(rows, packed), features)
    return joined.withColumn("preds", tree_outputs(F.col("model.trees"), F.col(SCALED))).drop("model", SCALED)


def leaf_hits(rows: DataFrame, packed: DataFrame, features: str = "features", keep: tuple = ()) -> DataFrame:
    """One row per (input row, tree): the ``keep`` columns, learner_id and the leaf's node_id."""
    joined = _scaled_input(with_model(rows, packed), features)
    x = F.col(SCALED)
    hit = F.transform(
        F.col("model.trees"),
        lambda t: F.struct(t["learner_id"].alias("learner_id"), t["ids"][leaf_position(t, x)].alias("node_id")),
    )
    return joined.select(*keep, F.explode(hit).alias("h")).select(*keep, "h.learner_id", "h.node_id")


def fits_in_memory(nodes: DataFrame, model_ids: list[str]) -> bool:
    """Whether the models' trees can be packed and sent to every executor."""
    return nodes.where(F.col("model_id").isin(model_ids)).count() <= MAX_PACKED_NODES


def score_saved(rows: DataFrame, model_ids: list[str], nodes: DataFrame, scales: DataFrame, weights: DataFrame, width: int = 8) -> DataFrame:
    """``rows`` once per saved model, with model_id and prediction, for models of any size.

    Models that fit in memory are packed; others meet the rows in one join per
    level. Both add weight x output in learner order, so they agree to the bit.
    """
    if fits_in_memory(nodes, model_ids):
        return score_with_models(rows, pack_models(model_ids, nodes, scales, weights, width))
    placed = outputs_by_joins(rows, nodes.where(F.col("model_id").isin(model_ids)), scales, width)
    weight = F.map_from_entries(F.collect_list(F.struct("learner_id", "weight"))).alias("weight")
    known = placed.join(weights.groupBy("model_id").agg(weight), "model_id", "left")
    total = F.aggregate(
        "outputs", F.lit(0.0), lambda acc, o: acc + F.coalesce(F.try_element_at("weight", o["learner_id"]), F.lit(0.0)) * o["value"]
    )
    return known.select(*rows.columns, "model_id", total.alias("prediction"))


def matrix_of_saved(rows: DataFrame, model_id: str, nodes: DataFrame, scales: DataFrame, width: int = 8) -> DataFrame:
    """``rows`` with ``preds``: every tree's output of one saved model of any size, in learner order."""
    if fits_in_memory(nodes, [model_id]):
        return prediction_matrix(rows, pack_models([model_id], nodes, scales, None, width))
    placed = outputs_by_joins(rows, nodes.where(F.col("model_id") == model_id), scales, width)
    return placed.select(*rows.columns, F.col("outputs.value").alias("preds"))


def matrices_of_saved(rows: DataFrame, model_ids: list[str], nodes: DataFrame, scales: DataFrame, width: int = 8) -> DataFrame:
    """``rows`` once per saved model, with model_id and ``preds``, for models of any size."""
    if fits_in_memory(nodes, model_ids):
        return forest.matrix_rows_by_model(rows, pack_models(model_ids, nodes, scales, None, width))
    placed = outputs_by_joins(rows, nodes.where(F.col("model_id").isin(model_ids)), scales, width)
    return placed.select(*rows.columns, "model_id", F.col("outputs.value").alias("preds"))
