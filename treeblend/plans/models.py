"""Jobs over the model registry: choosing models, scoring and pairing trees with weights.

A model is one ``models`` row plus its rows in ``tree_nodes``,
``blend_weights`` and ``feature_scales`` (keyed by model_id). Scoring packs
the chosen models' trees into one small value (``operators.scoring``), so
examples are scored in a single narrow pass with no join or shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeblend.session import scratch_path
from treeblend.operators import prepare as P
from treeblend.operators import scoring as S
from treeblend.sources import tables

NUM_FEATURES = 8


def latest_versions(models: DataFrame) -> DataFrame:
    """One row per model_name: highest version, then latest trained_at, then greatest model_id."""
    best = F.max(F.struct("version", "trained_at", "model_id", "num_learners")).alias("best")
    per_name = models.groupBy("model_name").agg(best, F.count(F.lit(1)).alias("versions"))
    return per_name.select(
        "model_name",
        F.col("best.model_id").alias("model_id"),
        F.col("best.version").cast("int").alias("version"),
        F.col("best.trained_at").alias("trained_at"),
        F.col("best.num_learners").cast("int").alias("num_learners"),
        F.col("versions").cast("bigint"),
    )


def model_registry_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The newest version of each model family."""
    return latest_versions(tables.models(spark, folder))


def latest_model_id(spark: SparkSession, folder: str, model_name: str) -> str:
    """model_id of the newest version of ``model_name`` (one small registry lookup)."""
    row = latest_versions(tables.models(spark, folder)).filter(F.col("model_name") == model_name).first()
    if row is None:
        raise ValueError(f"no model named {model_name!r}")
    return row["model_id"]


def model_scales(spark: SparkSession, folder: str, model_id: str, width: int = NUM_FEATURES) -> list[float]:
    """The saved per-feature divisors of one model (0 where a feature is missing)."""
    rows = tables.feature_scales(spark, folder).filter(F.col("model_id") == model_id).collect()
    values = {r["feature_idx"]: r["max_value"] for r in rows}
    return [float(values.get(j) or 0.0) for j in range(width)]


def bundle_for(spark: SparkSession, folder: str, model_ids: list[str], with_weights: bool = True):
    """Packed models for ``model_ids``, in that order."""
    m = tables.ModelTables(spark, folder)
    return S.pack_models(model_ids, m.nodes, m.scales, m.weights if with_weights else None, NUM_FEATURES)


def scored_by(spark: SparkSession, folder: str, rows: DataFrame, model_ids: list[str]) -> DataFrame:
    """``rows`` (with features) once per registered model of ``model_ids``, with model_id and prediction."""
    m = tables.ModelTables(spark, folder)
    return S.score_saved(rows, model_ids, m.nodes, m.scales, m.weights, NUM_FEATURES)


def outputs_by(spark: SparkSession, folder: str, rows: DataFrame, model_id: str) -> DataFrame:
    """``rows`` (with features) with ``preds``, every tree's output of one registered model."""
    m = tables.ModelTables(spark, folder)
    return S.matrix_of_saved(rows, model_id, m.nodes, m.scales, NUM_FEATURES)


def scale_features(spark: SparkSession, folder: str, model_name: str = "price-blend") -> DataFrame:
    """Clean examples scaled by the saved maxima of the newest ``model_name``."""
    model_id = latest_model_id(spark, folder, model_name)
    scales = model_scales(spark, folder, model_id)
    clean = P.clean_examples(tables.examples(spark, folder)).select("row_id", "label", "features")
    return P.scale_features(clean, scales)


def score_examples(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every scorable example scored by every registered model.

    The scores are written partitioned by model_id to ``out``, or to a new
    folder under the checkpoint folder, and read back from there.
    """
    out = out or scratch_path(spark, "scores")
    ids = [r["model_id"] for r in tables.models(spark, folder).select("model_id").orderBy("model_id").collect()]
    rows = P.scorable_examples(tables.examples(spark, folder)).select("row_id", "label", "features")
    scored = scored_by(spark, folder, rows, ids)
    result = scored.select("row_id", "model_id", "label", "prediction")
    result.write.mode("overwrite").partitionBy("model_id").parquet(out)
    return spark.read.parquet(out).select("row_id", "model_id", "label", "prediction")


def predict(spark: SparkSession, folder: str, model_name: str = "claims-cost") -> DataFrame:
    """Scorable examples scored with the saved trees and weights of the newest ``model_name``."""
    model_id = latest_model_id(spark, folder, model_name)
    rows = P.scorable_examples(tables.examples(spark, folder)).select("row_id", "label", "features")
    return scored_by(spark, folder, rows, [model_id]).select("row_id", "label", "prediction")


def half_mse_of(scored: DataFrame) -> DataFrame:
    """rows and mean half squared error over rows with a label (null when none)."""
    labelled = scored.filter(F.col("label").isNotNull())
    return labelled.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.pow(F.col("label") - F.col("prediction"), 2) / 2.0).alias("half_mse"),
    )


def half_mse(spark: SparkSession, folder: str, model_name: str = "claims-cost") -> DataFrame:
    """Held-out style error of ``predict``'s rows."""
    return half_mse_of(predict(spark, folder, model_name))


def ensemble_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every tree node with its tree's blend weight, ordered for scoring.

    The weight table has one row per tree, far smaller than the node table,
    so the join is a broadcast hash join when the size estimate allows it.
    """
    nodes = tables.tree_nodes(spark, folder)
    weights = tables.blend_weights(spark, folder).select("model_id", "learner_id", "weight")
    joined = nodes.join(weights, ["model_id", "learner_id"], "left")
    return joined.select(
        "model_id",
        F.col("learner_id").cast("int"),
        F.col("node_id").cast("bigint"),
        F.col("feature_idx").cast("int"),
        "threshold",
        F.col("left_id").cast("bigint"),
        F.col("right_id").cast("bigint"),
        "value",
        "weight",
    ).orderBy("model_id", "learner_id", "node_id")


def saved_prediction_matrix(spark: SparkSession, folder: str, model_id: str) -> DataFrame:
    """Clean examples with the true label and every tree output of one saved model."""
    rows = P.clean_examples(tables.examples(spark, folder)).select("row_id", "label", "features")
    return outputs_by(spark, folder, rows, model_id).select("row_id", "label", "preds")


def prediction_matrix(spark: SparkSession, folder: str, model_name: str = "sensor-drift") -> DataFrame:
    """The prediction matrix of the newest ``model_name``."""
    return saved_prediction_matrix(spark, folder, latest_model_id(spark, folder, model_name))


def take_prefix_of(matrix: DataFrame, k: int, num_trees: int) -> DataFrame:
    """The first k tree outputs of each matrix row (learners 0..k-1)."""
    if not 1 <= k <= num_trees:
        raise ValueError(f"k must be between 1 and {num_trees}")
    return matrix.withColumn("preds", F.slice("preds", 1, k))


def take_prefix(spark: SparkSession, folder: str, model_name: str = "retail-basket", k: int = 25) -> DataFrame:
    """The retail-basket prediction matrix cut to its first ``k`` trees."""
    model_id = latest_model_id(spark, folder, model_name)
    num_trees = tables.tree_nodes(spark, folder).filter(F.col("model_id") == model_id).select("learner_id").distinct().count()
    return take_prefix_of(saved_prediction_matrix(spark, folder, model_id), k, num_trees).select("row_id", "label", "preds")


# Reference SQL (DuckDB) for the newest version of each model family.
MODEL_REGISTRY_LATEST_SQL = """
SELECT model_name, arg_max(model_id, (version, trained_at, model_id)) AS model_id,
       max(version) AS version, arg_max(trained_at, (version, trained_at, model_id)) AS trained_at,
       arg_max(num_learners, (version, trained_at, model_id)) AS num_learners, count(*) AS versions
FROM models GROUP BY model_name
"""

# Reference SQL (DuckDB) for every node joined with its tree's weight.
ENSEMBLE_TABLE_SQL = """
SELECT n.model_id, n.learner_id, n.node_id, n.feature_idx, n.threshold, n.left_id, n.right_id, n.value, w.weight
FROM (SELECT DISTINCT * FROM tree_nodes) n
LEFT JOIN (SELECT DISTINCT model_id, learner_id, weight FROM blend_weights) w
  ON n.model_id = w.model_id AND n.learner_id = w.learner_id
"""
