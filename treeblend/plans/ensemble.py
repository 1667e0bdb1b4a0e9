"""Training and evaluating tree blends on the ``examples`` table.

The flow is: clean examples -> keyed train/test split -> training maxima ->
scaled rows (``prepare_examples``); M sign-flipped copies of the training
rows -> M trees grown together (``fit_trees``); training prediction matrix ->
Gram statistics -> blend weights (``train_ensemble``); and held-out half-MSE
for each ensemble size (``learning_curve``).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeblend.functions.values import dot
from treeblend.operators import prepare as P
from treeblend.operators import sampling as SM
from treeblend.operators import trees as T
from treeblend.operators import weights as W
from treeblend.operators.forest import matrix_of_trees
from treeblend.operators.shared_growth import Tree, grow_shared
from treeblend.session import materialize, scratch_path
from treeblend.sources import storage, tables

SEED = 42
TEST_RATIO = 0.1
WIDTH = 8
FRESH_MODEL = "fresh"


@dataclass
class Prepared:
    """Scaled rows tagged with is_test, and the training maxima."""

    rows: DataFrame
    scales: list[float]

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(~F.col("is_test"))

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(F.col("is_test"))


def prepare_frame(examples: DataFrame, seed=SEED, test_ratio=TEST_RATIO, width=WIDTH) -> Prepared:
    rows, scales = P.prepare(examples, seed, test_ratio, width)
    return Prepared(rows, scales)


def prepare_and_store(spark: SparkSession, examples: DataFrame, out: str, seed=SEED, test_ratio=TEST_RATIO) -> Prepared:
    """Write the split sets (``rows/``, partitioned by is_test) and maxima/ under ``out``, then read them back.

    Reading back cuts the lineage: later stages start from stored files.
    """
    prepared = prepare_frame(examples, seed, test_ratio)
    base = out.rstrip("/")
    storage.save_split(prepared.rows, f"{base}/rows")
    P.scales_frame(spark, prepared.scales).write.mode("overwrite").parquet(f"{base}/maxima")
    rows = storage.load_tagged(spark, f"{base}/rows").select("row_id", "is_test", "label", "features")
    return Prepared(rows, prepared.scales)


def prepared(spark: SparkSession, folder: str, seed=SEED, test_ratio=TEST_RATIO) -> Prepared:
    """The stored, prepared examples of ``folder`` under a fresh scratch folder."""
    return prepare_and_store(spark, tables.examples(spark, folder), scratch_path(spark, "prepared"), seed, test_ratio)


def prepare_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Clean examples split by a keyed draw and scaled by the training maxima."""
    return prepared(spark, folder).rows


def split_train_test(spark: SparkSession, folder: str) -> DataFrame:
    """Every example tagged test or train; both sets are written."""
    tagged = P.tag_split(tables.examples(spark, folder), SEED, TEST_RATIO).select("row_id", "label", "features", "is_test")
    base = scratch_path(spark, "split")
    storage.save_split(tagged, base)
    train = storage.load_split(spark, base, False).select("row_id", F.lit(False).alias("is_test"))
    test = storage.load_split(spark, base, True).select("row_id", F.lit(True).alias("is_test"))
    return train.unionByName(test)


def _clean_training(spark: SparkSession, folder: str) -> DataFrame:
    return P.training_rows(P.clean_examples(tables.examples(spark, folder)), SEED, TEST_RATIO)


def feature_max(spark: SparkSession, folder: str) -> DataFrame:
    """Signed maximum of each feature over clean training rows."""
    train = _clean_training(spark, folder)
    maxima = P.feature_max(train).cache()
    if maxima.filter(F.col("max_value").isNull()).limit(1).count():
        raise ValueError("no training rows: the feature maxima are undefined")
    return maxima


def replicate_signed(spark: SparkSession, folder: str, num_learners: int = 4) -> DataFrame:
    """M copies of each clean training row, copies m > 0 sign-flipped at random."""
    train = _clean_training(spark, folder).select("row_id", "label", "features")
    return SM.replicate_signed(train, num_learners, SEED).select("row_id", "learner_id", "label", "target")


def assign_shards(spark: SparkSession, folder: str, num_learners: int = 4) -> DataFrame:
    """Each clean training row sent to one keyed-random learner with its label."""
    train = _clean_training(spark, folder).select("row_id", "label", "features")
    return SM.assign_shards(train, num_learners, SEED).select("row_id", "learner_id", "target")


def learner_stats(spark: SparkSession, folder: str, num_learners: int = 4) -> DataFrame:
    """Per learner, feature and distinct scaled value: row count and target sum."""
    train = prepared(spark, folder).train
    return SM.learner_stats(SM.replicate_signed(train, num_learners, SEED)).select(
        F.col("learner_id").cast("int"), "feature_idx", "value", F.col("rows").cast("bigint"), "target_sum"
    )


def grow_signed_trees(train: DataFrame, num_learners: int, params: T.TreeParams, seed=SEED) -> DataFrame:
    if T.grows_shared(train.count(), num_learners, params, WIDTH):
        return T.node_table(train.sparkSession, shared_trees(train, num_learners, params, seed, WIDTH))
    return T.grow_trees(SM.replicate_signed(train, num_learners, seed), params, WIDTH)


def shared_trees(train: DataFrame, num_learners: int, params: T.TreeParams, seed, width: int) -> list[Tree]:
    params.validate(width)
    return grow_shared(T.spread(train), num_learners, params.max_depth, params.min_samples_leaf, params.min_samples_split, seed, width)


def fit_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Four exact-threshold trees of depth at most 4 on sign-flipped targets."""
    return grow_signed_trees(prepared(spark, folder).train, 4, T.TreeParams(max_depth=4, seed=SEED))


def fit_trees_min_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Four trees of depth at most 6 with leaves of at least 20 and splits of at least 50 rows."""
    params = T.TreeParams(max_depth=6, min_samples_leaf=20, min_samples_split=50, seed=SEED)
    return grow_signed_trees(prepared(spark, folder).train, 4, params)


def fit_trees_max_features(spark: SparkSession, folder: str) -> DataFrame:
    """Four depth-4 trees, each node choosing among a keyed subset of 3 features."""
    params = T.TreeParams(max_depth=4, max_features=3, seed=SEED)
    return grow_signed_trees(prepared(spark, folder).train, 4, params)


def fit_trees_binned(spark: SparkSession, folder: str, bins: int = 32) -> DataFrame:
    """Four depth-4 trees with thresholds limited to approximate quantile cuts."""
    train = prepared(spark, folder).train
    params = T.TreeParams(max_depth=4, seed=SEED, cuts=T.quantile_cuts(train, WIDTH, bins))
    return grow_signed_trees(train, 4, params)


def fit_trees_sharded(spark: SparkSession, folder: str, num_learners: int = 4) -> DataFrame:
    """One depth-4 tree per disjoint keyed shard of the training rows, on true labels."""
    train = prepared(spark, folder).train
    return T.grow_trees(SM.assign_shards(train, num_learners, SEED), T.TreeParams(max_depth=4, seed=SEED), WIDTH)


def fit_trees_unlimited_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Two trees grown until no node can split."""
    return grow_signed_trees(prepared(spark, folder).train, 2, T.TreeParams(max_depth=None, seed=SEED))


def feature_quantiles(spark: SparkSession, folder: str, bins: int = 32) -> DataFrame:
    """Approximate quantile cut points of each scaled training feature."""
    return T.quantile_table(prepared(spark, folder).train, bins)


# ---------------------------------------------------------------- blending


def weights_frame(spark: SparkSession, w) -> DataFrame:
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(w)], "learner_id int, weight double")


@dataclass
class Ensemble:
    """Trees, their blend weights, and ``matrix``: every tree's output (preds) for each row, tagged with is_test."""

    nodes: DataFrame
    weights: np.ndarray
    gram: W.Gram
    matrix: DataFrame

    @property
    def train_matrix(self) -> DataFrame:
        return self.matrix.filter(~F.col("is_test"))

    @property
    def test_matrix(self) -> DataFrame:
        return self.matrix.filter(F.col("is_test"))


def fit_ensemble(rows: DataFrame, num_learners: int, params: T.TreeParams, seed=SEED, width=WIDTH) -> Ensemble:
    """Grow M sign-flipped trees on the training rows and fit exact least-squares blend weights.

    ``rows`` are stored rows tagged with is_test. Both sets go down the trees
    while these grow, so the outputs are known without scoring any row again.
    """
    train = rows.filter(~F.col("is_test"))
    if T.grows_shared(train.count(), num_learners, params, width):
        trees = shared_trees(train, num_learners, params, seed, width)
        outputs = matrix_of_trees(rows.select("row_id", "label", "is_test", "features"), trees, width).drop("features")
        matrix = materialize(outputs, "outputs")
        gram = W.collect_gram(matrix.filter(~F.col("is_test")), num_learners)
        return Ensemble(T.node_table(rows.sparkSession, trees), W.solve_exact(gram), gram, matrix)
    # Several rows may share a row_id; the key tells them apart until their outputs are gathered.
    keyed = rows.withColumn("row_key", F.monotonically_increasing_id())
    copies = SM.replicate_signed(keyed, num_learners, seed, keep=("row_key", "is_test"))
    copies = copies.withColumn("target", F.when(~F.col("is_test"), F.col("target")))
    row = ("row_key", "row_id", "label", "is_test")
    nodes, placed = T.grow_and_place(copies, params, width, keep=row)
    outputs = F.array_sort(F.collect_list(F.struct("learner_id", "value")))
    gathered = placed.groupBy(*row).agg(outputs.alias("outputs"))
    matrix = materialize(gathered.select("row_id", "label", "is_test", F.col("outputs.value").alias("preds")), "outputs")
    gram = W.collect_gram(matrix.filter(~F.col("is_test")), num_learners)
    return Ensemble(nodes, W.solve_exact(gram), gram, matrix)


def train_ensemble_job(spark: SparkSession, folder: str, out: str | None = None, num_learners: int = 8, max_depth: int = 5, save_matrix: bool = False):
    """Prepare, fit and store a model; returns (prepared, ensemble, model folder)."""
    prep = prepared(spark, folder)
    ens = fit_ensemble(prep.rows, num_learners, T.TreeParams(max_depth=max_depth, seed=SEED))
    out = out or scratch_path(spark, "model")
    keyed = ens.nodes.withColumn("model_id", F.lit(FRESH_MODEL))
    scales = P.scales_frame(spark, prep.scales).withColumn("model_id", F.lit(FRESH_MODEL))
    weights = weights_frame(spark, ens.weights).withColumn("model_id", F.lit(FRESH_MODEL))
    storage.save_model(scales, keyed, weights, out)
    if save_matrix:
        storage.save_matrix(ens.train_matrix, f"{out}/matrix")
    return prep, ens, out


def train_ensemble(spark: SparkSession, folder: str) -> DataFrame:
    """Eight depth-5 trees on sign-flipped labels and their least-squares weights."""
    _, ens, out = train_ensemble_job(spark, folder)
    stored = storage.StoredModels(spark, out)
    leaves = T.leaf_counts(stored.nodes.drop("model_id"))
    return stored.weights.join(leaves, "learner_id").select(
        F.col("learner_id").cast("int"), "num_leaves", "weight"
    )


def curve_grid(num_learners: int, increment: int = 1) -> list[int]:
    if increment < 1:
        raise ValueError("increment must be at least 1")
    return list(range(increment, num_learners + 1, increment))


def curve_from_weights(spark: SparkSession, test_matrix: DataFrame, weights_by_k: dict[int, np.ndarray]) -> DataFrame:
    """Held-out half-MSE for every ensemble size k given its weights.

    Each test row is repeated once per k and meets that k's weights through a
    broadcast hash join on k (a table of at most M small rows).
    """
    ks = sorted(weights_by_k)
    table = spark.createDataFrame(
        [(k, [float(v) for v in weights_by_k[k]]) for k in ks], "num_learners int, w array<double>"
    )
    per_k = test_matrix.select("label", "preds", F.explode(F.array(*[F.lit(k) for k in ks])).alias("num_learners"))
    joined = per_k.join(F.broadcast(table), "num_learners")
    pred = dot(F.slice("preds", 1, F.col("num_learners")), F.col("w"))
    losses = joined.groupBy("num_learners").agg(F.avg(F.pow(F.col("label") - pred, 2) / 2.0).alias("half_mse"))
    return table.select("num_learners").join(losses, "num_learners", "left").select(
        F.col("num_learners").cast("int"), "half_mse"
    )


def exact_curve(spark: SparkSession, gram: W.Gram, test_matrix: DataFrame, num_learners: int, increment: int = 1) -> DataFrame:
    """Refit exact weights on the leading k x k training statistics for each k."""
    weights = {k: W.solve_exact(gram.prefix(k)) for k in curve_grid(num_learners, increment)}
    return curve_from_weights(spark, test_matrix, weights)


def learning_curve(spark: SparkSession, folder: str, num_learners: int = 8, increment: int = 1) -> DataFrame:
    """Held-out half-MSE of the blend of the first k trees, weights refitted per k."""
    _, ens, out = train_ensemble_job(spark, folder, num_learners=num_learners)
    curve = exact_curve(spark, ens.gram, ens.test_matrix, num_learners, increment)
    curve.write.mode("overwrite").parquet(f"{out}/curve")
    return spark.read.parquet(f"{out}/curve")


def lineitem_examples(lineitem: DataFrame) -> DataFrame:
    """Line items as a regression table: net price from quantity, price, discount and tax."""
    row_id = F.concat_ws(
        "-",
        F.col("l_orderkey").cast("string"),
        F.col("l_linenumber").cast("string"),
        F.col("l_partkey").cast("string"),
        F.col("l_suppkey").cast("string"),
        F.round(F.col("l_extendedprice").cast("double") * 100).cast("bigint").cast("string"),
    )
    price = F.col("l_extendedprice").cast("double")
    label = price * (1 - F.col("l_discount").cast("double")) * (1 + F.col("l_tax").cast("double")) / 100000.0
    features = F.array(
        F.col("l_quantity").cast("double"), price, F.col("l_discount").cast("double"), F.col("l_tax").cast("double")
    )
    return lineitem.select(row_id.alias("row_id"), label.alias("label"), features.alias("features"))


def learning_curve_lineitem(spark: SparkSession, folder: str, num_learners: int = 3) -> DataFrame:
    """Held-out half-MSE for 1..3 depth-1 trees on line items."""
    examples = lineitem_examples(tables.read_table(spark, folder, "lineitem"))
    rows, scales = P.prepare(examples, SEED, TEST_RATIO, width=4)
    base = scratch_path(spark, "lineitem")
    storage.save_split(rows, base)
    ens = fit_ensemble(storage.load_tagged(spark, base), num_learners, T.TreeParams(max_depth=1, seed=SEED), width=4)
    return exact_curve(spark, ens.gram, ens.test_matrix, num_learners)


# Reference SQL (DuckDB): the keyed split of every example.
SPLIT_TRAIN_TEST_SQL = """
SELECT row_id,
       concat('0x', substr(md5(concat_ws(':', '42', 'split', row_id)), 1, 8))::BIGINT / 4294967296::DOUBLE <= 0.1 AS is_test
FROM examples
"""

# Reference SQL (DuckDB): signed maxima of clean training features.
FEATURE_MAX_SQL = """
WITH clean AS (
  SELECT row_id, features FROM examples
  WHERE label IS NOT NULL AND isfinite(label) AND len(features) = 8
    AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND isfinite(x)))
    AND concat('0x', substr(md5(concat_ws(':', '42', 'split', row_id)), 1, 8))::BIGINT / 4294967296::DOUBLE > 0.1
)
SELECT (j - 1)::INT AS feature_idx, max(features[j]) AS max_value
FROM clean, range(1, 9) t(j) GROUP BY j
"""

# Reference SQL (DuckDB): four sign-flipped copies of each clean training row.
REPLICATE_SIGNED_SQL = """
WITH clean AS (
  SELECT row_id, label FROM examples
  WHERE label IS NOT NULL AND isfinite(label) AND len(features) = 8
    AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND isfinite(x)))
    AND concat('0x', substr(md5(concat_ws(':', '42', 'split', row_id)), 1, 8))::BIGINT / 4294967296::DOUBLE > 0.1
)
SELECT row_id, m::INT AS learner_id, label,
  CASE WHEN m > 0 AND concat('0x', substr(md5(concat_ws(':', '42', 'flip', row_id, m::VARCHAR)), 1, 8))::BIGINT
            / 4294967296::DOUBLE < 0.5 THEN -label ELSE label END AS target
FROM clean, range(0, 4) t(m)
"""

# Reference SQL (DuckDB): one keyed shard per clean training row.
ASSIGN_SHARDS_SQL = """
SELECT row_id,
  floor(concat('0x', substr(md5(concat_ws(':', '42', 'shard', row_id)), 1, 8))::BIGINT / 4294967296::DOUBLE * 4)::INT AS learner_id,
  label AS target
FROM examples
WHERE label IS NOT NULL AND isfinite(label) AND len(features) = 8
  AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND isfinite(x)))
  AND concat('0x', substr(md5(concat_ws(':', '42', 'split', row_id)), 1, 8))::BIGINT / 4294967296::DOUBLE > 0.1
"""
