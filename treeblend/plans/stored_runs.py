"""Training from text files in three jobs that share only stored files.

``prepare_text`` turns text files into scaled training and test sets,
``train_stored`` grows trees on a stored training set and saves the model with its
prediction matrix, and ``evaluate_stored`` measures the saved run as trees are
added, without growing any. Each can run on its own, at another time and on another
cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeblend.operators import lines as L
from treeblend.operators import prepare as P
from treeblend.operators import scoring as S
from treeblend.operators import trees as T
from treeblend.operators import weights as W
from treeblend.plans import ensemble as E
from treeblend.sources import storage
from treeblend.sources.text_files import read_numeric_text


def prepare_text(
    spark: SparkSession, path: str, out: str, separator: str = "c", label_index: int = 0, test_ratio: float = 0.1, normalize: bool = True, seed: int = 42
) -> DataFrame:
    """Writes the lines of text files as tagged examples and their training maxima under ``out``; returns the examples.

    A negative ``label_index`` counts from the end. Unless ``normalize`` is off, each
    feature is divided by its signed maximum over the training rows.
    """
    values = read_numeric_text(spark, path, separator)
    width = len((values.first() or {"values": []})["values"])
    if not width:
        raise ValueError(f"no lines under {path}")
    examples = L.extract_label(values, label_index, width)
    rows, scales = P.prepare(examples, seed, test_ratio, width - 1, normalize)
    storage.save_split(rows, f"{out.rstrip('/')}/rows")
    P.scales_frame(spark, scales).write.mode("overwrite").parquet(f"{out.rstrip('/')}/maxima")
    return storage.load_tagged(spark, f"{out.rstrip('/')}/rows")


def train_stored(
    spark: SparkSession, prepared: str, out: str, num_learners: int = 2, trees: T.TreeParams | None = None, blend: W.BlendOptions | None = None, seed: int = 42
) -> None:
    """Grows trees on the training set that ``prepare_text`` left under ``prepared`` and saves the run under ``out``.

    Saved are the model's scales, nodes and weights, and its prediction matrix on the
    training rows, from which weights can be refitted.
    """
    rows = storage.load_split(spark, f"{prepared.rstrip('/')}/rows", False).withColumn("is_test", F.lit(False))
    scales = spark.read.parquet(f"{prepared.rstrip('/')}/maxima")
    ens = E.fit_ensemble(rows, num_learners, trees or T.TreeParams(), seed, width=scales.count())
    weights = W.fit_prefixes(ens.matrix, num_learners, [num_learners], blend or W.BlendOptions())[num_learners][0]
    named = [df.withColumn("model_id", F.lit(E.FRESH_MODEL)) for df in (scales, ens.nodes, E.weights_frame(spark, weights))]
    storage.save_model(*named, out)
    storage.save_matrix(ens.matrix, f"{out.rstrip('/')}/matrix")


def evaluate_stored(spark: SparkSession, prepared: str, run: str, increment: int = 1, blend: W.BlendOptions | None = None) -> DataFrame:
    """(num_learners, train_rows, test_rows, train_half_mse, test_half_mse) of a saved run for every ``increment`` trees.

    For each number of trees the weights are fitted anew to the stored matrix. The
    curve is written to ``run``/curve.
    """
    model = storage.load_models(spark, run)
    num_learners = model.weights.count()
    matrix = storage.load_matrix(spark, f"{run.rstrip('/')}/matrix", num_learners)
    fitted = W.fit_prefixes(matrix, num_learners, E.curve_grid(num_learners, increment), blend or W.BlendOptions())
    test = storage.load_split(spark, f"{prepared.rstrip('/')}/rows", True)
    # The stored rows are scaled already.
    outputs = S.matrix_of_saved(test, E.FRESH_MODEL, model.nodes, model.scales.limit(0), width=model.scales.count())
    losses = E.curve_from_weights(spark, outputs, {k: w for k, (w, _) in fitted.items()})
    known = spark.createDataFrame(
        [(k, matrix.count(), test.count(), loss) for k, (_, loss) in fitted.items()], "num_learners int, train_rows long, test_rows long, train_half_mse double"
    )
    curve = known.join(losses.withColumnRenamed("half_mse", "test_half_mse"), "num_learners", "left")
    curve.write.mode("overwrite").parquet(f"{run.rstrip('/')}/curve")
    return spark.read.parquet(f"{run.rstrip('/')}/curve")
