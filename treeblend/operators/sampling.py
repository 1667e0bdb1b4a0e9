"""Learner sampling: sign-flipped replicas and disjoint shards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treeblend.functions.draws import keyed_uniform
from treeblend.functions.trees import bound

SIGNS_A_WORD = 32


def replicate_signed(train: DataFrame, num_learners: int, seed=42, keep: tuple[str, ...] = ()) -> DataFrame:
    """M copies of each row; copy m > 0 negates the label when u('flip', row_id, m) < 0.5.

    Output: row_id, learner_id, label, target, features and the ``keep`` columns (N*M rows).
    """
    if num_learners < 1:
        raise ValueError("num_learners must be at least 1")
    learners = train.withColumn("learner_id", F.explode(F.sequence(F.lit(0), F.lit(num_learners - 1))))
    flip = (F.col("learner_id") > 0) & (keyed_uniform(seed, "flip", "row_id", "learner_id") < 0.5)
    target = F.when(flip, -F.col("label")).otherwise(F.col("label"))
    return learners.select(
        "row_id", F.col("learner_id").cast("int"), "label", target.alias("target"), "features", *keep
    )


def flipped_signs(num_learners: int, seed=42) -> list[Column]:
    """Which learners negate a row's label, as in ``replicate_signed``: bit m % SIGNS_A_WORD of word m // SIGNS_A_WORD."""
    if num_learners < 1:
        raise ValueError("num_learners must be at least 1")

    # A draw is below one half if its first hexadecimal digit is below 8.
    row = F.concat_ws(":", F.lit(str(seed)), F.lit("flip"), F.col("row_id").cast("string"), F.lit(""))

    def word(first: int) -> Column:
        members = range(max(first, 1), min(first + SIGNS_A_WORD, num_learners))
        if not members:
            return F.lit(0).cast("long")
        learners = F.array(*[F.struct(F.lit(str(m)).alias("name"), F.lit(1 << m % SIGNS_A_WORD).cast("long").alias("bit")) for m in members])
        return bound(row, lambda r: F.aggregate(learners, F.lit(0).cast("long"), lambda acc, m: F.when(F.md5(F.concat(r, m["name"])) < "8", acc + m["bit"]).otherwise(acc)))

    return [word(first) for first in range(0, num_learners, SIGNS_A_WORD)]


def assign_shards(train: DataFrame, num_learners: int, seed=42) -> DataFrame:
    """Each row goes to learner floor(u('shard', row_id) * M) with its true label as target."""
    if num_learners < 1:
        raise ValueError("num_learners must be at least 1")
    shard = F.floor(keyed_uniform(seed, "shard", "row_id") * num_learners).cast("int")
    return train.select("row_id", shard.alias("learner_id"), F.col("label").alias("target"), "features")


def learner_stats(learner_rows: DataFrame) -> DataFrame:
    """Per (learner, feature, distinct value): row count and target sum.

    Grouping keys normalise -0.0 to 0.0, so equal values form one group; the
    aggregate combines map-side before the shuffle.
    """
    exploded = learner_rows.select(
        "learner_id", "target", F.posexplode("features").alias("feature_idx", "value")
    )
    return exploded.groupBy("learner_id", F.col("feature_idx").cast("int").alias("feature_idx"), "value").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("target").alias("target_sum")
    )
