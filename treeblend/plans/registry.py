"""Retraining every model family and registering the new versions.

For each family the newest registered version supplies the settings: seed,
test ratio, number of learners, depth and leaf limits, regulariser and its
weight. Every family is trained as its own chain of distributed jobs over the
current clean examples (the split, maxima, level-wise tree growth and Gram
pass all run on executors); the driver only loops over the families, whose
number is the size of the registry, and solves each family's M x M weight
problem.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeblend.operators import prepare as P
from treeblend.operators import trees as T
from treeblend.operators import weights as W
from treeblend.plans import ensemble as E
from treeblend.plans import models as M
from treeblend.session import scratch_path
from treeblend.sources import storage, tables

RESULT_SCHEMA = (
    "model_name string, num_learners int, train_rows bigint, test_rows bigint, "
    "train_objective double, test_half_mse double, mean_half_mse double"
)


@dataclass
class Retrained:
    model_name: str
    model_id: str
    version: int
    num_learners: int
    train_rows: int
    test_rows: int
    train_objective: float
    test_half_mse: float | None
    mean_half_mse: float | None
    path: str


def new_model_id(model_name: str, version: int, seed: int) -> str:
    """A stable id for a family's new version."""
    digest = hashlib.md5(f"{model_name}:{version}:{seed}".encode()).hexdigest()
    return f"mdl-{digest[:12]}"
