"""Weighted ensembles of regression trees on Spark DataFrames.

The package reads numeric lines, builds repeatable train/test splits, scales
features by their training maxima, grows many least-squares regression trees at
once (one per sign-flipped copy of the label), blends them with one linear
weight per tree, scores data with saved models and reports held-out error.

Layout:
  functions/  column expressions (keyed draws, line checks, tree routing)
  sources/    table loading, text parsing and Parquet storage of datasets/models
  operators/  DataFrame -> DataFrame steps (prepare, sample, trees, weights, ...)
  plans/      end-to-end jobs that take a SparkSession and a table folder
  streaming/  Structured Streaming jobs over landed lines
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
