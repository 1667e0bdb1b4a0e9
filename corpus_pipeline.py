"""Turns stored documents into token ids for training, in five stages.

Each stage takes the documents that the one before it kept, with all their
columns, and returns those it keeps; the last returns the token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from treeblend.llm.benchmark_overlap import without_benchmark_passages
from treeblend.llm.fuzzy_lines import without_repeated_lines
from treeblend.llm.language_mix import with_known_language
from treeblend.llm.near_documents import keep_one_of_each_group
from treeblend.llm.piece_prefixes import piece_ids, tokenizer_file
from treeblend.session import Workspace
from treeblend.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a main language and names the language of those that lack one."""
    return with_known_language(docs, docs)


def distinct_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first occurrence of each line, exact or slightly edited."""
    return without_repeated_lines(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return keep_one_of_each_group(docs)


def unseen_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark passage."""
    return without_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encodes the documents that are left, and decodes them again to prove that nothing is lost."""
    return piece_ids(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("language", known_language),
    ("lines", distinct_lines),
    ("near-duplicates", distinct_documents),
    ("benchmarks", unseen_benchmarks),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages to the documents table; each stage's result is stored before the next one reads it."""
    space = Workspace(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = space.store(stage(spark, docs, sf_dir), name)
    return docs
