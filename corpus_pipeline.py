"""Prepare a training set from a table of documents.

Stages, each written as Parquet and read again by the next:

1. drop documents that are in none of the known languages;
2. drop documents that break a quality rule;
3. keep one document of each group of near-duplicates;
4. take documents, some of them repeatedly, to bring the sources to their
   target weights, in training order;
5. pack them into sequences of at most 2048 tokens.

The first four return the columns of ``documents``, the last one the packed
pieces.  The tokenizer file is looked up in the folder TOKENIZER_DIR.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sitetally.llm import language_id, mixing, packing, quality_rules, simhash
from sitetally.llm.common import read_table, stored


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return language_id.keep_identified(docs, language_id.train_on(docs))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality_rules.keep_good(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.keep_one_of_each(docs)


def mixed_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mix(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("known_language", known_language),
    ("good_quality", good_quality),
    ("without_near_duplicates", without_near_duplicates),
    ("mixed_to_weights", mixed_to_weights),
    ("packed", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of one folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
