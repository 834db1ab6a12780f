"""Turn raw documents into packed training sequences.

Five stages, each reading what the one before wrote: drop documents of low
quality, keep one of each group of near copies, mask personal data, mix the
sources along a curriculum, and pack the tokens into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolscope.llm import mixing, ngram_join, packing, pii, quality
from poolscope.session import materialize
from poolscope.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    return quality.accepted(docs, read_table(spark, sf_dir, "labels"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group that shares 80% of its five-word runs."""
    return ngram_join.one_of_each(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets."""
    return pii.masked(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's weight asks, with its ``training_position``."""
    return mixing.training_order(mixing.schedule(docs), "training_position")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every token of every document in a sequence of 2048, along the training run; pieces carry their token ids."""
    return packing.pack(docs, packing.default_tokenizer(), with_ids=True, position="training_position")


STAGES = [
    ("quality", keep_good_texts),
    ("similar texts", keep_one_of_similar),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written as Parquet and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
