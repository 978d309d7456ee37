"""From raw documents to training sequences, in five stages.

Each stage takes what the one before it kept.  ``run`` writes every stage's result
as Parquet and reads it again, so a lost executor never costs more than the stage
that was running.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from basketry.llm.contamination import without_contaminated
from basketry.llm.near_duplicates import without_near_duplicates
from basketry.llm.quality_classifier import without_low_quality
from basketry.llm.repeated_passages import without_repeated_passages
from basketry.llm.sentence_pieces import encode_texts
from basketry.llm.storage import BATCH_ROWS, small_batches
from basketry.session import scratch_path
from basketry.sources.tables import read_table


def in_small_batches(spark: SparkSession) -> None:
    """Bound the memory of a stage that runs Python over texts when its result is written.

    The setting outlasts the stage; ``run`` puts back the one before.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    in_small_batches(spark)
    return without_low_quality(docs, read_table(spark, data_dir, "labels"))


def keep_first_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    in_small_batches(spark)
    return without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that a document with a smaller id holds too."""
    in_small_batches(spark)
    return without_repeated_passages(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    in_small_batches(spark)
    return without_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode every text with the model in the folder ``TOKENIZER_DIR``."""
    in_small_batches(spark)
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_quality),
    ("near_duplicates", keep_first_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; results go to the shared scratch folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = scratch_path(spark, f"corpus-{uuid.uuid4()}")
    with small_batches(spark):
        for name, stage in STAGES:
            path = os.path.join(folder, name)
            stage(spark, docs, sf_dir).write.parquet(path)
            docs = spark.read.parquet(path)
    return docs
