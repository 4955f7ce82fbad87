"""From raw documents to packed training sequences, in five stages.

Each stage takes all that the one before it kept; its result is stored as
Parquet and read again, so a later failure never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brezo.llm import decontamination, line_dedup, near_duplicates, packing, quality
from brezo.llm.queries import END_ID, MAX_SEQUENCE, tokenizer_path
from brezo.session import new_work_dir, read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that much of their source repeats."""
    return line_dedup.drop_boilerplate(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of texts that are at least 80 percent alike."""
    return near_duplicates.keep_one_of_each(docs, percent=80)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each document piece in the training sequences."""
    return packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), MAX_SEQUENCE, END_ID)


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_boilerplate),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_items),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``sf_dir``."""
    folder = new_work_dir(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
