"""Jobs over a folder of stored corpus tables: ``job(spark, data_dir) -> DataFrame``.

Tokenizer files are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brezo.llm import (
    alignment,
    byte_pairs,
    decontamination,
    line_dedup,
    main_text,
    near_duplicates,
    packing,
    personal_data,
    quality,
    repeated_text,
    token_files,
    tokens,
)
from brezo.session import new_work_dir, read_table

MAX_SEQUENCE = 1024
#: The id that closes each document.
END_ID = 2


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one training sequence."""
    counts = tokens.prefix_token_counts(
        read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json")
    )
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > MAX_SEQUENCE).alias("over_limit")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and the verdict of the compression rules."""
    return quality.quality_report(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document piece in training sequences filled to the brim."""
    return packing.pack_documents(
        read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), MAX_SEQUENCE, END_ID
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's ids to bit-plane files and report the documents found in them."""
    folder = new_work_dir(spark, "token-files")
    documents = read_table(spark, data_dir, "documents")
    token_files.write_token_files(documents, tokenizer_path("word_bpe_49k.json"), folder, END_ID)
    return token_files.read_token_files(spark, folder)


def near_duplicates_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and which one of it to keep."""
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page, without what surrounds it."""
    return main_text.extract_main_text(read_table(spark, data_dir, "pages"))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that much of its source repeats."""
    return line_dedup.drop_boilerplate(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that repeat benchmark items, and which ones."""
    return decontamination.contaminated_documents(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document has personal data, and the words that give it away."""
    found = personal_data.personal_data(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone",
        F.sha2(personal_data.span_list("base"), 256).alias("base_sha256"),
        personal_data.span_list("spans").alias("spans"),
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is text of 400 bytes or more that occurs elsewhere too."""
    found = repeated_text.remove_repeated_text(read_table(spark, data_dir, "documents"), 400)
    sizes = F.transform("removed", lambda run: run["end"] - run["start"])
    return found.select(
        "doc_id", "n_bytes", F.aggregate(sizes, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def encoded_and_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's ids and the bytes they decode to, each as a digest for comparison."""
    ranks = tokenizer_path("byte_bpe_50k.tiktoken")
    encoded = byte_pairs.encode_texts(read_table(spark, data_dir, "documents"), ranks)
    return byte_pairs.decode_ids(encoded, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies match in every document, and how usual the matches are."""
    folder = new_work_dir(spark, "aligned-tokens")
    alignment.align_texts(
        read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    ).write.parquet(folder)
    n_links = F.size("links").cast("long")
    return alignment.weigh_links(spark.read.parquet(folder)).select(
        "doc_id", "n_a", "n_b", n_links.alias("n_groups"), n_links.alias("n_links"), "n_best", "count_sum",
        F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"),
    )
