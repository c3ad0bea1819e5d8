"""Prepare a text corpus for language-model training, stage by stage.

Each stage takes the documents the one before it kept and returns them with the
same columns; the last returns the places of their tokens in training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import decontamination, lines, near_duplicates, packing, quality, tables


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.quality_verdicts(docs).where("kept").select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without lines that an earlier line repeats; ``n_chars`` follows the text."""
    return lines.without_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    others = near_duplicates.near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a benchmark passage; items shorter than a window are too common to count as one."""
    items = tables.read(spark, data_dir, "benchmark").where(F.size(decontamination.document_words(F.col("text"))) >= decontamination.WINDOW)
    leaks = decontamination.find_passages(docs, items).select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place of every piece in a training sequence; the tokenizer is read from $TOKENIZER_DIR."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("near-duplicate removal", keep_one_of_each),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the landed documents, writing what each one keeps."""
    scratch = tables.Scratch(spark, "pipeline")
    docs = tables.read(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, data_dir))
    return docs
