"""Near-duplicate documents by circulant MinHash and exact Jaccard similarity.

A document is the set of its distinct word shingles. Documents that agree in a
band of their signatures are compared on their full sets, and linked documents
form components (see ``similar_sets``). Documents of equal text count once until
the end, so a text with very many copies costs no more than one.

Defined cases: a null or blank text has an empty set and is linked with
nothing; a text with fewer words than a shingle is one shingle; an empty table
gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import tables
from gridlens.llm.similar_sets import Signer, similar_components
from gridlens.llm.word_arrays import hashed_words, in_small_parts, window_hashes
from gridlens.llm.words import lower_ascii

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
# Two documents of similarity s share a band with probability 1 - (1 - s^6)^40:
# all but 5 in a million pairs at 0.8.
BANDS, ROWS = 40, 6


def word_shingles(size: int):
    """A function giving the distinct hashes of every text's shingles of ``size`` words."""

    def shingles(texts: pa.Array) -> Iterator[np.ndarray]:
        hashes, starts = hashed_words(texts, lower=True)
        grams = window_hashes(hashes, size)
        for begin, end in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
            # A text too short for a shingle is one.
            yield np.unique(grams[begin:end - size + 1]) if end - begin >= size else window_hashes(hashes[begin:end], end - begin)[:end - begin]

    return shingles


def signature_bands(shingle_words: int):
    """A task function that replaces ``text`` by ``n_shingles`` and ``bands`` (one number for each band; null for an empty set)."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signer = Signer(BANDS, ROWS)
        for batch in in_small_parts(batches):
            sets = list(word_shingles(shingle_words)(batch["text"]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["copy_key"], pa.array(map(len, sets), pa.int64()), pa.array(signer.bands_of(sets), pa.list_(pa.int64()))],
                names=["doc_id", "copy_key", "n_shingles", "bands"])

    return signed


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id among all it is linked with)."""
    scratch = tables.Scratch(docs.sparkSession, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = scratch.keep(tables.with_copy_key(docs.withColumn("text", lower_ascii(F.col("text")))).select("doc_id", "copy_key", "text").mapInArrow(
        signature_bands(shingle_words), "doc_id bigint, copy_key string, n_shingles bigint, bands array<bigint>"))
    filled = signed.where("n_shingles > 0")
    texts = scratch.keep(filled.groupBy("copy_key").agg(F.min("doc_id").alias("id"), F.count("*").alias("copies")))
    # Only copies after the first are left out, as they are fewer than the texts.
    copies = scratch.keep(filled.select("doc_id", "copy_key").join(texts.where("copies > 1"), "copy_key").where("doc_id <> id").select("doc_id"))
    distinct = scratch.keep(filled.join(tables.sent_if_small(copies), "doc_id", "left_anti").select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"), "bands"))
    plain = scratch.keep(signed.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("copy_key")).alias("copy_key")))
    for table in (signed, copies):
        scratch.discard(table)
    texts_of = lambda ids: docs.withColumnRenamed("doc_id", "id").join(ids, "id", "left_semi").select("id", "text")
    components = similar_components(distinct, texts_of, word_shingles(shingle_words), percent, scratch)
    # Written first, so that Spark can split a text with very many copies between tasks.
    named = scratch.keep(texts.join(components, F.col("id") == F.col("node"), "left").where("copies > 1 or node is not null").select(
        "copy_key", F.coalesce("component", "id").alias("component")))
    scratch.discard(texts)
    return plain.join(named, "copy_key", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of every landed document by shingles of two words, with the one document kept of each."""
    return near_duplicates(tables.read(spark, data_dir, "documents"), shingle_words=2).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))
