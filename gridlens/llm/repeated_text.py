"""Remove passages that an earlier document already has.

A passage is repeated where a window of consecutive words also starts in a
document with a smaller id. Windows are found level by level: short ones that
occur in one document only rule out every longer one around them, so only those
found in several documents are extended, to twice the length at a time, until
the wanted length is reached or no candidates survive. At the first level one
short window stands for a whole one (that with the smallest hash), which two
equal windows choose alike.

Defined cases: a null text has no words; a document equal to an earlier one
loses all its words if they fill a window; an empty table gives an empty
result. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.llm import tables
from gridlens.llm.word_arrays import hashed_words, in_small_parts, mixed, selected_grams, window_hashes
from gridlens.llm.words import gaps_between, let, words

WINDOW_WORDS = 13
SHORTEST = 4


def level_lengths(window: int) -> list[int]:
    """Window lengths of all levels, each at most twice the one before, ending with ``window``."""
    lengths = [min(SHORTEST, window)]
    while lengths[-1] < window:
        lengths.append(min(2 * lengths[-1], window))
    return lengths


def extensions(short: int, length: int, window: int) -> list[int]:
    """Where windows of ``length`` that contain a shorter one begin, counted from its beginning.

    Any ``window`` around the short one holds its extension to the right or to the
    left, if these leave room; otherwise every place counts.
    """
    return [0, short - length] if 2 * length - short - window < 2 else list(range(short - length, 1))


def selected(gram: int, window: int):
    """A task function giving (doc_id, gram_hash, start): in every window the gram with the smallest hash."""

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_small_parts(batches):
            hashes, starts = hashed_words(batch["text"])
            own = np.repeat(np.arange(len(batch)), np.diff(starts))
            begins = np.flatnonzero(np.arange(len(own)) + window <= starts[1:][own])
            values = window_hashes(hashes, gram)
            at = selected_grams(values, begins, window - gram + 1)
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)[own[at]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(values[at].view("i8")), pa.array((at - starts[own[at]]).astype("i4"))],
                names=["doc_id", "gram_hash", "start"])

    return grams


def windows_around(places: list[int], length: int):
    """A task function giving (doc_id, start, high, low): 128 bits for each window of ``length`` words
    that begins at one of ``places``, counted from a position in ``found``."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_small_parts(batches):
            hashes, starts = hashed_words(batch["text"])
            found = batch["found"]
            own = np.repeat(np.arange(len(batch)), np.diff(found.offsets.to_numpy()))
            begins = (found.flatten().to_numpy() + starts[own])[:, None] + np.array(places)
            fits = (begins >= starts[own][:, None]) & (begins + length <= starts[own + 1][:, None])
            begins = np.unique(begins[fits])
            own = np.searchsorted(starts, begins, "right") - 1
            high = window_hashes(hashes, length)[begins]
            low = window_hashes(mixed(hashes, hashes), length)[begins]
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)[own]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array((begins - starts[own]).astype("i4")), pa.array(high.view("i8")), pa.array(low.view("i8"))],
                names=["doc_id", "start", "high", "low"])

    return windows


def in_several_documents(windows: DataFrame, *key: str) -> DataFrame:
    """The rows whose ``key`` occurs in more than one document, with the smallest ``doc_id`` of these as ``first``."""
    alike = Window.partitionBy(*key)
    return windows.select("*", F.min("doc_id").over(alike).alias("first"), F.max("doc_id").over(alike).alias("last")).where("first < last")


def repeated_windows(docs: DataFrame, window: int, scratch: tables.Scratch) -> DataFrame:
    """``doc_id`` and the sorted ``starts`` of its windows that a document with a smaller id has too.

    The candidates of the first level are written; all longer levels are one
    plan, in which Spark sends the texts to their candidates once for all of them.
    """
    short, *longer = level_lengths(window)
    found = in_several_documents(docs.mapInArrow(selected(short, window), "doc_id bigint, gram_hash bigint, start int"), "gram_hash")
    written = []
    for length in longer:
        candidates = found.groupBy("doc_id").agg(F.collect_set("start").alias("found"))
        if not written:
            candidates = scratch.keep(candidates)
            written.append(candidates)
        windows = docs.join(candidates, "doc_id").select("doc_id", "text", "found").mapInArrow(
            windows_around(extensions(short, length, window), length), "doc_id bigint, start int, high bigint, low bigint")
        found = in_several_documents(windows, "high", "low")
        short = length
    repeated = scratch.keep(found.where("doc_id > first").groupBy("doc_id").agg(F.sort_array(F.collect_set("start")).alias("starts")))
    for table in written:
        scratch.discard(table)
    return repeated


def without_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per document ``n_words``, ``n_removed`` and ``kept_text`` (the words left, joined by a space)."""
    scratch = tables.Scratch(docs.sparkSession, "repeated-text")
    docs = docs.select("doc_id", "text")
    keyed = scratch.keep(tables.with_copy_key(docs.where("text is not null")).select("doc_id", "copy_key"))
    firsts = keyed.groupBy("copy_key").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = scratch.keep(keyed.join(firsts, "copy_key").where("doc_id > first").select("doc_id"))
    starts = repeated_windows(docs.join(copies, "doc_id", "left_anti"), window, scratch)
    removed = scratch.keep(starts.select("doc_id", "starts", F.lit(False).alias("copied")).unionByName(
        copies.select("doc_id", F.array().cast("array<int>").alias("starts"), F.lit(True).alias("copied"))))
    left = lambda w: F.when(F.col("copied") & (F.size(w) >= window), F.array().cast("array<string>")).when(
        F.size("starts") > 0, F.flatten(F.transform(gaps_between(F.col("starts"), window, F.size(w)),
                                                    lambda g: F.slice(w, g["start"] + 1, g["size"])))).otherwise(w)
    return docs.join(removed, "doc_id", "left").select("doc_id", let(words(F.col("text")), lambda w: let(left(w), lambda k: F.struct(
        F.size(w).cast("long").alias("n_words"), (F.size(w) - F.size(k)).cast("long").alias("n_removed"),
        F.array_join(k, " ").alias("kept_text")))).alias("r")).select("doc_id", "r.*")


def repeated_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated words of every landed document, with the hash of the text left."""
    return without_repeats(tables.read(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
