"""Remove lines that repeat, exactly or nearly, in a corpus.

Every distinct line gets a MinHash signature over its character shingles; lines
that agree in a band are compared on all their shingles. Links form components
by distributed union-find (see ``similar_texts``), and the first line of each
component (by document id, then place) is kept; exact repeats count as links.

Lines without a letter or digit are structure rather than content (blank lines,
brackets, rules) and are always kept. Defined cases: a null text stays null and
has no lines; a document whose lines all go keeps an empty text; an empty table
gives an empty result. Other columns pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import tables
from gridlens.llm.similar_texts import SHINGLE_CHARS, signed_texts, similar_components
from gridlens.llm.word_arrays import window_hashes
from gridlens.llm.words import gaps_between, let

CONTENT = r"[\p{L}\p{N}]"
SIMILARITY_PERCENT = 80


def text_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, pos, line) of every line that may be removed."""
    return docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("pos", "line")).where(F.col("line").rlike(CONTENT))


def character_shingles(lines: pa.Array) -> Iterator[np.ndarray]:
    """The distinct hashes of every run of ``SHINGLE_CHARS`` characters, line by line; a shorter line is one run.

    For a look at single lines without Spark; tables are compared by ``similar_texts``.
    """
    padded = [line.ljust(SHINGLE_CHARS, "\0") for line in lines.to_pylist()]
    chars = np.frombuffer("".join(padded).encode("utf-32-le", "replace"), "<u4").astype("u8")
    hashes, begin = window_hashes(chars, SHINGLE_CHARS), 0
    for line in padded:
        yield np.unique(hashes[begin:begin + len(line) - SHINGLE_CHARS + 1])
        begin += len(line)


def removed_lines(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the sorted positions ``removed`` of its lines that an earlier line repeats."""
    scratch = tables.Scratch(docs.sparkSession, "lines")
    lines = text_lines(docs).withColumn("id", F.xxhash64("line"))
    # A line that very many documents share is combined within tasks first.
    texts = lines.groupBy("id").agg(F.any_value("line").alias("text"))
    signed = scratch.keep(signed_texts(texts))
    texts_of = lambda ids: lines.join(ids, "id", "left_semi").groupBy("id").agg(F.any_value("line").alias("text"))
    components = similar_components(signed, texts_of, SIMILARITY_PERCENT, scratch)
    places = scratch.keep(lines.select("doc_id", "pos", "id").join(
        tables.sent_if_small(components), F.col("id") == F.col("node"), "left").select("doc_id", "pos", F.coalesce("component", "id").alias("component")))
    # Written first, so that Spark can split a line with very many repeats between tasks.
    repeated = scratch.keep(places.groupBy("component").agg(F.min(F.struct("doc_id", "pos")).alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n"))
    removed = scratch.keep(places.join(tables.sent_if_small(repeated), "component").where(
        F.struct("doc_id", "pos") != F.col("kept")).groupBy("doc_id").agg(F.sort_array(F.collect_list("pos")).alias("removed")))
    for table in (places, repeated):
        scratch.discard(table)
    return removed


def _remaining(lines: Column) -> Column:
    return F.flatten(F.transform(gaps_between(F.col("removed"), 1, F.size(lines)),
                                 lambda g: F.slice(lines, g["start"] + 1, g["size"])))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and ``n_removed`` lines."""
    docs = docs.select([c for c in docs.columns if c not in ("removed", "n_removed")])
    text = F.when(F.col("removed").isNull(), F.col("text")).otherwise(
        let(F.split("text", "\n"), lambda lines: F.array_join(_remaining(lines), "\n")))
    return docs.join(removed_lines(docs), "doc_id", "left").withColumn("text", text).withColumn(
        "n_removed", F.coalesce(F.size("removed"), F.lit(0)).cast("long")).drop("removed")


def line_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed document with the text left after line deduplication."""
    return without_repeated_lines(tables.read(spark, data_dir, "documents").select("doc_id", "text"))
