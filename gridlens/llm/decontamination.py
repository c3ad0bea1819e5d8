"""Find benchmark passages in training documents by winnowed fingerprints.

Documents and benchmark items are cut into lower-case alphanumeric words. A
benchmark window is ten consecutive words of an item, or the whole item where
it has fewer. Both sides keep the smallest gram hash of every window, so a
shared window always has a shared fingerprint; the fingerprints are joined and
each hit is extended to whole windows, which are compared by their words.

Defined cases: null texts have no words; an item without words has no window;
items of equal text all count; empty tables give no hits; repeated document ids
must not occur. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import tables
from gridlens.llm.words import (NON_ALPHANUMERIC, let, lower_ascii, positions, selected_grams, word_hashes, words)

WINDOW = 10
GRAM = 5


def document_words(text: Column) -> Column:
    return words(lower_ascii(text), NON_ALPHANUMERIC)


def _gram(length: int) -> int:
    return min(GRAM, length)


def benchmark_windows(items: DataFrame) -> DataFrame:
    """Distinct windows of the items: ``window`` (words joined by a space), ``length`` and the ``item_ids`` having it."""
    own = items.select(F.col("item_id").cast("string").alias("item_id"), document_words(F.col("text")).alias("w")).where(
        F.size("w") > 0).withColumn("length", F.least(F.size("w"), F.lit(WINDOW)))
    return own.select("item_id", "length", F.explode(F.transform(
        positions(F.size("w") - F.col("length") + 1),
        lambda i: F.array_join(F.slice("w", i + 1, F.col("length")), " "))).alias("window")).groupBy(
        "window", "length").agg(F.collect_set("item_id").alias("item_ids"))


def find_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document with a benchmark passage: ``doc_id``, ``starts`` (array of
    (start, length) of the windows found) and ``item_ids`` (sorted)."""
    scratch = tables.Scratch(docs.sparkSession, "passages")
    windows = scratch.keep(benchmark_windows(items))
    lengths = [r[0] for r in windows.select("length").distinct().collect()]  # at most ten numbers
    marks = scratch.keep(windows.select("length", F.explode(let(
        word_hashes(F.split("window", " ")), lambda h: F.flatten(F.array(*[
            F.when(F.col("length") == n, selected_grams(h, _gram(n), n)).otherwise(F.array().cast(
                "array<struct<gram_hash:bigint,pos:int>>")) for n in lengths or [WINDOW]])))).alias("mark")).select(
        "length", "mark.gram_hash").distinct())

    hashed = docs.select("doc_id", F.explode(let(
        word_hashes(document_words(F.col("text"))), lambda h: F.flatten(F.array(*[
            F.transform(selected_grams(h, _gram(n), n),
                        lambda m: F.struct(F.lit(n).alias("length"), m["gram_hash"].alias("gram_hash"), m["pos"].alias("pos")))
            for n in lengths or [WINDOW]])))).alias("mark")).select("doc_id", "mark.*")
    hits = scratch.keep(hashed.join(marks, ["length", "gram_hash"]).groupBy("doc_id").agg(
        F.collect_set(F.struct("length", "pos")).alias("hits")))

    # Extend each hit to every window that holds its gram, and compare the words.
    near = docs.select("doc_id", "text").join(hits, "doc_id").select("doc_id", "hits", document_words(F.col("text")).alias("w"))
    gram = F.least(F.lit(GRAM), F.col("hit.length"))
    spans = near.select("doc_id", F.explode(F.array_distinct(F.flatten(F.transform("hits", lambda hit: let(
        F.greatest(hit["pos"] - hit["length"] + F.least(F.lit(GRAM), hit["length"]), F.lit(0)),
        lambda low: F.transform(
            positions(F.least(hit["pos"], F.size("w") - hit["length"]) - low + 1),
            lambda i: F.struct((low + i).alias("start"), hit["length"].alias("length"))))))) ).alias("span"), "w").select(
        "doc_id", "span.start", "span.length",
        F.array_join(F.slice("w", F.col("span.start") + 1, F.col("span.length")), " ").alias("window"))
    return spans.join(windows, ["window", "length"]).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "length")).alias("starts"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids"))


def covered_positions(starts: Column) -> Column:
    """Positions inside any of the (start, length) windows."""
    return F.array_distinct(F.flatten(F.transform(
        starts, lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1))))


def decontamination_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: words, words inside benchmark passages and the items found."""
    found = find_passages(docs, items).select(
        F.col("doc_id").alias("_id"), F.size(covered_positions(F.col("starts"))).cast("long").alias("n_hit"), "item_ids")
    counted = docs.select("doc_id", F.size(document_words(F.col("text"))).cast("long").alias("n_words"))
    items_text = F.array_join(F.coalesce("item_ids", F.array().cast("array<string>")), ",")
    return counted.join(found, F.col("doc_id") == F.col("_id"), "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("item_ids"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(items_text.cast("binary"), 256).alias("items_sha256"),
        F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"))


def benchmark_decontamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every landed document."""
    return decontamination_report(tables.read(spark, data_dir, "documents").select("doc_id", "text"),
                                  tables.read(spark, data_dir, "benchmark").select("item_id", "text"))
