"""Document quality rules with verdicts on whole hosts.

Each document is measured once with column expressions. Rule failures are
summed per host (the ``source`` column), each host's failure rate is shrunk
towards the rate usual among hosts with a beta prior fitted to the corpus, and
documents are judged by stricter limits on hosts where most documents fail.
A document within the strict limits is always kept, whatever its host.

Defined cases: a null or blank text has no words and fails; a document without
a host is judged by the usual limits only; repeated rows are judged alike; an
empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import tables
from gridlens.llm.words import gaps_between, let, window_hashes, word_hashes, words

WHITE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Limits:
    """Rule limits. ``usual`` holds everywhere, ``strict`` on hosts whose shrunk
    failure rate (by the strict limits) exceeds ``host_rate``."""

    min_words: int = 10
    repeat_percent: int = 20
    usual_symbol_share: float = 0.25
    strict_symbol_share: float = 0.1
    usual_dup_lines: float = 0.5
    strict_dup_lines: float = 0.3
    host_rate: float = 0.5


def repeated_words(hashes: Column) -> Column:
    """Words that lie in a window of five words found at least twice in the text."""

    def covered(sorted_windows: Column) -> Column:
        repeated = F.filter(sorted_windows, lambda w, i: (
            (F.get(sorted_windows, i - 1)["h"] == w["h"]) | (F.get(sorted_windows, i + 1)["h"] == w["h"])))
        starts = F.sort_array(F.transform(repeated, lambda w: w["i"]))
        return let(starts, lambda s: F.size(hashes) - F.aggregate(
            gaps_between(s, REPEAT_WINDOW, F.size(hashes)), F.lit(0), lambda n, g: n + g["size"]))

    return let(window_hashes(hashes, REPEAT_WINDOW), lambda w: F.when(
        F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(
        let(F.sort_array(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), covered)))


def measure(docs: DataFrame) -> DataFrame:
    """Add the rule measures of each text as long columns, and ``n_lines`` (lines with a word)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    own = docs.withColumn("_m", let(word_hashes(words(text)), lambda h: F.struct(
        F.size(h).cast("long").alias("n_words"), repeated_words(h).cast("long").alias("n_repeat_words")))).withColumn(
        "_l", let(F.filter(F.split(text, "\n"), lambda line: F.translate(line, WHITE, "") != ""),
                  lambda lines: F.struct(F.size(lines).cast("long").alias("n"),
                                         F.size(F.array_distinct(lines)).cast("long").alias("n_distinct"))))
    return own.withColumns({
        "n_words": F.col("_m.n_words"),
        "word_chars": F.char_length(F.translate(text, WHITE, "")).cast("long"),
        "n_symbols": (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": F.col("_l.n") - F.col("_l.n_distinct"),
        "n_repeat_words": F.col("_m.n_repeat_words"),
        "n_lines": F.col("_l.n"),
    }).drop("_m", "_l")


def judge(docs: DataFrame, limits: Limits) -> DataFrame:
    """Add ``base_failed``, ``usual_failed`` and ``strict_failed`` to measured documents."""
    over = lambda symbols, lines: ((F.col("n_symbols") > symbols * F.col("word_chars"))
                                   | (F.col("n_dup_lines") > lines * F.col("n_lines")))
    return docs.withColumn("base_failed", (F.col("n_words") < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.repeat_percent * F.col("n_words"))).withColumns({
            "usual_failed": F.col("base_failed") | over(limits.usual_symbol_share, limits.usual_dup_lines),
            "strict_failed": F.col("base_failed") | over(limits.strict_symbol_share, limits.strict_dup_lines)})


def host_verdicts(judged: DataFrame, limits: Limits, scratch: tables.Scratch) -> DataFrame:
    """One row per host: documents, failures, shrunk failure rate and ``host_failed``.

    The prior is a beta distribution whose mean and variance match the failure
    rates of the hosts, less the variance that chance alone gives hosts with few
    documents. So a host with few documents is judged mostly by what is usual and
    one with many by its own record.
    """
    hosts = scratch.keep(judged.where(F.col("source").isNotNull()).groupBy(F.col("source").alias("host")).agg(
        F.count("*").alias("documents"), F.sum(F.col("strict_failed").cast("long")).alias("failures")))
    rate = F.col("failures") / F.col("documents")
    mean, variance, chance = hosts.agg(F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("documents"))).first()
    mean = min(max(mean or 0.0, 0.001), 0.999)
    # Share of the variance that lies between hosts; hosts with one document each say nothing about it.
    between = ((variance or 0.0) / (mean * (1 - mean)) - chance) / (1 - chance) if chance and chance < 1 else 0.0
    # Bounds keep the prior proper where all hosts are alike or all differ.
    strength = min(max(1 / between - 1, 1.0), 1000.0) if between > 0 else 1000.0
    shrunk = (F.col("failures") + mean * strength) / (F.col("documents") + strength)
    return hosts.withColumn("host_rate", shrunk).withColumn("host_failed", F.col("host_rate") > limits.host_rate)


def quality_verdicts(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """``docs`` with the measures, ``base_failed``, ``host_rate`` and ``kept``.

    The measures are worked out twice, once for the hosts and once for the
    result, which costs less than moving or storing every text in between.
    """
    taken = {*MEASURES, "n_lines", "base_failed", "usual_failed", "strict_failed", "host", "host_rate",
             "host_failed", "kept", "documents", "failures", "_m", "_l"}
    docs = docs.select([c for c in docs.columns if c not in taken])
    judged = judge(measure(docs), limits)
    scratch = tables.Scratch(docs.sparkSession, "quality")
    hosts = host_verdicts(judged, limits, scratch).select("host", "host_rate", "host_failed")
    return judged.join(hosts, judged["source"] == hosts["host"], "left").withColumn("kept", ~F.when(
        F.coalesce("host_failed", F.lit(False)), F.col("strict_failed")).otherwise(F.col("usual_failed"))).drop(
        "host", "host_failed")


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every landed document."""
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text", "source")
    return quality_verdicts(docs).select("doc_id", *MEASURES, "base_failed", "kept", "host_rate")
