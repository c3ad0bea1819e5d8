"""Find and collapse passages that repeat the same few words over and over.

A run is a stretch of words that repeats with a period and can't be extended.
Every run is made of copies of a Lyndon word, the longest that starts there under
one of the two orders of the words. The first phase of a grouping suffix sorter
gives these for every position directly; each is then extended to both sides as
far as the words repeat.

A word of a run occurs in it once a period, so texts are first cut at words too
rare for that, again and again; what is left is a small part of ordinary text.

Defined cases: a null or blank text has no words and no runs; equal texts have
equal runs; an empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gridlens.llm.word_arrays import in_small_parts, numbered_words

SPACE = pa.scalar(" ", pa.large_string())
REPEATS = 4
RUN_WORDS = 6
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
FOUND = pa.schema([("doc_id", pa.int64()), ("runs", pa.list_(RUN)), ("kept_text", pa.string())])


def lyndon_lengths(word: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each position.

    Suffixes are grouped by their first letter, and groups are taken from the
    highest down. Each member of a group lengthens the word of the nearest lower
    suffix before it by its own; suffixes lengthened equally often move together
    into a new group right above their old one.
    """
    letters = {letter: k for k, letter in enumerate(sorted(set(word)))}
    group = [letters[letter] for letter in word]
    members: list[list[int]] = [[] for _ in letters]
    for i, k in enumerate(group):
        members[k].append(i)
    below, above = list(range(-1, len(letters) - 1)), list(range(1, len(letters) + 1))
    length = [1] * len(word)
    # waiting[i + 1] leads to the nearest suffix up to i whose group is still to come; 0 stands for none.
    waiting = list(range(len(word) + 1))
    current = len(letters) - 1
    while current >= 0:
        own = [i for i in members[current] if group[i] == current]
        for i in own:
            waiting[i + 1] = i
        reached: dict[int, int] = {}
        for i in own:
            at = i
            while waiting[at] != at:
                waiting[at] = at = waiting[waiting[at]]
            if at:
                reached[at - 1] = reached.get(at - 1, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for i, times in reached.items():
            length[i] += times * length[own[0]]
            moved.setdefault((times, group[i]), []).append(i)
        for times, old in sorted(moved, reverse=True):
            new = len(members)
            members.append(moved[times, old])
            below.append(old)
            above.append(above[old])
            if above[old] < new:
                below[above[old]] = new
            above[old] = new
            for i in members[new]:
                group[i] = new
        current = below[current]
    return length


def agreement(words: np.ndarray, left: int, right: int, step: int) -> int:
    """How many words agree from ``left`` and ``right`` (the later place) on, going forwards (``step`` 1) or backwards (-1)."""
    room = len(words) - right if step > 0 else left + 1
    agreed, size = 0, 8
    while agreed < room:
        size = min(size, room - agreed)
        a, b = left + step * agreed, right + step * agreed
        same = words[a:a + size] == words[b:b + size] if step > 0 else (
            words[a - size + 1:a + 1] == words[b - size + 1:b + 1])[::-1]
        if not same.all():
            return agreed + int(same.argmin())
        agreed, size = agreed + size, 2 * size
    return agreed


def find_runs(words: np.ndarray, repeats: int = REPEATS, least: int = RUN_WORDS) -> list[tuple[int, int, int]]:
    """(start, period, length) of every run of at least ``least`` words and ``repeats`` periods (2 or more), in order."""
    found = set()
    for order in (words, -words):
        period = np.array(lyndon_lengths(order.tolist()), "i8")
        # The first root of a run has nearly all of its repeats behind it.
        at = np.arange(len(words))
        fits = at + (repeats - 1) * period <= len(words)
        at, period = at[fits], period[fits]
        for k in range(1, repeats - 1):
            same = (words[at] == words[at + k * period]) & (words[at + period - 1] == words[at + (k + 1) * period - 1])
            at, period = at[same], period[same]
        end_of: dict[int, int] = {}
        for i, p in zip(at.tolist(), period.tolist(), strict=True):
            if i + p <= end_of.get(p, 0):
                continue  # a later root of the same run
            start = i - (agreement(words, i - 1, i + p - 1, -1) if i else 0)
            end = i + p + agreement(words, i, i + p, 1)
            end_of[p] = end
            if end - start >= max(least, repeats * p):
                found.add((start, p, end - start))
    return sorted(found)


def repetitive_stretches(words: np.ndarray, starts: np.ndarray, repeats: int, least: int) -> list[tuple[int, int]]:
    """(begin, end) of the parts of the texts beginning at ``starts`` that may hold runs."""
    at = np.arange(len(words))
    own = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    while len(at):
        _, which, count = np.unique(own.astype("i8") << 32 | words[at], return_inverse=True, return_counts=True)
        often = count[which] >= repeats
        left, own = at[often], own[often]
        own = np.cumsum(np.diff(left, prepend=-2) + (np.diff(own, prepend=-1) != 0) != 1)
        size = np.bincount(own, minlength=1)[own] if len(own) else own
        left, own = left[size >= least], own[size >= least]
        settled = len(left) > 0.9 * len(at)
        at = left
        if settled:
            break
    edges = np.flatnonzero(np.diff(own, prepend=-1, append=-1)) if len(at) else np.zeros(0, "i8")
    return [(int(at[a]), int(at[b - 1]) + 1) for a, b in zip(edges[:-1], edges[1:], strict=True)]


def periodic_runs(docs: DataFrame, repeats: int = REPEATS, least: int = RUN_WORDS) -> DataFrame:
    """Per document its ``runs`` (start, length and period in words, by start and period) and ``kept_text``.

    ``kept_text`` has the words, joined by a space, without those that a run
    contains after its first period.
    """

    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_small_parts(batches):
            distinct, words, starts = numbered_words(batch["text"])
            runs: list[list[dict]] = [[] for _ in range(len(batch))]
            kept = np.ones(len(words), bool)
            for begin, end in repetitive_stretches(words, starts, repeats, least):
                doc = int(np.searchsorted(starts, begin, "right")) - 1
                first = begin - int(starts[doc])
                for start, period, length in find_runs(words[begin:end].astype("i8"), repeats, least):
                    runs[doc].append({"start": first + start, "length": length, "period": period})
                    kept[begin + start + period:begin + start + length] = False
            left = pa.ListArray.from_arrays(np.append(0, np.cumsum(kept))[starts].astype("i4"), distinct.take(pa.array(words[kept])))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(runs, pa.list_(RUN)), pc.binary_join(left, SPACE).cast(pa.string())], schema=FOUND)

    return docs.select("doc_id", "text").mapInArrow(collapsed, from_arrow_schema(FOUND))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with most repeats, and hashes of all runs and of the text left."""
    # Exponents are compared as fractions: the larger one has the larger product across.
    better = lambda a, b: a["length"] * b["period"] < b["length"] * a["period"]
    top = F.aggregate(F.slice("runs", 2, F.greatest(F.size("runs") - 1, F.lit(0))), F.get("runs", F.lit(0)),
                      lambda a, b: F.when(better(a, b), b).otherwise(a))
    written = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n"))), "")
    sha = lambda text: F.sha2(text.cast("binary"), 256)
    return periodic_runs(docs).withColumn("top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.floor(1000 * F.col("top.length") / F.col("top.period")).alias("exponent_milli"),
        sha(written).alias("runs_sha256"), sha(F.col("kept_text")).alias("collapsed_sha256"))
