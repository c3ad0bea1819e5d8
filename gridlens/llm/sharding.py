"""Deal documents into shards of equal row counts that keep equal texts together.

Documents of equal text are linked. Every document starts in a shard given by its
id. Labels then propagate in rounds: linked documents move to the shard where
most of their neighbours are, as far as its capacity allows, until no link that
can be kept is cut. A group that no shard has room for is cut into as few parts
as the room left allows. Unlinked documents fill what is free, so that shard
sizes differ by one row at most.

Defined cases: a null text has no bytes and is linked with nothing; an empty
table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import tables
from gridlens.llm.numbering import number_in_tasks, number_rows

SHARDS = 40
ROW_BYTES = 16


class Stretches:
    """Values of rows that are numbered within keys: each of ``rows`` is (key, first number, values...)."""

    def __init__(self, rows: list[tuple[int, ...]], values: int, span: int):
        """``span`` must exceed every number."""
        table = np.array(sorted(rows), "i8").reshape(-1, 2 + values)
        self.keys, rank = np.unique(table[:, 0], return_inverse=True)
        self.span, self.begins, self.values = span, rank * span + table[:, 1], table[:, 2:]

    def find(self, keys: pd.Series, numbers: pd.Series) -> np.ndarray:
        """One array for each value."""
        at = np.searchsorted(self.keys, keys.to_numpy()) * self.span + numbers.to_numpy()
        return self.values[np.searchsorted(self.begins, at, "right") - 1].T


def wish(free: list[int]) -> Column:
    """The shard that a group moves to: where most of its documents are, among the shards with room for all of them.

    If none of these has room, any other shard that has; null if there is none.
    """
    room = F.array(*map(F.lit, free))
    fits = lambda shard: F.get(room, shard) >= F.col("members")
    # Equal votes are settled by a hash, so that small groups spread over all shards.
    votes = F.transform(F.filter("votes", lambda v: fits(v["cell"])),
                        lambda v: F.struct(v["n"], F.xxhash64("copy_key", v["cell"]), v["cell"].alias("shard")))
    others = F.filter(F.sequence(F.lit(0), F.lit(len(free) - 1)), fits)
    other = F.get(others, F.pmod(F.xxhash64("copy_key"), F.greatest(F.size(others), F.lit(1))).cast("int"))
    return F.coalesce(F.array_max(votes)["shard"], other)


def cut(size: int, votes: dict[int, int], free: list[int]) -> list[tuple[int, int]]:
    """Parts (shard, rows) of a group that no shard can take whole; takes their rows from ``free``."""
    parts = []
    while size:
        # Full shards first, then the one that the rest fills best; equal ones by the group's documents there.
        fits = [s for s, room in enumerate(free) if room >= size]
        shard = (min(fits, key=lambda s: (free[s], -votes.get(s, 0))) if fits else
                 max(range(len(free)), key=lambda s: (free[s], votes.get(s, 0))))
        parts.append((shard, min(size, free[shard])))
        free[shard] -= parts[-1][1]
        size -= parts[-1][1]
    return parts


def grant(wishes: dict[tuple[int, int], int], free: list[int]) -> dict[tuple[int, int], int]:
    """How many of the groups that wish for each (shard, size) may move, largest first; takes their rows from ``free``."""
    granted = {}
    for shard, size in sorted(wishes, reverse=True):
        granted[shard, size] = min(wishes[shard, size], free[shard] // size)
        free[shard] -= granted[shard, size] * size
    return granted


def propagate(groups: DataFrame, room: list[int], scratch: tables.Scratch) -> tuple[DataFrame, list[list[tuple[int, int]]]]:
    """Move every group of linked documents to one shard, round by round, within ``room``.

    ``groups`` has ``copy_key``, ``members`` and ``votes``, the number of members
    in each shard. Returns (copy_key, place) and the parts of each group that is
    cut: a place below ``len(room)`` is a shard, ``len(room) + 1 + k`` the k-th
    cut group. Groups that are large for a shard move before smaller ones. In
    each round groups wish for a shard, and each shard takes the largest that
    its room allows; the others wish again. A shard that refuses a group has no
    room for its size any more, so the rounds end. Groups without any shard to
    go to are fewer than the shards, as together they would fit what is free.
    """
    spark, free, cuts, cut_keys = groups.sparkSession, list(room), [], []
    sizes = [r["members"] for r in groups.select("members").distinct().collect()]
    placed = [groups.select("copy_key", F.lit(0).alias("place")).limit(0)]
    high = max([*sizes, 1])
    for low in (max(room), max(room) // 2, max(room) // 4, max(room) // 8, 1):
        left = groups.where(F.col("members").between(low + 1, high)) if any(low < n <= high for n in sizes) else None
        high = min(high, low)
        while left is not None:
            wishes = scratch.keep(left.withColumn("place", wish(free)))
            counts = {(r["place"], r["members"]): r["count"] for r in wishes.groupBy("place", "members").count().collect()}
            if any(place is None for place, _ in counts):
                for group in sorted(wishes.where("place is null").collect(), key=lambda g: (-g["members"], g["copy_key"])):
                    cut_keys.append((group["copy_key"], len(room) + 1 + len(cuts)))
                    cuts.append(cut(group["members"], {v["cell"]: v["n"] for v in group["votes"]}, free))
            wanted = {k: n for k, n in counts.items() if k[0] is not None}
            granted = grant(wanted, free)
            left = None
            if granted == wanted:
                placed.append(wishes.where("place is not null").select("copy_key", "place"))
                continue
            quotas = spark.createDataFrame([(*k, n) for k, n in granted.items()], "place int, members long, quota long")
            request = F.col("members") * len(room) + F.col("place")
            numbered = scratch.keep(number_in_tasks(wishes.where("place is not null").withColumn("request", request), "request"))
            answered = scratch.keep(number_rows(numbered, "request").join(quotas, ["place", "members"]))
            placed.append(answered.where("number < quota").select("copy_key", "place"))
            left = answered.where("number >= quota").select("copy_key", "members", "votes")
    if cut_keys:
        placed.append(spark.createDataFrame(cut_keys, "copy_key string, place int"))
    return reduce(DataFrame.union, placed), cuts


def plan_slots(counts: dict[int, int], cuts: list[list[tuple[int, int]]], room: list[int]) -> list[tuple[int, int, int, int]]:
    """(place, first row, shard, slot less row number) for the rows of each place; place ``len(room)`` fills what is free."""
    used = [counts.get(s, 0) for s in range(len(room))]
    slots = [(s, 0, s, 0) for s in range(len(room))]

    def lay(place: int, parts: list[tuple[int, int]]) -> None:
        number = 0
        for shard, n in parts:
            slots.append((place, number, shard, used[shard] - number))
            used[shard] += n
            number += n

    for k, parts in enumerate(cuts):
        lay(len(room) + 1 + k, parts)
    lay(len(room), [(s, room[s] - used[s]) for s in range(len(room)) if room[s] > used[s]])
    return slots


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Each document's ``size``, ``text_crc32``, ``shard`` and ``slot``."""
    scratch = tables.Scratch(docs.sparkSession, "sharding")
    text = F.coalesce("text", F.lit("")).cast("binary")
    # The cell is a document's first shard. A group's rows are joined by cell, so that a large one is not gathered in one task.
    rows = scratch.keep(tables.with_copy_key(docs).select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), "copy_key",
        F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("cell")))
    total = rows.count()
    room = [total // shards + (s < total % shards) for s in range(shards)]
    cells = scratch.keep(rows.where("copy_key is not null").groupBy("copy_key", "cell").agg(F.count("*").alias("n")))
    groups = scratch.keep(cells.groupBy("copy_key").agg(
        F.sum("n").alias("members"), F.collect_list(F.struct("n", "cell")).alias("votes")).where("members > 1"))
    places, cuts = propagate(groups, room, scratch)
    placed_cells = cells.select("copy_key", "cell").join(places, "copy_key")
    numbered = scratch.keep(number_in_tasks(rows.join(placed_cells, ["copy_key", "cell"], "left").select(
        "doc_id", "size", "text_crc32", F.coalesce("place", F.lit(shards)).alias("place")), "place"))
    counts = {r["place"]: r["count"] for r in numbered.groupBy("place").count().collect()}
    stretches = Stretches(plan_slots(counts, cuts, room), 2, total + 1)

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            place, number = batch.pop("place"), batch.pop("number")
            shard, slot = stretches.find(place, number)
            yield batch.assign(shard=shard.astype("int32"), slot=slot + number.to_numpy())

    return number_rows(numbered, "place").select("doc_id", "size", "text_crc32", "place", "number").mapInPandas(
        placed, "doc_id bigint, size bigint, text_crc32 bigint, shard int, slot bigint")


def balanced_shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every landed document; ``grown_shard`` is for laws that foresee another shard."""
    return shard_documents(tables.read(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
