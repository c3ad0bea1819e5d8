"""Components of similar sets: MinHash bands find candidates, exact Jaccard similarity confirms them.

All coordinates of a signature come from two permutations: the first scatters
the members of a set over a circle of positions, the second ranks the positions
and is read shifted by one for each further coordinate. Sets that agree in a
band share a bucket. There each is compared with a leader, in a few turns with
different leaders, so a large group of variants costs a few comparisons each.
Buckets that still hold several components are then compared throughout, in
blocks, so no link is passed over. Short bit maps go first everywhere: they tell
how far two sets differ at least, so only sets that may be linked are compared in
full. Sets are made from their texts where they are needed, as texts are smaller.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm import tables
from gridlens.llm.components import connected_components
from gridlens.llm.word_arrays import in_small_parts, mixed

CIRCLE = 1 << 20
SCATTER = 0x9E3779B97F4A7C15  # an odd multiplier, so a permutation of 64-bit numbers
MEMBERS_AT_ONCE = 2048
TURNS = 2
BLOCK_SETS, BLOCK_SIZE = 500, 500_000
# Gives the distinct members of each text's set, as hashes.
MembersOf = Callable[[pa.Array], Iterator[np.ndarray]]


class Signer:
    """Bands of MinHash signatures with ``bands`` times ``rows`` coordinates."""

    def __init__(self, bands: int, rows: int):
        self.shape = bands, rows
        ranks = np.random.default_rng(1).permutation(CIRCLE).astype("i4")
        self.shifted = np.lib.stride_tricks.sliding_window_view(np.append(ranks, ranks[:bands * rows]), bands * rows)
        self.weights = np.random.default_rng(2).integers(1, 1 << 62, self.shape, "u8") | np.uint64(1)

    def bands_of(self, sets: list[np.ndarray]) -> list[np.ndarray | None]:
        """One number for each band of every set; None for an empty one."""
        filled = [members for members in sets if len(members)]
        least = np.zeros((len(filled), self.shape[0] * self.shape[1]), "i4")
        for k, members in enumerate(filled):
            places = (members * np.uint64(SCATTER)) >> np.uint64(44)
            self.shifted[places[:MEMBERS_AT_ONCE]].min(axis=0, out=least[k])
            for at in range(MEMBERS_AT_ONCE, len(places), MEMBERS_AT_ONCE):
                np.minimum(least[k], self.shifted[places[at:at + MEMBERS_AT_ONCE]].min(axis=0), out=least[k])
        key = ((least.reshape(-1, *self.shape).astype("u8") + np.uint64(1)) * self.weights).sum(axis=2, dtype="u8")
        bands = iter(mixed(key, self.weights[:, 0]).view("i8"))
        return [next(bands) if len(members) else None for members in sets]


def bit_maps(members_of: MembersOf):
    """A task function giving (id, size, bits) of each text's set: whether a number of its members is odd, for two
    to four numbers a member.

    A member of one of two sets only changes one bit, so sets differ in at least as many members as maps in bits.
    """

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_small_parts(batches):
            sets = list(members_of(batch["text"]))
            widths = [max(64, 1 << (2 * len(s)).bit_length()) for s in sets]
            maps = [np.packbits(np.bincount((s & np.uint64(w - 1)).view("i8"), minlength=w) & 1).tobytes() for s, w in zip(sets, widths, strict=True)]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(map(len, sets), pa.int64()), pa.array(maps, pa.binary())], names=["id", "size", "bits"])

    return mapped


def folded(maps: np.ndarray, width: int) -> np.ndarray:
    """Bit maps (rows of bytes) as they would be with ``width`` bytes: numbers that fall together add up."""
    while maps.shape[1] > width:
        half = maps.shape[1] // 2
        maps = maps[:, :half] ^ maps[:, half:]
    return maps


def possible_links(block: pd.DataFrame) -> pd.DataFrame:
    """The sets of a block that may be linked, by their bit maps: one from the asking side with one of another component."""
    sizes, percent = block["size"].to_numpy(), int(block["percent"].iloc[0])
    _, component = np.unique(block["component"].to_numpy(), return_inverse=True)
    width = block["bits"].str.len().to_numpy()
    asking = block["asking"].to_numpy()
    wanted = np.zeros(len(block), bool)
    for w in np.unique(width).tolist():
        at = np.flatnonzero((width == w) & ~asking)
        rows = np.frombuffer(b"".join(block["bits"].iloc[at]), "u1").reshape(-1, w)
        for i in np.flatnonzero(asking):
            own = np.frombuffer(block["bits"].iloc[i], "u1")[None]
            apart = np.bitwise_count(folded(rows, len(own[0])) ^ folded(own, w)).sum(axis=1, dtype="i8")
            near = at[(component[at] != component[i]) & ((100 + percent) * apart <= (100 - percent) * (sizes[at] + sizes[i]))]
            wanted[near] = True
            wanted[i] |= len(near) > 0
    return block.loc[wanted, ["bucket", "row", "column", "id", "component"]].drop_duplicates("id")


def links_in_block(members_of: MembersOf, percent: int):
    """A group function giving links between sets of different components, as many as join what can be joined."""

    def linked(block: pd.DataFrame) -> pd.DataFrame:
        ids, sets = block["id"].to_numpy(), list(members_of(pa.array(block["text"], pa.large_string())))
        sizes = np.array([len(s) for s in sets])
        _, codes = np.unique(np.concatenate(sets), return_inverse=True)
        starts = np.cumsum(sizes) - sizes
        _, component = np.unique(block["component"].to_numpy(), return_inverse=True)
        links, largest = [], np.bincount(component).argmax()
        for i in np.flatnonzero(component != largest):
            others = component != component[i]
            if not others.any():
                continue
            has = np.zeros(codes.max() + 1, "i8")
            has[codes[starts[i]:starts[i] + sizes[i]]] = 1
            common = np.add.reduceat(has[codes], starts)
            for j in np.flatnonzero(others & (100 * common >= percent * (sizes + sizes[i] - common))):
                if component[j] != component[i]:
                    links.append((ids[i], ids[j]))
                    component[component == component[j]] = component[i]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return linked


def near_pairs(percent: int):
    """A task function that keeps pairs whose bit maps don't rule out a link."""

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b, size in zip(batch["a_bits"].to_pylist(), batch["b_bits"].to_pylist(), batch["size"].to_pylist(), strict=True):
                a, b = np.frombuffer(a, "u1")[None], np.frombuffer(b, "u1")[None]
                apart = int(np.bitwise_count(folded(a, b.shape[1]) ^ folded(b, a.shape[1])).sum(dtype="i8"))
                keep.append((100 + percent) * apart <= (100 - percent) * size)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return near


def similar_pairs(members_of: MembersOf, percent: int):
    """A task function that keeps pairs whose full sets are similar enough."""

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_small_parts(in_small_parts(batches, "a_text"), "b_text"):
            keep = []
            for a, b in zip(members_of(batch["a_text"]), members_of(batch["b_text"]), strict=True):
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return similar


def verified(pairs: DataFrame, texts: DataFrame, maps: DataFrame, members_of: MembersOf, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    of = lambda table, name: table.select(*[F.col(c).alias(name if c == "id" else f"{name}_{c}") for c in table.columns])
    near = pairs.join(of(maps, "b"), "b").join(of(maps, "a"), "a").select(
        "a", "b", "a_bits", "b_bits", (F.col("a_size") + F.col("b_size")).alias("size")).mapInArrow(near_pairs(percent), "a bigint, b bigint")
    return near.join(of(texts, "b"), "b").join(of(texts, "a"), "a").select("a", "b", "a_text", "b_text").mapInArrow(
        similar_pairs(members_of, percent), "a bigint, b bigint")


def bucket_members(signed: DataFrame, scratch: tables.Scratch) -> DataFrame:
    """(bucket, sets, id, size) of the buckets with several sets; of buckets with the same sets one is kept.

    ``signed`` is a written table of (id, size, bands).
    """
    bands = signed.select(F.explode("bands").alias("bucket"), "id")
    shared = scratch.keep(bands.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("bucket"))
    members = scratch.keep(bands.join(tables.sent_if_small(shared), "bucket"))
    scratch.discard(shared)
    same = members.groupBy("bucket").agg(F.count("*").alias("sets"), F.sum(F.xxhash64("id") % (1 << 40)).alias("mark"))
    chosen = scratch.keep(same.groupBy("sets", "mark").agg(F.min("bucket").alias("bucket")).select("bucket", "sets"))
    kept = scratch.keep(members.join(chosen, "bucket").join(signed.select("id", "size"), "id"))
    for table in (members, chosen):
        scratch.discard(table)
    return kept


def compared_throughout(placed: DataFrame, texts: DataFrame, maps: DataFrame, members_of: MembersOf, percent: int, scratch: tables.Scratch) -> DataFrame:
    """Links (a, b) between the components that are left in a bucket.

    ``placed`` has (bucket, id, size, component). Sets outside a bucket's largest component ask all others:
    their blocks meet every block of the bucket, so rows grow with the sets that stand apart, not with the
    square of the bucket.
    """
    parts = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"), F.sum("size").alias("s"))
    blocks = lambda n, s: F.greatest(F.ceil(n / BLOCK_SETS), F.ceil(s / BLOCK_SIZE)).cast("int")
    mixed_buckets = scratch.keep(parts.groupBy("bucket").agg(
        F.max(F.struct("n", "s", "component")).alias("main"), F.sum("n").alias("n"), F.sum("s").alias("s"), F.count("*").alias("components")).where(
        "components > 1").select("bucket", F.col("main.component").alias("main"), blocks(F.col("n"), F.col("s")).alias("columns"),
                                 blocks(F.col("n") - F.col("main.n"), F.col("s") - F.col("main.s")).alias("rows")))
    block_of = lambda count: F.pmod(F.xxhash64("id"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    mixed_sets = placed.join(mixed_buckets, "bucket")
    spread = mixed_sets.where("component <> main").select(
        "bucket", "id", "component", block_of("rows").alias("row"), every("columns").alias("column"), F.lit(True).alias("asking")).unionByName(
        mixed_sets.select("bucket", "id", "component", every("rows").alias("row"), block_of("columns").alias("column"), F.lit(False).alias("asking")))
    block = ["bucket", "row", "column"]
    near = scratch.keep(spread.join(maps, "id").withColumn(
        "percent", F.lit(percent)).groupBy(*block).applyInPandas(
        possible_links, "bucket bigint, row int, column int, id bigint, component bigint"))
    links = scratch.keep(near.join(texts, "id").groupBy(*block).applyInPandas(links_in_block(members_of, percent), "a bigint, b bigint"))
    for table in (mixed_buckets, near):
        scratch.discard(table)
    return links


def similar_components(signed: DataFrame, texts_of: Callable[[DataFrame], DataFrame], members_of: MembersOf, percent: int,
                       scratch: tables.Scratch) -> DataFrame:
    """(node, component) of every set that is similar to another one, directly or through others.

    ``signed`` is a table of (id, size, bands) that ``scratch`` holds; it is deleted once read.
    ``texts_of`` gives (id, text) for a table of ids.
    """
    members = bucket_members(signed, scratch)
    scratch.discard(signed)
    wanted = scratch.keep(members.select("id").distinct())
    texts = scratch.keep(texts_of(tables.sent_if_small(wanted)))
    scratch.discard(wanted)
    maps = scratch.keep(texts.mapInArrow(bit_maps(members_of), "id bigint, size bigint, bits binary"))
    links, components = None, None

    def placed() -> DataFrame:
        if components is None:
            return members.withColumn("component", F.col("id"))
        # Two sets of a bucket of two have been compared by then.
        return members.where("sets > 2").join(components, F.col("id") == F.col("node"), "left").select(
            "bucket", "id", "size", F.coalesce("component", "id").alias("component"))

    for turn in range(TURNS):
        # Written first, so that Spark can split a bucket with very many sets between tasks.
        leaders = scratch.keep(placed().groupBy("bucket").agg(
            F.min(F.struct(F.xxhash64("id", F.lit(turn)).alias("order"), F.col("id").alias("leader"), F.col("component").alias("own"))).alias("first"),
            F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("bucket", "first.leader", "first.own"))
        pairs = scratch.keep(placed().join(leaders, "bucket").where("component <> own").select(
            F.col("leader").alias("a"), F.col("id").alias("b")).distinct())
        found = scratch.keep(verified(pairs, texts, maps, members_of, percent))
        for table in (leaders, pairs):
            scratch.discard(table)
        links = found if links is None else links.union(found)
        components = connected_components(links, scratch)
    more = compared_throughout(placed(), texts, maps, members_of, percent, scratch)
    if not more.isEmpty():
        components = connected_components(links.union(more), scratch)
    for table in (members, texts, maps):
        scratch.discard(table)
    return components
