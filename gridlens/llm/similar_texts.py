"""Components of texts with similar character shingles, by DataFrame operations alone.

One hash per shingle serves a whole MinHash signature: it deals the shingle to a
coordinate, which keeps its smallest value. Texts that agree in a band share a
bucket. There each is compared with a leader, so a large group of variants costs
one comparison each; texts of a bucket that are still apart are then compared
with its other components, a few texts first and then all, so no link is passed
over. Bit maps of the shingles tell within these joins how far two texts differ at
least: only pairs that are linked, or nearly so, become rows. All shingles decide.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm import tables
from gridlens.llm.components import connected_components
from gridlens.llm.words import let
from gridlens.session import MAX_SHUFFLE_PARTITIONS

SHINGLE_CHARS = 5
# Texts 0.8 alike share a band with probability 0.991, 0.85 alike with 0.999; texts half alike with 0.32.
BANDS, ROWS = 12, 5
COORDINATES = BANDS * ROWS
# Only the smallest hashes of a long text can be minima: so many for each coordinate are looked at, on average.
TRIED = 3
# Marks have three bits of each coordinate. Those of texts 0.8 alike differ in 11 of the 60 on average, in more than 21 in 3 of 10,000 pairs.
MARKED, MARK_BITS, MOST_APART = 20, 3, 21
# A bit map of 1024 bits tells texts of up to some thousand shingles apart; for longer ones the marks do.
MAP_WORDS = 16
# A text that is linked to much of a large bucket finds a link among so many others, on average, and then asks no more.
FIRST_ASKED = 16
PAIRS_AT_ONCE = 2000
LOW_BITS = sum(1 << MARK_BITS * k for k in range(MARKED))
MARKS = [f"mark{k}" for k in range(COORDINATES // MARKED)]
MAPS = [f"map{k}" for k in range(MAP_WORDS)]


def shingles(texts: DataFrame, *keys: str) -> DataFrame:
    """(keys, places, shingle): a hash for every run of ``SHINGLE_CHARS`` characters of ``text``; a shorter text is one run."""
    # Four bytes a character, so that a run is found without reading the text up to it.
    return texts.withColumn("chars", F.encode("text", "UTF-32")).withColumn(
        "places", F.greatest((F.octet_length("chars") / 4).cast("int") - (SHINGLE_CHARS - 1), F.lit(1))).select(
        *keys, "chars", "places", F.explode(F.sequence(F.lit(0), F.col("places") - 1)).alias("at")).select(
        *keys, "places", F.xxhash64(F.substring("chars", F.col("at") * 4 + 1, F.lit(4 * SHINGLE_CHARS))).alias("shingle"))


def signed_texts(texts: DataFrame) -> DataFrame:
    """(id, bands, marks) of each text; ``texts`` has (id, text), best dealt by id."""
    value = F.shiftrightunsigned("shingle", 12)
    least = shingles(texts, "id").where(value.cast("double") * F.col("places") < float(TRIED * COORDINATES << 52)).select(
        "id", value.alias("value"), (F.col("shingle").bitwiseAND(4095) % COORDINATES).alias("coordinate")).groupBy("id").agg(
        *[F.min(F.when(F.col("coordinate") == k, F.col("value"))).alias(f"least{k}") for k in range(COORDINATES)])
    # A band without any shingle says nothing.
    band = lambda own: F.when(F.coalesce(*own).isNotNull(), F.xxhash64(F.lit(own[0]), *own))
    mark = lambda own: reduce(Column.bitwiseOR, [F.shiftleft(F.coalesce(F.col(c), F.lit(0)).bitwiseAND((1 << MARK_BITS) - 1), MARK_BITS * i)
                                                 for i, c in enumerate(own)])
    names = [f"least{k}" for k in range(COORDINATES)]
    return least.select("id", F.array_compact(F.array(*[band(names[k:k + ROWS]) for k in range(0, COORDINATES, ROWS)])).alias("bands"),
                        *[mark(names[k * MARKED:(k + 1) * MARKED]).alias(name) for k, name in enumerate(MARKS)])


def apart(a: str, b: str) -> Column:
    """The number of coordinates whose marks differ."""
    def differing(mark: str) -> Column:
        bits = F.col(f"{a}.{mark}").bitwiseXOR(F.col(f"{b}.{mark}"))
        return F.bit_count(reduce(Column.bitwiseOR, [F.shiftright(bits, k) for k in range(MARK_BITS)]).bitwiseAND(LOW_BITS))

    return reduce(Column.__add__, map(differing, MARKS))


def shingle_set(text: Column) -> Column:
    """The distinct hashes of ``shingles`` as an array, for texts that are compared one by one."""
    return let(F.encode(text, "UTF-32"), lambda chars: F.array_distinct(F.transform(
        F.sequence(F.lit(0), F.greatest((F.octet_length(chars) / 4).cast("int") - SHINGLE_CHARS, F.lit(0))),
        lambda at: F.xxhash64(F.substring(chars, at * 4 + 1, F.lit(4 * SHINGLE_CHARS))))))


def linked_pairs(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of a written table whose sets of shingles are similar enough."""
    of = lambda side: texts.select(F.col("id").alias(side), F.col("text").alias(f"{side}_text"))
    tasks = min(pairs.count() // PAIRS_AT_ONCE + 1, MAX_SHUFFLE_PARTITIONS)
    both = pairs.join(of("a"), "a").join(of("b"), "b").repartition(tasks, "a", "b")
    sets = F.struct(shingle_set(F.col("a_text")).alias("a"), shingle_set(F.col("b_text")).alias("b"))
    return both.where(let(sets, lambda s: let(F.size(F.array_intersect(s["a"], s["b"])), lambda common: (
        common * 100 >= (F.size(s["a"]) + F.size(s["b"]) - common) * percent)))).select("a", "b")


def bit_maps(texts: DataFrame) -> DataFrame:
    """(id, size, maps): the number of a text's shingles, and for each bit whether an odd number of them fall on it.

    A shingle of one of two texts only changes one bit, so texts differ in at least as many shingles as maps in bits.
    """
    bit = F.expr("shiftleft(1L, cast(shingle & 63 as int))")
    word = F.shiftright("shingle", 6).bitwiseAND(MAP_WORDS - 1)
    return texts.select("id", F.explode(shingle_set(F.col("text"))).alias("shingle")).groupBy("id").agg(
        F.count("*").alias("size"), *[F.bit_xor(F.when(word == k, bit).otherwise(F.lit(0).cast("long"))).alias(name) for k, name in enumerate(MAPS)])


def near_components(members: DataFrame, components: DataFrame, maps: DataFrame, percent: int, scratch: tables.Scratch, asked: int | None = None) -> DataFrame:
    """(a, b): texts of a bucket in different components that may be linked, as a written table.

    The largest component of a bucket doesn't ask. With ``asked``, only about so many texts of a bucket are asked.
    """
    placed = members.join(components, F.col("id") == F.col("node"), "left").select("bucket", "id", *MARKS, F.coalesce("component", "id").alias("component"))
    mixed = placed.groupBy("bucket", "component").agg(F.count("*").alias("n")).groupBy("bucket").agg(
        F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("texts"), F.count("*").alias("components")).where("components > 1").select(
        "bucket", F.col("main.component").alias("main"), "texts")
    left = placed.join(mixed, "bucket").withColumn("asks", F.col("component") != F.col("main")).join(maps, "id")
    others = left if asked is None else left.where(F.pmod(F.xxhash64("id", "bucket"), F.col("texts")) < asked)
    bits = reduce(Column.__add__, [F.bit_count(F.col(f"x.{name}").bitwiseXOR(F.col(f"y.{name}"))) for name in MAPS])
    once = F.lit(asked is not None) | ~F.col("y.asks") | (F.col("x.id") < F.col("y.id"))
    return scratch.keep(left.where("asks").alias("x").join(others.alias("y"), (F.col("x.bucket") == F.col("y.bucket")) & (
        F.col("x.component") != F.col("y.component")) & once & (apart("x", "y") <= MOST_APART) & (
        bits * (100 + percent) <= (F.col("x.size") + F.col("y.size")) * (100 - percent))).select(
        F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct())


def similar_components(signed: DataFrame, texts_of: Callable[[DataFrame], DataFrame], percent: int, scratch: tables.Scratch) -> DataFrame:
    """(node, component) of every text that is similar to another one, directly or through others.

    ``signed`` is a table of ``signed_texts`` that ``scratch`` holds; it is deleted once read.
    ``texts_of`` gives (id, text) for a table of ids.
    """
    bands = signed.select(F.explode("bands").alias("bucket"), "id")
    shared = scratch.keep(bands.groupBy("bucket").agg(F.min("id").alias("leader"), F.max("id").alias("last"), F.count("*").alias("texts")).where("leader < last"))
    large = tables.sent_if_small(scratch.keep(shared.where("texts > 2").select("bucket", "leader")))
    members = scratch.keep(signed.select(F.explode("bands").alias("bucket"), "id", *MARKS).join(large, "bucket"))
    led = shared.where("texts = 2").select(F.col("leader").alias("a"), F.col("last").alias("b")).union(
        members.where("id <> leader").select(F.col("leader").alias("a"), F.col("id").alias("b"))).distinct()
    marked = lambda side: signed.select(F.col("id").alias(side), F.struct(*MARKS).alias(f"{side}_marks"))
    pairs = scratch.keep(led.join(marked("a"), "a").join(marked("b"), "b").where(apart("a_marks", "b_marks") <= MOST_APART).select("a", "b"))
    wanted = scratch.keep(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).union(members.select("id")).distinct())
    scratch.discard(signed)
    scratch.discard(shared)
    texts = scratch.keep(texts_of(tables.sent_if_small(wanted)))
    scratch.discard(wanted)

    links = scratch.keep(linked_pairs(pairs, texts, percent))
    components = connected_components(links, scratch)
    maps = scratch.keep(bit_maps(texts.join(members.select("id").distinct(), "id", "left_semi")))
    for asked in (FIRST_ASKED, None):
        near = near_components(members, components, maps, percent, scratch, asked)
        more = scratch.keep(linked_pairs(near, texts, percent))
        scratch.discard(near)
        if not more.isEmpty():
            links = links.union(more)
            components = connected_components(links, scratch)
    for table in (pairs, members, maps, texts):
        scratch.discard(table)
    return components
