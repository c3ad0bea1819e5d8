"""Words, word windows and their fingerprints as column expressions.

All of it runs inside Spark's own array functions. Positions count from 0.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Separators of the two kinds of words: white space only; or everything in
# ASCII but digits and letters.
SPACES = r"[\x20\x09-\x0D]+"
NON_ALPHANUMERIC = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A packed entry keeps a position in its low bits and part of a hash above.
POSITION_BITS = 30
POSITION_MASK = (1 << POSITION_BITS) - 1
HASH_MASK = (1 << 63) - 1 - POSITION_MASK


def lower_ascii(text: Column) -> Column:
    return F.translate(text, UPPER, UPPER.lower())


def words(text: Column, separators: str = SPACES) -> Column:
    """The words of ``text`` in order; an empty array for a null or blank text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), separators), lambda w: w != "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def positions(count: Column) -> Column:
    """0 .. count-1; empty where ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), F.greatest(count - 1, F.lit(0)))).otherwise(
        F.array().cast("array<int>"))


def combined_before(values: Column, zero: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each entry of ``values`` all entries before it, combined from ``zero`` on.

    Blocks of about the square root of the size are combined first, so an entry
    costs one block and not all that comes before it.
    """
    whole = lambda part: F.aggregate(part, zero, combine)

    def in_blocks(v: Column, width: Column) -> Column:
        blocks = F.transform(positions(F.ceil(F.size(v) / width).cast("int")), lambda b: whole(F.slice(v, b * width + 1, width)))
        bases = let(blocks, lambda total: F.transform(total, lambda _, b: whole(F.slice(total, F.lit(1), b))))
        return let(bases, lambda base: F.transform(v, lambda _, i: combine(F.get(base, (i / width).cast("int")), whole(
            F.slice(v, i - i % width + 1, i % width)))))

    return let(values, lambda v: let(F.ceil(F.sqrt(F.size(v) + 1)).cast("int"), lambda width: in_blocks(v, width)))


def window_hashes(hashes: Column, length: int) -> Column:
    """One hash per window of ``length`` consecutive entries of ``hashes``."""
    return let(hashes, lambda h: F.transform(positions(F.size(h) - (length - 1)),
                                             lambda i: F.xxhash64(*[F.get(h, i + j) for j in range(length)])))


def word_hashes(word_list: Column) -> Column:
    return F.transform(word_list, lambda w: F.xxhash64(w))


def selected_grams(hashes: Column, gram: int, span: int) -> Column:
    """Winnowed fingerprints: array of (gram_hash, pos).

    In every ``span`` consecutive words the gram of ``gram`` words with the
    smallest hash is selected, so two texts that share ``span`` consecutive
    words share a selected gram inside them. Texts shorter than ``span`` have none.
    """
    width = span - gram + 1

    def select(grams: Column) -> Column:
        packed = F.transform(grams, lambda g, i: g.bitwiseAND(F.lit(HASH_MASK)).bitwiseOR(i.cast("long")))
        picked = let(packed, lambda p: F.array_distinct(F.transform(
            positions(F.size(p) - (width - 1)),
            lambda i: F.least(*[F.get(p, i + j) for j in range(width)]) if width > 1 else F.get(p, i))))
        return F.transform(picked, lambda x: let(
            x.bitwiseAND(F.lit(POSITION_MASK)).cast("int"),
            lambda pos: F.struct(F.get(grams, pos).alias("gram_hash"), pos.alias("pos"))))

    return let(window_hashes(hashes, gram), select)


def gaps_between(starts: Column, length: int, total: Column) -> Column:
    """The stretches (start, size) of 0..total-1 that no window of ``length`` at ``starts`` covers.

    ``starts`` must be sorted and not empty.
    """
    return F.filter(F.concat(
        F.transform(starts, lambda s, i: let(
            F.when(i == 0, F.lit(0)).otherwise(F.get(starts, i - 1) + length),
            lambda end: F.struct(end.alias("start"), (s - end).alias("size")))),
        F.array(let(F.element_at(starts, -1) + length,
                    lambda end: F.struct(end.alias("start"), (total - end).alias("size"))))),
        lambda g: g["size"] > 0)
