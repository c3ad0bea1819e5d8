"""Top-k reports and full rankings, with deterministic tie-breaking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each task keeps its own
    k best rows, so only k rows per task reach the final step.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, k: int, keys: Sequence[str], order: Sequence[Column],
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group; Spark applies the limit per group before sorting whole groups."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
              .filter(F.col(rank_col) <= k))


def rank_all(df: DataFrame, value: str, tie: str, ranges: int = 64, rank_col: str = "rank") -> DataFrame:
    """Rank every row, highest ``value`` first and equal ones by ``tie``, without sorting all rows in one task.

    Rows are split at approximate quantiles into ranges of ``value``; a row's
    rank is its place in its range plus the rows of all higher ranges. ``df`` is
    read several times, so it must be a checkpoint or a written table.
    ``value`` must not be null.
    """
    bounds = sorted(set(df.stat.approxQuantile(value, [i / ranges for i in range(1, ranges)], 0.25 / ranges)))
    higher = F.filter(F.array(*map(F.lit, bounds)).cast("array<double>"), lambda b: b > F.col(value))
    ranged = df.withColumn("_range", F.size(higher))
    counts = {r["_range"]: r["count"] for r in ranged.groupBy("_range").count().collect()}
    before = [sum(n for r, n in counts.items() if r < k) for k in range(len(bounds) + 1)]
    place = F.row_number().over(Window.partitionBy("_range").orderBy(F.col(value).desc(), F.col(tie).asc()))
    return ranged.withColumn(rank_col, (place + F.array(*map(F.lit, before))[F.col("_range")]).cast("int")).drop("_range")
