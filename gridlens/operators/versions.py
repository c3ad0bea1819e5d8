"""Deduplication of resent rows and selection of the current version of a record.

Spark combines copies map-side before the shuffle (by hashing, or by sorting
where the latest row holds text), so a key that holds a large share of the rows costs one row per map task on the wire.
Where most records come once, deal the rows by key first: a task then sorts a part of the shuffle, not a whole input split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame, key: Sequence[str] | None = None) -> DataFrame:
    """Drop exact repeated rows.

    Without ``key`` this is a hash aggregate over all columns of ``df``; select the
    columns a query needs first, so the scan is pruned. When the table guarantees
    that rows equal on ``key`` are copies, ``key`` keeps the first of each group
    instead (a sort-based aggregate when other columns are strings).
    """
    return df.dropDuplicates(list(key)) if key else df.distinct()


def latest_version(df: DataFrame, key: Sequence[str], version: str,
                   count_versions: str | None = None) -> DataFrame:
    """One row per ``key``: the row with the largest ``version`` value.

    Rows sharing key and version must be copies. ``count_versions`` names an
    optional INT column counting the distinct version values seen per key.
    """
    key = list(key)
    others = [c for c in df.columns if c not in key]
    aggs = [F.max_by(F.struct(*others), F.col(version)).alias("_latest")]
    if count_versions:
        aggs.append(F.count_distinct(F.col(version)).cast("int").alias(count_versions))
    out = df.groupBy(*key).agg(*aggs)
    cols = [F.col(k) for k in key] + [F.col(f"_latest.{c}").alias(c) for c in others]
    if count_versions:
        cols.append(F.col(count_versions))
    return out.select(*cols)
