"""Gapless numbers within groups of any size, without sorting or gathering a group.

Tasks number their own rows per group while they write them; one short table of
(task, group, rows) then says where each task's numbers begin.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def number_in_tasks(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``part`` and ``part_number`` as ``number_rows`` needs them; write the result before use."""

    def numbered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, seen = TaskContext.get().partitionId(), {}
        for batch in batches:
            own = batch[key]
            number = batch.groupby(key).cumcount() + own.map(lambda k: seen.get(k, 0))
            for k, n in own.value_counts().items():
                seen[k] = seen.get(k, 0) + n
            yield batch.assign(part=part, part_number=number.astype("int64"))

    schema = T.StructType([*rows.schema.fields, T.StructField("part", T.IntegerType()), T.StructField("part_number", T.LongType())])
    return rows.mapInPandas(numbered, schema)


def number_rows(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``number``: 0, 1, ... within each ``key``.

    ``rows`` has columns ``part`` (which task wrote the row) and ``part_number``
    (its number within ``key`` in that task), and must be a written table, so
    that both are fixed.
    """
    sizes = rows.groupBy("part", key).agg(F.count("*").alias("n"))
    before = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("part", key, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return rows.join(bases, ["part", key]).withColumn("number", F.col("base") + F.col("part_number")).drop(
        "base", "part", "part_number")
