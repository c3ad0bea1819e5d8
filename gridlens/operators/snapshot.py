"""Rows at the table-wide latest date (not the latest per entity)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_snapshot(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Keep every row whose ``date_col`` equals the largest value in the table.

    Written as a scalar subquery, so the maximum is computed once and then
    applied as a plain filter on the scan.
    """
    latest = df.select(F.max(date_col)).scalar()
    return df.filter(F.col(date_col) == latest)


def latest_year_rows(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Keep rows dated in the latest calendar year present in the table."""
    latest = df.select(F.year(F.max(date_col))).scalar()
    return df.filter(F.year(date_col) == latest)
