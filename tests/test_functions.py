"""Column helpers on small hand-built rows, including dirty values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridlens.functions import (band, clipped_outage_pct, critical_exact, critical_mentioned, is_total_label,
                                nan_to_null, pct_rank, plain_decimal, tidy_label)
from gridlens.operators.ranking import rank_all
from gridlens.sources.tables import require_columns
from gridlens.sources.schemas import ENERGY_BALANCE


def test_tidy_label(spark):
    df = spark.createDataFrame([(" ODHARA ",), ("all india",), ("sahyadra  north",), (None,)], "s string")
    assert [r[0] for r in df.select(tidy_label("s")).collect()] == ["Odhara", "All India", "Sahyadra  North", None]


def test_total_label(spark):
    df = spark.createDataFrame([("ALL INDIA",), (" All India ",), ("Allindia",), (None,)], "s string")
    assert [r[0] for r in df.select(is_total_label("s")).collect()] == [True, True, False, None]


def test_plain_decimal_rejects_text_that_casts(spark):
    values = [" 12.5", "12", "-3.0", "", "NA", "NaN", "n/a", "-", "12d", "1,200", "1e3", ".5", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(plain_decimal("s")).collect()]
    assert got == [12.5, 12.0, -3.0] + [None] * 10


def test_critical_flags(spark):
    values = ["Critical", "Super Critical", "Non Critical", "Yes", "TRUE", "1", "No", "critical ", "NORMAL", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    exact = [r[0] for r in df.select(critical_exact("s")).collect()]
    mention = [r[0] for r in df.select(critical_mentioned("s")).collect()]
    assert exact == [True, False, False, True, True, True, False, True, False, False]
    assert mention == [True, True, True, False, False, False, False, True, False, False]


def test_outage_pct_edges(spark):
    rows = [(50.0, 100.0), (150.0, 100.0), (-5.0, 100.0), (10.0, 0.0), (0.0, 0.0), (-1.0, 0.0),
            (None, 100.0), (10.0, None)]
    df = spark.createDataFrame(rows, "o double, m double")
    got = [r[0] for r in df.select(clipped_outage_pct("o", "m")).collect()]
    assert got == [50.0, 100.0, 0.0, 100.0, None, 0.0, None, None]


def test_pct_rank_average_ties(spark):
    df = spark.createDataFrame([(0.0,), (0.0,), (5.0,), (9.0,), (None,)], "v double")
    got = sorted((r[0], r[1]) for r in df.select("v", pct_rank("v").alias("p")).collect()
                 if r[0] is not None)
    assert [p for _, p in got] == [0.375, 0.375, 0.75, 1.0]


def test_band_and_nan(spark):
    df = spark.createDataFrame([(70.0,), (40.0,), (10.0,), (None,), (float("nan"),)], "v double")
    got = [r[0] for r in df.select(band(nan_to_null("v"), [(">", 50, "high"), (">", 30, "medium")], "low")).collect()]
    assert got == ["high", "medium", "low", "low", "low"]
    kept = [r[0] for r in df.select(band("v", [(">", 50, "high")], "low", null_label=None)).collect()]
    assert kept[3] is None


def test_missing_column_is_an_error(spark):
    df = spark.createDataFrame([("2024-01-01", "X")], "month string, state_name string")
    with pytest.raises(ValueError, match="energy_requirement"):
        require_columns(df, ENERGY_BALANCE, "energy_balance")


def test_columns_bind_by_name_in_any_order(spark):
    df = spark.createDataFrame([(1.0, 2.0, "X", "XX", "2024-01-01")],
                               "energy_availability double, energy_requirement double, state_code string, "
                               "state_name string, month string")
    row = require_columns(df, ENERGY_BALANCE, "energy_balance").collect()[0]
    assert (row.energy_requirement, row.energy_availability, row.state_name) == (2.0, 1.0, "XX")
    assert str(row.month) == "2024-01-01"


def test_sized_conf_scales_and_clamps():
    from gridlens.session import MAX_SHUFFLE_PARTITIONS, sized_conf

    assert sized_conf(10 * 1024 ** 2, 8)["spark.sql.shuffle.partitions"] == "16"
    assert sized_conf(1024 ** 4, 2000)["spark.sql.shuffle.partitions"] == "4000"
    assert sized_conf(10 * 1024 ** 4, 2000)["spark.sql.shuffle.partitions"] == "20480"
    huge = sized_conf(100 * 1024 ** 4, 8000)
    assert huge["spark.sql.shuffle.partitions"] == str(MAX_SHUFFLE_PARTITIONS)
    assert (int(huge["spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"])
            == 4 * int(huge["spark.sql.adaptive.advisoryPartitionSizeInBytes"]))
    with pytest.raises(ValueError):
        sized_conf(1, 0)


def test_rank_all_equals_a_full_sort(spark):
    rows = [(f"s{i:03}", float(i * 7919 % 100)) for i in range(500)] + [(f"t{i:03}", 42.0) for i in range(300)]
    df = spark.createDataFrame(rows, "name string, x double")
    expected = [n for n, _ in sorted(rows, key=lambda r: (-r[1], r[0]))]
    assert [r.name for r in rank_all(df, "x", "name", ranges=8).orderBy("rank").collect()] == expected
    assert rank_all(df.limit(0), "x", "name").isEmpty()
