"""Land raw downloads: CSV files and JSON record pages as published.

CSV files are read as text and bound to a declared schema by header name
(an explicit Spark schema would bind by position). Headers are normalised
first, numbers and dates are coerced with bad values becoming NULL, and a
missing required column is an error.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.sources.tables import SCHEMAS

# Text that pandas-style numeric coercion accepts: sign, digits, point, exponent.
NUMERIC_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Date layouts tried in order; the first that parses wins.
DATE_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss", "M/d/yyyy", "d-MMM-yyyy", "yyyyMM")
DAY_FIRST_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss", "d/M/yyyy", "d-MMM-yyyy", "yyyyMM")


def normalize_name(name: str) -> str:
    """Strip (including a byte-order mark), lowercase, and turn spaces, '/' and '-' into '_'."""
    return re.sub(r"[ /\-]", "_", name.replace("﻿", "").strip().lower())


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its normalised name; raise when two collide."""
    names = [normalize_name(c) for c in df.columns]
    seen = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both normalise to {new!r}")
        seen[new] = old
    return df.toDF(*names)


def coerce_numeric(col: Column | str) -> Column:
    """Number from text; empty, 'NA', 'NaN', '12d', '1,200' and other junk become NULL."""
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.when(c.rlike(NUMERIC_TEXT), c.cast("double"))


def coerce_date(col: Column | str, dayfirst: bool = False) -> Column:
    """Date from text, trying each known layout; text no layout accepts becomes NULL."""
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    formats = DAY_FIRST_FORMATS if dayfirst else DATE_FORMATS
    return F.coalesce(*[F.to_date(F.try_to_timestamp(c, F.lit(f))) for f in formats])


def select_matching(df: DataFrame, include: Iterable[str] = (), exclude: Iterable[str] = (),
                    numeric_only: bool = False) -> DataFrame:
    """Columns whose name contains any ``include`` text and no ``exclude`` text (optionally numeric only)."""
    include, exclude = [s.lower() for s in include], [s.lower() for s in exclude]
    keep = []
    for f in df.schema.fields:
        name = f.name.lower()
        if include and not any(s in name for s in include):
            continue
        if any(s in name for s in exclude):
            continue
        if numeric_only and not isinstance(f.dataType, T.NumericType):
            continue
        keep.append(f.name)
    return df.select(*keep)


def bind_text(df: DataFrame, schema: T.StructType, table: str, dayfirst: bool = False,
              columns: Sequence[str] | None = None) -> DataFrame:
    """Bind normalised text columns to ``schema`` by name with NULL-on-error coercion."""
    df = normalize_columns(df)
    wanted = [f for f in schema.fields if columns is None or f.name in columns]
    missing = [f.name for f in wanted if f.name not in df.columns]
    if missing:
        raise ValueError(f"dataset {table!r} lacks required column(s): {', '.join(missing)}")
    out = []
    for f in wanted:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            out.append(c.alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            out.append(coerce_date(c, dayfirst).alias(f.name))
        elif isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            out.append(F.try_to_timestamp(F.trim(c)).cast(f.dataType).alias(f.name))
        else:
            out.append(coerce_numeric(c).cast(f.dataType).alias(f.name))
    return df.select(*out)


def read_dataset(spark: SparkSession, name: str, path: str, columns: Sequence[str] | None = None,
                 dayfirst: bool = False) -> DataFrame:
    """Read a CSV download of table ``name`` (file, folder or glob) into its declared schema.

    Only ``columns`` (default: all declared) are kept, so the scan reads the
    text it needs and nothing is inferred.
    """
    raw = spark.read.option("header", "true").option("inferSchema", "false").csv(path)
    return bind_text(raw, SCHEMAS[name], name, dayfirst, columns)


def since_year(df: DataFrame, date_col: str, year: int) -> DataFrame:
    """Rows dated in ``year`` or later; missing dates fall out. A plain range filter Parquet can skip on."""
    return df.filter(F.col(date_col) >= F.lit(dt.date(year, 1, 1)))


def read_dump(spark: SparkSession, name: str, path: str, date_col: str, year_from: int = 2015,
              dayfirst: bool = False) -> DataFrame:
    """Read CSV dumps matching ``path`` into table ``name``, dropping bad dates and years before ``year_from``."""
    return since_year(read_dataset(spark, name, path, dayfirst=dayfirst), date_col, year_from)


def read_monthly(spark: SparkSession, path: str, period_col: str = "yyyymm") -> DataFrame:
    """Read a CSV keyed by a YYYYMM period; adds ``month`` (first day) and types the other columns as numbers."""
    raw = normalize_columns(spark.read.option("header", "true").csv(path))
    p = F.trim(F.col(period_col))
    month = F.when(p.rlike(r"^[0-9]{4}(0[1-9]|1[0-2])$"), F.to_date(F.concat(p, F.lit("01")), "yyyyMMdd"))
    others = [c for c in raw.columns if c != period_col]
    return raw.select(month.alias("month"), *[coerce_numeric(c).alias(c) for c in others])


def read_record_pages(spark: SparkSession, path: str, record_schema: T.StructType) -> DataFrame:
    """Read landed JSON page files (one envelope each) and return one row per record in ``result.records``.

    Pages are parsed with a declared schema in FAILFAST mode, so a malformed
    page fails the read.
    """
    page = T.StructType([T.StructField("result", T.StructType([
        T.StructField("records", T.ArrayType(record_schema))]))])
    pages = spark.read.schema(page).option("multiLine", "true").option("mode", "FAILFAST").json(path)
    return pages.select(F.explode("result.records").alias("r")).select("r.*")
