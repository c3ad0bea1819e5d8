"""Unpack the paged national capacity feed (one JSON envelope per fetched page)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.functions import plain_decimal
from gridlens.operators.versions import latest_version
from gridlens.sources.schemas import NATIONAL_SOURCES


def record_schema(figure: T.DataType) -> T.StructType:
    return T.StructType([T.StructField("yyyymm", T.StringType())] + [T.StructField(name, figure) for name in NATIONAL_SOURCES])


# Records with their figures as text, for landing page files as they are.
RECORD_SCHEMA = record_schema(T.StringType())

# Figures arrive as JSON numbers or text. A variant keeps the difference: a number
# may have an exponent, a text must be a plain decimal.
PAGE_SCHEMA = T.StructType([
    T.StructField("success", T.BooleanType()),
    T.StructField("result", T.StructType([
        T.StructField("total", T.LongType()),
        T.StructField("offset", T.LongType()),
        T.StructField("limit", T.LongType()),
        T.StructField("records", T.ArrayType(record_schema(T.VariantType()))),
    ])),
])

YEAR_MONTH = r"^[0-9]{4}(0[1-9]|1[0-2])$"


def page_records(pages: DataFrame) -> DataFrame:
    """One row per record of every page, with the page's fetch time.

    Pages are parsed with a declared schema in FAILFAST mode, so a page that is
    not valid JSON fails the job instead of vanishing.
    """
    parsed = pages.select("fetched_at",
                          F.from_json("body", PAGE_SCHEMA, {"mode": "FAILFAST"}).alias("page"))
    records = parsed.select("fetched_at", F.explode("page.result.records").alias("r")).select("fetched_at", "r.*")
    texts = records.withColumns({f"_{name}": F.try_variant_get(name, "$", "string") for name in NATIONAL_SOURCES})
    return texts.select("fetched_at", "yyyymm", *[
        F.when(F.schema_of_variant(name) == "STRING", plain_decimal(f"_{name}")).otherwise(
            F.try_variant_get(name, "$", "double")).alias(name) for name in NATIONAL_SOURCES])


def national_monthly(pages: DataFrame) -> DataFrame:
    """One typed row per month: the record from the latest-fetched page carrying that month."""
    records = page_records(pages).filter(F.col("yyyymm").isNotNull())
    latest = latest_version(records, ["yyyymm"], "fetched_at")
    ym = F.trim("yyyymm")
    month = F.when(ym.rlike(YEAR_MONTH), F.to_date(F.concat(ym, F.lit("01")), "yyyyMMdd"))
    return latest.select(month.alias("month"),
                         *NATIONAL_SOURCES
                         ).filter(F.col("month").isNotNull())
