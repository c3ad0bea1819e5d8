"""Text cleaning for labels, flags and numbers submitted as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional minus sign, digits, optional point and digits.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"

# Flag texts that mark a coal station as critical under the exact test.
CRITICAL_WORDS = ("yes", "true", "1", "critical")

# Label of the national total rows.
TOTAL_LABEL = "all india"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def tidy_label(col: Column | str) -> Column:
    """Outer spaces removed, each space-separated word capitalised: ' ODHARA ' -> 'Odhara'."""
    return F.initcap(F.trim(_c(col)))


def is_total_label(col: Column | str) -> Column:
    """True on national total rows ('All India' in any case, padded or not)."""
    return F.lower(F.trim(_c(col))) == F.lit(TOTAL_LABEL)


def plain_decimal(col: Column | str) -> Column:
    """Number from text that is a plain decimal after trimming; anything else is NULL.

    A regex guard is needed because casting alone accepts 'NaN' and '12d'.
    """
    text = F.trim(_c(col))
    return F.when(text.rlike(PLAIN_DECIMAL), text.cast("double"))


def critical_exact(col: Column | str) -> Column:
    """Flag text equal (trimmed, any case) to yes / true / 1 / critical; NULL is false."""
    return F.coalesce(F.lower(F.trim(_c(col))).isin(*CRITICAL_WORDS), F.lit(False))


def critical_mentioned(col: Column | str) -> Column:
    """Flag text containing 'critical' anywhere, any case ('Non Critical' counts); NULL is false."""
    return F.coalesce(F.lower(_c(col)).contains("critical"), F.lit(False))


def tidy_label_sql(col: str) -> str:
    """DuckDB form of :func:`tidy_label`, used by the reference SQL of the analyses."""
    return (f"array_to_string(list_transform(string_split(trim({col}), ' '), "
            f"lambda w: upper(w[1:1]) || lower(w[2:])), ' ')")


def plain_decimal_sql(col: str) -> str:
    """DuckDB form of :func:`plain_decimal`."""
    return (f"(CASE WHEN regexp_full_match(trim({col}), '-?[0-9]+(\\.[0-9]+)?') "
            f"THEN CAST(trim({col}) AS DOUBLE) END)")
