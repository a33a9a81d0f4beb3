"""Text-to-type conversions applied when landed rows are cleaned.

Each rule is written once as Spark SQL text (``*_sql``), so it can serve
both a DataFrame projection and a catalog view. The Column helpers build
on the same text. Every cast is a plain ANSI cast: a non-null value that
cannot be converted fails the job instead of silently turning into null.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paymart.schemas import MISSING_TOKENS


def _quoted(tokens: Iterable[str]) -> str:
    return ", ".join("'" + t.replace("\\", "\\\\").replace("'", "\\'") + "'" for t in tokens)


def missing_sql(col: str, tokens: Iterable[str] = MISSING_TOKENS) -> str:
    """SQL: the column, or null when its text is a missing-value token (case-sensitive)."""
    return f"CASE WHEN `{col}` IN ({_quoted(tokens)}) THEN NULL ELSE `{col}` END"


def money_sql(text: str) -> str:
    """SQL: decimal text to decimal(12,2), rounded half away from zero."""
    return f"CAST({text} AS DECIMAL(12,2))"


def int_half_up_sql(text: str) -> str:
    """SQL: numeric text to int; a fractional value rounds half away from zero."""
    return f"CAST(round(CAST({text} AS DECIMAL(38,9)), 0) AS INT)"


def bool_sql(text: str) -> str:
    """SQL: true/false text (also t, yes, y, on, 1 and their opposites) in any letter case to boolean."""
    switch = f"CASE lower(trim({text})) WHEN 'on' THEN 'true' WHEN 'off' THEN 'false' ELSE {text} END"
    return f"CAST({switch} AS BOOLEAN)"


def date_sql(text: str) -> str:
    """SQL: ISO date text to date."""
    return f"CAST({text} AS DATE)"


def timestamp_ntz_sql(text: str) -> str:
    """SQL: ISO timestamp text ('T' or space before the time) to timestamp without zone."""
    return f"CAST({text} AS TIMESTAMP_NTZ)"


def null_missing(col: str, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """Column ``col``, null when its text is a missing-value token."""
    return F.expr(missing_sql(col, tokens))


def null_missing_tokens(df: DataFrame, tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Apply :func:`null_missing` to every string column, keeping column order."""
    tokens = list(tokens)
    return df.select(
        [
            null_missing(f.name, tokens).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def to_money(col: str) -> Column:
    return F.expr(money_sql(f"`{col}`"))


def to_int_half_up(col: str) -> Column:
    return F.expr(int_half_up_sql(f"`{col}`"))


def to_bool(col: str) -> Column:
    return F.expr(bool_sql(f"`{col}`"))


def to_date(col: str) -> Column:
    return F.expr(date_sql(f"`{col}`"))


def to_timestamp_ntz(col: str) -> Column:
    return F.expr(timestamp_ntz_sql(f"`{col}`"))
