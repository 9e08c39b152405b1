"""Projections and exact-code filters."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` in order; Parquet scans then read only those."""
    return df.select(*columns)


def keep_codes(df: DataFrame, column: str, codes: Iterable[str]) -> DataFrame:
    """Keep rows whose ``column`` equals one of ``codes`` exactly.

    Case and surrounding spaces count and a null code is dropped. A short list
    becomes an ``INSET`` predicate that Parquet can use for row-group skipping.
    """
    return df.where(F.col(column).isin(list(codes)))
