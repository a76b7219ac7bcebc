"""Positional column binding, for sources whose column names are not trusted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def bind_by_position(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Name the columns of ``df`` by position.

    A source with any other number of columns is an error: an added or
    dropped column would otherwise shift every later value silently.
    """
    if len(df.columns) != len(names):
        raise ValueError(
            f"expected {len(names)} columns to bind by position, found {len(df.columns)}: "
            f"{df.columns}")
    return df.toDF(*names)
