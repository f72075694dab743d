"""Conforming registries to one schema: header folding, renames, fixed column list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from padron.functions.naming import fold_headers
from padron.registries import CONFORMED_COLUMNS, HEADER_RENAMES


def normalize_headers(df: DataFrame, where: str = "table") -> DataFrame:
    """Fold every column name to lower-case ASCII; a collision is an error."""
    return df.toDF(*fold_headers(df.columns, where))


def rename_if_present(df: DataFrame, old: str, new: str) -> DataFrame:
    """Rename ``old`` to ``new``; nothing happens when ``old`` is absent."""
    return df.withColumnRenamed(old, new) if old in df.columns else df


def conform_columns(df: DataFrame, columns: tuple | list = CONFORMED_COLUMNS, keep: tuple | list = ()) -> DataFrame:
    """Exactly ``columns`` in order (after ``keep``); a missing one is NULL text, extras go."""
    present = set(df.columns)
    return df.select(*keep, *[F.col(c) if c in present else F.lit(None).cast("string").alias(c) for c in columns])


def conform_registry(df: DataFrame, where: str = "table", keep: tuple | list = ()) -> DataFrame:
    """Fold headers, map address and area-code spellings, give the 13 conformed columns."""
    df = normalize_headers(df, where)
    for old, new in HEADER_RENAMES:
        df = rename_if_present(df, old, new)
    return conform_columns(df, CONFORMED_COLUMNS, keep)
