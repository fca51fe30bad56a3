"""Deduplication on a declared set of columns, keeping the first row in
source order of each combination (NULL equals NULL)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.readers import ORDER_COL
from .validate import first_row_flags


def first_rows(df: DataFrame, columns: tuple[str, ...] | list[str],
               order_col: str = ORDER_COL) -> DataFrame:
    """One row per distinct combination of ``columns``: the first by ``order_col``."""
    flagged = first_row_flags(df, tuple(columns), order_col, "_keep")
    return flagged.where(F.col("_keep")).drop("_keep")
