"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import new_workspace


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet into a fresh folder under the shared checkpoint
    folder and return it reread.  Later steps then start from the files, so a
    lost executor costs only its own tasks."""
    path = new_workspace(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def with_others_apart(*used: str) -> Callable:
    """Let an operator on documents see the columns it uses, and all others only
    as one struct that it hands on.  So none of them can clash with a name inside
    the operator.  A column named like one that the operator adds is replaced."""
    def decorate(operate: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(operate)
        def run(documents: DataFrame, *args, **options) -> DataFrame:
            others = [c for c in documents.columns if c not in used]
            if not others:
                return operate(documents, *args, **options)
            result = operate(documents.select(
                *(c for c in documents.columns if c in used),
                F.struct(*(F.col(quoted(c)) for c in others)).alias("others")), *args, **options)
            added = [c for c in result.columns if c not in (*used, "others")]
            taken = {c.lower() for c in added}
            return result.select(
                *(F.col("others").getField(c).alias(c) if c in others else F.col(c) for c in documents.columns
                  if c.lower() not in taken and (c in others or c in result.columns)), *added)
        return run
    return decorate
