"""Top-k rows per group without sending a whole group to one task.

Rows are first ranked within (group, hash bucket of a row key); only the k
best of each bucket survive, so the second ranking, per group, sees at most
``k * buckets`` rows however large the group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: list[str], order_cols: list[Column], k: int,
                    bucket_key: list[str], buckets: int = 64,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the ``k`` first rows of each group by ``order_cols`` (which must
    give a total order), numbered 1..k in ``rank_col``."""
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in bucket_key]), F.lit(buckets))
    local = Window.partitionBy(*[F.col(c) for c in group_cols], bucket).orderBy(*order_cols)
    pruned = df.withColumn("_local_rank", F.row_number().over(local)) \
        .where(F.col("_local_rank") <= k).drop("_local_rank")
    final = Window.partitionBy(*[F.col(c) for c in group_cols]).orderBy(*order_cols)
    return pruned.withColumn(rank_col, F.row_number().over(final)) \
        .where(F.col(rank_col) <= k)
