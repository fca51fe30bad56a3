"""Compare two states of a table, and look up the state of a key at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_rows(before: DataFrame, after: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The keys whose rows differ between two states in which each key is unique.

    Returns ``record_key``, ``change_type`` (added, removed or changed) and
    ``changed_columns``: which of ``columns`` differ, in their order, where NULL
    equals NULL.  The list is empty for added and removed keys."""
    old, new = (df.select(F.col(key).alias("record_key"), F.struct(*columns).alias(side))
                for df, side in ((before, "old"), (after, "new")))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns]))
    kind = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
            .when(F.size(differing) > 0, "changed"))
    return (old.join(new, "record_key", "full")
            .select("record_key", kind.alias("change_type"),
                    F.when(kind == "changed", differing).otherwise(F.array().cast("array<string>"))
                    .alias("changed_columns"))
            .where(F.col("change_type").isNotNull()))


def with_valid_version(rows: DataFrame, versions: DataFrame, key: str, time: str,
                       columns: list[str]) -> DataFrame:
    """Give each row the version of its key that was valid at its ``time``.

    ``versions`` hold half-open intervals from ``valid_from`` to ``valid_to`` (NULL:
    still valid) that never overlap within a key, so every row comes back once.
    ``version_from`` and the version's ``columns`` are added, NULL where no version
    was valid.  The join is on the key with the interval as a condition: a key with
    very many rows is split by adaptive skew handling, as it has few versions."""
    known = versions.select(F.col(key).alias("_key"), F.col("valid_from").alias("version_from"),
                            F.col("valid_to").alias("_until"), *columns)
    valid = ((rows[key] == known["_key"]) & (known["version_from"] <= rows[time])
             & (known["_until"].isNull() | (rows[time] < known["_until"])))
    return rows.join(known, valid, "left").drop("_key", "_until")
