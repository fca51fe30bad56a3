"""Row validation: tag every row with the checks it fails, then split.

Tags, in this order: ``required_value:<col>`` per blank required column,
``primary_key_null:<col>`` per blank key column, ``duplicate_primary_key`` for
every row of a key but the first in source order, ``business_rule:<name>``
per failed rule.  A row with no tag is valid.

The first row of a key is found with a grouped minimum of the record order
joined back on the key (NULL keys form one group), not a window: the
aggregate is combined map-side and the join lets adaptive execution split a
key that holds a large share of the rows, where a window would put the whole
key in one task.  Whoever knows the repeated keys already (``repeated_keys``)
passes them: rows of all other keys are firsts, so few keys are joined and no
row is shuffled.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from ..contracts import ContractError, DatasetContract, QualityRule
from ..functions.text import is_blank
from ..sources.readers import ORDER_COL

TAGS_COL = "_tags"
DUPLICATE_TAG = "duplicate_primary_key"


def check_columns(df: DataFrame, contract: DatasetContract) -> None:
    """Fail before any job starts if a required, key or rule column is absent."""
    wanted = list(contract.required_columns) + list(contract.primary_key) + \
        [r.column for r in contract.quality_rules]
    missing = sorted({c for c in wanted if c not in df.columns})
    if missing:
        raise ContractError(
            f"dataset '{contract.name}' is missing configured columns: {', '.join(missing)}")


def with_sequence(df: DataFrame, order_col: str = ORDER_COL, seq: str = "_seq",
                  most_files: int = 100_000) -> DataFrame:
    """Add a bigint that sorts like the (load, file, row) record order.

    Every file starts where the one before it ends, so the sequence numbers rows
    across files.  The starts are one row per scanned file or split.  Up to
    ``most_files`` of them are broadcast, so no row is shuffled by file; more are
    joined as the optimizer sees fit.  A minimum over a bigint is a hash
    aggregate, where a minimum over the struct would sort every row."""
    o = F.col(order_col)
    files = df.groupBy(o["load"].alias("_l"), o["file"].alias("_f")).agg((F.max(o["row"]) + 1).alias("_rows"))
    few = files.limit(most_files + 1).collect()
    if not few:
        return df.withColumn(seq, o["row"])
    if len(few) <= most_files:
        few.sort(key=lambda r: ((r["_l"] is not None, r["_l"] or 0), r["_f"].encode()))
        ends = accumulate(r["_rows"] for r in few)
        starts = F.broadcast(df.sparkSession.createDataFrame(
            [(r["_l"], r["_f"], end - r["_rows"]) for r, end in zip(few, ends)], "_l bigint, _f string, _start bigint"))
    else:
        before = F.sum("_rows").over(Window.orderBy("_l", "_f")) - F.col("_rows")
        starts = files.select("_l", "_f", before.alias("_start"))
    joined = df.join(starts, o["load"].eqNullSafe(F.col("_l")) & o["file"].eqNullSafe(F.col("_f")))
    return joined.withColumn(seq, F.col("_start") + o["row"]).drop("_l", "_f", "_start")


def _with_null_safe_key(df: DataFrame, key: tuple[str, ...], order_col: str) -> tuple[DataFrame, list[str]]:
    """Rows with their sequence and NULL-safe key columns, and the names of these:
    grouping and joining on the same two expressions per key column lets the
    aggregate's partitioning serve the join."""
    null_safe = []
    for i, k in enumerate(key):
        null_safe += [F.coalesce(F.col(k).cast("string"), F.lit("")).alias(f"_kv{i}"),
                      F.col(k).isNull().alias(f"_kn{i}")]
    names = [n for i in range(len(key)) for n in (f"_kv{i}", f"_kn{i}")]
    return with_sequence(df, order_col).select("*", *null_safe), names


def repeated_keys(df: DataFrame, key: tuple[str, ...], order_col: str = ORDER_COL) -> DataFrame:
    """The keys that several rows hold, each with the sequence of its first row."""
    seqd, names = _with_null_safe_key(df, key, order_col)
    return seqd.groupBy(*names).agg(F.min("_seq").alias("_first_seq"), F.count(F.lit(1)).alias("_rows")) \
        .where(F.col("_rows") > 1).drop("_rows")


def first_row_flags(df: DataFrame, key: tuple[str, ...], order_col: str = ORDER_COL,
                    flag: str = "_is_first", repeated: DataFrame | None = None) -> DataFrame:
    """Add a boolean: is this the first row of its key (NULL-safe) by ``order_col``.
    ``repeated`` are the ``repeated_keys`` of the same rows, if they are known."""
    seqd, names = _with_null_safe_key(df, key, order_col)
    if repeated is None:
        joined = seqd.join(seqd.groupBy(*names).agg(F.min("_seq").alias("_first_seq")), names, "inner")
    else:
        joined = seqd.join(repeated, names, "left")
    return (joined.withColumn(flag, F.coalesce(F.col("_seq") == F.col("_first_seq"), F.lit(True)))
            .drop("_first_seq", "_seq", *names))


def rule_failure(df: DataFrame, rule: QualityRule) -> Column:
    """A rule tests for failure, so NULL (and NaN) pass."""
    c = F.col(rule.column)
    dtype = df.schema[rule.column].dataType
    if isinstance(dtype, StringType):
        c = c.try_cast("double")
    elif not isinstance(dtype, NumericType):
        raise ContractError(f"rule '{rule.name}' needs a numeric column, got {dtype}")
    value = F.lit(rule.value)
    failing = c <= value if rule.operator == "greater_than" else c < value
    return F.coalesce(failing, F.lit(False))


def tag_rows(df: DataFrame, contract: DatasetContract, order_col: str = ORDER_COL,
             repeated: DataFrame | None = None) -> DataFrame:
    """Add ``_tags``, the ordered list of checks the row fails.  ``repeated`` are
    the rows' ``repeated_keys``, if they are known."""
    check_columns(df, contract)
    tagged = df
    checks: list[tuple[Column, str]] = []
    for c in contract.required_columns:
        checks.append((is_blank(c), f"required_value:{c}"))
    for c in contract.primary_key:
        checks.append((is_blank(c), f"primary_key_null:{c}"))
    if contract.primary_key:
        tagged = first_row_flags(tagged, contract.primary_key, order_col, repeated=repeated)
        checks.append((~F.col("_is_first"), DUPLICATE_TAG))
    for rule in contract.quality_rules:
        checks.append((rule_failure(df, rule), f"business_rule:{rule.name}"))
    tags = F.array().cast("array<string>")
    if checks:
        # Most rows fail nothing, so the list is only put together for those that do.
        fails = reduce(lambda a, b: a | b, [failed for failed, _ in checks])
        tags = F.when(fails, F.array_compact(F.array(*[F.when(failed, F.lit(tag)) for failed, tag in checks]))) \
            .otherwise(tags)
    tagged = tagged.withColumn(TAGS_COL, tags)
    return tagged.drop("_is_first") if contract.primary_key else tagged


def failed_rule(tags: Column | str = TAGS_COL) -> Column:
    return F.array_join(F.col(tags) if isinstance(tags, str) else tags, ";")


def _has_prefix(prefixes: tuple[str, ...]) -> Column:
    return (F.size(TAGS_COL) > 0) & F.exists(TAGS_COL, lambda t: reduce(lambda a, b: a | b,
                                                                        [t.startswith(p) for p in prefixes]))


# The six quality counts of one validation, as aggregate expressions over the
# tagged rows: input, valid, invalid, duplicate, null-failure, rule-failure.
def metric_columns() -> list[Column]:
    n_tags = F.size(TAGS_COL)
    return [
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(n_tags == 0).alias("valid_rows"),
        F.count_if(n_tags > 0).alias("invalid_rows"),
        F.count_if(F.array_contains(TAGS_COL, DUPLICATE_TAG)).alias("duplicate_rows"),
        F.count_if(_has_prefix(("required_value:", "primary_key_null:"))).alias("null_failures"),
        F.count_if(_has_prefix(("business_rule:",))).alias("rule_failures"),
    ]


METRIC_NAMES = ("input_rows", "valid_rows", "invalid_rows", "duplicate_rows",
                "null_failures", "rule_failures")
