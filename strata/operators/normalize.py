"""Silver normalisation: trim, cast, lower-case, in that order, as one projection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..contracts import DatasetContract
from ..functions.text import cast_value, trim_spaces

LINEAGE_COLUMNS = ("ingestion_timestamp", "source_file", "pipeline_run_id")


def normalize(df: DataFrame, contract: DatasetContract,
              keep: tuple[str, ...] = LINEAGE_COLUMNS) -> DataFrame:
    """Trim every top-level text column of the source (nested fields are left
    alone), cast the contract's columns (absent ones are skipped) and
    lower-case the listed columns.  Lineage and helper columns pass through."""
    casts = contract.casts
    lower = set(contract.lowercase_columns)
    fields = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for name, dtype in fields.items():
        c = F.col(name)
        if name in keep or name.startswith("_"):
            out.append(c)
            continue
        is_text = isinstance(dtype, StringType)
        if is_text:
            c = trim_spaces(c)
        if name in casts:
            c = cast_value(c, dtype, casts[name], contract.fractions)
        if name in lower:
            c = F.lower(c)
        out.append(c.alias(name))
    return df.select(*out)
