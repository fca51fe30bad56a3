"""Take a user's own dataset, known by its contract and its files, to silver."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from ..contracts import ContractError, DatasetContract, Registry
from ..sources.layers import Lakehouse
from ..sources.readers import read_contract_source
from . import stages


def as_delivered(contract: DatasetContract) -> DatasetContract:
    """Read a CSV source without a declared schema as text, so that bronze keeps
    what the file says (leading zeros, fractions) and the contract alone decides
    on types.  A contract that asks for inferred types gets them."""
    if contract.source_format != "csv" or contract.schema or "inferSchema" in contract.options:
        return contract
    return contract.with_source(contract.source_path, inferSchema="false")


def check_columns(spark: SparkSession, contract: DatasetContract) -> None:
    """Fail if the contract is incomplete or names a column that its source lacks."""
    stages.check_sources(spark, [contract])
    named = {*contract.required_columns, *contract.primary_key, *contract.casts, *contract.lowercase_columns,
             *(rule.column for rule in contract.quality_rules)}
    if contract.incremental_column:
        named.add(contract.incremental_column)
    missing = sorted(named - set(read_contract_source(spark, contract).columns))
    if missing:
        raise ContractError(f"the source of '{contract.name}' has no column {', '.join(missing)}")


def onboard(spark: SparkSession, lake: Lakehouse, contract: DatasetContract, run_id: str | None = None,
            run_time: datetime | None = None) -> tuple[stages.LoadResult, dict[str, int]]:
    """Load a dataset into bronze and refine it into silver and quarantine.

    Column names come from the source.  Nothing is written if the contract does
    not fit it.  Returns what was loaded and the six quality counts."""
    contract = as_delivered(contract)
    check_columns(spark, contract)
    registry, run_id = Registry((contract,)), run_id or stages.new_run_id()
    loaded = stages.run_medallion(spark, lake, registry, run_id, run_time, "bronze")["bronze"][0]
    return loaded, stages.run_medallion(spark, lake, registry, run_id, run_time, "silver")["silver"][contract.name]
