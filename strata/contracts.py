"""Dataset contracts: the declarative description that drives every stage.

A contract names a dataset, where its source lives and in which format, which
columns are required, its primary key, type casts, lower-casing, business
rules and whether bronze loads it by keyed upsert.  Contracts are immutable
values; operators receive them as arguments.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

RULE_OPERATORS = ("greater_than", "greater_than_or_equal")
SOURCE_FORMATS = ("csv", "json", "parquet")


class ContractError(ValueError):
    """A contract is incomplete or names something that does not exist."""


@dataclass(frozen=True)
class QualityRule:
    name: str
    column: str
    operator: str
    value: float

    def __post_init__(self) -> None:
        if self.operator not in RULE_OPERATORS:
            raise ContractError(
                f"rule '{self.name}' has unsupported operator '{self.operator}'")


@dataclass(frozen=True)
class DatasetContract:
    name: str
    source_path: str | None = None
    source_format: str = "parquet"
    required_columns: tuple[str, ...] = ()
    primary_key: tuple[str, ...] = ()
    type_casts: tuple[tuple[str, str], ...] = ()
    lowercase_columns: tuple[str, ...] = ()
    quality_rules: tuple[QualityRule, ...] = ()
    incremental: bool = False
    incremental_column: str | None = None
    source_options: tuple[tuple[str, str], ...] = ()
    dedupe_columns: tuple[str, ...] = ()
    partition_columns: tuple[str, ...] = ()
    schema: str | None = None  # column names and types of a CSV or JSON source
    fractions: bool = True  # whether times in text may have fractions of a second
    parts: int = 8  # into which bronze is split by key, if it is upserted

    def __post_init__(self) -> None:
        if not self.name:
            raise ContractError("a contract needs a dataset_name")
        if self.source_format.lower() not in SOURCE_FORMATS:
            raise ContractError(
                f"dataset '{self.name}' has unsupported format '{self.source_format}'")
        if self.parts < 1:
            raise ContractError(f"dataset '{self.name}' needs at least one part")

    @property
    def casts(self) -> dict[str, str]:
        return dict(self.type_casts)

    @property
    def options(self) -> dict[str, str]:
        return dict(self.source_options)

    def with_source(self, path: str, fmt: str | None = None,
                    **options: str) -> DatasetContract:
        merged = dict(self.source_options)
        merged.update({k: str(v) for k, v in options.items()})
        return _replace(self, source_path=path,
                        source_format=(fmt or self.source_format),
                        source_options=tuple(sorted(merged.items())))


def _replace(contract: DatasetContract, **changes: Any) -> DatasetContract:
    values = {f: getattr(contract, f) for f in contract.__dataclass_fields__}
    values.update(changes)
    return DatasetContract(**values)


def _rule_from_mapping(dataset: str, rule: Mapping[str, Any]) -> QualityRule:
    missing = {"name", "column", "operator", "value"} - set(rule)
    if missing:
        raise ContractError(
            f"dataset '{dataset}' has a quality rule missing {', '.join(sorted(missing))}")
    return QualityRule(str(rule["name"]), str(rule["column"]), str(rule["operator"]),
                       float(rule["value"]))


def contract_from_mapping(spec: Mapping[str, Any]) -> DatasetContract:
    """Build a contract from a flat ``dataset_name`` mapping or a nested ``dataset``
    mapping, as they appear in YAML contract files."""
    if "dataset_name" not in spec and isinstance(spec.get("dataset"), Mapping):
        nested = dict(spec["dataset"])
        spec = {**{k: v for k, v in spec.items() if k != "dataset"},
                "dataset_name": nested.get("name"), **nested}
    name = spec.get("dataset_name")
    if not name:
        raise ContractError("a contract needs a dataset_name")
    source = spec.get("source")
    if not isinstance(source, Mapping) or not source.get("path") or not source.get("format"):
        raise ContractError(f"dataset '{name}' needs source.path and source.format")
    if "required_columns" not in spec:
        raise ContractError(f"dataset '{name}' needs required_columns")
    incremental = spec.get("incremental") or {}
    normalization = spec.get("normalization") or {}
    dedupe = spec.get("deduplication") or {}
    options = {k: str(v) for k, v in (source.get("options") or {}).items()}
    return DatasetContract(
        name=str(name),
        source_path=str(source["path"]),
        source_format=str(source["format"]).lower(),
        required_columns=tuple(spec.get("required_columns") or ()),
        primary_key=tuple(spec.get("primary_key") or ()),
        type_casts=tuple((spec.get("type_casts") or {}).items()),
        lowercase_columns=tuple(normalization.get("lowercase_columns") or ()),
        quality_rules=tuple(_rule_from_mapping(str(name), r)
                            for r in spec.get("quality_rules") or ()),
        incremental=bool(incremental.get("enabled", False)),
        incremental_column=incremental.get("column"),
        source_options=tuple(sorted(options.items())),
        dedupe_columns=tuple(dedupe.get("columns") or ()),
        partition_columns=tuple(spec.get("partition_columns") or ()),
        schema=source.get("schema"),
        fractions=bool(normalization.get("fractions", True)),
        parts=int(incremental.get("parts", 8)),
    )


def registry_from_mapping(spec: Mapping[str, Any]) -> dict[str, DatasetContract]:
    """Accept a ``datasets`` registry, a flat contract or a nested contract."""
    if isinstance(spec.get("datasets"), Mapping):
        out = {}
        for key, body in spec["datasets"].items():
            body = dict(body)
            body.setdefault("dataset_name", key)
            out[key] = contract_from_mapping(body)
        return out
    contract = contract_from_mapping(spec)
    return {contract.name: contract}


@dataclass(frozen=True)
class Registry:
    """The contracts of one pipeline, in processing order."""

    contracts: tuple[DatasetContract, ...] = field(default_factory=tuple)

    def names(self) -> list[str]:
        return [c.name for c in self.contracts]

    def get(self, name: str) -> DatasetContract:
        for c in self.contracts:
            if c.name == name:
                return c
        raise ContractError(f"unknown dataset '{name}'")

    def select(self, names: list[str] | None) -> list[DatasetContract]:
        if names is None:
            return list(self.contracts)
        unknown = [n for n in names if n not in self.names()]
        if unknown:
            raise ContractError(f"unknown dataset(s): {', '.join(unknown)}")
        return [c for c in self.contracts if c.name in names]

    def replace(self, contract: DatasetContract) -> Registry:
        return Registry(tuple(contract if c.name == contract.name else c
                              for c in self.contracts))


# The online shop's five datasets.  Source paths are filled in per run with
# ``shop_registry(source_dir)``.
SHOP_CONTRACTS = Registry((
    DatasetContract(
        name="customers", fractions=False,
        schema="customer_id string, first_name string, last_name string, email string, "
               "city string, state string, country string, signup_date string, "
               "updated_at string",
        required_columns=("customer_id", "email", "signup_date", "updated_at"),
        primary_key=("customer_id",),
        type_casts=(("signup_date", "timestamp"), ("updated_at", "timestamp")),
        lowercase_columns=("email",),
        incremental=True, incremental_column="updated_at",
        dedupe_columns=("customer_id",), partition_columns=("signup_date",),
    ),
    DatasetContract(
        name="products", fractions=False,
        schema="product_id string, product_name string, category string, price string, "
               "created_at string, updated_at string, "
               "attributes struct<color: string, weight_kg: double>, tags array<string>",
        required_columns=("product_id", "product_name", "category", "price", "updated_at"),
        primary_key=("product_id",),
        type_casts=(("price", "decimal(12,2)"), ("created_at", "timestamp"),
                    ("updated_at", "timestamp")),
        quality_rules=(QualityRule("non_negative_price", "price", "greater_than_or_equal", 0),),
        incremental=True, incremental_column="updated_at",
        dedupe_columns=("product_id",), partition_columns=("created_at",),
    ),
    DatasetContract(
        name="orders", fractions=False,
        schema="order_id string, customer_id string, order_timestamp string, "
               "status string, order_total string, updated_at string",
        required_columns=("order_id", "customer_id", "order_timestamp", "order_total",
                          "updated_at"),
        primary_key=("order_id",),
        type_casts=(("order_timestamp", "timestamp"), ("order_total", "decimal(12,2)"),
                    ("updated_at", "timestamp")),
        quality_rules=(QualityRule("non_negative_order_total", "order_total",
                                   "greater_than_or_equal", 0),),
        incremental=True, incremental_column="updated_at",
        dedupe_columns=("order_id",), partition_columns=("order_timestamp",),
    ),
    DatasetContract(
        name="order_items", fractions=False,
        schema="order_item_id string, order_id string, product_id string, "
               "quantity string, unit_price string, line_total string",
        required_columns=("order_item_id", "order_id", "product_id", "quantity",
                          "unit_price", "line_total"),
        primary_key=("order_item_id",),
        type_casts=(("quantity", "int"), ("unit_price", "decimal(12,2)"),
                    ("line_total", "decimal(12,2)")),
        quality_rules=(QualityRule("positive_quantity", "quantity", "greater_than", 0),
                       QualityRule("non_negative_line_total", "line_total",
                                   "greater_than_or_equal", 0)),
        dedupe_columns=("order_item_id",),
    ),
    DatasetContract(
        name="payments", fractions=False,
        schema="payment_id string, order_id string, payment_method string, "
               "payment_status string, amount double, payment_timestamp timestamp",
        required_columns=("payment_id", "order_id", "payment_method", "payment_status",
                          "amount"),
        primary_key=("payment_id",),
        type_casts=(("amount", "decimal(12,2)"), ("payment_timestamp", "timestamp")),
        quality_rules=(QualityRule("non_negative_payment_amount", "amount",
                                   "greater_than_or_equal", 0),),
        dedupe_columns=("payment_id",), partition_columns=("payment_timestamp",),
    ),
))

# File name of each shop extract inside a source folder.
SHOP_SOURCE_FILES = {
    "customers": "shop_customers.parquet",
    "products": "shop_products.parquet",
    "orders": "shop_orders.parquet",
    "order_items": "shop_order_items.parquet",
    "payments": "shop_payments.parquet",
}

# Weekly change batches of the incremental datasets.
SHOP_CHANGE_FILES = {
    "customers": "customer_updates.parquet",
    "orders": "order_updates.parquet",
}


def shop_registry(source_dir: str) -> Registry:
    """The shop contracts pointed at the Parquet extracts in ``source_dir``."""
    base = source_dir.rstrip("/")
    return Registry(tuple(c.with_source(f"{base}/{SHOP_SOURCE_FILES[c.name]}", "parquet")
                          for c in SHOP_CONTRACTS.contracts))


def change_path(source_dir: str, dataset: str) -> str:
    return f"{source_dir.rstrip('/')}/{SHOP_CHANGE_FILES[dataset]}"
