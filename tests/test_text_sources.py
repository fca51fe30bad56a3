"""CSV and JSON sources give the same tables as Parquet, however many files and
splits they are read in; contracts decide the schema."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.contracts import ContractError, DatasetContract, Registry
from strata.operators.validate import tag_rows
from strata.plans import jobs, stages
from strata.plans.shop import ShopRun
from strata.session import new_workspace
from tests.conftest import data_dir, rows_of_spark


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


def validated(run):
    run.silver(["customers"])
    silver = rows_of_spark(run.silver_table("customers"), ["customer_id", "email", "updated_at"])
    return silver, rows_of_spark(run.quarantine_table("customers"), ["record_key", "failed_rule"])


@pytest.fixture(scope="module")
def from_parquet(spark, small):
    return validated(ShopRun(spark, small, "from-parquet"))


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_text_files_give_the_rows_of_parquet(spark, small, from_parquet, fmt):
    run = ShopRun(spark, small, f"from-{fmt}")
    path = run.lake.path("landing", "customers")
    numbered = run.source("customers").select("*", F.col("_metadata.row_index").alias("n"))
    (numbered.repartitionByRange(3, "n").sortWithinPartitions("n").drop("n").write
     .options(header="true", escape='"', ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
     .format(fmt).save(path))
    run.registry = run.registry.replace(run.registry.get("customers").with_source(path, fmt))
    # JSON Lines are split within files too.
    run.spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    assert validated(run) == from_parquet


def test_a_dataset_brings_its_own_columns(spark, tmp_path):
    # Names and visits below are made up for the test.
    (tmp_path / "a.csv").write_text("id,seen\n1, x \n2,\n1,again\n")
    contract = DatasetContract(name="customers", source_path=str(tmp_path), source_format="csv",
                               required_columns=("id", "seen"), primary_key=("id",), type_casts=(("id", "bigint"),))
    run = ShopRun(spark, str(tmp_path), "own-columns", registry=Registry((contract,)))
    assert run.silver(["customers"])["customers"]["invalid_rows"] == 2
    assert [tuple(r) for r in run.lake.silver(run.spark, "customers").select("id", "seen").collect()] == [(1, "x")]


def test_validation_never_shuffles_rows_by_file(spark, tmp_path):
    # The customer is made up for the test.
    columns = ("customer_id", "first_name", "last_name", "email", "city", "state", "country", "signup_date",
               "updated_at")
    path = str(tmp_path / "customers")
    spark.createDataFrame([("C1", *["x"] * 8)], ", ".join(f"{c} string" for c in columns)).write.parquet(path)
    run = ShopRun(spark, str(tmp_path), "no-file-shuffle")
    run.registry = run.registry.replace(run.registry.get("customers").with_source(path, "parquet"))
    run.bronze(["customers"])
    run.spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    tagged = tag_rows(run.lake.bronze(run.spark, "customers"), run.registry.get("customers"))
    plan = tagged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 2 and plan.count("SortMergeJoin") == 1


def test_upsert_without_a_key_fails_and_is_recorded(spark, small):
    contract = DatasetContract(name="orders", source_path=f"{small}/shop_orders.parquet", incremental=True)
    run = ShopRun(spark, small, "no-key", registry=Registry((contract,)))
    with pytest.raises(ContractError):
        stages.run_medallion(run.spark, run.lake, run.registry, run.run_id)
    record = run.lake.run_history(run.spark).first()
    assert (record["stage"], record["status"]) == ("bronze", "FAILED") and "no key" in record["error"]


def test_gold_tables_are_there_by_name(spark, small):
    counts = {r["table_name"]: r["row_count"] for r in jobs.gold_star_build(spark, small).collect()}
    assert len(counts) == 5
    assert {t: spark.table(t).count() for t in counts} == counts


def test_daily_counts_do_not_depend_on_the_number_of_files(spark):
    from strata.streaming import changes as streams
    from strata.sources.layers import Lakehouse
    # Made-up changes: within batch 1 times are far apart; in batch 2 one is late.
    rows = [(1, "2026-01-01 00:00:00"), (1, "2026-02-01 00:00:00"), (2, "2026-01-02 00:00:00"),
            (2, "2026-02-02 00:00:00"), (2, None)]
    table = spark.createDataFrame(rows, "batch_id long, updated_at string")
    found = []
    for files in (1, 2):
        lake = Lakehouse(new_workspace(spark, "daily"), fresh=True)
        for b in (1, 2):
            table.where(F.col("batch_id") == b).repartitionByRange(files, "updated_at") \
                .write.parquet(lake.path("landing", f"b{b}"))
        streams.stream_daily_changes(spark, lake, lake.path("landing"), table.schema, lake.path("checkpoint"))
        found.append(rows_of_spark(streams.VersionedTable(lake, "daily_changes").read(spark, "")))
    assert found[0] == found[1] and len(found[0]) == 3
