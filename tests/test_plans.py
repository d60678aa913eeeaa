"""Physical plans keep the properties the reports rely on at scale: filters and
column selections reach the Parquet scan, bounded rankings are cut per task
before any shuffle, and only size-checked lookups are broadcast."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelframe.operators.cumulative import running_totals
from panelframe.operators.ordering import number_rows
from panelframe.plans import growth, leaders, summaries

from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _explained(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_year_filter_and_column_pruning_reach_the_scan(spark):
    text = _explained(summaries.name_match_ci(spark, f"{data_root()}/sf0.001"))
    assert "EqualTo(year,2007)" in text
    assert "ReadSchema: struct<country_code:string,country_name:string>" in text


def test_leaders_are_cut_per_task_before_the_shuffle(spark):
    plan = _plan(leaders.continent_leaders(spark, f"{data_root()}/sf0.001"))
    limit = plan.find("WindowGroupLimit")
    exchange = plan.find("Exchange hashpartitioning(continent_name")
    assert limit != -1 and exchange != -1
    # The plan prints top-down: a second, partial limit sits below the exchange.
    assert plan.find("WindowGroupLimit", exchange) != -1


def test_global_growth_band_numbers_only_a_partial_top_k(spark):
    plan = _plan(growth.growth_rank_band_global(spark, f"{data_root()}/sf0.001"))
    # Either a per-task top-12 merged once, or a partial window limit below the
    # single-partition exchange; never a full sort of every country in one task.
    single = plan.find("Exchange SinglePartition")
    assert ("TakeOrderedAndProject(limit=12" in plan
            or (single != -1 and plan.find("WindowGroupLimit", single) != -1))


def test_continent_totals_join_back_without_moving_the_rows(spark):
    plan = _plan(summaries.entity_share_of_continent(spark, f"{data_root()}/sf0.001"))
    # The only shuffle on the continent is the totals' own aggregation; the
    # per-country rows meet the broadcast totals where they are.
    assert plan.count("Exchange hashpartitioning(continent_name") == 1
    assert "BroadcastHashJoin [continent_name" in plan


def test_row_numbering_joins_offsets_without_moving_the_rows(spark):
    df = spark.range(0, 20000).select((F.col("id") % 3).alias("g"), F.col("id").alias("k"))
    lines = _plan(number_rows(df, ["g"], [F.col("k")])).splitlines()
    join = next(i for i, line in enumerate(lines) if "BroadcastHashJoin" in line)
    # The numbered rows come straight from the checkpointed slices: no
    # exchange and no sort between them and the join with the offsets.
    assert "Scan ExistingRDD" in lines[join + 1]


@pytest.mark.parametrize("frame", ["range", "rows"])
def test_running_totals_leave_the_rows_in_their_slices(spark, frame):
    df = spark.range(0, 20000).select((F.col("id") % 3).alias("g"), (F.col("id") % 7).alias("k"), F.col("id").alias("code"),
                                      F.col("id").cast("decimal(18,2)").alias("v"))
    lines = _plan(running_totals(df, ["g"], F.col("k"), "v", "code", frame)).splitlines()
    join = next(i for i, line in enumerate(lines) if "Join" in line)
    scan = next(i for i, line in enumerate(lines) if "Scan ExistingRDD" in line)
    assert "BroadcastHashJoin" in lines[join] and scan > join
    assert not any(word in line for line in lines[join:scan] for word in ("Exchange", "Sort"))
