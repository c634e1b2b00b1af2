"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from gridloom import storage
from gridloom.analytics import generation, prices, transmission
from gridloom.operators import versions
from gridloom.operators.versions import has_hot_entity
from gridloom.plans.catalogs import extract_bus
from gridloom.plans.documents import export_case
from gridloom.plans.json_lines import export_case_jsonl
from gridloom.sources.case import open_case
from gridloom.sources.layouts import PLANT


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def operators(plan: str) -> list[str]:
    """Return the plan's operator names, from the scan upwards."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "job",
    [
        generation.plant_operation,
        generation.simplify_generation_series,
        prices.bus_price_bands,
        prices.price_duration_curve,
        prices.price_outliers,
        transmission.congestion_episodes,
        transmission.line_loading_summary,
    ],
    ids=lambda job: job.__name__,
)
def test_time_series_report_shuffles_once(spark, study, plan_of, job):
    assert operators(plan_of(job(spark, study))).count("Exchange") == 1


def test_hot_entity_is_aggregated_before_first_shuffle(spark, study, odd_case, plan_of):
    assert has_hot_entity(open_case(spark, odd_case), PLANT) and not has_hot_entity(
        open_case(spark, study), PLANT
    )
    operator_names = operators(plan_of(generation.plant_operation(spark, odd_case)))
    assert operator_names[operator_names.index("Exchange") - 1].endswith("Aggregate")


@pytest.mark.parametrize(
    "job", [prices.bus_price_bands, prices.price_duration_curve, prices.price_outliers]
)
def test_no_window_or_shuffle_puts_hot_bus_in_single_partition(
    spark, odd_case, plan_of, job
):
    assert not re.search(
        r"windowspecdefinition\(id#\w+, (?!_slice)|REPARTITION_BY_COL",
        plan_of(job(spark, odd_case)),
    )


def test_top_price_buses_applies_group_limit_before_shuffle(spark, study, plan_of):
    assert "WindowGroupLimit Exchange" in " ".join(
        operators(plan_of(prices.top_price_buses(spark, study)))
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, study, plan_of):
    expected_schema = "row_no:bigint,hidro:string,time_block:int,id:bigint,cmgbar:double,dembarp:double"
    assert f"ReadSchema: struct<{expected_schema}>" in plan_of(
        prices.system_price(spark, study)
    )
    pushed_filters = " ".join(
        re.findall("PushedFilters: .*", plan_of(extract_bus(spark, study, bus=7)))
    )
    assert all(
        f"EqualTo({column},7)" in pushed_filters
        for column in ("id", "bus_id", "bus_a", "bus_b")
    )


def find_result_scans(plan: str) -> list[str]:
    return re.findall(r"Location: .*/(\w+)_results.parquet", plan)


def test_case_export_scans_each_result_table_twice(spark, study, plan_of, monkeypatch):
    step_dfs, original_store = [], storage._store
    monkeypatch.setattr(
        storage,
        "_store",
        lambda df, path: step_dfs.append(df) or original_store(df, path),
    )
    step_dfs.append(export_case(spark, study))
    assert sorted(find_result_scans("".join(map(plan_of, step_dfs)))) == [
        "bus",
        "bus",
        "line",
        "line",
        "plant",
        "plant",
    ]


def test_jsonl_export_summary_does_not_rescan_results(spark, study, plan_of):
    assert find_result_scans(plan_of(export_case_jsonl(spark, study))) == []


def test_skew_detection_runs_once_per_case(spark, study, monkeypatch):
    calls, case = [], open_case(spark, study)
    monkeypatch.setattr(
        versions, "has_hot_group", lambda df, keys: calls.append(keys) or False
    )
    for job in (
        prices.bus_price_bands,
        prices.price_duration_curve,
        prices.price_outliers,
    ):
        job(spark, case)
    assert len(calls) == 1


def test_peak_demand_avoids_collect_list(spark, study, plan_of):
    assert "collect_list" not in plan_of(prices.coincident_peak_demand(spark, study))
