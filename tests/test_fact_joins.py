"""Tests for fact table joins and sorting, with a hot key on a third of the rows. All names are synthetic."""

from bisect import bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from gridloom.operators.ranges import RANGE_COLUMN, range_partition_and_sort
from gridloom.plans import json_lines
from gridloom.sources.layouts import PLANT_RESULTS
from tests.cases import write_case

N_TASKS, N_ROWS = 16, 18_000


@pytest.fixture
def unaided(configured):
    """Return a session with AQE (including skew join handling) and automatic broadcast joins disabled."""
    settings = {
        "adaptive.enabled": "false",
        "autoBroadcastJoinThreshold": "-1",
        "shuffle.partitions": str(N_TASKS),
    }
    return configured({f"spark.sql.{key}": value for key, value in settings.items()})


@pytest.fixture(scope="module")
def hot_case(tmp_path_factory) -> str:
    rows = [
        dict(hidro=f"Sim {n % 4}", time_block=n % 7, cenname=f"P {n % 1000}", cenpgen=n)
        for n in range(N_ROWS)
    ]
    for row in rows[::3]:
        row.update(hidro="Sim 1", time_block=1, cenname="Hub")
    names = ["Hub", "Hub", *(f"P{n}" for n in range(990))]
    dimension_rows = [
        dict(cen_id=n * 37 % 1009, cen_name=name) for n, name in enumerate(names)
    ]
    return write_case(
        tmp_path_factory.mktemp("hot"), plant_results=rows, plant_dim=dimension_rows
    )


def test_jsonl_join_distributes_hot_key_across_partitions(unaided, tmp_path):
    rows = [
        dict(hidro="Sim 1", time_block=n, id=n % 500 if n % 3 else 1, barname="B")
        for n in range(N_ROWS)
    ]
    case_dir = write_case(tmp_path / "case", bus_results=rows)
    exported_df = json_lines.export_wide_bus_jsonl(
        unaided, case_dir, str(tmp_path / "out")
    )
    partition_sizes = Counter(exported_df.select(spark_partition_id()).collect())
    assert partition_sizes.total() == N_ROWS
    assert max(partition_sizes.values()) < 2.5 * N_ROWS / N_TASKS


@pytest.mark.parametrize("n_bounds", [0, 1, 6, 8])
def test_assigns_rows_to_correct_range_partition(spark, n_bounds):
    keys = sorted(
        (label, number)
        for label in ("", "a'\\\"", "b\n", "é", "😀")
        for number in (-(2**63), 0, 2**63 - 1)
    )
    bounds = keys[::2][:n_bounds]
    df = spark.createDataFrame([*keys[::-1], (None, 1)], "label STRING, number BIGINT")
    partitioned_df = range_partition_and_sort(df, df.columns, bounds).select(
        *df.columns, RANGE_COLUMN, spark_partition_id()
    )
    assert partitioned_df.collect() == [
        (None, 1, 0, 0),
        *((*key, *[bisect_right(bounds, key)] * 2) for key in keys),
    ]
