"""Tests for packed JSON Lines files and their byte-range index. All names and values are synthetic."""

import json

import pytest

from gridloom.plans import json_lines_sql, packed_lines
from gridloom.plans.packed_lines import export_packed_jsonl, read_packed_series
from gridloom.sinks import indexed
from tests.cases import write_case
from tests.compare import assert_matches_sql


def write_bus_case(folder, ids: list[int]) -> str:
    rows = [
        dict(hidro=label, id=bus, barname="Ñuble", time_block=n)
        for n, bus in enumerate(ids)
        for label in "AB"
    ]
    return write_case(folder, bus_results=rows)


def test_file_count_is_independent_of_entity_count_and_one_range_read_returns_series(
    configured, tmp_path
):
    spark = configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    export_packed_jsonl(
        spark, write_bus_case(tmp_path / "in", [*range(500)] * 3), str(tmp_path / "out")
    )
    assert len(list((tmp_path / "out/Scenarios").rglob("*.jsonl"))) == 2
    assert (tmp_path / "out/Scenarios/hydrologies.json").read_text() == "[1, 2]"

    index = spark.read.parquet(str(tmp_path / "out/index")).collect()
    assert len(index) == 1000
    for entry in index:
        with open(tmp_path / "out" / entry.path, "rb") as file:
            file.seek(entry.offset)
            records = list(map(json.loads, file.read(entry.length).splitlines()))
        expected = [
            ("AB"[entry.scenario - 1], entry.id, entry.id + 500 * n) for n in range(3)
        ]
        assert [
            (record["Hidro"], record["id"], record["time"]) for record in records
        ] == expected
    series = read_packed_series(
        spark, str(tmp_path / "out"), "bus", scenario=2, entity=7
    ).collect()
    assert [(row.hidro, row.time) for row in series] == [
        ("B", 7),
        ("B", 507),
        ("B", 1007),
    ]


def test_splits_only_series_exceeding_rows_per_file(configured, tmp_path):
    spark = configured({"spark.sql.shuffle.partitions": "16"})
    export_packed_jsonl(
        spark,
        write_bus_case(tmp_path / "in", [*range(60)] * 4 + [30] * 160),
        str(tmp_path / "out"),
        50,
    )
    index_df = spark.read.parquet(str(tmp_path / "out/index")).orderBy("path")
    assert {
        row.id
        for row in index_df.groupBy("scenario", "id")
        .count()
        .where("count > 1")
        .collect()
    } == {30}
    assert (
        index_df.groupBy("path")
        .sum("n_lines")
        .selectExpr("max(`sum(n_lines)`)")
        .first()[0]
        < 60
    )
    ranges = index_df.where("scenario = 1 AND id = 30").collect()
    content = b"".join(
        (tmp_path / "out" / entry.path).read_bytes()[entry.offset :][: entry.length]
        for entry in ranges
    )
    assert [json.loads(line)["time"] for line in content.splitlines()] == [
        30,
        90,
        150,
        210,
        *range(240, 400),
    ]


def test_indexed_read_returns_all_records_with_small_read_size(
    spark, odd_case, tmp_path, monkeypatch
):
    monkeypatch.setattr(indexed, "READ_BYTES", 700)
    export_packed_jsonl(spark, odd_case, str(tmp_path), rows_per_file=200)
    for kind in ("bus", "plant", "line"):
        expected_sql = getattr(json_lines_sql, f"WIDE_{kind.upper()}_RECORDS")
        assert_matches_sql(
            read_packed_series(spark, str(tmp_path), kind), odd_case, expected_sql
        )


def test_rerun_replaces_export_only_on_success(spark, tmp_path, monkeypatch):
    out = tmp_path / "out"
    smaller_case = write_bus_case(tmp_path / "second", [9])
    export_packed_jsonl(spark, write_bus_case(tmp_path / "first", [1, 2, 3]), str(out))
    original_files = {path.name for path in out.rglob("*.jsonl")}
    with monkeypatch.context() as patch, pytest.raises(NameError):
        patch.delattr(packed_lines, "replace_table")
        export_packed_jsonl(spark, smaller_case, str(out))
    assert {row.id for row in read_packed_series(spark, str(out)).collect()} == {
        1,
        2,
        3,
    }

    export_packed_jsonl(spark, smaller_case, str(out))
    assert {row.id for row in read_packed_series(spark, str(out)).collect()} == {9}
    assert {
        path.name for path in (out / "superseded").rglob("*.jsonl")
    } == original_files
