"""Tests for the files written by the export jobs."""

import gzip
import json
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from gridloom.errors import IncompleteSeriesError, InputError, OutputExistsError
from gridloom.operators.series import Alignment
from gridloom.plans import documents, json_lines, series
from gridloom.sinks.commit import PreparedFiles
from gridloom.sources.case import open_case
from gridloom.sources.layouts import BUS
from tests.cases import HANDWRITTEN_FILES, write_case, write_csv_case
from tests.compare import assert_same_rows


def read_text(path: Path) -> str:
    is_gzipped = ".gz" in path.suffixes
    return (
        gzip.decompress(path.read_bytes()).decode()
        if is_gzipped
        else path.read_text(encoding="utf-8")
    )


def read_tree(output_dir: Path) -> dict[str, str]:
    files = (path for path in (output_dir / "Scenarios").rglob("*") if path.is_file())
    return {path.relative_to(output_dir).as_posix(): read_text(path) for path in files}


def snapshot_output(output_dir: Path) -> dict[str, str | None]:
    """Snapshot all output files and directories, including hidden ones, except reports and superseded files."""
    paths = {
        path.relative_to(output_dir).as_posix(): path for path in output_dir.rglob("*")
    }
    included_names = (
        name for name in paths if not name.startswith(("reports", "superseded"))
    )
    return {
        name: read_text(paths[name]) if paths[name].is_file() else None
        for name in included_names
    }


def write_single_bus_case(
    case_dir: Path, prices: list[tuple[int, float]], horizon: int
) -> str:
    bus_rows = [
        dict(hidro="A", id=1, barname="Sur", time_block=block, cmgbar=price)
        for block, price in prices
    ]
    return write_case(
        case_dir, bus_results=bus_rows, line_results=[dict(time_block=horizon)]
    )


def test_exports_csv_case_to_expected_tree(spark, handwritten, tmp_path):
    summary_df = documents.export_case(spark, handwritten, str(tmp_path), strict=True)
    files = read_tree(tmp_path)
    names = [
        "Bus/bus_1",
        "Bus/bus_2",
        "Centrals/central_1",
        "Centrals/central_2",
        "Lines/line_0",
    ]
    assert set(files) == {
        "Scenarios/hydrologies.json",
        *(f"Scenarios/{n}/{name}.json" for n in (1, 2) for name in names),
    }
    assert {row.path for row in summary_df.collect()} == set(files)
    assert files["Scenarios/hydrologies.json"] == "[1, 2]"
    assert files["Scenarios/1/Bus/bus_2.json"] == (
        '[{"id":2,"time":1,"name":"Sur110","marginal_cost":40.0,"value":40.0,"DemBarE":20.0,"DemBarP":10.0,'
        '"BarRetP":9.0},{"id":2,"time":2,"name":"Sur110","marginal_cost":null,"value":null,"DemBarE":22.0,'
        '"DemBarP":11.0,"BarRetP":10.0}]'
    )
    assert files["Scenarios/2/Centrals/central_2.json"] == (
        '[{"id":2,"time":1,"bus_id":2,"name":"SolUno","CenPgen":0.0,"value":0.0,"CenCVar":0.0,"CenQgen":0.0},'
        '{"id":2,"time":2,"bus_id":2,"name":"SolUno","CenPgen":0.0,"value":0.0,"CenCVar":0.0,"CenQgen":0.0}]'
    )
    assert files["Scenarios/1/Lines/line_0.json"] == (
        '[{"id":0,"time":1,"name":"Sur110->Norte220","bus_a":2,"bus_b":1,"flow":20.0,"value":20.0,"capacity":150.0},'
        '{"id":0,"time":2,"name":"Sur110->Norte220","bus_a":2,"bus_b":1,"flow":-5.5,"value":-5.5,"capacity":150.0}]'
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "Scenarios",
        "Topology",
        "reports",
    ]
    assert sorted(path.name for path in (tmp_path / "Topology").rglob("*")) == [
        "Electric",
        "Hydric",
    ]


def test_rerun_restores_corrupted_tree(spark, odd_case, tmp_path):
    documents.export_case(spark, odd_case, str(tmp_path))
    expected = snapshot_output(tmp_path)
    (tmp_path / "Scenarios/1/Bus/bus_1.json").write_text("[")
    (tmp_path / "Scenarios/1/Bus/.bus_2.json.draft0").write_text(
        "[left by a killed run"
    )
    (tmp_path / "Scenarios/hydrologies.json").unlink()
    documents.export_case(spark, odd_case, str(tmp_path))
    assert snapshot_output(tmp_path) == expected


@pytest.mark.parametrize(
    "export",
    [documents.export_case, partial(json_lines.export_case_jsonl, overwrite=True)],
)
def test_rerun_on_smaller_case_matches_fresh_export(
    spark, handwritten, tmp_path, export
):
    small_case_dir = write_single_bus_case(tmp_path / "in", [(1, 2.0)], horizon=1)
    output_dir = tmp_path / "out[1]"
    export(spark, handwritten, str(output_dir))
    before = read_tree(output_dir)
    export(spark, small_case_dir, str(output_dir))
    export(spark, small_case_dir, str(tmp_path / "fresh"))
    assert snapshot_output(output_dir) == snapshot_output(tmp_path / "fresh")
    assert {"Scenarios/1/Centrals", "Scenarios/1/Lines", "Topology/Hydric"} <= set(
        snapshot_output(output_dir)
    )
    (archive_dir,) = (output_dir / "superseded").iterdir()
    assert read_tree(archive_dir) == {
        path: text for path, text in before.items() if path not in read_tree(output_dir)
    }


def read_visible_files(output_dir: Path) -> dict[str, str]:
    return {
        path: text for path, text in read_tree(output_dir).items() if "/." not in path
    }


@pytest.mark.parametrize(
    "export",
    [documents.export_case, partial(json_lines.export_case_jsonl, overwrite=True)],
)
def test_failed_export_leaves_documents_and_manifest_unchanged(
    spark, handwritten, tmp_path, export
):
    output_dir = tmp_path / "out"
    conflicting_file = tmp_path / "out/Scenarios/2"
    export(
        spark,
        write_single_bus_case(tmp_path / "in", [(1, 2.0)], horizon=1),
        str(output_dir),
    )
    conflicting_file.write_text("a file where a folder is needed")
    before = read_visible_files(output_dir)
    with pytest.raises(Exception, match="Scenarios/2"):
        export(spark, handwritten, str(output_dir))
    assert (
        read_visible_files(output_dir) == before
        and before["Scenarios/hydrologies.json"] == "[1]"
    )

    conflicting_file.unlink()
    export(spark, handwritten, str(output_dir))
    assert (
        read_tree(output_dir) == read_visible_files(output_dir)
        and read_tree(output_dir)["Scenarios/hydrologies.json"] == "[1, 2]"
    )


def test_manifest_is_published_last_and_commit_is_retryable(spark, tmp_path):
    files_df = spark.createDataFrame(
        [("a/1", "x"), ("a/2", "y"), ("b/", ""), ("list", "z")],
        "path STRING, text STRING",
    )
    PreparedFiles(
        files_df, str(tmp_path / "first"), col("path") == "list", hold_all=False
    )
    assert (tmp_path / "first/a/1").exists() and not (tmp_path / "first/list").exists()

    output_dir = tmp_path / "again"
    prepared = PreparedFiles(
        files_df, str(output_dir), col("path") == "list", hold_all=True
    )
    (output_dir / "a/2/inside").mkdir(parents=True)
    with pytest.raises(Exception, match="a/2"):
        prepared.commit()
    assert not (output_dir / "list").exists()
    (output_dir / "a/2").rename(tmp_path / "elsewhere")
    prepared.commit()
    assert snapshot_output(output_dir) == {
        "a": None,
        "a/1": "x",
        "a/2": "y",
        "b": None,
        "list": "z",
    }


def test_rerun_preserves_other_entity_kinds_and_unmanaged_files(
    spark, handwritten, tmp_path
):
    documents.export_case(spark, handwritten, str(tmp_path / "out"))
    (tmp_path / "out/Scenarios/2/Bus/bus_99.json").write_text("not ours")
    before = read_tree(tmp_path / "out")
    documents.export_bus_json(
        spark,
        write_single_bus_case(tmp_path / "in", [(1, 2.0)], horizon=1),
        str(tmp_path / "out"),
    )
    stale_paths = {
        f"Scenarios/{scenario}/Bus/bus_{bus}.json"
        for scenario, bus in ((1, 2), (2, 1), (2, 2))
    }
    assert set(read_tree(tmp_path / "out")) == set(before) - stale_paths


def test_rejects_extra_column_before_writing_output(spark, tmp_path):
    files = HANDWRITTEN_FILES | {
        "plpcen.csv": HANDWRITTEN_FILES["plpcen.csv"].replace("\n", ",0\n")
    }
    with pytest.raises(InputError, match="18 cells"):
        documents.export_case(
            spark, write_csv_case(tmp_path / "in", files), str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "job",
    [
        documents.export_bus_json,
        documents.export_plant_json,
        documents.export_line_json,
    ],
)
def test_returned_records_match_exported_documents(spark, odd_case, tmp_path, job):
    result_df = job(spark, odd_case, str(tmp_path)).drop("scenario")
    records_by_path = {
        path: json.loads(text) for path, text in read_tree(tmp_path).items()
    }
    assert all(
        [record["time"] for record in records] == [1, 2, 3, 4, 5, 6]
        for records in records_by_path.values()
    )
    assert_same_rows(
        result_df,
        [
            (path, *record.values())
            for path, records in records_by_path.items()
            for record in records
        ],
    )


@pytest.mark.parametrize(
    "alignment, expected",
    [
        (Alignment.POSITION, [20.0, 10.0]),
        (Alignment.ORIGINAL, [10.0, 20.0]),
        (Alignment.LATEST, [11.0, 20.0]),
    ],
)
def test_alignment_selects_row_for_each_time_block(
    spark, tmp_path, alignment, expected
):
    case_dir = write_single_bus_case(
        tmp_path, [(2, 20.0), (1, 10.0), (1, 11.0)], horizon=2
    )
    records = (
        documents.export_bus_json(spark, case_dir, alignment=alignment)
        .orderBy("time")
        .collect()
    )
    assert [record.value for record in records] == expected


def test_incomplete_series_are_reported_and_fail_strict_export(spark, tmp_path):
    case_dir = write_single_bus_case(tmp_path / "in", [(1, 10.0)], horizon=3)
    documents.export_bus_json(spark, case_dir, str(tmp_path / "lenient"))
    report_df = spark.read.parquet(str(tmp_path / "lenient/reports/short_bus_series"))
    assert_same_rows(report_df, [("Scenarios/1/Bus/bus_1.json", 2)])
    with pytest.raises(IncompleteSeriesError):
        documents.export_bus_json(
            spark, case_dir, str(tmp_path / "strict"), strict=True
        )
    assert not read_tree(tmp_path / "strict")


@pytest.mark.parametrize(
    "job", [series.bus_series, series.plant_series, series.line_series]
)
def test_strict_series_fail_on_gaps_even_with_count_action(
    spark, handwritten, odd_case, job
):
    assert job(spark, handwritten, strict=True).count() > 0
    with pytest.raises(PySparkException, match="has gaps|unknown bus"):
        job(spark, odd_case, strict=True).count()


def test_strict_line_series_fail_on_unknown_endpoint_bus(spark, tmp_path):
    case_dir = write_case(
        tmp_path,
        bus_results=[dict(hidro="A", id=1, barname="Sur", time_block=1)],
        line_results=[dict(hidro="A", id=0, linname="L", time_block=1)],
        line_info=[dict(id=0, linname="L", bus_a=1, bus_b=2)],
    )
    with pytest.raises(
        PySparkException, match="line 0 in scenario 1 ends at an unknown bus"
    ):
        series.line_series(spark, case_dir, strict=True).count()


def test_reads_collected_series_by_kind_and_scenario(spark, handwritten, tmp_path):
    series.collect_series(spark, handwritten, str(tmp_path))
    expected = [
        ("Sim2", 1, 3, [1, 2, 3], [50.5, 51.5, 52.5]),
        ("Sim2", 2, 2, [1, 2], [40.0, None]),
    ]
    assert_same_rows(series.read_series(spark, str(tmp_path), BUS, "Sim 2"), expected)


@pytest.mark.parametrize(
    "job",
    [
        json_lines.export_wide_bus_jsonl,
        json_lines.export_wide_plant_jsonl,
        json_lines.export_wide_line_jsonl,
    ],
)
def test_returned_records_match_exported_jsonl(spark, odd_case, tmp_path, job):
    result_df = job(spark, odd_case, str(tmp_path))
    part_files = {
        path: text for path, text in read_tree(tmp_path).items() if "/part-" in path
    }
    records = [
        (path.split("/"), json.loads(line))
        for path, text in part_files.items()
        for line in text.split("\n")[:-1]
    ]
    assert all(path[3].endswith(f"_{record['id']}.json") for path, record in records)
    assert list(records[0][1])[:4] == ["Hidro", "time", "TipoEtapa", "id"]
    assert_same_rows(
        result_df, [(int(path[1]), *record.values()) for path, record in records]
    )


def test_jsonl_overwrite_is_opt_in_and_removes_stale_rows(spark, tmp_path):
    output_dir = tmp_path / "j[2024]"
    large_case = open_case(
        spark,
        write_single_bus_case(
            tmp_path / "long", [(n, 1.0) for n in range(60)], horizon=1
        ),
    )
    json_lines.export_json_lines(
        large_case, [BUS], str(output_dir), rows_per_part=(20, 20)
    )
    row_counts = [
        text.count("\n")
        for path, text in read_tree(output_dir).items()
        if "/part-" in path
    ]
    assert len(row_counts) == 3 and sum(row_counts) == 60

    small_case_dir = write_single_bus_case(tmp_path / "short", [(1, 2.0)], horizon=1)
    with pytest.raises(OutputExistsError):
        json_lines.export_case_jsonl(spark, small_case_dir, str(output_dir))
    json_lines.export_case_jsonl(spark, small_case_dir, str(output_dir), overwrite=True)
    assert sum(text.count("\n") for text in read_tree(output_dir).values()) == 1
    assert set(read_tree(output_dir)) == {
        "Scenarios/hydrologies.json",
        "Scenarios/1/Bus/bus_1.json/part-0.json.gz",
    }
    assert read_tree(output_dir)["Scenarios/hydrologies.json"] == "[1]"


def test_jsonl_is_compressed_by_default(configured, tmp_path):
    spark = configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "70"})
    case_dir = write_single_bus_case(
        tmp_path / "in", [(n, n / 8) for n in range(200)], horizon=1
    )
    summary_df = json_lines.export_case_jsonl(spark, case_dir, str(tmp_path / "small"))
    (part_file,) = (tmp_path / "small/Scenarios/1/Bus/bus_1.json").iterdir()
    assert part_file.stat().st_size < len(read_text(part_file)) / 5
    assert_same_rows(
        spark.read.json(str(part_file.parent)).select("time", "value"),
        [(n, n / 8) for n in range(200)],
    )

    assert_same_rows(
        json_lines.export_case_jsonl(
            spark, case_dir, str(tmp_path / "plain"), plain=True
        ),
        summary_df.collect(),
    )
    assert (
        tmp_path / "plain/Scenarios/1/Bus/bus_1.json/part-0.json"
    ).read_text() == read_text(part_file)
