"""Tests for job reruns, recovery from partial failures and corrected input."""

import json
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import expr, lit

from gridloom.errors import InputError, OutputExistsError
from gridloom.operators.joins import union_by_name
from gridloom.operators.versions import HAS_RESULT_KEY, get_latest_results
from gridloom.plans import case_folders
from gridloom.plans.maintenance import (
    LineResultTable,
    PlantResultTable,
    refresh_corrected_documents,
)
from gridloom.plans.topology import export_electric_topology
from gridloom.sinks import tables
from gridloom.sinks.files import write_files
from gridloom.sinks.tables import BatchTable
from gridloom.sources.case import open_case
from gridloom.sources.layouts import LINE, PLANT, PLANT_RESULTS
from tests.cases import HANDWRITTEN_FILES, write_case, write_csv_case
from tests.compare import assert_same_rows


def get_mtimes(folder: Path) -> dict[str, int]:
    return {
        str(path.relative_to(folder)): path.stat().st_mtime_ns
        for path in folder.rglob("*")
        if path.is_file()
    }


def get_changed_paths(before: dict[str, int], after: dict[str, int]) -> set[str]:
    return {path for path in before | after if before.get(path) != after.get(path)}


def test_file_is_streamed_across_batches_and_written_atomically(configured, tmp_path):
    spark = configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    ids_df = spark.range(20, numPartitions=1)
    chunks_df = ids_df.selectExpr(
        "concat('deep/', id DIV 10) AS path", "concat(id, 'ñ') AS text", "id"
    )
    assert_same_rows(
        write_files(chunks_df, str(tmp_path)), [("deep/0", 0), ("deep/1", 10)]
    )
    expected_text = "".join(f"{n}ñ" for n in range(10, 20))
    assert (tmp_path / "deep/1").read_text(encoding="utf-8") == expected_text

    with pytest.raises(Exception, match="stopped"):
        write_files(
            chunks_df.withColumn(
                "text", expr("if(id < 18, 'new', raise_error('stopped'))")
            ),
            str(tmp_path),
        )
    assert (tmp_path / "deep/1").read_text(encoding="utf-8") == expected_text


@pytest.mark.parametrize("writes_in_flight", [1, 4])
def test_retried_task_leaves_no_partial_output(configured, tmp_path, writes_in_flight):
    def fail_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 4 and TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("executor lost")
            yield batch

    spark = configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    ids_df = spark.range(40, numPartitions=2).mapInArrow(
        fail_first_attempt, "id BIGINT"
    )
    chunks_df = ids_df.selectExpr(
        "string(id DIV 10) AS path", "string(id % 10) AS text"
    )
    written_df = write_files(chunks_df, str(tmp_path), writes_in_flight)
    assert_same_rows(written_df, [(name,) for name in "0123"])
    assert {
        path.name: path.read_text() for path in tmp_path.iterdir()
    } == dict.fromkeys("0123", "0123456789")


def test_concurrent_writes_all_complete_or_fail_job(spark, tmp_path):
    chunks_df = spark.range(50, numPartitions=1).selectExpr(
        "string(id) AS path", "string(-id) AS text"
    )
    write_files(chunks_df, str(tmp_path / "good"), writes_in_flight=4)
    contents = {path.name: path.read_text() for path in (tmp_path / "good").iterdir()}
    assert contents == {str(n): str(-n) for n in range(50)}
    (tmp_path / "blocked/49/inside").mkdir(parents=True)
    with pytest.raises(Exception, match="blocked/49"):
        write_files(chunks_df, str(tmp_path / "blocked"), writes_in_flight=4)


def test_rejects_path_traversal_outside_output_folder(spark, tmp_path):
    with pytest.raises(Exception, match="leaves the output folder"):
        write_files(
            spark.sql("SELECT 'a/../../b' AS path, '' AS text"), str(tmp_path / "out")
        )


def test_batches_apply_exactly_once_across_replays_and_snapshots(spark, tmp_path):
    table = BatchTable(
        spark,
        str(tmp_path),
        "n BIGINT",
        lambda df: df.selectExpr("sum(n) AS n"),
        snapshot_every=2,
    )
    for batch_id in (0, 1, 1, 2, 2, 3):
        assert (
            table.add(spark.sql(f"SELECT {10**batch_id}L AS n"), batch_id).first().n
            == 10**batch_id
        )
    assert table.read().first().n == 1111
    assert_same_rows(table.unmerged(), [(111,), (1000,)])
    assert_same_rows(table.unmerged(before=2), [(1,), (10,)])


def test_upserts_are_order_independent_idempotent_and_recover_from_failure(
    spark, odd_case, tmp_path
):
    case = open_case(spark, odd_case)
    source_df = case.table(PLANT_RESULTS)
    table = PlantResultTable(spark, str(tmp_path / "out[1]"))
    newer_df = source_df.where("row_no >= 5e10")
    older_df = source_df.where("row_no < 5e10")
    table.upsert(newer_df)
    before = table.read().collect()
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            older_df.withColumn(
                "cenpgen",
                expr(f"if({HAS_RESULT_KEY}, raise_error('stopped'), cenpgen)"),
            )
        )
    assert_same_rows(table.read(), before)

    table.upsert(older_df)
    table.upsert(older_df)
    columns = table.read().columns
    assert_same_rows(
        table.read(),
        get_latest_results(case, PLANT, *columns[3:]).select(*columns).collect(),
    )
    assert (
        table.rejected().count()
        == source_df.where(f"NOT ({HAS_RESULT_KEY})").count()
        > 0
    )


def test_scenario_reload_overwrites_only_its_partition(spark, odd_case, tmp_path):
    results_df = open_case(spark, odd_case).results(LINE)
    table = LineResultTable(spark, str(tmp_path))
    table.load(results_df)
    before = get_mtimes(tmp_path / "line_results")
    table.reload(results_df, "Sim 2")
    first_reload_rows = table.read().collect()
    table.reload(results_df, "Sim 2")
    assert_same_rows(table.read(), first_reload_rows)
    assert {row.hydro for row in first_reload_rows if row.reloaded} == {"Sim2"}
    assert (
        len(
            {
                path.split("/")[0]
                for path in get_changed_paths(
                    before, get_mtimes(tmp_path / "line_results")
                )
            }
        )
        == 1
    )
    with pytest.raises(InputError):
        table.reload(results_df, "Sim 404")


def test_only_corrected_documents_are_rewritten(spark, tmp_path):
    rows = [
        dict(hidro="A", id=bus, time_block=block, cmgbar=1.0)
        for bus in (1, 2)
        for block in (1, 2)
    ]
    updates = [dict(rows[0]), dict(rows[3], cmgbar=9.0)]
    original = write_case(
        tmp_path / "original", bus_results=rows, line_results=[dict(time_block=2)]
    )
    corrected = write_case(
        tmp_path / "corrected",
        bus_results=rows + updates,
        line_results=[dict(time_block=2)],
    )
    out = tmp_path / "out"

    assert refresh_corrected_documents(spark, original, str(out)).isEmpty()
    before = get_mtimes(out / "Scenarios")
    rewritten_df = refresh_corrected_documents(spark, corrected, str(out))
    assert_same_rows(rewritten_df, [(1, 2, "Scenarios/1/Bus/bus_2.json", 1, 2, 2)])
    after = get_mtimes(out / "Scenarios")
    assert len(before) == 2 and get_changed_paths(before, after) == {"1/Bus/bus_2.json"}
    assert [
        record["value"]
        for record in json.loads((out / "Scenarios/1/Bus/bus_2.json").read_text())
    ] == [1.0, 9.0]
    assert refresh_corrected_documents(spark, corrected, str(out)).isEmpty()
    assert get_mtimes(out / "Scenarios") == after


def test_interrupted_upsert_is_completed_by_next_upsert(spark, tmp_path, monkeypatch):
    def upsert(condition: str, value: str):
        keys_df = spark.range(100).where(condition)
        return tables.upsert_by_keys(
            keys_df.withColumn("value", lit(value)), keys_df, str(tmp_path), "table", 32
        )

    def clear_bucket_and_fail(df, keys):
        bucket = (
            spark.read.parquet(str(tmp_path / "table")).where("id = 7").first().bucket
        )
        for part_file in (tmp_path / f"table/bucket={bucket}").iterdir():
            part_file.unlink()
        raise ConnectionError("stopped")

    upsert("true", "first")
    before = get_mtimes(tmp_path / "table")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(tables, "_bucket_writer", clear_bucket_and_fail)
        upsert("id = 7", "second")
    expected = [
        (key, {7: "second", 8: "third"}.get(key, "first")) for key in range(100)
    ]
    assert_same_rows(upsert("id = 8", "third"), expected)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "table")).drop("bucket"), expected
    )
    assert (
        len(
            {
                path.split("/")[0]
                for path in get_changed_paths(before, get_mtimes(tmp_path / "table"))
                if "/" in path
            }
        )
        == 2
    )


def test_restart_skips_completed_cases_and_exports_remaining(spark, tmp_path):
    source, out = tmp_path / "in", tmp_path / "out"
    write_csv_case(source / "north")
    write_csv_case(
        source / "south",
        {
            name: text
            for name, text in HANDWRITTEN_FILES.items()
            if name != "plplin.csv"
        },
    )
    assert case_folders.export_case_folders(spark, str(source), str(out)).count() == 11
    assert_same_rows(
        spark.read.parquet(str(out / "skipped")), [("south", ["plplin.csv"])]
    )
    north_mtimes = get_mtimes(out / "cases/north")

    for name in ("south", "west"):
        write_csv_case(source / name)
    assert (
        case_folders.export_case_folders(
            spark, str(source), str(out), cases_per_wave=1
        ).count()
        == 33
    )
    assert get_mtimes(out / "cases/north") == north_mtimes
    assert all(
        (out / "cases/south" / path).read_bytes()
        == (out / "cases/north" / path).read_bytes()
        for path in north_mtimes
    )
    assert (out / "cases/west/Topology/Hydric").is_dir()
    assert spark.read.parquet(str(out / "skipped")).isEmpty()


@pytest.mark.parametrize("job, name", [(export_electric_topology, "Topology/Electric")])
def test_rerun_overwrites_only_its_own_output(spark, handwritten, tmp_path, job, name):
    counts = [
        job(spark, handwritten, str(tmp_path / "ours[1]")).count() for _ in range(2)
    ]
    assert counts[0] == counts[1] > 0

    write_csv_case(tmp_path / "theirs{1}" / name, {"notes.txt": "keep me"})
    with pytest.raises(OutputExistsError):
        job(spark, handwritten, str(tmp_path / "theirs{1}"))
    assert (tmp_path / "theirs{1}" / name / "notes.txt").read_text() == "keep me"
