"""Tests for replacing a previous run's tables when the job succeeds, fails or is interrupted."""

from pathlib import Path

import pytest

from gridloom.errors import OutputExistsError
from gridloom.plans.topology import export_electric_topology
from gridloom.sinks import swap
from gridloom.sinks.tables import replace_table, replace_tables
from gridloom.sources.layouts import LINE_RESULTS
from tests.compare import assert_same_rows


def read_file_contents(folder: Path) -> dict[Path, bytes]:
    return {
        path.relative_to(folder): path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file()
    }


def write_versioned_tables(spark, folder: Path, names: str, version: str) -> None:
    replace_tables(
        spark,
        dict.fromkeys(names, spark.range(1).selectExpr(f"{version} AS version")),
        str(folder),
    )


def read_versions(spark, folder: Path, names: str) -> list[int]:
    return [
        version
        for name in names
        for (version,) in spark.read.parquet(str(folder / name)).collect()
    ]


@pytest.mark.parametrize("n_renames", range(4))
def test_interrupted_swap_is_completed_by_next_job(
    spark, tmp_path, monkeypatch, n_renames
):
    remaining_renames = iter(range(n_renames))
    original_move = swap.move

    def move_or_fail(*args):
        if next(remaining_renames, None) is None:
            raise ConnectionError("stopped")
        original_move(*args)

    write_versioned_tables(spark, tmp_path, "ab", "1")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(swap, "move", move_or_fail)
        write_versioned_tables(spark, tmp_path, "ab", "2")
    write_versioned_tables(spark, tmp_path, "a", "3")
    assert read_versions(spark, tmp_path, "ab") == [3, 2]
    write_versioned_tables(spark, tmp_path, "b", "4")
    assert read_versions(spark, tmp_path, "ab") == [3, 4]


def test_replace_table_overwrites_own_source_and_archives_previous_files(
    spark, tmp_path
):
    output_dir = tmp_path / "out[1]"
    original_df = replace_table(spark.range(3), str(output_dir), "numbers")
    original_contents = read_file_contents(output_dir / "numbers")
    assert_same_rows(
        replace_table(
            original_df.selectExpr("id + 10 AS id"), str(output_dir), "numbers"
        ),
        [(10,), (11,), (12,)],
    )
    (archive_dir,) = (output_dir / "superseded").iterdir()
    assert read_file_contents(archive_dir / "numbers") == original_contents
    assert not list(output_dir.glob("_staging-*"))


def test_unmanaged_target_folder_aborts_all_table_writes(spark, tmp_path):
    (tmp_path / "b").mkdir()
    (tmp_path / "b/notes.txt").write_text("keep me")
    with pytest.raises(OutputExistsError):
        write_versioned_tables(spark, tmp_path, "ab", "1")
    assert not (tmp_path / "a").exists()


def test_previous_topology_is_archived_outside_viewer_folder(
    spark, handwritten, tmp_path
):
    (tmp_path / "Topology/Electric").mkdir(parents=True)
    for _ in range(2):
        export_electric_topology(spark, handwritten, str(tmp_path))
    assert [
        path.name for path in (tmp_path / "Topology").iterdir() if path.is_dir()
    ] == ["Electric"]
    assert len(list(tmp_path.glob("superseded/*/Electric"))) == 1
