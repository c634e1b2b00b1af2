"""Tests for creating document tree directories and migrating a tree into the fact tables."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gridloom.errors import InputError
from gridloom.plans import migration
from gridloom.plans.case_folders import create_output_folders
from gridloom.plans.migration import migrate_document_tree
from gridloom.sources.documents import read_records
from gridloom.sources.layouts import BUS
from tests.cases import write_csv_case
from tests.compare import assert_same_rows

# Synthetic documents, most of them intentionally corrupted.
NORTH_BUS_RECORDS = [
    {"id": 1, "time": block, "name": "Norte220", "marginal_cost": cost}
    for block, cost in ((3, 7), (2, 7), (1, None))
]
UNREADABLE_DOCUMENTS = {
    "1/Bus/bus_3.json": b"",
    "1/Bus/bus_4.json": json.dumps(NORTH_BUS_RECORDS).encode()[:-9],
    "1/Bus/bus_5.json": json.dumps(NORTH_BUS_RECORDS[0]).encode(),
    "1/Bus/bus_6.json": b"[1, 2]",
    "1/Bus/bus_7.json": json.dumps(NORTH_BUS_RECORDS).encode()[:-9] + b"]",
    "1/Centrals/central_1.json": '[{"id": 1, "time": 1, "name": "RíoAlto"}]'.encode(
        "latin-1"
    ),
}
READABLE_DOCUMENTS = {
    "1/Bus/bus_1.json": NORTH_BUS_RECORDS,
    "1/Bus/bus_2.json": [
        {"id": 2, "time": 1, "name": "Sur110"},
        {**NORTH_BUS_RECORDS[0], "DemBarP": "s/i"},
    ],
    "1/Centrals/central_2.json": [],
    "12/Lines/line_0.json": [
        {"id": 0, "time": 1, "name": "Sur110->Norte220", "flow": -5.5, "capacity": 150}
    ],
    "12/Lines/line_9.json": [{"id": 9, "time": 1, "name": "Tramo1", "flow": 1}],
    "old/Bus/bus_1.json": NORTH_BUS_RECORDS[:1],
}


def read_file_contents(directory: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


def test_rejects_directory_without_document_tree(spark, handwritten, tmp_path):
    with pytest.raises(InputError):
        migrate_document_tree(spark, handwritten, tree_dir=tmp_path)


def test_creates_directories_for_valid_cases_and_preserves_existing_files(
    spark, tmp_path
):
    write_csv_case(tmp_path / "in" / "winter")
    write_csv_case(tmp_path / "in" / "broken", {"plpbar.csv": ""})
    tree_dir = tmp_path / "out" / "cases" / "winter"
    write_csv_case(tree_dir / "Scenarios" / "1" / "Bus", {"bus_1.json": "[]"})
    before = read_file_contents(tmp_path / "out")

    rows = create_output_folders(
        spark, str(tmp_path / "in"), tmp_path / "out"
    ).collect()
    document_counts = {"Bus": 2, "Centrals": 2, "Lines": 1}
    expected = {
        f"Scenarios/{scenario}/{kind}": count
        for scenario in (1, 2)
        for kind, count in document_counts.items()
    }
    expected |= {"Scenarios": 1, "Topology/Electric": 0, "Topology/Hydric": 0}
    assert_same_rows([(row.path, row.n_documents) for row in rows], expected.items())
    assert all((tree_dir / path).is_dir() for path in expected)
    assert list(tree_dir.parent.iterdir()) == [tree_dir]
    assert read_file_contents(tmp_path / "out") == before


def write_bus_tree(tree_dir: Path, documents: list) -> str:
    write_csv_case(
        tree_dir / "Scenarios/1/Bus",
        {f"{n}.json": json.dumps(records) for n, records in enumerate(documents)},
    )
    return str(tree_dir)


def test_reads_regular_document_as_one_row_and_others_as_one_row_per_record(
    spark, tmp_path
):
    overrides = (
        {"name": "Sur"},
        {"id": None},
        {"time": 2.5},
        {"marginal_cost": "8"},
        {"marginal_cost": float("inf")},
    )
    tree_dir = write_bus_tree(
        tmp_path,
        [
            NORTH_BUS_RECORDS,
            *(
                [NORTH_BUS_RECORDS[0], NORTH_BUS_RECORDS[1] | override]
                for override in overrides
            ),
        ],
    )
    runs = read_records(spark, tree_dir, BUS, in_runs=True).orderBy("path").collect()
    assert [len(run.blocks) for run in runs] == [3] + [1] * 10
    assert_same_rows(
        read_records(spark, tree_dir, BUS).select(
            "record_no", "id", "name", "time", "marginal_cost", "reason"
        ),
        [
            *[(1, 1, "Norte220", 3, 7.0, None)] * 6,
            *[(2, 1, "Norte220", 2, 7.0, None)] * 2,
            (3, 1, "Norte220", 1, None, None),
            (2, 1, "Sur", 2, 7.0, None),
            (2, None, "Norte220", 2, 7.0, None),
            (2, 1, "Norte220", 2, 8.0, None),
            (2, 1, "Norte220", 2, None, "malformed marginal_cost"),
        ],
    )


@pytest.mark.parametrize("hot_rows", [2, 100])
def test_merges_documents_with_same_entity_name_in_time_order(
    spark, handwritten, tmp_path, monkeypatch, hot_rows
):
    monkeypatch.setattr(migration, "HOT_ROWS", hot_rows)
    tree_dir = write_bus_tree(
        tmp_path / "tree",
        [
            NORTH_BUS_RECORDS,
            [record | {"id": 2, "marginal_cost": 9} for record in NORTH_BUS_RECORDS],
        ],
    )
    migrate_document_tree(spark, handwritten, tmp_path / "out", tree_dir=tree_dir)
    actual = pq.read_table(tmp_path / "out/bar_dynamic").to_pydict()
    assert actual["time"] == [1, 1, 2, 2, 3, 3] and actual["marginal_cost"] == [
        None,
        9,
        7,
        9,
        7,
        9,
    ]
