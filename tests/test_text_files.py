"""Tests for directory listing and byte-range reads in Spark tasks. All file contents are synthetic."""

import csv
import gzip
import io
import re
from random import Random

import pytest
from pyarrow import fs

from gridloom import storage
from gridloom.errors import InputError
from gridloom.plans.case_folders import export_case_folders
from gridloom.sources import listing, splits
from gridloom.sources.case import open_case
from gridloom.sources.case_files import RowKey
from gridloom.sources.layouts import BUS_LOCATIONS, PLANT_DIM
from gridloom.sources.lines import scan_case_folders
from gridloom.sources.listing import list_tree
from gridloom.sources.loaders import load_bus_locations
from gridloom.sources.splits import Split, count_split, read_split
from gridloom.sources.text import open_text_file
from gridloom.sources.undeclared import read_csv
from tests.cases import HANDWRITTEN_FILES, write_csv_case
from tests.compare import assert_same_rows

LOCAL_FS = fs.LocalFileSystem()
LOCATIONS_CSV = 'ID;NOMBRE;LAT;LON\n1;"Norte\n220";-23,5;-70\n2;"a ""b"";\r\n\n";0;0\r\n3;5" Sur;1;1\n'


def with_split_size(configured, n_bytes: int):
    return configured({"spark.sql.files.maxPartitionBytes": str(n_bytes)})


def parse_reference_records(text: str, multiline: bool) -> list[tuple]:
    """Return each record's number, line number, byte position and text, using csv.reader for multiline boundaries."""
    lines = re.findall(
        r"[^\n]*\n|[^\n]+" if multiline else r"[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+", text
    )
    reader = csv.reader((line.replace("\r", "r") for line in lines), delimiter=";")
    ends = [reader.line_num for _ in reader] if multiline else range(1, len(lines) + 1)
    return [
        (
            n,
            start + 1,
            len("".join(lines[:start]).encode()) + 1,
            re.sub(r"\r?\n?\Z", "", "".join(lines[start:end])),
        )
        for n, (start, end) in enumerate(zip([0, *ends], ends), 1)
    ]


def read_splits_sequentially(
    folder, file_size: int, split_bytes: int, separator: str | None
) -> list[tuple]:
    records = []
    scan_state = Split("file", 0, 0, separator)
    for start in range(0, file_size, split_bytes):
        split = scan_state._replace(
            start=start, end=min(start + split_bytes, file_size)
        )
        for positions, texts in read_split(LOCAL_FS, str(folder), split):
            records += zip(*positions.tolist(), map(bytes.decode, texts.to_pylist()))
        counts = count_split(LOCAL_FS, str(folder), split)
        scan_state = split._replace(
            lines_before=split.lines_before + counts["n_lines"],
            records_before=split.records_before + counts["n_records"][split.quoted],
            quoted=counts["ends_quoted"][split.quoted],
        )
    return records


@pytest.mark.parametrize("separator", [None, ";"])
def test_random_text_matches_reference_parser_for_any_split_size(
    tmp_path, monkeypatch, separator
):
    monkeypatch.setattr(splits, "BLOCK_BYTES", 4)
    monkeypatch.setattr(splits, "_READ_AHEAD", 1)
    for seed in range(150):
        text = "".join(
            Random(seed).choices(
                ['"', '"', ";", "\n", "\n", "\r", "a", "ñ"], k=seed % 40
            )
        )
        file_size = (tmp_path / "file").write_bytes(text.encode())
        for split_bytes in (1, 3, 7, 100):
            assert read_splits_sequentially(
                tmp_path, file_size, split_bytes, separator
            ) == parse_reference_records(text, bool(separator))


def test_unclosed_quote_raises_at_max_record_size(tmp_path, monkeypatch):
    monkeypatch.setattr(splits, "MAX_RECORD_BYTES", 50_000)
    (tmp_path / "file").write_text('a\n"' + "b\n" * 200_000)
    with pytest.raises(InputError, match="record at byte 2 does not end"):
        list(read_split(LOCAL_FS, str(tmp_path), Split("file", 0, 10, ";")))


@pytest.mark.parametrize("split_bytes", [97, 10**6])
def test_quote_state_and_numbering_propagate_across_splits(
    configured, tmp_path, split_bytes
):
    noise = [
        "".join(
            Random(seed).choices(['"', ";", "\n", "ab", "é"], [1, 3, 3, 9, 1], k=450)
        )
        for seed in (1, 2)
    ]
    text = 'head\n1;"' + "no quote for several splits\n" * 12 + '"\n' + "".join(noise)
    (tmp_path / "a file.csv").write_bytes(text.encode())
    file = open_text_file(
        with_split_size(configured, split_bytes),
        str(tmp_path / "a file.csv"),
        separator=";",
    )
    assert_same_rows(
        file.read(file.plan()).drop("file_name"),
        parse_reference_records(text, multiline=True),
    )


def test_read_csv_preserves_multiline_records(configured, tmp_path):
    names = ["two\nlines", 'a "b"; c', "\n", "", "x\r\ny\r", "plain", '"\n"'] * 6
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";").writerows(
        [("id", "the\nname"), *enumerate(names)]
    )
    (tmp_path / "names.csv").write_bytes(buffer.getvalue().encode("utf-8-sig"))
    df = read_csv(
        with_split_size(configured, 61),
        str(tmp_path / "names.csv"),
        ";",
        multiline=True,
    )
    assert df.columns == ["record_no", "line_no", "id", "the\nname"]
    line_numbers = [3 + n + "".join(names[:n]).count("\n") for n in range(len(names))]
    assert_same_rows(
        df,
        [
            (n + 1, line_numbers[n], str(n), name or None)
            for n, name in enumerate(names)
        ],
    )


def test_declared_layouts_accept_embedded_newlines_only_in_multiline_mode(
    configured, tmp_path
):
    spark = with_split_size(configured, 25)
    folder = write_csv_case(
        tmp_path / "a",
        {"ubibar.csv": LOCATIONS_CSV, "centrales.csv": 'cen_id,cen_name\n7,"x\ny"\n'},
    )
    expected = [(2, "Norte\n220"), (4, 'a "b";\r\n\n'), (7, '5" Sur')]
    case = open_case(spark, folder, multiline=True)
    assert_same_rows(case.table(BUS_LOCATIONS).select("row_no", "barname"), expected)
    assert_same_rows(case.table(PLANT_DIM), [(7, "x\ny")])
    multi_case_df = load_bus_locations(
        spark, scan_case_folders(spark, str(tmp_path), ["ubibar.csv"], multiline=True)
    )
    assert_same_rows(
        multi_case_df.select("line_no", "barname"),
        [(line, name.replace(" ", "")) for line, name in expected],
    )
    with pytest.raises(InputError, match="line 2: line has 2 cells"):
        open_case(spark, folder).table(BUS_LOCATIONS)


@pytest.mark.parametrize("split_bytes", [50, 10**6])
def test_byte_row_key_skips_count_pass_and_is_independent_of_split_size(
    configured, tmp_path, monkeypatch, split_bytes
):
    parts = {
        "part-1": "I;N;LAT;LON\n" + "1;ñ;0;0\n" * 9,
        "part-2": "",
        "part-3": "2;b;0;0\r\n" * 9,
        "_SUCCESS": "x",
    }
    write_csv_case(tmp_path / "ubibar.csv", parts)
    monkeypatch.delattr("gridloom.sources.text.TextFiles._with_counts_before")
    df = open_case(
        with_split_size(configured, split_bytes), str(tmp_path), row_key=RowKey.BYTE
    ).table(BUS_LOCATIONS)
    _, *records = parse_reference_records(
        parts["part-1"] + parts["part-3"], multiline=False
    )
    assert_same_rows(
        df.select("row_no", "id"),
        [(byte_no, int(text[0])) for *_, byte_no, text in records],
    )


def test_compressed_parts_use_decompressed_positions(configured, tmp_path):
    parts = {
        "a.gz": "",
        "b.gz": "head\n" + "one\n" * 50,
        "c": "two\n" * 30,
        "d.gz": "three",
    }
    for name, text in parts.items():
        (tmp_path / name).write_bytes(
            gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
        )
    file = open_text_file(with_split_size(configured, 50), str(tmp_path))
    split_plan = file.plan(numbered=False)
    assert_same_rows(
        file.read(split_plan).drop("file_name"),
        parse_reference_records("".join(parts.values()), multiline=False),
    )
    assert [row.line_text for row in file.read_heads(split_plan).collect()] == ["head"]


def test_list_tree_includes_hidden_and_empty_folders(spark, tmp_path):
    for folder in ("a/b", "_c/.d", "e f[1]"):
        write_csv_case(tmp_path / folder, {"x": "12", ".y": ""})
    (tmp_path / "a/empty").mkdir()
    paths = {
        path.relative_to(tmp_path).as_posix(): path for path in tmp_path.rglob("*")
    }
    expected = [
        (name, path.is_dir(), None if path.is_dir() else path.stat().st_size)
        for name, path in paths.items()
    ]
    assert_same_rows(
        list_tree(spark, str(tmp_path)).select("path", "is_folder", "size"), expected
    )

    remote_fs = fs.SubTreeFileSystem(str(tmp_path.parent), LOCAL_FS)
    for folder in ("", "a", "a/b"):
        assert set(listing._iter_entries(remote_fs, tmp_path.name, folder)) == set(
            listing._iter_entries(LOCAL_FS, tmp_path, folder)
        )


def test_multi_case_load_avoids_collecting_paths_and_shuffling_text(
    configured, tmp_path, monkeypatch
):
    spark = configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for case_index in range(150):
        write_csv_case(
            tmp_path / f"{case_index % 3}/{case_index}",
            {"ubibar.csv": HANDWRITTEN_FILES["ubibar.csv"]},
        )
    df_class = type(spark.range(1))
    collected_rows = []
    materialized_dfs = []
    original_collect = df_class.collect
    original_store = storage._store
    monkeypatch.setattr(
        df_class,
        "collect",
        lambda df: collected_rows.extend(rows := original_collect(df)) or rows,
    )
    monkeypatch.setattr(
        storage,
        "_store",
        lambda df, path: materialized_dfs.append(df) or original_store(df, path),
    )

    assert load_bus_locations(spark, str(tmp_path)).count() == 300
    assert len(collected_rows) == 1
    assert not any(
        str(tmp_path) in path for df in materialized_dfs for path in df.inputFiles()
    )
    post_read_plan = (
        materialized_dfs[-1]
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("MapInArrow")[0]
    )
    assert "line_text" in post_read_plan and "Exchange" not in post_read_plan


def test_resumed_export_does_not_read_completed_cases(spark, tmp_path):
    write_csv_case(tmp_path / "in/north")
    export_case_folders(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    case_listing = scan_case_folders(spark, str(tmp_path / "in"))
    (tmp_path / "in/north").rename(tmp_path / "elsewhere")
    assert export_case_folders(spark, case_listing, str(tmp_path / "out")).count() == 11
