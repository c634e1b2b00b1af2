"""Tests for reading raw files. All malformed cells and lines are synthetic."""

import csv

import pytest

from gridloom import storage
from gridloom.errors import InputError, OutputExistsError
from gridloom.functions.arrays import sequence_from_one
from gridloom.functions.cells import cell_count, split_cells
from gridloom.functions.numbers import parse_decimal_comma, parse_integer
from gridloom.functions.text import remove_spaces
from gridloom.plans.case_folders import convert_case_folders, export_case_folders
from gridloom.plans.ingest import import_case
from gridloom.sources.case import open_case
from gridloom.sources.inspection import inventory_case_folders, validate_case_files
from gridloom.sources.layouts import BUS_LOCATIONS, BUS_RESULTS, LAYOUTS, PLANT
from gridloom.sources.lines import LINE_COLUMNS, scan_case_folders
from gridloom.sources.loaders import load_bus_locations, load_dimensions
from tests.cases import HANDWRITTEN_FILES, write_csv_case
from tests.compare import assert_same_rows


def evaluate(spark, column, texts):
    return dict(
        spark.createDataFrame([(text,) for text in texts], "text STRING")
        .select("text", column)
        .collect()
    )


def test_remove_spaces_preserves_other_whitespace(spark):
    expected = {" Sim  2 ": "Sim2", "a\tb\xa0c": "a\tb\xa0c", " ": "", None: None}
    assert evaluate(spark, remove_spaces("text"), expected) == expected


def test_parse_decimal_comma_parses_valid_values_and_nulls_invalid_ones(spark):
    expected = {"-33,45": -33.45, " 8,09E+01 ": 80.9, "7.": 7.0, "-,5": -0.5}
    expected |= dict.fromkeys(
        [
            "1.234,5",
            "",
            "NA",
            "NaN",
            "Infinity",
            "1e999",
            "0x1p3",
            "2f",
            "\t1",
            "1\n",
            "٣",
            None,
        ]
    )
    assert evaluate(spark, parse_decimal_comma("text"), expected) == expected


def test_parse_integer_truncates_without_precision_loss(spark):
    expected = {
        " 3 ": 3,
        "3.7": 3,
        "-3.7": -3,
        "-.5": 0,
        "0.3E+01": 3,
        "1e-999999999": 0,
        "2." + "9" * 30: 2,
    }
    expected |= {
        "9007199254740993.0": 2**53 + 1,
        "9.007199254740993e15": 2**53 + 1,
        str(2**63 - 1): 2**63 - 1,
    }
    expected |= dict.fromkeys(
        [str(2**63), "1e19", "1e999999999", "3,0", "*********", ""]
    )
    assert evaluate(spark, parse_integer("text"), expected) == expected


def test_sequence_from_one_is_empty_for_non_positive_bound(spark):
    assert evaluate(spark, sequence_from_one("int(text)"), ["-1", "0", "2"]) == {
        "-1": [],
        "0": [],
        "2": [1, 2],
    }


def test_split_cells_matches_csv_reader(spark):
    lines = ["a;b", ";;", ' a ;"b;c";', '"say ""hi""";""', '"""";x', 'a\\;"b\\"', "one"]
    expected = dict(zip(lines, csv.reader(lines, delimiter=";"))) | {"": [""]}
    assert evaluate(spark, split_cells("text", ";"), expected) == expected
    assert evaluate(spark, cell_count("text", ";"), expected) == {
        line: len(cells) for line, cells in expected.items()
    }


def test_line_numbers_are_preserved_across_splits(configured, tmp_path):
    texts = [f"line {n}" if n % 7 else "" for n in range(1, 2001)]
    cases = ["caso 1+ñ%", "2024/winter"]
    for case, line_end in zip(cases, ["\n", "\r\n"]):
        write_csv_case(
            tmp_path / "my studies" / case,
            {"plpbar.csv": line_end.join(texts), "notas.txt": "ignored"},
        )
    spark = configured({"spark.sql.files.maxPartitionBytes": "3000"})
    lines_df = (
        scan_case_folders(spark, str(tmp_path / "my studies"), ["plpbar.csv"])
        .read()
        .select(*LINE_COLUMNS)
    )
    assert_same_rows(
        lines_df,
        [
            (case, "plpbar.csv", n, text)
            for case in cases
            for n, text in enumerate(texts, 1)
        ],
    )


def test_rejected_files_and_lines_are_quarantined_with_reason(spark, tmp_path):
    write_csv_case(
        tmp_path / "in/a",
        {"ubibar.csv": "I;N;LAT;LON\n1;Sur 1;-33,5;NA\n\n2;x;1\n3;y;1.234,5;0\n"},
    )
    write_csv_case(tmp_path / "in/b", {"ubibar.csv": "I,N,LAT,LON\n4;z;0;0\n"})
    valid_df = load_bus_locations(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert_same_rows(valid_df, [("a", 2, 1, "Sur1", -33.5, None)])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out/quarantine/bus_locations")).drop(
            "file_name"
        ),
        [
            ("a", 3, "", "blank line"),
            ("a", 4, "2;x;1", "line has 3 cells, expected 4"),
            ("a", 5, "3;y;1.234,5;0", "malformed latitud"),
            ("b", 1, "I,N,LAT,LON", "file refused: header has 1 cells, expected 4"),
            ("b", 2, "4;z;0;0", "file refused: header has 1 cells, expected 4"),
        ],
    )


def test_reads_folder_of_part_files_as_single_file(spark, tmp_path):
    write_csv_case(
        tmp_path / "ubibar.csv",
        {"part-b": "3;c;0;0\n" * 50, "part-a": "I;N;LAT;LON\n1;a;0;0\n2;b;0;0"},
    )
    single_case_df = open_case(spark, str(tmp_path)).table(BUS_LOCATIONS)
    assert_same_rows(
        single_case_df.select("row_no", "id"), enumerate([1, 2, *[3] * 50], 2)
    )
    multi_case_df = load_bus_locations(spark, str(tmp_path)).select("line_no", "id")
    assert_same_rows(multi_case_df, enumerate([1, 2, *[3] * 50], 2))


def test_every_case_folder_is_processed_or_reported_as_skipped(spark, tmp_path):
    source = tmp_path / "in[1]"
    valid_cases = ["north", "_base", "north/.rerun", "_old/west"]
    invalid_cases = ["empty", "hollow", "notes"]
    for name in valid_cases:
        write_csv_case(source / name)
    for name, files in zip(
        invalid_cases,
        [{}, dict.fromkeys(HANDWRITTEN_FILES, ""), {"notas.txt": "later"}],
    ):
        write_csv_case(source / name, files)

    status_df = (
        validate_case_files(spark, str(source)).select("case_id", "status").distinct()
    )
    assert_same_rows(
        status_df,
        [
            *((name, "ok") for name in valid_cases),
            *((name, "missing") for name in invalid_cases),
        ],
    )
    for job in (convert_case_folders, export_case_folders):
        processed_df = job(spark, str(source), str(tmp_path / job.__name__))
        assert {row.case_id for row in processed_df.collect()} == set(valid_cases)
        skipped_df = spark.read.parquet(str(tmp_path / job.__name__ / "skipped"))
        assert sorted(row.case_id for row in skipped_df.collect()) == invalid_cases


def test_inventory_lists_all_cases_and_aggregates_part_files(spark, tmp_path):
    write_csv_case(tmp_path / "in/_old/a", {"notas.txt": "12", ".hidden": ""})
    write_csv_case(
        tmp_path / "in/_old/a/plpbar.csv", {"0": "123", "1": "4", "_SUCCESS": "5"}
    )
    write_csv_case(tmp_path / "in/empty", {})
    inventory_case_folders(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    expected = [
        ("_old/a", "notas.txt", 1, 2),
        ("_old/a", "plpbar.csv", 2, 4),
        ("empty", None, 0, 0),
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path / "out/inventory")), expected)


def test_import_writes_only_output_tables_without_materializing(
    spark, tmp_path, monkeypatch
):
    stored_columns = []
    original_store = storage._store
    monkeypatch.setattr(
        storage,
        "_store",
        lambda df, path: stored_columns.append(df.columns) or original_store(df, path),
    )
    import_case(spark, write_csv_case(tmp_path / "in"), str(tmp_path / "out"))
    assert stored_columns == []
    assert {path.name for path in (tmp_path / "out").iterdir()} == {
        f"{layout.table}.parquet" for layout in LAYOUTS
    }


def test_imported_tables_match_source_files(spark, handwritten, tmp_path):
    assert (
        dict(import_case(spark, handwritten, str(tmp_path)).collect())["bus_results"]
        == 9
    )
    imported_case = open_case(spark, str(tmp_path))
    for layout in LAYOUTS:
        assert_same_rows(
            imported_case.table(layout), handwritten.table(layout).collect()
        )
    with pytest.raises(OutputExistsError):
        import_case(spark, imported_case, str(tmp_path))


def test_open_case_supports_custom_encoding(spark, tmp_path):
    case = open_case(
        spark, write_csv_case(tmp_path, encoding="latin-1"), encoding="ISO-8859-1"
    )
    assert case.results(PLANT).where("id = 1").first().name == "RíoAlto"


def test_single_case_raises_on_malformed_line_unless_quarantine_is_set(spark, tmp_path):
    folder = write_csv_case(
        tmp_path / "in", {"ubibar.csv": HANDWRITTEN_FILES["ubibar.csv"] + "\nx;y;0;0\n"}
    )
    with pytest.raises(InputError, match="line 5: malformed id"):
        open_case(spark, folder).table(BUS_LOCATIONS)
    assert (
        open_case(spark, folder, quarantine_dir=str(tmp_path / "aside"))
        .table(BUS_LOCATIONS)
        .count()
        == 2
    )
    assert (
        spark.read.parquet(str(tmp_path / "aside/bus_locations")).first().line_text
        == "x;y;0;0"
    )


@pytest.mark.parametrize(
    "files, complaint",
    [
        ({"plpbar.csv": "a,b,c\n1,2,3\n"}, "header has 3 cells"),
        ({"plpbar.csv": ""}, "no header"),
        ({}, "neither"),
    ],
)
def test_missing_or_malformed_file_raises_even_with_quarantine(
    spark, tmp_path, files, complaint
):
    case = open_case(
        spark,
        write_csv_case(tmp_path / "in", files),
        quarantine_dir=str(tmp_path / "aside"),
    )
    with pytest.raises(InputError, match=complaint):
        case.table(BUS_RESULTS)


def test_rejects_table_with_schema_mismatch(spark, study, tmp_path):
    locations_df = spark.read.parquet(f"{study}/bus_locations.parquet")
    locations_df.drop("latitud").write.parquet(f"{tmp_path}/bus_locations.parquet")
    with pytest.raises(InputError, match="expected"):
        open_case(spark, str(tmp_path)).table(BUS_LOCATIONS)
