"""Tests for reading CSV files without a declared schema. All file contents are synthetic."""

import pytest

from gridloom.cli import main
from gridloom.errors import InputError
from gridloom.functions.cells import column_names
from gridloom.sources.undeclared import (
    explain_inferred_types,
    load_inferred_tables,
    read_csv,
)
from tests.cases import write_csv_case
from tests.compare import assert_same_rows

# One entry per column: (raw cells, expected type, expected values).
INFERENCE_CASES = [
    ([" 1", "+2 ", '"-3"'], "bigint", [1, 2, -3]),
    ([str(2**63 - 1), "NA", "*********"], "bigint", [2**63 - 1, None, None]),
    ([str(2**63), "1", ""], "double", [2.0**63, 1.0, None]),
    (["7.", "-.5", "1E3"], "double", [7.0, -0.5, 1000.0]),
    (["1", "1e999", "NaN"], "string", ["1", "1e999", "NaN"]),
    (["1", '"2,5"', " 3"], "string", ["1", "2,5", " 3"]),
    (["0x10", "1", "1"], "string", ["0x10", "1", "1"]),
    (["\t4", "1", "1"], "string", ["\t4", "1", "1"]),
    (["", " ", "NA"], "string", [None, " ", "NA"]),
]


def test_infers_narrowest_type_for_each_column(spark, tmp_path):
    cells, types, values = zip(*INFERENCE_CASES)
    lines = [",".join(row) for row in ("abcdefghi", *zip(*cells))]
    (tmp_path / "any.csv").write_text("\n".join(lines))
    df = read_csv(spark, str(tmp_path / "any.csv"), infer_types=True).drop(
        "record_no", "line_no"
    )
    assert df.dtypes == list(zip("abcdefghi", types))
    assert_same_rows(df, zip(*values))


def test_single_decimal_in_last_row_widens_integer_column(configured, tmp_path):
    spark = configured({"spark.sql.files.maxPartitionBytes": "20000"})
    lines = [
        "early,late",
        *(f"{n},{n}" for n in range(9000)),
        "early,late",
        "",
        "0.5",
        "1,2.5",
    ]
    folder = write_csv_case(
        tmp_path / "in",
        {"new results.csv": "\n".join(lines), "empty.csv": "", "notes.txt": "a"},
    )
    assert (
        load_inferred_tables(
            spark, folder, quarantine_dir=str(tmp_path / "aside")
        ).count()
        == 9001
    )
    totals_df = spark.sql(
        "SELECT sum(early) AS early, sum(late) AS late FROM `new results`"
    )
    assert totals_df.dtypes == [("early", "bigint"), ("late", "double")]
    assert_same_rows(totals_df, [(sum(range(9000)) + 1, sum(range(9000)) + 2.5)])
    quarantined_df = spark.read.parquet(str(tmp_path / "aside/ragged"))
    assert_same_rows(
        quarantined_df,
        [("new results.csv", 9004, "0.5", "line has 1 cells, expected 2")],
    )
    report_df = explain_inferred_types(spark, folder).select(
        "header", "inferred_type", "n_deciding", "decided_at"
    )
    assert_same_rows(
        report_df, [("early", "integer", 9001, 2), ("late", "double", 1, 9005)]
    )


def test_returned_rows_match_registered_views(configured, study):
    spark = configured({})
    rows = (
        load_inferred_tables(spark, study).where("file_name = 'plpbar.csv'").collect()
    )
    view_df = spark.table("plpbar")
    by_type = sorted(
        view_df.dtypes,
        key=lambda column: ["bigint", "double", "string"].index(column[1]),
    )
    assert len(by_type) == 12 and {"double", "string"} <= {
        sql_type for _, sql_type in by_type
    }
    assert_same_rows(
        view_df.select(*dict(by_type)),
        [(*row.integers, *row.doubles, *row.texts) for row in rows],
    )


def test_cli_accepts_csv_format_options(spark, tmp_path):
    (tmp_path / "any.csv").write_bytes(
        "line_no|tensión\n-999|2,5\n4|s/i\n".encode("latin-1")
    )
    options = "--separator | --infer-types --decimal-comma --encoding ISO-8859-1 --missing -999 s/i".split()
    main(
        [
            "read_csv",
            str(tmp_path / "any.csv"),
            *options,
            "--save",
            str(tmp_path / "rows"),
        ]
    )
    df = spark.read.parquet(str(tmp_path / "rows"))
    assert_same_rows(
        df.select("line_no", "_c0", "tensión"), [(2, None, 2.5), (3, 4, None)]
    )


def test_wrong_field_count_fails_read_unless_quarantined(spark, tmp_path):
    path = (
        write_csv_case(tmp_path, {"any.csv": "a,b\n1,2\n3\n4,5\n", "empty.csv": ""})
        + "/any.csv"
    )
    with pytest.raises(Exception, match="line 3: line has 1 cells, expected 2"):
        read_csv(spark, path).count()
    valid_df = read_csv(spark, path, quarantine_dir=str(tmp_path / "aside"))
    assert_same_rows(valid_df, [(1, 2, "1", "2"), (3, 4, "4", "5")])
    for name, expected_error in (
        ("empty.csv", "no header"),
        ("absent.csv", "does not exist"),
    ):
        with pytest.raises(InputError, match=expected_error):
            read_csv(spark, str(tmp_path / name))


def test_blank_and_duplicate_headers_get_unique_names():
    assert column_names(["a", " ", "B", "b", "_C1", "x"], reserved=["X"]) == [
        "a",
        "_c1_",
        "_c2",
        "_c3",
        "_C1",
        "_c5",
    ]
