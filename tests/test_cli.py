"""Tests for the command-line interface."""

import pytest

from gridloom.cli import main
from tests.cases import write_csv_case


def test_runs_job_with_directories_and_options(spark, tmp_path):
    case_dir = write_csv_case(tmp_path / "in", encoding="latin-1")
    options = [
        "--encoding",
        "ISO-8859-1",
        "--alignment",
        "latest",
        "--save",
        str(tmp_path / "rows"),
    ]
    main(["export_plant_json", case_dir, str(tmp_path / "out"), *options])
    assert "RíoAlto" in (
        tmp_path / "out/Scenarios/1/Centrals/central_1.json"
    ).read_text(encoding="utf-8")
    assert spark.read.parquet(str(tmp_path / "rows")).count() == 8


def test_invalid_input_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["case_counts", str(tmp_path)])
    assert "has neither bus_results.parquet nor plpbar.csv" in capsys.readouterr().err
