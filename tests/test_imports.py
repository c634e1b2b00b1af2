"""Tests for case import restarts and data skipping in extracts. All names and malformed lines are synthetic."""

import pyarrow.parquet as pq
import pytest

from gridloom.errors import InputError, OutputExistsError
from gridloom.plans import ingest
from gridloom.plans.catalogs import extract_bus, extract_scenario
from gridloom.plans.ingest import import_case
from gridloom.sources.case import open_case
from gridloom.sources.case_files import CaseFile, Header, RowKey
from gridloom.sources.layouts import BUS_RESULTS
from tests.cases import HANDWRITTEN_FILES, write_case, write_csv_case
from tests.compare import assert_same_rows

N_ROWS = 3 * 8 * 200 * 10
BAD_LOCATIONS = {"ubibar.csv": "I;N;LAT;LON\n1;a;0;0\n\nx;b;0;0\n"}


@pytest.fixture
def parsed(monkeypatch) -> list[str]:
    """Record the names of the files parsed during a test."""
    names, original = [], CaseFile.judged
    monkeypatch.setattr(
        CaseFile,
        "judged",
        lambda file: names.append(file.path.rpartition("/")[2]) or original(file),
    )
    return names


@pytest.fixture(scope="module")
def interleaved(spark, tmp_path_factory) -> tuple[str, str]:
    """Return the source and imported paths of a case ordered by time block, with scenarios and buses interleaved."""
    rows = [
        dict(
            hidro=f"Sim {' ' * (n % 3)}{scenario}",
            time_block=block,
            id=n,
            bus_id=n,
            bus_a=n,
            bus_b=n * 7 % 200,
        )
        for block in range(10)
        for n in range(200)
        for scenario in range(8)
    ]
    folder = write_case(
        tmp_path_factory.mktemp("interleaved"),
        bus_results=rows,
        plant_results=rows,
        line_results=rows,
    )
    import_case(spark, folder, f"{folder}/imported", row_group_bytes=1024)
    return folder, f"{folder}/imported"


def collect_with_scan_count(df) -> tuple[list, int]:
    rows = df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return rows, sum(
        scans.apply(n).metrics().apply("numOutputRows").value()
        for n in range(scans.size())
    )


def test_bloom_filters_skip_row_groups_with_other_filters_disabled(
    configured, tmp_path
):
    spark = configured(
        {
            f"parquet.filter.{name}.enabled": "false"
            for name in ("columnindex", "dictionary", "stats")
        }
    )
    lines = [
        dict(hidro="A", id=n, bus_a=n, bus_b=n * 7919 % 20_000) for n in range(20_000)
    ]
    import_case(
        spark,
        write_case(tmp_path / "in", line_results=lines),
        str(tmp_path / "out"),
        row_group_bytes=16_384,
    )
    rows, n_scanned = collect_with_scan_count(
        extract_bus(spark, str(tmp_path / "out"), 12_345)
    )
    assert len(rows) == 2 and n_scanned < 0.25 * len(lines)


def test_failed_import_publishes_no_tables_and_rerun_parses_only_fixed_file(
    spark, tmp_path, parsed
):
    source = write_csv_case(tmp_path / "in", HANDWRITTEN_FILES | BAD_LOCATIONS)
    out = tmp_path / "out[1]"
    with pytest.raises(InputError, match="ubibar.csv, line 4: malformed id"):
        import_case(spark, source, str(out))
    assert not list(out.glob("*.parquet"))

    parsed.clear()
    write_csv_case(tmp_path / "in", {"ubibar.csv": "I;N;LAT;LON\n"})
    counts = dict(import_case(spark, source, str(out)).collect())
    assert (parsed, counts["bus_locations"], counts["bus_results"]) == (
        ["ubibar.csv"],
        0,
        9,
    )

    write_csv_case(tmp_path / "in", {"lineas.csv": "lin_id,LinName\n"})
    with pytest.raises(OutputExistsError, match="line_dim"):
        import_case(spark, source, str(out))


def test_import_interrupted_between_tables_resumes_without_reparsing(
    spark, tmp_path, parsed, monkeypatch
):
    source = write_csv_case(tmp_path / "in", HANDWRITTEN_FILES | BAD_LOCATIONS)
    case = open_case(
        spark, source, quarantine_dir=str(tmp_path / "aside"), row_key=RowKey.BYTE
    )
    move = ingest.move

    def fail_on_line_results(spark, path, target):
        if "line_results" in target:
            raise ConnectionError("stopped")
        move(spark, path, target)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(ingest, "move", fail_on_line_results)
        import_case(spark, case, str(tmp_path / "out"))
    parsed.clear()
    assert (
        sum(
            row.n_rows
            for row in import_case(spark, case, str(tmp_path / "out")).collect()
        )
        == 30
    )
    assert parsed == []
    assert pq.read_table(tmp_path / "out/bus_locations.parquet")[
        "row_no"
    ].to_pylist() == [13]
    quarantined_df = spark.read.parquet(str(tmp_path / "aside/bus_locations"))
    assert_same_rows(quarantined_df, [("ubibar.csv", 22, "x;b;0;0", "malformed id")])


def test_fast_path_skips_per_cell_validation_and_returns_same_rows(
    spark, tmp_path, monkeypatch
):
    def line(label="Sim 1", time="1", bus_id="2", price="3.5"):
        return f"{label},{time},,{bus_id}, Río\t ,{price},1,2,3,4,5,"

    fast_path = [line(label=text) for text in ("\ufeffA", "", " ", "NA", "#1", "a\\b")]
    fast_path += [
        line(time=text, bus_id=text) for text in ("", " 007 ", "-0", "999999999")
    ]
    fast_path += [
        line(price=text)
        for text in (
            "",
            "-0.0",
            " 8.09E+01 ",
            "1e-99",
            "0.1234567890123456789",
            "9" * 30,
        )
    ]
    slow_path = [
        line(label='"a,""b"""'),
        line(time="2147483648"),
        line(bus_id="9" * 19),
        line() + ",",
        line()[:-1],
        "",
    ]
    slow_path += [line(time=text) for text in ("3.7", "+1", "0x1F", "\t1", " ")]
    slow_path += [
        line(price=text)
        for text in ("NA", "NaN", "inf", "1e999", "1d", ".5", "7.", "1 2", "*****")
    ]
    lines = [
        HANDWRITTEN_FILES["plpbar.csv"].split("\n")[0],
        *slow_path[:9],
        *fast_path,
        *slow_path[9:],
    ]
    lines_df = spark.createDataFrame(
        list(enumerate(lines, 1)), "line_no BIGINT, line_text STRING"
    )
    expected = Header(spark, lines[0], BUS_RESULTS).judge(lines_df).collect()

    calls, original = [], Header.judge
    monkeypatch.setattr(
        Header,
        "judge",
        lambda header, df, *args: calls.append(df) or original(header, df, *args),
    )
    actual_df = (
        open_case(spark, write_csv_case(tmp_path, {"plpbar.csv": "\n".join(lines)}))
        .file(BUS_RESULTS)
        .judged()
    )
    assert sorted(map(repr, actual_df.collect())) == sorted(map(repr, expected))
    assert {row.line_text for row in calls[0].where("line_no > 1").collect()} == {
        None,
        *slow_path,
    }
