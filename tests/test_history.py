"""Tests for tracking catalogue parameter history across case directories. All names and values are synthetic."""

from gridloom.plans.history import track_catalogue_changes
from tests.cases import write_csv_case
from tests.compare import assert_same_rows

LATITUDES = {
    1: ["1;Sur 1;5;0"],
    2: ["9;Sur1;7;0", "9;Sur1;5,0;0"],
    3: ["1;Norte;1;0", "2;Sur 1;bad;0"],
    10: ["1;Sur 1;NA;-0"],
    11: ["1;Sur 1;;0"],
    100: ["4;Sur 1;5;0"],
}


def test_versions_follow_numeric_case_order_and_reruns_are_idempotent(spark, tmp_path):
    for case_id, lines in LATITUDES.items():
        write_csv_case(
            tmp_path / f"in/{case_id}",
            {"ubibar.csv": "\n".join(["I;N;LAT;LON", *lines])},
        )
    for _ in range(2):
        history_df = track_catalogue_changes(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )
    assert_same_rows(
        history_df.where("name = 'Sur1'").drop("kind", "name"),
        [
            ("latitud", 1, 5.0, None, "1", "2", 2, False),
            ("latitud", 2, None, 5.0, "10", "11", 2, False),
            ("latitud", 3, 5.0, None, "100", "100", 1, True),
            ("longitud", 1, 0.0, None, "1", "100", 5, True),
        ],
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out/history")), history_df.collect()
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "out/quarantine/bus_locations"))
    assert_same_rows(
        quarantined_df.select("case_id", "line_no", "reason"),
        [("3", 3, "malformed latitud")],
    )
