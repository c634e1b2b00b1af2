"""Tests that compare reports with hand-calculated results on small cases."""

from gridloom.analytics.audits import bus_power_balance, series_gap_audit
from gridloom.analytics.generation import merit_order_curve
from gridloom.analytics.prices import coincident_peak_demand, price_outliers
from tests.cases import NAN, write_case
from tests.compare import assert_same_rows


def results(columns: str, *rows: tuple, **common_fields) -> list[dict]:
    """Build result rows in file order, defaulting to scenario A and time block 1."""
    return [
        {
            "hidro": "A",
            "time_block": 1,
            **common_fields,
            **dict(zip(columns.split(), row)),
        }
        for row in rows
    ]


def test_merit_order_with_ties_negative_zero_and_rerun(spark, tmp_path):
    plant_rows = results(
        "id bus_id cencvar cenpmax cenpgen",
        (1, 1, 0.0, 10.0, 10.0),
        (2, 1, -0.0, 20.0, -5.0),
        (3, 1, 90.0, 40.0, 1.0),
        (3, 1, 30.0, 40.0, 15.0),
        (4, 2, 30.0, 5.0, None),
        (5, 2, 70.0, 25.0, 0.0),
        (6, 0, 1.0, 99.0, 99.0),
        (7, 1, NAN, 99.0, 99.0),
        (8, 1, 2.0, 0.0, 99.0),
    )
    steps = [
        (0.0, 2, 30.0, 10.0, 30.0, False),
        (30.0, 2, 45.0, 15.0, 75.0, True),
        (70.0, 1, 25.0, 0.0, 100.0, False),
    ]
    curve_df = merit_order_curve(spark, write_case(tmp_path, plant_results=plant_rows))
    assert_same_rows(curve_df, [("A", 1, *step) for step in steps])


def test_price_outliers_with_even_count_corrected_spike_and_constant_prices(
    spark, tmp_path
):
    # After deduplication, bus 1 has valid prices 10, 11, 12, 13, 14 and 50: median 12.5, median absolute deviation 1.5.
    varying_rows = results(
        "time_block cmgbar",
        *enumerate([10.0, 900.0, 12.0, 13.0, 14.0, 50.0, NAN], 1),
        (2, 11.0),
        id=1
    )
    constant_rows = results(
        "time_block cmgbar", *enumerate([5.0, 5.0, 5.0, 800.0], 1), id=2
    )
    outliers_df = price_outliers(
        spark, write_case(tmp_path, bus_results=varying_rows + constant_rows)
    )
    assert_same_rows(outliers_df, [("A", 1, 6, 50.0, 12.5, 0.6745 * 37.5 / 1.5)])


def test_peak_demand_with_ties_gap_and_rerun(spark, tmp_path):
    # After the rerun, blocks 2 and 3 both total 10; the tie for system peak resolves to the earlier block.
    demands = [
        (1, 1, 99.0),
        (1, 2, 6.0),
        (1, 3, 6.0),
        (2, 2, 4.0),
        (2, 1, 5.0),
        (3, 3, 4.0),
        (3, 2, None),
        (1, 1, 1.0),
    ]
    bus_rows = results("id time_block dembarp", *demands) + results(
        "id dembarp", (1, 0.0), hidro="B"
    )
    assert_same_rows(
        coincident_peak_demand(spark, write_case(tmp_path, bus_results=bus_rows)),
        [
            ("A", 1, 6.0, 2, 2, 6.0, 0.6),
            ("A", 2, 5.0, 1, 2, 4.0, 0.4),
            ("A", 3, 4.0, 3, 2, None, None),
            ("B", 1, 0.0, 1, 1, 0.0, None),
        ],
    )


def test_gap_audit_with_duplicates_out_of_order_rows_and_missing_series(
    spark, tmp_path
):
    all_blocks = [(1,), (2,), (3,)]
    bus_rows = results("time_block", (3,), (1,), (1,), (None,), (4,), id=1)
    bus_rows += results("time_block", *all_blocks, id=1, hidro="B")
    line_rows = results("time_block", *all_blocks, id=0) + results(
        "time_block", (1,), id=0, hidro="stray"
    )
    audit_df = series_gap_audit(
        spark, write_case(tmp_path, bus_results=bus_rows, line_results=line_rows)
    )
    assert_same_rows(
        audit_df, [("bus", "A", 1, 5, 1, 1, 2, 2), ("line", "B", 0, 0, 3, 0, 0, 0)]
    )


def test_power_balance_with_charging_reversed_flows_and_reassigned_plant(
    spark, tmp_path
):
    flows = (1, 1, 2, 40.0), (2, 2, 1, -5.0), (3, 1, 99, 15.0), (4, 3, 2, NAN)
    folder = write_case(
        tmp_path,
        bus_results=results("id dembarp", (0, 1.0), (1, 30.0), (2, 55.0), (3, None)),
        plant_results=results(
            "id bus_id cenpgen",
            (1, 1, 100.0),
            (2, 1, -10.0),
            (3, 1, 7.0),
            (3, 2, 8.0),
            (4, 0, 9.0),
        ),
        line_results=results("id bus_a bus_b linflup", *flows),
    )
    assert_same_rows(
        bus_power_balance(spark, folder),
        [
            ("A", 0, 1, 0.0, 0.0, 0.0, 1.0, -1.0),
            ("A", 1, 1, 90.0, 0.0, 60.0, 30.0, 0.0),
            ("A", 2, 1, 8.0, 45.0, 0.0, 55.0, -2.0),
            ("A", 3, 1, 0.0, 0.0, 0.0, None, None),
        ],
    )
