"""Tests that streaming jobs match batch results regardless of arrival order, including after a mid-batch failure."""

from collections import defaultdict
from math import isfinite
from pathlib import Path

import pytest

from gridloom.sinks.tables import BucketedBatchTable
from gridloom.sources.case import open_case
from gridloom.sources.layouts import BUS, LAYOUTS, LINE, PLANT
from gridloom.streaming import follow, plants
from gridloom.streaming.base import read_result_stream
from gridloom.streaming.buses import BusFacts, SeriesCompletion
from gridloom.streaming.lines import CongestionAlerts
from gridloom.streaming.plants import BusGeneration, PricedGeneration
from tests.cases import generate_dirty_tables, write_table
from tests.compare import assert_same_rows

TABLES = generate_dirty_tables(seed=1)


def unspaced(text):
    return text and text.replace(" ", "")


def finite(number):
    return number if number is not None and isfinite(number) else None


def key_rows(rows, id_column="id"):
    keys = ((unspaced(row["hidro"]), row[id_column], row["time_block"]) for row in rows)
    return [(key, row) for key, row in zip(keys, rows) if None not in key]


@pytest.fixture
def interrupted(spark, tmp_path):
    """Return a runner that processes two micro-batches, deletes the second commit, and restarts with a third batch."""

    def run(make_job, rows_by_kind):
        def process_batches(*batch_ids):
            for kind, rows in rows_by_kind.items():
                for batch_id in batch_ids:
                    write_table(
                        tmp_path / kind.name / f"{batch_id}.parquet",
                        kind.results,
                        rows[batch_id::3],
                    )
            streams = [
                read_result_stream(spark, str(tmp_path / kind.name), kind, 1)
                for kind in rows_by_kind
            ]
            job = make_job(*streams, str(tmp_path / "job"))
            job.catch_up()
            return job

        for commit_file in Path(process_batches(0, 1).folder, "progress/commits").glob(
            "*1*"
        ):
            commit_file.unlink()
        return process_batches(2)

    return run


def test_bus_facts(spark, interrupted, odd_case):
    rows = TABLES["bus_results"]
    job = interrupted(
        lambda stream, folder: BusFacts(stream, open_case(spark, odd_case), folder),
        {BUS: rows},
    )
    expected = [
        (
            row["row_no"],
            location["row_no"],
            location["id"],
            unspaced(row["hidro"]),
            row["time_block"],
        )
        + tuple(
            finite(row[name]) for name in ("cmgbar", "dembare", "dembarp", "barretp")
        )
        for row in rows
        for location in TABLES["bus_locations"]
        if row["barname"] is not None
        and unspaced(row["barname"]) == unspaced(location["barname"])
    ]
    assert_same_rows(job.read(), expected)


def test_bus_generation_retracts_superseded_rows(interrupted):
    spike = dict(hidro="Sim 2", id=40, time_block=1, bus_id=1)
    rows = [
        *TABLES["plant_results"],
        dict(spike, row_no=-9000, cenpgen=1e300),
        dict(spike, row_no=-8000, cenpgen=0.1),
    ]
    generation_by_key = defaultdict(list)
    for (hydro, _, time), row in dict(
        key_rows(sorted(rows, key=lambda row: row["row_no"]))
    ).items():
        if row["bus_id"]:
            generation_by_key[hydro, row["bus_id"], time].append(
                max(finite(row["cenpgen"]) or 0.0, 0.0)
            )
    expected = [
        (*key, len(values), sum(values)) for key, values in generation_by_key.items()
    ]
    assert_same_rows(interrupted(BusGeneration, {PLANT: rows}).read(), expected)


@pytest.mark.parametrize("files_per_batch", [1, 3])
def test_bus_generation_is_exact_for_extreme_values(spark, tmp_path, files_per_batch):
    base_row = dict(hidro="A", time_block=1, bus_id=1)
    rows_by_file = [
        [
            dict(base_row, row_no=1, id=1, cenpgen=1e300),
            dict(base_row, row_no=2, id=3, bus_id=2, cenpgen=4e-13),
        ],
        [dict(base_row, row_no=3, id=2, cenpgen=2e15)],
        [dict(base_row, row_no=4, id=1, cenpgen=5.0)],
    ]
    for file_index, rows in enumerate(rows_by_file):
        write_table(tmp_path / "in" / f"{file_index}.parquet", PLANT.results, rows)
    stream = read_result_stream(spark, str(tmp_path / "in"), PLANT, files_per_batch)
    totals_df = BusGeneration(stream, str(tmp_path / "job")).catch_up()
    assert sorted(map(tuple, totals_df.collect())) == [
        ("A", 1, 1, 2, 2e15 + 5),
        ("A", 2, 1, 1, 4e-13),
    ]


def test_small_batch_reads_only_matching_history_bucket(spark, tmp_path, monkeypatch):
    history_files = []
    original_history_of = BucketedBatchTable.history_of

    def spy_history_of(table, batch_id):
        history_files.append(
            (history_df := original_history_of(table, batch_id)).inputFiles()
        )
        return history_df

    monkeypatch.setattr(BucketedBatchTable, "history_of", spy_history_of)
    rows = [
        dict(hidro="A", id=1, bus_id=1, time_block=block, cenpgen=1.0)
        for block in range(200)
    ]
    for name, batch_rows in (
        ("all", rows),
        ("rerun", [dict(rows[5], row_no=10**6, cenpgen=3.0)]),
    ):
        write_table(tmp_path / "in" / f"{name}.parquet", PLANT.results, batch_rows)
        totals_df = BusGeneration(
            read_result_stream(spark, str(tmp_path / "in"), PLANT),
            str(tmp_path / "job"),
        ).catch_up()
    assert [len(files) for files in history_files] == [0, 1]
    assert totals_df.selectExpr("sum(generation)").first()[0] == 202


def test_single_series_batch_scans_small_fraction_of_history(
    configured, tmp_path, monkeypatch
):
    spark = configured({"parquet.page.row.count.limit": "50"})
    scan_row_counts = []
    original_seeking = plants._seeking

    def spy_seeking(*args):
        (df := original_seeking(*args)).collect()
        if df.inputFiles():
            scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
            scan_row_counts.append(scan.metrics().apply("numOutputRows").value())
        return df

    monkeypatch.setattr(plants, "_seeking", spy_seeking)
    monkeypatch.setattr(plants, "fits_within", lambda df, key: not df.inputFiles())
    blocks = [dict(hidro="A", time_block=block, cenpgen=1.0) for block in range(16)]
    initial_rows = [
        dict(block, id=plant, bus_id=plant // 2 + 1)
        for plant in range(2000)
        for block in blocks
    ]
    updated_rows = [
        dict(block, row_no=10**7 + n, id=7, bus_id=900, cenpgen=5.0)
        for n, block in enumerate(blocks)
    ]
    write_table(
        tmp_path / "bus/all.parquet",
        BUS.results,
        [dict(block, id=900) for block in blocks],
    )
    for name, batch_rows in (("all", initial_rows), ("rerun", updated_rows)):
        write_table(tmp_path / f"plant/{name}.parquet", PLANT.results, batch_rows)
        plant_stream, bus_stream = (
            read_result_stream(spark, str(tmp_path / kind.name), kind)
            for kind in (PLANT, BUS)
        )
        totals_df = BusGeneration(plant_stream, str(tmp_path / "totals")).catch_up()
        priced_df = PricedGeneration(
            plant_stream, bus_stream, str(tmp_path / "pairs")
        ).catch_up()
    changed_df = totals_df.where("generation <> 2").select(
        "bus_id", "n_plants", "generation"
    )
    assert_same_rows(changed_df, [(4, 1, 1.0), (900, 3, 7.0)] * 16)
    assert_same_rows(priced_df.select("id"), [(7,), (1798,), (1799,)] * 16)
    assert len(scan_row_counts) == 4 and max(scan_row_counts) < 0.05 * len(initial_rows)


def test_history_lookup_handles_bucket_count_changes(spark, tmp_path):
    table = BucketedBatchTable(
        spark, str(tmp_path), spark.range(0).schema, ["id"], merge=lambda df: df
    )
    for table.n_buckets, batch_df in (
        (2, spark.range(50)),
        (16, spark.range(50)),
        (4, spark.range(7, 8)),
    ):
        table.add(batch_df)
    history_ids = [row.id for row in table.history_of(2).collect()]
    assert history_ids.count(7) == 2 and len(history_ids) < 60


def test_priced_generation_emits_each_joined_pair_exactly_once(interrupted):
    expected = []
    for (hydro, bus, time), plant in key_rows(TABLES["plant_results"], "bus_id"):
        for key, row in key_rows(TABLES["bus_results"]):
            if bus != 0 and key == (hydro, bus, time):
                energy = finite(plant["cenegen"])
                price = finite(row["cmgbar"])
                revenue = None if None in (energy, price) else energy * price
                expected.append(
                    (
                        plant["row_no"],
                        row["row_no"],
                        hydro,
                        time,
                        plant["id"],
                        bus,
                        energy,
                        price,
                        revenue,
                    )
                )
    job = interrupted(
        PricedGeneration, {PLANT: TABLES["plant_results"], BUS: TABLES["bus_results"]}
    )
    assert_same_rows(job.read(), expected)


@pytest.mark.parametrize("horizon", [3, 120])
def test_series_completion_is_emitted_exactly_once(interrupted, horizon):
    blocks = [
        (bus, block)
        for bus in (20, 21)
        for block in range(1, 125)
        if (bus, block) != (21, 61)
    ]
    long_series = [
        dict(row_no=-n, hidro="A", id=bus, time_block=block)
        for n, (bus, block) in enumerate(blocks, 9000)
    ]
    rows = TABLES["bus_results"] + long_series
    seen = defaultdict(list)
    for (hydro, bus, time), _ in key_rows(rows):
        if 1 <= time <= horizon:
            seen[hydro, bus].append(time)
    first_gap = {
        key: min(set(range(1, horizon + 1)) - set(times), default=None)
        for key, times in seen.items()
    }

    job = interrupted(
        lambda stream, folder: SeriesCompletion(stream, folder, horizon), {BUS: rows}
    )
    assert_same_rows(
        job.read(),
        [
            (
                *key,
                len(set(t)),
                len(t) - len(set(t)),
                first_gap[key],
                first_gap[key] is None,
            )
            for key, t in seen.items()
        ],
    )
    assert_same_rows(
        job.announcements().drop("batch_id"),
        [key for key in seen if first_gap[key] is None],
    )


def test_congestion_alerts(interrupted):
    rows = TABLES["line_results"]
    windows = defaultdict(list)
    for (hydro, line, time), row in key_rows(rows):
        flow = finite(row["linflup"])
        capacity = finite(row["capacity"])
        if time >= 1 and None not in (flow, capacity) and 0 < capacity <= abs(flow):
            windows[hydro, line, (time - 1) // 4 * 4 + 1].append(
                (time, abs(flow) / capacity)
            )
    window_stats = [
        (*key, len(dict(events)), max(loading for _, loading in events))
        for key, events in windows.items()
    ]
    expected = [alert for alert in window_stats if alert[3] >= 2]
    job = interrupted(
        lambda stream, folder: CongestionAlerts(stream, folder, min_blocks=2),
        {LINE: rows},
    )
    assert expected
    assert_same_rows(job.read(), expected)


@pytest.mark.parametrize(
    "job",
    [
        follow.stream_bar_dynamic,
        follow.stream_series_completion,
        follow.stream_bus_generation,
        follow.stream_priced_generation,
        follow.stream_congestion_alerts,
    ],
    ids=lambda job: job.__name__,
)
def test_rerun_without_new_files_is_idempotent(spark, tmp_path, job):
    congested_rows = [
        dict(hidro="A", id=1, time_block=block, linflup=5.0, capacity=5.0)
        for block in (1, 2, 4)
    ]
    tables = TABLES | {"line_results": congested_rows}
    for layout in LAYOUTS:
        write_table(
            tmp_path / f"{layout.table}.parquet" / "first.parquet",
            layout,
            tables[layout.table],
        )
    first_run_rows = job(spark, str(tmp_path), str(tmp_path / "job")).collect()
    assert first_run_rows
    assert_same_rows(job(spark, str(tmp_path), str(tmp_path / "job")), first_run_rows)
