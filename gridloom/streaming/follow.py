"""Incremental jobs for a running study, intended to be called periodically by a scheduler.

`source` is a case folder whose result tables are folders that receive new Parquet files. Each call
processes the files not yet recorded in its output folder's checkpoint, and returns the stored result.
"""

from pyspark.sql import DataFrame, SparkSession

from gridloom.sources.case import open_case
from gridloom.sources.layouts import BUS, LINE, PLANT, EntityKind
from gridloom.storage import output_folder
from gridloom.streaming.base import read_result_stream
from gridloom.streaming.buses import BusFacts, SeriesCompletion
from gridloom.streaming.lines import CongestionAlerts
from gridloom.streaming.plants import BusGeneration, PricedGeneration


def _read_source_stream(
    spark: SparkSession, source: str, kind: EntityKind
) -> DataFrame:
    return read_result_stream(spark, f"{source}/{kind.results.table}.parquet", kind)


def stream_bar_dynamic(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Append new bus results to the bus fact table."""
    case = open_case(spark, source)
    return BusFacts(
        _read_source_stream(spark, source, BUS), case, output_folder(spark, output_dir)
    ).catch_up()


def stream_series_completion(
    spark: SparkSession, source: str, output_dir: str | None = None, horizon: int = 48
) -> DataFrame:
    """Update the completion status of each bus series and record the newly completed ones."""
    return SeriesCompletion(
        _read_source_stream(spark, source, BUS),
        output_folder(spark, output_dir),
        horizon,
    ).catch_up()


def stream_bus_generation(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Update each bus's total generation with new plant results and reruns."""
    return BusGeneration(
        _read_source_stream(spark, source, PLANT), output_folder(spark, output_dir)
    ).catch_up()


def stream_priced_generation(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the value of generation for which both the plant result and the bus price have arrived."""
    plants = _read_source_stream(spark, source, PLANT)
    buses = _read_source_stream(spark, source, BUS)
    return PricedGeneration(plants, buses, output_folder(spark, output_dir)).catch_up()


def stream_congestion_alerts(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Update the alerts for lines that are congested in at least three blocks of a four-block window."""
    return CongestionAlerts(
        _read_source_stream(spark, source, LINE), output_folder(spark, output_dir)
    ).catch_up()
