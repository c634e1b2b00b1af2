"""Export a case as a few large JSON Lines files per scenario, with a byte-range index of the series.

    Scenarios/hydrologies.json
    Scenarios/<n>/<Bus|Centrals|Lines>-<k>-<run_id>.jsonl
    index/        Parquet: kind, scenario, id, path, offset, length, n_lines

The records are the same as in `json_lines`, sorted by entity and then by source row order. The file count scales with
data volume rather than entity count, and a viewer can still fetch a series with one range read. Only a series larger
than a file spans several ranges, which are ordered by path.

A rerun writes files under new names, then replaces the index and the manifest, and finally archives the previous files
in `superseded/`. A run that fails while writing leaves the previous export readable, plus some unindexed orphan files.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, from_json, inline, lit

from gridloom.errors import InputError
from gridloom.functions.text import to_json_with_nulls
from gridloom.operators.axes import Scenarios, number_scenarios
from gridloom.operators.joins import union_by_name
from gridloom.operators.ranges import (
    RANGE_COLUMN,
    align_bounds_to_groups,
    compute_range_bounds,
    range_partition_and_sort,
)
from gridloom.operators.salting import salted_join
from gridloom.plans.documents import manifest
from gridloom.plans.json_lines import (
    get_exported_entities,
    record_columns,
    record_schema,
    get_scenario_results,
)
from gridloom.session import run_concurrently, get_task_count
from gridloom.sinks.files import archive_stale_files, write_files
from gridloom.sinks.indexed import read_indexed_lines, write_indexed_files
from gridloom.sinks.tables import replace_table
from gridloom.sources.case import Case, CaseSource, open_case
from gridloom.sources.layouts import ENTITY_KINDS, EntityKind
from gridloom.storage import (
    claim_output_path,
    exists,
    literal,
    materialize,
    output_folder,
)

ROWS_PER_FILE = 2_000_000
_ORDER = ("scenario", "id", "row_no")


def _lines(
    case: Case, kind: EntityKind, scenarios: Scenarios, rows_per_file: int, run_id: str
) -> DataFrame:
    entities = materialize(get_exported_entities(case, kind))
    results = get_scenario_results(case, kind, scenarios, entities)
    bounds = compute_range_bounds(
        results, lambda df: df.join(entities, "id").select(*_ORDER), rows_per_file
    )
    sorted_df = range_partition_and_sort(
        salted_join(results, entities, ["id"], "row_no"),
        _ORDER,
        align_bounds_to_groups(bounds, 2),
    )
    path = expr(
        f"concat('Scenarios/', scenario, '/{kind.folder}-', lpad({RANGE_COLUMN}, 7, '0'), '-{run_id}.jsonl') AS path"
    )
    record = to_json_with_nulls(f"struct({', '.join(record_columns(kind))})").alias(
        "text"
    )
    return sorted_df.select(
        lit(kind.name).alias("kind"), "scenario", "id", path, record
    )


def export_packed_jsonl(
    spark: SparkSession,
    source: CaseSource,
    output_dir: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Write a whole case as large JSON Lines files with a byte-range index, avoiding one small file per series.

    Returns the record count of each series written.
    """
    case = open_case(spark, source)
    folder = output_folder(spark, output_dir)
    run_id = uuid4().hex[:12]
    claim_output_path(spark, folder, "index")
    scenarios = number_scenarios(case)
    jsonl_dfs = run_concurrently(
        spark,
        lambda kind: _lines(case, kind, scenarios, rows_per_file, run_id),
        ENTITY_KINDS,
    )
    index_dfs = run_concurrently(
        spark, lambda df: write_indexed_files(df, folder), jsonl_dfs
    )
    index = replace_table(
        union_by_name(index_dfs).sortWithinPartitions("kind", "scenario", "id"),
        folder,
        "index",
    )
    write_files(manifest(spark, scenarios.count), folder)
    archive_stale_files(
        index.select("path").distinct(),
        folder,
        col("path").endswith(".jsonl"),
        depths=(2, 3),
    )
    return index.groupBy("kind", "scenario", "id").agg(
        F.sum("n_lines").alias("n_records")
    )


def read_packed_series(
    spark: SparkSession,
    source: str,
    kind: str = "bus",
    scenario: int | None = None,
    entity: int | None = None,
) -> DataFrame:
    """Read records from an `export_packed_jsonl` output folder, fetching only the matching byte ranges.

    `kind` is bus, plant or line. The `scenario` number and `entity` id are optional filters.
    """
    kinds_by_name = {entity_kind.name: entity_kind for entity_kind in ENTITY_KINDS}
    if kind not in kinds_by_name or not exists(spark, f"{source}/index"):
        raise InputError(f"{source} has no index of {kind} series")
    index = spark.read.parquet(literal(f"{source}/index")).where(col("kind") == kind)
    for column, filter_value in (("scenario", scenario), ("id", entity)):
        index = (
            index if filter_value is None else index.where(col(column) == filter_value)
        )
    # Repartition for parallelism: each small index entry points to a much larger byte range.
    ranges = index.repartition(get_task_count(spark)) if entity is None else index
    records = read_indexed_lines(
        ranges.select("scenario", "path", "offset", "length"), source
    )
    parsed_df = records.select(
        "scenario", inline(array(from_json("text", record_schema(kinds_by_name[kind]))))
    )
    return parsed_df.toDF(*map(str.lower, parsed_df.columns))
