"""Batch conversion of case folders. All cases share the same joins, but their data is isolated by `case_id`."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_except, col, collect_set, explode, expr, lit

from gridloom.operators.axes import compute_axes
from gridloom.operators.joins import skew_safe_join, union_by_name
from gridloom.operators.series import get_series_entities
from gridloom.plans.documents import (
    MANIFEST_PATH,
    SUMMARY_COLUMNS,
    TOPOLOGY_FOLDERS,
    build_case_documents,
    build_folder_tree,
    build_manifests,
)
from gridloom.plans.relational import FACTS, fact_rows, main_measure
from gridloom.session import run_concurrently
from gridloom.sinks.commit import PreparedFiles
from gridloom.sinks.files import write_files
from gridloom.sinks.tables import BatchTable, upsert_by_keys, replace_table
from gridloom.sources.case import Case
from gridloom.sources.layouts import ENTITY_KINDS, LINE_INFO, EntityKind, Layout
from gridloom.sources.lines import CaseLines, LineSource, open_case_lines
from gridloom.sources.loaders import load_files
from gridloom.sources.parsing import ParsedFiles
from gridloom.storage import materialize, materialize_measuring, output_folder

CASES_PER_WAVE = 50_000
MAX_WAVES = 16
CASES_PER_BUCKET = 64
MAX_BUCKETS = 4096

_SCOPE = ["case_id"]
RELATIONAL_INPUTS = [
    layout for kind in ENTITY_KINDS for layout in (kind.results, kind.dimension)
]
DOCUMENT_INPUTS = [*(kind.results for kind in ENTITY_KINDS), LINE_INFO]
_QUARANTINE_COLUMNS = (
    "file_name STRING, line_no BIGINT, line_text STRING, reason STRING"
)


def _build_multi_case(
    spark: SparkSession,
    loaded: dict[Layout, ParsedFiles],
    only: DataFrame | None = None,
) -> Case:
    def get_table(layout: Layout) -> DataFrame:
        df = loaded[layout].rows.withColumnRenamed("line_no", "row_no")
        return df if only is None else skew_safe_join(df, only, _SCOPE, "left_semi")

    return Case(spark, get_table, _SCOPE)


def convert_case_folders(
    spark: SparkSession,
    source: LineSource,
    output_dir: str | None = None,
    n_buckets: int | None = None,
) -> DataFrame:
    """Convert case folders of raw CSV files into the three fact tables, quarantining invalid input.

    Missing or rejected files are treated as empty and listed by case in `skipped`. The tables, including
    `quarantine`, are plain Parquet. Reprocessing a case replaces only its rows, even if it now has none, and
    rewrites its bucket. `n_buckets` is fixed on the first run, by default based on that run's case count.
    Returns the main measure of every stored row.
    """
    lines = open_case_lines(
        spark, source, [layout.file_name for layout in RELATIONAL_INPUTS]
    )
    loaded = load_files(spark, lines, RELATIONAL_INPUTS)
    cases = _build_multi_case(spark, loaded)
    folder = output_folder(spark, output_dir)
    tables = {
        FACTS[kind].name: fact_rows(cases, kind).drop("row_no") for kind in ENTITY_KINDS
    }
    tables["quarantine"] = union_by_name(files.refused for files in loaded.values())
    tables["skipped"] = _check_required_files(lines, loaded).where(
        "size(unusable_files) > 0"
    )
    case_ids_df = lines.cases
    n_buckets = n_buckets or min(
        case_ids_df.count() // CASES_PER_BUCKET + 1, MAX_BUCKETS
    )
    stored_tables = run_concurrently(
        spark,
        lambda name: upsert_by_keys(tables[name], case_ids_df, folder, name, n_buckets),
        tables,
    )
    return union_by_name(
        main_measure(table, kind, "case_id")
        for kind, table in zip(ENTITY_KINDS, stored_tables)
    )


def _check_required_files(
    lines: CaseLines, loaded: dict[Layout, ParsedFiles]
) -> DataFrame:
    """Return each case with `unusable_files`: the required files that are missing or have an invalid header."""
    accepted_dfs = (
        files.accepted_cases.withColumn("usable", lit(layout.file_name))
        for layout, files in loaded.items()
    )
    required_files = lit([layout.file_name for layout in loaded])
    return (
        union_by_name([lines.cases, *accepted_dfs])
        .groupBy("case_id")
        .agg(
            array_except(required_files, collect_set("usable")).alias("unusable_files")
        )
    )


def _write_trees(cases: Case, ids: DataFrame, folder: str) -> DataFrame:
    cases.take_census()
    axes = compute_axes(cases)
    scenario_counts_df = (
        union_by_name([ids, axes.scenarios])
        .groupBy("case_id")
        .agg(expr("count(scenario) AS n_scenarios"))
    )
    files_df = union_by_name(
        [
            build_case_documents(cases, axes),
            build_manifests(scenario_counts_df, _SCOPE),
            build_folder_tree(scenario_counts_df, _SCOPE),
        ]
    )
    output_df = files_df.selectExpr(
        "* EXCEPT (path)",
        "path AS own_path",
        "concat('cases/', case_id, '/', path) AS path",
    )
    prepared = PreparedFiles(
        output_df, folder, col("path").endswith(MANIFEST_PATH), hold_all=False
    )
    prepared.commit()
    return (
        prepared.receipts.where("n_records IS NOT NULL")
        .drop("path")
        .withColumnRenamed("own_path", "path")
    )


def export_case_folders(
    spark: SparkSession,
    source: LineSource,
    output_dir: str | None = None,
    cases_per_wave: int = CASES_PER_WAVE,
) -> DataFrame:
    """Write a document tree under `cases/<case_id>` for each case folder, resuming where an earlier run stopped.

    Cases are exported in batches. Manifests are written only after all documents in the batch. The batch's files
    and their gap counts are then checkpointed in `finished`, and those cases are never read or rewritten again.
    Cases missing a required file are listed in `skipped` and retried on the next run; rejected
    lines go to `quarantine`. Returns one row per file of every finished case.
    """
    folder = output_folder(spark, output_dir)
    lines = open_case_lines(
        spark, source, [layout.file_name for layout in DOCUMENT_INPUTS]
    )
    key_schema = f"case_id {dict(lines.cases.dtypes)['case_id']}"
    file_stats_schema = (
        "path STRING, n_records BIGINT, n_values BIGINT, max_value DOUBLE, n_gaps INT"
    )
    finished_table = BatchTable(
        spark, f"{folder}/finished", f"{key_schema}, {file_stats_schema}"
    )
    quarantine_schema = f"{key_schema}, {_QUARANTINE_COLUMNS}"
    quarantine_table = BatchTable(
        spark, f"{folder}/quarantine", quarantine_schema, lambda df: df.distinct()
    )

    finished_ids_df = (
        finished_table.read().where(f"path = '{MANIFEST_PATH}'").select("case_id")
    )
    pending_lines = lines.without(finished_ids_df)
    loaded = load_files(spark, pending_lines, DOCUMENT_INPUTS)
    quarantine_table.add(union_by_name(files.refused for files in loaded.values()))
    case_status_df, n_ready = materialize_measuring(
        _check_required_files(pending_lines, loaded),
        "count_if(size(unusable_files) = 0)",
    )
    replace_table(case_status_df.where("size(unusable_files) > 0"), folder, "skipped")

    n_batches = min(ceil(n_ready / cases_per_wave), MAX_WAVES)
    ready_df = case_status_df.where("size(unusable_files) = 0").selectExpr(
        "case_id", "xxhash64(case_id) AS draw"
    )
    for batch_index in range(n_batches):
        case_ids_df = ready_df.where(f"pmod(draw, {n_batches}) = {batch_index}").select(
            "case_id"
        )
        finished_table.add(
            _write_trees(
                _build_multi_case(spark, loaded, case_ids_df), case_ids_df, folder
            )
        )
    return finished_table.read().select("case_id", *SUMMARY_COLUMNS)


def _plan_folders(cases: Case, ids: DataFrame) -> DataFrame:
    """Return each output folder's `path`, scenario (if any) and expected document count, excluding subfolders."""
    cases.take_census()
    scenarios_df = compute_axes(cases).scenarios

    def plan_entity_folders(kind: EntityKind) -> DataFrame:
        entity_counts_df = get_series_entities(cases, kind).groupBy("case_id").count()
        path_expr = f"concat('Scenarios/', scenario, '/{kind.folder}') AS path"
        joined_df = skew_safe_join(scenarios_df, entity_counts_df, _SCOPE, "left")
        return joined_df.selectExpr(
            "case_id",
            path_expr,
            "scenario",
            "hydro",
            "coalesce(count, 0) AS n_documents",
        )

    manifest_folder = MANIFEST_PATH.rpartition("/")[0]
    static_folders_df = ids.withColumn(
        "path", explode(lit([*TOPOLOGY_FOLDERS, manifest_folder]))
    )
    static_folders_df = static_folders_df.withColumn(
        "n_documents", (col("path") == manifest_folder).cast("long")
    )
    return union_by_name([*map(plan_entity_folders, ENTITY_KINDS), static_folders_df])


def create_output_folders(
    spark: SparkSession, source: LineSource, output_dir: str | None = None
) -> DataFrame:
    """Create the folder structure that `export_case_folders` would write, including empty folders.

    Cases that the export would skip are excluded, and existing files are preserved. Returns one row per folder
    with its expected document count (excluding subfolders), which can be used to validate an exported tree.
    """
    lines = open_case_lines(
        spark, source, [layout.file_name for layout in DOCUMENT_INPUTS]
    )
    loaded = load_files(spark, lines, DOCUMENT_INPUTS)
    case_ids_df = materialize(
        _check_required_files(lines, loaded)
        .where("size(unusable_files) = 0")
        .select("case_id")
    )
    folders_df = _plan_folders(
        _build_multi_case(spark, loaded, case_ids_df), case_ids_df
    ).withColumnRenamed("path", "own_path")
    output_df = folders_df.selectExpr(
        "*", "concat('cases/', case_id, '/', own_path, '/') AS path", "'' AS text"
    )
    return (
        write_files(output_df, output_folder(spark, output_dir))
        .drop("path")
        .withColumnRenamed("own_path", "path")
    )
