"""Export a case as JSON Lines: every result row with all its loaded columns, in one folder per scenario and entity.

    Scenarios/<n>/Bus/bus_<id>.json/part-0.json.gz
    Scenarios/<n>/Centrals/central_<id>.json/part-0.json.gz
    Scenarios/<n>/Lines/line_<id>.json/part-0.json.gz

Every record repeats its keys and names, so the text is about 30 times the size of the tables. Part files are therefore
gzipped, which Spark, pandas and DuckDB read transparently. With `plain` they are uncompressed, as `part-0.json`.

Unlike the document exports, these keep duplicates and original block numbers, and are not truncated at the horizon.
A very large entity is split across several part files, written by different tasks. Existing output raises an error
unless `overwrite` is set, in which case part files are replaced once all new ones are written, and stale files from
the previous export are archived to `superseded/`. For cases with a large number of entities, see `packed_lines`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, lit

from gridloom.errors import OutputExistsError
from gridloom.functions.text import to_json_with_nulls
from gridloom.operators.axes import Scenarios, number_scenarios
from gridloom.operators.entities import (
    IS_CONNECTED,
    PUBLISHED_PLANT_TYPE,
    build_entity_index,
    get_reported_line_entries,
)
from gridloom.operators.joins import union_by_name
from gridloom.operators.salting import salted_join
from gridloom.operators.series import document_path
from gridloom.operators.versions import HOT_FACTOR, HOT_ROWS, earliest
from gridloom.plans.documents import commit_tree, frame_of_tree, manifest, prepare_tree
from gridloom.session import run_concurrently
from gridloom.sinks.files import GZIP_SUFFIX
from gridloom.sources.case import Case, CaseSource, open_case
from gridloom.sources.layouts import BUS, ENTITY_KINDS, LINE, PLANT, EntityKind
from gridloom.storage import find, materialize_measuring, output_folder

# The target part file size is `HOT_FACTOR` times the average row count per entity, clamped to these bounds.
ROWS_PER_PART = (20_000, HOT_ROWS)

# Aliases for a record's main measure, appended after the loaded columns and `name`.
_VALUE_KEYS = {
    BUS: ("marginal_cost", "value"),
    PLANT: ("value",),
    LINE: ("flow", "value"),
}

# Folder summary metrics: (aggregate expression per part file, function that merges the partial aggregates).
_SUMMARY = {
    "n_records": ("count(*)", "sum"),
    "first_time": ("min(time)", "min"),
    "last_time": ("max(time)", "max"),
    "max_value": ("max(value)", "max"),
}


def get_exported_entities(case: Case, kind: EntityKind) -> DataFrame:
    """Return the ids to export, with their `n_rows` and the attributes shared by all records of each id."""
    grouped = build_entity_index(case, kind).where("id IS NOT NULL").groupBy("id")
    n_rows = expr("sum(n_rows) AS n_rows")
    first_name = expr("min_by(name, first_row_no) AS name")
    if kind is BUS:
        return grouped.agg(n_rows, first_name)
    if kind is PLANT:
        first_bus = expr(
            f"min_by(bus_id, first_row_no) FILTER (WHERE {IS_CONNECTED}) AS bus_id"
        )
        connected_plants = grouped.agg(n_rows, first_name, first_bus).where(
            IS_CONNECTED
        )
        return connected_plants.withColumn("tipo", lit(PUBLISHED_PLANT_TYPE))
    return grouped.agg(n_rows).join(
        earliest(get_reported_line_entries(case), ["id"], ["name", "bus_a", "bus_b"]),
        "id",
    )


def record_columns(kind: EntityKind) -> list[str]:
    """Return a SQL expression per record field, for result rows joined with their entity's attributes."""
    loaded_columns = (
        f"{field.name} AS {field.label}" for field in kind.results.loaded_fields
    )
    return [
        *loaded_columns,
        "name",
        *(f"{kind.value} AS {key}" for key in _VALUE_KEYS[kind]),
    ]


def record_schema(kind: EntityKind) -> str:
    """Return the record schema as a DDL string."""
    loaded_columns = (
        f"{field.label} {field.type}" for field in kind.results.loaded_fields
    )
    return ", ".join(
        [
            *loaded_columns,
            "name STRING",
            *(f"{key} DOUBLE" for key in _VALUE_KEYS[kind]),
        ]
    )


def get_scenario_results(
    case: Case, kind: EntityKind, scenarios: Scenarios, entities: DataFrame
) -> DataFrame:
    """Return the result rows that have a `scenario`, without the columns supplied by `get_exported_entities`."""
    results = case.cleaned(kind.results).drop(
        *(column for column in entities.columns if column != "id")
    )
    return scenarios.number(results.selectExpr("*", "hidro AS hydro"))


def _get_exported_rows(
    case: Case, kind: EntityKind, scenarios: Scenarios, rows_per_part: tuple[int, int]
) -> DataFrame:
    """Return the rows to export, with their `scenario`, entity attributes and assigned `part` number."""
    entities, average_rows = materialize_measuring(
        get_exported_entities(case, kind), "coalesce(avg(n_rows), 0)"
    )
    min_rows, max_rows = rows_per_part
    n_parts = (
        f"ceil(n_rows / {min(max(int(HOT_FACTOR * average_rows), min_rows), max_rows)})"
    )
    results = get_scenario_results(case, kind, scenarios, entities)
    joined = salted_join(results, entities, ["id"], spread_by="row_no")
    return joined.withColumn("part", expr(f"pmod(xxhash64(row_no), {n_parts})"))


def _build_part_files(
    rows: DataFrame, kind: EntityKind, summarised: bool, plain: bool
) -> DataFrame:
    """Serialize rows to JSON lines, clustered by part file in source order, with optional per-part summary metrics."""
    part_keys = ["id", "scenario", "part"]
    ordered_window = Window.partitionBy(*part_keys).orderBy("row_no")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    summary = {
        name: expr(agg_sql).over(full_window)
        for name, (agg_sql, _) in _SUMMARY.items()
        if summarised
    }
    record = to_json_with_nulls(f"struct({', '.join(record_columns(kind))})")
    path_sql = (
        f"concat(folder, '/part-', part, '.json{'' if plain else GZIP_SUFFIX}') AS path"
    )
    return (
        rows.repartition(*part_keys)
        .withColumn("value", col(kind.value))
        .withColumns(summary)
        .sortWithinPartitions(*part_keys, "row_no")
        .withColumns({"folder": document_path(kind), "record": record})
        .selectExpr(path_sql, r"concat(record, '\n') AS text", *summary)
    )


def _export(
    case: Case,
    kinds: Sequence[EntityKind],
    output_dir: str | None,
    overwrite: bool,
    rows_per_part: tuple[int, int],
    plain: bool,
) -> tuple[list[DataFrame], DataFrame]:
    """Export `kinds` and return each kind's rows and the write receipts. Full exports add empty folders and metrics."""
    spark = case.spark
    is_full_export = len(kinds) == len(ENTITY_KINDS)
    folder = output_folder(spark, output_dir)
    existing_paths = [
        path
        for kind in kinds
        for path in find(spark, folder, f"Scenarios/*/{kind.folder}")
    ]
    if existing_paths and not overwrite:
        raise OutputExistsError(
            f"{existing_paths[0]} exists; set overwrite to replace it"
        )

    scenarios = number_scenarios(case)
    exported = run_concurrently(
        spark,
        lambda kind: _get_exported_rows(case, kind, scenarios, rows_per_part),
        kinds,
    )
    files = [
        _build_part_files(rows, kind, summarised=is_full_export, plain=plain)
        for kind, rows in zip(kinds, exported)
    ]
    tree_metadata = (frame_of_tree if is_full_export else manifest)(
        spark, scenarios.count
    )
    prepared = prepare_tree(
        union_by_name([*files, tree_metadata.select("path", "text")]),
        folder,
        compress=not plain,
    )
    commit_tree(prepared, folder, kinds)
    return exported, prepared.receipts


def export_json_lines(
    case: Case,
    kinds: Sequence[EntityKind],
    output_dir: str | None = None,
    overwrite: bool = False,
    rows_per_part: tuple[int, int] = ROWS_PER_PART,
    plain: bool = False,
) -> list[DataFrame]:
    """Write the given entity kinds and the manifest, and return each kind's records with their `scenario`."""
    exported, _ = _export(case, kinds, output_dir, overwrite, rows_per_part, plain)
    return [
        rows.selectExpr("scenario", *map(str.lower, record_columns(kind)))
        for kind, rows in zip(kinds, exported)
    ]


def export_wide_bus_jsonl(
    spark: SparkSession,
    source: CaseSource,
    output_dir: str | None = None,
    overwrite: bool = False,
    plain: bool = False,
) -> DataFrame:
    """Write every bus result row as JSON Lines, adding the bus's first-seen name."""
    return export_json_lines(
        open_case(spark, source), [BUS], output_dir, overwrite, plain=plain
    )[0]


def export_wide_plant_jsonl(
    spark: SparkSession,
    source: CaseSource,
    output_dir: str | None = None,
    overwrite: bool = False,
    plain: bool = False,
) -> DataFrame:
    """Write every connected plant's result rows as JSON Lines, with its first-seen name and first connected bus."""
    return export_json_lines(
        open_case(spark, source), [PLANT], output_dir, overwrite, plain=plain
    )[0]


def export_wide_line_jsonl(
    spark: SparkSession,
    source: CaseSource,
    output_dir: str | None = None,
    overwrite: bool = False,
    plain: bool = False,
) -> DataFrame:
    """Write every catalogued line's results as JSON Lines, with the name and endpoints of its first catalogue row."""
    return export_json_lines(
        open_case(spark, source), [LINE], output_dir, overwrite, plain=plain
    )[0]


def export_case_jsonl(
    spark: SparkSession,
    source: CaseSource,
    output_dir: str | None = None,
    overwrite: bool = False,
    plain: bool = False,
) -> DataFrame:
    """Write a full case as JSON Lines, and return a summary of each folder written."""
    _, written_files = _export(
        open_case(spark, source),
        ENTITY_KINDS,
        output_dir,
        overwrite,
        ROWS_PER_PART,
        plain,
    )
    group_keys = (
        "split_part(path, '/', 3) AS kind",
        "int(split_part(path, '/', 2)) AS scenario",
        "bigint(regexp_extract(path, '_(-?[0-9]+)', 1)) AS id",
    )
    aggregates = (
        expr(f"{merge_func}({name}) AS {name}")
        for name, (_, merge_func) in _SUMMARY.items()
    )
    return (
        written_files.where("n_records IS NOT NULL")
        .groupBy(*map(expr, group_keys))
        .agg(*aggregates)
    )
