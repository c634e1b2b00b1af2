"""Export a case as a tree of JSON documents: one per scenario and bus, connected plant or line.

    Scenarios/hydrologies.json                 [1, ..., S]
    Scenarios/<n>/Bus/bus_<id>.json            an array with one record per block
    Scenarios/<n>/Centrals/central_<id>.json
    Scenarios/<n>/Lines/line_<id>.json

By default block n of a document is the n-th row of its series. Series with gaps are padded with nulls
and listed under `reports/`; with `strict`, they fail the job before any document is published.

An export is committed as a whole. Existing documents are replaced only after all new ones are written, and the
manifest is published last, so a failed export leaves the previous tree intact and can be retried. After the commit,
stale documents from previous exports are archived to `superseded/`.
"""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from gridloom.errors import IncompleteSeriesError
from gridloom.functions.arrays import sequence_from_one
from gridloom.operators.axes import Axes, compute_axes, number_scenarios
from gridloom.operators.joins import union_by_name
from gridloom.operators.series import (
    Alignment,
    build_series,
    document_path,
    get_series_entities,
    explode_series,
    with_document,
)
from gridloom.session import run_concurrently
from gridloom.sinks.commit import PreparedFiles
from gridloom.sinks.files import archive_stale_files, write_files
from gridloom.sinks.tables import replace_table
from gridloom.sources.case import Case, CaseSource, open_case
from gridloom.sources.layouts import BUS, ENTITY_KINDS, LINE, PLANT, EntityKind
from gridloom.storage import exists, output_folder

MANIFEST_PATH = "Scenarios/hydrologies.json"
TOPOLOGY_FOLDERS = ("Topology/Electric", "Topology/Hydric")
SUMMARY_COLUMNS = ("path", "n_records", "n_values", "max_value")

_log = logging.getLogger(__name__)


def build_manifests(scenario_counts: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Build a manifest file for each row of `scenario_counts`, which must have an `n_scenarios` column."""
    return scenario_counts.withColumn(
        "numbers", sequence_from_one("int(n_scenarios)")
    ).selectExpr(
        *scope,
        f"'{MANIFEST_PATH}' AS path",
        "concat('[', array_join(CAST(numbers AS ARRAY<STRING>), ', '), ']') AS text",
        "bigint(n_scenarios) AS n_records",
    )


def manifest(spark: SparkSession, n_scenarios: int) -> DataFrame:
    """Build the manifest file for a single case."""
    return build_manifests(spark.sql(f"SELECT {n_scenarios} AS n_scenarios"))


def build_folder_tree(
    scenario_counts: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """List the folders that readers expect even when empty, based on each input row's `n_scenarios`."""
    scenario_paths = ", ".join(
        f"concat('Scenarios/', n, '/{kind.folder}/')" for kind in ENTITY_KINDS
    )
    topology_paths = ", ".join(f"'{name}/'" for name in TOPOLOGY_FOLDERS)
    paths_sql = f"concat(array({topology_paths}), flatten(transform(numbers, n -> array({scenario_paths}))))"
    numbered = scenario_counts.withColumn(
        "numbers", sequence_from_one("int(n_scenarios)")
    )
    return numbered.selectExpr(*scope, f"explode({paths_sql}) AS path", "'' AS text")


def frame_of_tree(spark: SparkSession, n_scenarios: int) -> DataFrame:
    """Return the manifest and the `build_folder_tree` entries for a single case."""
    return union_by_name(
        [
            manifest(spark, n_scenarios),
            build_folder_tree(spark.sql(f"SELECT {n_scenarios} AS n_scenarios")),
        ]
    )


def prepare_tree(
    files: DataFrame, folder: str, may_abort: bool = False, compress: bool = False
) -> PreparedFiles:
    """Write a tree's files, staging the manifest until commit. Stage all files if `may_abort` or a tree exists."""
    tree_exists = exists(files.sparkSession, f"{folder}/Scenarios")
    is_manifest = col("path") == MANIFEST_PATH
    return PreparedFiles(
        files, folder, is_manifest, hold_all=may_abort or tree_exists, compress=compress
    )


def commit_tree(
    prepared: PreparedFiles, folder: str, kinds: Sequence[EntityKind]
) -> None:
    """Commit the prepared files, then archive stale scenarios, entities and part files of the given kinds."""
    prepared.commit()
    is_exported_kind = expr("split_part(path, '/', 3)").isin(
        [kind.folder for kind in kinds]
    )
    archive_stale_files(prepared.receipts, folder, is_exported_kind, depths=(2, 4, 5))


def build_case_documents(
    case: Case, axes: Axes, alignment: Alignment = Alignment.POSITION
) -> DataFrame:
    """Build one row per series document, with its `text`, `n_gaps` and the `SUMMARY_COLUMNS`."""

    def build_documents(kind: EntityKind) -> DataFrame:
        return with_document(
            build_series(case, axes, kind, alignment), kind
        ).selectExpr(
            *case.scope,
            "path",
            "text",
            "n_gaps",
            "bigint(size(blocks)) AS n_records",
            f"bigint(size(array_compact(blocks.{kind.value}))) AS n_values",
            f"array_max(blocks.{kind.value}) AS max_value",
        )

    return case.per_kind(build_documents).drop("kind")


def _write_documents(
    documents: DataFrame,
    kinds: Sequence[EntityKind],
    folder: str,
    report: str,
    strict: bool,
) -> DataFrame:
    prepared = prepare_tree(documents, folder, may_abort=strict)
    commit = partial(commit_tree, prepared, folder, kinds)
    check_gaps = partial(_report_gaps, prepared, folder, report)
    message = f"some series do not cover the horizon; see {folder}/reports/{report}"
    if strict and check_gaps():
        prepared.abort()
        raise IncompleteSeriesError(message)
    if any(
        run_concurrently(
            documents.sparkSession,
            lambda step: step(),
            [commit] if strict else [commit, check_gaps],
        )
    ):
        _log.warning(message)
    return prepared.receipts


def _report_gaps(prepared: PreparedFiles, folder: str, report: str) -> bool:
    incomplete_series = prepared.receipts.where("n_gaps > 0").select("path", "n_gaps")
    return not replace_table(incomplete_series, f"{folder}/reports", report).isEmpty()


def _export_kind(
    case: Case,
    kind: EntityKind,
    output_dir: str | None,
    strict: bool,
    alignment: Alignment,
) -> DataFrame:
    documents = with_document(
        build_series(case, compute_axes(case), kind, alignment), kind
    )
    folder = output_folder(case.spark, output_dir)
    written_files = _write_documents(
        documents, [kind], folder, f"short_{kind.name}_series", strict
    )
    return explode_series(written_files, kind, "path").selectExpr(
        "path", "* EXCEPT (path)"
    )


def export_bus_json(
    spark: SparkSession,
    source: CaseSource,
    output_dir: str | None = None,
    strict: bool = False,
    alignment: Alignment = Alignment.POSITION,
) -> DataFrame:
    """Write a marginal cost and demand document per scenario and bus, and return the records."""
    return _export_kind(open_case(spark, source), BUS, output_dir, strict, alignment)


def export_plant_json(
    spark: SparkSession,
    source: CaseSource,
    output_dir: str | None = None,
    strict: bool = False,
    alignment: Alignment = Alignment.POSITION,
) -> DataFrame:
    """Write a generation document per scenario and connected plant (zero-filled if absent), and return the records."""
    return _export_kind(open_case(spark, source), PLANT, output_dir, strict, alignment)


def export_line_json(
    spark: SparkSession,
    source: CaseSource,
    output_dir: str | None = None,
    strict: bool = False,
    alignment: Alignment = Alignment.POSITION,
) -> DataFrame:
    """Write a flow and capacity document per scenario and catalogued line, and return the records."""
    return _export_kind(open_case(spark, source), LINE, output_dir, strict, alignment)


def export_case(
    spark: SparkSession,
    source: CaseSource,
    output_dir: str | None = None,
    strict: bool = False,
    alignment: Alignment = Alignment.POSITION,
) -> DataFrame:
    """Write a case's full document tree in one pass.

    Returns one row per file written, with its record count, non-null value count and maximum value.
    """
    case = open_case(spark, source)
    folder = output_folder(spark, output_dir)
    case.take_census()
    axes = compute_axes(case)
    files = union_by_name(
        [
            build_case_documents(case, axes, alignment),
            frame_of_tree(spark, axes.scenarios.count),
        ]
    )
    written_files = _write_documents(
        files, ENTITY_KINDS, folder, "short_series", strict
    )
    return written_files.where("n_records IS NOT NULL").select(*SUMMARY_COLUMNS)


def write_scenario_manifest(
    spark: SparkSession, source: CaseSource, output_dir: str | None = None
) -> DataFrame:
    """Write the scenario manifest, and return the mapping of scenario numbers to labels."""
    scenarios = number_scenarios(open_case(spark, source))
    write_files(manifest(spark, scenarios.count), output_folder(spark, output_dir))
    return scenarios.table


def case_layout(spark: SparkSession, source: CaseSource) -> DataFrame:
    """List the scenario label, entity and path of each series in a case's document tree.

    Nothing is written, so this also serves as a dry run of `export_case`.
    """
    case = open_case(spark, source)
    axes = compute_axes(case)

    def list_documents(kind: EntityKind) -> DataFrame:
        return axes.spread(
            get_series_entities(case, kind, Alignment.POSITION)
        ).withColumn("path", document_path(kind))

    return axes.scenarios.label(case.per_kind(list_documents)).select(
        "scenario", "hydro", "kind", "id", "name", "path"
    )
