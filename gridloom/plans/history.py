"""Track changes to bus, plant and line parameters across successive cases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, posexplode, when

from gridloom.operators.joins import skew_safe_join, union_by_name
from gridloom.operators.ordering import with_previous, with_running_sum
from gridloom.operators.versions import latest
from gridloom.session import run_concurrently
from gridloom.sinks.tables import replace_table
from gridloom.sources.layouts import (
    BUS,
    BUS_LOCATIONS,
    LINE,
    LINE_INFO,
    PLANT,
    PLANT_INFO,
    EntityKind,
)
from gridloom.sources.lines import LineSource
from gridloom.sources.loaders import load_files
from gridloom.storage import output_folder, release

CATALOGUES = {BUS: BUS_LOCATIONS, PLANT: PLANT_INFO, LINE: LINE_INFO}
_ENTITY = ["kind", "name"]
_COLUMNS = "kind name attribute version value previous_value first_case_id last_case_id n_cases is_current".split()


def _get_entity_snapshots(rows: DataFrame, kind: EntityKind) -> DataFrame:
    """Return the latest row per case and named entity as a `values` array, with the case's sort key in `place`."""
    measures = CATALOGUES[kind].measures
    named_rows = rows.withColumnRenamed(kind.name_column, "name").where(
        "name IS NOT NULL"
    )
    return latest(named_rows, ["name", "case_id"], measures, "line_no").selectExpr(
        f"'{kind.name}' AS kind",
        "name",
        "struct(try_cast(case_id AS BIGINT) AS number, case_id) AS place",
        f"array({', '.join(measures)}) AS values",
    )


def track_catalogue_changes(
    spark: SparkSession, source: LineSource, output_dir: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 `history` table of catalogue parameters across cases, to show which inputs a study changed.

    Entities are matched by kind and name, since ids are not stable across cases. Cases are sorted by ascending id,
    numerically where folder names are numeric. A `version` spans an entity's consecutive cases with the same value,
    null included; a case that lacks the entity does not end it. A rerun overwrites the table, and invalid files and
    lines go to `quarantine`. An entity present in every case is processed in slices, never in a single task.
    """
    loaded = load_files(spark, source, list(CATALOGUES.values()))
    folder = output_folder(spark, output_dir)
    quarantine_dir = f"{folder}/quarantine"
    run_concurrently(
        spark,
        lambda layout: replace_table(
            loaded[layout].refused, quarantine_dir, layout.table
        ),
        loaded,
    )

    snapshots = union_by_name(
        _get_entity_snapshots(loaded[layout].rows, kind)
        for kind, layout in CATALOGUES.items()
    )
    lagged = with_previous(snapshots, _ENTITY, "place", ["values"], "before")
    attributes = coalesce(
        *(
            when(col("kind") == kind.name, lit(list(layout.measures)))
            for kind, layout in CATALOGUES.items()
        )
    )
    unpivoted = lagged.select(
        "*", posexplode(attributes).alias("at", "attribute")
    ).selectExpr(
        *(
            *_ENTITY,
            "attribute",
            "place",
            "values[at] AS value",
            "before.values[at] AS previous_value",
        ),
        "before IS NULL OR NOT values[at] <=> before.values[at] AS is_new",
    )
    versioned = with_running_sum(
        unpivoted, [*_ENTITY, "attribute"], "place", "int(is_new)", "version"
    )
    version_ranges = versioned.groupBy(
        *_ENTITY, "attribute", expr("int(version) AS version")
    ).agg(
        expr("max(value) FILTER (WHERE is_new) AS value"),
        expr("max(previous_value) FILTER (WHERE is_new) AS previous_value"),
        expr("min(place).case_id AS first_case_id"),
        expr("max(place).case_id AS last_case_id"),
        expr("count(*) AS n_cases"),
    )
    latest_cases = lagged.groupBy(*_ENTITY).agg(expr("max(place).case_id AS newest"))
    history = skew_safe_join(version_ranges, latest_cases, _ENTITY).withColumn(
        "is_current", expr("last_case_id = newest")
    )
    stored_history = replace_table(history.select(*_COLUMNS), folder, "history")
    release(history)
    return stored_history
