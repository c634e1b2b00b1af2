"""Jobs that list a case's entities and catalogue entries, and extract subsets of its results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct

from gridloom.functions.text import normalize_decimal_separator, remove_spaces
from gridloom.operators.entities import (
    PUBLISHED_PLANT_TYPE,
    get_connected_plants,
    build_entity_index,
    get_labelled_lines,
    get_line_entries,
)
from gridloom.operators.joins import skew_safe_join, union_by_name
from gridloom.operators.ordering import with_row_number
from gridloom.sources.case import Case, CaseSource, open_case
from gridloom.sources.layouts import (
    BUS,
    BUS_RESULTS,
    ENTITY_KINDS,
    LINE,
    PLANT,
    PLANT_INFO,
    EntityKind,
)


def entity_indexes(spark: SparkSession, source: CaseSource) -> DataFrame:
    """List the distinct buses, plants and lines, each kind numbered from 0 in order of appearance.

    An id that appears with multiple names or buses has one row per variant, and `n_variants` greater than 1.
    """
    case = open_case(spark, source)
    variants_df = case.per_kind(lambda kind: build_entity_index(case, kind))
    numbered_df = with_row_number(variants_df, ["kind"], "first_row_no", "number")
    numbered_df = numbered_df.withColumn("entity", struct("kind", "id"))
    variant_counts_df = numbered_df.groupBy("entity").agg(
        expr("count(*) AS n_variants")
    )
    return skew_safe_join(numbered_df, variant_counts_df, ["entity"]).selectExpr(
        "kind",
        "number - 1 AS position",
        "id",
        "name",
        f"if(kind = '{PLANT.name}', '{PUBLISHED_PLANT_TYPE}', NULL) AS tipo",
        "bus_id",
        "bus_a",
        "bus_b",
        "n_variants",
    )


def connected_generators(spark: SparkSession, source: CaseSource) -> DataFrame:
    """Return the grid-connected plants, for which series are built, with the bus and name used in their records."""
    return get_connected_plants(open_case(spark, source))


def line_endpoint_names(spark: SparkSession, source: CaseSource) -> DataFrame:
    """Return each exported line's `A->B` label, with endpoints resolved both by bus id and by position.

    Series tables use the bus id and documents use the position, so a line whose two labels differ is
    mislabelled in the documents.
    """
    case = open_case(spark, source)
    positional_labels_df = get_labelled_lines(case, by_position=True).selectExpr(
        "id", "name AS name_by_position"
    )
    return (
        get_labelled_lines(case)
        .join(positional_labels_df, "id")
        .select("id", "bus_a", "bus_b", "name", "name_by_position")
    )


def line_catalog(spark: SparkSession, source: CaseSource) -> DataFrame:
    """Join lines in the results to the catalogue by name, returning each match's id, endpoints, limits and parameters."""
    case = open_case(spark, source)
    matched_df = skew_safe_join(
        build_entity_index(case, LINE).select("name"),
        get_line_entries(case).drop("row_no"),
        ["name"],
    )
    return matched_df.withColumnRenamed("name", "linname")


def case_counts(spark: SparkSession, source: CaseSource) -> DataFrame:
    """Summarize a case in one row: scenario count, horizon, and counts of distinct bus, plant and line variants."""
    case = open_case(spark, source)
    variants_df = case.per_kind(
        lambda kind: case.results(kind)
        .groupBy("id", "name", *kind.links)
        .agg(expr("max(time) AS last_block"))
    )
    scenarios_df = case.results(BUS).select("hydro").distinct()
    return union_by_name([variants_df, scenarios_df]).selectExpr(
        "count(hydro) AS nscenarios",
        "max(last_block) FILTER (WHERE kind = 'line') AS horizon",
        "max(last_block) FILTER (WHERE kind = 'bus') AS bus_horizon",
        "count_if(kind = 'bus') AS nbus",
        "count_if(kind = 'plant') AS ngen",
        "count_if(kind = 'line') AS nlin",
    )


def normalize_decimal_text(spark: SparkSession, source: CaseSource) -> DataFrame:
    """Return the plant catalogue with decimal commas replaced by points.

    Numeric columns remain strings to preserve precision and malformed values.
    """
    decimal_columns = PLANT_INFO.decimal_comma
    return (
        open_case(spark, source)
        .table(PLANT_INFO)
        .withColumns(
            {"cenname": remove_spaces("cenname")}
            | {name: normalize_decimal_separator(name) for name in decimal_columns}
        )
        .select("row_no", "id", "cenname", *decimal_columns)
    )


def _extract_results(case: Case, conditions: dict[EntityKind, Column]) -> DataFrame:
    def filter_results(kind: EntityKind) -> DataFrame:
        filtered_df = case.results(kind).where(conditions[kind])
        return filtered_df.selectExpr(
            "row_no", "hydro", "id", "time", "name", f"{kind.value} AS value"
        )

    return case.per_kind(filter_results)


def extract_scenario(
    spark: SparkSession, source: CaseSource, scenario: str = "Sim 2"
) -> DataFrame:
    """Extract one scenario's bus, plant and line results from a case. Spaces in the label are ignored.

    For a case written by `import_case`, only the row groups containing the scenario are read.
    """
    scenario_filter = col("hydro") == scenario.replace(" ", "")
    return _extract_results(
        open_case(spark, source), dict.fromkeys(ENTITY_KINDS, scenario_filter)
    ).drop("hydro")


def extract_bus(
    spark: SparkSession, source: CaseSource, bus: int | None = None
) -> DataFrame:
    """Extract the results for one bus, its plants and its lines. Defaults to the bus with the lowest positive id.

    For a case written by `import_case`, only the row groups referencing the bus are read.
    """
    case = open_case(spark, source)
    if bus is None:
        bus = case.table(BUS_RESULTS).where("id > 0").selectExpr("min(id)").first()[0]
    bus_id = lit(bus).cast("bigint")
    conditions = {
        BUS: col("id") == bus_id,
        PLANT: col("bus_id") == bus_id,
        LINE: (col("bus_a") == bus_id) | (col("bus_b") == bus_id),
    }
    return _extract_results(case, conditions)
