"""Jobs that add missing dimension members and aggregate results by dimension attributes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from gridloom.errors import OutputExistsError
from gridloom.operators.joins import skew_safe_join, union_by_name
from gridloom.operators.ordering import with_row_number
from gridloom.plans.relational import VIEWS
from gridloom.session import run_concurrently
from gridloom.sinks.tables import replace_table
from gridloom.sources.case import Case, CaseSource, open_case, open_raw_case
from gridloom.sources.layouts import ENTITY_KINDS, LINE, PLANT, EntityKind
from gridloom.storage import exists, materialize, output_folder

# Each result row's contribution to a total: charging plants count as zero, and line flows use the absolute value.
_AMOUNTS = {PLANT: "greatest(cenpgen, 0D)", LINE: "coalesce(abs(linflup), 0D)"}


def _extend_dimension(case: Case, kind: EntityKind, folder: str) -> DataFrame:
    layout = kind.dimension
    existing_df = case.table(kind.dimension)
    id_column, name_column = (field.name for field in layout.fields[:2])
    grouped_by_name = case.tallies(kind).where("name IS NOT NULL").groupBy("name")
    usage_df = materialize(
        grouped_by_name.agg(
            expr("min(row_no) AS first_row_no"), expr("sum(n_rows) AS result_rows")
        )
    )
    missing_df = usage_df.join(
        case.dimension(kind).select("name").distinct(), "name", "left_anti"
    )

    sequence_columns = [id_column] if layout.by_header else [id_column, "row_no"]
    max_values = existing_df.selectExpr(
        *(f"greatest(max({column}), 0) AS {column}" for column in sequence_columns)
    ).first()
    new_members_df = with_row_number(missing_df, [], "first_row_no", "place").select(
        col("name").alias(name_column),
        *(
            (col("place") + max_values[column]).alias(column)
            for column in sequence_columns
        ),
    )
    stored_df = replace_table(
        union_by_name([existing_df, new_members_df]), folder, f"{layout.table}.parquet"
    )

    dimension_df = Case(case.spark, lambda _: stored_df).dimension(kind)
    return skew_safe_join(dimension_df, usage_df, ["name"], "left").selectExpr(
        "entity_id AS id",
        "name",
        f"(entity_id > {max_values[id_column]}) IS TRUE AS is_new",
        "coalesce(result_rows, 0) AS result_rows",
    )


def extend_dimensions(
    spark: SparkSession, source: CaseSource, output_dir: str | None = None
) -> DataFrame:
    """Write the three dimensions with a new id for each unmatched result name, so that joins drop no named rows.

    New ids continue from the dimension's maximum id in order of first appearance, so reruns are deterministic.
    Existing rows are unchanged, and new rows have only an id and a name. The tables are drop-in replacements for
    the case's dimensions, but never overwrite them. Returns every stored row with its result row count.
    """
    case = open_case(spark, source)
    folder = output_folder(spark, output_dir)
    if any(
        exists(spark, f"{folder}/{kind.results.table}.parquet") for kind in ENTITY_KINDS
    ):
        raise OutputExistsError(
            f"{folder} is a case; store the extended dimensions in a folder of their own"
        )
    return case.per_kind(lambda kind: _extend_dimension(case, kind, folder))


def _aggregate_by_attribute(case: Case, kind: EntityKind) -> DataFrame:
    case.labelled(kind.dimension, further=True).createOrReplaceTempView(
        VIEWS[kind.dimension]
    )
    # Pre-aggregate both sides and multiply the counts to avoid join fan-out from duplicates.
    readings = case.results(kind).groupBy("name", "hydro", "time")
    readings = readings.agg(
        expr("count(*) AS n_readings"), expr(f"sum({_AMOUNTS[kind]}) AS amount")
    )
    attributes_df = case.attributes(kind)
    attribute_counts_df = attributes_df.groupBy(*attributes_df.columns).agg(
        expr("count(*) AS n_entries")
    )
    return (
        skew_safe_join(readings, attribute_counts_df, ["name"])
        .groupBy(
            lit(kind.name).alias("kind"),
            "column_no",
            "attribute",
            "label",
            "hydro",
            "time",
        )
        .agg(
            expr("sum(n_readings * n_entries) AS n_rows"),
            expr("count(DISTINCT entity_id) AS n_entities"),
            expr("sum(amount * n_entries) AS total"),
        )
    )


def results_by_dimension_attribute(
    spark: SparkSession, source: CaseSource
) -> DataFrame:
    """Sum plant output and line flow by scenario, block and each extra dimension attribute, such as owner.

    Results are joined to the dimensions as in the fact tables: unmatched names are dropped and duplicates fan out.
    Labels are compared without normalization, and null labels form their own group. Also registers the two
    dimensions as the temporary views `centrales` and `lineas`.
    """
    case = open_raw_case(spark, source)
    return union_by_name(
        run_concurrently(
            spark, lambda kind: _aggregate_by_attribute(case, kind), _AMOUNTS
        )
    )
