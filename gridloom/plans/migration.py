"""Migrate a JSON document tree to the relational model, for cases whose result files are no longer available."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, size

from gridloom.operators.entities import get_line_entries
from gridloom.operators.joins import skew_safe_join, union_by_name
from gridloom.operators.series import RECORD_SCHEMAS
from gridloom.operators.versions import HOT_ROWS, latest
from gridloom.plans.relational import FACTS, Fact
from gridloom.session import run_concurrently
from gridloom.sinks.tables import replace_tables
from gridloom.sources.case import Case, CaseSource, open_case
from gridloom.sources.documents import read_records, explode_runs
from gridloom.sources.layouts import ENTITY_KINDS, LINE, EntityKind
from gridloom.storage import materialize, output_folder, release


def _join_to_dimension(case: Case, tree_dir: str, kind: EntityKind) -> DataFrame:
    """Join record runs to the dimension on name, returning one row per match or one row with a rejection `reason`."""
    records_df = read_records(case.spark, tree_dir, kind, in_runs=True).withColumn(
        "n_records", size("blocks")
    )
    if kind is LINE:
        line_names_df = latest(
            get_line_entries(case).where("id IS NOT NULL"), ["id"], ["name"]
        )
        records_df = skew_safe_join(
            records_df.drop("name"), line_names_df.select("id", "name"), ["id"], "left"
        )
    records_df = records_df.withColumn("wanted", expr("if(reason IS NULL, name, NULL)"))
    dimension_df = case.dimension(kind).selectExpr(
        "entity_id", "name AS wanted", "true AS is_known"
    )
    unmatched_reason = "CASE WHEN is_known THEN NULL WHEN name IS NULL THEN 'no name' ELSE 'name not in the dimension' END"
    joined_df = skew_safe_join(records_df, dimension_df, ["wanted"], "left")
    return materialize(
        joined_df.withColumn(
            "reason", expr(f"coalesce(reason, {unmatched_reason})")
        ).drop("wanted", "is_known")
    )


def _build_sorted_facts(joined_df: DataFrame, kind: EntityKind) -> DataFrame:
    """Build a sorted fact table from the records that matched the dimension."""
    fact = FACTS[kind]
    source_to_key = {
        source: key
        for key, source in RECORD_SCHEMAS[kind].measures.items()
        if key != "value"
    }
    measure_exprs = (
        f"{source_to_key[source]} AS {alias}" for alias, source in fact.measures.items()
    )
    series_keys = ["scenario", "entity_id"]
    valid_df = joined_df.where("reason IS NULL")
    sort_keys = [*series_keys, "time", "id", "record_no"]
    runs_df = valid_df.select(*series_keys, "id", "record_no", "blocks")
    if (
        valid_df.groupBy(*series_keys)
        .agg(expr("sum(n_records) AS n_rows"))
        .where(f"n_rows > {HOT_ROWS}")
        .count()
    ):
        # Breaking ties by record position lets the sort spread a hot key across several tasks.
        sorted_df = explode_runs(runs_df).orderBy(*sort_keys)
    else:
        partitioned_df = runs_df.repartitionByRange(*series_keys).sortWithinPartitions(
            *series_keys
        )
        sorted_df = explode_runs(partitioned_df).sortWithinPartitions(*sort_keys)
    return sorted_df.selectExpr(
        f"entity_id AS {fact.id_column}", "scenario", "time", *measure_exprs
    )


def _select_main_measure(table: DataFrame, fact: Fact) -> DataFrame:
    """Select a fact table's keys and main measure, using a schema common to all three fact tables."""
    main_measure = next(iter(fact.measures))
    return table.selectExpr(
        f"'{fact.name}' AS fact",
        f"{fact.id_column} AS entity_id",
        "scenario",
        "time",
        f"{main_measure} AS value",
    )


def migrate_document_tree(
    spark: SparkSession,
    source: CaseSource,
    output_dir: str | None = None,
    *,
    tree_dir: str,
) -> DataFrame:
    """Load the documents under `tree_dir` into the three fact tables, using scenario numbers instead of labels.

    `source` only needs the three dimensions and the line catalogue, which maps line IDs to names. Unreadable documents
    and records with no dimension match are written to `quarantine` with a reason. The tree is never modified, and a
    rerun replaces all tables or none. Returns the row count, non-null value count, maximum value and earliest peak
    time for each stored entity and scenario.
    """
    case = open_case(spark, source)
    folder = output_folder(spark, output_dir)
    joined_by_kind = dict(
        zip(
            ENTITY_KINDS,
            run_concurrently(
                spark,
                lambda kind: _join_to_dimension(case, str(tree_dir), kind),
                ENTITY_KINDS,
            ),
        )
    )
    rejected_df = union_by_name(
        explode_runs(runs_df.where("reason IS NOT NULL"))
        for runs_df in joined_by_kind.values()
    )
    quarantine_df = rejected_df.select(
        "path", "record_no", "id", "time", "name", "reason"
    )
    fact_tables = dict(
        run_concurrently(
            spark,
            lambda kind: (
                FACTS[kind].name,
                _build_sorted_facts(joined_by_kind[kind], kind),
            ),
            ENTITY_KINDS,
        )
    )
    stored_tables = replace_tables(
        spark, {**fact_tables, "quarantine": quarantine_df}, folder
    )
    for df in joined_by_kind.values():
        release(df)
    return (
        union_by_name(
            _select_main_measure(stored_tables[fact.name], fact)
            for fact in FACTS.values()
        )
        .groupBy("fact", "entity_id", "scenario")
        .agg(
            expr("count(*) AS n_rows"),
            expr("count(value) AS n_values"),
            expr("max(value) AS max_value"),
            expr(
                "min_by(time, struct(-value, time IS NULL, time)) FILTER (WHERE value IS NOT NULL) AS peak_time"
            ),
        )
    )
