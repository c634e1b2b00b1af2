"""Price comparisons across any number of hydrological scenarios in a case."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from gridloom.functions.arrays import sequence_from_one
from gridloom.operators.axes import Scenarios, number_scenarios
from gridloom.operators.joins import skew_safe_join, union_by_name
from gridloom.operators.moments import compute_pairwise_statistics
from gridloom.operators.versions import HAS_RESULT_KEY, latest
from gridloom.sinks.tables import replace_table
from gridloom.sources.case import Case, CaseSource, open_case
from gridloom.sources.layouts import BUS
from gridloom.storage import materialize, materialize_measuring, output_folder

# Distances and costs within this relative tolerance are treated as ties.
_TIE = 1 + 1e-9


def _current_prices(case: Case) -> tuple[DataFrame, Scenarios]:
    """Return the latest `cmgbar` per `id`, `time` and `scenario` number, along with the scenario mapping."""
    scenarios = number_scenarios(case)
    results = scenarios.number(case.results(BUS).where(HAS_RESULT_KEY))
    return latest(results, ["id", "time", "scenario"], ["cmgbar"]), scenarios


def _pivot_prices_to_array(prices: DataFrame, n_scenarios: int) -> DataFrame:
    """Build a `prices` array per bus and time block, ordered by scenario, with nulls for missing scenarios."""
    padding = "transform(array_except(numbers, found.scenario), n -> struct(n AS scenario, double(NULL) AS cmgbar))"
    return (
        prices.groupBy("id", "time")
        .agg(expr("collect_list(struct(scenario, cmgbar)) AS found"))
        .withColumn("numbers", sequence_from_one(str(n_scenarios)))
        .selectExpr(
            "id", "time", f"sort_array(concat(found, {padding})).cmgbar AS prices"
        )
    )


def scenario_price_pivot(
    spark: SparkSession, source: CaseSource, output_dir: str | None = None
) -> DataFrame:
    """Write a table with one price column per scenario; return each row's price array and highest-priced scenario."""
    prices, scenarios = _current_prices(open_case(spark, source))
    price_cols = [f"price_{n + 1}" for n in range(scenarios.count)]
    wide_df = _pivot_prices_to_array(prices, scenarios.count).selectExpr(
        "id",
        "time",
        *(f"prices[{n}] AS {column}" for n, column in enumerate(price_cols)),
    )
    stored_df = replace_table(
        wide_df, output_folder(spark, output_dir), "scenario_prices"
    )
    array_df = stored_df.selectExpr(
        "id", "time", f"CAST(array({', '.join(price_cols)}) AS ARRAY<DOUBLE>) AS prices"
    )
    return array_df.selectExpr(
        "*", "int(array_position(prices, array_max(prices))) AS dearest_scenario"
    )


def _compare_scenario_pairs(price_arrays: DataFrame, scenarios: Scenarios) -> DataFrame:
    """Run `compute_pairwise_statistics` on the price arrays and map `a` and `b` to scenario labels."""
    pairs = compute_pairwise_statistics(price_arrays, "prices", scenarios.count)
    for side in "ab":
        labelled = scenarios.label(pairs.withColumnRenamed(side, "scenario"))
        pairs = labelled.drop("scenario").withColumnRenamed("hydro", side)
    return pairs


def scenario_distances(spark: SparkSession, source: CaseSource) -> DataFrame:
    """Compute price distance and correlation for each scenario pair over their shared buses and time blocks."""
    prices, scenarios = _current_prices(open_case(spark, source))
    return _compare_scenario_pairs(
        _pivot_prices_to_array(prices, scenarios.count), scenarios
    ).selectExpr(
        "least(a, b) AS hydro_a", "greatest(a, b) AS hydro_b", "* EXCEPT (a, b)"
    )


def representative_scenarios(
    spark: SparkSession, source: CaseSource, count: int = 3
) -> DataFrame:
    """Select up to `count` representative scenarios, each weighted by the fraction of scenarios assigned to it.

    Distance is the root mean squared price difference over the buses and time blocks priced in all scenarios.
    Representatives are selected greedily to minimize the total distance, with ties broken by label sort order.
    """
    prices, scenarios = _current_prices(open_case(spark, source))
    prices = materialize(prices.where("cmgbar IS NOT NULL"))
    candidates, n_candidates = materialize_measuring(
        scenarios.label(prices.select("scenario").distinct()), "count(*)"
    )
    complete_df = _pivot_prices_to_array(prices, scenarios.count).where(
        f"size(array_compact(prices)) = {n_candidates}"
    )
    symmetrize_expr = "stack(2, a, b, b, a) AS (hydro, candidate)"
    pairs = materialize(
        _compare_scenario_pairs(complete_df, scenarios).selectExpr(
            symmetrize_expr, "rms_difference AS distance"
        )
    )

    def get_distances_to(labels: list[str]) -> DataFrame:
        """Return each scenario's distance to `labels`, using 0 for missing pairs (self-pairs or no shared points)."""
        pair_keys = candidates.select(
            "hydro", explode(lit(labels).cast("array<string>")).alias("candidate")
        )
        return pair_keys.join(
            pairs.where(col("candidate").isin(labels)), ["hydro", "candidate"], "left"
        ).fillna(0.0)

    selected = []
    for _ in range(min(count, n_candidates)):
        min_distances = (
            get_distances_to(selected)
            .groupBy("hydro")
            .agg(expr("min(distance) AS nearest"))
        )
        terms = pairs.join(min_distances, "hydro", "left").selectExpr(
            "candidate", "least(distance, nearest) AS cost"
        )
        terms = union_by_name(
            [terms, candidates.selectExpr("hydro AS candidate", "0D AS cost")]
        )
        costs = (
            terms.where(~col("candidate").isin(selected))
            .groupBy("candidate")
            .agg(expr("sum(cost) AS cost"))
        )
        costs, min_cost = materialize_measuring(costs, "min(cost)")
        selected.append(
            costs.where(col("cost") <= min_cost * _TIE)
            .agg(F.min("candidate"))
            .first()[0]
        )

    assignments = (
        get_distances_to(selected)
        .withColumn("nearest", expr("min(distance) OVER (PARTITION BY hydro)"))
        .where(col("distance") <= col("nearest") * _TIE)
        .groupBy("hydro")
        .agg(
            expr(
                "min(struct(candidate <> hydro, candidate AS representative, distance)) AS best"
            )
        )
        .select("hydro", "best.representative", "best.distance")
    )
    weights = assignments.groupBy("representative").agg(
        expr(f"count(*) / {max(n_candidates, 1)} AS weight")
    )
    return skew_safe_join(assignments, weights, ["representative"]).select(
        *assignments.columns, "weight"
    )
