"""Scenario and time axes shared by all series in a case."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode, expr, lit

from gridloom.functions.arrays import sequence_from_one
from gridloom.operators.joins import skew_safe_join
from gridloom.operators.ordering import with_row_number
from gridloom.session import run_concurrently
from gridloom.sources.case import Case
from gridloom.sources.layouts import BUS, LINE
from gridloom.storage import materialize_measuring

# Up to this many scenarios are numbered on the driver and broadcast; larger sets are numbered and joined in Spark.
SMALL_SCENARIO_LIMIT = 10_000

# Approximate maximum number of grid cells generated per task.
CELLS_PER_TASK = 1_000_000


def _get_scenario_labels(case: Case) -> DataFrame:
    labelled = case.tallies(BUS).where("hydro IS NOT NULL")
    return labelled.groupBy(*case.scope, "hydro").agg(
        expr("min(row_no) AS first_row_no")
    )


@dataclass(frozen=True)
class Scenarios:
    """Scenario lookup `table` (`scenario`, `hydro`, `first_row_no`) and scenario `count` for a single case."""

    table: DataFrame
    count: int

    def number(self, df: DataFrame) -> DataFrame:
        """Add the `scenario` number for each row's `hydro`, dropping rows whose label is not in the bus results."""
        return df.join(self._lookup(), "hydro")

    def label(self, df: DataFrame) -> DataFrame:
        """Add the `hydro` label for each row's `scenario`."""
        return df.join(self._lookup(), "scenario")

    def _lookup(self) -> DataFrame:
        lookup = self.table.select("scenario", "hydro")
        return broadcast(lookup) if self.count <= SMALL_SCENARIO_LIMIT else lookup


def number_scenarios(case: Case, few: int = SMALL_SCENARIO_LIMIT) -> Scenarios:
    """Number a single case's scenarios from 1, in order of first appearance in its bus results."""
    labels = _get_scenario_labels(case)
    label_rows = labels.limit(few + 1).collect()
    if len(label_rows) > few:
        numbered = with_row_number(labels, [], "first_row_no", "n").selectExpr(
            "int(n) AS scenario", *labels.columns
        )
        return Scenarios(*materialize_measuring(numbered, "count(*)"))
    label_rows.sort(key=lambda row: row.first_row_no)
    columns = {
        "scenario": pa.array(range(1, len(label_rows) + 1), pa.int32()),
        "hydro": pa.array([row.hydro for row in label_rows], pa.string()),
        "first_row_no": pa.array([row.first_row_no for row in label_rows], pa.int64()),
    }
    return Scenarios(case.spark.createDataFrame(pa.table(columns)), len(label_rows))


def get_last_block(case: Case) -> int | None:
    """Return the highest block number in a single case's line results, or None if there are no blocks."""
    return case.tallies(LINE).selectExpr("max(time)").first()[0]


def time_horizon(case: Case) -> int:
    """Return the number of blocks in a single case: `get_last_block`, or 0 if there is no positive block."""
    return max(get_last_block(case) or 0, 0)


@dataclass(frozen=True)
class CaseAxes:
    """Axes of a single case, whose lengths are literals in the query plan."""

    scenarios: Scenarios
    longest_horizon: int

    def locate(self, results: DataFrame) -> DataFrame:
        """Add `scenario` and `horizon` to result rows, dropping rows whose scenario is not in the bus results."""
        return self.scenarios.number(results).withColumn(
            "horizon", lit(self.longest_horizon)
        )

    def spread(self, entities: DataFrame) -> DataFrame:
        """Expand each entity to one row per `scenario`, and add `horizon`."""
        exploded = entities.withColumn(
            "scenario", explode(sequence_from_one(str(self.scenarios.count)))
        )
        return exploded.withColumn("horizon", lit(self.longest_horizon))

    def grid(self, entities: DataFrame) -> DataFrame:
        """Expand each entity to one row per `scenario` and `time`.

        Spark sizes tasks by input bytes and would explode the small id table in a single task, so the series are
        repartitioned based on the number of output cells.
        """
        entities, n_entities = materialize_measuring(entities, "count(*)")
        n_cells = n_entities * self.scenarios.count * self.longest_horizon
        n_tasks = max(
            -(-n_cells // CELLS_PER_TASK),
            entities.sparkSession.sparkContext.defaultParallelism,
        )
        series = self.spread(entities).repartition(n_tasks, "id", "scenario")
        return series.withColumn("time", explode(sequence_from_one("horizon")))


@dataclass(frozen=True)
class ScopedAxes:
    """Axes of multiple cases, each with its own scenarios and horizon."""

    scenarios: DataFrame
    scope: tuple[str, ...]
    longest_horizon: int

    def locate(self, results: DataFrame) -> DataFrame:
        """Add `scenario` and `horizon` to result rows, dropping scenarios that are not in their case's bus results."""
        return skew_safe_join(results, self.scenarios, [*self.scope, "hydro"])

    def spread(self, entities: DataFrame) -> DataFrame:
        """Expand each entity to one row per `scenario` of its case, and add `horizon`."""
        return skew_safe_join(entities, self.scenarios.drop("hydro"), self.scope)


Axes = CaseAxes | ScopedAxes


def compute_axes(case: Case) -> Axes:
    """Compute the scenario and time axes, per case if `case` contains multiple cases."""
    if not case.scope:
        return CaseAxes(
            *run_concurrently(
                case.spark, lambda func: func(case), [number_scenarios, time_horizon]
            )
        )
    horizons = (
        case.tallies(LINE).groupBy(*case.scope).agg(expr("max(time) AS last_block"))
    )
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(case.scope)} ORDER BY first_row_no)"
    scenarios = (
        _get_scenario_labels(case)
        .join(horizons, list(case.scope), "left")
        .selectExpr(
            *case.scope,
            "hydro",
            f"{row_number_expr} AS scenario",
            "greatest(last_block, 0) AS horizon",
        )
    )
    scenarios, longest_horizon = materialize_measuring(
        scenarios, "coalesce(max(horizon), 0)"
    )
    return ScopedAxes(scenarios, case.scope, longest_horizon)
