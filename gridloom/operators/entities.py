"""The buses, plants and lines of a case, derived from its results and catalogues."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridloom.operators.joins import skew_safe_join
from gridloom.operators.ordering import with_row_number
from gridloom.operators.versions import earliest, latest
from gridloom.sources.case import Case
from gridloom.sources.layouts import (
    BUS,
    BUS_LOCATIONS,
    BUS_RESULTS,
    LINE,
    LINE_INFO,
    PLANT,
    EntityKind,
)

# A plant is connected to the grid unless its bus id is 0 or null.
IS_CONNECTED = "bus_id <> 0"

# Indexes and exports use this type for every plant, regardless of its technology.
PUBLISHED_PLANT_TYPE = "otros"


def build_entity_index(case: Case, kind: EntityKind) -> DataFrame:
    """Return each distinct (id, name, bus links) in the results for `kind`, with its `first_row_no` and `n_rows`."""
    return (
        case.tallies(kind)
        .groupBy(*case.scope, "id", "name", *kind.links)
        .agg(expr("min(row_no) AS first_row_no"), expr("sum(n_rows) AS n_rows"))
    )


def get_bus_ids(case: Case) -> DataFrame:
    """Return the distinct non-null `id` values in the bus results."""
    return (
        case.table(BUS_RESULTS)
        .where("id IS NOT NULL")
        .select(*case.scope, "id")
        .distinct()
    )


def get_named_buses(case: Case) -> DataFrame:
    """Return each bus with its latest `name`, ordered by first appearance."""
    variants = build_entity_index(case, BUS).where("id IS NOT NULL")
    return latest(variants, [*case.scope, "id"], ["name"], "first_row_no")


def get_connected_plants(case: Case) -> DataFrame:
    """Return each plant that is ever connected, with its latest connected `bus_id` and `name` by first appearance."""
    variants = build_entity_index(case, PLANT).where(
        f"id IS NOT NULL AND {IS_CONNECTED}"
    )
    return latest(variants, [*case.scope, "id"], ["bus_id", "name"], "first_row_no")


def get_line_entries(case: Case) -> DataFrame:
    """Return the cleaned line catalogue, with `linname` renamed to `name`."""
    return case.cleaned(LINE_INFO).withColumnRenamed("linname", "name")


def get_reported_line_entries(case: Case) -> DataFrame:
    """Return the line catalogue rows that have a non-null id and whose name appears in the results."""
    reported_names = case.tallies(LINE).select(*case.scope, "name").distinct()
    return skew_safe_join(
        get_line_entries(case).where("id IS NOT NULL"),
        reported_names,
        [*case.scope, "name"],
        "left_semi",
    )


def join_line_endpoints(
    lines: DataFrame, buses: DataFrame, how: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Join `bus_a` and `bus_b` to the `id` of `buses`, suffixing the non-key bus columns with `_a` and `_b`."""
    attributes = [column for column in buses.columns if column not in (*keys, "id")]
    for suffix in "ab":
        endpoints = buses.selectExpr(
            *keys,
            f"id AS bus_{suffix}",
            *(f"{name} AS {name}_{suffix}" for name in attributes),
        )
        lines = skew_safe_join(lines, endpoints, [f"bus_{suffix}", *keys], how)
    return lines


def get_labelled_lines(case: Case, by_position: bool = False) -> DataFrame:
    """Return each reported line with the endpoints from its latest catalogue row, named `A->B` after those buses.

    Endpoints are bus ids by default. With `by_position` they are 1-based positions in the distinct bus (id, name)
    pairs in order of appearance, which is equivalent when ids run from 1 and names never change. If either
    endpoint matches no bus, `ends_known` is false and the name is null.
    """
    lines = latest(
        get_reported_line_entries(case), [*case.scope, "id"], ["bus_a", "bus_b"]
    )
    if by_position:
        buses = with_row_number(
            build_entity_index(case, BUS).drop("id", "n_rows"),
            case.scope,
            "first_row_no",
            "id",
        )
    else:
        buses = get_named_buses(case)
    buses = buses.selectExpr(*case.scope, "id", "name", "true AS known")
    return join_line_endpoints(lines, buses, "left", case.scope).selectExpr(
        *case.scope,
        "id",
        "concat(name_a, '->', name_b) AS name",
        "bus_a",
        "bus_b",
        "(known_a AND known_b) IS TRUE AS ends_known",
    )


def get_bus_coordinates(case: Case) -> DataFrame:
    """Return each bus's latest valid `lat` and `lon`, looked up by its earliest name; unmatched buses are dropped."""
    names = earliest(
        build_entity_index(case, BUS).where("id IS NOT NULL"),
        [*case.scope, "id"],
        ["name"],
        "first_row_no",
    )
    valid_locations = (
        case.cleaned(BUS_LOCATIONS)
        .where("abs(latitud) <= 90 AND abs(longitud) <= 180")
        .selectExpr(
            *case.scope,
            "row_no",
            "barname AS name",
            "latitud AS lat",
            "longitud AS lon",
        )
    )
    join_keys = [*case.scope, "name"]
    return skew_safe_join(
        names, latest(valid_locations, join_keys, ["lat", "lon"]), join_keys
    ).drop("name")
