"""Shared SQL fragments for the `*_sql` modules, which define each job's expected output as a DuckDB query.

The queries run against views named after the stored tables. They favour readability over speed and share no
code with the jobs, so tests can use them as an independent reference implementation.
"""

# Result table, name column and primary measure for each entity kind.
RESULT_TABLES = {
    "bus": ("bus_results", "barname", "cmgbar"),
    "plant": ("plant_results", "cenname", "cenpgen"),
    "line": ("line_results", "linname", "linflup"),
}
MEASURES = {
    "bus": "cmgbar dembarp dembare perbarp perbare barretp barrete".split(),
    "plant": "cenqgen cenpgen cenegen ceninyp ceninye cenren cencvar cencostop cenpmax".split(),
    "line": "linflup linflue capacity linuso linperp linpere linper2p linper2e linitp linite".split(),
}
DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def finite_or_null(number: str) -> str:
    """Build SQL that replaces NaN and infinite values with null."""
    return f"(CASE WHEN isfinite({number}) THEN {number} END)"


def parse_decimal_sql(text: str) -> str:
    """Build SQL that parses a decimal-point number, ignoring padding; invalid or non-finite values become null."""
    return finite_or_null(
        f"(CASE WHEN regexp_full_match({text}, ' *{DECIMAL_PATTERN} *') THEN try_cast({text} AS DOUBLE) END)"
    )


def decimal_comma(text: str) -> str:
    """Build SQL like `parse_decimal_sql`, also accepting a comma as the decimal separator."""
    return parse_decimal_sql(f"replace({text}, ',', '.')")


def great_circle_km(a: str, b: str) -> str:
    """Build SQL for the haversine distance in km between the coordinates of table aliases `a` and `b`."""
    return f"""2 * 6371 * asin(sqrt(pow(sin(radians({b}.lat - {a}.lat) / 2), 2)
        + cos(radians({a}.lat)) * cos(radians({b}.lat)) * pow(sin(radians({b}.lon - {a}.lon) / 2), 2)))"""


def union_all_kinds(template: str) -> str:
    """Render `template` for each entity {kind} and its primary measure {value}, then combine with UNION ALL."""
    return " UNION ALL ".join(
        f"({template.format(kind=kind, value=value)})"
        for kind, (_, _, value) in RESULT_TABLES.items()
    )


def _build_result_ctes(kind: str) -> str:
    table, name_col, _ = RESULT_TABLES[kind]
    measures = ", ".join(
        f"{finite_or_null(measure)} AS {measure}" for measure in MEASURES[kind]
    )
    return f"""
    {kind}_rows AS (
        SELECT * REPLACE ({measures}), replace(hidro, ' ', '') AS hydro, replace({name_col}, ' ', '') AS name,
               time_block AS time
        FROM {table}),
    {kind}_current AS (
        SELECT * FROM {kind}_rows WHERE hydro IS NOT NULL AND id IS NOT NULL AND time IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY hydro, id, time ORDER BY row_no DESC) = 1)"""


WITH_CASE = f"""
WITH RECURSIVE {",".join(map(_build_result_ctes, RESULT_TABLES))},
    scenarios AS (
        SELECT row_number() OVER (ORDER BY min(row_no))::INT AS scenario, hydro, min(row_no) AS first_row_no
        FROM bus_rows WHERE hydro IS NOT NULL GROUP BY hydro),
    horizon AS (SELECT greatest(coalesce(max(time_block), 0), 0) AS t FROM line_results),
    blocks AS (SELECT unnest(range(1, t + 1))::INT AS time FROM horizon),
    bus_dimension AS (SELECT id AS entity_id, replace(barname, ' ', '') AS name FROM bus_locations),
    plant_dimension AS (SELECT cen_id AS entity_id, cen_name AS name FROM plant_dim),
    line_dimension AS (SELECT lin_id AS entity_id, linname AS name FROM line_dim),
    line_entries AS (SELECT *, replace(linname, ' ', '') AS name FROM line_info),
    reported_entries AS (SELECT * FROM line_entries WHERE id IS NOT NULL AND name IN (SELECT name FROM line_rows)),
    first_bus_names AS (
        SELECT id, name FROM bus_rows WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_no) = 1),
    places AS (
        SELECT b.id, {decimal_comma("latitud")} AS lat, {decimal_comma("longitud")} AS lon
        FROM first_bus_names b JOIN bus_locations l ON b.name = replace(l.barname, ' ', '')
        WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
        QUALIFY row_number() OVER (PARTITION BY b.id ORDER BY l.row_no DESC) = 1)"""
