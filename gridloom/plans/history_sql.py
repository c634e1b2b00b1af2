"""DuckDB reference query for the catalogue change history of a `case_lines` table."""

from gridloom.sources.loaders_sql import (
    LOADED_BUS_LOCATIONS,
    LOADED_LINE_INFO,
    LOADED_PLANT_INFO,
)


def _attribute_values_sql(
    kind: str, source_sql: str, name_column: str, attributes: str
) -> str:
    return f"""
    SELECT '{kind}' AS kind, {name_column} AS name, case_id, attribute, value
    FROM (FROM ({source_sql}) WHERE {name_column} IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY case_id, {name_column} ORDER BY line_no DESC) = 1)
    UNPIVOT INCLUDE NULLS (value FOR attribute IN ({attributes}))"""


_PLANT_ATTRIBUTES = "cvar, effinciency, min_power, max_power, vembin, vembfin, vembmin, vembmax, cotaminima"

PARAMETER_VERSIONS = f"""
WITH readings AS (
        {_attribute_values_sql("bus", LOADED_BUS_LOCATIONS, "barname", "latitud, longitud")}
        UNION ALL {_attribute_values_sql("plant", LOADED_PLANT_INFO, "cenname", _PLANT_ATTRIBUTES)}
        UNION ALL {_attribute_values_sql("line", LOADED_LINE_INFO, "linname", "max_flow_a_b, max_flow_b_a, voltage, r, x")}),
    compared AS (
        SELECT *, lag(value) OVER cases AS before, lead(case_id) OVER cases IS NULL AS is_last,
               row_number() OVER cases = 1 OR value IS DISTINCT FROM lag(value) OVER cases AS is_new
        FROM readings WINDOW cases AS (PARTITION BY kind, name, attribute ORDER BY case_id)),
    numbered AS (
        SELECT *, (sum(is_new::INT) OVER (PARTITION BY kind, name, attribute ORDER BY case_id))::INT AS version
        FROM compared)
SELECT kind, name, attribute, version, any_value(value) AS value, first(before ORDER BY case_id) AS previous_value,
       min(case_id) AS first_case_id, max(case_id) AS last_case_id, count(*) AS n_cases, bool_or(is_last) AS is_current
FROM numbered GROUP BY kind, name, attribute, version"""
