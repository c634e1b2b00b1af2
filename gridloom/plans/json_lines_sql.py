"""DuckDB reference queries for the results of the JSON Lines exports."""

from gridloom.common_sql import WITH_CASE, union_all_kinds

_WITH_RECORDS = f"""{WITH_CASE},
    first_plant_names AS (
        SELECT id, name FROM plant_rows QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_no) = 1),
    first_plant_buses AS (SELECT id, arg_min(bus_id, row_no) AS bus_id FROM plant_rows WHERE bus_id <> 0 GROUP BY id),
    first_entries AS (SELECT * FROM reported_entries QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_no) = 1),
    bus_records AS (
        SELECT scenario, hydro AS hidro, time, tipoetapa, id, r.name AS barname, cmgbar, dembarp, dembare, perbarp,
               perbare, barretp, barrete, n.name, cmgbar AS marginal_cost, cmgbar AS value
        FROM bus_rows r JOIN scenarios USING (hydro) JOIN first_bus_names n USING (id)),
    plant_records AS (
        SELECT scenario, hydro AS hidro, time, tipoetapa, id, r.name AS cenname, 'otros' AS tipo, b.bus_id, barname,
               cenqgen, cenpgen, cencvar, n.name, cenpgen AS value
        FROM plant_rows r JOIN scenarios USING (hydro) JOIN first_plant_names n USING (id)
        JOIN first_plant_buses b USING (id)),
    line_records AS (
        SELECT scenario, hydro AS hidro, time, tipoetapa, id, r.name AS linname, e.bus_a, e.bus_b, linflup, linflue,
               capacity, linuso, linperp, linpere, linper2p, linper2e, linitp, linite, e.name, linflup AS flow,
               linflup AS value
        FROM line_rows r JOIN scenarios USING (hydro) JOIN first_entries e USING (id))"""

WIDE_BUS_RECORDS = f"{_WITH_RECORDS} SELECT * FROM bus_records"
WIDE_PLANT_RECORDS = f"{_WITH_RECORDS} SELECT * FROM plant_records"
WIDE_LINE_RECORDS = f"{_WITH_RECORDS} SELECT * FROM line_records"

FOLDER_SUMMARY = f"""{_WITH_RECORDS}
SELECT kind, scenario, id, count(*) AS n_records, min(time) AS first_time, max(time) AS last_time,
       max(value) AS max_value
FROM (SELECT 'Bus' AS kind, scenario, id, time, value FROM bus_records
      UNION ALL SELECT 'Centrals', scenario, id, time, value FROM plant_records
      UNION ALL SELECT 'Lines', scenario, id, time, value FROM line_records)
GROUP BY ALL"""

RECORDS_PER_SERIES = f"""{_WITH_RECORDS}
{union_all_kinds("SELECT '{kind}' AS kind, scenario, id, count(*) AS n_records FROM {kind}_records GROUP BY ALL")}"""
