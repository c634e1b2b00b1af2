"""DuckDB reference queries for the expected output of the maintenance jobs."""

from gridloom.common_sql import WITH_CASE

LINES_AFTER_RELOAD = f"""{WITH_CASE},
    keyed AS (SELECT * FROM line_rows WHERE hydro IS NOT NULL AND id IS NOT NULL AND time IS NOT NULL),
    flagged AS (SELECT *, hydro = (SELECT arg_min(hydro, row_no) FROM keyed) AS reloaded FROM keyed)
SELECT hydro, id, time, row_no, linflup, capacity, reloaded FROM flagged
QUALIFY row_number() OVER (PARTITION BY hydro, id, time ORDER BY if(reloaded, -row_no, row_no)) = 1"""

CORRECTED_DOCUMENTS = f"""{WITH_CASE},
    originals AS (SELECT * FROM bus_rows QUALIFY row_number() OVER (PARTITION BY hydro, id, time ORDER BY row_no) = 1)
SELECT scenario, id, format('Scenarios/{{}}/Bus/bus_{{}}.json', scenario, id) AS path, count(*) AS n_changed,
       min(time) AS first_time, max(time) AS last_time
FROM originals o JOIN bus_current n USING (hydro, id, time) JOIN scenarios USING (hydro) JOIN blocks USING (time)
WHERE o.cmgbar IS DISTINCT FROM n.cmgbar OR o.dembare IS DISTINCT FROM n.dembare
   OR o.dembarp IS DISTINCT FROM n.dembarp OR o.barretp IS DISTINCT FROM n.barretp
GROUP BY scenario, id"""
