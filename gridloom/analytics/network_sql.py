"""DuckDB reference queries for the simpler network reports."""

from gridloom.common_sql import WITH_CASE, decimal_comma

ISLANDS = """
WITH RECURSIVE buses AS (SELECT DISTINCT id FROM bus_results WHERE id IS NOT NULL),
    entries AS (
        FROM line_info WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_no DESC) = 1),
    lines AS (
        SELECT bus_a, bus_b FROM entries WHERE bus_a <> bus_b AND bus_a IN (FROM buses) AND bus_b IN (FROM buses)),
    steps AS (SELECT bus_a, bus_b FROM lines UNION SELECT bus_b, bus_a FROM lines),
    reached(origin, id) AS (
        SELECT id, id FROM buses UNION SELECT origin, bus_b FROM reached JOIN steps ON id = bus_a WHERE bus_b > origin),
    members AS (SELECT id, min(origin) AS island FROM reached GROUP BY id),
    sizes AS (
        SELECT island, count(DISTINCT id) AS n_buses, count(bus_a) AS n_lines
        FROM members LEFT JOIN lines ON id = bus_a GROUP BY island)
SELECT id, island, n_buses, n_lines FROM members JOIN sizes USING (island)"""

DOWNSTREAM_PLANTS = """
WITH RECURSIVE
    plants AS (FROM plant_info WHERE id <> 0 QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_no DESC) = 1),
    links AS (
        FROM (SELECT id AS upper, serie_hidro_gen AS lower, true AS turbined FROM plants
              UNION SELECT id, serie_hidro_ver, false FROM plants)
        WHERE lower IN (SELECT id FROM plants)),
    chains(id, downstream_id, n_links, by_turbines) AS (
        SELECT upper, lower, 1, turbined FROM links
        UNION SELECT id, lower, n_links + 1, by_turbines AND turbined
        FROM chains JOIN links ON downstream_id = upper WHERE n_links < (SELECT count(DISTINCT upper) FROM links))
SELECT id, downstream_id, min(n_links) AS n_links, bool_or(by_turbines) AS by_turbines
FROM chains WHERE id <> downstream_id GROUP BY ALL"""

WATER_VALUES = f"""{WITH_CASE},
    plants AS (
        SELECT id, cen_type, bus_id, serie_hidro_gen, {decimal_comma("effinciency")} AS yield
        FROM plant_info WHERE id <> 0 QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_no DESC) = 1),
    chains(id, member) AS (
        SELECT id, id FROM plants WHERE cen_type = 'H'
        UNION SELECT c.id, below.id
        FROM chains c JOIN plants above ON above.id = member JOIN plants below ON below.id = above.serie_hidro_gen),
    members AS (SELECT *, count(*) OVER (PARTITION BY id) AS n_plants FROM chains)
SELECT m.id, hydro, time, n_plants, count(*) AS n_priced, sum(yield) AS power_per_unit,
       sum(yield * cmgbar) AS water_value
FROM members m JOIN plants p ON p.id = member JOIN bus_current b ON b.id = p.bus_id
WHERE p.bus_id <> 0 AND yield IS NOT NULL AND cmgbar IS NOT NULL GROUP BY ALL"""
