"""DuckDB reference queries for the topology exports."""

from gridloom.common_sql import (
    WITH_CASE,
    decimal_comma,
    finite_or_null,
    great_circle_km,
)

ELECTRIC_TOPOLOGY = f"""{WITH_CASE}
SELECT e.id, name, bus_a, bus_b, {finite_or_null("voltage")} AS voltage, a.lat AS lat_a, a.lon AS lon_a, b.lat AS lat_b,
       b.lon AS lon_b, {great_circle_km("a", "b")} AS length_km
FROM line_entries e LEFT JOIN places a ON a.id = bus_a LEFT JOIN places b ON b.id = bus_b
WHERE e.id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY e.id ORDER BY row_no DESC) = 1"""

HYDRIC_TOPOLOGY = f"""{WITH_CASE},
    plants AS (
        SELECT * FROM plant_info WHERE id <> 0 QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_no DESC) = 1)
SELECT p.id, replace(p.cenname, ' ', '') AS name, turbined.id AS turbines_to, spilled.id AS spills_to,
       {decimal_comma("p.vembmin")} AS min_volume, {decimal_comma("p.vembmax")} AS max_volume, p.bus_id, lat, lon
FROM plants p LEFT JOIN plants turbined ON turbined.id = p.serie_hidro_gen
LEFT JOIN plants spilled ON spilled.id = p.serie_hidro_ver LEFT JOIN places ON places.id = nullif(p.bus_id, 0)
WHERE turbines_to IS NOT NULL OR spills_to IS NOT NULL OR max_volume > 0
   OR p.id IN (SELECT serie_hidro_gen FROM plants UNION SELECT serie_hidro_ver FROM plants)"""
