"""DuckDB reference queries for the generation reports."""

from gridloom.analytics.prices_sql import WITH_PRICES
from gridloom.common_sql import WITH_CASE

GENERATION_MIX = f"""{WITH_CASE},
    counted AS (
        SELECT *, sum(cenegen) OVER (PARTITION BY hydro) AS of_scenario, sum(cenegen) OVER () AS of_all
        FROM plant_current WHERE cenegen > 0 AND bus_id <> 0)
SELECT 'hydro_tipo' AS level, hydro, tipo, sum(cenegen) AS energy, count(DISTINCT id) AS n_plants,
       energy / max(of_scenario) AS energy_share
FROM counted GROUP BY hydro, tipo
UNION ALL SELECT 'hydro', hydro, NULL, sum(cenegen), count(DISTINCT id), sum(cenegen) / max(of_all)
FROM counted GROUP BY hydro
UNION ALL SELECT 'tipo', NULL, tipo, sum(cenegen), count(DISTINCT id), sum(cenegen) / max(of_all)
FROM counted GROUP BY tipo
UNION ALL SELECT 'total', NULL, NULL, sum(cenegen), count(DISTINCT id), 1 FROM counted HAVING count(*) > 0"""

PLANT_OPERATION = f"""{WITH_CASE},
    outputs AS (SELECT * FROM plant_current WHERE cenpgen IS NOT NULL)
SELECT n.hydro, n.id, count(*) AS n_blocks, count(*) FILTER (n.cenpgen > 0) AS running_blocks,
       sum(n.cenpgen) FILTER (n.cenpmax > 0) / sum(n.cenpmax) FILTER (n.cenpmax > 0) AS capacity_factor,
       count(*) FILTER (p.cenpgen <= 0 AND n.cenpgen > 0) AS n_starts, max(abs(n.cenpgen - p.cenpgen)) AS max_ramp
FROM outputs n LEFT JOIN outputs p ON p.hydro = n.hydro AND p.id = n.id AND p.time::BIGINT + 1 = n.time
GROUP BY ALL"""

_WITH_SALES = f"""{WITH_PRICES},
    sales AS (
        SELECT p.*, price, cenegen IS NOT NULL AND price IS NOT NULL AS priced
        FROM plant_current p
        LEFT JOIN prices b ON b.hydro = p.hydro AND b.time = p.time AND b.id = nullif(p.bus_id, 0))"""

PLANT_MARGIN = f"""{_WITH_SALES}
SELECT hydro, id, count(*) FILTER (priced) AS n_blocks, count(*) FILTER (NOT priced) AS n_unpriced,
       round(sum(cenegen) FILTER (priced), 4) AS energy, round(sum(cenegen * price), 4) AS revenue,
       round(sum(cenegen * coalesce(cencvar, 0)) FILTER (priced), 4) AS cost,
       round(sum(cenegen * (price - coalesce(cencvar, 0))), 4) AS margin
FROM sales GROUP BY hydro, id HAVING n_blocks > 0"""

REVENUE_RISK = f"""{_WITH_SALES},
    revenues AS (
        SELECT id, coalesce(sum(cenegen * price), 0) AS revenue,
               row_number() OVER (PARTITION BY id ORDER BY revenue) AS place
        FROM (FROM scenarios, (SELECT DISTINCT id FROM sales WHERE priced)) LEFT JOIN sales USING (hydro, id)
        GROUP BY hydro, id)
SELECT id, avg(revenue) AS mean_revenue, min(revenue) AS worst_revenue, max(revenue) AS best_revenue,
       avg(revenue) FILTER (place <= (SELECT ceil(count(*) / 4) FROM scenarios)) AS tail_revenue
FROM revenues GROUP BY id"""

MERIT_ORDER = f"""{WITH_CASE},
    steps AS (
        SELECT hydro, time, cencvar AS cost, count(*) AS n_plants, sum(cenpmax) AS offered,
               coalesce(sum(cenpgen) FILTER (cenpgen > 0), 0) AS dispatched
        FROM plant_current WHERE cencvar IS NOT NULL AND cenpmax > 0 AND bus_id <> 0 GROUP BY ALL)
SELECT *, sum(offered) OVER (PARTITION BY hydro, time ORDER BY cost) AS cumulative_offered,
       coalesce(cost = max(cost) FILTER (dispatched > 0) OVER (PARTITION BY hydro, time), false) AS is_marginal
FROM steps"""
