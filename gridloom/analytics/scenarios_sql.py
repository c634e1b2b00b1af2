"""DuckDB reference queries for the scenario comparisons."""

from gridloom.analytics.prices_sql import WITH_PRICES

SCENARIO_PRICE_PIVOT = f"""{WITH_PRICES}
SELECT id, time, list(price ORDER BY scenario) AS prices,
       first(scenario ORDER BY price DESC, scenario) FILTER (price IS NOT NULL) AS dearest_scenario
FROM (FROM (SELECT DISTINCT id, time FROM bus_current), scenarios) LEFT JOIN prices USING (hydro, id, time)
GROUP BY id, time"""

SCENARIO_DISTANCES = f"""{WITH_PRICES}
SELECT a.hydro AS hydro_a, b.hydro AS hydro_b, count(*) AS n_points,
       sqrt(avg(pow(a.price - b.price, 2))) AS rms_difference,
       max(abs(a.price - b.price)) AS max_difference,
       if(min(a.price) < max(a.price) AND min(b.price) < max(b.price), corr(a.price, b.price), NULL) AS correlation
FROM prices a JOIN prices b USING (id, time) WHERE a.hydro < b.hydro GROUP BY ALL"""
