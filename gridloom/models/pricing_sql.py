"""DuckDB reference SQL for the price regression."""

from gridloom.analytics.prices_sql import WITH_PRICES

HYDRO_SENSITIVITY = f"""{WITH_PRICES},
    shares AS (
        SELECT hydro, time, coalesce(sum(cenpgen) FILTER (tipo = 'H'), 0) / sum(cenpgen) AS x
        FROM plant_current WHERE cenpgen > 0 GROUP BY ALL)
SELECT id, count(*) AS n_points, regr_slope(price, x) AS slope, regr_intercept(price, x) AS intercept,
       if(min(price) < max(price), regr_r2(price, x), NULL) AS r_squared
FROM prices JOIN shares USING (hydro, time) GROUP BY id HAVING count(*) >= 3 AND max(x) - min(x) > 0.000001"""
