"""DuckDB reference queries for the price and demand reports."""

from gridloom.common_sql import WITH_CASE
from gridloom.sources.loaders_sql import LOADED_BUS_RESULTS

WITH_PRICES = f"""{WITH_CASE},
    prices AS (SELECT hydro, id, time, name, cmgbar AS price FROM bus_current WHERE cmgbar IS NOT NULL)"""

PRICE_BANDS = f"""{WITH_PRICES}
SELECT id, time, count(*) AS n_scenarios, avg(price) AS mean_price, min(price) AS min_price,
       quantile_cont(price, 0.1) AS p10, quantile_cont(price, 0.5) AS p50, quantile_cont(price, 0.9) AS p90,
       max(price) AS max_price
FROM prices GROUP BY id, time"""

SYSTEM_PRICE = f"""{WITH_CASE}
SELECT *, avg(price) OVER (PARTITION BY hydro ORDER BY time::BIGINT RANGE 3 PRECEDING) AS moving_price
FROM (SELECT hydro, time, count(*) AS n_buses, sum(dembarp) AS demand, sum(cmgbar * dembarp) / sum(dembarp) AS price,
             min(cmgbar) AS min_price, max(cmgbar) AS max_price
      FROM bus_current WHERE cmgbar IS NOT NULL AND dembarp > 0 GROUP BY hydro, time)"""

DURATION_CURVE = f"""{WITH_PRICES}
SELECT id, price, count(*) AS n_blocks, max(share) AS exceedance
FROM (SELECT *, cume_dist() OVER (PARTITION BY id ORDER BY price DESC) AS share FROM prices) GROUP BY id, price"""

TOP_PRICE_BUSES = f"""{WITH_PRICES}
SELECT hydro, time, row_number() OVER (PARTITION BY hydro, time ORDER BY price DESC, id)::INT AS place, id, name, price
FROM prices QUALIFY place <= 10"""

PRICE_OUTLIERS = f"""{WITH_PRICES},
    centred AS (SELECT *, median(price) OVER (PARTITION BY id) AS median_price FROM prices),
    scaled AS (SELECT *, median(abs(price - median_price)) OVER (PARTITION BY id) AS mad FROM centred)
SELECT hydro, id, time, price, median_price, 0.6745 * (price - median_price) / mad AS score
FROM scaled WHERE mad > 0 AND abs(score) > 3.5"""

PRICE_MAP = f"""{WITH_PRICES}
SELECT hydro, floor(lat * 4)::INT AS cell_lat, floor(lon * 4)::INT AS cell_lon, count(DISTINCT id) AS n_buses,
       avg(price) AS mean_price, max(price) AS max_price
FROM prices JOIN places USING (id) GROUP BY ALL"""

COINCIDENT_PEAKS = f"""{WITH_CASE},
    demands AS (SELECT hydro, id, time, dembarp FROM bus_current WHERE dembarp IS NOT NULL),
    peaks AS (
        SELECT hydro, time AS system_peak_time, round(sum(dembarp), 4) AS total FROM demands GROUP BY hydro, time
        QUALIFY row_number() OVER (PARTITION BY hydro ORDER BY total DESC, time) = 1)
SELECT hydro, id, max(dembarp) AS own_peak, first(time ORDER BY dembarp DESC, time) AS own_peak_time, system_peak_time,
       max(dembarp) FILTER (time = system_peak_time) AS demand_at_peak, demand_at_peak / nullif(total, 0) AS peak_share
FROM demands JOIN peaks USING (hydro) GROUP BY hydro, id, system_peak_time, total"""

PRICES_ACROSS_CASES = f"""
WITH newest AS (
        SELECT * FROM ({LOADED_BUS_RESULTS}) WHERE hidro IS NOT NULL AND barname IS NOT NULL AND time IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY case_id, hidro, barname, time ORDER BY line_no DESC) = 1),
    means AS (
        SELECT barname, case_id, count(*) AS n_values, avg(cmgbar) AS mean_price
        FROM newest WHERE cmgbar IS NOT NULL GROUP BY ALL)
SELECT *, lag(case_id) OVER bus AS previous_case_id, lag(mean_price) OVER bus AS previous_mean_price,
       mean_price / nullif(previous_mean_price, 0) AS price_ratio
FROM means WINDOW bus AS (PARTITION BY barname ORDER BY case_id)"""
