"""DuckDB SQL reference implementations of the exact price jobs."""

from sessionrank.plans.shared_sql import LOGS, PRICES, edges, price_bin

_BINNED = f"""{LOGS}, {PRICES},
price_edges AS (SELECT {edges("price", "priced")} AS edges),
binned AS (SELECT priced.*, {price_bin("price")} AS price_bin FROM priced, price_edges)"""

ITEM_PRICE_BINS = f"WITH {LOGS}, {PRICES} SELECT * FROM item_bins"

IMPRESSION_PRICE_BINS = f"""
WITH {_BINNED}
SELECT user_id || '_' || session_id || '_' || step AS clickout_key, position, item_id, price, price_bin FROM binned
"""

CLICK_RATE_BY_POSITION_AND_PRICE = f"""
WITH {_BINNED}
SELECT position, price_bin, count(*) AS impression_count, count(*) FILTER (item_id = reference) AS click_count,
       click_count / impression_count AS click_rate
FROM binned WHERE price <> 0 AND reference IS NOT NULL GROUP BY position, price_bin
"""

PRICE_DISTRIBUTION_SUMMARY = f"""
WITH {LOGS}, {PRICES},
populations(population, x) AS (
    SELECT 'impression', price::DOUBLE FROM priced UNION ALL SELECT 'item_mean', mean_price FROM item_means
    UNION ALL VALUES ('impression', NULL), ('item_mean', NULL))
SELECT population,
       unnest(['count', 'mean', 'stddev', 'min', 'median', 'max', 'q1', 'q2', 'q3', 'q4', 'q5', 'q6', 'q7', 'q8'])
           AS statistic,
       unnest(list_concat([count(x), avg(x), stddev_samp(x), min(x), median(x), max(x)],
                          quantile_cont(x, [1 / 9, 2 / 9, 3 / 9, 4 / 9, 5 / 9, 6 / 9, 7 / 9, 8 / 9]))) AS value
FROM populations GROUP BY population
"""
