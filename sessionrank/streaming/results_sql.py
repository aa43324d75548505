"""DuckDB reference queries for each streaming job's result after all input has been processed."""

from sessionrank.plans.bayes_sql import MODEL_COUNTS, SCORED_BY_TRAINING_MODEL
from sessionrank.plans.ingestion_sql import DELIVERED_EVENTS
from sessionrank.plans.shared_sql import (
    CLICKOUT,
    ITEM_EVENT,
    KEY,
    LOGS,
    PREDICTIONS,
    PRICES,
)

_HOUR = "date_trunc('hour', make_timestamp(timestamp * 1000000)) AS hour_start"

STREAM_EVENT_INTAKE = f"""
WITH {DELIVERED_EVENTS}
SELECT {_HOUR}, count(*) AS event_count, count(*) FILTER ({CLICKOUT}) AS clickout_count,
       count(*) FILTER ({CLICKOUT} AND reference IS NULL) AS query_count
FROM delivered GROUP BY ALL
"""

STREAM_SESSION_STATE = f"""
SELECT session_id, count(*) AS event_count, count(*) FILTER ({CLICKOUT}) AS clickout_count,
       min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
       max(step) FILTER ({CLICKOUT}) AS last_clickout_step,
       coalesce((list(reference ORDER BY step DESC, timestamp DESC, user_id DESC) FILTER ({ITEM_EVENT}))[:3], [])
           AS recent_items
FROM (SELECT DISTINCT * FROM train_log) GROUP BY session_id
"""

STREAM_ITEM_MEAN_PRICES = f"""
WITH {LOGS}, {PRICES}
SELECT item_id, count(*) AS impression_count, avg(price) AS mean_price, min(price) AS min_price, max(price) AS max_price
FROM priced WHERE source = 'train' GROUP BY item_id
"""

STREAM_BAYES_COUNTS = f"""
WITH {MODEL_COUNTS} SELECT item_id, property, in_train AS example_count FROM counts WHERE in_train > 0
"""

STREAM_QUERY_SCORING = f"""
WITH {SCORED_BY_TRAINING_MODEL}
SELECT {KEY}, string_agg(item_id, ' ' ORDER BY rank) AS item_recommendations, cold_start FROM scored GROUP BY ALL
"""

STREAM_PREDICTION_BLEND = f"""
WITH {PREDICTIONS}
SELECT * FROM (
    SELECT {KEY}, count(DISTINCT row_id) AS row_count, count(DISTINCT file_name) AS file_count
    FROM row_shares GROUP BY ALL)
JOIN (SELECT {KEY}, string_agg(item_id, ' ' ORDER BY rank) AS item_recommendations FROM blend GROUP BY ALL)
USING ({KEY})
"""

STREAM_HOURLY_MRR = f"""
WITH {PREDICTIONS}
SELECT file_name, {_HOUR}, count(*) FILTER (rank = 1) AS matched_count,
       count(*) FILTER (item_id = reference) AS hit_count, avg(1 / rank) FILTER (item_id = reference) AS mrr
FROM ranked_entries
JOIN (SELECT DISTINCT {KEY}, reference FROM train_log WHERE {CLICKOUT} AND reference IS NOT NULL) USING ({KEY})
GROUP BY ALL
"""
