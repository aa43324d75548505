"""DuckDB SQL reference implementations of the click ranker jobs that have exact results."""

from sessionrank.plans.shared_sql import CLICKOUT, ITEM_EVENT, KEY, LOGS, SPLIT, shown

COVISIT_RANKING_RUN = f"""
WITH {SPLIT},
prepared AS (
    SELECT if(is_validation, 'validation', 'train') AS split, {KEY}, action_type, reference, impressions, target
    FROM split_log
    UNION SELECT 'test', {KEY}, action_type, reference, impressions, NULL FROM test_log),
visits AS (SELECT DISTINCT session_id, reference AS item FROM prepared WHERE split = 'train' AND {ITEM_EVENT}),
reach AS (SELECT item, count(*) AS sessions FROM visits GROUP BY item),
affinities AS (
    SELECT a.item AS item_id, b.item AS touched, count(*) / sqrt(a.sessions * b.sessions) AS affinity
    FROM (FROM visits JOIN reach USING (item)) AS a JOIN (FROM visits JOIN reach USING (item)) AS b USING (session_id)
    GROUP BY a.item, b.item, a.sessions, b.sessions),
queries AS (SELECT * FROM prepared WHERE split <> 'train' AND {CLICKOUT} AND reference IS NULL),
histories AS (
    SELECT DISTINCT split, asked.user_id, session_id, asked.timestamp, asked.step, earlier.reference AS touched
    FROM queries AS asked JOIN (FROM prepared WHERE {ITEM_EVENT}) AS earlier USING (split, session_id)
    WHERE (earlier.step, earlier.timestamp, earlier.user_id) < (asked.step, asked.timestamp, asked.user_id)),
scored AS (
    SELECT split, {KEY}, position, item_id, target, count(affinity) AS link_count, coalesce(sum(affinity), 0) AS score
    FROM {shown("queries")} LEFT JOIN histories USING (split, {KEY}) LEFT JOIN affinities USING (item_id, touched)
    GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY split, {KEY} ORDER BY round(score, 9) DESC, position)::INT AS rank
FROM scored
"""

EXPORT_POINT_IN_TIME_FEATURES = f"""
WITH {LOGS},
candidates AS (
    SELECT source, {KEY}, position, item_id,
           try_cast(regexp_extract(string_split(prices, '|')[position + 1], '^[0-9]{{1,9}}$') AS INT) AS price,
           (item_id = reference)::DOUBLE AS label
    FROM {shown("distinct_events")} WHERE {CLICKOUT})
SELECT own.*, showings.*, clicks.*, user_touches, own.timestamp - latest AS seconds_since_touch
FROM candidates AS own,
     (SELECT count(*) AS past_impressions, avg(past.price) AS past_mean_price FROM candidates AS past
      WHERE past.item_id = own.item_id AND past.timestamp < own.timestamp) AS showings,
     (SELECT count(*) AS past_clicks FROM distinct_events AS past
      WHERE {CLICKOUT} AND reference = own.item_id AND past.timestamp < own.timestamp) AS clicks,
     (SELECT count(*) AS user_touches, max(past.timestamp) AS latest FROM distinct_events AS past
      WHERE past.user_id = own.user_id AND reference = own.item_id AND past.timestamp < own.timestamp) AS touches
"""
