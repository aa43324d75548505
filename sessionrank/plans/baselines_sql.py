"""DuckDB SQL reference implementations of the baseline jobs."""

from sessionrank.plans.shared_sql import (
    CATALOGUE,
    CLICKOUT,
    SESSION_WINDOW,
    KEY,
    LOGS,
    SPLIT,
    TEST_QUERIES,
    entries,
    shown,
)

_RANK = (
    f"row_number() OVER (PARTITION BY {KEY} ORDER BY score DESC, position)::INT AS rank"
)

DISPLAYED_ORDER_MRR = f"""
WITH {SPLIT},
measured AS (
    SELECT target, items, list_filter(range(1, len(items) + 1), lambda place: items[place] = target) AS hits
    FROM (SELECT target, {entries("impressions")} AS items FROM validation_queries))
SELECT count(*) AS query_count,
       sum(list_sum(list_transform(hits, lambda place: 1 / place))) / nullif(sum(len(hits)), 0) AS mrr,
       coalesce(sum(len(hits)), 0)::BIGINT AS num_sessions,
       coalesce(sum(len(items)) FILTER (target IS NULL), 0)::BIGINT AS num_null_target,
       avg(coalesce(1 / hits[1], 0)) FILTER (target IS NOT NULL) AS mrr_all
FROM measured
"""

POSITION_BASELINE_RUN = f"""
WITH {SPLIT}
SELECT {KEY}, array_to_string(items, ' ') AS item_recommendations,
       array_to_string(list_transform(items, lambda item, place: if(place <= 4, '0.25', '0')), ' ') AS item_probs
FROM (SELECT *, {entries("impressions")} AS items FROM validation_queries) WHERE len(items) > 0
"""

POPULARITY_RANKING = f"""
WITH {LOGS}, {TEST_QUERIES}
SELECT *, {_RANK} FROM (
    SELECT {KEY}, position, item_id,
           (SELECT count(*) FROM distinct_events AS click
            WHERE source = 'train' AND click.{CLICKOUT} AND click.reference = item_id) AS score
    FROM {shown("test_queries")})
"""

SIMILARITY_RANKING = f"""
WITH {LOGS}, {CATALOGUE},
queries AS (
    SELECT {KEY}, impressions, lag(item_id IGNORE NULLS) OVER ({SESSION_WINDOW}) AS last_item
    FROM distinct_events LEFT JOIN item_sets ON item_id = reference
    WHERE source = 'test' QUALIFY {CLICKOUT} AND reference IS NULL)
SELECT *, {_RANK} FROM (
    SELECT {KEY}, position, candidate.item_id, last_item,
           coalesce(sqrt(len(list_intersect(own.properties, wanted.properties)) ** 2
                         / nullif(len(own.properties) * len(wanted.properties), 0)), 0) AS score
    FROM {shown("queries")} AS candidate
    LEFT JOIN item_sets AS own ON own.item_id = candidate.item_id
    LEFT JOIN item_sets AS wanted ON wanted.item_id = last_item)
"""
