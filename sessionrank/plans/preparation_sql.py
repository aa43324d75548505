"""DuckDB SQL reference implementations of the preparation and audit jobs."""

from sessionrank.plans.shared_sql import (
    CATALOGUE,
    CLICKOUT,
    EARLY_TEST_SESSIONS,
    KEY,
    LOGS,
    SPLIT,
    entries,
    round_half_even,
    masked,
    ordered_sessions,
)

_AS_TIMESTAMP = "* REPLACE (make_timestamp(timestamp * 1000000) AS timestamp)"

_FULL_LOG = f"""{SPLIT},
full_log AS (SELECT * FROM split_log UNION ALL SELECT *, false, false, NULL FROM test_log)"""

_SMALL_LOG = f"""{EARLY_TEST_SESSIONS},
small_sessions AS (
    SELECT *, place > {round_half_even("(count(*) OVER ())", 3, 4)} AS is_validation
    FROM {ordered_sessions("train_log")} WHERE place <= {round_half_even("n", 1, 20)}),
small_log AS (
    SELECT * FROM {masked("small_sessions")}
    UNION ALL SELECT *, false, false, NULL FROM test_log SEMI JOIN early_test_sessions USING (session_id))"""

PREPARE_FULL_LOG = f"WITH {_FULL_LOG} SELECT {_AS_TIMESTAMP} FROM full_log"

PREPARE_SMALL_LOG = f"WITH {_SMALL_LOG} SELECT {_AS_TIMESTAMP} FROM small_log"

PREPARE_SUBMISSION_LOG = f"""
WITH {LOGS}
SELECT {_AS_TIMESTAMP} FROM (
    SELECT * EXCLUDE (source), source = 'train' AS is_train, false AS is_validation, NULL::VARCHAR AS target
    FROM logs WHERE session_id IN (SELECT session_id FROM logs WHERE {CLICKOUT}))
"""

EXPORT_COMMON_DATASETS = f"""
WITH {CATALOGUE}, {_FULL_LOG}, {_SMALL_LOG}
SELECT 'df_metadata' AS dataset, count(*) AS row_count, (SELECT 1 + count(*) FROM vocabulary)::INT AS column_count,
       count(DISTINCT item_id) AS id_count, (SELECT count(*) FROM item_property) AS filled_count
FROM item_metadata
UNION ALL SELECT 'df_sessions_full', count(*), 15, count(DISTINCT session_id), count(target) FROM full_log
UNION ALL SELECT 'df_sessions_small', count(*), 15, count(DISTINCT session_id), count(target) FROM small_log
"""

SPLIT_AUDIT = f"""
WITH {_FULL_LOG},
named AS (
    SELECT CASE WHEN NOT is_train THEN 'test' WHEN is_validation THEN 'validation' ELSE 'train' END AS split,
           ({KEY}) AS event_key, *
    FROM full_log)
SELECT split, count(session_id) AS row_count, count(DISTINCT event_key) AS event_count,
       count(DISTINCT session_id) AS session_count, count(*) FILTER ({CLICKOUT}) AS clickout_count,
       count(*) FILTER ({CLICKOUT} AND reference IS NULL) AS hidden_count, count(target) AS target_count
FROM unnest(['train', 'validation', 'test']) AS splits(split) LEFT JOIN named USING (split)
GROUP BY split
"""

VALIDATION_TARGETS = f"WITH {SPLIT} SELECT {KEY}, target FROM validation_queries"

SESSION_START_ORDER = f"""
WITH {LOGS},
places AS (
    SELECT 'train' AS source, session_id, place FROM {ordered_sessions("train_log")}
    UNION ALL SELECT 'test', session_id, place FROM {ordered_sessions("test_log")})
SELECT source, session_id, count(*) AS event_count, count(*) FILTER ({CLICKOUT}) AS clickout_count,
       count(*) FILTER ({CLICKOUT} AND reference IS NULL) AS query_count,
       max(step) FILTER ({CLICKOUT}) AS last_clickout_step, min(timestamp) FILTER (step = 1) AS start_timestamp,
       min(place) AS start_rank
FROM distinct_events LEFT JOIN places USING (source, session_id)
GROUP BY source, session_id
"""

EVENT_LOG_CHECKS = f"""
WITH {LOGS},
clickouts AS (
    SELECT source, reference, {entries("impressions")} AS items,
           string_split(impressions, '|') AS slots, string_split(prices, '|') AS amounts
    FROM distinct_events WHERE {CLICKOUT}),
faults AS (
    SELECT source, 'repeated_row' AS check_name FROM (FROM logs EXCEPT ALL FROM distinct_events)
    UNION ALL SELECT source, 'repeated_step' FROM distinct_events GROUP BY source, session_id, step HAVING count(*) > 1
    UNION ALL SELECT source, 'no_first_step' FROM logs GROUP BY source, session_id HAVING NOT bool_or(step = 1)
    UNION ALL SELECT source, 'no_clickout' FROM logs GROUP BY source, session_id HAVING NOT bool_or({CLICKOUT})
    UNION ALL SELECT source, 'null_reference_action' FROM distinct_events WHERE reference IS NULL AND NOT {CLICKOUT}
    UNION ALL SELECT source, 'nothing_shown' FROM clickouts WHERE len(items) = 0
    UNION ALL SELECT source, 'item_shown_twice' FROM clickouts WHERE list_unique(items) < len(items)
    UNION ALL SELECT source, 'unpriced_item' FROM clickouts
        WHERE len(list_filter(slots, lambda item, i:
            item <> '' AND NOT regexp_full_match(coalesce(amounts[i], ''), '[0-9]{{1,9}}'))) > 0
    UNION ALL SELECT source, 'click_not_shown' FROM clickouts WHERE NOT list_contains(items, reference)
    UNION ALL SELECT source, 'unknown_item' FROM clickouts
        WHERE reference IS NOT NULL AND reference NOT IN (SELECT item_id::VARCHAR FROM item_metadata))
SELECT source, check_name, count(faults.source) AS fault_count
FROM (SELECT source,
             unnest(['repeated_row', 'repeated_step', 'no_first_step', 'no_clickout', 'null_reference_action',
                     'nothing_shown', 'item_shown_twice', 'unpriced_item', 'click_not_shown', 'unknown_item'])
                 AS check_name
      FROM unnest(['train', 'test']) AS sources(source))
LEFT JOIN faults USING (source, check_name)
GROUP BY ALL
"""
