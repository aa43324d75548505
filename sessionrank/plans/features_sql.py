"""DuckDB SQL equivalents of the feature engineering jobs."""

from sessionrank.plans.shared_sql import (
    CATALOGUE,
    CLICKOUT,
    SESSION_WINDOW,
    ITEM_EVENT,
    KEY,
    LABELS,
    LOGS,
    PRICES,
    TEST_QUERIES,
    entries,
    shown,
)

ENCODE_ITEM_CATALOGUE = f"""
WITH {CATALOGUE}
SELECT item_id::BIGINT AS item_id, property_indices,
       coalesce((SELECT string_agg(list_contains(property_indices, code)::INT::VARCHAR, '' ORDER BY code)
                 FROM vocabulary), '') AS flags
FROM item_codes
"""

LABEL_VOCABULARIES = f"WITH {LOGS}, {LABELS} SELECT * FROM labels"


def _label_code_sql(column: str) -> str:
    return (
        f"(SELECT code FROM labels WHERE column_name = '{column}' AND value = {column})"
    )


ENCODE_LOG_EVENTS = f"""
WITH {LOGS}, {LABELS}, {PRICES}
SELECT source, {KEY}, reference, {_label_code_sql("action_type")} AS action_code, {_label_code_sql("platform")} AS platform_code,
       {_label_code_sql("city")} AS city_code, {_label_code_sql("device")} AS device_code, {_label_code_sql("city_hour")} AS city_hour_code, price_bin
FROM (SELECT DISTINCT * FROM hourly_logs) LEFT JOIN item_bins ON item_id = reference
"""

CLICK_CLASS_VOCABULARY = f"""
WITH {LOGS}
SELECT reference AS item_id, count(*) FILTER (source = 'train') AS train_clicks,
       count(*) FILTER (source = 'test') AS test_clicks
FROM distinct_events WHERE {CLICKOUT} AND step > 1 AND reference IS NOT NULL GROUP BY reference
"""

CLICKOUT_EVENT_HISTORY = f"""
WITH {LOGS},
numbered AS (
    SELECT *, row_number() OVER ({SESSION_WINDOW})::INT AS place,
           count(*) FILTER ({CLICKOUT}) OVER (PARTITION BY session_id)::INT AS session_clickouts
    FROM distinct_events WHERE source = 'train' AND {ITEM_EVENT})
SELECT anchor.user_id, session_id, anchor.timestamp, anchor.step, anchor.place - earlier.place AS distance,
       anchor.place AS history_size, earlier.step AS event_step, earlier.action_type, earlier.reference,
       anchor.session_clickouts
FROM numbered AS anchor JOIN numbered AS earlier USING (session_id)
WHERE anchor.{CLICKOUT} AND earlier.place <= anchor.place
"""

_LAGS = ", ".join(
    f"""lag(action_type, {k}) OVER visit AS action_type_{k}, lag(reference, {k}) OVER visit AS reference_{k},
        coalesce(lag(properties, {k}) OVER visit, []) AS properties_{k}"""
    for k in (1, 2, 3)
)

TRAINING_EXAMPLES = f"""
WITH {LOGS}, {CATALOGUE}
SELECT {KEY}, reference AS y, {_LAGS}, platform, city, device
FROM distinct_events LEFT JOIN item_sets ON item_id = reference
WHERE source = 'train' AND {ITEM_EVENT}
WINDOW visit AS ({SESSION_WINDOW})
QUALIFY {CLICKOUT}
"""

SCORING_EXAMPLES = f"""
WITH {LOGS}, {CATALOGUE}
SELECT {KEY}, {entries("impressions")} AS shown_items, {_LAGS}, platform, city, device,
       row_number() OVER visit = 1 AS cold_start
FROM distinct_events LEFT JOIN item_sets ON item_id = reference
WHERE source = 'test' AND ({ITEM_EVENT} OR reference IS NULL)
WINDOW visit AS ({SESSION_WINDOW})
QUALIFY {CLICKOUT} AND reference IS NULL AND len({entries("impressions")}) > 0
"""

LABELLED_CANDIDATES = f"""
WITH {LOGS}, {CATALOGUE}
SELECT source, {KEY}, position, item_id,
       try_cast(regexp_extract(string_split(prices, '|')[position + 1], '^[0-9]{{1,9}}$') AS INT) AS price,
       (item_id = reference)::DOUBLE AS label, len(properties)::INT AS property_count
FROM {shown("distinct_events")} LEFT JOIN item_sets USING (item_id)
WHERE {CLICKOUT}
"""


def _facet_shares(source: str, anchor_predicate: str) -> str:
    return f"""
facets(facet, block, action_type) AS (VALUES
    ('img', 0, 'interaction item image'), ('cout', 1, 'clickout item'), ('rat', 2, 'interaction item rating'),
    ('info', 3, 'interaction item info'), ('deal', 4, 'interaction item deals')),
touched AS (
    SELECT anchor.user_id, session_id, anchor.timestamp, anchor.step, facet, block, item_id, count(*) AS touches
    FROM (FROM distinct_events JOIN facets USING (action_type) JOIN item_sets ON item_id = reference) AS earlier
    JOIN (SELECT * FROM distinct_events WHERE source = '{source}' AND {anchor_predicate}) AS anchor USING (source, session_id)
    WHERE (earlier.step, earlier.timestamp, earlier.user_id) < (anchor.step, anchor.timestamp, anchor.user_id)
    GROUP BY ALL),
facet_shares AS (
    SELECT {KEY}, facet, block, property, event_count, sum(touches) / event_count AS share
    FROM (SELECT *, sum(touches) OVER (PARTITION BY {KEY}, facet)::BIGINT AS event_count FROM touched)
    JOIN item_property USING (item_id)
    GROUP BY {KEY}, facet, block, property, event_count)"""


CLICKOUT_FACET_PROFILES = f"""
WITH {LOGS}, {CATALOGUE}, {_facet_shares("train", CLICKOUT)}
SELECT * EXCLUDE (block) FROM facet_shares
"""

CANDIDATE_FEATURE_VECTORS = f"""
WITH {LOGS}, {CATALOGUE}, {TEST_QUERIES}, {_facet_shares("test", f"{CLICKOUT} AND reference IS NULL")},
width AS (SELECT count(*)::INT AS p FROM vocabulary),
session_part AS (
    SELECT {KEY}, list(block * p + code ORDER BY block, code) AS indices, list(share ORDER BY block, code) AS shares
    FROM facet_shares JOIN vocabulary USING (property), width GROUP BY ALL)
SELECT {KEY}, position, item_id, 6 * p AS vector_size,
       coalesce(indices, []) || coalesce(list_transform(property_indices, lambda code: 5 * p + code), [])
           AS feature_indices,
       coalesce(shares, []) || coalesce(list_transform(property_indices, lambda code: 1::DOUBLE), []) AS feature_values
FROM {shown("test_queries")} LEFT JOIN session_part USING ({KEY}) LEFT JOIN item_codes USING (item_id), width
"""

EXPORT_SESSION_SEQUENCES = f"""
WITH {LOGS}, {CATALOGUE}
SELECT source, session_id, count(*)::INT AS event_count, list(item_id::BIGINT ORDER BY place) AS item_ids,
       list(property_indices ORDER BY place) AS property_indices, list(is_click ORDER BY place) AS event_labels,
       arg_max(is_click, place) AS label
FROM (SELECT *, ({CLICKOUT})::INT AS is_click, row_number() OVER ({SESSION_WINDOW}) AS place
      FROM distinct_events JOIN item_codes ON item_id = reference)
GROUP BY source, session_id
"""

PADDED_SEQUENCE_TENSORS = f"""
WITH {LOGS}, {CATALOGUE},
slots AS (
    SELECT session_id, item_id, property_indices,
           row_number() OVER ({SESSION_WINDOW}) - 1 - greatest(count(*) OVER (PARTITION BY session_id) - 10, 0) AS slot
    FROM distinct_events JOIN item_codes ON item_id = reference WHERE source = 'train' QUALIFY slot >= 0),
normalised AS (
    SELECT session_id, slot, list(value ORDER BY code) AS property_values
    FROM (SELECT *, 1 / sqrt(count(*) OVER (PARTITION BY session_id, code)) AS value
          FROM (SELECT session_id, slot, unnest(property_indices) AS code FROM slots))
    GROUP BY ALL)
SELECT session_id, slot::INT AS slot, item_id::BIGINT AS item_id, coalesce(property_indices, []) AS property_indices,
       coalesce(property_values, []) AS property_values
FROM (SELECT session_id, unnest(range(10)) AS slot FROM slots WHERE slots.slot = 0)
LEFT JOIN slots USING (session_id, slot) LEFT JOIN normalised USING (session_id, slot)
"""

EXPORT_CUSTOM_FACETS = f"""
WITH {LOGS},
offers AS (
    SELECT *, string_split(prices, '|')[position + 1] AS price FROM {shown("distinct_events")}
    WHERE {CLICKOUT} AND item_id = reference QUALIFY position = min(position) OVER (PARTITION BY source, {KEY})),
amounts AS (
    SELECT source, {KEY}, 'filter' AS facet, unnest(list_distinct({entries("current_filters")})) AS feature, 1 AS amount
    FROM distinct_events WHERE action_type = 'filter selection'
    UNION ALL
    SELECT source, {KEY}, 'sort', reference, 1
    FROM distinct_events WHERE action_type = 'change of sort order' AND reference IS NOT NULL
    UNION ALL
    SELECT source, {KEY}, 'choice', unnest(['position', 'price']), unnest([position, try_cast(price AS INT)])
    FROM offers WHERE regexp_full_match(price, '[0-9]{{1,9}}')),
pairs AS (
    SELECT source, anchor.user_id, session_id, anchor.timestamp, anchor.step, facet, feature, amount,
           (earlier.step, earlier.timestamp, earlier.user_id) AS moment
    FROM (FROM distinct_events WHERE {CLICKOUT}) AS anchor JOIN amounts AS earlier USING (source, session_id)
    WHERE moment < (anchor.step, anchor.timestamp, anchor.user_id)),
counts AS (SELECT source, {KEY}, facet, count(DISTINCT moment) AS event_count FROM pairs GROUP BY ALL)
SELECT source, {KEY}, facet, feature, event_count, sum(amount) / event_count AS value
FROM pairs JOIN counts USING (source, {KEY}, facet) GROUP BY source, {KEY}, facet, feature, event_count
"""
