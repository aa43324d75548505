"""DuckDB SQL reference implementations of the naive Bayes jobs.

Features are represented as strings. The ``run`` column distinguishes models within a single statement.
"""

from sessionrank.plans.ingestion_sql import (
    MERGE_DELIVERED_EVENTS,
    REFRESH_ITEM_CATALOGUE,
)
from sessionrank.plans.shared_sql import (
    CATALOGUE,
    CLICKOUT,
    SESSION_WINDOW,
    ITEM_EVENT,
    KEY,
    LABELS,
    LOGS,
    PRICES,
    SPLIT,
    shown,
)

_PROPERTIES = "(SELECT count(*) FROM vocabulary)"


def _anchor_ctes(events: str) -> str:
    """Build CTEs for labelled ``clicks`` with history and open ``queries``, each with its three previous items."""
    select_list = f"""*, [{", ".join(f"lag(reference, {lag}) OVER visit" for lag in (1, 2, 3))}] AS previous,
               lag(action_type) OVER visit AS previous_action, row_number() OVER visit = 1 AS cold_start,
               md5(to_json((source, {KEY}))) AS anchor_id"""
    return f"""
clicks AS (
    SELECT {select_list} FROM {events} WHERE {ITEM_EVENT}
    WINDOW visit AS ({SESSION_WINDOW}) QUALIFY {CLICKOUT} AND NOT cold_start),
queries AS (
    SELECT {select_list} FROM {events} WHERE {ITEM_EVENT} OR reference IS NULL
    WINDOW visit AS ({SESSION_WINDOW}) QUALIFY {CLICKOUT} AND reference IS NULL),
anchors AS (FROM clicks UNION ALL FROM queries),
lag_items AS (SELECT anchor_id, unnest([1, 2, 3]) AS back, unnest(previous) AS item_id FROM anchors),
property_features AS (
    SELECT anchor_id, back, property, back || ':' || property AS feature
    FROM lag_items JOIN item_property USING (item_id))"""


def _scoring_ctes(among_shown: bool) -> str:
    """Build CTEs that train on ``examples`` and score ``asked``, using ``features`` and ``runs.feature_count``."""
    candidate_classes = f"SELECT DISTINCT run, anchor_id, item_id FROM {shown('asked')} WHERE NOT cold_start"
    if not among_shown:
        candidate_classes = "SELECT run, anchor_id, item_id FROM asked JOIN classes USING (run) WHERE NOT cold_start"
    return f"""
classes AS (SELECT run, reference AS item_id, count(*) AS n FROM examples GROUP BY ALL),
rates AS (
    SELECT run, item_id, feature, (count(*) + 1) / (n + 2) AS rate
    FROM (SELECT run, anchor_id, reference AS item_id FROM examples)
    JOIN features USING (run, anchor_id) JOIN classes USING (run, item_id) GROUP BY run, item_id, feature, n),
all_absent AS (
    SELECT run, item_id, n,
           ln(n) + coalesce(sum(ln(1 - rate)), 0) + (feature_count - count(rate)) * ln(1 - 1 / (n + 2)) AS base
    FROM classes JOIN runs USING (run) LEFT JOIN rates USING (run, item_id) GROUP BY run, item_id, n, feature_count),
joints AS (
    SELECT run, anchor_id, item_id,
           base + coalesce(sum(ln(coalesce(rate / (1 - rate), 1 / (n + 1)))) FILTER (feature IS NOT NULL), 0) AS joint
    FROM ({candidate_classes}) JOIN all_absent USING (run, item_id)
    LEFT JOIN features USING (run, anchor_id) LEFT JOIN rates USING (run, item_id, feature)
    GROUP BY run, anchor_id, item_id, base),
posteriors AS (
    SELECT *, odds / sum(odds) OVER (PARTITION BY run, anchor_id) AS posterior
    FROM (SELECT *, exp(joint - max(joint) OVER (PARTITION BY run, anchor_id)) AS odds FROM joints)),
candidates AS MATERIALIZED (SELECT * FROM {shown("asked")} LEFT JOIN posteriors USING (run, anchor_id, item_id)),
ranks AS (
    SELECT run, anchor_id, own.position,
           count(*) FILTER (coalesce(other.joint, -1e6) - coalesce(own.joint, -1e6)
                            > CASE WHEN other.position <= own.position THEN -1e-9 ELSE 1e-9 END)::INT AS rank
    FROM candidates AS own JOIN candidates AS other USING (run, anchor_id) GROUP BY ALL),
scored AS (SELECT *, coalesce(posterior, 0) AS score FROM candidates JOIN ranks USING (run, anchor_id, position))"""


_BASE_FEATURES = f"""
runs AS (SELECT 0 AS run, {_PROPERTIES} AS feature_count),
features AS (SELECT 0 AS run, anchor_id, feature FROM property_features WHERE back = 1)"""

_BOTH_LOGS = f"""{LOGS}, {CATALOGUE}, {_anchor_ctes("distinct_events")},
asked AS (SELECT 0 AS run, * FROM queries WHERE source = 'test')"""

_ALL_CLICKS = "examples AS (SELECT 0 AS run, * FROM clicks)"
_RANKED_COLUMNS = f"{KEY}, position, item_id, score, rank"

MODEL_COUNTS = f"""{_BOTH_LOGS},
counts AS (
    SELECT reference AS item_id, property, count(*) FILTER (source = 'train') AS in_train, count(*) AS in_both
    FROM clicks JOIN (SELECT anchor_id, property FROM property_features WHERE back = 1
                      UNION ALL SELECT anchor_id, '' FROM clicks) USING (anchor_id)
    GROUP BY ALL)"""


def _probability(count_col: str) -> str:
    return f"""CASE WHEN property = '' THEN {count_col} / sum({count_col}) OVER (PARTITION BY property)
                    ELSE ({count_col} + 1) / (max({count_col}) OVER (PARTITION BY item_id) + 2) END AS probability"""


BAYES_FIT_MODEL = f"""
WITH {MODEL_COUNTS}
SELECT item_id, property, in_train AS example_count, {_probability("in_train")} FROM counts WHERE in_train > 0
"""

BAYES_UPDATE_MODEL = f"""
WITH {MODEL_COUNTS}
SELECT item_id, property, in_train AS count_before, in_both AS count_after, {_probability("in_both")} FROM counts
"""

SCORED_BY_TRAINING_MODEL = f"""{_BOTH_LOGS}, {_BASE_FEATURES},
examples AS (SELECT 0 AS run, * FROM clicks WHERE source = 'train'), {_scoring_ctes(among_shown=True)}"""

BAYES_SCORE_SAVED_MODEL = (
    f"WITH {SCORED_BY_TRAINING_MODEL} SELECT {_RANKED_COLUMNS} FROM scored"
)

BAYES_SUBMISSION_RUN = f"""
WITH {_BOTH_LOGS}, {_BASE_FEATURES}, {_ALL_CLICKS}, {_scoring_ctes(among_shown=False)}
SELECT {_RANKED_COLUMNS}, cold_start FROM scored
"""

BAYES_ALL_OPTIONS_RUN = f"""
WITH {_BOTH_LOGS}, {_ALL_CLICKS}, {LABELS}, {PRICES},
runs AS (SELECT 0 AS run, 3 * ({_PROPERTIES} + 1) + 4 AS feature_count),
features AS (
    SELECT 0 AS run, anchor_id, feature FROM property_features
    UNION ALL SELECT 0, anchor_id, 'price ' || back FROM lag_items JOIN item_bins USING (item_id) WHERE price_bin > 0
    UNION ALL SELECT 0, anchor_id, column_name
    FROM (SELECT anchor_id, unnest(['platform', 'city', 'device', 'city_hour']) AS column_name,
                 unnest([platform, city, device, city || hour(make_timestamp(timestamp * 1000000))]) AS value
          FROM anchors)
    JOIN labels USING (column_name, value) WHERE code > 0),
{_scoring_ctes(among_shown=False)}
SELECT {_RANKED_COLUMNS} FROM scored
"""

BAYES_ONE_HOT_CONTEXT = f"""
WITH {_BOTH_LOGS}, {_ALL_CLICKS}, {LABELS},
runs AS (SELECT 0 AS run, {_PROPERTIES} + count(*) AS feature_count FROM labels WHERE column_name <> 'city_hour'),
features AS (
    SELECT 0 AS run, anchor_id, feature FROM property_features WHERE back = 1
    UNION ALL SELECT 0, anchor_id,
        unnest(['platform ' || platform, 'city ' || city, 'device ' || device, 'action ' || previous_action])
    FROM anchors),
{_scoring_ctes(among_shown=True)}
SELECT {_RANKED_COLUMNS} FROM scored
"""

_SPLIT_LOG = f"""{CATALOGUE}, {SPLIT}, {_anchor_ctes("(SELECT DISTINCT 'train' AS source, * FROM split_log)")}"""

_VALIDATION_SCORES = f"""{_SPLIT_LOG}, {_BASE_FEATURES}, {_ALL_CLICKS},
asked AS (SELECT 0 AS run, * FROM queries WHERE is_validation), {_scoring_ctes(among_shown=False)}"""

BAYES_VALIDATION_RUN = f"""
WITH {_VALIDATION_SCORES}
SELECT {KEY}, position, item_id, target, score, rank, 1 / rank AS reciprocal_rank, cold_start FROM scored
"""

BAYES_MRR_SLICES = f"""
WITH {_VALIDATION_SCORES},
hits AS (
    SELECT rank, ['all', if(score > 0, 'nonzero', NULL), if(max(score) OVER query > 0.1, 'by_max', NULL),
                  if(sum(score) OVER query > 0.001, 'by_mass', NULL)] AS slices
    FROM scored WHERE NOT cold_start WINDOW query AS (PARTITION BY anchor_id) QUALIFY item_id = target)
SELECT slice, avg(1 / rank) AS mrr, count(rank) AS hit_count
FROM unnest(['all', 'nonzero', 'by_max', 'by_mass']) AS every(slice)
LEFT JOIN (SELECT rank, unnest(slices) AS slice FROM hits) USING (slice)
GROUP BY slice
"""

BAYES_HISTORY_SWEEP = f"""
WITH {_SPLIT_LOG},
runs AS (
    SELECT run, (run // 2 + 1)::INT AS history_length, run % 2 = 1 AS updated,
           history_length * {_PROPERTIES} AS feature_count
    FROM range(6) AS settings(run)),
features AS (SELECT run, anchor_id, feature FROM property_features JOIN runs ON back <= history_length),
examples AS (SELECT run, clicks.* FROM clicks JOIN runs ON updated OR NOT is_validation),
asked AS (SELECT run, queries.* FROM queries, runs WHERE is_validation AND NOT cold_start),
{_scoring_ctes(among_shown=True)}
SELECT history_length, updated, (SELECT count(*) FROM classes WHERE classes.run = runs.run) AS class_count,
       count(rank) AS hit_count, avg(1 / rank) AS mrr
FROM runs LEFT JOIN (FROM scored WHERE item_id = target) USING (run)
GROUP BY runs.run, history_length, updated
"""

BAYES_DAILY_BACKTEST = f"""
WITH {CATALOGUE}, {_anchor_ctes("(SELECT DISTINCT 'train' AS source, * FROM train_log)")},
asked AS (SELECT make_timestamp(timestamp * 1000000)::DATE AS run, * FROM clicks),
runs AS (SELECT run, count(*) AS example_count, {_PROPERTIES} AS feature_count FROM asked GROUP BY run),
features AS (SELECT run, anchor_id, feature FROM property_features, runs WHERE back = 1),
examples AS (SELECT runs.run, anchor_id, reference FROM asked JOIN runs ON asked.run < runs.run),
{_scoring_ctes(among_shown=True)}
SELECT run AS event_day, (SELECT count(*) FROM examples WHERE examples.run = runs.run) AS train_count, example_count,
       count(rank) AS hit_count, avg(1 / rank) AS mrr
FROM runs LEFT JOIN (FROM scored WHERE item_id = reference) USING (run)
GROUP BY run, example_count
"""

DAILY_DELIVERY_RUN = f"""
WITH {CATALOGUE},
all_events AS MATERIALIZED (
    SELECT DISTINCT 'train' AS source, * FROM train_log
    UNION ALL BY NAME SELECT 'merged' AS source, * EXCLUDE (outcome) FROM ({MERGE_DELIVERED_EVENTS})),
source_property AS (
    SELECT 'train' AS source, item_id, property FROM item_property
    UNION ALL SELECT 'merged', item_id::VARCHAR, property
    FROM (SELECT item_id, unnest(property_indices) AS code FROM ({REFRESH_ITEM_CATALOGUE}))
    JOIN vocabulary USING (code)),
{_anchor_ctes("all_events")}, {_ALL_CLICKS},
asked AS (SELECT 0 AS run, * FROM queries WHERE source = 'merged'),
runs AS (SELECT 0 AS run, {_PROPERTIES} AS feature_count),
features AS (
    SELECT 0 AS run, anchor_id, property AS feature
    FROM (SELECT anchor_id, source, previous[1] AS item_id FROM anchors) JOIN source_property USING (source, item_id)),
{_scoring_ctes(among_shown=True)}
SELECT {_RANKED_COLUMNS}, cold_start FROM scored
"""
