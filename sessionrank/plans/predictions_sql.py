"""DuckDB SQL equivalents of the jobs that process prediction files."""

from sessionrank.plans.shared_sql import (
    EARLY_TEST_SESSIONS,
    KEY,
    PREDICTIONS,
    TEST_QUERIES,
    entries,
    shown,
)

CHECK_PREDICTION_FILES = f"""
WITH {PREDICTIONS}
SELECT file_name, count(*) AS row_count, count(*) FILTER (fault = 'missing_list') AS missing_list,
       count(*) FILTER (fault = 'unequal_lists') AS unequal_lists, count(*) FILTER (fault = 'bad_score') AS bad_score,
       count(*) FILTER (row_total = 0) AS zero_total, count(*) FILTER (row_total < 0) AS negative_total,
       count(*) FILTER (row_total > 0) AS good, count(*) FILTER (occurrence = 2) AS repeated_keys
FROM (SELECT *, row_number() OVER (PARTITION BY file_name, {KEY}) AS occurrence FROM listed)
LEFT JOIN row_totals USING (row_id)
GROUP BY file_name
"""

RANK_PREDICTION_ENTRIES = f"""
WITH {PREDICTIONS}
SELECT file_name, {KEY}, rank, position, item_id, score, if(total_score = 0, 0, score / total_score) AS share,
       1 / rank AS reciprocal_rank
FROM ranked_entries JOIN pools USING (file_name, {KEY})
"""

CONFIDENT_QUERIES = f"WITH {PREDICTIONS} SELECT * FROM pools WHERE by_max OR by_mass"

EXTRACT_SUBSET_PREDICTIONS = f"""
WITH {EARLY_TEST_SESSIONS} SELECT * FROM model_outputs SEMI JOIN early_test_sessions USING (session_id)
"""

PREDICTION_COVERAGE = f"""
WITH {PREDICTIONS}, {TEST_QUERIES},
answers AS (
    SELECT file_name, {KEY}, bool_or(score <> 0) AS scored, list_sort(list(DISTINCT item_id)) AS answered
    FROM entries GROUP BY ALL),
asked AS (SELECT {KEY}, list_sort(list_distinct({entries("impressions")})) AS displayed FROM test_queries)
SELECT file_name, (SELECT count(*) FROM asked) AS query_count, count(displayed) FILTER (scored) AS scored_count,
       count(displayed) FILTER (NOT scored) AS zero_count,
       (SELECT count(*) FROM asked) - count(displayed) AS missing_count,
       count(*) FILTER (answered <> displayed) AS mismatch_count, count(answered) - count(displayed) AS surplus_count
FROM files LEFT JOIN answers USING (file_name) LEFT JOIN asked USING ({KEY})
GROUP BY file_name
"""

COMPLETE_SUBMISSIONS = f"""
WITH {PREDICTIONS}, {TEST_QUERIES},
wanted AS (SELECT file_name, {KEY}, item_id, min(position) AS place FROM {shown("test_queries")}, files GROUP BY ALL),
best AS (SELECT file_name, {KEY}, item_id, max(score) AS score FROM entries GROUP BY ALL)
SELECT file_name, {KEY}, string_agg(item_id, ' ' ORDER BY score DESC NULLS LAST, place) AS item_recommendations,
       count(score) = 0 AS fallback
FROM wanted LEFT JOIN best USING (file_name, {KEY}, item_id)
GROUP BY ALL
"""
