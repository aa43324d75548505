"""DuckDB SQL equivalents of the evaluation jobs."""

from sessionrank.plans.shared_sql import KEY, MERGE, PREDICTIONS, SPLIT, entries

_METRICS = """avg(1 / rank) FILTER (item_id = target) AS mrr, count(*) FILTER (item_id = target) AS num_sessions,
       count(item_id) FILTER (target IS NULL) AS num_null_target"""

EVALUATE_PREDICTION_FOLDER = f"""
WITH {PREDICTIONS}, {SPLIT},
measured AS (
    SELECT *, rank = min(rank) FILTER (item_id = target) OVER (PARTITION BY file_name, {KEY}) AS is_best_hit
    FROM (SELECT file_name, {KEY}, item_id, rank FROM ranked_entries WHERE file_name <> 'ensemble.csv'
          UNION ALL SELECT 'ensemble.csv', {KEY}, item_id, rank FROM blend)
    JOIN validation_queries USING ({KEY}))
SELECT file_name, {_METRICS},
       coalesce(sum(1 / rank) FILTER (is_best_hit), 0) / (SELECT nullif(count(target), 0) FROM validation_queries)
           AS mrr_all
FROM (FROM files UNION SELECT 'ensemble.csv') LEFT JOIN measured USING (file_name)
GROUP BY file_name
"""

MERGE_AND_EVALUATE_FOLDER = f"""
WITH RECURSIVE {PREDICTIONS}, {MERGE}, {SPLIT},
compared AS (
    SELECT *, row_number() OVER (PARTITION BY file_name, {KEY} ORDER BY round(score, 9) DESC, position, item_id) AS rank
    FROM (SELECT file_name, {KEY}, item_id, position, score FROM file_shares UNION ALL SELECT 'merged', * FROM merged))
SELECT file_name, {_METRICS}
FROM (SELECT file_name FROM file_shares UNION SELECT 'merged')
LEFT JOIN (FROM compared JOIN validation_queries USING ({KEY})) USING (file_name)
GROUP BY file_name
"""

MRR_BY_CONFIDENCE = f"""
WITH {PREDICTIONS}, {SPLIT},
hits AS (
    SELECT file_name, rank,
           unnest(['all', if(score <> 0, 'nonzero', NULL), if(by_max, 'by_max', NULL), if(by_mass, 'by_mass', NULL)])
               AS slice
    FROM ranked_entries JOIN pools USING (file_name, {KEY}) JOIN validation_queries USING ({KEY})
    WHERE item_id = target)
SELECT file_name, slice, avg(1 / rank) AS mrr, count(rank) AS hit_count
FROM (SELECT file_name, unnest(['all', 'nonzero', 'by_max', 'by_mass']) AS slice FROM files)
LEFT JOIN hits USING (file_name, slice)
GROUP BY ALL
"""

MRR_BY_SEGMENT = f"""
WITH {PREDICTIONS}, {SPLIT}
SELECT file_name, dimension, segment, count(*) FILTER (rank = 1) AS query_count,
       count(*) FILTER (item_id = target) AS hit_count, avg(1 / rank) FILTER (item_id = target) AS mrr
FROM (SELECT *, unnest(['platform', 'city', 'device']) AS dimension, unnest([platform, city, device]) AS segment
      FROM ranked_entries JOIN validation_queries USING ({KEY}))
GROUP BY ALL
"""

_QUERY_VALUES = f"""{PREDICTIONS}, {SPLIT},
labelled AS (
    SELECT {KEY}, target, coalesce(1 / list_position({entries("impressions")}, target), 0) AS displayed
    FROM validation_queries WHERE target IS NOT NULL),
query_values AS (
    SELECT file_name, {KEY}, displayed, coalesce(max(1 / rank) FILTER (item_id = target), 0) AS value
    FROM ranked_entries JOIN labelled USING ({KEY}) GROUP BY ALL)"""

COMPARE_SCORER_PAIRS = f"""
WITH {_QUERY_VALUES},
shared AS (
    SELECT a.file_name AS file_a, b.file_name AS file_b, a.value AS value_a, b.value AS value_b
    FROM query_values AS a JOIN query_values AS b USING ({KEY})),
compared AS (
    SELECT file_a, file_b, count(value_a) AS query_count, avg(value_a) AS mrr_a, avg(value_b) AS mrr_b,
           count(*) FILTER (value_a > value_b) AS wins_a, count(*) FILTER (value_b > value_a) AS wins_b,
           stddev_samp(value_a - value_b) / sqrt(count(value_a)) AS standard_error
    FROM (SELECT a.file_name AS file_a, b.file_name AS file_b FROM files AS a, files AS b WHERE file_a < file_b)
    LEFT JOIN shared USING (file_a, file_b) GROUP BY ALL)
SELECT *, CASE WHEN round(abs(mrr_a - mrr_b), 9) > round(1.96 * standard_error, 9)
               THEN if(mrr_a > mrr_b, file_a, file_b) END AS better_file
FROM compared
"""

TUNE_CONFIDENCE_THRESHOLDS = f"""
WITH {_QUERY_VALUES},
answers AS (
    SELECT file_name, value - displayed AS gain, unnest(['by_max', 'by_mass']) AS rule,
           round(unnest([best_score, total_score]), 9) AS confidence, unnest([by_max, by_mass]) AS passes_at_start
    FROM query_values JOIN pools USING (file_name, {KEY})),
tried AS (
    SELECT file_name, rule, greatest(floor(confidence * 1000) + unnest([-1, 0, 1, 2]), 0) / 1000 AS threshold
    FROM answers
    UNION SELECT file_name, unnest(['by_max', 'by_mass']), 0 FROM files),
qualities AS (
    SELECT file_name, rule, threshold, count(*) FILTER (confidence > threshold) AS passed_count,
           (base + coalesce(sum(gain) FILTER (passes_at_start), 0)) / n AS start_mrr,
           (base + coalesce(sum(gain) FILTER (confidence > threshold), 0)) / n AS tuned_mrr
    FROM tried LEFT JOIN answers USING (file_name, rule),
         (SELECT coalesce(sum(displayed), 0) AS base, greatest(count(*), 1) AS n FROM labelled)
    GROUP BY file_name, rule, threshold, base, n)
SELECT * FROM (FROM qualities QUALIFY tuned_mrr >= max(tuned_mrr) OVER (PARTITION BY file_name, rule) - 1e-9)
QUALIFY threshold = min(threshold) OVER (PARTITION BY file_name, rule)
"""
