"""DuckDB SQL reference implementations of the blending jobs."""

from sessionrank.plans.shared_sql import KEY, MERGE, PREDICTIONS, SPLIT, SUMMED_SHARES

BLEND_PREDICTION_FOLDER = f"WITH {PREDICTIONS} SELECT * FROM blend"

MERGE_PREDICTION_SCORES = f"""
WITH RECURSIVE {PREDICTIONS}, {MERGE}
SELECT *, row_number() OVER (PARTITION BY {KEY} ORDER BY round(score, 9) DESC, position, item_id)::INT AS rank
FROM merged
"""

BLEND_ABLATION = f"""
WITH {PREDICTIONS}, {SPLIT},
omissions AS (SELECT file_name AS left_out FROM files WHERE file_name <> 'ensemble.csv' UNION ALL SELECT 'none'),
hits AS (
    SELECT left_out,
           row_number() OVER (PARTITION BY left_out, {KEY} ORDER BY round({SUMMED_SHARES}, 9) DESC, item_id DESC)
               AS rank
    FROM row_shares JOIN validation_queries USING ({KEY}) JOIN omissions ON left_out <> file_name
    GROUP BY left_out, {KEY}, target, item_id QUALIFY item_id = target)
SELECT left_out, count(rank) AS hit_count,
       coalesce(sum(1 / rank), 0) / (SELECT nullif(count(target), 0) FROM validation_queries) AS mrr_all
FROM omissions LEFT JOIN hits USING (left_out) GROUP BY left_out
"""
