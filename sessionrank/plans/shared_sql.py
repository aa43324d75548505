"""DuckDB common table expressions shared by the jobs' SQL reference implementations.

They favour readability over speed, and share no code with the Spark jobs they are compared against.
"""

KEY = "user_id, session_id, timestamp, step"
CLICKOUT = "action_type = 'clickout item'"
ITEM_EVENT = "regexp_full_match(reference, '[0-9]+')"
SESSION_WINDOW = "PARTITION BY source, session_id ORDER BY step, timestamp, user_id"


def entries(column: str, separator: str = "|") -> str:
    """Return an expression that splits a delimited string and drops empty elements."""
    return f"list_filter(string_split(coalesce({column}, ''), '{separator}'), lambda piece: piece <> '')"


def shown(clickouts_table: str) -> str:
    """Return a subquery that explodes impressions into one row per ``item_id`` and ``position``."""
    return f"""(
        SELECT * FROM (
            SELECT *, unnest(string_split(impressions, '|')) AS item_id,
                   (generate_subscripts(string_split(impressions, '|'), 1) - 1)::INT AS position
            FROM {clickouts_table})
        WHERE item_id <> '')"""


def round_half_even(count: str, numerator: int, denominator: int) -> str:
    """Return an expression for ``count * numerator / denominator``, rounded half to even."""
    quotient = f"({count} * {numerator} // {denominator})"
    remainder = f"({count} * {numerator} % {denominator})"
    return f"({quotient} + (2 * {remainder} + {quotient} % 2 > {denominator})::INT)"


LOGS = """
logs AS (SELECT 'train' AS source, * FROM train_log UNION ALL SELECT 'test' AS source, * FROM test_log),
distinct_events AS (SELECT DISTINCT * FROM logs)"""

TEST_QUERIES = f"""
test_queries AS (SELECT DISTINCT * FROM test_log WHERE {CLICKOUT} AND reference IS NULL)"""

CATALOGUE = f"""
item_sets AS (
    SELECT item_id::VARCHAR AS item_id, list_sort(list_distinct({entries("properties")})) AS properties
    FROM item_metadata),
item_property AS (SELECT item_id, unnest(properties) AS property FROM item_sets),
vocabulary AS (
    SELECT property, (row_number() OVER (ORDER BY property) - 1)::INT AS code
    FROM (SELECT DISTINCT property FROM item_property)),
item_codes AS (
    SELECT item_id, coalesce(list(code ORDER BY code) FILTER (code IS NOT NULL), []) AS property_indices
    FROM item_sets LEFT JOIN item_property USING (item_id) LEFT JOIN vocabulary USING (property)
    GROUP BY item_id)"""


def ordered_sessions(log_table: str) -> str:
    """Return a subquery that ranks sessions with a clickout and a step 1 by start time (``place`` out of ``n``)."""
    return f"""(
        SELECT session_id, max(step) FILTER ({CLICKOUT}) AS last_step, count(*) OVER () AS n,
               row_number() OVER (ORDER BY min(timestamp) FILTER (step = 1), session_id) AS place
        FROM {log_table} GROUP BY session_id HAVING bool_or({CLICKOUT}) AND bool_or(step = 1))"""


def masked(sessions_table: str) -> str:
    """Return a subquery for the given sessions' training rows, with the last validation clicks masked."""
    mask_condition = f"is_validation AND {CLICKOUT} AND step = last_step"
    return f"""(
        SELECT train_log.* REPLACE (CASE WHEN {mask_condition} THEN NULL ELSE train_log.reference END AS reference),
               true AS is_train, is_validation, CASE WHEN {mask_condition} THEN train_log.reference END AS target
        FROM train_log JOIN {sessions_table} USING (session_id))"""


SPLIT = f"""
split_sessions AS (SELECT *, place > {round_half_even("n", 3, 4)} AS is_validation FROM {ordered_sessions("train_log")}),
split_log AS {masked("split_sessions")},
validation_queries AS (SELECT DISTINCT * FROM split_log WHERE is_validation AND {CLICKOUT} AND reference IS NULL)"""

EARLY_TEST_SESSIONS = f"""
early_test_sessions AS (SELECT session_id FROM {ordered_sessions("test_log")} WHERE place <= {round_half_even("n", 1, 20)})"""

LABELS = """
hourly_logs AS (SELECT *, city || hour(make_timestamp(timestamp * 1000000))::VARCHAR AS city_hour FROM logs),
labels AS (
    SELECT column_name, value, (row_number() OVER (PARTITION BY column_name ORDER BY value) - 1)::INT AS code,
           count(*) AS row_count
    FROM (SELECT unnest(['action_type', 'platform', 'city', 'device', 'city_hour']) AS column_name,
                 unnest([action_type, platform, city, device, city_hour]) AS value
          FROM hourly_logs)
    GROUP BY column_name, value)"""


def edges(column: str, table: str) -> str:
    """Return a scalar subquery for the eleven quantiles used as a column's bin edges."""
    return f"""(
        SELECT list(low.value + (high.value - low.value) * ((low.n - 1) * eighteenths % 18) / 18 ORDER BY eighteenths)
        FROM unnest([0, 2, 4, 6, 8, 9, 10, 12, 14, 16, 18]) AS cuts(eighteenths)
        JOIN (SELECT {column}::DOUBLE AS value, count(*) OVER () AS n, row_number() OVER (ORDER BY {column}) - 1 AS i
              FROM {table}) AS low ON low.i = (low.n - 1) * eighteenths // 18
        JOIN (SELECT {column}::DOUBLE AS value, row_number() OVER (ORDER BY {column}) - 1 AS i
              FROM {table}) AS high ON high.i = least(low.i + 1, low.n - 1))"""


def price_bin(column: str) -> str:
    """Return an expression for the bin index of a non-zero price: the number of ``edges`` below it."""
    edges_below = (
        f"list_filter(edges, lambda edge: round(edge, 9) < round({column}::DOUBLE, 9))"
    )
    return f"CASE WHEN {column} <> 0 THEN len({edges_below})::INT END"


PRICES = f"""
priced AS (
    SELECT *, string_split(prices, '|')[position + 1]::INT AS price
    FROM {shown("logs")}
    WHERE {CLICKOUT} AND regexp_full_match(string_split(prices, '|')[position + 1], '[0-9]{{1,9}}')),
item_means AS (
    SELECT item_id, count(*) AS impression_count, sum(price) / count(*) AS mean_price FROM priced GROUP BY item_id),
item_edges AS (SELECT {edges("mean_price", "item_means")} AS edges),
item_bins AS (SELECT item_means.*, {price_bin("mean_price")} AS price_bin FROM item_means, item_edges)"""

# Score strings are parsed as fixed-point integers at this decimal scale, so DuckDB sums them without rounding.
_DECIMAL_SCALE = 120
_NUMBER_PATTERN = r"([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?"

EXACT_TOTAL = f"(sum(units)::VARCHAR || 'e-{_DECIMAL_SCALE}')::DOUBLE"

# Near-zero totals produce huge normalised scores. Sum those separately so they can cancel without precision loss.
SUMMED_SHARES = (
    "(sum(if(abs(share) > 1e9, share, 0)) + sum(if(abs(share) > 1e9, 0, share)))"
)

PREDICTIONS = f"""
files AS (SELECT DISTINCT file_name FROM model_outputs),
listed AS MATERIALIZED (
    SELECT *, CASE WHEN len(items) = 0 OR len(numbers) = 0 THEN 'missing_list'
                   WHEN len(items) <> len(numbers) THEN 'unequal_lists'
                   WHEN NOT list_bool_and(list_transform(numbers, lambda number: regexp_full_match(number, '{_NUMBER_PATTERN}')
                        AND coalesce(isfinite(try_cast(number AS DOUBLE)), false))) THEN 'bad_score' END AS fault
    FROM (SELECT row_number() OVER () AS row_id, file_name, {KEY},
                 {entries("item_recommendations", " ")} AS items, {entries("item_probs", " ")} AS numbers
          FROM model_outputs)),
entries AS (
    SELECT row_id, file_name, {KEY}, position, item_id, number::DOUBLE AS score,
           (replace(parts.sign, '+', '') || parts.whole || parts.fraction
            || repeat('0', {_DECIMAL_SCALE} + coalesce(try_cast(parts.power AS INT), 0) - len(parts.fraction)))::BIGNUM AS units
    FROM (SELECT *, regexp_extract(number, '{_NUMBER_PATTERN}', ['sign', 'whole', 'fraction', 'power']) AS parts
          FROM (SELECT row_id, file_name, {KEY}, generate_subscripts(items, 1)::INT AS position,
                       unnest(items) AS item_id, unnest(numbers) AS number
                FROM listed WHERE fault IS NULL))),
row_totals AS (SELECT row_id, {EXACT_TOTAL} AS row_total FROM entries GROUP BY row_id),
pools AS (
    SELECT *, round(best_score, 9) > 0.1 AS by_max, round(total_score, 9) > 0.001 AS by_mass
    FROM (SELECT file_name, {KEY}, count(*) AS entry_count, max(score) AS best_score, {EXACT_TOTAL} AS total_score
          FROM entries GROUP BY ALL)),
ranked_entries AS (
    SELECT * EXCLUDE (units),
           row_number() OVER (PARTITION BY file_name, {KEY} ORDER BY score DESC, position, item_id)::INT AS rank
    FROM entries),
row_shares AS (
    SELECT row_id, file_name, {KEY}, item_id, score / row_total AS share
    FROM entries JOIN row_totals USING (row_id) WHERE row_total <> 0 AND file_name <> 'ensemble.csv'),
blend AS (
    SELECT {KEY}, item_id, {SUMMED_SHARES} AS score,
           row_number() OVER (PARTITION BY {KEY} ORDER BY round({SUMMED_SHARES}, 9) DESC, item_id DESC)::INT AS rank
    FROM row_shares GROUP BY {KEY}, item_id)"""

# Requires WITH RECURSIVE: files are merged one at a time.
MERGE = f"""
file_shares AS (
    SELECT file_name, dense_rank() OVER (ORDER BY file_name) AS turn, count(*) OVER (PARTITION BY file_name) AS pairs,
           {KEY}, item_id, min(position) AS position,
           CASE WHEN total_score = 0 THEN 0 ELSE {EXACT_TOTAL} / total_score END AS score
    FROM entries JOIN pools USING (file_name, {KEY}) GROUP BY file_name, {KEY}, item_id, total_score),
turns AS (
    SELECT turn, pairs >= max(pairs) OVER (ORDER BY turn) AS takes_over
    FROM (SELECT DISTINCT turn, pairs FROM file_shares)),
merging AS (
    SELECT turn, {KEY}, item_id, position, score FROM file_shares WHERE turn = 1
    UNION ALL
    SELECT turn, {KEY}, item_id, min(position) FILTER (is_new = takes_over), sum(score)
    FROM (SELECT turn + 1 AS turn, {KEY}, item_id, position, score, false AS is_new FROM merging
          UNION ALL
          SELECT turn, {KEY}, item_id, position, score, true FROM file_shares
          WHERE turn = (SELECT max(turn) + 1 FROM merging))
    JOIN turns USING (turn)
    GROUP BY turn, {KEY}, item_id HAVING bool_or(is_new = takes_over)),
merged AS (SELECT * EXCLUDE (turn) FROM merging WHERE turn = (SELECT max(turn) FROM turns))"""
