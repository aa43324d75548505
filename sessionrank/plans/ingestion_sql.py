"""DuckDB SQL equivalents of the ingestion jobs."""

from sessionrank.plans.shared_sql import CATALOGUE, KEY, entries

_EVENT_COLUMNS = f"{KEY}, action_type, reference, platform, city, device, current_filters, impressions, prices"
_FIELD = '"(?:[^"]|"")*"|[^",]*'


def _parsed_records_sql(table: str, columns: str) -> str:
    """Build a subquery that parses CSV lines into string columns, skipping empty lines and headers."""
    names = columns.split(", ")
    unquoted = """CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END"""
    return f"""(
        SELECT file_name, line_no, well_shaped AND len(fields) = {len(names)} AS well_shaped,
               {", ".join(f"fields[{index}] AS {name}" for index, name in enumerate(names, 1))}
        FROM (SELECT *, regexp_full_match(raw_line || ',', '(?:(?:{_FIELD}),)+') AS well_shaped,
                     list_transform(regexp_extract_all(raw_line || ',', '({_FIELD}),', 1),
                                    lambda field: nullif({unquoted}, '')) AS fields
              FROM {table} WHERE raw_line NOT IN ('', '{",".join(names)}')))"""


DELIVERED_EVENTS = f"""
checked_lines AS (
    SELECT *, CASE WHEN NOT well_shaped THEN 'malformed'
                   WHEN user_id || session_id || timestamp || step || action_type || platform || city || device IS NULL
                        THEN 'missing_field'
                   WHEN regexp_full_match(timestamp, '[0-9]{{1,10}}') AND regexp_full_match(step, '[0-9]{{1,9}}')
                        AND trim(step, '0') <> '' THEN 'ok'
                   ELSE 'bad_number' END AS status
    FROM {_parsed_records_sql("event_csv_lines", _EVENT_COLUMNS)}),
ok_lines AS (
    SELECT * EXCLUDE (well_shaped) REPLACE (try_cast(timestamp AS BIGINT) AS timestamp, try_cast(step AS INT) AS step)
    FROM checked_lines WHERE status = 'ok'),
delivered AS (
    SELECT {_EVENT_COLUMNS} FROM ok_lines
    QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY file_name DESC, line_no DESC) = 1)"""

INGEST_EVENT_FILES = f"""
WITH {DELIVERED_EVENTS}
SELECT file_name, line_no, status, {_EVENT_COLUMNS}, make_timestamp(timestamp * 1000000) AS event_time FROM ok_lines
UNION ALL BY NAME
SELECT file_name, line_no, status FROM checked_lines WHERE status <> 'ok'
"""

MERGE_DELIVERED_EVENTS = f"""
WITH {DELIVERED_EVENTS},
stored AS (SELECT DISTINCT {_EVENT_COLUMNS} FROM test_log),
changed AS (SELECT * FROM delivered EXCEPT SELECT * FROM stored)
SELECT *, 'unchanged' AS outcome FROM stored ANTI JOIN changed USING ({KEY})
UNION ALL SELECT *, 'updated' FROM changed SEMI JOIN stored USING ({KEY})
UNION ALL SELECT *, 'inserted' FROM changed ANTI JOIN stored USING ({KEY})
"""

REFRESH_ITEM_CATALOGUE = f"""
WITH {CATALOGUE},
delivered AS (
    SELECT try_cast(item_id AS BIGINT) AS id, properties FROM {_parsed_records_sql("item_csv_lines", "item_id, properties")}
    WHERE well_shaped AND regexp_full_match(item_id, '[0-9]{{1,18}}')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name DESC, line_no DESC) = 1),
refreshed AS (
    SELECT id, properties, list_sort(list_distinct({entries("properties")})) AS names
    FROM (SELECT * FROM delivered
          UNION ALL SELECT item_id, properties FROM item_metadata WHERE item_id NOT IN (SELECT id FROM delivered))),
coded AS (
    SELECT id, list(code ORDER BY code) AS codes
    FROM (SELECT id, unnest(names) AS property FROM refreshed) JOIN vocabulary USING (property) GROUP BY id)
SELECT id AS item_id, refreshed.properties,
       CASE WHEN item_sets.item_id IS NULL THEN 'inserted'
            WHEN item_sets.properties = names THEN 'unchanged' ELSE 'updated' END AS outcome,
       coalesce(codes, []) AS property_indices, (len(names) - coalesce(len(codes), 0))::INT AS unseen_count
FROM refreshed LEFT JOIN coded USING (id) LEFT JOIN item_sets ON item_sets.item_id = id::VARCHAR
"""
