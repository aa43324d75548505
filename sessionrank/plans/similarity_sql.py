"""DuckDB SQL reference implementations of the exact similarity jobs."""

from sessionrank.plans.shared_sql import CATALOGUE

_OVERLAPS = """
cells AS (SELECT id, members, len(properties) AS size, unnest(properties) AS property FROM compared),
overlaps_of AS (
    SELECT a.id AS item_a, b.id AS item_b, a.members AS members_a, b.members AS members_b,
           a.size * b.size AS size_product, count(*)::INT AS shared_count
    FROM cells AS a JOIN cells AS b USING (property) WHERE a.id <> b.id GROUP BY ALL)"""

ITEM_NEAREST_NEIGHBOURS = f"""
WITH {CATALOGUE},
compared AS (SELECT item_id::BIGINT AS id, 1 AS members, properties FROM item_sets),
{_OVERLAPS}
SELECT item_a AS item_id,
       row_number() OVER (PARTITION BY item_a ORDER BY shared_count * shared_count / size_product DESC, item_b)::INT
           AS rank,
       item_b AS neighbour_id, shared_count, shared_count / sqrt(size_product) AS cosine
FROM overlaps_of QUALIFY rank <= 10
"""

SIMILAR_PROPERTY_SETS = f"""
WITH {CATALOGUE},
compared AS (SELECT min(item_id::BIGINT) AS id, count(*) AS members, properties FROM item_sets GROUP BY properties),
{_OVERLAPS}
SELECT item_a, item_b, members_a, members_b, shared_count, shared_count / sqrt(size_product) AS cosine
FROM overlaps_of WHERE item_a < item_b AND 100 * shared_count * shared_count >= 81 * size_product
"""
