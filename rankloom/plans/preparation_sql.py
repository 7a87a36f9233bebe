"""DuckDB reference queries for the expected output of the ``preparation`` jobs."""

from rankloom.plans.inputs_sql import INPUT_CTES, pmod_sql

PARSED_LINES = r"""
WITH split_lines AS (
    SELECT 'csv' AS file_format, *, string_split(line, ',') AS fields FROM rating_csv_lines
    UNION ALL SELECT 'dat', *, string_split(line, '::') FROM rating_dat_lines
),
checked AS (
    SELECT *, CASE
        WHEN len(fields) < 3 THEN 'short'
        WHEN NOT regexp_full_match(fields[1], '[+-]?[0-9]{1,18}')
          OR NOT regexp_full_match(fields[2], '[+-]?[0-9]{1,18}') THEN 'id'
        WHEN NOT regexp_full_match(fields[3], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
          OR NOT coalesce(isfinite(try_cast(fields[3] AS DOUBLE)), false) THEN 'rating'
    END AS fault
    FROM split_lines
),
well_formed AS (
    SELECT file_format, file_name, line_id, try_cast(fields[1] AS BIGINT) - 1 AS user_id,
           try_cast(fields[2] AS BIGINT) - 1 AS item_id, try_cast(fields[3] AS DOUBLE) AS rating
    FROM checked WHERE fault IS NULL
)
"""

FAULTS_PER_FILE = f"""{PARSED_LINES}
SELECT file_format, file_name, count(*) AS n_lines,
       count(*) FILTER (fault = 'short') AS n_short,
       count(*) FILTER (fault = 'id') AS n_bad_id,
       count(*) FILTER (fault = 'rating') AS n_bad_rating,
       min(line_id) FILTER (fault IS NOT NULL) AS first_bad_line_id, count(fault) = 0 AS accepted
FROM checked GROUP BY file_format, file_name
"""

REJECT_REASONS = """
SELECT rating_id, user_id, item_id, CASE WHEN isfinite(r.rating) THEN r.rating END AS rating,
       CASE WHEN user_id IS NULL THEN 'null_user' WHEN item_id IS NULL THEN 'null_item'
            WHEN r.rating IS NULL THEN 'null_rating' WHEN NOT isfinite(r.rating) THEN 'not_finite'
       END AS reject_reason
FROM ratings r
"""

PURCHASE_RATINGS = """
SELECT o_custkey AS user_id, l_partkey AS item_id, avg(ceil(l_quantity / 10)) AS rating
FROM lineitem JOIN orders ON l_orderkey = o_orderkey
WHERE o_custkey IS NOT NULL AND l_partkey IS NOT NULL AND isfinite(l_quantity)
GROUP BY ALL
"""

ONE_BASED_RATINGS = f"{INPUT_CTES} SELECT user_id + 1 AS file_user_id, item_id + 1 AS file_item_id, rating FROM usable"

DENSE_IDS = f"""{INPUT_CTES}
SELECT side, id, row_number() OVER (PARTITION BY side ORDER BY id) - 1 AS dense_id, n_ratings FROM degrees
"""

CURRENT_RATINGS = """
WITH candidates AS (
    SELECT user_id, item_id, rating, rated_at, 'log' AS origin, rating_id AS id
    FROM ratings WHERE isfinite(rating)
    UNION ALL
    SELECT user_id, item_id, rating, rated_at, 'event', event_id
    FROM rating_events WHERE rating IS NULL OR isfinite(rating)
),
winners AS (
    SELECT * FROM candidates WHERE user_id IS NOT NULL AND item_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, item_id ORDER BY rated_at DESC NULLS LAST, origin = 'event' DESC, id DESC
    ) = 1
)
SELECT user_id, item_id, rating, rated_at, origin FROM winners WHERE rating IS NOT NULL
"""

MATRIX_SIZE = f"""{INPUT_CTES}
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
       max(user_id) AS max_user_id, max(item_id) AS max_item_id
FROM usable
"""

DEGREE_BANDS = f"""{INPUT_CTES}
SELECT side, (2 ** floor(log2(d.n_ratings + 0.5)))::BIGINT AS band, count(*) AS n_ids,
       sum(d.n_ratings)::BIGINT AS n_ratings, max(d.n_ratings) AS max_degree
FROM degrees d GROUP BY 1, 2
"""

BLOCKED_RATINGS = f"""{INPUT_CTES}
SELECT *, {pmod_sql("user_id", 3)} AS user_block, {pmod_sql("item_id", 3)} AS item_block,
       {pmod_sql("item_id - user_id", 3)} AS stratum
FROM usable
"""

SECOND_STRATUM = (
    f"SELECT * EXCLUDE (stratum) FROM ({BLOCKED_RATINGS}) WHERE stratum = 1"
)

LAST_USER_SHARD = (
    f"{INPUT_CTES} SELECT * FROM usable WHERE {pmod_sql('user_id', 3)} = 2"
)

BLOCK_MEMBERS = (
    f"{INPUT_CTES} SELECT side, {pmod_sql('id', 3)} AS block, id FROM degrees"
)

STRATUM_LOADS = f"""{INPUT_CTES},
grids AS (SELECT unnest([3, 10, 100]) AS blocks),
strata AS (SELECT blocks, unnest(range(blocks))::INT AS stratum FROM grids),
cells AS (
    SELECT blocks, {pmod_sql("item_id - user_id", "blocks")} AS stratum, {pmod_sql("user_id", "blocks")}, count(*) AS n
    FROM usable, grids GROUP BY ALL
)
SELECT blocks, stratum, coalesce(sum(n), 0)::BIGINT AS n_ratings, count(n) AS n_cells,
       coalesce(max(n), 0) AS max_cell, max(n) * blocks / sum(n) AS imbalance
FROM strata LEFT JOIN cells USING (blocks, stratum) GROUP BY blocks, stratum
"""

USER_LISTS = f"""{INPUT_CTES}
SELECT user_id, count(*) AS n_ratings, list(struct_pack(item_id, rating) ORDER BY item_id, rating) AS entries
FROM usable GROUP BY user_id
"""

_LIST_PIECES = """,
numbered AS (
    SELECT *, ((row_number() OVER (PARTITION BY {key} ORDER BY {other}, rating) - 1) // 1000)::INT AS piece,
           count(*) OVER (PARTITION BY {key}) AS n_ratings
    FROM usable
)
SELECT {key}, piece, n_ratings, list(struct_pack({other}, rating) ORDER BY {other}, rating) AS entries
FROM numbered GROUP BY ALL
"""
USER_LIST_PIECES = INPUT_CTES + _LIST_PIECES.format(key="user_id", other="item_id")
ITEM_LIST_PIECES = INPUT_CTES + _LIST_PIECES.format(key="item_id", other="user_id")

LISTS_PER_BLOCK = f"""{INPUT_CTES}
SELECT side, id, {pmod_sql("other_id", 100)} AS other_block, count(*) AS n_ratings,
       list(struct_pack(other_id, rating) ORDER BY other_id, rating) AS entries
FROM sides GROUP BY ALL
"""

# 5-core filter: keep the pairs whose user and item both have degree >= 5, and repeat until no pair is removed.
DENSE_CORE = f"""{INPUT_CTES},
rounds AS (
    WITH RECURSIVE peeled AS (
        SELECT DISTINCT user_id, item_id, false AS settled FROM usable
        UNION ALL
        SELECT user_id, item_id, bool_and(stays) OVER () FROM (
            SELECT *, least(count(*) OVER (PARTITION BY user_id), count(*) OVER (PARTITION BY item_id)) >= 5 AS stays
            FROM peeled WHERE NOT settled
        ) QUALIFY stays
    )
    FROM peeled
)
SELECT * FROM usable SEMI JOIN (FROM rounds WHERE settled) USING (user_id, item_id)
"""
