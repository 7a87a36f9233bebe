"""DuckDB reference queries for the exact ``recommendation`` jobs, scoring every pair by brute force."""

from rankloom.plans.inputs_sql import INPUT_CTES

_UNRATED_CTES = f"""{INPUT_CTES},
unrated AS (
    SELECT * FROM (SELECT user_id, item_id, list_dot_product(w, h) + 0 AS score FROM users, items)
    ANTI JOIN ratings USING (user_id, item_id)
)
"""

BEST_ITEMS_PER_USER = f"""{_UNRATED_CTES}
SELECT user_id, place::INT AS place, item_id, score
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS place FROM unrated)
WHERE place <= 10
"""

BEST_USERS_PER_ITEM = f"""{_UNRATED_CTES}
SELECT item_id, place::INT AS place, user_id, score
FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, user_id) AS place FROM unrated)
WHERE place <= 20
"""

NEAREST_ITEMS = f"""{INPUT_CTES},
directed AS (SELECT *, sqrt(list_dot_product(h, h)) AS norm FROM items WHERE list_max(h) > 0 OR list_min(h) < 0),
cosines AS (
    SELECT a.item_id, b.item_id AS neighbor_id, list_dot_product(a.h, b.h) / (a.norm * b.norm) AS cosine
    FROM directed a JOIN directed b ON a.item_id != b.item_id
)
SELECT item_id, (row_number() OVER best)::INT AS place, neighbor_id, cosine FROM cosines
WINDOW best AS (PARTITION BY item_id ORDER BY round(cosine, 9) DESC, neighbor_id)
QUALIFY row_number() OVER best <= 10
"""

RANKED_PAGES = f"""{INPUT_CTES},
candidates AS (
    SELECT user_id, requested_at, item_id, list_dot_product(w, h) AS score
    FROM (SELECT DISTINCT user_id, requested_at, item_id FROM score_requests)
    LEFT JOIN users USING (user_id) LEFT JOIN items USING (item_id)
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL
)
SELECT *, (row_number() OVER page)::INT AS place FROM candidates
WINDOW page AS (PARTITION BY user_id, requested_at ORDER BY score DESC NULLS LAST, item_id)
"""
