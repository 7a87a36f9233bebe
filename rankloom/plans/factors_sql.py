"""DuckDB reference queries for the jobs in ``factors``."""

from rankloom.plans.inputs_sql import INPUT_CTES

VECTOR_STATUS = f"""{INPUT_CTES},
kept AS (
    SELECT 'user' AS side, *, true AS has_row FROM user_factors
    UNION ALL SELECT 'item', *, true FROM item_factors
),
norms AS (SELECT side, id, sqrt(list_dot_product(features, features)) AS norm FROM vectors)
SELECT side, id, coalesce(d.n_ratings, 0) AS n_ratings,
       CASE WHEN has_row IS NULL THEN 'missing' WHEN features IS NULL THEN 'null_vector'
            WHEN len(features) != 10 THEN 'wrong_rank' WHEN norm IS NULL THEN 'not_finite'
            WHEN d.n_ratings IS NULL THEN 'unrated' ELSE 'ok' END AS status,
       norm
FROM degrees d FULL JOIN kept USING (side, id) LEFT JOIN norms USING (side, id)
"""

UPSERTED_USERS = f"""{INPUT_CTES}
SELECT user_id AS id, coalesce(features, w) AS features, update_id,
       CASE WHEN update_id IS NULL THEN 'kept' WHEN w IS NULL THEN 'inserted' ELSE 'updated' END AS status
FROM users FULL JOIN newest_updates USING (user_id)
"""

SCORED_RATINGS = f"""{INPUT_CTES}
SELECT usable.*, list_dot_product(w, h) AS prediction, e AS residual
FROM usable LEFT JOIN scored USING (rating_id)
"""

SCORED_LIVE_RATINGS = f"""{INPUT_CTES}
SELECT event_id, live.user_id, live.item_id, live.rating, list_dot_product(w, h) AS prediction, e AS residual
FROM live LEFT JOIN scored_live USING (event_id)
"""

GRADIENTS_PER_RATING = f"""{INPUT_CTES},
counts AS (SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items FROM scored)
SELECT rating_id, dim, 2 * (0.1 * w[dim + 1] / n_users - e * h[dim + 1]) AS user_gradient,
       2 * (0.1 * h[dim + 1] / n_items - e * w[dim + 1]) AS item_gradient
FROM scored, counts, dims
"""

GRADIENTS_PER_ID = f"""{INPUT_CTES}
SELECT 'user' AS side, user_id AS id, dim, count(*) AS n_ratings, sum(e * h[dim + 1]) AS gradient
FROM scored, dims GROUP BY ALL
UNION ALL
SELECT 'item', item_id, dim, count(*), sum(e * w[dim + 1]) FROM scored, dims GROUP BY ALL
"""

STEPPED_USERS = f"""{INPUT_CTES},
gradients AS (SELECT user_id, dim, sum(e * h[dim + 1]) AS gradient FROM scored, dims GROUP BY ALL)
SELECT user_id AS id, dim, coalesce(0.998 * w[dim + 1] + 0.02 * gradient, w[dim + 1]) AS value,
       gradient IS NOT NULL AS updated
FROM (SELECT * FROM users, dims) LEFT JOIN gradients USING (user_id, dim)
"""
