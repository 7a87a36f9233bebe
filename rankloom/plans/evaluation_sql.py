"""DuckDB reference queries for the jobs in ``evaluation``."""

from rankloom.plans.factors_sql import GRADIENTS_PER_ID
from rankloom.plans.inputs_sql import INPUT_CTES, pmod_sql

MEAN_SQUARED_ERROR = f"""{INPUT_CTES}
SELECT count(*) AS n_scored, (SELECT count(*) FROM usable) - count(*) AS n_missing, avg(e * e) AS mse
FROM scored
"""

ERROR_PER_CELL = f"""{INPUT_CTES}
SELECT {pmod_sql("user_id", 3)} AS user_block, {pmod_sql("item_id", 3)} AS item_block,
       count(*) AS n_ratings, avg(e * e) AS mse
FROM scored GROUP BY ALL
"""

RESIDUAL_NORM = f"""{INPUT_CTES}
SELECT count(*) AS n_groups, sum(norm) / 3 AS residual_norm
FROM (SELECT sqrt(sum(e * e)) AS norm FROM scored GROUP BY item_id, {pmod_sql("user_id", 3)})
"""

OBJECTIVE = f"""{INPUT_CTES},
terms AS (
    SELECT side, features[dim + 1] AS x, 0.2 * x - 2 * gradient AS g
    FROM ({GRADIENTS_PER_ID}) JOIN vectors USING (side, id)
),
totals AS (
    SELECT (SELECT coalesce(sum(e * e), 0) FROM scored) AS squared_error,
           coalesce(0.1 * sum(x * x), 0) AS penalty,
           coalesce(sqrt(sum(g * g) FILTER (side = 'user')), 0) AS user_gradient_norm,
           coalesce(sqrt(sum(g * g) FILTER (side = 'item')), 0) AS item_gradient_norm
    FROM terms
)
SELECT squared_error, penalty, squared_error + penalty AS objective, user_gradient_norm, item_gradient_norm
FROM totals
"""

ERROR_PER_ITEM = f"""{INPUT_CTES}
SELECT item_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating,
       avg(rating - e) AS mean_prediction, avg(e * e) AS mse,
       sum(e * e) / nullif(sum(sum(e * e)) OVER (), 0) AS error_share
FROM scored GROUP BY item_id
"""

ERROR_BY_ACTIVITY = f"""{INPUT_CTES},
bands AS (SELECT side, id, (10 ** floor(log10(n_ratings + 0.5)))::BIGINT AS band FROM degrees)
SELECT coalesce(u.band, 0) AS user_band, coalesce(i.band, 0) AS item_band,
       count(*) AS n_events, count(DISTINCT user_id) AS n_users, avg(e * e) AS mse
FROM scored_live
LEFT JOIN bands u ON u.side = 'user' AND u.id = user_id
LEFT JOIN bands i ON i.side = 'item' AND i.id = item_id
GROUP BY ALL
"""

BASELINE_ERRORS = f"""{INPUT_CTES},
means AS (SELECT side, id, avg(rating) AS mean FROM sides GROUP BY ALL),
guesses AS (
    SELECT rating, rating - e AS model, overall AS global_mean,
           coalesce(u.mean, overall) AS user_mean, coalesce(i.mean, overall) AS item_mean
    FROM (SELECT *, (SELECT avg(rating) FROM usable) AS overall FROM scored_live)
    LEFT JOIN means u ON u.side = 'user' AND u.id = user_id
    LEFT JOIN means i ON i.side = 'item' AND i.id = item_id
)
""" + " UNION ALL ".join(
    f"""SELECT '{name}' AS predictor, count(*) AS n_events,
               avg((rating - {name}) ** 2) AS mse, avg(abs(rating - {name})) AS mae FROM guesses"""
    for name in ("model", "global_mean", "user_mean", "item_mean")
)

UPDATE_EFFECTS = f"""{INPUT_CTES},
errors AS (
    SELECT user_id, count(*) AS n, avg(e * e) AS mse_before,
           avg((rating - list_dot_product(features, h)) ** 2) AS mse_after
    FROM scored JOIN newest_updates USING (user_id) GROUP BY user_id
)
SELECT user_id, list_distance(w, features) AS distance, coalesce(n, 0) AS n_ratings, mse_before, mse_after
FROM users JOIN newest_updates USING (user_id) LEFT JOIN errors USING (user_id)
"""

RECOMMENDATION_HITS = f"""{INPUT_CTES},
liked AS (
    SELECT DISTINCT user_id, item_id FROM scored_live ANTI JOIN ratings USING (user_id, item_id)
    WHERE rating >= 4
),
lists AS (
    SELECT user_id, item_id,
           row_number() OVER (PARTITION BY user_id ORDER BY list_dot_product(w, h) DESC, item_id) AS place
    FROM (SELECT * FROM users, items WHERE user_id IN (SELECT user_id FROM liked))
    ANTI JOIN ratings USING (user_id, item_id)
    QUALIFY place <= 10
),
gains AS (
    SELECT user_id, count(*) AS n_liked, count(place) AS hits, coalesce(sum(1 / log2(place + 1)), 0) AS gain
    FROM liked LEFT JOIN lists USING (user_id, item_id) GROUP BY user_id
)
SELECT user_id, n_liked, hits, hits / n_liked AS recall,
       gain / list_sum(list_transform(range(least(10, n_liked)), lambda p: 1 / log2(p + 2))) AS ndcg
FROM gains
"""
