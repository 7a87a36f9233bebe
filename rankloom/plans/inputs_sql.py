"""DuckDB SQL that the jobs' statements share: the usable rows, the sound vectors, and the residuals."""

# Sound vectors are copied through this filter too, since DuckDB's dot product minds nulls in skipped rows.
_FINITE_FEATURES = "list_filter(features, lambda x: isfinite(x))"
_VALID_VECTOR_PREDICATE = f"len(features) = 10 AND len({_FINITE_FEATURES}) = 10"
_VALID_RATING_PREDICATE = (
    "user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating)"
)

INPUT_CTES = f"""
WITH usable AS (SELECT rating_id, user_id, item_id, rating FROM ratings WHERE {_VALID_RATING_PREDICATE}),
live AS (SELECT DISTINCT * FROM rating_events WHERE {_VALID_RATING_PREDICATE}),
users AS (SELECT id AS user_id, {_FINITE_FEATURES} AS w FROM user_factors WHERE {_VALID_VECTOR_PREDICATE}),
items AS (SELECT id AS item_id, {_FINITE_FEATURES} AS h FROM item_factors WHERE {_VALID_VECTOR_PREDICATE}),
vectors AS (SELECT 'user' AS side, user_id AS id, w AS features FROM users UNION ALL SELECT 'item', * FROM items),
newest_updates AS (
    SELECT * REPLACE ({_FINITE_FEATURES} AS features) FROM user_factor_updates WHERE {_VALID_VECTOR_PREDICATE}
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY written_at DESC, update_id DESC) = 1
),
sides AS (
    SELECT 'user' AS side, user_id AS id, item_id AS other_id, rating FROM usable
    UNION ALL SELECT 'item', item_id, user_id, rating FROM usable
),
degrees AS (SELECT side, id, count(*) AS n_ratings FROM sides GROUP BY ALL),
scored AS (
    SELECT *, rating - list_dot_product(w, h) AS e
    FROM usable JOIN users USING (user_id) JOIN items USING (item_id)
),
scored_live AS (
    SELECT *, rating - list_dot_product(w, h) AS e
    FROM live JOIN users USING (user_id) JOIN items USING (item_id)
),
dims AS (SELECT range::INT AS dim FROM range(10))
"""


def pmod_sql(value: str, divisor: int | str) -> str:
    """A remainder that is never negative."""
    return f"(((({value}) % {divisor}) + {divisor}) % {divisor})::INT"
