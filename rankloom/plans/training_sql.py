"""DuckDB reference queries for the batch ``training`` jobs, with each user or item update unrolled into a CTE."""

from rankloom.plans.inputs_sql import INPUT_CTES, pmod_sql

_MEAN_GRADIENT_UPDATE = "0.999 * any_value({x}) + 0.1 * avg({pull})"
_SUM_GRADIENT_UPDATE = (
    "(1 - 0.2 * (FROM rate)) * any_value({x}) + 2 * (FROM rate) * sum({pull})"
)

_INITIAL_MODEL_CTES = f"""{INPUT_CTES},
used AS MATERIALIZED (SELECT user_id, item_id, rating FROM scored),
rate AS MATERIALIZED (
    SELECT least(0.01, 0.5 / max(n))::DOUBLE
    FROM (SELECT count(*) AS n FROM used GROUP BY GROUPING SETS (user_id, item_id))
),
model_0 AS (FROM vectors)
"""


def _residuals_sql(step: int) -> str:
    return f"""(
    SELECT user_id, item_id, u.features AS w, i.features AS h, rating - list_dot_product(w, h) AS e
    FROM used JOIN model_{step} u ON u.side = 'user' AND u.id = user_id
              JOIN model_{step} i ON i.side = 'item' AND i.id = item_id)"""


def _build_step_ctes(update_rule: str, conditions: list[tuple[str, str]]) -> str:
    """Build one CTE per step, from ``model_1``. Each condition pair filters the ratings for user and item updates."""
    user_update, item_update = (
        update_rule.format(x=f"{vector}[dim + 1]", pull=f"e * {other_vector}[dim + 1]")
        for vector, other_vector in ("wh", "hw")
    )
    return "".join(
        f""", model_{step + 1} AS MATERIALIZED (
        WITH residuals AS {_residuals_sql(step)},
        moved(side, id, dim, value) AS (
            SELECT 'user', user_id, dim, {user_update} FROM residuals, dims WHERE {user_filter} GROUP BY user_id, dim
            UNION ALL
            SELECT 'item', item_id, dim, {item_update} FROM residuals, dims WHERE {item_filter} GROUP BY item_id, dim
        )
        SELECT side, id, coalesce(moved_to, features) AS features FROM model_{step}
        LEFT JOIN (SELECT side, id, list(value ORDER BY dim) AS moved_to FROM moved GROUP BY ALL) USING (side, id))"""
        for step, (user_filter, item_filter) in enumerate(conditions)
    )


def _build_training_query(update_rule: str, conditions: list[tuple[str, str]]) -> str:
    final_select = f"SELECT side, id, dim, features[dim + 1] AS value FROM model_{len(conditions)}, dims"
    return (
        _INITIAL_MODEL_CTES + _build_step_ctes(update_rule, conditions) + final_select
    )


def _build_stratum_conditions(n_blocks: int) -> list[tuple[str, str]]:
    predicates = (
        f"{pmod_sql('item_id - user_id', n_blocks)} = {stratum}"
        for stratum in range(n_blocks)
    )
    return [
        step_filters
        for predicate in predicates
        for step_filters in ((predicate, "false"), ("false", predicate))
    ]


_SHARD_CONDITIONS = [
    step_filters
    for shard in range(3)
    for step_filters in (
        ("true", "false"),
        ("false", f"{pmod_sql('user_id', 3)} = {shard}"),
    )
]

SIMULTANEOUS_DESCENT = _build_training_query(
    _MEAN_GRADIENT_UPDATE, [("true", "true")] * 3
)
ALTERNATING_DESCENT = _build_training_query(
    _MEAN_GRADIENT_UPDATE, _build_stratum_conditions(1) * 3
)
SHARDED_DESCENT = _build_training_query(_MEAN_GRADIENT_UPDATE, _SHARD_CONDITIONS * 2)
STRATIFIED_MEAN_DESCENT = _build_training_query(
    _MEAN_GRADIENT_UPDATE, _build_stratum_conditions(3) * 2
)
STRATIFIED_DESCENT = _build_training_query(
    _SUM_GRADIENT_UPDATE, _build_stratum_conditions(3) * 3
)
UNINTERRUPTED_FOUR_BLOCK_DESCENT = _build_training_query(
    _SUM_GRADIENT_UPDATE, _build_stratum_conditions(4) * 2
)

SUMMED_AND_MEAN_DESCENT = f"""
SELECT 'stratified_batch' AS method, * FROM ({STRATIFIED_DESCENT})
UNION ALL SELECT 'stratified_mean', * FROM ({STRATIFIED_MEAN_DESCENT})
"""

LOSSES_PER_EPOCH = (
    _INITIAL_MODEL_CTES
    + _build_step_ctes(_SUM_GRADIENT_UPDATE, _build_stratum_conditions(3) * 4)
) + " UNION ALL ".join(
    f"""SELECT {epoch} AS epoch, sum(error) / sum(n) AS mse, sum(sqrt(error)) / 3 AS residual_norm FROM (
        SELECT count(*) AS n, sum(e * e) AS error FROM {_residuals_sql(6 * (epoch + 1))}
        GROUP BY item_id, {pmod_sql("user_id", 3)})"""
    for epoch in range(4)
)

_ITEM_NORMS = " UNION ALL ".join(
    f"""SELECT {position} AS position, {pmod_sql("user_id", 3)} AS user_block, count(*) AS n, sqrt(sum(e * e)) AS norm
        FROM {_residuals_sql(2 * (position + 1))} WHERE {pmod_sql("item_id - user_id", 3)} = {position % 3}
        GROUP BY item_id, user_block"""
    for position in range(9)
)

RUNNING_LOSS = f"""{_INITIAL_MODEL_CTES} {_build_step_ctes(_SUM_GRADIENT_UPDATE, _build_stratum_conditions(3) * 3)}
SELECT (position // 3)::INT AS epoch, (position % 3)::INT AS stratum, user_block::INT AS user_block,
       ((user_block + position) % 3)::INT AS item_block, coalesce(sum(n), 0)::BIGINT AS n_ratings,
       coalesce(sum(norm), 0) AS norm_sum, sum(coalesce(sum(norm), 0)) OVER (PARTITION BY position // 3) / 3 AS loss
FROM (FROM range(9) steps(position), range(3) blocks(user_block)) LEFT JOIN ({_ITEM_NORMS}) USING (position, user_block)
GROUP BY position, user_block
"""

# Covers only the backtest columns that are independent of the training method.
BACKTEST_COVERAGE = f"""{INPUT_CTES},
dated AS (
    SELECT usable.*, date_trunc('quarter', rated_at)::DATE AS quarter
    FROM usable JOIN ratings USING (rating_id) WHERE rated_at IS NOT NULL
),
cutoffs AS (SELECT DISTINCT quarter AS cutoff FROM dated ORDER BY cutoff DESC LIMIT 4),
training AS (FROM cutoffs JOIN dated ON quarter < cutoff),
learnt AS (SELECT cutoff, count(*) AS n_train, avg(rating) AS mean FROM training GROUP BY cutoff),
tested AS (
    SELECT *, (cutoff, user_id) IN (SELECT (cutoff, user_id) FROM training)
              AND (cutoff, item_id) IN (SELECT (cutoff, item_id) FROM training) AS is_scored
    FROM cutoffs JOIN dated ON quarter >= cutoff
)
SELECT cutoff, quarter AS test_quarter, coalesce(n_train, 0) AS n_train, count(*) AS n_test,
       count(*) FILTER (is_scored) AS n_scored, avg(pow(rating - mean, 2)) FILTER (is_scored) AS baseline_mse
FROM tested LEFT JOIN learnt USING (cutoff) GROUP BY ALL
"""

PREDICTIONS_AFTER_ONE_EPOCH = f"""{_INITIAL_MODEL_CTES} {_build_step_ctes(_MEAN_GRADIENT_UPDATE, _build_stratum_conditions(1))}
SELECT request_id, user_id, item_id, list_dot_product(u.features, i.features) AS prediction
FROM (SELECT DISTINCT * FROM score_requests)
LEFT JOIN model_2 u ON u.side = 'user' AND u.id = user_id
LEFT JOIN model_2 i ON i.side = 'item' AND i.id = item_id
"""

REFRESHED_MODEL = f"""{INPUT_CTES},
used AS MATERIALIZED (SELECT user_id, item_id, rating FROM live),
touched AS (SELECT 'user' AS side, user_id AS id, true AS rated FROM used UNION SELECT 'item', item_id, true FROM used),
centers AS (
    SELECT side, list(mean ORDER BY dim) AS center
    FROM (SELECT side, dim, avg(features[dim + 1]) AS mean FROM vectors, dims GROUP BY ALL) GROUP BY side
),
model_0 AS MATERIALIZED (
    SELECT side, id, coalesce(v.features, center) AS features,
           CASE WHEN v.features IS NULL THEN 'inserted' WHEN rated THEN 'updated' ELSE 'kept' END AS status
    FROM vectors v FULL JOIN touched USING (side, id) JOIN centers USING (side)
) {_build_step_ctes(_MEAN_GRADIENT_UPDATE, _build_stratum_conditions(1) * 2)}
SELECT side, id, dim, model_4.features[dim + 1] AS value, status FROM model_4 JOIN model_0 USING (side, id), dims
"""
