"""Model inference: recommendations, similar items and users, and ranking of requested candidates."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.model import FactorModel
from rankloom.operators.joins import LookupTable, join_lookups
from rankloom.operators.matching import (
    find_top_k_matches,
    find_approx_neighbors,
    normalize_vectors,
)
from rankloom.operators.scoring import score
from rankloom.operators.sketches import hash_sample_predicate
from rankloom.operators.windows import number_rows
from rankloom.sources.folders import freeze

log = logging.getLogger(__name__)

_PILOT_GROWTH_FACTOR = 4


def recommend_items(ratings: DataFrame, model: FactorModel, k: int = 10) -> DataFrame:
    """Return each user's top ``k`` items as ``(user_id, place, item_id, score)``, excluding pairs in ``ratings``."""
    return find_top_k_matches(
        model.keyed("user"), model.keyed("item"), ratings, model.rank, k
    )


def recommend_users(ratings: DataFrame, model: FactorModel, k: int = 20) -> DataFrame:
    """Return each item's top ``k`` users as ``(item_id, place, user_id, score)``, excluding pairs in ``ratings``."""
    return find_top_k_matches(
        model.keyed("item"), model.keyed("user"), ratings, model.rank, k
    )


def recommend_items_from_shortlist(
    ratings: DataFrame,
    model: FactorModel,
    k: int = 10,
    coverage: float = 0.97,
    pilot_users: int = 1000,
) -> DataFrame:
    """Approximate ``recommend_items`` at lower cost, with a recall of about ``coverage`` against the exact results.

    Few items rank highly for any user, so users are scored against a shortlist of those items. Users who have
    already rated much of the shortlist fall back to the full catalogue.
    """
    users = model.keyed("user")
    items = model.keyed("item")
    shortlist = _build_shortlist(ratings, model, k, coverage, pilot_users)
    rated_pairs = freeze(
        join_lookups(
            ratings.select("user_id", "item_id"), shortlist.keys(), how="semi"
        ).distinct()
    )
    max_rated = min(shortlist.n_rows // 2, shortlist.n_rows - k)
    fallback_users = LookupTable(
        freeze(rated_pairs.groupBy("user_id").count().filter(f"count > {max_rated}")),
        "user_id",
    )
    if fallback_users.n_rows == 0:
        return find_top_k_matches(users, shortlist, rated_pairs, model.rank, k)
    shortlist_matches = find_top_k_matches(
        users.without(fallback_users), shortlist, rated_pairs, model.rank, k
    )
    return shortlist_matches.unionByName(
        find_top_k_matches(users.only(fallback_users), items, ratings, model.rank, k)
    )


def find_similar_items(model: FactorModel, k: int = 10) -> DataFrame:
    """Return exact nearest neighbors as ``(item_id, place, neighbor_id, cosine)``. Cosines equal to 9 decimals tie."""
    unit_vectors = LookupTable(
        freeze(normalize_vectors(model.factors("item"))), "id", 8 * model.rank
    )
    items, neighbors = (
        unit_vectors.renamed(key, "features") for key in ("item_id", "neighbor_id")
    )
    self_pairs = unit_vectors.table.selectExpr("id AS item_id", "id AS neighbor_id")
    return find_top_k_matches(
        items, neighbors, self_pairs, model.rank, k, decimals=9
    ).withColumnRenamed("score", "cosine")


def find_similar_users(
    model: FactorModel, k: int = 5, passes: int | None = None
) -> DataFrame:
    """Return approximate nearest neighbors as ``(user_id, place, neighbor_id, cosine)``.

    There are too many users for an exact all-pairs comparison.
    """
    return find_approx_neighbors(
        model.factors("user"), model.rank, k, passes
    ).withColumnRenamed("id", "user_id")


def rank_pages(requests: DataFrame, model: FactorModel) -> DataFrame:
    """Score and rank the distinct items on each page, defined as the requests with the same user and timestamp.

    Items that can't be scored rank last, and ties are broken by the smaller item id.
    """
    page_cols = ["user_id", "requested_at"]
    candidates = (
        requests.dropna(subset=["user_id", "item_id"])
        .select(*page_cols, "item_id")
        .distinct()
    )
    scored = freeze(
        score(candidates, model, on_missing="null").withColumnRenamed(
            "prediction", "score"
        )
    )
    ranked = number_rows(scored, page_cols, [F.desc_nulls_last("score"), "item_id"])
    return ranked.selectExpr(*page_cols, "item_id", "score", "int(place) AS place")


def _build_shortlist(
    ratings: DataFrame, model: FactorModel, k: int, coverage: float, pilot_users: int
) -> LookupTable:
    """Return the items in the exact top ``2 * k`` recommendations of a pilot sample of users.

    An item recommended to only one pilot user would have been missed without that user, so the fraction of top-k
    slots held by such items is a leave-one-out estimate of the miss rate. The sample grows until the estimated
    coverage reaches ``coverage``.
    """
    users = model.keyed("user")
    items = model.keyed("item")
    history, history_fraction = None, 0.0
    while True:
        sample_fraction = min(1.0, pilot_users / max(users.n_rows, 1))
        if sample_fraction > history_fraction:
            # Hash samples are nested, so one scan of the ratings can be reused for the next sample sizes.
            history_fraction = min(1.0, sample_fraction * _PILOT_GROWTH_FACTOR**2)
            history = freeze(
                ratings.filter(
                    hash_sample_predicate("user_id", history_fraction)
                ).select("user_id", "item_id")
            )
        sampled_users = LookupTable(
            users.table.filter(hash_sample_predicate("user_id", sample_fraction)),
            "user_id",
            users.value_bytes,
        )
        recommendations = find_top_k_matches(
            sampled_users, items, history, model.rank, 2 * k
        )
        count_exprs = F.expr("count(*) AS lists"), F.expr(
            f"count_if(place <= {k}) AS places"
        )
        item_counts = freeze(recommendations.groupBy("item_id").agg(*count_exprs))
        coverage_sql = "try_divide(sum(if(lists > 1, places, 0)), sum(places))"
        n_items, estimated_coverage = item_counts.selectExpr(
            "count(*)", coverage_sql
        ).collect()[0]
        log.info(
            "%d pilot users shortlist %d items, with a coverage of about %s",
            sampled_users.n_rows,
            n_items,
            estimated_coverage,
        )
        if sample_fraction == 1 or (n_items >= k and estimated_coverage >= coverage):
            return items.only(LookupTable(item_counts, "item_id"))
        pilot_users *= _PILOT_GROWTH_FACTOR
