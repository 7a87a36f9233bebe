"""Operators on ordered events: sequential SGD updates of user vectors, and attribution of ratings to requests."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.functions.literals import scalar
from rankloom.functions.vectors import dot_sql
from rankloom.model import FactorModel
from rankloom.operators.joins import join_lookups
from rankloom.operators.scoring import filter_covered_ratings
from rankloom.operators.windows import number_rows, add_running_max
from rankloom.settings import ResourceLimits


def adapt_users(
    events: DataFrame, model: FactorModel, lr: float, penalty: float
) -> DataFrame:
    """Apply ``w += lr * (e * h - penalty * w)`` per covered event and return users as ``(id, n_events, features)``.

    Events are ordered by ``received_at``, then ``event_id``, and item vectors stay fixed. Any sequence of these
    updates is an affine map of ``w``, so a user with very many events is split into chunks whose maps are
    computed in parallel and then applied in order.
    """
    chunk_size = max(1, ResourceLimits.of(events.sparkSession).task_rows // 64)
    numbered = number_rows(
        filter_covered_ratings(events, model), ["user_id"], ["received_at", "event_id"]
    )
    chunks = (
        join_lookups(numbered, model.keyed("item"))
        .groupBy("user_id", F.expr(f"(place - 1) div {chunk_size} AS piece"))
        .agg(
            F.expr(
                "sort_array(collect_list(struct(place, rating, item_features AS h))) AS events"
            )
        )
    )

    def build_sgd_sql(initial: str, rating: str) -> str:
        error = f"{rating} - {dot_sql('w', 'event.h', model.rank)}"
        step = f"zip_with(w, event.h, (x, y) -> x + {scalar(lr)} * (e * y - {scalar(penalty)} * x))"
        return f"aggregate(events, {initial}, (w, event) -> transform(array({error}), e -> {step})[0])"

    # The first chunk starts from the user's vector. Later chunks compute their affine map: the offset from
    # the zero vector, and the linear part from each basis vector.
    initial_vector = "transform(user_features, x -> if(piece = 0, x, 0D))"
    basis_vector = (
        "cast(transform(user_features, (x, dim) -> int(dim = axis)) AS array<double>)"
    )
    basis_images = f"if(piece > 0, transform(sequence(0, {model.rank - 1}), axis -> {build_sgd_sql(basis_vector, '0')}), NULL)"
    affine = f"struct(piece, {build_sgd_sql(initial_vector, 'event.rating')} AS shift, {basis_images} AS images) AS affine"
    affine_maps = join_lookups(chunks, model.keyed("user")).selectExpr(
        "user_id AS id", "size(events) AS n_events", affine
    )

    linear_term = "aggregate(zip_with(w, f.images, (x, image) -> x * image[dim]), 0D, (x, y) -> x + y)"
    next_vector = f"if(f.piece = 0, f.shift, transform(f.shift, (shift, dim) -> shift + {linear_term}))"
    return affine_maps.groupBy("id").agg(
        F.sum("n_events").alias("n_events"),
        F.expr(
            f"aggregate(sort_array(collect_list(affine)), array(double(NULL)), (w, f) -> {next_vector}) AS features"
        ),
    )


def match_latest_request(timeline: DataFrame, max_delay: timedelta) -> DataFrame:
    """As-of join events to requests for the same user-item pair, adding ``request_id`` and ``requested_at``.

    The timeline holds both requests and events as distinct rows ``(user_id, item_id, at, is_event, id)``. Each
    event matches the latest request at or before it (largest id on ties) if the gap is less than ``max_delay``.
    Unmatched events are dropped. A single sorted pass avoids a many-to-many join on hot keys.
    """
    request = F.expr("if(is_event, NULL, struct(at, id))")
    with_request = add_running_max(
        timeline, ["user_id", "item_id"], ["at", "is_event", "id"], request, "request"
    )
    within_max_delay = f"unix_micros(at) - unix_micros(request.at) < {max_delay // timedelta(microseconds=1)}L"
    return with_request.filter(f"is_event AND {within_max_delay}").selectExpr(
        *timeline.columns, "request.id AS request_id", "request.at AS requested_at"
    )
