"""Replace PII with realistic surrogate values that are consistent across a corpus."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.llm import pii_shapes as shapes
from rankloom.llm.columns import text_or_empty, unnest_columns, nest_columns
from rankloom.llm.pii_names import find_names
from rankloom.llm.tables import MaterializedTable, join_table, discard, store
from rankloom.operators.windows import number_rows

# A format is considered exhausted after this many attempts in total, or this many consecutive ones with no assignment.
_MAX_DRAWS, _MAX_FRUITLESS_DRAWS = 32, 6


def replace_personal_data(
    docs: DataFrame, key: bytes, text_col: str = "text"
) -> DataFrame:
    """Replace names, e-mail and IP addresses, phone, card, account and social security numbers, and secrets.

    A surrogate preserves the PII type, script, separators and capitalization of the original and, except for given
    names, its length. Names keep their gender, and card and account numbers have valid check digits. An entity maps to
    the same surrogate across all spellings and documents, and a partial name is replaced consistently with the full
    name. No two entities share a surrogate. Surrogates never collide with an entity in the corpus, with two exceptions:
    listed given names are permuted among themselves, and so are the entities of a format with no unused values left.
    Adds the ``n_replaced`` and ``kinds`` columns.

    Surrogates are derived from ``key`` with HMAC. Anyone with the key can test guesses, and it appears in the query
    plans, so protect event logs as carefully as the key.

    Every row is returned; texts with no PII, including null and empty ones, are unchanged. Texts are never truncated.
    When matches overlap, the earliest one wins, with ties broken by the order of ``pii_lexicon.PII_TYPES``. Duplicate
    rows get identical results. No id column is required, output columns overwrite existing columns of the same name,
    and empty input produces empty output.
    """
    if not key:
        raise ValueError("key must not be empty")
    rows = nest_columns(
        docs,
        text=F.col(text_col).cast("string"),
        digest=F.unhex(F.md5(text_or_empty(text_col))),
    )
    names, genders = find_names(rows.select("digest", "text"))
    with_names = join_table(rows.select("digest", "text"), names, "digest", "left")
    matches = F.posexplode(
        F.regexp_extract_all("text", shapes.mention_pattern(F.col("names")), 0)
    ).alias("no", "raw")
    mentions = with_names.select("digest", "names", matches).withColumn(
        "names", F.when(F.col("no") == 0, F.col("names"))
    )
    mentions = store(
        mentions.distinct()
        .withColumn("mention", shapes.parse_mention(F.col("raw")))
        .drop("raw"),
        "mentions",
    )

    keyed_mentions = mentions.rows.select("*", "mention.kind", "mention.value")
    surrogate_map = assign_surrogates(
        join_table(keyed_mentions, genders, ["kind", "value"], "left"), key
    )
    replacement = F.struct(
        "no",
        "kind",
        shapes.format_surrogate(F.col("mention"), F.col("surrogate")).alias("new"),
    )
    edits = join_table(keyed_mentions, surrogate_map, ["kind", "value"]).groupBy(
        "digest"
    )
    edits = edits.agg(
        F.max("names").alias("names"),
        F.sort_array(F.collect_list(replacement)).alias("edits"),
    )
    edits = store(edits, "edits", mentions)
    discard(names, genders, mentions, surrogate_map)

    segments = F.split("text", shapes.mention_pattern(F.col("names")))
    rewritten = F.array_join(
        F.zip_with(
            segments, "edits.new", lambda segment, new: F.concat_ws("", segment, new)
        ),
        "",
    )
    outputs = {
        text_col: F.when(F.isnull("edits"), F.col("text")).otherwise(rewritten),
        "n_replaced": F.zeroifnull(F.array_size("edits")),
        "kinds": F.coalesce(
            F.sort_array(F.array_distinct("edits.kind")),
            F.array().cast("array<string>"),
        ),
    }
    return unnest_columns(join_table(rows, edits, "digest", "left"), outputs)


def assign_surrogates(entities: DataFrame, key: bytes) -> MaterializedTable:
    """Return a one-to-one ``(kind, surrogate, value)`` mapping for the distinct ``(kind, value, gender)`` entities.

    A candidate is rejected if it collides with an entity or a previously assigned surrogate. If several entities get
    the same candidate, the one with the smallest value keeps it. The rest retry, always within their own format.
    """
    pending = all_entities = store(
        entities.select("kind", "value", "gender").distinct(), "entities"
    )
    # The cyclic permutation of listed given names is already one-to-one. The first attempt reserves those names for it.
    is_listed = F.col("value").isin(shapes.GIVEN_NAMES) & (F.col("kind") == "name")
    reserved = all_entities.rows.filter(~is_listed)
    is_allowed = is_listed | ~F.col("surrogate").isin(shapes.GIVEN_NAMES)
    assignments = []
    temp_tables = [pending]
    n_stalled = 0
    for attempt in range(_MAX_DRAWS):
        candidate = shapes.generate_surrogate(
            F.col("kind"), F.col("value"), F.col("gender"), key, attempt
        ).alias("surrogate")
        candidates = pending.rows.select("kind", candidate, "value").union(
            reserved.select("kind", "value", F.lit(""))
        )
        deduplicated = candidates.groupBy("kind", "surrogate").agg(
            F.min("value").alias("value")
        )
        temp_tables.append(
            accepted := store(
                deduplicated.filter((F.col("value") != "") & is_allowed),
                "surrogates",
                pending,
            )
        )
        assignments.append(accepted.rows)
        n_remaining = pending.n_rows - accepted.n_rows
        n_stalled = 0 if accepted.n_rows else n_stalled + 1
        if not n_remaining or n_stalled == _MAX_FRUITLESS_DRAWS:
            break
        reserved = reduce(
            DataFrame.union,
            (df.drop("value") for df in assignments),
            all_entities.rows.drop("gender"),
        )
        is_allowed = F.lit(True)
        if accepted.n_rows:
            temp_tables.append(
                pending := store(
                    join_table(pending.rows, accepted, ["kind", "value"], "anti"),
                    "entities",
                    pending,
                )
            )
    if n_remaining:
        assignments.append(_swap_within_format(all_entities.rows, pending, key))
    surrogate_map = store(
        reduce(DataFrame.unionByName, assignments), "vault", all_entities
    )
    discard(*temp_tables)
    return surrogate_map


def _swap_within_format(
    entities: DataFrame, pending: MaterializedTable, key: bytes
) -> DataFrame:
    """Map each pending entity to the next entity of the same format, in cyclic HMAC order.

    Candidates that equal an entity are rejected, so these values cannot have been assigned already.
    """
    format_cols = ["kind", "shape"]
    sort_key = shapes.hmac_sha256(key, F.col("value"))
    numbered = number_rows(
        entities.withColumn("shape", shapes.shape(F.col("value"))),
        format_cols,
        [sort_key],
    )
    shifted = numbered.selectExpr(
        *format_cols, "place % group_size + 1 AS place", "value AS next"
    )
    paired = join_table(
        numbered.join(shifted, [*format_cols, "place"]),
        pending,
        ["kind", "value"],
        "semi",
    )
    surrogate_expr = "if(group_size > 1, next, raise_error('no surrogate can be drawn for some ' || kind)) AS surrogate"
    return paired.selectExpr("kind", surrogate_expr, "value")
