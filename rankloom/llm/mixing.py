"""Mix the sources of a corpus to target weights, in fixed-length token blocks, using only DataFrame operations."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankloom.llm.columns import doc_key, eval_once, text_or_empty
from rankloom.llm.tables import MaterializedTable, join_table, discard, store
from rankloom.operators.windows import number_rows, add_running_sum
from rankloom.settings import ResourceLimits

_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
# Approximate limit on a source's documents per window partition, and on the blocks a task enumerates at a time.
_STRETCH = 1024
_SHUFFLE_ROUNDS = 32


@dataclass(frozen=True)
class MixtureConfig:
    """Size and output layout of a mixture.

    Attributes:
        share: the size of the mixture, as a fraction of all input tokens.
        max_repeats: the maximum number of times a token may be sampled. A source's shortfall is redistributed among
            the other sources by weight.
        block_tokens: the number of tokens per block.
        shard_blocks: the number of blocks per output shard.
        seed: the random seed for document order, the sources of each shard and block selection.
    """

    share: float = 1.0
    max_repeats: int = 3
    block_tokens: int = 2048
    shard_blocks: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.share < 0
            or min(self.max_repeats, self.block_tokens, self.shard_blocks) < 1
        ):
            raise ValueError(
                "share must not be negative, and repeats, tokens and blocks must be at least 1"
            )


@dataclass(frozen=True)
class Mixture:
    """The result of ``mix_sources``.

    Attributes:
        pieces: ``(shard, slot, offset, doc, start, length)``: a span of ``length`` tokens beginning at a document's
            token ``start``, placed at ``offset`` in the block for that shard and slot. ``doc.id`` is the document id.
        documents: ``(doc_id, source, size, source_size, target, taken)`` for each input row. ``target`` is the source's
            target token count, and ``taken`` counts the document's tokens in the mixture, including repeats.
    """

    pieces: DataFrame
    documents: DataFrame

    def blocks(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Build ``(shard, slot, n_tokens, text)`` from the input documents, joining tokens with single spaces."""
        spans_by_doc = self.pieces.groupBy("doc").agg(
            F.collect_list(F.struct(*self.pieces.drop("doc").columns)).alias("cuts")
        )
        texts = docs.select(
            doc_key(id_col, text_col).alias("doc"),
            text_or_empty(text_col).alias("text"),
        )

        def extract_spans(tokens: Column) -> Column:
            def with_text(span: Column) -> Column:
                return span.withField(
                    "text",
                    F.array_join(
                        F.slice(tokens, span["start"] + 1, span["length"]), " "
                    ),
                )

            return F.transform("cuts", with_text)

        tokens = F.regexp_extract_all("text", F.lit(_TOKEN_PATTERN), 0)
        spans = (
            texts.dropDuplicates(["doc"])
            .join(spans_by_doc.hint("merge"), "doc")
            .select(F.inline(eval_once(tokens, extract_spans)))
        )
        text = F.array_join(
            F.sort_array(F.collect_list(F.struct("offset", "text")))["text"], " "
        )
        return spans.groupBy("shard", "slot").agg(
            F.sum("length").alias("n_tokens"), text.alias("text")
        )


def assign_cyclic_weights(
    docs: DataFrame, weight_cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Return ``(source, weight)``, assigning weights round-robin to sources sorted by code point, nulls last."""
    sources = docs.select(
        F.col(source_col).cast("string").alias("source"), F.lit(0).alias("corpus")
    ).distinct()
    ranked_sources = number_rows(
        store(sources, "source-names").rows, ["corpus"], [F.asc_nulls_last("source")]
    )
    return ranked_sources.select(
        "source",
        F.lit([*map(float, weight_cycle)])[
            (F.col("place") - 1) % len(weight_cycle)
        ].alias("weight"),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> Mixture:
    """Sample token blocks into shards so that each source's share of tokens follows its ``(source, weight)`` row.

    Tokens are delimited by ASCII whitespace. Each source's documents are concatenated and split into blocks. Every
    shard samples how many blocks to take from each source, and each source supplies its blocks in a pseudorandom order
    that is reshuffled every epoch. A token is therefore never repeated before all others in its source are used, and
    each source meets its target to the nearest token. Only the last block of an epoch can be short. The result is
    independent of the input partitioning.

    Null is treated as a regular source. Sources without a positive weight contribute nothing, and multiple weights for
    a source are summed. Null and empty texts have size 0; long texts span as many blocks as needed. Null ids are kept,
    and duplicate rows count as separate documents. Other columns are ignored, and empty input gives an empty mixture.
    """
    token_count = (
        F.regexp_count(text_or_empty(text_col), F.lit(_TOKEN_PATTERN))
        .cast("long")
        .alias("size")
    )
    doc_sizes = docs.select(
        doc_key(id_col, text_col).alias("doc"), _source_key(source_col), token_count
    )
    # Materialize the row ids so that they stay stable across later retries.
    doc_sizes = store(
        doc_sizes.withColumn("row", F.monotonically_increasing_id()), "sizes"
    )
    source_quotas = _compute_source_quotas(
        doc_sizes, weights.select(_source_key("source"), "weight"), config
    )

    sampled_blocks = _assign_blocks_to_slots(
        _sample_shard_counts(source_quotas, config), source_quotas, config
    )
    spans = _packed(doc_sizes, source_quotas, config).join(
        sampled_blocks.hint("merge"), ["key", "block"]
    )
    spans = spans.withColumn("length", F.expr("least(length, wanted - offset)")).filter(
        "length > 0"
    )
    span_cols = (F.col(name).cast("int") for name in ("start", "length"))
    spans = store(
        spans.select(
            "shard", "slot", F.col("offset").cast("int"), "doc", *span_cols, "row"
        ),
        "mix",
    )

    sampled_counts = spans.rows.groupBy("row").agg(F.sum("length").alias("taken"))
    documents = join_table(doc_sizes.rows, source_quotas, "key").join(
        sampled_counts, "row", "left"
    )
    output_exprs = (
        "doc.id AS doc_id",
        "key.source",
        "size",
        "source_size",
        "target",
        "nvl(taken, 0) AS taken",
    )
    return Mixture(spans.rows.drop("row"), documents.selectExpr(*output_exprs))


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Permute ``index`` pseudorandomly within ``[0, size)`` using swap-or-not (Hoang, Morris and Rogaway, 2012)."""

    def swap_or_not(position: Column, round_key: Column) -> Column:
        partner = F.pmod(F.shiftright(round_key, 2) - position, size)
        return F.when(
            F.xxhash64(round_key, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    round_keys = F.transform(
        F.array_repeat(key, _SHUFFLE_ROUNDS),
        lambda base_key, round_index: F.xxhash64(base_key, round_index),
    )
    return F.aggregate(round_keys, index.cast("long"), swap_or_not)


def _source_key(source_col: str) -> Column:
    """Wrap the source in a struct to make it a null-safe join key."""
    return F.struct(F.col(source_col).cast("string").alias("source")).alias("key")


def _compute_source_quotas(
    doc_sizes: MaterializedTable, weights: DataFrame, config: MixtureConfig
) -> MaterializedTable:
    """Compute ``n_docs``, ``source_size``, ``target`` and ``quota`` (the rounded target) for each source."""
    source_sizes = doc_sizes.rows.groupBy("key").agg(
        F.count("*").alias("n_docs"), F.sum("size").alias("source_size")
    )
    source_weights = (
        weights.filter("weight > 0")
        .groupBy("key")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    weighted_sources = store(
        source_sizes.join(source_weights, "key", "left").fillna(0, ["weight"]),
        "weights",
        doc_sizes,
    )

    # Water-filling: raise the tokens per unit of weight until no additional source reaches its cap.
    token_cap = F.col("source_size") * config.max_repeats
    tokens_per_weight = 0.0
    n_capped = -1
    while True:
        is_capped = F.col("weight") * tokens_per_weight > token_cap
        remaining_budget = F.sum("source_size") * config.share - F.sum(
            F.when(is_capped, token_cap).otherwise(0)
        )
        tokens_per_weight_expr = F.try_divide(
            remaining_budget, F.sum(F.when(~is_capped, F.col("weight")))
        )
        next_n_capped, next_tokens_per_weight = weighted_sources.rows.agg(
            F.count_if(is_capped), tokens_per_weight_expr
        ).collect()[0]
        if next_n_capped <= n_capped or next_tokens_per_weight is None:
            break
        tokens_per_weight = next_tokens_per_weight
        n_capped = next_n_capped

    targets = weighted_sources.rows.withColumn(
        "target", F.least(F.col("weight") * tokens_per_weight, token_cap)
    )
    targets = store(
        targets.withColumn("quota", F.round("target").cast("long")),
        "targets",
        weighted_sources,
    )
    discard(weighted_sources)
    return targets


def _packed(
    doc_sizes: MaterializedTable,
    source_quotas: MaterializedTable,
    config: MixtureConfig,
) -> DataFrame:
    """Pack each source's documents into blocks in hash order, as ``(key, block, offset, doc, row, start, length)``.

    The hash range is split into chunks that are summed separately, so that no source has to go through a single task.
    """
    sort_hash = F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), "doc"), 1)
    chunk_id = F.expr(f"lot div ({2**63 - 1} div (n_docs div {_STRETCH} + 1))")
    docs = join_table(
        doc_sizes.rows.filter("size > 0"),
        source_quotas,
        "key",
        key="key",
        n_docs="n_docs",
    ).withColumn("lot", sort_hash)
    docs = docs.withColumn("stretch", chunk_id)
    chunk_sizes = store(
        docs.groupBy("key", "stretch").agg(F.sum("size").alias("size")),
        "stretches",
        doc_sizes,
    )
    chunk_ends = add_running_sum(
        chunk_sizes.rows, ["key"], ["stretch"], F.col("size"), "end"
    )
    chunk_offsets = store(
        chunk_ends.selectExpr("key", "stretch", "end - size AS base"),
        "stretch-starts",
        chunk_sizes,
    )
    discard(chunk_sizes)

    chunk_window = Window.partitionBy("key", "stretch").orderBy("lot", "doc", "row")
    position = F.col("base") + F.sum("size").over(chunk_window) - F.col("size")
    block_size = config.block_tokens
    return (
        join_table(docs, chunk_offsets, ["key", "stretch"])
        .withColumn("position", position)
        .selectExpr(
            "*",
            f"explode(sequence(position div {block_size}, (position + size - 1) div {block_size})) AS block",
        )
        .selectExpr("*", f"block * {block_size} - position AS edge")
        .selectExpr(
            "*",
            "greatest(edge, 0) AS start",
            f"least(edge + {block_size}, size) AS stop",
        )
        .selectExpr(
            "key",
            "block",
            "start - edge AS offset",
            "doc",
            "row",
            "start",
            "stop - start AS length",
        )
    )


def _sample_shard_counts(
    source_quotas: MaterializedTable, config: MixtureConfig
) -> MaterializedTable:
    """Return ``(key, shard, count)``: a multinomial sample of each shard's sources, conditioned on the source totals.

    Given the totals, independent draws for all slots are equivalent to a random permutation of the required blocks.
    Unconditioned draws would miss the targets of small sources, and exceed a capped source's limit half of the time.
    """
    block_size = config.block_tokens
    full_epoch_blocks = (
        f"(quota div source_size) * ((source_size + {block_size - 1}) div {block_size})"
    )
    n_blocks_expr = f"{full_epoch_blocks} + (quota % source_size + {block_size - 1}) div {block_size} AS n_tickets"
    block_counts = source_quotas.rows.filter("quota > 0").selectExpr(
        "key", "0 AS corpus", n_blocks_expr
    )
    n_slots = block_counts.selectExpr("nvl(sum(n_tickets), 1)").collect()[0][0]
    index_ranges = add_running_sum(
        block_counts, ["corpus"], ["key"], F.col("n_tickets"), "end"
    )
    index_ranges = index_ranges.selectExpr(
        "key",
        "end",
        f"explode(sequence(end - n_tickets, end - 1, {_STRETCH})) AS first",
    )
    index_ranges = index_ranges.repartition(
        ResourceLimits.of(index_ranges.sparkSession).tasks_for(n_slots), "first"
    )
    block_indices = index_ranges.selectExpr(
        "key", f"explode(sequence(first, least(first + {_STRETCH}, end) - 1)) AS ticket"
    )
    slots = block_indices.withColumn(
        "slot", permute_index(F.col("ticket"), F.lit(n_slots), F.lit(config.seed))
    )
    return store(
        slots.groupBy(
            "key", F.expr(f"slot div {config.shard_blocks} AS shard")
        ).count(),
        "shard-counts",
    )


def _assign_blocks_to_slots(
    shard_counts: MaterializedTable,
    source_quotas: MaterializedTable,
    config: MixtureConfig,
) -> DataFrame:
    """Return ``(shard, slot, key, block, wanted)``: each slot's block and its source's remaining token quota."""
    block_size = config.block_tokens
    cumulative_counts = add_running_sum(
        shard_counts.rows, ["key"], ["shard"], F.col("count"), "end"
    )
    draws = join_table(
        cumulative_counts,
        source_quotas,
        "key",
        key="key",
        source_size="source_size",
        quota="quota",
    ).repartition("shard")
    draws = draws.selectExpr("*", "explode(sequence(end - count, end - 1)) AS draw")
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(F.lit(config.seed), "key", "draw"), "key", "draw"
    )
    blocks_per_epoch = f"((source_size + {block_size - 1}) div {block_size})"
    draws = draws.withColumn("slot", F.row_number().over(shard_window) - 1)
    draws = draws.selectExpr(
        "*",
        f"draw div {blocks_per_epoch} AS pass",
        f"draw % {blocks_per_epoch} AS turn",
    )

    # Only full blocks are permuted; a source's partial block comes last in every epoch.
    n_full_blocks = F.expr(f"source_size div {block_size}")
    index_in_epoch = F.col("turn")
    block = F.when(
        index_in_epoch < n_full_blocks,
        permute_index(
            index_in_epoch, n_full_blocks, F.xxhash64(F.lit(config.seed), "key", "pass")
        ),
    ).otherwise(index_in_epoch)
    remaining_quota = F.expr(f"quota - pass * source_size - turn * {block_size}")
    return draws.select(
        "shard", "slot", "key", block.alias("block"), remaining_quota.alias("wanted")
    )
