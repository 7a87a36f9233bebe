"""Corpus audit: vocabulary divergence between sources, and the most distinctive terms of each source."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankloom.llm.columns import text_or_empty
from rankloom.llm.tables import MaterializedTable, join_table, discard, store
from rankloom.llm.term_pointers import count_terms
from rankloom.llm.words import text_chunks

# Fixed-point scale for probabilities, chosen so that all squares and divergence sums fit in 64 bits.
PROBABILITY_SCALE = 1_000_000_000

_SHARD_BYTES = 16 << 20
_OUTPUT_BATCH_ROWS = 1 << 16
# Approximate sources per block (panel) and terms per bucket. Each task compares two blocks on one bucket.
_PANEL_SOURCES, _BUCKET_TERMS = 64, 8192


def compute_source_divergences(
    docs: DataFrame,
    min_docs: int = 3,
    top_terms: int = 200,
    lang_col: str = "lang",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Return exact integer chi-squared divergences per language as ``(lang, source, part, item, value, rank)``.

    A language's vocabulary is the ``V`` terms that occur in at least ``min_docs`` of its documents. Within a source, or
    the whole language, a term's smoothed probability is ``1 + floor(PROBABILITY_SCALE * (count + 1) / (N + V))``, where
    ``N`` is the total count of vocabulary terms. The divergence of ``p`` from ``q`` is ``floor((p - q)**2 / q)``.

    - Part ``pair``: the divergence from each other source in the language, summed over the vocabulary.
    - Part ``term``: the source's ``top_terms`` most overrepresented terms, with their divergence from the language.
      Only terms that occur in the source are considered.

    Ranks start at 1 and are ordered by descending value, then by item in byte order. Null texts, languages and sources
    are treated as empty strings, and a source with no terms still gets ``pair`` rows. Texts are not truncated, and
    duplicate rows count as separate documents. Other columns are ignored, and empty input produces empty output.
    """
    input_cols = {"lang": lang_col, "source": source_col, "text": text_col}
    texts = docs.select(
        *(text_or_empty(column).alias(name) for name, column in input_cols.items())
    )
    counts = store(term_counts(texts), "term-counts")
    lang_counts = counts.rows.groupBy("lang", "term").agg(
        F.sum("n").alias("lang_n"), F.sum("n_docs").alias("n_docs")
    )
    vocabulary = store(
        lang_counts.filter(F.col("n_docs") >= min_docs).drop("n_docs"),
        "vocabulary",
        counts,
    )
    vocab_counts = store(
        join_table(counts.rows.drop("n_docs"), vocabulary, ["lang", "term"]),
        "kept-terms",
    )
    source_stats = _compute_source_stats(texts, vocab_counts, vocabulary)
    discard(counts, vocabulary)

    term_probs = join_table(
        vocab_counts.rows, source_stats, ["lang", "source"]
    ).selectExpr("*", f"{_smoothed_probability_sql('n', 'total')} AS share")
    overrepresented = term_probs.selectExpr(
        "*", f"{_smoothed_probability_sql('lang_n', 'lang_total')} AS usual"
    ).filter("share > usual")
    term_scores = overrepresented.selectExpr(
        "*", "term AS item", "(share - usual) * (share - usual) div usual AS value"
    )
    return _ranked(_pairwise_divergences(term_probs, source_stats.rows), "pair").union(
        _ranked(term_scores, "term").filter(F.col("rank") <= top_terms)
    )


def term_counts(texts: DataFrame) -> DataFrame:
    """Aggregate non-null ``(lang, source, text)`` rows into ``(lang, source, term, n, n_docs)``.

    A term is a run of ASCII letters and non-ASCII characters, with A-Z lowercased.
    """
    shard_bytes = _SHARD_BYTES

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by([("lang", "ascending"), ("source", "ascending")])
            for shard in (
                batch[chunk] for chunk in text_chunks(batch["text"], shard_bytes)
            ):
                is_new_group = pc.or_(
                    *(
                        pc.not_equal(shard[name][1:], shard[name][:-1])
                        for name in ("lang", "source")
                    )
                )
                doc_idx, *term_columns = count_terms(
                    shard["text"], np.append(0, np.cumsum(np.asarray(is_new_group)))
                )
                columns = [
                    shard["lang"].take(doc_idx),
                    shard["source"].take(doc_idx),
                    *term_columns,
                ]
                yield from pa.table(
                    columns, ["lang", "source", "term", "n", "n_docs"]
                ).to_batches(_OUTPUT_BATCH_ROWS)

    shard_counts = texts.mapInArrow(
        count_partition,
        "lang string, source string, term string, n bigint, n_docs bigint",
    )
    return shard_counts.groupBy("lang", "source", "term").agg(
        *(F.sum(name).alias(name) for name in ("n", "n_docs"))
    )


def _compute_source_stats(
    texts: DataFrame, vocab_counts: MaterializedTable, vocabulary: MaterializedTable
) -> MaterializedTable:
    """Return each ``(lang, source)`` with its ``total`` count of vocabulary terms and its language-level statistics."""
    occurrences = texts.selectExpr("lang", "source", "0L AS n").union(
        vocab_counts.rows.select("lang", "source", "n")
    )
    totals = store(
        occurrences.groupBy("lang", "source").agg(F.sum("n").alias("total")),
        "source-totals",
    )
    sources_and_terms = totals.rows.selectExpr("lang", "true AS is_source", "total")
    sources_and_terms = sources_and_terms.union(
        vocabulary.rows.selectExpr("lang", "false", "0L")
    )
    agg_exprs = (
        "sum(total) AS lang_total",
        "count_if(NOT is_source) AS n_terms",
        f"count_if(NOT is_source) div {_BUCKET_TERMS} + 1 AS n_buckets",
        f"count_if(is_source) div {_PANEL_SOURCES} + 1 AS n_panels",
    )
    lang_stats = store(
        sources_and_terms.groupBy("lang").agg(*map(F.expr, agg_exprs)),
        "languages",
        totals,
    )
    source_stats = store(join_table(totals.rows, lang_stats, "lang"), "sources", totals)
    discard(totals, lang_stats)
    return source_stats


def _smoothed_probability_sql(count: str, total: str) -> str:
    return f"(1 + cast({count} + 1 AS decimal(20)) * {PROBABILITY_SCALE} div greatest({total} + n_terms, 1))"


def _pairwise_divergences(term_probs: DataFrame, source_stats: DataFrame) -> DataFrame:
    """Return ``(lang, source, item, value)`` per source pair, without creating rows for terms a source never uses."""
    common_cols = (
        "lang",
        "source",
        "n_panels",
        "pmod(xxhash64(source), n_panels) AS panel",
    )
    # Each task gets one null-term row per source, holding that source's default probability for unseen terms.
    defaults = source_stats.selectExpr(
        *common_cols,
        "explode(sequence(0, n_buckets - 1)) AS bucket",
        f"{_smoothed_probability_sql('0', 'total')} AS share",
        "n_terms",
    )
    observed = term_probs.selectExpr(
        *common_cols, "pmod(xxhash64(term), n_buckets) AS bucket", "share", "term"
    )
    task_rows = defaults.unionByName(observed, allowMissingColumns=True)
    task_rows = task_rows.selectExpr("*", "explode(sequence(0, n_panels - 1)) AS other")
    task_rows = task_rows.selectExpr(
        "*", "least(panel, other) AS first", "greatest(panel, other) AS second"
    )
    tasks = task_rows.drop("n_panels", "other").groupBy(
        "lang", "first", "second", "bucket"
    )
    partial_sums = tasks.applyInArrow(
        _compare_source_blocks, "lang string, source string, item string, value bigint"
    )
    return partial_sums.groupBy("lang", "source", "item").agg(
        F.sum("value").alias("value")
    )


def _compare_source_blocks(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """Compute one term bucket's contribution to the divergences between two blocks of sources.

    Bucket 0 adds a baseline that treats every term as unseen in both sources. Each observed term adds a correction.
    """
    lang, first_block, second_block, bucket = key
    defaults = rows.filter(pc.is_null(rows["term"]))
    observed = rows.filter(pc.is_valid(rows["term"]))
    sources = defaults["source"].combine_chunks()
    default_probs = defaults["share"].to_numpy()
    encoded_terms = pc.dictionary_encode(observed["term"].combine_chunks())
    source_idx = np.asarray(pc.index_in(observed["source"], sources))
    term_idx = np.asarray(encoded_terms.indices)
    probs = np.tile(default_probs, (len(encoded_terms.dictionary), 1))
    probs[term_idx, source_idx] = observed["share"]

    divergences = _chi_squared_term(default_probs[:, None], default_probs) * (
        defaults["n_terms"][0].as_py() if bucket.as_py() == 0 else 0
    )
    for i in range(len(sources)):
        term_probs = probs[term_idx[source_idx == i]]
        source_probs = term_probs[:, i, None]
        divergences[i] += (
            _chi_squared_term(source_probs, term_probs)
            - _chi_squared_term(default_probs[i], term_probs)
        ).sum(axis=0)
        divergences[:, i] += (
            _chi_squared_term(default_probs, source_probs)
            - _chi_squared_term(default_probs, default_probs[i])
        ).sum(axis=0)

    group_ids = (
        np.arange(len(sources))
        if first_block == second_block
        else defaults["panel"].to_numpy()
    )
    left_idx, right_idx = np.nonzero(group_ids[:, None] != group_ids)
    columns = [
        pa.repeat(lang, len(left_idx)),
        sources.take(left_idx),
        sources.take(right_idx),
        divergences[left_idx, right_idx],
    ]
    return pa.table(columns, ["lang", "source", "item", "value"])


def _chi_squared_term(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _ranked(scores: DataFrame, part: str) -> DataFrame:
    """Rank items within each source. With a filter on the rank, each task shuffles only its top rows per source."""
    rank = F.row_number().over(
        Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    )
    return scores.select(
        "lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank")
    )
