"""Remove passages that are repeated anywhere in a corpus, using sharded Aho-Corasick automata.

1. Each window of each document is assigned an *anchor*, a short n-gram from within it. A window whose anchor occurs
   only once can't be repeated. The remaining windows are merged into candidate *segments*.
2. An anchor's *owner* is the document with the lowest hash that contains it, and segments are sharded by owner. All
   occurrences of a window therefore reach the same shard, and a duplicated document is shuffled as one segment.
   Skewed owners are salted across several shards, which exchange their window hashes.
3. Each shard verifies its repeated passages, compiles them into an automaton and scans its segments with it.

Each text is scanned only by the automata that can match it, so the cost scales with the corpus size rather than
with the corpus size times the number of shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankloom.llm.columns import eval_once, text_or_empty, unnest_columns, nest_columns
from rankloom.llm.passages import (
    find_anchor_runs,
    remove_spans,
    locate_repeats,
    window_hashes,
)
from rankloom.llm.tables import MaterializedTable, join_table, discard, store
from rankloom.llm.words import TokenizedTexts, text_chunks

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ANCHOR_WORDS = 10
_OWNERS_PER_SHARD = 4
_RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint, removed_spans array<struct<start: bigint, stop: bigint>>"


def remove_repeats(
    docs: DataFrame,
    window: int = 35,
    shard_bytes: int = 2 << 20,
    text_col: str = "text",
) -> DataFrame:
    """Remove every word covered by a ``window``-word sequence that also occurs elsewhere, even in the same text.

    Words are split on ASCII whitespace. All occurrences are removed, and repeats are detected on the original input.
    The text is replaced by the remaining words joined with spaces, and ``n_words``, ``n_removed`` and ``removed_spans``
    (0-based word offsets) are added. ``shard_bytes``, the amount of text per automaton, does not affect the result.

    Every row is returned. Null or empty text has no words and yields an empty string; long text is never truncated.
    Duplicate rows count as repeats of each other. No id column is required, output columns overwrite existing
    columns of the same name, and empty input yields empty output.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    rows = nest_columns(
        docs, text=text_or_empty(text_col), key=F.unhex(F.md5(text_or_empty(text_col)))
    )
    segments = _find_candidate_segments(rows.select("key", "text"), window)
    spans = _find_repeated_spans(segments, window, shard_bytes)
    discard(segments)

    @F.arrow_udf(_RESULT_SCHEMA)
    def remove_spans_udf(texts: pa.Array, text_spans: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                remove_spans(texts[chunk], text_spans[chunk])
                for chunk in text_chunks(texts)
            ]
        )

    result = join_table(rows, spans, "key", "left").select(
        "row", remove_spans_udf("text", "spans").alias("cut")
    )
    stats_columns = {
        name: F.col(f"cut.{name}") for name in ("n_words", "n_removed", "removed_spans")
    }
    return unnest_columns(result, {text_col: F.col("cut.text"), **stats_columns})


def _find_candidate_segments(texts: DataFrame, window: int) -> MaterializedTable:
    """Return ``(key, start, owner, text, copies)`` for maximal runs of windows with repeated anchors and one owner."""

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in (
            batch[chunk] for batch in batches for chunk in text_chunks(batch["text"])
        ):
            anchor_runs = find_anchor_runs(
                docs["text"], window, min(_ANCHOR_WORDS, window)
            )
            yield pa.record_batch(
                {"key": docs["key"].take(anchor_runs.pop("text_no")), **anchor_runs}
            )

    runs = store(
        texts.mapInArrow(
            find_anchors, "key binary, start bigint, stop bigint, anchor bigint"
        ),
        "anchors",
    )
    owners = runs.rows.groupBy("anchor").agg(
        F.count("*").alias("n"), F.min(F.hash("key")).alias("owner")
    )
    owners = store(owners.filter("n > 1").drop("n"), "owners", runs)
    sorted_runs = F.sort_array(F.collect_set(F.struct("start", "stop", "owner")))
    # The number of repeated anchors is proportional to the corpus size, so always use a shuffle join.
    runs_with_owner = runs.rows.join(owners.rows.hint("merge"), "anchor")
    extents = store(
        runs_with_owner.groupBy("key").agg(
            eval_once(sorted_runs, _merge_runs).alias("extents")
        ),
        "extents",
        runs,
    )
    discard(runs, owners)

    def extract_segments(words: Column) -> Column:
        def to_segment(run: Column) -> Column:
            segment_words = F.slice(
                words,
                (run.start + 1).cast("int"),
                (run.stop - run.start + window - 1).cast("int"),
            )
            return run.dropFields("stop").withField(
                "text", F.array_join(segment_words, " ")
            )

        return F.transform("extents", to_segment)

    exploded_segments = F.inline(
        eval_once(
            F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0), extract_segments
        )
    )
    # Grouping by a struct decouples the count from the join's partitioning, so that the join can split a skewed key.
    segment_struct = F.struct("key", "start", "owner", "text").alias("stretch")
    segment_counts = (
        join_table(texts, extents, "key")
        .select("key", exploded_segments)
        .groupBy(segment_struct)
        .count()
    )
    segments = store(
        segment_counts.selectExpr("stretch.*", "count AS copies"), "stretches"
    )
    discard(extents)
    return segments


def _merge_runs(runs: Column) -> Column:
    def is_boundary(left: Column, right: Column) -> Column:
        return ~F.coalesce(
            (left.stop == right.start) & (left.owner == right.owner), F.lit(False)
        )

    first_runs = F.filter(runs, lambda run, i: is_boundary(F.get(runs, i - 1), run))
    last_runs = F.filter(runs, lambda run, i: is_boundary(run, F.get(runs, i + 1)))
    return F.zip_with(
        first_runs, last_runs, lambda first, last: first.withField("stop", last.stop)
    )


def _find_repeated_spans(
    segments: MaterializedTable, window: int, shard_bytes: int
) -> MaterializedTable:
    """Return ``(key, spans)`` with the spans of the repeated passages that the automata match in each distinct text."""
    n_shards = max(math.ceil(segments.n_bytes / shard_bytes), 1)
    n_parts = F.ceil(
        F.sum(F.octet_length("text")) * _OWNERS_PER_SHARD / shard_bytes
    ).alias("n_parts")
    skewed_owners = store(
        segments.rows.groupBy("owner").agg(n_parts).filter("n_parts > 1"),
        "heavy",
        segments,
    )
    shard = F.expr(
        f"pmod(xxhash64(owner, pmod(xxhash64(key, start), n_parts)), {n_shards})"
    )
    sharded = join_table(segments.rows, skewed_owners, "owner", "left").withColumn(
        "shard", shard
    )
    cross_shard_windows = _find_cross_shard_windows(
        sharded.filter("n_parts > 1").select("shard", "text"), window
    )

    def scan_shard(shard_segments: pa.Table, shared_windows: pa.Table) -> pa.Table:
        texts = shard_segments["text"].combine_chunks()
        copies = shard_segments["copies"].to_numpy()
        segment_idx, start, stop = locate_repeats(
            texts, copies, shared_windows["hash"].to_numpy(), window
        ).T
        offset = shard_segments["start"].to_numpy()[segment_idx]
        return pa.table(
            {
                "key": shard_segments["key"].take(segment_idx),
                "start": offset + start,
                "stop": offset + stop,
            }
        )

    by_shard = (
        sharded.drop("owner", "n_parts")
        .groupBy("shard")
        .cogroup(cross_shard_windows.rows.groupBy("shard"))
    )
    matches = by_shard.applyInArrow(scan_shard, "key binary, start bigint, stop bigint")
    spans = store(
        matches.groupBy("key").agg(
            F.expr("collect_list(struct(start, stop)) AS spans")
        ),
        "spans",
        segments,
    )
    discard(skewed_owners, cross_shard_windows)
    return spans


def _find_cross_shard_windows(
    salted_segments: DataFrame, window: int
) -> MaterializedTable:
    """Return ``(hash, shard)`` for the windows of salted owners that occur in more than one shard."""

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segments in (
            batch[chunk] for batch in batches for chunk in text_chunks(batch["text"])
        ):
            words = TokenizedTexts.exact(segments["text"])
            starts, hashes = window_hashes(words, window)
            windows = pa.table(
                {"hash": hashes, "shard": segments["shard"].take(words.text_no[starts])}
            )
            yield from windows.group_by(
                windows.column_names, use_threads=False
            ).aggregate([]).to_batches()

    shard_windows = store(
        salted_segments.mapInArrow(
            hash_windows, "hash bigint, shard bigint"
        ).distinct(),
        "windows",
    )
    shared_hashes = store(
        shard_windows.rows.groupBy("hash").count().filter("count > 1").select("hash"),
        "several",
        shard_windows,
    )
    cross_shard_windows = store(
        join_table(shard_windows.rows, shared_hashes, "hash", "semi"),
        "shared",
        shard_windows,
    )
    discard(shard_windows, shared_hashes)
    return cross_shard_windows
