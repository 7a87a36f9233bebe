"""Candidate pair generation for line deduplication: lines that share a block or anchor and have close fingerprints.

By the pigeonhole principle, fingerprints that differ in fewer blocks than they contain share at least one block, and
so land in the same bucket. Each line is first compared with its bucket leaders, which connects clusters of near
duplicates. All pairs in a bucket that are still in different components are then compared, regardless of bucket size.
Lines that share a passage produce buckets in which nearly all pairs have close fingerprints but few are similar, so
pairs in large buckets are verified by edit distance as part of the bucket join.

Lines too short for shingling are bucketed by their deletion variants instead, which has no false negatives.
Lines with few informative blocks, such as a single repeated phrase, are also bucketed by length band and compared with
all other such lines in the bucket. Character and shingle histograms resolve nearly all of those pairs.

Fingerprint tables are large relative to the corpus, so they always use shuffle joins. Each step processes its lines or
buckets in batches, so that only part of its shuffle data is on disk at a time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankloom.llm.columns import eval_once
from rankloom.llm.line_fingerprints import (
    BLOCK_BITS,
    BLOCKS,
    hamming_distance_sql,
    fingerprint_lines,
)
from rankloom.llm.line_tallies import (
    min_edits_from_bucket_maxima,
    min_edits_from_letters,
    min_edits_from_shingles,
    letter_tally,
    shingle_bucket_maxima,
    shingle_tally,
)
from rankloom.llm.tables import (
    MaterializedTable,
    join_table,
    join_table_in_batches,
    discard,
    split_by_key,
    store,
    store_in_batches,
)
from rankloom.settings import ResourceLimits

# Maximum line length and edit count for deletion variants. Beyond these there are too many, so shingles are used.
_SHORT_LENGTH, _SHORT_EDITS = 16, 2
# A line of distinct shingles has about twelve informative blocks; only two in a million have fewer than this.
_MIN_INFORMATIVE_BLOCKS = 4
# Large buckets are split into chunks of about this many lines to spread their pairs across tasks.
_BUCKET_CHUNK_ROWS = 2048
# Above this many lines per bucket, it is cheaper to join the text to the bucket members than to each pair.
_CROWD_ROWS, _CROWD_TURN_BYTES = 64, 512 << 20
# Comparisons are skewed and far more expensive than their input size suggests, so use more tasks than Spark would.
_TASKS_PER_CORE = 8
# Unrelated lines that share a block by chance differ in about 44% of their bits.
_MAX_HAMMING_DISTANCE = int(0.36 * BLOCKS * BLOCK_BITS)
_HAMMING_DISTANCE_SQL = f"nvl({hamming_distance_sql('left.blocks', 'right.blocks')}, 0)"


class EditDistanceVerifier(NamedTuple):
    """The distinct ``(form, spelling)`` rows, and a ``similar`` predicate that compares two spellings."""

    forms: DataFrame
    similar: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class CandidatePairs:
    """Candidate pairs ``(x, y, distance)`` of forms, with ``x < y``.

    Attributes:
        leading: pairs of a line and one of its bucket leaders; at most one per line and block.
        members: ``(bucket, n, form, leads, print)`` for each of the ``n`` lines of every shared bucket.
        n_turns: the number of batches in which each step processes the lines or buckets.
    """

    leading: MaterializedTable
    members: MaterializedTable
    min_similarity: float
    n_turns: int
    _listed_pairs: list[MaterializedTable] = field(default_factory=list)

    @classmethod
    def of(
        cls, lines_df: DataFrame, min_similarity: float, n_batches: int = 1
    ) -> CandidatePairs:
        """Generate candidate pairs from distinct ``(form, spelling)`` rows."""
        signatures = [
            store(_compute_signatures(batch, min_similarity), "line-fingerprints")
            for batch in split_by_key(lines_df, "form", n_batches)
        ]
        # Exploding to one row per line and block is the largest shuffle, so use twice as many batches.
        memberships = _find_shared_buckets(
            reduce(DataFrame.union, (batch.rows for batch in signatures)), 2 * n_batches
        )
        members = store_in_batches(
            _join_signatures_in_batches(memberships, signatures), "bucket-fingerprints"
        )
        discard(memberships)
        pairs = (
            _close(_join_bucket_leaders(batch), min_similarity)
            for batch in split_by_key(members.rows, "bucket", n_batches)
        )
        return cls(
            store_in_batches(pairs, "leading-pairs", memberships),
            members,
            min_similarity,
            n_batches,
        )

    def discard(self) -> None:
        """Release all materialized tables, including those backing previously returned pairs."""
        discard(self.leading, self.members, *self._listed_pairs)

    def closest_per_line(self) -> DataFrame:
        """Return ``(x, y)``, pairing each line with its closest bucket leader."""
        return self.leading.rows.groupBy("y").agg(
            F.expr("min(struct(distance, x)).x AS x")
        )

    def closest_per_components(self, components: MaterializedTable) -> DataFrame:
        """Return the closest leader-line pair ``(x, y)`` between each pair of components."""
        grouped_pairs = self._leading_apart(components).groupBy(
            F.least("of_x", "of_y"), F.greatest("of_x", "of_y")
        )
        return grouped_pairs.agg(
            F.expr("min(struct(distance, x, y)) AS closest")
        ).select("closest.x", "closest.y")

    def unconnected(
        self, components: MaterializedTable, check: EditDistanceVerifier | None = None
    ) -> DataFrame:
        """Return all candidate pairs ``(x, y)`` whose lines are in different components.

        Every pair has a line outside its bucket's largest component, so a cluster of near duplicates is never expanded
        into all its pairs. If ``check`` is given, it is applied to all pairs in large buckets, which then emit one edge
        per pair of components with a match.
        """
        pairs = store_in_batches(
            self._mixed_pairs(components, check), "mixed-pairs", self.members
        )
        self._listed_pairs.append(pairs)
        return pairs.rows.union(
            self._leading_apart(components).select("x", "y")
        ).distinct()

    def _mixed_pairs(
        self, components: MaterializedTable, check: EditDistanceVerifier | None
    ) -> Iterator[DataFrame]:
        # Treat buckets without fingerprints as large at any size, since only histograms can prune their pairs.
        members_df = self.members.rows.filter("n > 2")
        is_large_bucket = F.expr(f"n > {_CROWD_ROWS} OR print.blocks IS NULL")
        large_buckets_df = members_df.filter(is_large_bucket)
        if check and not large_buckets_df.isEmpty():
            members_df = members_df.filter(~is_large_bucket)
            labeled_members = self._in_mixed_buckets(large_buckets_df, components)
            yield from self._links_in_crowds(labeled_members, check)
            discard(labeled_members)
        for batch in split_by_key(members_df, "bucket", self.n_turns):
            labeled_members = self._in_mixed_buckets(batch, components)
            yield _close(
                _cross_component_pairs(labeled_members.rows), self.min_similarity
            ).select("x", "y")
            discard(labeled_members)

    def _in_mixed_buckets(
        self, members: DataFrame, components: MaterializedTable
    ) -> MaterializedTable:
        """Return members of multi-component buckets, labeled with their ``component`` and the bucket's ``largest``."""
        labeled_members = join_table(
            members, components, "form", "left", form="node", component="component"
        )
        labeled_members = labeled_members.selectExpr(
            "bucket", "n", "form", "print", "nvl(component, form) AS component"
        )
        component_sizes = (
            labeled_members.groupBy("bucket", "component").count().groupBy("bucket")
        )
        mixed_buckets = component_sizes.agg(
            F.max_by("component", "count").alias("largest"), F.count("*").alias("n")
        ).filter("n > 1")
        mixed_buckets = store(mixed_buckets.drop("n"), "mixed-buckets", self.members)
        labeled_members = store(
            join_table(labeled_members, mixed_buckets, "bucket"), "placed", self.members
        )
        discard(mixed_buckets)
        return labeled_members

    def _links_in_crowds(
        self, labeled_members: MaterializedTable, check: EditDistanceVerifier
    ) -> Iterator[DataFrame]:
        """Join the text to bucket members and verify pairs in the bucket join, so rejected pairs are never stored."""
        enriched_lines = self._spelled(labeled_members, check.forms)
        line_fields = "print.length, print.blocks, crowds.bucket AS buckets, letters, shingles, ceilings, spelling"
        members = enriched_lines.rows.selectExpr(
            "form", "component", f"struct({line_fields}) AS print", "inline(crowds)"
        )

        # Two lines may share many buckets. Hash the pair to assign its comparison to exactly one of them.
        shared_buckets = F.sort_array(
            F.array_intersect("left.buckets", "right.buckets")
        )
        is_assigned_bucket = F.col("bucket") == eval_once(
            shared_buckets,
            lambda buckets: buckets[F.pmod(F.hash("x", "y"), F.size(buckets))],
        )
        is_similar = check.similar(F.col("left.spelling"), F.col("right.spelling"))
        letter_filter, shingle_filter = _histogram_filters(self.min_similarity)
        is_match = (
            _is_candidate_pair(self.min_similarity)
            & letter_filter
            & is_assigned_bucket
            & shingle_filter
            & is_similar
        )
        n_tasks = _TASKS_PER_CORE * ResourceLimits.of(members.sparkSession).tasks_for(
            labeled_members.n_rows
        )
        n_bytes = (
            labeled_members.n_rows
            * enriched_lines.n_bytes
            // max(enriched_lines.n_rows, 1)
        )
        for batch in split_by_key(
            members, "bucket", min(n_bytes // _CROWD_TURN_BYTES + 1, self.n_turns)
        ):
            edges = _cross_component_pairs(batch, n_tasks).filter(is_match)
            yield edges.groupBy("component", "of_other").agg(
                F.expr("min(struct(x, y)) AS link")
            ).select("link.*")
        discard(enriched_lines)

    def _spelled(
        self, labeled_members: MaterializedTable, lines_df: DataFrame
    ) -> MaterializedTable:
        """Enrich each line with its ``spelling``, histograms and buckets (``crowds``). Only line keys are broadcast."""
        line_keys = store(
            labeled_members.rows.select("form").distinct(), "wanted", labeled_members
        )
        texts = store_in_batches(
            join_table_in_batches(lines_df, line_keys, "form", "semi", self.n_turns),
            "spellings",
        )
        grouped_lines = labeled_members.rows.groupBy("form", "print", "component")
        grouped_lines = grouped_lines.agg(
            F.collect_list(F.struct("bucket", "n", "largest")).alias("crowds")
        )
        enriched_lines = store(
            _with_histograms(grouped_lines.join(texts.rows.hint("merge"), "form")),
            "crowded",
        )
        discard(line_keys, texts)
        return enriched_lines

    def _leading_apart(self, components: MaterializedTable) -> DataFrame:
        pairs = self.leading.rows
        for endpoint in "xy":
            pairs = join_table(
                pairs,
                components,
                endpoint,
                "left",
                **{endpoint: "node", f"of_{endpoint}": "component"},
            )
            pairs = pairs.withColumn(
                f"of_{endpoint}", F.coalesce(f"of_{endpoint}", endpoint)
            )
        return pairs.filter("of_x != of_y")


def _compute_signatures(lines_df: DataFrame, min_similarity: float) -> DataFrame:
    """Return ``(form, size, length, blocks)``: fingerprints for long lines and deletion variants for short ones."""
    max_edit_ratio = 1 - min_similarity + 1e-9
    max_short_length = max(
        length
        for length in range(_SHORT_LENGTH + 1)
        if length * max_edit_ratio < _SHORT_EDITS + 1
    )
    variants = _deletion_variants(
        lines_df.filter(
            F.length(F.left("spelling", F.lit(max_short_length + 1)))
            <= max_short_length
        ),
        max_edit_ratio,
    )
    return _with_length_bands(
        fingerprint_lines(lines_df, max_short_length, 1 - max_edit_ratio),
        1 - max_edit_ratio,
    ).unionByName(variants)


def _with_length_bands(fingerprints: DataFrame, min_similarity: float) -> DataFrame:
    """For each fingerprint with too few informative blocks, add a row with negated ``size`` and two length bands.

    The bands serve as blocks. Lines close enough in length to match fall in the same or adjacent bands, so they share
    a block.
    """
    band = f"floor(ln(length) / {-math.log(max(min_similarity, 1e-12))}D)"
    band_hashes = ", ".join(
        f"shiftrightunsigned(xxhash64(size, {band} + {offset}), 1)"
        for offset in range(2)
    )
    n_informative = " + ".join(f"int(blocks[{i}] >= 0)" for i in range(BLOCKS))
    exploded = fingerprints.selectExpr(
        "*",
        f"explode_outer(if({n_informative} < {_MIN_INFORMATIVE_BLOCKS}, array(1, -1), array(1))) AS sign",
    )
    return exploded.selectExpr(
        "form",
        "sign * size AS size",
        "length",
        f"if(sign > 0, blocks, array({band_hashes})) AS blocks",
    )


def _find_shared_buckets(signatures: DataFrame, n_batches: int) -> MaterializedTable:
    """Return ``(bucket, n, size, leads, form)`` for each line of every bucket that holds ``n > 1`` lines."""
    entries = signatures.selectExpr("form", "size", "explode(blocks) AS bucket").filter(
        "bucket >= 0"
    )
    agg_exprs = (
        "count(*) AS n",
        "min(size) AS size",
        "min(form) AS leader",
        "max(form) AS last",
    )
    bucket_stats = (
        batch.groupBy("bucket").agg(*map(F.expr, agg_exprs))
        for batch in split_by_key(entries, "bucket", n_batches)
    )
    shared_buckets = store_in_batches(
        (batch.filter("n > 1") for batch in bucket_stats), "buckets"
    )
    # Most shared buckets hold two lines, which the min and max form identify without a join.
    pair_members = shared_buckets.rows.filter("n = 2").selectExpr(
        "*", "explode(array(leader, last)) AS form"
    )
    larger_buckets = store(
        shared_buckets.rows.filter("n > 2").select("bucket", "n", "leader"),
        "larger-buckets",
    )
    member_batches = join_table_in_batches(
        entries, larger_buckets, "bucket", "inner", n_batches
    )
    columns = ("bucket", "n", "size", "form = leader AS leads", "form")
    memberships = store_in_batches(
        (batch.selectExpr(*columns) for batch in (pair_members, *member_batches)),
        "bucket-members",
    )
    discard(shared_buckets, larger_buckets)
    return memberships


def _join_signatures_in_batches(
    memberships: MaterializedTable, signatures: list[MaterializedTable]
) -> Iterator[DataFrame]:
    """Yield batches of bucket members joined to their ``print``, discarding each batch of ``signatures`` after use."""
    blocks_expr = f"if(size > 0, slice(blocks, 1, {BLOCKS}), NULL) AS blocks"
    for members, signature_batch in zip(
        split_by_key(memberships.rows, "form", len(signatures)), signatures, strict=True
    ):
        signatures_df = signature_batch.rows.selectExpr(
            "form", "size", f"struct(length, {blocks_expr}) AS print"
        )
        yield members.join(signatures_df.hint("merge"), ["form", "size"]).drop("size")
        discard(signature_batch)


def _join_bucket_leaders(members: DataFrame) -> DataFrame:
    leaders = members.filter("leads").selectExpr("bucket", "form AS x", "print AS left")
    non_leaders = members.filter("NOT leads").selectExpr(
        "bucket", "form AS y", "print AS right"
    )
    return non_leaders.join(leaders.hint("merge"), "bucket")


def _cross_component_pairs(
    labeled_members: DataFrame, n_tasks: int | None = None
) -> DataFrame:
    """Return each cross-component pair within a bucket once. A task holds one chunk of a bucket at a time."""
    n_chunks = f"int(ceil(n / {_BUCKET_CHUNK_ROWS}))"
    minority_df = labeled_members.filter("component != largest").withColumnRenamed(
        "print", "left"
    )
    minority_df = minority_df.selectExpr(
        "*", f"explode(sequence(0, {n_chunks} - 1)) AS piece"
    )
    chunk_expr = f"pmod(hash(form), {n_chunks}) AS piece"
    chunked_df = labeled_members.selectExpr(
        "bucket", chunk_expr, "form AS other", "print AS right", "component AS of_other"
    )
    if n_tasks:
        minority_df, chunked_df = (
            side.repartition(n_tasks, "bucket", "piece")
            for side in (minority_df, chunked_df)
        )
    pairs = minority_df.join(chunked_df.hint("merge"), ["bucket", "piece"]).filter(
        "of_other = largest OR component < of_other"
    )
    return pairs.selectExpr(
        "*", "least(form, other) AS x", "greatest(form, other) AS y"
    )


def _close(pairs: DataFrame, min_similarity: float) -> DataFrame:
    """Return deduplicated ``(x, y, distance)`` for the pairs that pass the length and Hamming distance filters."""
    return (
        pairs.filter(_is_candidate_pair(min_similarity))
        .groupBy("x", "y")
        .agg(F.expr(f"min({_HAMMING_DISTANCE_SQL}) AS distance"))
    )


def _is_candidate_pair(min_similarity: float) -> Column:
    """Return a predicate that rejects incompatible lengths and chance collisions of ``left`` and ``right``."""
    length_filter = f"least(left.length, right.length) >= floor(greatest(left.length, right.length) * {min_similarity}D)"
    return F.expr(
        f"{length_filter} AND {_HAMMING_DISTANCE_SQL} <= {_MAX_HAMMING_DISTANCE}"
    )


def _with_histograms(lines_df: DataFrame) -> DataFrame:
    """Add ``letters``, ``shingles`` and ``ceilings``, which replace the fingerprint for lines bucketed by length."""
    is_banded = F.expr(f"print.blocks IS NULL AND print.length > {_SHORT_LENGTH}")
    text = F.col("spelling")
    histograms = {"letters": letter_tally(text), "shingles": shingle_tally(text)}
    histograms_df = lines_df.withColumns(
        {name: F.when(is_banded, histogram) for name, histogram in histograms.items()}
    )
    return histograms_df.withColumn(
        "ceilings", shingle_bucket_maxima(F.col("shingles"))
    )


def _histogram_filters(min_similarity: float) -> tuple[Column, Column]:
    """Return letter and shingle predicates that reject pairs whose edit distance lower bound is too high."""
    max_length = F.greatest("left.length", "right.length")
    max_edits = max_length * (1 - min_similarity) + 1e-9
    letter_bound = min_edits_from_letters(
        F.col("left.letters"), F.col("right.letters"), max_length
    )
    maxima_bound = min_edits_from_bucket_maxima(
        F.col("left.shingles"), F.col("right.ceilings"), max_length
    )
    shingle_bound = min_edits_from_shingles(
        F.col("left.shingles"), F.col("right.shingles"), max_length
    )
    return letter_bound <= max_edits, (maxima_bound <= max_edits) & (
        shingle_bound <= max_edits
    )


def _deletion_variants(lines_df: DataFrame, max_edit_ratio: float) -> DataFrame:
    """Return rows like ``fingerprint_lines``, with ``size`` 0 and one block per variant within the deletion limit."""

    def delete_up_to_one_char(text: Column) -> Column:
        positions = F.sequence(F.lit(1), F.length(text) + 1)
        return F.transform(positions, lambda pos: F.overlay(text, F.lit(""), pos, 1))

    length = F.length("spelling")
    variants = F.array("spelling")
    for n_edits in range(1, _SHORT_EDITS + 1):
        variants = F.when(
            length * max_edit_ratio >= n_edits,
            F.flatten(F.transform(variants, delete_up_to_one_char)),
        ).otherwise(variants)
    blocks = F.transform(
        F.array_distinct(variants),
        lambda variant: F.shiftrightunsigned(F.xxhash64(variant), 1),
    )
    return lines_df.select(
        "form", F.lit(0).alias("size"), length.alias("length"), blocks.alias("blocks")
    )
