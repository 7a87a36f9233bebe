"""Exact and fuzzy line deduplication across a corpus."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankloom.llm.columns import doc_key, eval_once, unnest_columns, nest_columns
from rankloom.llm.components import connected_components
from rankloom.llm.line_candidates import CandidatePairs, EditDistanceVerifier
from rankloom.llm.line_tallies import min_edits_from_letters, letter_tally
from rankloom.llm.tables import (
    MaterializedTable,
    join_table,
    join_table_in_batches,
    discard,
    split_by_key,
    store,
    store_in_batches,
)
from rankloom.settings import BROADCAST_BYTES, ResourceLimits, clone_session
from rankloom.sources.tables import rebind_to_session

# Listing the ASCII letters first avoids a Unicode class lookup for most characters.
_PUNCTUATION_PATTERN = r"[^a-z \p{IsAlnum}]+ *"
_NON_BMP_PATTERN = r"[\x{10000}-\x{10FFFF}]"
_STRETCH_LENGTH, _ANCHOR_LENGTH = 32, 10
_SECTIONS, _PIECE_LENGTHS = 24, (2, 3)
_BYTES_PER_WORK_UNIT = 4
# For lines up to this size, computing the full edit distance costs no more than computing its bounds.
_FULL_EDIT_DISTANCE_BYTES = 1024
# Unrelated text needs about 3 edits per 4 characters, so an affix this many times the edit threshold can reject it.
_AFFIX_LENGTH_FACTOR = 1.6
# Large shuffles run in batches, one per this many bytes of lines. The batch count is capped because further savings
# would be small relative to the materialized tables.
_TURN_BYTES, _MOST_TURNS = 128 << 20, 4
# The search creates dozens of broadcasts. Each needs several times its size to build and stays until garbage collected.
_SEARCH_BROADCAST_BYTES = 16 << 20
# Clean up each step's shuffle files once its table is materialized, and split skewed lines or buckets in every join,
# even at the cost of an extra shuffle. Preserve short-circuiting so the cheap filters run before any edit distance work.
_SESSION_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.subexpressionElimination.skipForShortcutExpr": "true",
}


@dataclass(frozen=True)
class LineMatchConfig:
    """Criteria for matching two lines as duplicates.

    A line's normalized *form* is its alphanumeric runs, lowercased and joined by spaces; ``fold_digits`` replaces each
    number with 0. Two forms match if ``1 - edit distance / longer length`` is at least ``min_similarity``.

    All matches between short forms (up to 14 characters by default) are found. Longer forms use SimHash: recall is
    nearly perfect when a few words differ, and lower when typos are spread throughout. Lines too repetitive for
    SimHash, such as one short phrase repeated many times, are all compared pairwise.
    """

    min_similarity: float = 0.8
    fold_digits: bool = False

    def form(self, line: Column) -> Column:
        lowered = F.lower(
            F.regexp_replace(line, "[0-9]+", "0") if self.fold_digits else line
        )

        def collapse_spaces(text: Column) -> Column:
            return F.when(
                text.contains("  "), F.regexp_replace(text, "  +", " ")
            ).otherwise(text)

        return F.trim(
            eval_once(
                F.regexp_replace(lowered, _PUNCTUATION_PATTERN, " "), collapse_spaces
            )
        )

    def similar(self, a: Column, b: Column) -> Column:
        """Check whether two forms are within the edit threshold. Four bounds let most pairs skip the quadratic DP."""
        allowed = self._allowed_edits(a, b)
        return (
            F.when(F.abs(F.length(a) - F.length(b)) > allowed, False)
            .when(_edit_distance_upper_bound(a, b) <= allowed, True)
            .when(
                (F.octet_length(a) > _FULL_EDIT_DISTANCE_BYTES)
                & (_edit_distance_lower_bound(a, b, allowed) > allowed),
                False,
            )
            .otherwise(_passes_affix_filter(a, b, allowed) & _is_within(a, b, allowed))
        )

    def similar_by_chance(self, a: Column, b: Column) -> Column:
        """Return the same result as ``similar``, but faster for forms that only share a substring.

        Of the four bounds, only the affix filter resolves many such pairs.
        """
        allowed = self._allowed_edits(a, b)
        is_match = _passes_affix_filter(a, b, allowed) & _is_within(a, b, allowed)
        return F.when(
            F.octet_length(a) <= _FULL_EDIT_DISTANCE_BYTES, is_match
        ).otherwise(self.similar(a, b))

    def letters_fit(
        self, a: Column, b: Column, letter_counts_a: Column, letter_counts_b: Column
    ) -> Column:
        """Return false if the letter counts of two forms rule out a match. Null counts never rule one out."""
        max_length = F.greatest(F.length(a), F.length(b))
        return min_edits_from_letters(
            letter_counts_a, letter_counts_b, max_length
        ) <= self._allowed_edits(a, b)

    def _allowed_edits(self, a: Column, b: Column) -> Column:
        return F.floor(
            F.greatest(F.length(a), F.length(b)) * (1 - self.min_similarity) + 1e-9
        ).cast("int")


def dedup_lines(
    docs: DataFrame,
    match: LineMatchConfig = LineMatchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one line per connected component of matching lines, adding ``n_lines`` and the ``removed_lines`` indices.

    Lines are split on ``\\n`` and indexed from 0. The earliest occurrence in the document with the smallest id is kept
    (nulls first, ties broken by a hash of the text). Kept lines are unchanged, and lines with no letter or digit are
    always kept. Lines and texts are never truncated.

    Every row is returned, with an empty text if all its lines were removed. Null text stays null and, like empty text,
    has no lines. Rows with the same id and text count as one document and get the same result. Output columns overwrite
    columns of the same name, and empty input produces empty output. Normalized forms are identified by a 64-bit hash.
    """
    rows = nest_columns(
        docs, doc=doc_key(id_col, text_col), text=F.col(text_col).cast("string")
    )
    removals = _find_duplicate_lines(
        rebind_to_session(
            clone_session(docs.sparkSession, _SESSION_CONF), rows.drop("row")
        ),
        match,
    )

    def join_kept_lines(lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed"
        )
        return F.array_join(
            F.transform(kept_indices, lambda line_no: lines[line_no]), "\n"
        )

    n_newlines = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n")))
    outputs = {
        text_col: F.when(F.isnull("removed"), F.col("text")).otherwise(
            eval_once(F.split("text", "\n"), join_kept_lines)
        ),
        "n_lines": F.when(F.col("text") != "", n_newlines + 1).otherwise(0),
        "removed_lines": F.coalesce("removed", F.array().cast("array<int>")),
    }
    return unnest_columns(join_table(rows, removals, "doc", "left"), outputs)


def _find_duplicate_lines(rows: DataFrame, match: LineMatchConfig) -> MaterializedTable:
    """Return ``(doc, removed)``, listing the indices of lines that are not the first occurrence in their component."""
    lines = store(_explode_lines(rows, match), "lines")
    form_counts = lines.rows.groupBy("form").agg(
        F.count("*").alias("n"), F.min("row_no").alias("delegate")
    )
    repeated_forms = store(form_counts.filter("n > 1").drop("n"), "repeated", lines)
    # Drop exact duplicates so that each form enters the similarity search only once.
    distinct_lines = join_table(lines.rows, repeated_forms, "form", "left").filter(
        "nvl(delegate, row_no) = row_no"
    )
    _limit_broadcast_threshold(rows.sparkSession)
    components = _cluster_similar_lines(
        distinct_lines.select("form", "spelling"), match, lines.n_bytes
    )

    # Most lines have no duplicate, so filter them out of the remaining steps.
    matched_forms = store(
        repeated_forms.rows.select("form")
        .union(components.rows.select("node"))
        .distinct(),
        "alike",
        lines,
    )
    matched_lines = store(
        join_table(lines.rows.select("form", "place"), matched_forms, "form", "semi"),
        "suspects",
        lines,
    )
    first_per_form = store(
        matched_lines.rows.groupBy("form").agg(F.min("place").alias("first")),
        "forms",
        matched_lines,
    )
    form_components = join_table(
        first_per_form.rows,
        components,
        "form",
        "left",
        form="node",
        component="component",
    )
    form_components = form_components.withColumn(
        "component", F.coalesce("component", "form")
    )
    first_per_component = store(
        form_components.groupBy("component").agg(F.min("first").alias("keeper")),
        "firsts",
        first_per_form,
    )
    canonical_lines = store(
        join_table(form_components, first_per_component, "component").select(
            "form", "keeper"
        ),
        "keepers",
        first_per_form,
    )
    duplicates = (
        join_table(matched_lines.rows, canonical_lines, "form")
        .filter("place != keeper")
        .select("place.*")
    )
    removals = duplicates.groupBy("doc").agg(
        F.sort_array(F.collect_set("line_no")).alias("removed")
    )
    removals = store(removals, "removals", matched_lines)
    discard(
        lines,
        repeated_forms,
        matched_forms,
        matched_lines,
        first_per_form,
        components,
        first_per_component,
        canonical_lines,
    )
    return removals


def _limit_broadcast_threshold(cloned_session: SparkSession) -> None:
    """Cap the broadcast threshold so that joins defined after this call only broadcast small tables."""
    cloned_session.conf.set(
        BROADCAST_BYTES,
        min(ResourceLimits.of(cloned_session).broadcast_bytes, _SEARCH_BROADCAST_BYTES),
    )


def _explode_lines(rows: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Return ``(form, spelling, place, row_no)`` for every line that contains a letter or digit."""
    lines = rows.select(
        "doc", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.filter(F.col("line").rlike(r"\p{IsAlnum}")).withColumn(
        "spelling", match.form(F.col("line"))
    )
    position_expr = "struct(doc, line_no) AS place"
    row_no_expr = "monotonically_increasing_id() AS row_no"
    return lines.selectExpr(
        "xxhash64(spelling) AS form", "spelling", position_expr, row_no_expr
    )


def _num_batches(n_bytes: int) -> int:
    return min(n_bytes // _TURN_BYTES + 1, _MOST_TURNS)


def _cluster_similar_lines(
    forms: DataFrame, match: LineMatchConfig, n_bytes: int
) -> MaterializedTable:
    """Return the connected components of matching forms. ``n_bytes`` is an upper bound on the size of ``forms``.

    Candidate pairs are verified in rounds, most likely matches first, skipping pairs that are already connected.
    A cluster of near-duplicates therefore needs about one comparison per line.
    """
    candidates = CandidatePairs.of(forms, match.min_similarity, _num_batches(n_bytes))
    round_results = [_judged(candidates.closest_per_line(), forms, match, n_bytes)]
    checked_pairs = round_results[0].rows
    components = connected_components(checked_pairs.filter("similar").select("x", "y"))
    get_unconnected_pairs = partial(
        candidates.unconnected,
        check=EditDistanceVerifier(forms, match.similar_by_chance),
    )
    for get_pairs in (candidates.closest_per_components, get_unconnected_pairs):
        round_results.append(
            _judged(
                get_pairs(components).join(checked_pairs, ["x", "y"], "anti"),
                forms,
                match,
                n_bytes,
            )
        )
        checked_pairs = checked_pairs.union(round_results[-1].rows)
        if not round_results[-1].rows.filter("similar").isEmpty():
            discard(components)
            components = connected_components(
                checked_pairs.filter("similar").select("x", "y")
            )
    candidates.discard()
    discard(*round_results)
    return components


def _judged(
    pairs: DataFrame, forms: DataFrame, match: LineMatchConfig, n_bytes: int
) -> MaterializedTable:
    """Check each pair's edit distance and return ``(x, y, similar)``. Only lines referenced by a pair are shuffled."""
    pairs = store(pairs, "pairs")
    form_ids = store(
        pairs.rows.selectExpr("explode(array(x, y)) AS form").distinct(),
        "wanted",
        pairs,
    )
    letter_counts = F.when(
        F.octet_length("spelling") > _FULL_EDIT_DISTANCE_BYTES,
        letter_tally(F.col("spelling")),
    )
    form_batches = join_table_in_batches(
        forms, form_ids, "form", "semi", _num_batches(n_bytes)
    )
    form_texts = store_in_batches(
        (batch.withColumn("letters", letter_counts) for batch in form_batches),
        "spellings",
    )
    side_columns = ("x", "left", "left_letters"), ("y", "right", "right_letters")
    left, right = (form_texts.rows.toDF(*names).hint("merge") for names in side_columns)
    # Comparisons are far more expensive than their input size suggests, so repartition the pairs evenly.
    n_tasks = ResourceLimits.of(forms.sparkSession).tasks_for(
        form_texts.n_bytes // _BYTES_PER_WORK_UNIT
    )
    # Each pair shuffles one line twice and the other once. Batching bounds the shuffle size for any number of pairs.
    shuffle_bytes = 3 * pairs.n_rows * form_texts.n_bytes // max(form_texts.n_rows, 1)
    pair_batches = split_by_key(
        pairs.rows,
        "x ^ y",
        shuffle_bytes // max(_TURN_BYTES, n_bytes // _MOST_TURNS) + 1,
    )
    joined_batches = (
        batch.join(left, "x").join(right, "y").repartition(n_tasks, "x", "y")
        for batch in pair_batches
    )
    passes_letter_filter = match.letters_fit(
        *map(F.col, ("left", "right", "left_letters", "right_letters"))
    )
    is_similar = (
        passes_letter_filter & match.similar(F.col("left"), F.col("right"))
    ).alias("similar")
    checked_pairs = store_in_batches(
        (batch.select("x", "y", is_similar) for batch in joined_batches), "judged"
    )
    discard(pairs, form_ids, form_texts)
    return checked_pairs


def _is_within(a: Column, b: Column, allowed: Column) -> Column:
    """Check whether the edit distance is at most ``allowed``.

    Commons Lang (bundled with Spark) counts UTF-16 code units, so it is only used when both lines are entirely BMP.
    """
    method = F.lit("org.apache.commons.lang3.StringUtils"), F.lit(
        "getLevenshteinDistance"
    )
    utf16_distance = F.java_method(*method, a, b, allowed)
    codepoint_distance = F.call_function("levenshtein", a, b, allowed)
    return (
        F.when(F.concat(a, b).rlike(_NON_BMP_PATTERN), codepoint_distance).otherwise(
            utf16_distance.cast("int")
        )
        >= 0
    )


def _passes_affix_filter(a: Column, b: Column, allowed: Column) -> Column:
    """Return false if the prefixes or suffixes alone need more than ``allowed`` edits, which is much cheaper to check.

    Trimming the same number of characters from the same end of two lines never increases their edit distance.
    """

    def check_both_affixes(trim_length: Column) -> Column:
        def check_affix(start: Column) -> Column:
            return _is_within(
                *(line.substr(start, F.length(line) - trim_length) for line in (a, b)),
                allowed,
            )

        return F.forall(F.array(F.lit(1), trim_length + 1), check_affix)

    excess_length = F.greatest(F.length(a), F.length(b)) - (
        _AFFIX_LENGTH_FACTOR * allowed
    ).cast("int")
    return eval_once(F.greatest(excess_length, F.lit(0)), check_both_affixes)


def _edit_distance_lower_bound(a: Column, b: Column, allowed: Column) -> Column:
    """Return a lower bound for edit distances up to ``allowed`` by counting the n-grams of ``a`` missing from ``b``.

    The n-grams do not overlap, so an edit changes at most one. Each section of ``a`` is searched for only in the window
    of ``b`` that ``allowed`` edits could shift it to, and uses the n-gram length that gives the tightest bound.
    """
    window_offset = F.floor((F.length(b) - F.length(a) - allowed) / 2).cast("int")
    section_length = (F.length(a) / _SECTIONS).cast("int") + 1

    def build_section(start: Column) -> Column:
        search_window = b.substr(
            F.greatest(start + window_offset, F.lit(1)), allowed + section_length
        )
        return F.struct(
            a.substr(start, section_length).alias("text"), search_window.alias("reach")
        )

    def count_missing_ngrams(section: Column, ngram_length: int) -> Column:
        def count_missing(ngrams: Column) -> Column:
            distinct_missing = F.filter(
                F.array_distinct(ngrams), lambda ngram: ~section.reach.contains(ngram)
            )
            return eval_once(
                distinct_missing,
                lambda missing: F.size(
                    F.filter(ngrams, lambda ngram: F.array_contains(missing, ngram))
                ),
            )

        return eval_once(
            F.regexp_extract_all(section.text, F.lit(f"(?s).{{{ngram_length}}}"), 0),
            count_missing,
        )

    def add_section_bound(acc: Column, section: Column) -> Column:
        return acc + F.greatest(
            *(
                count_missing_ngrams(section, ngram_length)
                for ngram_length in _PIECE_LENGTHS
            )
        )

    starts = F.sequence(F.lit(1), F.greatest(F.length(a), F.lit(1)), section_length)
    return F.aggregate(F.transform(starts, build_section), F.lit(0), add_section_bound)


def _edit_distance_upper_bound(a: Column, b: Column) -> Column:
    """Return an upper bound on the edit distance, which is tight when the edits are localized.

    Splits ``a`` at regular intervals and ``b`` at the matching anchors (the characters following each split point),
    then sums the distances between the aligned segments. Split points whose anchor is not found in ``b`` are skipped.
    """
    stride = F.greatest(F.lit(_STRETCH_LENGTH), F.sqrt(F.octet_length(a)).cast("int"))

    def build_state(pos_a: Column, pos_b: Column, n_edits: Column) -> Column:
        return F.struct(
            pos_a.alias("in_a"), pos_b.alias("in_b"), n_edits.alias("n_edits")
        )

    def add_segment_edits(state: Column, length_a: Column, length_b: Column) -> Column:
        segment_a = a.substr(state.in_a, length_a)
        segment_b = b.substr(state.in_b, length_b)
        max_length = F.greatest(length_a, length_b)
        return state.n_edits + F.when(segment_a == segment_b, 0).when(
            max_length > 4 * stride, max_length
        ).otherwise(F.levenshtein(segment_a, segment_b))

    def align_segment(state: Column, split_point: Column) -> Column:
        anchor = a.substr(split_point, F.lit(_ANCHOR_LENGTH))
        length_a = split_point - state.in_a
        is_aligned = b.substr(state.in_b + length_a, F.lit(_ANCHOR_LENGTH)) == anchor
        anchor_offset = F.when(is_aligned, length_a).otherwise(
            F.position(anchor, b.substr(state.in_b, 3 * length_a)) - 1
        )

        def advance_state(length_b: Column) -> Column:
            return F.when(
                length_b >= 0,
                build_state(
                    split_point,
                    state.in_b + length_b,
                    add_segment_edits(state, length_a, length_b),
                ),
            ).otherwise(state)

        return eval_once(anchor_offset, advance_state)

    def finish(state: Column) -> Column:
        return add_segment_edits(
            state, F.length(a) - state.in_a + 1, F.length(b) - state.in_b + 1
        )

    split_points = F.sequence(
        F.lit(1), F.greatest(F.length(a) - _ANCHOR_LENGTH, F.lit(1)), stride
    )
    return F.aggregate(
        split_points, build_state(F.lit(1), F.lit(1), F.lit(0)), align_segment, finish
    )
