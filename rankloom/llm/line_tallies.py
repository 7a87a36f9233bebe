"""Lower bounds on the edit distance between two lines, computed from character and shingle histograms.

One edit removes at most one character from a line, and at most k shingles of length k. The counts that one line has in
excess of the other therefore give a lower bound on the number of edits. Histograms are computed once per line, after
which the cost of a comparison is independent of line length. Counter collisions between characters or shingles can only
weaken a bound, so there are no false negatives.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rankloom.llm.columns import eval_once

# The letters of an alphabet have consecutive code points, so nearly every letter gets its own bucket.
_NUM_LETTER_BUCKETS = 32
_SHINGLE_LENGTH = 3
# A power of two, several times the number of distinct shingles in a repetitive line.
_NUM_SHINGLE_BUCKETS = 1024


def letter_tally(line: Column) -> Column:
    """Return an array of character counts, indexed by code point modulo the number of buckets."""
    counts = _count_elements(
        F.transform(F.split(line, ""), lambda char: F.ascii(char) % _NUM_LETTER_BUCKETS)
    )
    return eval_once(
        counts,
        lambda count_map: F.array(
            *(F.coalesce(count_map[i], F.lit(0)) for i in range(_NUM_LETTER_BUCKETS))
        ),
    )


def shingle_tally(line: Column) -> Column:
    """Return a map from shingle hash to count. One shingle starts at every character."""
    padded = F.concat(line, F.lit(" " * (_SHINGLE_LENGTH - 1)))
    shingles = F.regexp_extract_all(
        padded, F.lit(f"(?s)(?=(.{{{_SHINGLE_LENGTH}}}))."), 1
    )
    return _count_elements(F.transform(shingles, lambda shingle: F.hash(shingle)))


def shingle_bucket_maxima(histogram: Column) -> Column:
    """Return an array of the maximum count in each hash bucket of a shingle histogram, without trailing zeros."""

    def to_dense_array(sorted_entries: Column) -> Column:
        def pad_entry(entry: Column, i: Column) -> Column:
            gap = entry.place - F.coalesce(
                F.get(sorted_entries, i - 1).place, F.lit(-1)
            )
            return F.concat(
                F.array_repeat(F.lit(0), gap - 1),
                F.array_repeat(-entry.negated, (gap > 0).cast("int")),
            )

        return F.flatten(F.transform(sorted_entries, pad_entry))

    def to_sort_key(entry: Column) -> Column:
        return F.struct(
            _bucket_index(entry).alias("place"), (-entry.value).alias("negated")
        )

    return eval_once(
        F.sort_array(F.transform(F.map_entries(histogram), to_sort_key)), to_dense_array
    )


def min_edits_from_letters(left: Column, right: Column, max_length: Column) -> Column:
    """Return an edit distance lower bound from two character histograms, or 0 if either is null.

    ``max_length`` is the length of the longer line.
    """
    overlap = sum(F.least(left[i], right[i]) for i in range(_NUM_LETTER_BUCKETS))
    return F.when(left.isNotNull() & right.isNotNull(), max_length - overlap).otherwise(
        0
    )


def min_edits_from_shingles(left: Column, right: Column, max_length: Column) -> Column:
    """Return an edit distance lower bound from two shingle histograms, or 0 if either is null."""
    min_counts = F.map_zip_with(
        left,
        right,
        lambda _, x, y: F.least(F.coalesce(x, F.lit(0)), F.coalesce(y, F.lit(0))),
    )
    overlap = F.aggregate(F.map_values(min_counts), F.lit(0), lambda acc, n: acc + n)
    return F.when(
        left.isNotNull() & right.isNotNull(), (max_length - overlap) / _SHINGLE_LENGTH
    ).otherwise(0)


def min_edits_from_bucket_maxima(
    histogram: Column, bucket_maxima: Column, max_length: Column
) -> Column:
    """Return an edit distance lower bound from one line's shingle histogram and the other's bucket maxima.

    Slightly weaker than ``min_edits_from_shingles``, but needs no hashing. Returns 0 if either input is null.
    """

    def add_overlap(acc: Column, entry: Column) -> Column:
        return acc + F.least(
            entry.value,
            F.coalesce(F.get(bucket_maxima, _bucket_index(entry)), F.lit(0)),
        )

    overlap = F.aggregate(F.map_entries(histogram), F.lit(0), add_overlap)
    return F.when(
        histogram.isNotNull() & bucket_maxima.isNotNull(),
        (max_length - overlap) / _SHINGLE_LENGTH,
    ).otherwise(0)


def _bucket_index(entry: Column) -> Column:
    return entry.key.bitwiseAND(_NUM_SHINGLE_BUCKETS - 1)


def _count_elements(elements: Column) -> Column:
    """Return a map from each distinct element of an array to its number of occurrences."""

    def run_length_encode(sorted_elements: Column) -> Column:
        def build_count_map(run_ends: Column) -> Column:
            run_lengths = F.transform(
                run_ends,
                lambda end, i: end - F.coalesce(F.get(run_ends, i - 1), F.lit(0)),
            )
            return F.map_from_arrays(
                F.transform(run_ends, lambda end: sorted_elements[end - 1]), run_lengths
            )

        positions = F.sequence(F.lit(1), F.size(sorted_elements) + 1)
        return eval_once(
            F.filter(
                positions,
                lambda pos: ~F.get(sorted_elements, pos - 1).eqNullSafe(
                    F.get(sorted_elements, pos)
                ),
            ),
            build_count_map,
        )

    return eval_once(F.sort_array(elements), run_length_encode)
