from __future__ import annotations

import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rankloom.llm import divergence
from rankloom.llm.divergence import compute_source_divergences
from rankloom.llm.queries_sql import SOURCE_DIVERGENCES
from rankloom.llm.term_pointers import count_terms, sort_terms, extract_terms
from tests.llm import corpus

DOCS_SCHEMA = "lang string, source string, text string"
TEXT_FRAGMENTS = st.sampled_from(
    [
        "a",
        "A",
        "b",
        "É",
        "é",
        "語",
        " ",
        "\0",
        "7",
        "[",
        "abcdefg",
        "abcdefgh",
        "long" * 20,
    ]
)


def reference_tokenize(text: str) -> list[bytes]:
    return re.findall(rb"[a-z\x80-\xff]+", text.encode().lower())


def assert_agrees_with_sql(docs) -> list:
    documents = docs.select("lang", "source", "text").toArrow()
    result = compute_source_divergences(docs).collect()
    with duckdb.connect() as connection:
        connection.register("documents", documents)
        assert sorted(map(tuple, result)) == sorted(
            connection.sql(SOURCE_DIVERGENCES).fetchall()
        )
    return result


@settings(deadline=None)
@given(st.lists(st.lists(TEXT_FRAGMENTS, max_size=30).map("".join), max_size=8))
def test_term_pointers_sort_and_count_like_strings(texts):
    texts = texts * 2
    expected_terms = [term for text in texts for term in reference_tokenize(text)]
    order, run_starts = sort_terms(extract_terms(pa.array(texts, pa.string())))
    assert order.tolist() == sorted(
        range(len(expected_terms)), key=expected_terms.__getitem__
    )
    assert [expected_terms[i] for i in order[run_starts]] == sorted(set(expected_terms))

    groups = np.arange(len(texts)) // 3
    text_indices, terms, term_counts, doc_frequencies = count_terms(
        pa.array(texts, pa.string()), groups
    )
    keys = list(
        zip(groups[text_indices], terms.cast(pa.binary()).to_pylist(), strict=True)
    )
    for actual, collect_terms in ((term_counts, list), (doc_frequencies, set)):
        expected = Counter(
            (i // 3, term)
            for i, text in enumerate(texts)
            for term in collect_terms(reference_tokenize(text))
        )
        assert sorted(zip(keys, actual, strict=True)) == sorted(expected.items())


def test_result_is_independent_of_shard_panel_and_bucket_sizes(
    spark, either_join, monkeypatch
):
    for name, value in {
        "_SHARD_BYTES": 4000,
        "_PANEL_SOURCES": 3,
        "_BUCKET_TERMS": 100,
    }.items():
        monkeypatch.setattr(divergence, name, value)
    rows = [
        (
            "xy"[i % 2],
            "hot" if i % 3 else f"site {i % 7}",
            corpus.generate_text(i % 90, 150),
        )
        for i in range(300)
    ]
    result = assert_agrees_with_sql(corpus.table(spark, rows, DOCS_SCHEMA))
    assert (
        max(row.rank for row in result) == 200
        and sum(row.part == "pair" for row in result) == 2 * 8 * 7
    )


def test_handles_edge_case_rows(spark):
    long_term = "語" * 200_000
    rows = [(None, None, "Null, NULL and null")] * 3 + [
        ("", "", None),
        ("", "silent", ""),
        ("", "other", "and É é"),
    ]
    rows += [
        ("no terms", "a", "once"),
        ("no terms", "b", "1 2 3"),
        ("alone", "a", corpus.generate_text("long", 50_000)),
    ]
    rows += [
        ("ties", "first", f"b_a {long_term}"),
        ("ties", "second", "c d"),
        ("ties", "third", "d c"),
    ] * 3
    docs = corpus.with_conflicting_columns(
        corpus.table(spark, rows, DOCS_SCHEMA)
    ).selectExpr("*", "1 AS term", "2 AS n")
    result = assert_agrees_with_sql(docs)
    tied = sorted(
        (row.part, row.rank, row.item) for row in result if row.source == "first"
    )
    assert [item for *_, item in tied] == ["second", "third", "a", "b", long_term]
    assert [row.value for row in result if row.lang == "no terms"] == [0, 0]


def test_smoothed_probability_does_not_overflow_on_large_counts(spark):
    counts = spark.sql(
        f"SELECT {3 * 10**13 - 1} AS n, {10**14 - 5} AS total, 5 AS n_terms"
    )
    assert (
        counts.selectExpr(divergence._smoothed_probability_sql("n", "total")).first()[0]
        == 300_000_001
    )


def test_handles_empty_table(spark):
    assert (
        compute_source_divergences(corpus.table(spark, [], DOCS_SCHEMA)).collect() == []
    )
