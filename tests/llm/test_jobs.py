"""End-to-end tests of the built-in jobs and the pipeline on complete data directories."""

from __future__ import annotations

import html
import re
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from rankloom.llm import queries, queries_sql
from rankloom.llm.tables import store
from tests.llm import corpus
from tests.llm.corpus import read
from tests.llm.test_multi_index import recall, find_exact_neighbours
from tests.llm.test_near_duplicates import fingerprint


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (queries.url_verdicts, queries_sql.URL_VERDICTS),
        (queries.repeats_removed, queries_sql.WORDS_OUTSIDE_REPEATS),
        (queries.source_divergences, queries_sql.SOURCE_DIVERGENCES),
    ],
    ids=["urls", "repeats", "divergences"],
)
def test_jobs_match_reference_sql(spark, small_dir, job, sql):
    with duckdb.connect() as conn:
        for name in ("pages", "documents"):
            conn.read_parquet(f"{small_dir}/{name}.parquet").create_view(name)
        assert sorted(map(tuple, job(spark, small_dir).collect())) == sorted(
            conn.sql(sql).fetchall()
        )


def test_main_texts_match_article_content(spark, small_dir):
    pages = read(small_dir, "pages", "page_id", "html")
    articles = {
        page_id: re.search("(?s)<article>(.*)</article>", markup)[1]
        for page_id, markup in pages
    }
    expected = {
        page_id: " ".join(html.unescape(re.sub("<[^>]*>", " ", body)).split())
        for page_id, body in articles.items()
    }
    assert {
        row.page_id: row.text for row in queries.main_texts(spark, small_dir).collect()
    } == expected


def test_redacts_all_pii(spark, small_dir):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\d{16}|\(\d{3}\) \d{3}-\d{4}|(?:\d+\.){3}\d+|(?i:[0-9a-f]{18,})|AKIA\w+"
    )
    texts = dict(read(small_dir, "documents", "doc_id", "text"))
    for row in queries.personal_data_replaced(spark, small_dir).collect():
        matches = pii_pattern.findall(texts[row.doc_id])
        assert not any(match in row.text for match in matches)
        assert (row.text != texts[row.doc_id]) == bool(matches)


def test_fingerprints_are_unsigned_hexadecimal(spark, small_dir):
    expected = {
        doc_id: f"{fingerprint(text):016x}"
        for doc_id, text in read(small_dir, "documents", "doc_id", "text")
    }
    assert {
        row.doc_id: row.fingerprint
        for row in queries.simhash_groups(spark, small_dir).collect()
    } == expected


def test_nearest_vectors_recall(spark, small_dir):
    rows = read(small_dir, "embeddings", "vec_id", "embedding")
    expected = find_exact_neighbours(
        rows, [row for row in rows if row[0] % 100 == 0], 10
    )
    assert recall(queries.nearest_vectors(spark, small_dir).collect(), expected) >= 0.9


def test_benchmark_leaks_match_verbatim_occurrences(spark, medium_dir):
    items = read(medium_dir, "benchmark", "item_id", "text")
    docs = read(medium_dir, "documents", "doc_id", "text")
    flagged = queries.benchmark_leaks(spark, medium_dir).collect()
    actual = {(row.doc_id, leak.item_id) for row in flagged for leak in row.leaks}
    assert actual == {
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item in items
        if item in text
    }


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory) -> str:
    """Write a synthetic dataset and return its directory.

    Documents 0 to 199 are clean unless their id is divisible by 5. The toxic word is made up for the test.
    """
    item = (
        f"{corpus.generate_text('question', 20)}? {corpus.generate_text('answer', 5)}."
    )
    prefixes = [
        corpus.generate_text(i, 40) + " grobnak" * (i % 5 == 0) for i in range(200)
    ]
    texts = {
        i: f"{prefix}\nRead more\n{corpus.generate_text(-i, 30)}"
        for i, prefix in enumerate(prefixes)
    }
    texts |= {200: texts[1], 201: texts[2].replace("\nRead more\n", " ")}
    texts |= {202: f"{corpus.generate_text(202, 30)} {item}", 203: None}
    ids = [*texts, 3]
    sizes = [len(texts[i] or "") for i in ids]
    tables = {
        "documents": {"doc_id": ids, "text": [texts[i] for i in ids], "n_chars": sizes},
        "benchmark": {"item_id": [0], "text": [item]},
        # All held-out labels are flipped, which must not affect the predictions.
        "labels": {
            "doc_id": range(200),
            "toxic": [int((i % 5 == 0) != is_held_out(i)) for i in range(200)],
        },
    }
    data_dir = tmp_path_factory.mktemp("planted")
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_held_out_labels_are_excluded_from_training(spark, planted_dir):
    for row in queries.toxicity_scores(spark, planted_dir).collect():
        assert (row.held_out, row.predicted) == (
            is_held_out(row.doc_id),
            row.doc_id in range(0, 200, 5),
        )
