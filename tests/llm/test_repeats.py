from __future__ import annotations

from collections import Counter

import pytest

from rankloom.llm.repeats import remove_repeats
from tests.llm import corpus


def brute_force_remove_repeats(rows: list[tuple], window: int) -> Counter:
    texts = [(text or "").encode().split() for _, text in rows]
    counts = Counter(
        tuple(words[pos : pos + window])
        for words in texts
        for pos in range(len(words) - window + 1)
    )
    results = Counter()
    for (doc_id, _), words in zip(rows, texts, strict=True):
        starts = [
            pos
            for pos in range(len(words) - window + 1)
            if counts[tuple(words[pos : pos + window])] > 1
        ]
        removed = frozenset(pos + offset for pos in starts for offset in range(window))
        cleaned_text = b" ".join(
            word for pos, word in enumerate(words) if pos not in removed
        ).decode()
        results[doc_id, cleaned_text, len(words), len(removed), removed] += 1
    return results


def make_edge_case_documents() -> list[tuple]:
    shared_words = corpus.generate_words("hot", 70)
    base = corpus.generate_text("base", 300)
    long_text = corpus.generate_text("long", 20_000)
    texts = [
        *(
            f"{corpus.generate_text(n, n)} {' '.join(shared_words[n % 20 : 30 + n])}\n{corpus.generate_text(-n, 40)}"
            for n in range(40)
        ),
        *(corpus.replace_words(base, n * 13, n * 29) for n in range(10)),
        *[
            corpus.generate_text("exactly a window", 35),
            corpus.generate_text("one short", 34),
        ]
        * 2,
        f"{corpus.generate_text('self', 40)} between\t{corpus.generate_text('self', 40)}",
        "same " * 36,
        "once " * 35,
        "tick tock " * 500,
        long_text,
        f"prefix\u00a0{long_text}",
        None,
        "",
        " \r\n",
    ]
    duplicate_row = (99, corpus.generate_text("repeated row", 50))
    return [
        *enumerate(texts),
        duplicate_row,
        duplicate_row,
        (None, base),
        (None, "no id"),
    ]


@pytest.mark.parametrize(
    ("window", "shard_bytes", "broadcast_bytes"),
    [(35, 2 << 20, None), (35, 3000, -1), (4, 9000, None)],
)
def test_remove_repeats_matches_brute_force(
    spark, set_limits, window, shard_bytes, broadcast_bytes
):
    set_limits(1000, broadcast_bytes)
    rows = make_edge_case_documents()
    result = remove_repeats(
        corpus.with_conflicting_columns(corpus.table(spark, rows)), window, shard_bytes
    ).collect()
    removed_positions = [
        frozenset(pos for span in row.removed_spans for pos in range(*span))
        for row in result
    ]
    actual = Counter(
        (r.doc_id, r.text, r.n_words, r.n_removed, removed)
        for r, removed in zip(result, removed_positions, strict=True)
    )
    assert actual == brute_force_remove_repeats(rows, window)
    assert corpus.preserves_conflicting_columns(result)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_table_or_null_text(spark, rows):
    assert remove_repeats(corpus.table(spark, rows)).collect() == [
        (1, "", 0, 0, [])
    ] * len(rows)
