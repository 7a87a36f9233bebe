from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np

from rankloom.llm import fuzzy_lines
from rankloom.llm.fuzzy_lines import LineMatchConfig, dedup_lines
from tests.llm import corpus


def edit_distance(a: str, b: str) -> int:
    offsets = np.arange(len(b) + 1)
    b_chars = np.array(list(b))
    row = offsets
    for char in a:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (b_chars != char))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def brute_force_removed_lines(
    rows: list[tuple], config: LineMatchConfig
) -> set[tuple[int, int]]:
    positions = {}
    for doc_id, text in sorted(rows):
        for line_no, line in enumerate(text.split("\n")):
            if normalized := " ".join(re.findall(r"[^\W_]+", line.lower())):
                positions.setdefault(normalized, []).append((doc_id, line_no))
    edges = [
        (a, b)
        for a, b in combinations(positions, 2)
        if 1 - edit_distance(a, b) / max(len(a), len(b)) >= config.min_similarity
    ]
    groups = set(corpus.components(positions, edges).values())
    return {
        pos
        for group in groups
        for pos in sorted(p for normalized in group for p in positions[normalized])[1:]
    }


def test_dedup_lines_matches_brute_force(spark, either_join, no_python_workers):
    base = corpus.generate_text("base", 120)
    words = corpus.generate_words("turning", 40)
    variants = [corpus.replace_words(base, *range(n)) for n in range(14)]
    # All rotations have the same words, but only adjacent ones are similar. The reversed line matches none of them.
    rotated = [" ".join(words[n:] + words[:n]) for n in range(0, 21, 3)]
    lines = [*variants, *rotated, " ".join(reversed(words)), f"inserted {base}"]
    lines += [corpus.generate_text(n, 8) for n in range(9)]
    rows = [
        (i, "\n".join([*lines[i::6], "", "---", "Log in" + "!" * i, "LOG-IN"]))
        for i in range(6)
    ]
    expected = brute_force_removed_lines(rows, LineMatchConfig())
    result = dedup_lines(corpus.table(spark, rows)).collect()
    assert len(expected) > 25
    assert {
        (row.doc_id, line_no) for row in result for line_no in row.removed_lines
    } == expected
    for row in result:
        doc_lines = rows[row.doc_id][1].split("\n")
        assert row.text == "\n".join(
            line for i, line in enumerate(doc_lines) if i not in row.removed_lines
        )
        assert row.n_lines == len(doc_lines)


def test_matching_depends_only_on_edit_similarity(spark):
    # Synthetic lines, deliberately corrupted with word substitutions, word insertions and typos.
    lines = [
        "hello",
        "hallo",
        "help",
        "sign me up",
        "sing me up",
        "privacy policy",
        "privacy policies",
        "a" * 30,
    ]
    for n_words in (6, 9, 12, 24, 40):
        substituted, extended, mistyped = (
            corpus.generate_text((kind, n_words), n_words) for kind in range(3)
        )
        lines += [substituted, corpus.replace_words(substituted, *range(2, n_words, 9))]
        lines += [
            extended,
            f"{corpus.generate_text('added', 20)[: len(extended) // 5]} {extended}",
        ]
        lines += [
            mistyped,
            "".join(
                "q" if pos % 25 == 7 else char for pos, char in enumerate(mistyped)
            ),
        ]
    rows = list(enumerate(lines))
    expected = brute_force_removed_lines(rows, LineMatchConfig())
    result = dedup_lines(corpus.table(spark, rows)).collect()
    assert len(expected) >= 17
    assert {
        (row.doc_id, line_no) for row in result for line_no in row.removed_lines
    } == expected


def test_two_clusters_with_common_prefix_keep_one_line_each(spark):
    suffixes = corpus.generate_text("one", 12), corpus.generate_text("other", 12)
    rows = [
        (i, f"{corpus.generate_text('opening', 16)} {suffixes[i % 2]} {i}")
        for i in range(100)
    ]
    result = dedup_lines(corpus.table(spark, rows)).collect()
    assert {row.doc_id for row in result if row.text} == {0, 1}


def test_recall_with_random_typos(spark):
    # Synthetic 100-character lines, deliberately corrupted at random positions.
    rng, rows = random.Random(0), []
    for i, n_typos in enumerate([5, 10, 15] * 300):
        line = corpus.generate_text(("typos", i), 40)[:100]
        positions = rng.sample(
            [pos for pos, char in enumerate(line) if char != " "], n_typos
        )
        mistyped = "".join(
            rng.choice("cqáö") if pos in positions else char
            for pos, char in enumerate(line)
        )
        rows += [(2 * i, line, 0), (2 * i + 1, mistyped, n_typos)]
    result = dedup_lines(
        corpus.table(spark, rows, f"{corpus.DOCS_SCHEMA}, n_typos int")
    ).collect()
    n_found = Counter(row.n_typos for row in result if row.removed_lines)
    assert (
        n_found[0] == 0
        and n_found[5] >= 0.97 * 300
        and n_found[10] >= 0.85 * 300
        and n_found[15] >= 0.4 * 300
    )


def test_near_duplicate_cluster_needs_about_one_comparison_per_line(spark, monkeypatch):
    rounds, original_fn = [], fuzzy_lines._judged
    monkeypatch.setattr(
        fuzzy_lines,
        "_judged",
        lambda *args: rounds.append(original_fn(*args)) or rounds[-1],
    )
    words = corpus.generate_words("cloud", 30)
    for n_lines in (1000, 5000):
        rounds.clear()
        rows = [
            (i, " ".join([*words[: i % 30], f"w{i}", *words[i % 30 + 1 :]]))
            for i in range(n_lines)
        ]
        assert dedup_lines(corpus.table(spark, rows)).filter("text != ''").select(
            "doc_id"
        ).collect() == [(0,)]
        assert sum(comparisons.n_rows for comparisons in rounds) < 1.1 * n_lines


def test_equal_ids_break_ties_by_text_hash_then_line_number(spark):
    docs = corpus.table(
        spark,
        [(1, f"{word}\nshared line\nShared line!") for word in ("apple", "quince")],
    )
    result = (
        dedup_lines(docs.selectExpr("*", "xxhash64(text) AS digest"))
        .orderBy("digest")
        .collect()
    )
    assert [row.removed_lines for row in result] == [[2], [1, 2]]


def test_edge_case_rows(spark):
    long_line = corpus.generate_text("long", 30_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "twice\nno id"),
        (3, "twice\nno id"),
        (None, "No id."),
        (4, long_line),
        (5, corpus.replace_words(long_line, 77)),
        (6, "again\r\n" * 20_000),
        (7, "Page 1 of 9\nPage 22 of 30"),
        (8, f"shifted {long_line}"),
    ]
    docs = corpus.with_conflicting_columns(corpus.table(spark, rows)).selectExpr(
        "*", "'old' AS n_lines"
    )
    result = (
        dedup_lines(docs, LineMatchConfig(fold_digits=True)).orderBy("doc_id").collect()
    )
    expected = [
        "No id.",
        None,
        "",
        "twice",
        "twice",
        long_line,
        "",
        "again\r\n",
        "Page 1 of 9",
        "",
    ]
    assert [row.text for row in result] == expected
    assert [row.n_lines for row in result] == [1, 0, 0, 2, 2, 1, 1, 20_001, 2, 1]
    assert corpus.preserves_conflicting_columns(result)


def test_empty_table(spark):
    assert dedup_lines(corpus.table(spark, [])).collect() == []


def test_lines_without_a_distinctive_block_are_still_compared(spark):
    # Synthetic spam: each phrase is repeated to form lines of two different lengths.
    phrases = ["buy now ", "ha", "z", "spam ", "go team ", "0 1 "]
    rows = list(
        enumerate(
            phrase * (length // len(phrase))
            for phrase in phrases
            for length in (400, 470)
        )
    )
    expected = brute_force_removed_lines(rows, LineMatchConfig())
    result = dedup_lines(corpus.table(spark, rows)).collect()
    assert len(expected) == len(phrases)
    assert {
        (row.doc_id, line_no) for row in result for line_no in row.removed_lines
    } == expected
