from __future__ import annotations

import math
from collections import Counter

import pytest

from rankloom.llm.decontamination import (
    LeakCriteria,
    drop_contaminated,
    flag_leaks,
    split_last_sentence,
    find_unindexed_items,
)
from tests.llm import corpus

ITEMS_SCHEMA = "item_id bigint, question string, answer string"


def make_benchmark_rows() -> list[tuple]:
    return [
        (
            i,
            corpus.generate_text(("q", i), 150 if i == 9 else 10 + i),
            corpus.generate_text(("a", i), 4),
        )
        for i in range(30)
    ]


@pytest.mark.parametrize("broadcast_bytes", [None, 60_000])
def test_flags_leaks_at_any_offset_without_false_positives(
    spark, set_limits, broadcast_bytes
):
    set_limits(1000, broadcast_bytes)
    items = make_benchmark_rows()
    item_texts = {
        item_id: f"{question}? {answer}." for item_id, question, answer in items
    }
    cases = [
        *(
            (
                f"{corpus.generate_text(n, n)} {item_texts[20]} {corpus.generate_text(-n, n % 7)}",
                [20],
            )
            for n in range(0, 200, 3)
        ),
        (
            f"{corpus.generate_text('long', 50_000)} {item_texts[9]}\n{item_texts[1]}",
            [1, 9],
        ),
        (item_texts[5].upper().replace(" ", ",\n"), [5]),
        (corpus.replace_words(item_texts[29], 4, 20), [29]),
        (items[25][1], [25]),
        (" ".join(item_texts[18].split()[-14:]), [18]),
        (" ".join(item_texts[18].split()[-12:]), []),
        (items[0][1], []),
        (items[25][2], []),
        (" ".join(sorted(item_texts[22].split())), []),
        ("yes", []),
        (None, []),
        ("", []),
        *((corpus.generate_text(("clean", n), 300), []) for n in range(20)),
    ]
    rows = [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    docs = corpus.with_conflicting_columns(corpus.table(spark, [*rows, rows[0]]))
    edge_case_items = [items[20], (50, None, None), (51, "", ""), (52, "Yes", None)]
    result = flag_leaks(
        docs, corpus.table(spark, items + edge_case_items, ITEMS_SCHEMA)
    ).collect()
    assert len(result) == len(cases) + 1
    leaks_by_doc = {row.doc_id: [leak.item_id for leak in row.leaks] for row in result}
    assert leaks_by_doc == dict(enumerate(ids for _, ids in cases))
    assert corpus.preserves_conflicting_columns(result)


def test_flags_every_distinctive_13_gram_of_a_long_item(spark):
    items = make_benchmark_rows()
    words = " ".join(items[9][1:]).split()
    ngrams = [
        words[start : start + length]
        for length in (13, 12)
        for start in range(len(words) - 12)
    ]
    rows = [
        (
            doc_id,
            " ".join(["before"] * (3 * doc_id) + ngram + ["after"] * (doc_id % 200)),
        )
        for doc_id, ngram in enumerate(ngrams)
    ]
    result = flag_leaks(
        corpus.table(spark, rows),
        corpus.table(spark, [*items, (99, *items[9][1:])], ITEMS_SCHEMA),
    ).collect()
    leaks_by_doc = {row.doc_id: [leak.item_id for leak in row.leaks] for row in result}
    assert leaks_by_doc == {
        doc_id: [9, 99] if len(ngram) == 13 else []
        for doc_id, ngram in enumerate(ngrams)
    }
    assert all(
        0 < leak.score < LeakCriteria().min_score
        for row in result
        for leak in row.leaks
    )


def test_handles_short_items_and_scripts_without_spaces(spark, caplog):
    # The Chinese item is synthetic test data.
    question = "一列火车每小时行驶八十公里，三个半小时以后它行驶了多远？"
    answer = "答案是二百八十公里。"
    edge_case_items = [
        (40, "Who wrote Hamlet?", "Shakespeare"),
        (41, question, answer),
        (42, "Yes", None),
        (43, "?", None),
    ]
    items = corpus.table(spark, make_benchmark_rows() + edge_case_items, ITEMS_SCHEMA)
    cases = {
        f"{corpus.generate_text(1, 200)} who wrote HAMLET - Shakespeare, yes": [40],
        "Shakespeare: who wrote Hamlet": [],
        f"今天的作业如下：{question}{answer}请大家记住。": [41],
        f"{question}{answer}".replace("，", ", ").replace("？", "\n"): [41],
        "今天一列火车晚点三个小时，答案没有人知道。": [],
    }
    result = flag_leaks(corpus.table(spark, enumerate(cases)), items).collect()
    assert {row.text: [leak.item_id for leak in row.leaks] for row in result} == cases
    assert (
        sorted(find_unindexed_items(items).collect()) == [(42, 1), (43, 0)]
        and "2 benchmark items" in caplog.text
    )


@pytest.mark.parametrize(("index_bytes", "n_scans"), [(1 << 20, 1), (60_000, 2)])
def test_index_shards_that_fit_in_worker_memory_share_one_corpus_scan(
    spark, set_limits, index_bytes, n_scans
):
    set_limits(1000, broadcast_bytes=20_000)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = corpus.table(
        spark, [(item_id, " ".join(parts)) for item_id, *parts in make_benchmark_rows()]
    ).mapInArrow(count_rows, corpus.DOCS_SCHEMA)
    flagged = flag_leaks(
        docs,
        corpus.table(spark, make_benchmark_rows(), ITEMS_SCHEMA),
        LeakCriteria(index_bytes=index_bytes),
    )
    assert rows_read.value == 30 * n_scans
    assert all(
        [leak.item_id for leak in row.leaks] == [row.doc_id]
        for row in flagged.collect()
    )


def test_breaks_passage_score_ties_by_larger_overlap(spark):
    _, question, answer = make_benchmark_rows()[20]
    first, second, *rest = question.split()
    text = " ".join(
        [
            second,
            first,
            *rest,
            answer,
            corpus.generate_text("gap", 400),
            question,
            answer,
        ]
    )
    ((leak,),) = flag_leaks(
        corpus.table(spark, [(1, text)]),
        corpus.table(spark, make_benchmark_rows(), ITEMS_SCHEMA),
    ).first()[2:]
    assert tuple(leak) == (20, 1.0, 1.0, 1.0)


def test_scores_are_bm25_normalized_by_item_self_score(spark):
    items = {
        item_id: f"{question} {answer}".split()
        for item_id, question, answer in make_benchmark_rows()
    }
    doc_frequencies = Counter(word for words in items.values() for word in set(words))
    avg_length = sum(map(len, items.values())) / len(items)

    def bm25(query: list[str], words: list[str]) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * len(words) / avg_length)
        idf = {
            word: math.log(1 + (len(items) - n + 0.5) / (n + 0.5))
            for word, n in doc_frequencies.items()
        }
        return sum(
            idf[word] * n * 2.2 / (n + length_norm)
            for word, n in Counter(words).items()
            if word in query
        )

    passage = [
        *items[3][:12],
        *items[14][5:],
        *items[15][::2],
        *corpus.generate_words("filler", 40),
    ]
    scores = {
        item_id: bm25(passage, words) / bm25(words, words)
        for item_id, words in items.items()
    }
    docs = corpus.table(spark, [(1, " ".join(passage))])
    criteria = LeakCriteria(min_score=0.1, min_overlap=0)
    (row,) = flag_leaks(
        docs, corpus.table(spark, make_benchmark_rows(), ITEMS_SCHEMA), criteria
    ).collect()
    expected = {item_id: score for item_id, score in scores.items() if score >= 0.1}
    assert {leak.item_id: leak.score for leak in row.leaks} == pytest.approx(expected)


def test_drop_contaminated_matches_on_text_when_ids_are_null_or_duplicated(spark):
    question = corpus.generate_text("q", 20)
    docs = corpus.table(
        spark,
        [(None, question), (None, "clean"), (1, question), (1, "clean"), (1, "clean")],
    )
    clean_rows = drop_contaminated(
        docs, corpus.table(spark, [(None, question, None)], ITEMS_SCHEMA)
    ).collect()
    assert Counter(map(tuple, clean_rows)) == {(None, "clean"): 1, (1, "clean"): 2}


def test_handles_empty_tables(spark):
    docs = corpus.table(spark, [(1, "text")])
    items = corpus.table(spark, make_benchmark_rows(), ITEMS_SCHEMA)
    assert flag_leaks(docs, items.limit(0)).collect() == [(1, "text", [])]
    assert flag_leaks(docs.limit(0), items).collect() == []


def test_splits_off_last_sentence_as_answer(spark):
    texts = ["One. Two? Three. ", "Just 3.5 words.", "A\nb", None]
    items = corpus.table(spark, enumerate(texts), "item_id bigint, text string")
    parts = [row[1:] for row in sorted(split_last_sentence(items).collect())]
    assert parts == [
        ("One. Two? ", "Three. "),
        ("Just 3.5 words.", ""),
        ("A\n", "b"),
        ("", ""),
    ]
