from __future__ import annotations

import os
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer

from rankloom.llm.packing import assemble_sequences, pack_documents
from tests.llm import corpus


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def collect_sorted(pieces) -> list:
    return pieces.orderBy("sequence_id", "offset").collect()


def test_every_token_is_packed_exactly_once(spark, tokenizer_file, either_join):
    texts = [
        None,
        "",
        "  a\n\n b ",
        "漢字 😀<|endoftext|>",
        corpus.generate_text("long", 20_000),
        *[corpus.generate_text("copy", 9)] * 12,
    ]
    texts += ["xq" * 3000, f"a{' ' * 3000}b"]
    rows = [
        *enumerate([*texts, *(corpus.generate_text(n, 3 * n) for n in range(20))]),
        (2, texts[2]),
        (None, "no id"),
    ]
    pieces = pack_documents(
        corpus.with_conflicting_columns(corpus.table(spark, rows)),
        tokenizer_file,
        1,
        100,
    )
    documents, position = [], 0
    for piece in (sorted_pieces := collect_sorted(pieces)):
        if piece.start == 0:
            documents.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.sequence_id, piece.offset) == divmod(position, 100)
        assert 0 < piece.length <= 100 - piece.offset
        assert (piece.doc_id, piece.start) == (documents[-1][0], len(documents[-1][2]))
        documents[-1][2].extend(np.frombuffer(piece.ids, "<u4").tolist())
        position += piece.length

    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = [
        (doc_id, *tokenizer.encode(text or "", add_special_tokens=False).ids, 1)
        for doc_id, text in rows
    ]
    assert Counter((doc_id, *ids) for doc_id, _, ids in documents) == Counter(expected)
    assert all(doc_tokens == len(ids) for _, doc_tokens, ids in documents)
    assert all(a.curve_key <= b.curve_key for a, b in pairwise(sorted_pieces))

    sequences = assemble_sequences(pieces, 7, 100).orderBy("sequence_id").collect()
    padding = np.full(-position % 100, 7, "<u4").tobytes()
    assert (
        b"".join(row.ids for row in sequences)
        == b"".join(piece.ids for piece in sorted_pieces) + padding
    )


def test_adjacent_documents_share_a_topic_regardless_of_partitioning(
    spark, tokenizer_file
):
    rng = np.random.default_rng(0)
    vocabulary = [f"{number}" for number in range(400)]
    rows = [(i, " ".join(rng.choice(vocabulary[i % 8 :: 8], 300))) for i in range(160)]
    packings = [
        collect_sorted(
            pack_documents(corpus.table(spark, rows, partitions=n), tokenizer_file, 1)
        )
        for n in (1, 4)
    ]
    assert packings[0] == packings[1]
    topics = [piece.doc_id % 8 for piece in packings[0] if piece.start == 0]
    assert np.mean([a == b for a, b in pairwise(topics)]) > 0.7


def test_empty_table(spark, tokenizer_file):
    assert pack_documents(corpus.table(spark, []), tokenizer_file, 1).collect() == []


def test_sequence_with_power_of_two_length_is_not_padded(spark):
    rows = [
        (None, length, length, 0, np.ones(length, "<u4").tobytes())
        for length in (1, 3, 4, 6, 8)
    ]
    schema = (
        "doc_id bigint, length bigint, sequence_id bigint, offset bigint, ids binary"
    )
    pieces = corpus.with_conflicting_columns(corpus.table(spark, rows, schema))
    actual = {
        row.n_tokens: (len(row.ids) // 4, row.doc_ids)
        for row in assemble_sequences(pieces, 0, 8).collect()
    }
    assert actual == {
        1: (1, [None]),
        3: (8, [None]),
        4: (4, [None]),
        6: (8, [None]),
        8: (8, [None]),
    }
    assert assemble_sequences(pieces.limit(0), 0).isEmpty()
