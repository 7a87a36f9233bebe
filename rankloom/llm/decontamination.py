"""Detect benchmark contamination in training text with per-passage BM25 retrieval and n-gram overlap verification."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.functions.arrow import flatten
from rankloom.llm.columns import doc_key, text_or_empty, unnest_columns, nest_columns
from rankloom.llm.tables import MaterializedTable, join_table, discard, store
from rankloom.llm.wand import BlockMaxIndex
from rankloom.llm.words import (
    SortedHashIndex,
    TokenizedTexts,
    distinct,
    mix64,
    sizes_to_offsets,
    expand_ranges,
    text_chunks,
)
from rankloom.settings import ResourceLimits

log = logging.getLogger(__name__)

_MIN_STRIDE = 64
_ROLLING_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
# Approximate ratio of an index's deserialized size in a Python worker to the size of its stored rows.
_MEMORY_EXPANSION_FACTOR = 4
_MATCH_FIELDS = {"item_id": pa.int64()} | dict.fromkeys(
    ("score", "question_overlap", "answer_overlap"), pa.float64()
)


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds that decide whether a passage leaks a benchmark item.

    Retrieval: the item's BM25 score for the passage is at least ``min_score`` times its score for itself,
    or the two share ``telling_words`` consecutive words, regardless of score.
    Verification: the passage contains at least ``min_overlap`` of the word n-grams of both the question and the
    answer. If it quotes only part of the item, ``telling_words`` consecutive words are enough.
    An item shorter than ``phrase_words`` words requires an exact phrase match. One shorter than ``min_item_words``,
    such as "Yes", would match by chance: it is skipped with a warning, and ``find_unindexed_items`` lists it.

    A worker holds up to ``index_bytes`` of the index at a time. Only a larger index needs multiple corpus scans.
    """

    min_score: float = 1 / 3
    min_overlap: float = 0.5
    telling_words: int = 13
    ngram: int = 3
    phrase_words: int = 5
    min_item_words: int = 2
    k1: float = 1.2
    b: float = 0.75
    block_items: int = 4
    index_bytes: int = 512 << 20

    def __post_init__(self) -> None:
        if not 0 < self.min_score <= 1:
            raise ValueError("min_score must be above 0 and at most 1")

    def verify(
        self, question: list[int], answer: list[int], passage: list[int]
    ) -> tuple[float, float] | None:
        """Return the question and answer overlaps if the passage is a leak, else None. An empty part has overlap 1."""
        if len(item_tokens := question + answer) < self.phrase_words:
            return (
                (1.0, 1.0)
                if tuple(item_tokens) in _ngrams(passage, len(item_tokens))
                else None
            )
        overlaps = self._overlap(question, passage), self._overlap(answer, passage)
        if min(overlaps) >= self.min_overlap:
            return overlaps
        item_ngrams = (
            _ngrams(item_tokens, self.telling_words) if max(overlaps) else None
        )
        return (
            overlaps
            if item_ngrams and item_ngrams & _ngrams(passage, self.telling_words)
            else None
        )

    def _overlap(self, part: list[int], passage: list[int]) -> float:
        n = min(self.ngram, len(part))
        part_ngrams = _ngrams(part, n)
        return (
            len(part_ngrams & _ngrams(passage, n)) / len(part_ngrams)
            if part_ngrams
            else 1.0
        )


def split_last_sentence(items: DataFrame, text_col: str = "text") -> DataFrame:
    """Split each item's text into an ``answer`` (the last sentence or line) and a ``question`` (the rest)."""
    text = text_or_empty(text_col)
    question = F.regexp_extract(
        text, r"(?s)^.*(?:[.?!:]\s|\n)(?=[^\p{L}\p{N}]{0,16}[\p{L}\p{N}])", 0
    )
    question = F.when(question != "", question).otherwise(text)
    return items.select(
        "item_id",
        question.alias("question"),
        F.substr(text, F.length(question) + 1).alias("answer"),
    )


def flag_leaks(
    docs: DataFrame,
    items: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add a ``leaks`` column listing each leaked item, sorted by item id, with its best passage's score and overlaps.

    ``items`` has columns ``(item_id, question, answer)``. Matching ignores case and punctuation, and scripts without
    spaces are tokenized by character. Texts of any length are split into passages with 50% overlap, long enough that
    every occurrence of an item fits within one passage.

    A null text, question or answer is treated as empty; an empty document has no leaks. Items with a null id still
    match, and items are deduplicated. Score ties between passages are broken by the larger overlaps. Duplicate
    rows and null ids are preserved, an existing ``leaks`` column is replaced, and either input may be empty.
    """
    nested_df = nest_columns(
        docs, doc=doc_key(id_col, text_col), text=text_or_empty(text_col)
    )
    leaks = _find_leaks(nested_df.select("doc", "text"), items, criteria)
    empty_array = F.array().cast(leaks.rows.schema["leaks"].dataType)
    return unnest_columns(
        join_table(nested_df, leaks, "doc", "left"),
        {"leaks": F.coalesce("leaks", empty_array)},
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows in which ``flag_leaks`` finds no leaks, with only the input columns."""
    nested_df = nest_columns(
        docs, doc=doc_key(id_col, text_col), text=text_or_empty(text_col)
    )
    return unnest_columns(
        join_table(
            nested_df,
            _find_leaks(nested_df.select("doc", "text"), items, criteria),
            "doc",
            "anti",
        )
    )


def find_unindexed_items(
    items: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return ``(item_id, n_words)`` for the items that are too short to be indexed."""
    return (
        _tokenize_items(items)
        .filter(F.col("n_words") < max(criteria.min_item_words, 1))
        .select("item_id", "n_words")
    )


def _find_leaks(
    texts: DataFrame, items: DataFrame, criteria: LeakCriteria
) -> MaterializedTable:
    """Return ``(doc, leaks)``. The index is sharded to fit the broadcast limit, and multiple shards share a scan."""
    index = _build_bm25_index(items, criteria)
    shard_bytes = max(
        min(
            ResourceLimits.of(texts.sparkSession).broadcast_bytes, criteria.index_bytes
        ),
        1,
    )
    n_shards = max(
        min(
            math.ceil(_MEMORY_EXPANSION_FACTOR * index.n_bytes / shard_bytes),
            index.n_rows,
        ),
        1,
    )
    shards = [
        index.rows.filter(f"pmod(item, {n_shards}) = {shard_id}")
        for shard_id in range(n_shards)
    ]
    shards_per_scan = criteria.index_bytes // shard_bytes
    scan_results = [
        _search_shards(texts, shards[i : i + shards_per_scan], criteria)
        for i in range(0, n_shards, shards_per_scan)
    ]
    matches_df = reduce(DataFrame.union, (table.rows for table in scan_results))
    best_matches_df = matches_df.groupBy("doc", "item_id").agg(
        F.max(F.struct(*_MATCH_FIELDS)).alias("leak")
    )
    leaks = store(
        best_matches_df.groupBy("doc").agg(
            F.sort_array(F.collect_list("leak")).alias("leaks")
        ),
        "leaks",
    )
    discard(index, *scan_results)
    return leaks


def _tokenize_items(items: DataFrame) -> DataFrame:
    """Replace each question and answer with its token hashes, deduplicate the items and add ``n_words``."""

    @F.arrow_udf("array<bigint>")
    def hash_tokens(texts: pa.Array) -> pa.Array:
        tokens = TokenizedTexts.folded(texts)
        return pa.ListArray.from_arrays(
            pa.array(tokens.bounds, pa.int32()), tokens.hashes.view(np.int64)
        )

    token_columns = (
        hash_tokens(text_or_empty(name)).alias(name) for name in ("question", "answer")
    )
    tokenized_df = items.select(
        F.col("item_id").cast("long"), *token_columns
    ).distinct()
    return tokenized_df.selectExpr("*", "size(question) + size(answer) AS n_words")


def _build_bm25_index(items: DataFrame, criteria: LeakCriteria) -> MaterializedTable:
    """Build one row per item with its tokens, its ``terms`` and their BM25 ``impacts``, normalized to sum to 1."""
    if n_skipped := find_unindexed_items(items, criteria).count():
        log.warning(
            "%d benchmark items have under %d words and are not looked for",
            n_skipped,
            criteria.min_item_words,
        )
    tokenized = _tokenize_items(items).withColumn(
        "item", F.expr("xxhash64(item_id, question, size(question), answer)")
    )
    tokenized = store(
        tokenized.filter(F.col("n_words") >= max(criteria.min_item_words, 1)), "items"
    )
    avg_length = tokenized.rows.agg(F.avg("n_words")).first()[0] or 1.0

    postings_df = tokenized.rows.selectExpr(
        "item", "n_words", "explode(concat(question, answer)) AS term"
    )
    postings_df = postings_df.groupBy("item", "n_words", "term").agg(
        F.count("*").alias("tf")
    )
    idf = F.log(1 + (tokenized.n_rows - F.count("*") + 0.5) / (F.count("*") + 0.5))
    idf_table = store(postings_df.groupBy("term").agg(idf.alias("idf")), "rarities")
    length_norm = criteria.k1 * (
        1 - criteria.b + criteria.b * F.col("n_words") / avg_length
    )
    weight = (
        F.col("idf") * F.col("tf") * (criteria.k1 + 1) / (F.col("tf") + length_norm)
    )
    term_weights = (
        join_table(postings_df, idf_table, "term")
        .withColumn("weight", weight)
        .groupBy("item")
    )
    term_weights = term_weights.agg(
        F.sort_array(F.collect_list(F.struct("term", "weight"))).alias("own")
    )
    term_weights = term_weights.withColumn(
        "total", F.expr("aggregate(own.weight, 0D, (sum, weight) -> sum + weight)")
    )
    index = join_table(term_weights, tokenized, "item").selectExpr(
        *tokenized.rows.columns,
        "total",
        "own.term AS terms",
        "transform(own.weight, weight -> weight / total) AS impacts",
        f"greatest({_MIN_STRIDE}, bigint(pow(2, ceil(log2(n_words) - 1e-9)))) AS stride",
    )
    index = store(index, "bm25")
    discard(tokenized, idf_table)
    return index


def _search_shards(
    texts: DataFrame, shards: Sequence[DataFrame], criteria: LeakCriteria
) -> MaterializedTable:
    """Return ``(doc, item_id, score, question_overlap, answer_overlap)`` for each passage leaking an item in ``shards``.

    The texts are scanned and tokenized once for all shards.
    """
    broadcasts = [
        texts.sparkSession.sparkContext.broadcast(shard.toArrow()) for shard in shards
    ]

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matchers = [
            _PassageMatcher(
                broadcast.value.filter(pc.field("stride") == stride), stride, criteria
            )
            for broadcast in broadcasts
            for stride in pc.unique(broadcast.value["stride"]).to_pylist()
        ]
        for docs in (
            batch[chunk] for batch in batches for chunk in text_chunks(batch["text"])
        ):
            tokens = TokenizedTexts.folded(docs["text"])
            if chunk_matches := [
                match for matcher in matchers for match in matcher.leaks(tokens)
            ]:
                text_idx, *values = zip(*chunk_matches, strict=True)
                columns = map(pa.array, values, _MATCH_FIELDS.values())
                yield pa.record_batch(
                    [docs["doc"].take(pa.array(text_idx)), *columns],
                    ["doc", *_MATCH_FIELDS],
                )

    schema = f"doc {texts.schema['doc'].dataType.simpleString()}, item_id bigint, score double, "
    matches = store(
        texts.mapInArrow(
            search_partition, schema + "question_overlap double, answer_overlap double"
        ),
        "matches",
    )
    for broadcast in broadcasts:
        broadcast.destroy()
    return matches


class _PassageMatcher:
    """Matches items of at most ``stride`` words against sliding windows of ``2 * stride`` words with 50% overlap."""

    def __init__(self, items: pa.Table, stride: int, criteria: LeakCriteria):
        self._items = items
        self._stride = stride
        self._test = criteria
        item_idx, _ = expand_ranges(0, pc.list_value_length(items["terms"]).to_numpy())
        terms = flatten(items["terms"]).view(np.uint64)
        impacts = flatten(items["impacts"])
        self._index = BlockMaxIndex(
            item_idx, terms, impacts, criteria.min_score, criteria.block_items
        )
        ngram_hashes = [
            _ngram_hashes(np.concatenate(self._parts(i)), criteria.telling_words)
            for i in range(len(items))
        ]
        ngram_item_idx, _ = expand_ranges(
            0, np.array([len(item_hashes) for item_hashes in ngram_hashes])
        )
        ngram_hashes = np.concatenate(ngram_hashes)
        unique_hashes, self._n_owners = np.unique(ngram_hashes, return_counts=True)
        self._runs = SortedHashIndex(unique_hashes)
        self._owners = ngram_item_idx[np.argsort(ngram_hashes)]
        self._first_owner = sizes_to_offsets(self._n_owners)

    def leaks(self, tokens: TokenizedTexts) -> Iterator[tuple]:
        n_passages = np.maximum((np.diff(tokens.bounds) - 1) // self._stride, 1)
        positions, term_idx = self._index.terms.find(tokens.hashes)
        text_idx = tokens.text_no[positions]
        window_idx = (positions - tokens.bounds[text_idx]) // self._stride
        passage_idx = sizes_to_offsets(n_passages)[text_idx] + np.clip(
            [window_idx - 1, window_idx], 0, n_passages[text_idx] - 1
        )
        passage_to_text, passage_to_window = expand_ranges(0, n_passages)
        scores = {
            (passage, item): score
            for passage, item, score in self._index.search(
                passage_idx.ravel(), np.tile(term_idx, 2)
            )
        }
        for passage, item in scores.keys() | self._quoted(tokens, n_passages):
            text = passage_to_text[passage]
            passage_tokens = tokens.hashes[
                tokens.bounds[text] : tokens.bounds[text + 1]
            ].view(np.int64)
            passage_tokens = passage_tokens[
                passage_to_window[passage] * self._stride :
            ][: 2 * self._stride]
            question, answer = (part.tolist() for part in self._parts(item))
            if overlaps := self._test.verify(question, answer, passage_tokens.tolist()):
                score = scores.get((passage, item)) or self._score(item, passage_tokens)
                yield text, self._items["item_id"][item].as_py(), round(
                    score, 9
                ), *overlaps

    def _quoted(
        self, tokens: TokenizedTexts, n_passages: np.ndarray
    ) -> set[tuple[int, int]]:
        """Return the ``(passage, item)`` pairs that share an n-gram of ``telling_words`` words."""
        n = self._test.telling_words
        positions, ngram_idx = self._runs.find(_ngram_hashes(tokens.hashes, n))
        in_same_text = tokens.text_no[positions] == tokens.text_no[positions + n - 1]
        hit_idx, posting_idx = expand_ranges(
            self._first_owner[ngram_idx[in_same_text]],
            self._n_owners[ngram_idx[in_same_text]],
        )
        positions = positions[in_same_text][hit_idx]
        text_idx = tokens.text_no[positions]
        start = positions - tokens.bounds[text_idx]
        window_idx = [(start + n - 1) // self._stride - 1, start // self._stride]
        passage_idx = sizes_to_offsets(n_passages)[text_idx] + np.clip(
            window_idx, 0, n_passages[text_idx] - 1
        )
        return {
            divmod(pair, 1 << 32)
            for pair in distinct(
                (passage_idx << 32 | self._owners[posting_idx]).ravel()
            ).tolist()
        }

    def _parts(self, item: int) -> list[np.ndarray]:
        return [
            self._items[name][item].values.to_numpy() for name in ("question", "answer")
        ]

    def _score(self, item: int, passage: np.ndarray) -> float:
        terms, impacts = (
            self._items[name][item].values.to_numpy() for name in ("terms", "impacts")
        )
        return float(impacts[np.isin(terms, passage)].sum())


def _ngram_hashes(token_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a rolling hash of every ``n`` consecutive token hashes."""
    hashes = np.zeros(max(len(token_hashes) - n + 1, 0), np.uint64)
    for offset in range(n):
        hashes *= _ROLLING_HASH_BASE
        hashes += token_hashes[offset : offset + len(hashes)].view(np.uint64)
    return mix64(hashes)


def _ngrams(tokens: Sequence[int], n: int) -> set[tuple[int, ...]]:
    return set(zip(*(tokens[offset:] for offset in range(n)), strict=False))
