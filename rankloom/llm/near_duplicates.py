"""Near-duplicate document detection using SimHash over word shingles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankloom.llm.columns import (
    doc_key,
    eval_once,
    add_row_numbers,
    text_or_empty,
    unnest_columns,
    nest_columns,
)
from rankloom.llm.components import connected_components
from rankloom.llm.simhash import find_close_pairs, compute_fingerprints
from rankloom.llm.tables import join_table, discard, store

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def label_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each input row's id, 64-bit ``fingerprint`` and the ``component_id`` of its near-duplicate group.

    Text is split on ASCII whitespace and A-Z is lowercased. Every shingle is a feature, including repeats; a text
    shorter than ``shingle_words`` forms one shingle. Fingerprints are connected if their Hamming distance is at
    most ``max_distance``, and ``component_id`` is the smallest id in the connected component.

    Texts are never truncated. Null, empty and blank texts have fingerprint zero and are matched like any other.
    Rows with a null id are included, but ``component_id`` is null only if the group has no other id. Duplicate
    rows get identical results. Other columns are ignored, and empty input gives empty output.
    """
    groups = _group_near_duplicates(docs, shingle_words, max_distance, id_col, text_col)
    return groups.select(
        F.col("doc.id").alias(id_col),
        "fingerprint",
        F.col("keeper.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by ``label_near_duplicates``.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by a hash of the text,
    then by a hash of the remaining values.
    """
    rows = nest_columns(docs, doc=doc_key(id_col, text_col))
    groups = _group_near_duplicates(docs, shingle_words, max_distance, id_col, text_col)
    # Store only documents with rows to drop, so the table scales with the duplicates rather than the corpus.
    doc_counts = groups.groupBy("doc", F.expr("doc = keeper AS is_keeper")).count()
    duplicates = store(
        doc_counts.filter("NOT is_keeper OR count > 1").drop("count"), "surplus"
    )
    if duplicates.rows.filter("is_keeper").isEmpty():
        return unnest_columns(join_table(rows, duplicates, "doc", "anti"))
    flagged = join_table(rows, duplicates, "doc", "left")
    min_hash_row = F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias("row")
    deduplicated = (
        flagged.filter("is_keeper").groupBy("doc.id", "doc.digest").agg(min_hash_row)
    )
    return unnest_columns(
        flagged.filter("is_keeper IS NULL")
        .select("row")
        .union(deduplicated.select("row"))
    )


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    """Return ``(doc, fingerprint, keeper)`` for each row, where ``keeper`` is its group's canonical document."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    rows = add_row_numbers(
        nest_columns(docs, doc=doc_key(id_col, text_col), text=text_or_empty(text_col))
    )
    shingles = eval_once(
        _tokenize(F.col("text")), lambda words: _shingles(words, shingle_words)
    )
    hashed = compute_fingerprints(rows, ["id", "digest", "row_no"], shingles)
    hashed = store(
        hashed.selectExpr("struct(id, digest) AS doc", "fingerprint"), "fingerprints"
    )

    # Deduplicate by fingerprint so that any number of exact copies enter the pair search as one row.
    first_doc = F.expr("min(struct(doc.id IS NULL AS unnamed, doc)) AS first")
    nodes = store(hashed.rows.groupBy("fingerprint").agg(first_doc), "classes", hashed)
    edges = find_close_pairs(nodes, max_distance)
    components = connected_components(edges.rows)
    labelled = join_table(
        nodes.rows,
        components,
        "fingerprint",
        "left",
        fingerprint="node",
        component="component",
    )
    labelled = labelled.withColumn("component", F.coalesce("component", "fingerprint"))
    canonical = store(
        labelled.groupBy("component").agg(F.min("first")["doc"].alias("keeper")),
        "firsts",
        nodes,
    )
    keepers = store(
        join_table(labelled, canonical, "component").select("fingerprint", "keeper"),
        "class-keepers",
        nodes,
    )
    discard(nodes, edges, components, canonical)
    return join_table(hashed.rows, keepers, "fingerprint")


def _tokenize(text: Column) -> Column:
    # On pure ASCII, lower() is equivalent to translate() and much faster.
    is_ascii = F.octet_length(text) == F.length(text)
    lowered = F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )
    return F.regexp_extract_all(lowered, F.lit(_WORD_PATTERN), 0)


def _shingles(words: Column, length: int) -> Column:
    def build_shingle(word: Column, index: Column) -> Column:
        return F.concat_ws(
            " ", word, *(F.get(words, index + offset) for offset in range(1, length))
        )

    return F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - length + 1, F.lit(1))),
        build_shingle,
    )
