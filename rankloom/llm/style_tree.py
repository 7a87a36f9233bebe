"""Main-text extraction with site style trees (Yi, Liu and Li, "Eliminating noisy information in web pages", 2003).

The pages of a host are merged node by node. Nodes with the same layout and text on every page are template; nodes
that vary are content. The trees of all hosts are stored in one table with a row per node and built by aggregation,
so even a skewed host with a third of all pages is never collected into a single partition.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from rankloom.llm.columns import text_or_empty, unnest_columns, nest_columns
from rankloom.llm.dom import Page, stable_hash
from rankloom.llm.pruning import SiteNode, extract_page_text
from rankloom.llm.tables import MaterializedTable, join_table, discard, store
from rankloom.llm.words import text_chunks

# Each node of a page has one row for its style and one row for each of its distinct texts.
_OBSERVATION_DTYPES = {
    "page": "int64",
    "node": "int64",
    "is_style": "bool",
    "value": "int64",
    "n": "int32",
    "n_chars": "int32",
}
_OBSERVATION_SCHEMA = (
    "page bigint, node bigint, is_style boolean, value bigint, n int, n_chars int"
)


def extract_main_text(
    pages: DataFrame,
    min_importance: float = 0.3,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Replace each page's HTML with its main ``text``, and add ``n_chars``, the text length in code points.

    A subtree is pruned if its root and all descendants have importance below ``min_importance``. Entropy can't detect
    boilerplate that varies, such as ads and comments, or any boilerplate on a single-page host. Subtrees that the
    markup identifies as boilerplate are therefore pruned too, as is everything outside the subtree containing the
    headline and body. Character references are decoded, whitespace is collapsed, and blocks are joined with a space
    in document order.

    Null or empty HTML yields empty text. Pages are never truncated by length or depth, and malformed markup is parsed
    on a best-effort basis. A page without a host is treated as its own site. Duplicate pages of a host count once in
    its tree, but all are returned. Ties between body candidates go to the first. Output columns overwrite existing
    columns of the same name, and empty input yields empty output.
    """
    markup = text_or_empty(html_col)
    host = F.lower(F.regexp_extract(text_or_empty(url_col), "://([^/?#]*)", 1))
    host = F.when(host != "", host).otherwise(F.concat(F.lit("/"), F.md5(markup)))
    rows = nest_columns(pages, host=host, markup=markup, page=F.xxhash64(host, markup))

    observations = _extract_observations(rows)
    tree = _build_style_tree(observations.rows)
    nodes_by_page = join_table(
        observations.rows.filter("is_style").select("page", "node"), tree, "node"
    ).groupBy("page")
    page_nodes = store(
        nodes_by_page.agg(
            F.collect_list(F.struct("node", *SiteNode._fields)).alias("site")
        ),
        "page-nodes",
    )
    discard(observations, tree)

    @F.arrow_udf("string")
    def extract_text_udf(
        hosts: pa.Array, markups: pa.Array, site_node_lists: pa.Array
    ) -> pa.Array:
        def extract_text(
            page_host: str, page_markup: str, site_nodes: list[dict] | None
        ) -> str:
            nodes = {node.pop("node"): SiteNode(**node) for node in site_nodes or ()}
            return extract_page_text(
                Page(page_host, page_markup), nodes, min_importance
            )

        chunks = (
            [column[chunk].to_pylist() for column in (hosts, markups, site_node_lists)]
            for chunk in text_chunks(markups)
        )
        return pa.concat_arrays(
            [pa.array(map(extract_text, *columns), pa.string()) for columns in chunks]
        )

    texts = join_table(rows, page_nodes, "page", "left").select(
        "row", extract_text_udf("host", "markup", "site").alias("text")
    )
    result = unnest_columns(
        texts, {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    )
    return result if html_col in ("text", "n_chars") else result.drop(html_col)


def _extract_observations(rows: DataFrame) -> MaterializedTable:
    def parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in (
            batch[chunk].to_pydict()
            for batch in batches
            for chunk in text_chunks(batch["markup"])
        ):
            records = [
                (key, *obs)
                for key, *page in zip(*columns.values(), strict=True)
                for obs in _iter_page_observations(Page(*page))
            ]
            yield pa.record_batch(
                list(
                    map(
                        pa.array,
                        zip(*records, strict=True),
                        _OBSERVATION_DTYPES.values(),
                    )
                ),
                list(_OBSERVATION_DTYPES),
            )

    return store(
        rows.select("page", "host", "markup")
        .mapInArrow(parse_pages, _OBSERVATION_SCHEMA)
        .distinct(),
        "sightings",
    )


def _iter_page_observations(page: Page) -> Iterator[tuple]:
    """Yield the page's style and text observations. A node's style is the sequence of its children's labels."""
    styles = defaultdict(list)
    for node in page.nodes:
        styles[node.path] += (child.label for child in node.children)
    for path, labels in styles.items():
        yield path, True, stable_hash("/".join(labels)), 1, 0
    text_counts = Counter((node.path, text.encode()) for node, text in page.blocks)
    for (path, text), n in text_counts.items():
        yield path, False, xxh3_64_intdigest(text) >> 1, n, len(text)


def _build_style_tree(observations: DataFrame) -> MaterializedTable:
    """Return ``(node, *SiteNode)`` for the nodes that appear on more than one page.

    Presentation importance is the entropy of the node's styles. Content importance is one minus the character-weighted
    mean of each text's entropy across pages. Both entropies use the node's page count as the logarithm base.
    """
    value_stats = observations.groupBy("node", "is_style", "value").agg(
        F.sum("n").alias("n"),
        _entropy(F.col("n")).alias("spread"),
        F.expr("sum(bigint(n) * n_chars) AS n_chars"),
    )
    style_count = F.when(F.col("is_style"), F.col("n"))
    node_stats = value_stats.groupBy("node").agg(
        F.sum(style_count).alias("n_pages"),
        F.count(style_count).alias("n_styles"),
        _entropy(style_count).alias("variety"),
        F.expr("zeroifnull(try_divide(sum(spread * n_chars), sum(n_chars))) AS spread"),
    )
    # Round away floating-point differences from summation order, so that partitioning can't change a comparison.
    importances = (
        "round(variety / ln(n_pages), 9) AS presentation",
        "round(1 - spread / ln(n_pages), 9) AS content",
    )
    return store(
        node_stats.filter("n_pages > 1").selectExpr(
            "node", "n_pages", "n_styles", *importances
        ),
        "style-tree",
    )


def _entropy(count: Column) -> Column:
    """Return an aggregate for the Shannon entropy, ``-sum(p ln p)``, of the distribution given by ``count``."""
    return F.ln(F.sum(count)) - F.sum(count * F.ln(count)) / F.sum(count)
