"""Allow and block rules for URLs, matched by hashed host-suffix and path-prefix expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankloom.llm.columns import text_or_empty, unnest_columns, nest_columns
from rankloom.llm.tables import MaterializedTable, join_table, discard, store

VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def apply_url_rules(
    rows: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    prefix_bytes: int = 4,
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` (null if none matches) and the ``verdict`` to every row.

    ``rules`` has columns ``(verdict, host, path)`` and may be of any size. A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. The longest rule wins; ties go to the longer host,
    and then to ``block``. If no rule matches, the verdict is ``default``.

    Each URL is expanded into the cross product of its host suffixes and directory prefixes. These are joined to the
    rules on the first ``prefix_bytes`` of their SHA-256, and each match is verified against the full digest.

    The host extends from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lowercased; the path extends from there
    to ``?`` or ``#``. Both are empty for a null URL or one without ``://``. However long a URL is, it is expanded only
    to the depth of the deepest rule. Rules with no host or an unknown verdict are ignored, and a null rule path is
    treated as empty, which matches every path. Duplicate rows are preserved, and duplicate rules count once. Output
    columns overwrite existing columns of the same name. Either input may be empty.
    """
    if default not in VERDICTS or not 1 <= prefix_bytes <= 7:
        raise ValueError(
            f"default must be one of {VERDICTS}, and prefix_bytes between 1 and 7"
        )
    host, path = (
        F.regexp_extract(text_or_empty(url_col), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    urls = nest_columns(rows, host=_ascii_lower(host), path=path)

    hashed_rules = _hash_rules(rules, prefix_bytes)
    max_size_exprs = [
        F.zeroifnull(F.max(size))
        for size in ("n_labels", "n_slashes", F.length("tail"))
    ]
    max_labels, max_slashes, max_tail_len = hashed_rules.rows.select(
        max_size_exprs
    ).first()
    # Truncate URLs to what a rule can match and deduplicate them, so a hot host contributes only a few rows.
    urls = urls.withColumn("site", F.substring_index("host", ".", -max_labels))
    urls = urls.withColumn(
        "head",
        F.left(
            "path", F.length(_path_prefix(F.col("path"), max_slashes)) + max_tail_len
        ),
    )
    host_suffixes = F.array(
        *(F.substring_index("site", ".", -n) for n in range(1, max(max_labels, 1) + 1))
    )
    path_prefixes = F.array(
        *(_path_prefix(F.col("head"), n) for n in range(max_slashes + 1))
    )
    expressions = (
        urls.select("site", "head")
        .distinct()
        .withColumn("suffix", F.explode(F.array_distinct(host_suffixes)))
        .withColumn("folder", F.explode(F.array_distinct(path_prefixes)))
        .withColumn("url_digest", F.sha2(F.concat("suffix", "folder"), 256))
        .withColumn("prefix", _hash_prefix(F.col("url_digest"), prefix_bytes))
    )
    matches = join_table(expressions, hashed_rules, "prefix").filter(
        "url_digest = digest AND startswith(head, folder || tail)"
    )
    best_matches = store(
        matches.groupBy("site", "head").agg(F.max("precedence").alias("winner")),
        "url-verdicts",
    )
    discard(hashed_rules)
    outputs = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.col("winner.rule"),
        "verdict": F.coalesce("winner.verdict", F.lit(default)),
    }
    return unnest_columns(
        join_table(urls, best_matches, ["site", "head"], "left"), outputs
    )


def _hash_rules(rules: DataFrame, prefix_bytes: int) -> MaterializedTable:
    """Hash each valid rule's host and path through the last slash. The remaining ``tail`` is compared as text."""
    cleaned = rules.select(
        "verdict",
        _ascii_lower(text_or_empty("host")).alias("host"),
        text_or_empty("path").alias("path"),
    )
    cleaned = cleaned.filter(F.col("verdict").isin(*VERDICTS) & (F.col("host") != ""))
    rule = F.concat("host", "path")
    tail = F.substring_index("path", "/", -1)
    digest = F.sha2(F.left(rule, F.length(rule) - F.length(tail)), 256)
    precedence = F.struct(
        F.length(rule).alias("size"),
        F.length("host").alias("depth"),
        "verdict",
        rule.alias("rule"),
    )
    hashed = cleaned.select(
        _hash_prefix(digest, prefix_bytes).alias("prefix"),
        digest.alias("digest"),
        tail.alias("tail"),
        precedence.alias("precedence"),
        (F.regexp_count("host", F.lit(r"\.")) + 1).alias("n_labels"),
        F.regexp_count("path", F.lit("/")).alias("n_slashes"),
    )
    return store(hashed, "url-rules")


def _path_prefix(path: Column, n_slashes: int) -> Column:
    """Return the path up to and including its ``n_slashes``-th slash, or its last slash if it has fewer."""
    return F.regexp_extract(path, f"^(?:[^/]*+/){{0,{n_slashes}}}", 0)


def _hash_prefix(digest: Column, n_bytes: int) -> Column:
    return F.conv(F.substring(digest, 1, 2 * n_bytes), 16, 10).cast("long")


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
