"""Read and write headerless rating files: one ``user<sep>item<sep>rating`` per line, with 1-based ids.

Lines are split without quote handling, and fields after the third are ignored. Spark's CSV reader can't do
this: it either rejects the extra fields or turns invalid values into nulls without reporting why.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankloom.functions.vectors import is_finite
from rankloom.sources.folders import Folder, OwnedFolder
from rankloom.sources.quarantine import filter_accepted, write_accepted

# The field separator of each file format.
SEPARATORS = {"csv": ",", "dat": "::"}
FILE_ID_BASE = 1
PARSE_ERRORS = ("short", "bad_id", "bad_rating")
# Columns written to the quarantine table for a malformed line.
QUARANTINE_COLUMNS = ("file_name", "line")

_EXPORT_MARKER_FILE = "_export.json"
_ID_PATTERN = "[+-]?[0-9]{1,18}"
_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# Spark reports URI-encoded file names, where "+" is literal. Escape it so url_decode doesn't turn it into a space.
_FILE_NAME_EXPR = "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under ``path`` as ``(file_name, line, position)``.

    ``position`` is a sort key that orders lines by file path, then by their order within the file.
    """
    position = "struct(_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id() AS row)"
    return spark.read.text(path).selectExpr(
        _FILE_NAME_EXPR, "value AS line", f"{position} AS position"
    )


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the files arriving under ``path`` as ``(file_name, line)``."""
    raw_df = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(path)
    return raw_df.selectExpr(_FILE_NAME_EXPR, "value AS line")


def parse_lines(
    lines: DataFrame, file_format: str, id_base: int = FILE_ID_BASE
) -> DataFrame:
    """Parse the ``line`` column, adding ``user_id``, ``item_id``, ``rating`` and ``reject_reason``.

    ``reject_reason`` is the first of ``PARSE_ERRORS`` that applies. The other three columns are valid only
    where it is null.
    """
    if file_format not in SEPARATORS:
        raise ValueError(
            f"file_format must be one of {sorted(SEPARATORS)}, got {file_format!r}"
        )
    separator = SEPARATORS[file_format]
    fields = f"split(line, '{separator}', 4)"
    rating = f"try_cast(get({fields}, 2) AS double)"
    ids_pattern = rf"\A{_ID_PATTERN}{separator}{_ID_PATTERN}{separator}"
    line = F.col("line")
    reject_reason = (
        F.when(
            line.rlike(rf"{ids_pattern} *+{_NUMBER_PATTERN} *+(?:{separator}|\z)")
            & is_finite(rating),
            None,
        )
        .when(F.expr(f"size({fields}) < 3"), "short")
        .when(line.rlike(ids_pattern), "bad_rating")
        .otherwise("bad_id")
    )
    return lines.withColumns(
        {
            "user_id": F.expr(
                f"try_subtract(try_cast(get({fields}, 0) AS bigint), {id_base})"
            ),
            "item_id": F.expr(
                f"try_subtract(try_cast(get({fields}, 1) AS bigint), {id_base})"
            ),
            "rating": F.expr(rating),
            "reject_reason": reject_reason,
        }
    )


def read_ratings(
    spark: SparkSession,
    path: str,
    file_format: str = "csv",
    id_base: int = FILE_ID_BASE,
) -> DataFrame:
    """Read the files under ``path`` as ``(user_id, item_id, rating)``, one row per line, with 0-based ids.

    A malformed line fails the job that evaluates the result.
    """
    parsed_df = parse_lines(read_lines(spark, path), file_format, id_base)
    return filter_accepted(parsed_df, QUARANTINE_COLUMNS).select(
        "user_id", "item_id", "rating"
    )


def load_ratings(
    spark: SparkSession,
    path: str,
    out_dir: str,
    file_format: str = "csv",
    quarantine: bool = False,
    id_base: int = FILE_ID_BASE,
) -> DataFrame:
    """Load rating files into the ``ratings`` table under ``out_dir``. Each file is read and parsed once.

    A malformed line fails the job, or is written to the ``quarantine`` table if ``quarantine`` is set.
    """
    output = Folder(spark, out_dir)
    parsed_df = parse_lines(read_lines(spark, path), file_format, id_base)
    quarantine_dir = output / "quarantine" if quarantine else None
    return write_accepted(
        parsed_df,
        ("user_id", "item_id", "rating"),
        QUARANTINE_COLUMNS,
        output / "ratings",
        quarantine_dir,
    )


def export_ratings(ratings: DataFrame, path: str, file_format: str = "csv") -> None:
    """Write valid ratings to the folder ``path`` as plain text files that round-trip exactly.

    The files are staged and moved into place once complete. A previous export is not deleted but renamed to a
    sibling ``_superseded-...`` folder, which Spark's readers skip. Raises ``FileExistsError`` if the folder
    is non-empty and is not an export.
    """
    folder = Folder(ratings.sparkSession, path)
    if folder.names("*") and not (folder / _EXPORT_MARKER_FILE).exists():
        raise FileExistsError(f"{path} holds something other than an export")
    id_exprs = f"user_id + {FILE_ID_BASE}, item_id + {FILE_ID_BASE}"
    staging_dir = OwnedFolder(folder.parent, "_draft")
    ratings.selectExpr(
        f"concat_ws('{SEPARATORS[file_format]}', {id_exprs}, rating)"
    ).write.text(staging_dir.path)
    staging_dir.write_json(_EXPORT_MARKER_FILE, {"format": file_format})
    if folder.exists():
        folder.rename(OwnedFolder(folder.parent, "_superseded"))
    staging_dir.rename(folder)


def build_file_report(
    parsed_df: DataFrame, file_columns: Sequence[str] = ("file_name",)
) -> DataFrame:
    """Count the parse errors in each file and flag error-free files as ``accepted``. Requires a ``line_id`` column."""
    return parsed_df.groupBy(*file_columns).agg(
        F.count("*").alias("n_lines"),
        *(
            F.expr(f"count_if(reject_reason = '{error}') AS n_{error}")
            for error in PARSE_ERRORS
        ),
        F.expr(
            "min(line_id) FILTER (WHERE reject_reason IS NOT NULL) AS first_bad_line_id"
        ),
        F.expr("count(reject_reason) = 0 AS accepted"),
    )
