"""Tests for rating file I/O, quarantine handling, model persistence and versioned tables."""

from math import inf, nan

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rankloom.model import FactorModel
from rankloom.operators.ratings import normalize_ratings
from rankloom.plans import factors, preparation, training
from rankloom.sources import text
from rankloom.sources.folders import Folder, create_scratch_folder
from rankloom.sources.quarantine import filter_accepted, write_accepted
from rankloom.sources.tables import create_small_dataframe
from rankloom.sources.versions import IncrementalTable, VersionStore
from tests.compare import assert_same_rows
from tests.samples import make_factor_model, make_ratings_df

# Synthetic input lines, most of them deliberately malformed, mapped to the expected row or reject reason.
LINES = {
    "1,1,5": (0, 0, 5.0),
    "2,4,3.5,any, more ": (1, 3, 3.5),
    "0,-3,.5": (-1, -4, 0.5),
    "+7,007, 35E-1 ": (6, 6, 3.5),
    f"{'9' * 18},1,4.": (10**18 - 2, 0, 4.0),
    "1,1,-1e-999,": (0, 0, 0.0),
    **dict.fromkeys(["", "   ", "1,2", "1\t2\t3", "1;2;3"], "short"),
    **dict.fromkeys(
        [
            "user,item,rating",
            ",,",
            "1,,3",
            " 1,2,3",
            '"1",2,3',
            "1.0,2,3",
            f"{'9' * 19},1,x",
        ],
        "bad_id",
    ),
    **dict.fromkeys(
        [
            f"1,2,{x}"
            for x in ("", ".", "NaN", "Infinity", "1e999", "４", "4d", "\t4", "4 ")
        ],
        "bad_rating",
    ),
}


@pytest.mark.parametrize("file_format", text.SEPARATORS)
def test_parse_lines_returns_values_or_first_reject_reason(spark, file_format):
    rows = [(line, line.replace(",", text.SEPARATORS[file_format])) for line in LINES]
    parsed = text.parse_lines(
        create_small_dataframe(spark, rows, "key string, line string"), file_format
    ).collect()
    assert {
        row.key: row.reject_reason or (row.user_id, row.item_id, row.rating)
        for row in parsed
    } == LINES


def test_malformed_line_fails_job_unless_quarantined(spark, tmp_path):
    file = tmp_path / "week 1+2.csv"
    file.write_bytes(b"1,1,5\r\n1,1,5\r\n2,oops\r\n")
    with pytest.raises(PySparkException, match=r"week 1\+2.csv.*2,oops"):
        text.read_ratings(spark, str(file)).count()
    assert (
        text.load_ratings(
            spark, str(file), str(tmp_path / "out"), quarantine=True
        ).collect()
        == [(0, 0, 5.0)] * 2
    )
    assert spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect() == [
        (file.name, "2,oops", "short")
    ]


@pytest.mark.parametrize(
    "content", [["1,1,5", "oops", "2,1,3"], ["1,1,5"], ["oops"], []]
)
def test_load_with_quarantine_parses_each_line_once(
    spark, tmp_path, monkeypatch, content
):
    (tmp_path / "lines.csv").write_text("".join(f"{line}\n" for line in content))
    n_read = spark.sparkContext.accumulator(0)
    original_read_lines = text.read_lines

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    def spy_read_lines(*args):
        return (
            original_read_lines(*args)
            .drop("position")
            .mapInArrow(count_rows, "file_name string, line string")
        )

    monkeypatch.setattr(text, "read_lines", spy_read_lines)
    text.load_ratings(
        spark, str(tmp_path / "lines.csv"), str(tmp_path / "out"), quarantine=True
    )
    assert n_read.value == len(content)
    row_counts = {
        table.name: spark.read.parquet(str(table)).count()
        for table in (tmp_path / "out").iterdir()
    }
    assert row_counts == {
        "ratings": len(content) - content.count("oops"),
        "quarantine": content.count("oops"),
    }


def test_write_accepted_fails_if_output_folder_exists(spark, tmp_path):
    df = spark.range(2).selectExpr("id", "if(id = 0, 'zero', NULL) AS reject_reason")
    with pytest.raises(FileExistsError):
        write_accepted(
            df,
            ["id"],
            ["id"],
            Folder(spark, tmp_path),
            Folder(spark, tmp_path / "quarantine"),
        )


@pytest.mark.parametrize("file_format", text.SEPARATORS)
def test_exported_ratings_round_trip_exactly(spark, tmp_path, file_format):
    rows = [
        (n, n - 1, 2**40, rating)
        for n, rating in enumerate([0.1 + 0.2, -1.0, 5e-324, 1.7e308, 1 / 3])
    ]
    text.export_ratings(
        make_ratings_df(spark, rows), str(tmp_path / "files"), file_format
    )
    assert sorted(
        text.read_ratings(spark, str(tmp_path / "files"), file_format).collect()
    ) == [row[1:] for row in rows]


def test_only_valid_files_are_loaded(spark, skewed_dir, tmp_path):
    report_df = preparation.rating_files_validate(spark, skewed_dir, str(tmp_path))
    loaded_counts_df = (
        spark.read.parquet(str(tmp_path / "ratings"))
        .groupBy("file_format", "file_name")
        .count()
    )
    accepted = (
        report_df.filter("accepted")
        .select("file_format", "file_name", "n_lines")
        .collect()
    )
    assert len(accepted) == 2 and sorted(loaded_counts_df.collect()) == sorted(accepted)


def test_normalize_ratings_supports_custom_columns_and_id_base(spark):
    source_df = create_small_dataframe(
        spark,
        [("1", 2, 3.0), ("x", 2, 3.0), ("1", 2, inf)],
        "who string, what int, stars float",
    )
    normalized_df = normalize_ratings(source_df, "who", "what", "stars", id_base=1)
    assert [row[3:] for row in normalized_df.collect()] == [
        (0, 1, 3.0, None),
        (None, 1, 3.0, "null_user"),
        (0, 1, None, "not_finite"),
    ]
    with pytest.raises(PySparkException, match="null_user"):
        filter_accepted(normalized_df, ["who"]).collect()


def test_model_load_validates_rank_and_vectors(spark, tmp_path):
    make_factor_model(spark, {("user", 1): [1, 2], ("item", 1): [3, 4]}).save(
        str(tmp_path / "good")
    )
    make_factor_model(
        spark, {("user", 1): [1, 2], ("item", 1): [3], ("item", 2): [nan, 1]}
    ).save(str(tmp_path / "bad"))
    assert spark.read.parquet(str(tmp_path / "good" / "side=item")).collect() == [
        (1, [3, 4])
    ]
    with pytest.raises(ValueError, match="rank 2, expected 3"):
        FactorModel.load(spark, str(tmp_path / "good"), rank=3)
    with pytest.raises(ValueError, match="2 vectors"):
        FactorModel.load(spark, str(tmp_path / "bad"))


def test_failed_publish_does_not_expose_partial_version(spark, tmp_path):
    versions = VersionStore(Folder(spark, tmp_path))
    versions.publish({"first": spark.range(1)}, note="kept")
    with pytest.raises(PySparkException):
        versions.publish(
            {
                "first": spark.range(2),
                "second": spark.range(1).selectExpr("1 / id AS id"),
            }
        )
    (version,) = VersionStore(Folder(spark, tmp_path))
    assert (version.number, version.notes, version.table("first").count()) == (
        0,
        {"note": "kept"},
        1,
    )


def test_incremental_table_compaction_preserves_content(spark, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    versions = VersionStore(Folder(spark, tmp_path))
    table = IncrementalTable(
        versions, "sums", "id bigint, n bigint", sum_by_id, fold_every=2
    )
    assert table.read().collect() == []
    for size in range(1, 5):
        versions.publish(
            table.changed_by(spark.range(size).selectExpr("id", "1L AS n"))
        )
    assert sorted(table.read().collect()) == [(0, 4), (1, 3), (2, 2), (3, 1)]
    assert ["sums" in version.schemas for version in versions] == [
        False,
        True,
        False,
        False,
    ]


@pytest.mark.parametrize(
    "job",
    [
        preparation.ratings_export_csv,
        preparation.ratings_merge_events,
        factors.user_factors_upsert,
        training.model_refresh,
    ],
)
def test_rerun_into_same_folder_is_idempotent(spark, skewed_dir, tmp_path, job):
    first_result = job(spark, skewed_dir, str(tmp_path)).toArrow()
    assert_same_rows(job(spark, skewed_dir, str(tmp_path)).toArrow(), first_result)


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    with create_scratch_folder(spark, "test") as folder:
        folder.write(spark.range(1))
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir()
        )
        assert folder.path.startswith(checkpoint_dir) and folder.exists()
    assert not folder.exists()


def test_append_only_table_compaction_bounds_part_count(spark, tmp_path):
    versions = VersionStore(Folder(spark, tmp_path))
    table = IncrementalTable(versions, "log", "id bigint", fold_every=3)
    for i in range(50):
        versions.publish(table.changed_by(spark.range(i, i + 1, numPartitions=1)))
        assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) <= 6
    assert sorted(row.id for row in table.read().collect()) == list(range(50))


def test_readers_see_only_latest_export(spark, tmp_path):
    for rating in (1.0, 2.0):
        text.export_ratings(
            make_ratings_df(spark, [(0, 1, 2, rating)]), str(tmp_path / "files")
        )
    assert spark.read.text(str(tmp_path / "files")).collect() == [("2,3,2.0",)]
    assert spark.read.text(str(tmp_path), recursiveFileLookup=True).collect() == [
        ("2,3,2.0",)
    ]
    with pytest.raises(FileExistsError):
        text.export_ratings(make_ratings_df(spark, []), str(tmp_path))
