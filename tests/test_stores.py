"""Tests for table upserts, overwrites, publishing and archiving, including failure recovery."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from lapsewise.plans import maintenance, scoring
from lapsewise.schemas import PREDICTIONS_SCHEMA
from lapsewise.sources import keyed_table, score_store
from lapsewise.sources.files import FileSystem
from lapsewise.sources.keyed_table import KeyedTable
from lapsewise.sources.tables import write_parquet
from tests.support import NAN, make_df, parquet, make_prediction, collect_sorted_rows

FIRST = dt.date(2024, 1, 1)
SECOND = dt.date(2024, 1, 2)


def make_failing_df(spark):
    return spark.range(1).selectExpr(
        "int(id) AS k", "string(raise_error('stopped')) AS v"
    )


def test_upserts_replace_delete_and_compact(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_PENDING_CHANGES", 3)
    table = KeyedTable(spark, str(tmp_path), ["k"])
    schema = "k int, v string"
    table.replace(
        make_df(spark, [(1, "a"), (1, "copy"), (2, "b"), (None, "c")], schema)
    )
    table.upsert(make_df(spark, [(1, "new"), (3, "added")], schema))
    snapshot_df = table.read()
    with pytest.raises(PySparkException, match="stopped"):
        table.upsert(make_failing_df(spark))
    table.upsert(
        make_df(spark, [(2, "gone"), (3, None)], schema), delete_where="v = 'gone'"
    )
    assert collect_sorted_rows(KeyedTable(spark, str(tmp_path), ["k"]).read()) == [
        (1, "new"),
        (3, None),
        (None, "c"),
    ]
    table.upsert(make_df(spark, [("back", 2)], "v string, k int"))
    assert collect_sorted_rows(table.read()) == [
        (1, "new"),
        (2, "back"),
        (3, None),
        (None, "c"),
    ]
    assert all("-full/" in file for file in table.read().inputFiles())
    assert collect_sorted_rows(snapshot_df) == [
        (1, "new"),
        (2, "b"),
        (3, "added"),
        (None, "c"),
    ]


def test_overwrite_backs_up_old_files_and_leaves_table_intact_on_failure(
    spark, tmp_path
):
    path = str(tmp_path / "table")
    original_df = write_parquet(spark.range(2), path)
    (tmp_path / "table" / "_notes.txt").write_text("not ours")
    with pytest.raises(PySparkException, match="stopped"):
        write_parquet(make_failing_df(spark), path)
    assert collect_sorted_rows(
        write_parquet(original_df.selectExpr("id + 10 AS id"), path)
    ) == [(10,), (11,)]
    assert [
        file.read_text() for file in tmp_path.glob("_replaced/*/table/_notes.txt")
    ] == ["not ours"]


def test_republishing_a_date_leaves_other_partitions_unchanged(spark, tmp_path):
    partners = ["P", "p", "P ", "007", "a/b=%ü", "__HIVE_DEFAULT_PARTITION__"]
    rows = [
        make_prediction(1, "2024-01-01 23:59", 0.5, partner_id=partner)
        for partner in [*partners, "", None]
    ]
    rows += [
        make_prediction(1, "2024-01-02 08:00", 0.9),
        make_prediction(2, "2024-01-02 08:00", 0.1, partner_id="gone"),
    ]
    invalid_row = make_prediction(3, "2024-01-02 00:00", NAN)
    output_dir = tmp_path / "output"
    scoring.publish_scores(
        spark,
        parquet(tmp_path / "a.parquet", [*rows, invalid_row], PREDICTIONS_SCHEMA),
        str(output_dir),
    )
    original_files = sorted(
        output_dir.glob(f"scores/date={FIRST}/partner=*/*.snappy.parquet")
    )
    assert (
        len(original_files) == len(partners)
        and spark.read.parquet(str(output_dir / "quarantine")).count() == 3
    )

    newer_rows = [
        make_prediction(1, "2024-01-02 09:00", score) for score in (0.2, 0.3, 0.3)
    ]
    scoring.publish_scores(
        spark,
        parquet(tmp_path / "b.parquet", rows[:-1] + newer_rows, PREDICTIONS_SCHEMA),
        str(output_dir),
        SECOND,
    )
    published_rows = collect_sorted_rows(
        scoring.read_published_scores(spark, str(output_dir)),
        "score_date",
        "partner_id",
        "churn_prob",
    )
    assert published_rows == sorted(
        [*((FIRST, partner, 0.5) for partner in partners), (SECOND, "P", 0.3)], key=repr
    )
    assert original_files == sorted(
        output_dir.glob(f"scores/date={FIRST}/partner=*/*.snappy.parquet")
    )
    assert (
        collect_sorted_rows(
            spark.read.parquet(str(output_dir / "quarantine")), "reason"
        )
        == [("no partner",)] * 2
    )

    # Corrupt the other partners' partitions so that the read fails unless they are pruned.
    for file in original_files:
        if file.parent.name != "partner=007":
            file.write_bytes(b"corrupted")
    assert collect_sorted_rows(
        scoring.read_published_scores(spark, str(output_dir), FIRST, "007"),
        "partner_id",
    ) == [("007",)]


def test_large_partition_is_split_into_multiple_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(score_store, "ROWS_PER_FILE", 50)
    scores_df = spark.range(500).selectExpr(
        "id AS account_id", f"DATE '{FIRST}' AS day", "string(id < 20) AS partner_id"
    )
    score_store.publish_date_partitions(scores_df, str(tmp_path), "day")
    small_partition_files, large_partition_files = (
        len(list(tmp_path.glob(f"*/partner={name}/*.parquet")))
        for name in ("true", "false")
    )
    assert (
        small_partition_files == 1 < large_partition_files
        and spark.read.parquet(str(tmp_path)).count() == 500
    )


def test_riskiest_export_returns_exactly_top_decile_despite_ties(spark, tmp_path):
    rows = [
        make_prediction(
            i, "2024-01-01 00:00", 0.9 if i == 29 else 0.5, partner_id=" P,"
        )
        for i in range(30)
    ]
    scoring.publish_scores(
        spark, parquet(tmp_path / "a.parquet", rows, PREDICTIONS_SCHEMA), str(tmp_path)
    )
    scoring.export_riskiest_accounts(
        spark, f"{tmp_path}/scores/date={FIRST}", f"{tmp_path}/riskiest"
    )
    exported_df = spark.read.csv(f"{tmp_path}/riskiest", header=True)
    assert collect_sorted_rows(
        exported_df, "risk_rank", "account_id", "partner_id"
    ) == [
        ("1", "29", " P,"),
        ("2", "0", " P,"),
        ("3", "1", " P,"),
    ]


def test_archiving_resumes_without_losing_or_duplicating_rows(
    spark, tmp_path, monkeypatch
):
    timestamps = [
        "2022-11-01 00:00",
        "2022-12-31 23:59",
        "2022-12-31 23:59",
        "2023-01-01 00:00",
    ]
    source_path = parquet(
        tmp_path / "a.parquet",
        [make_prediction(1, timestamp, NAN) for timestamp in timestamps],
        PREDICTIONS_SCHEMA,
    )
    live_path = str(tmp_path / "live")
    archive_path = str(tmp_path / "archive")
    original_move = FileSystem.move
    maintenance.store_scores_by_day(spark, source_path, live_path)

    def run_archive():
        return maintenance.archive_old_scores(
            spark, live_path, archive_path, dt.date(2024, 7, 1)
        )

    def move_then_interrupt(self, *paths):
        original_move(self, *paths)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(FileSystem, "move", move_then_interrupt)
        run_archive()
    assert collect_sorted_rows(run_archive(), "tier", "n_rows") == [
        ("archive", 1),
        ("archive", 2),
        ("live", 1),
    ]
    combined_df = spark.read.parquet(live_path).union(spark.read.parquet(archive_path))
    assert repr(collect_sorted_rows(combined_df, *PREDICTIONS_SCHEMA.names)) == repr(
        collect_sorted_rows(spark.read.parquet(source_path))
    )

    late_rows = [make_prediction(2, "2022-12-31 12:00", 0.5)]
    parquet(
        tmp_path / "live" / "score_date=2022-12-31" / "late.parquet",
        late_rows,
        PREDICTIONS_SCHEMA,
    )
    run_archive()
    monkeypatch.setattr(
        FileSystem, "move", lambda *_: pytest.fail("a second run moved something")
    )
    assert collect_sorted_rows(run_archive(), "tier", "n_rows") == [
        ("archive", 1),
        ("archive", 3),
        ("live", 1),
    ]
