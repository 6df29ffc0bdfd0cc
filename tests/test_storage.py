"""Tests for CSV results, versioned tables and the shared folder."""

import csv
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from marquee.plans import workspace
from marquee.schemas import USERS_SCHEMA
from marquee.sources import results, storage, versioned
from marquee.sources.versioned import KeyedTable, VersionedTable
from tests.comparing import rows
from tests.samples import EDGE_CASE_TITLES

SCHEMA = "id bigint, text string"
SPECIAL_CHARS = 'a,"\\\r\n\t #\x00\x1a\x85\ufeff\u2028\uffffé🎬'


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = EDGE_CASE_TITLES + [
        "".join(text)
        for length in (1, 2, 3)
        for text in product(SPECIAL_CHARS, repeat=length)
    ]
    schema = "first string, id bigint, last string"
    input_df = spark.createDataFrame(
        [(text, row_id, text) for row_id, text in enumerate(texts)], schema
    )
    results.write_csv(input_df, str(tmp_path), "texts")
    loaded_df = results.read_csv(spark, str(tmp_path), "texts", schema)
    expected = [
        (row_id, text or None, text or None) for row_id, text in enumerate(texts)
    ]
    assert rows(loaded_df, "id", "first", "last") == expected
    assert loaded_df.count() == len(texts)

    stdlib_rows = []
    for part in (tmp_path / "texts").glob("*.csv"):
        with part.open(newline="", encoding="utf-8") as file:
            stdlib_rows += [
                (int(row["id"]), row["first"] or None, row["last"] or None)
                for row in csv.DictReader(file)
            ]
    assert sorted(stdlib_rows) == expected


def test_results_preserve_postal_codes_and_report_missing_tables(spark, tmp_path):
    users = [(1, 30, "F", "baker", "01002"), (2, None, None, None, "K1A0B")]
    results.write_results(
        {
            "users": spark.createDataFrame(users, USERS_SCHEMA).withColumn(
                "extra", lit(1)
            )
        },
        str(tmp_path),
    )
    loaded = results.read_results(spark, str(tmp_path))
    assert list(loaded) == ["users"] and rows(loaded["users"]) == users
    (tmp_path / "movies" / "_temporary").mkdir(parents=True)
    for missing_table in ("top_movies", "movies"):
        with pytest.raises(
            FileNotFoundError, match=f"table {missing_table} is missing"
        ):
            results.read_results(
                spark, str(tmp_path), required=["users", missing_table]
            )


def test_failed_publish_leaves_previous_results_intact(spark, tmp_path):
    def publish(run_id, age="30"):
        users = spark.range(1).selectExpr(
            f"{run_id} AS user_id", f"{age} AS age", "'F' AS gender", "'' AS occupation"
        )
        counts = spark.range(1).selectExpr("1 AS rating", f"{run_id} AS count")
        tables = {
            "rating_distribution": counts,
            "users": users.withColumn("zip", lit("1")),
        }
        results.write_results(tables, str(tmp_path))

    def read_published(folder):
        tables = results.read_results(spark, str(folder))
        return rows(tables["users"], "user_id") + rows(
            tables["rating_distribution"], "count"
        )

    publish(1)
    with pytest.raises(PySparkException):
        publish(2, age="if(id = 0, raise_error('stop'), 30)")
    assert read_published(tmp_path) == [(1,), (1,)]
    publish(3)
    assert (read_published(tmp_path), read_published(tmp_path / "run-000001")) == (
        [(3,), (3,)],
        [(1,), (1,)],
    )


def test_read_csv_rejects_mismatched_header(spark, tmp_path):
    results.write_csv(spark.range(3).toDF("number"), str(tmp_path), "ids")
    with pytest.raises(Exception, match="header does not conform"):
        results.read_csv(spark, str(tmp_path), "ids", "id bigint").count()


def test_upserts_keep_one_row_per_key_across_compactions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_CHANGE_SETS", 2)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    expected = {}
    assert rows(table.read()) == []
    for step in range(8):
        changes = {
            step: "new",
            step // 2: f"changed in {step}",
            100: None if step % 2 else "back",
        }
        table.upsert(spark.createDataFrame(changes.items(), SCHEMA))
        expected |= changes
        assert rows(table.read()) == sorted(expected.items())
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3


def test_compaction_and_expiry_preserve_unmodified_buckets(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_CHANGE_SETS", 2)
    monkeypatch.setattr(versioned, "KEPT_FULL_VERSIONS", 1)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"], buckets=8)
    table.replace(spark.range(100).selectExpr("id", "'old' AS text"))
    initial_files = set(table.read().inputFiles())
    for step in range(9):
        table.upsert(spark.range(1).selectExpr("id", f"'step {step}' AS text"))
    # An existing table keeps its bucket count even if a later writer requests a different one.
    KeyedTable(spark, str(tmp_path), SCHEMA, ["id"], buckets=3).upsert(
        spark.createDataFrame([(1, "late")], SCHEMA)
    )
    assert rows(table.read()) == [
        (0, "step 8"),
        (1, "late"),
        *((n, "old") for n in range(2, 100)),
    ]
    assert (
        len(
            {
                Path(file).parent
                for file in initial_files - set(table.read().inputFiles())
            }
        )
        == 1
    )
    assert len(list(tmp_path.iterdir())) <= 6


def test_writes_are_atomic_and_reads_are_snapshot_isolated(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    table.replace(spark.createDataFrame([(1, "old")], SCHEMA))
    snapshot_df = table.read()
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(8).selectExpr(
                "id", "if(id = 7, raise_error('stop'), 'half') AS text"
            )
        )
    assert rows(table.read()) == [(1, "old")]
    table.replace(spark.createDataFrame([(2, "new")], SCHEMA))
    assert (rows(snapshot_df), rows(table.read())) == ([(1, "old")], [(2, "new")])
    with pytest.raises(ValueError, match="version 1"):
        table.append(snapshot_df, version=1)


def test_writer_expires_only_its_own_old_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "KEPT_FULL_VERSIONS", 2)
    df = spark.createDataFrame([(1, "text")], SCHEMA)
    VersionedTable(spark, str(tmp_path), SCHEMA).replace(df)
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    for write in (
        table.append,
        table.replace,
        table.append,
        table.replace,
        table.append,
        table.replace,
    ):
        write(df)
    assert sorted(int(folder.name.split("-")[0]) for folder in tmp_path.iterdir()) == [
        0,
        4,
        5,
        6,
    ]


def test_materialize_writes_to_shared_folder(spark):
    df = workspace.materialize(spark.range(3))
    assert all(
        workspace.get_shared_folder(spark).removeprefix("file:") in file
        for file in df.inputFiles()
    )


def test_cluster_requires_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_context_exit_deletes_scratch_tables_and_restores_shuffle_cleanup_config(spark):
    with workspace.freeing_shuffles(spark), workspace.Scratch(spark) as scratch:
        with workspace.freeing_shuffles(spark):
            file, *_ = scratch.store(spark.range(9).distinct()).inputFiles()
        assert spark.conf.get(
            workspace.SHUFFLE_CLEANUP_KEY
        ) == "true" and storage.exists(spark, file)
    assert spark.conf.get(
        workspace.SHUFFLE_CLEANUP_KEY, None
    ) is None and not storage.exists(spark, file)
