"""Check that the cost of an incremental job scales with batch size rather than table size."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from marquee.jobs import ingest
from marquee.sources import versioned
from marquee.streaming import statistics, tables
from marquee.streaming.runner import Pace
from tests import samples
from tests.limits import session_settings

PAIRS = [(user_id, movie_id) for user_id in range(1000) for movie_id in range(5)]


@pytest.fixture
def scans(monkeypatch):
    """Record the Parquet files scanned by each subsequent read of a partitioned table."""
    recorded_scans = []
    for table_cls in (versioned.PartitionedTable, versioned.KeyedTable):

        def assemble_spy(table, partitions, original_assemble=table_cls._assemble):
            segments = (segment for partition in partitions for segment in partition)
            recorded_scans.append(
                [
                    file
                    for segment in segments
                    for file in Path(segment.path).glob("*.parquet")
                ]
            )
            return original_assemble(table, partitions)

        monkeypatch.setattr(table_cls, "_assemble", assemble_spy)
    return recorded_scans


@pytest.mark.parametrize(
    "job, rows_after",
    [
        (ingest.merge_rating_deliveries, len(PAIRS)),
        (statistics.stream_current_user_stats, 1000),
        (tables.stream_unseen_lists, len(PAIRS) - 1),
    ],
)
def test_single_row_batch_scans_under_ten_percent_of_table(
    spark, tmp_path, scans, job, rows_after
):
    stored_recs = [(user_id, 100 + movie_id, 4.0) for user_id, movie_id in PAIRS]
    data_dir = samples.write_tables(
        tmp_path, stored_recs=stored_recs, rating_lines=[(1, "a", "7\t1\t5\t99")]
    )
    samples.write_file(
        tmp_path / "ratings.parquet" / "history",
        "ratings",
        [(*pair, 3.0, 1) for pair in PAIRS],
    )
    job(spark, data_dir, str(tmp_path / "out"))
    samples.write_file(
        tmp_path / "ratings.parquet" / "news", "ratings", [(7, 101, 5.0, 99)]
    )
    scans.clear()
    assert job(spark, data_dir, str(tmp_path / "out")).count() == rows_after
    # Exclude the last scan, which reads the table that the job returns.
    assert (
        0
        < sum(pq.read_metadata(file).num_rows for files in scans[:-1] for file in files)
        < len(PAIRS) / 10
    )


def test_files_per_scan_stay_bounded_over_thirty_ingest_batches(spark, tmp_path, scans):
    for batch in range(30):
        lines = [
            (0, "a", f"{batch}\t1\t3\t{batch // 20 * 7 * samples.SECONDS_PER_DAY}"),
            (1, "a", "0\t1\t3\t0"),
        ]
        samples.write_file(
            tmp_path / "rating_lines.parquet" / str(batch), "rating_lines", lines
        )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        ingested = tables.stream_rating_ingest(
            spark, str(tmp_path), pace=Pace(files_per_batch=1)
        )
    assert ingested.count() == 30
    assert max(map(len, scans)) <= 2 * (versioned.MAX_CHANGE_SETS + 1)


def test_user_factors_are_filtered_to_batch_users_before_join(
    spark, tmp_path, monkeypatch
):
    factor_tables = {
        "user_factors": [(n, [1.0]) for n in range(1000)],
        "movie_factors": [(1, [2.0])],
    }
    data_dir = samples.write_tables(
        tmp_path,
        **factor_tables,
        ratings=[(7, 1, 3.0, 1), (7, 1, 3.0, 2), (8, 1, 3.0, 1)],
    )
    calls = []
    original_with_errors = statistics.with_errors

    def with_errors_spy(ratings, model):
        calls.append(
            (
                model.user_factors.count(),
                model.user_factors._jdf.queryExecution().executedPlan().toString(),
            )
        )
        return original_with_errors(ratings, model)

    monkeypatch.setattr(statistics, "with_errors", with_errors_spy)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert statistics.stream_model_error(spark, data_dir).first().rmse == 1
    ((num_vectors, plan),) = calls
    assert num_vectors == 2 and "BroadcastHashJoin" in plan
