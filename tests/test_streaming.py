"""However the rows arrive and wherever a stream is stopped, its table must end up the same."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from marquee.jobs.ingest import quarantine_table
from marquee.sources import storage, versioned
from marquee.streaming import statistics, tables
from marquee.streaming.runner import Pace
from tests import samples
from tests.comparing import assert_same_table, rows, run_sql

STREAMING_QUERIES = [
    (statistics.stream_movie_stats, statistics.STREAM_MOVIE_STATS_SQL, "ratings"),
    (
        statistics.stream_daily_genre_ratings,
        statistics.STREAM_DAILY_GENRE_RATINGS_SQL,
        "ratings",
    ),
    (statistics.stream_model_error, statistics.STREAM_MODEL_ERROR_SQL, "ratings"),
    (
        statistics.stream_current_user_stats,
        statistics.STREAM_CURRENT_USER_STATS_SQL,
        "ratings",
    ),
    (tables.stream_unseen_lists, tables.STREAM_UNSEEN_LISTS_SQL, "ratings"),
    (tables.stream_rating_ingest, tables.STREAM_RATING_INGEST_SQL, "rating_lines"),
]
ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


@pytest.mark.parametrize(
    "job, sql, source",
    STREAMING_QUERIES,
    ids=[job.__name__ for job, _, _ in STREAMING_QUERIES],
)
def test_stops_and_arrival_order_do_not_change_the_table(
    spark, tmp_path, monkeypatch, job, sql, source
):
    monkeypatch.setattr(versioned, "MAX_CHANGE_SETS", 2)
    inputs = samples.make_edge_case_tables()
    arriving = inputs.pop(source)
    random.Random(1).shuffle(arriving)
    data_dir = samples.write_tables(tmp_path / "in", **inputs)
    output_dir = str(tmp_path / "out")
    commit = storage.commit

    def deliver(number: int) -> None:
        path = tmp_path / "in" / f"{source}.parquet" / f"part-{number}.parquet"
        samples.write_file(path, source, arriving[number::5])
        # Each file claims to be a month older than the one before.
        os.utime(path, (0, time.time() - number * 30 * samples.SECONDS_PER_DAY))

    def stop_before_commit(*_):
        raise InterruptedError

    def stop_after_commit(*arguments):
        commit(*arguments)
        raise InterruptedError

    deliver(0)
    assert_same_table(
        job(spark, data_dir, output_dir, ONE_FILE_PER_BATCH), run_sql(sql, data_dir)
    )
    for number, stop in enumerate([stop_after_commit, stop_before_commit], start=1):
        deliver(number)
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(storage, "commit", stop)
            job(spark, data_dir, output_dir, ONE_FILE_PER_BATCH)
    deliver(3)
    deliver(4)
    for _ in range(2):
        assert_same_table(
            job(spark, data_dir, output_dir, ONE_FILE_PER_BATCH), run_sql(sql, data_dir)
        )


def test_days_are_utc_in_any_session(spark, awkward_dir):
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        days = statistics.stream_daily_genre_ratings(spark, awkward_dir)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_table(
        days, run_sql(statistics.STREAM_DAILY_GENRE_RATINGS_SQL, awkward_dir)
    )


def test_a_running_ingest_picks_up_new_rating_files(spark, tmp_path):
    inbox = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    table = tables.ingested_ratings_table(spark, output_dir)

    def deliver_and_wait(version: int, text: str) -> None:
        (tmp_path / "upload").mkdir()
        (tmp_path / "upload" / "u.data").write_text(text)
        (tmp_path / "upload").rename(inbox / str(version))
        deadline = time.monotonic() + 300
        while not table.has_version(version) and time.monotonic() < deadline:
            time.sleep(0.2)

    inbox.mkdir()
    with ThreadPoolExecutor() as pool:
        running = pool.submit(
            tables.stream_rating_ingest,
            spark,
            str(inbox),
            output_dir,
            Pace(poll_seconds=1),
        )
        try:
            # The second line is broken on purpose.
            deliver_and_wait(1, "1\t2\t3\t4\n1,2,3,4\n")
            deliver_and_wait(2, "01\t2\t3.0\t4\n1\t2\t5\t6\n")
        finally:
            for query in spark.streams.active:
                query.stop()
    assert rows(running.result()) == [(1, 2, 3.0, 4), (1, 2, 5.0, 6)]
    quarantined = quarantine_table(spark, output_dir, "ingested_ratings").read()
    assert rows(quarantined, "line_text", "reason") == [("1,2,3,4", "bad_shape")]
