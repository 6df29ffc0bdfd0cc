"""Tests for batch job outputs, failure recovery and idempotency."""

import csv
import math
from collections import Counter
from pathlib import Path

import pytest

from marquee import cli
from marquee.inputs import InputTables
from marquee.jobs import dashboard, ingest, recommender, served_lists
from marquee.model.matrix import AlsSettings
from marquee.operators import cooccurrence, lists, rating_stats, serving
from marquee.sources import storage
from marquee.sources.results import RESULT_SCHEMAS, read_results
from tests import brute_force, samples
from tests.comparing import assert_same_table, rows, run_sql
from tests.samples import read_rows, write_tables


def read_csv_rows(table_dir: Path) -> list[dict]:
    """Read a CSV table in part-file order without using Spark."""
    records = []
    for part_file in sorted(table_dir.glob("*.csv")):
        with part_file.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def test_batch_job_builds_all_result_tables_from_raw_files(spark, small_dir, tmp_path):
    for table in ("rating_lines", "movie_lines", "user_lines"):
        samples.write_delivered_files(small_dir, table, tmp_path / "in")
    arguments = [
        "batch_recommender_job",
        "--input",
        str(tmp_path / "in"),
        "--output",
        str(tmp_path / "out"),
    ]
    assert cli.main([*arguments, "--max-iter", "1", "--n", "20"]) == 0
    assert cli.main([*arguments, "--max-iter", "4", "--rank", "6"]) == 0

    lines = {
        name: [row[2] for row in read_rows(small_dir, f"{name}_lines")]
        for name in ("rating", "movie", "user")
    }
    ratings = [
        row[:3]
        for row in map(brute_force.rating_fields, lines["rating"])
        if None not in row[:3]
    ]
    titles = dict(
        brute_force.movie_fields(line.decode("latin-1"))[:2] for line in lines["movie"]
    )
    users = {row[0]: row for row in map(brute_force.user_fields, lines["user"])}
    titles.pop(None, None), users.pop(None, None)

    bundle = read_results(spark, str(tmp_path / "out"), required=RESULT_SCHEMAS)
    (metrics,) = bundle["model_metrics"].collect()
    assert (metrics.num_ratings, metrics.num_movies, metrics.num_users) == (
        len(ratings),
        len(titles),
        len(users),
    )
    assert metrics.train_ratings + metrics.test_ratings == len(ratings)
    assert abs(metrics.test_ratings - len(ratings) / 5) <= 2 * math.sqrt(len(ratings))
    assert (metrics.rank, metrics.max_iter, metrics.reg_param) == (6, 4, 0.1)
    assert 0 < metrics.mae <= metrics.rmse and metrics.training_time_sec > 0
    assert dict(rows(bundle["movies"], "movie_id", "title")) == titles
    assert rows(bundle["users"]) == sorted(users.values())
    assert dict(rows(bundle["rating_distribution"])) == Counter(
        rating for _, _, rating in ratings
    )
    assert max(Counter(rows(bundle["all_recommendations"], "user_id")).values()) == 10
    assert rows(bundle["sample_recommendations"]) == rows(
        lists.filter_recs_by_users(bundle["all_recommendations"])
    )


def test_batch_job_fails_when_ratings_file_is_missing(spark, tmp_path, capsys):
    assert (
        cli.main(
            [
                "batch_recommender_job",
                "--input",
                str(tmp_path),
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 1
    )
    assert "u.data" in capsys.readouterr().err and not (tmp_path / "out").exists()


def test_query_accepts_cli_options(spark, small_dir, tmp_path):
    options = ["--n", "2", "--genres", "Action", "Drama"]
    assert (
        cli.main(
            ["user_top_recs", "--input", small_dir, "--output", str(tmp_path), *options]
        )
        == 0
    )
    output_rows = read_rows(str(tmp_path), "user_top_recs")
    assert {row[3] for row in output_rows} == {"Action", "Drama"} and {
        row[-1] for row in output_rows
    } == {1, 2}


def test_study_job_writes_reports_and_excludes_recs_missing_from_catalog(
    spark, awkward_dir, tmp_path
):
    result = recommender.research_study_job(
        spark, awkward_dir, str(tmp_path), AlsSettings(max_iter=3)
    )
    train, test = brute_force.read_train_test_split(awkward_dir)
    assert Counter(rows(result, "user_id")) == {
        (user_id,): 10 for user_id, _, _ in train
    }
    catalog_ids = {row[0] for row in read_rows(awkward_dir, "movies")}
    assert all(
        (movie_id in catalog_ids) == bool(genres)
        for movie_id, genres in rows(result, "movie_id", "genres")
    )

    tables = {
        table_dir.name: read_csv_rows(table_dir)
        for table_dir in (tmp_path / "run-000001").iterdir()
    }
    assert (
        len(tables["all_recommendations"])
        == result.filter("genres IS NOT NULL").count()
        < result.count()
    )
    expected_counts = {
        "top_movies": 15,
        "activity_histogram": 40,
        "age_histogram": 20,
        "top_occupations": 10,
    }
    assert {name: len(tables[name]) for name in expected_counts} == expected_counts
    assert [int(row["num_rows"]) for row in tables["split_summary"]] == [
        len(train),
        len(test),
    ]
    assert int(tables["dataset_summary"][0]["latent_parameters"]) == 20 * len(
        samples.USER_IDS + samples.MOVIE_IDS
    )
    assert tables["studied_movie"] == [{"movie_id": "50", "title": "Feature 19"}]
    assert all(
        tables[name] for name in (*RESULT_SCHEMAS, "gender_split", "genre_coverage")
    )
    recs = [
        (row["user_id"], int(row["movie_id"])) for row in tables["all_recommendations"]
    ]
    co_counts = Counter(
        movie_id
        for user_id, movie_id in recs
        if (user_id, 50) in recs and movie_id != 50
    )
    actual = [
        (int(row["movie_id"]), int(row["co_count"]))
        for row in tables["recommended_with_studied_movie"]
    ]
    assert (
        actual
        and actual
        == sorted(co_counts.items(), key=lambda pair: (-pair[1], pair[0]))[:15]
    )


def test_csv_export_is_sorted_and_overwrites_previous_output(
    spark, awkward_dir, small_dir, tmp_path, as_if_huge
):
    served_lists.export_recommendations_csv(spark, small_dir, str(tmp_path))
    result = served_lists.export_recommendations_csv(spark, awkward_dir, str(tmp_path))
    assert_same_table(
        result, run_sql(served_lists.EXPORT_RECOMMENDATIONS_CSV_SQL, awkward_dir)
    )
    sort_keys = [
        (int(row["user_id"]), -float(row["predicted_rating"]))
        for row in read_csv_rows(tmp_path / "recommendations")
    ]
    assert sort_keys == sorted(sort_keys) and len(list(tmp_path.glob("*/*.csv"))) > 1


def test_nested_recs_match_flat_recs_in_rank_order(spark, awkward_dir, tmp_path):
    flat = rows(
        served_lists.recommend_for_users(spark, awkward_dir, str(tmp_path), n=3)
    )
    nested = sorted(read_rows(str(tmp_path), "nested_recommendations"))
    assert flat == [
        (user_id, rank, rec["movie_id"], rec["predicted_rating"])
        for user_id, recs in nested
        for rank, rec in enumerate(recs, start=1)
    ]


def test_exploration_page_refresh_writes_summary_and_histogram(
    spark, awkward_dir, tmp_path
):
    dashboard.refresh_exploration_page(spark, awkward_dir, str(tmp_path))
    ratings = read_rows(awkward_dir, "ratings")
    values = [row[2] for row in ratings if row[2] is not None]
    most_common = Counter(values).most_common(1)[0][0]
    mean = pytest.approx(sum(values) / len(values))
    assert read_rows(str(tmp_path), "rating_summary") == [
        (len(values), mean, most_common)
    ]
    histogram = read_rows(str(tmp_path), "activity_histogram")
    assert len(histogram) == 50 and sum(row[-1] for row in histogram) == len(
        {row[0] for row in ratings} - {None}
    )


def test_dashboard_queries_match_on_published_bundle_and_inputs(
    spark, small_dir, tmp_path
):
    dashboard.publish_result_bundle(spark, small_dir, str(tmp_path))
    bundle = read_results(spark, str(tmp_path))
    inputs = InputTables(spark, small_dir)

    def run_queries(recs, catalog, genres, distribution):
        results = (
            serving.serve_stored_recs(inputs.page_requests, recs, catalog),
            lists.format_spot_check_lists(recs, catalog),
            cooccurrence.find_co_recommended_for_movie(recs, catalog, 50),
            rating_stats.get_top_genres(genres),
            rating_stats.rating_summary(distribution),
        )
        return [rows(df.drop("title", "short_title")) for df in results]

    genres = rating_stats.genre_stats(
        rating_stats.compute_movie_totals(inputs.ratings), inputs.catalog
    )
    published = (
        bundle[name]
        for name in (
            "all_recommendations",
            "movies",
            "genre_stats",
            "rating_distribution",
        )
    )
    distribution = rating_stats.rating_distribution(inputs.ratings)
    assert run_queries(*published) == run_queries(
        inputs.stored_recs, inputs.catalog, genres, distribution
    )


def test_validation_splits_lines_into_valid_and_quarantined(
    spark, awkward_dir, tmp_path
):
    report = (
        ingest.validate_rating_files(spark, awkward_dir, str(tmp_path))
        .groupBy()
        .sum()
        .first()
    )
    assert len(read_rows(str(tmp_path), "valid_ratings")) == report["sum(num_good)"]
    quarantined = read_rows(str(tmp_path), "quarantine")
    reasons = ("bad_shape", "bad_value", "off_scale")
    assert Counter(row[-1] for row in quarantined) == {
        reason: report[f"sum(num_{reason})"] for reason in reasons
    }
    assert {row[:3] for row in quarantined} <= set(
        read_rows(awkward_dir, "rating_lines")
    )


def test_rating_merge_is_order_independent_and_idempotent(spark, awkward_dir, tmp_path):
    history, lines = (
        read_rows(awkward_dir, table) for table in ("ratings", "rating_lines")
    )
    output_dir = str(tmp_path / "out")
    for batch_id, batch in enumerate([lines[1::2], lines[::2], lines[1::2]]):
        data_dir = write_tables(
            tmp_path / str(batch_id), ratings=history, rating_lines=batch
        )
        merged = ingest.merge_rating_deliveries(spark, data_dir, output_dir)
    assert_same_table(merged, run_sql(ingest.MERGE_RATING_DELIVERIES_SQL, awkward_dir))
    report = run_sql(ingest.VALIDATE_RATING_FILES_SQL, awkward_dir).to_pandas()
    quarantined = ingest.quarantine_table(spark, output_dir, "current_ratings").read()
    assert (
        quarantined.count()
        == (report.num_lines - report.num_good - report.num_blank).sum()
    )


def test_malformed_line_is_quarantined_once_across_incremental_loads(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", ratings=[])
    output_dir = str(tmp_path / "out")
    for site in ("b", "a"):
        (tmp_path / "in" / site).mkdir()
        # The second line is intentionally truncated.
        (tmp_path / "in" / site / "u.data").write_text("1\t2\t3\t4\n1\t2\n")
        merged = ingest.merge_rating_deliveries(spark, data_dir, output_dir)
    assert rows(merged) == [(1, 2, 3.0, 4, "inserted")]
    assert (
        ingest.quarantine_table(spark, output_dir, "current_ratings").read().count()
        == 2
    )


def test_appended_duplicates_of_malformed_line_are_quarantined(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", ratings=[])
    output_dir = str(tmp_path / "out")
    for num_copies in (1, 3, 3):
        # This line is intentionally truncated.
        (tmp_path / "in" / "u.data").write_text("1\t2\n" * num_copies)
        ingest.merge_rating_deliveries(spark, data_dir, output_dir)
    assert rows(
        ingest.quarantine_table(spark, output_dir, "current_ratings").read(), "line_id"
    ) == [(1,), (2,), (3,)]


def test_profile_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    first_run = ingest.upsert_user_profiles(spark, awkward_dir, str(tmp_path))
    second_run = ingest.upsert_user_profiles(spark, awkward_dir, str(tmp_path))
    assert set(rows(first_run, "outcome")) == {("inserted",), ("updated",), ("kept",)}
    assert set(rows(second_run, "outcome")) == {("kept",)}
    stored = ingest.profiles_table(spark, str(tmp_path)).read()
    assert (
        rows(stored)
        == rows(first_run.drop("outcome"))
        == rows(second_run.drop("outcome"))
    )
    assert ingest.quarantine_table(spark, str(tmp_path), "profiles").read().count() == 3


def test_interrupted_refresh_leaves_served_lists_unchanged(
    spark, awkward_dir, tmp_path, monkeypatch
):
    table = served_lists.served_lists_table(spark, str(tmp_path))
    served_lists.refresh_stored_lists(spark, awkward_dir, str(tmp_path))
    original_rows = rows(table.read())

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "commit", raise_interrupted)
        served_lists.refresh_stored_lists(spark, awkward_dir, str(tmp_path), n=3)
    assert rows(table.read()) == original_rows
    served_lists.refresh_stored_lists(spark, awkward_dir, str(tmp_path))
    assert rows(table.read()) == original_rows


def test_filter_recs_by_users_accepts_dataframe(spark, awkward_dir):
    recs = InputTables(spark, awkward_dir).stored_recs
    users_df = spark.createDataFrame([(1,), (1,), (42,)], "user_id bigint")
    assert rows(lists.filter_recs_by_users(recs, users_df)) == rows(
        lists.filter_recs_by_users(recs, [1, 42])
    )
