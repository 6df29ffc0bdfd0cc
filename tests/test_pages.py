"""End-to-end tests from raw files to dashboard pages, and for incremental recommendation updates."""

from collections import Counter

import numpy as np
import pytest

from marquee import cli
from marquee.inputs import InputTables
from marquee.jobs import bundle_pages, ingest, list_updates, recommender, served_lists
from marquee.model.matrix import AlsSettings
from marquee.queries import lists, recommendations
from marquee.sources.results import read_results
from marquee.sql_terms import RATING_LINES
from tests import brute_force, samples
from tests.comparing import rows, run_sql
from tests.samples import read_rows, write_tables


@pytest.fixture(scope="module")
def bundle_dir(spark, small_dir, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("pages")
    for table in ("rating_lines", "movie_lines", "user_lines"):
        samples.write_delivered_files(small_dir, table, base_dir / "in")
    recommender.batch_recommender_job(
        spark,
        str(base_dir / "in"),
        str(base_dir / "out"),
        AlsSettings(rank=4, max_iter=2),
    )
    return str(base_dir / "out")


def test_user_page_output_and_filter_pushdown(spark, bundle_dir, tmp_path):
    bundle = read_results(spark, bundle_dir)
    user_id, age = rows(
        bundle["users"].join(bundle["all_recommendations"], "user_id", "semi"),
        "user_id",
        "age",
    )[0]
    recs = bundle["all_recommendations"].filter(f"user_id = {user_id}").collect()
    recs.sort(key=lambda rec: (-rec.predicted_rating, rec.movie_id))
    genres = [
        genre for genre, _ in Counter(rec.primary_genre for rec in recs).most_common(2)
    ]
    expected = [rec for rec in recs if rec.primary_genre in genres][:2]

    options = [
        "--user-id",
        str(user_id),
        "--n",
        "2",
        "--genres",
        *genres,
        "--show",
        "0",
    ]
    assert (
        cli.main(
            ["user_page", "--input", bundle_dir, "--output", str(tmp_path), *options]
        )
        == 0
    )
    actual = sorted(read_rows(str(tmp_path), "recommendations"))
    assert [row[:3] for row in actual] == [
        (rank, rec.movie_id, rec.title) for rank, rec in enumerate(expected, 1)
    ]
    assert [row[4] for row in actual] == pytest.approx(
        [min(rec.predicted_rating, 5) for rec in expected], abs=0.005
    )
    assert all(row[5] == ("★" * round(row[4])).ljust(5, "☆") for row in actual)
    assert [row[:2] for row in read_rows(str(tmp_path), "profile")] == [(user_id, age)]
    genre_counts = {
        genre: count for _, genre, count in read_rows(str(tmp_path), "genre_mix")
    }
    assert genre_counts == Counter(rec.primary_genre for rec in expected)

    page = bundle_pages.user_page(spark, bundle_dir, user_id)["recommendations"]
    assert (
        f"EqualTo(user_id,{user_id})"
        in page._jdf.queryExecution().executedPlan().toString()
    )


def test_similar_movies_page_ranks_by_cooccurrence(spark, bundle_dir):
    bundle = read_results(spark, bundle_dir)
    recs = set(rows(bundle["all_recommendations"], "user_id", "movie_id"))
    id_by_title = {
        title: movie_id
        for movie_id, title in reversed(rows(bundle["movies"], "movie_id", "title"))
        if title
    }
    rec_counts = Counter(movie_id for _, movie_id in recs)
    title, seed_id = max(id_by_title.items(), key=lambda pair: rec_counts[pair[1]])
    co_counts = Counter(
        movie_id
        for user_id, movie_id in recs
        if (user_id, seed_id) in recs and movie_id != seed_id
    )
    top_movies = sorted(co_counts.items(), key=lambda pair: (-pair[1], pair[0]))[:10]
    expected = [
        (rank, *pair, 100 * pair[1] // rec_counts[seed_id])
        for rank, pair in enumerate(top_movies, 1)
    ]
    page = bundle_pages.similar_movies_page(spark, bundle_dir, title)
    assert (
        rows(page, "list_rank", "movie_id", "co_count", "similarity_pct")
        == expected
        != []
    )
    assert bundle_pages.similar_movies_page(
        spark, bundle_dir, "No such title"
    ).isEmpty()


def test_pages_use_refreshed_lists_and_report_missing_tables(
    spark, awkward_dir, tmp_path
):
    bundle_dir = str(tmp_path / "bundle")
    lists_dir = str(tmp_path / "lists")
    with pytest.raises(FileNotFoundError, match="all_recommendations"):
        bundle_pages.user_page(spark, bundle_dir, 1)
    bundle_pages.serve_dashboard_from_bundle(spark, awkward_dir, bundle_dir)
    with pytest.raises(FileNotFoundError, match="served_lists"):
        bundle_pages.user_page(spark, bundle_dir, 1, lists_dir=lists_dir)
    served_lists.refresh_stored_lists(spark, awkward_dir, lists_dir, n=2)
    user_id = min(brute_force.vectors(awkward_dir, "user_factors"))
    served_recs = (
        served_lists.served_lists_table(spark, lists_dir)
        .read()
        .filter(f"user_id = {user_id}")
    )
    page = bundle_pages.user_page(spark, bundle_dir, user_id, lists_dir=lists_dir)
    assert (
        rows(page["recommendations"], "movie_id") == rows(served_recs, "movie_id")
        and served_recs.count() == 2
    )
    assert not bundle_pages.answer_requests(
        InputTables(spark, awkward_dir).page_requests, bundle_dir, lists_dir
    ).isEmpty()


@pytest.mark.parametrize(
    "query", [lists.user_top_recs, recommendations.recommend_unseen]
)
def test_recs_can_be_filtered_by_user_ids(spark, awkward_dir, query):
    all_recs = rows(query(spark, awkward_dir, n=3))
    user_ids = [all_recs[0][0], all_recs[-1][0]]
    assert rows(query(spark, awkward_dir, n=3, user_ids=user_ids)) == [
        row for row in all_recs if row[0] in user_ids
    ]


def test_incremental_updates_with_retry_match_single_run(
    spark, awkward_dir, tmp_path, monkeypatch
):
    ratings = [
        tuple(row.values())[:3]
        for row in run_sql(ingest.MERGE_RATING_DELIVERIES_SQL, awkward_dir).to_pylist()
    ]
    affected_users = run_sql(
        f"SELECT user_id FROM {RATING_LINES} WHERE line_class = 'good'", awkward_dir
    )[0].to_pylist()
    movies = brute_force.vectors(awkward_dir, "movie_factors")
    fold_in_ratings = [
        row for row in ratings if row[0] in affected_users and row[1] in movies
    ]
    updated_factors, expected = brute_force.least_squares(fold_in_ratings, movies), []
    for user_id, vector in sorted(updated_factors.items()):
        unseen = {row[0] for row in read_rows(awkward_dir, "movies")} - {
            row[1] for row in ratings if row[0] == user_id
        }
        top_k = sorted(
            (-round(vector @ movies[movie_id], 6), movie_id)
            for movie_id in unseen & movies.keys()
        )[:10]
        count = sum(row[0] == user_id for row in fold_in_ratings)
        expected += [
            (user_id, rank, movie_id, pytest.approx(-neg_score), count)
            for rank, (neg_score, movie_id) in enumerate(top_k, 1)
        ]
    assert (
        rows(list_updates.update_lists_from_deliveries(spark, awkward_dir, buckets=2))
        == expected
        != []
    )

    def raise_interrupted(*_):
        raise InterruptedError

    tables = samples.make_edge_case_tables()
    output_dir = str(tmp_path / "out")
    lines = tables.pop("rating_lines")
    first_dir, second_dir = (
        write_tables(tmp_path / str(i), **tables, rating_lines=lines[i::2])
        for i in (0, 1)
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(list_updates, "_lists_table", raise_interrupted)
        list_updates.update_lists_from_deliveries(
            spark, second_dir, output_dir, buckets=2
        )
    for batch_dir in (second_dir, first_dir):
        list_updates.update_lists_from_deliveries(
            spark, batch_dir, output_dir, buckets=2
        )

    unchanged_recs = [
        row
        for row in read_rows(awkward_dir, "stored_recs")
        if row[0] not in updated_factors
    ]
    expected_recs = [
        *unchanged_recs,
        *((user_id, movie_id, score) for user_id, _, movie_id, score, _ in expected),
    ]
    assert rows(list_updates.updated_lists(spark, output_dir)) == sorted(
        expected_recs, key=lambda row: row[:2]
    )
    stored_factors = dict(
        rows(list_updates.user_vectors_table(spark, output_dir).read())
    )
    expected_factors = (
        brute_force.vectors(awkward_dir, "user_factors") | updated_factors
    )
    assert stored_factors.keys() == expected_factors.keys()
    assert all(
        np.allclose(stored_factors[user_id], vector, atol=1e-6)
        for user_id, vector in expected_factors.items()
    )
